"""Derive one diagnostic record per search from its responses. These are most useful for failed searches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import seconds_between
from farelake.functions.text import first_match, is_blank
from farelake.operators.offers import polled
from farelake.operators.offers.answers import REQUEST_KEY_COLUMNS, last_readable_value
from farelake.operators.offers.formats import KNOWN_SITES
from farelake.operators.offers.normalise import NormalisedCapture, compute_filter_stats
from farelake.schemas import SEARCH_RECORDS, conform_to_schema
from farelake.vocabulary import (
    BOT_BLOCKED_ERROR,
    CAPTCHA_ERROR,
    OTHER_ERROR,
    SOURCE_UNAVAILABLE_ERROR,
    TIMEOUT_ERROR,
)

SINGLE_SHARD = "1/1"


def _summarise_replies(replies: DataFrame) -> DataFrame:
    """Aggregate replies by search, collecting their kinds and whether every main request succeeded."""
    kind = F.col("kind")
    request_stats = (
        replies.select(
            "response_id",
            *REQUEST_KEY_COLUMNS,
            "received_at",
            "kind",
            "readable",
            "error_answer"
        )
        .distinct()
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            last_readable_value("error_answer").eqNullSafe(False).alias("answered"),
            F.min("received_at").alias("started_at"),
            F.sort_array(F.collect_set(kind)).alias("kinds"),
            F.count_if(kind == "ignored").alias("ignored"),
            F.count_if(kind == "unreadable").alias("unreadable"),
        )
    )
    return request_stats.groupBy("search_id").agg(
        F.bool_and(F.when(F.col("request_kind") == "main", F.col("answered")))
        .eqNullSafe(True)
        .alias("answered"),
        F.min("started_at").alias("started_at"),
        F.flatten(F.collect_set("kinds")).alias("kinds"),
        F.sum("ignored").alias("ignored"),
        F.sum("unreadable").alias("unreadable"),
    )


def _has_any_kind(*kinds: str) -> Column:
    return F.arrays_overlap("kinds", F.lit(list(kinds)))


def _any_pass_in_state(*states: str) -> Column:
    return F.arrays_overlap("passes.state", F.lit(list(states))).eqNullSafe(True)


def search_records(normalised: NormalisedCapture) -> DataFrame:
    """Build one ``schemas.SEARCH_RECORDS`` row per search, using ``search_id`` as ``seq``.

    A capture has no search start times, so each search is timed from its first response. Fields known only
    to the collector, such as the wait for page 1 or the error message, are left null.
    """
    searches = normalised.searches
    replies = normalised.replies
    is_polled = F.col("site").isin(*polled.SITES)
    is_unanswered = F.when(
        is_polled, _any_pass_in_state("captcha", "timeout")
    ).otherwise(~F.col("answered"))
    outcome_conditions = {
        "skipped": F.col("kinds").isNull(),
        "failed": ~F.col("site").isin(*KNOWN_SITES) | is_unanswered,
        "partial": _any_pass_in_state("truncated"),
    }
    error_conditions = {
        CAPTCHA_ERROR: _has_any_kind("captcha"),
        SOURCE_UNAVAILABLE_ERROR: _has_any_kind("key_rejected", "quota"),
        BOT_BLOCKED_ERROR: _has_any_kind("blocked"),
        TIMEOUT_ERROR: _has_any_kind("timeout") | is_polled,
    }
    is_failed = F.col("outcome") == "failed"
    is_attempted = F.col("outcome") != "skipped"
    main_pass = F.get("passes", 0)
    nonstop_pass = F.get("passes", 1)
    record_columns = {
        "seq": F.col("search_id"),
        "shard": F.when(is_blank(F.col("shard")), SINGLE_SHARD).otherwise(
            F.col("shard")
        ),
        "days_out": F.datediff("depart_date", "snapshot_date"),
        "error_type": F.when(is_failed, first_match(error_conditions, OTHER_ERROR)),
        "attempts": is_attempted.cast("int"),
        "seconds": F.greatest(
            seconds_between(F.col("started_at"), F.col("finished_at")), F.lit(0.0)
        ),
        "results_reported": F.when(is_polled, main_pass["results_reported"]).when(
            is_attempted, F.col("rows_reported")
        ),
        "pages_fetched": main_pass["pages_fetched"],
        "pages_available": main_pass["pages_available"],
        "nonstop_pass": nonstop_pass.isNotNull(),
        "nonstop_pages_fetched": nonstop_pass["pages_fetched"],
        "nonstop_pages_available": nonstop_pass["pages_available"],
        "truncated": _any_pass_in_state("truncated"),
        "ignored_polls": F.when(is_polled & is_attempted, F.col("ignored")).otherwise(
            0
        ),
        "unreadable_polls": F.when(
            is_polled & is_attempted, F.col("unreadable")
        ).otherwise(0),
        "rows_kept": F.when(is_failed, 0).when(is_attempted, F.col("rows_kept")),
        "rows_dropped_by_filters": F.when(
            is_attempted & ~is_failed, F.col("rows_dropped")
        ),
        "in_page_clicks": F.lit(0),
    }
    searches_with_outcome = (
        searches.join(_summarise_replies(replies), "search_id", "left")
        .join(polled.passes(searches, replies.filter(is_polled)), "search_id", "left")
        .join(
            compute_filter_stats(searches, normalised.offers).drop("site"), "search_id"
        )
        .withColumn("outcome", first_match(outcome_conditions, "ok"))
    )
    return conform_to_schema(
        searches_with_outcome.withColumns(record_columns), SEARCH_RECORDS
    )
