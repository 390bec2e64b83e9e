"""Classify raw responses as results, CAPTCHA challenges, failed requests or unrecognised content."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, named_struct
from farelake.functions.documents import allow_duplicate_keys, parse_document
from farelake.functions.text import first_match
from farelake.operators.joins import lookup_join
from farelake.operators.offers import polled
from farelake.operators.offers.formats import FORMATS, KNOWN_SITES
from farelake.vocabulary import DIRECT_SITES, METERED_SITES

KEY_REJECTED_STATUSES = (401, 403)
QUOTA_STATUSES = (402, 429)
BLOCKED_STATUSES = (403, 429)
# Response kinds that no rule can interpret and that need manual review.
UNRECOGNISED_KINDS = ("orphan", "unknown_site", "unreadable")


@cache
def _derive_response_kind() -> Column:
    site = F.col("site")
    status = F.col("http_status")
    is_unreadable = ~F.col("readable")
    is_metered = site.isin(*METERED_SITES)
    error_conditions = {
        "orphan": site.isNull(),
        "unknown_site": ~site.isin(*KNOWN_SITES),
        "timeout": status.isNull(),
        "key_rejected": is_metered & status.isin(*KEY_REJECTED_STATUSES),
        "quota": is_metered & status.isin(*QUOTA_STATUSES),
        "blocked": site.isin(*DIRECT_SITES) & status.isin(*BLOCKED_STATUSES),
        "http_error": status != 200,
        "captcha": is_unreadable & F.lower("body").contains("captcha"),
        "unreadable": is_unreadable,
    }
    return F.coalesce(first_match(error_conditions), "poll.kind", F.lit("data"))


@cache
def _inspect_body(sites: tuple[str, ...]) -> Column:
    """Parse a response body once and derive ``readable``, ``error_answer`` and ``poll`` for the given sites."""
    site = F.col("site")
    formats = [
        site_format for site_format in FORMATS if set(site_format.SITES) & set(sites)
    ]

    def inspect_document(document: Column) -> Column:
        is_readable = document.isNotNull()
        is_error = F.coalesce(
            *(
                F.when(site.isin(*site_format.SITES), site_format.is_error(document))
                for site_format in formats
            )
        )
        return named_struct(
            readable=is_readable,
            error_answer=is_readable & is_error.eqNullSafe(True),
            poll=F.when(is_readable & site.isin(*polled.SITES), polled.poll(document)),
        )

    return bind(
        parse_document(F.when(F.col("http_status") == 200, F.col("body"))),
        inspect_document,
    )


def classify(
    searches: DataFrame, responses: DataFrame, sites: tuple[str, ...] | None = None
) -> DataFrame:
    """Classify each response, including duplicates. The resulting rows are called *replies*.

    Adds the search's ``site``, the response ``kind``, the flags ``readable`` (status 200 and valid JSON) and
    ``error_answer``, and the ``poll`` struct for the polled site. If ``sites`` is given, only responses from
    those sites are processed.
    """
    allow_duplicate_keys(searches, responses)
    selected_searches = (
        searches if sites is None else searches.filter(F.col("site").isin(*sites))
    )
    responses_with_site = lookup_join(
        responses,
        selected_searches.select("search_id", "site"),
        ["search_id"],
        "left" if sites is None else "inner",
    )
    return responses_with_site.select(
        "*", F.inline(F.array(_inspect_body(sites or KNOWN_SITES)))
    ).withColumn("kind", _derive_response_kind())


def clear_unused_bodies(replies: DataFrame) -> DataFrame:
    """Null out the bodies that no format parses: failed or unreadable responses, incomplete polls and unknown sites."""
    site = F.col("site")
    is_body_needed = F.col("readable") & F.when(
        site.isin(*polled.SITES), F.col("poll.complete")
    ).otherwise(True)
    return replies.withColumn(
        "body", F.when(is_body_needed & site.isin(*KNOWN_SITES), F.col("body"))
    )


def clear_recognised_bodies(replies: DataFrame) -> DataFrame:
    """Null out the bodies that ``find_unrecognised_responses`` does not need, so the replies are cheap to persist."""
    return replies.withColumn(
        "body", F.when(F.col("kind").isin(*UNRECOGNISED_KINDS), F.col("body"))
    )


def get_response_kinds(replies: DataFrame) -> DataFrame:
    """Return one row per response with its kind and, for result pages, the page number and completion status."""
    return replies.select(
        "response_id", "search_id", "site", "kind", "poll.page_number", "poll.complete"
    ).distinct()


def find_unrecognised_responses(replies: DataFrame) -> DataFrame:
    """Return the responses with no matching search, an unknown site or invalid JSON, including their bodies."""
    columns = [
        "response_id",
        "search_id",
        "site",
        "kind",
        "request_kind",
        "request_key",
        "received_at",
        "http_status",
    ]
    return (
        replies.filter(F.col("kind").isin(*UNRECOGNISED_KINDS))
        .select(*columns, "body")
        .distinct()
    )
