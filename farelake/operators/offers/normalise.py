"""Normalise a capture of searches and responses from all sites into filtered offers and dated fares."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import to_snapshot_time
from farelake.operators.airports import with_route_airports
from farelake.operators.currency import with_euro_rate
from farelake.operators.joins import semi_join
from farelake.operators.offers.answers import with_search_columns
from farelake.operators.offers.filters import offer_passes_filters, with_leg_filters
from farelake.operators.offers.formats import FORMATS, KNOWN_SITES
from farelake.operators.offers.replies import classify, clear_unused_bodies
from farelake.operators.prices import min_price_where
from farelake.schemas import OFFERS, ROUTE_DAY_KEY, SEARCH_RUN_KEY, conform_to_schema
from farelake.workspace import materialise, run_concurrently

# The only offer columns needed to compute filter statistics.
FILTER_STATS_COLUMNS = ("search_id", "price", "kept")


@dataclass(frozen=True)
class Capture:
    """The raw data recorded by the collectors, and the two lookup tables needed to normalise it."""

    searches: DataFrame
    responses: DataFrame
    metro_airports: DataFrame
    fx_rates: DataFrame


@dataclass(frozen=True)
class NormalisedCapture:
    """A capture's prepared searches, its classified replies, and its offers with the ``kept`` flag."""

    searches: DataFrame
    replies: DataFrame
    offers: DataFrame


def with_snapshot_times(searches: DataFrame) -> DataFrame:
    """Add ``snapshot_datetime`` and ``snapshot_date``. ``pinned_date`` assigns a late search to its run date."""
    snapshot_time = to_snapshot_time(F.col("finished_at"))
    return searches.withColumns(
        {
            "snapshot_datetime": snapshot_time,
            "snapshot_date": F.coalesce("pinned_date", snapshot_time.cast("date")),
        }
    )


def prepare_searches(capture: Capture) -> DataFrame:
    """Enrich searches with the columns that formats need: snapshot times, route airports, filters and euro rate."""
    searches_with_airports = with_route_airports(
        with_snapshot_times(capture.searches), capture.metro_airports
    )
    return with_leg_filters(with_euro_rate(searches_with_airports, capture.fx_rates))


def stage(capture: Capture, workspace: str) -> tuple[DataFrame, DataFrame]:
    """Materialise a capture's prepared searches and classified replies for reuse by each format.

    Responses are scanned and classified once, then written to a table in ``workspace`` partitioned by site,
    so each format reads only its own sites' bodies. The results are valid for as long as the workspace exists.
    """
    spark = capture.searches.sparkSession

    def stage_replies() -> DataFrame:
        classified = clear_unused_bodies(
            classify(capture.searches, capture.responses).dropna(subset="site")
        )
        # Unknown sites all go to the null partition, so their number and names cannot affect the partitioning.
        known_site = F.when(F.col("site").isin(*KNOWN_SITES), F.col("site"))
        classified.withColumn("site", known_site).write.partitionBy("site").parquet(
            f"{workspace}/replies"
        )
        return spark.read.schema(classified.schema).parquet(f"{workspace}/replies")

    searches, replies = run_concurrently(
        spark, lambda: materialise(prepare_searches(capture)), stage_replies
    )
    return searches, replies


def for_each_format(
    searches: DataFrame,
    replies: DataFrame,
    transform: Callable[[ModuleType, DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each format's searches and replies, and union the checkpointed results.

    The formats run concurrently as separate queries, since adaptive query execution would re-plan their
    union after every stage.
    """

    def process_format(site_format: ModuleType) -> DataFrame:
        site_filter = F.col("site").isin(*site_format.SITES)
        return materialise(
            transform(
                site_format, searches.filter(site_filter), replies.filter(site_filter)
            )
        )

    format_dfs = run_concurrently(
        searches.sparkSession,
        *(partial(process_format, site_format) for site_format in FORMATS),
    )
    return reduce(DataFrame.union, format_dfs)


def normalise(
    capture: Capture, workspace: str, columns: tuple[str, ...] = ("*",)
) -> NormalisedCapture:
    """Run every site's normaliser and check the offers against their searches' filters.

    Only the given offer ``columns`` are computed and materialised. See ``stage`` for how ``workspace`` is used.
    """
    filter_columns = ["outbound_filter", "return_filter"]
    passes_filters = offer_passes_filters()

    def build_flagged_offers(
        site_format: ModuleType, searches: DataFrame, replies: DataFrame
    ) -> DataFrame:
        offers = conform_to_schema(site_format.offers(searches, replies), OFFERS)
        flagged_offers = with_search_columns(
            offers, searches, *SEARCH_RUN_KEY, *filter_columns
        ).withColumn("kept", passes_filters)
        return flagged_offers.drop(*filter_columns).select(*columns)

    searches, replies = stage(capture, workspace)
    return NormalisedCapture(
        searches, replies, for_each_format(searches, replies, build_flagged_offers)
    )


def find_unknown_site_searches(searches: DataFrame) -> DataFrame:
    """Return the searches whose site is not supported by any format."""
    return searches.filter(~F.col("site").isin(*KNOWN_SITES))


def compute_filter_stats(searches: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute the count and minimum price of the offers kept and dropped by each search's filters."""
    is_kept = F.col("kept")
    counts = {
        "rows_reported": F.count("*"),
        "rows_kept": F.count_if(is_kept),
        "rows_dropped": F.count_if(~is_kept),
    }
    stats = offers.groupBy("search_id").agg(
        *(count.alias(name) for name, count in counts.items()),
        min_price_where(is_kept).alias("cheapest_kept"),
        min_price_where(~is_kept).alias("cheapest_dropped"),
    )
    return (
        searches.select("search_id", "site")
        .join(stats, "search_id", "left")
        .fillna(0, list(counts))
    )


def get_latest_searches(searches: DataFrame) -> DataFrame:
    """Return the ``finished_at`` and ``search_id`` of the latest search for each route-day.

    Searches are ordered by UTC, because New York local time repeats an hour when daylight saving time ends.
    """
    latest = searches.groupBy(*ROUTE_DAY_KEY).agg(
        F.max(F.struct("finished_at", "search_id")).alias("latest")
    )
    return latest.select(*ROUTE_DAY_KEY, "latest.*")


def get_latest_searches_with_offers(
    searches: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return the latest search with a kept offer per route-day, so empty searches never replace earlier results."""
    search_ids_with_offers = offers.filter("kept").select("search_id").distinct()
    return get_latest_searches(
        searches.join(search_ids_with_offers, "search_id", "left_semi")
    )


def select_fares(offers: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the given searches' offers that passed the filters. The result includes every fare column."""
    return semi_join(offers.filter("kept"), searches.select("search_id"))
