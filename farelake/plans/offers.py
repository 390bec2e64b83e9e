"""Queries for each stage of parsing raw responses into offers, by site format."""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import inspection
from farelake.jobs.export import EXPORT_FORMS, export_offers
from farelake.operators.airports import with_route_airports
from farelake.operators.offers import combo, entity, flat, oneway, polled, relay, rowset
from farelake.operators.offers.filters import with_leg_filters
from farelake.operators.offers.normalise import prepare_searches
from farelake.operators.offers.replies import classify
from farelake.operators.quantiles import with_rank
from farelake.schemas import LEGS, SEARCH_KEY, SHARD_RUN_KEY
from farelake.sources.tables import read_capture, read_table
from farelake.workspace import new_workspace_path


def _read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "searches")


def _read_searches_with_airports(
    spark: SparkSession, data_dir: str, site_format: ModuleType
) -> DataFrame:
    searches = _read_searches(spark, data_dir).filter(
        F.col("site").isin(*site_format.SITES)
    )
    return with_route_airports(searches, read_table(spark, data_dir, "metro_airports"))


def _read_oneway_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_leg_filters(_read_searches_with_airports(spark, data_dir, oneway))


def _read_classified_responses(
    spark: SparkSession, data_dir: str, site_format: ModuleType
) -> DataFrame:
    return classify(
        _read_searches(spark, data_dir),
        read_table(spark, data_dir, "responses"),
        site_format.SITES,
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw response as results, a challenge, a refusal, a quota error or noise."""
    responses = read_table(spark, data_dir, "responses")
    return inspection.triage_responses(
        _read_searches(spark, data_dir), responses, new_workspace_path(spark, "triage")
    ).table


def polled_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the result pages to use for each pass of each polled search."""
    return polled.build_page_plan(
        _read_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, polled),
    )


def polled_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the polled site's legs, resolving references against each page's lookup tables."""
    return polled.legs(_read_classified_responses(spark, data_dir, polled))


def polled_booking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each seller's round-trip options from the polled site, with cabins, bag fees and flags."""
    return inspection.list_booking_options(
        _read_searches(spark, data_dir), read_table(spark, data_dir, "responses")
    ).table


def offers_polled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the polled site's offers and merge them across pages and passes."""
    return polled.offers(
        _read_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, polled),
    )


def leg_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the combo site's legs using the logic shared by most sites."""
    return combo.legs(_read_classified_responses(spark, data_dir, combo))


def offers_combo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the combo site's offers."""
    return combo.offers(
        _read_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, combo),
    )


def offers_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the relay sites' offers, pairing each search's cheapest outbound flight with its return flights."""
    return relay.offers(
        _read_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, relay),
    )


def oneway_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the oneway site's valid flights, excluding hidden-city tickets."""
    return oneway.options(
        _read_oneway_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, oneway),
    )


def oneway_ticket_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each oneway search's candidate outbound flights for a round-trip ticket lookup."""
    return oneway.find_ticket_candidates(
        _read_oneway_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, oneway),
    )


def offers_oneway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the oneway site's offers from pairs of one-way tickets and from round-trip tickets."""
    return oneway.offers(
        _read_oneway_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, oneway),
    )


def offers_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entity site's offers at their regular price in USD."""
    return entity.offers(
        prepare_searches(read_capture(spark, data_dir)),
        _read_classified_responses(spark, data_dir, entity),
    )


def offers_rowset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rowset site's offers."""
    return rowset.offers(
        _read_searches_with_airports(spark, data_dir, rowset),
        _read_classified_responses(spark, data_dir, rowset),
    )


def offers_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the flat site's offers, converting free text to timestamps and durations in minutes."""
    return flat.offers(
        _read_searches(spark, data_dir),
        _read_classified_responses(spark, data_dir, flat),
    )


def offer_filter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers kept and dropped by each search's filters."""
    return inspection.count_offers(
        read_capture(spark, data_dir), new_workspace_path(spark, "offers")
    ).table


def follow_up_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the captured searches' outstanding requests for pages, passes, return flights and airport pairs."""
    return inspection.list_follow_ups(
        read_capture(spark, data_dir), new_workspace_path(spark, "follow-ups")
    ).table


def build_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search's outcome and diagnostics from its published records."""
    records = inspection.record_searches(
        read_capture(spark, data_dir), new_workspace_path(spark, "records")
    ).table
    diagnostic_columns = [
        "days_out",
        "outcome",
        "error_type",
        "rows_kept",
        "ignored_polls",
        "unreadable_polls",
    ]
    return records.select(
        F.col("seq").alias("search_id"), *SHARD_RUN_KEY, *diagnostic_columns
    )


def batch_export_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the filtered offers as CSV and JSON, and return the main CSV columns with each offer's price rank."""
    exported = export_offers(
        spark, data_dir, new_workspace_path(spark, "export"), EXPORT_FORMS
    ).table
    leg_columns = [
        f"{leg}_{name}" for leg in LEGS for name in ("airline", "depart", "stops")
    ]
    return with_rank(exported, "price", "price_rank").select(
        "price_rank",
        *SEARCH_KEY,
        "price",
        "currency",
        "booking_provider",
        *leg_columns,
        "cabin_class",
        "booking_url",
    )
