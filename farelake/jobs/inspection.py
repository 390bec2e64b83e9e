"""Diagnostic jobs that inspect a capture's responses and processing outcomes without storing its fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.offers import polled
from farelake.operators.offers.diagnostics import search_records
from farelake.operators.offers.follow_ups import find_pending_requests
from farelake.operators.offers.normalise import (
    FILTER_STATS_COLUMNS,
    Capture,
    compute_filter_stats,
    normalise,
    stage,
    find_unknown_site_searches,
)
from farelake.operators.offers.replies import (
    classify,
    get_response_kinds,
    find_unrecognised_responses,
    clear_recognised_bodies,
)
from farelake.schemas import RECORD_KEY
from farelake.sources.published import get_published_record_store
from farelake.sources.store import save_table, quarantine_rows
from farelake.workspace import (
    materialise,
    materialise_with_metrics,
    temporary_workspace,
)


def triage_responses(
    searches: DataFrame, responses: DataFrame, output: str
) -> JobResult:
    """Classify every response and quarantine unrecognised ones in ``output/unexplained``."""
    classified = materialise(clear_recognised_bodies(classify(searches, responses)))
    unrecognised_count = quarantine_rows(
        find_unrecognised_responses(classified), f"{output}/unexplained"
    )
    return finish_job(
        "triage", get_response_kinds(classified), unexplained=unrecognised_count
    )


def list_booking_options(searches: DataFrame, responses: DataFrame) -> JobResult:
    """Flatten the polled site's pages into booking options.

    Options that don't have two legs are skipped. A high skipped count suggests the response format has changed.
    """
    extracted = polled.extract_booking_options(
        classify(searches, responses, polled.SITES)
    )
    options, counts = materialise_with_metrics(
        extracted, skipped=F.count_if(~F.col("round_trip"))
    )
    return finish_job(
        "booking options", options.filter("round_trip").drop("round_trip"), **counts
    )


def count_offers(capture: Capture, output: str) -> JobResult:
    """Count kept and dropped offers per search. Quarantine searches of unknown sites in ``output/unknown_sites``."""
    with temporary_workspace(
        capture.searches.sparkSession, "count-offers"
    ) as workspace:
        stats = compute_filter_stats(
            capture.searches, normalise(capture, workspace, FILTER_STATS_COLUMNS).offers
        )
    unknown_count = quarantine_rows(
        find_unknown_site_searches(capture.searches), f"{output}/unknown_sites"
    )
    return finish_job(
        "count offers",
        stats,
        ok=unknown_count == 0,
        searches_of_unknown_sites=unknown_count,
    )


def list_follow_ups(capture: Capture, output: str) -> JobResult:
    """Write the capture's pending follow-up requests for the collectors to fetch."""
    with temporary_workspace(capture.searches.sparkSession, "follow-ups") as workspace:
        requests = save_table(find_pending_requests(*stage(capture, workspace)), output)
    return finish_job("follow-ups", requests, requests=requests.count())


def record_searches(capture: Capture, published_path: str) -> JobResult:
    """Upsert one published record per search, including failed and skipped ones, partitioned by snapshot date."""
    spark = capture.searches.sparkSession
    with temporary_workspace(spark, "record-searches") as workspace:
        records = materialise(
            search_records(normalise(capture, workspace, FILTER_STATS_COLUMNS))
        )
    store = get_published_record_store(spark, published_path)
    store.upsert(records, RECORD_KEY)
    return finish_job("record searches", store.read())
