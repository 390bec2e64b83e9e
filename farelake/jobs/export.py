"""Job that exports a capture's offers for manual review, sorted by ascending price."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.jobs.result import JobResult, finish_job
from farelake.operators.offers.diagnostics import search_records
from farelake.operators.offers.normalise import normalise
from farelake.operators.records import has_failed
from farelake.schemas import EXPORTED_OFFERS
from farelake.sources.locations import validate_paths
from farelake.sources.store import save_table
from farelake.sources.tables import get_capture_paths, read_capture
from farelake.workspace import (
    materialise_with_metrics,
    run_concurrently,
    temporary_workspace,
)

EXPORT_FORMS = ("csv", "json")


def export_offers(
    spark: SparkSession,
    capture_dir: str,
    output: str,
    formats: tuple[str, ...] = ("csv",),
) -> JobResult:
    """Write offers that pass the filters, with booking links, to ``output/csv``, ``output/json`` or both.

    Offers are sorted by ascending price within and across files (in file name order), with null prices last.
    Nothing is written if there are no offers. The result table is read back from the first format.
    """
    if not formats or not set(formats) <= set(EXPORT_FORMS):
        raise InputError(
            f"can't export as {', '.join(formats)!r}; choose from {', '.join(EXPORT_FORMS)}"
        )
    validate_paths(spark, get_capture_paths(capture_dir), [output])
    with temporary_workspace(spark, "export") as workspace:
        normalised = normalise(read_capture(spark, capture_dir), workspace)
        # Also sort by search_id to avoid skew: rows with a very common price can then span several files.
        offers_by_price = normalised.offers.filter("kept").orderBy(
            F.asc_nulls_last("price"), "search_id"
        )
        failed_searches = search_records(normalised).filter(has_failed())
        (sorted_offers, counts), failed_count = run_concurrently(
            spark,
            lambda: materialise_with_metrics(offers_by_price, offers=F.count("*")),
            failed_searches.count,
        )

    table = sorted_offers.select(*EXPORTED_OFFERS.names)
    if counts["offers"]:
        write_tasks = [
            partial(save_table, table, f"{output}/{fmt}", fmt)
            for fmt in dict.fromkeys(formats)
        ]
        table, *_ = run_concurrently(spark, *write_tasks)
    return finish_job(
        "export", table, ok=failed_count == 0, **counts, searches_failed=failed_count
    )
