"""The result type returned by every job."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger("farelake.jobs")


@dataclass(frozen=True)
class JobResult:
    """A job's main table, a summary report without route identifiers, and whether its checks passed.

    ``must_wait`` does not indicate failure. It tells the caller that downstream steps can't start yet.
    """

    table: DataFrame
    report: dict[str, object]
    ok: bool
    must_wait: bool = False


def finish_job(
    job_name: str,
    table: DataFrame,
    *,
    ok: bool = True,
    must_wait: bool = False,
    **report: object
) -> JobResult:
    """Log a job's report and return it with the table as a ``JobResult``."""
    log.log(
        logging.INFO if ok else logging.WARNING,
        "%s %s: %s",
        job_name,
        "done" if ok else "not ok",
        report,
    )
    return JobResult(table, report, ok, must_wait)
