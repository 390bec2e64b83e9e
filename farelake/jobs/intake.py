"""Jobs that validate hand-written inputs before searches use them. Invalid rows are quarantined with a reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.result import JobResult, finish_job
from farelake.operators.routes import rejected_routes, validate_routes
from farelake.sources.route_config import parse_route_configs
from farelake.sources.route_spec import validate_specs
from farelake.sources.store import save_table, quarantine_rows
from farelake.workspace import materialise, run_concurrently


def load_route_configs(files: DataFrame, output: str) -> JobResult:
    """Parse CSV search lists, writing valid lines to ``output/searches`` and invalid ones to ``output/rejects``."""
    lines = materialise(parse_route_configs(files))
    is_valid = F.col("error").isNull()
    _, rejected_count = run_concurrently(
        files.sparkSession,
        lambda: save_table(lines.filter(is_valid).drop("error"), f"{output}/searches"),
        lambda: quarantine_rows(
            lines.filter(~is_valid).select("path", "line", "error"), f"{output}/rejects"
        ),
    )
    return finish_job(
        "load configs", lines, ok=rejected_count == 0, lines_rejected=rejected_count
    )


def check_specs(files: DataFrame, output: str) -> JobResult:
    """Validate draft route specs, listing the invalid ones in ``output/rejects``."""
    results = materialise(validate_specs(files))
    rejected_count = quarantine_rows(
        results.dropna(subset="error").select("path", "error"), f"{output}/rejects"
    )
    return finish_job(
        "check specs", results, ok=rejected_count == 0, specs_rejected=rejected_count
    )


def check_routes(routes: DataFrame, output: str) -> JobResult:
    """Validate a route list, writing invalid routes with their raw input values to ``output/rejects``."""
    rejected_count = quarantine_rows(rejected_routes(routes), f"{output}/rejects")
    return finish_job(
        "check routes",
        validate_routes(routes),
        ok=rejected_count == 0,
        routes_rejected=rejected_count,
    )
