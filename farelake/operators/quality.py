"""Data quality checks that detect broken parsers through empty columns and implausible rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.functions.clock import epoch_minute
from farelake.functions.money import HIGHEST_PLAUSIBLE_PRICE, LOWEST_PLAUSIBLE_PRICE
from farelake.functions.text import first_match
from farelake.operators.days import filter_latest_snapshot
from farelake.operators.prices import is_nonstop
from farelake.schemas import LEGS, SEARCH_RUN_KEY


def _expand_leg_columns(*names: str) -> list[str]:
    return [f"{leg}_{name}" for name in names for leg in LEGS]


# Maps each maximum allowed null rate to the columns it applies to.
NULL_THRESHOLDS = {
    0.0: [
        "price",
        "currency",
        "outbound_depart",
        "outbound_arrive",
        *_expand_leg_columns("stops"),
    ],
    0.01: _expand_leg_columns("airline", "duration_min", "from", "to"),
    0.05: ["cabin_class"],
}
# Populated only where applicable, so an all-null day is not a failure.
CONDITIONAL_COLUMNS = [
    "price_prediction",
    "carry_on_fee",
    "checked_bag_fee",
    "second_checked_bag_fee",
    *_expand_leg_columns("layover_min", "layover_airports", "operated_by"),
]
EMPTY_NULL_RATE_THRESHOLD = 0.999
FAILING_VERDICTS = ("over_threshold", "empty")
DRIFT_BASELINE_DAYS = 7
# A column has drifted when its fill rate drops below this fraction of its baseline.
DRIFT_RATIO_THRESHOLD = 0.5

MIN_LEG_MINUTES = 30
MAX_LEG_MINUTES = 3000
# Time zones differ by multiples of 15 minutes, and by at most 26 hours.
TIMEZONE_STEP_MINUTES = 15
MAX_TIMEZONE_DIFF_MINUTES = 26 * 60


def _count_nulls(df: DataFrame, columns: list[str], *group_by: str) -> DataFrame:
    """Compute ``row_count`` and ``null_count`` per group and ``column_name`` in a single pass."""
    map_args = ", ".join(f"'{name}', count(*) - count(`{name}`)" for name in columns)
    counts_df = df.groupBy(*group_by).agg(
        F.count("*").alias("row_count"), F.expr(f"map({map_args})").alias("nulls")
    )
    return counts_df.filter("row_count > 0").select(
        *group_by, "row_count", F.explode("nulls").alias("column_name", "null_count")
    )


def column_completeness(fares: DataFrame) -> DataFrame:
    """Return each column's null rate and verdict for the latest snapshot."""
    column_name = F.col("column_name")
    null_rate = F.col("null_count") / F.col("row_count")
    threshold = F.coalesce(
        *(
            F.when(column_name.isin(columns), max_rate)
            for max_rate, columns in NULL_THRESHOLDS.items()
        )
    )
    verdicts = {
        "over_threshold": null_rate > threshold,
        "empty": (null_rate >= EMPTY_NULL_RATE_THRESHOLD)
        & ~column_name.isin(CONDITIONAL_COLUMNS),
        "some_null": null_rate > 0,
    }
    return _count_nulls(filter_latest_snapshot(fares), fares.columns).select(
        column_name,
        "null_count",
        null_rate.alias("null_rate"),
        threshold.alias("threshold"),
        first_match(verdicts, "complete").alias("verdict"),
    )


def detect_column_drift(
    fares: DataFrame, baseline_days: int = DRIFT_BASELINE_DAYS
) -> DataFrame:
    """Compare each site's column fill rates in the latest snapshot with its preceding ``baseline_days``.

    Sites populate different columns, so table-wide rates can mask a single site's broken parser.
    """
    columns = [name for name in fares.columns if name not in SEARCH_RUN_KEY]
    snapshot_date = F.col("snapshot_date")
    baseline_start = fares.select(
        F.date_sub(F.max("snapshot_date"), baseline_days)
    ).scalar()
    recent_df = fares.filter(snapshot_date >= baseline_start).withColumn(
        "is_latest", F.datediff(snapshot_date, baseline_start) == baseline_days
    )
    is_latest = F.col("is_latest")
    row_count = F.col("row_count")
    fill_rate = (row_count - F.col("null_count")) / row_count
    return (
        _count_nulls(recent_df, columns, "site", "is_latest")
        .groupBy("site", "column_name")
        .agg(
            F.max(F.when(is_latest, row_count)).alias("row_count"),
            F.max(F.when(is_latest, fill_rate)).alias("fill_rate"),
            F.max(F.when(~is_latest, fill_rate)).alias("base_fill_rate"),
        )
        .dropna(subset="row_count")
        .withColumn(
            "drifted",
            (
                F.col("fill_rate") < F.col("base_fill_rate") * DRIFT_RATIO_THRESHOLD
            ).eqNullSafe(True),
        )
    )


def _has_inconsistent_times(leg: Callable[[str], Column]) -> Column:
    """Return whether a leg's duration and local departure and arrival times imply an impossible time zone difference."""
    timezone_diff = leg("duration_min") - (
        epoch_minute(leg("arrive")) - epoch_minute(leg("depart"))
    )
    return (timezone_diff % TIMEZONE_STEP_MINUTES != 0) | (
        F.abs(timezone_diff) > MAX_TIMEZONE_DIFF_MINUTES
    )


def _on_either_leg(predicate: Callable[[Callable[[str], Column]], Column]) -> Column:
    return predicate(lambda name: F.col(f"outbound_{name}")) | predicate(
        lambda name: F.col(f"return_{name}")
    )


def build_anomaly_conditions() -> dict[str, Column]:
    """Return the conditions that flag a fare as implausible, keyed by anomaly name."""
    price = F.col("price")
    leg_predicates = {
        "leg_short": lambda leg: leg("duration_min") < MIN_LEG_MINUTES,
        "leg_long": lambda leg: leg("duration_min") > MAX_LEG_MINUTES,
        "negative_stops": lambda leg: leg("stops") < 0,
        "nonstop_with_layover": lambda leg: (leg("stops") == 0)
        & (leg("layover_min") > 0),
        "connection_without_layover": lambda leg: (leg("stops") > 0)
        & leg("layover_min").isNull(),
        "clock_mismatch": _has_inconsistent_times,
    }
    return {
        "price_low": price < LOWEST_PLAUSIBLE_PRICE,
        "price_high": price > HIGHEST_PLAUSIBLE_PRICE,
        "price_missing": price.isNull() | (price <= 0),
        "return_before_arrival": F.col("return_depart") < F.col("outbound_arrive"),
        **{
            name: _on_either_leg(predicate)
            for name, predicate in leg_predicates.items()
        },
    }


def _count_by_condition(
    fares: DataFrame,
    conditions: dict[str, Column],
    label_column: str,
    count_column: str,
    *group_by: str,
) -> DataFrame:
    """Count matching fares in a single scan, returning one row per group and named condition."""
    counts = [
        named_struct(**{label_column: F.lit(name), count_column: F.count_if(condition)})
        for name, condition in conditions.items()
    ]
    return (
        fares.groupBy(*group_by)
        .agg(F.array(*counts).alias("counts"))
        .select(*group_by, F.inline("counts"))
    )


def anomaly_counts(fares: DataFrame) -> DataFrame:
    """Count fares per anomaly. A fare can match more than one."""
    return _count_by_condition(
        fares, build_anomaly_conditions(), "anomaly", "row_count"
    )


def count_anomalies_by_site(fares: DataFrame) -> DataFrame:
    """Count each observed anomaly per site, with its first, last and worst snapshot dates."""
    daily_df = _count_by_condition(
        fares,
        build_anomaly_conditions(),
        "anomaly",
        "row_count",
        "site",
        "snapshot_date",
    ).filter("row_count > 0")
    return daily_df.groupBy("site", "anomaly").agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("days_seen"),
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.min_by("snapshot_date", F.struct(-F.col("row_count"), "snapshot_date")).alias(
            "worst_day"
        ),
    )


def run_audit_checks(fares: DataFrame, coverage: DataFrame | None) -> DataFrame:
    """Return one row per check, plus a ``verdict`` row that counts the failures. No row identifies a route.

    The audit fails on an empty table, no nonstop fares, a failed completeness check or a serious gap in the audited
    days of ``coverage`` (see ``operators.coverage``). Anomalies are only warnings, since sites do list unusual fares.
    """
    required = {"rows": F.lit(True), "nonstop": is_nonstop()}
    warnings = {
        f"anomaly:{name}": condition
        for name, condition in build_anomaly_conditions().items()
    }
    value, ok = F.col("value"), F.col("ok")
    checks_df = _count_by_condition(
        fares, required | warnings, "check_name", "value"
    ).withColumn("ok", ~F.col("check_name").isin(*required) | (value > 0))

    violations = {
        "completeness": column_completeness(fares).filter(
            F.col("verdict").isin(*FAILING_VERDICTS)
        )
    }
    if coverage is not None:
        violations["coverage"] = coverage.filter("audited AND serious")
    for name, violations_df in violations.items():
        count_df = violations_df.agg(
            F.lit(name).alias("check_name"), F.count("*").alias("value")
        )
        checks_df = checks_df.unionByName(count_df.withColumn("ok", value == 0))

    # Collect the few check rows into an array so the verdict can be appended without recomputing the checks.
    verdict = named_struct(
        check_name=F.lit("verdict"), value=F.count_if(~ok), ok=F.bool_and(ok)
    )
    report_df = checks_df.agg(
        F.array_append(
            F.collect_list(F.struct("check_name", value, ok)), verdict
        ).alias("all")
    )
    return report_df.select(F.inline("all"))
