"""Daily search allowances that spread a metered site's monthly credit over its billing cycle."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.clock import iso_time, seconds_between
from farelake.functions.documents import allow_duplicate_keys, field, parse_document
from farelake.functions.text import strict_number

RESERVE_USD = Decimal("0.25")
USD_PER_SEARCH = Decimal("0.002")
FALLBACK_SEARCHES = 150
SECONDS_PER_DAY = 86400


def daily_allowance(
    usage_files: DataFrame,
    reserve: Decimal = RESERVE_USD,
    search_cost: Decimal = USD_PER_SEARCH,
    fallback: int = FALLBACK_SEARCHES,
) -> DataFrame:
    """Compute how many searches per day the remaining credit covers, for each account usage file.

    Amounts use exact decimals because the result is rounded down. Invalid files get the ``fallback`` allowance.
    """
    allow_duplicate_keys(usage_files)
    account = F.col("account")
    monthly_limit, monthly_usage = (
        strict_number(field(account, path, "string"), "decimal(36,20)")
        for path in ("data.limits.maxMonthlyUsageUsd", "data.current.monthlyUsageUsd")
    )
    cycle_end = iso_time(field(account, "data.monthlyUsageCycle.endAt", "string"))
    balances = usage_files.withColumn(
        "account", parse_document(F.col("content"))
    ).select(
        "file_id",
        (monthly_limit - monthly_usage - F.lit(reserve)).alias("credit"),
        F.ceil(seconds_between(F.col("modified_at"), cycle_end) / SECONDS_PER_DAY)
        .cast("int")
        .alias("days"),
    )
    is_invalid = F.col("credit").isNull() | F.col("days").isNull()
    days_left = F.greatest("days", F.lit(1))
    daily_searches = F.greatest(
        F.call_function("div", F.col("credit"), days_left * F.lit(search_cost)),
        F.lit(0),
    )
    return balances.select(
        "file_id",
        is_invalid.alias("fallback"),
        F.when(~is_invalid, days_left).alias("days_left"),
        F.when(is_invalid, fallback).otherwise(daily_searches).alias("allowance"),
    )
