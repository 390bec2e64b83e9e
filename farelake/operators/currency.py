"""As-of joins for exchange rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_euro_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``usd_per_eur``: the latest known rate on or before each row's snapshot date, or null if there is none.

    Rates (at most one per day) are forward-filled first, so the lookup is an equi-join.
    """
    known_rates = rates.filter(F.col("usd_per_eur").isNotNull())
    valid_until = F.coalesce(
        F.date_sub(F.lead("rate_date").over(Window.orderBy("rate_date")), 1),
        "rate_date",
    )
    daily_rates = known_rates.withColumn("valid_until", valid_until).select(
        F.explode(F.sequence("rate_date", "valid_until")).alias("rate_day"),
        "usd_per_eur",
    )
    latest_rate_date = known_rates.select(F.max("rate_date")).scalar()
    with_join_key = df.withColumn(
        "rate_day", F.least("snapshot_date", latest_rate_date)
    )
    return with_join_key.join(daily_rates, "rate_day", "left").drop("rate_day")
