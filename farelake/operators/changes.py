"""Change feed derived from snapshots, for consumers that track offers incrementally."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import named_struct
from farelake.functions.money import convert_currency
from farelake.functions.text import first_match
from farelake.operators.currency import with_euro_rate
from farelake.operators.joins import lookup_join
from farelake.operators.prices import min_price_where
from farelake.schemas import ROUTE_DAY_KEY, SEARCH_KEY, SEARCH_RUN_KEY

ITINERARY_KEY_COLUMNS = ["outbound_depart", "return_depart", "outbound_airline"]


def _get_latest_daily_runs(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest run per route-day, with its euro rate and the search's previous and next snapshot dates."""
    search_window = Window.partitionBy(*SEARCH_KEY).orderBy("snapshot_date")
    latest_runs = fares.groupBy(*ROUTE_DAY_KEY).agg(
        F.max("snapshot_datetime").alias("snapshot_datetime")
    )
    return with_euro_rate(latest_runs, rates).withColumns(
        {
            "look_before": F.lag("snapshot_date").over(search_window),
            "look_after": F.lead("snapshot_date").over(search_window),
        }
    )


def itinerary_changes(fares: DataFrame, rates: DataFrame) -> DataFrame:
    """Return a row per itinerary that is 'new', 'gone' or 'repriced' in USD since its search's previous snapshot.

    Replaying a search's changes in date order reconstructs every snapshot. Additions and removals are derived from
    each itinerary's own observations (at most one per day) rather than by joining snapshots, so a large search
    is not processed in a single task.
    """
    currency = F.col("currency")
    snapshot_date = F.col("snapshot_date")
    price = F.col("price")
    itinerary_prices = fares.groupBy(*SEARCH_RUN_KEY, *ITINERARY_KEY_COLUMNS).agg(
        min_price_where(currency == "USD").alias("dollars"),
        min_price_where(currency == "EUR").alias("euros"),
    )
    itinerary_window = Window.partitionBy(*SEARCH_KEY, *ITINERARY_KEY_COLUMNS).orderBy(
        snapshot_date
    )
    observations = (
        lookup_join(
            itinerary_prices, _get_latest_daily_runs(fares, rates), SEARCH_RUN_KEY
        )
        .withColumn(
            "price",
            F.least("dollars", convert_currency(F.col("euros"), F.col("usd_per_eur"))),
        )
        .withColumns(
            {
                "was_listed": (
                    F.lag(snapshot_date).over(itinerary_window) == F.col("look_before")
                ).eqNullSafe(True),
                "stays_listed": F.lead(snapshot_date)
                .over(itinerary_window)
                .eqNullSafe(F.col("look_after")),
                "last_price": F.lag(price).over(itinerary_window),
            }
        )
    )
    upsert_event = named_struct(
        snapshot_date=snapshot_date,
        previous_date=F.col("look_before"),
        change=first_match(
            {
                "new": ~F.col("was_listed"),
                "repriced": ~price.eqNullSafe(F.col("last_price")),
            }
        ),
        price=price,
        previous_price=F.when(F.col("was_listed"), F.col("last_price")),
    )
    delete_event = named_struct(
        snapshot_date=F.col("look_after"),
        previous_date=snapshot_date,
        change=F.when(~F.col("stays_listed"), "gone"),
        price=F.lit(None).cast("double"),
        previous_price=price,
    )
    return (
        observations.select(
            *SEARCH_KEY,
            *ITINERARY_KEY_COLUMNS,
            F.inline(F.array(upsert_event, delete_event))
        )
        .dropna(subset="change")
        .select(
            *ROUTE_DAY_KEY,
            *ITINERARY_KEY_COLUMNS,
            "previous_date",
            "change",
            "price",
            "previous_price"
        )
    )
