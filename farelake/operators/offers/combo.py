"""Parser for the combo site, which returns a list of combinations, each a list of legs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import is_empty, named_struct
from farelake.functions.clock import iso_time
from farelake.functions.documents import items, parse_with_schema
from farelake.functions.text import null_if_empty
from farelake.operators.offers.answers import get_latest_readable_bodies, build_requests
from farelake.operators.offers.legs import (
    flatten_legs,
    build_flight,
    get_leg_fields,
    null_booking_provider,
    summarise_leg,
)

SITES = ("combo",)
BODY_SCHEMA = """array<array<struct<
    price: double, currency: string, duration: int, stops: int,
    layovers: array<struct<airport: string, duration: int>>,
    legs: array<struct<
        airline: string, operating_airline: string, departure_airport: string, arrival_airport: string,
        departure_datetime: string, arrival_datetime: string, duration: int, aircraft: string>>>>>"""


def is_error(document: Column) -> Column:
    """Check for an empty result list, which is how the site reports a failure."""
    return is_empty(items(document))


def _parse_flight(listed: Column) -> Column:
    operating_airline = listed["operating_airline"]
    return build_flight(
        airline=listed["airline"],
        from_airport=listed["departure_airport"],
        to_airport=listed["arrival_airport"],
        depart=iso_time(listed["departure_datetime"]),
        arrive=iso_time(listed["arrival_datetime"]),
        minutes=listed["duration"],
        operated_by=F.when(
            ~operating_airline.eqNullSafe(listed["airline"]), operating_airline
        ),
        equipment=listed["aircraft"],
    )


def _parse_priced_leg(listed: Column) -> Column:
    leg = summarise_leg(
        F.transform(listed["legs"], _parse_flight),
        stops=listed["stops"],
        minutes=listed["duration"],
        layover_airports=listed["layovers"]["airport"],
        layover_minutes=listed["layovers"]["duration"],
    )
    return named_struct(price=listed["price"], currency=listed["currency"], leg=leg)


@cache
def _parse_priced_legs() -> Column:
    return F.transform("combo", _parse_priced_leg)


def _parse_combinations(replies: DataFrame) -> DataFrame:
    exploded_combos = F.posexplode(parse_with_schema(F.col("body"), BODY_SCHEMA)).alias(
        "combo_pos", "combo"
    )
    return (
        get_latest_readable_bodies(replies, "main")
        .select("search_id", exploded_combos)
        .withColumn("legs", _parse_priced_legs())
    )


def legs(replies: DataFrame) -> DataFrame:
    """Return one summary row per leg of each combination."""
    exploded_legs = _parse_combinations(replies).select(
        "search_id", "combo_pos", F.posexplode("legs.leg").alias("leg_pos", "leg")
    )
    return exploded_legs.select(
        "search_id", "combo_pos", "leg_pos", *get_leg_fields("leg")
    )


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build one request per search."""
    return build_requests(searches, "main")


def offers(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return priced two-leg combinations. The return leg's price is the trip total, so prices are never summed."""
    outbound_leg = F.get("legs", 0)
    return_leg = F.get("legs", 1)
    price = F.coalesce(F.get("combo.price", 1), F.get("combo.price", 0))
    return (
        _parse_combinations(replies)
        .filter((F.size("combo") == 2) & price.isNotNull())
        .withColumns({"outbound": outbound_leg["leg"], "return": return_leg["leg"]})
        .select(
            "search_id",
            "combo_pos",
            price.alias("price"),
            F.coalesce(null_if_empty(outbound_leg["currency"]), F.lit("USD")).alias(
                "currency"
            ),
            null_booking_provider(),
            *flatten_legs(),
        )
    )
