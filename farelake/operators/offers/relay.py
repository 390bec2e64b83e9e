"""Normalise the relay sites' two-step responses: outbound flights, then the returns for an outbound's token."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import coalesce_empty, named_struct
from farelake.functions.clock import display_time
from farelake.functions.documents import field, json_number
from farelake.functions.text import null_if_empty
from farelake.operators.offers.answers import (
    get_latest_readable_bodies,
    build_requests,
    parse_body,
)
from farelake.operators.offers.legs import (
    flatten_legs,
    cabin_class,
    build_flight,
    null_booking_provider,
    summarise_leg,
)

SITES = ("relay1", "relay2")
# An outbound's price includes its cheapest return, so one follow-up request finds the cheapest round trip.
MAX_FOLLOWED_OUTBOUNDS = 1
ENDPOINT_SCHEMA = "struct<id: string, date: string, time: string>"
ITEMS_SCHEMA = f"""array<struct<
    price: variant, departure_token: string, total_duration: int,
    layovers: array<struct<id: string, duration: int>>,
    flights: array<struct<
        airline: string, departure_airport: {ENDPOINT_SCHEMA}, arrival_airport: {ENDPOINT_SCHEMA},
        duration: int, airplane: string, travel_class: string>>>>"""
BODY_SCHEMA = f"struct<best_flights: {ITEMS_SCHEMA}, other_flights: {ITEMS_SCHEMA}, price_insights: struct<price_level: string>>"


def is_error(document: Column) -> Column:
    """Check for any error other than "no results", which only means the trip has no flights."""
    return ~field(document, "error", "string").startswith("no results")


def _parse_flight(listed: Column) -> Column:
    def parse_time(endpoint: Column) -> Column:
        return display_time(
            F.concat_ws(" ", null_if_empty(endpoint["date"]), endpoint["time"])
        )

    departure = listed["departure_airport"]
    arrival = listed["arrival_airport"]
    return build_flight(
        airline=listed["airline"],
        from_airport=departure["id"],
        to_airport=arrival["id"],
        depart=parse_time(departure),
        arrive=parse_time(arrival),
        minutes=listed["duration"],
        equipment=listed["airplane"],
        cabin=listed["travel_class"],
    )


def _with_items(bodies: DataFrame) -> DataFrame:
    all_items = F.concat(
        coalesce_empty(F.col("best_flights")), coalesce_empty(F.col("other_flights"))
    )
    return parse_body(bodies, BODY_SCHEMA).withColumn("items", all_items)


@cache
def _parse_item_leg() -> Column:
    item = F.col("item")
    return summarise_leg(
        F.transform(item["flights"], _parse_flight),
        minutes=item["total_duration"],
        layover_airports=item["layovers"]["id"],
        layover_minutes=item["layovers"]["duration"],
    )


def _get_cheapest_outbounds(replies: DataFrame, count: int) -> DataFrame:
    """Return each search's cheapest outbounds (null prices last) with the ``request_key`` for their returns."""
    prices = F.transform("items.price", json_number)
    sorted_prices = F.sort_array(
        F.transform(
            prices,
            lambda price, index: named_struct(
                unpriced=price.isNull(), price=price, at=index
            ),
        )
    )
    cheapest_items = F.transform(
        F.slice(sorted_prices, 1, count), lambda entry: F.get("items", entry["at"])
    )
    item = F.col("item")
    return (
        _with_items(get_latest_readable_bodies(replies, "main"))
        .select(
            "search_id",
            "price_insights.price_level",
            F.explode(cheapest_items).alias("item"),
        )
        .select(
            "search_id",
            item["departure_token"].alias("request_key"),
            json_number(item["price"]).alias("outbound_price"),
            _parse_item_leg().alias("outbound"),
            F.col("price_level").alias("price_prediction"),
        )
    )


def requests(
    searches: DataFrame, replies: DataFrame, max_outbounds: int = MAX_FOLLOWED_OUTBOUNDS
) -> DataFrame:
    """Build each search's main request for outbounds, plus returns requests for the cheapest outbounds' tokens."""
    outbounds_with_token = _get_cheapest_outbounds(replies, max_outbounds).dropna(
        subset="request_key"
    )
    return build_requests(searches, "main").union(
        build_requests(outbounds_with_token, "returns", F.col("request_key"))
    )


def offers(
    searches: DataFrame, replies: DataFrame, max_outbounds: int = MAX_FOLLOWED_OUTBOUNDS
) -> DataFrame:
    """Join each search's cheapest outbounds to their returns, using the return's price or else the outbound's."""
    cheapest_outbounds = _get_cheapest_outbounds(replies, max_outbounds)
    returns = get_latest_readable_bodies(replies, "returns", "request_key").join(
        cheapest_outbounds.hint("merge"), ["search_id", "request_key"]
    )
    price = F.coalesce(json_number(F.col("item.price")), "outbound_price")
    return (
        _with_items(returns)
        .select(
            *cheapest_outbounds.columns,
            F.posexplode("items").alias("return_pos", "item"),
        )
        .withColumns(
            {"price": price, "return": _parse_item_leg(), "currency": F.lit("USD")}
        )
        .filter(F.col("price").isNotNull())
        .select(
            "search_id",
            "return_pos",
            "price",
            "currency",
            null_booking_provider(),
            *flatten_legs(),
            cabin_class(),
            "price_prediction",
        )
    )
