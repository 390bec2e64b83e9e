"""Normalise responses from the oneway site, which prices each direction separately.

A round trip is either two one-way tickets or a round-trip ticket fetched in a separate request.
Prices stay in integer cents until the final select, so that sums and comparisons are exact.
"""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, is_empty, coalesce_empty, named_struct
from farelake.functions.clock import iso_time
from farelake.functions.documents import field, is_object
from farelake.operators.offers.answers import (
    get_latest_readable_bodies,
    build_requests,
    parse_body,
    with_search_columns,
)
from farelake.operators.offers.filters import leg_passes_filter
from farelake.operators.offers.legs import (
    flatten_legs,
    build_flight,
    get_leg_fields,
    null_booking_provider,
    summarise_leg,
)

SITES = ("oneway",)
ENDPOINT_SCHEMA = "struct<airport: string, time: string>"
LOOKUP_FIELDS_DDL = f"""
    flights: map<string, struct<
        count: int, segments: array<struct<airline: string, departure: {ENDPOINT_SCHEMA}, arrival: {ENDPOINT_SCHEMA}, duration: int>>>>,
    airlines: map<string, struct<name: string>>"""
ENTRIES_SCHEMA = (
    "array<struct<flight: string, one_way_price: bigint, min_round_trip_price: bigint>>"
)
MAIN_BODY_SCHEMA = f"""struct<
    info: struct<from: struct<airports: array<string>>, to: struct<airports: array<string>>>,
    itineraries: struct<outbound: {ENTRIES_SCHEMA}, inbound: {ENTRIES_SCHEMA}>, {LOOKUP_FIELDS_DDL}>"""
RETURNS_BODY_SCHEMA = f"""struct<
    itineraries: struct<outbound: array<struct<
        flight: string, inbound: array<struct<flight: string, round_trip_price: bigint>>>>>, {LOOKUP_FIELDS_DDL}>"""
# Maximum number of outbounds per search for which the collector looks up round-trip tickets.
MAX_TICKET_LOOKUPS = 3
# Tickets are priced in whole dollars, so a saving of a dollar or less over two one-ways is a rounding difference.
ROUNDING_CENTS = 100


def is_error(document: Column) -> Column:
    """Check whether the response lacks an ``itineraries`` object, which indicates a failed search."""
    return ~is_object(field(document, "itineraries"))


def _cents_to_dollars(column_name: str) -> Column:
    return (F.col(column_name) / 100).alias(column_name)


def _parse_flight(segment: Column) -> Column:
    departure = segment["departure"]
    arrival = segment["arrival"]
    return build_flight(
        airline=F.coalesce(
            F.col("airlines")[segment["airline"]]["name"], segment["airline"]
        ),
        from_airport=departure["airport"],
        to_airport=arrival["airport"],
        depart=iso_time(departure["time"]),
        arrive=iso_time(arrival["time"]),
        minutes=F.floor(segment["duration"] / 60).cast("int"),
    )


def _resolve_valid_leg(key: Column, way: Column) -> Column:
    """Resolve a flight key to its leg, or null if it is unknown, filtered out or a hidden-city fare.

    A hidden-city ticket continues past the destination, and is cheap only if the passenger leaves at the layover.
    """

    def build_valid_leg(raw_flight: Column) -> Column:
        def filter_leg(leg: Column) -> Column:
            return F.when(
                F.array_contains(way["starts"], leg["from_airport"])
                & F.array_contains(way["ends"], leg["to_airport"])
                & leg_passes_filter(
                    way["filter"], leg["stops"], leg["depart"], leg["arrive"]
                ),
                leg,
            )

        uses_all_segments = raw_flight["count"].isNull() | (
            raw_flight["count"] >= F.size(raw_flight["segments"])
        )
        return F.when(
            uses_all_segments,
            bind(
                summarise_leg(F.transform(raw_flight["segments"], _parse_flight)),
                filter_leg,
            ),
        )

    return bind(F.col("flights")[key], build_valid_leg)


@cache
def _resolve_entries() -> Column:
    """Resolve a direction's ``entries`` to options, with a null leg if it is invalid under the ``way`` constraints."""

    def build_option(entry: Column, position: Column) -> Column:
        return named_struct(
            flight_key=entry["flight"],
            position=position,
            one_way=entry["one_way_price"],
            round_trip=entry["min_round_trip_price"],
            leg=_resolve_valid_leg(entry["flight"], F.col("way")),
        )

    return F.transform("entries", build_option)


def _parse_options(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each search's valid flights with their minimum prices and the return constraints in ``way_back``."""

    def resolve_airports(info_field: str, column_prefix: str) -> Column:
        reported = F.col("info")[info_field]["airports"]
        return F.when(is_empty(reported), F.col(f"{column_prefix}_airports")).otherwise(
            reported
        )

    origin_airports = resolve_airports("from", "origin")
    destination_airports = resolve_airports("to", "destination")
    outbound_constraints = named_struct(
        starts=origin_airports,
        ends=destination_airports,
        filter=F.col("outbound_filter"),
    )
    directions = F.array(
        named_struct(
            direction=F.lit("outbound"),
            way=outbound_constraints,
            entries=F.col("itineraries.outbound"),
        ),
        named_struct(
            direction=F.lit("inbound"),
            way=F.col("way_back"),
            entries=F.col("itineraries.inbound"),
        ),
    )
    search_columns = [
        "origin_airports",
        "destination_airports",
        "outbound_filter",
        "return_filter",
    ]
    return (
        parse_body(
            with_search_columns(
                get_latest_readable_bodies(replies, "main"), searches, *search_columns
            ),
            MAIN_BODY_SCHEMA,
        )
        .withColumn(
            "way_back",
            named_struct(
                starts=destination_airports,
                ends=origin_airports,
                filter=F.col("return_filter"),
            ),
        )
        .select("search_id", "way_back", "flights", "airlines", F.inline(directions))
        .select("search_id", "way_back", "direction", F.inline(_resolve_entries()))
        .filter(
            F.col("leg").isNotNull() & F.coalesce("one_way", "round_trip").isNotNull()
        )
        .groupBy("search_id", "direction", "flight_key")
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("position", "one_way", "round_trip")
            ),
            *(
                F.first(constant_column).alias(constant_column)
                for constant_column in ("leg", "way_back")
            ),
        )
    )


def _with_cheapest_opposite_leg(options: DataFrame, max_lookups: int) -> DataFrame:
    """Add ``partner``, the cheapest one-way in the opposite direction, and the rank of each ticket candidate.

    Each window partition holds one search's options, so its size is bounded by a single response.
    """
    search_window = Window.partitionBy("search_id")
    is_outbound = F.col("direction") == "outbound"
    priced_option = F.when(
        F.col("one_way").isNotNull(),
        F.struct("one_way", "position", "flight_key", "leg"),
    )
    cheapest_outbound, cheapest_inbound = (
        F.min(F.when(in_direction, priced_option)).over(search_window)
        for in_direction in (is_outbound, ~is_outbound)
    )
    round_trip_price = F.col("round_trip")
    two_one_ways_price = F.col("two_one_ways")
    is_candidate = (
        is_outbound
        & round_trip_price.isNotNull()
        & (
            two_one_ways_price.isNull()
            | (round_trip_price < two_one_ways_price - ROUNDING_CENTS)
        )
    )
    rank = F.row_number().over(
        search_window.orderBy(
            ~is_candidate, round_trip_price, F.asc_nulls_last("one_way"), "position"
        )
    )
    return (
        options.withColumn(
            "partner",
            F.when(is_outbound, cheapest_inbound).otherwise(cheapest_outbound),
        )
        .withColumn("two_one_ways", F.col("one_way") + F.col("partner.one_way"))
        .withColumn("rank", rank)
        .withColumn(
            "candidate_rank",
            F.when(is_candidate & (F.col("rank") <= max_lookups), F.col("rank")),
        )
    )


def options(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the valid flights for each search and direction, with their minimum prices in dollars."""
    return _parse_options(searches, replies).select(
        "search_id",
        "direction",
        "flight_key",
        "position",
        _cents_to_dollars("one_way"),
        _cents_to_dollars("round_trip"),
        *get_leg_fields("leg"),
    )


def find_ticket_candidates(
    searches: DataFrame, replies: DataFrame, max_lookups: int = MAX_TICKET_LOOKUPS
) -> DataFrame:
    """Return each search's cheapest outbounds whose round-trip ticket could cost less than two one-way tickets."""
    candidates = _with_cheapest_opposite_leg(
        _parse_options(searches, replies), max_lookups
    ).dropna(subset="candidate_rank")
    return candidates.select(
        "search_id",
        "candidate_rank",
        "flight_key",
        _cents_to_dollars("round_trip"),
        _cents_to_dollars("two_one_ways"),
    )


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build each search's main request for one-way flights, plus a returns request per ticket candidate."""
    return_requests = build_requests(
        find_ticket_candidates(searches, replies), "returns", F.col("flight_key")
    )
    return build_requests(searches, "main").union(return_requests)


@cache
def _build_round_trips() -> Column:
    """Build an option's round trips by pairing it with its ``partner`` and each return from its ticket lookup."""
    current_leg = named_struct(key=F.col("flight_key"), leg=F.col("leg"))
    opposite_leg = named_struct(
        key=F.col("partner.flight_key"), leg=F.col("partner.leg")
    )
    is_outbound = F.col("direction") == "outbound"
    one_way_pair = named_struct(
        price=F.col("two_one_ways"),
        ticket=F.lit(False),
        out=F.when(is_outbound, current_leg).otherwise(opposite_leg),
        back=F.when(is_outbound, opposite_leg).otherwise(current_leg),
    )

    def build_ticket(entry: Column) -> Column:
        return_leg = named_struct(
            key=entry["flight"],
            leg=_resolve_valid_leg(entry["flight"], F.col("way_back")),
        )
        return named_struct(
            price=entry["round_trip_price"],
            ticket=F.lit(True),
            out=current_leg,
            back=return_leg,
        )

    matching_outbounds = F.filter(
        "itineraries.outbound", lambda entry: entry["flight"] == F.col("flight_key")
    )
    tickets = F.transform(
        F.flatten(F.array_compact(matching_outbounds["inbound"])), build_ticket
    )
    return F.concat(F.array(one_way_pair), coalesce_empty(tickets))


def offers(
    searches: DataFrame, replies: DataFrame, max_lookups: int = MAX_TICKET_LOOKUPS
) -> DataFrame:
    """Build round-trip offers, priced at the cheaper of two one-way tickets and a round-trip ticket.

    Each one-way is paired only with the cheapest in the opposite direction. This lists every flight at its
    best price and keeps the number of offers linear in the number of flights.
    """
    options_with_returns = (
        _with_cheapest_opposite_leg(_parse_options(searches, replies), max_lookups)
        .withColumn(
            "request_key",
            F.when(F.col("candidate_rank").isNotNull(), F.col("flight_key")),
        )
        .join(
            get_latest_readable_bodies(replies, "returns", "request_key").hint("merge"),
            ["search_id", "request_key"],
            "left",
        )
    )
    offer_struct = F.struct(
        "price",
        "ticket",
        F.col("out.leg").alias("outbound"),
        F.col("back.leg").alias("return"),
    )
    key_columns = ["search_id", "outbound_key", "return_key"]
    return (
        parse_body(options_with_returns, RETURNS_BODY_SCHEMA)
        .select("search_id", F.inline(_build_round_trips()))
        .filter(F.col("price").isNotNull() & F.col("back.leg").isNotNull())
        .groupBy(
            "search_id",
            F.col("out.key").alias("outbound_key"),
            F.col("back.key").alias("return_key"),
        )
        .agg(F.min_by(offer_struct, F.struct("price", "ticket")).alias("best"))
        .select(*key_columns, "best.*")
        .select(
            *key_columns,
            "ticket",
            _cents_to_dollars("price"),
            F.lit("USD").alias("currency"),
            null_booking_provider(),
            *flatten_legs(),
        )
    )
