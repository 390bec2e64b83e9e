"""Parser for the entity site, which returns lists of entities that reference each other by ID, with EUR prices."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import bind, first_item, coalesce_empty, named_struct
from farelake.functions.clock import iso_time
from farelake.functions.documents import field, is_object
from farelake.functions.money import convert_currency
from farelake.operators.airports import is_on_route
from farelake.operators.evaluation import with_column_computed_once
from farelake.operators.offers.answers import build_requests, with_search_columns
from farelake.operators.offers.legs import (
    flatten_legs,
    cabin_class,
    build_flight,
    summarise_leg,
)

SITES = ("entity",)
SELLER = "Entity"
RESULT_PATH = "data.searchItinerary"
RESULT_SCHEMA = """struct<
    itineraries: array<struct<
        fees: array<struct<type: string, price: struct<amount: double, currency: string>>>,
        legs: array<struct<segmentId: string>>>>,
    segments: array<struct<
        id: string, segment: struct<sections: array<string>, duration: int, baggageCondition: string>>>,
    sections: array<struct<id: string, section: struct<
        carrierId: string, operatingCarrierId: string, departureId: string, destinationId: string,
        departureDate: string, arrivalDate: string, duration: int, vehicleModel: string, cabinClass: string>>>,
    locations: array<struct<id: string, location: struct<iata: string>>>,
    carriers: array<struct<id: string, carrier: struct<name: string>>>>"""
# The public price, as opposed to the discounted price for paying members.
REGULAR_FEE_TYPE = "MEMBER_PRICE_POLICY_UNDISCOUNTED"
CABIN_BAG_INCLUDED = "CABIN_INCLUDED"
# Maps this site's cabin codes to the labels used by the other sites.
CABIN_LABELS = {
    "TOURIST": "Economy",
    "PREMIUM_ECONOMY": "Premium Economy",
    "BUSINESS": "Business",
    "FIRST": "First",
}


def is_error(document: Column) -> Column:
    """Check for a missing result object, which indicates a failed search."""
    return ~is_object(field(document, RESULT_PATH))


def _look_up_entity(kind: str, entity_id: Column) -> Column:
    """Return the first entity with this ID, or null. IDs can be duplicated or missing, so a map can't be used."""
    position = F.array_position(f"{kind}s.id", entity_id).cast("int")
    return F.get(f"{kind}s", position - 1)[kind]


def _parse_flight(section: Column) -> Column:
    def get_carrier_name(carrier_id: Column) -> Column:
        return F.coalesce(_look_up_entity("carrier", carrier_id)["name"], carrier_id)

    marketing_carrier_id = section["carrierId"]
    operating_carrier_id = section["operatingCarrierId"]
    cabin_code = section["cabinClass"]
    cabin_labels = F.map_from_arrays(
        F.lit(list(CABIN_LABELS)), F.lit(list(CABIN_LABELS.values()))
    )
    return build_flight(
        airline=get_carrier_name(marketing_carrier_id),
        from_airport=_look_up_entity("location", section["departureId"])["iata"],
        to_airport=_look_up_entity("location", section["destinationId"])["iata"],
        depart=iso_time(section["departureDate"]),
        arrive=iso_time(section["arrivalDate"]),
        minutes=section["duration"],
        operated_by=F.when(
            ~operating_carrier_id.eqNullSafe(marketing_carrier_id),
            get_carrier_name(operating_carrier_id),
        ),
        equipment=section["vehicleModel"],
        cabin=F.coalesce(cabin_labels[cabin_code], cabin_code),
    )


def _resolve_segment(listed: Column) -> Column:
    """Return a segment with its leg summary, which is null if it has no sections or any can't be resolved."""
    segment = listed["segment"]

    def build_leg(sections: Column) -> Column:
        is_complete = (F.size(sections) > 0) & F.forall(sections, F.isnotnull)
        return F.when(
            is_complete,
            summarise_leg(
                F.transform(sections, _parse_flight), minutes=segment["duration"]
            ),
        )

    sections = F.transform(
        segment["sections"], lambda section_id: _look_up_entity("section", section_id)
    )
    return named_struct(
        id=listed["id"],
        segment=named_struct(
            leg=bind(sections, build_leg), bags=segment["baggageCondition"]
        ),
    )


def _parse_itinerary(listed: Column, position: Column) -> Column:
    regular_fees = F.filter(
        listed["fees"],
        lambda fee: (fee["type"] == REGULAR_FEE_TYPE)
        & fee["price"]["amount"].isNotNull(),
    )
    segment_ids = listed["legs"]["segmentId"]
    return named_struct(
        position=position,
        fee=first_item(regular_fees)["price"],
        keys=segment_ids,
        legs=F.transform(
            segment_ids, lambda segment_id: _look_up_entity("segment", segment_id)
        ),
    )


@cache
def _resolve_segments() -> Column:
    return F.transform("segments", _resolve_segment)


@cache
def _parse_itineraries() -> Column:
    return F.transform("itineraries", _parse_itinerary)


def _build_price_columns() -> tuple[Column, Column]:
    amount = F.col("fee.amount")
    rate = F.col("usd_per_eur")
    currency = F.coalesce("fee.currency", F.lit("EUR"))
    should_convert = (currency == "EUR") & rate.isNotNull()
    return (
        F.when(should_convert, convert_currency(amount, rate))
        .otherwise(amount)
        .alias("price"),
        F.when(should_convert, "USD").otherwise(currency).alias("currency"),
    )


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build one request per search."""
    return build_requests(searches, "main")


def offers(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the cheapest regular-price offer, in USD, for each pair of legs that matches the search's airports.

    The site's page polls as results accumulate, so the response with the most itineraries is used. The site
    searches whole cities, so results are filtered by airport. Prices stay in EUR if there is no exchange rate.
    """
    results = with_column_computed_once(
        replies.filter("readable"),
        "result",
        field(F.try_parse_json("body"), RESULT_PATH, RESULT_SCHEMA),
    )
    sort_key = F.struct(
        F.size(coalesce_empty(F.col("result.itineraries"))), -F.col("response_id")
    )
    largest_results = results.groupBy("search_id").agg(
        F.max_by("result", sort_key).alias("result")
    )
    search_cols = ["origin_airports", "destination_airports", "usd_per_eur"]
    entities = with_search_columns(largest_results, searches, *search_cols).select(
        "search_id", *search_cols, "result.*"
    )

    includes_carry_on = F.col("legs.bags") == F.lit([CABIN_BAG_INCLUDED] * 2)
    itineraries = (
        with_column_computed_once(entities, "segments", _resolve_segments())
        .select("search_id", *search_cols, F.inline(_parse_itineraries()))
        .filter((F.size("keys") == 2) & F.col("fee").isNotNull())
        .withColumns({"outbound": F.get("legs.leg", 0), "return": F.get("legs.leg", 1)})
        .select(
            "search_id",
            *search_cols,
            "position",
            F.get("keys", 0).alias("outbound_key"),
            F.get("keys", 1).alias("return_key"),
            *_build_price_columns(),
            F.lit(SELLER).alias("booking_provider"),
            *flatten_legs(),
            cabin_class(),
            F.when(includes_carry_on, "INCLUDED")
            .otherwise("UNKNOWN")
            .alias("carry_on_status"),
            F.when(includes_carry_on, 0.0).alias("carry_on_fee"),
        )
        .filter(is_on_route())
    )
    price_window = Window.partitionBy(
        "search_id", "outbound_key", "return_key"
    ).orderBy("price", "position")
    cheapest_offers = itineraries.withColumn(
        "position", F.row_number().over(price_window)
    ).filter("position = 1")
    return cheapest_offers.drop("position", *search_cols)
