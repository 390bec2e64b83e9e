"""Parser for the flat site, which takes one airport pair per request and describes each leg in free text."""

from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.clock import prose_minutes, parse_prose_time
from farelake.functions.documents import field, is_present, parse_with_schema
from farelake.functions.text import null_if_empty
from farelake.operators.offers.answers import (
    build_requests,
    last_readable_value,
    with_search_columns,
)
from farelake.operators.offers.legs import null_booking_provider
from farelake.schemas import TRAVEL_DATES

SITES = ("flat",)
LEG_SCHEMA_TEMPLATE = """{0}_airline: string, {0}_departure_description: string, {0}_arrival_description: string,
    {0}_duration: string, {0}_stops: int"""
BODY_SCHEMA = f"""array<struct<
    total_price_as_number: double, from_airport: string, to_airport: string, buy_link: string,
    price_range_in_relation_to_other_periods: string,
    {LEG_SCHEMA_TEMPLATE.format("departure_flight")}, {LEG_SCHEMA_TEMPLATE.format("return_flight")}>>"""


def is_error(document: Column) -> Column:
    """Check whether the response is an error object instead of a result list."""
    return is_present(field(document, "error"))


def _build_leg_columns(
    leg: str, prefix: str, day: Column, start: Column, end: Column
) -> list[Column]:
    columns = {
        "airline": F.col(f"{prefix}_airline"),
        "depart": parse_prose_time(F.col(f"{prefix}_departure_description"), day),
        "arrive": parse_prose_time(
            F.col(f"{prefix}_arrival_description"), F.date_add(day, 1)
        ),
        "from": start,
        "to": end,
        "stops": F.col(f"{prefix}_stops"),
        "duration_min": prose_minutes(F.col(f"{prefix}_duration")),
    }
    return [column.alias(f"{leg}_{name}") for name, column in columns.items()]


@cache
def _build_round_trip_columns() -> tuple[Column, ...]:
    """Build the outbound and return leg columns. Missing airports default to those in the request key."""
    requested_airports = F.split("request_key", "-", 2)
    origin = F.coalesce(
        null_if_empty(F.col("from_airport")), F.get(requested_airports, 0)
    )
    destination = F.coalesce(
        null_if_empty(F.col("to_airport")), F.get(requested_airports, 1)
    )
    return (
        *_build_leg_columns(
            "outbound", "departure_flight", F.col("depart_date"), origin, destination
        ),
        *_build_leg_columns(
            "return", "return_flight", F.col("return_date"), destination, origin
        ),
    )


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build one request, keyed ``FROM-TO``, for each origin-destination airport pair of a search."""
    origins = searches.withColumn("start", F.explode("origin_airports"))
    airport_pairs = origins.withColumn("end", F.explode("destination_airports"))
    return build_requests(airport_pairs, "main", F.concat_ws("-", "start", "end"))


def offers(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return priced offers for searches where every airport pair got a successful response.

    Other searches produce no offers, because the missing pair might have had the cheapest fare.
    """
    pair_replies = (
        replies.filter(F.col("request_kind") == "main")
        .groupBy("search_id", "request_key")
        .agg(
            last_readable_value("body").alias("body"),
            last_readable_value("error_answer").eqNullSafe(False).alias("answered"),
        )
    )
    # Each window partition holds only one row per airport pair of the search.
    complete_replies = pair_replies.withColumn(
        "whole", F.bool_and("answered").over(Window.partitionBy("search_id"))
    ).filter("whole")
    return (
        with_search_columns(complete_replies, searches, *TRAVEL_DATES)
        .select(
            "search_id",
            "request_key",
            *TRAVEL_DATES,
            F.inline(parse_with_schema(F.col("body"), BODY_SCHEMA)),
        )
        .filter(F.col("total_price_as_number").isNotNull())
        .select(
            "search_id",
            F.col("total_price_as_number").alias("price"),
            F.lit("USD").alias("currency"),
            null_booking_provider(),
            *_build_round_trip_columns(),
            F.col("price_range_in_relation_to_other_periods").alias("price_prediction"),
            F.col("buy_link").alias("booking_url"),
        )
    )
