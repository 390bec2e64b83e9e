"""Parse rowset site responses: outbound flight rows with nested return options and varying key names."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.arrays import (
    bind,
    first_item,
    is_empty,
    coalesce_empty,
    named_struct,
)
from farelake.functions.clock import iso_time
from farelake.functions.documents import field, is_object, items, json_number, json_text
from farelake.operators.airports import is_on_route
from farelake.operators.offers.answers import (
    get_latest_readable_bodies,
    build_requests,
    last_readable_value,
    with_search_columns,
)
from farelake.operators.offers.legs import (
    flatten_legs,
    build_flight,
    null_booking_provider,
    summarise_leg,
)

SITES = ("rowset",)
NON_FLIGHT_ROW_TYPES = ("search", "notice", "calendar_day", "error")

# Known key aliases for each field. The first non-empty value is used.
AIRLINE_KEYS = ("airline", "airlineName", "carrier")
FROM_AIRPORT_KEYS = ("from", "departureAirport", "origin", "departure_airport")
TO_AIRPORT_KEYS = ("to", "arrivalAirport", "destination", "arrival_airport")
DEPART_KEYS = ("departAt", "departureTime", "departure_time", "departure")
ARRIVE_KEYS = ("arriveAt", "arrivalTime", "arrival_time", "arrival")
DURATION_KEYS = ("durationMinutes", "duration")
EQUIPMENT_KEYS = ("aircraft", "airplane")
OPERATOR_KEYS = ("operatedBy", "operatingCarrier", "operated_by")
LAYOVER_AIRPORT_KEYS = ("airport", "code")
AIRPORT_CODE_KEYS = ("code", "iata", "id", "airport")
TOTAL_PRICE_KEYS = ("totalPrice", "price", "roundTripPrice")


def _extract_flight_rows(document: Column) -> Column:
    def is_flight(row: Column) -> Column:
        return is_object(row) & ~field(row, "type", "string").isin(
            *NON_FLIGHT_ROW_TYPES
        ).eqNullSafe(True)

    return coalesce_empty(F.filter(items(document), is_flight))


def is_error(document: Column) -> Column:
    """Return whether the response contains an error row and no flights."""
    has_error_row = F.exists(
        items(document), lambda row: field(row, "type", "string") == "error"
    )
    return has_error_row & is_empty(_extract_flight_rows(document))


def _get_first_non_empty(
    entry: Column, keys: tuple[str, ...], data_type: str = "string"
) -> Column:
    candidates = F.array(*(field(entry, key, data_type) for key in keys))
    return first_item(
        F.filter(candidates, lambda value: value.try_cast("string") != "")
    )


def _extract_objects(entry: Column, key: str) -> Column:
    return F.filter(items(field(entry, key)), is_object)


def _airport(entry: Column, keys: tuple[str, ...]) -> Column:
    code = bind(
        _get_first_non_empty(entry, keys, "variant"),
        lambda value: F.coalesce(
            json_text(value), _get_first_non_empty(value, AIRPORT_CODE_KEYS)
        ),
    )
    return bind(code, lambda text: F.when(F.length(text) == 3, F.upper(text)))


def _parse_duration_minutes(entry: Column) -> Column:
    return _get_first_non_empty(entry, DURATION_KEYS, "variant").try_cast("int")


def _parse_flight(entry: Column) -> Column:
    return build_flight(
        airline=_get_first_non_empty(entry, AIRLINE_KEYS),
        from_airport=_airport(entry, FROM_AIRPORT_KEYS),
        to_airport=_airport(entry, TO_AIRPORT_KEYS),
        depart=iso_time(_get_first_non_empty(entry, DEPART_KEYS)),
        arrive=iso_time(_get_first_non_empty(entry, ARRIVE_KEYS)),
        minutes=_parse_duration_minutes(entry),
        operated_by=_get_first_non_empty(entry, OPERATOR_KEYS),
        equipment=_get_first_non_empty(entry, EQUIPMENT_KEYS),
    )


def _parse_leg(entry: Column) -> Column:
    layovers = _extract_objects(entry, "layovers")
    return summarise_leg(
        F.transform(_extract_objects(entry, "legs"), _parse_flight),
        airline=json_text(field(entry, "airline")),
        depart=iso_time(field(entry, "departAt", "string")),
        arrive=iso_time(field(entry, "arriveAt", "string")),
        stops=field(entry, "stops", "int"),
        minutes=field(entry, "totalDurationMinutes", "int"),
        layover_airports=F.transform(
            layovers, lambda layover: _airport(layover, LAYOVER_AIRPORT_KEYS)
        ),
        layover_minutes=F.transform(layovers, _parse_duration_minutes),
    )


def _lacks_nonstop(rows: Column) -> Column:
    """Return whether a search allowing stops listed only connecting flights, so nonstops may have been truncated."""
    all_have_stops = (F.size(rows) > 0) & F.forall(
        rows, lambda row: field(row, "stops", "int") != 0
    )
    return ~F.col("nonstop_only") & all_have_stops


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build each search's main request, plus a nonstop-only request if all its outbound flights have stops."""
    main_replies_df = with_search_columns(
        get_latest_readable_bodies(replies, "main"), searches, "nonstop_only"
    )
    missing_nonstop_df = main_replies_df.filter(
        bind(_extract_flight_rows(F.try_parse_json("body")), _lacks_nonstop)
    )
    return build_requests(searches, "main").union(
        build_requests(missing_nonstop_df, "nonstop")
    )


def _build_round_trips(row: Column) -> Column:
    """Parse a row into ``legs`` (outbound first) and ``prices`` (one per return option, else the row's own price)."""
    return_options = _extract_objects(row, "returnOptions")
    total_prices = F.transform(
        return_options,
        lambda option: json_number(
            _get_first_non_empty(option, TOTAL_PRICE_KEYS, "variant")
        ),
    )
    return named_struct(
        legs=F.transform(
            F.concat(F.array(row), coalesce_empty(return_options)), _parse_leg
        ),
        prices=F.when(
            is_empty(return_options), F.array(json_number(field(row, "price")))
        ).otherwise(total_prices),
        currency=F.coalesce(field(row, "currency", "string"), F.lit("USD")),
        price_prediction=field(row, "priceLevel", "string"),
    )


@cache
def _build_all_pairings() -> Column:
    """Build round trips from a search's ``main`` body and, if that lacks nonstops, its ``nonstop`` body."""

    def append_nonstop_rows(main_rows: Column) -> Column:
        return F.concat(
            main_rows,
            _extract_flight_rows(
                F.when(_lacks_nonstop(main_rows), F.try_parse_json("nonstop"))
            ),
        )

    return F.transform(
        bind(_extract_flight_rows(F.try_parse_json("main")), append_nonstop_rows),
        _build_round_trips,
    )


def offers(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one offer per outbound and return pair at its total price, filtered to the search's airports.

    An outbound without return options keeps its own price, which is already a round-trip price. If every
    listed outbound has stops, the results of the follow-up nonstop-only request are included.
    """
    bodies_df = replies.groupBy("search_id").agg(
        *(last_readable_value("body", kind).alias(kind) for kind in ("main", "nonstop"))
    )
    airport_columns = ["origin_airports", "destination_airports"]
    priced_returns = F.transform(
        "prices",
        lambda price, index: named_struct(price=price, back=F.get("legs", index + 1)),
    )
    return (
        with_search_columns(bodies_df, searches, "nonstop_only", *airport_columns)
        .select("search_id", *airport_columns, F.inline(_build_all_pairings()))
        .withColumn("outbound", F.get("legs", 0))
        .select(
            "search_id",
            *airport_columns,
            "currency",
            "price_prediction",
            "outbound",
            F.inline(priced_returns)
        )
        .withColumnRenamed("back", "return")
        .select(
            "search_id",
            "price",
            "currency",
            null_booking_provider(),
            *flatten_legs(),
            "price_prediction",
            *airport_columns
        )
        .filter(F.col("price").isNotNull() & ~is_on_route().eqNullSafe(False))
        .drop(*airport_columns)
    )
