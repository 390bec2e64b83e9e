"""Normalise responses from the polled site, where each page of booking options is polled until complete.

Results are sorted cheapest first and the page count is capped. If the cap truncates a search that allows
connections, its nonstop flights may be missed, so a second, nonstop-only *pass* follows the main one.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.arrays import (
    bind,
    join_with_commas,
    first_item,
    is_empty,
    last_item,
    adjacent_pairs,
    coalesce_empty,
    named_struct,
    total,
)
from farelake.functions.clock import iso_time
from farelake.functions.documents import (
    field,
    is_present,
    items,
    json_integer,
    json_number,
)
from farelake.functions.text import first_match
from farelake.operators.evaluation import with_column_computed_once
from farelake.operators.offers.answers import (
    build_requests,
    last_readable_value,
    parse_body,
)
from farelake.operators.offers.legs import flatten_legs, get_leg_fields

SITES = ("polled",)
HOST = "https://polled.example"
PASSES = ("main", "nonstop")
DEFAULT_PAGE_CAP = 20
DEFAULT_PAGE_SIZE = 50

LEG_LOOKUP_FIELDS_DDL = """
    legs: map<string, struct<
        departure: string, arrival: string, duration: int,
        segments: array<struct<id: string, layover: struct<duration: int>>>>>,
    segments: map<string, struct<
        airline: string, operationalDisplay: string, origin: string, destination: string,
        equipmentTypeName: string>>,
    airlines: map<string, struct<name: string>>"""
BAG_FIELDS_DDL = "status: string, displayPrice: struct<price: double>"
RESULT_FIELDS_DDL = f"""
    results: array<struct<type: string, bookingOptions: array<struct<
        bookingId: string, providerCode: string, displayPrice: struct<price: double, currency: string>,
        legFarings: array<struct<legId: string, segmentFarings: array<struct<cabinDisplay: string>>>>,
        fees: struct<carryOnBagData: struct<{BAG_FIELDS_DDL}>, checkedBagData: struct<{BAG_FIELDS_DDL}, secondBag: struct<{BAG_FIELDS_DDL}>>>,
        flags: struct<
            isFreeCancellation: boolean, hasVirtualInterline: boolean, isSelfTransferProtection: boolean>,
        bookingUrl: struct<url: string>>>>>,
    providers: map<string, struct<displayName: string>>"""
PREDICTION_SCHEMA = (
    "struct<prediction: string, priceChange: struct<price: double>, daysHorizon: int>"
)

SALE_COLUMNS = ["price", "currency", "booking_provider"]
FARE_TERMS_COLUMNS = [
    "cabin_class",
    "carry_on_status",
    "carry_on_fee",
    "checked_bag_status",
    "checked_bag_fee",
    "second_checked_bag_fee",
    "free_cancellation",
    "virtual_interline",
    "self_transfer_protection",
]
LISTING_COLUMNS = ["outbound_leg_id", "return_leg_id", "provider_code"]


def is_error(document: Column) -> Column:
    """Return false, since a single poll never fails a search. ``build_page_plan`` evaluates whole passes instead."""
    return F.lit(False)


def poll(document: Column) -> Column:
    """Extract a readable response's ``kind`` and, for a page, its number, completion status and summary fields."""
    page_number = json_integer(field(document, "pageNumber"))
    result_count = field(document, "filteredCount")
    kind_conditions = {
        "captcha": is_present(field(document, "captchaRedirectUrl")),
        "page": page_number.isNotNull(),
        "empty_page": (json_number(result_count) == 0)
        & is_empty(items(field(document, "results"))),
    }

    def build_metadata(kind: Column) -> Column:
        is_page = kind.isin("page", "empty_page")
        return named_struct(
            kind=kind,
            page_number=F.when(is_page, F.coalesce(page_number, F.lit(1))),
            complete=F.when(
                is_page, field(document, "status", "string").eqNullSafe("complete")
            ),
            results_reported=F.coalesce(result_count.try_cast("int"), F.lit(0)),
            page_size=field(document, "pageSize", "int"),
            prediction=field(
                document, "pricePredictionData.pricePrediction", PREDICTION_SCHEMA
            ),
        )

    return bind(first_match(kind_conditions, "ignored"), build_metadata)


def _get_latest_complete_pages(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Join each polled search to the latest complete poll of each of its pages.

    A row with a null ``page`` represents the remaining replies of a pass, or a search with no replies.
    """
    page_cap = F.coalesce("max_pages", F.lit(DEFAULT_PAGE_CAP)).alias("cap")
    polled_searches = searches.filter(F.col("site").isin(*SITES)).select(
        "search_id", "nonstop_only", page_cap
    )
    page = F.when(F.col("poll.complete"), F.col("poll.page_number")).alias("page")
    latest_polls = replies.groupBy(
        "search_id", F.col("request_kind").alias("pass_name"), page
    ).agg(
        F.bool_or(F.col("kind") == "captcha").alias("challenged"),
        last_readable_value("poll").alias("poll"),
        last_readable_value(F.when(F.col("poll.complete"), F.col("body"))).alias(
            "body"
        ),
    )
    return polled_searches.join(latest_polls.hint("merge"), "search_id", "left")


def _is_within_cap() -> Column:
    return F.col("page").between(1, F.greatest("cap", F.lit(1)))


def _aggregate_pass_stats(
    name: str, scope_to_search: Callable[[Column], Column]
) -> Column:
    """Aggregate the replies received for one pass. The page cap bounds the size of the ``pages`` array."""
    in_pass = F.col("pass_name") == name
    page = F.col("page")
    return named_struct(
        pass_name=F.lit(name),
        challenged=scope_to_search(F.count_if(in_pass & F.col("challenged"))) > 0,
        first_page=scope_to_search(F.max(F.when(in_pass & (page == 1), F.col("poll")))),
        pages=F.sort_array(
            scope_to_search(F.collect_list(F.when(in_pass & _is_within_cap(), page)))
        ),
    )


def _evaluate_pass(tally: Column) -> Column:
    first_page = tally["first_page"]
    page_size = F.when(first_page["page_size"] != 0, first_page["page_size"]).otherwise(
        DEFAULT_PAGE_SIZE
    )
    pages_available = F.ceil(first_page["results_reported"] / page_size).cast("int")
    pages_wanted = F.greatest(F.least(pages_available, "cap"), F.lit(1))
    pages_fetched = F.least(
        F.size(F.filter(tally["pages"], lambda page, index: page == index + 1)),
        pages_wanted,
    )
    state_conditions = {
        "captcha": tally["challenged"],
        "timeout": first_page.isNull(),
        "truncated": pages_fetched < pages_wanted,
    }
    is_loaded = ~tally["challenged"] & first_page.isNotNull()
    return named_struct(
        pass_name=tally["pass_name"],
        state=first_match(state_conditions, "ok"),
        results_reported=F.when(is_loaded, first_page["results_reported"]),
        pages_available=F.when(is_loaded, pages_available),
        pages_wanted=F.when(is_loaded, pages_wanted),
        pages_fetched=F.when(is_loaded, pages_fetched),
    )


@cache
def _evaluate_required_passes() -> Column:
    """Evaluate a search's ``tallies`` for the main pass and, if the page cap truncated it, the nonstop pass."""

    def select_required(evaluated_passes: Column) -> Column:
        needs_nonstop_pass = ~F.col("nonstop_only") & (
            evaluated_passes[0]["pages_available"] > F.col("cap")
        )
        return F.when(needs_nonstop_pass, evaluated_passes).otherwise(
            F.slice(evaluated_passes, 1, 1)
        )

    return bind(F.transform("tallies", _evaluate_pass), select_required)


def passes(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return one row per polled search with an array of its evaluated ``passes``."""
    pass_stats = F.array(
        *(_aggregate_pass_stats(name, lambda aggregate: aggregate) for name in PASSES)
    )
    search_stats = (
        _get_latest_complete_pages(searches, replies)
        .groupBy("search_id", "nonstop_only", "cap")
        .agg(pass_stats.alias("tallies"))
    )
    return search_stats.select("search_id", _evaluate_required_passes().alias("passes"))


def build_page_plan(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the state and page counts (available, wanted, contiguously fetched) per polled search and pass."""
    return passes(searches, replies).select("search_id", F.inline("passes"))


def requests(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Build each pass's page requests, keyed by page number. Only page 1 is requested until it gives the page count."""
    page_numbers = F.sequence(F.lit(1), F.coalesce("pages_wanted", F.lit(1)))
    planned_pages = build_page_plan(searches, replies).withColumn(
        "page", F.explode(page_numbers)
    )
    return build_requests(planned_pages, F.col("pass_name"), F.col("page"))


@cache
def _resolve_legs() -> Column:
    """Resolve each leg in a page's ``legs`` map using the ``segments`` and ``airlines`` lookups."""

    def resolve_leg(_leg_id: Column, leg: Column) -> Column:
        segment_refs = coalesce_empty(leg["segments"])
        stops = F.greatest(F.size(segment_refs) - 1, F.lit(0))
        total_layover_minutes = total(
            F.array_compact(F.slice(segment_refs, 1, stops)["layover"]["duration"])
        )

        def build_summary(flights: Column) -> Column:
            first = first_item(flights)
            connections = adjacent_pairs(flights)
            airline = F.coalesce(
                F.col("airlines")[first["airline"]]["name"], first["airline"]
            )
            operating_carrier = first["operationalDisplay"]
            has_airport_change = F.exists(
                connections,
                lambda pair: pair["before"]["destination"] != pair["after"]["origin"],
            )
            return named_struct(
                airline=airline,
                operated_by=F.when(
                    ~operating_carrier.eqNullSafe(airline), operating_carrier
                ),
                depart=iso_time(leg["departure"]),
                arrive=iso_time(leg["arrival"]),
                from_airport=first["origin"],
                to_airport=last_item(flights)["destination"],
                stops=stops,
                duration_min=leg["duration"],
                layover_airports=join_with_commas(connections["before"]["destination"]),
                layover_min=F.when(total_layover_minutes != 0, total_layover_minutes),
                airport_change=F.when(
                    F.size(flights) > 0, has_airport_change.eqNullSafe(True)
                ),
                equipment=first["equipmentTypeName"],
            )

        return bind(
            F.transform(
                segment_refs, lambda segment_ref: F.col("segments")[segment_ref["id"]]
            ),
            build_summary,
        )

    return F.transform_values("legs", resolve_leg)


def _parse_bag_fee(bag: Column) -> Column:
    return F.when(bag["status"] == "INCLUDED", 0.0).when(
        bag["status"] == "FEE", bag["displayPrice"]["price"]
    )


@cache
def _resolve_core_options(with_legs: bool = False) -> Column:
    """Return the booking options of a page's ``core`` results with lookups resolved. Other result types are ads."""

    def extract_options(result: Column, result_pos: Column) -> Column:
        def resolve_option(option: Column, option_pos: Column) -> Column:
            provider_name = F.col("providers")[
                F.coalesce(option["providerCode"], F.lit(""))
            ]["displayName"]
            fields = {
                "result_pos": result_pos,
                "option_pos": option_pos,
                "option": option,
                "seller": provider_name,
            }
            if with_legs:
                fields["flown"] = F.transform(
                    option["legFarings"]["legId"], lambda leg_id: F.col("legs")[leg_id]
                )
            return named_struct(**fields)

        return F.when(
            result["type"] == "core",
            F.transform(result["bookingOptions"], resolve_option),
        )

    return F.flatten(F.array_compact(F.transform("results", extract_options)))


def _is_round_trip() -> Column:
    return F.size("option.legFarings").eqNullSafe(2)


@cache
def _build_option_columns() -> dict[str, Column]:
    """Build the booking option column expressions for rows produced by ``_resolve_core_options``."""
    carry_on_bag = F.col("option.fees.carryOnBagData")
    checked_bag = F.col("option.fees.checkedBagData")
    provider_code = F.coalesce("option.providerCode", F.lit(""))
    url = F.col("option.bookingUrl.url")
    cabins = F.flatten(F.array_compact("option.legFarings.segmentFarings"))[
        "cabinDisplay"
    ]

    def parse_flag(key: str) -> Column:
        # The site lists only the flags that are set, so a missing key is false but a missing flags object is unknown.
        return F.when(
            F.col("option.flags").isNotNull(),
            F.col(f"option.flags.{key}").eqNullSafe(True),
        )

    return {
        "booking_id": F.col("option.bookingId"),
        "outbound_leg_id": F.get("option.legFarings.legId", 0),
        "return_leg_id": F.get("option.legFarings.legId", 1),
        "provider_code": provider_code,
        "booking_provider": F.coalesce("seller", provider_code),
        "price": F.col("option.displayPrice.price"),
        "currency": F.coalesce("option.displayPrice.currency", F.lit("USD")),
        "cabin_class": join_with_commas(F.sort_array(F.array_distinct(cabins))),
        "carry_on_status": carry_on_bag["status"],
        "carry_on_fee": _parse_bag_fee(carry_on_bag),
        "checked_bag_status": checked_bag["status"],
        "checked_bag_fee": _parse_bag_fee(checked_bag),
        "second_checked_bag_fee": _parse_bag_fee(checked_bag["secondBag"]),
        "free_cancellation": parse_flag("isFreeCancellation"),
        "virtual_interline": parse_flag("hasVirtualInterline"),
        "self_transfer_protection": parse_flag("isSelfTransferProtection"),
        "booking_url": F.when(
            url.startswith("/"), F.concat(F.lit(HOST), url)
        ).otherwise(url),
    }


def _parse_distinct_responses(replies: DataFrame, fields_ddl: str) -> DataFrame:
    distinct_responses = (
        replies.filter("readable")
        .select("response_id", "search_id", "body")
        .dropDuplicates(["response_id"])
    )
    return parse_body(distinct_responses, f"struct<{fields_ddl}>")


def legs(replies: DataFrame) -> DataFrame:
    """Extract the legs from every readable response."""
    exploded_legs = F.explode(_resolve_legs()).alias("leg_id", "leg")
    resolved_legs = _parse_distinct_responses(replies, LEG_LOOKUP_FIELDS_DDL).select(
        "response_id", exploded_legs, "search_id"
    )
    return resolved_legs.select(
        "response_id", "leg_id", "search_id", *get_leg_fields("leg")
    )


def extract_booking_options(replies: DataFrame) -> DataFrame:
    """Extract the booking options from every readable response. Only ``round_trip`` options become offers."""
    key_columns = ["response_id", "result_pos", "option_pos", "search_id"]
    options = _parse_distinct_responses(replies, RESULT_FIELDS_DDL).select(
        "response_id", "search_id", F.inline(_resolve_core_options())
    )
    return options.withColumns(
        {**_build_option_columns(), "round_trip": _is_round_trip()}
    ).select(
        *key_columns,
        "booking_id",
        *LISTING_COLUMNS,
        "booking_provider",
        "price",
        "currency",
        *FARE_TERMS_COLUMNS,
        "booking_url",
        "round_trip",
    )


def _get_fetched_pages(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the contiguously fetched pages and price prediction of searches whose required passes all loaded."""
    search_window = Window.partitionBy("search_id")
    pass_stats = F.array(
        *(
            _aggregate_pass_stats(name, lambda aggregate: aggregate.over(search_window))
            for name in PASSES
        )
    )
    pages = _get_latest_complete_pages(searches, replies).filter(
        F.col("page").isNull() | _is_within_cap()
    )
    pages_with_passes = with_column_computed_once(
        pages.withColumn("tallies", pass_stats), "passes", _evaluate_required_passes()
    )
    pages_fetched = F.map_from_arrays("passes.pass_name", "passes.pages_fetched")[
        F.col("pass_name")
    ]
    is_valid_page = F.forall("passes.pages_fetched", F.isnotnull) & F.col(
        "page"
    ).between(1, pages_fetched)
    prediction = F.get("tallies", 0)["first_page"]["prediction"]
    return pages_with_passes.filter(is_valid_page).select(
        "search_id", "pass_name", "page", "body", prediction.alias("prediction")
    )


def offers(searches: DataFrame, replies: DataFrame) -> DataFrame:
    """Return each search's offers, deduplicated across pages and passes.

    Results shift between pages as they load, so each pass is deduplicated by booking ID. IDs differ across
    passes, and a provider may legitimately list identical offers, so the nonstop pass adds only the occurrences
    of an offer in excess of its count in the main pass. The page cap bounds the rows per search, so all windows
    reuse a single shuffle of whole pages by ``search_id``.
    """
    pages = parse_body(
        _get_fetched_pages(searches, replies),
        f"struct<{LEG_LOOKUP_FIELDS_DDL}, {RESULT_FIELDS_DDL}>",
    )
    options = with_column_computed_once(pages, "legs", _resolve_legs()).select(
        "search_id",
        "pass_name",
        "page",
        "prediction",
        F.inline(_resolve_core_options(with_legs=True)),
    )
    order_columns = ["page", "result_pos", "option_pos"]
    booking_window = Window.partitionBy("search_id", "pass_name", "booking_id").orderBy(
        *order_columns
    )
    offer_window = Window.partitionBy("search_id", *LISTING_COLUMNS, "price").orderBy(
        *order_columns
    )
    unbounded_offer_window = offer_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_main_pass = F.col("pass_name") == "main"
    return (
        options.filter(_is_round_trip())
        .withColumns(_build_option_columns())
        .withColumn("sighting", F.row_number().over(booking_window))
        .filter(F.col("booking_id").isNull() | (F.col("sighting") == 1))
        .withColumn(
            "surplus",
            F.count_if(~is_main_pass).over(offer_window)
            > F.count_if(is_main_pass).over(unbounded_offer_window),
        )
        .filter(is_main_pass | F.col("surplus"))
        .withColumns({"outbound": F.get("flown", 0), "return": F.get("flown", 1)})
        .select(
            "search_id",
            "pass_name",
            *SALE_COLUMNS,
            *flatten_legs(),
            *FARE_TERMS_COLUMNS,
            F.col("prediction.prediction").alias("price_prediction"),
            F.col("prediction.priceChange.price").alias("price_prediction_change"),
            F.col("prediction.daysHorizon").alias("price_prediction_days"),
            "booking_url",
        )
    )
