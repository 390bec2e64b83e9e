"""Tests for each site's parsing rules, using synthetic responses and hand-written expected offers."""

from datetime import date, datetime

import pytest

from farelake.plans import offers
from tests.builders import make_response, make_search, write_tables

OUT, BACK = ("AAA", "BBB"), ("BBB", "AAA")


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a query runner for one search that duplicates every response and adds a truncated and an orphan one."""

    def run_query(
        query, columns: str, search_fields: dict, *response_specs: dict, **tables
    ) -> list[tuple]:
        responses = [
            make_response(i, 1, **spec) for i, spec in enumerate(response_specs)
        ]
        invalid_responses = [
            make_response(90, 1, '{"cut": [', request_kind="returns"),
            make_response(91, 404, response_specs[0]["body"]),
        ]
        capture_dir = write_tables(
            tmp_path,
            searches=[make_search(1, **search_fields)],
            responses=responses * 2 + invalid_responses,
            **tables
        )
        return sorted(
            map(tuple, query(spark, capture_dir).select(*columns.split()).collect()),
            key=lambda row: row[0],
        )

    return run_query


def test_polled_offers_are_deduplicated_across_pages_and_passes(rows_of):
    def make_page(
        page_number: int,
        filtered_count: int,
        *options: tuple,
        status: str = "complete",
        **response_fields
    ) -> dict:
        booking_options = [
            {
                "bookingId": booking_id,
                "displayPrice": {"price": price},
                "legFarings": [{"legId": "x"}, {"legId": "gone"}],
            }
            for booking_id, price in options
        ]
        body = {
            "status": status,
            "pageNumber": page_number,
            "filteredCount": filtered_count,
            "results": [
                {"type": result_type, "bookingOptions": booking_options}
                for result_type in ("core", "advert")
            ],
            "legs": {"x": {"segments": [{"id": "s"}]}},
            "segments": {"s": {"airline": "XA"}},
        }
        return {"body": body, **response_fields}

    assert rows_of(
        offers.offers_polled,
        "price pass_name outbound_airline return_stops",
        {"site": "polled", "max_pages": 2},
        make_page(1, 500, ("a", 10), (None, 20)),
        make_page(2, 500, ("a", 11), (None, 20)),
        make_page(2, 500, ("b", 1), status="loading"),
        make_page(3, 500, ("c", 2)),
        make_page(1, 3, ("d", 20), ("e", 20), ("f", 30), request_kind="nonstop"),
    ) == [
        (10, "main", "XA", None),
        (20, "main", "XA", None),
        (20, "main", "XA", None),
        (30, "nonstop", "XA", None),
    ]


def test_leg_summary_is_derived_from_flights_unless_values_are_explicit(rows_of):
    flights = [
        {
            "arrival_airport": "HUB",
            "arrival_datetime": "2026-04-03T10:00+09:00",
            "duration": 60,
        },
        {
            "departure_airport": "HUC",
            "departure_datetime": "2026-04-03T11:30:00Z",
            "duration": 100,
        },
    ]
    explicit_leg = {
        "legs": flights,
        "duration": 300,
        "layovers": [{"airport": "ELS", "duration": 45}],
    }
    assert rows_of(
        offers.leg_summaries,
        "leg_pos stops duration_min layover_airports layover_min airport_change",
        {"site": "combo"},
        {
            "body": [
                [
                    {"legs": flights},
                    explicit_leg,
                    {"legs": flights, "stops": 0},
                    {"legs": "none"},
                ]
            ]
        },
    ) == [
        (0, 1, 250, "HUB", 90, True),
        (1, 1, 300, "ELS", 45, True),
        (2, 0, 250, None, None, None),
        (3, None, None, None, None, None),
    ]


def test_relay_joins_returns_only_to_cheapest_outbound_with_numeric_price(rows_of):
    outbounds = [
        {"price": price, "departure_token": token}
        for token, price in {"a": "1", "b": 80, "c": 80}.items()
    ]
    assert rows_of(
        offers.offers_relay,
        "return_pos price",
        {"site": "relay2"},
        {"body": {"other_flights": outbounds}},
        {
            "body": {"best_flights": [{"price": 95}, {}]},
            "request_kind": "returns",
            "request_key": "b",
        },
        {
            "body": {"best_flights": [{"price": 5}]},
            "request_kind": "returns",
            "request_key": "c",
        },
    ) == [(0, 95), (1, 80)]


def test_oneway_pairs_flights_with_cheapest_opposite_leg_and_prefers_cheaper_round_trip(
    rows_of,
):
    def make_flight(origin: str, destination: str, **extra_fields) -> dict:
        return {
            "segments": [
                {"departure": {"airport": origin}, "arrival": {"airport": destination}}
            ],
            **extra_fields,
        }

    def make_itineraries(**prices_in_cents: int) -> list[dict]:
        return [
            {"flight": key, "one_way_price": price, "min_round_trip_price": 15000}
            for key, price in prices_in_cents.items()
        ]

    flights = {
        "o1": make_flight(*OUT),
        "o2": make_flight(*OUT),
        "i1": make_flight(*BACK),
        "i2": make_flight(*BACK),
    }
    flights |= {
        "beyond": make_flight("AAA", "CCC"),
        "hidden": make_flight(*OUT, count=0),
    }
    one_ways = {
        "outbound": make_itineraries(o1=8950, o2=9900, beyond=1, hidden=1),
        "inbound": make_itineraries(i1=7000, i2=12000),
    }
    round_trips = {
        "outbound": [
            {"flight": "o2", "inbound": [{"flight": "i1", "round_trip_price": 15000}]}
        ]
    }
    assert rows_of(
        offers.offers_oneway,
        "price outbound_key return_key ticket",
        {"site": "oneway"},
        {"body": {"itineraries": one_ways, "flights": flights}},
        {
            "body": {"itineraries": round_trips, "flights": flights},
            "request_kind": "returns",
            "request_key": "o2",
        },
    ) == [
        (150, "o2", "i1", True),
        (159.5, "o1", "i1", False),
        (209.5, "o1", "i2", False),
    ]


def test_entity_keeps_min_undiscounted_usd_price_for_searched_airports(rows_of):
    def make_itinerary(
        outbound_id: str,
        amount: float,
        fee_type: str = "MEMBER_PRICE_POLICY_UNDISCOUNTED",
    ) -> dict:
        legs = [{"segmentId": outbound_id}, {"segmentId": "back"}]
        return {"fees": [{"type": fee_type, "price": {"amount": amount}}], "legs": legs}

    routes = {"out": OUT, "back": BACK, "nearby": ("AAB", "BBB")}
    search_result = {
        "itineraries": [
            make_itinerary("out", 200),
            make_itinerary("out", 190),
            make_itinerary("out", 9, "CLUB"),
            make_itinerary("nearby", 8),
        ],
        "segments": [
            {"id": route_id, "segment": {"sections": [route_id]}} for route_id in routes
        ],
        "sections": [
            {
                "id": route_id,
                "section": {"departureId": origin, "destinationId": destination},
            }
            for route_id, (origin, destination) in routes.items()
        ],
        "locations": [
            {"id": code, "location": {"iata": code}} for code in ("AAA", "AAB", "BBB")
        ],
    }
    rates = {date(2026, 2, 27): 1.1, date(2026, 3, 2): None, date(2026, 3, 3): 2.0}
    assert rows_of(
        offers.offers_entity,
        "price currency outbound_from",
        {"site": "entity"},
        {"body": {"data": {"searchItinerary": search_result}}},
        {"body": {"data": {"searchItinerary": {"itineraries": []}}}},
        fx_rates=[
            {"rate_date": day, "usd_per_eur": rate} for day, rate in rates.items()
        ],
    ) == [(209, "USD", "AAA")]


def test_rowset_reads_field_aliases_and_adds_nonstops_only_when_missing(rows_of):
    legs = [
        {
            "airline": "",
            "carrier": "Example Air",
            "origin": {"iata": "aaa"},
            "duration": "95",
        }
    ]
    main_body = [
        {"type": "notice", "price": 1},
        {
            "stops": 1,
            "price": 2,
            "legs": legs,
            "returnOptions": [{"roundTripPrice": 300}, {"totalPrice": "3"}],
        },
        {"stops": 1, "price": 4, "legs": [{"to": "CCC"}]},
    ]
    assert rows_of(
        offers.offers_rowset,
        "price outbound_airline outbound_from outbound_duration_min",
        {"site": "rowset"},
        {"body": main_body},
        {"body": [{"stops": 0, "price": 400}], "request_kind": "nonstop"},
    ) == [(300, "Example Air", "AAA", 95), (400, None, None, None)]


@pytest.mark.parametrize("other_pair", [[], {"error": "try later"}])
def test_flat_parses_text_dates_across_year_boundary_and_requires_all_airport_pairs(
    rows_of, other_pair
):
    item = {
        "total_price_as_number": 640,
        "departure_flight_arrival_description": "Lands 7:05PM on Fri, Jan 1 (local)",
        "departure_flight_duration": " 13 hr 5 min",
    }
    rows = rows_of(
        offers.offers_flat,
        "price outbound_arrive outbound_duration_min return_to",
        {"site": "flat", "depart_date": date(2026, 12, 30)},
        {"body": [item, {}], "request_key": "AAX-BBB"},
        {"body": other_pair, "request_key": "AAY-BBB"},
    )
    assert rows == (
        [] if other_pair else [(640, datetime(2027, 1, 1, 19, 5), 785, "AAX")]
    )
