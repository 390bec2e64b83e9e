"""Reference models that compute offers one search at a time."""

import re
from collections import Counter
from datetime import datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from itertools import pairwise
from math import ceil

from tests.models.values import (
    INVALID_JSON,
    ROUTE_DAY_KEY,
    at,
    attempt,
    blank_to_none,
    coalesce,
    group_by,
    is_number,
    join_non_empty,
    min_non_null,
    get_list,
    parse_local_time,
    utc_to_new_york,
    try_parse_json,
    aggregate_route_day,
    parse_window_offsets,
)

DIRECT_SITES = ("polled", "oneway", "entity", "combo")
METERED_SITES = ("relay1", "relay2", "rowset", "flat")


class Search:
    """A search and its responses, deduplicated and sorted by response_id (arrival order)."""

    def __init__(self, row, responses, airports_by_metro, fx_rates):
        self.__dict__.update(row)
        self.snapshot_datetime = utc_to_new_york(self.finished_at)
        self.snapshot_date = self.pinned_date or self.snapshot_datetime.date()
        self.route_day = tuple(getattr(self, name) for name in ROUTE_DAY_KEY)
        self.home, self.away = (
            [entry["airport"] for entry in airports_by_metro[code,]] or [code]
            for code in (self.origin, self.destination)
        )
        self.rate = max(
            (rate for rate in fx_rates if rate[0] <= self.snapshot_date),
            default=(None, None),
        )[1]
        responses_by_id = {response["response_id"]: response for response in responses}
        self.responses = [
            {
                **response,
                "json": (
                    try_parse_json(response["body"])
                    if response["http_status"] == 200
                    else INVALID_JSON
                ),
            }
            for _, response in sorted(responses_by_id.items())
        ]
        self.readable = [
            response
            for response in self.responses
            if response["json"] is not INVALID_JSON
        ]

    def answer(self, kind, key=None):
        bodies = [
            response["json"]
            for response in self.readable
            if (response["request_kind"], response["request_key"]) == (kind, key)
        ]
        return bodies[-1] if bodies else INVALID_JSON

    def main_answers(self):
        keys = {
            response["request_key"]
            for response in self.responses
            if response["request_kind"] == "main"
        }
        return {key: self.answer("main", key) for key in keys}

    def allows(self, direction, stops, depart, arrive):
        midnight = datetime.combine(
            self.depart_date if direction == "outbound" else self.return_date, time()
        )
        for name, timestamp in (
            (f"{direction}_takeoff", depart),
            (f"{direction}_landing", arrive),
        ):
            window = parse_window_offsets(name, getattr(self, name))
            if window and (
                timestamp is None or not window[0] <= timestamp - midnight <= window[1]
            ):
                return False
        return not (self.nonstop_only and stops)


@cache
def all_searches(tables):
    responses = group_by(tables["responses"], "search_id")
    airports_by_metro = group_by(tables["metro_airports"], "metro")
    fx_rates = [
        (row["rate_date"], row["usd_per_eur"])
        for row in tables["fx_rates"]
        if row["usd_per_eur"]
    ]
    return [
        Search(row, responses[row["search_id"],], airports_by_metro, fx_rates)
        for row in tables["searches"]
    ]


def make_search_model(build_rows, *sites):
    def model(tables):
        searches = [
            search
            for search in all_searches(tables)
            if not sites or search.site in sites
        ]
        return [
            {"search_id": search.search_id, **row}
            for search in searches
            for row in build_rows(search)
        ]

    return model


def build_offer(outbound, back, **columns):
    for direction, leg in (("outbound", outbound), ("return", back)):
        columns |= {
            f"{direction}_{name.removesuffix('_airport')}": value
            for name, value in leg.items()
        }
    cabins = outbound.get("cabins", []) + back.get("cabins", [])
    return {
        "currency": "USD",
        "booking_provider": "",
        "cabin_class": join_non_empty(dict.fromkeys(cabins)),
        **columns,
    }


def build_leg(flights, layovers=(), **overrides):
    """Derive a leg from its flights, then apply non-empty overrides. Layovers are (airport, minutes) tuples."""
    leg = {"cabins": [flight.get("cabin") for flight in flights]}
    if flights:
        leg |= {
            name: flights[0].get(name)
            for name in (
                "airline",
                "operated_by",
                "equipment",
                "depart",
                "from_airport",
            )
        }
        leg |= {
            "arrive": flights[-1]["arrive"],
            "to_airport": flights[-1]["to_airport"],
            "stops": len(flights) - 1,
        }
    if len(flights) > 1:
        arrivals, departures = flights[:-1], flights[1:]
        leg["layover_airports"] = join_non_empty(
            flight["to_airport"] for flight in arrivals
        )
        leg["airport_change"] = [flight["to_airport"] for flight in arrivals] != [
            flight["from_airport"] for flight in departures
        ]
        if all(flight["arrive"] for flight in arrivals) and all(
            flight["depart"] for flight in departures
        ):
            leg["layover_min"] = sum(
                (b["depart"] - a["arrive"]) // timedelta(minutes=1)
                for a, b in pairwise(flights)
            )
    if layovers:
        airports, layover_minutes = zip(*layovers)
        overrides |= {
            "layover_airports": join_non_empty(airports),
            "layover_min": attempt(sum, layover_minutes),
        }
    leg |= {name: value for name, value in overrides.items() if value not in (None, "")}
    flight_minutes = [flight["minutes"] for flight in flights]
    if flight_minutes and all(flight_minutes):
        leg.setdefault("duration_min", sum(flight_minutes) + leg.get("layover_min", 0))
    if not leg.get("stops"):
        leg |= dict.fromkeys(("layover_airports", "layover_min", "airport_change"))
    return leg


def classify_response(site, response):
    status = response["http_status"]
    body = response["json"]
    if site not in DIRECT_SITES + METERED_SITES:
        return "unknown_site"
    if status != 200:
        metered_errors = {
            401: "key_rejected",
            402: "quota",
            403: "key_rejected",
            429: "quota",
        }
        errors_by_status = (
            metered_errors
            if site in METERED_SITES
            else {403: "blocked", 429: "blocked"}
        )
        return (
            "timeout" if status is None else errors_by_status.get(status, "http_error")
        )
    if body is INVALID_JSON:
        return (
            "captcha" if "captcha" in (response["body"] or "").lower() else "unreadable"
        )
    if site != "polled":
        return "data"
    if at(body, "captchaRedirectUrl") is not None:
        return "captcha"
    if type(at(body, "pageNumber")) is int:
        return "page"
    return (
        "empty_page"
        if at(body, "filteredCount") == 0 and not get_list(body, "results")
        else "ignored"
    )


def classified(search):
    for response in search.responses:
        row = {
            **response,
            "site": search.site,
            "kind": classify_response(search.site, response),
        }
        if row["kind"] in ("page", "empty_page"):
            row["page_number"] = (
                response["json"]["pageNumber"] if row["kind"] == "page" else 1
            )
            row["complete"] = at(response["json"], "status") == "complete"
        yield row


def classify_responses(tables):
    rows = {
        row["response_id"]: {**row, "kind": "orphan"} for row in tables["responses"]
    }
    return list(
        (
            rows
            | {row["response_id"]: row for row in make_search_model(classified)(tables)}
        ).values()
    )


def polled_passes(search):
    max_pages = coalesce(search.max_pages, 20)
    for pass_name in ("main", "nonstop"):
        polls = [row for row in classified(search) if row["request_kind"] == pass_name]
        pages = {
            row["page_number"]: row["json"] for row in polls if row.get("complete")
        }
        has_captcha = any(row["kind"] == "captcha" for row in polls)
        if has_captcha or 1 not in pages:
            yield {
                "pass_name": pass_name,
                "state": "captcha" if has_captcha else "timeout",
            }
            return
        results_reported = at(pages[1], "filteredCount") or 0
        pages_available = ceil(results_reported / (at(pages[1], "pageSize") or 50))
        target_page_count = max(1, min(pages_available, max_pages))
        fetched_pages = []
        while (
            len(fetched_pages) < target_page_count and len(fetched_pages) + 1 in pages
        ):
            fetched_pages.append(pages[len(fetched_pages) + 1])
        yield {
            "pass_name": pass_name,
            "state": "ok" if len(fetched_pages) == target_page_count else "truncated",
            "results_reported": results_reported,
            "pages_available": pages_available,
            "pages_wanted": target_page_count,
            "pages_fetched": len(fetched_pages),
            "pages": fetched_pages,
        }
        if search.nonstop_only or pages_available <= max_pages:
            return


def extract_page_legs(page):
    legs = {}
    for leg_id, raw_leg in (
        page["legs"].items() if isinstance(at(page, "legs"), dict) else ()
    ):
        segment_refs = get_list(raw_leg, "segments")
        flights = [at(page, "segments", at(ref, "id")) for ref in segment_refs]
        leg = legs[leg_id] = {
            "depart": parse_local_time(at(raw_leg, "departure")),
            "arrive": parse_local_time(at(raw_leg, "arrival")),
            "duration_min": at(raw_leg, "duration"),
            "stops": max(len(flights) - 1, 0),
        }
        if flights:
            origins, destinations = (
                [at(flight, key) for flight in flights]
                for key in ("origin", "destination")
            )
            airline_code = at(flights[0], "airline")
            operator = at(flights[0], "operationalDisplay")
            leg["airline"] = coalesce(
                at(page, "airlines", airline_code, "name"), airline_code
            )
            leg["operated_by"] = None if operator == leg["airline"] else operator
            leg["from_airport"], leg["to_airport"] = origins[0], destinations[-1]
            leg["equipment"] = at(flights[0], "equipmentTypeName")
            leg["layover_airports"] = join_non_empty(destinations[:-1])
            leg["layover_min"] = (
                sum(at(ref, "layover", "duration") or 0 for ref in segment_refs[:-1])
                or None
            )
            leg["airport_change"] = any(
                None not in pair and len(set(pair)) == 2
                for pair in zip(destinations, origins[1:])
            )
    return legs


def iter_booking_options(page):
    def get_bag_fee(bag):
        return {"INCLUDED": 0.0, "FEE": at(bag, "displayPrice", "price")}.get(
            at(bag, "status")
        )

    def get_flag(option, key):
        return (
            bool(at(option, "flags", key))
            if isinstance(at(option, "flags"), dict)
            else None
        )

    for result_pos, result in enumerate(get_list(page, "results")):
        for option_pos, option in enumerate(get_list(result, "bookingOptions")):
            farings = get_list(option, "legFarings")
            if at(result, "type") != "core" or len(farings) != 2:
                continue
            provider_code = coalesce(at(option, "providerCode"), "")
            url = at(option, "bookingUrl", "url")
            carry_on_bag = at(option, "fees", "carryOnBagData")
            checked_bag = at(option, "fees", "checkedBagData")
            cabins = {
                at(segment, "cabinDisplay") or ""
                for faring in farings
                for segment in get_list(faring, "segmentFarings")
            }
            yield {
                "result_pos": result_pos,
                "option_pos": option_pos,
                "booking_id": at(option, "bookingId"),
                "outbound_leg_id": at(farings[0], "legId"),
                "return_leg_id": at(farings[1], "legId"),
                "provider_code": provider_code,
                "booking_provider": coalesce(
                    at(page, "providers", provider_code, "displayName"), provider_code
                ),
                "price": at(option, "displayPrice", "price"),
                "currency": coalesce(at(option, "displayPrice", "currency"), "USD"),
                "cabin_class": join_non_empty(sorted(cabins)),
                "carry_on_status": at(carry_on_bag, "status"),
                "carry_on_fee": get_bag_fee(carry_on_bag),
                "checked_bag_status": at(checked_bag, "status"),
                "checked_bag_fee": get_bag_fee(checked_bag),
                "second_checked_bag_fee": get_bag_fee(at(checked_bag, "secondBag")),
                "free_cancellation": get_flag(option, "isFreeCancellation"),
                "virtual_interline": get_flag(option, "hasVirtualInterline"),
                "self_transfer_protection": get_flag(
                    option, "isSelfTransferProtection"
                ),
                "booking_url": url
                and ("https://polled.example" + url if url[0] == "/" else url),
            }


def polled_legs(search):
    for response in search.readable:
        for leg_id, leg in extract_page_legs(response["json"]).items():
            yield {"response_id": response["response_id"], "leg_id": leg_id, **leg}


def polled_booking_options(search):
    return [
        {"response_id": response["response_id"], **option}
        for response in search.readable
        for option in iter_booking_options(response["json"])
    ]


def polled_offers(search):
    passes = list(polled_passes(search))
    if not all("pages" in search_pass for search_pass in passes):
        return
    prediction = at(passes[0]["pages"][0], "pricePredictionData", "pricePrediction")
    offer_counts = Counter()
    for search_pass in passes:
        pass_name = search_pass["pass_name"]
        seen_booking_ids = set()
        for page in search_pass["pages"]:
            legs = extract_page_legs(page)
            for option in iter_booking_options(page):
                if (
                    option["booking_id"] is not None
                    and option["booking_id"] in seen_booking_ids
                ):
                    continue
                seen_booking_ids.add(option["booking_id"])
                dedup_key = tuple(
                    option[key]
                    for key in (
                        "outbound_leg_id",
                        "return_leg_id",
                        "provider_code",
                        "price",
                    )
                )
                offer_counts[pass_name, dedup_key] += 1
                if (
                    pass_name == "main"
                    or offer_counts[pass_name, dedup_key]
                    > offer_counts["main", dedup_key]
                ):
                    yield build_offer(
                        legs.get(dedup_key[0], {}),
                        legs.get(dedup_key[1], {}),
                        pass_name=pass_name,
                        price_prediction=at(prediction, "prediction"),
                        price_prediction_change=at(prediction, "priceChange", "price"),
                        price_prediction_days=at(prediction, "daysHorizon"),
                        **option,
                    )


def null_if_equal(value, other):
    return None if value == other else value


def combo_leg(given):
    flights = [
        {
            "airline": at(flight, "airline"),
            "operated_by": null_if_equal(
                at(flight, "operating_airline"), at(flight, "airline")
            ),
            "from_airport": at(flight, "departure_airport"),
            "to_airport": at(flight, "arrival_airport"),
            "depart": parse_local_time(at(flight, "departure_datetime")),
            "arrive": parse_local_time(at(flight, "arrival_datetime")),
            "minutes": at(flight, "duration"),
            "equipment": at(flight, "aircraft"),
        }
        for flight in get_list(given, "legs")
    ]
    layovers = [
        (at(layover, "airport"), at(layover, "duration"))
        for layover in get_list(given, "layovers")
    ]
    return build_leg(
        flights, layovers, stops=at(given, "stops"), duration_min=at(given, "duration")
    )


def combo_legs(search):
    for combo_pos, combo in enumerate(get_list(search.answer("main"))):
        for leg_pos, leg in enumerate(get_list(combo)):
            yield {"combo_pos": combo_pos, "leg_pos": leg_pos, **combo_leg(leg)}


def combo_offers(search):
    for combo_pos, combo in enumerate(get_list(search.answer("main"))):
        if (
            len(get_list(combo)) == 2
            and (price := coalesce(at(combo[1], "price"), at(combo[0], "price")))
            is not None
        ):
            yield build_offer(
                *map(combo_leg, combo),
                combo_pos=combo_pos,
                price=price,
                currency=at(combo[0], "currency") or "USD",
            )


def get_relay_items(body):
    return get_list(body, "best_flights") + get_list(body, "other_flights")


def get_relay_price(item):
    return at(item, "price") if is_number(at(item, "price")) else None


def get_cheapest_relay_outbound(search):
    return min(
        get_relay_items(search.answer("main")),
        key=lambda item: coalesce(get_relay_price(item), float("inf")),
        default=None,
    )


def relay_offers(search):
    def parse_timestamp(airport):
        text = " ".join(
            part for part in (at(airport, "date"), at(airport, "time")) if part
        )
        return attempt(
            datetime.strptime,
            text,
            "%Y-%m-%d %I:%M %p" if text.endswith("M") else "%Y-%m-%d %H:%M",
        )

    def parse_leg(item):
        flights = [
            {
                "airline": at(flight, "airline"),
                "from_airport": at(flight, "departure_airport", "id"),
                "to_airport": at(flight, "arrival_airport", "id"),
                "depart": parse_timestamp(at(flight, "departure_airport")),
                "arrive": parse_timestamp(at(flight, "arrival_airport")),
                "minutes": at(flight, "duration"),
                "equipment": at(flight, "airplane"),
                "cabin": at(flight, "travel_class"),
            }
            for flight in get_list(item, "flights")
        ]
        layovers = [
            (at(layover, "id"), at(layover, "duration"))
            for layover in get_list(item, "layovers")
        ]
        return build_leg(flights, layovers, duration_min=at(item, "total_duration"))

    main_body = search.answer("main")
    outbound = get_cheapest_relay_outbound(search)
    token = at(outbound, "departure_token")
    for position, inbound in enumerate(
        get_relay_items(search.answer("returns", token)) if token is not None else ()
    ):
        if (
            total_price := coalesce(get_relay_price(inbound), get_relay_price(outbound))
        ) is not None:
            price_level = at(main_body, "price_insights", "price_level")
            yield build_offer(
                parse_leg(outbound),
                parse_leg(inbound),
                return_pos=position,
                price=total_price,
                price_prediction=price_level,
            )


def build_oneway_leg(search, body, flight_key, direction):
    main_body = search.answer("main")
    route_airports = [
        get_list(main_body, "info", "from", "airports") or search.home,
        get_list(main_body, "info", "to", "airports") or search.away,
    ]
    origins, destinations = (
        route_airports if direction == "outbound" else reversed(route_airports)
    )
    flights = [
        {
            "airline": coalesce(
                at(body, "airlines", at(segment, "airline"), "name"),
                at(segment, "airline"),
            ),
            "from_airport": at(segment, "departure", "airport"),
            "to_airport": at(segment, "arrival", "airport"),
            "depart": parse_local_time(at(segment, "departure", "time")),
            "arrive": parse_local_time(at(segment, "arrival", "time")),
            "minutes": (at(segment, "duration") or 0) // 60,
        }
        for segment in get_list(body, "flights", flight_key, "segments")
    ]
    leg = build_leg(flights)
    is_valid = (
        flights
        and coalesce(at(body, "flights", flight_key, "count"), len(flights))
        >= len(flights)
        and leg["from_airport"] in set(origins) - {None}
        and leg["to_airport"] in set(destinations) - {None}
        and search.allows(
            direction.replace("inbound", "return"),
            leg["stops"],
            leg["depart"],
            leg["arrive"],
        )
    )
    return leg if is_valid else None


def extract_oneway_flights(search, direction):
    main_body = search.answer("main")
    options_by_key = {}
    for position, entry in enumerate(get_list(main_body, "itineraries", direction)):
        flight_key = at(entry, "flight")
        prices = (at(entry, "one_way_price"), at(entry, "min_round_trip_price"))
        if prices != (None, None) and (
            leg := build_oneway_leg(search, main_body, flight_key, direction)
        ):
            option = options_by_key.setdefault(
                flight_key, {"flight_key": flight_key, "position": position, "leg": leg}
            )
            option["single"] = min_non_null([option.get("single"), prices[0]])
            option["ticket"] = min_non_null([option.get("ticket"), prices[1]])
    return list(options_by_key.values())


def cents_to_dollars(cents):
    return None if cents is None else cents / 100


def oneway_options(search):
    for direction in ("outbound", "inbound"):
        for option in extract_oneway_flights(search, direction):
            yield {
                **option,
                **option["leg"],
                "direction": direction,
                "one_way": cents_to_dollars(option["single"]),
                "round_trip": cents_to_dollars(option["ticket"]),
            }


def oneway_candidates(search):
    min_inbound_cents = min_non_null(
        option["single"] for option in extract_oneway_flights(search, "inbound")
    )
    round_trip_options = [
        option
        for option in extract_oneway_flights(search, "outbound")
        if option["ticket"] is not None
    ]
    rank = 0
    for option in sorted(
        round_trip_options,
        key=lambda option: (option["ticket"], coalesce(option["single"], float("inf"))),
    ):
        two_one_ways_cents = attempt(sum, (option["single"], min_inbound_cents))
        if rank < 3 and (
            two_one_ways_cents is None or option["ticket"] + 100 < two_one_ways_cents
        ):
            rank += 1
            yield {
                **option,
                "candidate_rank": rank,
                "round_trip": cents_to_dollars(option["ticket"]),
                "two_one_ways": cents_to_dollars(two_one_ways_cents),
            }


def oneway_offers(search):
    outbound_options, inbound_options = (
        sorted(
            (
                option
                for option in extract_oneway_flights(search, direction)
                if option["single"] is not None
            ),
            key=lambda option: option["single"],
        )
        for direction in ("outbound", "inbound")
    )
    pairings = [
        (
            outbound["single"] + inbound["single"],
            False,
            outbound["flight_key"],
            inbound["flight_key"],
            outbound["leg"],
            inbound["leg"],
        )
        for outbound in outbound_options
        for inbound in inbound_options
        if outbound is outbound_options[0] or inbound is inbound_options[0]
    ]
    for outbound in oneway_candidates(search):
        body = search.answer("returns", outbound["flight_key"])
        for entry in get_list(body, "itineraries", "outbound"):
            for inbound in (
                get_list(entry, "inbound")
                if at(entry, "flight") == outbound["flight_key"]
                else ()
            ):
                flight_key = at(inbound, "flight")
                cents = at(inbound, "round_trip_price")
                if cents is not None and (
                    leg := build_oneway_leg(search, body, flight_key, "inbound")
                ):
                    pairings.append(
                        (
                            cents,
                            True,
                            outbound["flight_key"],
                            flight_key,
                            outbound["leg"],
                            leg,
                        )
                    )
    cheapest_pairings = {
        pairing[2:4]: pairing
        for pairing in sorted(pairings, key=lambda pairing: pairing[:2], reverse=True)
    }
    for (
        cents,
        is_round_trip_ticket,
        outbound_key,
        return_key,
        outbound_leg,
        return_leg,
    ) in cheapest_pairings.values():
        yield build_offer(
            outbound_leg,
            return_leg,
            outbound_key=outbound_key,
            return_key=return_key,
            ticket=is_round_trip_ticket,
            price=cents / 100,
        )


def entity_offers(search):
    results = [
        at(response["json"], "data", "searchItinerary") for response in search.readable
    ]
    result = max(
        results,
        key=lambda candidate: len(get_list(candidate, "itineraries")),
        default=None,
    )
    cabin_names = {
        "TOURIST": "Economy",
        "PREMIUM_ECONOMY": "Premium Economy",
        "BUSINESS": "Business",
        "FIRST": "First",
    }

    def find_entity(kind, entity_id):
        matches = [
            at(entry, kind)
            for entry in get_list(result, f"{kind}s")
            if entity_id is not None and at(entry, "id") == entity_id
        ]
        return matches[0] if matches and isinstance(matches[0], dict) else None

    def get_carrier_name(code):
        return coalesce(at(find_entity("carrier", code), "name"), code)

    def parse_leg(segment, origins, destinations):
        sections = [
            find_entity("section", section_id)
            for section_id in get_list(segment, "sections")
        ]
        flights = [
            {
                "airline": get_carrier_name(at(section, "carrierId")),
                "operated_by": get_carrier_name(
                    null_if_equal(
                        at(section, "operatingCarrierId"), at(section, "carrierId")
                    )
                ),
                "from_airport": at(
                    find_entity("location", at(section, "departureId")), "iata"
                ),
                "to_airport": at(
                    find_entity("location", at(section, "destinationId")), "iata"
                ),
                "depart": parse_local_time(at(section, "departureDate")),
                "arrive": parse_local_time(at(section, "arrivalDate")),
                "minutes": at(section, "duration"),
                "equipment": at(section, "vehicleModel"),
                "cabin": cabin_names.get(
                    at(section, "cabinClass"), at(section, "cabinClass")
                ),
            }
            for section in sections
        ]
        leg = build_leg(flights, duration_min=at(segment, "duration"))
        is_valid = (
            None not in sections
            and leg.get("from_airport") in origins
            and leg.get("to_airport") in destinations
        )
        return leg if is_valid else None

    offers = []
    for itinerary in get_list(result, "itineraries"):
        segment_ids = [
            at(raw_leg, "segmentId") for raw_leg in get_list(itinerary, "legs")
        ]
        prices = [
            fee["price"]
            for fee in get_list(itinerary, "fees")
            if at(fee, "type") == "MEMBER_PRICE_POLICY_UNDISCOUNTED"
            and at(fee, "price", "amount") is not None
        ]
        if len(segment_ids) != 2 or not prices:
            continue
        segments = [find_entity("segment", segment_id) for segment_id in segment_ids]
        legs = parse_leg(segments[0], search.home, search.away), parse_leg(
            segments[1], search.away, search.home
        )
        fare = {
            "price": prices[0]["amount"],
            "currency": coalesce(at(prices[0], "currency"), "EUR"),
            "carry_on_status": "UNKNOWN",
        }
        if fare["currency"] == "EUR" and search.rate:
            unrounded_usd = Decimal(str(fare["price"])) * Decimal(str(search.rate))
            fare |= {
                "price": float(unrounded_usd.quantize(Decimal("0.01"), ROUND_HALF_UP)),
                "currency": "USD",
            }
        if all(
            at(segment, "baggageCondition") == "CABIN_INCLUDED" for segment in segments
        ):
            fare |= {"carry_on_status": "INCLUDED", "carry_on_fee": 0.0}
        if all(legs):
            offers.append(
                build_offer(
                    *legs,
                    outbound_key=segment_ids[0],
                    return_key=segment_ids[1],
                    booking_provider="Entity",
                    **fare,
                )
            )
    return [
        min(group, key=lambda offer: offer["price"])
        for group in group_by(offers, "outbound_key", "return_key").values()
    ]


def filter_flight_rows(body):
    return [
        row
        for row in get_list(body)
        if isinstance(row, dict)
        and row.get("type") not in ("search", "notice", "calendar_day", "error")
    ]


def rowset_offers(search):
    def get_first_non_empty(entry, keys):
        return coalesce(
            *(at(entry, key) for key in keys.split("|") if at(entry, key) != "")
        )

    def get_objects(entry, key):
        return [item for item in get_list(entry, key) if isinstance(item, dict)]

    def get_airport_code(entry, keys):
        code = coalesce(
            get_first_non_empty(
                get_first_non_empty(entry, keys), "code|iata|id|airport"
            ),
            get_first_non_empty(entry, keys),
        )
        return code.upper() if type(code) is str and len(code) == 3 else None

    def get_duration_minutes(entry):
        return attempt(int, get_first_non_empty(entry, "durationMinutes|duration"))

    def parse_leg(entry):
        flights = [
            {
                "airline": get_first_non_empty(flight, "airline|airlineName|carrier"),
                "operated_by": get_first_non_empty(
                    flight, "operatedBy|operatingCarrier|operated_by"
                ),
                "from_airport": get_airport_code(
                    flight, "from|departureAirport|origin|departure_airport"
                ),
                "to_airport": get_airport_code(
                    flight, "to|arrivalAirport|destination|arrival_airport"
                ),
                "depart": parse_local_time(
                    get_first_non_empty(
                        flight, "departAt|departureTime|departure_time|departure"
                    )
                ),
                "arrive": parse_local_time(
                    get_first_non_empty(
                        flight, "arriveAt|arrivalTime|arrival_time|arrival"
                    )
                ),
                "minutes": get_duration_minutes(flight),
                "equipment": get_first_non_empty(flight, "aircraft|airplane"),
            }
            for flight in get_objects(entry, "legs")
        ]
        return build_leg(
            flights,
            [
                (
                    get_airport_code(layover, "airport|code"),
                    get_duration_minutes(layover),
                )
                for layover in get_objects(entry, "layovers")
            ],
            airline=at(entry, "airline"),
            depart=parse_local_time(at(entry, "departAt")),
            arrive=parse_local_time(at(entry, "arriveAt")),
            duration_min=at(entry, "totalDurationMinutes"),
            stops=at(entry, "stops"),
        )

    rows = filter_flight_rows(search.answer("main"))
    if rows and not search.nonstop_only and all(row.get("stops") for row in rows):
        rows = rows + filter_flight_rows(search.answer("nonstop"))
    for row in rows:
        return_options = [
            (option, get_first_non_empty(option, "totalPrice|price|roundTripPrice"))
            for option in get_objects(row, "returnOptions")
        ]
        for inbound, price in return_options or [(None, row.get("price"))]:
            offer = build_offer(
                parse_leg(row),
                parse_leg(inbound),
                price=price,
                currency=coalesce(row.get("currency"), "USD"),
                price_prediction=row.get("priceLevel"),
            )
            matches_origin = {offer.get("outbound_from"), offer.get("return_to")} <= {
                None,
                *search.home,
            }
            matches_destination = {
                offer.get("outbound_to"),
                offer.get("return_from"),
            } <= {None, *search.away}
            if is_number(price) and matches_origin and matches_destination:
                yield offer


def flat_offers(search):
    def parse_timestamp(text, reference_date):
        match = re.search(
            r"(?i)(\d\d?:\d\d) *([ap]m) on [a-z]{3}, ([a-z]{3} \d\d?)", text or ""
        )
        candidates = (
            [
                f"{reference_date.year + year_offset} {' '.join(match.groups())}"
                for year_offset in (-1, 0, 1)
            ]
            if match
            else []
        )
        timestamps = filter(
            None,
            (
                attempt(datetime.strptime, candidate, "%Y %I:%M %p %b %d")
                for candidate in candidates
            ),
        )
        return min(
            (
                (abs(timestamp.date() - reference_date), timestamp)
                for timestamp in timestamps
            ),
            default=(None, None),
        )[1]

    def parse_duration_minutes(text):
        tokens = re.findall(r"\d+|[^\d ]+", (text or "").lower())
        units = tuple(re.sub("^hrs?$", "h", token) for token in tokens[1::2])
        if (
            len(tokens) % 2
            or units not in (("h",), ("min",), ("h", "min"))
            or not "".join(tokens[::2]).isdigit()
        ):
            return None
        return sum(
            int(count) * (60 if unit == "h" else 1)
            for count, unit in zip(tokens[::2], units)
        )

    def parse_leg(item, prefix, travel_date, origin, destination):
        return {
            "airline": item.get(f"{prefix}_flight_airline"),
            "stops": item.get(f"{prefix}_flight_stops"),
            "duration_min": parse_duration_minutes(
                item.get(f"{prefix}_flight_duration")
            ),
            "depart": parse_timestamp(
                item.get(f"{prefix}_flight_departure_description"), travel_date
            ),
            "arrive": parse_timestamp(
                item.get(f"{prefix}_flight_arrival_description"),
                travel_date + timedelta(1),
            ),
            "from_airport": origin,
            "to_airport": destination,
        }

    for key, body in (
        search.main_answers().items() if is_successful_search(search) else ()
    ):
        requested_airports = key.split("-") if key else (None, None)
        for item in get_list(body):
            if at(item, "total_price_as_number") is not None:
                origin, destination = (
                    item.get("from_airport") or requested_airports[0],
                    item.get("to_airport") or requested_airports[1],
                )
                yield build_offer(
                    parse_leg(
                        item, "departure", search.depart_date, origin, destination
                    ),
                    parse_leg(item, "return", search.return_date, destination, origin),
                    price=item["total_price_as_number"],
                    price_prediction=item.get(
                        "price_range_in_relation_to_other_periods"
                    ),
                    booking_url=item.get("buy_link"),
                )


def is_successful_response(site, body):
    def has_relay_error(body):
        return at(body, "error") is not None and not str(body["error"]).startswith(
            "no results"
        )

    has_error = {
        "relay1": has_relay_error,
        "relay2": has_relay_error,
        "oneway": lambda body: not isinstance(at(body, "itineraries"), dict),
        "entity": lambda body: not isinstance(
            at(body, "data", "searchItinerary"), dict
        ),
        "rowset": lambda body: not filter_flight_rows(body)
        and any(at(row, "type") == "error" for row in get_list(body)),
        "flat": lambda body: at(body, "error") is not None,
        "combo": lambda body: not get_list(body),
    }.get(site)
    return has_error is not None and body is not INVALID_JSON and not has_error(body)


def is_successful_search(search):
    bodies = search.main_answers().values()
    return bool(bodies) and all(
        is_successful_response(search.site, body) for body in bodies
    )


OFFER_PARSERS = {
    "polled": polled_offers,
    "relay1": relay_offers,
    "relay2": relay_offers,
    "oneway": oneway_offers,
    "entity": entity_offers,
    "rowset": rowset_offers,
    "flat": flat_offers,
    "combo": combo_offers,
}


@cache
def kept_and_dropped(search):
    kept_offers, dropped_offers = [], []
    for offer in (
        OFFER_PARSERS[search.site](search) if search.site in OFFER_PARSERS else ()
    ):
        legs = [
            (
                direction,
                *(
                    offer.get(f"{direction}_{name}")
                    for name in ("stops", "depart", "arrive")
                ),
            )
            for direction in ("outbound", "return")
        ]
        enriched_offer = {
            **offer,
            **dict(zip(ROUTE_DAY_KEY, search.route_day)),
            "snapshot_datetime": search.snapshot_datetime,
        }
        (
            kept_offers if all(search.allows(*leg) for leg in legs) else dropped_offers
        ).append(enriched_offer)
    return kept_offers, dropped_offers


def filter_stats(search):
    kept_offers, dropped_offers = kept_and_dropped(search)
    yield {
        "site": search.site,
        "rows_reported": len(kept_offers) + len(dropped_offers),
        "rows_kept": len(kept_offers),
        "rows_dropped": len(dropped_offers),
        "cheapest_kept": min_non_null(offer["price"] for offer in kept_offers),
        "cheapest_dropped": min_non_null(offer["price"] for offer in dropped_offers),
    }


def search_record(search):
    kind_counts = Counter(row["kind"] for row in classified(search))
    is_polled = search.site == "polled"
    pass_states = (
        {search_pass["state"] for search_pass in polled_passes(search)}
        if is_polled
        else set()
    )
    row = {
        "snapshot_date": search.snapshot_date,
        "run_id": search.run_id,
        "shard": search.shard if blank_to_none(search.shard) else "1/1",
        "days_out": (search.depart_date - search.snapshot_date).days,
        "ignored_polls": kind_counts["ignored"] * is_polled,
        "unreadable_polls": kind_counts["unreadable"] * is_polled,
    }
    error_conditions = {
        "CaptchaError": kind_counts["captcha"],
        "SourceUnavailableError": kind_counts["key_rejected"] + kind_counts["quota"],
        "BotBlockedError": kind_counts["blocked"],
        "SearchTimeoutError": kind_counts["timeout"] or is_polled,
        "ScraperError": True,
    }
    if not kind_counts:
        yield {**row, "outcome": "skipped"}
    elif pass_states & {"captcha", "timeout"} or not (
        is_polled or is_successful_search(search)
    ):
        yield {
            **row,
            "outcome": "failed",
            "rows_kept": 0,
            "error_type": next(filter(error_conditions.get, error_conditions)),
        }
    else:
        yield {
            **row,
            "outcome": "partial" if "truncated" in pass_states else "ok",
            "rows_kept": len(kept_and_dropped(search)[0]),
        }


def batch_export_offers(tables):
    offers = [
        offer
        for search in all_searches(tables)
        for offer in kept_and_dropped(search)[0]
    ]
    rank_by_price = {}
    for rank, price in enumerate(
        sorted(coalesce(offer["price"], float("inf")) for offer in offers), start=1
    ):
        rank_by_price.setdefault(price, rank)
    return [
        {
            "price_rank": rank_by_price[coalesce(offer["price"], float("inf"))],
            **{name: value for name, value in offer.items() if value != ""},
        }
        for offer in offers
    ]


def build_tracked_offers(tables, existing_fares):
    snapshots = {
        key: aggregate_route_day(key, rows)
        for key, rows in group_by(existing_fares, *ROUTE_DAY_KEY).items()
    }
    for search in sorted(
        all_searches(tables), key=lambda search: (search.finished_at, search.search_id)
    ):
        if kept_offers := kept_and_dropped(search)[0]:
            snapshots[search.route_day] = {
                **aggregate_route_day(search.route_day, kept_offers),
                "search_id": search.search_id,
            }
    return list(snapshots.values())


def get_required_requests(search):
    if search.site == "flat":
        return [
            ("main", f"{origin}-{destination}")
            for origin in search.home
            for destination in search.away
        ]
    required_requests = [("main", None)]
    rows = filter_flight_rows(search.answer("main"))
    if search.site == "oneway":
        required_requests += [
            ("returns", candidate["flight_key"])
            for candidate in oneway_candidates(search)
        ]
    if (
        search.site.startswith("relay")
        and (token := at(get_cheapest_relay_outbound(search), "departure_token"))
        is not None
    ):
        required_requests.append(("returns", token))
    if (
        search.site == "rowset"
        and rows
        and not search.nonstop_only
        and all(row.get("stops") for row in rows)
    ):
        required_requests.append(("nonstop", None))
    return required_requests


def follow_ups(search):
    responses = list(classified(search))
    if any(
        response["kind"] in ("captcha", "key_rejected", "quota")
        for response in responses
    ):
        return []
    if search.site == "polled":
        completed_pages = {
            (response["request_kind"], str(response["page_number"]))
            for response in responses
            if response.get("complete")
        }
        target_page_counts = [
            (search_pass["pass_name"], search_pass.get("pages_wanted", 1))
            for search_pass in polled_passes(search)
        ]
        pending_requests = {
            (pass_name, str(page + 1))
            for pass_name, page_count in target_page_counts
            for page in range(page_count)
        } - completed_pages
    else:
        pending_requests = [
            request
            for request in get_required_requests(search)
            if not is_successful_response(search.site, search.answer(*request))
        ]
    route_day = dict(zip(ROUTE_DAY_KEY, search.route_day))
    return [
        {**route_day, "request_kind": kind, "request_key": key}
        for kind, key in pending_requests
    ]


MODELS = {
    "classify_responses": classify_responses,
    "polled_page_plan": make_search_model(polled_passes, "polled"),
    "polled_legs": make_search_model(polled_legs, "polled"),
    "polled_booking_options": make_search_model(polled_booking_options, "polled"),
    "offers_polled": make_search_model(polled_offers, "polled"),
    "leg_summaries": make_search_model(combo_legs, "combo"),
    "offers_combo": make_search_model(combo_offers, "combo"),
    "offers_relay": make_search_model(relay_offers, "relay1", "relay2"),
    "oneway_options": make_search_model(oneway_options, "oneway"),
    "oneway_ticket_candidates": make_search_model(oneway_candidates, "oneway"),
    "offers_oneway": make_search_model(oneway_offers, "oneway"),
    "offers_entity": make_search_model(entity_offers, "entity"),
    "offers_rowset": make_search_model(rowset_offers, "rowset"),
    "offers_flat": make_search_model(flat_offers, "flat"),
    "offer_filter_stats": make_search_model(filter_stats),
    "follow_up_requests": make_search_model(follow_ups, *DIRECT_SITES, *METERED_SITES),
    "build_search_records": make_search_model(search_record),
    "batch_export_offers": batch_export_offers,
    "track_snapshots": lambda tables: build_tracked_offers(tables, tables["fares"]),
    "stream_track_searches": lambda tables: build_tracked_offers(tables, []),
}
