"""Summarise the flights of a leg (one direction of a round trip) into the twelve leg columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.arrays import (
    bind,
    join_with_commas,
    first_item,
    last_item,
    adjacent_pairs,
    coalesce_empty,
    named_struct,
    total,
)
from farelake.functions.clock import minutes_between
from farelake.functions.text import null_if_empty
from farelake.schemas import LEGS

LEG_FIELDS = (
    "airline",
    "operated_by",
    "depart",
    "arrive",
    "from_airport",
    "to_airport",
    "stops",
    "duration_min",
    "layover_airports",
    "layover_min",
    "airport_change",
    "equipment",
)


def build_flight(
    *,
    airline: Column,
    from_airport: Column,
    to_airport: Column,
    depart: Column,
    arrive: Column,
    minutes: Column,
    **optional_fields: Column,
) -> Column:
    """Build a flight struct for ``summarise_leg``, with optional ``operated_by``, ``equipment`` and ``cabin``."""
    null_defaults = dict.fromkeys(
        ("operated_by", "equipment", "cabin"), F.expr("CAST(NULL AS STRING)")
    )
    return named_struct(
        airline=airline,
        from_airport=from_airport,
        to_airport=to_airport,
        depart=depart,
        arrive=arrive,
        minutes=minutes,
        **(null_defaults | optional_fields),
    )


def _coalesce_stated(stated: Column | None, derived: Column) -> Column:
    return derived if stated is None else F.coalesce(stated, derived)


def summarise_leg(
    flights: Column,
    *,
    airline: Column | None = None,
    depart: Column | None = None,
    arrive: Column | None = None,
    stops: Column | None = None,
    minutes: Column | None = None,
    layover_airports: Column | None = None,
    layover_minutes: Column | None = None,
) -> Column:
    """Summarise an array of ``build_flight`` structs into a struct of ``LEG_FIELDS`` and a ``cabins`` array.

    The keyword arguments are leg-level values reported by the site; the last two are arrays with one entry
    per layover. Reported values take precedence over those derived from the flights. Times are local to each
    airport, so the duration is the sum of flight and layover times, never arrival minus departure.
    """

    def build_summary(segments: Column) -> Column:
        first = first_item(segments)
        last = last_item(segments)
        connections = adjacent_pairs(segments)
        layover_durations = F.transform(
            connections,
            lambda pair: minutes_between(
                pair["before"]["arrive"], pair["after"]["depart"]
            ),
        )
        total_layover_minutes = total(layover_durations)
        layover_codes = join_with_commas(connections["before"]["to_airport"])
        if layover_minutes is not None:
            total_layover_minutes = F.coalesce(
                total(layover_minutes), total_layover_minutes
            )
        if layover_airports is not None:
            layover_codes = F.coalesce(
                join_with_commas(layover_airports), layover_codes
            )
        total_flight_minutes = F.when(
            ~F.array_contains(segments["minutes"], 0), total(segments["minutes"])
        )
        has_airport_change = F.exists(
            connections,
            lambda pair: ~pair["before"]["to_airport"].eqNullSafe(
                pair["after"]["from_airport"]
            ),
        )
        stop_count = _coalesce_stated(
            stops, F.when(F.size(segments) > 0, F.size(segments) - 1)
        )
        has_stops = stop_count != 0
        return named_struct(
            airline=_coalesce_stated(
                None if airline is None else null_if_empty(airline), first["airline"]
            ),
            operated_by=first["operated_by"],
            depart=_coalesce_stated(depart, first["depart"]),
            arrive=_coalesce_stated(arrive, last["arrive"]),
            from_airport=first["from_airport"],
            to_airport=last["to_airport"],
            stops=stop_count,
            duration_min=_coalesce_stated(
                minutes,
                F.try_add(
                    total_flight_minutes, F.coalesce(total_layover_minutes, F.lit(0))
                ),
            ),
            layover_airports=F.when(has_stops, layover_codes),
            layover_min=F.when(has_stops, total_layover_minutes),
            airport_change=F.when(
                has_stops & (F.size(segments) > 1), has_airport_change
            ),
            equipment=first["equipment"],
            cabins=segments["cabin"],
        )

    return bind(coalesce_empty(flights), build_summary)


def get_leg_fields(leg: str) -> list[str]:
    """Return the paths of the twelve fields of a leg struct, for selecting them as top-level columns."""
    return [f"{leg}.{name}" for name in LEG_FIELDS]


def flatten_legs() -> list[Column]:
    """Flatten the ``outbound`` and ``return`` structs into the 24 leg columns of a fare."""
    return [
        F.expr(f"`{leg}`.{name} AS {leg}_{name.removesuffix('_airport')}")
        for leg in LEGS
        for name in LEG_FIELDS
    ]


def cabin_class() -> Column:
    """Return the distinct cabins of both leg structs as a comma-separated string, in flight order."""
    return join_with_commas(
        F.array_distinct(F.concat("outbound.cabins", "return.cabins"))
    ).alias("cabin_class")


def null_booking_provider() -> Column:
    """Return an empty-string ``booking_provider`` for sites that do not report a provider."""
    return F.lit("").alias("booking_provider")
