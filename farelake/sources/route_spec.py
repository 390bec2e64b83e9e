"""Parse and validate JSON route specs, which define tracked routes, search frequency and load limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.functions.arrays import is_empty, coalesce_empty, named_struct
from farelake.functions.documents import (
    allow_duplicate_keys,
    field,
    has_only_keys,
    is_object,
    is_present,
    items,
    json_integer,
    json_number,
    json_text,
    parse_document,
)
from farelake.functions.text import first_match, strict_flag, weekday_from_name
from farelake.operators.evaluation import with_column_computed_once
from farelake.operators.load import LoadLimits
from farelake.operators.routes import FRIDAY, normalise_route_columns, null_if_rejected
from farelake.operators.schedule import BASE_LEVEL_NO, Schedule
from farelake.schemas import ROUTES, TIERS, TIME_WINDOW_COLUMNS, conform_to_schema
from farelake.workspace import materialise

ROUTE_SPEC_KEYS = [name for name in ROUTES.names if name != "route_id"]
LOAD_SPEC_KEYS = ["max_searches_per_hour", "cooldown_hours", "ramp"]
RAMP_SPEC_KEYS = ["clean_days_per_step", "steps_down_on_block", "levels"]
# Used when a spec doesn't define its own tiers.
DEFAULT_TIERS = """[
    {"max_days_out": 30, "every_days": 1, "day_offsets": [-1, 0, 1]},
    {"max_days_out": 90, "every_days": 3, "day_offsets": [-1, 0, 1]},
    {"max_days_out": 365, "every_days": 8, "day_offsets": [0]}
]"""
CALENDAR_DEFAULTS = {"horizon_days": 365, "min_days_out": 1, "min_nights": 1}
# Maps each load setting to its (spec section, data type, default, minimum).
LOAD_SETTINGS = {
    "max_searches_per_hour": ("load", "double", None, 0.1),
    "cooldown_hours": ("load", "double", 0, 0),
    "clean_days_per_step": ("load.ramp", "int", 7, 1),
    "steps_down_on_block": ("load.ramp", "int", 1, 0),
}


def _parse_specs(files_df: DataFrame) -> DataFrame:
    allow_duplicate_keys(files_df)
    return with_column_computed_once(
        files_df, "spec", parse_document(F.col("content"))
    ).drop("content")


def _get_setting(path: str, data_type: str = "variant") -> Column:
    return field(F.col("spec"), path, data_type)


def _parse_weekday(value: Column) -> Column:
    number = json_integer(value)
    return F.when(number.between(0, 6), number).otherwise(
        weekday_from_name(json_text(value))
    )


def _is_invalid_weekday(value: Column) -> Column:
    return is_present(value) & _parse_weekday(value).isNull()


def _is_at_least(value: Column, minimum: float) -> Column:
    return (value >= minimum).eqNullSafe(True)


def _validate_route(route: Column) -> Column:
    errors = {
        "shape": ~has_only_keys(route, ROUTE_SPEC_KEYS),
        "nights": ~_is_at_least(json_integer(field(route, "nights")), 0),
        "place": ~is_present(field(route, "origin"))
        | ~is_present(field(route, "destination")),
        "weekday": _is_invalid_weekday(field(route, "base_weekday")),
    }
    return first_match(errors)


def _validate_tier(tier: Column) -> Column:
    interval_days = json_integer(field(tier, "every_days"))
    combos = field(tier, "combos_per_visit")
    offsets = field(tier, "day_offsets")
    errors = {
        # Reject multiples of 7, which would always search a trip on the same weekday.
        "every_days": ~_is_at_least(interval_days, 1) | (interval_days % 7 == 0),
        "combos": is_present(combos) & ~_is_at_least(json_integer(combos), 1),
        "offsets": is_present(offsets) & is_empty(items(offsets)),
        "max_days_out": json_integer(field(tier, "max_days_out")).isNull(),
    }
    return first_match(errors)


def _get_ramp_levels() -> Column:
    return coalesce_empty(items(_get_setting("load.ramp.levels")))


def _get_tier_lists() -> Column:
    """Return (``level_no``, ``level_name``, ``tiers``) structs for the base level, then each ramp level."""

    def parse_level(level: Column, level_no: Column) -> Column:
        name = F.coalesce(field(level, "name", "string"), level_no.cast("string"))
        return named_struct(
            level_no=level_no, level_name=name, tiers=items(field(level, "tiers"))
        )

    spec_tiers = _get_setting("tiers")
    base_tiers = items(
        F.when(is_present(spec_tiers), spec_tiers).otherwise(
            F.parse_json(F.lit(DEFAULT_TIERS))
        )
    )
    base_level = named_struct(
        level_no=F.lit(BASE_LEVEL_NO), level_name=F.lit("own"), tiers=base_tiers
    )
    return F.concat(F.array(base_level), F.transform(_get_ramp_levels(), parse_level))


def parse_spec_routes(files_df: DataFrame) -> DataFrame:
    """Return one row per route in each spec, with its normalised values or its first validation error."""
    route = F.col("route")
    routes_df = (
        _parse_specs(files_df)
        .withColumn("usual_weekday", _parse_weekday(_get_setting("base_weekday")))
        .select(
            "file_id",
            "usual_weekday",
            F.posexplode(items(_get_setting("routes"))).alias("position", "route"),
        )
        .withColumns({name: field(route, name, "string") for name in ROUTE_SPEC_KEYS})
        .withColumn("error", _validate_route(route))
    )
    columns = {
        **normalise_route_columns(),
        "nights": json_integer(field(route, "nights")),
        "weekday": F.coalesce(
            _parse_weekday(field(route, "base_weekday")), "usual_weekday", F.lit(FRIDAY)
        ),
        "nonstop_only": ~strict_flag(F.col("nonstop")).eqNullSafe(False),
        **{name: F.col(name) for name in TIME_WINDOW_COLUMNS},
    }
    return routes_df.select("file_id", "position", "error", *null_if_rejected(columns))


def parse_spec_tiers(files_df: DataFrame) -> DataFrame:
    """Return one row per tier in each spec and ramp level, with its values or its first validation error.

    ``tier_rank`` ranks the valid tiers within a level by ascending ``max_days_out``.
    """

    def parse_tier(tier: Column, position: Column) -> Column:
        return named_struct(
            position=position,
            error=_validate_tier(tier),
            **{
                name: field(tier, name, "int")
                for name in ("max_days_out", "every_days", "combos_per_visit")
            },
            day_offsets=F.coalesce(
                field(tier, "day_offsets", "array<int>"), F.lit([0])
            ),
        )

    def is_ranked_at_or_before(tier: Column) -> Column:
        sort_key = named_struct(
            max_days_out=tier["max_days_out"], position=tier["position"]
        )
        return tier["error"].isNull() & (
            sort_key <= F.struct("max_days_out", "position")
        )

    columns = {
        "tier_rank": F.size(F.filter("tiers", is_ranked_at_or_before)),
        **{
            name: F.col(name)
            for name in (
                "max_days_out",
                "every_days",
                "day_offsets",
                "combos_per_visit",
            )
        },
    }
    return (
        _parse_specs(files_df)
        .filter(is_object(F.col("spec")))
        .select("file_id", F.inline(_get_tier_lists()))
        .withColumn("tiers", F.transform("tiers", parse_tier))
        .select("*", F.inline("tiers"))
        .select(
            "file_id",
            "level_no",
            "position",
            "level_name",
            "error",
            *null_if_rejected(columns),
        )
    )


def validate_specs(files_df: DataFrame) -> DataFrame:
    """Return one row per spec, with its first ``error`` or its counts and settings with defaults applied."""

    def is_invalid_list(entries: Column, validator) -> Column:
        return is_empty(entries) | F.exists(
            entries, lambda entry: validator(entry).isNotNull()
        )

    def is_invalid_section(path: str, allowed_keys: list[str]) -> Column:
        return is_present(_get_setting(path)) & ~has_only_keys(
            _get_setting(path), allowed_keys
        )

    routes = items(_get_setting("routes"))
    is_invalid_load = is_invalid_section("load", LOAD_SPEC_KEYS) | is_invalid_section(
        "load.ramp", RAMP_SPEC_KEYS
    )
    columns = {"route_count": F.size(routes), "level_count": F.size(_get_ramp_levels())}
    columns |= {
        name: F.coalesce(_get_setting(name, "int"), F.lit(default))
        for name, default in CALENDAR_DEFAULTS.items()
    }
    for name, (section, data_type, default, minimum) in LOAD_SETTINGS.items():
        raw_value = _get_setting(f"{section}.{name}")
        is_invalid_load |= is_present(raw_value) & ~_is_at_least(
            json_number(raw_value), minimum
        )
        columns[name] = F.coalesce(json_number(raw_value), F.lit(default)).try_cast(
            data_type
        )

    errors = {
        "json": ~is_object(F.col("spec")),
        "routes": is_invalid_list(routes, _validate_route),
        "tiers": F.col("bad_tiers")[0],
        "weekday": _is_invalid_weekday(_get_setting("base_weekday")),
        "load": is_invalid_load | F.array_contains("bad_tiers", True),
    }
    return (
        _parse_specs(files_df)
        .withColumn(
            "bad_tiers",
            F.transform(
                _get_tier_lists(),
                lambda level: is_invalid_list(level["tiers"], _validate_tier),
            ),
        )
        .withColumn("error", first_match(errors))
        .select("file_id", "path", "error", *null_if_rejected(columns))
    )


def load_spec(file_df: DataFrame) -> tuple[Schedule, LoadLimits]:
    """Return the schedule and load limits from a single spec file. Raise ``InputError`` if it is invalid."""
    validation_results = validate_specs(file_df).take(2)
    if len(validation_results) != 1:
        raise InputError("exactly one route spec is needed")
    settings = validation_results[0]
    if settings.error is not None:
        raise InputError(f"route spec {settings.path} is invalid: {settings.error}")

    column_renames = {
        "position": "route_id",
        "weekday": "base_weekday",
        "nonstop_only": "nonstop",
    }
    routes = conform_to_schema(
        parse_spec_routes(file_df).withColumnsRenamed(column_renames), ROUTES
    )
    tiers = conform_to_schema(
        parse_spec_tiers(file_df).withColumnRenamed("position", "tier_id"), TIERS
    )
    schedule = Schedule(
        materialise(routes),
        materialise(tiers),
        **{name: settings[name] for name in CALENDAR_DEFAULTS},
    )
    return schedule, LoadLimits(*(settings[name] for name in LOAD_SETTINGS))
