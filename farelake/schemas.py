"""Table schemas and key columns shared across jobs.

Timestamps are timezone-naive. Leg times are in each airport's local time, ``snapshot_datetime`` is in
New York local time, and all others are UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROUTE_KEY = ["origin", "destination"]
TRAVEL_DATES = ["depart_date", "return_date"]
TRIP_KEY = [*ROUTE_KEY, *TRAVEL_DATES]
SEARCH_KEY = ["site", *TRIP_KEY]
ROUTE_DAY_KEY = ["snapshot_date", *SEARCH_KEY]
SEARCH_RUN_KEY = [*ROUTE_DAY_KEY, "snapshot_datetime"]
ITINERARY_KEY = [*TRIP_KEY, "outbound_depart", "return_depart", "outbound_airline"]
SHARD_RUN_KEY = ["snapshot_date", "run_id", "shard"]
RECORD_KEY = ["snapshot_date", "run_id", "seq"]
LOG_KEY = ["run_date", "run_id", "shard"]

LEGS = ("outbound", "return")
TIME_WINDOW_COLUMNS = (
    "outbound_takeoff",
    "return_takeoff",
    "outbound_landing",
    "return_landing",
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()
DATE = DateType()
CLOCK = TimestampNTZType()


def table(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_leg_fields(leg: str) -> dict[str, DataType]:
    return {
        f"{leg}_airline": TEXT,
        f"{leg}_operated_by": TEXT,
        f"{leg}_depart": CLOCK,
        f"{leg}_arrive": CLOCK,
        f"{leg}_from": TEXT,
        f"{leg}_to": TEXT,
        f"{leg}_stops": INT,
        f"{leg}_duration_min": INT,
        f"{leg}_layover_airports": TEXT,
        f"{leg}_layover_min": INT,
        f"{leg}_airport_change": FLAG,
        f"{leg}_equipment": TEXT,
    }


_SEARCH_KEY_FIELDS = {
    "site": TEXT,
    "origin": TEXT,
    "destination": TEXT,
    "depart_date": DATE,
    "return_date": DATE,
}
_TIME_WINDOW_FIELDS = dict.fromkeys(TIME_WINDOW_COLUMNS, TEXT)
_OFFER_FIELDS = {
    "price": DOUBLE,
    "currency": TEXT,
    "booking_provider": TEXT,
    **_build_leg_fields("outbound"),
    **_build_leg_fields("return"),
    "cabin_class": TEXT,
    "carry_on_status": TEXT,
    "carry_on_fee": DOUBLE,
    "checked_bag_status": TEXT,
    "checked_bag_fee": DOUBLE,
    "second_checked_bag_fee": DOUBLE,
    "free_cancellation": FLAG,
    "virtual_interline": FLAG,
    "self_transfer_protection": FLAG,
    "price_prediction": TEXT,
    "price_prediction_change": DOUBLE,
    "price_prediction_days": INT,
}

# Each row is one seller's price for a pair of legs on a snapshot date.
FARES = table(
    snapshot_date=DATE, snapshot_datetime=CLOCK, **_SEARCH_KEY_FIELDS, **_OFFER_FIELDS
)
# Superset of all fare schema versions: the current columns plus three legacy columns.
FARES_ALL_VERSIONS = StructType(
    [*FARES, *table(booking_url=TEXT, carry_on_included=FLAG, is_split_ticket=FLAG)]
)
# Normalised schema for all sites' responses. Booking URLs expire, so they are exported but not stored.
OFFERS = table(search_id=LONG, **_OFFER_FIELDS, booking_url=TEXT)
EXPORTED_OFFERS = table(**_SEARCH_KEY_FIELDS, **_OFFER_FIELDS, booking_url=TEXT)

SEARCH_RECORDS = table(
    seq=LONG,
    started_at=CLOCK,
    snapshot_date=DATE,
    run_id=TEXT,
    shard=TEXT,
    **_SEARCH_KEY_FIELDS,
    nonstop_only=FLAG,
    outcome=TEXT,
    attempts=INT,
    seconds=DOUBLE,
    error_type=TEXT,
    error_message=TEXT,
    first_page_seconds=DOUBLE,
    pages_fetched=INT,
    pages_available=INT,
    results_reported=INT,
    nonstop_pass=FLAG,
    nonstop_first_page_seconds=DOUBLE,
    nonstop_pages_fetched=INT,
    nonstop_pages_available=INT,
    truncated=FLAG,
    ignored_polls=INT,
    unreadable_polls=INT,
    rows_kept=INT,
    rows_dropped_by_filters=INT,
    in_page_clicks=INT,
    days_out=INT,
)
SEARCHES = table(
    search_id=LONG,
    run_id=TEXT,
    shard=TEXT,
    pinned_date=DATE,
    finished_at=CLOCK,
    **_SEARCH_KEY_FIELDS,
    nonstop_only=FLAG,
    **_TIME_WINDOW_FIELDS,
    max_pages=INT,
)
RESPONSES = table(
    response_id=LONG,
    search_id=LONG,
    request_kind=TEXT,
    request_key=TEXT,
    received_at=CLOCK,
    http_status=INT,
    body=TEXT,
)
ROUTES = table(
    route_id=LONG,
    origin=TEXT,
    destination=TEXT,
    nights=INT,
    base_weekday=TEXT,
    nonstop=TEXT,
    **_TIME_WINDOW_FIELDS,
    site=TEXT,
)
TIERS = table(
    tier_id=LONG,
    level_no=INT,
    level_name=TEXT,
    max_days_out=INT,
    every_days=INT,
    day_offsets=ArrayType(INT),
    combos_per_visit=INT,
)
METRO_AIRPORTS = table(airport=TEXT, metro=TEXT)
FX_RATES = table(rate_date=DATE, usd_per_eur=DOUBLE)
RUNS = table(
    run_base=TEXT,
    connection_id=LONG,
    run_date=DATE,
    shard_count=INT,
    cron=TEXT,
    started_at=CLOCK,
    finished_at=CLOCK,
    stopped=TEXT,
)
# The run log is a CSV that is also edited manually, so every column is a string.
RUN_LOG = table(
    run_date=TEXT,
    run_id=TEXT,
    shard=TEXT,
    searches=TEXT,
    succeeded=TEXT,
    failed=TEXT,
    bot_blocked=TEXT,
    rows=TEXT,
    max_pages=TEXT,
    seconds=TEXT,
    error_types=TEXT,
    partial=TEXT,
    in_page_clicks=TEXT,
    start_delay_min=TEXT,
    skipped=TEXT,
    stopped=TEXT,
)
INPUT_FILES = table(file_id=LONG, kind=TEXT, path=TEXT, modified_at=CLOCK, content=TEXT)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform a DataFrame to a schema by name: cast existing columns, add missing ones as nulls and drop extras."""
    existing_columns = set(df.columns)
    cast_exprs = []
    for field in schema:
        source_expr = f"`{field.name}`" if field.name in existing_columns else "NULL"
        cast_exprs.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
    return df.selectExpr(*cast_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser recognises as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)
