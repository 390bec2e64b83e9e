"""Queries that clean and validate the hand-written inputs: search lists, route specs, routes and time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.jobs import intake
from farelake.operators.airports import expand_airport_pairs
from farelake.operators.offers.filters import parse_time_windows
from farelake.operators.routes import get_valid_routes
from farelake.schemas import TIME_WINDOW_COLUMNS
from farelake.sources.route_spec import parse_spec_routes, parse_spec_tiers
from farelake.sources.tables import read_table
from farelake.sources.text_files import read_input_files
from farelake.workspace import new_workspace_path


def route_config_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV search lists and return each line's cleaned values or rejection reason."""
    files = read_input_files(spark, data_dir, "route_config")
    return intake.load_route_configs(
        files, new_workspace_path(spark, "configs")
    ).table.drop("path")


def route_spec_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each draft spec and return its resolved settings or rejection reason."""
    files = read_input_files(spark, data_dir, "route_spec")
    return intake.check_specs(files, new_workspace_path(spark, "specs")).table.drop(
        "path"
    )


def route_spec_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the routes in the draft specs into a typed table."""
    return parse_spec_routes(read_input_files(spark, data_dir, "route_spec")).drop(
        *TIME_WINDOW_COLUMNS
    )


def route_spec_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the tiers and ramp levels in the draft specs into a typed table."""
    tiers = parse_spec_tiers(read_input_files(spark, data_dir, "route_spec"))
    return tiers.withColumn(
        "day_offsets", F.array_join(F.col("day_offsets").cast("array<string>"), ",")
    )


def routes_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the current route list and return each route's cleaned values or rejection reason."""
    routes = read_table(spark, data_dir, "routes")
    return intake.check_routes(routes, new_workspace_path(spark, "routes")).table.drop(
        *TIME_WINDOW_COLUMNS
    )


def route_airport_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each valid route into its airport pairs."""
    routes = get_valid_routes(read_table(spark, data_dir, "routes"))
    return expand_airport_pairs(routes, read_table(spark, data_dir, "metro_airports"))


def search_time_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each search's take-off and landing windows into local-time bounds."""
    return parse_time_windows(read_table(spark, data_dir, "searches"))
