"""Helpers for comparing query results with reference SQL or a brute-force reference model."""

import math
from configparser import ConfigParser
from functools import cache
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from farelake.plans import render_sql
from farelake.plans.catalog import QUERIES
from tests.models import files as file_models
from tests.models import offers as offer_models

MODELS = offer_models.MODELS | file_models.MODELS
SQL_QUERIES = [
    name
    for name in QUERIES
    if files("farelake.plans").joinpath("sql", f"{name}.sql").is_file()
]
EXACT_QUERIES = [name for name in QUERIES if name in MODELS or name in SQL_QUERIES]


class Tables:
    """Reads a data directory's tables by name, as lists of dicts."""

    def __init__(self, folder: Path):
        self.folder = folder

    def __getitem__(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()


@cache
def tables_in(folder: Path) -> Tables:
    return Tables(folder)


def run_sql(folder: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a data directory's tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in folder.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> tuple:
    def format_value(value):
        return f"{value + 0.0:.7e}" if type(value) in (int, float) else repr(value)

    return tuple(map(format_value, row))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and type(expected) in (int, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(df, expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, tolerating only floating-point rounding error."""
    actual = collect_rows(df)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        differences = {
            name: pair
            for name, *pair in zip(df.columns, actual_row, expected_row, strict=True)
            if not _values_match(*pair)
        }
        assert not differences, f"(actual, expected) {differences} in {actual_row}"
    assert len(actual) == len(expected)


@cache
def promised_columns(name: str) -> list[tuple[str, ...]]:
    """Return a query's expected schema as (column name, type) pairs."""
    schema_config = ConfigParser()
    schema_config.read(Path(__file__).with_name("result_columns.ini"))
    return [
        tuple(column.split()) for column in schema_config["queries"][name].split(",")
    ]


def assert_query_matches_reference(spark, name: str, folder: Path) -> None:
    result_df = QUERIES[name](spark, str(folder))
    assert result_df.dtypes == promised_columns(name), result_df.dtypes
    if name in MODELS:
        expected = [
            tuple(map(row.get, dict(promised_columns(name))))
            for row in MODELS[name](tables_in(folder))
        ]
    else:
        columns, expected = run_sql(folder, render_sql(name))
        assert result_df.columns == columns
    assert_same_rows(result_df, expected)
