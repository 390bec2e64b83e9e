"""Small synthetic corpora and helpers for building and comparing DataFrames."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\n",
    "word",
    "  two   spaces \n\n and\ttabs  ",
    "it's we'll THEY'RE don't ''s 'tis",
    "naïve café — “quoted” 3.14 1,000 x²",
    "no\u00a0break \u2003 em\u3000 wide\u0085 next \x1c\x1f \x00",
    "漢字とかな、한글 Привет мир 🙂🙂 👩‍👩‍👧",
    "before<|endoftext|>after <|endoftext|> <|endoftext <|endoftext|><|endoftext|>",
    "e\u0301\u0301 İSTANBUL ΣΊΣΥΦΟΣ ǅ",
    "ab" * 30_000,
]
# Names of temporary columns that the operators use internally.
INTERNAL_COLUMN_NAMES = [
    "row",
    "row_key",
    "salt",
    "salts",
    "hot_key",
    "count",
    "node",
    "start",
    "words",
    "edits",
    "odd.name",
]


def generate_words(seed: object, num_words: int) -> list[str]:
    """Generate random words of two to four syllables, varied enough that long n-grams don't repeat by chance."""
    rng = random.Random(str(seed))
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(rows: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return rows.withColumns(
        {name: F.lit("mine") for name in [*INTERNAL_COLUMN_NAMES, *extra_names]}
    )


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether all ``INTERNAL_COLUMN_NAMES`` columns kept the value set by ``with_conflicting_columns``."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def collect_multiset(rows: DataFrame) -> Counter:
    """Collect rows into a multiset, counting duplicates and ignoring order."""
    return Counter(map(tuple, rows.collect()))


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the columns and rows match those of a DuckDB statement run against a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert collect_multiset(result_df) == Counter(expected.fetchall())


def get_physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as a string."""
    return rows._jdf.queryExecution().executedPlan().toString()
