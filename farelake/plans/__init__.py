"""Predefined queries, each a function that takes a SparkSession and a data directory.

The data directory is read-only and holds the input tables as ``NAME.parquet`` (see ``sources.tables``).
Queries that run a job write its output to a new workspace under ``spark.checkpoint.dir``.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/``. The tests use it as an
independent reference implementation.
"""

import re
from importlib.resources import files

INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def render_sql(name: str) -> str:
    """Load ``sql/NAME.sql`` and recursively expand each ``{{other}}`` include as a subquery."""
    template = (
        files(__name__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    )
    return INCLUDE_PATTERN.sub(
        lambda match: f"(\n{render_sql(match.group(1))})", template
    )
