"""Intermediate tables for operators with long chains of joins.

A checkpoint inherits Spark's size estimate for its plan, and every join multiplies the estimates. Over a long chain
they grow so large that computing them takes longer than the query itself. A table written to storage reports its
actual size instead, which also lets Spark decide when to use a broadcast join.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from farelake.sources.locations import escape_glob
from farelake.workspace import temporary_workspace


class ScratchStorage:
    """Stores intermediate Parquet tables under the shared directory, so they survive executor loss."""

    def __init__(self, base_dir: str):
        self._paths = (f"{base_dir}/{index}" for index in count())

    def save(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to Parquet and read them back."""
        path = next(self._paths)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))

    def measure(self, rows: DataFrame, metric: Column) -> tuple[DataFrame, int]:
        """Write ``rows`` with ``save`` and compute a count or sum metric in the same pass."""
        observation = Observation()
        return (
            self.save(rows.observe(observation, metric.alias("figure"))),
            observation.get.get("figure") or 0,
        )


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[ScratchStorage]:
    """Yield a ``ScratchStorage`` whose tables are deleted on exit. Materialise any results needed after the block."""
    with temporary_workspace(spark, label) as workspace_dir:
        yield ScratchStorage(workspace_dir)
