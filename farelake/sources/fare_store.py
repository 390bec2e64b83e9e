"""Store for the fares table, the only table large enough that unnecessary shuffles and rewrites are costly."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.evaluation import (
    estimate_size_bytes,
    get_shuffle_partitions,
    get_bypass_merge_threshold,
)
from farelake.operators.snapshots import replace_route_days
from farelake.schemas import FARES, ROUTE_DAY_KEY, SEARCH_KEY
from farelake.sources.store import Store


class FareStore(Store):
    """Parquet table of fares, partitioned by snapshot date.

    Each task sorts its rows by search, so a search spans few files and rerunning it rewrites only those files.
    """

    # Target rows per salt bucket for large date partitions. Spark coalesces buckets up to its advisory partition size.
    rows_per_piece = 100_000
    # Maximum buckets per date, enough to split one map task's output. Past this, buckets grow and Spark splits them.
    pieces_per_day = 16
    # Writes up to this size fit in a single task, so the per-date row count is skipped.
    small_write_bytes = 8 * 1024**2

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = FARES,
        *,
        copies_days: bool = False,
    ):
        super().__init__(spark, path, schema, copies_days=copies_days)

    def save(
        self, fares: DataFrame, name: str | None = None, seed: DataFrame | None = None
    ) -> None:
        """Upsert fares by route-day key.

        If the store is empty, it is initialised from ``seed`` in the same commit.
        """
        if seed is not None and self.is_empty():
            self.append(replace_route_days(seed, fares), name)
        else:
            self.upsert(fares, ROUTE_DAY_KEY, name)

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date, salting large dates by search key so that each task can sort in memory.

        Rebalancing alone never splits one map task's output for a date, which may be millions of wide rows.
        The partition count is capped at the bypass merge threshold so that map tasks don't buffer and spill.
        """
        if self.copies_days:
            return rows
        bucket_counts = self._pieces_of_large_days(rows)
        target_partitions = get_shuffle_partitions(rows) + sum(bucket_counts.values())
        num_partitions = min(
            target_partitions, get_bypass_merge_threshold(rows) or target_partitions
        )
        if not bucket_counts:
            return rows.hint("rebalance", num_partitions, self.day)
        buckets_by_day = F.create_map(
            *(F.lit(value) for entry in bucket_counts.items() for value in entry)
        )
        search_hash = F.xxhash64(
            self.day, *(name for name in SEARCH_KEY if name in self.schema.names)
        )
        salt = F.pmod(
            search_hash,
            F.coalesce(F.try_element_at(buckets_by_day, F.col(self.day)), F.lit(1)),
        )
        return (
            rows.withColumn("piece", salt)
            .hint("rebalance", num_partitions, self.day, "piece")
            .drop("piece")
        )

    def _pieces_of_large_days(self, rows: DataFrame) -> dict[date, int]:
        if estimate_size_bytes(rows) <= self.small_write_bytes:
            return {}
        counts_df = rows.groupBy(self.day).agg(
            F.ceil(F.count("*") / self.rows_per_piece).alias("pieces")
        )
        return {
            day: min(count, self.pieces_per_day)
            for day, count in counts_df.dropna().filter("pieces > 1").collect()
        }

    def _ordered(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(
            *(name for name in ROUTE_DAY_KEY if name in self.schema.names)
        )
