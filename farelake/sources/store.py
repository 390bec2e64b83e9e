"""File-based Parquet, CSV or JSON tables with atomic writes.

Plain files don't support MERGE, so an upsert is an anti-join plus a union, written to a staging directory
and then swapped in (see ``swaps``). Each store supports only one writer at a time.
"""

from collections.abc import Iterable
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.errors import InputError
from farelake.operators.days import collect_distinct_dates
from farelake.operators.differences import TableDiff
from farelake.operators.evaluation import can_rebalance
from farelake.operators.joins import materialise_lookup_table, without
from farelake.schemas import conform_to_schema, create_empty_df
from farelake.sources import swaps
from farelake.sources.locations import Location, escape_glob

PARTITION_COLUMN = "snapshot_date"
FILE_COLUMN = "stored_in"
TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {"ignoreNullFields": False, **TIMESTAMP_OPTIONS},
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        **TIMESTAMP_OPTIONS,
    },
}


class Store:
    """A table stored in a directory, optionally partitioned by the date column named by ``day``.

    Write methods return the number of rows written. Passing a commit ``name`` makes a write idempotent,
    so a retried job or a replayed micro-batch has no further effect.
    Set ``copies_days`` to skip the shuffle when the input is already partitioned by date.
    """

    # Cap the file size, since replacing a row rewrites the whole file that contains it.
    rows_per_file = 1_000_000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *,
        day: str | None = PARTITION_COLUMN,
        form: str = "parquet",
        copies_days: bool = False,
    ):
        self.spark = spark
        self.schema = schema
        self.day = day
        self.form = form
        self.copies_days = copies_days
        self.location = Location(spark, path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the table. If ``days`` is given, other partitions are pruned without being listed."""
        return self._scan(days).drop(FILE_COLUMN)

    def read_days_of(self, rows: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``rows``."""
        return self._scan_days_of(rows).drop(FILE_COLUMN)

    def read_files(self, urls: list[str]) -> DataFrame:
        """The rows of some stored files, given as Spark names them in ``_metadata.file_path``."""
        return self._load([escape_glob(unquote(url)) for url in urls]).drop(FILE_COLUMN)

    def is_empty(self) -> bool:
        """Return whether the store has no data files and no pending swaps."""
        return not (
            self.location.glob(swaps.VISIBLE_FILES_GLOB)
            or swaps.get_pending_swaps(self.location)
        )

    def has_undated_files(self) -> bool:
        """Return whether files exist outside the date partitions. Spark ignores them once partitions exist."""
        return bool(self.day and self._files(""))

    def has_day_folders(self) -> bool:
        """Return whether the table has date partitions, in which case each read task covers few dates."""
        return bool(self.location.glob(f"{self.day}=*"))

    def may_be_rewritten(self) -> bool:
        """Return whether the directory has store commits, so new files may repeat rows from replaced files."""
        return swaps.has_commits(self.location)

    def check_layout(self) -> None:
        """Raise ``InputError`` if the table must be migrated to date partitions before rows can be added."""
        if self.has_undated_files():
            raise InputError(
                f"{self.location.url} isn't laid out by day; migrate it first"
            )

    def has_applied(self, name: str | None) -> bool:
        """Return whether a commit with this name exists."""
        return name is not None and swaps.is_committed(self.location, name)

    def append(self, rows: DataFrame, name: str | None = None) -> int:
        """Append rows to the table."""
        return self._change(rows, [], name)

    def add_missing(self, rows: DataFrame, key_cols: list[str]) -> int:
        """Insert rows whose key isn't in the table yet. Existing files are never rewritten."""
        self.recover()
        if not self.is_empty():
            stored_keys = self.read_days_of(rows).select(*key_cols).distinct()
            matched_keys = stored_keys.join(
                rows.select(*key_cols).distinct(), key_cols, "left_semi"
            )
            rows = without(rows, matched_keys)
        return self.append(rows)

    def add_lacking(self, rows: DataFrame, key_cols: list[str]) -> int:
        """Insert rows not yet in the table (EXCEPT ALL semantics), even if their key is partially stored."""
        self.recover()
        return self.append(
            rows if self.is_empty() else self._compared(rows, key_cols).added()
        )

    def upsert(
        self, rows: DataFrame, key_cols: list[str], name: str | None = None
    ) -> int:
        """Insert rows, replacing all existing rows with a matching key. Keys containing a null never match."""
        return self.exchange(rows.select(*key_cols).distinct(), rows, name)

    def exchange(
        self, delete_keys: DataFrame, rows: DataFrame, name: str | None = None
    ) -> int:
        """Delete the rows that match ``delete_keys`` and insert ``rows``.

        Only files containing a deleted row are rewritten, so the cost scales with the size of the change
        rather than the size of the partition.
        """
        self.recover()
        if self.is_empty() or self.has_applied(name):
            return self.append(rows, name)
        keys_df = materialise_lookup_table(delete_keys)
        key_cols = delete_keys.columns
        matched_df = (
            self._scan_days_of(keys_df)
            .select(FILE_COLUMN, *key_cols)
            .distinct()
            .join(keys_df, key_cols, "left_semi")
        )
        urls = [
            row[FILE_COLUMN]
            for row in matched_df.select(FILE_COLUMN).distinct().collect()
        ]
        if urls:
            retained_df = without(self.read_files(urls), keys_df)
            rows = conform_to_schema(rows, self.schema).unionByName(retained_df)
        return self._change(rows, [self.location.relative(url) for url in urls], name)

    def replace_days(self, rows: DataFrame, key_cols: list[str]) -> int:
        """Replace the contents of only the date partitions present in ``rows``, diffing by ``key_cols``.

        Partitions with only inserts are appended to, so downstream consumers don't see rows twice.
        Only partitions with deleted or updated rows are rewritten.
        """
        self.recover()
        if self.is_empty():
            return self.append(rows)
        diff = self._compared(rows, key_cols)
        rewrite_days = collect_distinct_dates(diff.removed(), self.day)
        needs_rewrite = F.col(self.day).isin(rewrite_days).eqNullSafe(True)
        output_df = (
            conform_to_schema(rows, self.schema)
            .filter(needs_rewrite)
            .union(diff.added().filter(~needs_rewrite))
        )
        return self._change(
            output_df,
            [
                file
                for day in rewrite_days
                for file in self._files(f"{self.day}={day}/")
            ],
        )

    def replace_all(self, rows: DataFrame, name: str | None = None) -> int:
        """Overwrite the whole table with ``rows``, which may be derived from the table itself."""
        self.recover()
        return self._commit(rows, self._all_files(), name)

    def recover(self) -> None:
        """Apply any committed but unfinished swaps. Call this before a read-modify-write."""
        swaps.apply_pending_swaps(self.location)

    def _compared(self, rows: DataFrame, key_cols: list[str]) -> TableDiff:
        return TableDiff(
            conform_to_schema(rows, self.schema), self.read_days_of(rows), key_cols
        )

    def _change(
        self, rows: DataFrame, replaced_files: list[str], name: str | None = None
    ) -> int:
        self.check_layout()
        self.recover()
        return self._commit(rows, replaced_files, name)

    def _commit(
        self, rows: DataFrame, replaced_files: list[str], name: str | None
    ) -> int:
        if self.has_applied(name):
            return 0
        swap = swaps.Swap(replaces=replaced_files)
        rows_written = self._write(rows, f"{self.location.url}/{swap.stage}")
        # Spark writes a file even for zero rows. Skip no-op commits so an idle stream doesn't add empty files.
        if rows_written or swap.replaces or name or self.is_empty():
            swaps.commit(self.location, swap, name)
        return rows_written

    def _write(self, rows: DataFrame, url: str) -> int:
        observation = Observation()
        rows = self._gathered(conform_to_schema(rows, self.schema)).observe(
            observation, F.count("*").alias("rows")
        )
        writer = self._ordered(rows).write.option(
            "maxRecordsPerFile", self.rows_per_file
        )
        writer.save(url, self.form, partitionBy=self.day, **FORMAT_OPTIONS[self.form])
        return observation.get["rows"]

    def _gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date to merge small partitions and split large ones, as each task writes a file per date."""
        if not self.day or self.copies_days:
            return rows
        if can_rebalance(rows):
            return rows.hint("rebalance", self.day)
        # Range partitioning also co-locates each date, and the hash lets a large date span several partitions.
        return rows.repartitionByRange(self.day, F.xxhash64(*rows.columns))

    def _ordered(self, rows: DataFrame) -> DataFrame:
        return rows

    def _files(self, subdir: str) -> list[str]:
        return self.location.glob(f"{subdir}{swaps.VISIBLE_FILES_GLOB}.{self.form}")

    def _all_files(self) -> list[str]:
        """List every file Spark reads as part of the table, regardless of name or directory depth."""
        return (
            []
            if self.is_empty()
            else [self.location.relative(url) for url in self.read().inputFiles()]
        )

    def _scan_days_of(self, rows: DataFrame) -> DataFrame:
        return self._scan(
            collect_distinct_dates(rows, self.day)
            if self.day and not self.is_empty()
            else None
        )

    def _scan(self, days: Iterable[date] | None) -> DataFrame:
        partition_dirs = [""] if days is None else [f"{self.day}={day}" for day in days]

        def load_partitions(base_dir: str) -> DataFrame:
            existing_dirs = filter(
                self.location.exists, (base_dir + subdir for subdir in partition_dirs)
            )
            return self._load(
                [self.location.pattern(subdir) for subdir in existing_dirs], base_dir
            )

        df = load_partitions("")
        for swap in swaps.get_pending_swaps(self.location).values():
            is_replaced = F.col(FILE_COLUMN).isin(
                [self.location.encoded(file) for file in swap.replaces]
            )
            df = df.filter(~is_replaced).unionByName(load_partitions(swap.stage))
        return df

    def _load(self, paths: list[str], base_dir: str = "") -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema).withColumn(
                FILE_COLUMN, F.lit("")
            )
        options = (
            {}
            if self.location.is_file()
            else {"basePath": f"{self.location.url}/{base_dir}"}
        )
        df = self.spark.read.load(
            paths, self.form, self.schema, **FORMAT_OPTIONS[self.form], **options
        )
        return df.selectExpr(
            *(f"`{name}`" for name in self.schema.names),
            f"_metadata.file_path AS {FILE_COLUMN}",
        )


def _get_output_store(rows: DataFrame, path: str, form: str) -> Store:
    """Return an unpartitioned output store. The directory must be new or contain only previous output."""
    store = Store(rows.sparkSession, path, rows.schema, day=None, form=form)
    for entry in store.location.glob(swaps.VISIBLE_FILES_GLOB):
        if not (entry.startswith("part-") and entry.endswith(f".{form}")):
            raise InputError(
                f"{store.location.url} holds other content, such as {entry}"
            )
    return store


def save_table(rows: DataFrame, path: str, form: str = "parquet") -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads the saved data."""
    store = _get_output_store(rows, path, form)
    store.replace_all(rows)
    return store.read()


def quarantine_rows(rows: DataFrame, path: str) -> int:
    """Save rejected rows for manual review and return the row count."""
    return _get_output_store(rows, path, "parquet").replace_all(rows)
