"""Row-level diff between two versions of a table, preserving duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.hashing import checksum
from farelake.operators.joins import lookup_join
from farelake.workspace import materialise_with_metrics

IN_BOTH_CONDITION = "new IS NOT NULL AND old IS NOT NULL"
CHANGED_CONDITION = "new != old"


class TableDiff:
    """Compare two tables with the same columns, grouping rows by ``key``.

    Checksums identify the groups that differ, so only their rows are shuffled for comparison.
    """

    def __init__(self, new: DataFrame, old: DataFrame, key: list[str]):
        self._tables = {"new": new, "old": old}
        self._key = key
        new_checksums, old_checksums = (
            df.groupBy(*key).agg(checksum(df.columns).alias(name))
            for name, df in self._tables.items()
        )
        self._units, self._counts = materialise_with_metrics(
            new_checksums.unionByName(old_checksums, allowMissingColumns=True)
            .groupBy(*key)
            .agg(*(F.max(name).alias(name) for name in self._tables)),
            new=F.count("new"),
            old=F.count("old"),
            both=F.count_if(F.expr(IN_BOTH_CONDITION)),
        )

    def added(self) -> DataFrame:
        """Return the rows present only in the new version."""
        return self._only_in("new", "old")

    def removed(self) -> DataFrame:
        """Return the rows present only in the old version."""
        return self._only_in("old", "new")

    def _only_in(self, version: str, other: str) -> DataFrame:
        def filter_by_keys(name: str, condition: str, how: str) -> DataFrame:
            matching_keys = self._units.filter(condition).select(*self._key)
            return lookup_join(
                self._tables[name], matching_keys, self._key, how, nulls_match=True
            )

        # Semi-join on the keys exclusive to this version or anti-join on the shared keys, whichever set is smaller.
        mostly_shared = 2 * self._counts["both"] > self._counts[version]
        unmatched_rows = (
            filter_by_keys(version, f"{other} IS NULL", "semi")
            if mostly_shared
            else filter_by_keys(version, IN_BOTH_CONDITION, "anti")
        )
        return unmatched_rows.union(
            filter_by_keys(version, CHANGED_CONDITION, "semi").exceptAll(
                filter_by_keys(other, CHANGED_CONDITION, "semi")
            )
        )
