"""Row fingerprints and aggregate checksums."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: list[str]) -> Column:
    """Compute a 64-bit hash of the columns. ``xxhash64`` skips nulls, so flags distinguish (null, x) from (x, null)."""
    return F.xxhash64(*columns, *(F.isnull(name) for name in columns))


def checksum(columns: list[str]) -> Column:
    """Compute an order-independent checksum over a group's rows, including duplicates."""
    return F.sum(fingerprint(columns).cast("decimal(38,0)"))
