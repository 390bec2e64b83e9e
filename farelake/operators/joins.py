"""Skew-resistant joins that avoid shuffling the large side where possible.

Adaptive query execution (AQE) is not enough for either goal. It switches to a broadcast join only after
shuffling both sides, and it misses a hot key whose rows compress well or that is joined with an aggregate.
The narrow side is therefore materialised and measured first. It is broadcast if it fits within the session's
``spark.farelake.broadcastBytes``; otherwise the join is salted.
"""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.evaluation import (
    repartition_for_fan_out,
    get_shuffle_partitions,
)
from farelake.workspace import materialise, materialise_with_metrics

BROADCAST_THRESHOLD_CONF = "spark.farelake.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024**2
# Hash table overhead per value, on top of its size as a string.
BYTES_PER_VALUE = 16
# Hash table footprint of one 64-bit bitmap word, including its index.
BYTES_PER_BITMAP_WORD = 64
# Maximum salt buckets for a fan-out join, which replicates all matches once per bucket.
FAN_OUT_SALT_BUCKETS = 256

_size_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's maximum broadcast size in bytes."""
    return int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(DEFAULT_BROADCAST_BYTES)
        )
    )


def materialise_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialise a table and estimate its size in one pass. Joins in this module reuse the result as is."""
    if rows not in _size_cache:
        row_text = F.concat_ws(
            "", *(F.col(name).cast("string") for name in rows.columns)
        )
        rows, metrics = materialise_with_metrics(
            rows,
            size=F.sum(F.octet_length(row_text) + BYTES_PER_VALUE * len(rows.columns)),
        )
        _size_cache[rows] = metrics["size"] or 0
    return rows


def _materialise_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    rows = materialise_lookup_table(rows)
    return rows, _size_cache[rows]


def _explode_salts(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _hash_join_key(rows: DataFrame, key: list[str]) -> Column:
    """Hash the join key after casting it to its types in ``rows``, so both sides produce the same hash."""
    return F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in key))


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides, splitting each hot key in proportion to its row count.

    A key is hot if it has more rows than the average shuffle partition, so there are always fewer hot keys than
    partitions. A row's salt is derived from its partition ID, so it is stable across task retries.
    """
    key_hash = _hash_join_key(rows, key)
    key_counts, metrics = materialise_with_metrics(
        rows.groupBy(key_hash.alias("hot_key")).count(), rows=F.sum("count")
    )
    salts_per_key = F.ceil(
        F.col("count") * get_shuffle_partitions(rows) / F.lit(metrics["rows"])
    ).cast("int")
    hot_keys = F.broadcast(
        key_counts.select("hot_key", salts_per_key.alias("salts")).filter("salts > 1")
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, key_hash == F.col("hot_key"), "left").select(
            *df.columns, salt.alias("salt")
        )

    num_salts = F.coalesce("salts", F.lit(1))
    return with_salt(rows, F.spark_partition_id() % num_salts), with_salt(
        table, _explode_salts(num_salts)
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    size: int,
    key: list[str],
    how: str,
    nulls_match: bool,
) -> DataFrame:
    if size == 0:
        # An explicitly empty table lets the optimiser eliminate the join.
        table = table.limit(0)
    elif size <= get_broadcast_threshold(rows):
        table = F.broadcast(table)
    else:
        rows, table = _salt_hot_keys(rows, table, key)
        table, key = table.hint("merge"), [*key, "salt"]
    key_aliases = {name: f"listed_{name}" for name in key}
    equality_op = "<=>" if nulls_match else "="
    join_condition = F.expr(
        " AND ".join(
            f"`{name}` {equality_op} `{alias}`" for name, alias in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values(), "salt"
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key. ``how`` is inner, left, semi or anti."""
    return _join(rows, *_materialise_with_size(table), key, how, nulls_match)


def _split_by_bitmap(
    rows: DataFrame, table: DataFrame, key: list[str], seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a bitmap of the table's key hashes."""
    key_hash = F.xxhash64(_hash_join_key(rows, key), F.lit(seed))
    word_index = F.pmod(
        F.shiftright(key_hash, 6),
        F.lit(max(1, get_broadcast_threshold(rows) // BYTES_PER_BITMAP_WORD)),
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = materialise(
        table.groupBy(word_index.alias("bitmap_word")).agg(
            F.bit_or(bit_mask).alias("bitmap_bits")
        )
    )
    probed = rows.join(F.broadcast(bitmap), word_index == F.col("bitmap_word"), "left")
    might_match = F.coalesce("bitmap_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, key: list[str], *, nulls_match: bool = False
) -> DataFrame:
    """Perform a left ``lookup_join`` optimised for wide rows with a low match rate.

    If the table is too large to broadcast, a bitmap of its key hashes is broadcast as a pre-filter. Only possible
    matches are shuffled for the exact join, and a second pass appends the remaining rows without a shuffle.
    """
    table, size = _materialise_with_size(table)
    if size <= get_broadcast_threshold(rows):
        return _join(rows, table, size, key, "left", nulls_match)
    candidates, unmatched = _split_by_bitmap(rows, table, key)
    return _join(candidates, table, size, key, "left", nulls_match).unionByName(
        unmatched, allowMissingColumns=True
    )


def sparse_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join wide rows with a low match rate. Unlike in ``without``, key comparison is null-safe.

    If ``keys`` is too large to broadcast, a bitmap of the key hashes is broadcast as a pre-filter. Its few false
    positives are identified from the key columns alone, so the dropped rows don't need to be shuffled.
    """
    key = keys.columns
    threshold = get_broadcast_threshold(rows)
    keys, size = _materialise_with_size(keys)
    if size <= threshold:
        return _join(rows, keys, size, key, "anti", nulls_match=True)
    candidates, unmatched = _split_by_bitmap(rows, keys, key)
    false_positives, size = _materialise_with_size(
        candidates.select(*key).distinct().exceptAll(keys)
    )
    if size > threshold:
        candidates, _ = _split_by_bitmap(candidates, false_positives, key, seed=1)
    return unmatched.unionByName(
        _join(candidates, false_positives, size, key, "semi", nulls_match=True)
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with a match in ``keys``, joining on all its columns. Keys containing nulls never match.

    An initial load selects nearly every key. If ``keys`` is too large to broadcast, its complement may still fit.
    """
    key = keys.columns
    threshold = get_broadcast_threshold(rows)
    keys, size = _materialise_with_size(keys)
    if size > threshold:
        unmatched_keys, unmatched_size = _materialise_with_size(
            rows.select(*key).distinct().join(keys, key, "left_anti")
        )
        if unmatched_size <= threshold:
            return _join(
                rows, unmatched_keys, unmatched_size, key, "anti", nulls_match=True
            )
    return _join(rows, keys, size, key, "semi", nulls_match=False)


def without(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``rows`` with ``keys`` on all columns of ``keys``. Keys containing nulls never match."""
    return lookup_join(rows, keys, keys.columns, "anti")


def fan_out(
    rows: DataFrame, matches: DataFrame, key: list[str], spread_by: list[str]
) -> DataFrame:
    """Inner-join on a low-cardinality key where every row has many matches.

    The output is much larger than the input, so the rows are first repartitioned by ``spread_by``.
    If ``matches`` is too large to broadcast, every key is salted.
    """
    matches, size = _materialise_with_size(matches)
    if size <= get_broadcast_threshold(rows):
        return repartition_for_fan_out(rows, *spread_by).join(F.broadcast(matches), key)
    num_salts = F.lit(min(get_shuffle_partitions(rows), FAN_OUT_SALT_BUCKETS))
    salted_key = [*key, "salt"]
    salted_rows = rows.withColumn("salt", F.pmod(F.hash(*spread_by), num_salts))
    replicated_matches = matches.withColumn("salt", _explode_salts(num_salts))
    return (
        repartition_for_fan_out(salted_rows, *salted_key)
        .join(
            repartition_for_fan_out(replicated_matches, *salted_key).hint("merge"),
            salted_key,
        )
        .drop("salt")
    )
