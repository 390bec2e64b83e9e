"""Utilities for running Python on executors over size-bounded Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple
from weakref import WeakKeyDictionary, WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.rows import named, with_struct_fields
from farelake.sources.locations import Location
from farelake.workspace import new_workspace_path

# Arrays derived from a batch take roughly 20 times its size.
BATCH_BYTES = 4 * 1024**2

Compute = Callable[[pa.Array], list[pa.Array]]


class _ComputeStep(NamedTuple):
    """The arguments of a ``with_computed`` call."""

    rows: DataFrame
    source: Column
    schema: str
    compute: Compute
    batch_bytes: int


_shipped_contexts = WeakSet()
_steps_by_result: WeakKeyDictionary[DataFrame, _ComputeStep] = WeakKeyDictionary()


def _iter_modules(directory: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including replacements for lost executors."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, source in _iter_modules(files("farelake"), "farelake"):
            archive.writestr(path, source)
    library_dir = Location(spark, new_workspace_path(spark, "library"))
    archive_name = f"{library_dir.url.rpartition('/')[2]}.zip"
    library_dir.write_bytes(archive_name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(library_dir.encoded(archive_name))
    _shipped_contexts.add(spark.sparkContext)


def slices(
    batch: pa.Array | pa.RecordBatch, limit: int = BATCH_BYTES
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch into slices of at most ``limit`` bytes. An oversized row is yielded as its own slice."""
    if len(batch) > 1 and batch.nbytes > limit:
        yield from slices(batch[: len(batch) // 2], limit)
        yield from slices(batch[len(batch) // 2 :], limit)
    elif len(batch):
        yield batch


def with_computed(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Compute,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to ``source``. Only ``source`` is sent to Python."""
    ship_library(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    @F.arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(batch, batch_bytes):
                yield pa.StructArray.from_arrays(compute(chunk), return_type.names)
        pa.default_memory_pool().release_unused()

    result = with_struct_fields(df, compute_udf(source))
    _steps_by_result[result] = _ComputeStep(df, source, schema, compute, batch_bytes)
    return result


def with_derived(
    df: DataFrame, column_name: str, schema: str, compute: Compute
) -> DataFrame:
    """Apply ``with_computed`` to ``column_name``, fusing both UDFs if the previous step computed that column.

    Without fusion, Spark would use two Python workers per task and pass the column between them through the JVM.
    The workers would also swap roles between tasks and lose their cached state.
    """
    previous_step = None if df.is_cached else _steps_by_result.get(df)
    computed_names = (
        StructType.fromDDL(previous_step.schema).names if previous_step else []
    )
    if column_name not in computed_names:
        return with_computed(df, named(column_name), schema, compute)
    compute_previous = previous_step.compute
    column_index = computed_names.index(column_name)

    def compute_fused(batch: pa.Array) -> list[pa.Array]:
        columns = compute_previous(batch)
        return [*columns, *compute(columns[column_index])]

    return with_computed(
        previous_step.rows,
        previous_step.source,
        f"{previous_step.schema}, {schema}",
        compute_fused,
        previous_step.batch_bytes,
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data buffer of a string or binary array, without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def from_raw_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and a data buffer. Inverse of ``to_raw_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
