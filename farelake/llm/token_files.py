"""Read and write a tokenized corpus as flat binary files that a training loop can memory-map.

The output directory contains ``manifest.json``, written last, and three little-endian files per shard:

* ``NAME.bin``: the concatenated token IDs of its documents, as uint16 if every ID fits, otherwise uint32;
* ``NAME.idx``: uint64 token offsets, one for the start of each document plus a final end offset;
* ``NAME.ids``: the document IDs, as int64. Documents with a null ID come last and have no entry.

The manifest lists the shards in order. A shard's ``token_base`` is the total token count of the preceding shards,
so global offsets need neither a second pass nor coordination between tasks.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.errors import InputError
from farelake.llm.batches import ship_library, slices
from farelake.llm.files import (
    commit,
    create_file,
    new_attempt_path,
    open_file,
    output_folder,
)
from farelake.llm.rows import named, clean_text_column
from farelake.llm.tokenizer import (
    LibraryTokenizer,
    create_batch_encoder,
    flatten_token_ids,
    build_token_ids_array,
    get_token_ids_type,
    read_tokenizer_definition,
)
from farelake.sources.locations import Location

MANIFEST_FILE = "manifest.json"
WRITTEN_SHARD_SCHEMA = "name string, attempt string, documents long, tokens long"
SHARD_SUFFIXES = ("bin", "idx", "ids")
OFFSET_TYPE, DOCUMENT_ID_TYPE = "<u8", "<i8"
READ_DOCUMENTS, READ_TOKENS = 10_000, 1024**2
TEXT_PREFIX_CHARS = 32


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    *,
    url: str,
    encoder: Broadcast,
    token_type: str,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    chunks = chain.from_iterable(map(slices, batches))
    if (first_chunk := next(chunks, None)) is None:
        return
    attempt_path = new_attempt_path()
    shard_name = f"shard-{TaskContext.get().partitionId():08d}"
    num_documents = num_tokens = 0
    with (
        create_file(f"{url}/{attempt_path}/{shard_name}.bin") as token_file,
        create_file(f"{url}/{attempt_path}/{shard_name}.idx") as offset_file,
        create_file(f"{url}/{attempt_path}/{shard_name}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for chunk in chain([first_chunk], chunks):
            offsets, token_ids = flatten_token_ids(encoder.value.encode(chunk["text"]))
            end_offsets = num_tokens + offsets[1:] + np.arange(1, len(chunk) + 1)
            token_file.write(
                np.insert(token_ids.astype(token_type), offsets[1:], end_id)
            )
            offset_file.write(end_offsets.astype(OFFSET_TYPE))
            id_file.write(
                chunk["doc_id"].drop_null().to_numpy().astype(DOCUMENT_ID_TYPE)
            )
            num_documents, num_tokens = num_documents + len(chunk), int(end_offsets[-1])
    yield pa.RecordBatch.from_pylist(
        [
            {
                "name": shard_name,
                "attempt": attempt_path,
                "documents": num_documents,
                "tokens": num_tokens,
            }
        ]
    )


def _partition_into_shards(texts_df: DataFrame) -> DataFrame:
    """Range-partition and sort rows by ``doc_id`` into balanced shards, even if most IDs are equal or null.

    Spark samples the keys to find partition boundaries, so the key includes only a prefix and a hash of the text.
    Duplicate rows are salted with their source partition ID, which is stable across task retries.
    """
    sort_keys = [
        F.col("doc_id").asc_nulls_last(),
        F.left("text", F.lit(TEXT_PREFIX_CHARS)),
        F.xxhash64("text"),
    ]
    partitioned_df = texts_df.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*sort_keys, "origin")
    return partitioned_df.sortWithinPartitions(*sort_keys).drop("origin")


def write_token_files(
    documents_df: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    *,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> dict:
    """Encode full texts with the tokenizers library, write them in ascending ID order and return the manifest.

    Each row becomes a document terminated by ``end_id``; a null or empty text produces only that token. Rows
    with the same ID are ordered by text prefix and then by hash, and may span shards. Null IDs sort last, and
    other columns are ignored. Empty input produces a manifest with no shards. One shard is written per shuffle
    partition, and ``path`` must be empty.
    """
    if not 0 <= end_id < 2**31:
        raise InputError("end_id must be from 0 to 2**31 - 1")
    spark = documents_df.sparkSession
    output_dir = output_folder(spark, path)
    definition = read_tokenizer_definition(spark, tokenizer_path)
    tokenizer = LibraryTokenizer(definition)
    token_type = "<u2" if max(tokenizer.largest_id, end_id) < 2**16 else "<u4"
    ship_library(spark)
    encoder = spark.sparkContext.broadcast(create_batch_encoder(tokenizer, definition))

    texts_df = documents_df.select(
        named(id_column).cast("long").alias("doc_id"),
        clean_text_column(text_column).alias("text"),
    )
    write_partition = partial(
        _write_shard,
        url=output_dir.url,
        encoder=encoder,
        token_type=token_type,
        end_id=end_id,
    )
    shards = sorted(
        _partition_into_shards(texts_df)
        .mapInArrow(write_partition, WRITTEN_SHARD_SCHEMA)
        .collect()
    )
    commit(
        output_dir,
        (
            f"{shard.attempt}/{shard.name}.{suffix}"
            for shard in shards
            for suffix in SHARD_SUFFIXES
        ),
    )
    token_bases = accumulate((shard.tokens for shard in shards), initial=0)
    manifest = {
        "token_type": token_type,
        "end_id": end_id,
        "shards": [
            {
                "name": shard.name,
                "documents": shard.documents,
                "tokens": shard.tokens,
                "token_base": token_base,
            }
            for shard, token_base in zip(shards, token_bases)
        ],
    }
    output_dir.write_text(MANIFEST_FILE, json.dumps(manifest, indent=1))
    return manifest


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read elements ``start`` to ``stop``, clamped to the file size. Zero-copy for memory-mapped files."""
    itemsize = np.dtype(dtype).itemsize
    start = min(start * itemsize, file.size())
    stop = min(stop * itemsize, file.size())
    file.seek(start)
    return np.frombuffer(file.read_buffer(stop - start), dtype)


def _read_shard(
    url: str, shard: dict, token_type: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    with (
        open_file(f"{url}/{shard['name']}.bin") as token_file,
        open_file(f"{url}/{shard['name']}.idx") as offset_file,
        open_file(f"{url}/{shard['name']}.ids") as id_file,
    ):
        expected_sizes = (
            shard["tokens"] * np.dtype(token_type).itemsize,
            (shard["documents"] + 1) * 8,
        )
        if (token_file.size(), offset_file.size()) != expected_sizes:
            raise OSError(
                f"{url}/{shard['name']} doesn't have the size that the manifest gives"
            )
        docs_read = 0
        while docs_read < shard["documents"]:
            offsets = _read_array_slice(
                offset_file, OFFSET_TYPE, docs_read, docs_read + READ_DOCUMENTS + 1
            ).astype(np.int64)
            batch_size = max(
                1, int(np.searchsorted(offsets, offsets[0] + READ_TOKENS)) - 1
            )
            offsets = offsets[: batch_size + 1]
            doc_ids = pa.array(
                _read_array_slice(
                    id_file, DOCUMENT_ID_TYPE, docs_read, docs_read + batch_size
                )
            )
            token_ids = _read_array_slice(
                token_file, token_type, offsets[0], offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays(
                        [doc_ids, pa.nulls(batch_size - len(doc_ids), pa.int64())]
                    ),
                    "start": offsets[:-1] + shard["token_base"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": build_token_ids_array(
                        offsets - offsets[0], token_ids, packed
                    ),
                }
            )
            docs_read += batch_size


def read_token_files(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    If ``packed`` is true, token IDs are returned as little-endian uint32 bytes instead of an array.
    """
    input_dir = Location(spark, path)
    if not input_dir.exists(MANIFEST_FILE):
        raise InputError(
            f"{input_dir.url} has no {MANIFEST_FILE}, so it wasn't written to its end"
        )
    ship_library(spark)
    url = input_dir.url
    manifest = spark.sparkContext.broadcast(
        json.loads(input_dir.read_text(MANIFEST_FILE))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_index in batch["id"].to_pylist():
                yield from _read_shard(
                    url,
                    manifest.value["shards"][shard_index],
                    manifest.value["token_type"],
                    packed,
                )

    num_shards = len(manifest.value["shards"])
    schema = f"doc_id long, start long, n_tokens long, token_ids {get_token_ids_type(packed)}"
    return spark.range(num_shards, numPartitions=max(num_shards, 1)).mapInArrow(
        read_partition, schema
    )
