"""Tests for binary token files: layout, ordering and recovery from failed writes."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from farelake.errors import InputError
from farelake.llm import queries
from farelake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    table,
    with_conflicting_columns,
)


def test_shards_form_contiguous_token_stream_ordered_by_doc_id(
    spark, as_if_large, tmp_path, library_tokenizer
):
    sorted_rows = [(i - 5, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    sorted_rows += [(i, " ".join(generate_words(i, 20))) for i in range(100, 160)]
    sorted_rows += [
        (2**62, "a tie"),
        (2**62, "a tie"),
        (2**62, "b tie"),
        (None, "no id"),
        (None, "none either"),
    ]
    output_dir = tmp_path / "token files [1]"
    manifest = write_token_files(
        with_conflicting_columns(table(spark, sorted_rows[::-1])),
        str(output_dir),
        end_id=7,
    )

    encoded_docs = [
        [*library_tokenizer.encode(text or "").ids, 7] for _, text in sorted_rows
    ]
    starts = list(accumulate(map(len, encoded_docs), initial=0))
    shards = manifest["shards"]
    assert len(shards) > 1 and manifest["token_type"] == "<u2"
    memmaps = [
        np.memmap(output_dir / f"{shard['name']}.bin", "<u2", "r") for shard in shards
    ]
    assert np.concatenate(memmaps).tolist() == [
        token for document in encoded_docs for token in document
    ]
    offsets = [
        np.fromfile(output_dir / f"{shard['name']}.idx", "<u8")[:-1]
        + shard["token_base"]
        for shard in shards
    ]
    assert np.concatenate(offsets).tolist() == starts[:-1]

    expected = [
        (row[0], start, len(token_ids), token_ids)
        for row, start, token_ids in zip(sorted_rows, starts, encoded_docs)
    ]
    assert (
        sorted(
            read_token_files(spark, str(output_dir)).collect(),
            key=lambda row: row.start,
        )
        == expected
    )


@pytest.mark.parametrize(
    "text",
    ["concat(repeat('same opening ', 5), id)", "'a copy'"],
    ids=["different", "copies"],
)
def test_skewed_doc_id_is_spread_across_shards(spark, as_if_large, tmp_path, text):
    skewed_df = spark.range(2_400, numPartitions=8).selectExpr(
        "IF(id % 4 = 0, id, NULL) AS doc_id", f"{text} AS text"
    )
    shard_sizes = [
        shard["documents"]
        for shard in write_token_files(skewed_df, str(tmp_path), end_id=0)["shards"]
    ]
    assert sum(shard_sizes) == 2_400 and max(shard_sizes) < 800
    actual = sorted(
        read_token_files(spark, str(tmp_path)).select("start", "doc_id").collect()
    )
    assert [row.doc_id for row in actual] == [*range(0, 2_400, 4), *[None] * 1_800]


def test_supports_custom_tokenizer_and_uint32_token_ids(
    spark, tmp_path, tokenizer_folder
):
    tokenizer_path = str(tokenizer_folder / "word_bpe_49k.json")
    manifest = write_token_files(
        table(spark, [(1, "Two  Words.")]), str(tmp_path), tokenizer_path, end_id=70_000
    )
    assert manifest["token_type"] == "<u4"
    expected = [
        *Tokenizer.from_file(tokenizer_path)
        .encode("Two  Words.", add_special_tokens=False)
        .ids,
        70_000,
    ]
    assert read_token_files(spark, str(tmp_path)).first().token_ids == expected


def test_incomplete_output_is_unreadable_and_write_can_be_retried(spark, tmp_path):
    # Simulate the partial output a task leaves when its executor is lost.
    (tmp_path / "_attempts" / "lost").mkdir(parents=True)
    (tmp_path / "_attempts" / "lost" / "shard-00000000.bin").write_bytes(b"half")
    with pytest.raises(InputError, match="manifest"):
        read_token_files(spark, str(tmp_path))
    assert write_token_files(table(spark, []), str(tmp_path), end_id=0)["shards"] == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(InputError, match="empty folder"):
        write_token_files(table(spark, []), str(tmp_path), end_id=0)


def test_query_returns_offset_length_and_checksum_per_document(
    spark, samples, sample_texts, library_tokenizer
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        token_ids = [*library_tokenizer.encode(text).ids, 0]
        expected.append(
            (
                doc_id,
                start,
                len(token_ids),
                zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
            )
        )
        start += len(token_ids)
    assert sorted(queries.token_file_index(spark, samples).collect()) == expected
