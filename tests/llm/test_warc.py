"""Tests for WACZ packages: ZIP parsing against Python's zipfile, and WARC record round trips."""

import gzip
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from farelake.llm import queries
from farelake.llm.warc import reader, writer, zip_directory
from farelake.llm.warc.records import build_record, parse_record
from farelake.llm.warc.zip_directory import ArchiveError
from tests.llm.corpora import (
    assert_matches_sql,
    generate_words,
    table,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_RESPONSE_HEADERS = {
    "WARC-Type": "response",
    "Content-Type": "application/http; msgtype=response",
}


def build_archive(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data, compression in members:
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def build_index(records, filename):
    lines, offset = [b"!meta 0 {}"], 0
    for url, record in records.items():
        entry = {
            "url": url,
            "offset": str(offset),
            "length": str(len(record)),
            "filename": filename,
        }
        lines.append(f"key) 20260101000000 {json.dumps(entry)}".encode())
        offset += len(record)
    return b"\n".join(lines)


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_zip_and_zip64_archives(zip64, monkeypatch):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = [
        ("a/é.txt", b"stored" * 9, zipfile.ZIP_STORED),
        ("b", b"ab" * 2_000_000, zipfile.ZIP_DEFLATED),
    ]
    content = build_archive(
        [*members, ("empty", b"", zipfile.ZIP_STORED)],
        comment=b"PK\x05\x06" + b"decoy" * 9,
    )
    assert (b"PK\x06\x06" in content) == zip64
    file = pa.BufferReader(content)
    entries = zip_directory.read_directory(file)
    actual = {
        entry.name: b"".join(zip_directory.read_member(file, entry))
        for entry in entries
    }
    assert actual == {name: data for name, data, _ in members} | {"empty": b""}


def test_reads_member_at_offset_beyond_four_gigabytes(tmp_path):
    with (tmp_path / "sparse.zip").open("wb") as sparse_file:
        sparse_file.seek(2**32 + 5)
        with zipfile.ZipFile(sparse_file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.memory_map(str(tmp_path / "sparse.zip")) as file:
        (member,) = zip_directory.read_directory(file)
        assert member.header_offset > 2**32 and list(
            zip_directory.read_member(file, member)
        ) == [b"away"]


@pytest.mark.parametrize(
    "content",
    [b"", b"plain text " * 9, build_archive([("a", b"x", zipfile.ZIP_STORED)])[:-3]],
)
def test_rejects_file_without_valid_central_directory(content):
    with pytest.raises(ArchiveError):
        zip_directory.read_directory(pa.BufferReader(content))


def test_handles_chunked_uncompressed_and_truncated_records():
    block = (
        b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\nX-Long: a\r\n b\r\n\r\n"
    )
    block += b"3;x\r\nabc\r\n2\r\n\r\n\r\n0\r\n\r\n"
    record = parse_record(build_record(WARC_RESPONSE_HEADERS, block, 1))
    assert (record.http_status, record.http_headers["x-long"], record.payload) == (
        404,
        "a b",
        b"abc\r\n",
    )
    uncompressed = gzip.decompress(
        build_record({"WARC-Type": "resource"}, b"a\r\n\r\nb", 1)
    )
    assert parse_record(uncompressed).payload == b"a\r\n\r\nb"
    with pytest.raises(ArchiveError):
        parse_record(uncompressed[:-6])


def test_reads_third_party_package_by_byte_range(spark, tmp_path):
    valid_records = {
        url: build_record(
            WARC_RESPONSE_HEADERS, b"HTTP/1.1 200 OK\r\n\r\n" + url.encode(), 1
        )
        for url in ("one", "two")
    }
    # Simulate a record corrupted in transit.
    mixed_records = {
        "bad": valid_records["one"][:-9] + b"corrupted",
        "plain": gzip.decompress(valid_records["two"]),
    }
    members = [
        ("archive/a.warc.gz", b"".join(valid_records.values()), zipfile.ZIP_STORED),
        ("archive/b.warc", b"".join(mixed_records.values()), zipfile.ZIP_STORED),
        (
            "indexes/a.cdx.gz",
            b"".join(
                map(
                    gzip.compress,
                    build_index(valid_records, "a.warc.gz").splitlines(True),
                )
            ),
            0,
        ),
        ("indexes/b.cdxj", build_index(mixed_records, "b.warc"), zipfile.ZIP_DEFLATED),
    ]
    (tmp_path / "crawl.wacz").write_bytes(build_archive(members))
    index_df = reader.read_index(spark, str(tmp_path))
    actual = sorted(
        reader.read_records(index_df.where("url != 'one'")).collect(),
        key=lambda row: row.offset,
    )
    assert [(row.payload, bool(row.error)) for row in actual] == [
        (b"two", False),
        (None, True),
        (b"two", False),
    ]


def test_missing_index_error_includes_package_name(spark, tmp_path):
    (tmp_path / "bare.wacz").write_bytes(
        build_archive([("archive/a.warc", b"", zipfile.ZIP_STORED)])
    )
    with pytest.raises(PythonException, match="bare.wacz"):
        reader.read_index(spark, str(tmp_path)).collect()


def test_round_trip_preserves_edge_case_pages(spark, as_if_large, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    pages = [(i, f"https://www.example.com/{i}", large_html) for i in range(30)]
    pages += [
        (None, "https://example.org", large_html),
        (40, "a", small_html),
        (41, "a", small_html),
        (42, None, None),
        (43, "", ""),
    ]
    pages += [(44, "https://example.com/a b\r\nWARC-Type: x", "\r\n\r\nWARC/1.1\r\n")]
    pages += [
        (45, "https://example.com/long", " ".join(generate_words(1, 300_000)))
    ] * 2
    output_dir = tmp_path / "web archive"
    pages_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "digest", "payload"
    )
    assert (
        writer.write_packages(pages_df, str(output_dir), package_records=4)
        >= len(pages) / 4
    )
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as archive:
            assert archive.testzip() is None

    records_df = reader.read_records(
        reader.read_index(spark, str(output_dir))
    ).checkpoint()
    actual = [
        (row.headers.get("warc-page-id"), row)
        for row in reader.resolve_revisits(records_df).collect()
    ]
    expected = Counter(
        (None if page_id is None else str(page_id), html or "")
        for page_id, _, html in pages
    )
    assert (
        Counter((page_id, row.payload.decode()) for page_id, row in actual) == expected
    )
    revisits = {
        page_id: row.headers["warc-refers-to"]
        for page_id, row in actual
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(
        [None, *map(str, range(29))], dict(actual)["29"].headers["warc-record-id"]
    )
    assert dict(actual)["42"].url == "about:blank"


def test_empty_input_writes_no_records(spark, tmp_path):
    assert writer.write_packages(table(spark, [], PAGES_SCHEMA), str(tmp_path)) == 0
    assert reader.read_records(reader.read_index(spark, str(tmp_path))).collect() == []


def test_query_matches_reference_sql(spark, samples, tmp_path):
    pages_df = spark.read.parquet(f"{samples}/pages.parquet")
    pages_df.union(
        pages_df.selectExpr("page_id + 1000000", "url", "html")
    ).toPandas().to_parquet(tmp_path / "pages.parquet")
    assert_matches_sql(
        queries.archived_pages(spark, str(tmp_path)),
        queries.read_reference_sql("archived_pages"),
        str(tmp_path),
    )
