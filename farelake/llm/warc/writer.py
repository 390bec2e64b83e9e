"""Write pages as WARC records in indexed ZIP packages, deduplicating identical payloads."""

import base64
import hashlib
import json
import re
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import ship_library, slices
from farelake.llm.files import commit, create_file, new_attempt_path, output_folder
from farelake.llm.rows import clean_text_column
from farelake.llm.warc.records import build_record
from farelake.operators.joins import lookup_join

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
PAGE_LIST = "pages/pages.jsonl"
PAGE_ID_HEADER = "WARC-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
PLACEHOLDER_URL = "about:blank"
URL_PARTS_PATTERN = re.compile(r"[^:]*://(?:www\.)?([^/?#]*)([^#]*)")
MIN_REVISIT_BYTES = 1_000
RECORDS_PER_PACKAGE = 100_000


def _sanitise_target_uri(url: str) -> str:
    """Percent-encode the URL so that spaces and line breaks can't terminate a header or an index field."""
    return quote(url, safe=string.punctuation) or PLACEHOLDER_URL


def _build_record_id(page: dict, digest: str) -> str:
    record_key = repr((page["page_id"], page["url"], digest))
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>"


def _build_surt_key(uri: str) -> str:
    """Build the SURT key used to sort the index, such as ``com,example)/path``."""
    parts = URL_PARTS_PATTERN.match(uri.lower())
    return (
        f"{','.join(reversed(parts[1].split('.')))}){parts[2] or '/'}"
        if parts
        else f"){uri.lower()}"
    )


def _add_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write an uncompressed ZIP member and return its entry for the package manifest."""
    digest, size = hashlib.sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


@dataclass(frozen=True)
class _PackageWriter:
    url: str
    date: str
    package_records: int
    compression_level: int

    def write_partition(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for chunk in slices(batch)
            for page in chunk.to_pylist()
        )
        attempt_path = new_attempt_path()
        for package_number, first_page in zip(count(), pages):
            path = f"{attempt_path}/pages-{TaskContext.get().partitionId():08d}-{package_number:04d}.wacz"
            self._write_package(f"{self.url}/{path}", chain([first_page], pages))
            yield pa.record_batch({"path": [path]})

    def _write_package(self, url: str, pages: Iterator[dict]) -> None:
        index_lines = []
        page_lines = [json.dumps({"format": "json-pages-1.0", "id": "pages"})]
        timestamp = re.sub(r"\D", "", self.date)

        def generate_records() -> Iterator[bytes]:
            offset = 0
            for _, page in zip(range(self.package_records), pages):
                entry, record = self._record(page)
                entry |= {
                    "offset": offset,
                    "length": len(record),
                    "filename": ARCHIVE.rpartition("/")[2],
                }
                index_lines.append(
                    f"{_build_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}"
                )
                page_lines.append(json.dumps({"url": entry["url"], "ts": self.date}))
                offset += len(record)
                yield record

        with create_file(url) as file, zipfile.ZipFile(file, "w") as package:
            resources = [_add_member(package, ARCHIVE, generate_records())]
            for name, lines in ((INDEX, sorted(index_lines)), (PAGE_LIST, page_lines)):
                resources.append(
                    _add_member(package, name, ["\n".join([*lines, ""]).encode()])
                )
            manifest = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(
                package, "datapackage.json", [json.dumps(manifest, indent=1).encode()]
            )

    def _record(self, page: dict) -> tuple[dict, bytes]:
        """Build the index entry and WARC record for a page."""
        original = page["original"]
        uri = _sanitise_target_uri(page["url"])
        digest = f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}"
        headers = {
            "WARC-Type": "revisit" if original else "response",
            "WARC-Record-ID": _build_record_id(page, digest),
            "WARC-Date": self.date,
            "WARC-Target-URI": uri,
            PAGE_ID_HEADER: page["page_id"],
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
        }
        if original:
            headers |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": _build_record_id(original, digest),
                "WARC-Refers-To-Target-URI": _sanitise_target_uri(original["url"]),
                "WARC-Refers-To-Date": self.date,
            }
        block = HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
            b"" if original else page["payload"]
        )
        entry = {
            "url": uri,
            "mime": "warc/revisit" if original else "text/html",
            "status": "200",
            "digest": digest,
        }
        return entry, build_record(headers, block, self.compression_level)


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return the pages with their payload and digest, plus the ID and URL of the ``original`` for each revisit."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages_df = pages_df.select(
        F.col("page_id").cast("long"),
        clean_text_column("url").alias("url"),
        payload.alias("payload"),
    )
    pages_df = pages_df.withColumn("digest", F.sha1("payload"))
    duplicate_digests_df = (
        pages_df.filter(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    original = F.when(
        ~F.col("page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    return lookup_join(pages_df, duplicate_digests_df, ["digest"], "left").withColumn(
        "original", original
    )


def write_packages(
    pages_df: DataFrame,
    path: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    package_records: int = RECORDS_PER_PACKAGE,
    compression_level: int = 3,
) -> int:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, and return the number of packages.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the highest ID are written as
    responses and the rest as revisits. Null IDs rank lowest. Null HTML becomes an empty payload, a null or empty
    URL is written as ``about:blank``, and other columns are ignored. Empty input produces no packages.

    Each task starts a new package every ``package_records`` records, since it sorts a package's index in memory.
    ``path`` must be empty. A ``_SUCCESS`` marker is written once all packages are committed.
    """
    spark = pages_df.sparkSession
    output_dir = output_folder(spark, path)
    ship_library(spark)
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    writer = _PackageWriter(
        output_dir.url, warc_date, max(package_records, 1), compression_level
    )
    packages = (
        _with_originals(pages_df, min_revisit_bytes)
        .mapInArrow(writer.write_partition, "path string")
        .collect()
    )
    commit(output_dir, (package.path for package in packages))
    output_dir.write_text("_SUCCESS", "")
    return len(packages)
