"""Read WARC records directly from ZIP packages without extracting them.

``read_index`` loads the packages' indexes as a DataFrame of byte ranges. Filter it by URL, time or type, and
``read_records`` fetches only those ranges. The ranges are repartitioned, so a large package is read by many tasks.
"""

import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farelake.llm.batches import BATCH_BYTES, ship_library
from farelake.llm.files import open_file
from farelake.llm.warc import zip_directory
from farelake.llm.warc.records import parse_record
from farelake.llm.warc.zip_directory import ArchiveError, ZipMember
from farelake.operators.joins import lookup_join
from farelake.sources.locations import Location, validate_paths

PACKAGE_GLOB = "*.{wacz,zip}"
ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
INDEX_BATCH_ROWS = 10_000
# Records that start in the same 2 MiB segment go to one task, which coalesces nearby ranges into a single read.
SEGMENT_BITS = 21
MAX_GAP_BYTES = 64 * 1024

LOCATION_FIELDS = [
    ("package", pa.string()),
    ("offset", pa.int64()),
    ("length", pa.int64()),
]
HEADERS_TYPE = pa.map_(pa.string(), pa.string())
INDEX_SCHEMA = pa.schema(
    [
        *LOCATION_FIELDS,
        *(
            (name, pa.string())
            for name in ("member", "url", "timestamp", "mime", "digest")
        ),
    ]
)
RECORDS_SCHEMA = pa.schema(
    [
        *LOCATION_FIELDS,
        *((name, pa.string()) for name in ("record_type", "url", "payload_digest")),
        ("headers", HEADERS_TYPE),
        ("http_status", pa.int32()),
        ("http_headers", HEADERS_TYPE),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def _read_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    chunks = zip_directory.read_member(file, index)
    partial_line = b""
    for chunk in (
        zip_directory.decompress_chunks(chunks, zip_directory.GZIP)
        if index.name.endswith(".gz")
        else chunks
    ):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _parse_index_line(line: bytes, archives: dict[str, tuple[ZipMember, int]]) -> dict:
    """Parse a CDXJ line, converting its offset from member-relative to package-relative."""
    _, timestamp, fields = line.split(b" ", 2)
    entry = json.loads(fields)
    offset = int(entry["offset"])
    length = int(entry["length"])
    member, data_offset = archives[entry["filename"].rpartition("/")[2]]
    if member.method != zip_directory.STORED:
        raise ArchiveError(
            f"{member.name} is compressed as a whole, so its records can't be read by range"
        )
    if min(offset, length) < 0 or offset + length > member.size:
        raise ArchiveError(f"the index points outside {member.name}")
    location = {"member": member.name, "offset": data_offset + offset, "length": length}
    return entry | location | {"timestamp": timestamp.decode()}


def _read_index_entries(package_url: str) -> Iterator[dict]:
    try:
        with open_file(package_url) as file:
            members = zip_directory.read_directory(file)
            archives = {
                member.name.rpartition("/")[2]: (
                    member,
                    zip_directory.read_data_offset(file, member),
                )
                for member in members
                if member.name.endswith(ARCHIVE_SUFFIXES)
            }
            indexes = [
                member for member in members if member.name.endswith(INDEX_SUFFIXES)
            ]
            if archives and not indexes:
                raise ArchiveError("it has no CDXJ index")
            for index in indexes:
                for line in _read_index_lines(file, index):
                    if line.strip() and not line.startswith(b"!"):
                        yield _parse_index_line(line, archives) | {
                            "package": package_url
                        }
    except (ValueError, KeyError, zlib.error) as error:
        raise ArchiveError(f"{package_url} can't be read: {error!r}") from error


def _read_index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for path in batch["path"].to_pylist()
        for entry in _read_index_entries(path)
    )
    while rows := list(islice(entries, INDEX_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, INDEX_SCHEMA)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per indexed record in the packages at or under ``path``, with its byte range in the package.

    Only ZIP central directories and indexes are read. A path with no packages returns no rows. A corrupt central
    directory or index fails the job with an error naming the package, since the number of lost records is unknown.
    """
    validate_paths(spark, [path])
    ship_library(spark)
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=PACKAGE_GLOB, recursiveFileLookup=True
    )
    packages_df = reader.load(Location(spark, path).pattern()).select("path")
    return packages_df.mapInArrow(_read_index_batches, from_arrow_schema(INDEX_SCHEMA))


def _group_nearby_ranges(locations: Iterable[dict]) -> Iterator[list[dict]]:
    def can_coalesce(previous: dict, current: dict) -> bool:
        same_segment = (
            previous["offset"] >> SEGMENT_BITS == current["offset"] >> SEGMENT_BITS
        )
        gap = current["offset"] - previous["offset"] - previous["length"]
        return (
            previous["package"] == current["package"]
            and same_segment
            and gap <= MAX_GAP_BYTES
        )

    group = []
    for location in locations:
        if group and not can_coalesce(group[-1], location):
            yield group
            group = []
        group.append(location)
    if group:
        yield group


def _parse_record_columns(data: bytes) -> dict:
    try:
        record = parse_record(data)
    except ArchiveError as error:
        return {"error": str(error)}
    return record._asdict() | {
        "record_type": record.headers.get("warc-type"),
        "url": record.headers.get("warc-target-uri"),
        "payload_digest": record.headers.get("warc-payload-digest"),
    }


def _read_record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for group in _group_nearby_ranges(
        location for batch in batches for location in batch.to_pylist()
    ):
        start = group[0]["offset"]
        end = max(location["offset"] + location["length"] for location in group)
        with open_file(group[0]["package"]) as file:
            data = zip_directory.read_range(file, start, end - start)
        for location in group:
            pos = location["offset"] - start
            rows.append(
                location | _parse_record_columns(data[pos : pos + location["length"]])
            )
            buffered_bytes += location["length"] + len(rows[-1].get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORDS_SCHEMA)


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the record for each row of ``read_index``, including its type, URL, headers and ``payload``.

    A corrupt record produces a row with nulls and an ``error``. A revisit record has an empty payload until
    ``resolve_revisits`` populates it. Rows without a byte range are skipped, and other columns are ignored.
    """
    ship_library(index_df.sparkSession)
    return (
        index_df.select("package", "offset", "length")
        .dropna()
        .repartition("package", F.shiftright("offset", SEGMENT_BITS))
        .sortWithinPartitions("package", "offset")
        .mapInArrow(_read_record_batches, from_arrow_schema(RECORDS_SCHEMA))
    )


def resolve_revisits(
    records_df: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Populate each revisit's ``columns`` from a response with the same ``payload_digest``, or nulls if none matches.

    To shuffle less data, derive the columns you need from the payload first and resolve those instead.
    ``records_df`` is scanned several times and should be materialised.
    """
    columns = list(columns)
    join_keys = ["payload_digest"]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit).drop(*columns)
    responses_df = records_df.where("record_type = 'response'").select(
        *join_keys, *columns
    )
    originals_df = lookup_join(
        responses_df, revisits_df.select(*join_keys).distinct(), join_keys, "semi"
    ).dropDuplicates(join_keys)
    return records_df.where(~is_revisit).unionByName(
        lookup_join(revisits_df, originals_df, join_keys, "left")
    )
