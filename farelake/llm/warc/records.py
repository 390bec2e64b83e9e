"""Build and parse WARC records (ISO 28500). Each record is compressed separately to allow random access."""

import zlib
from typing import NamedTuple

from farelake.llm.warc.zip_directory import GZIP, ArchiveError

LINE_END = b"\r\n"
BLANK_LINE = LINE_END * 2
GZIP_MAGIC = b"\x1f\x8b"


class WarcRecord(NamedTuple):
    """A parsed WARC record. Header names are lowercased."""

    headers: dict[str, str]
    http_status: int | None
    http_headers: dict[str, str]
    payload: bytes


def build_record(
    headers: dict[str, object], block: bytes, compression_level: int
) -> bytes:
    """Build a WARC record as a gzip member, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, compression_level, GZIP
    )


def _split_message(message: bytes) -> tuple[str, dict[str, str], bytes]:
    header_bytes, _, body = message.partition(BLANK_LINE)
    first_line, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, colon, value in fields if colon},
        body,
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode HTTP chunked transfer encoding.

    Some crawlers decode the body but keep the header, so a body that can't be parsed is returned unchanged.
    """
    chunks, pos = [], 0
    try:
        while (
            size := int(
                body[pos : (line_end := body.index(LINE_END, pos))].partition(b";")[0],
                16,
            )
        ) > 0:
            chunks.append(body[line_end + 2 : line_end + 2 + size])
            pos = line_end + size + 4
    except ValueError:
        return body
    return b"".join(chunks)


def parse_record(data: bytes) -> WarcRecord:
    """Parse one record, gzipped or not. The payload is the body for HTTP messages, otherwise the whole block."""
    try:
        version, headers, remainder = _split_message(
            zlib.decompress(data, GZIP) if data[:2] == GZIP_MAGIC else data
        )
    except zlib.error as error:
        raise ArchiveError(f"the record can't be decompressed: {error}") from error
    content_length = headers.get("content-length", "")
    if (
        not version.startswith("WARC/")
        or not content_length.isdecimal()
        or int(content_length) > len(remainder)
    ):
        raise ArchiveError("the bytes aren't a whole WARC record")
    block = remainder[: int(content_length)]
    if not headers.get("content-type", "").startswith("application/http"):
        return WarcRecord(headers, None, {}, block)
    status_line, http_headers, body = _split_message(block)
    status = status_line.partition(" ")[2][:3]
    is_chunked = "chunked" in http_headers.get("transfer-encoding", "").lower()
    payload = _decode_chunked_body(body) if is_chunked else body
    return WarcRecord(
        headers, int(status) if status.isdecimal() else None, http_headers, payload
    )
