"""Locate the members of a ZIP or ZIP64 file with a few range reads, following the ZIP specification (APPNOTE)."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8
ENCRYPTED_FLAG = 1
ZIP64_FIELD, IN_ZIP64_FIELD = 1, 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
CHUNK_BYTES = 1024**2
RAW_DEFLATE, GZIP = -15, 31

# Signature and struct layout for each record type. Unused fields are skipped.
EOCD_RECORD = b"PK\x05\x06", struct.Struct(
    "<4xH6xIIH"
)  # disk, directory size, directory offset, comment length
ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct(
    "<8xQ4x"
)  # offset of the ZIP64 EOCD record
ZIP64_EOCD_RECORD = b"PK\x06\x06", struct.Struct(
    "<16xI20xQQ"
)  # disk, directory size, directory offset
CENTRAL_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct(
    "<8xHH8xIIHHH8xI"
)  # flags, method, two sizes, three lengths, header offset
LOCAL_HEADER = b"PK\x03\x04", struct.Struct(
    "<26xHH"
)  # file name length, extra field length


class ArchiveError(ValueError):
    """Raised when a package or record is malformed."""


class ZipMember(NamedTuple):
    """A file in a ZIP package. ``size`` is its compressed size in bytes."""

    name: str
    method: int
    encrypted: bool
    size: int
    header_offset: int


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise ArchiveError(f"bytes {offset} to {offset + length} lie outside the file")
    return file.read_at(length, offset)


def _unpack_fields(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ArchiveError(f"expected a record with the signature {signature.hex()}")
    return layout.unpack_from(data, offset)


def _find_eocd_offset(tail: bytes) -> int:
    """Find the offset of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear in the archive comment, so only accept a record whose comment ends at EOF.
    """
    signature, layout = EOCD_RECORD
    pos = len(tail) - layout.size
    while pos >= 0 and (pos := tail.rfind(signature, 0, pos + len(signature))) >= 0:
        if pos + layout.size + _unpack_fields(EOCD_RECORD, tail, pos)[-1] == len(tail):
            return pos
        pos -= 1
    raise ArchiveError("it has no ZIP directory, so it is cut off or no ZIP file")


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int]:
    tail_length = min(
        file.size(), ZIP64_LOCATOR[1].size + EOCD_RECORD[1].size + MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - tail_length, tail_length)
    eocd_offset = _find_eocd_offset(tail)
    disk, size, offset, _ = _unpack_fields(EOCD_RECORD, tail, eocd_offset)
    locator_offset = eocd_offset - ZIP64_LOCATOR[1].size
    if locator_offset >= 0 and tail.startswith(ZIP64_LOCATOR[0], locator_offset):
        (zip64_eocd_offset,) = _unpack_fields(ZIP64_LOCATOR, tail, locator_offset)
        disk, size, offset = _unpack_fields(
            ZIP64_EOCD_RECORD,
            read_range(file, zip64_eocd_offset, ZIP64_EOCD_RECORD[1].size),
        )
    if disk:
        raise ArchiveError("it is split over several files")
    return offset, size


def _resolve_zip64_values(values: list[int], extra_fields: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels, in order, with the values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra_fields):
        field_id, length = struct.unpack_from("<HH", extra_fields, pos)
        if field_id == ZIP64_FIELD:
            zip64_values = [
                int.from_bytes(extra_fields[start : start + 8], "little")
                for start in range(pos + 4, pos + length, 8)
            ]
        pos += 4 + length
    if values.count(IN_ZIP64_FIELD) > len(zip64_values):
        raise ArchiveError("an entry lacks its ZIP64 field")
    return [
        zip64_values.pop(0) if value == IN_ZIP64_FIELD else value for value in values
    ]


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """Return all members listed in the central directory."""
    directory = read_range(file, *_locate_central_directory(file))
    members, pos = [], 0
    while pos < len(directory):
        flags, method, size, uncompressed_size, *lengths, offset = _unpack_fields(
            CENTRAL_DIRECTORY_ENTRY, directory, pos
        )
        name_end = pos + CENTRAL_DIRECTORY_ENTRY[1].size + lengths[0]
        _, size, offset = _resolve_zip64_values(
            [uncompressed_size, size, offset],
            directory[name_end : name_end + lengths[1]],
        )
        name = directory[pos + CENTRAL_DIRECTORY_ENTRY[1].size : name_end].decode(
            errors="replace"
        )
        members.append(
            ZipMember(name, method, bool(flags & ENCRYPTED_FLAG), size, offset)
        )
        pos += CENTRAL_DIRECTORY_ENTRY[1].size + sum(lengths)
    return members


def read_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset using its local header, whose extra fields may differ from its directory entry."""
    if member.encrypted:
        raise ArchiveError(f"{member.name} is encrypted")
    header = read_range(file, member.header_offset, LOCAL_HEADER[1].size)
    return (
        member.header_offset + len(header) + sum(_unpack_fields(LOCAL_HEADER, header))
    )


def decompress_chunks(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams, yielding chunks of bounded size."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, CHUNK_BYTES)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor is not None:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ArchiveError("compressed data is cut off")


def read_member(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream a member's uncompressed content in chunks of bounded size."""
    if member.method not in (STORED, DEFLATED):
        raise ArchiveError(f"{member.name} is neither stored nor deflated")
    start = read_data_offset(file, member)
    end = start + member.size
    chunks = (
        read_range(file, offset, min(CHUNK_BYTES, end - offset))
        for offset in range(start, end, CHUNK_BYTES)
    )
    return chunks if member.method == STORED else decompress_chunks(chunks, RAW_DEFLATE)
