"""Encode and decode WARC 1.1 records (ISO 28500), one per gzip member, and locate them within a byte range."""

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_READ_BYTES = 1 << 14

# Deflate stores at most this many bytes verbatim before it inserts a block header. An archive nested in a payload can
# therefore look like a valid chain of gzip members for at most this many bytes.
_MAX_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when no gzip member with a complete WARC record is found at the expected offset."""


class WarcRecord(NamedTuple):
    """A WARC record with the byte range of its gzip member. Header names are lowercase."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes


def digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, following the WARC convention."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def encode_message(
    start_line: str, headers: Mapping[str, object], body: bytes
) -> bytes:
    """Serialize a start line, headers and body in the format shared by WARC records and HTTP responses."""
    lines = [start_line, *(f"{name}: {value}" for name, value in headers.items())]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message in the ``encode_message`` format into its headers and body."""
    head, _, body = data.partition(_BLANK_LINE)
    lines = (
        head.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")[1:]
    )
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (x.partition(":") for x in lines)
    }, body


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Encode one WARC record as a gzip member."""
    record = (
        encode_message("WARC/1.1", {**headers, "Content-Length": len(block)}, block)
        + _BLANK_LINE
    )
    return gzip.compress(record, compresslevel=6, mtime=0)


def read_record_at(file: BinaryIO, offset: int) -> WarcRecord:
    """Decode the gzip member at an offset, failing fast if it does not start with the WARC version prefix."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    data = bytearray()
    file.seek(offset)
    try:
        while (
            not decompressor.eof
            and data.startswith(_VERSION_PREFIX[: len(data)])
            and (chunk := file.read(_READ_BYTES))
        ):
            data += decompressor.decompress(chunk)
    except zlib.error as error:
        raise CorruptArchiveError(f"no sound gzip member at byte {offset}") from error
    headers, body = parse_message(bytes(data))
    length = headers.get("content-length", "")
    if not (
        decompressor.eof and data.startswith(_VERSION_PREFIX) and length.isdecimal()
    ):
        raise CorruptArchiveError(f"no complete record at byte {offset}")
    if body[int(length) :] != _BLANK_LINE:
        raise CorruptArchiveError(
            f"the member at byte {offset} is not exactly one record"
        )
    return WarcRecord(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(length)],
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[WarcRecord]:
    """Yield the records whose gzip member starts in ``[start, stop)``, even if they end beyond it.

    Ranges that partition a file yield each record exactly once. Corrupt data is never skipped: reading the preceding
    range raises an error.
    """
    offset = (
        next(
            (
                x
                for x in _find_candidate_offsets(file, start, stop)
                if _is_boundary(file, file_size, x)
            ),
            None,
        )
        if start
        else 0
    )
    if offset is None:
        return
    while offset < min(stop, file_size):
        record = read_record_at(file, offset)
        yield record
        offset = record.end
    # Validate the start of the next range, whose reader would mistake a corrupt record for payload bytes and skip it.
    _validate_record_chain(file, file_size, offset)


def _find_candidate_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        index = -1
        while (index := chunk.find(GZIP_MAGIC, index + 1)) >= 0:
            yield chunk_start + index


def _is_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    try:
        _validate_record_chain(file, file_size, offset)
    except CorruptArchiveError:
        return False
    return True


def _validate_record_chain(file: BinaryIO, file_size: int, offset: int) -> None:
    lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, file_size)
    while offset < lookahead_end:
        offset = read_record_at(file, offset).end
