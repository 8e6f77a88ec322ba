"""Web archive record formats: ARC versions 1 and 2, and WARC 1.0 (ISO 28500)."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from typing import BinaryIO

# The fields of a record's header line, by ARC version.
_LEADING_FIELDS = ("url", "ip_address", "date", "content_type")
ARC_FIELDS = {
    1: (*_LEADING_FIELDS, "length"),
    2: (
        *_LEADING_FIELDS,
        "status",
        "checksum",
        "location",
        "offset",
        "filename",
        "length",
    ),
}
TRUNCATED = "shorter than declared"

_MAX_LINE_BYTES = 1 << 24
_READ_CHUNK_BYTES = 1 << 24
_GZIP_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_NUMBER = re.compile(r"[0-9]{1,18}")


@dataclass
class Record:
    """A record at ``offset`` in the uncompressed file. Empty ``headers`` mark a corrupt region."""

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    block: bytes = b""
    problem: str | None = None


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return an uncompressed stream for a plain, whole-file gzip or per-record gzip file."""
    buffered = io.BufferedReader(file, 1 << 20)
    return (
        gzip.GzipFile(fileobj=buffered)
        if buffered.peek(2)[:2] == b"\x1f\x8b"
        else buffered
    )


def read_arc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of an ARC file, each with the ``version`` from the latest version block.

    Blocks are delimited only by their declared lengths. After an invalid header line, parsing
    resumes at the next valid one.
    """
    version, is_resyncing, offset = 1, False, 0
    try:
        for offset, line in _iter_lines(stream):
            is_version_block = line.startswith("filedesc:")
            # A version block's header already uses the layout its body declares, so try both.
            layouts = (2, 1) if is_version_block else (version,)
            headers = next(
                filter(None, (_parse_arc_header(line, layout) for layout in layouts)),
                None,
            )
            if headers:
                record = _read_record_block(
                    stream, offset, headers, int(headers["length"])
                )
                if is_version_block and record.block[:2] in (b"1 ", b"2 "):
                    version = int(record.block[:1])
                headers["version"] = str(version)
                yield record
            elif not is_resyncing:
                yield Record(offset, problem="unreadable header")
            is_resyncing = not headers
    except _GZIP_ERRORS:
        yield Record(offset, problem="broken compression")


def read_warc(stream: BinaryIO) -> Iterator[Record]:
    """Yield the records of a WARC file, with lowercase header names."""
    is_resyncing, offset = False, 0
    try:
        for offset, line in _iter_lines(stream):
            headers = _read_warc_headers(stream) if line.startswith("WARC/") else {}
            is_readable = bool(_NUMBER.fullmatch(headers.get("content-length", "")))
            if is_readable:
                yield _read_record_block(
                    stream, offset, headers, int(headers["content-length"])
                )
            elif not is_resyncing:
                yield Record(offset, problem="unreadable header")
            is_resyncing = not is_readable
    except _GZIP_ERRORS:
        yield Record(offset, problem="broken compression")


def encode_warc_record(
    headers: Mapping[str, str | None], block: bytes, level: int
) -> bytes:
    """Encode a WARC record as a separate gzip member so that readers can seek to it."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block), level, mtime=0
    )


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload.

    A block without a status line, as in HTTP/0.9, is treated entirely as payload.
    """
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _BLANK_LINE.search(block)
    header_end = blank_line.end() if blank_line else len(block)
    return block[:header_end], block[header_end:]


def sha1(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_arc_timestamp(digits: str) -> datetime | None:
    """Parse ``YYYYMMDDhhmmss``, allowing the shorter or longer values that early crawlers wrote."""
    if not _NUMBER.fullmatch(digits):
        return None
    try:
        return datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]:0<6}").replace(
            tzinfo=UTC
        )
    except ValueError:
        return None


def _decode_line(line: bytes) -> str:
    try:
        return line.decode()
    except UnicodeDecodeError:
        return line.decode("latin-1")


def _iter_lines(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for non-blank lines, always reading from the current position."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.isspace():
            yield stream.tell() - len(line), _decode_line(line.strip())


def _parse_arc_header(line: str, version: int) -> dict[str, str] | None:
    """Parse an ARC header line, splitting from the right because old URLs may contain spaces."""
    field_names = ARC_FIELDS[version]
    headers = dict(zip(field_names, line.rsplit(" ", len(field_names) - 1)))
    is_valid = _NUMBER.fullmatch(headers.get("length", "")) and parse_arc_timestamp(
        headers["date"]
    )
    return headers if is_valid else None


def _read_warc_headers(stream: BinaryIO) -> dict[str, str]:
    headers, name = {}, ""
    while line := _decode_line(stream.readline(_MAX_LINE_BYTES).rstrip()):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip()
    return headers


def _read_record_block(
    stream: BinaryIO, offset: int, headers: dict[str, str], length: int
) -> Record:
    """Read a block in chunks so that a corrupt length cannot trigger a huge allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return Record(offset, headers, b"".join(chunks), TRUNCATED if length else None)
