"""Parser for versions 1 and 2 of ARC, the web archive format that preceded WARC.

A file is a sequence of records: a header line that ends in a length, that many bytes, and a line
feed. The first record has a ``filedesc://`` URL and declares the version, which determines the header fields:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

from __future__ import annotations

import datetime as dt
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

# Old crawlers left spaces in URLs and content types, so the pattern anchors on the date field.
_LEADING_FIELDS = rb"(?P<url>[A-Za-z][A-Za-z0-9+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8,14}) (?P<content_type>.*)"
_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + rb" (?P<length>\d{1,15})\r?\n"),
    2: re.compile(
        _LEADING_FIELDS + rb" (?:-?\d+|-) \S+ \S+ \d+ \S+ (?P<length>\d{1,15})\r?\n"
    ),
}
_VERSION_BLOCK = b"filedesc://"
_READ_BYTES = 1 << 16
_MAX_CORRUPT_SEGMENT_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A parsed record. ``offset`` is in decompressed bytes; ``date`` is ``None`` if the header date is invalid."""

    offset: int
    url: bytes
    ip: str
    date: dt.datetime | None
    content_type: str
    block: bytes
    truncated: bool

    @property
    def is_version_block(self) -> bool:
        return self.url.startswith(_VERSION_BLOCK)


@dataclass(frozen=True)
class CorruptSegment:
    """Bytes outside any record, or the offset at which decompression failed."""

    offset: int
    problem: str
    block: bytes


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSegment]:
    """Yield the records and corrupt segments of an ARC file, or of concatenated files of either version.

    Blocks are read by their declared length, so they may contain header-like lines. After corrupt
    data, parsing resumes at the next header line. A block truncated by the end of the file is kept.
    """
    reader = _CountingReader(stream)
    version = 1
    corrupt_bytes = bytearray()
    while line := reader.line():
        offset = reader.offset - len(line)
        header = _match_header(line, version)
        if corrupt_bytes and (
            header or len(corrupt_bytes) >= _MAX_CORRUPT_SEGMENT_BYTES
        ):
            yield CorruptSegment(
                offset - len(corrupt_bytes), "no header line", bytes(corrupt_bytes)
            )
            corrupt_bytes.clear()
        if header:
            record = _build_record(offset, header, reader.block(int(header["length"])))
            if record.is_version_block:
                version = 2 if record.block.startswith(b"2 ") else 1
            yield record
        elif corrupt_bytes or line.strip():
            corrupt_bytes += line
    if corrupt_bytes:
        yield CorruptSegment(
            reader.offset - len(corrupt_bytes), "no header line", bytes(corrupt_bytes)
        )
    if reader.is_broken:
        yield CorruptSegment(reader.offset, "broken compression", b"")


class _CountingReader:
    """A stream wrapper that tracks the byte offset and treats a decompression error as EOF."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.offset = 0
        self.is_broken = False

    def line(self) -> bytes:
        return self._take(self._stream.readline, _READ_BYTES)

    def block(self, length: int) -> bytes:
        """Read up to ``length`` bytes in chunks, so the file size bounds memory even if the length is wrong."""
        chunks, end = [], self.offset + length
        while chunk := self._take(
            self._stream.read1, min(end - self.offset, _READ_BYTES)
        ):
            chunks.append(chunk)
        return b"".join(chunks)

    def _take(self, read: Callable[[int], bytes], limit: int) -> bytes:
        try:
            data = b"" if self.is_broken else read(limit)
        except (EOFError, OSError, zlib.error):
            self.is_broken, data = True, b""
        self.offset += len(data)
        return data


def _match_header(line: bytes, version: int) -> re.Match[bytes] | None:
    if line.startswith(_VERSION_BLOCK):
        return _HEADER_PATTERNS[2].fullmatch(line) or _HEADER_PATTERNS[1].fullmatch(
            line
        )
    return _HEADER_PATTERNS[version].fullmatch(line)


def _build_record(offset: int, header: re.Match[bytes], block: bytes) -> ArcRecord:
    ip, content_type = (
        header[field].decode("latin-1") for field in ("ip", "content_type")
    )
    truncated = len(block) < int(header["length"])
    return ArcRecord(
        offset,
        header["url"],
        ip,
        _parse_date(header["date"]),
        content_type,
        block,
        truncated,
    )


def _parse_date(digits: bytes) -> dt.datetime | None:
    """Parse a UTC ``YYYYMMDDhhmmss`` timestamp, zero-padding a partial time. Returns ``None`` if invalid."""
    padded = digits.ljust(14, b"0")
    try:
        return dt.datetime(
            int(padded[:4]),
            *(int(padded[start : start + 2]) for start in range(4, 14, 2)),
        )
    except ValueError:
        return None
