"""Read a single archive sequentially, recovering from corrupt data.

An archive is a sequence of gzip members or uncompressed records. When one fails validation, the reader resynchronizes
by scanning from its second byte for the next gzip header or version line that passes all checks, and reports the
skipped bytes as a gap. A corrupt record's length is never trusted, so it cannot cause valid records to be skipped.

Memory usage is bounded by the largest record, regardless of the size of the archive, a member or a gap.
"""

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import BinaryIO

from flagfall.llm.warc.records import (
    BLANK_LINE,
    VERSION_LINE,
    CorruptDataError,
    parse_fields,
    verify_block,
)
from flagfall.runtime.sizes import MEBIBYTE

CHUNK_BYTES = MEBIBYTE
GZIP_HEADER = b"\x1f\x8b\x08"

_HEADER_LENGTHS = (2048, 64 * 1024, 16 * MEBIBYTE)
_STEP_BYTES = 8192
_MEMBER_OR_VERSION_LINE = re.compile(GZIP_HEADER + b"|" + VERSION_LINE.pattern)
_MAX_MARKER_BYTES = len(b"WARC/1.1\r\n")


@dataclass(frozen=True)
class Record:
    """A record that passed validation. For a compressed record, the offsets are those of its gzip member."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes
    digest_verified: bool


@dataclass(frozen=True)
class Gap:
    """A quarantined byte range of the archive and its first validation error."""

    start: int
    end: int
    fault: str


def recover_records(file: BinaryIO) -> Iterator[Record | Gap]:
    """Yield the records and gaps of a seekable file in order. They cover every byte except empty gzip members."""
    size = file.seek(0, 2)

    def read_chunks(offset: int) -> Iterator[bytes]:
        file.seek(min(offset, size))
        return iter(lambda: file.read(CHUNK_BYTES), b"")

    return _scan(_BufferedReader(read_chunks), may_be_gzipped=True)


class _BufferedReader:
    """A random-access stream reader that buffers only a window around the most recent read."""

    def __init__(self, read_chunks: Callable[[int], Iterator[bytes]]) -> None:
        self._chunks_from = read_chunks
        self._chunks = read_chunks(0)
        self._base = 0
        self._buffer = bytearray()

    def read(self, start: int, length: int) -> bytes:
        if not self._base <= start <= self._base + len(self._buffer) + 16 * CHUNK_BYTES:
            self._chunks, self._base, self._buffer = (
                self._chunks_from(start),
                start,
                bytearray(),
            )
        while (
            self._base + len(self._buffer) < start + length
            and (chunk := next(self._chunks, None)) is not None
        ):
            self._buffer += chunk
        return bytes(self._buffer[start - self._base : start - self._base + length])

    def release(self, offset: int) -> None:
        """Discard buffered data more than ``CHUNK_BYTES`` before the offset."""
        discard_bytes = min(offset - self._base, len(self._buffer)) - CHUNK_BYTES
        if discard_bytes > 0:
            del self._buffer[:discard_bytes]
            self._base += discard_bytes

    def find(self, mark: re.Pattern[bytes] | None, start: int) -> int:
        """Return the offset of the next match of ``mark``, or the end of the stream if there is none."""
        while True:
            self.release(start)
            window = self.read(start, _STEP_BYTES + _MAX_MARKER_BYTES)
            if mark and (match := mark.search(window)):
                return start + match.start()
            if len(window) <= _STEP_BYTES:
                return start + len(window)
            start += _STEP_BYTES


class _GzipMember:
    """A gzip member. Its ``end`` or ``fault`` is known only after ``open`` is called."""

    def __init__(self, archive: _BufferedReader, start: int) -> None:
        self._archive = archive
        self.start = start
        self.end = start
        self.fault: str | None = None

    def open(self) -> Iterator[Record | Gap]:
        """Validate the whole member and return its entries, or only its verified leading records if it is corrupt."""
        content = _BufferedReader(self._inflate_from)
        content.find(None, 0)
        entries = _scan(content, may_be_gzipped=False)
        return map(
            self._locate, _verified_leading_records(entries) if self.fault else entries
        )

    def _locate(self, entry: Record | Gap) -> Record | Gap:
        if isinstance(entry, Gap):
            entry = replace(
                entry,
                fault=f"{entry.fault} in inflated bytes {entry.start} to {entry.end}",
            )
        return replace(entry, start=self.start, end=self.end)

    def _inflate_from(self, skip_bytes: int) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        offset = self.start
        try:
            while not decompressor.eof and (
                compressed := self._archive.read(offset, _STEP_BYTES)
            ):
                decompressed = decompressor.decompress(compressed)
                offset += len(compressed) - len(decompressor.unused_data)
                self.end = max(self.end, offset)
                self._archive.release(offset)
                yield decompressed[skip_bytes:]
                skip_bytes = max(skip_bytes - len(decompressed), 0)
            self.fault = None if decompressor.eof else "truncated gzip member"
        except zlib.error:
            self.fault = "corrupt gzip member"


def _verified_leading_records(entries: Iterator[Record | Gap]) -> Iterator[Record]:
    """Yield a corrupt member's leading digest-verified records. The last entry is assumed corrupt and dropped."""
    for entry, _ in pairwise(entries):
        if isinstance(entry, Gap) or not entry.digest_verified:
            return
        yield entry


def _scan(source: _BufferedReader, may_be_gzipped: bool) -> Iterator[Record | Gap]:
    offset, gap = 0, None
    while magic_bytes := source.read(offset, len(GZIP_HEADER)):
        source.release(offset)
        try:
            if may_be_gzipped and magic_bytes == GZIP_HEADER:
                member = _GzipMember(source, offset)
                entries, end = member.open(), member.end
                if member.fault:
                    yield from entries
                    raise CorruptDataError(member.fault)
            else:
                record = _read_record(source, offset)
                entries, end = [record], record.end
        except CorruptDataError as error:
            next_offset = source.find(
                _MEMBER_OR_VERSION_LINE if may_be_gzipped else VERSION_LINE, offset + 1
            )
            offset, gap = next_offset, replace(
                gap or Gap(offset, next_offset, str(error)), end=next_offset
            )
            continue
        if gap:
            yield gap
        yield from entries
        offset, gap = end, None
    if gap:
        yield gap


def _read_record(source: _BufferedReader, start: int) -> Record:
    if not VERSION_LINE.match(source.read(start, _MAX_MARKER_BYTES)):
        raise CorruptDataError("no version line")
    for length in _HEADER_LENGTHS:
        header, blank_line, _ = source.read(start, length).partition(BLANK_LINE)
        if blank_line:
            break
    else:
        raise CorruptDataError("header without end")
    fields = parse_fields(header)
    block_start = start + len(header) + len(BLANK_LINE)
    block_length = int(fields["content-length"])
    if source.read(block_start + block_length, len(BLANK_LINE)) != BLANK_LINE:
        raise CorruptDataError("record does not end at its stated length")
    block = source.read(block_start, block_length)
    return Record(
        start,
        block_start + block_length + len(BLANK_LINE),
        fields,
        block,
        verify_block(fields, block),
    )
