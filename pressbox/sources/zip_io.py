"""Byte-level access to ZIP files, called from inside Spark tasks.

Archives are read by byte range and members as streams, so neither has to fit in memory.
"""

from __future__ import annotations

import io
import lzma
import re
import struct
import zipfile
import zlib
from collections.abc import Generator, Iterator, Sequence
from contextlib import suppress
from typing import BinaryIO, NamedTuple

from pyarrow import fs

CHUNK_BYTES = 1 << 20

# Record errors detected before parsing. A corrupt file invalidates all of its records.
NOT_UTF8 = "the text is not UTF-8"
UNCLOSED_QUOTE = "a quote is never closed"
TRUNCATED = "the file is cut off"
CORRUPTED = "the file is damaged"

# CSV record patterns. Only a quote at the start of a field opens quoted text.
_RECORD_PART_PATTERN = rb'(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")'
_RECORD_OR_REST_PATTERN = rb"(" + _RECORD_PART_PATTERN + rb"*+)\n|(.+)"
_UNCLOSED_LINE_PATTERN = (
    rb"("
    + _RECORD_PART_PATTERN
    + rb'*?(?<![^,\n])"(?:[^"\n]++|"")*+)\n(?=(?:[^"]++|"")*+(?:%b))'
)
_END_OF_TEXT = rb"\Z"
_INSIDE_FIELD = rb'"[^,\r\n]'

# Fixed-size part of the ZIP local file header, which precedes each member's data.
_HEADER_FORMAT = "<6xHH4xIIIHH"
_HEADER_SIZE = struct.calcsize(_HEADER_FORMAT)
_HEADER_MARK = b"PK\x03\x04"
_DESCRIPTOR_MARK = b"PK\x07\x08"
_SIZES_FOLLOW_DATA, _UTF8_NAME = 0x08, 0x800
_ZIP64_SIZE_SENTINEL = 0xFFFFFFFF
_MAX_DESCRIPTOR_SIZE = 24

_CORRUPT_DATA_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    NotImplementedError,
    OSError,
    ValueError,
)


class StorageError(Exception):
    """A storage read failed. This fails the task and does not imply that the archive is corrupt."""


class Extent(NamedTuple):
    """Offset and compression metadata of an archive member."""

    offset: int
    method: int
    crc: int
    packed_size: int
    size: int


class _RangeReader(io.RawIOBase):
    """Byte-range reader that raises `StorageError` to distinguish I/O failures from corrupt data."""

    def __init__(self, uri: str) -> None:
        filesystem, path = resolve(uri)
        self._file = filesystem.open_input_file(path)
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._file.size())[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        if self._position >= self._file.size():
            return 0
        try:
            data = self._file.read_at(len(buffer), self._position)
        except OSError as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", uri))


def open_archive(uri: str) -> BinaryIO:
    return io.BufferedReader(_RangeReader(uri))


def read_directory(archive: BinaryIO) -> list[tuple[str, Extent]] | None:
    """Return the central directory entries in order, or None if the directory is unreadable."""
    try:
        entries = zipfile.ZipFile(archive).infolist()
    except _CORRUPT_DATA_ERRORS:
        return None
    extents = [
        Extent(e.header_offset, e.compress_type, e.CRC, e.compress_size, e.file_size)
        for e in entries
    ]
    if any(value.bit_length() > 62 for extent in extents for value in extent):
        return None
    return [(entry.filename, extent) for entry, extent in zip(entries, extents)]


def scan_local_headers(archive: BinaryIO) -> list[tuple[str, Extent]]:
    """Recover entries from the local file headers when the central directory is missing."""
    entries, offset = [], 0
    while header := _read_header(archive, offset):
        name, flags, extent = header
        start = archive.tell()
        if flags & _SIZES_FOLLOW_DATA or extent.packed_size == _ZIP64_SIZE_SENTINEL:
            extent = _measure_member(archive, extent)
        offset = archive.seek(start + extent.packed_size)
        if flags & _SIZES_FOLLOW_DATA:
            trailer = archive.read(_MAX_DESCRIPTOR_SIZE + len(_HEADER_MARK))
            crc = int.from_bytes(trailer.removeprefix(_DESCRIPTOR_MARK)[:4], "little")
            extent = extent._replace(crc=crc)
            offset += max(trailer.find(_HEADER_MARK), 0)
        entries.append((name, extent))
    return entries


def read_records(
    archive: BinaryIO, extent: Extent, lenient: bool = False
) -> Iterator[tuple[list[str], list[str | None]]]:
    """Yield a member's non-blank CSV records in batches, with per-record errors if there are any.

    Record length is unbounded. A record with an unclosed quote ends on the line of that quote, and
    reading resumes on the next line. With `lenient`, a quote also counts as unclosed if its closing
    quote is in the middle of a field on a later line. If the member is truncated or corrupt, a
    final record reports the error.
    """
    unclosed_patterns = [_INSIDE_FIELD] if lenient else []
    remainder, position, last_quote_end = b"", 0, None
    try:
        member = _open_member(archive, extent)
        while chunk := member.read1(max(CHUNK_BYTES, len(remainder))):
            position += len(chunk)
            # Scan ahead once to avoid buffering the rest of a large file after an unclosed quote.
            if last_quote_end is None and len(remainder) > CHUNK_BYTES:
                last_quote_end = _find_last_closing_quote_end(archive, extent)
            is_past_last_quote = (
                last_quote_end is not None and position >= last_quote_end
            )
            is_quote_state_final = is_past_last_quote and not chunk.endswith(b'"')
            remainder = yield from _cut(
                remainder + chunk,
                unclosed_patterns + [_END_OF_TEXT] * is_quote_state_final,
            )
        remainder, error = remainder + b"\n", None
    except EOFError:
        error = TRUNCATED
    except _CORRUPT_DATA_ERRORS:
        error = CORRUPTED
    partial_record = yield from _cut(remainder, [*unclosed_patterns, _END_OF_TEXT])
    if error:
        yield [partial_record.decode(errors="replace")], [error]


def _cut(
    data: bytes, unclosed_patterns: list[bytes]
) -> Generator[tuple[list[str], list[str | None]], None, bytes]:
    """Yield the complete records as one batch and return the remaining bytes.

    A quote is unclosed if its text spans a line break and then reaches one of `unclosed_patterns`.
    """
    unclosed_line_regex = (
        _UNCLOSED_LINE_PATTERN % b"|".join(unclosed_patterns)
        if unclosed_patterns
        else b"(?!)()"
    )
    matches = re.findall(
        unclosed_line_regex + b"|" + _RECORD_OR_REST_PATTERN, data, re.DOTALL
    )
    records = [
        (text, bool(unclosed))
        for unclosed, complete, _ in matches
        if (text := (unclosed or complete).removesuffix(b"\r"))
    ]
    if records:
        yield _decode_records(*zip(*records))
    return matches[-1][2] if matches else b""


def _decode_records(
    records: Sequence[bytes], unclosed_flags: Sequence[bool]
) -> tuple[list[str], list[str | None]]:
    if not any(unclosed_flags):
        with suppress(UnicodeDecodeError):
            return list(map(bytes.decode, records)), []
    texts = [record.decode(errors="replace") for record in records]
    return texts, [
        NOT_UTF8 if text.encode() != record else UNCLOSED_QUOTE if is_unclosed else None
        for text, record, is_unclosed in zip(texts, records, unclosed_flags)
    ]


def _find_last_closing_quote_end(archive: BinaryIO, extent: Extent) -> int:
    """Return the end offset of the last odd-length quote run. Only odd runs can close quoted text."""
    saved_offset = archive.tell()
    position = 0
    last_quote_end = 0
    run = range(0)
    with suppress(EOFError, *_CORRUPT_DATA_ERRORS):
        member = _open_member(archive, extent)
        while chunk := member.read1(CHUNK_BYTES):
            for match in re.finditer(b'"+', chunk):
                start, stop = position + match.start(), position + match.end()
                if start > run.stop and len(run) % 2:
                    last_quote_end = run.stop
                run = range(run.start if start == run.stop else start, stop)
            position += len(chunk)
    archive.seek(saved_offset)
    return run.stop if len(run) % 2 else last_quote_end


def _read_header(archive: BinaryIO, offset: int) -> tuple[str, int, Extent] | None:
    """Parse the name, flags and extent from the local header at `offset`, and seek past it."""
    archive.seek(offset)
    header = archive.read(_HEADER_SIZE)
    if len(header) < _HEADER_SIZE or not header.startswith(_HEADER_MARK):
        return None
    flags, method, crc, compressed_size, size, name_length, extra_length = (
        struct.unpack(_HEADER_FORMAT, header)
    )
    name = archive.read(name_length).decode(
        "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
    )
    archive.seek(extra_length, io.SEEK_CUR)
    return name, flags, Extent(offset, method, crc, compressed_size, size)


def _open_member(archive: BinaryIO, extent: Extent) -> zipfile.ZipExtFile:
    if not _read_header(archive, extent.offset):
        raise zipfile.BadZipFile(
            "no member header at the offset that the directory gives"
        )
    entry = zipfile.ZipInfo()
    _, entry.compress_type, entry.CRC, entry.compress_size, entry.file_size = extent
    return zipfile.ZipExtFile(archive, "r", entry)


def _measure_member(archive: BinaryIO, extent: Extent) -> Extent:
    """Compute the sizes missing from a header by decompressing the entire member."""
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    start, size = archive.tell(), 0
    try:
        while not decompressor.eof and (chunk := archive.read(io.DEFAULT_BUFFER_SIZE)):
            size += len(decompressor.decompress(chunk))
    except zlib.error:
        pass
    compressed_size = archive.tell() - start - len(decompressor.unused_data)
    # Overstate the sizes of an incomplete member so that reading it detects the truncation.
    padding = 0 if decompressor.eof else 1
    return extent._replace(packed_size=compressed_size + padding, size=size + padding)
