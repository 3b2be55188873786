"""Read and write WARC 1.1 records (ISO 28500) in Zstandard frames, per the IIPC proposal for compressed archives.

An archive may begin with a skippable frame containing an optionally compressed dictionary. Each record is
stored in its own frame, so a corrupt record does not affect the others.
"""

import base64
import hashlib
import os
import re
import struct
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple

import zstandard

PART_BYTES = 2**24

# Magic numbers for data frames, skippable frames, and the skippable frame that stores the dictionary.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

_SKIPPABLE_HEADER = struct.Struct("<II")
_MAX_FRAME_HEADER_BYTES = 18
_DOUBLE_CRLF = b"\r\n\r\n"
_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})", re.IGNORECASE
)


class InvalidRecord(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase header names. Revisit records have no payload but still report its size.

    A record too large to buffer is emitted once per payload chunk, with `part` as the zero-based chunk index.
    """

    headers: dict[str, str]
    payload: bytes
    payload_bytes: int | None
    part: int


class FileView:
    """A bytes-like view of a seekable file that reads only the requested slices."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._size = file.seek(0, os.SEEK_END)

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        self._file.seek(start)
        return self._file.read(max(stop - start, 0))


Archive = memoryview | FileView

_CORRUPTION_ERRORS = (InvalidRecord, zstandard.ZstdError)


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return _SKIPPABLE_HEADER.pack(_DICTIONARY_FRAME_MAGIC, len(compressed)) + compressed


def padding_header(size: int) -> bytes:
    """Return a skippable frame header that makes readers skip the next `size` bytes."""
    return _SKIPPABLE_HEADER.pack(_SKIPPABLE_FRAME_MAGICS[0], size)


def read_archive(
    archive: Archive,
    start: int = 0,
    stop: int | None = None,
    part_bytes: int = PART_BYTES,
) -> Iterator[tuple[int, Record | None, str | None]]:
    """Yield each record's frame offset with either the parsed record or an error message.

    Reading continues after a corrupt record and stops once frame boundaries can no longer be determined.
    `start` and `stop` select a split from `compute_splits`; only the first split reports a corrupt dictionary.
    """
    try:
        decompressor = _create_decompressor(archive)
    except _CORRUPTION_ERRORS as error:
        if start == 0:
            yield start, None, str(error)
        return
    while start < (len(archive) if stop is None else stop):
        try:
            magic, end = _scan_frame(archive, start)
        except _CORRUPTION_ERRORS as error:
            yield start, None, str(error)
            return
        if magic == _DATA_FRAME_MAGIC:
            try:
                for record in parse_record(
                    partial(
                        _decompress_frame, decompressor, archive, start, end, part_bytes
                    )
                ):
                    yield start, record, None
            except _CORRUPTION_ERRORS as error:
                yield start, None, str(error)
        start = end


def compute_splits(archive: Archive, size: int) -> Iterator[tuple[int, int]]:
    """Yield frame-aligned (start, stop) ranges of about `size` bytes. The last includes any unreadable tail."""
    start = end = 0
    with suppress(*_CORRUPTION_ERRORS):
        while end < len(archive):
            _, end = _scan_frame(archive, end)
            if end - start >= size:
                yield start, end
                start = end
    if start < len(archive):
        yield start, len(archive)


def parse_record(read_chunks: Callable[[], Iterator[bytes]]) -> Iterator[Record]:
    """Parse one record, validating its version, required headers, length, terminator and any SHA-1 digests.

    `read_chunks` yields the decompressed bytes, and its first chunk must contain the headers. Validation is streamed,
    and a multi-chunk record is then decompressed again, so that no part of an invalid record is emitted.
    """
    chunks = read_chunks()
    first_chunk = next(chunks, b"")
    raw_headers, _, body = first_chunk.partition(_DOUBLE_CRLF)
    headers = _parse_headers(raw_headers)
    length = (
        int(headers["content-length"])
        if re.fullmatch("[0-9]{1,30}", headers["content-length"])
        else -1
    )
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers = (
        b"".join(body[:length].partition(_DOUBLE_CRLF)[:2]) if is_http else b""
    )
    block_start = len(raw_headers) + len(_DOUBLE_CRLF)
    payload_start = block_start + len(http_headers)
    block_end = block_start + length

    block_hash = hashlib.sha1()
    payload_hash = hashlib.sha1()
    terminator = b""
    offset = 0
    for chunk in chain([first_chunk], chunks):
        block_hash.update(
            _clamped_slice(chunk, block_start - offset, block_end - offset)
        )
        payload_hash.update(
            _clamped_slice(chunk, payload_start - offset, block_end - offset)
        )
        terminator += _clamped_slice(
            chunk, block_end - offset, block_end + len(_DOUBLE_CRLF) - offset
        )
        offset += len(chunk)
    if (
        length < 0
        or terminator != _DOUBLE_CRLF
        or offset != block_end + len(_DOUBLE_CRLF)
    ):
        raise InvalidRecord("Content-Length does not match the block")
    _check_digest(headers, "warc-block-digest", block_hash.digest())
    payload_bytes = block_end - payload_start
    if headers["warc-type"] == "revisit":
        payload_bytes = (
            int(match[1])
            if (match := _CONTENT_LENGTH_PATTERN.search(http_headers))
            else None
        )
    elif "warc-truncated" not in headers:
        _check_digest(headers, "warc-payload-digest", payload_hash.digest())

    chunks = [first_chunk] if offset == len(first_chunk) else read_chunks()
    offset = 0
    for part, chunk in enumerate(chunks):
        yield Record(
            headers,
            _clamped_slice(chunk, payload_start - offset, block_end - offset),
            payload_bytes,
            part,
        )
        offset += len(chunk)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        raise InvalidRecord("unknown WARC version")
    if not all(":" in line for line in lines):
        raise InvalidRecord("malformed header line")
    headers = {
        name.lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise InvalidRecord(f"missing header {missing[0]}")
    return headers


def _clamped_slice(chunk: bytes, start: int, end: int) -> bytes:
    return chunk[max(start, 0) : max(end, 0)]


def _check_digest(headers: Mapping[str, str], name: str, digest: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").upper().partition(":")
    if algorithm == "SHA1" and expected not in (
        base64.b32encode(digest).decode(),
        digest.hex().upper(),
    ):
        raise InvalidRecord(f"{name} does not match")


def _scan_frame(archive: Archive, start: int) -> tuple[int, int]:
    """Return a frame's magic number and end offset, using its block sizes without decompressing the blocks."""
    frame_header = archive[start : start + _MAX_FRAME_HEADER_BYTES]
    magic = int.from_bytes(frame_header[:4], "little")
    if magic in _SKIPPABLE_FRAME_MAGICS:
        end = (
            start + _SKIPPABLE_HEADER.size + int.from_bytes(frame_header[4:8], "little")
        )
    elif magic == _DATA_FRAME_MAGIC:
        end = start + zstandard.frame_header_size(frame_header)
        is_last = False
        while not is_last and end <= len(archive):
            block_header = int.from_bytes(archive[end : end + 3], "little")
            is_last = block_header & 1
            is_rle_block = block_header >> 1 & 3 == 1
            end += 3 + (1 if is_rle_block else block_header >> 3)
        end += 4 * zstandard.get_frame_parameters(frame_header).has_checksum
    else:
        raise InvalidRecord("not a Zstandard frame")
    if end > len(archive):
        raise InvalidRecord("the archive ends inside a frame")
    return magic, end


def _create_decompressor(archive: Archive) -> zstandard.ZstdDecompressor:
    """Create a decompressor, using the dictionary in the archive's first frame if there is one."""
    if int.from_bytes(archive[:4], "little") != _DICTIONARY_FRAME_MAGIC:
        return zstandard.ZstdDecompressor()
    _, end = _scan_frame(archive, 0)
    zdict = archive[_SKIPPABLE_HEADER.size : end]
    if int.from_bytes(zdict[:4], "little") == _DATA_FRAME_MAGIC:
        zdict = b"".join(
            _decompress_frame(
                zstandard.ZstdDecompressor(),
                zdict,
                0,
                _scan_frame(zdict, 0)[1],
                PART_BYTES,
            )
        )
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(bytes(zdict)))


class _RangeReader:
    """A sequential reader over a byte range of an archive."""

    def __init__(self, archive: Archive, start: int, end: int):
        self._archive = archive
        self._place = start
        self._end = end

    def read(self, size: int) -> bytes:
        start, self._place = self._place, min(self._place + size, self._end)
        return bytes(self._archive[start : self._place])


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor,
    archive: Archive,
    start: int,
    end: int,
    size: int,
) -> Iterator[bytes]:
    """Decompress one frame in chunks of up to `size` bytes."""
    content_size = zstandard.frame_content_size(
        archive[start : start + _MAX_FRAME_HEADER_BYTES]
    )
    reader = decompressor.stream_reader(_RangeReader(archive, start, end))
    return iter(
        partial(
            reader.read, min(size, content_size + 1) if content_size >= 0 else size
        ),
        b"",
    )
