"""Encode and parse WARC 1.1 records (ISO 28500), uncompressed or with one gzip member per record.

Members written by this module store their length in a gzip extra field, which other readers ignore.
The reader here uses it to skip a record without decompressing more than its header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

from martloom.errors import MartloomError

# Gzip header with FEXTRA set and a single eight-byte "ML" subfield holding the member length.
_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00ML\x08\x00"
_MEMBER_LENGTH = struct.Struct("<Q")
_MEMBER_HEADER_SIZE = len(_MEMBER_PREFIX) + _MEMBER_LENGTH.size
_GZIP_HEADER_SIZE = 10
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class CorruptArchiveError(MartloomError):
    """Raised when an archive is truncated, is not valid WARC, or fails a checksum."""


def encode_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Encode a record as one gzip member, omitting null headers and percent-encoding line breaks in headers."""
    fields = [
        (name, value)
        for name, value in headers
        if value is not None and name.lower() != "content-length"
    ]
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields
    ]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    body = zlib.compress(
        b"".join([warc_header.encode(), block, b"\r\n\r\n"]), 3, _GZIP_WBITS
    )[_GZIP_HEADER_SIZE:]
    return _MEMBER_PREFIX + _MEMBER_LENGTH.pack(_MEMBER_HEADER_SIZE + len(body)) + body


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers, with lowercase names, and a callable that lazily reads its content block.

    The callable is only valid until the iterator advances. If it isn't called, the block is skipped.
    """
    file_size = file.seek(0, io.SEEK_END)
    start = file.seek(0)
    while len(
        prefix := file.read(_MEMBER_HEADER_SIZE)
    ) == _MEMBER_HEADER_SIZE and prefix.startswith(_MEMBER_PREFIX):
        (length,) = _MEMBER_LENGTH.unpack_from(prefix, len(_MEMBER_PREFIX))
        if not _MEMBER_HEADER_SIZE < length <= file_size - start:
            raise CorruptArchiveError("the last record is cut short")
        file.seek(start)
        member = io.BufferedReader(_GzipMemberReader(file), 1024)
        headers = _read_headers(member)
        yield headers, partial(_read_block, member, _block_length(headers), to_end=True)
        start = file.seek(start + length)

    file.seek(start)
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if prefix.startswith(_MEMBER_PREFIX[:2])
        else file
    )
    while headers := _read_headers(stream):
        length = _block_length(headers)
        end = stream.tell() + length
        yield headers, partial(_read_block, stream, length)
        if stream.seek(end) < end or stream is file and end > file_size:
            raise CorruptArchiveError("the last record is cut short")


def extract_payload(headers: dict[str, str], block: bytes) -> bytes:
    """Return a block's payload, stripping any HTTP header and decoding chunked transfer encoding."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return block
    message = io.BytesIO(block)
    message.readline()
    is_chunked = "chunked" in _read_fields(message).get("transfer-encoding", "").lower()
    body = message.read()
    return _decode_chunked(body) if is_chunked else body


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body, returning it unchanged if it can't be parsed.

    Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while size := int(stream.readline().partition(b";")[0], 16):
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Read the next record's headers, or return an empty dict at EOF."""
    while (line := stream.readline(64)) in (b"\r\n", b"\n"):
        pass
    if line and not line.startswith(b"WARC/"):
        raise CorruptArchiveError(f"expected a record, found {line!r}")
    return _read_fields(stream)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields up to a blank line, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            name, value = name.lower(), value.strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _block_length(headers: dict[str, str]) -> int:
    if not headers.get("content-length", "").isdecimal():
        raise CorruptArchiveError("a record has no valid Content-Length")
    return int(headers["content-length"])


def _read_block(stream: BinaryIO, length: int, to_end: bool = False) -> bytes:
    """Read a content block. With ``to_end``, also consume the rest of the gzip member to verify its checksum."""
    block = stream.read(length)
    if len(block) < length:
        raise CorruptArchiveError("the last record is cut short")
    if to_end:
        stream.read()
    return block


class _GzipMemberReader(io.RawIOBase):
    """Raw stream that lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(len(buffer))
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not decompressed:
                raise CorruptArchiveError("the last record is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)
