"""Encode WARC 1.1 (ISO 28500) records as one gzip member each, and read them lazily, headers first.

Each written member stores its length in the gzip extra field ``sl`` ("skip lengths"), following
GNU Wget. Standard gzip readers ignore the field; this reader uses it to skip a record without
decompressing its block. Uncompressed files and other gzip files are also supported.
"""

from __future__ import annotations

import gzip
import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header through the flags byte, with only FEXTRA set.
_MEMBER_START = _GZIP_MAGIC + b"\x08\x04"
# Prefix of a 12-byte extra field containing a single "sl" subfield with 8 bytes of data.
_SKIP_FIELD = b"\x0c\x00sl\x08\x00"
# Layout: header prefix, MTIME/XFL/OS (6 bytes), extra field prefix, member length, record length.
_MEMBER_HEADER = struct.Struct("<4s6x6sII")
_HEADER_CHUNK = 512


class Record:
    """A WARC record with ``headers`` keyed by lowercase name. Its block is read on demand."""

    def __init__(self, stream: BinaryIO):
        if not stream.readline(_HEADER_CHUNK).startswith(b"WARC/"):
            raise ValueError("a record doesn't start with a WARC version")
        self._stream, self.headers, name = stream, {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                self.headers[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                self.headers[name := name.lower()] = value.strip(" \t")
        if not self.headers.get("content-length", "").isdigit():
            raise ValueError("a record has no valid Content-Length")
        self.length = int(self.headers["content-length"])

    def read_content(self) -> tuple[bytes, bytes]:
        """Return the HTTP head (if any) and payload. Call before advancing to the next record."""
        block = self._stream.read(self.length)
        # Reading past the record's trailing CRLFs also verifies the gzip member's checksum.
        self._stream.peek(1)
        if len(block) < self.length:
            raise ValueError("a record is cut short")
        if not self.headers.get("content-type", "").startswith("application/http"):
            return b"", block
        http_head, separator, payload = block.partition(b"\r\n\r\n")
        return http_head + separator, payload


def encode_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Encode a record as a gzip member, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError(f"a header holds a line break: {lines}")
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = b"".join([warc_header.encode(), block, b"\r\n\r\n"])
    body = zlib.compress(record, level, -zlib.MAX_WBITS)
    body += struct.pack("<II", zlib.crc32(record), len(record))
    size = _MEMBER_HEADER.size + len(body)
    return _MEMBER_HEADER.pack(_MEMBER_START, _SKIP_FIELD, size, len(record)) + body


def scan_records(file: io.BufferedReader) -> Iterator[Record]:
    """Yield the records in a file, skipping any block the caller doesn't read."""
    while size := _member_size(file):
        end_offset = file.tell() + size
        yield Record(io.BufferedReader(_GzipMember(file, size), _HEADER_CHUNK))
        file.seek(end_offset)

    stream = (
        gzip.GzipFile(fileobj=file) if file.peek(2).startswith(_GZIP_MAGIC) else file
    )
    while next_byte := stream.peek(1)[:1]:
        if next_byte in b"\r\n":
            stream.read(1)
            continue
        record = Record(stream)
        end_offset = stream.tell() + record.length
        yield record
        stream.seek(end_offset)


def _member_size(file: io.BufferedReader) -> int | None:
    """Peek at the gzip member at the current offset and return its ``sl`` length, if present."""
    header = file.read(_MEMBER_HEADER.size)
    file.seek(-len(header), io.SEEK_CUR)
    if len(header) < _MEMBER_HEADER.size:
        return None
    prefix, extra_field, size, _ = _MEMBER_HEADER.unpack(header)
    return size if (prefix, extra_field) == (_MEMBER_START, _SKIP_FIELD) else None


class _GzipMember(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, file: BinaryIO, size: int):
        self._file, self._unread = file, size
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            if not (compressed := self._inflater.unconsumed_tail):
                compressed = self._file.read(
                    min(self._unread, len(buffer) + _HEADER_CHUNK)
                )
                self._unread -= len(compressed)
            if not compressed:
                raise ValueError("a gzip member is cut short")
            data = self._inflater.decompress(compressed, len(buffer))
        buffer[: len(data)] = data
        return len(data)
