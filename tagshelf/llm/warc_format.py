"""Read and write the records of a single WARC file (ISO 28500), either uncompressed or as gzip members."""

import io
import struct
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

END_OF_HEADERS = b"\r\n\r\n"

# Header prefix of a gzip member whose only extra field is the conventional "sl" (skip lengths). It is followed by the
# member's compressed and uncompressed sizes. Bytes 4 to 9 include the timestamp and OS, and may hold any value.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_UINT32_PAIR = struct.Struct("<II")

_READ_CHUNK_BYTES = 1 << 14
_HEADER_STEP_BYTES = 1 << 9
_MAX_HEADER_BYTES = 1 << 26
_SKIP_STEP_BYTES = 1 << 20


class CorruptArchiveError(ValueError):
    """Raised when a file is not valid WARC or is truncated mid-record."""


class PlainStream:
    """Reader for an uncompressed file."""

    def __init__(self, file: BinaryIO):
        self._file = file

    def readline(self) -> bytes:
        return self._file.readline(_MAX_HEADER_BYTES)

    def read(self, size: int) -> bytes:
        content = self._file.read(size)
        if len(content) < size:
            raise CorruptArchiveError("the file ends within a record")
        return content

    def skip(self, size: int) -> None:
        if size:
            self._file.seek(size - 1, io.SEEK_CUR)
            self.read(1)


class GzipStream:
    """Reader that lazily decompresses a sequence of gzip members."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._ready = bytearray()
        self._inflater = None
        self._member_end: int | None = None
        self._member_left = 0

    def readline(self) -> bytes:
        while not (length := self._ready.find(b"\n") + 1):
            if len(self._ready) >= _MAX_HEADER_BYTES or not self._inflate(
                _HEADER_STEP_BYTES + len(self._ready)
            ):
                return self.read(len(self._ready))
        return self.read(length)

    def read(self, size: int) -> bytes:
        while len(self._ready) < size:
            if not self._inflate(size - len(self._ready)):
                raise CorruptArchiveError("the file ends within a record")
        content = bytes(self._ready[:size])
        del self._ready[:size]
        return content

    def skip(self, size: int) -> None:
        """Skip a record's block, without decompressing it if the member has skip lengths and ends with the record."""
        if self._member_end and len(self._ready) + self._member_left == size + len(
            END_OF_HEADERS
        ):
            self._file.seek(self._member_end - 1)
            if not self._file.read(1):
                raise CorruptArchiveError("the file ends within a record")
            self._ready, self._inflater, self._member_end = bytearray(), None, None
            return
        while size:
            size -= len(self.read(min(size, _SKIP_STEP_BYTES)))

    def _inflate(self, size: int) -> bool:
        """Decompress up to ``size`` more bytes into the buffer. Return False at EOF."""
        compressed = (
            self._inflater
            and self._inflater.unconsumed_tail
            or self._file.read(_READ_CHUNK_BYTES)
        )
        if not compressed and self._inflater:
            raise CorruptArchiveError("the file ends within a gzip member")
        if not compressed:
            return False
        if not self._inflater:
            self._begin_member(compressed)
        content = self._inflater.decompress(compressed, size)
        self._ready += content
        self._member_left -= len(content)
        if self._inflater.eof:
            self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            self._inflater = None
        return True

    def _begin_member(self, chunk: bytes) -> None:
        self._inflater, self._member_end = zlib.decompressobj(16 + zlib.MAX_WBITS), None
        skip_lengths = chunk[len(_GZIP_MEMBER_PREFIX) :][: _UINT32_PAIR.size]
        if (
            chunk[:4] == _GZIP_MEMBER_PREFIX[:4]
            and chunk[10:16] == _GZIP_MEMBER_PREFIX[10:]
            and len(skip_lengths) == _UINT32_PAIR.size
        ):
            member_bytes, self._member_left = _UINT32_PAIR.unpack(skip_lengths)
            self._member_end = self._file.tell() - len(chunk) + member_bytes


class WarcRecord:
    """A WARC record with headers keyed by lowercase name. The content block is read lazily."""

    def __init__(self, headers: dict[str, str], stream: PlainStream | GzipStream):
        if not headers.get("content-length", "").isdecimal():
            raise CorruptArchiveError("a record has no Content-Length")
        self.headers = headers
        self._stream = stream
        self._unread = int(headers["content-length"])

    def read_block(self) -> bytes:
        """Read the content block. Call at most once, and before advancing to the next record."""
        block, self._unread = self._stream.read(self._unread), None
        return block

    def close(self) -> None:
        if self._unread is not None:
            self._stream.skip(self._unread)


def read_records(file: BinaryIO, start: int = 0) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file from byte offset ``start``. Repeated headers are joined with commas."""
    is_compressed = file.read(2) == _GZIP_MEMBER_PREFIX[:2]
    file.seek(start)
    stream = GzipStream(file) if is_compressed else PlainStream(file)
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            record = WarcRecord(_read_headers(stream), stream)
            yield record
            record.close()
        elif line.strip():
            raise CorruptArchiveError(f"a record begins with {line[:40]!r}")


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Serialize a record as a gzip member, or uncompressed if ``compression_level`` is None.

    Line breaks in headers are percent-encoded.
    """
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    record = b"".join([header_text.encode(), END_OF_HEADERS, block, END_OF_HEADERS])
    if compression_level is None:
        return record
    compressor = zlib.compressobj(compression_level, wbits=-zlib.MAX_WBITS)
    compressed = compressor.compress(record) + compressor.flush()
    skip_lengths = _UINT32_PAIR.pack(
        len(_GZIP_MEMBER_PREFIX) + len(compressed) + 2 * _UINT32_PAIR.size, len(record)
    )
    return b"".join(
        [
            _GZIP_MEMBER_PREFIX,
            skip_lengths,
            compressed,
            _UINT32_PAIR.pack(zlib.crc32(record), len(record)),
        ]
    )


def _read_headers(stream: PlainStream | GzipStream) -> dict[str, str]:
    headers: dict[str, str] = {}
    name = None
    while (line := stream.readline().decode(errors="replace")) not in ("\r\n", "\n"):
        if not line.endswith("\n"):
            raise CorruptArchiveError("a header does not end")
        if name and line[0] in " \t":
            headers[name] += " " + line.strip(" \t\r\n")
            continue
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t\r\n")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
