"""Stream records from a byte range of a single plain or gzipped WARC file."""

import io
import math
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

Record = tuple[str | None, bytes | None]

_CORRUPT_RECORD = (None, None)
_WARC_MAGIC = b"WARC/"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,10})\s*$", re.I | re.M)
# Deflate expands by at most about 1000x, so this also bounds how much is decompressed at once.
_CHUNK_BYTES = 1 << 14


class Scanner:
    """Record reader for a seekable WARC file.

    Reading can start at any *entry point*: a record in an uncompressed file, or a gzip member that
    starts with a record. A file gzipped as a single stream has only one entry point.
    """

    def __init__(self, source: BinaryIO):
        self._source = source
        self._is_packed = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self.size = source.seek(0, io.SEEK_END)

    def records(self, start: int, limit: int) -> Iterator[Record]:
        """Yield (header, block) from entry point `start` up to the first one at or after `limit`."""
        self._source.seek(start)
        if not self._is_packed:
            yield from _parse_records(self._source, limit)
            return
        while (entry_offset := self._source.tell()) < min(limit, self.size):
            try:
                yield from _parse_records(
                    io.BufferedReader(_ChunkStream(self._inflate_entry()))
                )
            except (EOFError, zlib.error):
                yield _CORRUPT_RECORD
                self._source.seek(
                    self.likely_entry(entry_offset + 1, self.size) or self.size
                )

    def skip(self, start: int, limit: int) -> int:
        """Skip the records in the range and return the offset at which `records` stops."""
        for _ in self.records(start, limit):
            pass
        return self._source.tell()

    def likely_entry(self, start: int, limit: int) -> int | None:
        """Find the first candidate entry point in a range. It may be a false match inside a block."""
        magic = _GZIP_MAGIC if self._is_packed else _WARC_MAGIC
        while start < min(limit, self.size):
            self._source.seek(start)
            match_offset = self._source.read(_CHUNK_BYTES + len(magic)).find(magic)
            if match_offset < 0:
                start += _CHUNK_BYTES
                continue
            start = self._source.seek(start + match_offset)
            if start < limit and (not self._is_packed or self._at_packed_entry()):
                return start
            start += 1
        return None

    def _at_packed_entry(self) -> bool:
        head = self._source.read(_CHUNK_BYTES)
        self._source.seek(-len(head), io.SEEK_CUR)
        try:
            return (
                zlib.decompressobj(_GZIP_WBITS).decompress(head, len(_WARC_MAGIC))
                == _WARC_MAGIC
            )
        except zlib.error:
            return False

    def _inflate_entry(self) -> Iterator[bytes]:
        """Decompress gzip members from the current offset up to the next entry point."""
        while True:
            decompressor = zlib.decompressobj(_GZIP_WBITS)
            while not decompressor.eof:
                if not (compressed := self._source.read(_CHUNK_BYTES)):
                    raise EOFError("a gzip member is cut short")
                yield decompressor.decompress(compressed)
            end = self._source.seek(-len(decompressor.unused_data), io.SEEK_CUR)
            if end == self.size or self._at_packed_entry():
                return


class _ChunkStream(io.RawIOBase):
    """Readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._held = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        self._held = self._held or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._held))
        buffer[:size], self._held = self._held[:size], self._held[size:]
        return size


def _parse_records(stream: BinaryIO, limit: float = math.inf) -> Iterator[Record]:
    """Parse uncompressed records, leaving the stream at the first record at or after `limit`."""
    in_corrupt_region = False
    while line := stream.readline(_CHUNK_BYTES):
        if line.isspace():
            continue
        length_match = None
        if line.startswith(_WARC_MAGIC):
            start = stream.tell() - len(line) if stream.seekable() else 0
            header_lines = [line]
            while (line := stream.readline()).strip():
                header_lines.append(line)
            length_match = _CONTENT_LENGTH.search(header := b"".join(header_lines))
        if length_match and start >= limit:
            stream.seek(start)
            return
        if length_match:
            yield header.rstrip(b"\r\n").decode(errors="replace"), stream.read(
                int(length_match[1])
            )
        elif not in_corrupt_region:
            yield _CORRUPT_RECORD
        in_corrupt_region = not length_match
