"""Executor-side reader for one byte range of a multi-stream gzip file.

Such files are produced by ``bgzip``, by appending to a compressed log, or by concatenating a job's compressed part
files. Stream offsets are not indexed, and the gzip magic bytes can also occur by chance. Each task therefore tries the
candidate offsets in its range, and the result is valid only if the ranges read by all tasks are contiguous.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

from feedworks.sources.archives import READ_BUFFER_BYTES, ChunkReader, wrap_text_stream

# The magic bytes that start a gzip stream, and the zlib wbits value that selects the gzip format.
_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_FETCH_BYTES = 1024**2


def find_candidate_offsets(
    input_file: pa.NativeFile, start: int, limit: int
) -> Iterator[int]:
    """Yield the offsets in ``[start, limit)`` at which the gzip magic bytes occur."""
    for offset in range(start, limit, _FETCH_BYTES):
        data = input_file.read_at(
            min(_FETCH_BYTES, limit - offset) + len(_MAGIC) - 1, offset
        )
        match_pos = -1
        while (match_pos := data.find(_MAGIC, match_pos + 1)) >= 0:
            yield offset + match_pos


class GzipSplit:
    """The consecutive gzip streams from offset ``start`` that begin before ``limit``.

    ``end`` is the offset just past the last of these streams that has been read and validated.
    """

    def __init__(self, input_file: pa.NativeFile, start: int, limit: int):
        self.start = self.end = self._position = start
        self._stored = input_file
        self._limit = limit
        self._fetched = b""

    def text(self) -> io.TextIOWrapper:
        """Open the split's complete lines. Text up to the first newline after a boundary goes to the previous split."""
        return wrap_text_stream(
            ChunkReader(self._whole_lines()), is_start=self.start == 0
        )

    def _whole_lines(self) -> Iterator[bytes]:
        found_line_start = self.start == 0
        while self._position < self._limit:
            for chunk in self._next_stream():
                if not found_line_start:
                    _, newline, chunk = chunk.partition(b"\n")
                    found_line_start = bool(newline)
                yield chunk
            self.end = self._position
        while found_line_start and self._position < self._stored.size():
            for chunk in self._next_stream():
                line_tail, newline, _ = chunk.partition(b"\n")
                yield line_tail + newline
                if newline:
                    return

    def _next_stream(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            self._fetched = self._fetched or memoryview(
                self._stored.read_at(_FETCH_BYTES, self._position)
            )
            if not (compressed := self._fetched[:READ_BUFFER_BYTES]):
                raise EOFError("the file ends within a gzip stream")
            yield decompressor.decompress(compressed, _FETCH_BYTES)
            consumed_bytes = len(compressed) - len(
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._fetched, self._position = (
                self._fetched[consumed_bytes:],
                self._position + consumed_bytes,
            )
