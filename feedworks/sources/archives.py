"""Executor-side readers for input files and archive members. Archives are streamed, so they can be any size."""

from __future__ import annotations

import bz2
import gzip
import io
import lzma
import posixpath
import tarfile
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# Exceptions raised when reading a corrupt, truncated or password-protected archive.
ARCHIVE_READ_ERRORS = (
    OSError,
    EOFError,
    RuntimeError,
    zipfile.BadZipFile,
    tarfile.TarError,
    zlib.error,
    lzma.LZMAError,
)
READ_BUFFER_BYTES = 1 << 16

_BLOCK_CHARACTERS = 1 << 19


def list_member_names(location: str, file_format: str) -> list[str]:
    """Return the file names in a zip archive or, for other formats, the file's name without its compression suffix."""
    file_system, path = resolve(location)
    if file_format != "zip":
        return [posixpath.basename(path).removesuffix(f".{file_format}")]
    with file_system.open_input_file(path) as raw_file, zipfile.ZipFile(
        raw_file
    ) as archive:
        return [posixpath.basename(entry.filename) for entry in _entries(archive)]


@contextmanager
def open_member(
    location: str, file_format: str, member_no: int
) -> Iterator[io.TextIOWrapper]:
    """Open a member listed by :func:`list_member_names` as UTF-8 text, normalizing line endings to LF.

    Invalid UTF-8 bytes are surrogate-escaped and can be restored with :func:`encode_raw_line`.
    """
    with _open_decompressed(
        location, file_format, member_no
    ) as stream, wrap_text_stream(stream) as text_stream:
        yield text_stream


def wrap_text_stream(stream: BinaryIO, is_start: bool = True) -> io.TextIOWrapper:
    """Decode a binary stream as :func:`open_member` does. A byte order mark is stripped only at the start of a file."""
    return io.TextIOWrapper(
        stream, encoding="utf-8-sig" if is_start else "utf-8", errors="surrogateescape"
    )


def is_tarball(location: str, file_format: str) -> bool:
    """Return whether the file is a gz- or bz2-compressed tar archive, based on its content rather than its name."""
    if file_format not in ("gz", "bz2"):
        return False
    with _open_decompressed(location, file_format) as stream:
        try:
            tarfile.TarInfo.frombuf(stream.read(tarfile.BLOCKSIZE), "utf-8", "replace")
        except tarfile.HeaderError:
            return False
    return True


def iter_tarball_files(
    location: str, file_format: str
) -> Iterator[tuple[str, io.TextIOWrapper]]:
    """Yield the name and text stream of each regular file in a tarball, reading to EOF in a single pass.

    Each stream is only valid until the iterator advances.
    """
    options = {
        "ignore_zeros": True,
        "tarinfo": _StrictTarInfo,
        "encoding": "utf-8",
        "errors": "replace",
    }
    with _open_decompressed(location, file_format) as stream, tarfile.open(
        None, "r|", stream, READ_BUFFER_BYTES, **options
    ) as archive:
        for entry in filter(tarfile.TarInfo.isfile, archive):
            chunks = iter(
                partial(archive.extractfile(entry).read, READ_BUFFER_BYTES), b""
            )
            yield posixpath.basename(entry.name), wrap_text_stream(ChunkReader(chunks))


def encode_raw_line(line: str) -> bytes:
    """Encode a line read with :func:`open_member` back to its original bytes, without the line ending."""
    return line.removesuffix("\n").encode(errors="surrogateescape")


def read_line_blocks(
    location: str, file_format: str, member_no: int
) -> Iterator[bytes]:
    """Yield a member's lines as raw bytes, in blocks of a few thousand LF-separated lines."""
    with open_member(location, file_format, member_no) as text_stream:
        yield from iter_line_blocks(text_stream)


def iter_line_blocks(text_stream: io.TextIOWrapper) -> Iterator[bytes]:
    """Yield blocks of lines from an already open text stream. See :func:`read_line_blocks`."""
    while block := text_stream.read(_BLOCK_CHARACTERS) + text_stream.readline():
        yield encode_raw_line(block)


def stored_bytes(location: str) -> int:
    """Return the file's size in bytes, before any decompression."""
    file_system, path = resolve(location)
    return file_system.get_file_info(path).size


def path_to_uri(path: str) -> str:
    """Percent-encode a scheme-qualified path as a URI."""
    return quote(path, safe=":/@=")


def resolve(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


class ChunkReader(io.RawIOBase):
    """A non-seekable file-like object over an iterator of byte chunks. Empty chunks are skipped."""

    def __init__(self, chunks: Iterator[bytes]):
        self._chunks = filter(None, chunks)
        self._rest = b""

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._rest or memoryview(next(self._chunks, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._rest = chunk[:size], chunk[size:]
        return size


@contextmanager
def _open_decompressed(
    location: str, file_format: str, member_no: int = 0
) -> Iterator[BinaryIO]:
    file_system, path = resolve(location)
    with file_system.open_input_file(path) as raw_file:
        if file_format == "zip":
            archive = zipfile.ZipFile(raw_file)
            yield archive.open(_entries(archive)[member_no])
        elif file_format == "gz":
            yield gzip.open(raw_file)
        elif file_format == "bz2":
            yield io.BufferedReader(_MultiStreamBz2Reader(raw_file), READ_BUFFER_BYTES)
        else:
            yield raw_file


def _entries(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [entry for entry in archive.infolist() if not entry.is_dir()]


class _StrictTarInfo(tarfile.TarInfo):
    """Raises on a corrupt or truncated header, where ``tarfile`` would silently skip the entry and lose its file."""

    @classmethod
    def fromtarfile(cls, archive: tarfile.TarFile) -> tarfile.TarInfo:
        try:
            return super().fromtarfile(archive)
        except (tarfile.InvalidHeaderError, tarfile.TruncatedHeaderError) as error:
            raise tarfile.ReadError(error) from error


class _MultiStreamBz2Reader(io.RawIOBase):
    """Reads the concatenated streams of a bz2 file. Only zero padding is allowed between or after streams.

    ``bz2.open`` would treat a corrupt later stream as EOF and silently drop the remaining data.
    """

    def __init__(self, raw_file: BinaryIO):
        self._stored = raw_file
        self._stream = bz2.BZ2Decompressor()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and (compressed := self._next_input()) is not None:
            decompressed = self._stream.decompress(compressed, len(buffer))
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)

    def _next_input(self) -> bytes | None:
        """Return more input for the current stream, the start of the next stream, or ``None`` at a clean EOF."""
        if self._stream.eof:
            compressed = self._stream.unused_data
            while not compressed.lstrip(b"\0"):
                if not (compressed := self._stored.read(READ_BUFFER_BYTES)):
                    return None
            self._stream = bz2.BZ2Decompressor()
            return compressed.lstrip(b"\0")
        if not self._stream.needs_input:
            return b""
        if compressed := self._stored.read(READ_BUFFER_BYTES):
            return compressed
        raise EOFError("the file ends within a bz2 stream")
