"""PyArrow helpers for listing input files and reading byte ranges.

Spark's built-in file readers depend on file names: they skip some, fail on others, and infer the codec from the
extension. They also assume files are complete. Logs and input files offer no such guarantees, so tasks read them with
these helpers instead.
"""

import io
import re
import sys
from collections.abc import Iterator
from fnmatch import fnmatchcase
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Metadata and temporary files left by writers and operating systems, which are not input data.
METADATA_FILE_PATTERN = re.compile(
    r"(^|/)(_SUCCESS|_temporary|_(common_|spark_)?metadata|_(started_|committed_|draft-)[0-9a-f]+"
    r"|\.[^/]*\.crc|\.DS_Store|\._[^/]*|__MACOSX|\.git\w*|[^/]*\._COPYING_)(/|$)"
)
_CHECKSUM_FILE_PATTERN = re.compile(r"(?s)(.*/|)\.([^/]*)\.crc")

# Magic bytes by codec. A name in plain text can also start with 'BZh', so bz2 includes the marker that follows it.
_CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b\x08",
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
_SIGNATURE_BYTES = 10

# File systems limit names to about 255 bytes, so longer escaped paths are split into subfolders.
_MAX_NAME_LENGTH = 200

_CHUNK_BYTES = 1 << 20


class FileSplit(NamedTuple):
    """The byte range from `start` to `end` of the file at `uri`, identified by its `path` relative to the input folder.

    For a compressed file, `start` is always 0 and lines are read from the decompressed offset `unpacked_start`.
    """

    path: str
    uri: str
    start: int
    end: int
    unpacked_start: int = 0
    modified_micros: int | None = None


class StorageError(Exception):
    """A file system failure. It does not imply corrupt content, so it fails the task and lets Spark retry."""


def _matches_glob(name: str, pattern: str) -> bool:
    """Return whether a name matches a glob pattern, with support for brace expansion such as {csv,txt}."""
    if brace_match := re.fullmatch(r"(.*)\{([^{}]*)\}(.*)", pattern):
        return any(
            _matches_glob(name, brace_match[1] + option + brace_match[3])
            for option in brace_match[2].split(",")
        )
    return fnmatchcase(name, pattern)


def escape_path(path: str) -> str:
    """Encode any path as a relative name that prevents path traversal and never looks hidden or compressed to Spark."""
    escaped = quote(path, safe="").replace(".", "%2E")
    *folders, name = (
        escaped[offset : offset + _MAX_NAME_LENGTH]
        for offset in range(0, len(escaped) + 1, _MAX_NAME_LENGTH)
    )
    return "".join(f"d{folder}/" for folder in folders) + f"f{name}"


def _unescape_path(name: str) -> str:
    return unquote("".join(part[1:] for part in name.split("/")))


def list_files(
    uri: str, pattern: str, escaped: bool, everything: bool
) -> tuple[list[FileSplit], list[str]]:
    """Return the files at or under `uri` whose names match `pattern`, and the paths of skipped metadata files.

    With `everything`, metadata files are included unless `escaped` is set. Hadoop's sidecar checksum files are
    never listed.
    """
    fs, root = FileSystem.from_uri(uri)
    root_info = fs.get_file_info(root)
    if root_info.is_file:
        uri, root = uri.rpartition("/")[0], root.rpartition("/")[0]
    entries = (
        [root_info]
        if root_info.is_file
        else fs.get_file_info(FileSelector(root, recursive=True))
    )
    entries_by_name = {
        entry.path[len(root) :].lstrip("/"): entry for entry in entries if entry.is_file
    }
    files, skipped_paths = [], []
    for name, entry in sorted(entries_by_name.items()):
        crc_match = _CHECKSUM_FILE_PATTERN.fullmatch(name)
        if not _matches_glob(entry.base_name, pattern) or (
            crc_match and crc_match[1] + crc_match[2] in entries_by_name
        ):
            continue
        if METADATA_FILE_PATTERN.search(name) and (escaped or not everything):
            skipped_paths.append(name)
            continue
        path = _unescape_path(name) if escaped else name
        modified_micros = entry.mtime_ns and entry.mtime_ns // 1000
        files.append(
            FileSplit(
                path,
                f"{uri}/{quote(name)}",
                0,
                entry.size,
                modified_micros=modified_micros,
            )
        )
    return files, skipped_paths


class _ByteRangeReader(io.RawIOBase):
    """A file-like view of a fixed byte range, unaffected by appends to the underlying file."""

    def __init__(self, source_file: pa.NativeFile, start: int, end: int):
        self._stored = source_file
        self._start = start
        self._size = end - start
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("A position cannot lie before the start")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            data = (
                self._stored.read_at(read_size, self._start + self._position)
                if read_size > 0
                else b""
            )
        except OSError as error:
            raise StorageError(error) from error
        if len(data) < read_size:
            raise StorageError("A file has become shorter since it was listed")
        buffer[: len(data)], self._position = data, self._position + len(data)
        return len(data)

    def close(self) -> None:
        self._stored.close()
        io.RawIOBase.close(self)


class FileOpener:
    """Opens files by URI, reusing one connection per file system."""

    def __init__(self):
        self._systems: dict[str, tuple[FileSystem, str]] = {}

    def open(self, uri: str, start: int, end: int) -> BinaryIO:
        fs, path = self._locate(uri)
        return io.BufferedReader(
            _ByteRangeReader(fs.open_input_file(path), start, end),
            min(end - start + 1, _CHUNK_BYTES),
        )

    def size(self, uri: str) -> int:
        """Return the file's current size, or 0 if it does not exist."""
        fs, path = self._locate(uri)
        return fs.get_file_info(path).size or 0

    def codec(self, uri: str, size: int) -> str | None:
        """Detect the compression codec from the magic bytes of a file of `size` bytes, or return None."""
        with self.open(uri, 0, min(size, _SIGNATURE_BYTES)) as stream:
            header = stream.read()
        return next(
            (
                codec
                for codec, signature in _CODEC_SIGNATURES.items()
                if re.match(signature, header)
            ),
            None,
        )

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        scheme, host, path, *_ = urlsplit(uri)
        if (origin := f"{scheme}://{host}/") not in self._systems:
            self._systems[origin] = FileSystem.from_uri(origin)
        fs, root = self._systems[origin]
        return fs, root.rstrip("/") + unquote(path)


def can_decompress(stream: BinaryIO, codec: str) -> bool:
    """Return whether the entire stream decompresses without error."""
    decompressed_stream = pa.CompressedInputStream(stream, codec)
    try:
        while decompressed_stream.read(_CHUNK_BYTES):
            pass
    except OSError:
        return False
    return True


def split_lines(
    stream: BinaryIO, cr_ends_lines: bool
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield batches of (start offsets, lines) from a stream, preserving line terminators."""
    position, remainder, is_eof = 0, b"", False
    while not is_eof:
        # Double the buffer for very long lines to avoid repeatedly rescanning the same bytes.
        chunk = stream.read(max(_CHUNK_BYTES, len(remainder)))
        data = np.frombuffer(remainder + chunk, np.uint8)
        is_eof = not chunk
        is_line_end = data == ord("\n")
        if cr_ends_lines:
            is_line_end[:-1] |= (data[:-1] == ord("\r")) & ~is_line_end[1:]
        is_line_end[-1:] |= is_eof
        offsets = np.concatenate([[0], np.flatnonzero(is_line_end) + 1])
        if len(offsets) > 1:
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
            yield position + offsets[:-1], pa.Array.from_buffers(
                pa.binary(), len(offsets) - 1, buffers
            )
        position = position + offsets[-1]
        remainder = data[offsets[-1] :].tobytes()
