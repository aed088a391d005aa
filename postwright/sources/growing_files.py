"""A streaming source that tails files as they are appended to. Its offsets are byte positions per file.

Spark's file source only tracks which files it has seen, so it misses appended data. This source emits the new byte
ranges and leaves reading them to downstream tasks, so that parallelism can scale with their size.
"""

import sys
import zlib
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import suppress
from itertools import batched
from os.path import commonprefix
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from postwright.sources.byte_ranges import FileSplit, FileOpener, list_files

# Spark runs the source in separate Python processes, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are fingerprinted by their first two lines, because many share the same header.
HEAD_LINES, _HEAD_BYTES = 2, 4096

_RANGES_PER_TASK = 100_000


class Position(NamedTuple):
    """A file's state in an offset: its `uri`, `size`, fingerprint (`head`) and whether it is compressed (`packed`)."""

    uri: str
    size: int
    head: list[int]
    packed: bool = False

    def begins_as(self, other: "Position") -> bool:
        return self.head[: len(other.head)] == other.head

    def continues(self, previous: "Position") -> bool:
        return self.begins_as(previous) and (
            self.size >= previous.size or self.packed != previous.packed
        )


def _decompress_head(stream: BinaryIO, codec: str) -> bytes:
    """Decompress the first lines byte by byte, so that a truncated archive still yields its readable prefix."""
    decompressed = pa.CompressedInputStream(stream, codec)
    head_bytes = b""
    with suppress(OSError):
        while (
            head_bytes.count(b"\n") < HEAD_LINES
            and len(head_bytes) < _HEAD_BYTES
            and (byte := decompressed.read(1))
        ):
            head_bytes += byte
    return head_bytes


def get_file_position(opener: FileOpener, uri: str, size: int) -> Position:
    """Return a file's position, fingerprinted by the checksums of its first complete lines after decompression."""
    codec = opener.codec(uri, size)
    with opener.open(uri, 0, size if codec else min(size, _HEAD_BYTES)) as stream:
        head_bytes = _decompress_head(stream, codec) if codec else stream.read()
    return Position(
        uri,
        size,
        [zlib.crc32(line) for line in head_bytes.split(b"\n", HEAD_LINES)[:-1]],
        bool(codec),
    )


def _drop_compressed_duplicates(
    positions: Mapping[str, Position],
) -> dict[str, Position]:
    """Keep only the uncompressed file when `log` and `log.gz` coexist during compression or decompression."""

    def has_uncompressed_copy(path: str, compressed: Position) -> bool:
        uncompressed = positions.get(path.rpartition(".")[0])
        return (
            uncompressed is not None
            and not uncompressed.packed
            and uncompressed.begins_as(compressed)
        )

    return {
        path: position
        for path, position in positions.items()
        if not (position.packed and has_uncompressed_copy(path, position))
    }


def _match_previous_paths(
    previous: Mapping[str, Position], current: Mapping[str, Position]
) -> dict[str, str]:
    """Map each current path to the file's previous path, omitting new files.

    A matching header alone is not enough, as the header-only log of a day without sends may have been replaced by any
    other log. If several moved logs share a fingerprint, the one with the longest common path prefix is chosen.
    """
    origins = {
        path: path
        for path in previous.keys() & current.keys()
        if current[path].continues(previous[path])
    }
    unmatched_by_head = defaultdict(list)
    for path in sorted(previous.keys() - origins.keys()):
        if len(previous[path].head) == HEAD_LINES:
            unmatched_by_head[tuple(previous[path].head)].append(path)
    for path, position in sorted(current.items()):
        if path not in origins or len(previous[path].head) < HEAD_LINES:
            candidates = unmatched_by_head[tuple(position.head)]
            index = bisect(candidates, path)
            if nearest := [
                old_path
                for old_path in candidates[max(index - 1, 0) : index + 1]
                if position.continues(previous[old_path])
            ]:
                origins[path] = max(
                    nearest, key=lambda old_path: len(commonprefix([old_path, path]))
                )
                candidates.remove(origins[path])
    return origins


def new_ranges(start_offset: dict, end_offset: dict) -> Iterator[tuple]:
    """Yield a row for each file that changed or moved between two offsets."""
    previous, current = (
        {path: Position(*position) for path, position in offset.items()}
        for offset in (start_offset, end_offset)
    )
    origins = _match_previous_paths(previous, current)
    for path, end_pos in sorted(current.items()):
        origin = origins.get(path)
        start_pos = previous.get(origin, Position(end_pos.uri, 0, []))
        changed = (end_pos.size, end_pos.packed) != (start_pos.size, start_pos.packed)
        if changed or origin != path:
            yield path, end_pos.uri, (
                None if start_pos.packed else start_pos.size
            ), end_pos.size, origin, end_pos.head, end_pos.packed, changed


class GrowingFilesDataSource(DataSource):
    """Emits one row per file that has `changed` or moved since the last batch, with the `start` of its new bytes.

    Takes the same options as `list_files`. `origin` is the path under which the bytes before `start` were emitted, so a
    log rotated by renaming or compression resumes where it left off. A file that shrank or has a different fingerprint
    is treated as new: it starts at 0 and has no origin. The `head` fingerprint allows a file to be located if it moves
    before it is read.

    `end` is the file size, while `start` counts uncompressed bytes. If the file was already compressed (`packed`),
    `start` is null, because only the task that decompressed it knows that count. Offsets list every file, so move
    completed files out of the directory.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return (
            "path string, uri string, start bigint, end bigint, "
            "origin string, head array<bigint>, packed boolean, changed boolean"
        )

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _GrowingFilesStreamReader(self.options)


class _GrowingFilesStreamReader(DataSourceStreamReader):
    def __init__(self, options: Mapping[str, str]):
        self._uri = options["uri"]
        self._pattern = options["pattern"]
        self._escaped, self._everything = (
            options[name] == "true" for name in ("escaped", "everything")
        )
        self._seen: dict[FileSplit, Position] = {}

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        """Return current positions, opening only files whose size or modification time changed since the last poll."""
        (files, _), opener = (
            list_files(self._uri, self._pattern, self._escaped, self._everything),
            FileOpener(),
        )
        cached = self._seen
        non_empty_files = (file for file in files if file.end)
        self._seen = {
            file: cached.get(file) or get_file_position(opener, file.uri, file.end)
            for file in non_empty_files
        }
        return _drop_compressed_duplicates(
            {file.path: position for file, position in self._seen.items()}
        )

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return list(
            map(InputPartition, batched(new_ranges(start, end), _RANGES_PER_TASK))
        ) or [InputPartition(())]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return iter(partition.value)
