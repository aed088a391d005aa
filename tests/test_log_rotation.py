"""Tests for tailing send logs across rotation and compression. All logs, including corrupt ones, are synthetic."""

import json
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pytest
from postwright.sources.growing_files import GrowingFilesDataSource, new_ranges
from postwright.streaming.tables import SENDER_DAILY_COUNTS
from tests.building import collect_sorted, write_files
from tests.test_growing_logs import log_record
from tests.test_imports import HEADER

CODECS = ("bz2", "gzip", "lz4", "zstd")


def make_log(sender: str, num_records: int) -> bytes:
    return f"{HEADER}\n{log_record(sender) * num_records}".encode()


def packed(content: bytes, codec: str = "gzip") -> bytes:
    with pa.CompressedOutputStream(buffer := pa.BufferOutputStream(), codec) as stream:
        stream.write(content)
    return buffer.getvalue().to_pybytes()


@pytest.fixture
def logs(tmp_path) -> Path:
    return Path(write_files(tmp_path / "logs", {}))


@pytest.fixture
def look(logs) -> Callable[[], list[tuple]]:
    """Return a function that polls for the (path, start, origin) of new byte ranges, simulating a restart each time."""
    source = GrowingFilesDataSource(
        dict(uri=logs.as_uri(), pattern="*", escaped="false", everything="true")
    )
    offsets = [{}]

    def poll_new_ranges() -> list[tuple]:
        offsets.append(json.loads(json.dumps(source.streamReader(None).latestOffset())))
        return [
            (path, start, origin)
            for path, _, start, _, origin, *_ in new_ranges(*offsets[-2:])
        ]

    return poll_new_ranges


def test_rotated_log_can_reuse_name_of_header_only_log(logs, look):
    write_files(logs, {"log": make_log("a", 3), "log.1": make_log("a", 0)})
    look()
    (logs / "log.1").rename(logs / "log.2")
    (logs / "log").rename(logs / "log.1")
    assert look() == [("log.1", len(make_log("a", 3)), "log"), ("log.2", 0, None)]


def test_logs_with_common_prefix_resume_from_their_own_offsets(logs, look):
    contents = {
        f"desk {i}/log": make_log("a", num_records)
        for i, num_records in enumerate([3, 1, 2])
    }
    write_files(logs, contents)
    look()
    for path in contents:
        (logs / path).rename(logs / f"{path}.1")
    assert look() == [
        (f"{path}.1", len(content), path) for path, content in contents.items()
    ]


@pytest.mark.parametrize("codec", CODECS)
def test_partially_written_archive_is_not_treated_as_new_log(logs, look, codec):
    content = make_log("a", 300)
    archive = packed(content, codec)
    write_files(logs, {"log": content})
    look()
    for size in range(10, len(archive) + 1):
        write_files(logs, {"log.z": archive[:size]})
        assert look() == []
    (logs / "log").unlink()
    assert look() == [("log.z", len(content), "log")]
