"""Tests for ingesting operator-supplied files. All contents, including corrupt data and passwords, are synthetic."""

import bz2
import csv
import gzip
import io
import re
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postwright.plans import daily_run
from postwright.plans.run_state import load_cursor
from postwright.queries import files
from postwright.sources.folders import (
    Folder,
    distribute_files,
    restore_files,
    get_max_split_bytes,
)
from postwright.tables import (
    DATA_FILES,
    EXHAUSTED_SENDERS,
    MAIL_TEMPLATES,
    SEND_LOG,
    SENDER_ACCOUNTS,
)
from tests.building import collect_sorted, write_files

HEADER = ",".join(SEND_LOG.columns)


def parse_strict_timestamp(text: str) -> datetime | None:
    try:
        parsed = datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed.replace(tzinfo=UTC) if str(parsed) == text else None


FIELDS = st.lists(
    st.sampled_from([*'",\n\r \\xé😀', "\r\n", ",2024-01-29 09:00:00,"]), max_size=6
).map("".join)


def test_folder_reads_hidden_files_but_skips_metadata_and_temp_files(
    spark, tmp_path, caplog
):
    included = ["a.txt", "_b 100%.txt", ".c.txt", "_old/[d].txt", "desk/_old/_e.txt"]
    excluded = ["_SUCCESS", "._a.txt", "_temporary/0/f.txt", "_g.other"]
    folder = write_files(
        tmp_path / "in",
        {name: name for name in included + excluded} | {"_empty.txt": ""},
    )
    expected = [(name, name.encode()) for name in included] + [("_empty.txt", None)]
    assert collect_sorted(
        Folder(folder, "*.txt").files(spark), "path", "content"
    ) == sorted(expected)
    assert (
        f"Passed over 2 files in {folder}: ._a.txt, _temporary/0/f.txt" in caplog.text
    )
    write_files(tmp_path / "in", {"h.txt._COPYING_": "half"})
    with pytest.raises(ValueError, match="still being delivered"):
        Folder(folder).files(spark)


EDGE_CASE_NAMES = [
    ".gitlab/run",
    "_temporary/run",
    "._run",
    "run 10:30",
    "100% [a]{b}*?#é",
    "run._COPYING_/run",
]


def test_large_log_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "64k"})
    listing = Folder(
        write_files(tmp_path / "logs", {"run.log": "a line\n" * 200_000}), "*.{log,txt}"
    ).listing(spark)
    split_counts_df = (
        distribute_files(spark, listing, get_max_split_bytes(spark, listing))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert collect_sorted(split_counts_df, "count") == [(1,)] * 22


def test_attachments_are_validated_against_folder_contents(store, frame, tmp_path):
    store.append(
        MAIL_TEMPLATES,
        frame(MAIL_TEMPLATES, dict(name="t", attachments=["cv.PDF", "lost.pdf"])),
    )
    contents = {
        "cv.PDF": "x" * 10,
        "big.exe": "x" * 11,
        "tool.exe": "x",
        "blank.txt": "",
    }
    results_df = daily_run.check_attachments(
        store, Folder(write_files(tmp_path / "files", contents)), max_bytes=10
    )
    assert collect_sorted(results_df) == [
        ("big.exe", "too_large", 11, "11.0 B"),
        ("blank.txt", "ok", 0, "0 B"),
        ("cv.PDF", "ok", 10, "10.0 B"),
        ("lost.pdf", "missing", 0, "0 B"),
        ("tool.exe", "bad_type", 1, "1.0 B"),
    ]


def test_restore_files_round_trips_arbitrary_paths_without_path_traversal(
    spark, frame, tmp_path
):
    paths = [
        "",
        "..",
        "../../out",
        "/etc/x",
        "_a/.b",
        "a b+c%41",
        "x._COPYING_",
        "é" * 300,
        "x" * 200,
        "log.csv.gz",
    ]
    archive_df = frame(
        DATA_FILES, *(dict(path=path, content=f"in {path}".encode()) for path in paths)
    )
    folder = restore_files(archive_df, str(tmp_path / "deep" / "re stored"))
    assert collect_sorted(folder.files(spark), "path", "content") == collect_sorted(
        archive_df, "path", "content"
    )
    assert collect_sorted(folder.reader(spark).text(folder.path)) == sorted(
        (f"in {path}",) for path in paths
    )
    assert all(
        "re stored" in file.parts for file in tmp_path.rglob("*") if file.is_file()
    )
