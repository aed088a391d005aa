"""Tests for tailing send logs that are appended to in place. All logs, including truncated ones, are synthetic."""

import csv
import gzip
import io
from collections import defaultdict
from collections.abc import Callable, Mapping
from pathlib import Path
from random import Random

import pytest
from postwright.sources.folders import Folder
from postwright.streaming import jobs
from postwright.streaming.feeds import Feed
from postwright.streaming.tables import LOG_COUNTS, SENDER_DAILY_COUNTS
from tests.building import collect_sorted, write_files
from tests.stopping import stopped
from tests.test_imports import HEADER, parse_strict_timestamp


def log_record(
    sender: str = "a",
    sent_at: str = "2024-01-30 10:00:00",
    status: str = "success",
    name: str = "Acme",
) -> str:
    return f"{sender},hr@firm.example,{sent_at},{status},{name}\r\n"


def aggregate_sends(sends) -> list[tuple]:
    """Aggregate (path, sender, timestamp, status) tuples into the expected log_counts rows."""
    groups = defaultdict(list)
    for path, sender, sent_at, status in sends:
        if sender:
            groups[path, sender, sent_at.date()].append((sent_at, status == "failed"))
    return sorted(
        (*key, len(rows), sum(failed for _, failed in rows), max(rows)[0])
        for key, rows in groups.items()
    )


def expected_counts(logs: Mapping[str, bytes]) -> list[tuple]:
    """Compute reference counts with the csv module. A sentinel makes the last record incomplete, so it can be dropped."""
    return aggregate_sends(
        (path, fields[0], parse_strict_timestamp(fields[2]), fields[3])
        for path, content in logs.items()
        for fields in list(
            csv.reader(
                io.StringIO(content.decode(errors="replace") + "x", newline="\n")
            )
        )[:-1]
        if len(fields) == 5 and parse_strict_timestamp(fields[2])
    )


def stored_counts(store) -> list[tuple]:
    return collect_sorted(store.read(LOG_COUNTS).drop("last_settled"))


@pytest.fixture
def logs(tmp_path) -> Folder:
    return Folder(write_files(tmp_path / "the logs", {}))


@pytest.fixture
def append(tmp_path, logs) -> Callable[[str, str | bytes], None]:
    def append_to_log(name: str, content: str | bytes) -> None:
        (path := tmp_path / logs.path / name).parent.mkdir(exist_ok=True)
        with path.open("ab") as log_file:
            log_file.write(content.encode() if isinstance(content, str) else content)

    return append_to_log


def test_records_appended_after_mid_batch_interruption_are_counted_exactly_once(
    store, logs, append, tmp_path
):
    feed = Feed(logs.path, "csv")
    append(
        "_log.csv", f"{HEADER}\n{log_record()}{log_record(name='"Torn')}{log_record()}"
    )
    with stopped():
        jobs.stream_daily_counts(store, feed).awaitTermination()
    append("_log.csv", log_record() + log_record(name='"A, B"') + log_record()[:20])
    jobs.stream_daily_counts(store, feed).awaitTermination()
    assert collect_sorted(store.read(SENDER_DAILY_COUNTS), "sends") == [(4,)]

    # Committed bytes are never reread, so corrupting them has no effect.
    with (tmp_path / logs.path / "_log.csv").open("r+") as log_file:
        log_file.seek(120)
        log_file.write('"' * 101)
    append("_log.csv", log_record()[20:])
    jobs.stream_daily_counts(store, feed).awaitTermination()
    assert collect_sorted(store.read(SENDER_DAILY_COUNTS), "sends") == [(5,)]
