"""Tests that compare approximate aggregations with exact results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame

from postwright.operators.sending import GAP_QUANTILES, estimate_send_gap_quantiles
from postwright.queries import insights
from postwright.tables import LEDGER, RAW_CONTACTS, SEND_LOG
from tests.building import collect_dicts, read_snapshot_rows, collect_sorted, utc


@pytest.fixture(params=["awkward_tables", "empty_tables", "sf0.1"])
def folder(request, data_dir) -> str:
    return (
        f"{data_dir}/{request.param}"
        if request.param.startswith("sf")
        else request.getfixturevalue(request.param)
    )


def approx_distinct(values) -> object:
    """Return a matcher for the distinct non-null count, with a tolerance of 5% or 3, whichever is larger."""
    return pytest.approx(len(set(values) - {None}), rel=0.05, abs=3)


def cleaned(row: dict) -> str | None:
    return row["hr_email"] and row["hr_email"].strip().lower()


def test_approx_distinct_contacts_per_sheet_and_overall(spark, folder):
    rows_by_scope = defaultdict(
        list, {("all", ""): read_snapshot_rows(folder, RAW_CONTACTS)}
    )
    for row in rows_by_scope["all", ""]:
        rows_by_scope["file", row["src_file"]].append(row)
    assert collect_sorted(insights.approx_contact_profile(spark, folder)) == [
        (
            *scope,
            len(rows),
            approx_distinct(map(cleaned, rows)),
            approx_distinct(row["company_name"] for row in rows),
        )
        for scope, rows in sorted(rows_by_scope.items())
    ]


def test_daily_rolling_30_day_and_cumulative_reach(spark, folder):
    emails_by_day = defaultdict(list)
    for row in read_snapshot_rows(folder, LEDGER):
        if row["status"] == "sent" and row["sent_date"] and row["hr_email"] is not None:
            emails_by_day[row["sent_date"].date()].append(cleaned(row))

    def expected_reach(end_date, window_days: int):
        return approx_distinct(
            email
            for day in emails_by_day
            if 0 <= (end_date - day).days < window_days
            for email in emails_by_day[day]
        )

    assert collect_sorted(insights.approx_rolling_reach(spark, folder)) == [
        (
            day,
            len(emails_by_day[day]),
            expected_reach(day, 1),
            expected_reach(day, 30),
            expected_reach(day, 10**6),
        )
        for day in sorted(emails_by_day)
    ]


def assert_quantiles_hold(result_df: DataFrame, sends: list[dict]) -> None:
    timestamps_by_sender_day = defaultdict(list)
    gaps_by_domain = defaultdict(list)
    for row in sends:
        if row["date_sent"] and "@" in (row["sender_email"] or ""):
            timestamps_by_sender_day[
                row["sender_email"], row["date_sent"].date()
            ].append(row["date_sent"])
    for (sender, _), timestamps in timestamps_by_sender_day.items():
        for earlier, later in pairwise(sorted(timestamps)):
            gaps_by_domain[sender.rpartition("@")[2].lower()].append(
                (later - earlier).total_seconds()
            )

    estimates = collect_dicts(result_df)
    assert sorted(row["sender_domain"] for row in estimates) == sorted(gaps_by_domain)
    for row in estimates:
        exact_gaps = sorted(gaps_by_domain[row["sender_domain"]])
        assert (row["gaps"], row["max_gap"]) == (len(exact_gaps), exact_gaps[-1])
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in GAP_QUANTILES.items():
            ranks = range(
                bisect_left(exact_gaps, row[name]) + 1,
                bisect_right(exact_gaps, row[name]) + 1,
            )
            assert any(
                abs(rank - quantile * len(exact_gaps)) <= 0.005 * len(exact_gaps) + 1
                for rank in ranks
            ), (row, name)


def test_gap_quantiles_on_full_send_logs(spark, folder):
    assert_quantiles_hold(
        insights.approx_send_gap_quantiles(spark, folder),
        read_snapshot_rows(folder, SEND_LOG),
    )


def test_gap_quantiles_for_small_and_large_sender_domains(frame):
    rng, sends = Random(17), []
    for size in (*range(1, 60), 199, 500, 501, 777, 30_000):
        timestamps = [
            utc("2024-01-30") + timedelta(seconds=rng.uniform(0, 5000))
            for _ in range(size)
        ]
        sends += [
            dict(sender_email=f"a@{size}.example", date_sent=ts)
            for ts in timestamps + timestamps[: size // 4]
        ]
    assert_quantiles_hold(estimate_send_gap_quantiles(frame(SEND_LOG, *sends)), sends)
