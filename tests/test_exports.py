"""Tests for report ordering and exported files, which order-insensitive row comparisons do not cover."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from postwright import Store
from postwright.operators.listings import get_latest_emails
from postwright.plans import exports
from postwright.queries import reports
from postwright.queries.snapshot import AS_OF, create_scratch_store
from postwright.tables import CAMPAIGNS, COMPANIES, LEDGER
from tests.building import collect_tuples, read_snapshot_rows, collect_sorted, utc


def assert_descending(values: list) -> None:
    """Assert that the values are not all equal and are sorted in descending order, nulls last."""
    assert len(set(values)) > 1
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def read_exported_column(path: str, column: str) -> list:
    files = sorted(Path(path.removeprefix("file:")).glob("*.parquet"))
    return [
        value for file in files for value in pq.read_table(file)[column].to_pylist()
    ]


@pytest.fixture
def history(spark, sample_tables) -> Store:
    return create_scratch_store(spark, sample_tables, CAMPAIGNS, LEDGER)


@pytest.mark.parametrize(
    ("query", "column", "direction"),
    [
        (reports.daily_trends, "day", 1),
        (reports.template_performance, "total_sent", 1),
        (reports.sent_report, "sent_timestamp", 1),
        (reports.dashboard_snapshot, "day", -1),
    ],
)
def test_reports_are_sorted(spark, sample_tables, query, column, direction):
    assert_descending(collect_tuples(query(spark, sample_tables), column)[::direction])


def test_sent_report_lists_all_successful_sends_without_day_filter(
    spark, awkward_tables
):
    sent_ids = [
        (row["id"],)
        for row in read_snapshot_rows(awkward_tables, COMPANIES)
        if row["status"] == "sent"
    ]
    assert collect_sorted(
        reports.sent_report(spark, awkward_tables, day=None), "id"
    ) == sorted(sent_ids)


@pytest.mark.parametrize(("limit", "ids"), [(1, [3]), (2, [3, 2]), (4, [3, 2, 1, 9])])
def test_latest_emails_skip_days_without_matching_campaign(frame, limit, ids):
    sends = [
        (1, 1, 10),
        (2, 1, 10),
        (3, 1, 20),
        (4, None, 30),
        (5, 7, 30),
        (6, 7, 20),
        (9, 1, None),
    ]
    rows = (
        dict(id=n, campaign_id=campaign, sent_date=day and utc(f"2024-01-{day}"))
        for n, campaign, day in sends
    )
    latest_df = get_latest_emails(
        frame(LEDGER, *rows), frame(CAMPAIGNS, dict(id=1)), limit
    )
    assert collect_tuples(latest_df, "place", "id") == list(enumerate(ids, 1))


def test_campaign_report_has_summary_and_listings_sorted_newest_first(history):
    report = exports.campaign_report(history, "default")
    assert collect_sorted(report.summary, "name") == [("default",)]
    assert collect_sorted(report.stats, "total_sent", "total_failed") == [
        (report.emails.count(), report.failures.count())
    ]
    for listing_df in (report.emails, report.failures):
        assert_descending(
            [sent_date for (sent_date,) in collect_tuples(listing_df, "sent_date")]
        )
    assert all(
        df.isEmpty()
        for df in vars(exports.campaign_report(history, "no such name")).values()
    )


def test_exports_are_sorted_newest_first_and_overwritten_on_rerun(history, tmp_path):
    paths = exports.export_analytics(history, str(tmp_path))
    for dataset, column in dict(
        campaigns="start_date", email_details="sent_date", daily_trends="day"
    ).items():
        assert_descending(read_exported_column(paths[dataset], column))

    history.clear(LEDGER)
    exports.export_analytics(history, str(tmp_path))
    export_store = Store(history.spark, str(tmp_path))
    assert export_store.read(exports.EMAIL_DETAILS).isEmpty()
    assert export_store.read(CAMPAIGNS).count() == history.read(CAMPAIGNS).count()


def test_recipient_list_is_named_by_campaign_and_timestamp_and_fills_missing_columns(
    frame, tmp_path
):
    names_df = frame(LEDGER, dict(company_name='A "B"')).select("company_name")
    report_dir = Path(
        exports.write_recipient_list(names_df, "../spring", AS_OF, str(tmp_path))
    )
    assert (
        list(tmp_path.iterdir())
        == [report_dir]
        == [tmp_path / "campaign_report_..%2Fspring_20240130_235959"]
    )
    lines = {
        line
        for file in report_dir.glob("*.csv")
        for line in file.read_text().splitlines()
    }
    assert lines == {
        "company_name,hr_email,sent_timestamp",
        '"A ""B""","",2024-01-30 23:59:59',
    }
