"""Tests for the campaign lifecycle, from request to completion."""

import json
from datetime import date

import pytest

from postwright.plans import campaigns, setup
from postwright.sources.folders import Folder
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    LEDGER,
    PERFORMANCE_METRICS,
    REJECTED_SENDS,
    SCHEDULED_CAMPAIGNS,
    SEND_LOG,
    SEND_OUTCOMES,
)
from tests.building import collect_sorted, utc, write_files
from tests.stopping import stopped

NOW = utc("2024-01-30 18:00")


def request_file(name: str, **fields) -> str:
    return json.dumps(dict(name=name, scheduled_time="2024-02-01T09:00:00") | fields)


def test_register_campaigns_returns_id_for_each_requested_name(store, frame, tmp_path):
    store.append(
        CAMPAIGNS, frame(CAMPAIGNS, dict(id=5, name="old"), dict(id=8, name="unasked"))
    )
    folder = Folder(
        write_files(
            tmp_path / "in",
            {"a.json": request_file("old"), "b.json": request_file("new")},
        )
    )
    assert collect_sorted(campaigns.register_campaigns(store, folder, NOW)) == [
        ("new", 9),
        ("old", 5),
    ]


def test_schedule_campaigns_merges_later_batch_and_returns_rejected_requests(
    store, tmp_path
):
    campaigns.schedule_campaigns(
        store,
        Folder(write_files(tmp_path / "first", {"a.json": request_file("spring")})),
    )
    # Synthetic requests, most of them invalid.
    second_batch = {
        "again.json": request_file("spring", template="other"),
        "autumn.json": request_file("autumn", template="other"),
        "cut.json": request_file("winter")[:-1],
        "empty.json": "",
        "nameless.json": "{}",
        "untimed.json": request_file("summer", scheduled_time="soon"),
    }
    rejected_df = campaigns.schedule_campaigns(
        store, Folder(write_files(tmp_path / "later", second_batch))
    )
    schedule = collect_sorted(
        store.read(SCHEDULED_CAMPAIGNS), "id", "name", "template_used"
    )
    assert schedule == [(1, "spring", "default"), (2, "autumn", "other")]
    assert collect_sorted(rejected_df) == [
        ("cut.json", "not a JSON object"),
        ("empty.json", "not a JSON object"),
        ("nameless.json", "no name"),
        ("untimed.json", "no real scheduled_time"),
    ]


@pytest.mark.parametrize(("steps_done", "rows_at_stop"), [(1, 0), (2, 4)])
def test_interrupted_campaign_stays_active_and_rerun_adds_no_duplicates(
    store, frame, steps_done, rows_at_stop
):
    store.append(COMPANIES, frame(COMPANIES, dict(id=1)))
    messages = (
        dict(message_id=n, company_id=1, ts=NOW, success=n > 0, exhausted=False)
        for n in range(4)
    )
    outcomes_df = frame(SEND_OUTCOMES, *messages)
    with stopped(after_steps=steps_done):
        campaigns.run_campaign(
            store, "nudge", "short", outcomes_df, NOW, is_followup=True
        )
    assert collect_sorted(store.read(CAMPAIGNS), "status", "end_date") == [
        ("active", None)
    ]
    assert store.read_or_empty(LEDGER).count() == rows_at_stop

    campaigns.run_campaign(store, "nudge", "short", outcomes_df, NOW, is_followup=True)
    assert collect_sorted(store.read(CAMPAIGNS)) == [
        (1, "nudge", "short", NOW, NOW, 1, 3, 1, 75.0, "completed")
    ]
    ledger_rows = collect_sorted(
        store.read(LEDGER), "id", "campaign_id", "template_used", "is_followup"
    )
    assert ledger_rows == [(n, 1, "short", True) for n in range(1, 5)]


def test_metrics_backfill_overwrites_only_the_requested_day(store, frame):
    def make_ledger_row(row_id: int, campaign_id: int, day: int) -> dict:
        return dict(
            id=row_id,
            campaign_id=campaign_id,
            sent_date=utc(f"2024-01-{day}"),
            status="sent",
        )

    store.append(CAMPAIGNS, frame(CAMPAIGNS, dict(id=1), dict(id=2)))
    store.replace(
        LEDGER,
        frame(
            LEDGER,
            make_ledger_row(1, 1, 10),
            make_ledger_row(2, 1, 11),
            make_ledger_row(3, 2, 11),
        ),
    )
    campaigns.fill_daily_metrics(store)
    store.replace(
        LEDGER,
        frame(
            LEDGER,
            make_ledger_row(2, 1, 11),
            make_ledger_row(4, 1, 11),
            make_ledger_row(5, 1, 12),
        ),
    )
    metrics_df = campaigns.fill_daily_metrics(store, date(2024, 1, 11))
    assert collect_sorted(
        metrics_df, "campaign_id", "metric_date", "emails_sent", "sent_to_date"
    ) == [
        (1, date(2024, 1, 10), 1, 1),
        (1, date(2024, 1, 11), 2, 3),
    ]
    assert collect_sorted(store.read(PERFORMANCE_METRICS), "id") == [(1,), (2,)]


@pytest.mark.parametrize("day", [date(2024, 1, 10), None])
def test_metrics_for_empty_day_are_deleted_unless_retention_purged_its_rows(
    store, frame, day
):
    expired_row, moved_row = (
        dict(id=n, campaign_id=1, sent_date=utc(f"2024-01-{n:02}"), status="sent")
        for n in (1, 10)
    )
    store.append(CAMPAIGNS, frame(CAMPAIGNS, dict(id=1)))
    store.append(LEDGER, frame(LEDGER, expired_row, moved_row))
    campaigns.fill_daily_metrics(store)
    setup.apply_retention(store, date(2024, 1, 20), days=15)
    store.upsert(LEDGER, frame(LEDGER, moved_row | dict(sent_date=utc("2024-01-20"))))
    expected = (
        [(date(2024, 1, 1), 1)]
        if day
        else [(date(2024, 1, 1), 1), (date(2024, 1, 20), 2)]
    )
    assert (
        collect_sorted(
            campaigns.fill_daily_metrics(store, day), "metric_date", "sent_to_date"
        )
        == expected
    )


def test_record_external_campaign_is_idempotent_and_preserves_caller_totals(
    store, frame
):
    send = dict(
        recipient_email="hr@acme.example", company_name="Acme", status="success"
    )
    sends_df = frame(SEND_LOG, send, send, send | dict(recipient_email=None))
    with stopped(after_steps=1):
        campaigns.record_external_campaign(store, "fair", sends_df, 90, 10, 90.0, NOW)
    assert collect_sorted(store.read(CAMPAIGNS), "status") == [("active",)]
    for _ in range(2):
        campaigns.record_external_campaign(store, "fair", sends_df, 90, 10, 90.0, NOW)
        assert collect_sorted(store.read(CAMPAIGNS)) == [
            (1, "fair", "default", NOW, NOW, 3, 90, 10, 90.0, "completed")
        ]
        ledger_rows = collect_sorted(
            store.read(LEDGER), "id", "company_id", "sent_date", "status"
        )
        assert ledger_rows == [(1, None, NOW, "sent"), (2, None, NOW, "sent")]
        assert collect_sorted(store.read(REJECTED_SENDS), "reason") == [
            ("no recipient_email",)
        ]
