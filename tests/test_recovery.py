"""Tests for recovery from the send log: attributing emails to senders and rebuilding history lost in a reload."""

from datetime import timedelta
from random import Random

import pytest

from postwright.operators.tracing import trace_senders
from postwright.plans import contacts, daily_run, recovery
from postwright.sources.folders import Folder
from postwright.tables import COMPANIES, LEDGER, SEND_LOG, SEND_OUTCOMES, SchemaError
from tests.building import get_physical_plan, collect_sorted, utc, write_files
from tests.stopping import stopped

NINE = utc("2024-01-31 09:00")
TEN = utc("2024-01-31 10:00")


@pytest.mark.parametrize("seconds", [0, 60])
def test_trace_senders_matches_brute_force_reference(frame, seconds):
    rng, epoch = Random(seconds), utc("1970-01-01")

    def random_timestamp():
        return epoch + timedelta(
            seconds=30 * rng.randint(-40, 40), microseconds=rng.choice([-1, 0, 0, 0, 1])
        )

    sends = [
        dict(
            id=n,
            hr_email=rng.choice(["a", " A\xa0", "b"]),
            sent_date=random_timestamp(),
        )
        for n in range(600)
    ]
    log_records = [
        dict(
            recipient_email=recipient,
            sender_email=rng.choice("xyYz"),
            date_sent=random_timestamp(),
        )
        for recipient in "aAB" * 50
    ]
    expected = []
    for send in sends:
        candidates = sorted(
            (
                time_diff,
                epoch - record["date_sent"],
                record["sender_email"],
                record["date_sent"],
            )
            for record in log_records
            if record["recipient_email"].lower() == send["hr_email"].strip().lower()
            and (time_diff := abs(record["date_sent"] - send["sent_date"]))
            <= timedelta(seconds=seconds)
        )
        nearest = candidates[0][2:] if candidates else (None, None)
        expected.append(
            (send["id"], *nearest, len({sender for _, _, sender, _ in candidates}))
        )
    traced_df = trace_senders(
        frame(LEDGER, *sends), frame(SEND_LOG, *log_records, *log_records[:20]), seconds
    )
    assert collect_sorted(traced_df.drop("campaign_id", "company_id")) == expected


def test_trace_senders_avoids_join_explosion_on_hot_address(spark):
    events_df = spark.range(200_000).selectExpr(
        "id", "'a' AS address", "timestamp_micros(100 * id) AS ts"
    )
    sends_df = events_df.selectExpr(
        "id", "id campaign_id", "id company_id", "address hr_email", "ts sent_date"
    )
    log_df = events_df.selectExpr(
        "string(id) sender_email", "address recipient_email", "ts date_sent"
    )
    traced_df = trace_senders(sends_df, log_df).selectExpr(
        "sender_email = string(id) AS is_own", "candidate_senders"
    )
    assert collect_sorted(traced_df.groupBy("is_own", "candidate_senders").count()) == [
        (True, 200_000, 200_000)
    ]


def test_trace_senders_scans_log_once_and_shuffles_it_twice(store, frame, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sends_df = store.append(
        LEDGER, frame(LEDGER, dict(id=1, hr_email="a", sent_date=NINE))
    )
    log_df = store.append(
        SEND_LOG,
        frame(SEND_LOG, dict(sender_email="x", recipient_email="a", date_sent=NINE)),
    )
    plan = get_physical_plan(trace_senders(sends_df, log_df))
    assert plan.count(") Scan csv") == 1
    assert plan.count("hashpartitioning(address") == 2


def test_trace_senders_leaves_incomplete_rows_unmatched_and_keeps_duplicate_sends(
    frame,
):
    send_rows = [
        (1, "a", NINE),
        (1, "a", NINE),
        (2, None, NINE),
        (3, " ", NINE),
        (4, "a", None),
        (5, "b", NINE),
    ]
    log_rows = [
        ("", "a", NINE),
        ("", "A", NINE),
        ("x", None, NINE),
        ("x", "", NINE),
        ("x", "a", None),
        (None, "b", NINE),
    ]
    sends_df = frame(
        LEDGER, *(dict(zip(("id", "hr_email", "sent_date"), row)) for row in send_rows)
    )
    log_df = frame(
        SEND_LOG,
        *(
            dict(zip(("sender_email", "recipient_email", "date_sent"), row))
            for row in log_rows
        ),
    )
    unmatched = [(n, None, None, 0) for n in (2, 3, 4, 5)]
    assert (
        collect_sorted(
            trace_senders(sends_df, log_df).drop("campaign_id", "company_id")
        )
        == [(1, "", NINE, 1)] * 2 + unmatched
    )
    assert (
        collect_sorted(
            trace_senders(sends_df, log_df.limit(0)),
            "sender_email",
            "candidate_senders",
        )
        == [(None, 0)] * 6
    )


def test_rebuild_restores_history_under_new_ids_after_reload(desk, frame, tmp_path):
    with pytest.raises(SchemaError, match="no send log"):
        recovery.rebuild_from_send_log(desk)
    outcomes = (
        dict(message_id=n, company_id=n, ts=NINE, success=n == 1, exhausted=False)
        for n in (1, 2, 3)
    )
    daily_run.record_outcomes(desk, frame(SEND_OUTCOMES, *outcomes), TEN)
    contacts_csv = "company_name,hr_email\nNew,hr@new.example\nFirm 2, HR@firm2.example\nFirm 1,hr@firm1.example"
    contacts.refresh_companies(
        desk, Folder(write_files(tmp_path / "sheets", {"new.csv": contacts_csv})), "csv"
    )
    with stopped():
        recovery.rebuild_from_send_log(desk)
    assert desk.read(LEDGER).isEmpty()

    for _ in range(2):
        report = recovery.rebuild_from_send_log(desk)
        company_rows = collect_sorted(
            desk.read(COMPANIES), "id", "sent_timestamp", "status"
        )
        assert company_rows == [
            (1, None, "pending"),
            (2, NINE, "failed"),
            (3, NINE, "sent"),
        ]
        assert collect_sorted(
            desk.read(LEDGER), "id", "company_id", "company_name"
        ) == [(1, 2, "Firm 2"), (2, 3, "Firm 1")]
        assert collect_sorted(report.unrecovered, "company_name", "reason") == [
            ("Firm 3", "no such company")
        ]
        assert (report.ledger_rows, desk.read(SEND_LOG).count()) == (2, 3)


def test_rebuild_matches_first_duplicate_company_and_reports_unrecoverable_records(
    store, frame
):
    acme = dict(company_name="Acme", hr_email="hr@acme.example")
    stale_fields = dict(
        email_sent=1, sent_timestamp=TEN, status="failed", error_message="old"
    )
    companies = (
        acme | dict(id=8),
        acme | stale_fields | dict(id=9),
        dict(id=1, company_name="X"),
    )
    store.append(COMPANIES, frame(COMPANIES, *companies))
    base_record = dict(
        company_name="Acme",
        recipient_email=" HR@acme.example",
        date_sent=NINE,
        status="success",
    )
    overrides = [
        {},
        {},
        dict(status="failed"),
        dict(status="Success"),
        dict(date_sent=None),
    ]
    overrides += [
        dict(company_name="acme"),
        dict(company_name="X", recipient_email=None),
    ]
    report = recovery.rebuild_from_send_log(
        store, frame(SEND_LOG, *(base_record | override for override in overrides))
    )
    assert collect_sorted(store.read(LEDGER), "id", "status", "hr_email") == [
        (1, "failed", "hr@acme.example"),
        (2, "sent", "hr@acme.example"),
    ]
    assert collect_sorted(
        store.read(COMPANIES).filter("id > 1"), "id", *stale_fields
    ) == [
        (8, 0, NINE, "sent", None),
        (9, 0, None, "pending", None),
    ]
    assert collect_sorted(report.unrecovered, "reason") == [
        *[("no such company",)] * 2,
        ("no time",),
        ("unknown status",),
    ]
