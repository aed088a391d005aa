"""Tests for store maintenance jobs: reported counts, idempotency and recovery from interruption."""

from datetime import date

import pytest

from postwright import Store
from postwright.operators.reconcile import reconcile_rows
from postwright.operators.repair import REPAIR_ACTIONS
from postwright.plans import campaigns, ledger, run_state, setup
from postwright.queries import ledger as queries
from postwright.queries.snapshot import (
    AS_OF,
    TODAY,
    read_archived_files,
    read,
    create_scratch_store,
)
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    EXHAUSTED_SENDERS,
    LEDGER,
    PERFORMANCE_METRICS,
    QUARANTINED_LEDGER,
    SCHEDULED_CAMPAIGNS,
    SEND_LOG,
    SEND_OUTCOMES,
    SchemaError,
)
from tests.building import collect_sorted, utc
from tests.stopping import stopped

NOON = utc("2024-01-10 12:00")
LATER = utc("2024-01-12 12:00")

# Job name -> (target table, callable taking a store, outcomes and campaign requests).
IDEMPOTENT_JOBS = {
    "apply_outcomes": (
        COMPANIES,
        lambda store, outcomes, _: ledger.apply_outcomes(store, outcomes),
    ),
    "upsert_ledger": (
        LEDGER,
        lambda store, outcomes, _: ledger.upsert_ledger(store, outcomes),
    ),
    "backfill": (LEDGER, lambda store, *_: ledger.backfill_ledger(store)),
    "sync": (COMPANIES, lambda store, *_: ledger.sync_companies(store)),
    "retention": (LEDGER, lambda store, *_: setup.apply_retention(store, TODAY)),
    "exhausted": (
        EXHAUSTED_SENDERS,
        lambda store, outcomes, _: run_state.update_exhausted(store, outcomes, AS_OF),
    ),
    "register": (
        CAMPAIGNS,
        lambda store, _, requests: campaigns.register_campaigns(store, requests, AS_OF),
    ),
    "schedule": (
        SCHEDULED_CAMPAIGNS,
        lambda store, _, requests: campaigns.schedule_campaigns(store, requests),
    ),
    "complete": (
        CAMPAIGNS,
        lambda store, *_: campaigns.complete_campaigns(store, AS_OF),
    ),
    "metrics": (
        PERFORMANCE_METRICS,
        lambda store, *_: campaigns.fill_daily_metrics(store),
    ),
}


@pytest.mark.parametrize("name", IDEMPOTENT_JOBS)
def test_job_is_idempotent(spark, data_dir, name):
    snapshot_dir, (table, job) = f"{data_dir}/sf0.001", IDEMPOTENT_JOBS[name]
    store = create_scratch_store(
        spark, snapshot_dir, COMPANIES, LEDGER, CAMPAIGNS, EXHAUSTED_SENDERS
    )
    states = [collect_sorted(store.read_or_empty(table))]
    for _ in range(2):
        job(
            store,
            read(spark, snapshot_dir, SEND_OUTCOMES),
            read_archived_files(spark, snapshot_dir, "campaign"),
        )
        states.append(collect_sorted(store.read(table)))
    assert states[0] != states[1] == states[2]


@pytest.fixture
def drifted(store, frame) -> Store:
    """Return a store with four companies: the first three have send attempts, but only the first is in the ledger."""
    rows = (
        dict(
            id=n,
            company_name=f"F{n}",
            email_sent=0,
            sent_timestamp=NOON if n < 4 else None,
        )
        for n in range(1, 5)
    )
    store.append(COMPANIES, frame(COMPANIES, *rows))
    store.append(
        LEDGER,
        frame(
            LEDGER,
            dict(
                id=50, company_id=1, company_name=" f1", sent_date=LATER, status="sent"
            ),
        ),
    )
    return store


def test_backfill_reports_counts(drifted):
    assert ledger.backfill_ledger(drifted, min_id=3) == ledger.BackfillReport(
        1, 1, 0, 51, 3, 2, counts_match=False
    )
    assert ledger.backfill_ledger(drifted) == ledger.BackfillReport(
        3, 1, 2, 52, 3, 3, counts_match=True
    )
    assert ledger.sync_companies(drifted).updated == 1


def test_rerun_completes_mark_sent_interrupted_before_backfill(drifted):
    with stopped(after_steps=1):
        ledger.mark_sent_through(drifted, 4, AS_OF)
    assert (
        collect_sorted(drifted.read(COMPANIES), "email_sent"),
        drifted.read(LEDGER).count(),
    ) == ([(1,)] * 4, 1)
    report = ledger.mark_sent_through(drifted, 4, AS_OF)
    assert (report.marked, report.backfill.added, report.backfill.counts_match) == (
        0,
        3,
        True,
    )


def outcome(message_id: int, company_id: int | None) -> dict:
    return dict(
        message_id=message_id,
        company_id=company_id,
        sender_email="a",
        ts=NOON,
        success=True,
        exhausted=False,
    )


def test_upsert_counts_distinct_outcomes_of_unknown_companies_as_skipped(
    drifted, frame
):
    outcomes_df = frame(
        SEND_OUTCOMES, outcome(1, 2), outcome(2, 77), outcome(2, 77), outcome(3, None)
    )
    assert ledger.upsert_ledger(drifted, outcomes_df).skipped == 2


def test_send_log_is_created_then_appended_without_rewriting_files(
    drifted, frame, tmp_path
):
    ledger.append_send_log(drifted, frame(SEND_OUTCOMES, outcome(1, 2)))
    initial_contents = {file: file.read_text() for file in tmp_path.rglob("*.csv")}
    assert (
        f"{','.join(SEND_LOG.columns)}\na,,2024-01-10 12:00:00,success,F2\n"
        in initial_contents.values()
    )
    ledger.append_send_log(drifted, frame(SEND_OUTCOMES, outcome(2, 3)))
    assert collect_sorted(drifted.read(SEND_LOG), "company_name") == [("F2",), ("F3",)]
    assert {file: file.read_text() for file in initial_contents} == initial_contents


def test_retention_keeps_rows_if_interrupted_and_otherwise_returns_deleted_count(
    drifted,
):
    setup.init_store(drifted)
    with stopped():
        setup.apply_retention(drifted, date(2024, 1, 20), days=7)
    assert drifted.read(LEDGER).count() == 1
    assert [
        setup.apply_retention(drifted, date(2024, 1, 20), days) for days in (8, 7, 7)
    ] == [0, 1, 0]


def test_init_store_creates_only_missing_tables_with_declared_schema(drifted, frame):
    assert setup.init_store(drifted) == [
        CAMPAIGNS.name,
        SCHEDULED_CAMPAIGNS.name,
        PERFORMANCE_METRICS.name,
    ]
    assert (setup.init_store(drifted), drifted.read(LEDGER).count()) == ([], 1)
    assert dict(drifted.read(PERFORMANCE_METRICS).dtypes) == PERFORMANCE_METRICS.types
    with pytest.raises(
        SchemaError, match="sent_emails: missing required columns status"
    ):
        setup.import_history(drifted, frame(LEDGER).drop("status"), frame(CAMPAIGNS))


def test_repair_detects_every_fault_type(store, frame):
    sent_fields = dict(status="sent", sent_timestamp=NOON, sent_date=NOON)
    companies = {
        1: sent_fields,
        2: sent_fields | dict(company_name="Beta"),
        3: dict(status="pending"),
        4: sent_fields | dict(status="failed"),
        5: dict(status="sent"),
        6: sent_fields | dict(status="Sent"),
        7: sent_fields,
    }
    sends = {
        9: sent_fields | dict(company_id=1, status="rejected"),
        10: sent_fields | dict(company_id=1),
        11: sent_fields | dict(company_id=1),
        12: sent_fields | dict(company_id=88, company_name=" BETA"),
        13: sent_fields | dict(company_id=3, status="success"),
        14: sent_fields | dict(company_id=4, campaign_id=9),
        15: sent_fields | dict(company_id=99, company_name="Nobody"),
        16: dict(company_id=7, status="sent"),
    }
    for table, rows in ((COMPANIES, companies), (LEDGER, sends)):
        store.append(
            table, frame(table, *(row | dict(id=n) for n, row in rows.items()))
        )

    fixes = collect_sorted(ledger.repair_store(store, AS_OF), "id", "fault")
    assert fixes == [
        (3, "behind_ledger"),
        (4, "contradicts_ledger"),
        (5, "status_without_attempt"),
        (6, "odd_status"),
        (9, "unknown_status"),
        (11, "double_record"),
        (12, "lost_link"),
        (13, "odd_status"),
        (14, "unknown_campaign"),
        (15, "orphan"),
        (16, "undated"),
        (17, "unrecorded_attempt"),
    ]
    assert {fault for _, fault in fixes} == set(REPAIR_ACTIONS)
    assert collect_sorted(store.read(QUARANTINED_LEDGER), "id", "company_id") == [
        (9, 1),
        (11, 1),
        (15, 99),
    ]


def test_repair_does_not_treat_unknown_status_as_sent(store, frame):
    store.append(
        COMPANIES,
        frame(
            COMPANIES,
            dict(id=1, status="pending"),
            dict(id=2, status="?", sent_timestamp=NOON),
        ),
    )
    store.append(
        LEDGER,
        frame(LEDGER, dict(id=7, company_id=1, sent_date=NOON, status="rejected")),
    )
    assert collect_sorted(ledger.repair_store(store, AS_OF), "id", "old_status") == [
        (2, "?"),
        (7, "rejected"),
        (8, None),
    ]
    assert collect_sorted(store.read(COMPANIES), "id", "status") == [
        (1, "pending"),
        (2, "unknown"),
    ]
    assert collect_sorted(store.read(LEDGER), "company_id", "status") == [
        (2, "unknown")
    ]
    assert collect_sorted(store.read(QUARANTINED_LEDGER), "id", "status") == [
        (7, "rejected")
    ]


@pytest.mark.parametrize(
    "snapshot", ["awkward_tables", "sample_tables", "empty_tables"]
)
def test_repair_reconciles_tables_without_data_loss(spark, request, snapshot):
    store = create_scratch_store(
        spark, request.getfixturevalue(snapshot), COMPANIES, LEDGER, CAMPAIGNS
    )
    company_ids, ledger_ids = (
        collect_sorted(store.read(table), "id") for table in (COMPANIES, LEDGER)
    )
    added_ids = collect_sorted(
        ledger.repair_store(store, AS_OF).filter("fault = 'unrecorded_attempt'"), "id"
    )

    assert (
        reconcile_rows(store.read(COMPANIES), store.read(LEDGER))
        .filter("verdict != 'match'")
        .isEmpty()
    )
    assert collect_sorted(store.read(COMPANIES), "id") == company_ids
    assert (
        sorted(
            collect_sorted(store.read(LEDGER), "id")
            + collect_sorted(store.read(QUARANTINED_LEDGER), "id")
        )
        == ledger_ids + added_ids
    )
    assert queries.repair_stores(spark, store.root).isEmpty()
