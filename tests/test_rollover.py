"""Tests for rolling over to the next run while send outcomes arrive as a stream."""

from dataclasses import replace
from datetime import timedelta

import pytest

from postwright.plans import daily_run, ledger, run_state
from postwright.plans.run_state import UnrecordedRunError
from postwright.streaming import jobs
from postwright.streaming.rollover import roll_over
from postwright.tables import (
    COMPANIES,
    DELIVERY_ATTEMPTS,
    EXHAUSTED_SENDERS,
    LEDGER,
    OUTBOX,
    RECORDED_OUTCOMES,
    RUN_CHECK,
    SEND_LOG,
    SEND_OUTCOMES,
)
from tests.building import get_physical_plan, collect_sorted, utc
from tests.stopping import stopped

NINE = utc("2024-01-31 09:00")
TEN = utc("2024-01-31 10:00")
TOMORROW = utc("2024-02-01 09:00")


def outcome(
    message_id: int, company_id: int | None, sender: str = "a", exhausted: bool = False
) -> dict:
    result = dict(ts=TEN, success=not exhausted, exhausted=exhausted)
    return dict(
        message_id=message_id, company_id=company_id, sender_email=sender, **result
    )


def test_next_run_excludes_exhausted_sender_after_streamed_quota_error(
    desk, feed, arrive
):
    daily_run.write_outbox(desk, NINE, 3)
    arrive(SEND_OUTCOMES, outcome(30, 3, "c"), outcome(20, 2, "b", exhausted=True))
    with pytest.raises(UnrecordedRunError, match="without an outcome: 1"):
        roll_over(desk, feed, TOMORROW, 3)
    assert collect_sorted(desk.read(EXHAUSTED_SENDERS)) == [("b", TEN)]

    arrive(SEND_OUTCOMES, outcome(10, 1), outcome(30, 3, "c"))
    with stopped():
        jobs.stream_outcomes(desk, feed).awaitTermination()
    jobs.stream_outcomes(desk, feed).awaitTermination()
    assert run_state.load_cursor(desk) == 3
    assert collect_sorted(desk.read(SEND_LOG), "sender_email") == [("a",), ("c",)]
    assert collect_sorted(desk.read(RUN_CHECK), "ledger_rows", "verdict") == [
        (0, "match"),
        (1, "match"),
        (1, "match"),
    ]
    outbox_df = daily_run.write_outbox(desk, TOMORROW, 3)
    assert collect_sorted(outbox_df, "company_id", "sender_email") == [
        (2, "a"),
        (4, "c"),
        (5, "a"),
    ]


def test_adopted_run_closes_on_last_outcome_and_reports_mismatches(
    desk, frame, feed, arrive
):
    desk.append(
        LEDGER,
        frame(
            LEDGER,
            *(dict(id=n, company_id=2, sent_date=NINE, status="sent") for n in (1, 2))
        ),
    )
    outcomes = [
        outcome(1, 1),
        outcome(2, 2, "b", exhausted=True),
        outcome(3, None),
        outcome(4, 99),
        outcome(5, 1),
    ]
    run_state.adopt_run(desk, frame(SEND_OUTCOMES, *outcomes), NINE)
    arrive(SEND_OUTCOMES, *outcomes[:-1])
    jobs.stream_outcomes(desk, feed).awaitTermination()
    assert collect_sorted(run_state.find_pending_messages(desk), "message_id") == [(5,)]

    arrive(SEND_OUTCOMES, outcomes[-1])
    for _ in range(2):
        rollover = roll_over(
            desk, replace(feed, interval="1 second"), TEN + timedelta(hours=1), 3
        )
        columns = ("company_id", "ledger_mismatches", "verdict")
        assert collect_sorted(rollover.mismatches, *columns) == [
            (2, 2, "still_queued"),
            (99, 0, "unknown_company"),
        ]
        assert collect_sorted(desk.read(OUTBOX), "company_id", "sender_email") == [
            (2, "a"),
            (3, "c"),
        ]


def test_outcomes_are_scanned_once_when_all_messages_have_ids(store, frame):
    run_state.adopt_run(
        store,
        frame(SEND_OUTCOMES, outcome(1, 1), outcome(2, 1), outcome(3, None)),
        NINE,
    )
    store.append(RECORDED_OUTCOMES, frame(SEND_OUTCOMES, outcome(1, 1)))
    pending_df = run_state.find_pending_messages(store)
    assert get_physical_plan(pending_df).count(") Scan parquet") == 2
    assert collect_sorted(pending_df) == [(None, 3), (1, 2)]


@pytest.mark.parametrize(
    "messages, awaited",
    [
        ([], []),
        ([(1, 1), (1, 2), (2, 1), (2, 1), (2, 2)], [(1, 2), (2, 2)]),
        (
            [(None, 1), (None, 2), (None, None), (None, 3), (1, 4), (2, 1)],
            [(None, None), (1, 2), (2, None), (3, None)],
        ),
    ],
    ids=["no messages", "repeated ids", "null ids"],
)
def test_outcomes_match_on_message_id_with_fallback_to_company_id(
    store, frame, messages, awaited
):
    run_state.adopt_run(
        store, frame(SEND_OUTCOMES, *(outcome(*message) for message in messages)), NINE
    )
    pre_run_outcome = outcome(7, 3) | dict(ts=NINE - timedelta(hours=1))
    store.append(
        RECORDED_OUTCOMES,
        frame(SEND_OUTCOMES, outcome(1, 1), outcome(None, None), pre_run_outcome),
    )
    assert (
        collect_sorted(
            run_state.find_pending_messages(store), "company_id", "message_id"
        )
        == awaited
    )


def test_pending_messages_come_from_planned_run_after_adopted_run_is_abandoned(
    desk, frame
):
    run_state.adopt_run(
        desk, frame(SEND_OUTCOMES, outcome(1, 9)), NINE - timedelta(days=1)
    )
    run_state.abandon_run(desk)
    daily_run.write_outbox(desk, NINE, 2)
    desk.append(RECORDED_OUTCOMES, frame(SEND_OUTCOMES, outcome(5, 1)))
    assert collect_sorted(run_state.find_pending_messages(desk)) == [(2, None)]


def test_record_attempts_skips_already_streamed_outcomes(desk, frame, feed, arrive):
    arrive(SEND_OUTCOMES, outcome(1, 1))
    jobs.stream_outcomes(desk, feed).awaitTermination()
    attempts_df = frame(
        DELIVERY_ATTEMPTS, *(outcome(n, n) | dict(attempt_id=n) for n in (1, 2, 77))
    )
    report = daily_run.record_attempts(desk, attempts_df, TEN)
    assert collect_sorted(desk.read(SEND_LOG), "company_name") == [
        ("Firm 1",),
        ("Firm 2",),
    ]
    assert collect_sorted(desk.read(RUN_CHECK), "company_id", "verdict") == [
        (2, "match"),
        (77, "unknown_company"),
    ]
    assert collect_sorted(report["mismatches"], "company_id") == [(77,)]


def test_check_companies_reconciles_only_listed_companies(store, frame):
    sent_fields = dict(sent_timestamp=TEN, sent_date=TEN, status="sent")
    store.append(
        COMPANIES, frame(COMPANIES, *(sent_fields | dict(id=n) for n in range(1, 7)))
    )
    cases = [
        (1, {}),
        (1, {}),
        (2, dict(status=None)),
        (3, dict(sent_date=NINE)),
        (4, dict(sent_date=None)),
        (4, {}),
    ]
    ledger_rows = (
        sent_fields | overrides | dict(id=n, company_id=company_id)
        for n, (company_id, overrides) in enumerate(cases)
    )
    store.append(LEDGER, frame(LEDGER, *ledger_rows))
    result_df = ledger.check_companies(
        store, frame(OUTBOX, *(dict(company_id=n) for n in (1, 1, 2, 3, 4, 5, None)))
    )
    assert collect_sorted(
        result_df, "company_id", "ledger_rows", "ledger_mismatches", "verdict"
    ) == [
        (1, 2, 0, "match"),
        (2, 1, 1, "status_differs"),
        (3, 1, 1, "time_differs"),
        (4, 2, 1, "history_differs"),
        (5, 0, 0, "missing_in_ledger"),
    ]
