"""Tests for writing the outbox and recording delivery outcomes, including interrupted runs and reruns."""

from datetime import date, time, timedelta

import pytest
from pyspark.sql import functions as F

from postwright import Store
from postwright.operators import content, delivery, planning
from postwright.operators.relational import union_by_name
from postwright.plans import contacts, daily_run, run_state
from postwright.plans.run_state import UnrecordedRunError
from postwright.sources.folders import Folder
from postwright.sources.templates import Template, UnknownTemplateError
from postwright.tables import (
    COMPANIES,
    DELIVERY_ATTEMPTS,
    EXHAUSTED_SENDERS,
    LEDGER,
    MAIL_TEMPLATES,
    OUTBOX,
    SEND_LOG,
    SEND_OUTCOMES,
    SENDER_ACCOUNTS,
)
from tests.building import collect_sorted, utc, write_files
from tests.stopping import stopped

NINE = utc("2024-01-31 09:00")
TEN = utc("2024-01-31 10:00")


def make_attempts(*messages: tuple) -> list[dict]:
    """Build delivery attempt rows from (company_id, sender, *errors) tuples, one per error; None means success."""
    return [
        dict(
            attempt_id=10 * n + k,
            message_id=n,
            company_id=company_id,
            sender_email=sender,
            ts=NINE,
            error_text=error,
        )
        for n, (company_id, sender, *errors) in enumerate(messages)
        for k, error in enumerate(errors)
    ]


@pytest.mark.parametrize(
    ("attempted_today", "ids"), [(0, [1, 2, 3, 4, 5]), (2, [3]), (4, []), (6, [])]
)
def test_daily_limit_is_applied_before_cursor(frame, attempted_today, ids):
    attempted_rows = [
        dict(id=100 + n, sent_timestamp=NINE) for n in range(attempted_today)
    ]
    companies_df = frame(
        COMPANIES, *attempted_rows, *(dict(id=n) for n in range(1, 11))
    )
    assert collect_sorted(
        planning.select_daily_batch(companies_df, TEN, 5, cursor=2), "queue_no", "id"
    ) == list(enumerate(ids))


def test_write_outbox_skips_exhausted_senders_and_is_idempotent(desk, frame, tmp_path):
    desk.append(
        EXHAUSTED_SENDERS,
        frame(
            EXHAUSTED_SENDERS, dict(sender_email="b", exhausted_at=utc("2024-01-31"))
        ),
    )
    attachment = f"{write_files(tmp_path, {'cv.pdf': 'x'})}/cv.pdf"
    expected = [
        (n, sender, f"Dear Firm {n}", attachment) for n, sender in enumerate("aca", 1)
    ]
    for _ in range(2):
        messages_df = daily_run.write_outbox(desk, NINE, 3, attachment)
        assert (
            collect_sorted(
                messages_df, "company_id", "sender_email", "body", "attachment"
            )
            == expected
        )
    assert desk.read(OUTBOX).count() == 3


def test_new_run_is_blocked_until_previous_run_is_recorded_or_abandoned(desk, frame):
    daily_run.write_outbox(desk, NINE, 2)
    with pytest.raises(UnrecordedRunError):
        daily_run.write_outbox(desk, NINE + timedelta(seconds=5), 2)

    first_run_attempts_df = frame(
        DELIVERY_ATTEMPTS, *make_attempts((1, "a", None), (2, "b", "quota"))
    )
    daily_run.record_attempts(desk, first_run_attempts_df, TEN)
    assert collect_sorted(daily_run.write_outbox(desk, TEN, 4), "company_id") == [
        (3,),
        (4,),
    ]
    daily_run.record_attempts(desk, first_run_attempts_df, TEN)
    with pytest.raises(UnrecordedRunError):
        daily_run.write_outbox(desk, TEN + timedelta(hours=1), 4)

    run_state.abandon_run(desk)
    assert daily_run.write_outbox(desk, TEN + timedelta(hours=1), 4).count() == 2


def test_retry_after_interruption_is_recorded_as_sent_and_refresh_is_blocked_until_then(
    desk, frame, tmp_path
):
    sheets = Folder(
        write_files(
            tmp_path / "sheets",
            {"new.csv": "company_name,hr_email\nNew,hr@new.example"},
        )
    )
    attempts = make_attempts((2, "b", "busy", "busy"), (1, "a", "busy", None))
    daily_run.write_outbox(desk, NINE, 2)
    with pytest.raises(UnrecordedRunError):
        contacts.refresh_companies(desk, sheets, "csv")

    daily_run.record_attempts(
        desk, frame(DELIVERY_ATTEMPTS, *attempts[:-1]), TEN, finished=False
    )
    assert collect_sorted(desk.read(LEDGER), "company_id", "status") == [(2, "failed")]
    run_state.require_run_recorded(desk, stopped_will_do=True)
    with pytest.raises(UnrecordedRunError):
        contacts.refresh_companies(desk, sheets, "csv")

    daily_run.record_attempts(desk, frame(DELIVERY_ATTEMPTS, *attempts), TEN)
    assert collect_sorted(desk.read(LEDGER), "company_id", "status") == [
        (1, "sent"),
        (2, "failed"),
    ]
    assert contacts.refresh_companies(desk, sheets, "csv") == 1


def test_personalized_outbox_fills_all_known_placeholders(desk, frame):
    template = dict(
        name="pitch",
        subject="{sender_name}: {position}",
        body="{sender_role}, {industry_note} {other}",
    )
    desk.append(MAIL_TEMPLATES, frame(MAIL_TEMPLATES, template))
    wording = '{"general": {"industry_note": "I like {role_interest}", "role_interest": "maps"}}'
    tailoring = content.Tailoring.from_json(
        f'{{"profile": {{"name": "Kim"}}, "wording": {wording}}}'
    )
    messages_df = daily_run.write_outbox(
        desk, NINE, 1, template="pitch", tailoring=tailoring, whole_queue=True
    )
    expected = ("Kim: Software Engineer", "Software Developer, I like maps {other}")
    assert collect_sorted(messages_df, "subject", "body") == [expected] * 10


def test_unknown_template_or_missing_attachment_fails_before_planning(desk, tmp_path):
    with pytest.raises(UnknownTemplateError):
        daily_run.write_outbox(desk, NINE, template="Job_Inquiry")
    with pytest.raises(FileNotFoundError):
        daily_run.write_outbox(desk, NINE, attachment=str(tmp_path / "lost.pdf"))
    assert not desk.has(OUTBOX)


def test_corrupt_state_is_read_as_empty_but_never_overwritten(desk, frame, tmp_path):
    desk.append(
        EXHAUSTED_SENDERS,
        frame(EXHAUSTED_SENDERS, dict(sender_email="a", exhausted_at=NINE)),
    )
    for file in tmp_path.rglob(f"{EXHAUSTED_SENDERS.name}/*/*.parquet"):
        file.write_bytes(b"made-up damage")
    assert collect_sorted(
        daily_run.write_outbox(desk, TEN, 1), "company_id", "sender_email"
    ) == [(1, "a")]
    assert (
        collect_sorted(run_state.account_status(desk, TEN), "exhausted", "sent_today")
        == [(False, 0)] * 3
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_state.update_exhausted(desk, frame(SEND_OUTCOMES), TEN)


def test_senders_are_assigned_round_robin_above_broadcast_threshold(frame, monkeypatch):
    monkeypatch.setattr(planning, "MAX_BROADCAST_SENDERS", 10)
    senders_df = frame(
        SENDER_ACCOUNTS, *(dict(pos=2 * n, sender_email="a") for n in range(1100))
    )
    queue_df = planning.build_pending_queue(
        frame(COMPANIES, *(dict(id=n) for n in range(2500)))
    )
    assigned_df = planning.assign_senders(queue_df, senders_df)
    assert collect_sorted(assigned_df, "id", "sender_pos") == [
        (n, 2 * (n % 1100)) for n in range(2500)
    ]


def test_run_is_recorded_exactly_once_in_all_tables_despite_crash_and_rerun(
    desk, frame
):
    messages = (
        (1, "a", "busy", None),
        (2, "b", "busy", "busy", None),
        (3, "c", "Quota", None),
        (99, "a", None),
    )
    attempts_df = frame(DELIVERY_ATTEMPTS, *make_attempts(*messages) * 2)
    with stopped():
        daily_run.record_attempts(desk, attempts_df, TEN)
    assert planning.queued(desk.read(COMPANIES)).count() == 10 and not desk.has(
        SEND_LOG
    )

    expected = [(1, "sent", None), (2, "failed", "Failed")]
    for _ in range(2):
        assert daily_run.record_attempts(desk, attempts_df, TEN)[
            "companies_tracking_match"
        ]
        assert (
            collect_sorted(
                desk.read(COMPANIES).dropna(subset="sent_timestamp"),
                "id",
                "status",
                "error_message",
            )
            == expected
        )
        assert (
            collect_sorted(desk.read(LEDGER), "company_id", "status", "error_message")
            == expected
        )
        assert collect_sorted(desk.read(SEND_LOG)) == [
            ("a", "hr@firm1.example", NINE, "success", "Firm 1"),
            ("b", "hr@firm2.example", NINE, "failed", "Firm 2"),
        ]
        assert (
            collect_sorted(desk.read(EXHAUSTED_SENDERS)),
            run_state.load_cursor(desk),
        ) == ([("c", NINE)], 3)


def test_redelivered_attempt_is_deduplicated_even_if_extra_column_differs(frame):
    first_df, second_df = (
        frame(DELIVERY_ATTEMPTS, attempt)
        for attempt in make_attempts((1, "a", "busy", None))
    )
    attempts_df = union_by_name(
        *(
            df.withColumn("received", F.lit(n))
            for n, df in enumerate([first_df, first_df, second_df])
        )
    )
    assert collect_sorted(
        delivery.resolve_attempts(attempts_df), "tries_used", "success"
    ) == [(2, True)]


def test_account_retry_limit_can_exceed_global_limit(desk, frame):
    desk.upsert(
        SENDER_ACCOUNTS,
        frame(SENDER_ACCOUNTS, dict(pos=0, sender_email="a", max_retries=3)),
    )
    attempts_df = frame(
        DELIVERY_ATTEMPTS,
        *make_attempts((1, "a", "busy", "busy", None), (2, "b", "busy", "busy", None)),
    )
    daily_run.record_attempts(desk, attempts_df, TEN, account_limits=True)
    assert collect_sorted(desk.read(LEDGER), "company_id", "status") == [
        (1, "sent"),
        (2, "failed"),
    ]


def test_large_retry_limit_applies_only_to_its_own_account(frame):
    accounts_df = frame(
        SENDER_ACCOUNTS, dict(pos=0, sender_email="a", max_retries=1100)
    )
    messages = (
        (1, "a", *["busy"] * 1050, None),
        (2, "a", *["busy"] * 1200, None),
        (3, "b", *["busy"] * 1050, None),
    )
    outcomes_df = delivery.resolve_attempts(
        frame(DELIVERY_ATTEMPTS, *make_attempts(*messages)), accounts_df
    )
    assert collect_sorted(outcomes_df, "company_id", "tries_used", "success") == [
        (1, 1051, True),
        (2, 1100, False),
        (3, 2, False),
    ]


def test_run_with_only_quota_errors_keeps_cursor_and_count_mismatch_logs_warning(
    desk, frame, caplog
):
    desk.append(LEDGER, frame(LEDGER, dict(id=1)))
    daily_run.record_attempts(
        desk, frame(DELIVERY_ATTEMPTS, *make_attempts((4, "a", "550"))), TEN
    )
    assert run_state.load_cursor(desk) == 0
    assert "differ in their counts" in caplog.text


def test_interrupted_run_resumes_after_last_recorded_company_and_restarts_next_day(
    desk, frame
):
    success_by_company = {1: True, 2: False, 3: True, 4: False}
    outcomes = (
        dict(
            message_id=n,
            company_id=n,
            sender_email="a",
            ts=NINE,
            success=success,
            exhausted=not success,
        )
        for n, success in success_by_company.items()
    )
    daily_run.record_outcomes(
        desk, frame(SEND_OUTCOMES, *outcomes), NINE, finished=False
    )
    reopened_store = Store(desk.spark, desk.root)
    assert collect_sorted(
        daily_run.get_next_batch(reopened_store, TEN, daily_limit=6), "id"
    ) == [(4,), (5,), (6,)]
    assert collect_sorted(
        daily_run.get_next_batch(
            reopened_store, TEN + timedelta(days=1), daily_limit=2
        ),
        "id",
    ) == [(2,), (4,)]


@pytest.mark.parametrize(
    ("skip_weekends", "days"), [(True, [2, 5, 6]), (False, [2, 3, 4])]
)
def test_calendar_respects_send_time_timezone_daily_limit_and_skip_weekends(
    desk, skip_weekends, days
):
    calendar_df = daily_run.plan_calendar(
        desk, date(2024, 2, 2), time(8), "Europe/Berlin", 4, skip_weekends
    )
    expected = [
        (n + 1, utc(f"2024-02-0{days[n // 4]} 07:00"), "abca"[n % 4]) for n in range(10)
    ]
    assert (
        collect_sorted(calendar_df, "company_id", "run_at", "sender_email") == expected
    )


def test_capacity_plan_for_1000_emails(frame):
    companies_df = frame(COMPANIES, *(dict(id=n) for n in range(1000)))
    start_date = date(2024, 1, 30)
    plan_df = planning.build_capacity_plan(
        companies_df, start_date, daily_limit=500
    ).filter("scope = 'all'")
    assert collect_sorted(plan_df) == [
        ("all", "", 1000, 400, 3, 333, 50, 7, 80, date(2024, 2, 1))
    ]
    with pytest.raises(ValueError, match="at least 2"):
        planning.build_capacity_plan(companies_df, start_date, daily_limit=1)


def test_quota_phrases_are_configurable(frame):
    attempts_df = frame(
        DELIVERY_ATTEMPTS, *make_attempts((1, "a", "550 no mailbox", "Slow DOWN"))
    )
    classified_df = delivery.classify_errors(attempts_df, phrases=["slow down"])
    assert collect_sorted(classified_df, "result", "matched_phrase") == [
        ("exhausted", "slow down"),
        ("failed", None),
    ]


def test_sender_profile_and_wording_are_configurable(frame):
    wording = {
        "general": content.IndustryWording("any note", "any role"),
        "retail": content.IndustryWording("I like shops", "till software", ["shops"]),
    }
    messages_df = content.personalize_messages(
        frame(
            COMPANIES,
            dict(id=1, industry="Online Retail"),
            dict(id=2, industry="Finance"),
        ),
        Template("", "{sender_name} to {company_name}: {industry_note}"),
        content.Tailoring(content.SenderProfile(name="Kim"), wording),
    )
    assert collect_sorted(messages_df, "id", "body", "keywords") == [
        (1, "Kim to Your Company: I like shops", ["shops"]),
        (2, "Kim to Your Company: any note", []),
    ]
