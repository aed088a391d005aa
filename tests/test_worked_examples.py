"""Edge-case tests that compare queries on small inputs with hand-computed results. All log lines are synthetic."""

from collections.abc import Callable
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from postwright import tables
from postwright.queries import (
    audit,
    campaigns,
    contacts,
    delivery,
    ledger,
    planning,
    reports,
    senders,
)
from postwright.queries.snapshot import AS_OF
from tests.building import arrow_table, collect_sorted, utc

DAY = 86_400
NOON = utc("2024-01-30 12:00")

TABLES = {
    table.name: table
    for table in vars(tables).values()
    if isinstance(table, tables.Table)
}


@pytest.fixture
def ask(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that writes the given tables (name=list of rows) to a snapshot and runs a query on it."""

    def run_query(query: Callable, **rows_by_table: list[dict]) -> DataFrame:
        for name, table_rows in rows_by_table.items():
            pq.write_table(
                arrow_table(TABLES[name], table_rows), tmp_path / f"{name}.parquet"
            )
        return query(spark, str(tmp_path))

    return run_query


def rows(columns: str, *values: tuple, **common_fields) -> list[dict]:
    return [dict(zip(columns.split(), row)) | common_fields for row in values]


def seconds_after(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_audit_lines(kind: str, *lines: str) -> list[dict]:
    return rows("line_no line", *enumerate(lines, 1), log_file=kind, kind=kind)


def test_audit_parsing_requires_valid_timestamp_and_login_result(ask):
    prefix = "2024-01-30 17:30:00 - "
    lines = make_audit_lines(
        "login", f"{prefix}a - b - FAIL", f"{prefix} - SUCCESS", f"{prefix}a - fail"
    )
    lines += make_audit_lines("run", prefix, "2024-02-30 17:30:00 - x")
    assert collect_sorted(
        ask(audit.parse_audit_logs, audit_lines=lines).drop("log_file")
    ) == [
        (1, "login", True, NOON, None, "a - b", "FAIL"),
        (1, "run", True, NOON, "", None, None),
        (2, "login", True, NOON, None, "", "SUCCESS"),
        (2, "run", False, None, None, None, None),
        (3, "login", False, None, None, None, None),
    ]


def test_run_ends_at_first_terminal_event_or_next_start(ask):
    events = [
        "00 ENDED",
        "10 STARTED",
        "05 ENDED",
        "20 ERROR: late",
        "30 STARTED",
        "40 STARTED",
        "41 ERROR: a",
    ]
    lines = make_audit_lines(
        "run",
        *(
            f"2024-01-30 17:30:{event[:2]} - Campaign{event[2:]}"
            for event in [*events, "42 ERROR: b"]
        ),
    )
    history_df = ask(audit.run_history, audit_lines=lines)
    assert collect_sorted(
        history_df, "start_line", "duration_seconds", "error", "result"
    ) == [
        (2, -5, None, "completed"),
        (5, None, None, "unfinished"),
        (6, None, "a", "error"),
    ]


def test_run_slots_are_late_at_60_seconds_and_skip_weekends(ask):
    starts = ["25 14:30:59", "26 14:31:00", "27 14:30:00", "30 14:29:59"]
    lines = make_audit_lines(
        "run", *(f"2024-01-{start} - Campaign STARTED" for start in starts)
    )
    slots = collect_sorted(
        ask(audit.missed_run_slots, audit_lines=lines).drop("log_file")
    )
    expected = [
        (25, 59, "on_time"),
        (26, 60, "late"),
        (29, None, "missed"),
        (30, None, "missed"),
    ]
    assert [(day.day, *rest) for day, *rest in slots] == expected


def test_login_streak_requires_five_failures_and_resets_per_user(ask):
    results = (
        ["a - FAIL"] * 4
        + ["a - SUCCESS"]
        + ["a - FAIL"] * 3
        + ["b - SUCCESS"]
        + ["a - FAIL"] * 2
    )
    results += [" - FAIL"] * 6 + [" - SUCCESS"]
    lines = make_audit_lines(
        "login",
        *(
            f"2024-01-30 17:30:{second:02} - {result}"
            for second, result in enumerate(results)
        ),
    )
    assert collect_sorted(
        ask(audit.login_failure_streaks, audit_lines=lines).drop("log_file")
    ) == [
        (6, "a", 5, seconds_after(5), seconds_after(10), False),
        (12, "", 6, seconds_after(11), seconds_after(16), True),
    ]


def test_session_continues_across_gap_of_exactly_30_minutes(ask):
    sends = [
        (0, "success"),
        (0, "success"),
        (0, "failed"),
        (19, None),
        (39, None),
        (1839, None),
        (3639.5, None),
    ]
    send_log = rows(
        "date_sent status",
        *((seconds_after(offset), status) for offset, status in sends),
        (None, None),
        sender_email="a",
    )
    assert collect_sorted(
        ask(senders.sender_sessions, send_log=send_log, sender_accounts=[])
    ) == [
        ("a", NOON, seconds_after(1839), 5, 1, 2),
        ("a", seconds_after(3639.5), seconds_after(3639.5), 1, 0, 0),
    ]


def test_limit_usage_flags_first_send_over_limit_and_sums_rolling_seven_days(ask):
    sends_by_day = {-7: 80, -6: 81, -1: 100, 0: 103}
    timestamps = [
        (seconds_after(day * DAY + 7 * (n // 2)),)
        for day, send_count in sends_by_day.items()
        for n in range(send_count)
    ]
    usage_df = ask(
        senders.sender_limit_usage,
        send_log=rows("date_sent", *timestamps, sender_email="a"),
    )
    assert collect_sorted(
        usage_df, "sends", "usage_level", "broken_at", "sends_7d"
    ) == [
        (80, "safe", None, 80),
        (81, "near", None, 161),
        (100, "near", None, 261),
        (103, "over", seconds_after(350), 284),
    ]


def test_send_windows_are_start_inclusive_and_end_exclusive(ask):
    local_times = [
        "28 09:59:59",
        "28 11:00:00",
        "30 07:59:59",
        "30 08:00:00",
        "30 09:00:00",
        "30 11:00:00",
        "30 18:00:00",
    ]
    timestamps = [
        (datetime.fromisoformat(f"2024-01-{local_time}+05:30"),)
        for local_time in local_times
    ]
    assert collect_sorted(
        ask(
            senders.send_time_audit,
            send_log=rows("date_sent", *timestamps, (None,), status="success"),
        )
    ) == [
        (2, "avoid", True, 2, 2),
        (2, "neutral", True, 2, 2),
        (2, "optimal", True, 1, 1),
        (7, "neutral", False, 1, 1),
        (7, "optimal", False, 1, 1),
    ]


def test_sender_block_starts_after_quota_error_and_expires_at_exactly_24_hours(ask):
    sends = [
        (1, "a", NOON),
        (2, "a", seconds_after(1)),
        (2, "a", seconds_after(1)),
        (3, "a", seconds_after(DAY - 0.5)),
        (4, "a", seconds_after(DAY)),
    ]
    outcomes = rows(
        "message_id sender_email ts",
        *sends,
        (5, "A", seconds_after(1)),
        success=True,
        exhausted=False,
    )
    quota_errors = rows("sender_email exhausted_at", ("a", NOON))
    blocked_df = ask(
        senders.sends_while_blocked,
        send_outcomes=outcomes,
        exhausted_senders=quota_errors,
    )
    assert collect_sorted(
        blocked_df, "message_id", "blocked_since", "seconds_early"
    ) == [(2, NOON, DAY - 1), (3, NOON, 0)]


def test_rotation_drops_senders_that_reach_daily_limit(ask):
    accounts = rows(
        "pos sender_email daily_limit_range",
        (0, "a", [2]),
        (1, "b", [2, 9]),
        (2, "a", [9]),
        (3, "c", [0]),
    )
    send_log = rows("sender_email date_sent", ("a", NOON), ("b", seconds_after(-DAY)))
    companies = [dict(id=n) for n in (10, 20, 30, 40)]
    assignments_df = ask(
        planning.capped_sender_rotation,
        companies=companies,
        sender_accounts=accounts,
        send_log=send_log,
    )
    assert collect_sorted(assignments_df) == [
        (10, 1, "a"),
        (20, 1, "b"),
        (30, 2, "b"),
        (40, None, None),
    ]


def test_retry_yield_counts_attempts_up_to_first_success_or_quota_error(ask):
    replies_by_message = {
        1: [None, "busy"],
        2: ["busy", None],
        3: ["", "QUOTA", None],
        4: ["busy"],
    }
    attempt_values = [
        (10 * message_id + n, message_id, reply)
        for message_id, replies in replies_by_message.items()
        for n, reply in enumerate(replies)
    ]
    attempts = rows(
        "attempt_id message_id error_text",
        *attempt_values,
        attempt_values[2],
        ts=NOON,
        sender_email="a",
    )
    yield_rows = collect_sorted(ask(delivery.retry_yield, delivery_attempts=attempts))
    assert yield_rows == [(1, 4, 1, 0, 3, 25.0, 25.0), (2, 2, 1, 1, 0, 50.0, 50.0)]


def test_reply_code_is_parsed_from_exactly_three_leading_digits(ask):
    replies = ["550 no mailbox", "(550, 'gone')", "5500 ms passed", "421 busy", None]
    attempts = rows(
        "attempt_id error_text",
        *enumerate(replies),
        (0, replies[0]),
        ts=NOON,
        sender_email="a",
    )
    assert collect_sorted(
        ask(delivery.reply_code_summary, delivery_attempts=attempts)
    ) == [
        (None, "exhausted", "550", 1, 1, NOON),
        (421, "failed", None, 1, 1, NOON),
        (550, "exhausted", "550", 2, 1, NOON),
    ]


def test_followup_is_matched_to_latest_prior_successful_send(ask):
    initial_sends = [
        (1, 1, NOON, "sent"),
        (2, 1, NOON, "sent"),
        (3, 1, seconds_after(5), "failed"),
        (4, None, NOON, "sent"),
    ]
    followups = [
        (5, 1, NOON, "sent"),
        (6, 1, seconds_after(60.9), "sent"),
        (7, None, seconds_after(60), "sent"),
        (8, 1, None, "sent"),
    ]
    columns = "id company_id sent_date status"
    sent_emails = rows(columns, *initial_sends) + rows(
        columns, *followups, is_followup=True
    )
    delays_df = ask(ledger.followup_delays, sent_emails=sent_emails)
    expected = [(5, None, None), (6, 2, 60), (7, None, None), (8, None, None)]
    assert collect_sorted(delays_df, "id", "original_id", "delay_seconds") == expected


def test_followup_is_due_exactly_seven_days_after_last_send(ask):
    week_ago = seconds_after(-7 * DAY, AS_OF)
    sends = [
        (1, 1, week_ago, "sent"),
        (2, 2, seconds_after(1, week_ago), "sent"),
        (3, 3, week_ago, "sent"),
    ]
    sends += [(4, 3, week_ago, "failed"), (5, None, week_ago, "sent")]
    sent_emails = rows("id company_id sent_date status", *sends)
    assert collect_sorted(
        ask(ledger.followups_due, sent_emails=sent_emails), "company_id", "days_waited"
    ) == [(1, 7)]


def test_queue_preflight_returns_first_matching_verdict(ask):
    queue = enumerate(
        [None, "nobody", " A@x.example", "b@x.example", "c@x.example", "C@x.example"]
    )
    sends = rows(
        "hr_email status",
        ("a@x.example", "failed"),
        ("a@X.example", "sent"),
        ("b@x.example", "failed"),
    )
    preflight_df = ask(
        planning.queue_preflight,
        companies=rows("id hr_email", *queue),
        sent_emails=sends,
    )
    expected_verdicts = ["invalid_address"] * 2 + [
        "already_reached",
        "only_failed",
        "ok",
        "repeated_in_queue",
    ]
    assert collect_sorted(preflight_df, "company_id", "verdict") == list(
        enumerate(expected_verdicts)
    )


def test_contact_funnel_counts_rows_remaining_at_each_stage(ask):
    contact_values = [
        (None, "a@x.example"),
        ("A", "nobody"),
        ("A", "a@x.example"),
        ("A", " A@x.example"),
    ]
    contact_values += [(name, "a@x.example") for name in "BCD"]
    sheet_rows = [("one", n, *row) for n, row in enumerate(contact_values)] + [
        ("two", 0, "A", "a@x.example")
    ]
    stored_companies = [
        (1, "B", None, "sent"),
        (2, "C", NOON, "failed"),
        (3, "D", NOON, "sent"),
        (4, "D", NOON, "sent"),
    ]
    funnel_df = ask(
        contacts.contact_funnel,
        raw_contacts=rows("src_file src_row company_name hr_email", *sheet_rows),
        companies=rows(
            "id company_name sent_timestamp status",
            *stored_companies,
            hr_email="A@x.example",
        ),
    )
    assert collect_sorted(funnel_df) == [
        ("one", 7, 6, 5, 4, 3, 2, 1),
        ("two", 1, 1, 0, 0, 0, 0, 0),
    ]


def test_reload_impact_marks_contact_requeued_if_any_row_was_attempted(ask):
    raw_contacts = rows(
        "src_row company_name",
        *enumerate(["new", "kept", "mailed", "mailed", None]),
        hr_email=" A",
    )
    stored_companies = [
        (1, "kept", None),
        (2, "mailed", None),
        (3, "mailed", NOON),
        (4, "NEW", NOON),
    ]
    companies = rows("id company_name sent_timestamp", *stored_companies, hr_email="a")
    assert collect_sorted(
        ask(contacts.reload_impact, raw_contacts=raw_contacts, companies=companies)
    ) == [
        ("NEW", "a", 0, 1, 4, "dropped"),
        ("kept", "a", 1, 1, 1, "kept"),
        ("mailed", "a", 2, 2, 2, "requeued"),
        ("new", "a", 1, 0, None, "added"),
    ]


def test_campaign_progress_truncates_remaining_time_toward_zero(ask):
    start = seconds_after(-10.9, AS_OF)
    campaign_rows = rows(
        "id total_companies start_date",
        (1, 4, start),
        (2, 2, start),
        (3, None, start),
        (4, 5, None),
    )
    sends = rows("id campaign_id", *enumerate([1, 1, 1, 2, 2, 2, 3, None]))
    assert collect_sorted(
        ask(
            campaigns.campaign_progress, campaigns=campaign_rows, sent_emails=sends
        ).drop("name")
    ) == [
        (1, 3, 4, 75.0, 10, 3),
        (2, 3, 2, 150.0, 10, -3),
        (3, 1, 0, None, 10, None),
        (4, 0, 5, 0.0, None, None),
    ]


def test_industry_performance_counts_distinct_reached_companies_across_templates(ask):
    sends = [
        (1, 1, "a", "sent"),
        (2, 1, None, "sent"),
        (3, 2, "a", "failed"),
        (4, 2, "a", "SENT"),
        (5, 9, "a", "sent"),
    ]
    performance_df = ask(
        reports.industry_performance,
        sent_emails=rows("id company_id template_used status", *sends),
        companies=rows("id industry", (1, "Retail FINANCE"), (2, None)),
    )
    assert collect_sorted(performance_df) == [
        ("all", "", "", 4, 2, 1, 1, 50.0),
        ("industry", "finance", "", 2, 2, 0, 1, 100.0),
        ("industry", "general", "", 2, 0, 1, 0, 0.0),
        ("template", "finance", "", 1, 1, 0, 1, 100.0),
        ("template", "finance", "a", 1, 1, 0, 1, 100.0),
        ("template", "general", "a", 2, 0, 1, 0, 0.0),
    ]


def test_send_log_reconciles_with_ledger_on_normalized_address_and_utc_date(ask):
    log_entries = [
        (" A", NOON, "success"),
        ("b", NOON, "failed"),
        ("c", NOON, None),
        ("c", NOON, None),
        ("d", AS_OF, None),
    ]
    ledger_entries = [(name, NOON, "sent") for name in "abc"] + [
        ("d", seconds_after(1, AS_OF), "sent"),
        ("a", NOON, "sent", True),
    ]
    mismatches_df = ask(
        ledger.reconcile_send_log,
        send_log=rows(
            "recipient_email date_sent status", *log_entries, (None, NOON, None)
        ),
        sent_emails=rows("hr_email sent_date status is_followup", *ledger_entries),
    )
    assert collect_sorted(mismatches_df) == [
        ("b", date(2024, 1, 30), 1, 1, 1, 0, "status_differs"),
        ("c", date(2024, 1, 30), 2, 1, 0, 0, "count_differs"),
        ("d", date(2024, 1, 30), 1, 0, 0, 0, "only_in_log"),
        ("d", date(2024, 1, 31), 0, 1, 0, 0, "only_in_ledger"),
    ]


def test_analyze_store_profiles_every_column_with_ten_day_lookback(ask):
    # The first two timestamps have the same wall-clock time in the session time zone.
    timestamps = [
        "2023-11-05 04:00",
        "2023-11-05 05:00",
        "2024-01-20 23:59:59",
        "2024-01-21",
        "2024-01-30",
        "2024-01-31",
    ]
    statuses = ["", "", " ", "a", "A", None]
    rates = [0.0, -0.0] * 3
    campaign_rows = rows(
        "start_date status success_rate", *zip(map(utc, timestamps), statuses, rates)
    )
    profile_rows = collect_sorted(
        ask(ledger.analyze_store, companies=[], sent_emails=[], campaigns=campaign_rows)
    )
    column_stats = {row[:2]: row[2:] for row in profile_rows}
    assert len(column_stats) == 33 and column_stats["companies", "founded_year"] == (
        "int",
        0,
        0,
        0,
        0,
        0,
        None,
    )
    assert column_stats["campaigns", "status"] == (
        "string",
        6,
        1,
        2,
        4,
        2,
        utc("2024-01-31"),
    )
    assert [
        column_stats["campaigns", column][4]
        for column in ("start_date", "success_rate", "name")
    ] == [6, 1, 0]


def test_sent_summary_matches_exact_status_and_attempted_report_uses_timestamp(ask):
    companies = rows(
        "id status sent_timestamp",
        *[
            (1, "sent", NOON),
            (2, "sent", None),
            (3, "sent", seconds_after(DAY / 2)),
            (4, "Sent", NOON),
        ],
        *[(5, "failed", None), (6, None, seconds_after(-DAY))],
    )
    assert collect_sorted(ask(reports.sent_summary, companies=companies)) == [
        (3, 1, 1, seconds_after(DAY / 2))
    ]
    assert collect_sorted(ask(reports.attempted_report), "place", "id") == [
        (1, 3),
        (2, 4),
        (3, 1),
        (4, 6),
    ]


def test_latest_failed_emails_require_campaign_and_sort_null_dates_last(ask):
    sends = rows(
        "id campaign_id sent_date",
        (1, 1, NOON),
        (2, 1, None),
        (3, 1, NOON),
        (4, 9, NOON),
        status="failed",
    )
    sends += rows(
        "id status",
        (5, "FAILED"),
        (6, "sent"),
        campaign_id=1,
        sent_date=seconds_after(1),
    )
    failures_df = ask(
        reports.latest_failed_emails,
        sent_emails=sends,
        campaigns=rows("id name", (1, "spring")),
    )
    assert collect_sorted(failures_df, "place", "id", "campaign_name") == [
        (1, 3, "spring"),
        (2, 1, "spring"),
        (3, 2, "spring"),
    ]


def test_log_tails_keep_duplicates_and_list_newest_last(ask):
    sends = rows(
        "sender_email date_sent",
        *(("a", seconds_after(n)) for n in range(30)),
        ("a", seconds_after(29)),
        (None, seconds_after(29)),
    )
    latest_rows = collect_sorted(
        ask(reports.latest_sends, send_log=[*sends, {}]),
        "place",
        "sender_email",
        "date_sent",
    )
    assert latest_rows[0] == (1, "a", seconds_after(12))
    assert latest_rows[17:] == [
        (18, None, seconds_after(29)),
        (19, "a", seconds_after(29)),
        (20, "a", seconds_after(29)),
    ]
    tail_df = ask(
        audit.status_page_tail,
        audit_lines=make_audit_lines("run", *"abcdefghij", "", "a")
        + make_audit_lines("login", "x"),
    )
    assert collect_sorted(tail_df, "place", "line_no", "line") == list(
        zip(range(1, 11), range(3, 13), [*"cdefghij", "", "a"])
    )


def test_stored_campaign_totals_are_aggregated_listed_and_reconciled_with_ledger(ask):
    campaign_rows = rows(
        "id name status start_date end_date total_sent total_failed success_rate",
        (1, "one", "completed", seconds_after(-DAY), NOON, 2, 1, 90.0),
        (2, "two", "completed", seconds_after(-DAY), None, 0, None, None),
        (3, "three", "active", NOON, None, 0, 0, 0.0),
    )
    summary_df = ask(campaigns.all_campaigns_summary, campaigns=campaign_rows)
    assert collect_sorted(summary_df) == [
        ("All Campaigns", seconds_after(-DAY), NOON, None, 2, 1, 45.0)
    ]
    assert collect_sorted(ask(campaigns.recent_campaigns), "place", "name") == [
        (1, "two"),
        (2, "one"),
    ]
    sends = [
        ("sent", NOON),
        ("sent", None),
        ("failed", seconds_after(1)),
        ("bounced", seconds_after(1)),
    ]
    drift_df = ask(
        campaigns.campaign_totals_drift,
        sent_emails=rows("status sent_date", *sends, campaign_id=1),
    )
    assert collect_sorted(drift_df) == [
        (1, 2, 1, 2, 1, 2, True),
        (2, 0, None, 0, 0, 0, False),
    ]


def test_account_settings_preserve_falsy_values_and_default_to_provider_limit(ask):
    accounts = rows(
        "pos sender_email use_tls batch_delay enabled",
        (0, "a@b@GMAIL.com", False, 0, None),
        (1, "a@mail.outlook.com", None, None, True),
        (2, "a@postbox.example", None, 5, True),
        (3, "off@gmail.com", None, None, False),
    )
    columns = ("pos", "smtp_port", "use_tls", "batch_delay", "daily_limit")
    expected = [
        (0, 587, False, 0, 500),
        (1, 587, True, 20, 100),
        (2, 587, True, 5, 300),
    ]
    assert (
        collect_sorted(
            ask(senders.account_settings, sender_accounts=accounts), *columns
        )
        == expected
    )


def test_repeat_contact_audit_flags_two_initial_sends_or_one_while_still_queued(ask):
    sends = rows(
        "hr_email campaign_id sent_date is_followup",
        *[
            ("twice", 1, NOON, None),
            (" TWICE", None, seconds_after(5), False),
            ("queued", 1, None, False),
        ],
        *[
            ("followed", 1, NOON, False),
            ("followed", 2, NOON, True),
            ("", 1, NOON, False),
            (" ", 1, NOON, False),
        ],
        status="sent",
    )
    companies = rows(
        "hr_email sent_timestamp",
        ("Queued", None),
        ("followed", NOON),
        ("never mailed", None),
    )
    repeats_df = ask(
        ledger.repeat_contact_audit, sent_emails=sends, companies=companies
    )
    assert collect_sorted(repeats_df) == [
        ("queued", 1, 1, None, None, 1),
        ("twice", 2, 1, NOON, seconds_after(5), 0),
    ]


def test_mark_sent_by_name_uses_first_company_with_exact_name_match(ask):
    send_log = rows(
        "company_name", *zip(["B", "A", "B", "a", None]), status="success"
    ) + rows("company_name", ("A",))
    companies = rows("id company_name", (1, "B"), (2, "A"), (3, "B"))
    marked_df = ask(
        ledger.mark_sent_by_name,
        send_log=send_log,
        companies=companies,
        sent_emails=rows("id", (40,)),
    )
    assert collect_sorted(marked_df, "id", "company_id") == [(41, 1), (42, 1), (43, 2)]
    assert set(collect_sorted(marked_df, "sent_date", "status", "is_followup")) == {
        (AS_OF, "success", False)
    }


def test_domain_deliverability_compares_failure_rate_with_other_providers(ask):
    sends = rows(
        "sender_email recipient_email status",
        *[
            ("a@One", "x@to ", "failed"),
            ("b@one", "x@y@TO", "success"),
            ("a@two", "x@to", "failed"),
        ],
        *[
            ("a@two", "x@alone", "success"),
            ("a@two", "x@", "failed"),
            ("a@two", "x@to", "fail"),
        ],
    )
    assert collect_sorted(ask(senders.domain_deliverability, send_log=sends)) == [
        ("one", "to", 2, 1, 50.0, 100.0),
        ("two", "alone", 1, 0, 0.0, None),
        ("two", "to", 1, 1, 100.0, 50.0),
    ]
