"""Definitions of the tables maintained by the streaming jobs."""

from postwright.tables import CONTACT_KEY, RAW_CONTACTS, SEND_LOG, Table

SENDER_DAILY_COUNTS = Table(
    "sender_daily_counts",
    dict(sender_email="string", day="date", sends="bigint", failed="bigint"),
    key=("sender_email", "day"),
    day_column="day",
)

# `last_settled` is the time of the latest finalized send, one that later appends to the log cannot invalidate.
LOG_COUNTS = Table(
    "log_counts",
    dict(
        path="string",
        **SENDER_DAILY_COUNTS.types,
        last_sent="timestamp",
        last_settled="timestamp"
    ),
    key=("path", "sender_email", "day"),
    day_column="day",
)
BAD_LOG_RECORDS = Table(
    "bad_log_records",
    dict(path="string", position="bigint", record="string", reason="string"),
)
LOG_TAILS = Table("log_tails", BAD_LOG_RECORDS.types | SEND_LOG.types)

SENDER_STATES = Table(
    "sender_states",
    dict(
        sender_email="string",
        last_seen="timestamp",
        last_exhausted_at="timestamp",
        blocked_until="timestamp",
    ),
    key=("sender_email",),
)

# Partitioned by source file, because contacts from the same sheet tend to reappear together.
CURRENT_CONTACTS = Table(
    "current_contacts",
    RAW_CONTACTS.types | dict(times_seen="bigint"),
    key=CONTACT_KEY,
    hash_column="src_file",
)

CAMPAIGN_WINDOWS = Table(
    "campaign_windows",
    dict(
        campaign_id="bigint",
        campaign_name="string",
        window_start="timestamp",
        total_sent="bigint",
        successful="bigint",
        failed="bigint",
        success_rate="double",
    ),
    key=("campaign_id", "window_start"),
    day_column="window_start",
)

_ATTEMPT_TYPES = dict(
    message_id="bigint",
    attempt_id="bigint",
    company_id="bigint",
    sender_email="string",
    ts="timestamp",
)
_MESSAGE_KEY_OPTIONS = dict(key=("message_id",), range_column="message_id")
LEADING_ATTEMPTS = Table(
    "leading_tries",
    _ATTEMPT_TYPES | dict(result="string", tries_used="int"),
    **_MESSAGE_KEY_OPTIONS
)
MESSAGE_OUTCOMES = Table(
    "message_outcomes",
    _ATTEMPT_TYPES | dict(success="boolean", exhausted="boolean", error="string"),
    **_MESSAGE_KEY_OPTIONS
)

CURRENT_RUN_EVENTS = Table(
    "current_run_events",
    dict(
        log_file="string",
        line_no="bigint",
        ts="timestamp",
        event="string",
        error="string",
    ),
    key=("log_file",),
)
RUN_STATUS = Table(
    "run_status",
    dict(
        log_file="string",
        started_at="timestamp",
        ended_at="timestamp",
        error="string",
        state="string",
    ),
    key=("log_file",),
)

LIVE_TABLES = (
    SENDER_DAILY_COUNTS,
    LOG_COUNTS,
    BAD_LOG_RECORDS,
    LOG_TAILS,
    SENDER_STATES,
    CURRENT_CONTACTS,
    CAMPAIGN_WINDOWS,
    LEADING_ATTEMPTS,
    MESSAGE_OUTCOMES,
    CURRENT_RUN_EVENTS,
    RUN_STATUS,
)
