"""Sender accounts: settings resolution and cooldown tracking after quota errors."""

from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import get_provider_limit
from postwright.functions.text import or_default
from postwright.functions.times import (
    HOUR,
    as_utc,
    timestamp_literal,
    is_on_utc_day,
    seconds_between,
    add_micros,
)
from postwright.operators.ordering import asof_join
from postwright.operators.relational import skew_safe_join, union_by_name

# How long a sender is blocked after a quota error.
COOLDOWN_HOURS = 24


@dataclass(frozen=True)
class MailSettings:
    """Global mail settings, used as defaults for any setting an account does not override."""

    smtp_server: str = "smtp.bigmail.example"
    smtp_port: int = 587
    use_tls: bool = True
    batch_delay: int = 20
    max_retries: int = 2


DEFAULT_SETTINGS = MailSettings()


def get_enabled_accounts(accounts: DataFrame) -> DataFrame:
    """Return the enabled accounts, treating a null `enabled` flag as true."""
    return accounts.filter(or_default("enabled", True))


def get_usable_senders(accounts: DataFrame) -> DataFrame:
    return get_enabled_accounts(accounts).filter(F.col("sender_email").isNotNull())


def resolve_account_settings(
    accounts: DataFrame, settings: MailSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each enabled account's effective settings and its provider's daily limit."""
    return get_enabled_accounts(accounts).select(
        "pos",
        "sender_email",
        *(
            or_default(name, default).alias(name)
            for name, default in asdict(settings).items()
        ),
        get_provider_limit("sender_email").alias("daily_limit"),
    )


def get_setting_by_address(accounts: DataFrame, setting: str) -> DataFrame:
    """Return the stored value of `setting` per sender address, using the first entry for duplicate addresses."""
    with_address = accounts.filter(F.col("sender_email").isNotNull())
    return with_address.groupBy("sender_email").agg(
        F.min_by(setting, "pos").alias(setting)
    )


def _cooldown_end_time(error_time_col: str) -> Column:
    return add_micros(error_time_col, COOLDOWN_HOURS * HOUR)


def with_blocked_until(
    quota_errors: DataFrame, error_time_col: str = "exhausted_at"
) -> DataFrame:
    return quota_errors.withColumn("blocked_until", _cooldown_end_time(error_time_col))


def union_quota_errors(stored_errors: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Union the stored quota errors with those in a batch of outcomes."""
    new_errors = outcomes.filter("exhausted").select(
        "sender_email", F.col("ts").alias("exhausted_at")
    )
    return union_by_name(
        stored_errors.select("sender_email", "exhausted_at"), new_errors
    )


def get_latest_quota_errors(quota_errors: DataFrame) -> DataFrame:
    return quota_errors.groupBy("sender_email").agg(
        F.max("exhausted_at").alias("exhausted_at")
    )


def get_senders_in_cooldown(quota_errors: DataFrame, as_of: datetime) -> DataFrame:
    """Return the senders still in cooldown at `as_of`, each with its latest quota error."""
    return get_latest_quota_errors(
        quota_errors.filter(
            F.col("exhausted_at")
            > timestamp_literal(as_utc(as_of) - timedelta(hours=COOLDOWN_HOURS))
        )
    )


def get_available_senders(
    accounts: DataFrame, quota_errors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the enabled accounts that have an address and are not in cooldown."""
    return skew_safe_join(
        get_usable_senders(accounts),
        get_senders_in_cooldown(quota_errors, as_of),
        "sender_email",
        "left_anti",
    )


def count_sends_today(send_log: DataFrame, as_of: datetime) -> DataFrame:
    """Count each sender's log records on the UTC day of `as_of`, regardless of status."""
    sends_today = send_log.filter(
        F.col("sender_email").isNotNull()
        & is_on_utc_day("date_sent", as_utc(as_of).date())
    )
    return sends_today.groupBy("sender_email").agg(F.count("*").alias("sent_today"))


def get_account_status(
    accounts: DataFrame, send_log: DataFrame, quota_errors: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the cooldown flag and today's send count for every account, including disabled ones."""
    activity = count_sends_today(send_log, as_of).join(
        get_senders_in_cooldown(quota_errors, as_of), "sender_email", "full"
    )
    return skew_safe_join(accounts, activity, "sender_email").select(
        "pos",
        "sender_email",
        F.col("exhausted_at").isNotNull().alias("exhausted"),
        or_default("sent_today", 0).alias("sent_today"),
    )


def get_sender_states(outcomes: DataFrame) -> DataFrame:
    """Return each sender's latest outcome time, latest quota error time and cooldown end. Supports streaming input."""
    latest = outcomes.groupBy("sender_email").agg(
        F.max("ts").alias("last_seen"),
        F.max(F.when(F.col("exhausted"), F.col("ts"))).alias("last_exhausted_at"),
    )
    return with_blocked_until(latest, "last_exhausted_at")


def flag_blocked(states: DataFrame, as_of: datetime) -> DataFrame:
    """Add a `blocked` flag for `as_of`. Computing it at read time lets a cooldown expire without a new event."""
    return states.withColumn(
        "blocked", or_default(F.col("blocked_until") > timestamp_literal(as_of), False)
    )


def find_sends_while_blocked(
    outcomes: DataFrame, stored_errors: DataFrame
) -> DataFrame:
    """Return the messages sent during their sender's cooldown, with the seconds of cooldown remaining."""
    quota_errors = union_quota_errors(stored_errors, outcomes).select(
        "sender_email",
        F.col("exhausted_at").alias("ts"),
        F.col("exhausted_at").alias("blocked_since"),
    )
    messages = outcomes.select("message_id", "sender_email", "ts", "success").distinct()
    cooldown_end = _cooldown_end_time("blocked_since")
    return (
        asof_join(
            messages, quota_errors, "sender_email", "ts", "message_id", "blocked_since"
        )
        .filter(F.col("ts") < cooldown_end)
        .select(
            *messages.columns,
            "blocked_since",
            seconds_between("ts", cooldown_end).alias("seconds_early"),
        )
    )
