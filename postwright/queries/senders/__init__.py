"""Queries for sender account settings, quotas and sending activity."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postwright.operators import accounts, sending
from postwright.plans import run_state
from postwright.queries.snapshot import AS_OF, read, read_tables, create_scratch_store
from postwright.tables import (
    EXHAUSTED_SENDERS,
    SEND_LOG,
    SEND_OUTCOMES,
    SENDER_ACCOUNTS,
)


def account_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each enabled account's effective settings and its provider's daily limit."""
    return accounts.resolve_account_settings(read(spark, folder, SENDER_ACCOUNTS))


def available_senders(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the accounts available to send at `as_of`, with their effective settings."""
    return accounts.resolve_account_settings(
        accounts.get_available_senders(
            *read_tables(spark, folder, SENDER_ACCOUNTS, EXHAUSTED_SENDERS), as_of
        )
    )


def account_status(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each account's quota exhaustion status and its record count in today's CSV send log."""
    return run_state.account_status(
        create_scratch_store(
            spark, folder, SENDER_ACCOUNTS, EXHAUSTED_SENDERS, SEND_LOG
        ),
        as_of,
    )


def update_exhausted(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the exhausted senders after adding new quota errors and releasing those whose cooldown has expired."""
    store = create_scratch_store(spark, folder, EXHAUSTED_SENDERS)
    return run_state.update_exhausted(store, read(spark, folder, SEND_OUTCOMES), as_of)


def sends_while_blocked(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages sent from an account within 24 hours after it hit a quota."""
    return accounts.find_sends_while_blocked(
        *read_tables(spark, folder, SEND_OUTCOMES, EXHAUSTED_SENDERS)
    )


def send_time_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count sends during recommended hours and days, and during discouraged hours."""
    return sending.audit_send_times(read(spark, folder, SEND_LOG))


def sender_limit_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each sender's daily volume with its provider's limit and report when the limit was exceeded."""
    return sending.compute_sender_limit_usage(read(spark, folder, SEND_LOG))


def sender_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each sender's activity and report sends that violated its configured delay."""
    return sending.sessionize_sends(
        *read_tables(spark, folder, SEND_LOG, SENDER_ACCOUNTS)
    )


def domain_deliverability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute failure rates by sender and recipient domain to find domains that reject specific providers."""
    return sending.compute_domain_deliverability(read(spark, folder, SEND_LOG))
