"""Queries that replay a full table through each streaming job in several micro-batches, with one restart."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postwright.operators.accounts import flag_blocked
from postwright.operators.reconcile import join_company_ledger_counts
from postwright.queries.snapshot import AS_OF, read, create_scratch_store
from postwright.streaming import jobs, tables
from postwright.streaming.replay import replay
from postwright.tables import (
    AUDIT_LINES,
    CAMPAIGNS,
    COMPANIES,
    CONTACT_KEY,
    DELIVERY_ATTEMPTS,
    LEDGER,
    RAW_CONTACTS,
    SEND_LOG,
    SEND_OUTCOMES,
    SHEET_ORDER,
)


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the full send log and return the final send and failure counts per sender and day."""
    store = create_scratch_store(spark, folder)
    replay(read(spark, folder, SEND_LOG), jobs.stream_daily_counts, store)
    return store.read_or_empty(tables.SENDER_DAILY_COUNTS)


def stream_apply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply send outcomes incrementally and return each company's state and ledger row counts."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    replay(read(spark, folder, SEND_OUTCOMES), jobs.stream_outcomes, store)
    return join_company_ledger_counts(store.read(COMPANIES), store.read(LEDGER))


def stream_sender_state(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report which senders are blocked by a quota error and when each block expires."""
    store = create_scratch_store(spark, folder)
    replay(read(spark, folder, SEND_OUTCOMES), jobs.stream_sender_states, store)
    return flag_blocked(store.read_or_empty(tables.SENDER_STATES), as_of)


def stream_resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve duplicate and out-of-order delivery attempts into one current outcome per message."""
    store = create_scratch_store(spark, folder)
    replay(read(spark, folder, DELIVERY_ATTEMPTS), jobs.stream_attempts, store)
    return store.read_or_empty(tables.MESSAGE_OUTCOMES)


def stream_contact_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest contact sheets incrementally and return cleaned, deduplicated contacts with occurrence counts."""
    store = create_scratch_store(spark, folder)
    replay(read(spark, folder, RAW_CONTACTS), jobs.stream_contacts, store)
    contacts_df = store.read_or_empty(tables.CURRENT_CONTACTS)
    return contacts_df.select(
        *CONTACT_KEY, *SHEET_ORDER, "location", "position", "times_seen"
    )


def stream_campaign_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each campaign's success rate over 24-hour sliding windows with a six-hour slide interval."""
    store = create_scratch_store(spark, folder, CAMPAIGNS)
    replay(read(spark, folder, LEDGER), jobs.stream_campaign_windows, store)
    return store.read_or_empty(tables.CAMPAIGN_WINDOWS).drop("campaign_id")


def stream_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream audit log lines and return each host's latest run with its start time, end time and error."""
    store = create_scratch_store(spark, folder)
    replay(read(spark, folder, AUDIT_LINES), jobs.stream_run_status, store)
    return store.read_or_empty(tables.RUN_STATUS)
