"""Queries that analyze and record delivery attempts and outcomes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import delivery
from postwright.operators.reconcile import join_company_ledger_counts
from postwright.operators.relational import flag_ids
from postwright.plans import daily_run, ledger
from postwright.queries.snapshot import AS_OF, read, read_tables, create_scratch_store
from postwright.tables import (
    COMPANIES,
    DELIVERY_ATTEMPTS,
    EXHAUSTED_SENDERS,
    LEDGER,
    SEND_LOG,
    SEND_OUTCOMES,
    SENDER_ACCOUNTS,
)


def classify_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each delivery attempt as a success, a sender quota error or an ordinary failure."""
    return delivery.classify_errors(read(spark, folder, DELIVERY_ATTEMPTS))


def reply_code_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the reply codes of rejected emails and show which are classified as sender quota errors."""
    return delivery.summarize_reply_codes(read(spark, folder, DELIVERY_ATTEMPTS))


def resolve_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve delivery attempts to one outcome per message, applying the sender account's retry limit."""
    return delivery.resolve_attempts(
        *read_tables(spark, folder, DELIVERY_ATTEMPTS, SENDER_ACCOUNTS)
    ).drop("attempt_id")


def retry_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the marginal gain of each additional delivery attempt, for tuning the retry limit."""
    return delivery.compute_retry_yield(read(spark, folder, DELIVERY_ATTEMPTS))


def apply_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the outcomes and return each company's state with an `updated` flag."""
    store = create_scratch_store(spark, folder, COMPANIES)
    updated = ledger.apply_outcomes(store, read(spark, folder, SEND_OUTCOMES))
    companies = flag_ids(store.read(COMPANIES), updated, "updated")
    return companies.select(
        "id", "email_sent", "sent_timestamp", "status", "error_message", "updated"
    )


def upsert_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the outcomes and return the ledger with each row labelled 'inserted', 'updated' or 'kept'."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    report = ledger.upsert_ledger(store, read(spark, folder, SEND_OUTCOMES))
    action = (
        F.when(F.col("id") >= report.first_new_id, "inserted")
        .when(F.col("changed"), "updated")
        .otherwise("kept")
    )
    return flag_ids(store.read(LEDGER), report.updated_rows, "changed").select(
        *LEDGER.columns, action.alias("action")
    )


def append_send_log(spark: SparkSession, folder: str) -> DataFrame:
    """Append the outcomes to the CSV send log and return the full log, with empty fields as null."""
    store = create_scratch_store(spark, folder, COMPANIES, SEND_LOG)
    ledger.append_send_log(store, read(spark, folder, SEND_OUTCOMES))
    return store.read(SEND_LOG).replace("", None)


def daily_run_record(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Resolve and record the delivery attempts, then return each company's state and ledger row counts."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER, EXHAUSTED_SENDERS)
    daily_run.record_attempts(store, read(spark, folder, DELIVERY_ATTEMPTS), as_of)
    return join_company_ledger_counts(store.read(COMPANIES), store.read(LEDGER))
