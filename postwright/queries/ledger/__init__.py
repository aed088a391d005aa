"""Queries that keep the ledger and companies in sync: setup, backfill, manual updates, checks, repair and retention."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import history, reconcile, tracing
from postwright.operators.relational import flag_ids, collect_scalar, union_by_name
from postwright.plans import ledger, recovery, setup
from postwright.queries.snapshot import (
    AS_OF,
    TODAY,
    read,
    read_tables,
    create_scratch_store,
)
from postwright.tables import CAMPAIGNS, COMPANIES, LEDGER, SEND_LOG


def init_tracking_store(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a new store, import the ledger and campaigns, reinitialize it and describe its tables."""
    store = create_scratch_store(spark, folder)
    setup.init_store(store)
    setup.import_history(store, *read_tables(spark, folder, LEDGER, CAMPAIGNS))
    setup.init_store(store)
    return setup.describe_store(store)


def analyze_store(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Profile each column of companies, ledger and campaigns: data type and null, empty and distinct counts."""
    return setup.analyze_store(
        create_scratch_store(spark, folder, COMPANIES, LEDGER, CAMPAIGNS), today
    )


def backfill_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the ledger with missing attempted companies and return it with new rows flagged as `added`."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    report = ledger.backfill_ledger(store)
    return store.read(LEDGER).withColumn("added", F.col("id") >= report.first_new_id)


def manual_mark_and_sync(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Mark companies up to the midpoint ID as sent and backfill the ledger.

    Return every company with `marked` and `backfilled` flags.
    """
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    min_id, max_id = collect_scalar(
        store.read(COMPANIES), F.struct(F.min("id"), F.max("id"))
    )
    report = ledger.mark_sent_through(
        store, ((min_id or 0) + (max_id or 0)) // 2, as_of
    )
    backfilled_df = store.read(LEDGER).filter(
        F.col("id") >= report.backfill.first_new_id
    )
    states_df = store.read(COMPANIES).select(
        "id", "email_sent", "sent_timestamp", "status", "error_message"
    )
    flagged_df = flag_ids(states_df, report.marked_rows, "marked")
    return flag_ids(
        flagged_df, backfilled_df.select(F.col("company_id").alias("id")), "backfilled"
    )


def mark_sent_by_name(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ledger rows appended for successful send log records, matched on company name only."""
    names_df = (
        read(spark, folder, SEND_LOG)
        .filter(F.col("status") == "success")
        .select("company_name")
    )
    return ledger.mark_sent_by_name(
        create_scratch_store(spark, folder, COMPANIES, LEDGER), names_df, as_of
    )


def sync_companies_from_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Update companies from newer ledger results and return every company with its source ledger row, if any."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    report = ledger.sync_companies(store)
    states_df = store.read(COMPANIES).select(
        "id", "sent_timestamp", "status", "error_message"
    )
    return states_df.join(report.sources, "id", "left")


def repair_stores(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Repair inconsistencies between companies and the ledger, and return each issue with the action taken."""
    return ledger.repair_store(
        create_scratch_store(spark, folder, COMPANIES, LEDGER, CAMPAIGNS), as_of
    )


def rebuild_from_send_log(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the send history from the send log alone and return each company's state and ledger row counts."""
    store = create_scratch_store(spark, folder, COMPANIES)
    recovery.rebuild_from_send_log(store, read(spark, folder, SEND_LOG))
    states_df = reconcile.join_company_ledger_counts(
        store.read(COMPANIES), store.read(LEDGER), F.max("id").alias("last_ledger_id")
    )
    return states_df.drop("error_message")


def apply_retention(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Apply the 30-day retention policy and return the remaining ledger rows and campaigns."""
    store = create_scratch_store(spark, folder, LEDGER, CAMPAIGNS)
    setup.apply_retention(store, today)
    return union_by_name(
        *(
            store.read(table).select(
                F.lit(table.name).alias("table_name"),
                "id",
                F.col(ts_col).alias("dated"),
                "status",
            )
            for table, ts_col in ((LEDGER, "sent_date"), (CAMPAIGNS, "end_date"))
        )
    )


def consistency_check(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Compare counts between companies and the ledger, overall and for today."""
    return reconcile.check_consistency(
        *read_tables(spark, folder, COMPANIES, LEDGER), today
    )


def reconcile_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each company's status and timestamp match its latest ledger row."""
    return reconcile.reconcile_rows(*read_tables(spark, folder, COMPANIES, LEDGER))


def reconcile_send_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return mismatches between the send log and the ledger by recipient and day."""
    return reconcile.reconcile_send_log(*read_tables(spark, folder, SEND_LOG, LEDGER))


def trace_senders(
    spark: SparkSession, folder: str, within_seconds: int = 60
) -> DataFrame:
    """Attribute each ledger email to a sender account using the nearest send log record for its address."""
    return tracing.trace_senders(
        *read_tables(spark, folder, LEDGER, SEND_LOG), within_seconds
    )


def repeat_contact_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find addresses that received more than one initial email, or received one and are queued again."""
    return history.find_repeat_contacts(*read_tables(spark, folder, LEDGER, COMPANIES))


def followup_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each follow-up with its original email and the delay, or nulls if the original was never sent."""
    return history.compute_followup_delays(read(spark, folder, LEDGER))


def followups_due(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF, wait_days: int = 7
) -> DataFrame:
    """Find companies that received an initial email at least `wait_days` days ago and nothing since."""
    return history.find_due_followups(read(spark, folder, LEDGER), as_of, wait_days)
