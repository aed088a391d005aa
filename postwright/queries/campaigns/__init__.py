"""Queries for the campaign lifecycle and campaign metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import listings, reconcile, reports
from postwright.operators.campaigns import RESULT_COLUMNS, get_campaign_id
from postwright.operators.relational import flag_ids
from postwright.plans import campaigns as jobs
from postwright.queries.snapshot import (
    AS_OF,
    NEXT_RUN,
    read_archived_files,
    read,
    read_tables,
    create_scratch_store,
)
from postwright.sources.store import Store
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    LEDGER,
    SCHEDULED_CAMPAIGNS,
    SEND_LOG,
    SEND_OUTCOMES,
)


def _get_campaign_literals(store: Store, name: str) -> dict[str, Column]:
    """Return a campaign's stored status and results as literal columns."""
    campaigns = store.read(CAMPAIGNS)
    campaign_row = campaigns.filter(
        F.col("id") == get_campaign_id(campaigns, name)
    ).first()
    return {
        column: F.lit(campaign_row[column]).cast(CAMPAIGNS.types[column])
        for column in ("status", *RESULT_COLUMNS)
    }


def register_campaigns(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Register a campaign for each new requested name and return all campaigns with a `created` flag."""
    store = create_scratch_store(spark, folder, CAMPAIGNS)
    first_new_id = store.next_id(CAMPAIGNS)
    jobs.register_campaigns(
        store, read_archived_files(spark, folder, "campaign"), as_of
    )
    return store.read(CAMPAIGNS).withColumn("created", F.col("id") >= first_new_id)


def schedule_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Build the schedule from the campaign requests: one entry per name, with its full configuration."""
    store = create_scratch_store(spark, folder)
    jobs.schedule_campaigns(store, read_archived_files(spark, folder, "campaign"))
    return store.read(SCHEDULED_CAMPAIGNS)


def campaign_lifecycle(
    spark: SparkSession,
    folder: str,
    name: str = "january_close",
    template: str = "job_inquiry",
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Process the outcomes as one campaign and return the appended ledger rows with the campaign's final totals."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, LEDGER, COMPANIES)
    appended = jobs.run_campaign(
        store, name, template, read(spark, folder, SEND_OUTCOMES), as_of
    )
    literals = _get_campaign_literals(store, name)
    return appended.drop("template_used", "is_followup").withColumns(
        {column: literals[column] for column in RESULT_COLUMNS}
    )


def record_external_campaign(
    spark: SparkSession,
    folder: str,
    name: str = "outside_mailing",
    total_sent: int = 1200,
    total_failed: int = 34,
    success_rate: float = 97.5,
    as_of: datetime = NEXT_RUN,
) -> DataFrame:
    """Record the send log as an external campaign and return the appended ledger rows with the reported totals."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, LEDGER)
    sends = read(spark, folder, SEND_LOG)
    appended = jobs.record_external_campaign(
        store, name, sends, total_sent, total_failed, success_rate, as_of
    )
    literals = _get_campaign_literals(store, name)
    campaign_columns = {"campaign_status": literals["status"]} | {
        column: literals[column] for column in RESULT_COLUMNS
    }
    return appended.drop("error_message", "is_followup").withColumns(campaign_columns)


def complete_campaigns(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Close active campaigns that have sends, using the ledger totals. Returns all campaigns with a `closed` flag."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, LEDGER)
    closed = jobs.complete_campaigns(store, as_of)
    return flag_ids(store.read(CAMPAIGNS), closed, "closed")


def campaign_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored daily performance metrics for each campaign, with cumulative successes."""
    return jobs.fill_daily_metrics(
        create_scratch_store(spark, folder, CAMPAIGNS, LEDGER)
    ).drop("id")


def campaign_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sends, successes, failures, follow-ups and success rate per campaign and for the whole ledger."""
    return reports.compute_campaign_stats(
        *read_tables(spark, folder, LEDGER, CAMPAIGNS)
    )


def all_campaigns_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored totals across all campaigns."""
    return reports.build_campaign_summary(read(spark, folder, CAMPAIGNS))


def recent_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five most recently started completed campaigns, with their stored results."""
    return listings.get_recent_campaigns(read(spark, folder, CAMPAIGNS))


def campaign_progress(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each campaign's progress and estimated time remaining."""
    return reports.compute_campaign_progress(
        *read_tables(spark, folder, CAMPAIGNS, LEDGER), as_of
    )


def campaign_totals_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the stored totals of completed campaigns against the ledger."""
    return reconcile.compute_campaign_totals_drift(
        *read_tables(spark, folder, CAMPAIGNS, LEDGER)
    )
