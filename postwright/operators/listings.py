"""Sorted listings of companies, emails, campaigns and log entries. Every sort order is deterministic."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.times import is_on_utc_day
from postwright.operators.campaigns import get_campaign_id
from postwright.operators.ordering import first_rows, number_rows, running_totals
from postwright.tables import CONTACT_KEY, SEND_LOG

_EMAIL_COLUMNS = (*CONTACT_KEY, "sent_date", "status", "is_followup", "error_message")


def newest_first_order(timestamp_col: str) -> list[Column]:
    """Return a sort order of timestamp descending, nulls last, with ties broken by id descending."""
    return [F.col(timestamp_col).desc_nulls_last(), F.col("id").desc()]


def build_attempted_report(companies: DataFrame) -> DataFrame:
    """Return all attempted companies, including failures, ranked newest first in `place`."""
    report_columns = [*CONTACT_KEY, "sent_at", "status", "error_message"]
    attempted = companies.withColumnRenamed("sent_timestamp", "sent_at").filter(
        F.col("sent_at").isNotNull()
    )
    return number_rows(
        attempted.select("id", *report_columns), newest_first_order("sent_at"), "place"
    ).select("id", "place", *report_columns)


def build_sent_report(companies: DataFrame, day: date | None = None) -> DataFrame:
    """Return successfully emailed companies, newest first, optionally filtered to one UTC day."""
    sent = companies.filter(F.col("status") == "sent")
    filtered = sent.filter(is_on_utc_day("sent_timestamp", day)) if day else sent
    report = filtered.select(
        "id", *CONTACT_KEY, "sent_timestamp", "status", "error_message"
    )
    return report.orderBy(*newest_first_order("sent_timestamp"))


def get_email_details(ledger: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add `campaign_name` to the ledger, dropping rows with no matching campaign."""
    campaign_names = campaigns.select(
        F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")
    )
    return ledger.join(campaign_names, "campaign_id").select(
        *ledger.columns, "campaign_name"
    )


def get_latest_emails(
    ledger: DataFrame, campaigns: DataFrame, limit: int = 1000
) -> DataFrame:
    """Return the most recent emails across all campaigns."""
    latest = first_rows(
        get_email_details(ledger, campaigns),
        newest_first_order("sent_date"),
        limit,
        "place",
    )
    return latest.select(
        "id", F.col("place").cast("int"), *_EMAIL_COLUMNS, "campaign_name"
    )


def get_latest_failures(
    ledger: DataFrame, campaigns: DataFrame, limit: int = 500
) -> DataFrame:
    """Return the most recent failed emails across all campaigns."""
    latest = get_latest_emails(
        ledger.filter(F.col("status") == "failed"), campaigns, limit
    )
    return latest.select(
        "id", "place", *CONTACT_KEY, "error_message", "sent_date", "campaign_name"
    )


def filter_ledger_by_campaign(
    ledger: DataFrame, campaigns: DataFrame, campaign_name: str
) -> DataFrame:
    """Return the named campaign's ledger rows. Its id is looked up first to allow predicate pushdown."""
    return ledger.filter(
        F.col("campaign_id") == F.lit(get_campaign_id(campaigns, campaign_name))
    )


def rank_emails_by_recency(ledger: DataFrame) -> DataFrame:
    """Rank emails newest first in `place`. Failed emails are also ranked among themselves in `failed_place`."""
    is_failed = F.col("status") == "failed"
    counters = {"place": F.lit(1), "failed_place": is_failed.cast("int")}
    ranked = running_totals(
        ledger.select("id", *_EMAIL_COLUMNS), newest_first_order("sent_date"), counters
    )
    return ranked.select(
        "id",
        "place",
        F.when(is_failed, F.col("failed_place")).alias("failed_place"),
        *_EMAIL_COLUMNS
    )


def get_recent_campaigns(campaigns: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest completed campaigns by start date, with their stored results."""
    latest = first_rows(
        campaigns.filter(F.col("status") == "completed"),
        newest_first_order("start_date"),
        limit,
        "place",
    )
    return latest.select(
        F.col("place").cast("int"), "name", "start_date", "total_sent", "success_rate"
    )


def get_latest_sends(send_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recent send log entries in chronological order."""
    sort_columns = [
        "date_sent",
        "sender_email",
        "recipient_email",
        "status",
        "company_name",
    ]
    latest = (
        send_log.filter(F.col("date_sent").isNotNull())
        .orderBy(*map(F.desc, sort_columns))
        .limit(limit)
    )
    return latest.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("place"),
        *SEND_LOG.columns
    )
