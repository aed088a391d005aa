"""Jobs that build reports and export them as files."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.numbers import status_count_columns
from postwright.functions.text import or_default, format_percent
from postwright.functions.times import (
    as_utc,
    timestamp_literal,
    to_utc_date,
    format_utc_timestamp,
)
from postwright.operators import listings, reports
from postwright.operators.relational import sum_columns
from postwright.session import materialize
from postwright.sources.csv_files import write_csv
from postwright.sources.filesystem import Location
from postwright.sources.store import Store
from postwright.tables import CAMPAIGNS, CONTACT_KEY, LEDGER, Table

_COUNT_COLUMN_TYPES = dict(total_sent="bigint", successful="bigint", failed="bigint")

EMAIL_DETAILS = Table("email_details", LEDGER.types | dict(campaign_name="string"))
DAILY_TRENDS = Table("daily_trends", dict(day="date") | _COUNT_COLUMN_TYPES)
TEMPLATE_PERFORMANCE = Table(
    "template_performance", dict(template="string") | _COUNT_COLUMN_TYPES
)

RECIPIENT_LIST = Table(
    "recipients",
    dict(company_name="string", hr_email="string", sent_timestamp="string"),
)
CAMPAIGN_SUMMARY = Table(
    "campaign_summary",
    dict(
        place="int",
        campaign_name="string",
        started="string",
        total_sent="bigint",
        success_rate="string",
    ),
)
OVERALL_STATISTICS = Table(
    "overall_statistics", dict(total_sent="bigint", success_rate="string")
)


@dataclass(frozen=True)
class CampaignReport:
    """A campaign's stored row, its ledger statistics, and its emails and failures sorted newest first."""

    summary: DataFrame
    stats: DataFrame
    emails: DataFrame
    failures: DataFrame


def campaign_report(store: Store, name: str) -> CampaignReport:
    """Build the full report for one campaign. An unknown name yields empty DataFrames."""
    summary = reports.build_campaign_summary(store.read(CAMPAIGNS), name)
    sends = listings.filter_ledger_by_campaign(store.read(LEDGER), summary, name)
    stats = (
        reports.compute_campaign_stats(sends, summary)
        .filter(F.col("scope") == "campaign")
        .drop("scope")
    )
    emails = listings.rank_emails_by_recency(sends)
    failures = emails.filter(F.col("failed_place").isNotNull())
    return CampaignReport(
        summary, stats, emails.orderBy("place"), failures.orderBy("place")
    )


def export_analytics(store: Store, folder: str) -> dict[str, str]:
    """Export campaigns, email details, daily trends and template performance. Returns the paths by dataset name.

    The export folder is a separate store, so a rerun replaces all four datasets atomically.
    """
    campaigns = store.read(CAMPAIGNS)
    ledger = store.read(LEDGER)
    grouped = ledger.groupBy(
        to_utc_date("sent_date").alias("day"), F.col("template_used").alias("template")
    )
    counts = materialize(grouped.agg(*status_count_columns()))
    sum_exprs = sum_columns(*_COUNT_COLUMN_TYPES)
    datasets = {
        CAMPAIGNS: campaigns.orderBy(*listings.newest_first_order("start_date")),
        EMAIL_DETAILS: listings.get_email_details(ledger, campaigns).orderBy(
            *listings.newest_first_order("sent_date")
        ),
        DAILY_TRENDS: counts.groupBy("day")
        .agg(*sum_exprs)
        .orderBy(F.desc_nulls_last("day")),
        TEMPLATE_PERFORMANCE: counts.dropna(subset="template")
        .groupBy("template")
        .agg(*sum_exprs),
    }
    export_store = Store(store.spark, folder)
    with export_store.transaction():
        for table, df in datasets.items():
            export_store.replace(table, df)
    return {table.name: export_store.paths(table)[0] for table in datasets}


def _publish_report(
    spark: SparkSession,
    folder: str,
    title: str,
    report_time: datetime,
    write_fn: Callable[[str], None],
) -> str:
    """Write a report to a staging path and move it into place once complete. Never overwrites an existing report."""
    path = f"{folder.rstrip('/')}/{quote(title, safe='')}_{as_utc(report_time):%Y%m%d_%H%M%S}"
    target = Location(spark, path)
    if not target.exists():
        staging = target.draft()
        write_fn(str(staging))
        staging.move_to(target)
    return path


def write_recipient_list(
    df: DataFrame, campaign: str, report_time: datetime, folder: str
) -> str:
    """Write names and addresses as CSV with the report time. Nulls and missing columns become empty strings."""
    contact_columns = {
        name: or_default(name, "") if name in df.columns else F.lit("")
        for name in CONTACT_KEY
    }
    recipients = df.withColumns(
        contact_columns
        | {"sent_timestamp": format_utc_timestamp(timestamp_literal(report_time))}
    )
    title = f"campaign_report_{campaign}"
    return _publish_report(
        df.sparkSession,
        folder,
        title,
        report_time,
        lambda path: write_csv(recipients, RECIPIENT_LIST, path),
    )


def export_campaign_report(
    store: Store, name: str, report_time: datetime, folder: str
) -> str:
    """Export one campaign's recipient list as CSV. Returns the report's folder."""
    sends = listings.filter_ledger_by_campaign(
        store.read(LEDGER), store.read(CAMPAIGNS), name
    )
    return write_recipient_list(sends, name, report_time, folder)


def export_summary_report(store: Store, report_time: datetime, folder: str) -> str:
    """Export the latest completed campaigns and the overall statistics as two CSV datasets. Returns their folder."""
    formatted_rate = format_percent(or_default("success_rate", 0.0))
    recent_campaigns = listings.get_recent_campaigns(store.read(CAMPAIGNS)).withColumns(
        {
            "campaign_name": F.col("name"),
            "started": or_default(format_utc_timestamp("start_date"), "Unknown"),
            "total_sent": or_default("total_sent", 0),
            "success_rate": formatted_rate,
        }
    )
    overall_stats = reports.add_success_rate(
        store.read(LEDGER).agg(*status_count_columns())
    ).withColumn("success_rate", formatted_rate)

    def write_datasets(path: str) -> None:
        write_csv(recent_campaigns, CAMPAIGN_SUMMARY, f"{path}/{CAMPAIGN_SUMMARY.name}")
        write_csv(
            overall_stats, OVERALL_STATISTICS, f"{path}/{OVERALL_STATISTICS.name}"
        )

    return _publish_report(
        store.spark, folder, "campaign_summary", report_time, write_datasets
    )
