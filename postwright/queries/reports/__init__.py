"""Queries for dashboards, listings and exports."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.numbers import status_count_columns
from postwright.functions.text import or_default
from postwright.operators import listings, reports
from postwright.operators.relational import union_by_name
from postwright.plans import exports, recent
from postwright.queries.snapshot import (
    AS_OF,
    TODAY,
    read,
    read_tables,
    create_scratch_store,
)
from postwright.session import new_scratch_path
from postwright.sources.csv_files import read_csv
from postwright.sources.store import Store
from postwright.tables import CAMPAIGNS, COMPANIES, LEDGER, SEND_LOG


def daily_trends(
    spark: SparkSession, folder: str, today: date = TODAY, days: int = 30
) -> DataFrame:
    """Return daily send counts and success rates over the last `days` days, newest first."""
    return reports.compute_daily_trends(
        read(spark, folder, LEDGER, first_day=today - timedelta(days=days)), today, days
    )


def template_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare templates by send volume and success rate."""
    return reports.compute_template_performance(read(spark, folder, LEDGER))


def industry_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare templates within each industry group, with subtotals and a grand total."""
    return reports.compute_industry_performance(
        *read_tables(spark, folder, LEDGER, COMPANIES)
    )


def dashboard_snapshot(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return attempted and remaining totals, plus daily attempt counts for the last ten days."""
    return reports.build_dashboard(read(spark, folder, COMPANIES), today)


def sent_summary(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Summarize the contact list: total successes, today's successes, failures and the latest success."""
    return reports.build_sent_summary(read(spark, folder, COMPANIES), today)


def attempted_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return every attempted company, including failures, numbered newest first."""
    return listings.build_attempted_report(read(spark, folder, COMPANIES))


def sent_report(
    spark: SparkSession, folder: str, day: date | None = TODAY
) -> DataFrame:
    """Return companies emailed successfully on `day` (any day if None), newest first."""
    return listings.build_sent_report(read(spark, folder, COMPANIES), day)


def latest_email_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 1,000 emails across all campaigns."""
    return recent.latest_emails(create_scratch_store(spark, folder, LEDGER, CAMPAIGNS))


def latest_failed_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 500 failed emails across all campaigns, with their errors."""
    return recent.latest_failures(
        create_scratch_store(spark, folder, LEDGER, CAMPAIGNS)
    )


def latest_sends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 20 send log records, oldest first."""
    return listings.get_latest_sends(read(spark, folder, SEND_LOG))


def campaign_detail_report(
    spark: SparkSession, folder: str, name: str = "default"
) -> DataFrame:
    """Return all emails in a campaign, newest first, with a separate row number for failures."""
    return exports.campaign_report(
        create_scratch_store(spark, folder, CAMPAIGNS, LEDGER), name
    ).emails


def export_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Export the four analytics datasets and return their metrics, read back from the output files."""
    export_store = Store(spark, new_scratch_path(spark, "export"))
    exports.export_analytics(
        create_scratch_store(spark, folder, CAMPAIGNS, LEDGER), export_store.root
    )
    export_store.refresh()
    metrics_by_table = {
        CAMPAIGNS: export_store.read(CAMPAIGNS).withColumnsRenamed(
            {"name": "label", "total_failed": "failed"}
        ),
        exports.EMAIL_DETAILS: (
            export_store.read(exports.EMAIL_DETAILS)
            .groupBy(F.col("campaign_name").alias("label"))
            .agg(*status_count_columns())
        ),
        exports.DAILY_TRENDS: (
            export_store.read(exports.DAILY_TRENDS).withColumn(
                "label", or_default(F.col("day").cast("string"), "unknown")
            )
        ),
        exports.TEMPLATE_PERFORMANCE: export_store.read(
            exports.TEMPLATE_PERFORMANCE
        ).withColumnRenamed("template", "label"),
    }
    metrics_df = union_by_name(
        *(
            df.withColumn("dataset", F.lit(table.name))
            for table, df in metrics_by_table.items()
        )
    )
    return metrics_df.select("dataset", "label", "total_sent", "successful", "failed")


def export_campaign_report(
    spark: SparkSession,
    folder: str,
    name: str = "default",
    report_time: datetime = AS_OF,
) -> DataFrame:
    """Export a campaign's recipient list to CSV and read it back."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, LEDGER)
    report_path = exports.export_campaign_report(
        store, name, report_time, new_scratch_path(spark, "reports")
    )
    return read_csv(spark, exports.RECIPIENT_LIST, report_path)


def export_summary_report(
    spark: SparkSession, folder: str, report_time: datetime = AS_OF
) -> DataFrame:
    """Export the summary report to CSV and read back its 'recent' campaigns and 'overall' statistics."""
    store = create_scratch_store(spark, folder, CAMPAIGNS, LEDGER)
    report_path = exports.export_summary_report(
        store, report_time, new_scratch_path(spark, "reports")
    )
    recent_df, overall_df = (
        read_csv(spark, table, f"{report_path}/{table.name}").select(
            F.lit(section).alias("section"), "*"
        )
        for section, table in (
            ("recent", exports.CAMPAIGN_SUMMARY),
            ("overall", exports.OVERALL_STATISTICS),
        )
    )
    return union_by_name(recent_df, overall_df.withColumn("place", F.lit(1)))
