"""Reporting metrics for companies, campaigns, templates and industries.

The ledger is always aggregated before it is joined, so a very large campaign or company cannot skew the join.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.industries import industry_group
from postwright.functions.numbers import (
    count_status,
    status_count_columns,
    percent,
    truncating_div,
)
from postwright.functions.text import or_default
from postwright.functions.times import (
    SECOND,
    timestamp_literal,
    micros_between,
    utc_midnight,
    is_on_utc_day,
    to_utc_date,
)
from postwright.operators.relational import (
    add_scope,
    skew_safe_join,
    aggregate_overall,
    union_by_name,
    sum_columns,
)


def add_success_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn("success_rate", percent("successful", "total_sent"))


def build_dashboard(companies: DataFrame, today: date, days: int = 10) -> DataFrame:
    """Return daily attempts for the last `days` days, oldest first, with overall totals. Uses one pass and no join."""
    report_dates = [today - timedelta(days=offset) for offset in reversed(range(days))]
    series = [
        F.struct(
            F.lit(day).alias("day"), F.count_if(F.col("day") == day).alias("attempts")
        )
        for day in report_dates
    ]
    totals = companies.select(to_utc_date("sent_timestamp").alias("day")).agg(
        F.array(*series).alias("series"),
        F.count("day").alias("total_attempted"),
        F.count_if(F.col("day").isNull()).alias("total_pending"),
        F.count_if(F.col("day") == today).alias("attempted_today"),
    )
    return totals.select(
        F.inline("series"), "total_attempted", "total_pending", "attempted_today"
    )


def build_sent_summary(companies: DataFrame, today: date) -> DataFrame:
    """Return the total and today's success counts, the failure count and the timestamp of the latest success."""
    is_sent = F.col("status") == "sent"
    return companies.agg(
        F.count_if(is_sent).alias("total_sent"),
        F.count_if(is_sent & is_on_utc_day("sent_timestamp", today)).alias(
            "sent_today"
        ),
        count_status("failed").alias("failed_count"),
        F.max(F.when(is_sent, F.col("sent_timestamp"))).alias("last_sent"),
    )


def count_sends_by_day(ledger: DataFrame) -> DataFrame:
    """Count sends per UTC day, newest first. Sends with a null date are grouped together and sorted last."""
    daily_counts = ledger.groupBy(to_utc_date("sent_date").alias("day")).agg(
        *status_count_columns()
    )
    return daily_counts.orderBy(F.col("day").desc_nulls_last())


def compute_daily_trends(ledger: DataFrame, today: date, days: int = 30) -> DataFrame:
    """Return daily send counts and success rates since `days` days ago, newest first."""
    return add_success_rate(
        count_sends_by_day(
            ledger.filter(
                F.col("sent_date") >= utc_midnight(today - timedelta(days=days))
            )
        )
    )


def count_sends_by_template(ledger: DataFrame) -> DataFrame:
    with_template = ledger.filter(F.col("template_used").isNotNull())
    return with_template.groupBy(F.col("template_used").alias("template")).agg(
        *status_count_columns()
    )


def compute_template_performance(ledger: DataFrame) -> DataFrame:
    """Return send counts and success rate per template, highest volume first."""
    return add_success_rate(count_sends_by_template(ledger)).orderBy(
        F.desc("total_sent"), "template"
    )


def compute_campaign_stats(ledger: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return ledger metrics per campaign, plus a grand total that includes sends without a campaign."""
    counts = {
        "total_sent": F.count("*"),
        "total_successful": count_status("sent"),
        "total_failed": count_status("failed"),
        "total_followups": F.count_if("is_followup"),
    }
    campaign_counts = ledger.groupBy(F.col("campaign_id").alias("id")).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    campaign_names = campaigns.select(
        "id", F.col("name").alias("campaign_name"), F.lit(1).alias("total_campaigns")
    )
    stats = union_by_name(
        add_scope(
            skew_safe_join(campaign_names, campaign_counts, "id").fillna(
                0, list(counts)
            ),
            "campaign",
        ),
        aggregate_overall(
            union_by_name(campaign_counts, campaign_names),
            "campaign_name",
            *sum_columns(*counts, "total_campaigns"),
        ),
    )
    success_rate = percent("total_successful", "total_sent").alias("success_rate")
    return stats.select(
        "scope", "campaign_name", *counts, success_rate, "total_campaigns"
    )


def build_campaign_summary(campaigns: DataFrame, name: str | None = None) -> DataFrame:
    """Return the named campaign's stored row, or a summary of all campaigns with an unweighted mean success rate."""
    if name is not None:
        return campaigns.filter(F.col("name") == name)
    return campaigns.agg(
        F.lit("All Campaigns").alias("name"),
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        *(
            F.sum(column).alias(column)
            for column in ("total_companies", "total_sent", "total_failed")
        ),
        F.avg("success_rate").alias("success_rate"),
    )


def compute_campaign_progress(
    campaigns: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each campaign's progress and the estimated seconds remaining at its average send rate."""
    campaign_targets = campaigns.select(
        F.col("id").alias("campaign_id"),
        "name",
        or_default("total_companies", 0).alias("total"),
        truncating_div(
            micros_between("start_date", timestamp_literal(as_of)), SECOND
        ).alias("elapsed_seconds"),
    )
    send_counts = ledger.groupBy("campaign_id").agg(F.count("*").alias("done"))
    done, total = F.col("done"), F.col("total")
    remaining_seconds = truncating_div(
        F.col("elapsed_seconds").cast("decimal(17)") * (total - done), done
    )
    return (
        campaign_targets.join(send_counts, "campaign_id", "left")
        .fillna(0, ["done"])
        .select(
            "campaign_id",
            "name",
            "done",
            "total",
            percent(done, total, if_empty=None).alias("percent_done"),
            "elapsed_seconds",
            F.when((done != 0) & (total != 0), remaining_seconds).alias(
                "remaining_seconds"
            ),
        )
    )


def compute_daily_metrics(ledger: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return successes, failures, bounce rate and mean seconds between sends per campaign and day."""
    row_count = F.count("*")
    failed_count = count_status("failed")
    span_seconds = micros_between(F.min("sent_date"), F.max("sent_date")) / SECOND
    return (
        ledger.filter(F.col("sent_date").isNotNull())
        .groupBy("campaign_id", to_utc_date("sent_date").alias("metric_date"))
        .agg(
            count_status("sent").alias("emails_sent"),
            failed_count.alias("emails_failed"),
            percent(failed_count, row_count).alias("bounce_rate"),
            or_default(F.try_divide(span_seconds, row_count - 1), 0.0).alias(
                "avg_send_time"
            ),
        )
        .join(campaigns.select(F.col("id").alias("campaign_id")), "campaign_id")
    )


def add_cumulative_sent(metrics: DataFrame) -> DataFrame:
    """Add a running total of successful sends per campaign. Each window partition has only one row per day."""
    campaign_window = Window.partitionBy("campaign_id").orderBy("metric_date")
    return metrics.withColumn(
        "sent_to_date", F.sum("emails_sent").over(campaign_window)
    )


def count_campaign_sends_by_window(
    ledger: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Count sends per campaign id and UTC-aligned sliding window. Supports streaming."""
    with_campaign = ledger.filter(F.col("campaign_id").isNotNull())
    windows = with_campaign.groupBy(
        "campaign_id", F.window("sent_date", window_duration, slide_duration)
    )
    return (
        windows.agg(*status_count_columns())
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )


def _rollup_scope() -> Column:
    return F.element_at(
        F.lit(["template", "industry", "all"]), F.bit_count(F.grouping_id()) + 1
    )


def compute_industry_performance(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Return template performance within each industry group, with a subtotal per group and a grand total."""
    measures = ("total_sent", "successful", "failed")
    per_company = ledger.groupBy(
        "company_id", or_default("template_used", "").alias("template")
    ).agg(*status_count_columns())
    industry_groups = companies.select(
        F.col("id").alias("company_id"), industry_group().alias("industry_group")
    )
    companies_reached = F.count_distinct(
        F.when(F.col("successful") > 0, F.col("company_id"))
    )
    totals = (
        per_company.join(industry_groups, "company_id")
        .rollup("industry_group", "template")
        .agg(
            _rollup_scope().alias("scope"),
            *sum_columns(*measures),
            companies_reached.alias("companies_reached"),
        )
    )
    labelled = totals.fillna("", ["industry_group", "template"])
    return add_success_rate(
        labelled.select(
            "scope", "industry_group", "template", *measures, "companies_reached"
        )
    )
