"""Reconciliation checks across companies, campaigns, the ledger and the send log."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.numbers import count_status
from postwright.functions.text import normalize_text, or_default
from postwright.functions.times import is_on_utc_day, to_utc_date
from postwright.operators.history import filter_initial_emails
from postwright.operators.recording import get_latest_ledger_rows
from postwright.operators.reduction import StagedBatch
from postwright.operators.relational import union_by_name, sum_columns


def check_consistency(
    companies: DataFrame, ledger: DataFrame, today: date
) -> DataFrame:
    """Return one row of counts from both tables, with flags for whether attempt and ledger row counts match."""
    company_counts = companies.agg(
        F.count("*").alias("total_companies"),
        F.count("sent_timestamp").alias("sent_companies"),
        F.count_if(F.col("sent_timestamp").isNull()).alias("pending_companies"),
        F.count_if(is_on_utc_day("sent_timestamp", today)).alias("sent_today"),
        count_status("failed").alias("failed_emails"),
    )
    ledger_counts = ledger.agg(
        F.count("*").alias("tracking_records"),
        F.count_if(is_on_utc_day("sent_date", today)).alias("tracking_today"),
    )
    combined = union_by_name(company_counts, ledger_counts)
    return combined.agg(*sum_columns(*combined.columns)).withColumns(
        {
            "companies_tracking_match": F.col("sent_companies")
            == F.col("tracking_records"),
            "today_match": F.col("sent_today") == F.col("tracking_today"),
        }
    )


def _select_company_state(companies: DataFrame) -> DataFrame:
    return companies.select(
        F.col("id").alias("company_id"),
        F.col("status").alias("company_status"),
        F.col("sent_timestamp").alias("company_time"),
        F.lit(True).alias("known"),
    )


def _comparison_columns() -> list[Column | str]:
    latest = (
        F.col("latest.status").alias("ledger_status"),
        F.col("latest.sent_date").alias("ledger_time"),
    )
    return [
        "company_id",
        "company_status",
        "company_time",
        *latest,
        or_default("ledger_rows", 0).alias("ledger_rows"),
    ]


def _mismatch_reason() -> Column:
    """Return the reason a company differs from its `latest` ledger row, or null if they match."""
    is_queued = F.col("company_time").isNull()
    is_unrecorded = F.col("latest").isNull()
    return (
        F.when(F.col("known").isNull(), "unknown_company")
        .when(is_unrecorded, F.when(~is_queued, "missing_in_ledger"))
        .when(is_queued, "still_queued")
        .when(
            ~F.col("company_status").eqNullSafe(F.col("latest.status")),
            "status_differs",
        )
        .when(
            ~F.col("company_time").eqNullSafe(F.col("latest.sent_date")), "time_differs"
        )
    )


def reconcile_rows(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare status and timestamp for each company id that has a send attempt in either table."""
    return (
        _select_company_state(companies)
        .join(get_latest_ledger_rows(ledger, "status"), "company_id", "full")
        .filter(F.col("company_time").isNotNull() | F.col("latest").isNotNull())
        .select(
            *_comparison_columns(),
            or_default(_mismatch_reason(), "match").alias("verdict")
        )
    )


def reconcile_batch(
    companies: DataFrame, ledger: DataFrame, batch: StagedBatch
) -> DataFrame:
    """Like `reconcile_rows`, but read and compare only the batch's `company_id` values, which must be unique.

    Recording updates all of a company's ledger rows, so all are compared: `ledger_mismatches` counts those that
    differ from the company in timestamp or status. If only earlier rows differ, the verdict is 'history_differs'.
    A queued company with no ledger row is a match.
    """
    batch_ids = batch.rows.select("company_id").dropna()
    states = batch_ids.join(
        _select_company_state(batch.narrow(companies, "id")), "company_id", "left"
    )
    # Inner join plus union keeps companies with no ledger rows, without the ledger shuffle an outer join would need.
    combined = union_by_name(
        batch.narrow(ledger, "company_id").join(states, "company_id"), states
    )
    is_recorded = F.col("id").isNotNull()
    is_match = F.col("status").eqNullSafe(F.col("company_status")) & F.col(
        "sent_date"
    ).eqNullSafe(F.col("company_time"))
    compared = combined.groupBy(F.struct(*states.columns).alias("company")).agg(
        F.max(F.when(is_recorded, F.struct("sent_date", "id", "status"))).alias(
            "latest"
        ),
        F.count_if(is_recorded).alias("ledger_rows"),
        F.count_if(is_recorded & ~is_match).alias("ledger_mismatches"),
    )
    verdict = F.coalesce(
        _mismatch_reason(),
        F.when(F.col("ledger_mismatches") > 0, "history_differs").otherwise("match"),
    )
    return compared.select("company.*", "*").select(
        *_comparison_columns(), "ledger_mismatches", verdict.alias("verdict")
    )


def reconcile_send_log(send_log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the addresses and days where the log and ledger differ, excluding follow-ups, which are never logged."""

    def normalize_source(
        df: DataFrame, address_col: str, timestamp_col: str, is_log: bool
    ) -> DataFrame:
        return df.filter(
            F.col(address_col).isNotNull() & F.col(timestamp_col).isNotNull()
        ).select(
            normalize_text(address_col).alias("address"),
            to_utc_date(timestamp_col).alias("day"),
            (F.col("status") == "failed").alias("failed"),
            F.lit(is_log).alias("is_log"),
        )

    in_log = F.col("is_log")
    is_failed = F.col("failed")
    combined = union_by_name(
        normalize_source(send_log, "recipient_email", "date_sent", True),
        normalize_source(filter_initial_emails(ledger), "hr_email", "sent_date", False),
    )
    counts = combined.groupBy("address", "day").agg(
        F.count_if(in_log).alias("log_rows"),
        F.count_if(~in_log).alias("ledger_rows"),
        F.count_if(in_log & is_failed).alias("log_failed"),
        F.count_if(~in_log & is_failed).alias("ledger_failed"),
    )
    finding = (
        F.when(F.col("ledger_rows") == 0, "only_in_log")
        .when(F.col("log_rows") == 0, "only_in_ledger")
        .when(F.col("log_rows") != F.col("ledger_rows"), "count_differs")
        .when(F.col("log_failed") != F.col("ledger_failed"), "status_differs")
    )
    return counts.withColumn("finding", finding).filter(F.col("finding").isNotNull())


def compute_campaign_totals_drift(campaigns: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compare each completed campaign's stored totals with the ledger, and count sends after its end date."""
    stored_totals = campaigns.filter(F.col("status") == "completed").select(
        F.col("id").alias("campaign_id"),
        "end_date",
        F.col("total_sent").alias("stored_sent"),
        F.col("total_failed").alias("stored_failed"),
    )
    # Group by a struct instead of the join key so that Spark can still split a large campaign's skewed partition.
    group_key = F.struct("campaign_id", "stored_sent", "stored_failed").alias("claim")
    sends = ledger.select("campaign_id", "status", "sent_date").join(
        stored_totals, "campaign_id"
    )
    counts = (
        union_by_name(sends, stored_totals)
        .groupBy(group_key)
        .agg(
            count_status("sent").alias("ledger_sent"),
            count_status("failed").alias("ledger_failed"),
            F.count_if(F.col("sent_date") > F.col("end_date")).alias("rows_after_end"),
        )
        .select("claim.*", "ledger_sent", "ledger_failed", "rows_after_end")
    )
    totals_match = (F.col("stored_sent") == F.col("ledger_sent")) & (
        F.col("stored_failed") == F.col("ledger_failed")
    )
    return counts.withColumn("agrees", or_default(totals_match, False))


def join_company_ledger_counts(
    companies: DataFrame, ledger: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Join each company's timestamp, status and error to its total and failed ledger row counts and `extra_aggs`."""
    counts = ledger.groupBy(F.col("company_id").alias("id")).agg(
        F.count("*").alias("ledger_rows"),
        count_status("failed").alias("ledger_failed"),
        *extra_aggs
    )
    states = companies.select("id", "sent_timestamp", "status", "error_message")
    return states.join(counts, "id", "left").fillna(0, ["ledger_rows", "ledger_failed"])
