"""Recipient history checks against the ledger: repeat contacts, queue validation and due follow-ups."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import is_valid_address
from postwright.functions.numbers import floor_div
from postwright.functions.text import normalize_text
from postwright.functions.times import (
    DAY,
    timestamp_literal,
    micros_between,
    seconds_between,
)
from postwright.operators.ordering import asof_join
from postwright.operators.planning import queued
from postwright.operators.recording import get_latest_ledger_rows
from postwright.operators.relational import skew_safe_join, union_by_name
from postwright.tables import CONTACT_KEY


def filter_initial_emails(ledger: DataFrame) -> DataFrame:
    """Return the ledger rows that are not marked as follow-ups."""
    return ledger.filter(~F.col("is_followup").eqNullSafe(True))


def find_repeat_contacts(ledger: DataFrame, companies: DataFrame) -> DataFrame:
    """Return addresses that received multiple initial emails, or received one and are queued for another."""
    address = normalize_text("hr_email").alias("address")
    sent_stats = (
        filter_initial_emails(ledger)
        .filter(F.col("status") == "sent")
        .groupBy(address)
        .agg(
            F.count("*").alias("first_mails"),
            F.count_distinct("campaign_id").alias("campaign_count"),
            F.min("sent_date").alias("first_sent"),
            F.max("sent_date").alias("last_sent"),
        )
    )
    queued_counts = (
        queued(companies).groupBy(address).agg(F.count("*").alias("still_queued"))
    )
    joined = sent_stats.join(queued_counts, "address", "left").fillna(
        0, ["still_queued"]
    )
    return joined.filter(
        (F.col("address") != "") & (F.col("first_mails") + F.col("still_queued") > 1)
    )


def validate_queue(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Validate each queued company's normalized address before it counts against the daily limit.

    `verdict` is the first match among 'invalid_address', 'already_reached' (the ledger has a successful send to it),
    'only_failed', 'repeated_in_queue' (an earlier queued company has the same address) and 'ok'.
    """
    address = normalize_text("hr_email").alias("address")
    queue = queued(companies).select(
        F.col("id").alias("company_id"), *CONTACT_KEY, address
    )
    address_history = (
        union_by_name(ledger.select(address, "status"), queue)
        .groupBy("address")
        .agg(
            F.bool_or(F.col("status") == "sent").alias("reached"),
            F.bool_or(F.col("status") == "failed").alias("failed"),
            F.min("company_id").alias("first_queued"),
        )
    )
    verdict = (
        F.when(~is_valid_address(F.col("address")), "invalid_address")
        .when(F.col("reached"), "already_reached")
        .when(F.col("failed"), "only_failed")
        .when(F.col("company_id") > F.col("first_queued"), "repeated_in_queue")
        .otherwise("ok")
    )
    return skew_safe_join(queue, address_history, "address", "inner").select(
        "company_id", *CONTACT_KEY, verdict.alias("verdict")
    )


def compute_followup_delays(ledger: DataFrame) -> DataFrame:
    """Join each follow-up to the company's last successful initial email before it and compute the delay."""
    initial_emails = (
        filter_initial_emails(ledger)
        .filter(F.col("status") == "sent")
        .select(
            "company_id", "sent_date", F.struct("id", "sent_date").alias("original")
        )
    )
    followups = ledger.filter("is_followup").select("id", "company_id", "sent_date")
    return asof_join(
        followups, initial_emails, "company_id", "sent_date", "id", "original"
    ).select(
        *followups.columns,
        F.col("original.id").alias("original_id"),
        seconds_between("original.sent_date", "sent_date").alias("delay_seconds"),
    )


def find_due_followups(
    ledger: DataFrame, as_of: datetime, wait_days: int = 7
) -> DataFrame:
    """Return companies whose latest ledger row is a successful initial email at least `wait_days` days old."""
    detail_columns = ["campaign_id", *CONTACT_KEY]
    latest = get_latest_ledger_rows(
        ledger, "status", "is_followup", *detail_columns
    ).select("company_id", "latest.*")
    days_waited = floor_div(micros_between("sent_date", timestamp_literal(as_of)), DAY)
    return (
        filter_initial_emails(latest)
        .filter((F.col("status") == "sent") & (days_waited >= wait_days))
        .select(
            "company_id",
            F.col("id").alias("original_id"),
            *detail_columns,
            "sent_date",
            days_waited.alias("days_waited"),
        )
    )
