"""Detect and repair inconsistencies between companies and the ledger.

The ledger is cleaned first and then treated as the source of truth, except where a company has a later
attempt. Afterwards `reconcile_rows` reports only matches, and the repair is idempotent.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.text import normalize_text, or_default
from postwright.functions.times import timestamp_literal, seconds_between
from postwright.operators.recording import (
    attempts_to_sends,
    get_latest_ledger_rows,
    normalized_contact_key,
    build_new_ledger_rows,
)
from postwright.operators.relational import skew_safe_join, next_id, union_by_name
from postwright.session import write_scratch_table
from postwright.tables import COMPANIES, LEDGER

# Maps each fault type to a description of its repair.
REPAIR_ACTIONS = {
    "odd_status": "status rewritten in its standard spelling, or as unknown",
    "unknown_status": "moved to quarantine",
    "unknown_campaign": "campaign cleared",
    "lost_link": "linked to the company of the same name and address",
    "orphan": "moved to quarantine",
    "double_record": "moved to quarantine",
    "undated": "dated by the company's attempt, or else by the repair",
    "behind_ledger": "took the time and result of its latest ledger row",
    "contradicts_ledger": "took the result of its latest ledger row",
    "status_without_attempt": "status reset to pending",
    "unrecorded_attempt": "row added from the company's attempt",
}

# Canonical statuses and their case-insensitive aliases.
STATUS_ALIASES = {
    "sent": ("sent", "success"),
    "failed": ("failed", "bounced"),
    "unknown": ("unknown",),
}

# The two tables are timestamped sequentially, so timestamps within this window belong to the same send.
DUPLICATE_SEND_WINDOW_SECONDS = 60

# Ledger rows that match on these columns are duplicates of the same send.
_SEND_DEDUP_COLUMNS = (
    "company_id",
    "campaign_id",
    "template_used",
    "sent_date",
    "status",
    "is_followup",
)


@dataclass(frozen=True)
class RepairResult:
    """The repaired ledger, its quarantined rows, the updated companies and one log row per fixed fault."""

    ledger: DataFrame
    quarantined: DataFrame
    companies: DataFrame
    fixes: DataFrame


def _normalize_status() -> Column:
    """Map the status to its canonical value. Unrecognized values become null rather than being guessed."""
    return F.coalesce(
        *(
            F.when(normalize_text("status").isin(*aliases), status)
            for status, aliases in STATUS_ALIASES.items()
        )
    )


def _build_fault_array(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, fault) for fault, condition in conditions.items()))
    )


def _find_orphaned_rows(
    ledger: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    return ledger.join(
        parent.select(F.col("id").alias(foreign_key)), foreign_key, "left_anti"
    )


def _find_broken_references(
    ledger: DataFrame, companies: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Return the ids of ledger rows with no matching company (`stray`) or an unknown campaign (`misfiled`).

    For rows with no matching company, `owner` is the lowest company id with the same name and address, if any.
    """
    company_lookup = companies.groupBy(normalized_contact_key()).agg(
        F.min("id").alias("owner")
    )
    company_orphans = _find_orphaned_rows(ledger, "company_id", companies).select(
        "id", normalized_contact_key(), F.lit(True).alias("stray")
    )
    with_campaign = ledger.filter(F.col("campaign_id").isNotNull())
    campaign_orphans = _find_orphaned_rows(
        with_campaign, "campaign_id", campaigns
    ).select("id", F.lit(True).alias("misfiled"))
    return (
        skew_safe_join(company_orphans, company_lookup, "contact")
        .drop("contact")
        .join(campaign_orphans, "id", "full")
    )


def _correct_ledger_rows(ledger: DataFrame, broken_references: DataFrame) -> DataFrame:
    """Normalize the status and fix the foreign keys of every ledger row, listing the issues found in `faults`."""
    faults = _build_fault_array(
        odd_status=~F.col("status").eqNullSafe(_normalize_status()),
        unknown_campaign=F.col("misfiled"),
        lost_link=F.col("owner").isNotNull(),
    )
    return ledger.join(broken_references, "id", "left").withColumns(
        {
            "faults": faults,
            "old_status": F.col("status"),
            "status": _normalize_status(),
            "company_id": F.when(F.col("stray"), F.col("owner")).otherwise(
                F.col("company_id")
            ),
            "campaign_id": F.when(F.col("misfiled").isNull(), F.col("campaign_id")),
        }
    )


def _find_rows_to_quarantine(corrected: DataFrame) -> DataFrame:
    """Return the rows to quarantine with their `fault`: orphans, unrecognized statuses and duplicate sends."""
    dated = corrected.filter(F.col("sent_date").isNotNull())
    send_counts = dated.groupBy(*_SEND_DEDUP_COLUMNS).agg(
        F.min("id").alias("original"), F.count("*").alias("records")
    )
    fault = (
        F.when(F.col("company_id").isNull(), "orphan")
        .when(F.col("status").isNull(), "unknown_status")
        .when(F.col("id") > F.col("original"), "double_record")
    )
    joined = skew_safe_join(
        corrected, send_counts.filter(F.col("records") > 1), _SEND_DEDUP_COLUMNS
    )
    return joined.select("id", fault.alias("fault"), "old_status").dropna(
        subset="fault"
    )


def _find_company_faults(
    companies: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the companies that need a fix or trigger one in the ledger, with corrected values and `faults`."""
    latest = get_latest_ledger_rows(
        ledger, "status", "error_message"
    ).withColumnRenamed("company_id", "id")
    company_time = F.col("sent_timestamp")
    status = F.col("status")
    is_recorded = F.col("latest").isNotNull()
    ledger_time = F.coalesce("latest.sent_date", company_time, timestamp_literal(as_of))
    is_ledger_current = is_recorded & or_default(
        seconds_between(ledger_time, company_time) < DUPLICATE_SEND_WINDOW_SECONDS, True
    )
    has_unrecorded_attempt = company_time.isNotNull() & ~is_ledger_current
    normalized_status = or_default(_normalize_status(), "unknown")
    faults = _build_fault_array(
        behind_ledger=is_ledger_current & ~company_time.eqNullSafe(ledger_time),
        contradicts_ledger=is_ledger_current
        & (company_time == ledger_time)
        & ~status.eqNullSafe(F.col("latest.status")),
        odd_status=has_unrecorded_attempt & ~status.eqNullSafe(normalized_status),
        status_without_attempt=company_time.isNull()
        & ~is_recorded
        & ~status.eqNullSafe("pending"),
    )
    corrected = companies.join(latest, "id", "left").withColumns(
        {
            "faults": faults,
            "old_status": F.col("status"),
            "unrecorded": has_unrecorded_attempt,
            "undated_row": F.when(
                F.col("latest.sent_date").isNull(), F.col("latest.id")
            ),
            "sent_timestamp": F.when(is_ledger_current, ledger_time).otherwise(
                company_time
            ),
            "status": F.when(is_ledger_current, F.col("latest.status"))
            .when(has_unrecorded_attempt, normalized_status)
            .otherwise("pending"),
            "error_message": F.when(
                is_ledger_current, F.col("latest.error_message")
            ).otherwise(F.col("error_message")),
        }
    )
    return corrected.filter(
        (F.size("faults") > 0) | F.col("unrecorded") | F.col("undated_row").isNotNull()
    )


def _build_repair_log(df: DataFrame, table_name: str, fault: Column) -> DataFrame:
    optional_columns = ["old_status"] if "old_status" in df.columns else []
    return df.select(
        F.lit(table_name).alias("table_name"),
        "id",
        fault.alias("fault"),
        *optional_columns
    )


def compute_repairs(
    companies: DataFrame, ledger: DataFrame, campaigns: DataFrame, as_of: datetime
) -> RepairResult:
    """Compute all fixes in `REPAIR_ACTIONS`. Rows removed from the ledger are quarantined with their original values.

    Each check reads only the columns it needs and materializes only the faulty rows. These are joined back to the
    full ledger by id, which needs no shuffle as long as they are small enough to broadcast.
    """
    corrected = _correct_ledger_rows(
        ledger,
        write_scratch_table(_find_broken_references(ledger, companies, campaigns)),
    )
    to_quarantine = write_scratch_table(_find_rows_to_quarantine(corrected))
    valid_rows = corrected.join(to_quarantine, "id", "left_anti")

    affected_companies = write_scratch_table(
        _find_company_faults(companies, valid_rows, as_of)
    )
    date_fixes = affected_companies.select(
        F.col("undated_row").alias("id"), "sent_timestamp"
    ).dropna()
    backfilled = valid_rows.join(date_fixes, "id", "left").withColumn(
        "sent_date", F.coalesce("sent_date", "sent_timestamp")
    )
    new_rows = build_new_ledger_rows(
        attempts_to_sends(affected_companies.filter("unrecorded")),
        ["company_id"],
        next_id(ledger),
    )

    fixes = union_by_name(
        _build_repair_log(valid_rows, LEDGER.name, F.explode("faults")),
        _build_repair_log(to_quarantine, LEDGER.name, F.col("fault")),
        _build_repair_log(date_fixes, LEDGER.name, F.lit("undated")),
        _build_repair_log(new_rows, LEDGER.name, F.lit("unrecorded_attempt")),
        _build_repair_log(affected_companies, COMPANIES.name, F.explode("faults")),
    )
    action = F.coalesce(
        *(
            F.when(F.col("fault") == fault, description)
            for fault, description in REPAIR_ACTIONS.items()
        )
    )
    return RepairResult(
        ledger=union_by_name(LEDGER.project(backfilled), LEDGER.project(new_rows)),
        quarantined=ledger.join(to_quarantine, "id"),
        companies=COMPANIES.project(affected_companies.filter(F.size("faults") > 0)),
        fixes=fixes.withColumn("action", action),
    )
