"""Apply send outcomes and manual status updates to companies, the ledger and the send log.

Functions return only the rows to upsert or append, with the target table's full schema, so that an
update writes only the changed rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.text import normalize_text, or_default
from postwright.functions.times import as_utc, timestamp_literal, is_on_utc_day
from postwright.operators.ordering import SortOrder, number_rows, running_totals
from postwright.operators.reduction import StagedBatch, apply_bloom_filter
from postwright.operators.relational import replicate_rows, skew_safe_join
from postwright.tables import COMPANIES, COMPANY_DEFAULTS, CONTACT_KEY, LEDGER

OUTCOME_ORDER = ("ts", "message_id")


def filter_recordable_outcomes(outcomes: DataFrame) -> DataFrame:
    """Filter out quota errors. They are unrelated to the company, which stays queued."""
    return outcomes.filter(~F.col("exhausted"))


def _select_contact_details(companies: DataFrame) -> DataFrame:
    return companies.select(F.col("id").alias("company_id"), *CONTACT_KEY)


def join_contact_details(outcomes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the company name and address to each outcome, dropping outcomes with no matching company."""
    return outcomes.join(_select_contact_details(companies), "company_id")


def find_unmatched_outcomes(outcomes: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct outcomes that cannot be recorded because they have no matching company."""
    return (
        filter_recordable_outcomes(outcomes)
        .join(_select_contact_details(companies), "company_id", "left_anti")
        .distinct()
    )


def _outcome_to_send_columns() -> list[Column]:
    """Map outcome columns to ledger columns. A success has a null error, which clears any previous one."""
    success = F.col("success")
    return [
        F.col("ts").alias("sent_date"),
        F.when(success, "sent").otherwise("failed").alias("status"),
        F.when(~success, F.col("error")).alias("error_message"),
    ]


def get_latest_results(outcomes: DataFrame) -> DataFrame:
    """Return each company's latest recordable result and the sort key of its first outcome. Supports streaming."""
    latest = F.max(
        F.struct(*OUTCOME_ORDER, F.struct(*_outcome_to_send_columns()).alias("send"))
    ).alias("last")
    per_company = (
        filter_recordable_outcomes(outcomes)
        .filter(F.col("company_id").isNotNull())
        .groupBy("company_id")
    )
    results = per_company.agg(
        latest, F.min(F.struct(*OUTCOME_ORDER)).alias("first_outcome")
    )
    return results.select("company_id", "last.send.*", "first_outcome")


def apply_results_to_companies(companies: DataFrame, results: DataFrame) -> DataFrame:
    """Return the companies in `results` with their new timestamp, status and error, plus `previous_attempt`."""
    updates = results.select(
        F.col("company_id").alias("id"),
        F.col("sent_date").alias("sent_timestamp"),
        "status",
        "error_message",
    )
    existing = companies.drop("status", "error_message").withColumnRenamed(
        "sent_timestamp", "previous_attempt"
    )
    return existing.join(updates, "id").select(*COMPANIES.columns, "previous_attempt")


def attempts_to_sends(companies: DataFrame) -> DataFrame:
    """Map each attempted company's latest attempt to ledger columns."""
    return companies.filter(F.col("sent_timestamp").isNotNull()).select(
        F.col("id").alias("company_id"),
        *CONTACT_KEY,
        F.col("sent_timestamp").alias("sent_date"),
        "status",
        "error_message",
    )


def _add_ledger_defaults(sends: DataFrame) -> DataFrame:
    """Add missing ledger columns, defaulting `is_followup` to false and the rest, such as the campaign, to null."""
    defaults = {
        name: F.lit(None).cast(dtype) for name, dtype in LEDGER.types.items()
    } | {"is_followup": F.lit(False)}
    return sends.withColumns(
        {name: value for name, value in defaults.items() if name not in sends.columns}
    )


def build_new_ledger_rows(
    sends: DataFrame, order: SortOrder, first_id: int, max_rows: int | None = None
) -> DataFrame:
    """Convert sends to ledger rows to append, assigning consecutive ids in the given order."""
    return _add_ledger_defaults(number_rows(sends, order, "id", first_id, max_rows))


def apply_sends_to_ledger(ledger: DataFrame, sends: DataFrame) -> DataFrame:
    """Return all ledger rows of the companies in `sends`, updated with the send's contact, timestamp and result."""
    existing = ledger.select(
        "id", "campaign_id", "company_id", "template_used", "is_followup"
    )
    return LEDGER.project(existing.join(sends, "company_id"))


def build_initial_ledger_rows(
    sends: DataFrame, ledger: DataFrame, results: StagedBatch, first_id: int
) -> DataFrame:
    """Build a ledger row for each send whose company has none yet, assigning ids in order of first outcome."""
    new_sends = sends.join(
        ledger.select("company_id").distinct(), "company_id", "left_anti"
    )
    with_sort_key = new_sends.join(
        results.rows.select("company_id", "first_outcome"), "company_id"
    )
    return build_new_ledger_rows(
        with_sort_key, ["first_outcome"], first_id, results.size
    )


def outcomes_to_sends(outcomes: DataFrame, companies: DataFrame) -> DataFrame:
    """Map the recordable outcomes of known companies to ledger columns."""
    return join_contact_details(
        filter_recordable_outcomes(outcomes).select(
            "message_id", "company_id", "sender_email", *_outcome_to_send_columns()
        ),
        companies,
    )


def build_send_log_records(sends: DataFrame) -> DataFrame:
    """Convert the output of `outcomes_to_sends` to send log records. The log uses 'success' instead of 'sent'."""
    return sends.select(
        "sender_email",
        F.col("hr_email").alias("recipient_email"),
        F.col("sent_date").alias("date_sent"),
        F.when(F.col("status") == "sent", "success")
        .otherwise("failed")
        .alias("status"),
        "company_name",
    )


def untrackable_reason() -> Column:
    """Return the reason a send log record cannot be converted to a ledger row, or null if it is valid."""
    required_columns = ("company_name", "recipient_email", "status")
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"no {name}") for name in required_columns)
    )


def build_external_ledger_rows(
    records: DataFrame, as_of: datetime, first_id: int
) -> DataFrame:
    """Convert send log records to new ledger rows with no company id."""
    ledger_columns = {
        "hr_email": F.col("recipient_email"),
        "sent_date": F.coalesce("date_sent", timestamp_literal(as_of)),
        "status": F.when(F.col("status") == "success", "sent").otherwise(
            F.col("status")
        ),
    }
    order = ["sent_date", "hr_email", "company_name", "status"]
    return build_new_ledger_rows(records.withColumns(ledger_columns), order, first_id)


def mark_sent_up_to_id(
    companies: DataFrame, target_id: int, as_of: datetime
) -> DataFrame:
    """Mark companies up to `target_id` as manually sent, skipping those already marked or attempted today."""
    attempted_today = or_default(
        is_on_utc_day("sent_timestamp", as_utc(as_of).date()), False
    )
    eligible = companies.filter(
        (F.col("id") <= target_id) & (F.col("email_sent") == 0) & ~attempted_today
    )
    return eligible.withColumns(
        {
            "email_sent": F.lit(1),
            "sent_timestamp": timestamp_literal(as_of),
            "status": F.lit("sent"),
        }
    )


def build_ledger_rows_by_name(
    names: DataFrame, companies: DataFrame, as_of: datetime, first_id: int
) -> DataFrame:
    """Build a ledger row for each listed `company_name`, linked to the lowest-id company with exactly that name.

    Duplicate names are counted, assigned an id range and exploded again, which avoids sorting them.
    """
    by_name = _select_contact_details(companies).groupBy("company_name")
    first_per_name = by_name.agg(
        F.min("company_id").alias("company_id"),
        F.min_by("hr_email", "company_id").alias("hr_email"),
    )
    name_counts = (
        names.groupBy("company_name").count().join(first_per_name, "company_name")
    )
    exploded = replicate_rows(
        running_totals(name_counts, ["company_id"], {"listed_to": F.col("count")}),
        F.col("count"),
        "copy",
    )
    new_id = first_id + F.col("listed_to") - F.col("count") + F.col("copy")
    sends = exploded.withColumns(
        {
            "id": new_id,
            "sent_date": timestamp_literal(as_of),
            "status": F.lit("success"),
        }
    )
    return LEDGER.project(_add_ledger_defaults(sends))


def normalized_contact_key() -> Column:
    """Return a case-insensitive join key of trimmed name and address. As a struct, its null fields compare equal."""
    return F.struct(*(normalize_text(name).alias(name) for name in CONTACT_KEY)).alias(
        "contact"
    )


def find_recorded_contacts(
    ledger: DataFrame, candidates: DataFrame, candidate_count: int
) -> DataFrame:
    """Return the distinct ledger `contact` keys that may match a candidate, Bloom-filtered before the shuffle."""
    return apply_bloom_filter(
        ledger.select(normalized_contact_key()), candidates, "contact", candidate_count
    ).distinct()


def build_backfill_rows(
    companies: DataFrame, ledger: DataFrame, first_id: int, attempted_count: int
) -> DataFrame:
    """Build ledger rows for attempted companies whose name and address are missing from the ledger."""
    candidates = attempts_to_sends(companies).select("*", normalized_contact_key())
    missing = skew_safe_join(
        candidates,
        find_recorded_contacts(ledger, candidates, attempted_count),
        "contact",
        "left_anti",
    )
    return build_new_ledger_rows(
        missing.drop("contact"), ["company_id"], first_id, attempted_count
    )


def get_latest_ledger_rows(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return each company's `latest` ledger row and its `ledger_rows` count. Null dates sort earliest."""
    per_company = ledger.filter(F.col("company_id").isNotNull()).groupBy("company_id")
    return per_company.agg(
        F.max(F.struct("sent_date", "id", *columns)).alias("latest"),
        F.count("*").alias("ledger_rows"),
    )


def apply_newer_ledger_results(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the companies that have a newer result in the ledger, updated with it and its `source_ledger_id`."""
    completed_sends = ledger.filter(
        F.col("sent_date").isNotNull() & F.col("status").isin("sent", "failed")
    )
    latest = get_latest_ledger_rows(
        completed_sends, "status", "error_message"
    ).withColumnRenamed("company_id", "id")
    stale = companies.join(latest, "id").filter(
        or_default(F.col("sent_timestamp") < F.col("latest.sent_date"), True)
    )
    column_mapping = dict(
        sent_timestamp="sent_date",
        status="status",
        error_message="error_message",
        source_ledger_id="id",
    )
    synced = stale.withColumns(
        {name: F.col("latest")[source] for name, source in column_mapping.items()}
    )
    return synced.select(*COMPANIES.columns, "source_ledger_id")


def match_send_log_to_companies(send_log: DataFrame, companies: DataFrame) -> DataFrame:
    """Deduplicate the send log and add each record's company id and stored address, plus a `reason` if it is rejected.

    A record matches the lowest-id company with exactly the same name and the same address, ignoring the address's
    case and surrounding whitespace.
    """
    join_keys = ["company_name", "address"]
    contacts = (
        _select_contact_details(companies)
        .dropna()
        .withColumn("address", normalize_text("hr_email"))
    )
    company_lookup = contacts.groupBy(join_keys).agg(
        F.min(F.struct("company_id", "hr_email")).alias("owner")
    )
    reason = (
        F.when(F.col("date_sent").isNull(), "no time")
        .when(
            ~or_default(F.col("status").isin("success", "failed"), False),
            "unknown status",
        )
        .when(F.col("owner").isNull(), "no such company")
    )
    records = send_log.distinct().withColumn(
        "address", normalize_text("recipient_email")
    )
    return skew_safe_join(records, company_lookup, join_keys).select(
        *send_log.columns, "owner.*", reason.alias("reason")
    )


def rebuild_ledger_rows(sends: DataFrame, send_count: int) -> DataFrame:
    """Rebuild the full ledger from the valid rows of `match_send_log_to_companies`.

    Ids are assigned by timestamp and company, with failures first on ties.
    """
    status = F.when(F.col("status") == "success", "sent").otherwise("failed")
    mapped_sends = sends.withColumnRenamed("date_sent", "sent_date").withColumn(
        "status", status
    )
    order = ["sent_date", "company_id", "status", "sender_email", "recipient_email"]
    return build_new_ledger_rows(mapped_sends, order, 1, send_count)


def rebuild_company_states(companies: DataFrame, ledger: DataFrame) -> DataFrame:
    """Overwrite every company's timestamp and status from its latest ledger row, or requeue it if it has none."""
    latest = get_latest_ledger_rows(ledger, "status").withColumnRenamed(
        "company_id", "id"
    )
    return companies.join(latest, "id", "left").withColumns(
        {
            "sent_timestamp": F.col("latest.sent_date"),
            "status": or_default("latest.status", COMPANY_DEFAULTS["status"]),
            "email_sent": F.lit(COMPANY_DEFAULTS["email_sent"]),
            "error_message": F.lit(None),
        }
    )
