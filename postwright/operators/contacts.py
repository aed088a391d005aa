"""Transform raw sheet rows into companies: cleaning, deduplication, id assignment and merging.

A contact is keyed by its exact company name and normalized email address.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import is_valid_address
from postwright.functions.text import normalize_text, or_default, strip
from postwright.operators.ordering import number_rows
from postwright.operators.relational import union_by_name
from postwright.tables import (
    COMPANIES,
    COMPANY_DEFAULTS,
    CONTACT_KEY,
    DEFAULT_POSITION,
    SHEET_COLUMNS,
    SHEET_ORDER,
    require_columns,
)


def conform_companies(df: DataFrame) -> DataFrame:
    """Conform company rows to the current schema, adding missing columns with defaults and dropping unknown ones."""
    require_columns(df.columns, ["id", *CONTACT_KEY], COMPANIES.name)
    missing_defaults = {
        name: F.lit(COMPANY_DEFAULTS.get(name))
        for name in COMPANIES.columns
        if name not in df.columns
    }
    conformed = COMPANIES.project(df.withColumns(missing_defaults))
    return conformed.withColumn("position", or_default("position", DEFAULT_POSITION))


def normalize_contact_key(df: DataFrame) -> DataFrame:
    """Drop rows with a null name or address, and normalize the address. Malformed addresses are kept."""
    require_columns(df.columns, CONTACT_KEY, "contacts")
    complete_rows = df.filter(
        F.col("company_name").isNotNull() & F.col("hr_email").isNotNull()
    )
    return complete_rows.withColumn("hr_email", normalize_text("hr_email"))


def _get_optional_columns(raw: DataFrame) -> list[str]:
    return [
        name
        for name in SHEET_COLUMNS
        if name in raw.columns and name not in CONTACT_KEY
    ]


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Drop incomplete rows, normalize addresses and fill empty cells with ''. Columns missing from a sheet stay null."""

    def fill_empty_cells(name: str) -> Column:
        is_absent = (
            F.array_contains("absent_columns", name)
            if "absent_columns" in raw.columns
            else F.lit(False)
        )
        return F.when(~is_absent, or_default(name, ""))

    return normalize_contact_key(raw).withColumns(
        {name: fill_empty_cells(name) for name in _get_optional_columns(raw)}
    )


def deduplicate_contacts(cleaned: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Return each contact's first row in sheet order, with `value_cols` and `times_seen`. Supports streaming input.

    Uses an aggregate rather than a window, so heavily duplicated contacts are partially aggregated before the shuffle.
    """
    return _aggregate_first_rows(cleaned, value_cols, F.count("*"))


def merge_deduplicated_contacts(
    partial_results: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Merge `deduplicate_contacts` outputs. Equivalent to deduplicating all their input rows at once."""
    return _aggregate_first_rows(partial_results, value_cols, F.sum("times_seen"))


def _aggregate_first_rows(
    df: DataFrame, value_cols: Sequence[str], times_seen: Column
) -> DataFrame:
    first_row = F.min_by(
        F.struct(*SHEET_ORDER, *value_cols), F.struct(*SHEET_ORDER)
    ).alias("first")
    contacts = df.groupBy(*CONTACT_KEY).agg(first_row, times_seen.alias("times_seen"))
    return contacts.select(*CONTACT_KEY, "first.*", "times_seen")


def _parse_year(column: str) -> Column:
    """Parse a four-digit year, allowing the '.0' suffix that spreadsheets append. Return null for anything else."""
    return F.regexp_extract(strip(column), r"\A([0-9]{4})(\.0)?\z", 1).try_cast("int")


def _to_company_rows(contacts: DataFrame, first_id: int) -> DataFrame:
    if "founded_year" in contacts.columns:
        contacts = contacts.withColumn("founded_year", _parse_year("founded_year"))
    return conform_companies(
        number_rows(contacts.drop("times_seen"), SHEET_ORDER, "id", first_id)
    )


def build_companies_from_sheets(raw: DataFrame) -> DataFrame:
    """Build a new companies table with one pending row per contact, with ids assigned from 1 in sheet order."""
    return _to_company_rows(
        deduplicate_contacts(clean_contacts(raw), _get_optional_columns(raw)), 1
    )


def build_new_companies(
    companies: DataFrame, raw: DataFrame, first_id: int
) -> DataFrame:
    """Build the rows to append for contacts not yet in `companies`, with ids assigned in sheet order."""
    existing_keys = normalize_contact_key(companies).select(*CONTACT_KEY).distinct()
    contacts = deduplicate_contacts(clean_contacts(raw), _get_optional_columns(raw))
    return _to_company_rows(
        contacts.join(existing_keys, list(CONTACT_KEY), "left_anti"), first_id
    )


def compute_reload_impact(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Report how a full reload of the companies table from the sheets would affect each contact.

    `effect` is 'added', 'dropped', 'kept', or 'requeued' if the contact would be emailed again.
    """
    combined = union_by_name(
        raw.select(*CONTACT_KEY), companies.select(*CONTACT_KEY, "id", "sent_timestamp")
    )
    sheet_count = F.count_if(F.col("id").isNull())
    stored_count = F.count("id")
    effect = (
        F.when(stored_count == 0, "added")
        .when(sheet_count == 0, "dropped")
        .when(F.count("sent_timestamp") > 0, "requeued")
        .otherwise("kept")
    )
    return (
        normalize_contact_key(combined)
        .groupBy(*CONTACT_KEY)
        .agg(
            sheet_count.alias("sheet_rows"),
            stored_count.alias("stored_rows"),
            F.min("id").alias("stored_id"),
            effect.alias("effect"),
        )
    )


def compute_contact_funnel(raw: DataFrame, companies: DataFrame) -> DataFrame:
    """Count each sheet's rows at every funnel stage: raw, complete, deduplicated, valid, stored, attempted and sent."""
    is_attempted = F.col("sent_timestamp").isNotNull()
    stored_contacts = (
        normalize_contact_key(companies)
        .groupBy(*CONTACT_KEY)
        .agg(
            F.bool_or(is_attempted).alias("attempted"),
            F.bool_or(is_attempted & (F.col("status") == "sent")).alias("sent"),
        )
    )
    is_valid = F.col("valid")
    stages = {
        "first_rows": F.lit(True),
        "valid_rows": is_valid,
        "stored_rows": is_valid & F.col("attempted").isNotNull(),
        "attempted_rows": is_valid & F.col("attempted"),
        "sent_rows": is_valid & F.col("sent"),
    }
    stage_counts = (
        deduplicate_contacts(normalize_contact_key(raw), [])
        .join(stored_contacts, list(CONTACT_KEY), "left")
        .withColumn("valid", is_valid_address(F.col("hr_email")))
        .groupBy("src_file")
        .agg(
            *(F.count_if(condition).alias(stage) for stage, condition in stages.items())
        )
    )
    is_complete = F.col("company_name").isNotNull() & F.col("hr_email").isNotNull()
    sheet_counts = raw.groupBy("src_file").agg(
        F.count("*").alias("raw_rows"), F.count_if(is_complete).alias("complete_rows")
    )
    return sheet_counts.join(stage_counts, "src_file", "left").fillna(0, list(stages))
