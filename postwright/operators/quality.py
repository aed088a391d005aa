"""Data quality checks for raw contact sheets and attachments, run before loading or sending."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import is_valid_address
from postwright.functions.numbers import percent, total
from postwright.functions.text import normalize_text, or_default, format_file_size
from postwright.functions.times import to_utc_date
from postwright.operators.relational import (
    add_scope,
    aggregate_overall,
    union_by_name,
    sum_columns,
)
from postwright.tables import CONTACT_KEY, SHEET_ORDER, require_columns

# Maps each data quality metric in a profile to the warning emitted when it is nonzero.
WARNING_TEMPLATES = {
    "empty_names": "Rows without a company name: %d",
    "empty_emails": "Rows without an address: %d",
    "invalid_emails": "Malformed addresses: %d",
    "duplicate_emails": "Repeated addresses: %d",
}

# Allowed file extensions and maximum size for email attachments.
ATTACHMENT_TYPES = ("pdf", "doc", "docx", "txt", "jpg", "png")
MAX_ATTACHMENT_BYTES = 5 * 1024 * 1024


def flag_valid_emails(raw_contacts: DataFrame) -> DataFrame:
    """Flag whether each row's address is valid before and after normalization."""
    return raw_contacts.select(
        *SHEET_ORDER,
        "hr_email",
        is_valid_address(F.col("hr_email")).alias("is_valid"),
        is_valid_address(normalize_text("hr_email")).alias("valid_after_cleaning"),
    )


def _profile_aggregates() -> list[Column]:
    """Return the profile aggregates. The input must have one row per raw address, with `rows` and `named` counts."""
    row_count = F.col("rows")
    named_count = F.col("named")
    has_address = F.col("hr_email").isNotNull()
    return [
        total(row_count).alias("total_rows"),
        total(row_count - named_count).alias("empty_names"),
        total(F.when(~has_address, row_count)).alias("empty_emails"),
        total(
            F.when(has_address & ~is_valid_address(F.col("hr_email")), row_count)
        ).alias("invalid_emails"),
        total(F.when(has_address, row_count - 1)).alias("duplicate_emails"),
        F.count("hr_email").alias("unique_emails"),
        total(F.when(has_address, named_count)).alias("valid_companies"),
    ]


def profile_contacts(raw_contacts: DataFrame) -> DataFrame:
    """Profile raw contacts for nulls, invalid and duplicate addresses, and completeness, per file and overall."""
    require_columns(raw_contacts.columns, ["src_file", *CONTACT_KEY], "contacts")
    per_file_counts = raw_contacts.groupBy("src_file", "hr_email").agg(
        F.count("*").alias("rows"), F.count("company_name").alias("named")
    )
    overall_counts = per_file_counts.groupBy("hr_email").agg(
        *sum_columns("rows", "named")
    )
    profiles = union_by_name(
        add_scope(
            per_file_counts.groupBy("src_file").agg(*_profile_aggregates()), "file"
        ),
        aggregate_overall(overall_counts, "src_file", *_profile_aggregates()),
    )
    return profiles.withColumns(
        {
            "completion_rate": percent("valid_companies", "total_rows"),
            "warning_count": sum(
                (F.col(metric) > 0).cast("int") for metric in WARNING_TEMPLATES
            ),
        }
    )


def build_profile_warnings(profiles: DataFrame) -> DataFrame:
    """Return one row with a warning message for each nonzero data quality metric in each profile."""
    warning_structs = [
        F.struct(
            F.lit(metric).alias("problem"),
            F.col(metric).alias("affected_rows"),
            F.format_string(template, metric).alias("warning"),
        )
        for metric, template in WARNING_TEMPLATES.items()
    ]
    return profiles.select(
        "scope", "src_file", F.inline(F.array(*warning_structs))
    ).filter(F.col("affected_rows") > 0)


def audit_attachments(
    templates: DataFrame, files: DataFrame, max_bytes: int = MAX_ATTACHMENT_BYTES
) -> DataFrame:
    """Validate each listed file (path, size_bytes) and each attachment path referenced by a template.

    `verdict` is the first match among 'missing', 'too_large', 'bad_type' and 'ok'.
    """
    attachment_paths = templates.select(F.explode("attachments").alias("path")).dropna()
    file_sizes = (
        union_by_name(files.select("path", "size_bytes"), attachment_paths)
        .groupBy("path")
        .agg(F.max("size_bytes").alias("size"))
    )
    extension = F.regexp_extract(
        F.substring_index("path", "/", -1), r"(?s)\A.+\.([^.]*)\z", 1
    )
    verdict = (
        F.when(F.col("size").isNull(), "missing")
        .when(F.col("size") > max_bytes, "too_large")
        .when(~F.lower(extension).isin(*ATTACHMENT_TYPES), "bad_type")
        .otherwise("ok")
    )
    size = or_default("size", 0)
    return file_sizes.withColumns(
        {"verdict": verdict, "size_bytes": size, "size_label": format_file_size(size)}
    ).drop("size")


def _to_canonical_string(name: str, dtype: str) -> Column:
    """Cast to strings that are equal exactly when the values are, accounting for DST overlaps and negative zero."""
    value = (
        F.unix_micros(name)
        if dtype == "timestamp"
        else F.col(name) + 0 if dtype == "double" else F.col(name)
    )
    return value.cast("string").alias(name)


def compute_column_statistics(
    df: DataFrame,
    table_name: str,
    timestamp_col: str,
    today: date,
    recent_days: int = 10,
) -> DataFrame:
    """Return one row per column with its data type, its null, empty and distinct counts, and table-level statistics."""

    def build_column_stats(name: str, dtype: str) -> Column:
        is_empty = F.col(name) == "" if dtype == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(name).isNull()).alias("null_count"),
            F.count_if(is_empty).alias("empty_count"),
        )

    is_recent = to_utc_date(timestamp_col).between(
        today - timedelta(days=recent_days - 1), today
    )
    activity_aggregates = F.count_if(is_recent).alias("recent_rows"), F.max(
        timestamp_col
    ).alias("last_activity")
    totals = df.agg(
        F.array(*(build_column_stats(*column) for column in df.dtypes)).alias(
            "columns"
        ),
        *activity_aggregates,
    )
    canonical_df = df.select(*(_to_canonical_string(*column) for column in df.dtypes))
    distinct_values = (
        canonical_df.unpivot([], None, "column_name", "value").dropna().distinct()
    )
    return (
        totals.select(F.inline("columns"), "recent_rows", "last_activity")
        .join(distinct_values.groupBy("column_name").count(), "column_name", "left")
        .select(
            F.lit(table_name).alias("table_name"),
            *("column_name", "data_type", "row_count", "null_count", "empty_count"),
            or_default("count", 0).alias("distinct_count"),
            *("recent_rows", "last_activity"),
        )
    )
