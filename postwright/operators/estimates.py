"""Approximate distinct counts using mergeable HyperLogLog sketches, in one pass and without shuffling raw values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.text import normalize_text
from postwright.functions.times import to_utc_date
from postwright.operators.relational import (
    add_scope,
    aggregate_overall,
    union_by_name,
    sum_columns,
)

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def _build_hll_sketch(value: Column) -> Column:
    """Build an HLL sketch of non-null values. They are hashed first because sketches skip empty strings, which must count."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), HLL_LG_CONFIG_K
    )


def approx_contact_profile(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts of addresses and company names, per sheet and overall."""
    sketch_inputs = {
        "unique_emails": normalize_text("hr_email"),
        "unique_names": F.col("company_name"),
    }
    per_sheet = raw.groupBy("src_file").agg(
        F.count("*").alias("total_rows"),
        *(
            _build_hll_sketch(value).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    overall = aggregate_overall(
        per_sheet,
        "src_file",
        *sum_columns("total_rows"),
        *(F.hll_union_agg(name).alias(name) for name in sketch_inputs),
    )
    return union_by_name(add_scope(per_sheet, "file"), overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_inputs}
    )


def approx_rolling_reach(ledger: DataFrame, days: int = 30) -> DataFrame:
    """Estimate the distinct addresses reached per day, over a rolling window of `days` days, and cumulatively.

    The window functions process only one sketch per calendar day, regardless of ledger size.
    """
    delivered = ledger.filter(F.col("status") == "sent").dropna(
        subset=["sent_date", "hr_email"]
    )
    daily_sketches = delivered.groupBy(to_utc_date("sent_date").alias("day")).agg(
        F.count("*").alias("sends"),
        _build_hll_sketch(normalize_text("hr_email")).alias("sketch"),
    )

    def estimate_reach(frame_start: int) -> Column:
        window = Window.orderBy(F.unix_date("day")).rangeBetween(frame_start, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "day",
        "sends",
        F.hll_sketch_estimate("sketch").alias("reach_day"),
        estimate_reach(1 - days).alias(f"reach_{days}d"),
        estimate_reach(Window.unboundedPreceding).alias("reach_total"),
    )
