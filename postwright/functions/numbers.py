"""Exact integer division, percentages and aggregates shared by the ledger reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Unlike `/`, this stays exact beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    return truncating_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return -floor_div(-dividend, divisor)


def percent(
    numerator: Column | str, denominator: Column | str, if_empty: float | None = 0.0
) -> Column:
    """Return numerator / denominator * 100, or `if_empty` if the denominator is zero."""
    return F.coalesce(
        F.try_divide(numerator, denominator) * 100, F.lit(if_empty).cast("double")
    )


def total(amount: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0))


def count_status(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def status_count_columns() -> list[Column]:
    """Return total, success and failure counts. Anything but an exact 'sent' or 'failed' counts only toward the total."""
    return [
        F.count("*").alias("total_sent"),
        count_status("sent").alias("successful"),
        count_status("failed").alias("failed"),
    ]
