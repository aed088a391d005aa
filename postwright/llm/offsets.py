"""Prefix sums over rows in pseudo-random order, using one shuffle and without sampling or materializing the rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.llm.columns import temp_column_names

# Each group is split into 2 ** _CELL_BITS buckets, so a hot key is spread over that many tasks.
_CELL_BITS = 14

_LINE, _CELL, _AMOUNT, _START = temp_column_names("line", "cell", "amount", "start")


def with_prefix_sum(
    df: DataFrame,
    narrow_df: DataFrame,
    group_key: Column,
    sort_hash: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `amount` within each `group_key`, ordered by `sort_hash`.

    `group_key` must not be null. `sort_hash` must be a 64-bit hash, so that its leading bits split each group into even
    buckets. Bucket totals are computed from `narrow_df`, which holds the same rows as `df` but only needs the columns
    that these expressions use.
    """
    bucket_cols = {_LINE: group_key, _CELL: F.shiftright(sort_hash, 64 - _CELL_BITS)}
    totals = (
        narrow_df.withColumns(bucket_cols)
        .groupBy(*bucket_cols)
        .agg(F.sum(amount).alias(_START))
    )
    offsets = totals.withColumn(
        _START,
        F.sum(_START).over(Window.partitionBy(_LINE).orderBy(_CELL)) - F.col(_START),
    )
    running_window = (
        Window.partitionBy(*bucket_cols)
        .orderBy(sort_hash, _AMOUNT)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumns({**bucket_cols, _AMOUNT: amount})
        .join(offsets, list(bucket_cols))
        .withColumn(
            output_col,
            F.col(_START) + F.sum(_AMOUNT).over(running_window) - F.col(_AMOUNT),
        )
        .drop(*bucket_cols, _AMOUNT, _START)
    )
