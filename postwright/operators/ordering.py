"""Skew-safe row numbering, running totals and as-of lookups that avoid moving a whole table or key to one task.

A standard window sends all rows of a key to a single task. These operators instead range-partition on both
the key and the sort order, so a hot key can span multiple partitions ("slices"). Each slice is processed
independently, and state from preceding slices comes from a summary with one row per slice. The summary size
is bounded by the number of shuffle partitions, so it is safe to apply a global window to it and broadcast it.

Slices are checkpointed so that task retries see the same partitioning. Every `order` must be a total order (no ties).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.text import or_default
from postwright.operators.relational import skew_safe_join, collect_scalar
from postwright.session import materialize

SortOrder = Sequence[Column | str]

# Up to this limit, Spark computes a partial top-N in each input partition before the shuffle.
PARTIAL_TOP_LIMIT = 1000

# Each iteration of the cutoff search splits the remaining id range into about 2 ** _RANGE_BITS buckets.
_RANGE_BITS = 12

_SINGLE_SLICE_MAX_ROWS = 100_000

_SLICE, _ROW = "_slice", "_row"


def _assign_range_slices(rows: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition the rows, adding a slice id and an increasing row id that is consecutive within each slice."""
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        ordered.withColumns(
            {_SLICE: F.spark_partition_id(), _ROW: F.monotonically_increasing_id()}
        )
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice id for a per-slice window. Hash partitioning would spread slices unevenly across tasks."""
    return sliced.repartitionById(max(sliced.rdd.getNumPartitions(), 1), _SLICE)


def _aggregate_preceding_slices(aggregate: Column) -> Column:
    return aggregate.over(
        Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    )


def number_rows(
    rows: DataFrame,
    order: SortOrder,
    name: str,
    start: int = 1,
    at_most: int | None = None,
) -> DataFrame:
    """Add column `name` with consecutive row numbers from `start` in the given order.

    `at_most` is a known upper bound on the row count. If it fits in one slice, sampling and checkpointing are skipped.
    """
    if at_most is not None and at_most <= _SINGLE_SLICE_MAX_ROWS:
        return rows.withColumn(
            name,
            F.row_number().over(Window.orderBy(*order)).cast("bigint") + (start - 1),
        )
    sliced = _assign_range_slices(rows, order)
    slice_sizes = sliced.groupBy(_SLICE).agg(
        F.count("*").alias("size"), F.min(_ROW).alias("first")
    )
    preceding_count = or_default(_aggregate_preceding_slices(F.sum("size")), 0)
    offsets = slice_sizes.select(
        _SLICE, (preceding_count - F.col("first")).alias("_shift")
    )
    return sliced.join(F.broadcast(offsets), _SLICE).select(
        *rows.columns, (F.col(_ROW) + F.col("_shift") + start).alias(name)
    )


def running_totals(
    rows: DataFrame, order: SortOrder, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum column for each amount, including the current row and treating nulls as 0."""
    sliced = _assign_range_slices(
        rows.withColumns(
            {name: or_default(amount, 0) for name, amount in amounts.items()}
        ),
        order,
    )
    slice_totals = sliced.groupBy(_SLICE).agg(
        *(F.sum(name).alias(name) for name in amounts)
    )
    offsets = F.struct(
        *(
            or_default(_aggregate_preceding_slices(F.sum(name)), 0).alias(name)
            for name in amounts
        )
    )
    running_window = (
        Window.partitionBy(_SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _repartition_by_slice(sliced)
        .withColumns({name: F.sum(name).over(running_window) for name in amounts})
        .join(
            F.broadcast(slice_totals.select(_SLICE, offsets.alias("_before"))), _SLICE
        )
        .withColumns({name: F.col(name) + F.col("_before")[name] for name in amounts})
        .drop(_SLICE, _ROW, "_before")
    )


def carry_forward(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, value: Column, name: str
) -> DataFrame:
    """Forward-fill `value` into column `name`, using the last non-null value per key up to the current row."""
    sliced = _assign_range_slices(rows.withColumn(name, value), [*keys, *order])
    non_null_entry = F.when(
        F.col(name).isNotNull(), F.struct(_ROW, F.struct(*keys).alias("key"), name)
    )
    carryover = (
        sliced.groupBy(_SLICE)
        .agg(F.max(non_null_entry).alias("last"))
        .select(_SLICE, _aggregate_preceding_slices(F.max("last")).alias("_inherited"))
    )
    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carryover_value = F.when(
        F.col("_inherited.key") == F.struct(*keys), F.col("_inherited")[name]
    )
    return (
        _repartition_by_slice(sliced)
        .withColumn(name, F.last(name, ignorenulls=True).over(running_window))
        .join(F.broadcast(carryover), _SLICE)
        .withColumn(name, F.coalesce(name, carryover_value))
        .drop(_SLICE, _ROW, "_inherited")
    )


def asof_join(
    rows: DataFrame, events: DataFrame, key: str, at: str, row_id_col: str, name: str
) -> DataFrame:
    """Add column `name` from the latest event with the same key that occurred strictly before each row.

    Both sides must have the `key` and `at` columns. Ties between simultaneous events resolve to the highest value.
    Rows with a null key or timestamp never match.
    """
    deduplicated_events = (
        events.dropna(subset=[key, at]).groupBy(key, at).agg(F.max(name).alias(name))
    )
    timeline = rows.unionByName(deduplicated_events, allowMissingColumns=True)
    rows_first_order = [at, F.col(row_id_col).asc_nulls_last()]
    matched = carry_forward(timeline, [key], rows_first_order, F.col(name), name)
    return matched.filter(F.col(row_id_col).isNotNull())


def first_rows(rows: DataFrame, order: SortOrder, limit: int, name: str) -> DataFrame:
    """Return the first `limit` rows, numbered from 1 in column `name`."""
    if limit > PARTIAL_TOP_LIMIT:
        return number_rows(rows, order, name).filter(F.col(name) <= limit)
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn(
        name, F.row_number().over(Window.orderBy(*order)).cast("bigint")
    )


def top_n_by_id(rows: DataFrame, limit: int, name: str) -> DataFrame:
    """Like `first_rows`, ordered by id. For large limits, an id histogram finds a cutoff to filter on before the shuffle."""
    if limit > PARTIAL_TOP_LIMIT:
        (min_id, max_id, count), remaining = (
            collect_scalar(rows, F.struct(F.min("id"), F.max("id"), F.count("*"))),
            limit,
        )
        while count - remaining > limit / 10 and min_id < max_id:
            id_bucket = F.shiftright(
                "id", max((max_id - min_id).bit_length() - _RANGE_BITS, 0)
            )
            buckets = rows.filter(F.col("id").between(min_id, max_id)).groupBy(
                id_bucket
            )
            for _, min_id, max_id, count in sorted(
                buckets.agg(F.min("id"), F.max("id"), F.count("*")).collect()
            ):
                if count >= remaining:
                    break
                remaining -= count
        rows = rows.filter(F.col("id") <= max_id)
    return first_rows(rows, ["id"], limit, name)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: SortOrder, limit: int, name: str
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in column `name`."""
    if limit <= PARTIAL_TOP_LIMIT:
        ranked = rows.withColumn(
            name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        numbered = number_rows(rows, [*keys, *order], name)
        key_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
        ranked = skew_safe_join(numbered, key_offsets, keys, "inner").withColumn(
            name, F.col(name) - F.col("_start") + 1
        )
    return ranked.filter(F.col(name) <= limit).select(
        *rows.columns, F.col(name).cast("int")
    )
