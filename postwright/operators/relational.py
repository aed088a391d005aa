"""Shared join, scalar and aggregation helpers that tolerate data skew."""

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.numbers import total

_EXPANSION_CHUNK_SIZE = 10_000


def skew_safe_join(
    df: DataFrame, aggregated: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to an aggregate with one row per key. Null keys match each other.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides come directly from a
    shuffle and no later step relies on the join's partitioning. An aggregation on the join key, before or after a
    plain join, prevents that. A null-safe join has its own partitioning, so it can always be split. Spark
    still broadcasts `aggregated` if runtime statistics show that it is small.
    """
    key_aliases = {
        key: f"_{key}_{uuid4().hex[:8]}"
        for key in ([on] if isinstance(on, str) else on)
    }
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        aggregated.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def collect_scalar(df: DataFrame, aggregate: Column):
    """Compute a global aggregate and return its value."""
    return df.agg(aggregate).collect()[0][0]


def collect_max(df: DataFrame, column: str):
    """Return a column's maximum value, or None. Taking the top row avoids the shuffle that an aggregation needs."""
    top_row = df.select(column).orderBy(F.desc(column)).first()
    return top_row and top_row[0]


def next_id(df: DataFrame) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    return (collect_max(df, "id") or 0) + 1


def flag_ids(df: DataFrame, lookup: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean `flag_col` indicating whether each row's id is in `lookup`, whose ids must be unique."""
    return df.join(
        lookup.select("id", F.lit(True).alias(flag_col)), "id", "left"
    ).fillna(False, [flag_col])


def add_scope(df: DataFrame, scope: str) -> DataFrame:
    return df.select(F.lit(scope).alias("scope"), "*")


def aggregate_overall(df: DataFrame, label_col: str, *aggregates: Column) -> DataFrame:
    """Return a report's grand total row, with scope 'all' and an empty label, even if the input is empty."""
    return df.agg(*aggregates).select(
        F.lit("all").alias("scope"), F.lit("").alias(label_col), "*"
    )


def sum_columns(*names: str) -> list[Column]:
    return [total(name).alias(name) for name in names]


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition, optionally by `keys`, before work whose high per-row cost Spark cannot estimate."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def replicate_rows(df: DataFrame, num_copies: Column, index_col: str) -> DataFrame:
    """Repeat each row `num_copies` times, with a zero-based index in `index_col`.

    Rows with many copies are first split into chunks, which are distributed across the cluster.
    """
    last_index = F.col("_last_copy")
    chunk_start = F.col("_first_copy")
    to_replicate = df.withColumn("_last_copy", num_copies.cast("bigint") - 1).filter(
        last_index >= 0
    )
    chunks = repartition_for_parallelism(
        to_replicate.withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(_EXPANSION_CHUNK_SIZE))),
        )
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + _EXPANSION_CHUNK_SIZE - 1, last_index)
    )
    return chunks.withColumn(index_col, F.explode(indices)).drop(
        "_first_copy", "_last_copy"
    )
