"""Physical table layout: write with Spark's partitioned writer and read with its partition discovery."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.functions.times import utc_midnight
from postwright.operators.relational import union_by_name
from postwright.session import ObservedMetrics, preferring, observe_metrics
from postwright.sources.csv_files import read_csv, write_csv
from postwright.tables import Table

# Lookups read or skip whole row groups, so keep them much smaller than the default.
ROW_GROUP_ROWS = 1 << 17

# A lookup probes each Bloom filter with thousands of keys, so the false positive rate must be very low.
_FALSE_POSITIVES, _BYTES_PER_KEY = 1e-6, 8

_PARTITION_FOLDER = re.compile(r"(?s)(?P<base>.*)/write=[^/]*/part=(?P<part>[^/]*)")


def partition_in(folder: str) -> str | None:
    """Return a directory's partition value, or None if it is unpartitioned and may contain any rows."""
    return (match := _PARTITION_FOLDER.fullmatch(folder)) and match["part"]


def may_contain_partitions(folder: str, parts: Collection[str]) -> bool:
    return bool(parts) and partition_in(folder) in (None, *parts)


def _bloom_filter_options(column: str) -> dict:
    """Return Parquet options for an adaptive Bloom filter per row group, using the smallest of 11 sizes that fits."""
    return {
        "parquet.block.row.count.limit": ROW_GROUP_ROWS,
        "parquet.bloom.filter.adaptive.enabled": True,
        "parquet.bloom.filter.max.bytes": max(_BYTES_PER_KEY * ROW_GROUP_ROWS, 1 << 14),
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.fpp#{column}": _FALSE_POSITIVES,
        f"parquet.bloom.filter.candidates.number#{column}": 11,
    }


def write_table(
    rows: DataFrame, table: Table, path: str, *metrics: ObservedMetrics
) -> list[str]:
    """Write rows to a new `write=...` directory and return the directories that contain them."""
    rows = table.project(rows)
    partition_cols = ["part"] if table.partition_column else []
    partition_metrics = ObservedMetrics(parts=F.collect_set(table.partition()))
    if partition_cols:
        rows = rows.withColumn("part", table.partition())
    # Ids are already clustered by range. Unlike a repartition, a rebalance splits a skewed day across several tasks.
    needs_rebalance = table.day_column or table.hash_column
    rows = observe_metrics(
        rows.hint("rebalance", "part") if needs_rebalance else rows,
        partition_metrics,
        *metrics,
    )
    if table.lookup_column:
        rows = rows.sortWithinPartitions(*partition_cols, table.lookup_column)
    # Many tiny partitions are slow to write for their size, so keep AQE from coalescing them into one task.
    min_partition_size = "1k" if needs_rebalance else "1m"
    with preferring(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        min_partition_size,
    ):
        if table.file_format == "csv":
            write_csv(rows, table, path, *partition_cols)
        else:
            options = (
                _bloom_filter_options(table.lookup_column)
                if table.lookup_column
                else {}
            )
            rows.write.options(**options).partitionBy(partition_cols).parquet(path)
    return (
        [f"{path}/part={partition}" for partition in sorted(partition_metrics["parts"])]
        if partition_cols
        else [path]
    )


def scan_table(
    spark: SparkSession,
    table: Table,
    paths: Iterable[str],
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the given directories. UTC day bounds become a partition filter, or a timestamp filter if unpartitioned."""
    paths_by_base, dfs = defaultdict(list), []
    for path in paths:
        paths_by_base[
            (match := _PARTITION_FOLDER.fullmatch(path)) and match["base"]
        ].append(path)
    for base_path, folders in paths_by_base.items():
        physical_table = (
            replace(table, types=table.types | {"part": "string"})
            if base_path
            else table
        )
        options = {"basePath": base_path} if base_path else {}
        # By default, Spark launches a listing job with one task per directory even for a month of partitions.
        conf_prefix = "spark.sql.sources.parallelPartitionDiscovery"
        parallelism = str(spark.sparkContext.defaultParallelism)
        with preferring(spark, f"{conf_prefix}.threshold", "128"), preferring(
            spark, f"{conf_prefix}.parallelism", parallelism
        ):
            if table.file_format == "csv":
                df = read_csv(spark, physical_table, *folders, **options)
            else:
                df = (
                    spark.read.schema(physical_table.ddl)
                    .options(**options)
                    .parquet(*folders)
                )
        if base_path and (first_day or last_day):
            df = df.filter(
                F.col("part").between(
                    str(first_day or date.min), str(last_day or date.max)
                )
            )
        if first_day and not base_path:
            df = df.filter(F.col(table.day_column) >= utc_midnight(first_day))
        if last_day and not base_path:
            df = df.filter(
                F.col(table.day_column) < utc_midnight(last_day + timedelta(days=1))
            )
        dfs.append(df.selectExpr(*table.columns))
    return union_by_name(*dfs) if dfs else table.empty(spark)
