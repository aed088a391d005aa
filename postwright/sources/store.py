"""A table store on plain Parquet and CSV directories, with atomic multi-table commits.

Files cannot be updated in place, and recording a day's outcomes changes several tables at once. Spark therefore always
writes to a new directory, and the job commits by publishing a small manifest (the pointer file) that lists the current
directories of every table. Until then, readers see the previous snapshot. Nothing is overwritten or deleted. A store
supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators.relational import (
    skew_safe_join,
    next_id,
    collect_scalar,
    union_by_name,
)
from postwright.session import ObservedMetrics, write_scratch_table
from postwright.sources.filesystem import Location
from postwright.sources.table_files import (
    may_contain_partitions,
    partition_in,
    scan_table,
    write_table,
)
from postwright.tables import SchemaError, Table, require_columns

# Staging partition for the rows that `take_out` removes. It never appears in a committed table.
_COMMITTED_MARKER = "taken"


class _PrepartitionedTable(Table):
    """A table whose partition values are precomputed in the `part` column."""

    def partition(self) -> Column:
        return F.col("part")


class StaleStoreError(RuntimeError):
    """Another writer changed the store after this one opened it."""


class Store:
    """A snapshot of the tables under `root`, as of the last manifest this instance has seen.

    Writes return the rows as written and collect any observed `metrics` in the same pass. Each write commits
    immediately unless it is part of a `transaction`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(Location(spark, str(root)))
        self._in_transaction = False
        self.refresh()

    def refresh(self) -> None:
        """Load the latest manifest. Manifests are versioned because only a new path can be claimed exclusively."""
        upper_bound = next(
            1 << power for power in count() if not self._pointer(1 << power).exists()
        )
        self.version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._pointer(version).exists(),
        )
        manifest = (
            json.loads(self._pointer(self.version).read_text())
            if self.version
            else defaultdict(dict)
        )
        self.state, self._next_ids = manifest["state"], manifest["next_ids"]
        self._columns, self._folders = manifest["columns"], manifest["folders"]

    def has(self, table: Table) -> bool:
        return table.name in self._columns

    def require(self, *tables: Table) -> None:
        """Raise a SchemaError listing any missing tables or, if all exist, a table's missing columns."""
        if missing_tables := [table.name for table in tables if not self.has(table)]:
            raise SchemaError(
                f"{self.root}: missing tables {', '.join(missing_tables)}"
            )
        for table in tables:
            require_columns(self.columns(table), table.columns, table.name)

    def columns(self, table: Table) -> list[str]:
        return self._columns[table.name]

    def paths(self, table: Table) -> list[str]:
        """Return a table's directories. The manifest lists managed ones relative to `root` and external ones by URI."""
        return [
            folder if ":/" in folder else f"{self.root}/{folder}"
            for folder in self._folders.get(table.name, [])
        ]

    def read(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read a table with its declared schema, optionally limited to an inclusive range of UTC days."""
        self.require(table)
        return scan_table(self.spark, table, self.paths(table), first_day, last_day)

    def read_or_empty(
        self, table: Table, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        return (
            self.read(table, first_day, last_day)
            if self.has(table)
            else table.empty(self.spark)
        )

    def read_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, along with any others that share files with them."""
        return scan_table(
            self.spark,
            table,
            (
                path
                for path in self.paths(table)
                if may_contain_partitions(path, partitions)
            ),
        )

    def read_other_parts(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the rows that `read_parts` excludes. The result is empty if the table does not exist."""
        if self.has(table):
            self.require(table)
        return scan_table(
            self.spark,
            table,
            (
                path
                for path in self.paths(table)
                if not may_contain_partitions(path, partitions)
            ),
        )

    def next_id(self, table: Table) -> int:
        """Return the table's maximum id plus one. Writes track this value, so only attached files need a scan."""
        if table.name not in self._next_ids:
            self._next_ids[table.name] = (
                next_id(self.read(table)) if self.paths(table) else 1
            )
        return self._next_ids[table.name]

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes when the block exits, or roll back if it raises. Nested blocks join the outer one."""
        is_nested, self._in_transaction = self._in_transaction, True
        try:
            yield
            if not is_nested:
                self._publish()
        except BaseException:
            if not is_nested:
                self.refresh()
            raise
        finally:
            self._in_transaction = is_nested

    def save_state(self, name: str, value: int | str | None) -> None:
        """Persist a small value, such as a cursor, in `state`."""
        with self.transaction():
            self.state[name] = value

    def attach(
        self, table: Table, *paths: str, columns: Sequence[str] | None = None
    ) -> None:
        """Register existing files as a table without copying them. If omitted, `columns` is inferred from Parquet."""
        with self.transaction():
            self._columns[table.name] = list(
                columns or self.spark.read.parquet(*paths, mergeSchema=True).columns
            )
            self._folders[table.name] = [
                path if ":/" in path else str(Location(self.spark, path))
                for path in paths
            ]
            self._next_ids.pop(table.name, None)

    def clear(self, table: Table) -> None:
        """Truncate a table, creating it if it does not exist."""
        self.attach(table, columns=table.columns)

    def append(
        self, table: Table, df: DataFrame, *metrics: ObservedMetrics
    ) -> DataFrame:
        """Append rows. Their keys must not already exist in the table."""
        id_metrics = ObservedMetrics(
            after=(
                F.max("id") + 1
                if table.types.get("id") == "bigint"
                else F.lit(None).cast("bigint")
            )
        )
        path = f"{self.root}/{table.name}/write={self.version + 1:010}-{uuid.uuid4().hex[:12]}"
        with self.transaction():
            new_folders = write_table(df, table, path, id_metrics, *metrics)
            existing_folders = self._folders.get(table.name, [])
            self._columns.setdefault(table.name, table.columns)
            self._folders[table.name] = existing_folders + [
                folder.removeprefix(f"{self.root}/") for folder in new_folders
            ]
            if id_metrics["after"] is not None and (
                table.name in self._next_ids or not existing_folders
            ):
                self._next_ids[table.name] = max(
                    id_metrics["after"],
                    self._next_ids.get(table.name, id_metrics["after"]),
                )
        return scan_table(self.spark, table, new_folders)

    def replace(
        self, table: Table, df: DataFrame, *metrics: ObservedMetrics
    ) -> DataFrame:
        """Replace the table's contents with `df`."""
        with self.transaction():
            self.clear(table)
            return self.append(table, df, *metrics)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows returned by `read_parts` with the result of applying `transform` to them."""
        with self.transaction():
            transformed_df = transform(self.read_parts(table, partitions))
            folders = self._folders.get(table.name, [])
            self._folders[table.name] = [
                folder
                for folder in folders
                if not may_contain_partitions(folder, partitions)
            ]
            self.append(table, transformed_df)

    def take_out(
        self, table: Table, partitions: Collection[str], keys_df: DataFrame
    ) -> DataFrame:
        """Delete and return the rows from `read_parts` that match `keys_df`, whose keys must be distinct.

        The partitions are scanned only once: the rewrite routes matching rows to a staging partition, which is then
        dropped from the table. The table must have an id column, and deleted ids are not reused.
        """

        def assign_partitions(existing_df: DataFrame) -> DataFrame:
            flagged_df = skew_safe_join(
                existing_df,
                keys_df.withColumn("is_taken", F.lit(True)),
                keys_df.columns,
            )
            return flagged_df.withColumn(
                "part",
                F.when(F.col("is_taken"), _COMMITTED_MARKER).otherwise(
                    table.partition()
                ),
            )

        if not any(
            may_contain_partitions(path, partitions) for path in self.paths(table)
        ):
            return table.empty(self.spark)
        with self.transaction():
            prepartitioned_table = _PrepartitionedTable(
                **asdict(table) | {"types": table.types | {"part": "string"}}
            )
            self.rewrite(prepartitioned_table, partitions, assign_partitions)
            self.next_id(
                table
            )  # Cache the next id while the table still has all its rows.
            deleted_df = self.read_parts(table, [_COMMITTED_MARKER])
            folders = self._folders[table.name]
            self._folders[table.name] = [
                folder
                for folder in folders
                if partition_in(folder) != _COMMITTED_MARKER
            ]
        return deleted_df

    def upsert(
        self, table: Table, df: DataFrame, *metrics: ObservedMetrics
    ) -> DataFrame:
        """Replace all existing rows that have a matching key, and insert rows with new keys."""
        partition_metrics = ObservedMetrics(parts=F.collect_set(table.partition()))
        df = write_scratch_table(table.project(df), partition_metrics, *metrics)
        keys_df = df.select(*table.key)
        partitions = partition_metrics["parts"]
        if table.partition_column not in (None, *table.key):
            matched_df = skew_safe_join(
                self.read_or_empty(table), keys_df, table.key, "left_semi"
            )
            partitions = collect_scalar(matched_df, F.collect_set(table.partition()))
        self.rewrite(
            table,
            partitions,
            lambda existing_df: union_by_name(
                skew_safe_join(existing_df, keys_df, table.key, "left_anti"), df
            ),
        )
        return df

    def _pointer(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_pointers/{version:010}/tables.json")

    def _publish(self) -> None:
        manifest = dict(
            state=self.state,
            columns=self._columns,
            folders=self._folders,
            next_ids=self._next_ids,
        )
        try:
            self._pointer(self.version + 1).create_text(json.dumps(manifest, indent=1))
        except FileExistsError as exc:
            raise StaleStoreError(
                f"{self.root} has moved past version {self.version}"
            ) from exc
        self.version += 1
