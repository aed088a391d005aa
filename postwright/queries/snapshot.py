"""Helpers for reading a query's input folder, and the default reference times for queries.

The folder is either a snapshot, with one `NAME.parquet` per table, or the root of a store.
"""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.plans.run_state import read_combined_send_log
from postwright.plans.setup import KNOWN_TABLES
from postwright.session import new_scratch_path
from postwright.sources.filesystem import Location
from postwright.sources.folders import Folder, restore_files
from postwright.sources.store import Store
from postwright.tables import DATA_FILES, SEND_LOG, Table

AS_OF = datetime(2024, 1, 30, 23, 59, 59, tzinfo=UTC)
TODAY = AS_OF.date()
NEXT_RUN = datetime(2024, 1, 31, 9, tzinfo=UTC)


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def _exists_in_snapshot(spark: SparkSession, folder: str, table: Table) -> bool:
    return Location(spark, table_path(folder, table)).exists()


def read(
    spark: SparkSession, folder: str, table: Table, first_day: date | None = None
) -> DataFrame:
    """Read a table with its declared schema. If it is partitioned by day, prune partitions before `first_day`."""
    if _exists_in_snapshot(spark, folder, table):
        return spark.read.schema(table.ddl).parquet(table_path(folder, table))
    store = Store(spark, folder)
    return (
        read_combined_send_log(store, first_day)
        if table is SEND_LOG and store.version
        else store.read(table, first_day)
    )


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read(spark, folder, table) for table in tables]


def create_scratch_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a store in the shared scratch folder, seeded from the files in `folder`, which it never modifies."""
    source_store = Store(spark, folder)
    scratch_store = Store(spark, new_scratch_path(spark, "store"))
    with scratch_store.transaction():
        scratch_store.state |= source_store.state
        for table in filter(source_store.has, KNOWN_TABLES.values()):
            scratch_store.attach(
                table, *source_store.paths(table), columns=source_store.columns(table)
            )
        for table in tables:
            if not _exists_in_snapshot(spark, folder, table):
                continue
            if table.file_format == "parquet":
                scratch_store.attach(
                    table, table_path(folder, table), columns=table.columns
                )
            else:
                scratch_store.replace(table, read(spark, folder, table))
    return scratch_store


def read_archived_files(
    spark: SparkSession, folder: str, kind: str, archive_table: Table = DATA_FILES
) -> DataFrame:
    """Read the snapshot's archived files of the given kind."""
    return read(spark, folder, archive_table).filter(F.col("kind") == kind)


def restore_archived_files(
    spark: SparkSession, folder: str, kind: str, archive_table: Table = DATA_FILES
) -> Folder:
    """Extract the snapshot's archived files of the given kind into the shared scratch folder."""
    return restore_files(
        read_archived_files(spark, folder, kind, archive_table),
        new_scratch_path(spark, kind),
    )
