"""Store initialization and maintenance jobs."""

import logging
from collections import Counter
from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.times import utc_midnight, to_utc_date
from postwright.operators.campaigns import campaign_is_retained
from postwright.operators.quality import compute_column_statistics
from postwright.operators.relational import collect_scalar, union_by_name
from postwright.sources.filesystem import Location
from postwright.sources.store import Store
from postwright.sources.table_files import partition_in, scan_table
from postwright.streaming.tables import LIVE_TABLES
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    LEDGER,
    PERFORMANCE_METRICS,
    SCHEDULED_CAMPAIGNS,
    STORED_TABLES,
    UNDATED_PARTITION,
    SchemaError,
    Table,
    require_columns,
)

log = logging.getLogger(__name__)

# Maps each tracking table to its date column, if it has one.
TRACKING_TABLES = {
    CAMPAIGNS: "start_date",
    LEDGER: "sent_date",
    SCHEDULED_CAMPAIGNS: None,
    PERFORMANCE_METRICS: None,
}

# State key for the retention cutoff: ledger rows before this date have been deleted.
RETAINED_FROM = "retained_from"

KNOWN_TABLES = {table.name: table for table in (*STORED_TABLES, *LIVE_TABLES)}


def init_store(store: Store) -> list[str]:
    """Create missing tracking tables and validate the columns of existing ones. Returns the created table names."""
    missing_tables = [table for table in TRACKING_TABLES if not store.has(table)]
    with store.transaction():
        for table in missing_tables:
            store.clear(table)
        store.require(*TRACKING_TABLES)
    return [table.name for table in missing_tables]


def import_history(store: Store, ledger: DataFrame, campaigns: DataFrame) -> None:
    """Import an existing ledger and its campaigns as is, overwriting the stored tables."""
    require_columns(ledger.columns, LEDGER.columns, LEDGER.name)
    require_columns(campaigns.columns, CAMPAIGNS.columns, CAMPAIGNS.name)
    with store.transaction():
        store.replace(LEDGER, ledger)
        store.replace(CAMPAIGNS, campaigns)


def attach_companies(store: Store, path: str) -> None:
    """Register an existing Parquet companies table, including its ids and history, without copying it."""
    store.attach(COMPANIES, path)


def _describe_table(store: Store, table: Table, date_column: str | None) -> DataFrame:
    df = store.read(table)
    day = to_utc_date(date_column) if date_column else F.lit(None).cast("date")
    return df.agg(
        F.lit(table.name).alias("table_name"),
        F.lit(sorted(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        F.max("id").alias("max_id"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )


def describe_store(store: Store) -> DataFrame:
    """Scan each tracking table and return its columns, row count, maximum id and date range."""
    store.require(*TRACKING_TABLES)
    return union_by_name(
        *(
            _describe_table(store, table, date_column)
            for table, date_column in TRACKING_TABLES.items()
        )
    )


def read_table(store: Store, name: str) -> DataFrame:
    """Read the current rows of a stored table by name."""
    table_names = [table.name for table in KNOWN_TABLES.values() if store.has(table)]
    if name not in table_names:
        raise SchemaError(
            f"{store.root}: missing table {name}; it has {', '.join(table_names) or 'none'}"
        )
    return store.read(KNOWN_TABLES[name])


def analyze_store(store: Store, today: date) -> DataFrame:
    """Report the schema, column statistics and recent activity of the companies, ledger and campaigns tables."""
    date_columns = {
        COMPANIES: "sent_timestamp",
        LEDGER: "sent_date",
        CAMPAIGNS: "start_date",
    }
    return union_by_name(
        *(
            compute_column_statistics(store.read(table), table.name, column, today)
            for table, column in date_columns.items()
        )
    )


def list_partition_dates(store: Store, table: Table) -> list[date]:
    """Return a table's sorted partition dates. They are parsed from the paths; only attached files are scanned."""
    partitions = {partition_in(path) for path in store.paths(table)}
    if attached_paths := [
        path for path in store.paths(table) if not partition_in(path)
    ]:
        distinct_dates = F.collect_set(to_utc_date(table.day_column)).cast(
            "array<string>"
        )
        partitions.update(
            collect_scalar(
                scan_table(store.spark, table, attached_paths), distinct_dates
            )
        )
    return sorted(map(date.fromisoformat, partitions - {None, UNDATED_PARTITION}))


def apply_retention(store: Store, today: date, days: int = 30) -> int:
    """Delete sends older than `days` and campaigns completed twice as long ago. Returns the number of deleted sends."""
    cutoff_date = today - timedelta(days=days)
    removed_count = store.read(LEDGER, last_day=cutoff_date - timedelta(days=1)).count()
    expired_partitions = [
        str(day) for day in list_partition_dates(store, LEDGER) if day < cutoff_date
    ]
    is_retained = (F.col("sent_date") >= utc_midnight(cutoff_date)) | F.col(
        "sent_date"
    ).isNull()
    with store.transaction():
        store.rewrite(LEDGER, expired_partitions, lambda df: df.filter(is_retained))
        store.save_state(
            RETAINED_FROM, max(str(cutoff_date), store.state.get(RETAINED_FROM, ""))
        )
        store.replace(
            CAMPAIGNS, store.read(CAMPAIGNS).filter(campaign_is_retained(today, days))
        )
    log.info("Removed %d ledger rows", removed_count)
    return removed_count


def _find_unreferenced_folders(
    store: Store, parent: str, referenced_paths: set[str]
) -> Iterator[str]:
    referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}
    for folder in {
        f"{parent}/{name}" for name in Location(store.spark, parent).folders()
    } - referenced_paths:
        yield from (
            _find_unreferenced_folders(store, folder, referenced_paths)
            if folder in referenced_parents
            else [folder]
        )


def compact_store(store: Store) -> list[str]:
    """Compact Parquet partitions that appends have fragmented across folders. Returns the unreferenced folders."""
    tables = [table for table in KNOWN_TABLES.values() if store.has(table)]
    for table in tables:
        fragmented_partitions = [
            partition
            for partition, count in Counter(
                map(partition_in, store.paths(table))
            ).items()
            if count > 1
        ]
        if fragmented_partitions and table.file_format == "parquet":
            store.rewrite(table, fragmented_partitions, lambda df: df)
    referenced_paths = {path for table in tables for path in store.paths(table)}
    return sorted(
        folder
        for table in tables
        for folder in _find_unreferenced_folders(
            store, f"{store.root}/{table.name}", referenced_paths
        )
    )
