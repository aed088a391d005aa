"""Stream files from an input folder and commit each micro-batch to a store exactly once."""

import logging
import time
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from postwright.operators.relational import union_by_name
from postwright.session import preferring
from postwright.sources.csv_files import configure_csv_reader, parse_timestamp_columns
from postwright.sources.filesystem import Location
from postwright.sources.folders import Folder, warn_skipped_files
from postwright.sources.sheets import stream_parquet_sheets
from postwright.sources.store import Store
from postwright.tables import Table

log = logging.getLogger(__name__)

# A query copies the session config when it starts, so these settings are only applied during startup.
_STREAM_SETTINGS = {
    # The default state store keeps aggregation state on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# How often a running job polls for hidden files, which Spark's file listing skips.
_POLL_INTERVAL_SECONDS = 10


@dataclass(frozen=True)
class Feed:
    """An input folder, listed recursively, that receives complete Parquet or CSV files.

    Writers prefix a file name with '_' or '.' until the file is complete. Such hidden files are ingested only if they
    have the feed's extension; the rest are reported as skipped.

    Without a trigger `interval` such as '1 minute', a job processes the available files and then stops.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None


class FeedConsumer:
    """Ingests a feed into a store for the job identified by `name`.

    Spark's file source skips names that begin with '_' or '.'. Those files are copied under escaped names to a folder
    next to the job's checkpoint, and the job streams from both folders.
    """

    def __init__(self, store: Store, feed: Feed, name: str):
        self._store = store
        self._feed = feed
        self._name = name
        self._spark = store.spark
        self._arrivals = Folder(feed.path)
        self._copies = Folder(f"{store.root}/_streams/{name}-copies", escaped=True)
        self._hidden: set[str] = set()

    def rows(self, table: Table) -> DataFrame:
        """Return a stream of rows with the table's schema. A CSV header that does not match it fails the job."""

        def read(reader: DataStreamReader, folder: Folder) -> DataFrame:
            if self._feed.file_format == "csv":
                return parse_timestamp_columns(
                    configure_csv_reader(reader, table).csv(
                        folder.path, enforceSchema=False
                    ),
                    table,
                )
            return (
                reader.schema(table.ddl)
                .format(self._feed.file_format)
                .load(folder.path)
            )

        return self._from_both(read)

    def parquet_sheets(self) -> DataFrame:
        return self._from_both(
            lambda reader, folder: stream_parquet_sheets(self._spark, reader, folder)
        )

    def files(self) -> DataFrame:
        """Return a stream of file metadata with the fields of `FileSplit`, without opening the files."""

        def read(reader: DataStreamReader, folder: Folder) -> DataFrame:
            schema = (
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            return folder.as_files(
                reader.schema(schema).format("binaryFile").load(folder.path)
            )

        return self._from_both(read)

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame], object]
    ) -> StreamingQuery:
        """Run `process_batch` on each micro-batch of a stream derived from this feed; see `start_streaming_query`."""
        self._copy_hidden_files()
        query = start_streaming_query(
            stream_df, self._store, self._name, process_batch, self._feed.interval
        )
        if self._feed.interval:
            Thread(target=self._watch, args=[query], daemon=True).start()
        return query

    def _from_both(
        self, read: Callable[[DataStreamReader, Folder], DataFrame]
    ) -> DataFrame:
        Location(self._spark, self._copies.path).create_folder()
        # By default Spark ignores files over a week older than the newest one; raise maxFileAge to include late files.
        options = dict(
            maxFilesPerTrigger=self._feed.files_per_batch,
            recursiveFileLookup=True,
            maxFileAge="36500d",
        )
        return union_by_name(
            *(
                read(self._spark.readStream.options(**options), folder)
                for folder in (self._arrivals, self._copies)
            )
        )

    def _copy_hidden_files(self) -> None:
        new_files = set(self._arrivals.hidden_files(self._spark)) - self._hidden
        data_files = {
            name
            for name in new_files
            if name.lower().endswith(f".{self._feed.file_format}")
        }
        self._arrivals.copy_delivered(self._spark, sorted(data_files), self._copies)
        warn_skipped_files(self._feed.path, sorted(new_files - data_files))
        self._hidden |= new_files

    def _watch(self, query: StreamingQuery) -> None:
        while query.isActive:
            try:
                self._copy_hidden_files()
            except (OSError, Py4JError):
                log.exception(
                    "Could not look for hidden files in %s; trying again",
                    self._feed.path,
                )
            time.sleep(_POLL_INTERVAL_SECONDS)


def start_streaming_query(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame], object],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch with `process_batch`, resuming from the checkpoint for `name`.

    The batch id is committed in the same transaction as the batch's changes. If Spark replays an already committed
    batch after a restart, the id identifies it, and the batch only rebuilds the query's own state.
    """
    checkpoint = f"{store.root}/_streams/{name}"
    last_batch_key = f"{name}.last_batch"
    store.refresh()
    if last_batch_key in store.state and not Location(store.spark, checkpoint).exists():
        raise FileNotFoundError(
            f"The store has batches of {name}, but their checkpoint {checkpoint} is gone"
        )

    def process_exactly_once(batch_df: DataFrame, batch_id: int) -> None:
        store.refresh()
        if batch_id <= store.state.get(last_batch_key, -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            process_batch(batch_df)
            store.save_state(last_batch_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    with ExitStack() as stack:
        for key, value in _STREAM_SETTINGS.items():
            stack.enter_context(preferring(stream_df.sparkSession, key, value))
        return writer.foreachBatch(process_exactly_once).trigger(**trigger).start()
