"""Read directories of input files and restore them from an archive table."""

import logging
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from postwright.operators.relational import union_by_name
from postwright.session import new_scratch_path
from postwright.sources.byte_ranges import (
    METADATA_FILE_PATTERN,
    FileSplit,
    FileOpener,
    escape_path,
    list_files,
)
from postwright.sources.filesystem import Location
from postwright.sources.growing_files import GrowingFilesDataSource

log = logging.getLogger(__name__)

_FILE_LISTING_SCHEMA = pa.schema(
    zip(FileSplit._fields, [pa.string()] * 2 + [pa.int64()] * 4, strict=True)
)

# Opening a file costs about as much as reading this many bytes.
_HEAD_BYTES = 1 << 16

_MAX_REPORTED_NAMES = 20


def warn_skipped_files(folder: str, names: Iterable[str]) -> None:
    """Log a warning for skipped files, ignoring Spark's _SUCCESS markers and checksum files."""
    if reportable := [
        name for name in names if not name.endswith(("_SUCCESS", ".crc"))
    ]:
        log.warning(
            "Passed over %d files in %s: %s",
            len(reportable),
            folder,
            ", ".join(reportable[:_MAX_REPORTED_NAMES]),
        )


def _reject_incomplete_files(names: Iterable[str]) -> None:
    for name in names:
        if name.endswith("._COPYING_"):
            raise ValueError(f"{name} is still being delivered")


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def _arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3a:", "s3:", Location(spark, path).uri)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    number, unit = re.fullmatch(
        r"(\d+)([kmgt]?)b?", spark.conf.get(key).lower()
    ).groups()
    return int(number) << 10 * ["", "k", "m", "g", "t"].index(unit)


def get_max_split_bytes(spark: SparkSession, files: Sequence[FileSplit]) -> int:
    """Return the target bytes per task, using the same settings as Spark's built-in file sources."""
    bytes_per_core = (
        sum(file.end - file.start for file in files)
        // spark.sparkContext.defaultParallelism
    )
    min_bytes, max_bytes = (
        _get_conf_bytes(spark, f"spark.sql.files.{name}")
        for name in ("openCostInBytes", "maxPartitionBytes")
    )
    return min(max(min_bytes, bytes_per_core, 1), max_bytes)


def distribute_files(
    spark: SparkSession, files: Sequence[FileSplit], block_bytes: int | None = None
) -> DataFrame:
    """Return one row per file, repartitioned to suit the total input size.

    With `block_bytes`, return one row per block instead, with its offset from `start` in the `block` column.
    """
    splits_df = spark.createDataFrame(
        pa.table(list(zip(*files)), _FILE_LISTING_SCHEMA)
        if files
        else _FILE_LISTING_SCHEMA.empty_table()
    ).coalesce(1)
    if block_bytes:
        last_offset = F.greatest(F.col("end") - F.col("start") - 1, F.lit(0))
        splits_df = splits_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), last_offset, F.lit(block_bytes)))
        )
    cost_bytes = sum(file.end - file.start + _HEAD_BYTES for file in files)
    num_splits = sum(
        (file.end - file.start) // block_bytes + 1 if block_bytes else 1
        for file in files
    )
    num_tasks = max(
        cost_bytes // get_max_split_bytes(spark, files),
        spark.sparkContext.defaultParallelism,
    )
    return splits_df.repartition(max(min(num_tasks, num_splits), 1))


@dataclass(frozen=True)
class Folder:
    """The files under `path`, at any depth, whose names match the glob `pattern`.

    Files are identified by their path relative to the folder. In an `escaped` folder, as written by `restore_files`,
    they are identified by the original path encoded in their name.

    Any file name is supported. Only writer and OS metadata, such as `_temporary` or `.DS_Store`, is skipped
    with a warning, unless `everything` is set.
    """

    path: str
    pattern: str = "*"
    escaped: bool = False

    def listing(self, spark: SparkSession, everything: bool = False) -> list[FileSplit]:
        files, skipped = list_files(
            _arrow_uri(spark, self.path), self.pattern, self.escaped, everything
        )
        _reject_incomplete_files(skipped)
        warn_skipped_files(self.path, skipped)
        return files

    def files(self, spark: SparkSession, everything: bool = False) -> DataFrame:
        """Return each file's path, modified_at, size_bytes and content. Content is read lazily and is null if empty."""

        @F.arrow_udf("binary")
        def read_content(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            opener = FileOpener()

            def read_file(uri: str, size: int) -> bytes | None:
                with opener.open(uri, 0, size) as stream:
                    return stream.read(size) or None

            for uris, sizes in batches:
                yield pa.array(
                    map(read_file, uris.to_pylist(), sizes.to_pylist()), pa.binary()
                )

        return distribute_files(spark, self.listing(spark, everything)).select(
            "path",
            F.timestamp_micros("modified_micros").alias("modified_at"),
            F.col("end").alias("size_bytes"),
            read_content("uri", "end").alias("content"),
        )

    def growth(self, spark: SparkSession, everything: bool = False) -> DataFrame:
        """Return a stream of the byte ranges appended to the files, in a dedicated Spark session."""
        options = dict(
            uri=_arrow_uri(spark, self.path), pattern=self.pattern, escaped=self.escaped
        )
        warn_skipped_files(self.path, list_files(**options, everything=everything)[1])
        # Without this setting, a query that replays an interrupted batch would defer newer bytes to its next run.
        stream_session = spark.newSession()
        stream_session.conf.set(
            "spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true"
        )
        stream_session.dataSource.register(GrowingFilesDataSource)
        return (
            stream_session.readStream.format(GrowingFilesDataSource.name())
            .options(**options, everything=everything)
            .load()
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.options(recursiveFileLookup=True, pathGlobFilter=self.pattern)

    def scan(
        self, spark: SparkSession, read_fn: Callable[["Folder"], DataFrame]
    ) -> DataFrame:
        """Read all files with `read_fn`. Spark's readers skip `hidden_files`, so those are read from staged copies."""
        if not (hidden := self.hidden_files(spark)):
            return read_fn(self)
        _reject_incomplete_files(hidden)
        staging_folder = Folder(new_scratch_path(spark, "hidden"), escaped=True)
        return (
            union_by_name(read_fn(self), read_fn(staging_folder))
            if self.copy_delivered(spark, hidden, staging_folder)
            else read_fn(self)
        )

    def hidden_files(self, spark: SparkSession) -> list[str]:
        """List the files that Spark's readers skip, such as those with a path segment starting with '_' or '.'."""
        root = Location(spark, self.path)
        if root.hides_non_ascii_names:
            for parent, folders, files in os.walk(str(root).removeprefix("file:")):
                if not "".join(folders + files).isascii():
                    raise ValueError(
                        f"{parent} holds names that are not ASCII; start Spark with LC_ALL=C.UTF-8"
                    )
        if root.is_file() and root.is_named("[_.]*"):
            raise ValueError(
                f"Spark cannot read {root} by its name; give the folder that holds it"
            )
        entries = (
            entry
            for match in root.find("{[_.]*,*._COPYING_}")
            for entry in (match, *match.find("*"))
        )
        files = (
            entry
            for entry in entries
            if entry.is_file() and entry.is_named(self.pattern)
        )
        return sorted({str(file).removeprefix(f"{root}/") for file in files})

    def copy_delivered(
        self, spark: SparkSession, names: Sequence[str], staging_folder: "Folder"
    ) -> list[str]:
        """Copy non-metadata files to an escaped folder and return their names. Each copy is atomic and idempotent."""
        warn_skipped_files(self.path, filter(METADATA_FILE_PATTERN.search, names))
        data_files = [name for name in names if not METADATA_FILE_PATTERN.search(name)]
        for name in data_files:
            escaped_name = "%2F/".join(
                f"f{segment.replace('%', '%25')}" for segment in name.split("/")
            )
            if not (
                target := Location(spark, f"{staging_folder.path}/{escaped_name}")
            ).exists():
                Location(spark, f"{self.path}/{name}").copy_to(
                    temp_file := target.draft()
                )
                temp_file.move_to(target)
        return data_files

    def name_of(self, spark: SparkSession) -> Column:
        """Return the relative path of each row's source file, derived from Spark's `_metadata` column."""
        full_path = F.regexp_replace(
            _percent_decode(F.col("_metadata.file_path")), r"^(\w+):///", "$1:/"
        )
        relative_path = F.substr(
            full_path, F.lit(len(str(Location(spark, self.path))) + 2)
        )
        if self.escaped:
            return _percent_decode(F.regexp_replace(relative_path, "(^|/).", ""))
        return F.when(
            relative_path == "", F.substring_index(full_path, "/", -1)
        ).otherwise(relative_path)

    def as_files(self, df: DataFrame) -> DataFrame:
        """Return the `FileSplit` path, uri, start and end for rows that a Spark reader loaded from this folder."""
        uri = F.regexp_replace("_metadata.file_path", "^s3a:", "s3:")
        files_df = df.select(
            self.name_of(df.sparkSession), uri, F.lit(0), "_metadata.file_size"
        )
        return files_df.toDF("path", "uri", "start", "end")


def restore_files(archive_df: DataFrame, path: str) -> Folder:
    """Write the (path, content) rows of an archive table as files, from the executors.

    Archived paths are untrusted, so they are escaped to prevent path traversal and to keep Spark from treating files
    as hidden or compressed. Each file is written atomically, and task retries are idempotent.
    """
    Location(archive_df.sparkSession, path).create_folder()
    uri = _arrow_uri(archive_df.sparkSession, path)

    def write_files(batches):
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                target = f"{root}/{escape_path(name.as_py())}"
                if (parent := target.rpartition("/")[0]) != root:
                    fs.create_dir(parent)
                temp_path = f"{parent}/_draft-{uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as file:
                    file.write(content.as_py() or b"")
                fs.move(temp_path, target)
            yield pa.record_batch({"files": [batch.num_rows]})

    archive_df.select("path", "content").mapInArrow(
        write_files, "files bigint"
    ).write.format("noop").mode("append").save()
    return Folder(path, escaped=True)
