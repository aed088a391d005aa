"""Read contact workbooks. Python workers only decode cells; validation and counting run as Spark expressions.

Workbooks are streamed, so they can be much larger than a task's memory. Cells reference a shared strings table. Each
task caches the start of that table, where the most frequent strings are, and emits the remaining strings as rows that
are joined back to the cells afterwards.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators.relational import skew_safe_join, union_by_name
from postwright.session import ObservedMetrics, write_scratch_table
from postwright.sources import xlsx
from postwright.sources.byte_ranges import FileOpener
from postwright.sources.folders import Folder, distribute_files
from postwright.tables import CONTACT_KEY, RAW_CONTACTS, SHEET_COLUMNS

# Cell values that are treated as null.
MISSING_MARKERS = frozenset({"", "NA", "N/A", "n/a", "NULL", "null"})

# A task's memory budget for caching a workbook's shared strings, and the overhead per string.
HELD_STRING_BYTES = 16 << 20
_BYTES_BESIDE_A_STRING = 128

# Pickle the xlsx module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000
_DECODED_DDL = (
    f"{RAW_CONTACTS.ddl}, absent_columns array<string>, string_nos array<bigint>, "
    "string_no bigint, text string, readable boolean"
)
_DECODED_SCHEMA = pa.schema(
    [("src_file", pa.string()), ("src_row", pa.int64())]
    + [(name, pa.string()) for name in SHEET_COLUMNS]
    + [("absent_columns", pa.list_(pa.string())), ("string_nos", pa.list_(pa.int64()))]
    + [("string_no", pa.int64()), ("text", pa.string()), ("readable", pa.bool_())]
)


@dataclass(frozen=True)
class WorkbookReadResult:
    """Raw contact rows from the valid files, and the path and reason for each rejected file."""

    contacts: DataFrame
    rejected: DataFrame


def decode_workbooks(
    files: DataFrame, missing_markers: frozenset[str] = MISSING_MARKERS
) -> DataFrame:
    """Decode workbooks, given as path and content or as the output of `distribute_files`, into three row types.

    - Data rows (`src_row` set): the non-empty rows of the first worksheet, with columns matched by header name. Cells
      whose shared string was not cached are left empty, and `string_nos` holds their string indexes in column order.
    - Shared string rows (`string_no` set): the `text` of an uncached shared string.
    - Status rows (`readable` set): one final row per file, indicating whether it was read to the end. A corrupt file
      may emit other rows before its status row.
    """
    always_cached = missing_markers.union(SHEET_COLUMNS)
    max_cache_bytes = HELD_STRING_BYTES

    def parse_workbook(archive: BinaryIO) -> Iterator[dict]:
        """Yield a workbook's rows. Null markers and column names are always cached, as filtering depends on them."""
        workbook, cache, bytes_left, string_count = (
            xlsx.Workbook(archive),
            {},
            max_cache_bytes,
            0,
        )
        for string_count, text in enumerate(workbook.shared_strings(), 1):
            bytes_left -= len(text) + _BYTES_BESIDE_A_STRING
            if bytes_left >= 0 or text in always_cached:
                cache[string_count - 1] = text
            else:
                yield {"string_no": string_count - 1, "text": text}

        header = {}
        for row_number, cells in workbook.rows():
            cells = {column: cache.get(cell, cell) for column, cell in cells.items()}
            deferred = {
                column: cell for column, cell in cells.items() if isinstance(cell, int)
            }
            if not all(
                0 <= string_no < string_count for string_no in deferred.values()
            ):
                raise LookupError("A cell refers to a shared string that is absent")
            values = {
                column: cell
                for column, cell in cells.items()
                if cell not in missing_markers
            }
            if row_number == 1:
                header = {
                    text: column for column, text in sorted(cells.items(), reverse=True)
                }
                yield {
                    "absent_columns": [
                        name for name in SHEET_COLUMNS if name not in header
                    ]
                }
            elif values:
                values |= dict.fromkeys(deferred, "")
                string_nos = [deferred.get(header.get(name)) for name in SHEET_COLUMNS]
                fields = {name: values.get(header.get(name)) for name in SHEET_COLUMNS}
                yield {
                    "src_row": row_number,
                    "string_nos": string_nos if set(string_nos) != {None} else None,
                    **fields,
                }

    def decode_file(file: dict, opener: FileOpener) -> Iterator[dict]:
        file_metadata = {"src_file": file["path"], "absent_columns": SHEET_COLUMNS}
        readable = True
        with (
            opener.open(file["uri"], 0, file["end"])
            if "uri" in file
            else io.BytesIO(file["content"])
        ) as archive:
            try:
                for row in parse_workbook(archive):
                    if "absent_columns" in row:
                        file_metadata |= row
                    else:
                        yield file_metadata | row
            except xlsx.UNREADABLE_ERRORS:
                readable = False
        yield file_metadata | {"readable": readable}

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = FileOpener()
        files = (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for chunk in batched(
            (row for file in files for row in decode_file(file, opener)),
            _ROWS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunk, pa.struct(_DECODED_SCHEMA))
            )

    input_columns = ["uri", "end"] if "uri" in files.columns else ["content"]
    return files.select("path", *input_columns).mapInArrow(
        decode_partition, _DECODED_DDL
    )


def decode_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    return decode_workbooks(distribute_files(spark, folder.listing(spark)))


def validate_workbooks(decoded: DataFrame) -> DataFrame:
    """Classify each file as 'unreadable', 'missing_columns' or 'ok', with total and complete row counts if it is ok."""
    is_complete = F.col("company_name").isNotNull() & F.col("hr_email").isNotNull()
    is_missing = {
        name: F.col("readable") & F.array_contains("absent_columns", name)
        for name in CONTACT_KEY
    }
    file_stats = decoded.groupBy(F.col("src_file").alias("path")).agg(
        F.bool_and("readable").alias("readable"),
        F.array_compact(
            F.array(
                *(F.when(F.bool_or(cond), name) for name, cond in is_missing.items())
            )
        ).alias("lacking"),
        F.count("src_row").alias("total_rows"),
        F.count_if(is_complete).alias("complete_rows"),
    )
    is_readable = F.col("readable")
    is_valid = is_readable & (F.size("lacking") == 0)
    return file_stats.select(
        "path",
        F.when(is_valid, "ok")
        .when(is_readable, "missing_columns")
        .otherwise("unreadable")
        .alias("verdict"),
        F.when(is_readable, F.col("lacking")).alias("missing_columns"),
        *(
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("total_rows", "complete_rows")
        ),
    )


def _resolve_shared_strings(rows: DataFrame, shared_strings: DataFrame) -> DataFrame:
    """Join deferred cells to their shared strings. Only a row's first deferred cell carries the full row payload."""
    first_deferred = (
        F.array_position(
            F.transform("string_nos", lambda string_no: string_no.isNotNull()), True
        )
        - 1
    )
    cells = (
        rows.select("*", F.posexplode("string_nos").alias("column", "string_no"))
        .filter(F.col("string_no").isNotNull())
        .withColumn(
            "row",
            F.when(
                F.col("column") == first_deferred,
                F.struct(*RAW_CONTACTS.columns, "absent_columns"),
            ),
        )
        .select("origin", "src_file", "string_no", "column", "row")
    )
    text_aggs = (
        F.max(F.when(F.col("column") == i, F.col("text"))).alias(name)
        for i, name in enumerate(SHEET_COLUMNS)
    )
    joined = skew_safe_join(cells, shared_strings, ["src_file", "string_no"])
    pivoted = joined.groupBy("origin").agg(
        F.first("row", ignorenulls=True).alias("row"), *text_aggs
    )
    resolved_columns = (
        F.coalesce(name, f"row.{name}").alias(name) for name in SHEET_COLUMNS
    )
    return pivoted.select(
        "row.src_file", "row.src_row", *resolved_columns, "row.absent_columns"
    )


def read_workbooks(spark: SparkSession, folder: Folder) -> WorkbookReadResult:
    """Read a folder of workbooks, decoding each once. Reject files that are unreadable or lack a required column."""
    is_invalid = ~F.col("readable") | F.arrays_overlap(
        "absent_columns", F.lit(list(CONTACT_KEY))
    )
    metrics = ObservedMetrics(deferred=F.count("string_nos"))
    decoded = write_scratch_table(decode_folder(spark, folder), metrics)
    invalid_files = decoded.filter(F.col("readable").isNotNull() & is_invalid)

    rows = decoded.filter(F.col("src_row").isNotNull())
    contacts = rows.filter(F.col("string_nos").isNull()).select(
        *RAW_CONTACTS.columns, "absent_columns"
    )
    if metrics["deferred"]:
        # A malformed sheet may repeat a row number, so identify rows by their position in the scratch table.
        row_id = F.struct("_metadata.file_name", "_metadata.row_index").alias("origin")
        deferred = rows.filter(F.col("string_nos").isNotNull()).select(
            *contacts.columns, "string_nos", row_id
        )
        shared_strings = decoded.filter(F.col("string_no").isNotNull()).select(
            "src_file", "string_no", "text"
        )
        contacts = union_by_name(
            contacts, _resolve_shared_strings(deferred, shared_strings)
        )

    reason = F.concat_ws(": ", "verdict", F.array_join("missing_columns", ", ")).alias(
        "reason"
    )
    rejected = validate_workbooks(invalid_files).select("path", reason)
    return WorkbookReadResult(
        contacts.join(invalid_files.select("src_file"), "src_file", "left_anti"),
        rejected,
    )
