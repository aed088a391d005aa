"""Read Parquet, CSV or xlsx contact sheets as raw contact rows with their source file and row number."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postwright.operators.relational import skew_safe_join
from postwright.session import write_scratch_table
from postwright.sources.byte_ranges import FileSplit
from postwright.sources.folders import Folder
from postwright.sources.layouts import (
    MISSING_COLUMN_SENTINEL,
    required_column,
    schema_with_defaults,
)
from postwright.sources.text_files import (
    ends_in_quotes,
    field_value,
    raw_fields,
    read_records,
)
from postwright.sources.workbooks import read_workbooks
from postwright.tables import CONTACT_KEY, RAW_CONTACTS, SHEET_COLUMNS, SchemaError


def read_sheets(
    spark: SparkSession, folder: Folder, file_format: str = "parquet"
) -> DataFrame:
    """Read all sheets in a folder, with cells as strings and unknown columns dropped.

    Sheets may have different columns; `absent_columns` lists the optional ones missing from a row's sheet.
    A sheet without the name or address column raises an error. A Parquet or CSV file that consolidates several
    sheets may provide its own src_file and src_row.
    """
    readers = {
        "parquet": _read_parquet_sheets,
        "csv": _read_csv_folder,
        "xlsx": _read_workbook_sheets,
    }
    if file_format not in readers:
        raise ValueError(
            f"Contact sheets are read from {' or '.join(readers)}, not from {file_format}"
        )
    return readers[file_format](spark, folder).select(
        *RAW_CONTACTS.columns, "absent_columns"
    )


def stream_parquet_sheets(
    spark: SparkSession, reader: DataStreamReader, folder: Folder
) -> DataFrame:
    """Stream Parquet sheets as they arrive in a folder. See `read_sheets` for the output."""
    return _read_parquet_rows(reader, folder.path, folder.name_of(spark))


def _read_workbook_sheets(spark: SparkSession, folder: Folder) -> DataFrame:
    workbooks = read_workbooks(spark, folder)
    for rejected_file in workbooks.rejected.take(1):
        raise SchemaError(f"{rejected_file.path}: {rejected_file.reason}")
    return workbooks.contacts


def _read_csv_folder(spark: SparkSession, folder: Folder) -> DataFrame:
    return read_csv_sheets(spark, folder.listing(spark))


def _read_parquet_sheets(spark: SparkSession, folder: Folder) -> DataFrame:
    return folder.scan(
        spark,
        lambda source: _read_parquet_rows(
            source.reader(spark), source.path, source.name_of(spark)
        ),
    )


def _read_parquet_rows(
    reader: DataFrameReader | DataStreamReader, path: str, file_name: Column
) -> DataFrame:
    schema = schema_with_defaults(
        RAW_CONTACTS, dict.fromkeys(SHEET_COLUMNS, MISSING_COLUMN_SENTINEL)
    )
    is_missing = {
        name: F.col(name) == MISSING_COLUMN_SENTINEL for name in SHEET_COLUMNS
    }
    return (
        reader.schema(schema)
        .parquet(path)
        .withColumns(
            {
                "src_file": F.coalesce("src_file", file_name),
                "src_row": F.coalesce("src_row", F.col("_metadata.row_index") + 1),
                "absent_columns": F.array_compact(
                    F.array(
                        *(
                            F.when(condition, name)
                            for name, condition in is_missing.items()
                        )
                    )
                ),
                **{
                    name: F.when(~condition, F.col(name))
                    for name, condition in is_missing.items()
                },
                **{
                    name: required_column(name, is_missing[name], file_name)
                    for name in CONTACT_KEY
                },
            }
        )
    )


def _raise_file_error(message: Column) -> Column:
    return F.raise_error(F.concat_ws(": ", "path", message))


def _header_indices(header: Column) -> Column:
    """Return the header index of each known column, or -1 if it is missing.

    Only these indices are joined to the records, so the overhead does not grow with the width of the header.
    """
    names = F.transform(raw_fields(header), field_value)
    indices = F.struct(
        *(
            (F.array_position(names, name) - 1).cast("int").alias(name)
            for name in RAW_CONTACTS.columns
        )
    )
    missing_required = F.array_join(
        F.array_except(F.lit(list(CONTACT_KEY)), names), ", "
    )
    has_bare_cr = F.exists(
        raw_fields(header), lambda field: field.rlike(r'\A(?:"[^"]*+")*+[^\r]*\r')
    )
    return (
        F.when(has_bare_cr, _raise_file_error(F.lit("lines must end in LF or CRLF")))
        .when(
            missing_required != "",
            _raise_file_error(
                F.concat(F.lit("missing required columns "), missing_required)
            ),
        )
        .otherwise(indices)
    )


def _map_cells_by_header(records_df: DataFrame) -> DataFrame:
    """Convert CSV records with path, line_no and header indices (`places`) to raw contact rows."""
    unclosed_quote_error = _raise_file_error(
        F.concat(F.lit("quotes are never closed in line "), "line_no")
    )
    fields = F.when(ends_in_quotes(F.col("record")), unclosed_quote_error).otherwise(
        raw_fields(F.col("record"))
    )
    cells = {
        name: field_value(F.get("fields", F.col("places")[name]))
        for name in RAW_CONTACTS.columns
    }
    missing_columns = F.array_compact(
        F.array(*(F.when(F.col("places")[name] < 0, name) for name in SHEET_COLUMNS))
    )
    return records_df.withColumn("fields", fields).select(
        F.coalesce(cells["src_file"], "path").alias("src_file"),
        F.coalesce(cells["src_row"].try_cast("bigint"), "line_no").alias("src_row"),
        *(cells[name].alias(name) for name in SHEET_COLUMNS),
        missing_columns.alias("absent_columns"),
    )


def read_csv_sheets(spark: SparkSession, files: Sequence[FileSplit]) -> DataFrame:
    """Read the given CSV files as contact sheets. See `read_sheets` for the output."""
    records_df = read_records(spark, files)
    first_records_df = records_df.groupBy("path").agg(
        F.min(F.struct("line_no", "record")).alias("first")
    )
    headers_df = first_records_df.select(
        "path",
        F.col("first.line_no").alias("top"),
        _header_indices(F.col("first.record")).alias("places"),
    )
    return _map_cells_by_header(
        skew_safe_join(records_df, write_scratch_table(headers_df), "path").filter(
            F.col("line_no") > F.col("top")
        )
    )
