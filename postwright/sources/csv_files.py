"""CSV I/O that round-trips quotes, line breaks, leading and trailing whitespace, empty strings and nulls."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from postwright.functions.times import parse_timestamp, format_utc_timestamp
from postwright.tables import Table

# UTF-8 with a header row. Quotes are escaped by doubling.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without an explicit line separator, Spark detects one per file and normalizes line breaks inside quoted fields.
LINE_SEPARATOR = "\n"

# Null is written as an empty field and '' as two quotes. Spark only distinguishes them on read if nullValue
# is set to some other string, so use a sentinel made of Unicode noncharacters.
_UNUSED_NULL_MARKER = "\uffff\ufffe"

# Multiline CSV files are not splittable across tasks, so cap the number of records per file.
_RECORDS_PER_FILE = 1_000_000


def _timestamp_columns(table: Table) -> list[str]:
    return [name for name, data_type in table.types.items() if data_type == "timestamp"]


def write_csv(df: DataFrame, table: Table, folder: str, *partition_cols: str) -> None:
    """Write CSV files to a new folder, partitioned by any extra `partition_cols`.

    Timestamps are formatted as UTC strings with second precision.
    """
    formatted_df = df.select(*table.columns, *partition_cols).withColumns(
        {name: format_utc_timestamp(name) for name in _timestamp_columns(table)}
    )
    writer = formatted_df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=_RECORDS_PER_FILE
    ).partitionBy(*partition_cols)
    writer.csv(folder, lineSep=LINE_SEPARATOR)


def configure_csv_reader[Reader: (DataFrameReader, DataStreamReader)](
    reader: Reader, table: Table
) -> Reader:
    """Configure a reader for a table's CSV files. Timestamps are read as strings for `parse_timestamp_columns`."""
    raw_table = Table(
        table.name, table.types | dict.fromkeys(_timestamp_columns(table), "string")
    )
    return reader.schema(raw_table.ddl).options(
        **CSV_OPTIONS, multiLine=True, nullValue=_UNUSED_NULL_MARKER
    )


def parse_timestamp_columns(df: DataFrame, table: Table) -> DataFrame:
    return df.withColumns(
        {name: parse_timestamp(F.col(name)) for name in _timestamp_columns(table)}
    )


def read_csv(
    spark: SparkSession, table: Table, *folders: str, **options: str
) -> DataFrame:
    """Read CSV files written by `write_csv`."""
    return parse_timestamp_columns(
        configure_csv_reader(spark.read.options(**options), table).csv(
            list(folders), lineSep=LINE_SEPARATOR
        ),
        table,
    )
