"""Read Parquet files with different schemas in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from postwright.tables import (
    COMPANIES,
    COMPANY_DEFAULTS,
    CONTACT_KEY,
    Table,
    require_columns,
)

# Default for a string column that is missing from a file. Unicode noncharacters cannot be mistaken for real data.
MISSING_COLUMN_SENTINEL = "\uffffabsent\uffff"


def schema_with_defaults(table: Table, defaults: Mapping[str, int | str]) -> StructType:
    """Build a read schema that fills missing columns with their defaults while preserving stored nulls.

    It uses the same field metadata that ALTER TABLE ... ADD COLUMN ... DEFAULT sets on a catalog table.
    """
    literals = {
        name: f"'{value}'" if isinstance(value, str) else str(value)
        for name, value in defaults.items()
    }
    return StructType(
        [
            (
                StructField(
                    field.name,
                    field.dataType,
                    metadata={"EXISTS_DEFAULT": literals[field.name]},
                )
                if field.name in literals
                else field
            )
            for field in StructType.fromDDL(table.ddl)
        ]
    )


def required_column(name: str, is_missing: Column, file_path: Column) -> Column:
    """Return column `name`, failing the scan with the file path on the first row where it is missing."""
    message = F.concat(file_path, F.lit(f": missing required columns {name}"))
    return F.when(is_missing, F.raise_error(message)).otherwise(F.col(name))


def read_company_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read company files of any schema version into the current schema. Only id, name and address are required."""
    stored_columns = spark.read.option("mergeSchema", True).parquet(*paths).columns
    require_columns(stored_columns, ["id", *CONTACT_KEY], COMPANIES.name)
    schema = schema_with_defaults(
        COMPANIES,
        COMPANY_DEFAULTS | dict.fromkeys(CONTACT_KEY, MISSING_COLUMN_SENTINEL),
    )
    is_missing = {"id": F.col("id").isNull()} | {
        name: F.col(name) == MISSING_COLUMN_SENTINEL for name in CONTACT_KEY
    }
    validated_columns = {
        name: required_column(name, condition, F.col("_metadata.file_path"))
        for name, condition in is_missing.items()
    }
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .select(
            *(
                validated_columns.get(name, F.col(name)).alias(name, metadata={})
                for name in COMPANIES.columns
            )
        )
    )
