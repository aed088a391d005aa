"""Queries for contact sheet data quality and the results of loading or merging the sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import contacts, quality
from postwright.plans import contacts as jobs
from postwright.queries.snapshot import (
    read,
    read_tables,
    table_path,
    create_scratch_store,
)
from postwright.sources.folders import Folder
from postwright.tables import COMPANIES, CONTACT_KEY, LEDGER, RAW_CONTACTS


def refresh_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the companies table from the sheets, keeping each contact's first row and assigning sequential ids."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    jobs.refresh_companies(
        store, Folder(table_path(folder, RAW_CONTACTS)), allow_empty=True
    )
    return store.read(COMPANIES)


def merge_new_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge new contacts from the sheets, preserving mailing history. Returns all companies with an `added` flag."""
    store = create_scratch_store(spark, folder, COMPANIES)
    report = jobs.merge_contacts(store, Folder(table_path(folder, RAW_CONTACTS)))
    merged = store.read(COMPANIES).withColumn(
        "added", F.col("id") >= report.first_new_id
    )
    return merged.select(
        "id", *CONTACT_KEY, "industry", "position", "status", "sent_timestamp", "added"
    )


def reload_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report which contacts a full reload would add, drop, keep or email again."""
    return contacts.compute_reload_impact(
        *read_tables(spark, folder, RAW_CONTACTS, COMPANIES)
    )


def contact_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per sheet that pass cleaning and result in a successful send."""
    return contacts.compute_contact_funnel(
        *read_tables(spark, folder, RAW_CONTACTS, COMPANIES)
    )


def profile_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Profile empty cells, malformed and duplicate addresses, and completeness, per sheet and overall."""
    return quality.profile_contacts(
        spark.read.parquet(table_path(folder, RAW_CONTACTS))
    )


def contact_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Return one human-readable warning per type of data quality issue, per sheet and overall."""
    return quality.build_profile_warnings(profile_contacts(spark, folder))


def flag_valid_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each sheet row's email address is valid, before and after cleaning."""
    return quality.flag_valid_emails(read(spark, folder, RAW_CONTACTS))
