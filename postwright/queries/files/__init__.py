"""Queries over the files in operators' folders: workbooks, logs, accounts, saved state, templates and attachments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import quality
from postwright.operators.relational import repartition_for_parallelism
from postwright.plans import contacts
from postwright.queries.snapshot import (
    read_archived_files,
    read,
    restore_archived_files,
    create_scratch_store,
)
from postwright.session import new_scratch_path
from postwright.sources import json_files, workbooks
from postwright.sources.folders import restore_files
from postwright.tables import (
    COMPANIES,
    DATA_FILES,
    HOST_FILES,
    LEDGER,
    MAIL_TEMPLATES,
    REJECTED_TEMPLATES,
)


def load_contact_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, clean, deduplicate and load a folder of workbooks, then return the companies table."""
    store = create_scratch_store(spark, folder, COMPANIES, LEDGER)
    contacts.load_workbooks(
        store, restore_archived_files(spark, folder, "workbook"), allow_empty=True
    )
    return store.read(COMPANIES)


def validate_contact_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Report which workbooks are unreadable or missing required columns, and the completeness of the rest."""
    # Decoding costs far more than shuffling the bytes, so repartition the files evenly first.
    files = repartition_for_parallelism(read_archived_files(spark, folder, "workbook"))
    return workbooks.validate_workbooks(workbooks.decode_workbooks(files))


def import_run_state(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each operator folder's saved exhausted senders and cursor, falling back to defaults if they are corrupt."""
    return json_files.parse_run_states(read(spark, folder, DATA_FILES))


def audit_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Check each attachment's existence, size and file type."""
    return quality.audit_attachments(
        read(spark, folder, MAIL_TEMPLATES),
        read_archived_files(spark, folder, "attachment"),
    )
