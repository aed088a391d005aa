"""Jobs that validate incoming contact files, and load, merge and migrate the companies table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators.contacts import (
    build_companies_from_sheets,
    conform_companies,
    build_new_companies,
)
from postwright.operators.quality import profile_contacts, build_profile_warnings
from postwright.plans.run_state import CURSOR, abandon_run, require_run_recorded
from postwright.session import ObservedMetrics, materialize
from postwright.sources.folders import Folder
from postwright.sources.layouts import read_company_files
from postwright.sources.sheets import read_sheets
from postwright.sources.store import Store
from postwright.sources.workbooks import (
    decode_folder,
    read_workbooks,
    validate_workbooks,
)
from postwright.tables import COMPANIES, LEDGER, REJECTED_WORKBOOKS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SheetQualityReport:
    """Per-sheet and overall data quality metrics, and a warning for each problem found."""

    profiles: DataFrame
    warnings: DataFrame


@dataclass(frozen=True)
class WorkbookReport:
    """The number of companies loaded, and the path and reason of each rejected file."""

    loaded: int
    rejected: DataFrame


@dataclass(frozen=True)
class MergeReport:
    """The number of companies added. Their ids start at `first_new_id`."""

    added: int
    first_new_id: int


def check_workbooks(spark: SparkSession, folder: Folder) -> DataFrame:
    """Report which workbooks in a folder can be loaded, and how complete their rows are."""
    return validate_workbooks(decode_folder(spark, folder))


def check_sheets(
    spark: SparkSession, folder: Folder, file_format: str = "parquet"
) -> SheetQualityReport:
    """Report empty cells and malformed or duplicate addresses in Parquet, CSV or xlsx sheets."""
    profiles = materialize(profile_contacts(read_sheets(spark, folder, file_format)))
    return SheetQualityReport(profiles, build_profile_warnings(profiles))


def _reload_companies(store: Store, raw_contacts: DataFrame, allow_empty: bool) -> int:
    """Overwrite companies. Ids restart at 1, so references to old ids must be recorded first or cleared atomically."""
    require_run_recorded(store)
    write_metrics = ObservedMetrics(rows=F.count("*"))
    with store.transaction():
        store.replace(
            COMPANIES, build_companies_from_sheets(raw_contacts), write_metrics
        )
        if not (loaded_count := write_metrics["rows"]) and not allow_empty:
            raise ValueError(
                "The delivery holds no contacts, so the stored tables were kept"
            )
        store.clear(LEDGER)
        store.save_state(CURSOR, 0)
        abandon_run(store)
    log.info("Loaded %d companies", loaded_count)
    return loaded_count


def load_workbooks(
    store: Store, folder: Folder, allow_empty: bool = False
) -> WorkbookReport:
    """Overwrite the companies table with the contacts from a folder of workbooks, and truncate the ledger.

    Files that are unreadable or lack a required column are skipped and listed in the rejected_workbooks table.
    Input with no contacts is most likely a mistake, so it raises an error unless `allow_empty` is set.
    """
    workbooks = read_workbooks(store.spark, folder)
    with store.transaction():
        rejected = store.replace(REJECTED_WORKBOOKS, workbooks.rejected)
        return WorkbookReport(
            _reload_companies(store, workbooks.contacts, allow_empty), rejected
        )


def refresh_companies(
    store: Store,
    folder: Folder,
    file_format: str = "parquet",
    allow_empty: bool = False,
) -> int:
    """Overwrite the companies table with the contacts from Parquet, CSV or xlsx sheets, and truncate the ledger.

    A sheet that lacks a required column fails the job before anything is written. Input with no contacts raises an
    error unless `allow_empty` is set. Returns the number of companies loaded.
    """
    return _reload_companies(
        store, read_sheets(store.spark, folder, file_format), allow_empty
    )


def merge_contacts(
    store: Store, folder: Folder, file_format: str = "parquet"
) -> MergeReport:
    """Append new contacts from Parquet, CSV or xlsx sheets. Unlike a full reload, this preserves the send history."""
    raw_contacts = read_sheets(store.spark, folder, file_format)
    first_id = store.next_id(COMPANIES)
    write_metrics = ObservedMetrics(rows=F.count("*"))
    store.append(
        COMPANIES,
        build_new_companies(store.read_or_empty(COMPANIES), raw_contacts, first_id),
        write_metrics,
    )
    log.info("Added %d companies", write_metrics["rows"])
    return MergeReport(write_metrics["rows"], first_id)


def migrate_companies(store: Store) -> DataFrame:
    """Migrate the companies table from legacy schemas to the current schema, and return it."""
    if not store.paths(COMPANIES):
        return store.read(COMPANIES)
    return store.replace(
        COMPANIES,
        conform_companies(read_company_files(store.spark, *store.paths(COMPANIES))),
    )
