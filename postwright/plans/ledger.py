"""Jobs that update and reconcile the companies table, the ledger and the send log."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.times import timestamp_literal, to_utc_date
from postwright.operators import recording
from postwright.operators.reconcile import reconcile_batch
from postwright.operators.reduction import StagedBatch, stage_batch
from postwright.operators.relational import collect_scalar, union_by_name
from postwright.operators.repair import compute_repairs
from postwright.session import (
    ObservedMetrics,
    write_scratch_table,
    run_concurrently,
    observe_metrics,
)
from postwright.sources.store import Store
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    LEDGER,
    QUARANTINED_LEDGER,
    REPAIR_LOG,
    RUN_CHECK,
    SEND_LOG,
    SEND_OUTCOMES,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UpsertReport:
    """Result of a ledger upsert. Inserted ids start at `first_new_id`; `skipped` counts outcomes of unknown companies."""

    updated_rows: DataFrame
    first_new_id: int
    skipped: int


@dataclass(frozen=True)
class BackfillReport:
    """Counts of companies processed, added and skipped by a backfill, and the resulting counts for both tables."""

    processed: int
    added: int
    skipped: int
    first_new_id: int
    attempted_companies: int
    ledger_rows: int
    counts_match: bool


@dataclass(frozen=True)
class MarkReport:
    """The count and rows of the companies marked as sent, and the report of the subsequent backfill."""

    marked: int
    marked_rows: DataFrame
    backfill: BackfillReport


@dataclass(frozen=True)
class SyncReport:
    """Result of a sync. `sources` maps each updated company's id to the `source_ledger_id` its result came from."""

    updated: int
    sources: DataFrame


def filter_unseen_outcomes(
    store: Store, seen_table: Table, outcomes: DataFrame
) -> DataFrame:
    """Return the deduplicated outcomes whose `message_id` is not yet in `seen_table`."""
    deduplicated = SEND_OUTCOMES.project(outcomes).distinct()
    if not store.has(seen_table):
        return deduplicated
    batch = stage_batch(deduplicated, "message_id")
    return batch.rows.join(
        batch.narrow(store.read(seen_table), "message_id"), "message_id", "left_anti"
    )


def _get_updated_companies(store: Store, results: StagedBatch) -> DataFrame:
    return recording.apply_results_to_companies(
        results.narrow(store.read(COMPANIES), "id"), results.rows
    )


def _stage_companies(
    store: Store, results: StagedBatch, *metrics: ObservedMetrics
) -> tuple[DataFrame, list[str]]:
    """Stage the updated companies and return them with the dates of their previous attempts.

    Writing to a scratch table gives Spark size statistics, so it can broadcast a small batch in large ledger joins.
    """
    attempt_metrics = ObservedMetrics(
        days=F.collect_set(to_utc_date("previous_attempt").cast("string"))
    )
    updated = write_scratch_table(
        COMPANIES.project(
            observe_metrics(_get_updated_companies(store, results), attempt_metrics)
        ),
        *metrics
    )
    return updated, attempt_metrics["days"]


def _merge_into_ledger(
    store: Store, updated: DataFrame, results: StagedBatch, attempted_days: list[str]
) -> DataFrame:
    """Rewrite the ledger partitions that contain the `updated` companies. First-time sends are append-only.

    Attempts are recorded in both tables, so the `attempted_days` partitions are rewritten without a lookup and are
    read only once. All other partitions are searched by key.
    """
    sends = recording.attempts_to_sends(updated)
    candidate_rows = results.narrow(
        store.read_other_parts(LEDGER, attempted_days), "company_id"
    )
    matched_days = collect_scalar(
        candidate_rows.join(sends, "company_id", "left_semi"),
        F.collect_set(LEDGER.partition()),
    )
    with store.transaction():
        stale_rows = store.take_out(
            LEDGER,
            {*attempted_days, *matched_days},
            sends.select("company_id").distinct(),
        )
        updated_rows = recording.apply_sends_to_ledger(stale_rows, sends)
        new_rows = recording.build_initial_ledger_rows(
            sends, stale_rows, results, store.next_id(LEDGER)
        )
        store.append(LEDGER, union_by_name(updated_rows, new_rows))
    return updated_rows


def record_results(
    store: Store, results: StagedBatch, messages: DataFrame, *metrics: ObservedMetrics
) -> DataFrame:
    """Write the output of `recording.get_latest_results` to companies and ledger atomically, keeping them consistent.

    Also appends the outcomes of the new `messages` to the send log. Returns the updated companies, on which `metrics`
    are observed.
    """
    partition_metrics = ObservedMetrics(parts=F.collect_set(COMPANIES.partition()))
    updated, attempted_days = _stage_companies(
        store, results, partition_metrics, *metrics
    )

    def merge_updates(existing: DataFrame) -> DataFrame:
        return union_by_name(existing.join(updated, "id", "left_anti"), updated)

    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.rewrite(COMPANIES, partition_metrics["parts"], merge_updates),
            lambda: _merge_into_ledger(store, updated, results, attempted_days),
            lambda: store.append(
                SEND_LOG,
                recording.build_send_log_records(
                    recording.outcomes_to_sends(messages, updated)
                ),
            ),
        )
    return updated


def apply_outcomes(store: Store, outcomes: DataFrame) -> DataFrame:
    """Set each company's timestamp, status and error from its latest outcome. Returns the updated companies."""
    return store.upsert(
        COMPANIES,
        _get_updated_companies(
            store, stage_batch(recording.get_latest_results(outcomes), "company_id")
        ),
    )


def upsert_ledger(store: Store, outcomes: DataFrame) -> UpsertReport:
    """Update all of a company's ledger rows with its latest outcome, or insert a row if it has none."""
    results = stage_batch(recording.get_latest_results(outcomes), "company_id")
    first_id = store.next_id(LEDGER)
    updated_companies, attempted_days = _stage_companies(store, results)
    updated_rows = _merge_into_ledger(store, updated_companies, results, attempted_days)
    skipped = recording.find_unmatched_outcomes(outcomes, updated_companies).count()
    log.info("Skipped %d outcomes of unknown companies", skipped)
    return UpsertReport(updated_rows, first_id, skipped)


def check_batch(store: Store, batch: StagedBatch) -> DataFrame:
    """Reconcile a batch across companies and ledger and write the result to run_check. Warns of and returns mismatches."""
    is_mismatch = F.col("verdict") != "match"
    metrics = ObservedMetrics(
        companies=F.count("*"), disagreeing=F.count_if(is_mismatch)
    )
    reconciled = reconcile_batch(
        store.read(COMPANIES), store.read_or_empty(LEDGER), batch
    )
    check_results = store.replace(RUN_CHECK, reconciled, metrics)
    if metrics["disagreeing"]:
        log.warning(
            "%d of %d companies are unknown or differ in the ledger",
            metrics["disagreeing"],
            metrics["companies"],
        )
    return check_results.filter(is_mismatch)


def check_companies(store: Store, companies: DataFrame) -> DataFrame:
    """Reconcile the companies table with the ledger for each `company_id` in `companies`, such as a run's outbox."""
    batch = stage_batch(companies.select("company_id").distinct(), "company_id")
    return reconcile_batch(store.read(COMPANIES), store.read(LEDGER), batch)


def append_send_log(store: Store, outcomes: DataFrame) -> DataFrame:
    """Append one record per message to the CSV send log, creating the log if needed. Returns the appended records."""
    sends = recording.outcomes_to_sends(
        SEND_OUTCOMES.project(outcomes).distinct(), store.read(COMPANIES)
    )
    return store.append(SEND_LOG, recording.build_send_log_records(sends))


def backfill_ledger(store: Store, min_id: int | None = None) -> BackfillReport:
    """Backfill attempted companies whose name and address are missing from the ledger, optionally from `min_id` on."""
    companies = store.read(COMPANIES)
    ledger = store.read(LEDGER)
    first_id = store.next_id(LEDGER)
    in_range = F.lit(True) if min_id is None else F.col("id") >= min_id
    attempted_companies = companies.filter(F.col("sent_timestamp").isNotNull())
    write_metrics = ObservedMetrics(rows=F.count("*"))
    attempted_count, processed_count = collect_scalar(
        attempted_companies, F.struct(F.count("*"), F.count_if(in_range))
    )
    store.append(
        LEDGER,
        recording.build_backfill_rows(
            companies.filter(in_range), ledger, first_id, processed_count
        ),
        write_metrics,
    )
    added_count = write_metrics["rows"]
    ledger_count = ledger.count() + added_count
    report = BackfillReport(
        processed_count,
        added_count,
        processed_count - added_count,
        first_id,
        attempted_count,
        ledger_count,
        attempted_count == ledger_count,
    )
    log.info("%s", report)
    return report


def mark_sent_through(store: Store, target_id: int, as_of: datetime) -> MarkReport:
    """Mark the companies up to `target_id` as manually sent, then backfill the ledger.

    Both steps are idempotent, so a rerun completes a job that failed between them.
    """
    write_metrics = ObservedMetrics(rows=F.count("*"))
    marked_rows = store.upsert(
        COMPANIES,
        recording.mark_sent_up_to_id(store.read(COMPANIES), target_id, as_of),
        write_metrics,
    )
    log.info("Marked %d companies", write_metrics["rows"])
    return MarkReport(write_metrics["rows"], marked_rows, backfill_ledger(store))


def mark_sent_by_name(store: Store, names: DataFrame, as_of: datetime) -> DataFrame:
    """Record emails sent outside the system, identified by `company_name`. Returns the new ledger rows."""
    return store.append(
        LEDGER,
        recording.build_ledger_rows_by_name(
            names, store.read(COMPANIES), as_of, store.next_id(LEDGER)
        ),
    )


def sync_companies(store: Store) -> SyncReport:
    """Update companies from newer ledger results, so that those already emailed are removed from the queue."""
    write_metrics = ObservedMetrics(rows=F.count("*"))
    synced = write_scratch_table(
        recording.apply_newer_ledger_results(store.read(COMPANIES), store.read(LEDGER)),
        write_metrics,
    )
    store.upsert(COMPANIES, synced)
    log.info("Updated %d companies from the ledger", write_metrics["rows"])
    return SyncReport(write_metrics["rows"], synced.select("id", "source_ledger_id"))


def repair_store(store: Store, as_of: datetime) -> DataFrame:
    """Repair orphaned, duplicate and conflicting records so that companies and ledger are consistent.

    Removed ledger rows are moved to a quarantine table. Returns the fixes, which are also appended to the repair log.
    """
    repairs = compute_repairs(
        store.read(COMPANIES), store.read(LEDGER), store.read_or_empty(CAMPAIGNS), as_of
    )
    with store.transaction():
        store.replace(LEDGER, repairs.ledger)
        store.upsert(COMPANIES, repairs.companies)
        store.append(QUARANTINED_LEDGER, repairs.quarantined)
        return store.append(
            REPAIR_LOG,
            repairs.fixes.withColumn("repaired_at", timestamp_literal(as_of)),
        ).drop("repaired_at")
