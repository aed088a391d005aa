"""State persisted between daily runs: unrecorded messages, the cursor and the senders that hit a quota.

Losing the last two costs at most a few wasted attempts, so they are reset when missing or unreadable.
"""

import logging
from datetime import date, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.times import as_utc, timestamp_literal
from postwright.operators import accounts
from postwright.operators.planning import queued
from postwright.operators.reduction import stage_batch
from postwright.operators.relational import union_by_name
from postwright.session import ObservedMetrics, materialize, observe_metrics
from postwright.sources.store import Store
from postwright.tables import (
    ADOPTED_MESSAGES,
    COMPANIES,
    EXHAUSTED_SENDERS,
    IMPORTED_SEND_LOG,
    OUTBOX,
    RECORDED_OUTCOMES,
    SEND_LOG,
    SENDER_ACCOUNTS,
)

log = logging.getLogger(__name__)

# State keys: the id of the last company processed, and the run whose incoming outcomes advanced the cursor to it.
CURSOR, CURSOR_RUN = "cursor", "cursor_run"

# State keys: the timestamp of the run with pending results, and whether its workers are known to have stopped.
OPEN_RUN, RUN_STOPPED = "open_run", "run_stopped"

# Spark error classes that indicate a missing or corrupt file.
_UNREADABLE_ERROR_CLASSES = ("PATH_NOT_FOUND", "FAILED_READ_FILE")


class UnrecordedRunError(RuntimeError):
    """Raised when messages from an earlier run may have been sent without being recorded."""


def read_run_messages(store: Store, run_at: datetime) -> DataFrame:
    return store.read_or_empty(OUTBOX).filter(
        F.col("run_at") == timestamp_literal(run_at)
    )


def open_run(store: Store, run_at: datetime) -> None:
    with store.transaction():
        store.save_state(OPEN_RUN, as_utc(run_at).isoformat())
        store.save_state(RUN_STOPPED, False)


def adopt_run(store: Store, messages: DataFrame, run_at: datetime) -> None:
    """Open an externally planned run, given the message_id and company_id of each of its messages."""
    if store.state.get(OPEN_RUN) == as_utc(run_at).isoformat():
        return
    require_run_recorded(store, stopped_will_do=True)
    adopted = (
        messages.select("message_id", "company_id")
        .distinct()
        .withColumn("run_at", timestamp_literal(run_at))
    )
    with store.transaction():
        store.append(ADOPTED_MESSAGES, adopted)
        open_run(store, run_at)


def read_open_run_messages(store: Store) -> DataFrame:
    """Return the company_id of each message in the open run, with its message_id if the run was adopted."""
    all_messages = union_by_name(
        store.read_or_empty(ADOPTED_MESSAGES),
        store.read_or_empty(OUTBOX).select("run_at", "company_id"),
    )
    return all_messages.filter(F.col("run_at") == _open_run_start_time(store)).drop(
        "run_at"
    )


def _open_run_start_time(store: Store) -> Column:
    return timestamp_literal(datetime.fromisoformat(store.state[OPEN_RUN]))


def find_pending_messages(store: Store) -> DataFrame:
    """Return the open run's messages that have no recorded outcome.

    Workers assign the ids of outbox messages, so those messages match any outcome for the same company since the run
    started. The join on company_id is only executed if the run has such messages.
    """
    messages = read_open_run_messages(store)
    outcomes = store.read_or_empty(RECORDED_OUTCOMES)
    has_id = F.col("message_id").isNotNull()
    recorded_companies = (
        outcomes.filter(F.col("ts") >= _open_run_start_time(store))
        .select("company_id")
        .distinct()
    )
    pending_by_company = messages.filter(~has_id).join(
        recorded_companies, "company_id", "left_anti"
    )
    if not store.has(ADOPTED_MESSAGES):
        return pending_by_company
    metrics = ObservedMetrics(without_id=F.count_if(~has_id))
    adopted_batch = stage_batch(
        observe_metrics(messages, metrics).filter(has_id), "message_id"
    )
    pending_by_id = adopted_batch.rows.join(
        adopted_batch.narrow(outcomes, "message_id"), "message_id", "left_anti"
    )
    return (
        union_by_name(pending_by_company, pending_by_id)
        if metrics["without_id"]
        else pending_by_id.select(*pending_by_company.columns)
    )


def require_run_recorded(store: Store, stopped_will_do: bool = False) -> None:
    """Raise UnrecordedRunError if the open run has a message for a company that is still queued."""
    run_at = store.state.get(OPEN_RUN)
    if run_at and not (stopped_will_do and store.state.get(RUN_STOPPED)):
        queued_companies = queued(store.read(COMPANIES)).select(
            F.col("id").alias("company_id")
        )
        if (
            not read_open_run_messages(store)
            .join(queued_companies, "company_id", "left_semi")
            .isEmpty()
        ):
            raise UnrecordedRunError(
                f"The run of {run_at} is not recorded; record its results or abandon it first"
            )


def update_run_status(store: Store, results: DataFrame, finished: bool) -> None:
    """Close the open run, or mark it as stopped, if any attempt or outcome in `results` belongs to it."""
    if store.state.get(OPEN_RUN):
        results_since_start = results.filter(F.col("ts") >= _open_run_start_time(store))
        run_companies = read_open_run_messages(store).select("company_id")
        if not results_since_start.join(
            run_companies.distinct(), "company_id", "left_semi"
        ).isEmpty():
            store.save_state(*((OPEN_RUN, None) if finished else (RUN_STOPPED, True)))


def abandon_run(store: Store) -> None:
    """Close the open run without waiting for more results. Its unrecorded companies may then be emailed again."""
    store.save_state(OPEN_RUN, None)


def load_cursor(store: Store) -> int:
    """Return the id of the last company processed by a run."""
    cursor = store.state.get(CURSOR)
    return cursor if isinstance(cursor, int) else 0


def advance_cursor(store: Store, company_id: int) -> None:
    """Move the cursor to the highest company id recorded by the open run, regardless of arrival order."""
    if run_at := store.state.get(OPEN_RUN):
        current_max_id = (
            load_cursor(store) if store.state.get(CURSOR_RUN) == run_at else company_id
        )
        with store.transaction():
            store.save_state(CURSOR, max(current_max_id, company_id))
            store.save_state(CURSOR_RUN, run_at)


def load_exhausted_senders(store: Store) -> DataFrame:
    """Load the saved quota errors, materializing them eagerly so that a corrupt file cannot fail a later step."""
    try:
        return materialize(store.read_or_empty(EXHAUSTED_SENDERS))
    except (PySparkException, Py4JJavaError) as error:
        if not any(
            error_class in str(error) for error_class in _UNREADABLE_ERROR_CLASSES
        ):
            raise
        log.warning("The saved exhausted senders are unreadable; going on without them")
        return EXHAUSTED_SENDERS.empty(store.spark)


def update_exhausted(store: Store, outcomes: DataFrame, as_of: datetime) -> DataFrame:
    """Add senders that just hit a quota, remove those whose cooldown has expired, and return the stored set."""
    senders_in_cooldown = accounts.get_senders_in_cooldown(
        accounts.union_quota_errors(store.read_or_empty(EXHAUSTED_SENDERS), outcomes),
        as_of,
    )
    return accounts.with_blocked_until(
        store.replace(EXHAUSTED_SENDERS, senders_in_cooldown)
    )


def save_quota_errors(store: Store, outcomes: DataFrame) -> None:
    """Save each sender's latest quota error. The current time is not needed, as planning checks cooldown expiry."""
    quota_errors = accounts.union_quota_errors(
        store.read_or_empty(EXHAUSTED_SENDERS), outcomes
    )
    store.replace(EXHAUSTED_SENDERS, accounts.get_latest_quota_errors(quota_errors))


def read_combined_send_log(
    store: Store, first_day: date | None = None, last_day: date | None = None
) -> DataFrame:
    """Return the union of the store's own send log and the imported send logs."""
    store_log, imported_log = (
        store.read_or_empty(table, first_day, last_day)
        for table in (SEND_LOG, IMPORTED_SEND_LOG)
    )
    return union_by_name(store_log, imported_log.drop("path"))


def account_status(store: Store, as_of: datetime) -> DataFrame:
    """Return each account's cooldown status and send count for today. A missing send log is treated as empty."""
    today = as_utc(as_of).date()
    send_log = read_combined_send_log(store, today, today)
    return accounts.get_account_status(
        store.read(SENDER_ACCOUNTS), send_log, load_exhausted_senders(store), as_of
    )
