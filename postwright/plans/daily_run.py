"""The daily run: one job writes the outbox for the mail workers, and another records their delivery attempts."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.functions.times import DailySchedule, as_utc, timestamp_literal
from postwright.operators import planning, recording
from postwright.operators.accounts import DEFAULT_SETTINGS, get_available_senders
from postwright.operators.content import (
    Tailoring,
    render_messages,
    render_tailored_messages,
)
from postwright.operators.delivery import resolve_attempts
from postwright.operators.quality import MAX_ATTACHMENT_BYTES, audit_attachments
from postwright.operators.reconcile import check_consistency
from postwright.operators.reduction import StagedBatch, stage_batch
from postwright.plans import run_state
from postwright.plans.ledger import check_batch, record_results, filter_unseen_outcomes
from postwright.plans.run_state import (
    CURSOR,
    load_cursor,
    load_exhausted_senders,
    update_exhausted,
)
from postwright.session import ObservedMetrics, run_concurrently
from postwright.sources.filesystem import Location
from postwright.sources.folders import Folder
from postwright.sources.store import Store
from postwright.sources.templates import Template, find_template
from postwright.tables import (
    COMPANIES,
    LEDGER,
    MAIL_TEMPLATES,
    OUTBOX,
    RECORDED_OUTCOMES,
    SENDER_ACCOUNTS,
)

log = logging.getLogger(__name__)

# Maximum number of emails per scheduled run. Manual runs have a lower default limit.
SCHEDULED_DAILY_LIMIT = 850


@dataclass(frozen=True)
class _RecordedResults:
    """The recorded `results`, the `updated` company rows, and the highest updated company id."""

    results: StagedBatch
    updated: DataFrame
    last_id: int | None


def check_attachments(
    store: Store, folder: Folder, max_bytes: int = MAX_ATTACHMENT_BYTES
) -> DataFrame:
    """Validate the size and type of a folder's files, and of the paths in it that stored templates attach."""
    file_sizes = folder.files(store.spark).fillna(0, ["size_bytes"])
    return audit_attachments(store.read_or_empty(MAIL_TEMPLATES), file_sizes, max_bytes)


def get_next_batch(
    store: Store, run_at: datetime, daily_limit: int = planning.DEFAULT_DAILY_LIMIT
) -> DataFrame:
    """Return the companies that a run at `run_at` would email, based only on the stored state."""
    return planning.select_daily_batch(
        store.read(COMPANIES), run_at, daily_limit, load_cursor(store)
    )


def write_outbox(
    store: Store,
    run_at: datetime,
    daily_limit: int = planning.DEFAULT_DAILY_LIMIT,
    attachment: str | None = None,
    template: str | Template = "job_inquiry",
    tailoring: Tailoring | None = None,
    whole_queue: bool = False,
) -> DataFrame:
    """Select the daily batch, assign senders in rotation, render the messages and append them to the outbox table.

    `tailoring` customizes messages by industry and signs them with its profile. `whole_queue` ignores the daily limit.

    No email is sent. An unknown template or a missing attachment fails the job before planning starts. A run that is
    already in the outbox is not planned again, and a new run is rejected until the previous one is recorded, so no
    recipient is queued twice. Returns the run's messages.
    """
    resolved_template = (
        template
        if isinstance(template, Template)
        else find_template(store.read(MAIL_TEMPLATES), template)
    )
    if attachment is not None and not Location(store.spark, attachment).is_file():
        raise FileNotFoundError(f"The attachment {attachment} does not exist")
    existing_messages = run_state.read_run_messages(store, run_at)
    if not existing_messages.isEmpty():
        return existing_messages
    run_state.require_run_recorded(store, stopped_will_do=True)
    senders = get_available_senders(
        store.read(SENDER_ACCOUNTS), load_exhausted_senders(store), run_at
    )
    companies = store.read(COMPANIES)
    batch = (
        planning.build_pending_queue(companies)
        if whole_queue
        else get_next_batch(store, run_at, daily_limit)
    )
    assigned = planning.assign_senders(batch, senders)
    messages = (
        render_tailored_messages(assigned, companies, resolved_template, tailoring)
        if tailoring
        else render_messages(assigned, resolved_template)
    )
    outbox_rows = messages.withColumnsRenamed(
        {"id": "company_id", "hr_email": "recipient_email"}
    )
    with store.transaction():
        run_state.open_run(store, run_at)
        return store.append(
            OUTBOX,
            outbox_rows.withColumns(
                {"run_at": timestamp_literal(run_at), "attachment": F.lit(attachment)}
            ),
        )


def _apply_outcomes(
    store: Store, fresh: DataFrame, deciding: DataFrame
) -> _RecordedResults:
    """Write each company's latest outcome in `deciding` to companies and the ledger, and log the `fresh` messages."""
    results = stage_batch(recording.get_latest_results(deciding), "company_id")
    write_metrics = ObservedMetrics(last_id=F.max("id"))
    updated = record_results(store, results, fresh, write_metrics)
    return _RecordedResults(results, updated, write_metrics["last_id"])


def _record_run_outcomes(
    store: Store, outcomes: DataFrame, as_of: datetime, finished: bool
) -> _RecordedResults:
    """Record new outcomes. The cursor moves past the whole batch if `finished`, else to the last recorded company."""
    outcome_metrics = ObservedMetrics(last_id=F.max("company_id"))
    new_outcomes = store.append(
        RECORDED_OUTCOMES,
        filter_unseen_outcomes(store, RECORDED_OUTCOMES, outcomes),
        outcome_metrics,
    )
    tasks = partial(_apply_outcomes, store, new_outcomes, new_outcomes), partial(
        update_exhausted, store, new_outcomes, as_of
    )
    recorded, _ = run_concurrently(store.spark, *tasks)
    if (cursor := recorded.last_id) is not None:
        if finished and outcome_metrics["last_id"] > cursor:
            companies_in_range = store.read(COMPANIES).filter(
                F.col("id") <= outcome_metrics["last_id"]
            )
            cursor = planning.get_last_processed_id(
                new_outcomes, companies_in_range, cursor
            )
        store.save_state(CURSOR, cursor)
    return recorded


def record_outcomes(
    store: Store, outcomes: DataFrame, as_of: datetime, finished: bool = True
) -> DataFrame:
    """Atomically apply a run's outcomes to the companies, ledger, send log, exhausted senders and cursor.

    Messages that were already recorded are skipped. Set `finished` to False for an interrupted run, so that the
    next run resumes right after its last recorded company. Returns the updated companies.
    """
    with store.transaction():
        run_state.update_run_status(store, outcomes, finished)
        return _record_run_outcomes(store, outcomes, as_of, finished).updated


def record_incremental_outcomes(store: Store, outcomes: DataFrame) -> None:
    """Record a batch of outcomes for a run in progress, and close the run if none are pending.

    Outcomes may arrive out of order or more than once. Each is compared with its company's recorded outcomes, which
    are looked up by key, so a late-arriving older outcome never overwrites a newer one.
    """
    outcome_metrics = ObservedMetrics(quota_errors=F.count_if("exhausted"))
    with store.transaction():
        new_outcomes = store.append(
            RECORDED_OUTCOMES,
            filter_unseen_outcomes(store, RECORDED_OUTCOMES, outcomes),
            outcome_metrics,
        )
        company_ids = stage_batch(
            recording.filter_recordable_outcomes(new_outcomes)
            .select("company_id")
            .distinct(),
            "company_id",
        )
        outcome_history = company_ids.narrow(
            store.read(RECORDED_OUTCOMES), "company_id"
        )
        recorded = _apply_outcomes(
            store,
            new_outcomes,
            outcome_history.join(company_ids.rows, "company_id", "left_semi"),
        )
        if outcome_metrics["quota_errors"]:
            run_state.save_quota_errors(store, new_outcomes)
        if recorded.last_id is not None:
            run_state.advance_cursor(store, recorded.last_id)
        close_run_if_complete(store)


def close_run_if_complete(store: Store) -> bool:
    """Close the open run and reconcile its companies if every message has an outcome, including quota errors.

    Returns True if no run remains open. Reconciliation results are written to the run_check table.
    """
    if (
        store.state.get(run_state.OPEN_RUN)
        and run_state.find_pending_messages(store).isEmpty()
    ):
        with store.transaction():
            check_batch(
                store,
                stage_batch(
                    run_state.read_open_run_messages(store)
                    .select("company_id")
                    .distinct(),
                    "company_id",
                ),
            )
            store.save_state(run_state.OPEN_RUN, None)
    return not store.state.get(run_state.OPEN_RUN)


def check_counts(store: Store, as_of: datetime) -> dict:
    """Compare counts between the companies table and the ledger, and log a warning if they differ."""
    counts = (
        check_consistency(
            store.read(COMPANIES), store.read(LEDGER), as_utc(as_of).date()
        )
        .first()
        .asDict()
    )
    if not (counts["companies_tracking_match"] and counts["today_match"]):
        log.warning("The companies and the ledger differ in their counts: %s", counts)
    return counts


def record_attempts(
    store: Store,
    attempts: DataFrame,
    as_of: datetime,
    max_tries: int = DEFAULT_SETTINGS.max_retries,
    account_limits: bool = False,
    finished: bool = True,
) -> dict:
    """Resolve a run's delivery attempts to one outcome per message, record the outcomes and verify the write.

    Each message is allowed `max_tries` attempts, or its sender account's limit if `account_limits` is set. If the
    run is not `finished`, failed messages with retries remaining are deferred to a later call.

    Returns the companies and ledger counts, plus the recorded companies on which they disagree under `mismatches`.
    """
    accounts = store.read(SENDER_ACCOUNTS) if account_limits else None
    with store.transaction():
        run_state.update_run_status(store, attempts, finished)
        recorded = _record_run_outcomes(
            store,
            resolve_attempts(attempts, accounts, max_tries, finished=finished),
            as_of,
            finished,
        )
        checks = partial(check_counts, store, as_of), partial(
            check_batch, store, recorded.results
        )
        counts, mismatches = run_concurrently(store.spark, *checks)
    return counts | {"mismatches": mismatches}


def plan_calendar(
    store: Store,
    start: date,
    slot: time = DailySchedule.at,
    zone: str = DailySchedule.zone,
    daily_limit: int = SCHEDULED_DAILY_LIMIT,
    skip_weekends: bool = True,
) -> DataFrame:
    """Assign a scheduled run time and a sender to every queued company."""
    companies = store.read(COMPANIES)
    accounts = store.read(SENDER_ACCOUNTS)
    return planning.build_run_calendar(
        companies,
        accounts,
        start,
        DailySchedule(slot, zone),
        daily_limit,
        skip_weekends,
    )
