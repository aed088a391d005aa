"""Jobs that register, schedule, run and complete campaigns, and populate their daily metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.operators import campaigns as operators
from postwright.operators import recording, reports
from postwright.operators.ordering import number_rows
from postwright.operators.relational import next_id, collect_scalar, union_by_name
from postwright.plans.ledger import filter_unseen_outcomes
from postwright.plans.setup import RETAINED_FROM
from postwright.session import cached
from postwright.sources.folders import Folder
from postwright.sources.json_files import parse_campaign_requests
from postwright.sources.store import Store
from postwright.tables import (
    CAMPAIGNS,
    COMPANIES,
    LEDGER,
    PERFORMANCE_METRICS,
    REJECTED_REQUESTS,
    REJECTED_SENDS,
    SCHEDULED_CAMPAIGNS,
    SEND_LOG,
    TRACKED_DELIVERIES,
    TRACKED_MESSAGES,
)


def _create_single_row_df(store: Store, **values: object) -> DataFrame:
    return store.spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )


def _load_requests(store: Store, files: Folder | DataFrame) -> DataFrame:
    """Parse requests from a folder, or from a DataFrame of archived files with path, modified_at and content."""
    return parse_campaign_requests(
        files.files(store.spark) if isinstance(files, Folder) else files
    )


def register_campaigns(
    store: Store, request_files: Folder | DataFrame, as_of: datetime
) -> DataFrame:
    """Get or create a campaign for each JSON request file. Returns every requested name with its id."""
    requests = _load_requests(store, request_files)
    existing = store.read_or_empty(CAMPAIGNS)
    store.append(
        CAMPAIGNS,
        operators.build_new_campaigns(
            existing, requests, as_of, store.next_id(CAMPAIGNS)
        ),
    )
    return operators.get_requested_campaign_ids(store.read(CAMPAIGNS), requests)


def schedule_campaigns(store: Store, request_files: Folder | DataFrame) -> DataFrame:
    """Add JSON request files to the schedule, deduplicated by name. Returns the rejected files with the reason."""
    existing = store.read_or_empty(SCHEDULED_CAMPAIGNS)
    first_id = store.next_id(SCHEDULED_CAMPAIGNS)
    with cached(_load_requests(store, request_files)) as requests, store.transaction():
        store.append(
            SCHEDULED_CAMPAIGNS,
            operators.build_new_schedule_entries(existing, requests, first_id),
        )
        return store.replace(
            REJECTED_REQUESTS, operators.find_invalid_schedule_requests(requests)
        )


def start_campaign(
    store: Store, name: str, template: str, total_companies: int, as_of: datetime
) -> int:
    """Create an active campaign unless one with that name exists, and return its id."""
    campaign_id = operators.get_campaign_id(store.read_or_empty(CAMPAIGNS), name)
    if campaign_id is None:
        campaign_id = store.next_id(CAMPAIGNS)
        campaign = _create_single_row_df(
            store,
            id=campaign_id,
            name=name,
            template=template,
            total_companies=total_companies,
        )
        store.append(CAMPAIGNS, operators.build_active_campaigns(campaign, as_of))
    return campaign_id


def track_messages(
    store: Store,
    campaign_id: int,
    template: str,
    outcomes: DataFrame,
    is_followup: bool = False,
) -> DataFrame:
    """Append one ledger row per message for a campaign, and return the new rows. Existing rows are never updated.

    Messages are marked as tracked in the same transaction, so reruns and redeliveries create no duplicates.
    """
    new_outcomes = filter_unseen_outcomes(store, TRACKED_MESSAGES, outcomes)
    campaign_columns = {
        "campaign_id": F.lit(campaign_id),
        "template_used": F.lit(template),
        "is_followup": F.lit(is_followup),
    }
    sends = recording.outcomes_to_sends(new_outcomes, store.read(COMPANIES))
    ledger_rows = recording.build_new_ledger_rows(
        sends, ["sent_date", "message_id"], store.next_id(LEDGER)
    ).withColumns(campaign_columns)
    with store.transaction():
        store.append(TRACKED_MESSAGES, ledger_rows)
        return store.append(LEDGER, ledger_rows)


def complete_campaign(
    store: Store,
    campaign_id: int,
    total_sent: int,
    total_failed: int,
    success_rate: float,
    as_of: datetime,
) -> DataFrame:
    """Mark a campaign as completed, storing the caller's totals as is. Returns the updated row."""
    totals = _create_single_row_df(
        store,
        id=campaign_id,
        total_sent=total_sent,
        total_failed=total_failed,
        success_rate=success_rate,
    )
    return store.upsert(
        CAMPAIGNS,
        operators.mark_campaigns_completed(store.read(CAMPAIGNS), totals, as_of),
    )


def run_campaign(
    store: Store,
    name: str,
    template: str,
    outcomes: DataFrame,
    as_of: datetime,
    is_followup: bool = False,
) -> DataFrame:
    """Start a campaign, append each of its messages to the ledger, and complete it. Returns the appended rows.

    The three steps commit separately. Totals are computed from all messages ever tracked for the campaign, so they
    are still correct when an interrupted job is rerun.
    """
    campaign_id = start_campaign(
        store,
        name,
        template,
        collect_scalar(outcomes, F.count_distinct("company_id")),
        as_of,
    )
    appended = track_messages(store, campaign_id, template, outcomes, is_followup)
    tracked = store.read(TRACKED_MESSAGES).filter(F.col("campaign_id") == campaign_id)
    complete_campaign(
        store,
        campaign_id,
        *tracked.agg(*operators.campaign_total_aggregates()).first(),
        as_of,
    )
    return appended


def record_external_campaign(
    store: Store,
    name: str,
    sends: DataFrame,
    total_sent: int,
    total_failed: int,
    success_rate: float,
    as_of: datetime,
    template: str = operators.DEFAULT_TEMPLATE,
) -> DataFrame:
    """Record a campaign that was sent outside the contact list, and complete it with the caller's totals.

    `sends` has the send log schema. Rows are appended to the ledger without a company, and missing timestamps default
    to `as_of`. Rows without a name, address or status go to rejected_sends. Each batch is fingerprinted and tracked
    only once per campaign, so the job is safe to rerun. Returns the appended ledger rows.
    """
    sends = SEND_LOG.project(sends)
    row_hash = F.xxhash64(
        *sends.columns, *(F.isnull(column) for column in sends.columns)
    ).cast("decimal(20)")
    row_count, checksum = collect_scalar(sends, F.struct(F.count("*"), F.sum(row_hash)))
    campaign_id = start_campaign(store, name, template, row_count, as_of)
    batch_fingerprint = _create_single_row_df(
        store, campaign_id=campaign_id, fingerprint=f"{row_count}:{checksum}"
    )
    if (
        not store.read_or_empty(TRACKED_DELIVERIES)
        .intersect(batch_fingerprint)
        .isEmpty()
    ):
        sends, batch_fingerprint = sends.limit(0), batch_fingerprint.limit(0)

    checked_sends = sends.withColumns(
        {"campaign_id": F.lit(campaign_id), "reason": recording.untrackable_reason()}
    )
    valid_sends = checked_sends.filter(F.col("reason").isNull()).withColumn(
        "template_used", F.lit(template)
    )
    with store.transaction():
        store.append(TRACKED_DELIVERIES, batch_fingerprint)
        store.append(REJECTED_SENDS, checked_sends.filter(F.col("reason").isNotNull()))
        complete_campaign(
            store, campaign_id, total_sent, total_failed, success_rate, as_of
        )
        return store.append(
            LEDGER,
            recording.build_external_ledger_rows(
                valid_sends, as_of, store.next_id(LEDGER)
            ),
        )


def complete_campaigns(store: Store, as_of: datetime) -> DataFrame:
    """Complete the active campaigns that have sends, using totals from the ledger. Returns the updated rows."""
    return store.upsert(
        CAMPAIGNS,
        operators.complete_campaigns_from_ledger(
            store.read(CAMPAIGNS), store.read(LEDGER), as_of
        ),
    )


def fill_daily_metrics(store: Store, day: date | None = None) -> DataFrame:
    """Recompute and overwrite the performance metrics for one day or all days, including days that are now empty.

    Metrics are preserved for days that retention has purged from the ledger. Returns the full table with each
    campaign's cumulative successful sends.
    """
    is_expired = F.col("metric_date") < F.lit(store.state.get(RETAINED_FROM)).cast(
        "date"
    )
    preserved_metrics = store.read_or_empty(PERFORMANCE_METRICS).filter(
        is_expired | (F.col("metric_date") != F.lit(day))
    )
    metrics = reports.compute_daily_metrics(
        store.read(LEDGER, day, day), store.read(CAMPAIGNS)
    )
    new_metrics = metrics.join(
        preserved_metrics.select("metric_date").distinct(), "metric_date", "left_anti"
    )
    with_ids = number_rows(
        new_metrics, ["metric_date", "campaign_id"], "id", next_id(preserved_metrics)
    )
    return reports.add_cumulative_sent(
        store.replace(PERFORMANCE_METRICS, union_by_name(preserved_metrics, with_ids))
    )
