"""Streaming jobs. Each uses the same operators as its batch counterpart and converges to the same result.

Late data is always processed, so there are no watermarks. For unbounded key spaces (days, windows, contacts and
messages) the query is stateless: each micro-batch is merged into the stored partitions that it affects. Only sender
states use a stateful streaming aggregation. In both cases a batch is partially aggregated before the shuffle, so a hot
key costs one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwright.operators import audit, contacts, delivery, reports
from postwright.operators.accounts import DEFAULT_SETTINGS, get_sender_states
from postwright.operators.reduction import apply_bloom_filter
from postwright.operators.relational import (
    skew_safe_join,
    collect_scalar,
    union_by_name,
    sum_columns,
)
from postwright.operators.sending import count_daily_sends_by_sender
from postwright.plans.daily_run import record_incremental_outcomes
from postwright.session import ObservedMetrics, materialize, write_scratch_table
from postwright.sources.byte_ranges import FileSplit
from postwright.sources.folders import Folder
from postwright.sources.sheets import read_csv_sheets
from postwright.sources.store import Store
from postwright.streaming.feeds import Feed, FeedConsumer
from postwright.streaming.send_logs import add_daily_counts, follow_send_logs
from postwright.streaming.tables import (
    CAMPAIGN_WINDOWS,
    CURRENT_CONTACTS,
    CURRENT_RUN_EVENTS,
    LEADING_ATTEMPTS,
    MESSAGE_OUTCOMES,
    RUN_STATUS,
    SENDER_DAILY_COUNTS,
    SENDER_STATES,
)
from postwright.tables import (
    AUDIT_LINES,
    CAMPAIGNS,
    CONTACT_KEY,
    DELIVERY_ATTEMPTS,
    LEDGER,
    SEND_LOG,
    SEND_OUTCOMES,
    SHEET_COLUMNS,
)


def _union_with_stored(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Union the incoming rows with the stored rows that have matching keys."""
    return union_by_name(
        incoming,
        skew_safe_join(
            stored, incoming.select(key).distinct(), key, "left_semi"
        ).select(*incoming.columns),
    )


def stream_daily_counts(store: Store, feed: Feed) -> StreamingQuery:
    """Count sends per sender and day from incoming send log records. CSV logs may also be appended to in place.

    Each batch's counts are added to the stored counts for the same days, so batch cost does not grow with log history.
    """
    if feed.file_format == "csv":
        return follow_send_logs(
            store, Folder(feed.path), feed.interval, everything=False
        )

    def process_batch(sends: DataFrame) -> None:
        metrics = ObservedMetrics(days=F.collect_set(SENDER_DAILY_COUNTS.partition()))
        counts = write_scratch_table(count_daily_sends_by_sender(sends), metrics)
        add_daily_counts(store, counts, metrics["days"])

    consumer = FeedConsumer(store, feed, SENDER_DAILY_COUNTS.name)
    return consumer.start(consumer.rows(SEND_LOG), process_batch)


def stream_sender_states(store: Store, feed: Feed) -> StreamingQuery:
    """Track when each sender last hit a quota and when it is unblocked, based on incoming outcomes."""
    consumer = FeedConsumer(store, feed, SENDER_STATES.name)
    return consumer.start(
        get_sender_states(consumer.rows(SEND_OUTCOMES)),
        lambda updates: store.upsert(SENDER_STATES, updates),
    )


def stream_contacts(store: Store, feed: Feed) -> StreamingQuery:
    """Deduplicate contacts, keeping the first row in sheet order regardless of arrival order.

    Sheet columns are matched by header name. New contacts only append files. Existing contacts are found by scanning
    the stored keys, with a Bloom filter to limit the shuffle, and the partitions of their original sheets are
    rewritten. For CSV sheets only the file metadata is streamed, and each batch reads its sheets in blocks.
    """
    value_columns = [name for name in SHEET_COLUMNS if name not in CONTACT_KEY]

    def process_batch(batch_df: DataFrame) -> None:
        metrics = ObservedMetrics(contacts=F.count("*"))
        incoming = write_scratch_table(
            contacts.deduplicate_contacts(
                contacts.clean_contacts(batch_df), value_columns
            ),
            metrics,
        )
        candidates = apply_bloom_filter(
            store.read_or_empty(CURRENT_CONTACTS),
            incoming,
            "hr_email",
            metrics["contacts"],
        )
        existing = skew_safe_join(
            candidates, incoming.select(*CONTACT_KEY), CONTACT_KEY, "left_semi"
        )
        partitions = collect_scalar(
            existing, F.collect_set(CURRENT_CONTACTS.partition())
        )
        store.rewrite(
            CURRENT_CONTACTS,
            partitions,
            lambda stored: contacts.merge_deduplicated_contacts(
                union_by_name(stored, incoming), value_columns
            ),
        )

    def process_file_batch(files: DataFrame) -> None:
        process_batch(
            read_csv_sheets(store.spark, [FileSplit(*file) for file in files.collect()])
        )

    consumer = FeedConsumer(store, feed, CURRENT_CONTACTS.name)
    if feed.file_format == "parquet":
        return consumer.start(consumer.parquet_sheets(), process_batch)
    return consumer.start(consumer.files(), process_file_batch)


def stream_campaign_windows(store: Store, feed: Feed) -> StreamingQuery:
    """Maintain each stored campaign's success rate over sliding 24-hour windows of incoming ledger rows.

    Each batch's counts are added to the stored windows for the same days. A row is ignored if its timestamp is null,
    or if its campaign is not in the store when it arrives.
    """

    def merge_counts(counts: DataFrame) -> DataFrame:
        name = F.max("campaign_name").alias("campaign_name")
        totals = sum_columns("total_sent", "successful", "failed")
        return reports.add_success_rate(
            counts.groupBy(*CAMPAIGN_WINDOWS.key).agg(name, *totals)
        )

    def process_batch(sends: DataFrame) -> None:
        campaigns = store.read(CAMPAIGNS).select(
            F.col("id").alias("campaign_id"), F.col("name").alias("campaign_name")
        )
        metrics = ObservedMetrics(days=F.collect_set(CAMPAIGN_WINDOWS.partition()))
        counts = write_scratch_table(
            campaigns.join(
                reports.count_campaign_sends_by_window(sends), "campaign_id"
            ),
            metrics,
        )
        store.rewrite(
            CAMPAIGN_WINDOWS,
            metrics["days"],
            lambda stored: merge_counts(union_by_name(stored, counts)),
        )

    consumer = FeedConsumer(store, feed, CAMPAIGN_WINDOWS.name)
    return consumer.start(consumer.rows(LEDGER), process_batch)


def stream_outcomes(store: Store, feed: Feed) -> StreamingQuery:
    """Record incoming outcomes in the companies table, ledger and send log, and block senders that hit a quota.

    Each company keeps its latest outcome by event time, so a late older outcome does not overwrite it. Once every
    message in the open run has an outcome, the run is closed and reconciled, and the next run can be planned.
    """
    consumer = FeedConsumer(store, feed, "outcomes")
    return consumer.start(
        consumer.rows(SEND_OUTCOMES),
        lambda outcomes: record_incremental_outcomes(store, outcomes),
    )


def stream_attempts(
    store: Store, feed: Feed, max_tries: int = DEFAULT_SETTINGS.max_retries
) -> StreamingQuery:
    """Maintain one current outcome per message from duplicate and out-of-order delivery attempts.

    Only a message's earliest attempts can determine its outcome, so only those are stored for comparison with late
    arrivals. They are partitioned by message id range, and a batch reads only the partitions that it has attempts in.
    """

    def process_batch(attempts: DataFrame) -> None:
        stored = store.read_parts(
            LEADING_ATTEMPTS,
            collect_scalar(attempts, F.collect_set(LEADING_ATTEMPTS.partition())),
        )
        all_attempts = _union_with_stored(
            delivery.classify_attempts(attempts), stored, "message_id"
        ).distinct()
        first_attempts = store.upsert(
            LEADING_ATTEMPTS, delivery.get_first_attempts(all_attempts, max_tries)
        )
        store.upsert(MESSAGE_OUTCOMES, delivery.select_final_outcomes(first_attempts))

    consumer = FeedConsumer(store, feed, MESSAGE_OUTCOMES.name)
    return consumer.start(consumer.rows(DELIVERY_ATTEMPTS), process_batch)


def stream_run_status(store: Store, feed: Feed) -> StreamingQuery:
    """Maintain the status of each host's latest run from incoming audit lines."""

    def process_batch(events: DataFrame) -> None:
        all_events = materialize(
            _union_with_stored(
                events, store.read_or_empty(CURRENT_RUN_EVENTS), "log_file"
            )
        )
        current_events = store.upsert(
            CURRENT_RUN_EVENTS, audit.filter_since_last_start(all_events)
        )
        store.upsert(RUN_STATUS, audit.get_run_status(current_events))

    consumer = FeedConsumer(store, feed, RUN_STATUS.name)
    return consumer.start(
        audit.parse_run_events(consumer.rows(AUDIT_LINES)), process_batch
    )
