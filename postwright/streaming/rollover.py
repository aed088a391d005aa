"""Roll over to the next daily run while the open run's outcomes are still arriving."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.operators.planning import DEFAULT_DAILY_LIMIT
from postwright.plans import daily_run, run_state
from postwright.sources.store import Store
from postwright.sources.templates import Template
from postwright.streaming.feeds import Feed
from postwright.streaming.jobs import stream_outcomes
from postwright.tables import RUN_CHECK

_POLL_INTERVAL_SECONDS = 2


@dataclass(frozen=True)
class RolloverResult:
    """The companies that failed reconciliation in the closed run, and the next run's outbox."""

    mismatches: DataFrame
    outbox: DataFrame


def _record_until_closed(store: Store, feed: Feed) -> None:
    """Record outcomes until the run closes or the query terminates.

    The query writes through `store`, so a separate Store instance is needed to see only committed state.
    """
    query = stream_outcomes(store, feed)
    try:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if feed.interval and not Store(store.spark, store.root).state.get(
                run_state.OPEN_RUN
            ):
                query.processAllAvailable()
                break
    finally:
        query.stop()


def roll_over(
    store: Store,
    feed: Feed,
    run_at: datetime,
    daily_limit: int = DEFAULT_DAILY_LIMIT,
    attachment: str | None = None,
    template: str | Template = "job_inquiry",
) -> RolloverResult:
    """Record the open run's outcomes as they arrive, close and reconcile the run, and write the next run's outbox.

    Senders that hit a quota are excluded from the next run, and the companies they could not email are requeued.
    If the feed has an interval, the job waits for the last outcome. Otherwise it records the available outcomes and
    raises UnrecordedRunError if any messages are still pending. In both cases it is safe to stop and rerun at any time.
    """
    if (outbox := run_state.read_run_messages(store, run_at)).isEmpty():
        _record_until_closed(store, feed)
        if not daily_run.close_run_if_complete(store):
            pending_count = run_state.find_pending_messages(store).count()
            raise run_state.UnrecordedRunError(
                f"Messages of the open run without an outcome: {pending_count}"
            )
        with store.transaction():
            store.save_state(run_state.CURSOR, 0)
            outbox = daily_run.write_outbox(
                store, run_at, daily_limit, attachment, template
            )
    return RolloverResult(
        store.read_or_empty(RUN_CHECK).filter(F.col("verdict") != "match"), outbox
    )
