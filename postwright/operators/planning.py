"""Send planning: the pending queue, daily batches, round-robin sender assignment and capacity estimates."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.addresses import DEFAULT_PROVIDER_LIMIT, SAFE_LIMIT_PERCENT
from postwright.functions.numbers import ceil_div, truncating_div
from postwright.functions.text import or_default
from postwright.functions.times import (
    DailySchedule,
    as_utc,
    nth_workday,
    is_on_utc_day,
    seconds_between,
    roll_forward_to_workday,
)
from postwright.operators.accounts import count_sends_today, get_usable_senders
from postwright.operators.content import position_or_default
from postwright.operators.ordering import (
    first_rows,
    top_n_by_id,
    number_rows,
    running_totals,
)
from postwright.operators.relational import (
    replicate_rows,
    collect_max,
    add_scope,
    aggregate_overall,
    collect_scalar,
    union_by_name,
    sum_columns,
)
from postwright.session import materialize

DEFAULT_DAILY_LIMIT = 500

# Each sender row holds two numbers and an address, so a broadcast of this size is only a few megabytes.
MAX_BROADCAST_SENDERS = 100_000

# Capacity plans target four batches of at most 50 emails, spread over an eight-hour workday.
TARGET_BATCHES = 4
MAX_BATCH_SIZE = 50
SENDING_WINDOW_MINUTES = 8 * 60


def queued(companies: DataFrame) -> DataFrame:
    """Return companies with no send attempt. Status is ignored, so failed companies are not requeued."""
    return companies.filter(F.col("sent_timestamp").isNull())


def _select_queued_recipients(companies: DataFrame) -> DataFrame:
    return queued(companies).select(
        "id", "company_name", "hr_email", position_or_default().alias("position")
    )


def build_pending_queue(companies: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the queue with a zero-based `queue_no` in id order. A `limit` of None or 0 returns all rows."""
    if not limit:
        return number_rows(
            _select_queued_recipients(companies), ["id"], "queue_no", start=0
        )
    queue_head = top_n_by_id(_select_queued_recipients(companies), limit, "queue_no")
    return queue_head.withColumn("queue_no", F.col("queue_no") - 1)


def select_daily_batch(
    companies: DataFrame, run_at: datetime, daily_limit: int, cursor: int = 0
) -> DataFrame:
    """Return the head of the queue that fits in today's remaining quota, with a zero-based `queue_no`.

    A run resumed on the same day skips rows up to the saved cursor, which an earlier run already
    processed. Skipped rows still count against the quota. The first run of the day ignores the cursor.
    """
    is_attempted_today = is_on_utc_day("sent_timestamp", as_utc(run_at).date())
    is_behind_cursor = F.col("sent_timestamp").isNull() & (F.col("id") <= cursor)
    counts = F.struct(F.count_if(is_attempted_today), F.count_if(is_behind_cursor))
    attempted_count, skipped_count = collect_scalar(
        companies.filter(is_attempted_today | is_behind_cursor), counts
    )
    remaining_quota = daily_limit
    candidates = _select_queued_recipients(companies)
    if attempted_count:
        remaining_quota = daily_limit - attempted_count - skipped_count
        candidates = candidates.filter(F.col("id") > cursor)
    batch = top_n_by_id(candidates, max(remaining_quota, 0), "queue_no")
    return batch.withColumn("queue_no", F.col("queue_no") - 1)


def get_last_processed_id(
    outcomes: DataFrame, companies: DataFrame, last_recorded_id: int
) -> int:
    """Return the highest company id a run processed: the last recorded one, or a later one that hit a quota error."""
    later_ids = outcomes.filter(F.col("company_id") > last_recorded_id).select(
        F.col("company_id").alias("id")
    )
    max_id = collect_max(later_ids.join(companies, "id"), "id")
    return last_recorded_id if max_id is None else max_id


def _join_senders_round_robin(
    rows: DataFrame, row_index: Column, senders: DataFrame, how: str
) -> DataFrame:
    """Join each row to the sender at zero-based list position `row_index` modulo the sender count.

    Small sender lists are broadcast. With a large list each sender matches few rows, so a regular join is not skewed.
    """
    sender_count = senders.count()
    numbered_senders = first_rows(
        senders.select(F.col("pos").alias("sender_pos"), "sender_email"),
        ["sender_pos"],
        sender_count,
        "seat",
    )
    keyed_rows = rows.withColumn("seat", F.try_mod(row_index, F.lit(sender_count)) + 1)
    return keyed_rows.join(
        (
            F.broadcast(numbered_senders)
            if sender_count <= MAX_BROADCAST_SENDERS
            else numbered_senders
        ),
        "seat",
        how,
    ).drop("seat")


def assign_senders(queue: DataFrame, senders: DataFrame) -> DataFrame:
    """Assign senders to a numbered queue round-robin. The result is empty if there are no senders."""
    return _join_senders_round_robin(queue, F.col("queue_no"), senders, "inner")


def build_run_calendar(
    companies: DataFrame,
    accounts: DataFrame,
    start: date,
    schedule: DailySchedule,
    daily_limit: int,
    skip_weekends: bool,
) -> DataFrame:
    """Schedule the entire queue across daily runs from `start`. The sender rotation restarts with each run."""
    if daily_limit < 1:
        raise ValueError("The daily limit must be at least 1")
    queue = number_rows(queued(companies).select("id"), ["id"], "queue_no", start=0)
    run_index = truncating_div(F.col("queue_no"), daily_limit)
    run_date = (
        nth_workday(start, run_index)
        if skip_weekends
        else F.date_add(F.lit(start), run_index.cast("int"))
    )
    calendar = queue.select(
        F.col("id").alias("company_id"),
        (run_index + 1).alias("run_no"),
        schedule.on(run_date).alias("run_at"),
        (F.col("queue_no") % daily_limit + 1).cast("int").alias("place"),
    )
    return _join_senders_round_robin(
        calendar, F.col("place") - 1, get_usable_senders(accounts), "left"
    ).drop("sender_pos")


def add_next_run_slots(rows: DataFrame, ts: str, schedule: DailySchedule) -> DataFrame:
    """Add the next daily and weekday run times strictly after `ts`, and the seconds until the weekday run."""
    run_date = F.col("_slot_day")
    return (
        rows.withColumn("_slot_day", schedule.next_day_after(ts))
        .withColumns(
            {
                "next_daily_slot": schedule.on(run_date),
                "next_weekday_slot": schedule.on(roll_forward_to_workday(run_date)),
            }
        )
        .withColumn("wait_seconds", seconds_between(ts, "next_weekday_slot"))
        .drop("_slot_day")
    )


def _compute_required_rounds(senders: DataFrame, backlog_size: int) -> int | None:
    """Return the minimum number of rounds that covers the backlog, or None if the total allowance is too small.

    Uses water-filling over ascending allowance levels: senders below a level are exhausted, and the others split
    the remaining backlog evenly. The result is the share at the lowest level whose allowance covers that share.
    """
    sender_count = F.col("count")
    allowance = F.col("allowance")
    levels = running_totals(
        senders.groupBy("allowance").count(),
        ["allowance"],
        {"senders_to": sender_count, "mails_to": sender_count * allowance},
    )
    remaining_backlog = backlog_size - (F.col("mails_to") - sender_count * allowance)
    share = ceil_div(
        remaining_backlog, senders.count() - (F.col("senders_to") - sender_count)
    )
    return collect_scalar(levels.filter(share <= allowance), F.min_by(share, allowance))


def assign_senders_with_caps(
    companies: DataFrame, accounts: DataFrame, send_log: DataFrame, as_of: datetime
) -> DataFrame:
    """Assign senders to the queue round-robin, removing each from the rotation once its allowance is exhausted.

    The allowance is the lower bound of the account's daily limit range minus today's sends. Each sender is
    expanded into one row per required send slot, and the slots are joined to the queue on row number.
    Companies beyond the last slot get a null sender.
    """
    daily_volume = or_default(F.get("daily_limit_range", 0), DEFAULT_PROVIDER_LIMIT)
    senders = materialize(
        get_usable_senders(accounts)
        .groupBy("sender_email")
        .agg(F.min("pos").alias("pos"), F.min_by(daily_volume, "pos").alias("volume"))
        .join(count_sends_today(send_log, as_of), "sender_email", "left")
        .select(
            "sender_email",
            "pos",
            (F.col("volume") - or_default("sent_today", 0)).alias("allowance"),
        )
        .filter(F.col("allowance") > 0)
    )
    backlog = queued(companies).select(F.col("id").alias("company_id"))
    slots_per_sender = F.least(
        "allowance", F.lit(_compute_required_rounds(senders, backlog.count()))
    )
    send_slots = number_rows(
        replicate_rows(senders, slots_per_sender, "turn").drop("allowance"),
        ["turn", "pos"],
        "place",
    )
    assignments = number_rows(backlog, ["company_id"], "place").join(
        send_slots, "place", "left"
    )
    return assignments.select(
        "company_id", (F.col("turn") + 1).cast("int").alias("round_no"), "sender_email"
    )


def build_capacity_plan(
    companies: DataFrame,
    start: date,
    daily_limit: int = DEFAULT_DAILY_LIMIT,
    group_col: str = "industry",
) -> DataFrame:
    """Estimate the days, batches and batch intervals to clear the backlog at a safe rate, per `group_col` and overall."""
    safe_limit = daily_limit * SAFE_LIMIT_PERCENT // 100
    if safe_limit < 1:
        raise ValueError("The daily limit must be at least 2")
    pending_counts = companies.groupBy(or_default(group_col, "").alias(group_col)).agg(
        F.count_if(F.col("sent_timestamp").isNull()).alias("pending")
    )
    pending = F.col("pending")
    days_needed = F.col("days_needed")
    emails_per_day = F.col("emails_per_day")
    batch_size = F.greatest(
        F.lit(1),
        F.least(truncating_div(emails_per_day, TARGET_BATCHES), F.lit(MAX_BATCH_SIZE)),
    )
    gap_count = F.col("batches_per_day") - 1
    return (
        union_by_name(
            add_scope(pending_counts, group_col),
            aggregate_overall(pending_counts, group_col, *sum_columns("pending")),
        )
        .withColumn("safe_daily_limit", F.lit(safe_limit).cast("bigint"))
        .withColumn("days_needed", ceil_div(pending, safe_limit))
        .withColumn(
            "emails_per_day", truncating_div(pending, F.greatest(days_needed, F.lit(1)))
        )
        .withColumn("batch_size", batch_size)
        .withColumn("batches_per_day", ceil_div(emails_per_day, F.col("batch_size")))
        .withColumn(
            "gap_minutes",
            F.when(
                gap_count > 0, truncating_div(F.lit(SENDING_WINDOW_MINUTES), gap_count)
            ).otherwise(0),
        )
        .withColumn(
            "estimated_completion",
            F.date_add(F.lit(start), F.greatest(days_needed - 1, F.lit(0)).cast("int")),
        )
    )
