"""Attribute ledger rows to sender accounts with a nearest as-of join to the send log, counting candidate senders.

Both tables can be heavily skewed on one address, even within one minute, so candidate pairs are never materialized.
Each log record covers the interval of its timestamp plus or minus the tolerance. Time buckets are exactly as wide as
that interval, so it spans at most two adjacent buckets. Log records and ledger timestamps are deduplicated first. One
more shuffle partitions them by address and bucket, where they are aggregated per timestamp and swept in a single pass.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.numbers import floor_div
from postwright.functions.text import normalize_text, or_default
from postwright.functions.times import SECOND
from postwright.operators.relational import skew_safe_join, union_by_name, sum_columns

_BUCKET_KEY = ("address", "bucket")


def _address_time_columns(address_col: str, timestamp_col: str) -> list[Column]:
    return [
        F.nullif(normalize_text(address_col), F.lit("")).alias("address"),
        F.unix_micros(timestamp_col).alias("at"),
    ]


def _flag_sender_interval_bounds(events: DataFrame, tolerance: int) -> DataFrame:
    """Add the 0/1 flags `opens` and `closes`, which mark the first and last record of each sender interval.

    A sender's records are merged into one interval as long as their tolerance ranges overlap.
    """
    event_time = F.col("at")
    sender_window = Window.partitionBy(*_BUCKET_KEY, "sender_email").orderBy("at")

    def flag_boundary(gap: Column) -> Column:
        return (
            F.col("sender_email").isNotNull() & or_default(gap > 2 * tolerance, True)
        ).cast("int")

    previous_time = F.lag(event_time).over(sender_window)
    next_time = F.lead(event_time).over(sender_window)
    return events.withColumns(
        {
            "opens": flag_boundary(event_time - previous_time),
            "closes": flag_boundary(next_time - event_time),
        }
    )


def _pick_nearest_record(before: Column, after: Column, tolerance: int) -> Column:
    """Return the nearer of two records, or null if neither is within the tolerance. Ties go to the later record."""
    gap_before = F.col("at") - before["at"]
    gap_after = after["at"] - F.col("at")
    return F.when(gap_after <= F.least(gap_before, F.lit(tolerance)), after).when(
        gap_before <= tolerance, before
    )


def trace_senders(
    ledger: DataFrame, send_log: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Return each ledger row's ids with the `sender_email` and `logged_at` time of its nearest send log record.

    A candidate record has a non-null sender, the same address ignoring case and surrounding whitespace, and a timestamp
    at most `within_seconds` away. Ties go to the later record, then to the sender that sorts first. `candidate_senders`
    counts the distinct senders among the candidates, so a value above one indicates an ambiguous match. Null or empty
    addresses and null timestamps never match, and one record may match several ledger rows.
    """
    if within_seconds < 0:
        raise ValueError("The tolerance cannot be negative")
    tolerance = within_seconds * SECOND
    event_time = F.col("at")
    bucket_width = 2 * tolerance + 1

    log_records = send_log.select(
        *_address_time_columns("recipient_email", "date_sent"), "sender_email"
    ).dropna()
    ledger_rows = ledger.select(
        "id",
        "campaign_id",
        "company_id",
        *_address_time_columns("hr_email", "sent_date")
    )
    is_ledger_event = F.col("sender_email").isNull()
    radius = F.when(is_ledger_event, 0).otherwise(tolerance)
    events = (
        union_by_name(log_records, ledger_rows.select("address", "at").dropna())
        .distinct()
        .withColumn(
            "bucket",
            F.explode(
                F.sequence(
                    floor_div(event_time - radius, bucket_width),
                    floor_div(event_time + radius, bucket_width),
                )
            ),
        )
        .repartition(*_BUCKET_KEY)
    )
    events_by_time = (
        _flag_sender_interval_bounds(events, tolerance)
        .groupBy(*_BUCKET_KEY, "at")
        .agg(
            F.min("sender_email").alias("sender"),
            F.max(is_ledger_event).alias("is_asked"),
            *sum_columns("opens", "closes")
        )
        .withColumn(
            "record", F.when(F.col("sender").isNotNull(), F.struct("at", "sender"))
        )
    )

    bucket_window = Window.partitionBy(*_BUCKET_KEY).orderBy("at")
    opened_count = F.sum("opens").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, tolerance)
    )
    closed_count = F.sum("closes").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -tolerance - 1)
    )
    with_neighbors = events_by_time.withColumns(
        {
            "before": F.last("record", ignorenulls=True).over(
                bucket_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "after": F.expr("lead(record) IGNORE NULLS").over(bucket_window),
            "senders": opened_count - or_default(closed_count, 0),
        }
    )
    nearest = _pick_nearest_record(F.col("before"), F.col("after"), tolerance).alias(
        "nearest"
    )
    matched = with_neighbors.filter(F.col("is_asked") & (F.col("senders") > 0)).select(
        "address", "at", nearest, "senders"
    )
    return skew_safe_join(ledger_rows, matched, ["address", "at"]).select(
        "id",
        "campaign_id",
        "company_id",
        F.col("nearest.sender").alias("sender_email"),
        F.timestamp_micros("nearest.at").alias("logged_at"),
        or_default("senders", 0).alias("candidate_senders"),
    )
