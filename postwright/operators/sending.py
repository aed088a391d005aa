"""Sender metrics derived from the send log: timing, volume, send rate and deliverability."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from postwright.functions.addresses import (
    DEFAULT_PROVIDER_LIMIT,
    PROVIDER_LIMITS,
    SAFE_LIMIT_PERCENT,
    extract_domain,
    get_provider_limit,
)
from postwright.functions.numbers import count_status, floor_div, percent, total
from postwright.functions.text import normalize_text, or_default
from postwright.functions.times import (
    HOUR,
    MINUTE,
    OFFICE_ZONE,
    SECOND,
    is_workday,
    local_time_micros,
    to_local_date,
    micros_between,
    to_utc_date,
)
from postwright.operators.accounts import DEFAULT_SETTINGS, get_setting_by_address
from postwright.operators.ordering import top_n_per_key
from postwright.operators.relational import skew_safe_join, sum_columns
from postwright.session import write_scratch_table

# Sending policy. Hours are half-open [start, end) ranges in local time; weekdays use Monday = 1.
OPTIMAL_WORKDAY_HOURS = ((9, 11), (14, 16))
OPTIMAL_WEEKEND_HOURS = ((10, 12),)
HOURS_TO_AVOID = ((0, 8), (18, 24))
BEST_WEEKDAYS = (2, 3, 4)

# Inactivity timeout: a longer gap between sends starts a new session.
SESSION_GAP_MINUTES = 30

GAP_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / _QUANTILE_STEPS + 1 / _SKETCH_ACCURACY.
_QUANTILE_STEPS = 500
_SKETCH_ACCURACY = 2000


def _filter_valid_sends(send_log: DataFrame) -> DataFrame:
    return send_log.filter(
        F.col("sender_email").isNotNull() & F.col("date_sent").isNotNull()
    )


def _is_within_hours(hour_ranges: tuple[tuple[int, int], ...]) -> Column:
    return F.col("hour").isin(
        [hour for bounds in hour_ranges for hour in range(*bounds)]
    )


def audit_send_times(send_log: DataFrame, zone: str = OFFICE_ZONE) -> DataFrame:
    """Count sends per weekday in the policy's 'optimal', 'neutral' and 'avoid' hours."""
    local_sends = send_log.filter(F.col("date_sent").isNotNull()).select(
        to_local_date("date_sent", zone).alias("day"),
        floor_div(local_time_micros("date_sent", zone), HOUR).alias("hour"),
        "status",
    )
    is_optimal = F.when(
        is_workday("day"), _is_within_hours(OPTIMAL_WORKDAY_HOURS)
    ).otherwise(_is_within_hours(OPTIMAL_WEEKEND_HOURS))
    time_label = (
        F.when(is_optimal, "optimal")
        .when(_is_within_hours(HOURS_TO_AVOID), "avoid")
        .otherwise("neutral")
    )
    weekday = F.weekday("day") + 1
    grouped = local_sends.groupBy(
        weekday.alias("weekday"),
        time_label.alias("time_label"),
        weekday.isin(*BEST_WEEKDAYS).alias("best_day"),
    )
    return grouped.agg(
        F.count("*").alias("sends"), count_status("success").alias("successful")
    )


def count_daily_sends_by_sender(send_log: DataFrame) -> DataFrame:
    """Count sends and failures per sender and UTC day. Also supports streaming DataFrames."""
    grouped = _filter_valid_sends(send_log).groupBy(
        "sender_email", to_utc_date("date_sent").alias("day")
    )
    return grouped.agg(
        F.count("*").alias("sends"), count_status("failed").alias("failed")
    )


def _find_first_sends_over_limit(send_log: DataFrame) -> DataFrame:
    """Find the first send over the daily limit per sender and day, ranking only the minute that contains it."""
    keys = ["sender_email", "day", "minute"]
    limit = get_provider_limit("sender_email")
    minute = floor_div(F.unix_micros("date_sent"), MINUTE).alias("minute")
    sends = _filter_valid_sends(send_log).select(
        "sender_email", to_utc_date("date_sent").alias("day"), minute, "date_sent"
    )
    prior_count = F.sum("count").over(
        Window.partitionBy("sender_email", "day").orderBy("minute")
    ) - F.col("count")
    minute_counts = (
        sends.groupBy(keys).count().withColumn("wanted", limit + 1 - prior_count)
    )
    breach_minutes = write_scratch_table(
        minute_counts.filter(F.col("wanted").between(1, F.col("count")))
    )
    max_limit = max(*PROVIDER_LIMITS.values(), DEFAULT_PROVIDER_LIMIT)
    ranked = top_n_per_key(
        skew_safe_join(sends, breach_minutes, keys, "inner"),
        keys,
        ["date_sent"],
        max_limit + 1,
        "place",
    )
    return ranked.filter(F.col("place") == F.col("wanted"))


def compute_sender_limit_usage(send_log: DataFrame) -> DataFrame:
    """Compare each sender's daily volume with its provider's limit, and report when the limit was first exceeded."""
    keys = ["sender_email", "day"]
    limit = get_provider_limit("sender_email")
    sends = F.col("sends")
    window_7d = (
        Window.partitionBy("sender_email")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-6, 0)
    )
    usage_level = (
        F.when(sends > limit, "over")
        .when(sends * 100 > limit * SAFE_LIMIT_PERCENT, "near")
        .otherwise("safe")
    )
    return (
        count_daily_sends_by_sender(send_log)
        .join(_find_first_sends_over_limit(send_log), keys, "left")
        .select(
            *keys,
            "sends",
            limit.alias("daily_limit"),
            usage_level.alias("usage_level"),
            F.col("date_sent").alias("broken_at"),
            F.sum("sends").over(window_7d).alias("sends_7d"),
        )
    )


def compute_domain_deliverability(send_log: DataFrame) -> DataFrame:
    """Compute each sender domain's failure rate per recipient domain, with all other sender domains as a baseline."""
    domain_columns = {
        "sender_domain": "sender_email",
        "recipient_domain": "recipient_email",
    }
    domain_pairs = (
        send_log.filter(F.col("status").isin("success", "failed"))
        .groupBy(
            *(
                normalize_text(extract_domain(address)).alias(domain)
                for domain, address in domain_columns.items()
            )
        )
        .agg(F.count("*").alias("sends"), count_status("failed").alias("failed"))
        .filter((F.col("sender_domain") != "") & (F.col("recipient_domain") != ""))
    )
    recipient_totals = domain_pairs.groupBy("recipient_domain").agg(
        F.sum("sends").alias("all_sends"), F.sum("failed").alias("all_failed")
    )
    baseline_rate = percent(
        F.col("all_failed") - F.col("failed"),
        F.col("all_sends") - F.col("sends"),
        if_empty=None,
    )
    return skew_safe_join(
        domain_pairs, recipient_totals, "recipient_domain", "inner"
    ).select(
        *domain_columns,
        "sends",
        "failed",
        percent("failed", "sends").alias("failure_rate"),
        baseline_rate.alias("others_failure_rate"),
    )


def _sender_time_window(*keys: Column | str) -> WindowSpec:
    return Window.partitionBy("sender_email", *keys).orderBy("date_sent")


def _count_sends_by_timestamp(sends: DataFrame) -> DataFrame:
    """Aggregate sends to one row per sender and timestamp, and add a `minute` bucket.

    After this pre-aggregation, downstream windows run within a minute or over a few rows per minute, never over all
    of a sender's sends. Partition size is therefore bounded by the time range, even for a hot key such as a relay.
    """
    timestamp_counts = sends.groupBy("sender_email", "date_sent").agg(
        F.count("*").alias("sends"), count_status("failed").alias("failed")
    )
    return timestamp_counts.withColumn(
        "minute", floor_div(F.unix_micros("date_sent"), MINUTE)
    )


def sessionize_sends(
    send_log: DataFrame, accounts: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Group each sender's sends into sessions. `rushed` counts sends made before its `batch_delay` had elapsed."""
    if gap_minutes < 1:
        raise ValueError("The gap that ends a session must be at least one minute")
    timestamp_counts = skew_safe_join(
        _count_sends_by_timestamp(_filter_valid_sends(send_log).distinct()),
        get_setting_by_address(accounts, "batch_delay"),
        "sender_email",
    )
    delay_micros = (
        or_default("batch_delay", DEFAULT_SETTINGS.batch_delay).cast("bigint") * SECOND
    )
    rushed_flag = or_default(F.col("gap") < delay_micros, False).cast("int")
    simultaneous_count = F.when(delay_micros > 0, F.col("sends") - 1).otherwise(0)
    minute_stats = (
        timestamp_counts.withColumn(
            "gap",
            micros_between(
                F.lag("date_sent").over(_sender_time_window("minute")), "date_sent"
            ),
        )
        .groupBy("sender_email", "minute", "batch_delay")
        .agg(
            F.min("date_sent").alias("date_sent"),
            F.max("date_sent").alias("last"),
            *sum_columns("sends", "failed"),
            total(rushed_flag + simultaneous_count).alias("rushed"),
        )
    )
    is_same_session = or_default(F.col("gap") <= gap_minutes * MINUTE, False)
    return (
        minute_stats.withColumn(
            "gap",
            micros_between(F.lag("last").over(_sender_time_window()), "date_sent"),
        )
        .withColumn(
            "session_start",
            F.max(F.when(~is_same_session, F.col("date_sent"))).over(
                _sender_time_window()
            ),
        )
        .groupBy("sender_email", "session_start")
        .agg(
            F.max("last").alias("session_end"),
            *sum_columns("sends", "failed"),
            total(
                F.col("rushed") + F.when(is_same_session, rushed_flag).otherwise(0)
            ).alias("rushed"),
        )
    )


def _add_intraday_gap(timestamp_counts: DataFrame) -> DataFrame:
    """Add the `gap` in microseconds since the sender's previous timestamp on the same UTC day.

    The first row of each minute gets its predecessor from a second window over only each minute's first and last rows.
    """
    minute_window = _sender_time_window("minute")
    with_neighbors = timestamp_counts.withColumns(
        {
            "prior": F.lag("date_sent").over(minute_window),
            "next": F.lead("date_sent").over(minute_window),
        }
    )
    interior_minute = F.when(
        F.col("prior").isNotNull() & F.col("next").isNotNull(), F.col("minute")
    )
    previous_ts = F.coalesce(
        "prior",
        F.lag("date_sent").over(
            _sender_time_window(to_utc_date("date_sent"), interior_minute)
        ),
    )
    return with_neighbors.select(
        *timestamp_counts.columns, micros_between(previous_ts, "date_sent").alias("gap")
    )


def estimate_send_gap_quantiles(send_log: DataFrame) -> DataFrame:
    """Estimate, per provider, quantiles of the seconds between a sender's consecutive sends on the same day.

    Simultaneous sends produce zero-length gaps, which are counted but excluded from the quantile sketch. Each
    quantile is looked up in the sketch at its target rank minus the number of zero-length gaps.
    """
    gaps = _add_intraday_gap(
        _count_sends_by_timestamp(
            _filter_valid_sends(send_log).filter(F.col("sender_email").contains("@"))
        )
    )
    midpoints = F.expr(
        f"array({', '.join(f'{(n + 0.5) / _QUANTILE_STEPS}D' for n in range(_QUANTILE_STEPS))})"
    )
    provider_stats = gaps.groupBy(
        F.lower(extract_domain("sender_email")).alias("sender_domain")
    ).agg(
        total(F.col("sends") - 1).alias("zeros"),
        F.count("gap").alias("others"),
        or_default(F.max("gap"), 0).alias("longest"),
        F.percentile_approx("gap", midpoints, _SKETCH_ACCURACY).alias("ladder"),
    )
    gap_count = F.col("zeros") + F.col("others")

    def estimate_quantile(probability: float) -> Column:
        rank = F.ceil(gap_count * probability) - F.col("zeros")
        index = F.ceil((rank - 0.5) * _QUANTILE_STEPS / F.col("others")).cast("int")
        return F.when(rank > 0, F.element_at("ladder", index) / SECOND).otherwise(0.0)

    return provider_stats.filter(gap_count > 0).select(
        "sender_domain",
        gap_count.alias("gaps"),
        (F.col("longest") / SECOND).alias("max_gap"),
        *(
            estimate_quantile(probability).alias(name)
            for name, probability in GAP_QUANTILES.items()
        ),
    )
