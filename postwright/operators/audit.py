"""Parse host audit logs and report on campaign runs, missed scheduled runs and failed logins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwright.functions.numbers import truncating_div
from postwright.functions.text import or_default
from postwright.functions.times import (
    OFFICE_ZONE,
    SECOND,
    DailySchedule,
    is_workday,
    local_time_micros,
    to_local_date,
    parse_timestamp,
    seconds_between,
)
from postwright.operators.ordering import carry_forward, top_n_per_key
from postwright.operators.relational import skew_safe_join

# Lines have the format 'TIME - MESSAGE' or 'TIME - USER - RESULT'. The messages below mark run lifecycle events.
SEPARATOR = " - "
STARTED = "Campaign STARTED"
ENDED = "Campaign ENDED"
ERROR_PREFIX = "Campaign ERROR: "
LOGIN_RESULTS = ("SUCCESS", "FAIL")

_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")


def _drop_prefix(text: Column | str, length: int) -> Column:
    return F.substr(text, F.lit(length + 1))


def _parse_line_timestamp(zone: str) -> Column:
    """Parse a line's leading timestamp. Return null unless it is valid and followed by the separator."""
    has_separator = _drop_prefix("line", _TIMESTAMP_LENGTH).startswith(SEPARATOR)
    return F.when(
        has_separator, parse_timestamp(F.left("line", F.lit(_TIMESTAMP_LENGTH)), zone)
    )


def _extract_message() -> Column:
    return _drop_prefix("line", _TIMESTAMP_LENGTH + len(SEPARATOR))


def _extract_login_result() -> Column:
    return F.coalesce(
        *(
            F.when(F.col("rest").endswith(SEPARATOR + result), result)
            for result in LOGIN_RESULTS
        )
    )


def _extract_username() -> Column:
    return F.left("rest", F.length("rest") - F.length("result") - len(SEPARATOR))


def parse_audit_lines(lines: DataFrame, zone: str = OFFICE_ZONE) -> DataFrame:
    """Parse each line into a typed record. All parsed fields are null when `well_formed` is false."""
    is_login = F.col("kind") == "login"
    has_timestamp = F.col("ts").isNotNull()
    parsed = lines.withColumns(
        {"ts": _parse_line_timestamp(zone), "rest": _extract_message()}
    )
    well_formed = has_timestamp & (~is_login | F.col("result").isNotNull())
    return parsed.withColumn(
        "result", F.when(is_login & has_timestamp, _extract_login_result())
    ).select(
        "log_file",
        "line_no",
        "kind",
        well_formed.alias("well_formed"),
        F.when(well_formed, F.col("ts")).alias("ts"),
        F.when(has_timestamp & ~is_login, F.col("rest")).alias("message"),
        _extract_username().alias("username"),
        "result",
    )


def _parse_timestamped_lines(lines: DataFrame, kind: str, zone: str) -> DataFrame:
    """Split lines of the given kind into `ts` and `rest`, dropping those without a valid timestamp."""
    parsed = lines.filter(F.col("kind") == kind).withColumns(
        {"ts": _parse_line_timestamp(zone), "rest": _extract_message()}
    )
    return parsed.filter(F.col("ts").isNotNull())


def parse_run_events(lines: DataFrame, zone: str = OFFICE_ZONE) -> DataFrame:
    """Extract 'start', 'end' and 'error' events from run logs. Error events include the error message."""
    message = F.col("rest")
    is_error = message.startswith(ERROR_PREFIX)
    events = _parse_timestamped_lines(lines, "run", zone).select(
        "log_file",
        "line_no",
        "ts",
        F.when(message == STARTED, "start")
        .when(message == ENDED, "end")
        .when(is_error, "error")
        .alias("event"),
        F.when(is_error, _drop_prefix(message, len(ERROR_PREFIX))).alias("error"),
    )
    return events.filter(F.col("event").isNotNull())


def _is_event(event: str) -> Column:
    return F.col("event") == event


def _run_aggregates() -> list[Column]:
    """Return aggregate expressions for a run's start time, first `end` and first `failure`."""
    return [
        F.min(F.when(_is_event("start"), F.col("ts"))).alias("started_at"),
        F.min(F.when(_is_event("end"), F.struct("line_no", "ts"))).alias("end"),
        F.min(F.when(_is_event("error"), F.struct("line_no", "error"))).alias(
            "failure"
        ),
    ]


def build_run_history(lines: DataFrame, zone: str = OFFICE_ZONE) -> DataFrame:
    """Return one row per run with its duration and result: 'completed', 'unfinished' or 'error'."""
    start_line = F.when(_is_event("start"), F.col("line_no"))
    events = carry_forward(
        parse_run_events(lines, zone),
        ["log_file"],
        ["line_no"],
        start_line,
        "start_line",
    )
    runs = (
        events.filter(F.col("start_line").isNotNull())
        .groupBy("log_file", "start_line")
        .agg(*_run_aggregates())
    )
    ended_at = F.col("end.ts")
    error = F.when(
        or_default(F.col("failure.line_no") < F.col("end.line_no"), True),
        F.col("failure.error"),
    )
    result = (
        F.when(error.isNotNull(), "error")
        .when(ended_at.isNull(), "unfinished")
        .otherwise("completed")
    )
    return runs.select(
        "log_file",
        "start_line",
        "started_at",
        ended_at.alias("ended_at"),
        seconds_between("started_at", ended_at).alias("duration_seconds"),
        error.alias("error"),
        result.alias("result"),
    )


def filter_since_last_start(events: DataFrame) -> DataFrame:
    """Keep each log's events from its last start event onward, or all of them if it has no start event.

    Earlier events are safe to drop: they cannot affect the run status, even if lines arrive out of order.
    """
    last_starts = (
        events.filter(_is_event("start"))
        .groupBy("log_file")
        .agg(F.max("line_no").alias("last_start"))
    )
    is_current = or_default(F.col("line_no") >= F.col("last_start"), True)
    return (
        skew_safe_join(events, last_starts, "log_file")
        .filter(is_current)
        .drop("last_start")
    )


def get_run_status(current_events: DataFrame) -> DataFrame:
    """Return each log's latest run state ('running', 'idle' or 'error') from `filter_since_last_start` output."""
    runs = (
        current_events.groupBy("log_file")
        .agg(*_run_aggregates())
        .filter(F.col("started_at").isNotNull())
    )
    ended_at = F.col("end.ts")
    error = F.col("failure.error")
    state = (
        F.when(error.isNotNull(), "error")
        .when(ended_at.isNull(), "running")
        .otherwise("idle")
    )
    return runs.select(
        "log_file",
        "started_at",
        ended_at.alias("ended_at"),
        error.alias("error"),
        state.alias("state"),
    )


def check_scheduled_runs(
    lines: DataFrame, schedule: DailySchedule, grace_seconds: int = 60
) -> DataFrame:
    """Classify the scheduled run as 'on_time', 'late' or 'missed' for every workday in each log's date range."""
    delay = truncating_div(
        local_time_micros("ts", schedule.zone) - schedule.clock, SECOND
    )
    daily_delays = (
        _parse_timestamped_lines(lines, "run", schedule.zone)
        .groupBy("log_file", to_local_date("ts", schedule.zone).alias("day"))
        .agg(
            F.min(F.when((F.col("rest") == STARTED) & (delay >= 0), delay)).alias(
                "delay"
            )
        )
    )
    next_logged_day = F.lead("day").over(Window.partitionBy("log_file").orderBy("day"))
    date_spine = (
        daily_delays.withColumn(
            "silent_until", F.coalesce(F.date_sub(next_logged_day, 1), "day")
        )
        .withColumn(
            "days_later",
            F.explode(F.sequence(F.lit(0), F.datediff("silent_until", "day"))),
        )
        .withColumn("slot_date", F.date_add("day", "days_later"))
        .withColumn("delay_seconds", F.when(F.col("days_later") == 0, F.col("delay")))
    )
    delay_seconds = F.col("delay_seconds")
    verdict = (
        F.when(delay_seconds < grace_seconds, "on_time")
        .when(delay_seconds.isNotNull(), "late")
        .otherwise("missed")
    )
    return date_spine.filter(is_workday("slot_date")).select(
        "log_file", "slot_date", delay_seconds, verdict.alias("verdict")
    )


def find_login_failure_streaks(
    lines: DataFrame, min_failures: int = 5, zone: str = OFFICE_ZONE
) -> DataFrame:
    """Find streaks of at least `min_failures` consecutive failed logins per log and user, and whether a success followed.

    Each failure is backfilled with the line number of the next successful login, which identifies its streak.
    """
    user_key = ["log_file", "username"]
    logins = (
        _parse_timestamped_lines(lines, "login", zone)
        .withColumn("result", _extract_login_result())
        .filter(F.col("result").isNotNull())
        .select(
            "log_file",
            _extract_username().alias("username"),
            "line_no",
            "ts",
            (F.col("result") == "FAIL").alias("failed"),
        )
    )
    success_line = F.when(~F.col("failed"), F.col("line_no"))
    streaks = (
        carry_forward(
            logins, user_key, [F.desc("line_no")], success_line, "next_success"
        )
        .filter("failed")
        .groupBy(*user_key, "next_success")
        .agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("failures"),
            F.min_by("ts", "line_no").alias("first_at"),
            F.max_by("ts", "line_no").alias("last_at"),
        )
    )
    then_success = F.col("next_success").isNotNull().alias("then_success")
    long_streaks = streaks.filter(F.col("failures") >= min_failures)
    return long_streaks.select(
        "log_file",
        "first_line",
        "username",
        "failures",
        "first_at",
        "last_at",
        then_success,
    )


def get_log_tails(lines: DataFrame, limit: int = 10) -> DataFrame:
    """Return the last `limit` raw lines of each run log by line number, numbered oldest first in `place`."""
    run_lines = lines.filter(F.col("kind") == "run").select(
        "log_file", "line_no", "line"
    )
    tails = top_n_per_key(
        run_lines, ["log_file"], [F.desc("line_no")], limit, "from_end"
    )
    row_number = F.row_number().over(Window.partitionBy("log_file").orderBy("line_no"))
    return tails.select("log_file", row_number.alias("place"), "line_no", "line")
