"""Time arithmetic that gives the same result in any session time zone."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from postwright.functions.numbers import floor_div

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The zone in which runs are scheduled and audit logs are stamped.
OFFICE_ZONE = "Asia/Kolkata"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_WORKDAYS_PER_WEEK = 5


def as_utc(moment: datetime) -> datetime:
    """A time without a zone is taken to be UTC already."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def timestamp_literal(moment: datetime) -> Column:
    return F.timestamp_micros(
        F.lit((as_utc(moment) - _EPOCH) // timedelta(microseconds=1))
    )


def utc_midnight(day: date) -> Column:
    return timestamp_literal(datetime.combine(day, time()))


def is_on_utc_day(ts: str, day: date) -> Column:
    """Whether a timestamp lies on a UTC day, as a range that reaches the Parquet scan."""
    return (F.col(ts) >= utc_midnight(day)) & (
        F.col(ts) < utc_midnight(day + timedelta(days=1))
    )


def add_micros(ts: Column | str, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """The floor of the seconds from start to end."""
    return floor_div(micros_between(start, end), SECOND)


def to_utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), DAY).cast("int"))


def to_local_date(ts: Column | str, zone: str) -> Column:
    return to_utc_date(F.from_utc_timestamp(ts, zone))


def local_time_micros(ts: Column | str, zone: str) -> Column:
    """The time of day in a zone, in microseconds since its midnight."""
    return F.pmod(F.unix_micros(F.from_utc_timestamp(ts, zone)), F.lit(DAY))


def is_workday(day: Column | str) -> Column:
    return F.weekday(day) < _WORKDAYS_PER_WEEK


def format_utc_timestamp(ts: Column | str) -> Column:
    """A timestamp as UTC text yyyy-MM-dd HH:mm:ss, with any fraction cut off."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(ts), epoch).cast("string")


def parse_timestamp(text: Column, zone: str = "UTC", separator: str = " ") -> Column:
    """The instant of a real time written exactly yyyy-MM-dd HH:mm:ss in a zone; else null."""
    shape = rf"\A(?!0000)\d{{4}}-\d\d-\d\d{separator}\d\d:\d\d:\d\d\z"
    as_if_utc = F.when(
        text.rlike(shape), F.concat(text, F.lit("Z")).try_cast("timestamp_ltz")
    )
    return as_if_utc if zone == "UTC" else F.to_utc_timestamp(as_if_utc, zone)


@dataclass(frozen=True)
class DailySchedule:
    """The local time at which the daily run starts."""

    at: time = time(14, 30)
    zone: str = OFFICE_ZONE

    @property
    def clock(self) -> int:
        """The slot's time of day in microseconds."""
        return self.at.hour * HOUR + self.at.minute * MINUTE + self.at.second * SECOND

    def on(self, day: Column) -> Column:
        """The instant of the slot on a local date."""
        wall_clock = F.timestamp_micros(
            F.unix_date(day).cast("bigint") * DAY + self.clock
        )
        return F.to_utc_timestamp(wall_clock, self.zone)

    def next_day_after(self, ts: Column | str) -> Column:
        """The local date of the first slot strictly after a timestamp."""
        return F.date_add(
            to_utc_date(add_micros(F.from_utc_timestamp(ts, self.zone), -self.clock)), 1
        )


def roll_forward_to_workday(day: Column) -> Column:
    """The day itself, or the following Monday if it lies in a weekend."""
    return F.when(is_workday(day), day).otherwise(F.next_day(day, "Monday"))


def nth_workday(start: date, n: Column) -> Column:
    """Workday number n, from 0, on or after `start`."""
    monday = start - timedelta(days=start.weekday())
    since_monday = n + min(start.weekday(), _WORKDAYS_PER_WEEK)
    days = (
        floor_div(since_monday, _WORKDAYS_PER_WEEK) * 7
        + since_monday % _WORKDAYS_PER_WEEK
    )
    return F.date_add(F.lit(monday), days.cast("int"))
