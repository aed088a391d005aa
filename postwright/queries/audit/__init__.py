"""Queries over the hosts' run and login audit logs."""

from pyspark.sql import DataFrame, SparkSession

from postwright.functions.times import DailySchedule
from postwright.operators import audit
from postwright.queries.snapshot import read
from postwright.tables import AUDIT_LINES


def parse_audit_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each audit line into a typed record with a timestamp."""
    return audit.parse_audit_lines(read(spark, folder, AUDIT_LINES))


def status_page_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last ten lines of each host's run log."""
    return audit.get_log_tails(read(spark, folder, AUDIT_LINES))


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each campaign run with its duration and final status."""
    return audit.build_run_history(read(spark, folder, AUDIT_LINES))


def missed_run_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the 14:30 run was on time, late or missed, for each host and weekday."""
    return audit.check_scheduled_runs(read(spark, folder, AUDIT_LINES), DailySchedule())


def login_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find streaks of at least five failed logins and flag those that ended in a successful login."""
    return audit.find_login_failure_streaks(read(spark, folder, AUDIT_LINES))
