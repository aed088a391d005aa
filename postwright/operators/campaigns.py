"""Create, schedule, complete and expire campaigns. Updates return only the rows to upsert or append."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwright.functions.numbers import count_status, percent
from postwright.functions.text import or_default
from postwright.functions.times import timestamp_literal, utc_midnight
from postwright.operators.ordering import number_rows
from postwright.operators.relational import collect_scalar
from postwright.tables import CAMPAIGNS, SCHEDULED_CAMPAIGNS

REQUEST_SORT_COLUMNS = ("modified_at", "path")
DEFAULT_TEMPLATE = "default"
RESULT_COLUMNS = ("total_sent", "total_failed", "success_rate")


def get_campaign_id(campaigns: DataFrame, name: str) -> int | None:
    """Return the id of the campaign with exactly this name, or None if there is no match."""
    return collect_scalar(campaigns.filter(F.col("name") == name), F.min("id"))


def _deduplicate_new_requests(
    requests: DataFrame, existing: DataFrame, value_cols: list[str], first_id: int
) -> DataFrame:
    """Keep the earliest request for each name not in `existing`, and assign sequential ids from `first_id`."""
    earliest = F.min(F.struct(*REQUEST_SORT_COLUMNS, *value_cols)).alias("first")
    deduplicated = (
        requests.filter(F.col("name").isNotNull())
        .groupBy("name")
        .agg(earliest)
        .select("name", "first.*")
    )
    return number_rows(
        deduplicated.join(existing.select("name"), "name", "left_anti"),
        REQUEST_SORT_COLUMNS,
        "id",
        first_id,
    )


def build_active_campaigns(df: DataFrame, as_of: datetime) -> DataFrame:
    """Convert rows of id, name, template and total_companies to active campaigns with zeroed results."""
    initial_values = {
        "template_used": F.col("template"),
        "start_date": timestamp_literal(as_of),
        "end_date": F.lit(None),
        "total_companies": or_default("total_companies", 0),
        "status": F.lit("active"),
    }
    return CAMPAIGNS.project(
        df.withColumns(initial_values | dict.fromkeys(RESULT_COLUMNS, F.lit(0)))
    )


def build_new_campaigns(
    campaigns: DataFrame, requests: DataFrame, as_of: datetime, first_id: int
) -> DataFrame:
    """Build an active campaign for each requested name that does not exist yet."""
    return build_active_campaigns(
        _deduplicate_new_requests(
            requests, campaigns, ["template", "total_companies"], first_id
        ),
        as_of,
    )


def get_requested_campaign_ids(campaigns: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the `name` and `campaign_id` of every requested campaign that exists."""
    requested = campaigns.join(requests.select("name").distinct(), "name", "left_semi")
    return requested.select("name", F.col("id").alias("campaign_id"))


def _schedule_rejection_reason() -> Column:
    return (
        F.when(F.col("config_json").isNull(), "not a JSON object")
        .when(F.col("name").isNull(), "no name")
        .when(F.col("scheduled_time").isNull(), "no real scheduled_time")
    )


def find_invalid_schedule_requests(requests: DataFrame) -> DataFrame:
    """Return the `path` and rejection `reason` of each request that cannot be scheduled."""
    return requests.select("path", _schedule_rejection_reason().alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def build_new_schedule_entries(
    scheduled: DataFrame, requests: DataFrame, first_id: int
) -> DataFrame:
    """Build a pending schedule entry, including the full config, for each requested name not yet scheduled."""
    valid_requests = requests.filter(_schedule_rejection_reason().isNull())
    new_requests = _deduplicate_new_requests(
        valid_requests,
        scheduled,
        ["template", "scheduled_time", "config_json"],
        first_id,
    )
    entries = new_requests.withColumns(
        {
            "template_used": or_default("template", DEFAULT_TEMPLATE),
            "created_date": F.col("modified_at"),
            "status": F.lit("pending"),
        }
    )
    return SCHEDULED_CAMPAIGNS.project(entries)


def campaign_total_aggregates() -> list[Column]:
    """Return aggregate expressions that compute a campaign's results from its sends. `total_sent` counts only successes."""
    return [
        count_status("sent").alias("total_sent"),
        count_status("failed").alias("total_failed"),
        percent(count_status("sent"), F.count("*")).alias("success_rate"),
    ]


def mark_campaigns_completed(
    campaigns: DataFrame, totals: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the campaigns in `totals` (id plus `campaign_total_aggregates`), marked completed with those totals."""
    with_totals = campaigns.drop(*RESULT_COLUMNS).join(totals, "id")
    return CAMPAIGNS.project(
        with_totals.withColumns(
            {"end_date": timestamp_literal(as_of), "status": F.lit("completed")}
        )
    )


def complete_campaigns_from_ledger(
    campaigns: DataFrame, ledger: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the active campaigns that have sends, marked completed with totals from the ledger."""
    totals = ledger.groupBy(F.col("campaign_id").alias("id")).agg(
        *campaign_total_aggregates()
    )
    return mark_campaigns_completed(
        campaigns.filter(F.col("status") == "active"), totals, as_of
    )


def campaign_is_retained(today: date, retention_days: int) -> Column:
    """Return the retention predicate: completed campaigns are kept twice as long as sends, all others indefinitely."""
    ended_before_cutoff = F.col("end_date") < utc_midnight(
        today - timedelta(days=2 * retention_days)
    )
    return ~or_default((F.col("status") == "completed") & ended_before_cutoff, False)
