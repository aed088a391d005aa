"""Tests for query plan properties that only matter at scale: scan pruning, skew handling and shuffle avoidance."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwright.operators import audit, ordering, reconcile, recording
from postwright.operators.relational import skew_safe_join
from postwright.queries import campaigns, contacts, planning, reports, senders
from postwright.queries.snapshot import read, create_scratch_store
from postwright.tables import AUDIT_LINES, COMPANIES, LEDGER
from tests.building import get_physical_plan, collect_dicts, utc

ROWS, PARTITIONS = 120_000, 16


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.toArrow()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, and scale down the session's size thresholds to match."""
    configure(
        {
            "spark.sql.shuffle.partitions": PARTITIONS,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    return spark.range(ROWS, numPartitions=PARTITIONS).select("id", key.alias("key"))


def max_partition_fraction(df: DataFrame) -> float:
    return (
        max(
            partition["count"]
            for partition in collect_dicts(df.groupBy(F.spark_partition_id()).count())
        )
        / ROWS
    )


def test_join_to_aggregate_splits_skewed_partition(skewed):
    assert "skew=true" in executed_plan(
        skew_safe_join(skewed, skewed.groupBy("key").count(), "key")
    )


def test_campaign_totals_drift_uses_skew_join_for_large_campaign(skewed):
    sends_df = skewed.selectExpr(
        "key AS campaign_id",
        "'sent' AS status",
        "timestamp_seconds(hash(id)) AS sent_date",
    )
    campaign_fields = dict(
        status="completed", end_date=utc("1970-01-01"), total_sent=1, total_failed=0
    )
    campaigns_df = skewed.withColumns(
        {name: F.lit(value) for name, value in campaign_fields.items()}
    )
    assert "skew=true" in executed_plan(
        reconcile.compute_campaign_totals_drift(campaigns_df, sends_df)
    )


@pytest.mark.parametrize(
    "add_column",
    [
        lambda df: ordering.number_rows(df, ["key", "id"], "n"),
        lambda df: ordering.running_totals(df, ["key", "id"], {"n": F.col("id")}),
        lambda df: ordering.carry_forward(df, ["key"], ["id"], F.col("id"), "n"),
    ],
    ids=["number_rows", "running_totals", "carry_forward"],
)
def test_ordering_operators_keep_partitions_balanced_under_skew(skewed, add_column):
    assert max_partition_fraction(add_column(skewed).filter("n >= 0")) < 2 / PARTITIONS


def test_top_n_with_large_limit_sorts_only_about_n_rows(spark, monkeypatch):
    sorted_row_counts = []
    monkeypatch.setattr(
        ordering, "first_rows", lambda df, *_: sorted_row_counts.append(df.count())
    )
    ordering.top_n_by_id(
        spark.range(-ROWS, 9 * ROWS).union(spark.range(2**62, 2**62 + 5)), 50_000, "n"
    )
    assert 50_000 <= sorted_row_counts[0] <= 55_000


def test_window_group_limit_is_applied_before_shuffle(spark, sample_tables):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(audit.get_log_tails(read(spark, sample_tables, AUDIT_LINES))),
    )


def test_small_batch_upsert_does_not_shuffle_ledger(spark, frame, data_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "64k"})
    store = create_scratch_store(spark, f"{data_dir}/sf0.1", COMPANIES, LEDGER)
    updated_companies_df = store.upsert(
        COMPANIES, frame(COMPANIES, dict(id=2, sent_timestamp=utc("2024-01-31")))
    )
    ledger_updates_df = recording.apply_sends_to_ledger(
        store.read(LEDGER), recording.attempts_to_sends(updated_companies_df)
    )
    store.upsert(LEDGER, ledger_updates_df)
    assert "hashpartitioning" not in get_physical_plan(
        ledger_updates_df
    ) + get_physical_plan(store.read(LEDGER))


def test_predicates_and_projections_are_pushed_down_to_scan(spark, sample_tables):
    trends_plan = get_physical_plan(reports.daily_trends(spark, sample_tables))
    assert (
        "GreaterThanOrEqual(sent_date" in trends_plan
        and "struct<sent_date:timestamp,status:string>" in trends_plan
    )
    assert "GreaterThanOrEqual(sent_date" in get_physical_plan(
        reports.latest_email_details(spark, sample_tables)
    )
    assert "LessThan(sent_timestamp" in get_physical_plan(
        reports.sent_report(spark, sample_tables)
    )


@pytest.mark.parametrize(
    "query",
    [planning.render_messages, planning.personalize_messages, planning.next_run_slots],
)
def test_row_level_queries_do_not_shuffle(spark, sample_tables, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_tables))


@pytest.mark.parametrize(
    "query",
    [
        campaigns.campaign_stats,
        contacts.profile_contacts,
        planning.capacity_plan,
        senders.domain_deliverability,
    ],
)
def test_totals_reuse_exchange_of_detail_aggregation(spark, sample_tables, query):
    assert "ReusedExchange" in executed_plan(query(spark, sample_tables))
