"""Tests that the cost of a job scales with the companies or days it touches, not with the size of the ledger."""

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postwright.operators import listings, recording, reduction
from postwright.operators.reduction import stage_batch
from postwright.operators.relational import union_by_name
from postwright.plans import daily_run, ledger, recent
from postwright.queries import delivery
from postwright.sources import table_files
from postwright.sources.store import Store
from postwright.tables import CAMPAIGNS, COMPANIES, LEDGER, SEND_OUTCOMES
from tests.building import collect_tuples, get_scan_metric, collect_sorted, utc

START = utc("2024-01-01")


def generate_rows(spark, table, count: int, **columns: str):
    """Generate rows with sequential ids from 0, deriving the given columns from SQL expressions over the id."""
    df = spark.range(count).withColumns(
        {name: F.expr(expression) for name, expression in columns.items()}
    )
    return union_by_name(table.empty(spark), df)


def day_timestamp_sql(day_offset_sql: str) -> str:
    return f"timestamp_seconds({int(START.timestamp())} + ({day_offset_sql}) * 86400 + id % 1000)"


def test_lookup_of_scattered_company_ids_skips_most_row_groups(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_files, "ROW_GROUP_ROWS", 200)
    ledger_df = generate_rows(
        store.spark,
        LEDGER,
        600_000,
        company_id="2 * id",
        sent_date=day_timestamp_sql("pmod(hash(id), 20)"),
    )
    store.append(LEDGER, ledger_df)
    files = [pq.ParquetFile(path) for path in tmp_path.rglob("*.parquet")]
    ids = files[0].read(["company_id"])["company_id"].to_pylist()
    assert ids == sorted(ids) and sum(file.num_row_groups for file in files) >= 3000

    # Every row group's id range contains some of these ids, so min/max statistics alone cannot prune any.
    lookup_ids = Random(1).sample(range(1_200_000), 500)
    batch = stage_batch(
        store.spark.createDataFrame(zip(lookup_ids), "company_id bigint"), "company_id"
    )
    matched_df = batch.narrow(store.read(LEDGER), "company_id")
    assert collect_sorted(matched_df, "company_id") == sorted(
        (n,) for n in lookup_ids if n % 2 == 0
    )
    assert get_scan_metric(matched_df, "numOutputRows") < 0.15 * 600_000


@pytest.mark.parametrize("most_listed", [0, 10], ids=["by range", "by name"])
def test_batch_key_filter_keeps_all_non_null_ids(spark, monkeypatch, most_listed):
    monkeypatch.setattr(reduction, "MAX_LISTED_KEYS", most_listed)
    ids_df = spark.createDataFrame(zip([-(2**63), None, 5, 5, 2**63 - 1]), "id bigint")
    assert collect_sorted(
        stage_batch(ids_df, "id").narrow(ids_df, "id")
    ) == collect_sorted(ids_df.dropna())
    assert stage_batch(ids_df.filter("id IS NULL"), "id").narrow(ids_df, "id").isEmpty()


def test_record_outcomes_rewrites_only_affected_partitions(store, frame):
    store.append(COMPANIES, generate_rows(store.spark, COMPANIES, 100))
    store.append(
        LEDGER,
        generate_rows(
            store.spark,
            LEDGER,
            50,
            company_id="id",
            sent_date=day_timestamp_sql("id div 5"),
        ),
    )
    paths_before = store.paths(LEDGER)
    now = START + timedelta(days=30)
    outcomes = (
        dict(message_id=n, company_id=n, ts=now, success=True, exhausted=False)
        for n in (0, 99)
    )
    daily_run.record_outcomes(store, frame(SEND_OUTCOMES, *outcomes), now)
    assert set(paths_before) - set(store.paths(LEDGER)) == {paths_before[0]}
    assert collect_sorted(store.read(LEDGER, now.date()), "id", "company_id") == [
        (0, 0),
        (50, 99),
    ]
    assert store.read(LEDGER).count() == 51


def make_outcomes(frame, now, *company_ids: int | None):
    defaults = dict(ts=now, success=True, exhausted=False)
    return frame(
        SEND_OUTCOMES,
        *(
            defaults | dict(message_id=n, company_id=company_id)
            for n, company_id in enumerate(company_ids)
        ),
    )


def rows_read(spark, tag: str) -> int:
    """Return the total number of input records read by the Spark jobs with the given tag."""
    scala_context = spark._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = (
        spark.sparkContext.statusTracker().getJobInfo(job_id)
        for job_id in scala_context.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        scala_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def test_incremental_recording_scans_partitions_of_previous_attempts_once(store, frame):
    spark = store.spark
    now = START + timedelta(days=30)
    store.append(
        COMPANIES,
        generate_rows(spark, COMPANIES, 20, sent_timestamp=day_timestamp_sql("id % 3")),
    )
    store.append(
        LEDGER,
        generate_rows(
            spark,
            LEDGER,
            20_000,
            company_id="id",
            sent_date=day_timestamp_sql("id % 3"),
        ),
    )
    spark.sparkContext.addJobTag("reading")
    try:
        daily_run.record_incremental_outcomes(
            store, make_outcomes(frame, now, *range(20))
        )
    finally:
        spark.sparkContext.removeJobTag("reading")
    assert 20_000 <= rows_read(spark, "reading") < 21_000
    assert store.read(LEDGER, now.date()).count() == 20


def test_incremental_recording_updates_rows_in_any_partition_and_keeps_orphan_rows(
    store, frame
):
    second_day, third_day, now = (START + timedelta(days=days) for days in (1, 2, 30))
    attempts = [(1, START), (2, None), (2, None), (3, second_day), (None, None)]
    store.append(
        COMPANIES,
        frame(
            COMPANIES, *(dict(id=n, sent_timestamp=sent_at) for n, sent_at in attempts)
        ),
    )
    rows = [
        (1, 1, START),
        (2, None, START),
        (3, 99, START),
        (4, 2, second_day),
        (5, None, third_day),
        (9, 1, None),
    ]
    store.append(
        LEDGER,
        frame(
            LEDGER, *(dict(zip(("id", "company_id", "sent_date"), row)) for row in rows)
        ),
    )
    # Attached folders have no max id metadata, and here the max id belongs to a row that gets updated.
    store.attach(LEDGER, *store.paths(LEDGER), columns=LEDGER.columns)
    daily_run.record_incremental_outcomes(
        store, make_outcomes(frame, now, 1, 2, 3, 99, None)
    )
    daily_run.record_incremental_outcomes(store, make_outcomes(frame, now))

    reopened_store = Store(store.spark, store.root)
    company_rows = collect_sorted(
        reopened_store.read(COMPANIES), "id", "sent_timestamp"
    )
    assert company_rows == [(None, None), (1, now), (2, now), (2, now), (3, now)]
    upserted_rows = [(1, 1, now), (4, 2, now), (4, 2, now), (9, 1, now), (10, 3, now)]
    expected = sorted([*upserted_rows, rows[1], rows[2], rows[4]])
    assert (
        collect_sorted(reopened_store.read(LEDGER), "id", "company_id", "sent_date")
        == expected
    )


def test_daily_run_record_stays_within_spark_job_limit(spark, sample_tables):
    spark.sparkContext.addJobTag("recording")
    try:
        delivery.daily_run_record(spark, sample_tables)
    finally:
        spark.sparkContext.removeJobTag("recording")
    assert 0 < len(spark._jsc.sc().statusTracker().getJobIdsForTag("recording")) <= 38


def test_partial_backfill_shuffle_size_is_proportional_to_candidate_count(
    store, monkeypatch
):
    company_columns = dict(
        company_name="if(id = 49999, NULL, 'Firm ' || id)",
        sent_timestamp=day_timestamp_sql("0"),
    )
    companies_df = store.append(
        COMPANIES, generate_rows(store.spark, COMPANIES, 50_000, **company_columns)
    )
    ledger_df = generate_rows(
        store.spark, LEDGER, 50_000, company_name="if(id = 1, NULL, ' FIRM ' || id)"
    )
    store.append(LEDGER, ledger_df.filter("id % 10 > 0"))
    candidates_df = companies_df.filter("id >= 49700").select(
        recording.normalized_contact_key()
    )
    assert (
        270
        <= recording.find_recorded_contacts(
            store.read(LEDGER), candidates_df, 300
        ).count()
        < 400
    )

    with monkeypatch.context() as patch:
        patch.setattr(reduction, "MAX_FILTERED_KEYS", 0)
        expected_df = recording.build_backfill_rows(
            companies_df.filter("id >= 49700"), store.read(LEDGER), 50_000, 300
        )
    assert ledger.backfill_ledger(store, min_id=49_700).added == 30
    assert collect_sorted(store.read(LEDGER).filter("id >= 50000")) == collect_sorted(
        LEDGER.project(expected_df)
    )


def test_latest_emails_and_failures_read_only_newest_partitions(store, frame, tmp_path):
    campaigns_df = store.append(CAMPAIGNS, frame(CAMPAIGNS, dict(id=1, name="spring")))
    columns = dict(
        campaign_id="if(id % 90 > 85, 7, 1)", status="if(id % 7 < 2, 'failed', 'sent')"
    )
    ledger_df = generate_rows(
        store.spark,
        LEDGER,
        27_000,
        sent_date=day_timestamp_sql("nullif(id % 90, 0)"),
        **columns,
    )
    store.append(LEDGER, ledger_df)
    assert recent.latest_failures(store, 9000).filter("sent_date IS NULL").count() > 0

    for file in tmp_path.rglob("part=2024-0[12]-*/*.parquet"):
        file.write_bytes(b"made-up damage")
    assert collect_tuples(recent.latest_emails(store)) == collect_tuples(
        listings.get_latest_emails(ledger_df, campaigns_df)
    )
    assert collect_tuples(recent.latest_failures(store)) == collect_tuples(
        listings.get_latest_failures(ledger_df, campaigns_df)
    )
