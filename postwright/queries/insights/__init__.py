"""Queries for fuzzy duplicate detection, approximate aggregates and ML predictions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwright.operators import estimates, matching, sending
from postwright.plans import models
from postwright.queries.snapshot import read, create_scratch_store
from postwright.session import new_scratch_path
from postwright.tables import COMPANIES, LEDGER, RAW_CONTACTS, SEND_LOG

TEST_FROM = datetime(2024, 1, 15, tzinfo=UTC)


def contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster companies by shared names and addresses to find those already contacted under a duplicate record."""
    return matching.cluster_contacts(read(spark, folder, COMPANIES))


def company_name_typos(spark: SparkSession, folder: str) -> DataFrame:
    """Find company names that share an email domain and differ by a single typo."""
    return matching.find_company_name_typos(read(spark, folder, COMPANIES))


def approx_contact_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of addresses and names, per sheet and across all sheets."""
    return estimates.approx_contact_profile(read(spark, folder, RAW_CONTACTS))


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate daily, rolling 30-day and cumulative distinct counts of addresses reached."""
    return estimates.approx_rolling_reach(read(spark, folder, LEDGER))


def approx_send_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of the gap between a sender's consecutive emails, per provider."""
    return sending.estimate_send_gap_quantiles(read(spark, folder, SEND_LOG))


def predict_delivery_failure(
    spark: SparkSession, folder: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Predict each company's delivery failure probability with a model trained on results before `test_from`."""
    store = create_scratch_store(spark, folder, COMPANIES)
    training_result = models.train_failure_model(
        store, test_from, new_scratch_path(spark, "model")
    )
    return training_result.scored.select(
        F.col("id").alias("company_id"), "split", "failed", "failure_probability"
    )


def infer_missing_industry(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each company's industry group from its name, alongside the known group where available."""
    training_result = models.train_industry_model(
        create_scratch_store(spark, folder, COMPANIES), new_scratch_path(spark, "model")
    )
    return training_result.scored.select(
        F.col("id").alias("company_id"), "split", "known_group", "predicted_group"
    )
