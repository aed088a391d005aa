"""Tests that evaluate the models on held-out companies and recompute the metrics in plain Python."""

from collections import Counter
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql import functions as F

from postwright.functions.industries import ALL_GROUPS
from postwright.plans import models
from postwright.queries import insights
from postwright.queries.snapshot import create_scratch_store
from postwright.session import ObservedMetrics, write_scratch_table
from postwright.tables import COMPANIES
from tests.building import collect_dicts, collect_sorted, utc

RESULT_COLUMNS = ("email_sent", "sent_timestamp", "status", "error_message")


@pytest.fixture
def mailed(spark, data_dir):
    """Return a store whose session has already run a write with observed metrics, as it would after any other job."""
    write_scratch_table(spark.range(1), ObservedMetrics(rows=F.count("*")))
    return create_scratch_store(spark, f"{data_dir}/sf0.1", COMPANIES)


def test_failure_model_beats_base_rate_and_scores_without_result_columns(
    mailed, tmp_path
):
    model_path = str(tmp_path / "model")
    training = models.train_failure_model(mailed, insights.TEST_FROM, model_path)
    rows = collect_dicts(training.scored)
    is_failed = np.array([row["failed"] for row in rows if row["split"] == "test"])
    scores = np.array(
        [row["failure_probability"] for row in rows if row["split"] == "test"]
    )
    base_rate = np.mean([row["failed"] for row in rows if row["split"] == "train"])

    def log_loss(predicted) -> float:
        return -np.log(np.where(is_failed, predicted, 1 - predicted)).mean()

    negative_scores = np.sort(scores[~is_failed])
    auc = np.mean(
        [
            negative_scores.searchsorted(scores[is_failed], side)
            for side in ("left", "right")
        ]
    ) / len(negative_scores)
    assert auc >= 0.65 and log_loss(scores) < log_loss(base_rate)
    expected_metrics = dict(
        test_rows=len(scores), area_under_roc=auc, log_loss=log_loss(scores)
    )
    assert training.quality == pytest.approx(expected_metrics, abs=1e-3)

    rescored_df = models.score_failure_risk(
        mailed.read(COMPANIES).drop(*RESULT_COLUMNS), model_path
    )
    assert collect_sorted(rescored_df, "id", "failure_probability") == collect_sorted(
        training.scored, "id", "failure_probability"
    )


def test_industry_model_beats_majority_class_and_scores_without_industry_column(
    mailed, tmp_path
):
    model_path = str(tmp_path / "model")
    training = models.train_industry_model(mailed, model_path)
    rows = collect_dicts(training.scored)
    test_rows = [row for row in rows if row["split"] == "test"]
    [(majority_class, _)] = Counter(
        row["known_group"] for row in rows if row["split"] == "train"
    ).most_common(1)
    accuracy = np.mean(
        [row["known_group"] == row["predicted_group"] for row in test_rows]
    )
    assert (
        accuracy
        >= np.mean([row["known_group"] == majority_class for row in test_rows]) + 0.25
    )
    assert training.quality == pytest.approx(
        dict(test_rows=len(test_rows), accuracy=accuracy)
    )

    rescored_df = models.score_industry(
        mailed.read(COMPANIES).select("id", "company_name", "hr_email"), model_path
    )
    assert collect_sorted(rescored_df, "id", "predicted_group") == collect_sorted(
        training.scored, "id", "predicted_group"
    )


def test_held_out_labels_do_not_leak_into_training(store, frame, tmp_path):
    labeled_row = dict(
        company_name="Solar Ltd",
        industry="Energy",
        status="failed",
        sent_timestamp=utc("2024-01-20"),
    )
    store.append(
        COMPANIES, frame(COMPANIES, *(labeled_row | dict(id=5 * n) for n in range(20)))
    )
    risk_df = models.train_failure_model(
        store, insights.TEST_FROM, str(tmp_path / "risk")
    ).scored
    industry_df = models.train_industry_model(store, str(tmp_path / "industry")).scored
    assert (
        collect_sorted(risk_df, "split", "failure_probability")
        == [("test", pytest.approx(0.5))] * 20
    )
    assert (
        collect_sorted(industry_df, "split", "predicted_group")
        == [("test", "general")] * 20
    )


@pytest.mark.parametrize(
    ("snapshot", "companies"), [("awkward_tables", 120), ("empty_tables", 0)]
)
def test_every_company_gets_valid_predictions(spark, request, snapshot, companies):
    snapshot_dir = request.getfixturevalue(snapshot)
    probability = F.col("failure_probability")
    assert (
        insights.predict_delivery_failure(spark, snapshot_dir)
        .filter((probability > 0) & (probability < 1))
        .count()
        == companies
    )
    predictions_df = insights.infer_missing_industry(spark, snapshot_dir).filter(
        F.col("predicted_group").isin(*ALL_GROUPS)
    )
    assert predictions_df.count() == companies


def test_industry_model_keeps_rare_words_in_large_vocabulary(store, frame, tmp_path):
    frequent_words = " ".join(
        map("".join, islice(product(ascii_lowercase, repeat=4), 70_000))
    )
    labeled_names = [(frequent_words, "Retail")] * 7 + [("Windpark", "Energy")] * 6
    rows = (
        dict(id=5 * n + 1, company_name=name, industry=industry)
        for n, (name, industry) in enumerate(labeled_names)
    )
    store.append(
        COMPANIES, frame(COMPANIES, *rows, dict(id=0, company_name="Windpark"))
    )
    scored_df = models.train_industry_model(store, str(tmp_path / "model")).scored
    assert collect_sorted(scored_df.filter("id = 0"), "predicted_group") == [
        ("energy",)
    ]
