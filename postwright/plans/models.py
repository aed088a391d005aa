"""Jobs that train, save and apply the delivery-risk and industry models."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from postwright.operators import models
from postwright.sources.store import Store
from postwright.tables import COMPANIES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Scored companies with their train/test split, and the model's evaluation metrics on the test split."""

    scored: DataFrame
    quality: dict[str, float | None]


def _build_training_result(scored: DataFrame, evaluation: DataFrame) -> TrainingResult:
    metrics = evaluation.collect()[0].asDict()
    log.info("Quality on held-out companies: %s", metrics)
    return TrainingResult(scored, metrics)


def train_failure_model(
    store: Store, test_from: datetime, model_folder: str
) -> TrainingResult:
    """Train the delivery failure model on results before `test_from` and save it to a new folder."""
    labelled = models.label_failures(store.read(COMPANIES), test_from)
    model = models.fit_failure_model(labelled)
    model.save(model_folder)
    scored = models.score_failures(model, labelled)
    return _build_training_result(scored, models.evaluate_failure_model(scored))


def score_failure_risk(contacts: DataFrame, model_folder: str) -> DataFrame:
    """Add `failure_probability` to company rows using a saved model."""
    return models.score_failures(PipelineModel.load(model_folder), contacts)


def train_industry_model(store: Store, model_folder: str) -> TrainingResult:
    """Train a model that predicts the industry group from the company name and save it to a new folder."""
    labelled = models.label_industries(store.read(COMPANIES))
    model = models.fit_industry_model(labelled)
    model.save(model_folder)
    scored = models.score_industries(model, labelled)
    return _build_training_result(scored, models.evaluate_industry_model(scored))


def score_industry(contacts: DataFrame, model_folder: str) -> DataFrame:
    """Add `predicted_group` to company rows using a saved model."""
    return models.score_industries(PipelineModel.load(model_folder), contacts)
