"""Model persistence, scoring and evaluation."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.readings import is_complete, is_usable
from gaugeworks.models.features import alert_probability
from gaugeworks.operators import evaluation
from gaugeworks.session import materialize
from gaugeworks.sources import storage


class ModelMetrics(NamedTuple):
    """Evaluation metrics on held-out readings. `f1` is weighted by class support."""

    auc: float | None
    accuracy: float | None
    f1: float | None


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its preprocessing stages, overwriting any model at `path`."""
    storage.require_replaceable(SparkSession.active(), path, "metadata|stages")
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Load a model saved by `save_model`."""
    return PipelineModel.load(path)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add `incomplete`, `alert_probability` and `prediction` to a batch or streaming DataFrame.

    No rows are dropped, but predictions for `incomplete` rows are less reliable: the forest treats a missing
    measurement as a very high value, and the logistic model returns NaN, which does not trigger an alert.
    """
    inputs = readings.drop(
        "features",
        "rawPrediction",
        "probability",
        "prediction",
        "alert_probability",
        "incomplete",
    )
    scored = model.transform(inputs)
    return scored.select(
        *inputs.columns,
        alert_probability(),
        (~is_complete()).alias("incomplete"),
        "prediction"
    )


def evaluate_model(model: PipelineModel, readings: DataFrame) -> ModelMetrics:
    """Compute exact AUC, accuracy and weighted F1 on the usable readings, scoring them only once."""
    outcomes = materialize(
        evaluation.merge_equal(
            evaluation.outcomes(score(model, readings.filter(is_usable())))
        )
    )
    metrics = evaluation.confusion(outcomes).first()
    return ModelMetrics(
        evaluation.roc_auc(outcomes).first()["auc"],
        metrics["accuracy"],
        metrics["weighted_f1"],
    )
