"""Random forest classifier for alert status."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame

from gaugeworks.functions.readings import MEASUREMENTS, is_usable
from gaugeworks.models.features import fit_classifier
from gaugeworks.models.splits import SEED


class ForestSize(NamedTuple):
    """Random forest hyperparameters. Smaller forests sort first."""

    num_trees: int
    max_depth: int


SHALLOW = ForestSize(num_trees=20, max_depth=5)
DEEP = ForestSize(num_trees=20, max_depth=10)


def fit_forest(
    readings: DataFrame, size: ForestSize = SHALLOW, seed: int = SEED
) -> PipelineModel:
    """Fit a random forest on all usable readings."""
    usable_readings = readings.filter(is_usable())
    if usable_readings.isEmpty():
        raise ValueError("there are no usable readings to train on")
    return fit_classifier(
        RandomForestClassifier(
            numTrees=size.num_trees, maxDepth=size.max_depth, seed=seed
        ),
        usable_readings,
    )


def feature_importances(model: PipelineModel) -> list[tuple[str, float]]:
    """Return (measurement, Gini importance) pairs in descending order of importance."""
    importances = zip(
        MEASUREMENTS, model.stages[-1].featureImportances.toArray().tolist()
    )
    return sorted(importances, key=lambda item: (-item[1], item[0]))
