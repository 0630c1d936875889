"""Elastic-net logistic regression, used as the baseline for the random forest."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.readings import ALERT, MEASUREMENTS, alert_label, is_usable
from gaugeworks.models.features import fit_classifier


@dataclass(frozen=True)
class ElasticNet:
    """Regularisation parameters and iteration limit. The penalty applies to standardised coefficients."""

    strength: float = 0.01
    l1_ratio: float = 0.5
    max_iterations: int = 20


DEFAULT_PENALTY = ElasticNet()


def fit_logistic(
    readings: DataFrame, penalty: ElasticNet = DEFAULT_PENALTY
) -> PipelineModel:
    """Fit a logistic regression on the usable readings."""
    classifier = LogisticRegression(
        regParam=penalty.strength,
        elasticNetParam=penalty.l1_ratio,
        maxIter=penalty.max_iterations,
    )
    return fit_classifier(classifier, readings.filter(is_usable()))


def describe_logistic_fit(
    readings: DataFrame, penalty: ElasticNet = DEFAULT_PENALTY
) -> DataFrame:
    """Fit the model and return one row with row counts, unstandardised coefficients and the final `objective`.

    If either class is missing, fitting is skipped and all columns except the counts are null.
    """
    usable_readings = readings.filter(is_usable())
    count_exprs = [
        F.count("*").alias("training_rows"),
        F.count_if(F.col("status") == ALERT).alias("alert_rows"),
    ]
    names = ["intercept", *(f"coef_{name}" for name in MEASUREMENTS), "objective"]
    values = [None] * len(names)
    training_rows, alert_rows = usable_readings.agg(*count_exprs).first()
    if 0 < alert_rows < training_rows:
        model = fit_logistic(usable_readings, penalty).stages[-1]
        coefficients = model.coefficients.toArray().tolist()
        values = [
            model.intercept,
            *coefficients,
            _objective(model.intercept, coefficients, penalty),
        ]
    return usable_readings.agg(
        *count_exprs,
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in zip(names, values)
        ),
    )


def _objective(
    intercept: float, coefficients: list[float], penalty: ElasticNet
) -> Column:
    """Build an aggregate expression for mean log loss plus the elastic-net penalty."""
    terms = list(zip(MEASUREMENTS, coefficients))
    log_odds = intercept + sum(F.col(name) * coefficient for name, coefficient in terms)
    loss = (
        F.log1p(F.exp(-F.abs(log_odds)))
        + F.greatest(log_odds, F.lit(0.0))
        - alert_label() * log_odds
    )
    standardised = [F.stddev_samp(name) * coefficient for name, coefficient in terms]
    l1_penalty = sum(map(F.abs, standardised))
    l2_penalty = sum(value * value for value in standardised) / 2
    return F.avg(loss) + penalty.strength * (
        penalty.l1_ratio * l1_penalty + (1 - penalty.l1_ratio) * l2_penalty
    )
