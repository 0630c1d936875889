"""Sensor reading schema, labels and training eligibility checks."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import is_finite

MEASUREMENTS = ("temperature", "humidity", "pressure")
READING_FIELDS = ("sensor_id", *MEASUREMENTS, "status", "ts")

# Binary classification labels. ALERT is always class 1, regardless of class frequency.
NORMAL = "NORMAL"
ALERT = "ALERT"

USABLE = "usable"
TRAINING_ELIGIBILITY_VALUES = ("no_status", "unknown_status", "missing_feature", USABLE)


def reading_schema(id_type: str = "int") -> str:
    """Return the schema of the six reading fields as a DDL string."""
    measurements = ", ".join(f"{name} double" for name in MEASUREMENTS)
    return f"sensor_id {id_type}, {measurements}, status string, ts timestamp"


def alert_label() -> Column:
    """Encode the status as 0.0 for exactly NORMAL, 1.0 for exactly ALERT, and null otherwise."""
    return F.when(F.col("status") == NORMAL, 0.0).when(F.col("status") == ALERT, 1.0)


def is_labelled() -> Column:
    """Check whether the status is exactly NORMAL or ALERT."""
    return F.col("status").isin(NORMAL, ALERT)


def is_complete() -> Column:
    """Check whether all three measurements are finite."""
    return reduce(operator.and_, map(is_finite, MEASUREMENTS))


def is_usable() -> Column:
    """Check whether the reading can be used for model training or evaluation."""
    return is_labelled() & is_complete()


def is_predicted_alert() -> Column:
    """Check whether a scored row's `prediction` is the alert class."""
    return F.col("prediction") == 1.0


def training_eligibility() -> Column:
    """Return the first reason a reading is excluded from training, or 'usable' if there is none."""
    return (
        F.when(F.col("status").isNull(), "no_status")
        .when(~is_labelled(), "unknown_status")
        .when(~is_complete(), "missing_feature")
        .otherwise(USABLE)
    )
