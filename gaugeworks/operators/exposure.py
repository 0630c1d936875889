"""Trapezoidal integration of stored time series, e.g. for a sensor's cumulative heat exposure."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import is_finite, present
from gaugeworks.functions.times import seconds_between
from gaugeworks.operators import ordered


def integrate_series(
    readings: DataFrame,
    value_col: str = "temperature",
    by: Sequence[str] = ("sensor_id",),
) -> DataFrame:
    """Compute the point count, time span, area in value-seconds and time-weighted mean of each series."""
    return (
        _build_trapezoids(readings, value_col, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("n_points"),
            seconds_between(F.min("ts"), F.max("ts")).alias("span_s"),
            F.sum("step_area").alias("area"),
        )
        .withColumn("time_weighted_mean", F.try_divide("area", "span_s"))
    )


def running_area(
    readings: DataFrame,
    value_col: str = "temperature",
    by: Sequence[str] = ("sensor_id",),
) -> DataFrame:
    """Compute each point's `step_area` since the previous point and its cumulative `running_area`."""
    totals = ordered.scan(
        _build_trapezoids(readings, value_col, by),
        by,
        "ts",
        {"running_area": ordered.running_sum("step_area")},
    )
    return totals.select(*by, "ts", value_col, "step_area", "running_area")


def _build_trapezoids(
    readings: DataFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Return one row per series and `ts`, with the trapezoid area since the previous point.

    Readings with the same timestamp are averaged. Gaps of any length are linearly interpolated.
    """
    valid_readings = readings.filter(present(*by, "ts")).filter(is_finite(value_col))
    points = (
        ordered.split_into_blocks(valid_readings, by, "ts")
        .groupBy(*by, ordered.BLOCK, "ts")
        .agg(F.avg(value_col).alias(value_col))
    )
    lag_scans = {
        "_ts": ordered.previous("ts", "ts"),
        "_value": ordered.previous(value_col, "ts"),
    }
    lagged = ordered.scan(points, by, "ts", lag_scans)
    trapezoid_area = (
        seconds_between("_ts", "ts") * (F.col("_value") + F.col(value_col)) / 2
    )
    return lagged.withColumn("step_area", F.coalesce(trapezoid_area, F.lit(0.0))).drop(
        "_ts", "_value"
    )
