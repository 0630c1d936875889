"""Queries that apply the trapezoidal rule to functions and stored time series."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions import integrands
from gaugeworks.jobs.integration import integrate_request_slices
from gaugeworks.operators import exposure, quadrature
from gaugeworks.sources.tables import read_table


def trapezoid_integration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate the standard integrand for each request, flagging rejected and undefined requests."""
    return quadrature.integrate(_read_requests(spark, data_dir))


def trapezoid_slices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partial area for each request and worker slice."""
    return integrate_request_slices(_read_requests(spark, data_dir))


def custom_integrand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate the `steeper` and `line` integrands for each valid request."""
    integrands_by_name = {"steeper": integrands.steeper, "line": integrands.line}
    return quadrature.integrate_requests(
        _read_requests(spark, data_dir), integrands_by_name
    )


def trapezoid_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the number of intervals needed for each request's integral to converge."""
    return quadrature.refine_until_converged(_read_requests(spark, data_dir))


def trapezoid_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the integral and time-weighted mean of each sensor's temperature series."""
    return exposure.integrate_series(read_table(spark, data_dir, "sensor_readings"))


def trapezoid_running_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's cumulative temperature exposure at every timestamp."""
    return exposure.running_area(read_table(spark, data_dir, "sensor_readings"))


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "integration_requests")
