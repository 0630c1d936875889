"""Queries that profile historical sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.jobs.training import audit_training_rows
from gaugeworks.operators import decoding, profiling
from gaugeworks.session import make_scratch_path
from gaugeworks.sources.tables import read_table


def history_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and class balance of the historical readings."""
    return profiling.completeness(_read_sensor_readings(spark, data_dir))


def measurement_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measurement."""
    return profiling.describe(_read_sensor_readings(spark, data_dir))


def measurement_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each measurement."""
    return profiling.approximate_percentiles(_read_sensor_readings(spark, data_dir))


def sensor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each sensor."""
    return profiling.profile_sensors(_read_sensor_readings(spark, data_dir))


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five readings, ordered by ID so the preview is deterministic."""
    return _read_sensor_readings(spark, data_dir).orderBy("reading_id").limit(5)


def feature_welch_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between alert and normal readings for each measurement."""
    return profiling.class_separation(_read_sensor_readings(spark, data_dir))


def sensor_drift_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test for drift between live Kafka readings and historical readings, per sensor and measurement."""
    live_readings = decoding.extract_readings(
        read_table(spark, data_dir, "sensor_messages", spread=True)
    )
    return profiling.drift(_read_sensor_readings(spark, data_dir), live_readings)


def training_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings usable for training, and the excluded readings by reason."""
    return audit_training_rows(
        _read_sensor_readings(spark, data_dir), make_scratch_path(spark, "audit")
    )


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")
