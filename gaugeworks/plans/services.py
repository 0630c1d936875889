"""Queries on the predictions and batch metrics logged by scoring services."""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.readings import MEASUREMENTS
from gaugeworks.jobs.metrics import report_inference
from gaugeworks.jobs.predictions import deduplicate_predictions
from gaugeworks.operators import episodes, monitoring
from gaugeworks.session import make_scratch_path
from gaugeworks.sources.tables import read_table, table_path


def inference_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, latency, alert rate and throughput across all logged batches."""
    return report_inference(spark, table_path(data_dir, "batch_metrics"))


def metrics_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 metrics rows by batch ID, as listed in the inference report."""
    return monitoring.first_batches(
        read_table(spark, data_dir, "batch_metrics").drop("service_id")
    )


def metrics_first_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 metrics rows for each service."""
    return monitoring.first_batches_per_service(
        read_table(spark, data_dir, "batch_metrics")
    ).select(
        "service_id",
        "list_no",
        "batch_id",
        "row_count",
        "avg_latency_ms",
        "alert_pct",
        "throughput",
        "written_at",
    )


def service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate batch metrics into one summary row per service."""
    return monitoring.service_summary(read_table(spark, data_dir, "batch_metrics"))


def prediction_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prediction's latency from its Kafka timestamp to scoring time."""
    latency_df = monitoring.with_latency(_read_predictions(spark, data_dir))
    return latency_df.select(
        "record_id", "run_id", "batch_id", "latency_ms", "exact_latency_ms"
    )


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency for each run."""
    return monitoring.latency_percentiles(_read_predictions(spark, data_dir))


def batch_latency_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each micro-batch's metrics from its predictions."""
    return monitoring.batch_metrics(_read_predictions(spark, data_dir))


def cumulative_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's cumulative throughput in records per second after every micro-batch."""
    return monitoring.running_throughput(_read_predictions(spark, data_dir))


def alert_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings predicted as alerts."""
    return monitoring.alerts(_read_predictions(spark, data_dir)).select(
        "record_id",
        "run_id",
        "sensor_id",
        *MEASUREMENTS,
        "ts",
        "kafka_ts",
        "process_time",
        "alert_probability"
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive predicted alerts into episodes with start, peak probability and clear time."""
    return episodes.alert_episodes(_read_predictions(spark, data_dir))


def most_alerted_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sensors by predicted alert count for each day."""
    return monitoring.most_alerted_sensors(_read_predictions(spark, data_dir))


def predictions_replay_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate replayed predictions, keeping one row per scored message."""
    return deduplicate_predictions(
        _read_predictions(spark, data_dir), make_scratch_path(spark, "repaired")
    ).select(
        "record_id",
        "run_id",
        "batch_id",
        "process_time",
        "prediction",
        "alert_probability",
        "copies",
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_readings")
