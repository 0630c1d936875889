"""Latency, alert rate and throughput of scoring services, computed from predictions and batch metrics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import (
    finite_or_null,
    percentage,
    present,
    weighted_mean,
)
from gaugeworks.functions.readings import is_predicted_alert
from gaugeworks.functions.statistics import PERCENTILE_ACCURACY
from gaugeworks.functions.times import latency_ms, seconds_between, utc_date
from gaugeworks.operators import ordered
from gaugeworks.operators.selection import greatest_per_key, top_per_key
from gaugeworks.session import materialize

# Sort columns that break ties between metrics rows written for the same batch.
_METRICS_ORDER = (
    "written_at",
    "row_count",
    "avg_latency_ms",
    "alert_pct",
    "throughput",
)


def with_latency(predictions: DataFrame) -> DataFrame:
    """Add broker-to-scoring latency as `latency_ms` (whole-second resolution) and `exact_latency_ms`."""
    return predictions.withColumns(
        {"latency_ms": _latency(), "exact_latency_ms": _latency(exact=True)}
    )


def batch_metrics(
    predictions: DataFrame, by: Sequence[str | Column] = ("run_id", "batch_id")
) -> DataFrame:
    """Compute the row count, mean latency and alert percentage of each micro-batch."""
    return predictions.groupBy(*by).agg(
        F.count("*").alias("row_count"),
        F.avg(_latency()).alias("avg_latency_ms"),
        percentage(F.count_if(is_predicted_alert()), F.count("*")).alias("alert_pct"),
    )


def intake_by_day(scored_df: DataFrame) -> DataFrame:
    """Count `scored` and `undecodable` (null prediction) messages per `broker_date`."""
    return scored_df.groupBy(utc_date("kafka_ts").alias("broker_date")).agg(
        F.count("prediction").alias("scored"),
        F.count_if(F.col("prediction").isNull()).alias("undecodable"),
    )


def running_throughput(predictions: DataFrame) -> DataFrame:
    """Compute cumulative throughput after each micro-batch, in records per second since the run started."""
    batches_df = materialize(
        predictions.groupBy("run_id", "batch_id").agg(
            F.count("*").alias("row_count"),
            F.max("process_time").alias("finished_at"),
            F.min("run_started_at").alias("started_at"),
        )
    )
    blocks_df = ordered.split_into_blocks(batches_df, ["run_id"], "batch_id")
    aggregates = {
        "records_so_far": ordered.running_sum("row_count"),
        "run_start": ordered.group_min("started_at"),
    }
    elapsed = seconds_between("run_start", "finished_at")
    return ordered.scan(blocks_df, ["run_id"], "batch_id", aggregates).select(
        "run_id",
        "batch_id",
        "row_count",
        "records_so_far",
        elapsed.alias("elapsed_s"),
        F.when(elapsed > 0, F.try_divide("records_so_far", elapsed)).alias(
            "throughput"
        ),
    )


def latency_percentiles(
    predictions: DataFrame,
    by: Sequence[str] = ("run_id",),
    percentiles: Sequence[int] = (50, 95, 99),
) -> DataFrame:
    """Compute approximate latency percentiles and the exact maximum, in whole milliseconds."""
    latency = _latency(exact=True)
    estimates = F.percentile_approx(
        latency, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        predictions.filter(F.col("kafka_ts").isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("timed_rows"),
            *(
                estimates[index].alias(f"p{pct}_ms")
                for index, pct in enumerate(percentiles)
            ),
            F.max(latency).alias("max_ms"),
        )
    )


def alerts(predictions: DataFrame) -> DataFrame:
    """Return the rows predicted as alerts. Partition pruning applies if the table is partitioned by class."""
    return predictions.filter(is_predicted_alert())


def most_alerted_sensors(predictions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` sensors by predicted alert count per UTC day, deduplicating replayed records."""
    deduplicated_df = (
        predictions.filter(present("sensor_id", "ts"))
        .groupBy(utc_date("ts").alias("event_date"), "sensor_id", "record_id")
        .agg(F.bool_or(is_predicted_alert()).alias("alerted"))
    )
    daily_df = (
        deduplicated_df.groupBy("event_date", "sensor_id")
        .agg(F.count("*").alias("records"), F.count_if("alerted").alias("alerts"))
        .filter(F.col("alerts") > 0)
        .withColumn("alert_pct", percentage(F.col("alerts"), F.col("records")))
    )
    ranked_df = top_per_key(
        daily_df,
        ["event_date"],
        [F.desc("alerts"), F.asc("sensor_id")],
        k,
        "alert_rank",
    )
    return ranked_df.select(
        "event_date", "alert_rank", "sensor_id", "records", "alerts", "alert_pct"
    )


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Return the latest prediction row per `record_id`, with the row count before deduplication in `copies`."""
    order_cols = [
        "process_time",
        "run_id",
        "batch_id",
        "prediction",
        "alert_probability",
    ]
    return greatest_per_key(
        predictions.drop("copies"), ["record_id"], order_cols, count_as="copies"
    )


def latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest metrics row for each service and batch."""
    return greatest_per_key(metrics, ["service_id", "batch_id"], _METRICS_ORDER)


def first_batches(metrics: DataFrame, n: int = 20) -> DataFrame:
    """Return the first `n` metrics rows by ascending batch ID."""
    return metrics.orderBy(*_batch_order()).limit(n)


def first_batches_per_service(metrics: DataFrame, n: int = 20) -> DataFrame:
    """Return each service's first `n` metrics rows by ascending batch ID, numbered in `list_no`."""
    return top_per_key(metrics, ["service_id"], _batch_order(), n, "list_no")


def inference_summary(metrics: DataFrame) -> DataFrame:
    """Summarize all batches in one row, rounded to two decimals. Means are not weighted by batch size."""
    latency = finite_or_null("avg_latency_ms")
    aggregates = {
        "mean_latency_ms": F.avg(latency),
        "max_latency_ms": F.max(latency),
        "min_latency_ms": F.min(latency),
        "mean_alert_pct": F.avg(finite_or_null("alert_pct")),
        "mean_throughput_per_s": F.avg(finite_or_null("throughput")),
    }
    return metrics.agg(
        F.count("*").alias("num_batches"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("total_records"),
        *(F.round(expr, 2).alias(name) for name, expr in aggregates.items()),
    )


def service_summary(
    metrics: DataFrame, by: Sequence[str] = ("service_id",)
) -> DataFrame:
    """Summarize volume, replayed batches, and unweighted and row-count-weighted means per service or run."""
    latency = finite_or_null("avg_latency_ms")
    alert_pct = finite_or_null("alert_pct")
    row_count = F.col("row_count")
    return metrics.groupBy(*by).agg(
        F.count("*").alias("num_batches"),
        (F.count("*") - F.count_distinct("batch_id")).alias("repeated_batches"),
        F.sum(row_count).alias("total_records"),
        F.avg(latency).alias("mean_latency_ms"),
        weighted_mean(latency, row_count).alias("weighted_latency_ms"),
        F.avg(alert_pct).alias("mean_alert_pct"),
        weighted_mean(alert_pct, row_count).alias("weighted_alert_pct"),
    )


def class_summary(predictions: DataFrame) -> DataFrame:
    """Compute summary statistics for each predicted class."""
    return predictions.groupBy("prediction").agg(
        F.count("*").alias("stored_rows"),
        F.count_distinct("record_id").alias("distinct_records"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.avg(finite_or_null("alert_probability")).alias("mean_alert_probability"),
        F.min("process_time").alias("first_process_time"),
        F.max("process_time").alias("last_process_time"),
    )


def reconcile(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return one row comparing a service's stored predictions with its reported metrics."""
    stored_df = predictions.agg(
        F.count("*").alias("stored_rows"),
        F.count_if(is_predicted_alert()).alias("stored_alerts"),
        F.avg(_latency()).alias("mean_latency_ms"),
    )
    reported_alerts = F.round(
        F.sum(F.col("row_count") * F.col("alert_pct") / 100)
    ).cast("long")
    reported_df = metrics.agg(
        F.count("*").alias("metric_batches"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("metric_rows"),
        F.coalesce(reported_alerts, F.lit(0)).alias("metric_alerts"),
    )
    return _combine_summaries(stored_df, reported_df)


def reconcile_ingest(history: DataFrame, topic_readings: DataFrame) -> DataFrame:
    """Return each sensor's history and topic record counts and its latest published event time."""
    stored_df = history.select("sensor_id", F.lit(False).alias("published"))
    published_df = topic_readings.select(
        "sensor_id", F.lit(True).alias("published"), "ts"
    )
    return (
        stored_df.unionByName(published_df, allowMissingColumns=True)
        .groupBy("sensor_id")
        .agg(
            F.count_if(~F.col("published")).alias("history_records"),
            F.count_if("published").alias("topic_records"),
            F.max("ts").alias("last_ts"),
        )
    )


def run_report(
    messages: DataFrame, predictions: DataFrame, metrics: DataFrame, intake: DataFrame
) -> DataFrame:
    """Summarize a stopped service's message counts, backlog, alert rate, latency and throughput in one row."""
    topic_count_df = messages.agg(F.count("*").alias("topic_messages"))
    progress_df = metrics.agg(
        F.count("*").alias("num_batches"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("scored_records"),
    )
    undecodable_count_df = intake.agg(
        F.coalesce(F.sum("undecodable"), F.lit(0)).alias("undecodable")
    )
    rates_df = metrics.agg(
        weighted_mean(F.col("alert_pct"), F.col("row_count")).alias("alert_pct"),
        F.max_by("throughput", "batch_id").alias("throughput_per_s"),
    )
    latencies_df = latency_percentiles(predictions, by=()).drop("timed_rows")
    report_df = _combine_summaries(
        topic_count_df, progress_df, undecodable_count_df, rates_df, latencies_df
    )
    return report_df.withColumn(
        "backlog",
        F.col("topic_messages") - F.col("scored_records") - F.col("undecodable"),
    )


def _combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with disjoint columns into one row."""
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def _latency(exact: bool = False) -> Column:
    return latency_ms("kafka_ts", "process_time", exact)


def _batch_order() -> list[Column]:
    return [F.asc_nulls_last(name) for name in ("batch_id", *_METRICS_ORDER)]
