"""Tests for scoring service latency, throughput, reports and reading profiles."""

import math

from gaugeworks.jobs.metrics import (
    read_current_metrics,
    report_inference,
    upsert_metrics,
)
from gaugeworks.jobs.predictions import deduplicate_predictions
from gaugeworks.operators import monitoring
from tests.support import assert_rows, make_timestamp, get_executed_plan

METRICS_SCHEMA = (
    "service_id long, batch_id long, row_count long, avg_latency_ms double, alert_pct double, throughput double, "
    "written_at timestamp"
)


def metrics(spark, rows):
    return spark.createDataFrame([(1, *row) for row in rows], METRICS_SCHEMA)


def test_latency_truncates_both_timestamps_before_subtracting(spark):
    timestamps = [
        (make_timestamp(0.9), make_timestamp(1.1)),
        (make_timestamp(1.1), make_timestamp(0.9)),
        (make_timestamp(0.0009), make_timestamp(0.0011)),
        (None, make_timestamp(1)),
    ]
    latency_df = monitoring.with_latency(
        spark.createDataFrame(timestamps, "kafka_ts timestamp, process_time timestamp")
    )
    assert_rows(
        latency_df.drop("kafka_ts", "process_time"),
        [(1000, 200), (-1000, -200), (0, 1), (None, None)],
    )


def test_throughput_is_cumulative_from_start_of_each_run(spark):
    rows = (
        [(1, 4, make_timestamp(2), make_timestamp(1))] * 100
        + [(1, 9, make_timestamp(5), make_timestamp(0))] * 50
        + [(2, 10, make_timestamp(7), make_timestamp(7))]
    )
    schema = (
        "run_id long, batch_id long, process_time timestamp, run_started_at timestamp"
    )
    predictions_df = spark.createDataFrame(rows, schema)
    assert_rows(
        monitoring.running_throughput(predictions_df),
        [
            (1, 4, 100, 100, 2.0, 50.0),
            (1, 9, 50, 150, 5.0, 30.0),
            (2, 10, 1, 1, 0.0, None),
        ],
    )


def test_report_uses_unweighted_means_and_service_summary_adds_weighted_means(
    spark, tmp_path, caplog
):
    rows = [
        (1, 9, 3000.0, 1.005, math.inf, make_timestamp()),
        (0, 1, 1000.0, None, None, make_timestamp()),
        (1, 90, math.nan, None, None, make_timestamp(1)),
    ]
    metrics(spark, rows).write.parquet(str(tmp_path / "metrics"))
    with caplog.at_level("INFO", "gaugeworks"):
        report = report_inference(spark, str(tmp_path / "metrics"), listed=2)
    assert_rows(report, [(3, 100, 2000.0, 3000.0, 1000.0, 1.01, None)])
    logged_batches = [line.split(", avg")[0] for line in caplog.messages]
    assert logged_batches == ["batch_id=0, row_count=1", "batch_id=1, row_count=9"]
    assert_rows(
        monitoring.service_summary(metrics(spark, rows)),
        [(1, 3, 1, 100, 2000.0, 2800.0, 1.005, 1.005)],
    )


def test_upsert_does_not_overwrite_newer_rows_with_stale_data(spark, tmp_path):
    initial_rows = [
        (0, 5, 1.0, 2.0, 3.0, make_timestamp(0)),
        (1, 5, 1.0, 2.0, 3.0, make_timestamp(0)),
    ]
    replayed_rows = [
        (0, 4, None, None, 1.0, make_timestamp(9)),
        (0, 4, None, None, None, make_timestamp(9)),
    ]
    for rows in (initial_rows, replayed_rows, initial_rows):
        upsert_metrics(metrics(spark, rows), str(tmp_path))
    assert_rows(
        read_current_metrics(spark, str(tmp_path)),
        [(1, *replayed_rows[0]), (1, *initial_rows[1])],
    )


def test_deduplication_keeps_latest_prediction_and_partitions_by_class(spark, tmp_path):
    schema = (
        "record_id long, run_id long, batch_id long, process_time timestamp, prediction double, "
        "alert_probability double"
    )
    rows = [(1, 9, 0, make_timestamp(0), 1.0, 0.9)] * 2 + [
        (1, 2, 0, make_timestamp(5), 0.0, None),
        (2, 1, 0, make_timestamp(0), 1.0, 0.8),
    ]
    deduplicated_df = deduplicate_predictions(
        spark.createDataFrame(rows, schema), str(tmp_path / "repaired")
    )
    assert_rows(deduplicated_df, [(*rows[2], 3), (*rows[3], 1)])
    assert sorted(path.name for path in tmp_path.glob("repaired/pred*")) == [
        "prediction=0.0",
        "prediction=1.0",
    ]
    assert "PartitionFilters: [isnotnull(prediction" in get_executed_plan(
        monitoring.alerts(deduplicated_df)
    )
    assert_rows(
        deduplicate_predictions(deduplicated_df, str(tmp_path / "again")),
        [(*rows[2], 1), (*rows[3], 1)],
    )


def test_most_alerted_sensors_counts_replayed_records_once(spark):
    rows = [(1, 7, make_timestamp(0), 1.0)] * 3 + [
        (2, 7, make_timestamp(1), 0.0),
        (3, 5, make_timestamp(2), 0.0),
        (3, 5, make_timestamp(2), 1.0),
        (4, 9, make_timestamp(3), 1.0),
    ]
    edge_case_rows = [
        (5, 1, make_timestamp(4), 0.0),
        (6, None, make_timestamp(5), 1.0),
        (7, 2, None, 1.0),
        (8, 7, make_timestamp(-0.5), 1.0),
    ]
    schema = "record_id long, sensor_id long, ts timestamp, prediction double"
    predictions_df = spark.createDataFrame(rows + edge_case_rows, schema)
    assert_rows(
        monitoring.most_alerted_sensors(predictions_df, k=2),
        [
            (make_timestamp(-1).date(), 1, 7, 1, 1, 100.0),
            (make_timestamp().date(), 1, 5, 1, 1, 100.0),
            (make_timestamp().date(), 2, 7, 2, 1, 50.0),
        ],
    )
