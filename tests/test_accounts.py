"""Tests for alert episodes, audits and stored tables against hand-computed results. Malformed input is synthetic."""

import math
from itertools import groupby

from gaugeworks.operators import monitoring
from gaugeworks.operators.episodes import alert_episodes
from gaugeworks.operators.run_logs import audit_call_counts
from gaugeworks.sources.outputs import read_parquet_with_schema, write_predictions
from tests.support import assert_rows, make_timestamp

SCORED_SCHEMA = "record_id long, sensor_id long, ts timestamp, prediction double, alert_probability double, process_time timestamp"


def predictions(spark, rows):
    return spark.createDataFrame(rows, SCORED_SCHEMA).selectExpr(
        "*", "1 AS run_id", "1 AS batch_id", "ts AS kafka_ts"
    )


def test_episodes_end_on_prediction_change_not_on_time_gap(spark):
    rows = [
        (1, 7, make_timestamp(0), 1.0, 0.6, make_timestamp(0)),
        (2, 7, make_timestamp(10), 0.0, 0.1, make_timestamp(0)),
        (2, 7, make_timestamp(10), 1.0, 0.8, make_timestamp(1)),
        (3, 7, make_timestamp(9999), 1.0, math.inf, make_timestamp(0)),
        (4, 7, make_timestamp(9999), 0.0, 0.9, make_timestamp(0)),
        (5, 7, make_timestamp(9999), 0.0, 0.2, make_timestamp(0)),
        (6, 7, make_timestamp(9999), 1.0, math.nan, make_timestamp(0)),
        (6, 7, make_timestamp(9999), 1.0, math.nan, make_timestamp(0)),
        (8, 7, make_timestamp(5), 0.0, 0.1, make_timestamp(0)),
        (8, 7, None, 0.0, 0.1, make_timestamp(1)),
        (9, None, make_timestamp(5), 1.0, 0.9, make_timestamp(0)),
    ]
    expected = [
        (7, 1, make_timestamp(0), make_timestamp(9999), 3, 0.8, make_timestamp(9999)),
        (7, 2, make_timestamp(9999), make_timestamp(9999), 1, None, None),
    ]
    assert_rows(alert_episodes(predictions(spark, rows)), expected)


def test_episodes_span_block_boundaries_for_high_volume_sensor(spark):
    alert_flags = [math.isqrt(second) % 3 > 0 for second in range(3001)] + [False]
    rows = [
        (second, 1, make_timestamp(second), float(is_alert), 0.5, make_timestamp())
        for second, is_alert in enumerate(alert_flags)
    ]
    alert_runs = [
        list(seconds)
        for is_alert, seconds in groupby(
            range(len(alert_flags)), alert_flags.__getitem__
        )
        if is_alert
    ]
    expected = [
        (
            1,
            episode_number,
            make_timestamp(run[0]),
            make_timestamp(run[-1]),
            len(run),
            0.5,
            make_timestamp(run[-1] + 1),
        )
        for episode_number, run in enumerate(alert_runs, 1)
    ]
    assert_rows(alert_episodes(predictions(spark, rows)), expected)


def test_call_count_audit_classifies_boundary_values(spark):
    cases_by_verdict = {
        "total": [(10, 3, 20), (10, 3, 11), (10, 3, "+13"), (2, 5, 4), (10, 1, 11)],
        "one_share": [(10, 3, 4), (2, 5, 0)],
        "undercount": [
            (10, 3, 14),
            (10, 3, 10),
            (2, 5, 1),
            (10, 3, -1),
            (2**63 - 1, 1, 2**63 - 1),
        ],
        "overcount": [(10, 3, 21), (2, 5, 5)],
        "unknown": [
            (0, 3, 1),
            (10, 0, 11),
            (10, 3, "11.0"),
            (10, 3, 2**63),
            ("\n10", 3, 11),
        ],
    }
    cases = [
        (verdict, *case)
        for verdict, group in cases_by_verdict.items()
        for case in group
    ]
    logs = [
        (
            log_id,
            1,
            "v",
            workers,
            f"Grid of {n_intervals} intervals\r\nFUNC CALL COUNT: {calls}\r\nFUNC CALL COUNT: 7",
        )
        for log_id, (_, n_intervals, workers, calls) in enumerate(cases)
    ]
    schema = "log_id long, experiment_id long, code_version string, workers int, log_text string"
    audit_df = audit_call_counts(spark.createDataFrame(logs, schema)).select(
        "log_id", "verdict", "flagged"
    )
    assert_rows(
        audit_df,
        [
            (log_id, case[0], case[0] not in ("total", "unknown"))
            for log_id, case in enumerate(cases)
        ],
    )


def test_appended_predictions_are_summarized_by_class_and_reconciled_with_metrics(
    spark, tmp_path
):
    first_df = predictions(
        spark,
        [
            (1, 7, make_timestamp(0), 1.0, 0.75, make_timestamp(2)),
            (2, None, None, 0.0, None, make_timestamp(3)),
        ],
    )
    second_df = predictions(
        spark,
        [
            (1, 7, make_timestamp(0), 1.0, math.nan, make_timestamp(5)),
            (3, 8, make_timestamp(4.5), 1.0, 0.25, make_timestamp(6)),
        ],
    )
    for batch_df in (first_df, second_df):
        write_predictions(batch_df, str(tmp_path))
    stored_df = read_parquet_with_schema(spark, str(tmp_path), first_df.schema)
    expected_summary = [
        (0.0, 1, 1, 0, None, make_timestamp(3), make_timestamp(3)),
        (1.0, 3, 2, 2, 0.5, make_timestamp(2), make_timestamp(6)),
    ]
    assert_rows(monitoring.class_summary(stored_df), expected_summary)

    metrics_df = spark.createDataFrame(
        [(3, 200 / 3), (2, 100.0)], "row_count long, alert_pct double"
    )
    assert_rows(monitoring.reconcile(stored_df, metrics_df), [(4, 3, 3000.0, 2, 5, 4)])
    assert_rows(
        monitoring.reconcile(stored_df.limit(0), metrics_df.limit(0)),
        [(0, 0, None, 0, 0, 0)],
    )
