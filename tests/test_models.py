"""Tests for data splits, label indexing, random forests and logistic regression on small synthetic datasets."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Observation
from pyspark.sql import functions as F

from gaugeworks.functions.readings import MEASUREMENTS
from gaugeworks.models import backtest, features, forest, logistic, serving, splits
from tests.support import (
    READING_SCHEMA,
    assert_rows,
    make_timestamp,
    get_executed_plan,
    generate_readings,
    compute_pairwise_auc,
    collect_rows,
)

UNUSABLE_READINGS = [
    {"temperature": 20.0, "humidity": 50.0, "pressure": 1000.0, "status": "alert"},
    {
        "temperature": math.nan,
        "humidity": math.inf,
        "pressure": -math.inf,
        "status": "ALERT",
    },
    {"temperature": 0.0, "humidity": 0.0, "pressure": 0.0},
    {},
]


def table(spark, readings):
    return spark.createDataFrame(readings, READING_SCHEMA)


@pytest.fixture(scope="module")
def history(spark):
    return table(spark, generate_readings(3000) + UNUSABLE_READINGS).cache()


@pytest.fixture(scope="module")
def unseen(spark):
    return table(spark, generate_readings(1000, seed=1) + UNUSABLE_READINGS).cache()


@pytest.fixture(scope="module")
def model(history):
    return forest.fit_forest(history, forest.DEEP)


def test_split_depends_on_key_and_seed_only(spark):
    keys_df = spark.range(40_000)
    split_df = keys_df.select(
        "id",
        splits.split_name("id").alias("split"),
        splits.fold_number("id", 3).alias("fold"),
    )
    repartitioned_df = keys_df.repartition(3).select(
        "id", splits.split_name("id"), splits.fold_number("id", 3)
    )
    assert split_df.exceptAll(repartitioned_df).isEmpty()
    for split, _, count in split_df.groupBy("split", "fold").count().collect():
        assert count == pytest.approx(
            40_000 / 3 * (0.8 if split == "train" else 0.2), abs=300
        )
    reassigned_count = keys_df.where(
        splits.split_name("id") != splits.split_name("id", seed=1)
    ).count()
    assert reassigned_count == pytest.approx(40_000 * 2 * 0.8 * 0.2, abs=400)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_label_index_orders_by_frequency_then_code_point_and_skips_unseen_values(
    spark, broadcast_bytes
):
    train_statuses = [
        "z",
        "z",
        "z",
        "NORMAL",
        "ALERT",
        "",
        "\U0001f600",
        "￿",
        None,
        None,
        None,
        None,
    ]
    index = features.fit_frequency_index(
        spark.createDataFrame([(status,) for status in train_statuses], "status string")
    )
    input_df = spark.createDataFrame(
        [(status,) for status in [*set(train_statuses), "alert"]], "status string"
    )
    expected = [
        (status, float(label))
        for label, status in enumerate(["z", "", "ALERT", "NORMAL", "￿", "\U0001f600"])
    ]
    assert_rows(
        features.apply_frequency_index(input_df, index, broadcast_bytes), expected
    )


def test_forest_generalizes_to_unseen_readings(unseen, model):
    assert min(serving.evaluate_model(model, unseen)) > 0.97


def test_forest_detects_small_alert_cluster_between_large_normal_clusters(spark):
    def make_readings(count, temperature, status):
        measurements = {
            "temperature": temperature,
            "humidity": 3 * temperature,
            "pressure": temperature + 990,
        }
        return [{**measurements, "status": status}] * count

    train_df = table(
        spark,
        make_readings(4900, 10.0, "NORMAL")
        + make_readings(200, 12.0, "ALERT")
        + make_readings(4900, 20.0, "NORMAL"),
    )
    scored_df = serving.score(forest.fit_forest(train_df), train_df)
    assert_rows(
        scored_df.groupBy("status", "prediction").count(),
        [("NORMAL", 0.0, 9800), ("ALERT", 1.0, 200)],
    )


def test_scoring_plan_has_no_join(unseen, model):
    assert "Join" not in get_executed_plan(serving.score(model, unseen))


@pytest.mark.parametrize("bins", [32, 400])
def test_scores_match_mllib_for_complete_and_incomplete_readings(history, unseen, bins):
    noisy_df = history.where("sensor_id IS NOT NULL").withColumn(
        "status", F.expr("if(sensor_id = 0, 'ALERT', status)")
    )
    fitted_model = features.fit_classifier(
        RandomForestClassifier(numTrees=5, maxDepth=8, maxBins=bins, seed=1), noisy_df
    )
    scored_df = serving.score(fitted_model, unseen.drop("status"))
    expected_df = fitted_model.transform(unseen).select(
        *MEASUREMENTS, features.alert_probability(), "prediction"
    )
    assert_rows(
        scored_df.select(expected_df.columns),
        collect_rows(expected_df),
        rel=0,
        near_zero=0,
    )
    assert scored_df.where("incomplete").count() == 2


def test_evaluation_metrics_match_manual_calculation(unseen, model):
    scored_pdf = serving.score(model, unseen.where("sensor_id IS NOT NULL")).toPandas()
    is_alert = scored_pdf["status"] == "ALERT"
    metrics = serving.evaluate_model(model, unseen)
    assert metrics.auc == pytest.approx(
        compute_pairwise_auc(is_alert, scored_pdf["alert_probability"])
    )
    assert metrics.accuracy == pytest.approx(
        (is_alert == (scored_pdf["prediction"] == 1)).mean()
    )
    assert serving.evaluate_model(model, unseen.limit(0)) == (None, None, None)


def test_forest_training_is_deterministic(history, model):
    refit_model = forest.fit_forest(history, forest.DEEP)
    assert (
        refit_model.stages[-1].toDebugString.splitlines()[1:]
        == model.stages[-1].toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize("fit", [forest.fit_forest, logistic.fit_logistic])
def test_newly_fitted_model_scores_in_session_with_observed_metrics(spark, fit):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    readings_df = table(session, generate_readings(50))
    assert len(serving.score(fit(readings_df), readings_df).collect()) == 50


def test_training_handles_single_class_and_constant_features(spark):
    readings_df = table(
        spark,
        [{"temperature": 1.0, "humidity": 2.0, "pressure": 3.0, "status": "NORMAL"}]
        * 9,
    )
    scored_df = serving.score(forest.fit_forest(readings_df), readings_df)
    assert_rows(
        scored_df.select("alert_probability", "prediction").distinct(), [(0.0, 0.0)]
    )
    assert_rows(
        logistic.describe_logistic_fit(readings_df),
        [(9, 0, None, None, None, None, None)],
    )


def test_binning_preserves_rare_value_of_near_constant_feature(spark):
    normal = {
        "temperature": 20.0,
        "humidity": 50.0,
        "pressure": 1000.0,
        "status": "NORMAL",
    }
    spike = {**normal, "temperature": 85.0, "humidity": 0.0, "status": "ALERT"}
    readings_df = table(spark, [normal] * 995 + [spike] * 5)
    scored_df = serving.score(forest.fit_forest(readings_df), readings_df)
    assert_rows(
        scored_df.select("status", "prediction").distinct(),
        [("NORMAL", 0.0), ("ALERT", 1.0)],
    )


def test_every_tree_samples_heavily_duplicated_readings(spark):
    normal = {
        "temperature": 20.0,
        "humidity": 40.0,
        "pressure": 1010.0,
        "status": "NORMAL",
    }
    alert = {
        "temperature": 90.0,
        "humidity": 95.0,
        "pressure": 950.0,
        "status": "ALERT",
    }
    readings_df = table(spark, [normal] * 8001 + [alert] * 2003)
    scored_df = serving.score(forest.fit_forest(readings_df), readings_df)
    assert_rows(
        scored_df.select("status", "alert_probability").distinct(),
        [("NORMAL", 0.0), ("ALERT", 1.0)],
    )


def test_training_raises_without_usable_readings(spark):
    with pytest.raises(ValueError, match="no usable readings"):
        forest.fit_forest(table(spark, UNUSABLE_READINGS))


def test_repartitioning_is_lossless_deterministic_and_skipped_within_row_limit(spark):
    df = spark.range(1000, numPartitions=2).selectExpr(
        "nullif(if(id < 900, 0, id % 7), 3) AS value"
    )

    def collect_partition_assignments():
        with features.bounded_partitions(df, task_rows=60) as repartitioned_df:
            assert (
                repartitioned_df.groupBy(F.spark_partition_id())
                .count()
                .where("count > 60")
                .isEmpty()
            )
            assignments = collect_rows(
                repartitioned_df.select("value", F.spark_partition_id())
            )
        assert not repartitioned_df.storageLevel.useMemory
        return assignments

    assignments = collect_partition_assignments()
    assert assignments == collect_partition_assignments()
    assert_rows([row[:1] for row in assignments], collect_rows(df))
    for small_df in (df, df.limit(0)):
        with features.bounded_partitions(small_df, task_rows=500) as result_df:
            assert result_df is small_df


def test_logistic_fit_minimizes_objective(history):
    summary = logistic.describe_logistic_fit(history).first()
    readings = generate_readings(3000)
    x = np.array([[reading[name] for name in MEASUREMENTS] for reading in readings])
    y = np.array([reading["status"] == "ALERT" for reading in readings], dtype=float)
    stddev = x.std(axis=0, ddof=1)

    def objective(log_odds, weights):
        return np.mean(np.logaddexp(0, log_odds) - y * log_odds) + 0.01 * (
            0.5 * np.abs(weights).sum() + 0.25 * weights @ weights
        )

    x_scaled, intercept, weights = (x - x.mean(axis=0)) / stddev, 0.0, np.zeros(3)
    for _ in range(3000):
        residual = 1 / (1 + np.exp(-intercept - x_scaled @ weights)) - y
        intercept -= residual.mean()
        updated_weights = weights - x_scaled.T @ residual / len(y) - 0.005 * weights
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - 0.005, 0
        )

    coefficients = np.array(summary[3:6])
    assert summary[:2] == (3000, y.sum())
    assert summary["objective"] == pytest.approx(
        objective(summary["intercept"] + x @ coefficients, coefficients * stddev)
    )
    assert summary["objective"] == pytest.approx(
        objective(intercept + x_scaled @ weights, weights), rel=1e-4
    )


def test_logistic_model_predicts_no_alert_for_incomplete_reading(spark, history):
    scored_df = serving.score(
        logistic.fit_logistic(history), table(spark, [{"temperature": 80.0}])
    )
    assert_rows(
        scored_df.select("incomplete", "alert_probability", "prediction"),
        [(True, math.nan, 0.0)],
    )


def test_weekly_retraining_does_not_leak_test_week(spark, tmp_path):
    hours_per_week = 7 * 24
    readings = generate_readings(4 * hours_per_week)
    for reading in readings[2 * hours_per_week : 3 * hours_per_week]:
        reading["status"] = "NORMAL" if reading["status"] == "ALERT" else "ALERT"
    for reading in readings[3 * hours_per_week :]:
        reading["status"] = "NORMAL"
    null_ts_reading = {**readings[0], "ts": None}

    weekly_df = backtest.retrain_weekly(
        table(spark, [*readings, null_ts_reading]), str(tmp_path)
    )
    second_week, flipped_label_week, no_alert_week = collect_rows(weekly_df)
    assert second_week[:3] == (
        make_timestamp(3600 * hours_per_week).date(),
        hours_per_week,
        hours_per_week,
    )
    assert second_week[4] > 0.9
    assert flipped_label_week[4] < 0.1
    assert no_alert_week[1:] == (3 * hours_per_week, hours_per_week, 0, None, None)
    assert serving.load_model(str(tmp_path)).stages[-1].getNumTrees == 20
