"""Tests for named queries that fit models on the sample tables: row count reconciliation and holdout metrics."""

import math

import pytest

from gaugeworks.plans import ingestion_sql, learning
from gaugeworks.plans.shared_sql import IS_USABLE_READING, to_utc_date
from tests.support import (
    assert_matches_sql,
    compute_pairwise_auc,
    run_sql,
    fetch_sql_rows,
)

MIN_AUC = 0.90
MIN_ACCURACY = 0.88

LABELS_SQL = f"SELECT reading_id, CAST(status = 'ALERT' AS DOUBLE) AS label FROM sensor_readings WHERE {IS_USABLE_READING}"


@pytest.fixture(scope="module")
def labels(data_dir):
    return run_sql(LABELS_SQL, data_dir).to_pandas()


def test_training_job(spark, data_dir):
    run = learning.sensor_training_job(spark, data_dir).first()
    counts_sql = f"SELECT count(*), count(*) FILTER ({IS_USABLE_READING}) FROM ({ingestion_sql.HISTORY_FILE_SCAN})"
    assert [run[:2]] == fetch_sql_rows(counts_sql, data_dir)
    assert run.train_count + run.test_count == run.total_records
    assert run.train_count / run.total_records == pytest.approx(
        0.8, abs=4 * math.sqrt(0.16 / run.total_records)
    )
    assert run.auc >= MIN_AUC
    assert min(run.accuracy, run.f1) >= MIN_ACCURACY


def test_end_to_end_job_record_counts_reconcile(spark, data_dir):
    run = learning.sensor_end_to_end_job(spark, data_dir).first()
    counts_sql = f"SELECT count(*), count_if({IS_USABLE_READING}), count_if(status = 'ALERT') FROM ({ingestion_sql.PAYLOAD_RECORDS})"
    assert [
        (run.history_records, run.usable_records, run.labelled_alerts)
    ] == fetch_sql_rows(counts_sql, data_dir)
    assert (
        run.history_records
        == run.topic_messages
        == run.scored_records
        == run.reported_records
    )
    assert run.predicted_alerts == pytest.approx(run.labelled_alerts, rel=0.25)
    assert run.auc >= MIN_AUC


def test_split_ratio_is_consistent_across_statuses(spark, data_dir):
    split_df = learning.train_test_split(spark, data_dir)
    assert_matches_sql(
        split_df.drop("split_name"),
        "SELECT reading_id, status FROM sensor_readings",
        data_dir,
    )
    for _, group_pdf in split_df.toPandas().groupby("status", dropna=False):
        assert (group_pdf["split_name"] == "train").mean() == pytest.approx(
            0.8, abs=2 / math.sqrt(len(group_pdf))
        )


def test_forest_holdout_metrics_and_predictions_preview(spark, data_dir):
    scored_df = learning.forest_fit_score(spark, data_dir)
    assert_matches_sql(scored_df.select("reading_id", "label"), LABELS_SQL, data_dir)
    holdout_pdf = (
        scored_df.where("split_name = 'test'").orderBy("reading_id").toPandas()
    )
    assert (
        compute_pairwise_auc(holdout_pdf["label"], holdout_pdf["alert_probability"])
        >= MIN_AUC
    )
    assert (holdout_pdf["label"] == holdout_pdf["prediction"]).mean() >= MIN_ACCURACY

    shared_cols = ["reading_id", "label", "prediction", "alert_probability"]
    assert (
        learning.predictions_preview(spark, data_dir)
        .toPandas()[shared_cols]
        .equals(holdout_pdf[shared_cols].head(10))
    )


def test_cross_validation(spark, data_dir, labels):
    folds_pdf = learning.forest_cross_validation(spark, data_dir).toPandas()
    candidates = folds_pdf.groupby(["num_trees", "max_depth"])
    assert candidates.size().to_dict() == {
        (10, 5): 3,
        (10, 10): 3,
        (20, 5): 3,
        (20, 10): 3,
    }
    assert (
        set(candidates["fold_rows"].sum())
        == set(folds_pdf["usable_rows"])
        == {len(labels)}
    )
    assert list(folds_pdf["mean_auc"]) == pytest.approx(
        list(candidates["auc"].transform("mean"))
    )
    assert list(folds_pdf["is_best"]) == list(
        folds_pdf["mean_auc"] == folds_pdf["mean_auc"].max()
    )
    assert folds_pdf["auc"].min() >= MIN_AUC


def test_feature_importance(spark, data_dir, labels):
    importance_pdf = (
        learning.forest_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert set(importance_pdf["training_rows"]) == {len(labels)}
    assert importance_pdf["importance"].sum() == pytest.approx(1)
    assert importance_pdf["importance"].min() > 0.05
    assert list(importance_pdf["importance_rank"]) == list(
        importance_pdf["importance"].rank(ascending=False)
    )
    assert (
        importance_pdf["importance"]["temperature"]
        > importance_pdf["importance"]["pressure"]
    )


def test_logistic_model_outperforms_baseline_but_not_forest(spark, data_dir, labels):
    summary = learning.logistic_fit(spark, data_dir).first()
    alert_rate = labels["label"].mean()
    assert (summary.training_rows, summary.alert_rows) == (
        len(labels),
        labels["label"].sum(),
    )
    assert summary.objective < -alert_rate * math.log(alert_rate) - (
        1 - alert_rate
    ) * math.log(1 - alert_rate)

    forest_metrics, logistic_metrics = (
        learning.model_comparison(spark, data_dir).orderBy("model_kind").collect()
    )
    assert forest_metrics.usable_rows == logistic_metrics.usable_rows == len(labels)
    assert forest_metrics.auc > logistic_metrics.auc >= 0.8
    assert forest_metrics.auc >= MIN_AUC
    assert min(forest_metrics.accuracy, forest_metrics.f1) >= MIN_ACCURACY


def test_reloaded_model_reproduces_original_scores(spark, data_dir, labels):
    scored_pdf = learning.model_save_reload(spark, data_dir).toPandas()
    assert [(len(scored_pdf),)] == fetch_sql_rows(
        "SELECT count(*) FROM sensor_readings", data_dir
    )
    assert (scored_pdf["alert_probability"] == scored_pdf["fitted_probability"]).all()
    assert scored_pdf["alert_probability"].between(0, 1).all()
    assert scored_pdf.merge(labels).eval("label == prediction").mean() >= MIN_ACCURACY


def test_weekly_retraining(spark, data_dir):
    weekly_df = learning.model_weekly_retrain(spark, data_dir)
    counts_sql = f"""
        SELECT CAST(date_trunc('week', {to_utc_date("ts")}) AS DATE) AS week_start,
            CAST(sum(count(*)) OVER (ORDER BY week_start) - count(*) AS BIGINT) AS train_rows,
            count(*) AS test_rows, count(*) FILTER (status = 'ALERT') AS test_alerts
        FROM sensor_readings WHERE {IS_USABLE_READING} AND ts IS NOT NULL GROUP BY 1 QUALIFY train_rows > 0"""
    assert_matches_sql(weekly_df.drop("auc", "accuracy"), counts_sql, data_dir)
    assert all(
        week.auc >= MIN_AUC and week.accuracy >= MIN_ACCURACY
        for week in weekly_df.collect()
    )


def test_rescoring(spark, data_dir):
    changes_df = learning.predictions_rescore(spark, data_dir)
    original_counts_sql = f"""
        SELECT model_name, count(*) AS scored_rows, count(*) FILTER (prediction = 1) AS old_alerts,
            count(*) FILTER ({IS_USABLE_READING}) AS usable_rows,
            count(*) FILTER ({IS_USABLE_READING} AND (prediction = 1) = (status = 'ALERT')) AS old_correct
        FROM scored_readings GROUP BY 1"""
    assert_matches_sql(
        changes_df.drop("new_alerts", "raised", "cleared", "new_correct"),
        original_counts_sql,
        data_dir,
    )
    for row in changes_df.collect():
        assert row.new_alerts == row.old_alerts + row.raised - row.cleared
        assert row.new_correct >= MIN_ACCURACY * row.usable_rows
