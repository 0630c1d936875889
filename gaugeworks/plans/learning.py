"""Queries that prepare features, train alert models and evaluate them."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.readings import (
    MEASUREMENTS,
    USABLE,
    alert_label,
    is_complete,
    is_usable,
)
from gaugeworks.jobs.predictions import rescore
from gaugeworks.jobs.sensors import SensorStorage, run_sensor_workflow
from gaugeworks.jobs.training import train_alert_model
from gaugeworks.models import (
    backtest,
    features,
    forest,
    logistic,
    serving,
    splits,
    tuning,
)
from gaugeworks.operators import evaluation
from gaugeworks.session import create_report_df, make_scratch_path
from gaugeworks.sources.archive import restore_files
from gaugeworks.sources.tables import read_table

_PER_MODEL = ("model_name",)


def sensor_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history files and report record counts, selected hyperparameters and test metrics."""
    history_path = restore_files(read_table(spark, data_dir, "history_files"))
    output_dir = make_scratch_path(spark, "training")
    run = train_alert_model(
        spark,
        history_path,
        f"{output_dir}/model",
        f"{output_dir}/report",
        f"{output_dir}/skipped_files",
    )
    validation_counts = run.profile.verdicts
    split_counts = run.profile.splits
    return create_report_df(
        spark,
        [
            (
                validation_counts.total(),
                validation_counts[USABLE],
                split_counts[splits.TRAIN],
                split_counts[splits.TEST],
                *run.size,
                *run.quality,
            )
        ],
        "total_records bigint, usable_records bigint, train_count bigint, test_count bigint, "
        "num_trees int, max_depth int, auc double, accuracy double, f1 double",
    )


def sensor_end_to_end_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, train, score and report, starting from empty storage."""
    payloads = read_table(spark, data_dir, "sensor_payloads", spread=True)
    return run_sensor_workflow(
        payloads,
        SensorStorage.under(make_scratch_path(spark, "sensors")),
        batch_name="fetched",
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each status by frequency and add the fixed label encoding used by the alert models."""
    statuses = _read_sensor_readings(spark, data_dir).select("reading_id", "status")
    indexed_df = features.apply_frequency_index(
        statuses, features.fit_frequency_index(statuses)
    )
    return indexed_df.withColumn("fixed_label", alert_label())


def feature_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a feature vector for every reading, including incomplete ones."""
    assembled_df = features.build_assembler().transform(
        _read_sensor_readings(spark, data_dir)
    )
    return assembled_df.select(
        "reading_id",
        vector_to_array(F.col("features")).alias("features"),
        (~is_complete()).alias("incomplete"),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reading to the train or test set using a deterministic 80/20 split."""
    split_name = splits.split_name("reading_id").alias("split_name")
    return _read_sensor_readings(spark, data_dir).select(
        "reading_id", "status", split_name
    )


def forest_fit_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training split and score the usable readings of both splits."""
    scored_df = _train_and_score_splits(spark, data_dir)
    return scored_df.select(
        "reading_id", "label", "split_name", "alert_probability", "prediction"
    )


def predictions_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten test readings with predictions from a newly trained random forest."""
    test_df = _train_and_score_splits(spark, data_dir).filter(
        F.col("split_name") == splits.TEST
    )
    preview_cols = (
        "reading_id",
        "sensor_id",
        *MEASUREMENTS,
        "status",
        "label",
        "prediction",
        "alert_probability",
    )
    return test_df.select(*preview_cols).orderBy("reading_id").limit(10)


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the candidate random forests and report the AUC per candidate and fold."""
    cv_result = tuning.cross_validate(
        _read_sensor_readings(spark, data_dir), key="reading_id"
    )
    rows = [
        (
            *candidate.size,
            fold,
            sum(cv_result.fold_rows),
            fold_rows,
            auc,
            candidate.mean_auc,
            candidate is cv_result.best,
        )
        for candidate in cv_result.candidates
        for fold, (fold_rows, auc) in enumerate(
            zip(cv_result.fold_rows, candidate.fold_aucs)
        )
    ]
    return create_report_df(
        spark,
        rows,
        "num_trees int, max_depth int, fold_no int, usable_rows bigint, fold_rows bigint, "
        "auc double, mean_auc double, is_best boolean",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature importances of a random forest fitted on all usable readings."""
    readings = _read_sensor_readings(spark, data_dir)
    train_count = readings.filter(is_usable()).count()
    ranked_importances = enumerate(
        forest.feature_importances(forest.fit_forest(readings)), start=1
    )
    return create_report_df(
        spark,
        [
            (feature, train_count, importance, rank)
            for rank, (feature, importance) in ranked_importances
        ],
        "feature string, training_rows bigint, importance double, importance_rank int",
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an elastic-net logistic regression for alert status and return its coefficients."""
    return logistic.describe_logistic_fit(_read_sensor_readings(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic regression and random forest models on the same test set."""
    return backtest.compare_models(
        _read_sensor_readings(spark, data_dir), key="reading_id"
    )


def model_save_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a saved decision stump with a full random forest, reload it and score every reading."""
    readings = _read_sensor_readings(spark, data_dir)
    model_path = make_scratch_path(spark, "model")
    serving.save_model(
        forest.fit_forest(readings, forest.ForestSize(num_trees=1, max_depth=1)),
        model_path,
    )
    model = forest.fit_forest(readings)
    serving.save_model(model, model_path)

    baseline_df = serving.score(model, readings.drop("status")).select(
        "reading_id",
        *MEASUREMENTS,
        F.col("alert_probability").alias("fitted_probability"),
    )
    return serving.score(serving.load_model(model_path), baseline_df).select(
        "reading_id",
        "incomplete",
        "fitted_probability",
        "alert_probability",
        "prediction",
    )


def model_weekly_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a random forest by retraining every Monday and evaluating on the week that follows."""
    return backtest.retrain_weekly(
        _read_sensor_readings(spark, data_dir), make_scratch_path(spark, "model")
    )


def predictions_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged predictions that change when rescored with a newly trained random forest."""
    model = forest.fit_forest(_read_sensor_readings(spark, data_dir), forest.DEEP)
    return rescore(
        read_table(spark, data_dir, "scored_readings"),
        model,
        make_scratch_path(spark, "rescored"),
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each deployed model."""
    return evaluation.roc_auc(_read_logged_outcomes(spark, data_dir), _PER_MODEL)


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each deployed model's ROC AUC from a curve of about 1,000 points."""
    return evaluation.approximate_roc_auc(
        _read_logged_outcomes(spark, data_dir), _PER_MODEL
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's full ROC curve, with alert precision at each threshold."""
    return evaluation.roc_curve(_read_logged_outcomes(spark, data_dir), _PER_MODEL)


def alert_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the threshold that maximizes alert F1 for each deployed model."""
    return evaluation.best_thresholds(roc_curve(spark, data_dir), _PER_MODEL)


def accuracy_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and weighted F1 for each deployed model."""
    return evaluation.confusion(_read_logged_outcomes(spark, data_dir), _PER_MODEL)


def _read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def _train_and_score_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_df = (
        _read_sensor_readings(spark, data_dir)
        .filter(is_usable())
        .withColumn("split_name", splits.split_name("reading_id"))
    )
    model = forest.fit_forest(usable_df.filter(F.col("split_name") == splits.TRAIN))
    return serving.score(model, usable_df).withColumn("label", alert_label())


def _read_logged_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.outcomes(
        read_table(spark, data_dir, "scored_readings"), _PER_MODEL
    )
