"""Model backtesting: holdout comparison of model types and weekly walk-forward validation."""

from datetime import UTC, date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.readings import ALERT, is_usable
from gaugeworks.functions.times import utc_week
from gaugeworks.models.forest import DEEP, SHALLOW, ForestSize, fit_forest
from gaugeworks.models.logistic import fit_logistic
from gaugeworks.models.serving import evaluate_model, save_model
from gaugeworks.models.splits import TEST, split_name
from gaugeworks.session import create_report_df, run_concurrently

_CONCURRENT_WEEKS = 4


class _LabelCounts(NamedTuple):
    rows: int
    alerts: int

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.alerts < self.rows


def compare_models(readings: DataFrame, key: str) -> DataFrame:
    """Fit the logistic model and a deep forest on the same 80% split and evaluate both on the holdout set."""
    spark = readings.sparkSession
    valid_df = readings.filter(is_usable())
    is_test = split_name(key) == TEST
    row_counts = valid_df.agg(F.count("*"), F.count_if(is_test)).first()
    trainers = {"logistic": fit_logistic, "forest": lambda df: fit_forest(df, DEEP)}

    def fit_and_evaluate(kind: str) -> tuple:
        return (
            kind,
            *row_counts,
            *evaluate_model(
                trainers[kind](valid_df.filter(~is_test)), valid_df.filter(is_test)
            ),
        )

    return create_report_df(
        spark,
        run_concurrently(spark, fit_and_evaluate, trainers, len(trainers)),
        "model_kind string, usable_rows bigint, test_rows bigint, auc double, accuracy double, f1 double",
    )


def retrain_weekly(
    readings: DataFrame, model_path: str, forest_size: ForestSize = SHALLOW
) -> DataFrame:
    """For each week except the first, evaluate a forest trained on all data before that week.

    To prevent data leakage, nothing from the test week or later is used in training, including bin
    edges, so each week reads its history separately. Metrics are null if the training or test set
    is missing a class. The last week's model is saved to `model_path`.
    """
    spark, ts = readings.sparkSession, F.col("ts")
    valid_df = readings.filter(is_usable() & ts.isNotNull())
    weekly_df = valid_df.groupBy(utc_week(ts)).agg(
        F.count("*"), F.count_if(F.col("status") == ALERT)
    )
    counts_by_week = {
        week: _LabelCounts(rows, alerts)
        for week, rows, alerts in sorted(weekly_df.collect())
    }

    def backtest_week(week: date) -> tuple:
        history = [
            counts for other_week, counts in counts_by_week.items() if other_week < week
        ]
        train = _LabelCounts(
            sum(rows for rows, _ in history), sum(alerts for _, alerts in history)
        )
        test = counts_by_week[week]
        start = datetime(week.year, week.month, week.day, tzinfo=UTC)
        model = fit_forest(valid_df.filter(ts < start), forest_size)
        if week == max(counts_by_week):
            save_model(model, model_path)
        auc = accuracy = None
        if train.has_both_classes and test.has_both_classes:
            auc, accuracy, _ = evaluate_model(
                model,
                valid_df.filter((ts >= start) & (ts < start + timedelta(weeks=1))),
            )
        return week, train.rows, test.rows, test.alerts, auc, accuracy

    return create_report_df(
        spark,
        run_concurrently(
            spark, backtest_week, list(counts_by_week)[1:], _CONCURRENT_WEEKS
        ),
        "week_start date, train_rows bigint, test_rows bigint, test_alerts bigint, auc double, accuracy double",
    )
