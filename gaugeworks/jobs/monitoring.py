"""Monitoring reports built solely from a scoring service's output tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeworks.functions.readings import alert_label, is_predicted_alert, is_usable
from gaugeworks.functions.times import utc_week
from gaugeworks.operators import monitoring
from gaugeworks.streaming.scoring import ScoringService


def monitor_service(
    spark: SparkSession, service: ScoringService, reports_path: str
) -> DataFrame:
    """Write `runs` and `most_alerted_sensors` as new tables under `reports_path`, and return `weekly_progress`."""
    predictions_df = service.predictions(spark)
    monitoring.service_summary(service.metrics(spark), by=["run_id"]).write.parquet(
        f"{reports_path}/runs"
    )
    monitoring.most_alerted_sensors(predictions_df).write.parquet(
        f"{reports_path}/most_alerted_sensors"
    )
    return weekly_progress(service.intake(spark), predictions_df)


def weekly_progress(intake_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Compute message counts, cumulative throughput, alerts and accuracy per run and UTC week of broker time.

    `elapsed_s` is the time from the start of the run to its last batch of that week. `checked` counts
    readings with a valid label and finite measurements, and `correct` counts those predicted correctly.
    """
    join_keys = ["week_start", "run_no"]
    run_no = F.col("run_id").cast("int").alias("run_no")
    weekly_intake_df = intake_df.groupBy(
        F.trunc("broker_date", "week").alias("week_start"), run_no
    ).agg(
        *(F.sum(name).alias(name) for name in ("scored", "undecodable")),
        F.max("elapsed_s").alias("elapsed_s"),
    )
    prediction_counts_df = predictions_df.groupBy(
        utc_week("kafka_ts").alias("week_start"), run_no
    ).agg(
        F.count_if(is_predicted_alert()).alias("predicted_alerts"),
        F.count_if(is_usable()).alias("checked"),
        F.count_if(is_usable() & (F.col("prediction") == alert_label())).alias(
            "correct"
        ),
    )
    running_total = F.sum("scored").over(
        Window.partitionBy("run_no").orderBy("week_start")
    )
    progress_cols = (
        running_total.alias("records_so_far"),
        "elapsed_s",
        F.try_divide(running_total, "elapsed_s").alias("throughput"),
    )
    joined_df = weekly_intake_df.join(prediction_counts_df, join_keys, "left").fillna(0)
    return joined_df.select(
        *join_keys,
        "scored",
        "undecodable",
        *progress_cols,
        "predicted_alerts",
        "checked",
        "correct",
    )
