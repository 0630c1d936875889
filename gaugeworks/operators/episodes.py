"""Group consecutive alerts into episodes, each representing one actionable incident."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import finite_or_null, present
from gaugeworks.functions.readings import is_predicted_alert
from gaugeworks.operators import ordered
from gaugeworks.operators.selection import greatest_per_key
from gaugeworks.session import materialize_table

_SENSOR_KEY = ["sensor_id"]
_SCORING_ORDER = [
    "process_time",
    "run_id",
    "batch_id",
    "prediction",
    "alert_probability",
    "sensor_id",
    "ts",
]


def alert_episodes(predictions: DataFrame) -> DataFrame:
    """Return one row per run of a sensor's consecutive predicted alerts, sequenced by `ts`, then `record_id`.

    Records are deduplicated to their latest prediction, then dropped if the sensor or timestamp is null. Only
    a non-alert record ends an episode; its timestamp becomes `cleared_at`. High-volume sensors are split into blocks.
    """
    cleaned = predictions.withColumn(
        "alert_probability", finite_or_null("alert_probability")
    )
    latest = greatest_per_key(
        cleaned.select("record_id", *_SCORING_ORDER), ["record_id"], _SCORING_ORDER
    )
    records = latest.filter(present("sensor_id", "ts")).select(
        "sensor_id",
        F.struct("ts", "record_id").alias("place"),
        is_predicted_alert().eqNullSafe(True).alias("alert"),
        "alert_probability",
    )
    is_alert, ts = F.col("alert"), F.col("place.ts")
    non_alert_flag = (~is_alert).cast("int")
    # Gaps and islands: an episode's alerts and the record that ends it have the same number of preceding non-alerts.
    running_counts = _scan_by_sensor(
        records, "place", "clears_so_far", ordered.running_sum(non_alert_flag)
    )
    episodes = running_counts.groupBy(
        "sensor_id", (F.col("clears_so_far") - non_alert_flag).alias("stretch")
    ).agg(
        F.min(ts).alias("started_at"),
        F.max(F.when(is_alert, ts)).alias("last_alert_at"),
        F.count_if(is_alert).alias("alerts"),
        F.max(F.when(is_alert, F.col("alert_probability"))).alias("peak_probability"),
        F.max(F.when(~is_alert, ts)).alias("cleared_at"),
    )
    numbered = _scan_by_sensor(
        episodes.filter(F.col("alerts") > 0),
        "stretch",
        "episode_no",
        ordered.position(),
    )
    return numbered.select("sensor_id", "episode_no", *episodes.columns[2:])


def _scan_by_sensor(
    df: DataFrame, order: str, output_col: str, scan: ordered.Scan
) -> DataFrame:
    with_blocks = ordered.split_into_blocks(
        materialize_table(df, "episodes"), _SENSOR_KEY, order
    )
    return ordered.scan(with_blocks, _SENSOR_KEY, order, {output_col: scan})
