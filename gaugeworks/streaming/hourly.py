"""Hourly statistics per sensor, by event time, with no limit on lateness."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.numeric import present
from gaugeworks.functions.readings import ALERT
from gaugeworks.functions.times import utc_date, utc_hour
from gaugeworks.operators.decoding import extract_readings
from gaugeworks.sources.keyed_table import KeyedTable
from gaugeworks.streaming import runner
from gaugeworks.streaming.live_tables import PENDING_BATCHES


@dataclass(frozen=True)
class HourlyReadings:
    """Counts and temperature statistics for each sensor and UTC hour.

    Windows never close, so a stateful aggregation would accumulate unbounded state on the
    executors. The totals are kept in the output table instead: each micro-batch merges its partial
    aggregates exactly once, and a late reading updates its original hour. The table is partitioned
    by day, and partitions without new readings are not rewritten.
    """

    table_path: str
    checkpoint_path: str

    def start(
        self, messages_df: DataFrame, interval_s: float | None = None
    ) -> StreamingQuery:
        """Start aggregating the stream's readings into the table, resuming from the checkpoint."""
        runner.prepare_tables(
            messages_df.sparkSession, self.checkpoint_path, self.table_path
        )
        table = self._table()
        temperature = F.col("temperature")
        increments_df = (
            extract_readings(messages_df)
            .filter(present("sensor_id", "ts"))
            .select(
                "sensor_id",
                utc_hour("ts").alias("hour_start"),
                F.lit(1).alias("readings"),
                F.col("status").eqNullSafe(ALERT).cast("int").alias("alerts"),
                temperature.isNotNull().cast("int").alias("temperatures"),
                temperature.alias("temperature_sum"),
                temperature.alias("max_temperature"),
            )
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            table.upsert(_merge_hourly_aggregates(batch_df), delivery=batch_id)

        return runner.start(
            increments_df.writeStream.foreachBatch(upsert_batch),
            self.checkpoint_path,
            interval_s,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the statistics as of the last completed micro-batch."""
        mean_temperature = F.try_divide("temperature_sum", "temperatures").alias(
            "mean_temperature"
        )
        totals_df = self._table().read(spark)
        return totals_df.select(
            "sensor_id",
            "hour_start",
            "readings",
            "alerts",
            mean_temperature,
            "max_temperature",
        )

    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.table_path,
            _merge_hourly_aggregates,
            utc_date("hour_start"),
            PENDING_BATCHES,
        )


def _merge_hourly_aggregates(parts: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("readings", "alerts", "temperatures", "temperature_sum")
    )
    return parts.groupBy("sensor_id", "hour_start").agg(
        *sums, F.max("max_temperature").alias("max_temperature")
    )
