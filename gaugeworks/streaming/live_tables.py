"""Tables that are updated incrementally by streaming aggregations.

None of them uses a watermark, so late data is never dropped.

    table = LiveTable(table_path, checkpoint_path, keys=["sensor_id"])
    table.start(get_latest_readings(topic.stream(create_stream_session(spark))), interval_s=10)
    table.read(spark)
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.numeric import present
from gaugeworks.functions.readings import (
    MEASUREMENTS,
    alert_label,
    is_predicted_alert,
    is_usable,
)
from gaugeworks.functions.times import utc_date
from gaugeworks.models.serving import score
from gaugeworks.operators.decoding import decode_messages, is_reading, extract_readings
from gaugeworks.operators.selection import greatest_per_key
from gaugeworks.sources.keyed_table import (
    DEFAULT_BUCKETS,
    KeyedTable,
    assign_hash_bucket,
)
from gaugeworks.streaming import runner

# Number of micro-batches stored as deltas before a partition is compacted.
PENDING_BATCHES = 30


@dataclass(frozen=True)
class LiveTable:
    """The materialized result of a streaming aggregation grouped by `keys`.

    Spark's state store holds the totals, and each micro-batch upserts only the rows it changed.
    State is never evicted, so use keys whose cardinality stays low, such as sensors or days.
    Build the stream with `create_stream_session`, which sets the number of state partitions.
    """

    table_path: str
    checkpoint_path: str
    keys: Sequence[str] = ()
    buckets: int = DEFAULT_BUCKETS

    def start(
        self, aggregated_df: DataFrame, interval_s: float | None = None
    ) -> StreamingQuery:
        """Start the streaming aggregation, restoring its progress and state from the checkpoint."""
        spark = aggregated_df.sparkSession
        table = self._table()
        runner.prepare_tables(spark, self.checkpoint_path, self.table_path)

        def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
            versioned_df = updates_df.withColumn(
                "_batch_id", F.lit(batch_id).cast("long")
            )
            if not table.upsert(versioned_df, delivery=batch_id):
                # The rows are already written, but the batch must still be evaluated to commit its state.
                updates_df.write.save(format="noop", mode="append")

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return runner.start(writer, self.checkpoint_path, interval_s)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last completed micro-batch."""
        return self._table().read(spark).drop("_batch_id")

    def _table(self) -> KeyedTable:
        keep_latest = partial(greatest_per_key, keys=self.keys, order=["_batch_id"])
        return KeyedTable(
            self.table_path,
            keep_latest,
            assign_hash_bucket(*self.keys, buckets=self.buckets),
            PENDING_BATCHES,
        )


def aggregate_daily_message_counts(messages_df: DataFrame) -> DataFrame:
    """Count messages, readings and undecodable messages per `broker_date`."""
    return (
        decode_messages(messages_df)
        .groupBy(utc_date("kafka_ts").alias("broker_date"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_reading()).alias("readings"),
            F.count_if(~is_reading()).alias("undecodable"),
        )
    )


def get_latest_readings(messages_df: DataFrame) -> DataFrame:
    """Return each sensor's reading count and latest reading by event time, breaking ties by message ID."""
    latest = F.max(F.struct("ts", "message_id", *MEASUREMENTS, "status"))
    return (
        extract_readings(messages_df)
        .filter(present("sensor_id", "ts"))
        .groupBy("sensor_id")
        .agg(
            *(
                latest[name].alias(name)
                for name in (*MEASUREMENTS, "status", "ts", "message_id")
            ),
            F.count("*").alias("readings_seen"),
        )
    )


def compute_daily_accuracy(model: PipelineModel, messages_df: DataFrame) -> DataFrame:
    """Compute the predicted alert count and the model's accuracy on usable readings per `broker_date`."""
    evaluated_count = F.count_if(is_usable())
    correct_count = F.count_if(is_usable() & (F.col("prediction") == alert_label()))
    return (
        score(model, extract_readings(messages_df))
        .groupBy(utc_date("kafka_ts").alias("broker_date"))
        .agg(
            F.count("*").alias("scored"),
            evaluated_count.alias("checked"),
            F.count_if(is_predicted_alert()).alias("predicted_alerts"),
            F.try_divide(correct_count, evaluated_count).alias("accuracy"),
        )
    )
