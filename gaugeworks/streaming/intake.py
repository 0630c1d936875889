"""Streaming ingestion of payloads into the history and a topic, and of messages into tables."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeworks.functions.readings import READING_FIELDS, reading_schema
from gaugeworks.jobs.ingest import store_parsed
from gaugeworks.operators.decoding import decode_messages, is_reading, classify_payloads
from gaugeworks.sources.outputs import read_parquet_with_schema
from gaugeworks.sources.topics import Topic
from gaugeworks.streaming import runner
from gaugeworks.streaming.sinks import batch_folder
from gaugeworks.streaming.subscription import subscribe

_DECODED_SCHEMA = f"message_id bigint, kafka_ts timestamp, msg_value binary, {reading_schema()}, outcome string"
_DELIVERY_SCHEMA = (
    "message_id bigint, kafka_ts timestamp, value_bytes int, batch_id bigint"
)


def ingest_continuously(
    payloads_df: DataFrame,
    history_path: str,
    topic: Topic,
    rejects_path: str,
    checkpoint_path: str,
    interval_s: float | None = None,
) -> StreamingQuery:
    """Write each micro-batch of payloads to the history, then publish it to the topic.

    A batch is identified by the query ID, which the checkpoint preserves, and its batch ID.
    If the query stops between the two writes, the replay finds the history files and only publishes.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with runner.cached(classify_payloads(batch_df)) as parsed_df:
            store_parsed(
                parsed_df,
                history_path,
                topic,
                rejects_path,
                f"stream-{query_id}-{batch_id:010d}",
            )

    return runner.start(
        payloads_df.writeStream.foreachBatch(write_batch), checkpoint_path, interval_s
    )


def decode_to_table(
    messages_df: DataFrame,
    table_path: str,
    checkpoint_path: str,
    interval_s: float | None = None,
) -> StreamingQuery:
    """Write readings as typed columns, and quarantine undecodable messages with their raw bytes.

    Both go to one table partitioned by `outcome`, so a single pass commits them together.
    """
    raw_bytes = F.when(~is_reading(), F.col("msg_value")).alias("msg_value")
    decoded_df = decode_messages(messages_df).select(
        "message_id", "kafka_ts", raw_bytes, *READING_FIELDS, "outcome"
    )
    writer = (
        decoded_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table_path)
    )
    return runner.start(writer, checkpoint_path, interval_s)


def read_decoded(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the readings written by `decode_to_table`."""
    df = read_parquet_with_schema(spark, table_path, _DECODED_SCHEMA)
    return df.filter(is_reading()).select("message_id", "kafka_ts", *READING_FIELDS)


def read_undecodable(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the messages quarantined by `decode_to_table`."""
    df = read_parquet_with_schema(spark, table_path, _DECODED_SCHEMA)
    return df.filter(~is_reading()).select(
        "message_id", "kafka_ts", "outcome", "msg_value"
    )


def compute_backlog_batch_limit(
    backlog: int, min_batch_size: int = 1000, max_batches: int = 100
) -> int:
    """Compute a small batch size that still drains `backlog` messages within about `max_batches` batches."""
    return max(min_batch_size, math.ceil(backlog / max_batches))


def log_deliveries(
    spark: SparkSession,
    topic: Topic,
    max_messages: int,
    table_path: str,
    checkpoint_path: str,
) -> StreamingQuery:
    """Consume a topic in batches of at most `max_messages`, recording which batch delivered each message."""
    runner.prepare_tables(spark, checkpoint_path, table_path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(batch_folder(table_path, batch_id), mode="overwrite")

    def start_query(messages_df: DataFrame) -> StreamingQuery:
        deliveries_df = messages_df.select(
            "message_id", "kafka_ts", F.length("msg_value").alias("value_bytes")
        )
        return runner.start(
            deliveries_df.writeStream.foreachBatch(write_batch), checkpoint_path
        )

    return subscribe(spark, topic, start_query, checkpoint_path, max_messages)


def read_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """Return the delivery log written by `log_deliveries`."""
    return read_parquet_with_schema(spark, table_path, _DELIVERY_SCHEMA)
