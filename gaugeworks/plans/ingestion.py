"""Queries that move readings between payloads, the JSON history and the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.readings import READING_FIELDS
from gaugeworks.jobs.ingest import ingest_payloads, scan_history
from gaugeworks.jobs.sensors import SensorStorage
from gaugeworks.operators import decoding, inference
from gaugeworks.session import make_scratch_path
from gaugeworks.sources import history
from gaugeworks.sources.archive import restore_files
from gaugeworks.sources.tables import read_table
from gaugeworks.sources.topics import FileTopic, publish_readings


def payload_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all payloads into typed readings, each with its source payload and position."""
    return decoding.explode_payloads(
        read_table(spark, data_dir, "sensor_payloads", spread=True)
    )


def sensor_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all payloads into an empty history and topic, and return the records in each `sink`."""
    storage = SensorStorage.under(make_scratch_path(spark, "ingest"))
    payloads = read_table(spark, data_dir, "sensor_payloads", spread=True)
    ingest_payloads(payloads, storage.history_path, storage.topic, storage.rejects_path)
    history_df = history.read_history(spark, storage.history_path).select(
        F.lit("history").alias("sink"), *READING_FIELDS
    )
    topic_df = decoding.extract_readings(storage.topic.read(spark)).select(
        F.lit("topic").alias("sink"), *READING_FIELDS
    )
    return history_df.unionByName(topic_df)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payloads that ingestion would reject, so they can be fetched again."""
    payloads = read_table(spark, data_dir, "sensor_payloads", spread=True)
    return decoding.get_invalid_payloads(decoding.classify_payloads(payloads))


def history_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings from the history files. Malformed files are listed in a table whose path is logged."""
    scan = scan_history(
        spark,
        _restore_history_files(spark, data_dir),
        make_scratch_path(spark, "skipped-files"),
    )
    return scan.records().drop("element_no")


def history_malformed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the history files skipped because they are empty, truncated or otherwise corrupt."""
    return (
        history.scan_array_files(spark, _restore_history_files(spark, data_dir))
        .skipped()
        .select("file_name")
    )


def history_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history field with its inferred type and its value counts by type."""
    files = read_table(spark, data_dir, "history_files", spread=True)
    return inference.infer_field_types(
        files.filter(F.col("file_name").endswith(history.ARRAY_FILE_SUFFIX))
    )


def history_inferred_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history with its inferred schema and unpivot it, including extra fields and mistyped values."""
    return inference.unpivot_records(
        history.read_array_files_inferred(
            spark, _restore_history_files(spark, data_dir)
        )
    )


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all typed readings to an empty topic, and return each message with its decoded fields."""
    topic = FileTopic(make_scratch_path(spark, "topic"))
    publish_readings(
        read_table(spark, data_dir, "sensor_readings", spread=True),
        topic,
        history.new_batch_name(),
    )
    msg_text = F.col("msg_value").cast("string")
    return decoding.decode_messages(topic.read(spark), id_type="bigint").select(
        "msg_key",
        msg_text.alias("msg_text"),
        F.size(F.json_object_keys(msg_text)).alias("field_count"),
        *READING_FIELDS
    )


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic message with its decoded reading or the reason decoding failed."""
    decoded_df = decoding.decode_messages(
        read_table(spark, data_dir, "sensor_messages", spread=True)
    )
    return decoded_df.select("message_id", "kafka_ts", "outcome", *READING_FIELDS)


def _restore_history_files(spark: SparkSession, data_dir: str) -> str:
    return restore_files(read_table(spark, data_dir, "history_files"))
