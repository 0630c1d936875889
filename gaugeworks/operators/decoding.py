"""Decode feed payloads and Kafka messages into typed readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeworks.functions import reading_json
from gaugeworks.functions.readings import READING_FIELDS
from gaugeworks.functions.reuse import evaluate_once_per_row


def explode_payloads(payloads: DataFrame) -> DataFrame:
    """Explode each JSON `body` into one row per reading, with its `payload_id` and `element_no`.

    A body must be an object or an array of objects; anything else produces no rows.
    """
    records = F.posexplode(reading_json.parse_object_or_array(F.col("body"))).alias(
        "element_no", "record"
    )
    return payloads.select("payload_id", records).select(
        "payload_id", "element_no", *reading_json.reading_columns(F.col("record"))
    )


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each payload once, producing rows with either a JSON `message` or an `invalid_body`.

    A blank payload or empty array produces a row with both columns null.
    """
    body, record = F.col("body"), F.col("record")
    invalid_body = F.when(
        F.col("records").isNull() & ~reading_json.is_blank(body), body
    )
    message = F.when(F.col("has_record"), reading_json.encode_reading())
    return (
        payloads.withColumn(
            "records", evaluate_once_per_row(reading_json.parse_object_or_array(body))
        )
        .select("payload_id", invalid_body.alias("invalid_body"), "records")
        .select(
            "payload_id", "invalid_body", F.explode_outer("records").alias("record")
        )
        .select(
            "*",
            record.isNotNull().alias("has_record"),
            *reading_json.reading_columns(record)
        )
        .select("payload_id", message.alias("message"), "invalid_body")
    )


def get_invalid_payloads(classified_payloads: DataFrame) -> DataFrame:
    """Return the `payload_id` and full `body` of each invalid row from `classify_payloads`."""
    body = F.col("invalid_body")
    return classified_payloads.filter(body.isNotNull()).select(
        "payload_id", body.alias("body")
    )


def decode_messages(messages: DataFrame, id_type: str = "int") -> DataFrame:
    """Parse each message's `msg_value`, adding an `outcome` and the six reading fields.

    The outcome is 'reading' for a single UTF-8 JSON object, 'empty' for a blank message,
    'array' for a payload that was published without being split, and 'malformed' otherwise.
    """
    text = F.col("msg_value").cast("string")
    record = reading_json.unwrap_value(F.col("_frame"))
    outcome = (
        F.when(record.isNotNull(), "reading")
        .when(reading_json.is_blank(text), "empty")
        .when(reading_json.is_json_array(text), "array")
        .otherwise("malformed")
    )
    parsed = messages.withColumn(
        "_frame",
        evaluate_once_per_row(reading_json.parse_wrapped_object(text, id_type)),
    )
    return parsed.select(
        *messages.columns,
        outcome.alias("outcome"),
        *reading_json.reading_columns(record)
    )


def is_reading() -> Column:
    """Return whether a row from `decode_messages` contains a reading."""
    return F.col("outcome") == "reading"


def extract_readings(messages: DataFrame) -> DataFrame:
    """Return `message_id`, `kafka_ts` and the six reading fields for successfully decoded messages."""
    return (
        decode_messages(messages)
        .filter(is_reading())
        .select("message_id", "kafka_ts", *READING_FIELDS)
    )
