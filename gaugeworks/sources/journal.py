"""A single-writer, append-only log of small numbered files. Only the latest record is ever read."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from gaugeworks.sources import storage


def length(spark: SparkSession, journal_dir: str) -> int:
    """Return the record count, using binary search to avoid listing a large directory."""

    def is_missing(index: int) -> bool:
        return not storage.exists(spark, f"{journal_dir}/{index}")

    upper_bound = 1
    while not is_missing(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(range(upper_bound - 1), True, upper_bound // 2, key=is_missing)


def read_latest_record(spark: SparkSession, journal_dir: str) -> Any:
    """Return the latest record, or None if the journal is empty."""
    count = length(spark, journal_dir)
    return (
        json.loads(storage.read_text(spark, f"{journal_dir}/{count - 1}"))
        if count
        else None
    )


def append(spark: SparkSession, journal_dir: str, record: Any) -> int:
    """Append a record atomically and return the new record count."""
    count = length(spark, journal_dir)
    staging_path = f"{journal_dir}/_draft-{uuid.uuid4().hex}"
    storage.write_text(spark, staging_path, json.dumps(record))
    storage.rename(spark, staging_path, f"{journal_dir}/{count}")
    return count + 1
