"""Jobs that report on scoring service batch metrics and deduplicate replayed batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.operators import monitoring
from gaugeworks.sources.keyed_table import (
    DEFAULT_BUCKETS,
    KeyedTable,
    assign_hash_bucket,
)
from gaugeworks.sources.outputs import read_metrics

_log = logging.getLogger(__name__)

_BATCHES_PER_GROUP = 10_000


def report_inference(
    spark: SparkSession, metrics_path: str, listed: int = 20
) -> DataFrame:
    """Log the first `listed` batches and return a one-row summary of all batches."""
    metrics_df = read_metrics(spark, metrics_path)
    for batch in monitoring.first_batches(metrics_df, listed).collect():
        _log.info(
            "%s", ", ".join(f"{name}={value}" for name, value in batch.asDict().items())
        )
    return monitoring.inference_summary(metrics_df)


def upsert_metrics(
    updates_df: DataFrame,
    table_path: str,
    max_pending: int = 0,
    buckets: int = DEFAULT_BUCKETS,
) -> None:
    """Upsert metrics into a table that keeps the latest row per service and batch.

    Upserts are idempotent and order-independent. Consecutive batches of a service are grouped into
    one of the table's `buckets`, and only buckets with new rows are rewritten. For small updates,
    `max_pending` sets how many upserts may accumulate between rewrites of a bucket.
    """
    _table(table_path, max_pending, buckets).upsert(updates_df)


def read_current_metrics(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table maintained by `upsert_metrics`."""
    return _table(table_path).read(spark)


def _table(
    path: str, max_pending: int = 0, buckets: int = DEFAULT_BUCKETS
) -> KeyedTable:
    bucket = assign_hash_bucket(
        "service_id", F.floor(F.col("batch_id") / _BATCHES_PER_GROUP), buckets=buckets
    )
    return KeyedTable(path, monitoring.latest_metrics, bucket, max_pending)
