"""Helpers for starting and stopping streaming queries.

Every job returns its running query. Without `interval_s`, the query processes all available data
within the source's rate limit and terminates; otherwise it triggers at that interval until stopped.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gaugeworks.sources import storage

BatchWriter = Callable[[DataFrame, int], None]

DEFAULT_INTERVAL_S = 10.0

_POLL_INTERVAL_S = 0.05


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval_s: float | None = None
) -> StreamingQuery:
    """Start a query that resumes from the checkpoint at `checkpoint_path`."""
    if interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{int(interval_s * 1000)} milliseconds")
    return writer.option("checkpointLocation", checkpoint_path).start()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch while it is written to multiple sinks. The source bounds its size."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def prepare_tables(
    spark: SparkSession, checkpoint_path: str, *table_paths: str
) -> None:
    """Create the tables that a stream writes by batch ID, rejecting non-empty ones if there is no checkpoint.

    A new checkpoint restarts batch IDs at 0. In a table with existing batches, the new ones
    would be mistaken for replays and either overwrite them or be dropped.
    """
    has_checkpoint = storage.exists(spark, f"{checkpoint_path}/metadata")
    for path in table_paths:
        if not has_checkpoint and storage.list_names(spark, path):
            raise FileExistsError(
                f"{path} isn't empty, but there is no progress to resume at {checkpoint_path}"
            )
        storage.make_folder(spark, path)


def run_for(query: StreamingQuery, duration_s: float, grace_s: float = 60.0) -> None:
    """Run a query for `duration_s`, wait up to `grace_s` for the in-flight batch to finish, then stop it."""
    try:
        query.awaitTermination(duration_s)
        last_progress_ts = _get_last_progress_timestamp(query)
        deadline = time.monotonic() + grace_s
        while (
            query.status["isTriggerActive"]
            and _get_last_progress_timestamp(query) == last_progress_ts
            and time.monotonic() < deadline
        ):
            if query.awaitTermination(_POLL_INTERVAL_S):
                break
    finally:
        query.stop()


def _get_last_progress_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
