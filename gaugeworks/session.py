"""Spark session setup and helpers for parallelism and shared scratch storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": False,
    # Capturing the Python call site adds several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": False,
}


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`.

    The library works with any session: no result depends on the session time zone.
    """
    builder = SparkSession.builder.appName("gaugeworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to fully utilize the session.

    On a cluster, some executors may not have registered yet, so the shuffle partition count is a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)))
    )


def create_stream_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Clone the session for one stateful stream, isolating its shuffle partition count from other queries.

    Every micro-batch commits all `state_partitions`, including idle ones. The default is one per
    task slot, and the count cannot change after the stream's first start.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set(
        _SHUFFLE_PARTITIONS_KEY, state_partitions or get_parallelism(spark)
    )
    return session


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out and get a temporary folder: on a cluster
    the other machines could not see one.
    """
    context = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="gaugeworks-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet. Prefer this to `materialize` for large data that benefits from column pruning."""
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_report_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(create_report_table(rows, struct_type), struct_type)


def create_report_table(rows: Sequence[Sequence[Any]], schema: StructType) -> pa.Table:
    """Create an Arrow table from a small number of rows."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def run_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Apply `func` to each item, with up to `max_workers` concurrent Spark jobs. Results are in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
