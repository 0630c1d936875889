"""Batch and streaming readers for the Parquet tables in a data directory."""

import math

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.session import get_parallelism, make_scratch_path
from gaugeworks.sources import storage

# Keep segment files large enough to justify the task overhead and small enough to write in parallel.
_MIN_SEGMENT_ROWS = 4_000
_MAX_SEGMENT_ROWS = 1_000_000

_FILES_PER_TASK_SLOT = 8


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table `name` in `data_dir`."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table stored as a single Parquet file or a directory of them.

    Set `spread` before expensive per-row work such as parsing. A single file may contain only one
    row group, which would be processed by one task, so it is repartitioned first. A directory
    is already read in parallel and is never shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    if spread and storage.is_file(spark, path):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of about `num_batches` micro-batches, or more if they would be too large.

    A table with enough files is streamed in place; otherwise it is first copied into segment files.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    num_files = storage.count_input_files(df)
    if num_files < num_batches:
        path = make_scratch_path(spark, name)
        write_segments(
            df, path, compute_segment_rows(spark, math.ceil(df.count() / num_batches))
        )
        num_files = storage.count_input_files(
            spark.read.schema(df.schema).parquet(path)
        )
    files_per_batch = min(
        math.ceil(num_files / num_batches), get_max_files_per_batch(spark)
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def get_max_files_per_batch(spark: SparkSession) -> int:
    """Return the micro-batch file limit. Sinks cache each batch, so it scales with the cluster, not the backlog."""
    return _FILES_PER_TASK_SLOT * get_parallelism(spark)


def compute_segment_rows(spark: SparkSession, batch_rows: int) -> int:
    """Compute the rows per file so that a micro-batch of `batch_rows` consists of a few whole files."""
    num_files = max(
        1,
        min(get_parallelism(spark), batch_rows // _MIN_SEGMENT_ROWS),
        math.ceil(batch_rows / _MAX_SEGMENT_ROWS),
    )
    return max(1, batch_rows // num_files)


def write_segments(df: DataFrame, path: str, segment_rows: int) -> None:
    """Write a new Parquet directory with at most `segment_rows` rows per file."""
    df.write.option("maxRecordsPerFile", segment_rows).parquet(path)
