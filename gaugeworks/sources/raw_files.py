"""Readers for payloads, timing results and console logs. Each returns one row per non-empty file."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_RUN_PARTITION_SCHEMA = (
    "experiment_id bigint, code_version string, workers int, run_no int"
)


def read_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read saved sensor feed responses as `payload_id` and `body`."""
    return _read_binary_files(spark, path).select(
        _hash_file_path().alias("payload_id"), _decode_content().alias("body")
    )


def read_timing_files(
    spark: SparkSession, paths_by_version: Mapping[str, str], experiment_id: int = 0
) -> DataFrame:
    """Read and union one experiment's CSV files, tagged with their code version. Paths may be globs."""
    version_dfs = (
        _read_binary_files(spark, path).select(
            _hash_file_path().alias("file_id"),
            F.lit(experiment_id).cast("long").alias("experiment_id"),
            F.lit(version).alias("code_version"),
            _decode_content().alias("file_text"),
        )
        for version, path in paths_by_version.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df), version_dfs)


def read_run_logs(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Read logs from partition directories like `experiment_id=1/code_version=simple/workers=4/run_no=2`."""
    logs_df = _read_binary_files(
        spark, logs_dir, f"{_FILE_SCHEMA}, {_RUN_PARTITION_SCHEMA}"
    )
    partition_cols = ("experiment_id", "code_version", "workers", "run_no")
    return logs_df.select(
        _hash_file_path().alias("log_id"),
        *partition_cols,
        _decode_content().alias("log_text"),
    )


def _read_binary_files(
    spark: SparkSession, path: str, schema: str = _FILE_SCHEMA
) -> DataFrame:
    return spark.read.load(path, format="binaryFile", schema=schema)


def _hash_file_path() -> Column:
    return F.xxhash64("path")


def _decode_content() -> Column:
    return F.col("content").cast("string")
