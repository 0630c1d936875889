"""Readers and writers for job output tables and reports."""

from collections.abc import Sequence
from io import BytesIO
from typing import Any

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugeworks.session import create_report_table
from gaugeworks.sources import storage

METRICS_SCHEMA = (
    "batch_id bigint, row_count bigint, avg_latency_ms double, alert_pct double, throughput double, "
    "written_at timestamp, service_id bigint, run_id bigint, elapsed_s double"
)

INTAKE_SCHEMA = "batch_id bigint, broker_date date, scored bigint, undecodable bigint, run_id bigint, elapsed_s double"


def write_csv_report(report_df: DataFrame, path: str) -> None:
    """Write a single CSV file using `write_csv_table`. For small DataFrames only."""
    write_csv_table(report_df.coalesce(1), path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, preserving whitespace in values. Overwrites previous output at `path`."""
    storage.require_replaceable(df.sparkSession, path, r"part-.*\.csv|_.*")
    df.write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_predictions(
    predictions_df: DataFrame, path: str, mode: str = "append"
) -> None:
    """Write Parquet partitioned by predicted class, so that alerts can be read without a full scan."""
    predictions_df.write.partitionBy("prediction").option(
        "partitionOverwriteMode", "static"
    ).parquet(path, mode=mode)


def write_small_table(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType, path: str
) -> None:
    """Write a few rows to a Parquet directory, overwriting any existing table.

    A Spark job is expensive for such a small file, so one runs only to overwrite. The file appears atomically.
    """
    table = create_report_table(rows, schema)
    if storage.exists(spark, path):
        spark.createDataFrame(table, schema).coalesce(1).write.parquet(
            path, mode="overwrite"
        )
        return
    buffer = BytesIO()
    pq.write_table(table, buffer)
    storage.write_bytes(spark, f"{path}/_draft", buffer.getvalue())
    storage.rename(spark, f"{path}/_draft", f"{path}/part-00000.parquet")


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read the per-batch metrics of a scoring service."""
    return read_parquet_with_schema(spark, path, METRICS_SCHEMA)


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table with an explicit schema.

    This avoids inferring partition column types from directory names, and lets a table
    with no files yet be read as empty.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
