"""Incremental compaction of small JSON history files into one typed table.

    table/load_no=<n>/event_date=<day>/part-*     readings added by load n
    table/load_no=<n>/_files/part-*               manifest of the source files read by load n

Each load is published atomically, so its readings and manifest stay consistent after a crash.
"""

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.functions.readings import reading_schema
from gaugeworks.functions.times import utc_date
from gaugeworks.session import create_report_df
from gaugeworks.sources import storage
from gaugeworks.sources.history import scan_array_files
from gaugeworks.sources.outputs import read_parquet_with_schema

_READINGS_SCHEMA = f"file_name string, element_no int, load_no int, event_date date, {reading_schema()}"
_FILES_SCHEMA = "file_name string, malformed boolean"


def compact_history(spark: SparkSession, history_path: str, table_path: str) -> int:
    """Load unprocessed `*.json` files into the table and return the 1-based load number.

    Source files and earlier loads are not modified. The number of output files per date depends
    on the volume of new readings, not on the number of source files.
    """
    storage.make_folder(spark, table_path)
    load_no = len(_list_load_partitions(spark, table_path)) + 1
    scan = scan_array_files(
        spark,
        history_path,
        read_loaded_files(spark, table_path) if load_no > 1 else None,
    )

    def write_load(output_dir: str) -> None:
        readings_df = (
            scan.records()
            .withColumn("event_date", utc_date("ts"))
            .hint("rebalance", "event_date")
        )
        readings_df.write.partitionBy("event_date").parquet(output_dir)
        scan.files().hint("rebalance").write.parquet(f"{output_dir}/_files")

    storage.publish_folder(spark, table_path, f"load_no={load_no}", write_load)
    return load_no


def read_compacted(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all loaded readings with their lineage. Filters on `event_date` (the UTC date of `ts`) prune partitions."""
    return read_parquet_with_schema(spark, table_path, _READINGS_SCHEMA)


def read_loaded_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the `file_name` and `malformed` flag of each processed file. Malformed files contribute no readings."""
    paths = [
        f"{table_path}/{partition}/_files/*.parquet"
        for partition in _list_load_partitions(spark, table_path)
    ]
    return (
        spark.read.schema(_FILES_SCHEMA).parquet(*paths)
        if paths
        else create_report_df(spark, [], _FILES_SCHEMA)
    )


def _list_load_partitions(spark: SparkSession, table_path: str) -> list[str]:
    return [
        name
        for name in storage.list_names(spark, table_path)
        if name.startswith("load_no=")
    ]
