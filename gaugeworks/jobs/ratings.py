"""Product rating jobs: cohort hypothesis testing, raw CSV loading and incremental statistics updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.functions.times import Period
from gaugeworks.operators import cohorts
from gaugeworks.operators.cohorts import PIVOT, STUDIED_QUARTER
from gaugeworks.sources.keyed_table import (
    DEFAULT_BUCKETS,
    KeyedTable,
    assign_hash_bucket,
)
from gaugeworks.sources.outputs import read_parquet_with_schema
from gaugeworks.sources.ratings_csv import (
    read_ratings_csv,
    read_ratings_csv_with_corrupt_records,
)


def run_hypothesis_test(
    spark: SparkSession,
    csv_path: str,
    year: int = STUDIED_QUARTER.year,
    months: tuple[int, int] = (STUDIED_QUARTER.first_month, STUDIED_QUARTER.last_month),
    zone: str = STUDIED_QUARTER.zone,
    pivot: float = PIVOT,
) -> DataFrame:
    """Compare ratings above and below `pivot` in the given months of a CSV dump, and return a one-row report.

    The cohorts are split on the variable being tested, so their means differ by construction.
    See `cohorts.compare_rating_periods` for a test whose outcome is not predetermined.
    """
    period = Period(year, *months, zone)
    return cohorts.cohort_report(
        cohorts.filter_by_periods(read_ratings_csv(spark, csv_path), period), pivot
    )


def load_ratings(spark: SparkSession, csv_path: str, table_path: str) -> DataFrame:
    """Load a CSV dump into a new Parquet table and return that table.

    Corrupt records are flagged as `malformed` and keep their parseable fields, with the original
    text in `raw_line`.
    """
    ratings_df = read_ratings_csv_with_corrupt_records(spark, csv_path).withColumn(
        "malformed", F.isnotnull("raw_line")
    )
    ratings_df.write.parquet(table_path)
    return read_parquet_with_schema(spark, table_path, ratings_df.schema)


def merge_ratings_load(
    ratings_df: DataFrame,
    load_no: int,
    table_path: str,
    pivot: float = PIVOT,
    buckets: int = DEFAULT_BUCKETS,
) -> bool:
    """Incrementally merge a numbered load into the stored statistics per product and cohort.

    Earlier ratings aren't needed. Merging the same load again is a no-op and returns False.
    Only the `buckets` containing products rated in this load are rewritten.
    """
    return _stats_table(table_path, buckets).upsert(
        cohorts.product_cohort_stats(ratings_df, load_no, pivot), delivery=load_no
    )


def read_cohort_stats(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the statistics maintained by `merge_ratings_load`."""
    return _stats_table(table_path).read(spark)


def _stats_table(path: str, buckets: int = DEFAULT_BUCKETS) -> KeyedTable:
    return KeyedTable(
        path,
        cohorts.pool_product_cohort_stats,
        assign_hash_bucket("product_id", buckets=buckets),
    )
