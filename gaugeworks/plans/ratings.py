"""Queries on product ratings, plus a generic pairwise Welch's t-test."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.jobs.ratings import load_ratings, run_hypothesis_test
from gaugeworks.operators import cohorts, hypothesis
from gaugeworks.session import make_scratch_path
from gaugeworks.sources.archive import restore_lines
from gaugeworks.sources.tables import read_table

ZONES = ("UTC", "America/Los_Angeles", "Europe/London", "Asia/Kolkata")


def ratings_hypothesis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV and run Welch's t-test of high versus low ratings in the study quarter."""
    return run_hypothesis_test(spark, _restore_ratings_csv(spark, data_dir))


def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV into a typed table, flagging malformed rows."""
    return load_ratings(
        spark,
        _restore_ratings_csv(spark, data_dir),
        make_scratch_path(spark, "ratings"),
    ).drop("raw_line")


def ratings_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add UTC date, year and month columns to the ratings."""
    return cohorts.with_calendar(_read_ratings(spark, data_dir))


def ratings_period_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ratings to the study quarter and assign them to cohorts."""
    return cohorts.assign_cohorts(
        cohorts.filter_by_periods(
            _read_ratings(spark, data_dir), cohorts.STUDIED_QUARTER
        )
    )


def ratings_period_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics for the study quarter using each time zone's quarter boundaries."""
    return cohorts.period_stats_by_timezone(_read_ratings(spark, data_dir), ZONES)


def cohort_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, variance and distinct product count per month and cohort."""
    return cohorts.cohort_stats(
        cohorts.filter_dated_ratings(_read_ratings(spark, data_dir)),
        by=["rating_year", "rating_month"],
    )


def ratings_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts of ratings, distinct products and distinct users, per year and overall."""
    return cohorts.distinct_counts(_read_ratings(spark, data_dir))


def cohort_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of products and users per quarter and cohort."""
    return cohorts.approx_distinct_counts(
        cohorts.filter_dated_ratings(_read_ratings(spark, data_dir)),
        by=["rating_year", "rating_quarter"],
    )


def welch_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test between the two cohorts for each calendar quarter."""
    test_results = cohorts.compare_cohorts(
        cohorts.filter_dated_ratings(_read_ratings(spark, data_dir)),
        by=["rating_year", "rating_quarter"],
    )
    return test_results.select(
        "rating_year",
        "rating_quarter",
        "period_rows",
        "above_rows",
        "below_rows",
        "above_mean",
        "below_mean",
        *hypothesis.TEST_COLUMNS,
    )


def product_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each product's mean rating changed from the previous quarter to the study quarter."""
    return cohorts.compare_rating_periods(_read_ratings(spark, data_dir))


def product_shift_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply false discovery rate (FDR) correction at 5% to the per-product tests."""
    shifts = product_rating_shift(spark, data_dir).select(
        "product_id",
        (F.col("mean_after") - F.col("mean_before")).alias("mean_change"),
        "p_value",
    )
    return hypothesis.with_fdr_correction(shifts, key=["product_id"])


def welch_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on event values for each pair of event types."""
    return hypothesis.pairwise_welch_tests(
        read_table(spark, data_dir, "events"), group="event_type", value="value"
    )


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def _restore_ratings_csv(spark: SparkSession, data_dir: str) -> str:
    return restore_lines(read_table(spark, data_dir, "rating_lines"), "csv_line")
