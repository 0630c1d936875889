"""Product rating statistics by calendar period and cohort (above or below a pivot rating).

Inputs have the columns `user_id`, `product_id`, `rating` and `epoch_s`.
"""

import dataclasses
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeworks.functions.numeric import finite_or_null, is_finite
from gaugeworks.functions.statistics import moments
from gaugeworks.functions.times import Period, epoch_date
from gaugeworks.operators.hypothesis import (
    TEST_COLUMNS,
    sizes_and_means,
    welch_test,
    with_welch_test,
)

# Analysis defaults: April to June 2014, with cohorts split at three stars.
STUDIED_QUARTER = Period(2014, 4, 6)
PREVIOUS_QUARTER = Period(2014, 1, 3)
PIVOT = 3.0

COHORTS = ("above", "below")

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def with_calendar(ratings: DataFrame) -> DataFrame:
    """Add `rating_date`, `rating_year` and `rating_month` in UTC. All are null for invalid timestamps."""
    return ratings.withColumn("rating_date", epoch_date(F.col("epoch_s"))).withColumns(
        {"rating_year": F.year("rating_date"), "rating_month": F.month("rating_date")}
    )


def filter_dated_ratings(ratings: DataFrame) -> DataFrame:
    """Return ratings with a valid date, adding the calendar columns and `rating_quarter`."""
    dated_ratings = with_calendar(ratings).filter(F.col("rating_date").isNotNull())
    return dated_ratings.withColumn("rating_quarter", F.quarter("rating_date"))


def filter_by_periods(ratings: DataFrame, *periods: Period) -> DataFrame:
    """Return ratings that fall within any of the given periods."""
    return ratings.filter(
        reduce(operator.or_, (period.contains(F.col("epoch_s")) for period in periods))
    )


def assign_cohorts(ratings: DataFrame, pivot: float = PIVOT) -> DataFrame:
    """Add `cohort` ('above' or 'below'), dropping ratings that are non-finite or equal to `pivot`."""
    return ratings.filter(is_finite("rating") & (F.col("rating") != pivot)).withColumn(
        "cohort", _cohort_label(pivot)
    )


def cohort_stats(
    ratings: DataFrame, by: Sequence[str] = (), pivot: float = PIVOT
) -> DataFrame:
    """Compute review count, mean, sample variance and exact distinct product count per group and cohort."""
    return (
        assign_cohorts(ratings, pivot)
        .groupBy(*by, "cohort")
        .agg(*_rating_stats(), F.count_distinct("product_id").alias("unique_products"))
    )


def product_cohort_stats(
    ratings: DataFrame, load_id: int, pivot: float = PIVOT
) -> DataFrame:
    """Compute review count, mean and sample variance per product and cohort for one load."""
    return (
        assign_cohorts(ratings.filter(F.col("product_id").isNotNull()), pivot)
        .groupBy("product_id", "cohort")
        .agg(*_rating_stats())
        .withColumn("last_load", F.lit(load_id))
    )


def pool_product_cohort_stats(parts: DataFrame) -> DataFrame:
    """Merge partial `product_cohort_stats` from disjoint loads into overall statistics.

    Means are centred on the largest part's mean to avoid catastrophic cancellation in the sums of
    squares. Each key has one row per part, so window partitions stay small.
    """
    keys = ["product_id", "cohort"]
    n = F.col("num_reviews")
    with_reference_mean = parts.withColumn(
        "_anchor", F.max_by("avg_rating", n).over(Window.partitionBy(*keys))
    )
    offset = F.col("avg_rating") - F.col("_anchor")
    mean_offset = F.sum(n * offset) / F.sum(n)
    sum_squares_within = F.sum((n - 1) * F.coalesce("variance", F.lit(0.0)))
    sum_squares_between = (
        F.sum(n * offset * offset) - F.sum(n) * mean_offset * mean_offset
    )
    return with_reference_mean.groupBy(*keys).agg(
        F.sum(n).alias("num_reviews"),
        (F.max("_anchor") + mean_offset).alias("avg_rating"),
        F.try_divide(sum_squares_within + sum_squares_between, F.sum(n) - 1).alias(
            "variance"
        ),
        F.max("last_load").alias("last_load"),
    )


def compare_cohorts(
    ratings: DataFrame, by: Sequence[str] = (), pivot: float = PIVOT
) -> DataFrame:
    """Run Welch's t-test between the 'above' and 'below' cohorts for each `by` group.

    `period_rows` counts all rows in the group, regardless of rating. This uses a single aggregation,
    so it also supports streaming DataFrames.
    """
    cohort_moments = (
        moments(F.when(_cohort_label(pivot) == name, F.col("rating"))).alias(name)
        for name in COHORTS
    )
    summaries = ratings.groupBy(*by).agg(
        F.count("*").alias("period_rows"), *cohort_moments
    )
    return with_welch_test(summaries, *COHORTS).select(
        *by,
        "period_rows",
        *_cohort_summary_columns("above"),
        *_cohort_summary_columns("below"),
        *TEST_COLUMNS,
    )


def cohort_report(ratings: DataFrame, pivot: float = PIVOT) -> DataFrame:
    """Compute the ungrouped `compare_cohorts` row plus exact distinct product counts per cohort in one scan."""
    summary = moments(F.col("rating")).withField(
        "products", F.count_distinct("product_id")
    )
    cohorts = ratings.groupBy(_cohort_label(pivot).alias("cohort")).agg(
        F.count("*").alias("rows"), summary.alias("summary")
    )
    wide_summary = cohorts.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("period_rows"),
        *(
            F.max(F.when(F.col("cohort") == name, F.col("summary"))).alias(name)
            for name in COHORTS
        ),
    )
    columns = []
    for name in COHORTS:
        columns += [
            *_cohort_summary_columns(name),
            F.coalesce(f"{name}.products", F.lit(0)).alias(f"{name}_products"),
        ]
    return with_welch_test(wide_summary, *COHORTS).select(
        "period_rows", *columns, *TEST_COLUMNS
    )


def period_stats_by_timezone(
    ratings: DataFrame,
    zones: Sequence[str],
    period: Period = STUDIED_QUARTER,
    pivot: float = PIVOT,
) -> DataFrame:
    """Compute row counts and mean rating for `period` in each time zone, returning one row per zone."""
    periods = [dataclasses.replace(period, zone=zone) for zone in zones]

    def build_zone_stats(local_period: Period) -> Column:
        in_period = local_period.contains(F.col("epoch_s"))
        return F.struct(
            F.lit(local_period.zone).alias("zone_name"),
            F.count_if(in_period).alias("period_rows"),
            *(
                F.count_if(in_period & (_cohort_label(pivot) == name)).alias(
                    f"{name}_rows"
                )
                for name in COHORTS
            ),
            F.avg(F.when(in_period, finite_or_null("rating"))).alias("mean_rating"),
        )

    return (
        filter_by_periods(ratings, *periods)
        .agg(F.array(*map(build_zone_stats, periods)).alias("zones"))
        .select(F.inline("zones"))
    )


def distinct_counts(ratings: DataFrame) -> DataFrame:
    """Compute exact counts of rows, distinct products and users per `period` (UTC year, 'unknown' or 'all')."""
    # A rollup of empty input has no grand total. Add a placeholder row, excluded from the counts, to force one.
    placeholder = ratings.sparkSession.range(1, numPartitions=1).select()
    rollup_input = (
        with_calendar(ratings)
        .withColumn("is_rating", F.lit(True))
        .unionByName(placeholder, allowMissingColumns=True)
    )
    year = F.coalesce(F.col("rating_year").cast("string"), F.lit("unknown"))
    return (
        rollup_input.rollup("rating_year")
        .agg(
            F.when(F.grouping("rating_year") == 1, "all")
            .otherwise(year)
            .alias("period"),
            F.count("is_rating").alias("row_count"),
            F.count_distinct("product_id").alias("unique_products"),
            F.count_distinct("user_id").alias("unique_users"),
        )
        .filter((F.col("row_count") > 0) | (F.col("period") == "all"))
        .drop("rating_year")
    )


def approx_distinct_counts(
    ratings: DataFrame, by: Sequence[str] = (), pivot: float = PIVOT
) -> DataFrame:
    """Count reviews and estimate distinct products and users per group and cohort.

    Only fixed-size HyperLogLog sketches are shuffled. IDs are hashed first because the sketch
    ignores the empty string, which is a valid ID.
    """

    def estimate_distinct(column: str) -> Column:
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))

    return (
        assign_cohorts(ratings, pivot)
        .groupBy(*by, "cohort")
        .agg(
            F.count("*").alias("num_reviews"),
            estimate_distinct("product_id").alias("approx_products"),
            estimate_distinct("user_id").alias("approx_users"),
        )
    )


def compare_rating_periods(
    ratings: DataFrame,
    before: Period = PREVIOUS_QUARTER,
    after: Period = STUDIED_QUARTER,
) -> DataFrame:
    """Run Welch's t-test per product, comparing ratings in `after` with those in `before`."""
    valid_ratings = filter_by_periods(ratings, before, after).filter(
        F.col("product_id").isNotNull() & is_finite("rating")
    )
    sample_filters = {
        "after": after.contains(F.col("epoch_s")),
        "before": before.contains(F.col("epoch_s")),
    }
    results = welch_test(valid_ratings, ["rating"], sample_filters, by=["product_id"])
    return results.select(
        "product_id", *sizes_and_means("before", "after"), *TEST_COLUMNS
    )


def _cohort_label(pivot: float) -> Column:
    rating = finite_or_null("rating")
    return F.when(rating > pivot, "above").when(rating < pivot, "below")


def _rating_stats() -> list[Column]:
    summary = moments(F.col("rating"))
    aliases = {"n": "num_reviews", "mean": "avg_rating", "variance": "variance"}
    return [summary[field].alias(name) for field, name in aliases.items()]


def _cohort_summary_columns(cohort: str) -> list[Column]:
    return [
        F.coalesce(f"{cohort}.n", F.lit(0)).alias(f"{cohort}_rows"),
        F.col(f"{cohort}.mean").alias(f"{cohort}_mean"),
        F.col(f"{cohort}.variance").alias(f"{cohort}_variance"),
    ]
