"""Tests for Welch's t-test, its p-value and false discovery rate (FDR) correction."""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from gaugeworks.functions.statistics import student_t_p_value
from gaugeworks.operators.hypothesis import (
    TEST_COLUMNS,
    with_fdr_correction,
    pairwise_welch_tests,
    welch_test,
)
from tests.support import assert_rows, collect_rows


def compute_p_values(spark, cases):
    df = spark.createDataFrame(cases, "t double, dof double")
    return [
        p for (p,) in df.select(student_t_p_value(F.col("t"), F.col("dof"))).collect()
    ]


def run_welch_test(spark, first, second):
    rows = [(True, value) for value in first] + [(False, value) for value in second]
    df = spark.createDataFrame(rows, "is_first boolean, value double")
    group_filters = {"first": F.col("is_first"), "second": ~F.col("is_first")}
    return tuple(welch_test(df, ["value"], group_filters).select(*TEST_COLUMNS).first())


def test_p_value_matches_closed_forms_for_one_and_two_degrees_of_freedom(spark):
    t_stats = [1e-9, 0.3, 1.0, -2.0, 50.0, 1e12]
    expected_dof_1 = [2 / math.pi * math.atan(1 / abs(t)) for t in t_stats]
    expected_dof_2 = [
        2 / (math.sqrt(2 + t * t) * (math.sqrt(2 + t * t) + abs(t))) for t in t_stats
    ]
    cases = [(t, dof) for dof in (1.0, 2.0) for t in t_stats]
    assert compute_p_values(spark, cases) == pytest.approx(
        expected_dof_1 + expected_dof_2, rel=1e-12, abs=0
    )


def test_p_value_converges_to_normal_approximation_for_large_samples(spark):
    t_stats = [1e-6, 0.5, 2.0, 30.0]
    normal_p_values = [math.erfc(t / math.sqrt(2)) for t in t_stats]
    assert compute_p_values(spark, [(t, 1e15) for t in t_stats]) == pytest.approx(
        normal_p_values, rel=1e-9, abs=0
    )


def test_p_value_is_continuous_at_formula_boundaries(spark):
    t_stats = [0.5, 3.0, 35.0]
    p_values_below = compute_p_values(
        spark, [(t, 1e6) for t in t_stats] + [(1 - 1e-12, 7.5)]
    )
    p_values_above = compute_p_values(
        spark, [(t, 1e6 + 1e-3) for t in t_stats] + [(1.0, 7.5)]
    )
    assert p_values_below == pytest.approx(p_values_above, rel=1e-8, abs=0)


def test_p_value_handles_zero_extreme_and_null_t_statistics(spark):
    cases = [
        (0.0, 5.0),
        (0.0, 1e9),
        (37.3, 1e9),
        (500.0, 900.0),
        (math.inf, 3.0),
        (math.inf, 1e9),
        (None, 3.0),
    ]
    assert compute_p_values(spark, cases) == [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, None]


def test_welch_matches_known_result_and_negates_t_when_samples_are_swapped(spark):
    high_sample = [4.0, 5.0, 5.0, 4.0, 5.0, None, math.nan]
    low_sample = [1.0, 2.0, 2.0, -math.inf]
    assert run_welch_test(spark, high_sample, low_sample) == pytest.approx(
        (7.091242, 4.139640, 0.001833), abs=1e-6
    )
    assert run_welch_test(spark, low_sample, high_sample) == pytest.approx(
        (-7.091242, 4.139640, 0.001833), abs=1e-6
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [([], []), ([1.0, 2.0], []), ([1.0, 2.0], [3.0]), ([0.1] * 49, [0.7] * 23)],
)
def test_welch_returns_nulls_for_degenerate_samples(spark, first, second):
    assert run_welch_test(spark, first, second) == (None, None, None)


def test_welch_allows_one_zero_variance_sample(spark):
    assert run_welch_test(spark, [1.0, 3.0], [1.0, 1.0, 1.0]) == pytest.approx(
        (1.0, 1.0, 0.5)
    )


@pytest.mark.parametrize("by", [[], ["site"]])
def test_tiled_pairwise_welch_produces_each_pair_once(spark, by):
    rng = random.Random(3)
    names = [f"g{index}" for index in range(12)] + ["", "￿", "\U0001f600"]
    samples = {name: [rng.gauss(0, 1) for _ in range(4)] for name in names}
    rows = [(1, name, value) for name, values in samples.items() for value in values]
    rows += [(1, None, 1.0), (1, "unmeasured", math.nan)]
    df = spark.createDataFrame(rows, "site int, name string, x double")

    def compute_t_stat(a, b):
        standard_error = math.sqrt(
            (statistics.variance(a) + statistics.variance(b)) / 4
        )
        return (statistics.mean(a) - statistics.mean(b)) / standard_error

    expected = [
        (a, b, compute_t_stat(samples[a], samples[b]))
        for a, b in itertools.combinations(sorted(names), 2)
    ]
    result_df = pairwise_welch_tests(df, "name", "x", by, tile_size=4)
    assert_rows(result_df.select("group_a", "group_b", "t_stat"), expected)


def test_q_values_match_benjamini_hochberg_and_are_equal_for_ties(spark):
    rng = random.Random(4)
    p_values = (
        [rng.random() ** 4 for _ in range(200)] + [0.0] * 3 + [0.02] * 150 + [1.0] * 40
    )
    sorted_p = sorted(p_values)
    q_by_p = {
        p: min(x * len(p_values) / rank for rank, x in enumerate(sorted_p, 1) if x >= p)
        for p in set(p_values)
    }
    p_values_df = spark.createDataFrame(
        [*enumerate(p_values), (-1, None)], "id int, p_value double"
    )
    adjusted_rows = collect_rows(with_fdr_correction(p_values_df, ["id"]))
    assert_rows(
        adjusted_rows,
        [(index, p, q_by_p[p], q_by_p[p] <= 0.05) for index, p in enumerate(p_values)],
    )
    assert len({(p, q_value) for _, p, q_value, _ in adjusted_rows}) == len(q_by_p)
    assert all(p <= q_value <= 1 for _, p, q_value, _ in adjusted_rows)
