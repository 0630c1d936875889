"""Tests for physical plan properties that can't be verified by timing queries on small tables."""

import re

import pytest

from gaugeworks.plans.catalog import named_queries
from tests.support import get_executed_plan


@pytest.fixture
def plan_of(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    yield lambda name: get_executed_plan(named_queries()[name](spark, data_dir))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "name", ["ratings_period_cohorts", "ratings_period_by_zone", "product_rating_shift"]
)
def test_period_filters_are_pushed_down_as_range_predicates(plan_of, name):
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(epoch_s,1396310400\)", plan_of(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "welch_by_quarter",
        "ratings_distinct_counts",
        "measurement_describe",
        "roc_auc",
        "speedup_efficiency",
    ],
)
def test_plan_has_single_scan_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert "Python" not in plan


def test_scan_prunes_unused_columns(plan_of):
    assert "ReadSchema: struct<rating:double,epoch_s:bigint>" in plan_of(
        "welch_by_quarter"
    )


@pytest.mark.parametrize("name", ["metrics_first_batches", "most_alerted_sensors"])
def test_top_k_applies_partial_limit_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize(
    "name", ["roc_auc", "roc_curve", "trapezoid_running_area", "cumulative_throughput"]
)
def test_windows_are_partitioned_or_ordered_by_block(plan_of, name):
    window_specs = re.findall(r"windowspecdefinition\(([^()]*)", plan_of(name))
    assert window_specs
    assert all("_block" in spec for spec in window_specs)


@pytest.mark.parametrize(
    "name", ["welch_all_pairs", "version_timing_test", "product_shift_discoveries"]
)
def test_plan_uses_only_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", plan_of(name))
