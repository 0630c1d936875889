"""Tests for named queries on the sample tables, validated against DuckDB where equivalent SQL exists."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from gaugeworks.plans import (
    learning,
    learning_sql,
    profiles,
    ratings,
    ratings_sql,
    services,
    services_sql,
)
from gaugeworks.plans.catalog import equivalent_sql, named_queries
from gaugeworks.plans.ingestion import topic_publish
from tests.support import assert_matches_sql, assert_rows, collect_rows, fetch_sql_rows

QUERIES_WITH_SQL = {
    name: query for name, query in named_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, data_dir, name):
    query = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, data_dir), equivalent_sql(query), data_dir)


def test_sql_comparison_detects_value_mismatch(spark, data_dir):
    mismatched_sql = "SELECT * REPLACE (temperature * 1.000001 AS temperature) FROM sensor_readings ORDER BY reading_id LIMIT 5"
    with pytest.raises(AssertionError, match="instead of"):
        assert_matches_sql(
            profiles.readings_preview(spark, data_dir), mismatched_sql, data_dir
        )


def test_published_readings_round_trip(spark, data_dir):
    source_rows = fetch_sql_rows(
        "SELECT * EXCLUDE (reading_id) FROM sensor_readings", data_dir
    )
    rows_with_field_counts = [
        (None, sum(value is not None for value in row), *row) for row in source_rows
    ]
    assert_rows(
        topic_publish(spark, data_dir).drop("msg_text"),
        rows_with_field_counts,
        rel=0,
        near_zero=0,
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_sql_rows(
        f"""SELECT rating_year, quarter(rating_date), if(rating > 3, 'above', 'below'),
            count(*), count(DISTINCT product_id), count(DISTINCT user_id)
        FROM ({ratings_sql.RATINGS_CALENDAR_COLUMNS}) WHERE rating <> 3 AND rating_date IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    approx_rows = collect_rows(ratings.cohort_products_approx(spark, data_dir))
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4:] == pytest.approx(expected[4:], rel=0.05, abs=2)


def test_measurement_percentiles_are_within_rank_error_bound(spark, data_dir):
    estimates = collect_rows(profiles.measurement_quantiles_approx(spark, data_dir))
    assert len(estimates) == 21
    for name, percentile, count, estimate in estimates:
        values = sorted(
            x
            for (x,) in fetch_sql_rows(
                f"SELECT {name} FROM sensor_readings WHERE isfinite({name})", data_dir
            )
        )
        assert count == len(values)
        assert_rank_is_close(values, estimate, percentile / 100)


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    latencies_by_run = defaultdict(list)
    latency_sql = f"SELECT run_id, exact_latency_ms AS ms FROM ({services_sql.PREDICTION_LATENCY}) WHERE ms IS NOT NULL"
    for run_id, latency in sorted(fetch_sql_rows(latency_sql, data_dir)):
        latencies_by_run[run_id].append(latency)
    runs = collect_rows(services.latency_quantiles_approx(spark, data_dir))
    assert len(runs) == len(latencies_by_run)
    for run_id, count, *estimates, max_latency in runs:
        assert (count, max_latency) == (
            len(latencies_by_run[run_id]),
            latencies_by_run[run_id][-1],
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_rank_is_close(latencies_by_run[run_id], estimate, quantile)


def test_binned_auc_is_close_to_exact_auc(spark, data_dir):
    assert_rows(
        learning.roc_auc_approx(spark, data_dir),
        fetch_sql_rows(learning_sql.ROC_AUC, data_dir),
        near_zero=0.003,
    )


def assert_rank_is_close(sorted_values, estimate, quantile):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance
