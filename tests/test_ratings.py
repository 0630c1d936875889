"""Tests for rating periods, cohorts, the CSV loader and incrementally merged statistics."""

import math
import random
import statistics
from datetime import date

import pytest

from gaugeworks.functions.times import Period
from gaugeworks.jobs.ratings import (
    load_ratings,
    merge_ratings_load,
    read_cohort_stats,
    run_hypothesis_test,
)
from gaugeworks.operators import cohorts
from tests.support import RATINGS_SCHEMA, assert_rows, collect_rows

APRIL_1, JULY_1 = 1396310400, 1404172800


def make_ratings_df(spark, rows):
    return spark.createDataFrame([("u", *row) for row in rows], RATINGS_SCHEMA)


def collect_times_in_period(spark, period, timestamps):
    filtered_df = cohorts.filter_by_periods(
        make_ratings_df(spark, [("p", 4.0, ts) for ts in timestamps]), period
    )
    return sorted(row["epoch_s"] for row in filtered_df.collect())


def test_period_includes_first_and_last_second_and_excludes_outside_values(spark):
    timestamps = [APRIL_1 - 1, APRIL_1, JULY_1 - 1, JULY_1, None]
    assert collect_times_in_period(spark, cohorts.STUDIED_QUARTER, timestamps) == [
        APRIL_1,
        JULY_1 - 1,
    ]


def test_period_bounds_handle_daylight_saving_and_year_rollover(spark):
    start, end = JULY_1 - 3600, 1420070400
    second_half = Period(2014, 7, 12, "Europe/London")
    assert collect_times_in_period(
        spark, second_half, [start - 1, start, end - 1, end]
    ) == [start, end - 1]


def test_period_rejects_descending_months():
    with pytest.raises(ValueError, match="ascend"):
        Period(2014, 6, 4)


def test_calendar_supports_years_1_to_9999(spark):
    expected_dates = {
        0: date(1970, 1, 1),
        -1: date(1969, 12, 31),
        -62135596800: date(1, 1, 1),
        253402300799: date(9999, 12, 31),
        **dict.fromkeys(
            [-62135596801, 253402300800, APRIL_1 * 1000, 2**63 - 1, -(2**63), None]
        ),
    }
    result_df = cohorts.with_calendar(
        make_ratings_df(spark, [("p", 1.0, ts) for ts in expected_dates])
    )
    expected = [
        (ts, day, day and day.year, day and day.month)
        for ts, day in expected_dates.items()
    ]
    assert_rows(result_df.drop("user_id", "product_id", "rating"), expected)


def test_cohorts_exclude_pivot_and_non_finite_ratings(spark):
    ratings_df = make_ratings_df(
        spark,
        [
            ("p", rating, 0)
            for rating in (-1.0, 2.5, 3.0, 3.5, None, math.nan, math.inf, -math.inf)
        ],
    )
    expected = [(-1.0, "below"), (2.5, "below"), (3.5, "above")]
    assert_rows(cohorts.assign_cohorts(ratings_df).select("rating", "cohort"), expected)


def test_summaries_return_zero_count_rows_for_empty_input(spark):
    empty_df = make_ratings_df(spark, [])
    assert_rows(
        cohorts.cohort_report(empty_df),
        [(0, 0, None, None, 0, 0, None, None, 0, None, None, None)],
    )
    assert_rows(cohorts.distinct_counts(empty_df), [("all", 0, 0, 0)])
    assert_rows(
        cohorts.period_stats_by_timezone(empty_df, ["UTC"]), [("UTC", 0, 0, 0, None)]
    )


def test_distinct_counts_compare_ids_exactly_and_include_empty_string(spark):
    ratings_df = make_ratings_df(
        spark,
        [(product_id, 5.0, APRIL_1) for product_id in ("p", "P", "p ", "", "p", None)],
    )
    assert_rows(
        cohorts.distinct_counts(ratings_df), [("2014", 6, 4, 1), ("all", 6, 4, 1)]
    )
    assert_rows(cohorts.approx_distinct_counts(ratings_df), [("above", 6, 4, 1)])
    assert_rows(
        cohorts.approx_distinct_counts(make_ratings_df(spark, [(None, 1.0, 0)])),
        [("below", 1, 0, 1)],
    )


def test_loader_keeps_parseable_fields_of_malformed_lines(spark, tmp_path):
    # The malformed lines are synthetic.
    valid_cases = {
        "u,p,4.5,7": ("u", "p", 4.5, 7),
        '"u","p, twin ""pack""","4","7"': ("u", 'p, twin "pack"', 4.0, 7),
        "#u, größe\\ ,-1,0": ("#u", " größe\\ ", -1.0, 0),
        ',"",,': (None, None, None, None),
    }
    malformed_cases = {
        "user,product,stars,time": ("user", "product", None, None),
        "u,p,five,7": ("u", "p", None, 7),
        "u,p,4,99999999999999999999": ("u", "p", 4.0, None),
        "u,p": ("u", "p", None, None),
        "u,p,4,7" + "," * 30_000: ("u", "p", 4.0, 7),
    }
    (tmp_path / "ratings.csv").write_text(
        "\n".join([*valid_cases, "", "  ", *malformed_cases])
    )
    expected = [(*row, None, False) for row in valid_cases.values()] + [
        (*row, line, True) for line, row in malformed_cases.items()
    ]
    assert_rows(
        load_ratings(spark, str(tmp_path / "ratings.csv"), str(tmp_path / "table")),
        expected,
    )


def test_hypothesis_job_applies_custom_period_timezone_and_pivot(spark, tmp_path):
    new_year_in_tokyo = 1577804400
    lines = [
        f"u,p{rating},{rating},{new_year_in_tokyo}"
        for rating in (8, 10, 10, 8, 10, 2, 4, 4, 6, "n/a")
    ]
    (tmp_path / "ratings.csv").write_text(
        "\n".join([*lines, f"u,early,10,{new_year_in_tokyo - 1}", 'u,"unclosed'])
    )
    result_df = run_hypothesis_test(
        spark, str(tmp_path), year=2020, months=(1, 1), zone="Asia/Tokyo", pivot=6
    )
    assert_rows(
        result_df,
        [(10, 5, 9.2, 1.2, 2, 3, 10 / 3, 4 / 3, 2, 7.091242, 4.139640, 0.001833)],
        near_zero=1e-6,
    )


def test_out_of_order_merges_are_idempotent_and_match_full_recompute(spark, tmp_path):
    rng = random.Random(5)
    # At this magnitude, a sum-of-squares formula would lose the entire variance to catastrophic cancellation.
    loads = {
        load_id: [1e9 + rng.random() for _ in range(size)]
        for load_id, size in {1: 40, 2: 1, 3: 0, 4: 7}.items()
    }
    rows_by_load = {
        load_id: [("p", x, 0) for x in values] + [(f"only{load_id}", 1.0, 0)]
        for load_id, values in loads.items()
    }
    merge_results = [
        merge_ratings_load(
            make_ratings_df(spark, rows_by_load[load_id]), load_id, str(tmp_path)
        )
        for load_id in (2, 4, 2, 1, 3, 4)
    ]
    assert merge_results == [True, True, False, True, True, False]
    all_values = [x for values in loads.values() for x in values]
    expected = [
        (
            "p",
            "above",
            48,
            statistics.fmean(all_values),
            statistics.variance(all_values),
            4,
        )
    ]
    expected += [
        (f"only{load_id}", "below", 1, 1.0, None, load_id) for load_id in loads
    ]
    assert_rows(
        collect_rows(read_cohort_stats(spark, str(tmp_path))), expected, rel=1e-5
    )


def test_loader_parses_only_decimal_ratings_and_skips_empty_or_space_only_lines(
    spark, tmp_path
):
    # The malformed lines are synthetic.
    cases = {
        f"u,p,{rating},1": ("u", "p", None, 1, True)
        for rating in ("5d", "4f", "0x1p2", "NaN", "Inf", "1e999")
    }
    cases |= {
        "u,p,+.45e1,-7": ("u", "p", 4.5, -7, False),
        "u,p,4,1.0": ("u", "p", 4.0, None, True),
        "\t": ("\t", None, None, None, True),
        'u,"p,""q""",2,3' + ",x" * 1_100_000: ("u", 'p,"q"', 2.0, 3, True),
        "v" * 30_000 + ",p,2,3": ("v" * 30_000, "p", 2.0, 3, False),
    }
    (tmp_path / "dump.csv").write_text("\n".join([*cases, "", "   "]))
    loaded_df = load_ratings(spark, str(tmp_path / "dump.csv"), str(tmp_path / "table"))
    assert_rows(loaded_df.drop("raw_line"), list(cases.values()))
    result = run_hypothesis_test(
        spark, str(tmp_path / "dump.csv"), 1970, (1, 1)
    ).first()
    assert (result.period_rows, result.above_rows, result.below_rows) == (8, 0, 2)


def test_monthly_cohort_stats_match_manual_calculation(spark):
    june_rows = [
        ("a", 4.0),
        ("a", 5.0),
        (None, 4.5),
        ("b", 3.0),
        ("b", math.nan),
        ("b", math.inf),
        ("b", None),
        ("c", 2.5),
    ]
    ratings_df = make_ratings_df(
        spark,
        [
            *((*row, JULY_1 - 1) for row in june_rows),
            ("a", 5.0, JULY_1),
            ("a", 5.0, None),
        ],
    )
    stats_df = cohorts.cohort_stats(
        cohorts.filter_dated_ratings(ratings_df), by=["rating_month"]
    )
    assert_rows(
        stats_df,
        [
            (6, "above", 3, 4.5, 0.25, 1),
            (6, "below", 1, 2.5, None, 1),
            (7, "above", 1, 5.0, None, 1),
        ],
    )


def test_rating_shift_matches_manual_calculation(spark):
    january_1 = 1388534400
    included_rows = [
        ("a", 1.0, january_1),
        ("a", 3.0, APRIL_1 - 1),
        ("a", 3.0, APRIL_1),
        ("a", 5.0, JULY_1 - 1),
    ]
    excluded_rows = [
        ("a", 5.0, january_1 - 1),
        ("a", 1.0, JULY_1),
        ("a", math.nan, APRIL_1),
        (None, 1.0, APRIL_1),
    ]
    shift_df = cohorts.compare_rating_periods(
        make_ratings_df(
            spark,
            [*included_rows, *excluded_rows, ("b", 2.0, APRIL_1), ("c", None, APRIL_1)],
        )
    )
    # With two degrees of freedom, p is 1 - t / sqrt(2 + t * t).
    expected_product_a = ("a", 2, 2, 2.0, 4.0, math.sqrt(2), 2.0, 1 - math.sqrt(0.5))
    assert_rows(
        shift_df, [expected_product_a, ("b", 0, 1, None, 2.0, None, None, None)]
    )
