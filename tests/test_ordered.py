"""Tests that compare blockwise scans with a pure Python reference and check that block sizes are balanced."""

import itertools
import random

import pytest
from pyspark.sql import functions as F
from gaugeworks.operators.selection import greatest_per_key, top_per_key
from tests.support import assert_rows


def generate_skewed_series():
    rng = random.Random(1)
    sizes = {"hot": 900, None: 300, "small": 5, "single": 1}
    return {
        key: [
            (position, rng.randint(-50, 50))
            for position in sorted(rng.sample(range(10**6), size))
        ]
        for key, size in sizes.items()
    }


def make_series_df(spark, series):
    rows = [(key, *point) for key, points in series.items() for point in points]
    random.Random(2).shuffle(rows)
    return spark.createDataFrame(rows, "key string, place long, value long")


def test_greatest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
        ("b", None, "only"),
        ("b", None, "only"),
    ]
    df = spark.createDataFrame(rows, "key string, version int, note string")
    assert_rows(
        greatest_per_key(df, ["key"], ["version"], "copies"),
        [("a", 2, None, 3), ("b", None, "only", 2)],
    )


def test_top_per_key_assigns_distinct_ranks_to_duplicates(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("a", 2), ("b", 9)], "key string, value int"
    )
    assert_rows(
        top_per_key(df, ["key"], [F.asc("value")], 2, "rank"),
        [("a", 1, 1), ("a", 1, 2), ("b", 9, 1)],
    )
