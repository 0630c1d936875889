"""Tests for profiling, feature assembly and hypothesis testing on a small dataset with hand-computed results."""

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from gaugeworks.functions.readings import is_complete
from gaugeworks.models.features import build_assembler
from tests.support import READING_SCHEMA, assert_rows, make_timestamp

NAN, INF = math.nan, math.inf

# Welch's t-test of [3, 5] against [1, 3]: t-statistic, degrees of freedom, and p = 1 - t / sqrt(2 + t * t).
MEAN_DIFF_TWO_RESULT = (math.sqrt(2), 2.0, 1 - math.sqrt(0.5))
UNTESTABLE_RESULT = (None, None, None)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (1, 1.0, 40.0, 1000.0, "NORMAL", make_timestamp(5)),
        (1, 3.0, 40.0, NAN, "NORMAL", make_timestamp(1)),
        (2, 3.0, 40.0, None, "ALERT", None),
        (2, 5.0, 40.0, 990.0, "ALERT", None),
        (2, INF, None, -INF, "alert", None),
        (None, 0.0, 0.0, 0.0, None, make_timestamp(9)),
    ]
    return spark.createDataFrame(rows, READING_SCHEMA).cache()


def test_assembler_preserves_feature_order_and_converts_null_to_nan(history):
    assembled_df = build_assembler().transform(
        history.filter("sensor_id IS DISTINCT FROM 1")
    )
    expected = [
        ([3.0, 40.0, NAN], False),
        ([5.0, 40.0, 990.0], True),
        ([INF, NAN, -INF], False),
        ([0.0] * 3, True),
    ]
    assert_rows(
        assembled_df.select(vector_to_array(F.col("features")), is_complete()), expected
    )
