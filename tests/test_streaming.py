"""Tests for streaming jobs across restarts and replayed batches. Malformed messages are synthetic."""

import json
import math
import time
from contextlib import contextmanager
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from gaugeworks.jobs.monitoring import monitor_service
from gaugeworks.models import forest, serving
from gaugeworks.operators import cohorts
from gaugeworks.plans.ingestion_sql import PAYLOAD_RECORDS
from gaugeworks.streaming import intake, live_tables
from tests.support import READING_SCHEMA, make_timestamp, generate_readings

HOT_READING = {"temperature": 45, "humidity": 50, "pressure": 1015}
MILD_READING = {"temperature": 20, "humidity": 50, "pressure": 1015}


@pytest.fixture(scope="module")
def model_path(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    serving.save_model(
        forest.fit_forest(
            spark.createDataFrame(generate_readings(1000), READING_SCHEMA)
        ),
        path,
    )
    return path


@contextmanager
def crash_in(owner, method, after_its_work=True):
    """Patch the method to raise, and assert that the streaming query in the block fails."""
    original = getattr(owner, method)

    def crash(*args, **kwargs):
        if after_its_work:
            original(*args, **kwargs)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(owner, method, crash)
        yield


def test_cohort_t_test_publishes_each_batch_and_restores_state_on_restart(
    spark, tmp_path
):
    table = live_tables.LiveTable(str(tmp_path / "table"), str(tmp_path / "progress"))
    results = []
    for ratings in ([4.0, 5.0, 1.0], [5.0, 4.0, 5.0, 2.0, 2.0, 3.0]):
        spark.createDataFrame([(x,) for x in ratings], "rating double").write.parquet(
            str(tmp_path / "ratings"), "append"
        )
        ratings_stream = spark.readStream.schema("rating double").parquet(
            str(tmp_path / "ratings")
        )
        table.start(cohorts.compare_cohorts(ratings_stream)).awaitTermination()
        results += (
            table.read(spark).select("above_rows", "below_rows", "t_stat").collect()
        )
    assert results == [(2, 1, None), (5, 3, pytest.approx(7.091242))]
