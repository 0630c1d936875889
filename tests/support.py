"""Helpers for building inputs and comparing results."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeworks.functions.readings import READING_FIELDS

READING_SCHEMA = "sensor_id long, temperature double, humidity double, pressure double, status string, ts timestamp"
RATINGS_SCHEMA = "user_id string, product_id string, rating double, epoch_s bigint"


def make_timestamp(seconds: float = 0.0) -> datetime:
    """Return the timestamp `seconds` after midnight UTC on Monday, 3 March 2025."""
    return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(seconds=seconds)


def generate_readings(count: int, seed: int = 0) -> list[dict]:
    """Generate hourly readings, marked ALERT for high temperature or for high humidity with low pressure."""
    rng = random.Random(seed)
    readings = []
    for index in range(count):
        temperature = rng.gauss(22, 6)
        humidity = rng.gauss(55, 14)
        pressure = rng.gauss(1010, 7)
        is_alert = temperature > 29 or (humidity > 65 and pressure < 1008)
        values = (
            index % 5,
            temperature,
            humidity,
            pressure,
            "ALERT" if is_alert else "NORMAL",
            make_timestamp(3600 * index),
        )
        readings.append(dict(zip(READING_FIELDS, values)))
    return readings


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive example with every negative example."""
    labels = np.asarray(labels, dtype=bool)
    scores = np.asarray(scores)
    return float((np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2)


def read_files_recursively(directory: str | Path) -> dict[str, bytes]:
    """Return the contents of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(directory)): path.read_bytes()
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples with timezone-aware timestamps."""
    return _table_to_tuples(df.toArrow())


def assert_rows(
    actual: DataFrame | list[tuple],
    expected: list[tuple],
    rel: float = 1e-9,
    near_zero: float = 1e-12,
):
    """Assert that the rows match in any order, including duplicates. Floats are compared within a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:10]}"
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, rel, near_zero
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame's column names, types and rows match a DuckDB query over the same tables."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} instead of {expected_field}"
    assert_rows(_table_to_tuples(actual), _table_to_tuples(expected), rel=1e-8)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in an in-process DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(table_path / "*.parquet" if table_path.is_dir() else table_path)
            ).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    """Return the result of `run_sql` as tuples."""
    return _table_to_tuples(run_sql(sql, data_dir))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan ==")[0]
    )


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with non-float values first, so floating-point error rarely affects row order."""
    exact_values = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not _is_float(value)
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" if _is_float(value) else "" for value in row
    ]


def _is_float(value) -> bool:
    return isinstance(value, float)


def _is_close(actual, expected, rel: float, near_zero: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, rel, near_zero) for pair in zip(actual, expected)
        )
    if _is_float(actual) and _is_float(expected):
        return math.isclose(actual, expected, rel_tol=rel, abs_tol=near_zero) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
