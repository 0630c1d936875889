"""Tests for the history folder, topics and the job that writes to both. Malformed inputs are synthetic."""

import math
import os
from datetime import date

import pytest
from gaugeworks.jobs import compaction
from tests.support import assert_rows, make_timestamp, read_files_recursively

HISTORY_FILES = {
    "batch-1.json": '[{"sensor_id": 1, "battery": 80},\n {"sensor_id": "unit-b", "status": "ALERT"}]',
    "batch 2+ü%20.json": "[{}]",
    "none.json": "[]",
    "empty.json": "",
    "cut.json": '[{"sensor_id": 9}, {"sens',
    "lone.json": '{"sensor_id": 9}',
    "batch-3.json.tmp": '[{"sensor_id": 9}]',
    "batch-4.JSON": '[{"sensor_id": 9}]',
}


@pytest.fixture
def history_folder(tmp_path):
    for name, text in HISTORY_FILES.items():
        (tmp_path / name).write_text(text)
    return str(tmp_path)


def test_compaction_loads_each_file_once_and_preserves_existing_files(spark, tmp_path):
    history_dir = tmp_path / "history"
    table_path = str(tmp_path / "table")
    history_dir.mkdir()
    for index in range(20):
        (history_dir / f"{index}.json").write_text(
            '[{"ts": "2025-03-03T23:59:59Z"}, {}]'
        )
    (history_dir / "empty.json").touch()
    assert compaction.compact_history(spark, str(history_dir), table_path) == 1
    table_before = read_files_recursively(table_path)
    assert len(compaction.read_compacted(spark, table_path).inputFiles()) == 2

    (history_dir / "0.json").write_text("[{}, {}, {}]")
    (history_dir / "late.json").write_text('[{"ts": "2025-03-03T23:00:00-01:00"}]')
    os.utime(history_dir / "late.json", (1, 1))
    history_before = read_files_recursively(history_dir)
    assert [
        compaction.compact_history(spark, str(history_dir), table_path)
        for _ in range(2)
    ] == [2, 3]
    assert (
        read_files_recursively(table_path).items() > table_before.items()
        and read_files_recursively(history_dir) == history_before
    )
    counts_df = (
        compaction.read_compacted(spark, table_path)
        .groupBy("load_no", "event_date", "element_no")
        .count()
    )
    assert_rows(
        counts_df,
        [(1, date(2025, 3, 3), 0, 20), (1, None, 1, 20), (2, date(2025, 3, 4), 0, 1)],
    )
    assert_rows(
        compaction.read_loaded_files(spark, table_path).groupBy("malformed").count(),
        [(False, 21), (True, 1)],
    )
