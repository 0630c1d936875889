"""Tests for scratch paths, atomic writes and keyed tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from gaugeworks.models.features import build_assembler
from gaugeworks.models.serving import save_model
from gaugeworks.session import get_checkpoint_root, create_report_df, make_scratch_path
from gaugeworks.sources import journal, storage
from gaugeworks.sources.keyed_table import KeyedTable, assign_hash_bucket
from gaugeworks.sources.outputs import write_csv_report
from tests.support import assert_rows, make_timestamp, read_files_recursively


def make_fake_session(master, checkpoint_dir=None):
    registered_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: registered_dirs[0] if registered_dirs else None,
        setCheckpointDir=registered_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context,
        conf=SimpleNamespace(get=lambda key, default: checkpoint_dir),
    )


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def make_amounts_df(spark, **amounts_by_key):
    return spark.createDataFrame(
        list(amounts_by_key.items()), "key string, amount long"
    )


def test_scratch_paths_are_unique_under_configured_checkpoint_dir():
    session = make_fake_session("yarn", "hdfs:///shared/")
    assert make_scratch_path(session, "job").startswith("hdfs:///shared/job-")
    assert make_scratch_path(session, "job") != make_scratch_path(session, "job")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_session(master))


def test_local_session_reuses_temp_checkpoint_dir():
    session = make_fake_session("local[2]")
    assert Path(get_checkpoint_root(session)).is_dir()
    assert get_checkpoint_root(session) == get_checkpoint_root(session)


def test_create_report_df_preserves_types_nulls_and_timestamps(spark):
    schema = "n int, figure double, taken_at timestamp"
    assert_rows(
        create_report_df(spark, [(1, None, make_timestamp(0.5))], schema),
        [(1, None, make_timestamp(0.5))],
    )
    assert create_report_df(spark, [], schema).collect() == []


def test_publish_folder_never_exposes_partial_writes(spark, tmp_path):
    def write_then_fail(path):
        make_amounts_df(spark, a=1).write.parquet(path)
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        storage.publish_folder(spark, str(tmp_path), "batch", write_then_fail)
    assert storage.publish_folder(
        spark, str(tmp_path), "batch", make_amounts_df(spark, a=2).write.parquet
    )
    assert not storage.publish_folder(
        spark, str(tmp_path), "batch", make_amounts_df(spark, a=3).write.parquet
    )
    assert_rows(spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [("a", 2)])


@pytest.mark.parametrize(
    ("max_pending", "folders_read"), [(0, [1, 1, 1, 1, 1]), (2, [1, 2, 3, 1, 2])]
)
def test_upsert_is_idempotent_across_writers(
    spark, tmp_path, max_pending, folders_read
):
    def open_table():
        return KeyedTable(
            str(tmp_path), add_up, assign_hash_bucket("key", buckets=1), max_pending
        )

    batch_ids = [0, 1, 7, 2, 8]
    for count, batch_id in enumerate(batch_ids, start=1):
        batch_df = make_amounts_df(spark, shared=1, **{f"own{batch_id}": 7})
        assert open_table().upsert(batch_df, batch_id)
        assert not any(
            open_table().upsert(batch_df, seen_id) for seen_id in batch_ids[:count]
        )
        assert_rows(
            open_table().read(spark),
            [
                ("shared", count),
                *((f"own{seen_id}", 7) for seen_id in batch_ids[:count]),
            ],
        )
        assert (
            len({Path(file).parent for file in open_table().read(spark).inputFiles()})
            == folders_read[count - 1]
        )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(str(tmp_path), add_up, assign_hash_bucket("key", buckets=4))
    table.upsert(make_amounts_df(spark))
    assert_rows(table.read(spark), [])
    table.upsert(make_amounts_df(spark, **{f"k{i}": 1 for i in range(40)}))
    files_before = set(table.read(spark).inputFiles())
    table.upsert(make_amounts_df(spark, k0=5))
    files_after = set(table.read(spark).inputFiles())
    assert (len(files_before), len(files_before & files_after), len(files_after)) == (
        4,
        3,
        4,
    )
    assert_rows(table.read(spark), [(f"k{i}", 1 if i else 6) for i in range(40)])


def test_journal_returns_latest_record_after_each_append(spark, tmp_path):
    assert journal.read_latest_record(spark, str(tmp_path)) is None
    for count in range(1, 11):
        assert journal.append(spark, str(tmp_path), {"ü": count}) == count
        assert journal.read_latest_record(spark, str(tmp_path)) == {"ü": count}


def test_upsert_failure_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(str(tmp_path), add_up, assign_hash_bucket("key"))
    table.upsert(make_amounts_df(spark, a=1), 1)

    def fail_rename(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(storage, "rename", fail_rename)
        table.upsert(make_amounts_df(spark, a=10), 2)
    assert_rows(table.read(spark), [("a", 1)])
    table.upsert(make_amounts_df(spark, a=10), 2)
    assert_rows(table.read(spark), [("a", 11)])


def test_read_before_first_upsert_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been delivered"):
        KeyedTable(str(tmp_path), add_up, assign_hash_bucket("key")).read(spark)


def test_overwrite_never_deletes_unrelated_files(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("u,p,5,0")
    for target in (str(tmp_path), str(tmp_path / "ratings.csv")):
        with pytest.raises(FileExistsError, match="ratings.csv"):
            write_csv_report(make_amounts_df(spark, a=1), target)
        with pytest.raises(FileExistsError, match="ratings.csv"):
            save_model(PipelineModel([build_assembler()]), target)
    assert read_files_recursively(tmp_path) == {"ratings.csv": b"u,p,5,0"}
