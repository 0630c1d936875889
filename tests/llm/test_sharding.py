"""Tests that shards are balanced, slots are contiguous and linked documents are co-located."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from gaugeworks.llm.queries import document_shards
from gaugeworks.llm.sharding import assign_shards, shard_documents
from gaugeworks.session import create_report_df
from gaugeworks.sources.tables import read_table
from tests.llm.corpus import documents, generate_text
from tests.support import assert_rows, get_executed_plan, collect_rows, fetch_sql_rows


def get_shard_sizes(rows) -> list[int]:
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row.size for row in shard_rows) for shard_rows in rows_by_shard.values()
    ]


def test_oversized_group_is_split_deterministically(spark):
    texts = {
        doc_id: generate_text(10, doc_id if doc_id % 3 else 0) for doc_id in range(1500)
    }
    rows = shard_documents(documents(spark, texts), 8).collect()
    assert get_shard_sizes(rows) == pytest.approx(
        [sum(get_shard_sizes(rows)) / 8] * 8, rel=0.02
    )
    assert (
        Counter(row.shard for row in rows if row.text == texts[0]).most_common(1)[0][1]
        > 2 * 500 / 8
    )

    rerun_df = shard_documents(documents(spark, texts, partitions=7), 8)
    assert_rows(
        rerun_df.select("doc_id", "shard", "slot"),
        [(row.doc_id, row.shard, row.slot) for row in rows],
    )


def test_label_propagation_balances_shards_with_low_edge_cut_without_isolated_nodes(
    spark,
):
    edges = [
        pair
        for start in range(0, 600, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    edges += [(start, start + 7) for start in range(0, 590, 6)]
    dirty_edges = [(1, 1), (1, None), (1, 9999), edges[0]]
    nodes_df = spark.range(600).selectExpr("id AS doc_id", "10 AS size")
    assignments_df = assign_shards(
        nodes_df,
        create_report_df(spark, edges + dirty_edges, "a long, b long"),
        4,
        slack=0.05,
    )
    shard_by_id = dict(collect_rows(assignments_df.select("doc_id", "shard")))
    assert list(Counter(shard_by_id.values()).values()) == pytest.approx(
        [150] * 4, rel=0.05
    )
    assert sum(shard_by_id[a] != shard_by_id[b] for a, b in edges) < 0.2 * len(edges)


def test_preserves_edge_case_rows(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "é"),
        (3, "é"),
        (3, "other"),
        (None, "x"),
        (None, "y"),
        (0, "z" * 3_000_000),
    ]
    rows = shard_documents(documents(spark, texts), 3).collect()
    assert len(get_shard_sizes(rows)) == 3
    assert Counter((row.doc_id, row.text, row.size) for row in rows) == Counter(
        (doc_id, text, len((text or "").encode()) + 16) for doc_id, text in texts
    )
    assert {(row.offset, row.bin) for row in rows} == {("extra", "extra")}


def test_null_ids_do_not_skew_shards(spark):
    texts = [
        (doc_id if doc_id % 3 else None, generate_text(10, doc_id % 1400))
        for doc_id in range(1500)
    ]
    rows = shard_documents(documents(spark, texts), 8).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(texts)
    assert get_shard_sizes(rows) == pytest.approx(
        [sum(get_shard_sizes(rows)) / 8] * 8, rel=0.02
    )
    assert len({(row.text, row.shard) for row in rows}) == 1400


def test_handles_empty_input(spark):
    assert_rows(shard_documents(documents(spark, []), 4), [])


def test_sample_corpus_has_balanced_shards_and_colocated_duplicates(spark, data_dir):
    texts = {
        doc_id: text.encode()
        for doc_id, text in fetch_sql_rows(
            "SELECT doc_id, text FROM documents", data_dir
        )
    }
    rows = document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_rows([(*row[:4], row.grown_shard) for row in rows], expected)
    assert get_shard_sizes(rows) == pytest.approx(
        [sum(get_shard_sizes(rows)) / 40] * 40, rel=0.011
    )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_texts_are_shuffled_at_most_once(spark, data_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_executed_plan(
        shard_documents(read_table(session, data_dir, "documents"), 4, passes=0)
    )
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
