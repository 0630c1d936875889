"""Tests for tokenization, deduplication by ID, offsets, stratified sampling and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gaugeworks.llm import components
from gaugeworks.llm.components import compress_edge_stream, connected_components
from gaugeworks.llm.rows import (
    binary_labels,
    deduplicate_by_id,
    sample_per_label,
    with_offsets,
)
from gaugeworks.llm.words import (
    LOWER_ALPHANUMERIC,
    NON_SPACE,
    split_words,
    text_chunks,
    window_hashes,
)
from gaugeworks.session import create_report_df
from tests.llm.corpus import documents, find_connected_components
from tests.support import assert_rows, collect_rows


@given(
    st.lists(st.text("aZ9_-[ \t\n\v\f\r\x00\x1c\x85\xa0É€", max_size=30), max_size=5)
)
def test_split_words_matches_regex_tokenization(texts):
    texts = [text.encode() for text in texts]
    expected_by_translation = {
        NON_SPACE: [re.findall(rb"[^\x20\x09-\x0D]+", text) for text in texts],
        LOWER_ALPHANUMERIC: [
            re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
            for text in texts
        ],
    }
    for translation, expected in expected_by_translation.items():
        words = split_words(texts, translation)
        assert words.counts().tolist() == list(map(len, expected))
        assert words.joined(np.arange(len(words)), np.arange(len(words)) + 1) == sum(
            expected, []
        )


def test_window_hashes_are_position_independent():
    hashes = window_hashes(
        split_words([b"a bb considerable x a bb considerable bb a"]).hashes(), 3
    )
    assert hashes[0] == hashes[4]
    assert len(set(hashes.tolist())) == 6


def test_text_chunks_do_not_split_rows():
    texts = ["x" * size for size in (0, 500, 5000, 0, 10, 900, 900)]
    chunks = list(text_chunks([pa.record_batch({"text": texts})], size=1000))
    assert len(chunks) > 2
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    docs_df = documents(
        spark,
        [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (2, None), (3, None), (None, "d")],
    )
    assert_rows(
        deduplicate_by_id(docs_df, "doc_id", "text"), [(1, "a"), (2, "c"), (3, None)]
    )


def test_offsets_are_contiguous_within_each_group(spark):
    df = spark.range(3000).selectExpr(
        "id AS doc_id", "least(id % 5, 2) AS part", "id % 7 + 1 AS size"
    )
    end_offsets = {}
    for row in with_offsets(df, "part", "size").orderBy("offset").collect():
        assert row.offset == end_offsets.get(row.part, 0)
        end_offsets[row.part] = row.offset + row.size


def test_binary_labels_drops_conflicting_and_invalid_labels(spark):
    rows = [(1, 1), (1, 1), (2, 0), (3, 1), (3, 0), (4, None), (5, 7)]
    assert_rows(
        binary_labels(create_report_df(spark, rows, "doc_id long, toxic int"), "toxic"),
        [(1, 1), (2, 0)],
    )


def test_stratified_sample_is_capped_weighted_and_deterministic(spark):
    labelled_df = spark.range(1000).selectExpr("id AS doc_id", "int(id < 30) AS label")
    sample_df = sample_per_label(labelled_df, 50, seed=1)
    assert_rows(
        sample_df.groupBy("label", "weight").count(), [(0, 970 / 50, 50), (1, 1.0, 30)]
    )
    assert_rows(
        sample_per_label(labelled_df.repartition(3), 50, seed=1),
        collect_rows(sample_df),
    )


def test_connected_components_handles_chains_hubs_and_self_loops(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(5000, 5300)),
        (7, 7),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(rng.randrange(-200, 0), rng.randrange(-200, 0)) for _ in range(120)] * 2
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_report_df(spark, edges, "a long, b long").repartition(8)
    )
    assert_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_compression_preserves_components_with_small_buffer(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 20)
    edge_batches = np.random.default_rng(0).integers(0, 150, (20, 2, 5))
    compressed_edges = [
        tuple(edge.values())
        for batch in compress_edge_stream(map(tuple, edge_batches))
        for edge in batch.to_pylist()
    ]
    edges = edge_batches.transpose(0, 2, 1).reshape(-1, 2).tolist()
    assert find_connected_components(
        range(150), compressed_edges
    ) == find_connected_components(range(150), edges)
