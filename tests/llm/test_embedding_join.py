"""Tests for the grid order similarity join, checked against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from gaugeworks.llm.embedding_join import (
    _find_candidate_block_pairs,
    _cut,
    cluster_embeddings,
)
from gaugeworks.llm.queries import near_duplicate_embeddings
from gaugeworks.llm.vector_intervals import (
    Interval,
    _select_spanning_edges,
    join_intervals,
    normalize_vectors,
)
from gaugeworks.session import create_report_df
from tests.llm.corpus import find_connected_components, add_conflicting_columns
from tests.support import assert_rows, fetch_sql_rows


def table(spark, rows):
    return add_conflicting_columns(
        create_report_df(
            spark, rows, "vec_id long, embedding array<double>, label int"
        ).repartition(3)
    )


def brute_force_clusters(rows: list[tuple], threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = (vectors @ vectors.T / np.outer(norms, norms) >= threshold) & (
        labels == labels[:, None]
    )
    np.fill_diagonal(adjacency, False)
    roots = find_connected_components(
        ids.tolist(), ids[np.argwhere(np.triu(adjacency))].tolist()
    )
    return [
        (node, degree, roots[node], roots[node] == node)
        for node, degree in zip(roots, adjacency.sum(1).tolist())
    ]


@pytest.mark.parametrize(
    "width, threshold, block_vectors", [(3, 0.998, 16), (4, 0.98, 700), (40, 0.98, 100)]
)
def test_clusters_match_brute_force_with_duplicates_and_skewed_labels(
    spark, width, threshold, block_vectors
):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(400, width))[rng.integers(0, 400, 1500)]
    vectors += rng.normal(0, 0.14, vectors.shape)
    vectors[::10] = vectors[1]
    rows = [
        (vec_id - 50, vector.tolist(), min(vec_id % 7, 2))
        for vec_id, vector in enumerate(vectors)
    ]
    expected = brute_force_clusters(rows, threshold)
    assert len({row[1] for row in expected}) > 5
    assert_rows(
        cluster_embeddings(table(spark, rows), threshold, block_vectors=block_vectors),
        expected,
    )


def test_handles_edge_case_vectors_and_similarity_equal_to_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e300, 0.0], 1),
        (31, [1e-300, 0.0], 1),
        (32, [4.0, 3.0], 1),
        (32, [4.0, 3.0], 1),
    ]
    expected_cluster = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    assert_rows(
        cluster_embeddings(table(spark, [*rows, (None, [1.0, 0.0], 1)]), threshold=0.8),
        expected_singletons + expected_cluster,
    )


def test_float32_vectors_near_threshold_match_brute_force(spark):
    rng = np.random.default_rng(7)
    bases = np.linalg.qr(rng.normal(size=(900, 12, 2))).Q
    cosines = 0.98 + rng.uniform(-1e-7, 1e-7, (900, 1))
    rotated_vectors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    vectors = np.vstack([bases[..., 0] * 1e30, rotated_vectors * 1e-30]).astype(
        np.float32
    )
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    expected = brute_force_clusters(rows)
    assert 600 < sum(row[1] for row in expected) < 1200
    assert_rows(
        cluster_embeddings(
            create_report_df(
                spark, rows, "vec_id long, embedding array<float>, label int"
            )
        ),
        expected,
    )


def interval(vectors: np.ndarray, first_id: int = 0) -> Interval:
    ids = first_id + np.arange(len(vectors))
    return Interval(
        ids,
        np.ones_like(ids),
        vectors,
        normalize_vectors(vectors)[:, :3],
        np.zeros_like(ids),
    )


@pytest.mark.parametrize("cut", [100, 1100])
def test_interval_join_with_many_leaves_matches_brute_force(cut):
    vectors = normalize_vectors(np.random.default_rng(cut).normal(size=(2300, 5)))
    vectors = vectors[np.argsort(vectors[:, 0])]
    left = interval(vectors[:cut])
    right = interval(vectors[cut:], cut)
    edge_batches = [
        batch
        for pair in [(left, left), (left, right), (right, right)]
        for batch in join_intervals(*pair, 0.98)
    ]
    roots = find_connected_components(
        range(len(vectors)), np.hstack(edge_batches).T.tolist()
    )
    expected = brute_force_clusters(
        [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    assert list(zip([*left.links, *right.links], roots.values())) == [
        row[1:3] for row in expected
    ]


def test_dense_cluster_neighbors_are_counted_without_emitting_all_pairs():
    vectors = 1 + np.random.default_rng(0).normal(0, 0.01, (4000, 8))
    left = interval(vectors[:2000])
    right = interval(vectors[2000:], 2000)
    emitted_edge_count = sum(len(ids) for ids, _ in join_intervals(left, right, 0.98))
    assert {*left.links, *right.links} == {2000}
    assert emitted_edge_count < 2000**2 / 200


@pytest.mark.parametrize("density", [0.01, 0.03, 0.5])
def test_spanning_edges_preserve_connected_components(density):
    adjacency = np.random.default_rng(1).random((60, 50)) < density

    def find_roots(rows, columns):
        return find_connected_components(range(110), list(zip(rows, columns + 60)))

    assert find_roots(*_select_spanning_edges(adjacency)) == find_roots(
        *np.nonzero(adjacency)
    )


def test_blocks_span_batches_but_not_classes():
    arrow_table = pa.table({"class": list("aaaaaaabcccc"), "embedding": [[1.0]] * 12})
    blocks = [
        "".join(block["class"].to_pylist())
        for block in _cut(iter(arrow_table.to_batches(2)), 3)
    ]
    assert blocks == ["aaa", "aaa", "a", "b", "ccc", "c"]


def test_distant_blocks_are_never_paired(spark):
    bounding_boxes = [
        ("a", (index // 10 << 32) + index % 10, [float(index)], [index + 0.9])
        for index in range(2000)
    ]
    blocks_df = create_report_df(
        spark,
        bounding_boxes,
        "class string, position long, low array<double>, high array<double>",
    )
    positions = [box[1] for box in bounding_boxes]
    assert_rows(
        _find_candidate_block_pairs(blocks_df, epsilon=0.2),
        [*zip(positions, positions), *zip(positions, positions[1:])],
    )


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_handles_input_without_valid_vectors(spark, rows):
    assert_rows(cluster_embeddings(table(spark, rows)), [(1, 0, 1, True)] * len(rows))


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = fetch_sql_rows("SELECT vec_id, embedding, label FROM embeddings", data_dir)
    assert_rows(near_duplicate_embeddings(spark, data_dir), brute_force_clusters(rows))
