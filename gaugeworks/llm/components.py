"""Distributed connected components over an edge list. No task needs to hold an entire component in memory."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeworks.session import materialize_table

LINK_SCHEMA = "node long, parent long"

_LINKS_IN_MEMORY = 1_000_000

IdPairs = tuple[np.ndarray, np.ndarray]


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its component's root (the smallest id) as `parent`. Roots have no row of their own.

    `links` is a two-column undirected edge list. Each iteration attaches a node to its smallest
    neighbour, rewires its other edges to that neighbour, applies one pointer-jumping step, and
    merges edges locally within each partition. The edge count never grows and path lengths halve.
    High-degree nodes only appear as keys in partial aggregations or in joins whose skewed
    partitions adaptive query execution can split.
    """
    endpoints = F.greatest(*links.columns).alias("node"), F.least(*links.columns).alias(
        "parent"
    )
    links = materialize_table(
        links.select(*endpoints).filter("node != parent"), "links"
    )
    prev_stats = Row(0, None)
    while (stats := _convergence_stats(links)) != prev_stats:
        # A few large partitions merge more edges per iteration than many small ones.
        prev_stats = stats
        num_partitions = max(
            links.sparkSession.sparkContext.defaultParallelism,
            stats[0] // _LINKS_IN_MEMORY + 1,
        )
        links = materialize_table(
            _link_to_grandparents(links, num_partitions).mapInArrow(
                _merge_batches, LINK_SCHEMA
            ),
            "links",
        )
    return links


def compress_edge_stream(edge_batches: Iterable[IdPairs]) -> Iterator[pa.RecordBatch]:
    """Compress a stream of edges in bounded memory while preserving connectivity."""
    buffer, edge_count = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        edge_count += len(edges[0])
        if edge_count > _LINKS_IN_MEMORY:
            buffer = [to_star_edges(*map(np.concatenate, zip(*buffer)))]
            edge_count = len(buffer[0][0])
            if edge_count > _LINKS_IN_MEMORY // 2:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                edge_count = 0
    if buffer:
        yield pa.record_batch(
            list(to_star_edges(*map(np.concatenate, zip(*buffer)))), ["node", "parent"]
        )


def to_star_edges(left: np.ndarray, right: np.ndarray) -> IdPairs:
    """Return an edge from each non-root node to the smallest id in its connected component."""
    ids, inverse_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(inverse_indices, 2)
    roots = np.arange(len(ids))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    non_root_mask = roots != np.arange(len(ids))
    return ids[non_root_mask], ids[roots[non_root_mask]]


def _link_to_grandparents(links: DataFrame, num_partitions: int) -> DataFrame:
    parents_df = materialize_table(
        links.groupBy("node")
        .agg(F.min("parent").alias("parent"))
        .coalesce(num_partitions),
        "parents",
    )
    rewired_df = (
        links.join(parents_df.toDF("node", "smallest"), "node")
        .filter("parent != smallest")
        .select(F.col("smallest").alias("node"), "parent")
    )
    ancestors_df = parents_df.unionByName(rewired_df).join(
        parents_df.toDF("parent", "grandparent"), "parent", "left"
    )
    return ancestors_df.select(
        "node", F.coalesce("grandparent", "parent").alias("parent")
    ).coalesce(num_partitions)


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return compress_edge_stream(
        (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
    )


def _convergence_stats(links: DataFrame) -> Row:
    """Return the edge count and the sum of endpoint ids, used to detect convergence.

    Any iteration that changes the graph either removes an edge or lowers an endpoint id.
    """
    return links.agg(
        F.count("*"), F.sum(F.col("node").cast("decimal(20)") + F.col("parent"))
    ).first()
