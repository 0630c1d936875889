"""Find near-duplicate embeddings using an exact epsilon grid order join."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from gaugeworks.llm.components import compress_edge_stream, connected_components
from gaugeworks.llm.rows import deduplicate_by_id
from gaugeworks.llm.vector_intervals import (
    Interval,
    join_intervals,
    cosine_to_euclidean_distance,
    normalize_vectors,
)
from gaugeworks.llm.words import run_start_mask
from gaugeworks.session import materialize_table

# PCA uses at most this many leading dimensions, which bounds the size of the covariance matrix.
# Projection never increases distances, so this only affects pruning, not the result.
_MAX_AXIS_WIDTH = 1024

# Each Spark join splits an interval of the sorted sequence 2 ** _FANOUT_BITS ways; within a task it is bisected.
_FANOUT_BITS = 5

# A block is shuffled once per block it is paired with, so blocks are as large as is practical for one row:
# this many vector components take 8 MB as floats or 16 MB as doubles.
_BLOCK_COMPONENTS = 1 << 21

_BLOCK_SCHEMA = (
    "class string, position long, low array<double>, high array<double>,"
    " ids array<long>, copies array<long>, vectors binary"
)


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    n_axes: int = 16,
    block_vectors: int = 32_768,
) -> DataFrame:
    """Cluster `embedding`s by linking pairs with the same `label` and cosine similarity of at least `threshold`.

    Returns `vec_id`, `n_links` (the number of direct neighbors), `component_id` (the smallest id in the
    connected component) and `kept` (whether that is the vector's own id). Similarity is computed in
    double precision, and there are no false negatives.

    Identical vectors are counted and deduplicated first. On the unit sphere, the threshold is equivalent
    to a distance of at most epsilon = sqrt(2 - 2 threshold). Vectors are sorted by cell in an epsilon-wide
    grid over the top `n_axes` principal axes, then split into blocks of up to `block_vectors`. A pair of
    intervals of this sequence is subdivided only if their bounding boxes are within epsilon: first in
    Spark joins down to block pairs, then inside tasks, where only vectors whose projections are within
    epsilon are compared in full. Tasks emit counts and a spanning forest instead of all pairs. Pruning is
    data-dependent: if vectors are spread evenly over many dimensions, few intervals can be skipped and
    the cost of comparing projections is quadratic in the number of vectors per label.

    A vector has no links if it is null, empty or zero, has a null or non-finite component, or has a null
    label. Vectors of different dimensions are never linked. Rows are deduplicated with
    `deduplicate_by_id`, other columns are ignored, and empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be between -1 and 1")
    rows = deduplicate_by_id(vectors, "vec_id", "embedding", "label")
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    class_key = F.concat_ws(
        ":", F.size("embedding"), F.col("label").cast("string")
    ).alias("class")
    valid_vectors = rows.filter(is_valid).select("vec_id", class_key, "embedding")
    unique_vectors = valid_vectors.groupBy("class", "embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")
    )
    unique_vectors = materialize_table(unique_vectors, "vectors")

    dtype = (
        np.float32
        if unique_vectors.schema["embedding"].dataType.elementType == FloatType()
        else np.float64
    )
    grid = _ProjectionGrid(_principal_axes(unique_vectors, n_axes), threshold, dtype)
    blocks = materialize_table(
        _build_sorted_blocks(unique_vectors, grid, block_vectors), "blocks"
    )
    payloads = blocks.drop("class", "low", "high")
    pairs = _find_candidate_block_pairs(blocks, cosine_to_euclidean_distance(threshold))
    for side in ("left", "right"):
        pairs = pairs.join(
            payloads.toDF(side, *(f"{side}_{name}" for name in payloads.columns[1:])),
            side,
        )
    edges = materialize_table(
        pairs.mapInArrow(grid.join_blocks, "node long, parent long, links long"),
        "neighbours",
    )

    components = connected_components(edges.select("node", "parent"))
    degrees = materialize_table(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "degrees"
    )
    clustered = (
        _map_to_representatives(valid_vectors, unique_vectors)
        .join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "vec_id",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("parent", "node").alias("component_id"),
        )
    )
    invalid_vectors = rows.filter(~is_valid.eqNullSafe(True)).select(
        "vec_id", F.lit(0).cast("long"), "vec_id"
    )
    return clustered.union(invalid_vectors).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def _map_to_representatives(
    valid_vectors: DataFrame, unique_vectors: DataFrame
) -> DataFrame:
    """Map each `vec_id` to its representative `node` and `copies` count. Only duplicated vectors need a join."""
    singletons = unique_vectors.filter("copies = 1").select(
        F.col("node").alias("vec_id"), "node", "copies"
    )
    duplicates = materialize_table(
        unique_vectors.filter("copies > 1"), "copied-vectors"
    )
    return singletons.union(
        valid_vectors.join(duplicates, ["class", "embedding"]).select(
            singletons.columns
        )
    )


@dataclass(frozen=True)
class _ProjectionGrid:
    """Epsilon grid defined by orthonormal axes (as columns), a cosine threshold and a lossless storage dtype."""

    axes: np.ndarray
    threshold: float
    precision: type

    def project(self, vectors: np.ndarray) -> np.ndarray:
        width = min(vectors.shape[1], len(self.axes))
        return normalize_vectors(vectors)[:, :width] @ self.axes[:width]

    def with_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors in _group_by_dimension(batch):
                cells = np.floor(
                    self.project(vectors) / cosine_to_euclidean_distance(self.threshold)
                ).astype(np.int32)
                cell_column = pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * cells.shape[1], cells.ravel()
                )
                yield rows.append_column("cell", cell_column)

    def blocks(
        self, block_vectors: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Split a sorted partition into blocks and yield one row per block."""
        for block_index, rows in enumerate(_cut(batches, block_vectors)):
            vectors = _to_embedding_matrix(rows).astype(self.precision)
            points = self.project(vectors)
            block = {
                "class": rows["class"][0].as_py(),
                "position": rows["task"][0].as_py() << 32 | block_index,
                "low": points.min(0),
                "high": points.max(0),
                "ids": rows["node"].to_numpy(),
                "copies": rows["copies"].to_numpy(),
                "vectors": vectors.tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block])

    def join_blocks(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the spanning forest edges of each block pair, then its per-node link counts as self-loop rows."""
        for batch in batches:
            for row in batch.to_struct_array():
                sides = [
                    self._interval(row, side)
                    for side in ("left", "right")[: 1 + (row["left"] != row["right"])]
                ]
                for forest in compress_edge_stream(
                    join_intervals(sides[0], sides[-1], self.threshold)
                ):
                    yield forest.append_column("links", pa.repeat(0, len(forest)))
                for side in sides:
                    ids = side.ids[side.links > 0]
                    yield pa.record_batch(
                        {
                            "node": ids,
                            "parent": ids,
                            "links": side.links[side.links > 0],
                        }
                    )

    def _interval(self, row: pa.StructScalar, side: str) -> Interval:
        ids = row[f"{side}_ids"].values.to_numpy()
        copies = row[f"{side}_copies"].values.to_numpy()
        vectors = np.frombuffer(
            row[f"{side}_vectors"].as_buffer(), self.precision
        ).reshape(len(ids), -1)
        return Interval(
            ids, copies, vectors, self.project(vectors), np.zeros(len(ids), np.int64)
        )


def _principal_axes(unique_vectors: DataFrame, n_axes: int) -> np.ndarray:
    """Compute the top eigenvectors of the normalized vectors' covariance matrix from per-partition sums."""
    width = min(
        unique_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1, _MAX_AXIS_WIDTH
    )
    sums = unique_vectors.select("embedding").mapInArrow(
        partial(_moments, width), "entry long, value double"
    )
    sums = sums.groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros((width + 1, width + 1))
    moments.flat[sums["entry"].to_numpy()] = sums["value"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return np.linalg.eigh(covariance, UPLO="L").eigenvectors[:, ::-1][:, :n_axes].copy()


def _moments(width: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the lower triangle of the Gram matrix of the normalized vectors.

    Each vector is augmented with a trailing 1, so the last row holds the vectors' sum and count.
    """
    moments = np.zeros((width + 1, width + 1))
    for batch in batches:
        for _, vectors in _group_by_dimension(batch):
            augmented = np.zeros((len(vectors), width + 1))
            augmented[:, : min(width, vectors.shape[1])], augmented[:, -1] = (
                normalize_vectors(vectors)[:, :width],
                1,
            )
            moments += augmented.T @ augmented
    flat_indices = np.flatnonzero(np.tril(moments))
    yield pa.record_batch({"entry": flat_indices, "value": moments.flat[flat_indices]})


def _build_sorted_blocks(
    unique_vectors: DataFrame, grid: _ProjectionGrid, block_vectors: int
) -> DataFrame:
    with_cells = unique_vectors.mapInArrow(
        grid.with_cells, f"{unique_vectors.schema.toDDL()}, cell array<int>"
    )
    block_fraction = F.greatest(
        F.lit(1 / block_vectors), F.size("embedding") / _BLOCK_COMPONENTS
    )
    n_full_blocks = int(unique_vectors.agg(F.sum(block_fraction)).first()[0] or 0)
    # Blocks cannot span partitions, so tiny partitions would produce small blocks and many more block pairs.
    n_partitions = max(
        unique_vectors.sparkSession.sparkContext.defaultParallelism, n_full_blocks // 4
    )
    ordered = (
        with_cells.orderBy("class", "cell", "node").drop("cell").coalesce(n_partitions)
    )
    return ordered.withColumn("task", F.spark_partition_id()).mapInArrow(
        partial(grid.blocks, block_vectors), _BLOCK_SCHEMA
    )


def _cut(
    batches: Iterator[pa.RecordBatch], block_vectors: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into single-class blocks, as large as `block_vectors` and `_BLOCK_COMPONENTS` allow."""
    segments = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(np.asarray(batch["class"]))), len(batch)]
        )
    )
    for _, class_segments in groupby(
        segments, lambda segment: segment["class"][0].as_py()
    ):
        buffer = []
        for segment in class_segments:
            max_rows = min(
                block_vectors,
                math.ceil(_BLOCK_COMPONENTS / len(segment["embedding"][0])),
            )
            rows = pa.concat_batches([*buffer, segment])
            blocks = [
                rows[start : start + max_rows]
                for start in range(0, len(rows), max_rows)
            ]
            buffer = [blocks.pop()]
            yield from blocks
        yield from buffer


def _find_candidate_block_pairs(blocks: DataFrame, epsilon: float) -> DataFrame:
    """Return block positions `left` <= `right`, pruning intervals more than `epsilon` apart at each level."""
    partition_id = F.shiftright("position", 32)
    block_index = F.col("position") % (1 << 32)
    max_partition_id, max_block_index = (
        value or 0
        for value in blocks.agg(F.max(partition_id), F.max(block_index)).first()
    )
    rank = partition_id * (max_block_index + 1) + block_index
    n_levels = max(
        math.ceil(
            ((max_partition_id + 1) * (max_block_index + 1) - 1).bit_length()
            / _FANOUT_BITS
        ),
        1,
    )
    axes = range(len(row.low) if (row := blocks.select("low").first()) else 0)

    pairs = blocks.select(
        "class", F.lit(0).alias("left"), F.lit(0).alias("right")
    ).distinct()
    for level in reversed(range(n_levels)):
        interval = (
            F.shiftright(rank, level * _FANOUT_BITS) if level else F.col("position")
        )
        bounding_boxes = blocks.groupBy(
            "class", F.shiftright(rank, (level + 1) * _FANOUT_BITS), interval
        ).agg(
            F.array(*(F.min(F.col("low")[axis]) for axis in axes)),
            F.array(*(F.max(F.col("high")[axis]) for axis in axes)),
        )
        for side in ("left", "right"):
            subintervals = bounding_boxes.toDF(
                "class", side, f"{side}_part", f"{side}_low", f"{side}_high"
            )
            pairs = pairs.join(subintervals, ["class", side])
        squared_distance = sum((_axis_gap(axis) ** 2 for axis in axes), F.lit(0.0))
        candidates = pairs.filter(
            (F.col("left_part") <= F.col("right_part"))
            & (squared_distance <= epsilon**2)
        )
        pairs = candidates.select("class", "left_part", "right_part").toDF(
            "class", "left", "right"
        )
    return pairs.drop("class")


def _axis_gap(axis: int) -> Column:
    signed_gap = F.col("left_low")[axis] - F.col("right_high")[axis]
    return F.greatest(
        signed_gap, F.col("right_low")[axis] - F.col("left_high")[axis], F.lit(0.0)
    )


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    lengths = batch["embedding"].value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = batch.filter(lengths == length)
        yield rows, _to_embedding_matrix(rows)


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Convert a batch of equal-length embeddings to a float64 matrix."""
    return (
        batch["embedding"]
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
