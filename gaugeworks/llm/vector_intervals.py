"""Task-local step of the grid order join: finding similar pairs between two intervals of vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, fields
from functools import cached_property

import numpy as np

from gaugeworks.llm.components import IdPairs

_LEAF_SIZE = 512

# Tolerances that stop rounding errors from pruning a pair exactly at the threshold. The first is added to the
# distance limit between bounding boxes. The second is 4x the error of a float32 sum of a thousand products.
_BOX_MARGIN = 1e-6
_PREFILTER_MARGIN = 1e-3


@dataclass(frozen=True)
class Interval:
    """A contiguous slice of the sorted vectors, with their projections (`points`) and match counts (`links`)."""

    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    points: np.ndarray
    links: np.ndarray

    @cached_property
    def halves(self) -> list["Interval"]:
        """The two halves, as views that share this interval's `links` array. Empty for a leaf."""
        if len(self.ids) <= _LEAF_SIZE:
            return []
        return [
            Interval(*parts)
            for parts in zip(
                *(np.array_split(getattr(self, f.name), 2) for f in fields(self))
            )
        ]

    @cached_property
    def box(self) -> tuple[np.ndarray, np.ndarray]:
        """The bounding box of `points`, as the minimum and maximum on each axis."""
        return self.points.min(0), self.points.max(0)

    @cached_property
    def factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Row and column matrices whose product, for any two intervals, is -0.5 * the squared distances of `points`."""
        half_sq_norms = (self.points**2).sum(1) / 2
        ones = np.ones(len(self.points))
        rows = np.column_stack([self.points, -half_sq_norms, ones])
        columns = np.vstack([self.points.T, ones, -half_sq_norms])
        return rows.astype(np.float32), columns.astype(np.float32)


def cosine_to_euclidean_distance(threshold: float) -> float:
    """Return an upper bound on the distance between unit vectors with cosine similarity >= `threshold`."""
    return math.sqrt(2 - 2 * threshold) + _BOX_MARGIN


def join_intervals(
    left: Interval, right: Interval, threshold: float
) -> Iterator[IdPairs]:
    """Count pairs with cosine similarity >= `threshold` in `links`, and yield enough id pairs to connect them.

    Self-joins are supported.
    """
    (left_min, left_max), (right_min, right_max) = left.box, right.box
    if np.linalg.norm(
        np.maximum(left_min - right_max, right_min - left_max).clip(min=0)
    ) > cosine_to_euclidean_distance(threshold):
        return
    if not (left.halves or right.halves):
        yield from _join_leaves(left, right, threshold)
        return
    for i, left_half in enumerate(left.halves or [left]):
        for right_half in left.halves[i:] if right is left else right.halves or [right]:
            yield from join_intervals(left_half, right_half, threshold)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision."""
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _join_leaves(
    left: Interval, right: Interval, threshold: float
) -> Iterator[IdPairs]:
    """Join two leaves, prefiltering on projected distance before computing the full cosine similarity."""
    scores = left.factors[0] @ right.factors[1]
    min_score = threshold - 1 - _PREFILTER_MARGIN
    if scores.max() < min_score:
        return
    is_candidate = scores >= min_score
    rows = np.flatnonzero(is_candidate.any(1))
    columns = np.flatnonzero(is_candidate.any(0))
    lhs = _rescale_rows(left.vectors[rows])
    rhs = _rescale_rows(right.vectors[columns])
    adjacency = (
        lhs @ rhs.T / np.outer(np.linalg.norm(lhs, axis=1), np.linalg.norm(rhs, axis=1))
        >= threshold
    )
    if right is left:
        adjacency &= rows[:, None] < columns
    if adjacency.any():
        left.links[rows] += adjacency @ right.copies[columns]
        right.links[columns] += left.copies[rows] @ adjacency
        edge_rows, edge_columns = _select_spanning_edges(adjacency)
        yield left.ids[rows[edge_rows]], right.ids[columns[edge_columns]]


def _select_spanning_edges(adjacency: np.ndarray) -> IdPairs:
    """Prune edges, preserving connectivity: keep the first per row and column, plus any between the groups formed."""
    first_column = adjacency.argmax(1)
    first_row = adjacency.argmax(0)
    keep_mask = first_column[:, None] != first_column[first_row]
    keep_mask[np.arange(len(first_column)), first_column] = keep_mask[
        first_row, np.arange(len(first_row))
    ] = True
    return np.nonzero(adjacency & keep_mask)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row losslessly by a power of two, so that squaring cannot overflow."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )
