"""Vectorised trapezoid rule for a batch of uniform grids within a single task.

Per-grid arguments are arrays with one element per grid.
"""

import numpy as np

from gaugeworks.functions.integrands import Integrand

# Points per chunk: large enough to amortise NumPy's overhead, small enough to fit in the CPU cache.
_WINDOW = 32_768


def partial_areas(
    integrand: Integrand,
    a: np.ndarray,
    b: np.ndarray,
    n: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
) -> np.ndarray:
    """Integrate `count` intervals starting at index `first`, on a grid of `n` intervals from `a` to `b`.

    Adjacent intervals share a point, so interior points are evaluated once with full weight
    and the two endpoints with half weight. The grid's last point is exactly `b`.
    """
    step = (b - a) / n
    last = first + count
    endpoint_sum = integrand(a + first * step) + integrand(
        np.where(last == n, b, a + last * step)
    )
    interior_sum = _sum_over_grids(
        integrand, a, step, first + 1.0, np.maximum(count - 1, 0)
    )
    return np.where(count > 0, step * (interior_sum + endpoint_sum / 2), 0.0)


def integrate_until_converged(
    integrand: Integrand,
    a: np.ndarray,
    b: np.ndarray,
    tolerance: float,
    max_intervals: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Refine each grid until its area converges. Return interval counts, areas and convergence flags.

    Each refinement doubles the interval count and reuses all earlier points, so only the new
    midpoints are evaluated.
    """
    areas = (b - a) * (integrand(a) + integrand(b)) / 2
    intervals = np.ones(len(a), dtype=np.int64)
    converged = np.zeros(len(a), dtype=bool)
    while (
        active := np.flatnonzero(~converged & (2 * intervals <= max_intervals))
    ).size:
        step = (b[active] - a[active]) / intervals[active]
        midpoint_sums = _sum_over_grids(
            integrand, a[active], step, np.full(active.size, 0.5), intervals[active]
        )
        refined_areas = (areas[active] + step * midpoint_sums) / 2
        converged[active] = np.abs(refined_areas - areas[active]) <= tolerance * np.abs(
            refined_areas
        )
        areas[active] = refined_areas
        intervals[active] *= 2
    return intervals, areas, converged


def _sum_over_grids(
    integrand: Integrand,
    origin: np.ndarray,
    step: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
) -> np.ndarray:
    """Sum `integrand(origin + i * step)` over `count` consecutive values of i starting at `first`.

    The grids are treated as one concatenated sequence and processed in fixed-size chunks, so
    short grids are batched into one evaluation and memory use does not grow with grid length.
    """
    sums = np.zeros(len(count))
    nonempty = np.flatnonzero(count)
    ends = np.cumsum(count[nonempty])
    starts = ends - count[nonempty]
    point_indices = np.arange(_WINDOW, dtype=np.float64)
    for chunk_start in range(0, count.sum(), _WINDOW):
        chunk_end = min(chunk_start + _WINDOW, ends[-1])
        in_chunk = slice(
            ends.searchsorted(chunk_start, "right"), starts.searchsorted(chunk_end)
        )
        grid_ids = nonempty[in_chunk]
        offsets = np.maximum(starts[in_chunk] - chunk_start, 0)
        grid_params = np.array(
            [
                origin[grid_ids],
                step[grid_ids],
                first[grid_ids] + (chunk_start - starts[in_chunk]),
            ]
        )
        if grid_ids.size > 1:
            grid_params = np.repeat(
                grid_params, np.diff(offsets, append=chunk_end - chunk_start), axis=1
            )
        x = (
            grid_params[0]
            + (point_indices[: chunk_end - chunk_start] + grid_params[2])
            * grid_params[1]
        )
        sums[grid_ids] += np.add.reduceat(integrand(x), offsets)
    return sums
