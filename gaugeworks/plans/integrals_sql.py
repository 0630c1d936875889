"""DuckDB reference SQL for the `integrals` queries, summing every trapezoid explicitly."""

_STANDARD_INTEGRAND = "20.4 + pow({x}, 1.2) / 3.1 - {x} / ln(3)"
_STEEPER_INTEGRAND = "pow({x}, 1.4) / 3.1 - {x} / ln(3)"

_IS_VALID_REQUEST = "isfinite(bound_a) AND isfinite(bound_b) AND n_intervals >= 1"
_HAS_NON_NEGATIVE_BOUNDS = "bound_a >= 0 AND bound_b >= 0"


def _build_trapezoid_areas_sql(
    integrand: str, requests: str = "integration_requests"
) -> str:
    """Build a subquery with the `area` of each interval `i` of each valid request with non-negative bounds."""
    return f"""(
    SELECT *, (bound_b - bound_a) / n_intervals AS h, bound_a + i * h AS x0,
        CASE WHEN i + 1 = n_intervals THEN bound_b ELSE bound_a + (i + 1) * h END AS x1,
        h * (({integrand.format(x="x0")}) + ({integrand.format(x="x1")})) / 2 AS area
    FROM (SELECT *, unnest(range(n_intervals)) AS i FROM {requests} WHERE {_IS_VALID_REQUEST} AND {_HAS_NON_NEGATIVE_BOUNDS}))"""


TRAPEZOID_INTEGRATION_JOB = f"""
SELECT request_id,
    CASE WHEN {_IS_VALID_REQUEST} AND {_HAS_NON_NEGATIVE_BOUNDS} THEN 'ok' WHEN {_IS_VALID_REQUEST} THEN 'undefined' ELSE 'rejected' END AS outcome,
    integral, n_points
FROM integration_requests
LEFT JOIN (
    SELECT request_id, fsum(area) AS integral, count(*) + 1 AS n_points
    FROM {_build_trapezoid_areas_sql(_STANDARD_INTEGRAND)} GROUP BY request_id
) USING (request_id)"""

TRAPEZOID_SLICES_JOB = f"""
SELECT request_id, CAST(slice_no AS INTEGER) AS slice_no, slice_no * (n_intervals // workers) AS first_interval,
    coalesce(held, 0) AS intervals, coalesce(held + 1, 0) AS n_points, coalesce(slice_area, 0) AS area,
    sum(slice_area) OVER (PARTITION BY request_id) AS total_area
FROM (SELECT *, unnest(range(workers)) AS slice_no FROM integration_requests WHERE {_IS_VALID_REQUEST} AND {_HAS_NON_NEGATIVE_BOUNDS})
LEFT JOIN (
    SELECT request_id, least(i // nullif(n_intervals // workers, 0), workers - 1) AS slice_no,
        count(*) AS held, fsum(area) AS slice_area
    FROM {_build_trapezoid_areas_sql(_STANDARD_INTEGRAND)} WHERE workers >= 1 GROUP BY ALL
) USING (request_id, slice_no)"""

CUSTOM_INTEGRAND = f"""
SELECT request_id, 'steeper' AS integrand, integral
FROM integration_requests
LEFT JOIN (SELECT request_id, fsum(area) AS integral FROM {_build_trapezoid_areas_sql(_STEEPER_INTEGRAND)} GROUP BY request_id)
    USING (request_id)
WHERE {_IS_VALID_REQUEST}
UNION ALL
SELECT request_id, 'line', (bound_b - bound_a) * (bound_a + bound_b + 1) FROM integration_requests WHERE {_IS_VALID_REQUEST}"""

_UNCONVERGED_REQUESTS = """(
    SELECT request_id, bound_a, bound_b, 2 * intervals AS n_intervals, integral AS coarser
    FROM levels WHERE NOT converged AND intervals < 1048576)"""

TRAPEZOID_REFINEMENT = f"""
WITH RECURSIVE levels AS (
    SELECT request_id, bound_a, bound_b, CAST(1 AS BIGINT) AS intervals, area AS integral, false AS converged
    FROM {_build_trapezoid_areas_sql(_STANDARD_INTEGRAND, "(SELECT * REPLACE (1 AS n_intervals) FROM integration_requests)")}
    UNION ALL
    SELECT request_id, bound_a, bound_b, n_intervals, fsum(area), abs(fsum(area) - coarser) <= 1e-6 * abs(fsum(area))
    FROM {_build_trapezoid_areas_sql(_STANDARD_INTEGRAND, _UNCONVERGED_REQUESTS)} GROUP BY request_id, bound_a, bound_b, n_intervals, coarser
)
SELECT request_id, intervals, integral, converged FROM levels WHERE converged OR intervals = 1048576"""

TRAPEZOID_RUNNING_AREA = """
SELECT *, sum(step_area) OVER (PARTITION BY sensor_id ORDER BY ts) AS running_area
FROM (
    SELECT *, coalesce(
        (epoch_us(ts) - epoch_us(lag(ts) OVER series)) / 1e6 * (temperature + lag(temperature) OVER series) / 2, 0
    ) AS step_area
    FROM (
        SELECT sensor_id, ts, avg(temperature) AS temperature FROM sensor_readings
        WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(temperature) GROUP BY sensor_id, ts
    )
    WINDOW series AS (PARTITION BY sensor_id ORDER BY ts)
)"""

TRAPEZOID_SAMPLES = f"""
SELECT sensor_id, count(*) AS n_points, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS span_s,
    sum(step_area) AS area, area / nullif(span_s, 0) AS time_weighted_mean
FROM ({TRAPEZOID_RUNNING_AREA}) GROUP BY sensor_id"""
