"""DuckDB reference SQL for the queries in `experiments`."""

from gaugeworks.plans.shared_sql import (
    parse_finite_number,
    build_sample_moments_sql,
    build_welch_test_sql,
    parse_integer,
)

_RUNS = rf"""(
    SELECT log_id, experiment_id, code_version, workers, run_no, {parse_finite_number("time_token")} AS seconds,
        {parse_integer("calls_token")} AS func_calls, {parse_finite_number("result_token")} AS integral
    FROM (
        SELECT *, regexp_extract(log_text, 'WALL CLOCK Time: *([^ \r\n]*)', 1) AS time_token,
            regexp_extract(log_text, 'FUNC CALL COUNT: *([^ \r\n]*)', 1) AS calls_token,
            regexp_extract(log_text, 'integral = *([^ \r\n]*)', 1) AS result_token
        FROM run_logs
    ))"""

RUN_LOG_FIELDS = f"""
SELECT log_id, seconds, func_calls, integral, seconds + func_calls + integral IS NOT NULL AS complete FROM {_RUNS}"""

BEST_OF_RUNS_JOB = f"""
SELECT experiment_id, code_version, workers, count(*) AS runs, min(seconds) AS min_seconds,
    first(func_calls ORDER BY run_no, log_id) AS func_calls, first(integral ORDER BY run_no, log_id) AS integral
FROM {_RUNS} GROUP BY ALL"""

FASTEST_CONFIGURATION = f"""
SELECT experiment_id, code_version, workers, seconds AS min_seconds,
    count(DISTINCT (code_version, workers)) OVER (PARTITION BY experiment_id) AS configurations,
    min(seconds) FILTER (workers = 1) OVER (PARTITION BY experiment_id) AS serial_seconds,
    serial_seconds / seconds AS speedup
FROM {_RUNS} WHERE seconds > 0
QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY seconds, workers, code_version) = 1"""

RUN_RESULT_AUDIT = f"""
SELECT experiment_id, count(*) AS runs, count(*) - count(integral) AS missing_runs, usual_integral,
    count(*) FILTER (integral <> usual_integral) AS deviating_runs,
    min(log_id) FILTER (integral <> usual_integral) AS first_deviating_log
FROM {_RUNS}
LEFT JOIN (
    SELECT experiment_id, integral AS usual_integral FROM {_RUNS} WHERE integral IS NOT NULL
    GROUP BY experiment_id, integral
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY count(*) DESC, integral) = 1
) USING (experiment_id)
GROUP BY experiment_id, usual_integral"""

_VERSION_PAIRS = f"""
WITH runs AS {_RUNS}
FROM (SELECT experiment_id, workers, code_version AS version_a, {build_sample_moments_sql(1, "seconds")} FROM runs GROUP BY ALL)
JOIN (SELECT experiment_id, workers, code_version AS version_b, {build_sample_moments_sql(2, "seconds")} FROM runs GROUP BY ALL)
    USING (experiment_id, workers)
WHERE version_a < version_b AND n1 > 0 AND n2 > 0"""

VERSION_TIMING_TEST = f"""
SELECT experiment_id, workers, version_a, version_b, n1 AS n_a, n2 AS n_b, mean1 AS mean_a, mean2 AS mean_b,
    t_stat, dof, p_value
FROM {build_welch_test_sql(_VERSION_PAIRS)}"""


def _csv_field_sql(header: str) -> str:
    return f"trim(string_split(line, ',')[list_position(header, '{header}')])"


_TIMINGS = rf"""(
    SELECT file_id, experiment_id, code_version,
        {parse_integer(_csv_field_sql("Threads"), "INTEGER")} AS threads, {parse_integer(_csv_field_sql("Ranks"), "INTEGER")} AS ranks,
        {parse_finite_number(_csv_field_sql("MinTime(s)"))} AS min_seconds, {parse_integer(_csv_field_sql("FuncCalls"))} AS func_calls,
        {parse_finite_number(_csv_field_sql("Integrand"))} AS integral,
        CASE WHEN list_contains(header, 'Threads') THEN threads ELSE ranks END AS workers
    FROM (
        SELECT *, [trim(name) FOR name IN string_split(lines[1], ',')] AS header, unnest(lines[2:]) AS line
        FROM (
            SELECT *, [line FOR line IN regexp_split_to_array(file_text, '\r?\n') IF trim(line) <> ''] AS lines
            FROM timing_files
        )
    ))"""

TIMING_CSV_UNION = f"SELECT * EXCLUDE (workers) FROM {_TIMINGS}"

TIMING_SERIES_JOB = f"""
SELECT experiment_id, code_version, count(*) AS n_points,
    list(struct_pack(workers, func_calls) ORDER BY workers, func_calls) AS points
FROM {_TIMINGS} WHERE workers IS NOT NULL AND func_calls IS NOT NULL GROUP BY experiment_id, code_version"""

TIMING_SERIES_POINTS = f"""
SELECT experiment_id, code_version,
    row_number() OVER (PARTITION BY experiment_id, code_version ORDER BY workers, func_calls) AS point_no,
    workers, func_calls, count(*) AS copies
FROM {_TIMINGS} WHERE workers IS NOT NULL AND func_calls IS NOT NULL
GROUP BY experiment_id, code_version, workers, func_calls"""

_BEST_TIMES = f"""(
    SELECT experiment_id, code_version, workers, min(min_seconds) AS min_seconds
    FROM {_TIMINGS} WHERE workers >= 1 AND min_seconds > 0 GROUP BY ALL)"""

SPEEDUP_EFFICIENCY = f"""
WITH best AS {_BEST_TIMES}
SELECT best.*, serial.min_seconds / best.min_seconds AS speedup, speedup / best.workers AS efficiency
FROM best LEFT JOIN (FROM best WHERE workers = 1) AS serial USING (experiment_id, code_version)"""

SERIAL_FRACTION_FIT = f"""
SELECT experiment_id, code_version, worker_counts, mean_seconds - slope * mean_share AS serial_seconds,
    slope AS parallel_seconds, serial_seconds / (serial_seconds + slope) AS serial_fraction
FROM (
    SELECT experiment_id, code_version, count(*) AS worker_counts, avg(min_seconds) AS mean_seconds,
        avg(1 / workers) AS mean_share, covar_samp(min_seconds, 1 / workers) / var_samp(1 / workers) AS slope
    FROM {_BEST_TIMES} GROUP BY ALL
)"""

CALL_COUNT_AUDIT = rf"""
SELECT log_id, experiment_id, code_version, workers, CAST(n AS BIGINT) AS n_intervals, func_calls,
    CASE WHEN n IS NULL OR func_calls IS NULL OR n < 1 OR workers < 1 THEN 'unknown'
        WHEN func_calls = 2 * n OR func_calls - n BETWEEN 1 AND least(workers, n) THEN 'total'
        WHEN func_calls = n // workers + sign(n // workers) THEN 'one_share'
        WHEN func_calls < 2 * n THEN 'undercount' ELSE 'overcount' END AS verdict,
    verdict IN ('one_share', 'undercount', 'overcount') AS flagged
FROM (
    SELECT *, regexp_extract(log_text, 'Grid of *([^ \r\n]*)', 1) AS grid_token,
        regexp_extract(log_text, 'FUNC CALL COUNT: *([^ \r\n]*)', 1) AS calls_token,
        CAST({parse_integer("grid_token")} AS HUGEINT) AS n, {parse_integer("calls_token")} AS func_calls
    FROM run_logs
)"""
