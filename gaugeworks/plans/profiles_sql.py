"""DuckDB reference SQL for the `profiles` queries."""

from gaugeworks.plans.shared_sql import (
    MESSAGE_READINGS,
    IS_USABLE_READING,
    build_sample_moments_sql,
    build_welch_test_sql,
)

_UNPIVOT_MEASUREMENTS = """
    unnest(['temperature', 'humidity', 'pressure']) AS measurement,
    unnest([temperature, humidity, pressure]) AS value"""

# Append an all-null row so that all three measurements appear even if the table is empty.
_HISTORY_VALUES = f"""(
    SELECT sensor_id, status, {_UNPIVOT_MEASUREMENTS}
    FROM (FROM sensor_readings UNION ALL BY NAME SELECT NULL AS sensor_id))"""

_CLASS_COUNTS = "count(*) FILTER (status = 'NORMAL') AS normal_count, count(*) FILTER (status = 'ALERT') AS alert_count"

HISTORY_COMPLETENESS = f"""
SELECT count(*) AS total, count(sensor_id) AS non_null_sensor_ids, count(status) AS non_null_status, {_CLASS_COUNTS}
FROM sensor_readings"""

MEASUREMENT_DESCRIBE = f"""
SELECT measurement, count(x) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS stddev_value,
    min(x) AS min_value, max(x) AS max_value
FROM (SELECT measurement, CASE WHEN isfinite(value) THEN value END AS x FROM {_HISTORY_VALUES})
GROUP BY measurement"""

SENSOR_PROFILES = f"""
SELECT sensor_id, count(*) AS readings,
    count(*) FILTER (isfinite(temperature) AND isfinite(humidity) AND isfinite(pressure)) AS complete_readings,
    {_CLASS_COUNTS},
    avg(temperature) FILTER (isfinite(temperature)) AS mean_temperature,
    avg(humidity) FILTER (isfinite(humidity)) AS mean_humidity,
    avg(pressure) FILTER (isfinite(pressure)) AS mean_pressure,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM sensor_readings WHERE sensor_id IS NOT NULL GROUP BY sensor_id"""

READINGS_PREVIEW = "SELECT * FROM sensor_readings ORDER BY reading_id LIMIT 5"

_STATUS_SUMMARIES = f"""
SELECT measurement, {build_sample_moments_sql(1, "value", "status = 'ALERT'")}, {build_sample_moments_sql(2, "value", "status = 'NORMAL'")}
FROM {_HISTORY_VALUES} GROUP BY measurement"""

FEATURE_WELCH_BY_STATUS = f"""
SELECT measurement, n1 AS n_alert, n2 AS n_normal, mean1 AS mean_alert, mean2 AS mean_normal, t_stat, dof, p_value
FROM {build_welch_test_sql(_STATUS_SUMMARIES)}"""

_DRIFT_SUMMARIES = f"""
SELECT sensor_id, measurement, {build_sample_moments_sql(1, "value", "live")}, {build_sample_moments_sql(2, "value", "NOT live")}
FROM (
    SELECT sensor_id, false AS live, measurement, value FROM {_HISTORY_VALUES}
    UNION ALL SELECT sensor_id, true, {_UNPIVOT_MEASUREMENTS} FROM {MESSAGE_READINGS}
)
WHERE sensor_id IS NOT NULL AND isfinite(value) GROUP BY sensor_id, measurement"""

SENSOR_DRIFT_TEST = f"""
SELECT sensor_id, measurement, n2 AS n_history, n1 AS n_live, mean2 AS mean_history, mean1 AS mean_live,
    t_stat, dof, p_value
FROM {build_welch_test_sql(_DRIFT_SUMMARIES)}"""

TRAINING_ROW_AUDIT = f"""
SELECT CASE WHEN {IS_USABLE_READING} THEN 'usable' WHEN status IN ('NORMAL', 'ALERT') THEN 'missing_feature'
        WHEN status IS NULL THEN 'no_status' ELSE 'unknown_status' END AS verdict,
    count(*) AS readings, count(DISTINCT sensor_id) AS sensors, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM sensor_readings GROUP BY verdict"""
