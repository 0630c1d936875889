"""DuckDB reference SQL for the stored output of the `streams` queries after their streams terminate."""

from gaugeworks.plans.ratings_sql import COHORT_MOMENTS, IN_STUDIED_QUARTER
from gaugeworks.plans.shared_sql import MESSAGE_READINGS, build_welch_test_sql

_READINGS_WITH_SENSOR_AND_TS = (
    f"(FROM {MESSAGE_READINGS} WHERE sensor_id IS NOT NULL AND ts IS NOT NULL)"
)

STREAM_DECODE_DRAIN = f"SELECT * FROM {MESSAGE_READINGS}"

STREAM_HOURLY_READINGS = f"""
SELECT sensor_id, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start, count(*) AS readings,
    count(*) FILTER (status = 'ALERT') AS alerts,
    avg(temperature) AS mean_temperature, max(temperature) AS max_temperature
FROM {_READINGS_WITH_SENSOR_AND_TS} GROUP BY ALL"""

STREAM_LATEST_READING = f"""
SELECT sensor_id, temperature, humidity, pressure, status, ts, message_id,
    count(*) OVER (PARTITION BY sensor_id) AS readings_seen
FROM {_READINGS_WITH_SENSOR_AND_TS}
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, message_id DESC) = 1"""

STREAM_COHORT_TEST = f"""
SELECT n1 AS above_rows, mean1 AS above_mean, var1 AS above_variance,
    n2 AS below_rows, mean2 AS below_mean, var2 AS below_variance, t_stat, dof, p_value
FROM {build_welch_test_sql(f"SELECT {COHORT_MOMENTS} FROM ratings WHERE {IN_STUDIED_QUARTER}")}"""
