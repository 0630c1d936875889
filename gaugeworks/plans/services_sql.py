"""DuckDB reference SQL for the `services` queries."""

from gaugeworks.plans.shared_sql import LATENCY_MS, to_utc_date

_FINITE_METRICS = """(
    SELECT service_id, batch_id, row_count,
        CASE WHEN isfinite(avg_latency_ms) THEN avg_latency_ms END AS latency,
        CASE WHEN isfinite(alert_pct) THEN alert_pct END AS alert_pct,
        CASE WHEN isfinite(throughput) THEN throughput END AS throughput
    FROM batch_metrics)"""

_BATCH_ORDER = "batch_id, written_at, row_count, avg_latency_ms, alert_pct, throughput"


def _round_to_two_decimals(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


INFERENCE_REPORT_JOB = f"""
SELECT count(*) AS num_batches, CAST(coalesce(sum(row_count), 0) AS BIGINT) AS total_records,
    {_round_to_two_decimals("avg(latency)")} AS mean_latency_ms,
    {_round_to_two_decimals("max(latency)")} AS max_latency_ms,
    {_round_to_two_decimals("min(latency)")} AS min_latency_ms,
    {_round_to_two_decimals("avg(alert_pct)")} AS mean_alert_pct,
    {_round_to_two_decimals("avg(throughput)")} AS mean_throughput_per_s
FROM {_FINITE_METRICS}"""

METRICS_ORDERED = (
    f"SELECT * EXCLUDE (service_id) FROM batch_metrics ORDER BY {_BATCH_ORDER} LIMIT 20"
)

METRICS_FIRST_BATCHES = f"""
SELECT service_id, CAST(row_number() OVER (PARTITION BY service_id ORDER BY {_BATCH_ORDER}) AS INTEGER) AS list_no,
    batch_id, row_count, avg_latency_ms, alert_pct, throughput, written_at
FROM batch_metrics QUALIFY list_no <= 20"""

SERVICE_SUMMARY = f"""
SELECT service_id, count(*) AS num_batches, count(*) - count(DISTINCT batch_id) AS repeated_batches,
    CAST(sum(row_count) AS BIGINT) AS total_records,
    avg(latency) AS mean_latency_ms,
    sum(latency * row_count) / nullif(sum(row_count) FILTER (latency IS NOT NULL), 0) AS weighted_latency_ms,
    avg(alert_pct) AS mean_alert_pct,
    sum(alert_pct * row_count) / nullif(sum(row_count) FILTER (alert_pct IS NOT NULL), 0) AS weighted_alert_pct
FROM {_FINITE_METRICS} GROUP BY service_id"""

PREDICTION_LATENCY = f"""
SELECT record_id, run_id, batch_id, {LATENCY_MS} AS latency_ms,
    epoch_us(process_time) // 1000 - epoch_us(kafka_ts) // 1000 AS exact_latency_ms
FROM scored_readings"""

BATCH_LATENCY_ALERTS = f"""
SELECT run_id, batch_id, count(*) AS row_count, avg({LATENCY_MS}) AS avg_latency_ms,
    100 * count(*) FILTER (prediction = 1) / count(*) AS alert_pct
FROM scored_readings GROUP BY run_id, batch_id"""

CUMULATIVE_THROUGHPUT = """
SELECT *, CASE WHEN elapsed_s > 0 THEN records_so_far / elapsed_s END AS throughput
FROM (
    SELECT run_id, batch_id, count(*) AS row_count,
        CAST(sum(count(*)) OVER (PARTITION BY run_id ORDER BY batch_id) AS BIGINT) AS records_so_far,
        (epoch_us(max(process_time)) - epoch_us(min(min(run_started_at)) OVER (PARTITION BY run_id))) / 1e6 AS elapsed_s
    FROM scored_readings GROUP BY run_id, batch_id
)"""

ALERT_EXTRACT = """
SELECT record_id, run_id, sensor_id, temperature, humidity, pressure, ts, kafka_ts, process_time, alert_probability
FROM scored_readings WHERE prediction = 1"""

MOST_ALERTED_SENSORS = f"""
SELECT event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY alerts DESC, sensor_id) AS INTEGER) AS alert_rank,
    sensor_id, records, alerts, 100 * alerts / records AS alert_pct
FROM (
    SELECT {to_utc_date("ts")} AS event_date, sensor_id, count(DISTINCT record_id) AS records,
        count(DISTINCT record_id) FILTER (prediction = 1) AS alerts
    FROM scored_readings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
WHERE alerts > 0 QUALIFY alert_rank <= 10"""

PREDICTIONS_REPLAY_REPAIR = """
SELECT record_id, run_id, batch_id, process_time, prediction, alert_probability,
    count(*) OVER (PARTITION BY record_id) AS copies
FROM scored_readings
QUALIFY row_number() OVER (
    PARTITION BY record_id
    ORDER BY process_time DESC, run_id DESC, batch_id DESC, prediction DESC, alert_probability DESC
) = 1"""

ALERT_EPISODES = """
WITH latest AS (
    SELECT *, if(isfinite(alert_probability), alert_probability, NULL) AS probability FROM scored_readings
    QUALIFY row_number() OVER (
        PARTITION BY record_id
        ORDER BY process_time DESC, run_id DESC, batch_id DESC, prediction DESC, probability DESC NULLS LAST,
            sensor_id DESC NULLS LAST, ts DESC NULLS LAST) = 1
), neighboured AS (
    SELECT *, lag(prediction) OVER sensor IS DISTINCT FROM 1 AS opens, lead(ts) OVER sensor AS next_ts
    FROM latest WHERE sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW sensor AS (PARTITION BY sensor_id ORDER BY ts, record_id)
)
SELECT sensor_id, episode_no, min(ts) AS started_at, max(ts) AS last_alert_at, count(*) AS alerts,
    max(probability) AS peak_probability, last(next_ts ORDER BY ts, record_id) AS cleared_at
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY ts, record_id) AS episode_no
    FROM neighboured WHERE prediction = 1
)
GROUP BY ALL"""
