"""DuckDB reference SQL for the `learning` queries that do not need a fitted model."""

LABEL_INDEX = """
SELECT reading_id, status, label,
    CAST(CASE status WHEN 'NORMAL' THEN 0 WHEN 'ALERT' THEN 1 END AS DOUBLE) AS fixed_label
FROM sensor_readings
JOIN (
    SELECT status, CAST(row_number() OVER (ORDER BY count(*) DESC, status) - 1 AS DOUBLE) AS label
    FROM sensor_readings WHERE status IS NOT NULL GROUP BY status
) USING (status)"""

FEATURE_ASSEMBLE = """
SELECT reading_id, features, NOT list_bool_and([isfinite(x) FOR x IN features]) AS incomplete
FROM (
    SELECT reading_id, [coalesce(x, CAST('NaN' AS DOUBLE)) FOR x IN [temperature, humidity, pressure]] AS features
    FROM sensor_readings
)"""

_SCORES = """(
    SELECT model_name, alert_probability AS score, status = 'ALERT' AS positive
    FROM scored_readings WHERE status IN ('ALERT', 'NORMAL') AND isfinite(alert_probability))"""

# Compute AUC from the rank sum of the positives (Mann-Whitney U), using average ranks for ties.
ROC_AUC = f"""
SELECT model_name, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mean_rank
    FROM {_SCORES} WINDOW by_score AS (PARTITION BY model_name ORDER BY score)
)
GROUP BY model_name"""

ROC_CURVE = f"""
SELECT model_name, threshold, true_positives, false_positives,
    true_positives / nullif(max(true_positives) OVER (PARTITION BY model_name), 0) AS true_positive_rate,
    false_positives / nullif(max(false_positives) OVER (PARTITION BY model_name), 0) AS false_positive_rate,
    true_positives / (true_positives + false_positives) AS alert_precision
FROM (
    SELECT DISTINCT model_name, score AS threshold,
        count(*) FILTER (positive) OVER from_top AS true_positives,
        count(*) FILTER (NOT positive) OVER from_top AS false_positives
    FROM {_SCORES} WINDOW from_top AS (PARTITION BY model_name ORDER BY score DESC)
)"""

ALERT_THRESHOLD_CHOICE = f"""
SELECT model_name, threshold, alert_precision, true_positive_rate,
    2 * true_positives / (true_positives + false_positives + positives) AS alert_f1
FROM (SELECT *, max(true_positives) OVER (PARTITION BY model_name) AS positives FROM ({ROC_CURVE}))
WHERE true_positives > 0
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY alert_f1 DESC, threshold DESC) = 1"""

ACCURACY_WEIGHTED_F1 = """
SELECT model_name, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
    (tp + tn) / n AS accuracy,
    (tp + fn) / n * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) / n * 2 * tn / greatest(2 * tn + fp + fn, 1)
        AS weighted_f1
FROM (
    SELECT model_name, count(*) AS n,
        count(*) FILTER (status = 'ALERT' AND prediction = 1) AS tp,
        count(*) FILTER (status = 'NORMAL' AND prediction = 1) AS fp,
        count(*) FILTER (status = 'ALERT' AND prediction <> 1) AS fn,
        count(*) FILTER (status = 'NORMAL' AND prediction <> 1) AS tn
    FROM scored_readings WHERE status IN ('ALERT', 'NORMAL') GROUP BY model_name
)"""
