"""DuckDB reference SQL for the `ratings` queries."""

from gaugeworks.plans.shared_sql import (
    parse_finite_number,
    build_sample_moments_sql,
    build_welch_test_sql,
    parse_integer,
)

IN_STUDIED_QUARTER = (
    "epoch_s >= epoch(DATE '2014-04-01') AND epoch_s < epoch(DATE '2014-07-01')"
)
COHORT_MOMENTS = f"{build_sample_moments_sql(1, 'rating', 'rating > 3')}, {build_sample_moments_sql(2, 'rating', 'rating < 3')}"

_IN_PREVIOUS_QUARTER = (
    "epoch_s >= epoch(DATE '2014-01-01') AND epoch_s < epoch(DATE '2014-04-01')"
)
_IN_A_COHORT = "isfinite(rating) AND rating <> 3"
_COHORT = "CASE WHEN rating > 3 THEN 'above' ELSE 'below' END AS cohort"

RATINGS_CSV_LOAD = f"""
SELECT f[1] AS user_id, f[2] AS product_id, {parse_finite_number("f[3]")} AS rating, {parse_integer("f[4]")} AS epoch_s,
    len(f) <> 4 OR (f[3] IS NOT NULL AND rating IS NULL) OR (f[4] IS NOT NULL AND epoch_s IS NULL) AS malformed
FROM (
    SELECT [nullif(trim(field, '"'), '') FOR field IN regexp_extract_all(csv_line || ',', '("[^"]*"|[^,]*),', 1)] AS f
    FROM rating_lines WHERE trim(csv_line, ' ') <> ''
)"""

_CSV_COHORT_SUMMARY = f"""
SELECT count(*) AS period_rows, {COHORT_MOMENTS},
    count(DISTINCT product_id) FILTER (rating > 3) AS above_products,
    count(DISTINCT product_id) FILTER (rating < 3) AS below_products
FROM ({RATINGS_CSV_LOAD}) WHERE {IN_STUDIED_QUARTER}"""

RATINGS_HYPOTHESIS_JOB = f"""
SELECT period_rows, n1 AS above_rows, mean1 AS above_mean, var1 AS above_variance, above_products,
    n2 AS below_rows, mean2 AS below_mean, var2 AS below_variance, below_products, t_stat, dof, p_value
FROM {build_welch_test_sql(_CSV_COHORT_SUMMARY)}"""

RATINGS_CALENDAR_COLUMNS = """
SELECT *, CAST(year(rating_date) AS INTEGER) AS rating_year, CAST(month(rating_date) AS INTEGER) AS rating_month
FROM (
    SELECT *, CASE WHEN epoch_s >= epoch(DATE '0001-01-01') AND epoch_s < epoch(DATE '10000-01-01')
        THEN CAST(make_timestamp(epoch_s * 1000000) AS DATE) END AS rating_date
    FROM ratings
)"""

RATINGS_PERIOD_COHORTS = (
    f"SELECT *, {_COHORT} FROM ratings WHERE {IN_STUDIED_QUARTER} AND {_IN_A_COHORT}"
)

# Fixed UTC offsets are safe: none of the four time zones changes its offset between April and July.
RATINGS_PERIOD_BY_ZONE = """
SELECT zone_name, count(epoch_s) AS period_rows,
    count(*) FILTER (isfinite(rating) AND rating > 3) AS above_rows,
    count(*) FILTER (isfinite(rating) AND rating < 3) AS below_rows,
    avg(rating) FILTER (isfinite(rating)) AS mean_rating
FROM (VALUES ('UTC', 0), ('America/Los_Angeles', -420), ('Europe/London', 60), ('Asia/Kolkata', 330))
    AS zones(zone_name, ahead)
LEFT JOIN ratings
    ON epoch_s >= epoch(DATE '2014-04-01') - 60 * ahead AND epoch_s < epoch(DATE '2014-07-01') - 60 * ahead
GROUP BY zone_name"""

COHORT_STATS_BY_MONTH = f"""
SELECT rating_year, rating_month, {_COHORT}, count(*) AS num_reviews, avg(rating) AS avg_rating,
    var_samp(rating) AS variance, count(DISTINCT product_id) AS unique_products
FROM ({RATINGS_CALENDAR_COLUMNS}) WHERE rating_date IS NOT NULL AND {_IN_A_COHORT}
GROUP BY ALL"""

RATINGS_DISTINCT_COUNTS = f"""
SELECT CASE WHEN grouping(rating_year) = 1 THEN 'all'
        ELSE coalesce(CAST(rating_year AS VARCHAR), 'unknown') END AS period,
    count(*) AS row_count, count(DISTINCT product_id) AS unique_products, count(DISTINCT user_id) AS unique_users
FROM ({RATINGS_CALENDAR_COLUMNS}) GROUP BY ROLLUP (rating_year)"""

_QUARTER_SUMMARIES = f"""
SELECT rating_year, CAST(quarter(rating_date) AS INTEGER) AS rating_quarter, count(*) AS period_rows, {COHORT_MOMENTS}
FROM ({RATINGS_CALENDAR_COLUMNS}) WHERE rating_date IS NOT NULL GROUP BY 1, 2"""

WELCH_BY_QUARTER = f"""
SELECT rating_year, rating_quarter, period_rows, n1 AS above_rows, n2 AS below_rows,
    mean1 AS above_mean, mean2 AS below_mean, t_stat, dof, p_value
FROM {build_welch_test_sql(_QUARTER_SUMMARIES)}"""

_PRODUCT_SUMMARIES = f"""
SELECT product_id, {build_sample_moments_sql(1, "rating", IN_STUDIED_QUARTER)}, {build_sample_moments_sql(2, "rating", _IN_PREVIOUS_QUARTER)}
FROM ratings WHERE product_id IS NOT NULL GROUP BY product_id HAVING n1 + n2 > 0"""

PRODUCT_RATING_SHIFT = f"""
SELECT product_id, n2 AS n_before, n1 AS n_after, mean2 AS mean_before, mean1 AS mean_after, t_stat, dof, p_value
FROM {build_welch_test_sql(_PRODUCT_SUMMARIES)}"""

PRODUCT_SHIFT_DISCOVERIES = f"""
SELECT product_id, mean_change, p_value, min(scaled) OVER (ORDER BY p_value DESC) AS q_value,
    q_value <= 0.05 AS discovery
FROM (
    SELECT product_id, mean_after - mean_before AS mean_change, p_value,
        p_value * count(*) OVER () / count(*) OVER (ORDER BY p_value) AS scaled
    FROM ({PRODUCT_RATING_SHIFT}) WHERE p_value IS NOT NULL
)"""

_EVENT_TYPE_PAIRS = f"""
FROM (SELECT event_type AS group_a, {build_sample_moments_sql(1, "value")} FROM events GROUP BY 1)
JOIN (SELECT event_type AS group_b, {build_sample_moments_sql(2, "value")} FROM events GROUP BY 1) ON group_a < group_b
WHERE n1 > 0 AND n2 > 0"""

WELCH_ALL_PAIRS = f"""
SELECT group_a, group_b, n1 AS n_a, n2 AS n_b, mean1 AS mean_a, mean2 AS mean_b, t_stat, dof, p_value
FROM {build_welch_test_sql(_EVENT_TYPE_PAIRS)}"""
