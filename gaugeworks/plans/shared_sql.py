"""Shared DuckDB SQL fragments. They intentionally use different algorithms from the Spark code."""

IS_USABLE_READING = "status IN ('NORMAL', 'ALERT') AND isfinite(temperature) AND isfinite(humidity) AND isfinite(pressure)"

LATENCY_MS = (
    "1000 * CAST(floor(epoch(process_time)) - floor(epoch(kafka_ts)) AS BIGINT)"
)


def to_utc_date(timestamp: str) -> str:
    """Build SQL that converts a timestamp to its UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def parse_finite_number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or returns null if invalid."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    """Build SQL that parses a string as an integer, or returns null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '[+-]?\d+') THEN TRY_CAST({expr} AS {sql_type}) END"


def build_sample_moments_sql(sample_id: int, expr: str, condition: str = "true") -> str:
    """Build `n`, `mean` and `var` aggregates, suffixed with `sample_id`, over finite values matching `condition`."""
    filter_clause = f"FILTER ({condition} AND isfinite({expr}))"
    return f"""count(*) {filter_clause} AS n{sample_id}, avg({expr}) {filter_clause} AS mean{sample_id},
        var_samp({expr}) {filter_clause} * sign(max({expr}) {filter_clause} - min({expr}) {filter_clause}) AS var{sample_id}"""


def build_welch_test_sql(moments_sql: str) -> str:
    """Build a subquery that adds Welch's `t_stat`, `dof` and `p_value` to the moments of samples 1 and 2.

    The p-value integrates Student's t density from |t| upwards, substituting x = |t| + exp(u) and
    summing over a fine grid of u. This preserves relative accuracy far into the tail.
    """
    return f"""(
    SELECT * EXCLUDE (tail), CASE WHEN tail < 1e-300 THEN 0 WHEN tail > 1 OR t_stat = 0 THEN 1 ELSE tail END AS p_value
    FROM (
        SELECT *, 2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(dof * pi()) / 8 * list_sum(
            [exp(k / 8 - (dof + 1) / 2 * ln(1 + (abs(t_stat) + exp(k / 8)) ** 2 / dof)) FOR k IN range(-320, 480)]
        ) AS tail
        FROM (
            SELECT *, (mean1 - mean2) / sqrt(error) AS t_stat,
                error ** 2 / ((var1 / n1) ** 2 / (n1 - 1) + (var2 / n2) ** 2 / (n2 - 1)) AS dof
            FROM (SELECT *, nullif(var1 / n1 + var2 / n2, 0) AS error FROM ({moments_sql}))
        )
    ))"""


def extract_reading_fields(id_type: str = "INTEGER") -> str:
    """Build SQL that extracts the six typed reading fields from the JSON column `record`."""
    integer_types = "'BIGINT', 'UBIGINT'"
    measurement_exprs = ", ".join(
        f"CASE WHEN json_type(record, '$.{name}') IN ({integer_types}, 'DOUBLE') "
        f"THEN CAST(record ->> '$.{name}' AS DOUBLE) END AS {name}"
        for name in ("temperature", "humidity", "pressure")
    )
    naive_ts_pattern = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?"
    return rf"""
    CASE WHEN json_type(record, '$.sensor_id') IN ({integer_types})
        THEN TRY_CAST(record ->> '$.sensor_id' AS {id_type}) END AS sensor_id,
    {measurement_exprs},
    CASE WHEN json_type(record, '$.status') = 'VARCHAR' THEN record ->> '$.status' END AS status,
    CASE WHEN regexp_full_match(record ->> '$.ts', '{naive_ts_pattern}(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(record ->> '$.ts' AS TIMESTAMPTZ)
        WHEN regexp_full_match(record ->> '$.ts', '{naive_ts_pattern}')
            THEN TRY_CAST((record ->> '$.ts') || '+00:00' AS TIMESTAMPTZ) END AS ts"""


def explode_json_records(source_sql: str) -> str:
    """Build a subquery that explodes the JSON arrays in column `text` into one `record` and `element_no` per object."""
    return f"""(
    SELECT * EXCLUDE (records), unnest(records) AS record, CAST(unnest(range(len(records))) AS INTEGER) AS element_no
    FROM (SELECT * EXCLUDE (text), json_extract(TRY_CAST(text AS JSON), '$[*]') AS records FROM ({source_sql}))
    WHERE list_bool_and([coalesce(json_type(element) = 'OBJECT', false) FOR element IN records]))"""


PAYLOAD_RECORDS = explode_json_records("""
    SELECT payload_id,
        CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN '[' || body || ']' ELSE body END AS text
    FROM sensor_payloads""")

HISTORY_RECORDS = explode_json_records(
    """
    SELECT file_name, file_text AS text FROM history_files WHERE suffix(file_name, '.json')"""
)

DECODED_MESSAGES = rf"""(
    SELECT message_id, kafka_ts,
        CASE WHEN msg_value IS NULL OR regexp_full_match(text, '\s*') THEN 'empty'
            WHEN kind = 'OBJECT' THEN 'reading' WHEN kind = 'ARRAY' THEN 'array' ELSE 'malformed' END AS outcome,
        {extract_reading_fields()}
    FROM (
        SELECT *, json_type(TRY_CAST(text AS JSON)) AS kind,
            CASE WHEN kind = 'OBJECT' THEN TRY_CAST(text AS JSON) END AS record
        FROM (SELECT *, TRY(decode(msg_value)) AS text FROM sensor_messages)
    ))"""

MESSAGE_READINGS = (
    f"(SELECT * EXCLUDE (outcome) FROM {DECODED_MESSAGES} WHERE outcome = 'reading')"
)
