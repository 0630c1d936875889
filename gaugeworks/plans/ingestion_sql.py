"""DuckDB reference SQL for the queries in `ingestion`."""

from gaugeworks.plans import shared_sql
from gaugeworks.plans.shared_sql import extract_reading_fields

PAYLOAD_RECORDS = f"SELECT payload_id, element_no, {extract_reading_fields()} FROM {shared_sql.PAYLOAD_RECORDS}"

SENSOR_INGEST_JOB = f"SELECT unnest(['history', 'topic']) AS sink, {extract_reading_fields()} FROM {shared_sql.PAYLOAD_RECORDS}"

PAYLOAD_REJECTS = rf"""
SELECT payload_id, body FROM sensor_payloads ANTI JOIN {shared_sql.PAYLOAD_RECORDS} USING (payload_id)
WHERE NOT regexp_full_match(body, '\s*(\[\s*\])?\s*')"""

HISTORY_FILE_SCAN = (
    f"SELECT file_name, {extract_reading_fields()} FROM {shared_sql.HISTORY_RECORDS}"
)

HISTORY_MALFORMED_FILES = rf"""
SELECT file_name FROM history_files ANTI JOIN {shared_sql.HISTORY_RECORDS} USING (file_name)
WHERE suffix(file_name, '.json') AND NOT regexp_full_match(file_text, '\s*\[\s*\]\s*')"""

HISTORY_SCHEMA_INFERENCE = f"""
SELECT field_name,
    CASE WHEN bool_and(kind = 'long') THEN 'long' WHEN bool_and(kind IN ('long', 'double')) THEN 'double'
        WHEN count(DISTINCT kind) = 1 THEN min(kind) ELSE 'string' END AS inferred_type,
    count(*) FILTER (kind IN ('long', 'double')) AS number_values,
    count(*) FILTER (kind = 'string') AS string_values,
    count(*) FILTER (kind IN ('boolean', 'array', 'struct')) AS other_values
FROM (
    SELECT field.key AS field_name,
        CASE WHEN field.type IN ('BIGINT', 'UBIGINT') AND TRY_CAST(field.value AS BIGINT) IS NOT NULL THEN 'long'
            WHEN field.type IN ('UBIGINT', 'DOUBLE') THEN 'double' WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type = 'OBJECT' THEN 'struct' WHEN field.type <> 'NULL' THEN lower(field.type) END AS kind
    FROM {shared_sql.HISTORY_RECORDS}, json_each(record) AS field
)
GROUP BY field_name"""

MESSAGE_DECODE = f"SELECT * FROM {shared_sql.DECODED_MESSAGES}"

HISTORY_INFERRED_SCAN = rf"""
SELECT file_name, element_no, field_name, inferred_type,
    CASE WHEN is_number THEN CAST(text AS DOUBLE) END AS number_value,
    CASE WHEN NOT is_number AND NOT is_nested THEN text END AS text_value,
    CASE WHEN is_nested THEN text END AS nested_json
FROM (
    SELECT file_name, element_no, field_name, inferred_type, field.value ->> '$' AS text,
        regexp_full_match(text, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number,
        inferred_type IN ('array', 'struct') AS is_nested
    FROM {shared_sql.HISTORY_RECORDS}, json_each(record) AS field, ({HISTORY_SCHEMA_INFERENCE})
    WHERE field_name = field.key AND field.type <> 'NULL'
)"""
