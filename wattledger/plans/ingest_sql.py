"""DuckDB reference queries for the ingest plans."""

from wattledger.plans.common_sql import (
    NORMALIZED_MAC,
    AUTHENTICATED_REQUESTS,
    CLEAN_GPU_MODEL,
    DECIMAL_PATTERN,
    SAMPLE_COLUMNS,
    HAS_CREDENTIALS,
    parse_timestamp,
    with_parsed_timestamp,
    to_utc,
)
from wattledger.sources.schemas import MEASUREMENTS, PAYLOAD_FIELDS, SAMPLE_FIELDS

_JSON_BODIES = """(
    SELECT request_id, try_cast(body AS JSON) AS doc FROM ingest_requests
    WHERE json_type(doc) = 'OBJECT')"""

_VALIDATION_RULES = ", ".join(
    f"{{'field_name': '{name}', 'data_type': '{data_type}', 'required': {name in SAMPLE_FIELDS}}}"
    for name, data_type in (PAYLOAD_FIELDS | {"confidence_score": "double"}).items()
)

REQUEST_VALIDATION_ERRORS = f"""
WITH members AS (
    SELECT *, coalesce(json_type(doc, '$.' || field_name), 'NULL') AS kind,
           trim(json_extract_string(doc, '$.' || field_name), ' ') AS content,
           if(regexp_full_match(content, {DECIMAL_PATTERN}), try_cast(content AS DOUBLE), NULL) AS number,
           CASE field_name WHEN 'gpu_usage_percent' THEN 100 WHEN 'gpu_power_watt' THEN 1000
                WHEN 'cpu_power_watt' THEN 1000 WHEN 'system_power_watt' THEN 1500
                WHEN 'memory_used_mb' THEN 128000 WHEN 'confidence_score' THEN 1 END AS most
    FROM (SELECT *, unnest([{_VALIDATION_RULES}], recursive := true) FROM {_JSON_BODIES}))
SELECT request_id, field_name,
       CASE WHEN kind = 'NULL' THEN if(required, 'missing', NULL)
            WHEN data_type = 'string' THEN if(kind = 'VARCHAR', NULL, 'type')
            WHEN number IS NULL THEN 'type'
            WHEN data_type <> 'double' AND number <> floor(number) THEN 'type'
            WHEN data_type = 'int' AND try_cast(number AS INT) IS NULL THEN 'type'
            WHEN data_type = 'bigint' AND try_cast(content AS BIGINT) IS NULL THEN 'type'
            WHEN most IS NOT NULL AND number NOT BETWEEN 0 AND most THEN 'range' END AS error_kind
FROM members WHERE error_kind IS NOT NULL
UNION ALL
SELECT request_id, 'body', 'malformed' FROM ingest_requests ANTI JOIN {_JSON_BODIES} USING (request_id)
"""

_TYPED_FIELDS = ", ".join(
    f"try_cast(json_extract_string(doc, '$.{name}') AS {data_type}) AS {name}"
    for name, data_type in PAYLOAD_FIELDS.items()
)

VALID_REQUESTS = f"""(
    SELECT request_id, auth_method, {_TYPED_FIELDS}
    FROM {_JSON_BODIES} JOIN {AUTHENTICATED_REQUESTS} USING (request_id)
    WHERE request_id NOT IN (SELECT request_id FROM ({REQUEST_VALIDATION_ERRORS})))"""

REQUEST_AUTHENTICATION = f"""
SELECT request_id, auth_method, if({HAS_CREDENTIALS}, {NORMALIZED_MAC}, 'legacy-' || client_ip) AS sender,
       {HAS_CREDENTIALS} AND auth_method <> 'rejected' AS accepted_strict
FROM {AUTHENTICATED_REQUESTS}
"""

INGEST_JOB = f"""
SELECT r.request_id,
       CASE WHEN r.auth_method = 'rejected' THEN 'unauthorized'
            WHEN v.request_id IS NULL THEN 'invalid' ELSE 'stored' END AS outcome,
       r.auth_method, device_id, timestamp_utc, system_power_watt, total_memory,
       gpu_model AS raw_gpu_model, {CLEAN_GPU_MODEL} AS clean_gpu_model,
       ({parse_timestamp("timestamp_utc")})::DATE AS event_date
FROM {AUTHENTICATED_REQUESTS} r
LEFT JOIN {VALID_REQUESTS} v ON v.request_id = r.request_id AND v.auth_method <> 'rejected'
"""


def _coerce_field_sql(name: str) -> str:
    trimmed = (
        rf"regexp_replace(json_extract_string(doc, '$.{name}'), '^\s+|\s+$', '', 'g')"
    )
    return rf"""CASE
        WHEN json_type(doc, '$.{name}') = 'BOOLEAN' THEN ({trimmed} = 'true')::DOUBLE
        WHEN regexp_full_match({trimmed}, '(?i)[+-]?(nan|inf|infinity)') THEN {trimmed}::DOUBLE
        WHEN regexp_matches({trimmed}, '(^|\D)_|_(\D|$)') THEN 0
        WHEN regexp_full_match(replace({trimmed}, '_', ''), {DECIMAL_PATTERN})
        THEN replace({trimmed}, '_', '')::DOUBLE ELSE 0 END AS {name}"""


REQUEST_VALUE_COERCION = f"""
SELECT request_id, {CLEAN_GPU_MODEL} AS gpu_model, {", ".join(map(_coerce_field_sql, MEASUREMENTS))}
FROM (SELECT *, if(json_type(doc, '$.gpu_model') = 'VARCHAR',
                   json_extract_string(doc, '$.gpu_model'), NULL) AS gpu_model
      FROM {_JSON_BODIES})
"""

CLEAN_BACKFILL_JOB = f"""
SELECT * REPLACE ({CLEAN_GPU_MODEL} AS gpu_model,
                  {", ".join(f"coalesce({name}, 0) AS {name}" for name in MEASUREMENTS)})
FROM (SELECT id AS raw_id, {SAMPLE_COLUMNS}, false AS is_anomaly, NULL::VARCHAR AS anomaly_reason
      FROM telemetry_raw r
      WHERE NOT EXISTS (SELECT 1 FROM telemetry_clean c
                        WHERE c.device_id IS NOT DISTINCT FROM r.device_id
                          AND c.timestamp_utc = r.timestamp_utc))
"""

TELEMETRY_STORE_JOB = f"""
SELECT ts::DATE AS event_date, count(*) AS row_count, count(DISTINCT device_id) AS device_count,
       min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER ({to_utc("created_at")}::DATE > ts::DATE) AS late_rows
FROM {with_parsed_timestamp("telemetry_raw")} GROUP BY 1
"""

BACKUP_EXPORT_JOB = f"""
SELECT request_id, timestamp_utc AS "timestamp", cpu_power_watt AS cpu, gpu_power_watt AS gpu,
       memory_used_mb AS memory, disk_read_mb_s AS disk_read, disk_write_mb_s AS disk_write,
       gpu_usage_percent AS gpu_usage, gpu_model, system_power_watt AS system_power,
       device_id, user_id, agent_version, os_type, os_version, location
FROM {VALID_REQUESTS} WHERE auth_method = 'rejected'
"""
