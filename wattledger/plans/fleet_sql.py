"""DuckDB SQL reference queries for the fleet plans."""

from wattledger.plans.common_sql import (
    FINGERPRINT,
    parse_timestamp,
    local,
    risk,
    fingerprint_similarity,
    to_utc,
)

_NEWEST_FIRST = "ORDER BY timestamp_utc DESC, id DESC"
_DEVICE_RANK = f"row_number() OVER (PARTITION BY device_id {_NEWEST_FIRST})::INT"
_FLEET_RANK = f"row_number() OVER ({_NEWEST_FIRST})::INT"
_ACTIVE = "(SELECT count(*) FROM device_registry WHERE is_active)"
_PRINTED = f"(SELECT *, {FINGERPRINT} AS fingerprint FROM telemetry_raw WHERE device_id IS NOT NULL)"


def ratings(order_by: str) -> str:
    """Build the CTEs for ``rated``, which recursively score each device's samples in ``order_by`` order.

    The recursion state holds the five most recent samples processed so far.
    """
    return f"""
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY {order_by}, id) AS place,
           {_DEVICE_RANK} AS recency_rank
    FROM {_PRINTED}),
walk AS (
    SELECT DISTINCT device_id, 0::BIGINT AS place, NULL::DOUBLE AS score,
           []::STRUCT(age INT, trusted VARCHAR)[] AS history
    FROM numbered
    UNION ALL
    SELECT device_id, place, {fingerprint_similarity("fingerprint", "baseline")} AS agreement,
           list_sort(list_append(history, struct_pack(
               age := recency_rank, trusted := if(agreement <= 0.7, NULL, fingerprint))))[:5]
    FROM (SELECT n.device_id, n.place, fingerprint, recency_rank, history,
                 [seen.trusted FOR seen IN history IF seen.trusted IS NOT NULL][-1] AS baseline
          FROM walk w JOIN numbered n ON n.device_id = w.device_id AND n.place = w.place + 1)),
rated AS (
    SELECT *, if(score IS NULL, 'new_device', 'verified') AS status,
           coalesce(score, 1) AS similarity_score, {risk("similarity_score")} AS risk_level
    FROM numbered JOIN walk USING (device_id, place))"""


def _format_local_time(text: str) -> str:
    return f"coalesce(strftime({local(parse_timestamp(text))}, '%Y-%m-%d %H:%M:%S'), nullif({text}, ''))"


_RATED = f"WITH RECURSIVE {ratings('timestamp_utc')}"

FINGERPRINT_RISK = f"""{_RATED}
SELECT id, device_id, fingerprint, status, similarity_score, risk_level FROM rated
"""

RATED_HISTORY_JOB = f"""
WITH first_load AS (
    WITH telemetry_raw AS (FROM main.telemetry_raw WHERE {to_utc("created_at")} < TIMESTAMP '2025-03-26')
    FROM ({FINGERPRINT_RISK}))
SELECT id, r.device_id, timestamp_utc, r.fingerprint, r.status, r.similarity_score, r.risk_level,
       f.risk_level AS previous_risk_level,
       CASE WHEN f.status IS NULL THEN 'inserted'
            WHEN f.status = r.status AND f.similarity_score = r.similarity_score THEN 'kept'
            ELSE 'updated' END AS write_kind
FROM ({FINGERPRINT_RISK}) r JOIN telemetry_raw USING (id) LEFT JOIN first_load f USING (id)
"""

FINGERPRINT_CHANGES = f"""
SELECT id, device_id, timestamp_utc, fingerprint, previous_fingerprint,
       [['agent_version', 'gpu_model', 'os_type', 'os_version'][k]
        FOR k IN [1, 2, 3, 4] IF fields[k] <> previous_fields[k]] AS changed_fields,
       {fingerprint_similarity("fingerprint", "previous_fingerprint")} AS similarity_score,
       {risk("similarity_score")} AS risk_level
FROM (SELECT *, [coalesce(v, 'unknown') FOR v IN [agent_version, gpu_model, os_type, os_version]] AS fields,
             lag(fingerprint) OVER w AS previous_fingerprint, lag(fields) OVER w AS previous_fields
      FROM {_PRINTED} WINDOW w AS (PARTITION BY device_id ORDER BY timestamp_utc, id))
WHERE fingerprint <> previous_fingerprint
"""

DEVICE_FINGERPRINTS = f"""{_RATED}
SELECT device_id, fingerprint, count(*) AS sample_count,
       min({parse_timestamp("timestamp_utc")}) AS first_seen, max({parse_timestamp("timestamp_utc")}) AS last_seen,
       first(cpu_model ORDER BY recency_rank) AS cpu_model,
       first(cpu_count ORDER BY recency_rank) AS cpu_count,
       first(total_memory ORDER BY recency_rank) AS total_memory,
       bool_or(risk_level = 'high') AS is_suspicious
FROM rated GROUP BY device_id, fingerprint
"""

DEVICE_RECENT_RECORDS = f"""{_RATED}
SELECT device_id, recency_rank, id, {_format_local_time("timestamp_utc")} AS local_time, cpu_power_watt,
       gpu_power_watt, system_power_watt, fingerprint, risk_level, similarity_score
FROM rated WHERE recency_rank <= 10
"""

DEVICE_FINGERPRINT_HISTORY = f"""
SELECT device_id,
       to_json(list(struct_pack(recency_rank, local_time, fingerprint, risk_level, similarity_score)
                    ORDER BY recency_rank))::VARCHAR AS fingerprint_history
FROM ({DEVICE_RECENT_RECORDS}) GROUP BY device_id
"""

DEVICE_PAGE_JOB = f"""{_RATED},
shown AS (SELECT *, {_format_local_time("timestamp_utc")} AS "timestamp" FROM rated WHERE recency_rank <= 10),
lists AS (
    SELECT device_id, last("timestamp" ORDER BY recency_rank) AS first_seen,
           list(struct_pack("timestamp", fingerprint, risk_level, similarity_score)
                ORDER BY recency_rank) AS fingerprint_history,
           list(struct_pack("timestamp", cpu_power := cpu_power_watt, gpu_power := gpu_power_watt,
                            system_power := system_power_watt, risk_level := risk_level,
                            similarity_score := similarity_score) ORDER BY recency_rank) AS recent_records
    FROM shown GROUP BY device_id)
SELECT device_id, user_id, gpu_model, os_type, os_version, agent_version, location, first_seen,
       "timestamp" AS last_seen, place AS total_records, fingerprint_history, recent_records
FROM shown JOIN lists USING (device_id) WHERE recency_rank = 1
"""

HIGH_RISK_LATEST = f"""{_RATED}
SELECT {_FLEET_RANK} AS recency_rank, id, device_id, user_id, timestamp_utc, gpu_model, fingerprint,
       similarity_score
FROM rated WHERE risk_level = 'high' {_NEWEST_FIRST} LIMIT 20
"""

FLEET_DASHBOARD = f"""{_RATED}
SELECT count(*) AS total_records, count(DISTINCT device_id) AS unique_devices,
       count(*) FILTER (timestamp_utc LIKE '2025-04-08%') AS records_today,
       count(*) FILTER (risk_level = 'low') AS low_risk,
       count(*) FILTER (risk_level = 'medium') AS medium_risk,
       count(*) FILTER (risk_level = 'high') AS high_risk, {_ACTIVE} AS whitelisted_devices
FROM telemetry_raw LEFT JOIN (SELECT id, risk_level FROM rated) USING (id)
"""

DAILY_INGEST_METRICS = rf"""{_RATED},
both_tables AS (
    SELECT timestamp_utc, true AS is_raw, risk_level
    FROM telemetry_raw LEFT JOIN (SELECT id, risk_level FROM rated) USING (id)
    UNION ALL SELECT timestamp_utc, false, NULL FROM telemetry_clean)
SELECT try_cast(regexp_extract(timestamp_utc, '^\d{{4}}-\d\d-\d\d') AS DATE) AS metric_date,
       count(*) FILTER (is_raw) AS raw_count, count(*) FILTER (NOT is_raw) AS cleaned_count,
       if(raw_count = 0, 0, 100 * cleaned_count / raw_count) AS success_rate_pct,
       if(raw_count = 0, '0%', printf('%.1f%%', round(success_rate_pct, 1))) AS success_rate,
       count(*) FILTER (risk_level = 'high') AS high_risk,
       count(*) FILTER (risk_level = 'medium') AS medium_risk,
       high_risk + medium_risk AS total_anomalies, {_ACTIVE} AS active_devices
FROM both_tables WHERE metric_date IS NOT NULL GROUP BY 1
"""

DEVICE_LATEST_STATE = f"""{_RATED}
SELECT device_id, timestamp_utc AS last_seen, user_id, gpu_model, os_type, risk_level, similarity_score
FROM rated WHERE recency_rank = 1
"""

RECENTLY_ACTIVE_DEVICES = f"""
SELECT device_id, recency_rank, timestamp_utc AS last_seen, user_id, gpu_model, os_type, os_version,
       agent_version, location, cpu_power_watt, gpu_power_watt, system_power_watt
FROM (SELECT *, {_FLEET_RANK} AS recency_rank, {_DEVICE_RANK} AS of_device FROM telemetry_raw)
WHERE recency_rank <= 200 AND of_device = 1 AND device_id IS NOT NULL
"""

DEVICE_DETAILS = f"""
SELECT device_id, total_records, user_id, gpu_model, os_type, os_version, agent_version, location,
       {_format_local_time("timestamp_utc")} AS last_seen, {_format_local_time("tenth")} AS first_seen_recent,
       {_format_local_time("earliest")} AS first_seen
FROM (SELECT *, count(*) OVER d AS total_records, min(timestamp_utc) OVER d AS earliest,
             min(timestamp_utc) FILTER (recency_rank <= 10) OVER d AS tenth
      FROM (SELECT *, {_DEVICE_RANK} AS recency_rank FROM telemetry_raw WHERE device_id IS NOT NULL)
      WINDOW d AS (PARTITION BY device_id))
WHERE recency_rank = 1
"""

LATEST_CLEAN_SAMPLES = f"""
SELECT {_FLEET_RANK} AS recency_rank, * REPLACE ({to_utc("created_at")} AS created_at)
FROM telemetry_clean {_NEWEST_FIRST} LIMIT 10
"""

DEVICE_PAGE_LOOKUP = (
    f"SELECT device_id, true AS found, * EXCLUDE (device_id) FROM ({DEVICE_PAGE_JOB})"
)
