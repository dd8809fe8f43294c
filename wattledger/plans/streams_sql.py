"""DuckDB SQL batch queries that compute the final output tables of the streaming jobs."""

from wattledger.plans.agent_sql import change_gate_cte
from wattledger.plans.common_sql import (
    NORMALIZED_MAC,
    CLEAN_GPU_MODEL,
    DEVICE_POWER_SAMPLES,
    SAMPLE_COLUMNS,
    HAS_CREDENTIALS,
    with_quota_status,
    class_period,
    local,
    with_parsed_timestamp,
    to_utc,
)
from wattledger.plans.emissions_sql import ALERT_MESSAGE, SAMPLE_USAGE
from wattledger.plans.fleet_sql import ratings
from wattledger.plans.forecasts_sql import UPSERTED_VALUES, latest_valid_outputs
from wattledger.plans.ingest_sql import VALID_REQUESTS
from wattledger.plans.registry_sql import CALL_REPLAY_CTES

STREAM_INGEST_JOB = f"""
SELECT request_id, auth_method, {SAMPLE_COLUMNS}, false AS is_anomaly, NULL::VARCHAR AS anomaly_reason
FROM (SELECT * REPLACE ({CLEAN_GPU_MODEL} AS gpu_model) FROM {VALID_REQUESTS}) WHERE auth_method <> 'rejected'
"""

STREAM_WHITELIST_JOB = f"""
WITH RECURSIVE {CALL_REPLAY_CTES},
posts AS (SELECT request_id, {NORMALIZED_MAC} AS mac_address, received_at FROM ingest_requests WHERE {HAS_CREDENTIALS}),
placed AS (
    SELECT p.*, count(n.place) AS place
    FROM posts p LEFT JOIN numbered n ON n.mac_address = p.mac_address AND requested_at <= received_at
    GROUP BY ALL),
contacts AS (
    SELECT mac_address, max(received_at) AS latest, count(*) AS in_all,
           count(*) FILTER (placed.request_id IN (SELECT request_id FROM ({STREAM_INGEST_JOB}))) AS accepted
    FROM placed JOIN walk USING (mac_address, place) WHERE is_active GROUP BY mac_address)
SELECT mac_address, entry.device_name AS device_name, entry.user_name AS user_name, is_active,
       {to_utc("greatest(walk.last_seen, latest)")} AS last_seen, coalesce(accepted, 0) AS stored_contacts,
       coalesce(in_all - accepted, 0) AS refused_contacts
FROM walk LEFT JOIN contacts USING (mac_address) WHERE entry IS NOT NULL
QUALIFY place = max(place) OVER (PARTITION BY mac_address)
"""

STREAM_CLASS_GATE = f"""
SELECT *, {local("polled_at")}::DATE AS local_date, {class_period("polled_at")} AS period_no
FROM (SELECT DISTINCT poll_id, device_id, {to_utc("polled_at")} AS polled_at FROM agent_polls)
WHERE period_no > 0
"""

STREAM_CHANGE_GATE = f"""
WITH RECURSIVE {change_gate_cte("telemetry_raw WHERE device_id IS NOT NULL", "id", "created_at")}
SELECT id, device_id,
       place - lag(place, 1, 0) OVER (PARTITION BY device_id ORDER BY place) - 1 AS skipped_before
FROM walk WHERE kept
"""

STREAM_FINGERPRINT_RISK = f"""
WITH RECURSIVE {ratings("created_at")}
SELECT id, device_id, fingerprint, status, similarity_score, risk_level FROM rated
"""

_DAILY_USAGE = f"""(
    SELECT user_id, local_date, count(*) AS sample_count, sum(kwh) AS daily_usage_kwh
    FROM {SAMPLE_USAGE} GROUP BY 1, 2)"""

STREAM_QUOTA_DAILY = f"""
SELECT user_id, local_date, sample_count, daily_usage_kwh, daily_remaining_kwh, daily_percentage,
       alert_level
FROM {with_quota_status(_DAILY_USAGE)}
"""

_USAGE_ON_ARRIVAL = f"""(
    SELECT c.*, created_at,
           sum(kwh) OVER (PARTITION BY c.user_id, local_date ORDER BY created_at, id) AS daily_usage_kwh
    FROM {SAMPLE_USAGE} c JOIN telemetry_raw USING (id))"""

STREAM_QUOTA_ALERT_JOB = f"""
SELECT id, user_id, local_date, daily_usage_kwh, daily_remaining_kwh, daily_percentage, alert_level,
       {ALERT_MESSAGE} AS alert_message,
       alert_level <> 'normal'
           AND row_number() OVER (PARTITION BY user_id, local_date, alert_level ORDER BY created_at, id) = 1 AS notified
FROM {with_quota_status(_USAGE_ON_ARRIVAL)}
"""

STREAM_MINUTE_CLOSE_JOB = f"""
WITH arrived AS (
    SELECT *, least(ts, {to_utc("created_at")}) AS reached, minute_start + INTERVAL 11 MINUTE AS closes_at
    FROM {DEVICE_POWER_SAMPLES}),
judged AS (
    SELECT *, max(reached) OVER () >= closes_at AS is_closed,
           coalesce(max(reached) OVER earlier >= closes_at, false) AS is_late
    FROM arrived WINDOW earlier AS (ORDER BY created_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT device_id, minute_start, is_closed, count(*) FILTER (NOT is_late) AS timely_count,
       avg(watts) FILTER (NOT is_late) AS timely_mean_w, count(*) FILTER (is_late) AS late_count,
       avg(watts) AS mean_power_w, max(watts) AS peak_power_w
FROM judged GROUP BY 1, 2, 3
"""

STREAM_MINUTE_POWER = f"""
SELECT device_id, minute_start, count(*) AS sample_count, avg(watts) AS mean_power_w,
       max(watts) AS peak_power_w
FROM {DEVICE_POWER_SAMPLES} GROUP BY 1, 2
"""

STREAM_SAMPLE_DEDUP = f"""
SELECT id, device_id, timestamp_utc, system_power_watt, {to_utc("created_at")} AS created_at
FROM telemetry_raw WHERE id NOT IN (
    SELECT id FROM {with_parsed_timestamp("telemetry_raw")} WHERE device_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_utc ORDER BY created_at, id) > 1)
"""

STREAM_DEVICE_LATEST = f"""
SELECT device_id, count(*) OVER d AS sample_count, min(ts) OVER d AS first_seen, ts AS last_seen,
       user_id, location, agent_version, system_power_watt
FROM {with_parsed_timestamp("telemetry_raw")} WHERE device_id IS NOT NULL
WINDOW d AS (PARTITION BY device_id) QUALIFY row_number() OVER (d ORDER BY ts DESC, id DESC) = 1
"""

STREAM_DEVICE_FORECAST_UPSERT = f"""
SELECT device_id, {to_utc("timestamp_to")} AS timestamp_to, model_version, output_id, {UPSERTED_VALUES}
FROM device_forecast
FULL JOIN {latest_valid_outputs("device_id IS NOT NULL")} USING (device_id, timestamp_to, model_version)
"""

STREAM_FORECAST_ERRORS = f"""
SELECT id, model_version, f.device_id, minute_start AS timestamp_to, predicted_power_w,
       watts AS actual_power_w, abs(predicted_power_w - watts) AS abs_err,
       100 * abs_err / nullif(watts, 0) AS ape
FROM {DEVICE_POWER_SAMPLES} s JOIN device_forecast f
     ON f.device_id = s.device_id AND {to_utc("f.timestamp_to")} = minute_start
WHERE predicted_power_w IS NOT NULL
"""
