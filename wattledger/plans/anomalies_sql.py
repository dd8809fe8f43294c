"""DuckDB reference query for the anomaly report."""

from wattledger.plans.common_sql import with_parsed_timestamp

ANOMALY_DAILY_REPORT = f"""
WITH numbered AS (
    SELECT device_id, ts::DATE AS event_date, system_power_watt, is_anomaly IS TRUE AS flagged,
           row_number() OVER (PARTITION BY device_id, event_date ORDER BY ts, id) AS place
    FROM {with_parsed_timestamp("telemetry_clean")} WHERE device_id IS NOT NULL),
runs AS (
    SELECT *, place - max(if(flagged, 0, place)) OVER (PARTITION BY device_id, event_date ORDER BY place)
           AS run_length
    FROM numbered)
SELECT device_id, event_date, count(*) AS sample_count, count(*) FILTER (flagged) AS anomaly_count,
       anomaly_count / sample_count AS anomaly_rate, count(*) FILTER (run_length = 1) AS episodes,
       max(run_length) AS longest_episode,
       coalesce(sum(system_power_watt) FILTER (flagged), 0) / 60000 AS anomaly_kwh
FROM runs GROUP BY 1, 2
"""
