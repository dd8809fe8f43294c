"""DuckDB reference queries for the agent plans."""

from wattledger.plans.common_sql import (
    DECIMAL_PATTERN,
    with_quota_status,
    class_period,
    local,
    to_utc,
)

_RECORDS_CTES = rf"""
polls AS (
    SELECT DISTINCT * REPLACE ({to_utc("polled_at")} AS polled_at),
           lower(gpu_model) AS g, lower(cpu_model) AS c, coalesce(cpu_count, 4) AS cores,
           regexp_replace(gpu_power_draw, '^\s+|\s+$', '', 'g') AS answer
    FROM agent_polls),
rated AS (
    SELECT *, if(regexp_full_match(answer, {DECIMAL_PATTERN}), try_cast(answer AS DOUBLE), NULL) AS measured,
           CASE WHEN g LIKE '%mx250%' THEN [5, 25]
                WHEN g LIKE '%rtx%' THEN CASE WHEN g LIKE '%4090%' THEN [50, 450]
                                              WHEN g LIKE '%4080%' THEN [40, 320]
                                              WHEN g LIKE '%4070%' THEN [30, 200] ELSE [25, 250] END
                WHEN g LIKE '%gtx%' THEN [15, 180] ELSE [10, 75] END AS gpu,
           gpu[1] + coalesce(gpu_usage, 0) / 100 * (gpu[2] - gpu[1]) AS estimated,
           (CASE WHEN c LIKE '%intel%' THEN
                     CASE WHEN regexp_matches(c, 'i9|xeon') THEN [15, 2, 50, 5]
                          WHEN c LIKE '%i7%' THEN [12, 1.5, 35, 4]
                          WHEN c LIKE '%i5%' THEN [10, 1.2, 25, 3] ELSE [8, 1, 20, 2.5] END
                 WHEN c LIKE '%amd%' THEN
                     CASE WHEN regexp_matches(c, 'ryzen 9|threadripper') THEN [15, 1.8, 45, 4.5]
                          WHEN c LIKE '%ryzen 7%' THEN [12, 1.4, 30, 3.5]
                          WHEN c LIKE '%ryzen 5%' THEN [10, 1.2, 25, 3] ELSE [8, 1, 20, 2.5] END
                 ELSE [10, 1, 25, 3] END)::DOUBLE[] AS cpu
    FROM polls),
records AS (
    SELECT poll_id, device_id, polled_at, coalesce(user_id, 'default') AS user_id,
           strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_utc,
           {local("polled_at")}::DATE AS local_date,
           coalesce(gpu_model, 'Unknown') AS gpu_model, coalesce(gpu_usage, 0) AS gpu_usage_percent,
           coalesce(memory_used_bytes, 0) / 1048576 AS memory_used_mb,
           cpu[1] + cpu[2] * cores AS base_watt,
           base_watt + coalesce(cpu_percent, 0) / 100 * (cpu[3] + cpu[4] * cores) AS cpu_power_watt,
           coalesce(measured, estimated) AS gpu_power_watt,
           if(measured IS NULL, 'estimated', 'measured') AS power_source,
           (cpu_power_watt + gpu_power_watt + memory_used_mb / 1024 * 3.5 + 35) * 1.11
               AS system_power_watt,
           if(city <> '' AND country <> '', city || ', ' || country, 'Unknown') AS location
    FROM rated)"""

_COLLECTION_GATE_CTES = f"""
placed AS (
    SELECT *, lag(polled_at) OVER (PARTITION BY device_id, in_class ORDER BY polled_at, poll_id) AS since
    FROM (SELECT *, {class_period("polled_at")} > 0 AS in_class FROM records)),
gated AS (
    SELECT *, in_class OR EXISTS (
        SELECT 1 FROM input_events e
        WHERE e.device_id = p.device_id AND {to_utc("e.event_at")} <= p.polled_at
          AND (p.since IS NULL OR {to_utc("e.event_at")} > p.since)) AS collected
    FROM placed p)"""


def change_gate_cte(relation: str, id_column: str, time_column: str) -> str:
    """Build the recursive CTE ``walk``, which scans each device's rows in order and flags them as ``kept``."""
    readings = "[coalesce(cpu_power_watt, 0), coalesce(gpu_power_watt, 0), coalesce(memory_used_mb, 0)]"
    has_changed = " OR ".join(
        f"round(abs(n.readings[{i}] - w.held[{i}]), 6) > 5" for i in (1, 2, 3)
    )
    return f"""
numbered AS MATERIALIZED (
    SELECT device_id, {id_column}, {readings} AS readings,
           row_number() OVER (PARTITION BY device_id ORDER BY {time_column}, {id_column}) AS place
    FROM {relation}),
walk AS (
    SELECT device_id, place, {id_column}, true AS kept, NULL::BIGINT AS baseline_id,
           {id_column} AS held_id, readings AS held
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.device_id, n.place, n.{id_column}, {has_changed} AS moved, w.held_id,
           if(moved, n.{id_column}, w.held_id), if(moved, n.readings, w.held)
    FROM walk w JOIN numbered n ON n.device_id = w.device_id AND n.place = w.place + 1)"""


def _usage_pattern_sql(cpu_watts: str) -> str:
    score = f"round(0.4 * {cpu_watts} + 0.4 * coalesce(gpu_usage_percent, 0), 6)"
    return f"""CASE WHEN {score} < 20 THEN 'idle' WHEN {score} < 50 THEN 'normal'
                    WHEN {score} < 80 THEN 'intensive' ELSE 'peak' END"""


_BOTH_GATES_CTES = f"""{_RECORDS_CTES}, {_COLLECTION_GATE_CTES},
{change_gate_cte("gated WHERE collected", "poll_id", "polled_at")}"""

GPU_POWER_ESTIMATE = (
    f"WITH {_RECORDS_CTES} SELECT poll_id, power_source, gpu_power_watt FROM records"
)

CPU_POWER_ESTIMATE = (
    f"WITH {_RECORDS_CTES} SELECT poll_id, base_watt, cpu_power_watt FROM records"
)

GPU_ESTIMATE_ACCURACY = f"""
WITH {_RECORDS_CTES}
SELECT gpu_model, count(*) AS poll_count, avg(measured) AS mean_measured_w,
       avg(estimated) AS mean_estimated_w, avg(abs(estimated - measured)) AS mae_w,
       sqrt(avg((estimated - measured) ** 2)) AS rmse_w
FROM rated WHERE gpu_model IS NOT NULL AND gpu_usage IS NOT NULL AND measured IS NOT NULL
GROUP BY gpu_model
"""

POLL_RECORDS = f"""
WITH {_RECORDS_CTES}
SELECT poll_id, device_id, user_id, timestamp_utc, gpu_model, gpu_usage_percent, memory_used_mb,
       cpu_power_watt, gpu_power_watt, system_power_watt, location
FROM records
"""

DISK_RATES = """
SELECT poll_id, device_id, elapsed_seconds,
       if(bytes_read >= 0, bytes_read / 1048576 / nullif(elapsed_seconds, 0), NULL) AS disk_read_mb_s,
       if(written >= 0, written / 1048576 / nullif(elapsed_seconds, 0), NULL) AS disk_write_mb_s
FROM (SELECT *, (epoch_us(polled_at) - epoch_us(lag(polled_at) OVER w)) / 1e6 AS elapsed_seconds,
             disk_read_bytes - lag(disk_read_bytes) OVER w AS bytes_read,
             disk_write_bytes - lag(disk_write_bytes) OVER w AS written
      FROM (SELECT DISTINCT * FROM agent_polls)
      WINDOW w AS (PARTITION BY device_id ORDER BY polled_at, poll_id))
"""

COLLECTION_GATE = f"WITH {_RECORDS_CTES}, {_COLLECTION_GATE_CTES} SELECT poll_id, device_id, in_class, collected FROM gated"

CHANGE_GATE = f"""
WITH RECURSIVE {_RECORDS_CTES}, {change_gate_cte("records", "poll_id", "polled_at")}
SELECT poll_id, device_id, kept, baseline_id AS baseline_poll_id FROM walk
"""

GATE_SAVINGS = f"""
WITH RECURSIVE {_BOTH_GATES_CTES}
SELECT device_id, local_date, count(*) AS poll_count, count(*) FILTER (collected) AS collected_count,
       count(*) FILTER (kept) AS sent_count, sum(system_power_watt) / 60000 AS polled_kwh,
       sum(if(kept, system_power_watt, 0)) / 60000 AS sent_kwh
FROM gated LEFT JOIN walk USING (device_id, poll_id) GROUP BY device_id, local_date
"""

AGENT_COLLECTION_JOB = f"""
WITH RECURSIVE {_BOTH_GATES_CTES},
sent AS (
    SELECT * REPLACE (
        greatest(least(cpu_power_watt, 100), 0) AS cpu_power_watt,
        greatest(least(gpu_power_watt, 500), 0) AS gpu_power_watt,
        greatest(least(system_power_watt, 800),
                 least(cpu_power_watt, 125) + least(gpu_power_watt, 500) + 20) AS system_power_watt)
    FROM records WHERE poll_id IN (SELECT poll_id FROM walk WHERE kept)),
running AS (
    SELECT *, sum(system_power_watt / 60000) OVER (
        PARTITION BY device_id, user_id, local_date ORDER BY polled_at, poll_id) AS daily_usage_kwh
    FROM sent)
SELECT poll_id, device_id, user_id, timestamp_utc, cpu_power_watt, gpu_power_watt, system_power_watt,
       {_usage_pattern_sql("cpu_power_watt")} AS usage_pattern, daily_usage_kwh, alert_level
FROM {with_quota_status("running")}
"""

POWER_CORRECTIONS = """
WITH capped AS (
    SELECT id, cpu_power_watt AS cpu0, gpu_power_watt AS gpu0, system_power_watt AS system0,
           if(cpu0 > 125, 125, cpu0) AS cpu1, if(gpu0 > 500, 500, gpu0) AS gpu1,
           if(system0 > 800, 800, system0) AS system1,
           round(coalesce(cpu1, 0) + coalesce(gpu1, 0) + 20, 6) AS lowest
    FROM telemetry_raw)
SELECT id, if(cpu1 > 100, 100, if(cpu1 < 0, 0, cpu1)) AS cpu_power_watt,
       if(gpu1 < 0, 0, gpu1) AS gpu_power_watt,
       if(system1 < lowest, lowest, system1) AS system_power_watt,
       [step FOR step IN [
           if(cpu0 > 125, 'cpu_cap', NULL), if(gpu0 > 500, 'gpu_cap', NULL),
           if(system0 > 800, 'system_cap', NULL), if(system1 < lowest, 'system_floor', NULL),
           if(cpu1 NOT BETWEEN 0 AND 100, 'cpu_clamp', NULL), if(gpu1 < 0, 'gpu_clamp', NULL)
       ] IF step IS NOT NULL] AS corrections
FROM capped
"""

USAGE_PATTERN_PROFILE = f"""
SELECT device_id,
       {_usage_pattern_sql("greatest(least(coalesce(cpu_power_watt, 0), 100), 0)")} AS usage_pattern,
       count(*) AS sample_count, count(*) / sum(count(*)) OVER (PARTITION BY device_id) AS sample_share,
       avg(coalesce(system_power_watt, 0) / 1000) AS mean_power_kw,
       sum(coalesce(system_power_watt, 0) / 60000) AS energy_kwh
FROM telemetry_raw WHERE device_id IS NOT NULL GROUP BY 1, 2
"""
