"""DuckDB SQL reference queries for the energy and emissions plans."""

from wattledger.plans.common_sql import (
    DEVICE_POWER_SAMPLES,
    POWER_SAMPLES,
    with_quota_status,
    class_period,
    local,
    device_id_to_mac,
    with_parsed_timestamp,
    to_utc,
    explode_periods,
)

SAMPLE_USAGE = f"""(
    SELECT id, device_id, ts, coalesce(user_id, 'default') AS user_id,
           {local("ts")}::DATE AS local_date, coalesce(system_power_watt, 0) / 60000 AS kwh
    FROM {with_parsed_timestamp("telemetry_raw")})"""

_RUNNING_USAGE = with_quota_status(f"""(
    SELECT *, sum(kwh) OVER (PARTITION BY user_id, local_date ORDER BY ts, id) AS daily_usage_kwh
    FROM {SAMPLE_USAGE})""")

ALERT_MESSAGE = """if(alert_level = 'normal', '',
    printf('Daily energy quota %s: %d%% used', alert_level, floor(round(daily_percentage, 7))::BIGINT))"""

QUOTA_RUNNING_USAGE = f"""
SELECT id, user_id, local_date, daily_usage_kwh, daily_remaining_kwh, daily_percentage, alert_level,
       {ALERT_MESSAGE} AS alert_message
FROM {_RUNNING_USAGE}
"""

QUOTA_ALERTS = f"""
SELECT user_id, local_date, alert_level, id, device_id, ts AS alerted_at, daily_usage_kwh,
       count(*) OVER at_level AS samples_at_level
FROM {_RUNNING_USAGE} WHERE alert_level <> 'normal'
WINDOW at_level AS (PARTITION BY user_id, local_date, alert_level)
QUALIFY row_number() OVER (at_level ORDER BY ts, id) = 1
"""

SAMPLE_EMISSIONS = f"""
SELECT id, device_id, ts, cpu_power_watt * 0.502 / 60000 AS cpu_co2_kg,
       gpu_power_watt * 0.502 / 60000 AS gpu_co2_kg, system_power_watt * 0.502 / 60000 AS system_co2_kg,
       system_co2_kg AS total_co2_kg,
       sum(coalesce(total_co2_kg, 0)) OVER (PARTITION BY device_id, ts::DATE ORDER BY ts, id)
           AS daily_cumulative_co2_kg,
       sum(coalesce(total_co2_kg, 0)) OVER (PARTITION BY device_id, year(ts), month(ts) ORDER BY ts, id)
           AS monthly_cumulative_co2_kg
FROM {with_parsed_timestamp("telemetry_clean")} WHERE device_id IS NOT NULL
"""

PERIOD_EMISSIONS = f"""
SELECT device_id, period_type, period_start, period_end, sum(watts) / 60000 AS total_energy_kwh,
       avg(watts) AS average_power_watt, max(watts) AS peak_power_watt, 0.502::DOUBLE AS co2_per_kwh,
       total_energy_kwh * 0.502 AS total_co2_kg,
       total_co2_kg / count(DISTINCT ts::DATE) AS daily_average_co2_kg,
       100 * sum(coalesce(cpu_power_watt, 0)) / nullif(sum(watts), 0) AS cpu_contribution_percent,
       100 * sum(coalesce(gpu_power_watt, 0)) / nullif(sum(watts), 0) AS gpu_contribution_percent
FROM {explode_periods(DEVICE_POWER_SAMPLES)} GROUP BY 1, 2, 3, 4
"""

PERIOD_EMISSIONS_REFRESH = f"""
SELECT device_id, period_type, period_start, count(*) AS sample_count,
       sum(watts) / 60000 AS total_energy_kwh, total_energy_kwh * 0.502 AS total_co2_kg,
       avg(watts) AS average_power_watt, max(watts) AS peak_power_watt,
       CASE WHEN bool_and(is_old) THEN 'kept' WHEN bool_or(is_old) THEN 'updated'
            ELSE 'inserted' END AS write_kind
FROM (SELECT *, {to_utc("created_at")} < TIMESTAMP '2025-03-26' AS is_old FROM {explode_periods(DEVICE_POWER_SAMPLES)})
GROUP BY 1, 2, 3
"""

OWNER_MONTHLY_EMISSIONS = f"""
SELECT month_start, coalesce(user_name, '(unregistered)') AS owner_name,
       count(DISTINCT device_id) AS device_count, sum(watts) / 60000 AS energy_kwh,
       energy_kwh * 0.502 AS co2_kg,
       rank() OVER (PARTITION BY month_start ORDER BY round(sum(watts), 3) DESC)::INT AS emission_rank
FROM (SELECT *, date_trunc('month', ts)::DATE AS month_start,
             {device_id_to_mac("[40, 32, 24, 16, 8, 0]")} AS mac_address FROM {POWER_SAMPLES})
LEFT JOIN device_registry USING (mac_address) GROUP BY 1, 2
"""

CLASS_PERIOD_ENERGY = f"""
SELECT coalesce(location, 'Unknown') AS location, {local("ts")}::DATE AS local_date,
       {class_period("ts")} AS period_no, count(*) AS sample_count,
       count(DISTINCT device_id) AS device_count, avg(watts) AS average_power_watt,
       sum(watts) / 60000 AS energy_kwh, energy_kwh * 0.502 AS co2_kg
FROM {POWER_SAMPLES} GROUP BY 1, 2, 3
"""

DEVICE_SESSION_ENERGY = f"""
WITH readings AS (SELECT device_id, ts, max(watts) AS watts FROM {DEVICE_POWER_SAMPLES} GROUP BY 1, 2),
neighbours AS (
    SELECT *, coalesce(ts - lag(ts) OVER d > INTERVAL 30 MINUTE, true) AS begins,
           epoch_us(lead(ts) OVER d) - epoch_us(ts) AS pause
    FROM readings WINDOW d AS (PARTITION BY device_id ORDER BY ts)),
numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY device_id ORDER BY ts) AS number FROM neighbours)
SELECT device_id, min(ts) AS session_start, max(ts) + INTERVAL 60 SECOND AS session_end,
       count(*) AS reading_count, sum(watts * if(pause <= 1.8e9, pause / 1e6, 60)) / 3.6e6 AS energy_kwh,
       energy_kwh * 0.502 AS co2_kg, sum(watts) / 60000 AS nominal_kwh
FROM numbered GROUP BY device_id, number
"""
