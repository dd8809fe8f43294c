"""DuckDB reference queries for the forecast KPI plans."""

from wattledger.plans.common_sql import (
    DEVICE_POWER_SAMPLES,
    ERROR_METRICS,
    POWER_SAMPLES,
    STORED_LOAD_LEVEL,
    FLEET_THRESHOLD_COLUMNS,
    band,
    with_parsed_timestamp,
    to_utc,
)


def _forecast_pairs_sql(forecast_table: str, condition: str) -> str:
    return f"""(
    SELECT s.id, s.device_id, ts, minute_start, watts AS actual, predicted_power_w AS predicted,
           predicted_co2_kg AS stored_co2
    FROM {POWER_SAMPLES} s JOIN {forecast_table} f ON minute_start = {to_utc("timestamp_to")}
    WHERE model_version = 'lstm_v1' AND predicted IS NOT NULL AND {condition})"""


def _band_comparison_sql(pairs: str, partition_clause: str, group_keys: str) -> str:
    return f"""
SELECT {group_keys} {band("actual")} AS band, p20, p80, count(*) AS pair_count, {ERROR_METRICS},
       sum(coalesce(stored_co2, 0)) AS pred_co2_sum, sum(actual / 60000 * 0.502) AS actual_co2_sum
FROM (SELECT *, quantile_cont(actual, 0.2) OVER ({partition_clause}) AS p20,
             quantile_cont(actual, 0.8) OVER ({partition_clause}) AS p80 FROM {pairs})
GROUP BY ALL
"""


_EXACT_PAIRS = _forecast_pairs_sql(
    "emission_forecast",
    "ts = minute_start AND ts >= DATE '2025-03-01' AND ts < DATE '2025-04-09'",
)
_DEVICE_PAIRS = _forecast_pairs_sql("device_forecast", "s.device_id = f.device_id")
_KPI_AGGREGATES = f"""avg(actual) AS actual_power_w, avg(predicted) AS predicted_power_w,
    coalesce(sum(actual), 0) / 60000 AS actual_kwh, coalesce(sum(predicted), 0) / 60000 AS predicted_kwh,
    actual_kwh * 0.502 AS actual_co2_kg, coalesce(sum(stored_co2), 0) AS predicted_co2_kg, {ERROR_METRICS}"""
_POINT_ERRORS = """abs(predicted - actual) AS abs_err, abs_err * abs_err AS sq_err,
                   100 * abs_err / nullif(actual, 0) AS ape"""

KPI_RANGE_REPORT = f"""
WITH binned AS (
    SELECT *, date_trunc(granularity, ts) AS bin_start
    FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS granularity FROM {_EXACT_PAIRS})),
grid AS (
    SELECT granularity, unnest(generate_series(
               min(bin_start), max(bin_start), ('1 ' || granularity)::INTERVAL)) AS bin_start
    FROM binned GROUP BY granularity)
SELECT * RENAME (mae_w AS avg_mae_w, rmse_w AS avg_rmse_w, mape_pct AS avg_mape_w)
FROM (SELECT granularity, bin_start, {_KPI_AGGREGATES}
      FROM grid LEFT JOIN binned USING (granularity, bin_start) GROUP BY 1, 2)
"""

KPI_RANGE_PAIRS = f"""
SELECT id, ts AS timestamp_to, actual AS actual_power_w, predicted AS predicted_power_w,
       actual / 60000 AS actual_kwh, predicted / 60000 AS predicted_kwh,
       actual_kwh * 0.502 AS actual_co2_kg, stored_co2 AS predicted_co2_kg, {_POINT_ERRORS}
FROM {_EXACT_PAIRS}
"""

SEGMENT_COMPARISON = _band_comparison_sql(_EXACT_PAIRS, "", "")

DEVICE_SEGMENT_COMPARISON = _band_comparison_sql(
    _DEVICE_PAIRS, "PARTITION BY device_id", "device_id,"
)

KPI_LATEST = f"""
SELECT {to_utc("f.timestamp_to")} AS timestamp_to, model_version, predicted_power_w, predicted_co2_kg,
       predicted_power_w / 60000 AS predicted_kwh, system_power_watt AS actual_power_w,
       actual_power_w / 60000 AS actual_kwh, actual_kwh * 0.502 AS actual_co2_kg
FROM emission_forecast f LEFT JOIN {with_parsed_timestamp("telemetry_clean")} ON ts = {to_utc("f.timestamp_to")}
ORDER BY f.timestamp_to DESC, model_version DESC, id DESC LIMIT 1
"""

FORECAST_POINT_ERRORS = f"""
SELECT id, device_id, minute_start AS timestamp_to, ts = minute_start AS exact_match,
       actual AS actual_power_w, predicted AS predicted_power_w, {_POINT_ERRORS}
FROM {_forecast_pairs_sql("emission_forecast", "true")}
"""

DEVICE_KPI_HOURLY = f"""
SELECT device_id, date_trunc('hour', ts) AS hour_start, count(*) AS pair_count, {_KPI_AGGREGATES}
FROM {_DEVICE_PAIRS} GROUP BY 1, 2
"""

FORECAST_COVERAGE = f"""
SELECT device_id, minute_start::DATE AS event_date,
       count(measured + forecast) AS matched_minutes,
       count(measured) - matched_minutes AS actual_only_minutes,
       count(forecast) - matched_minutes AS forecast_only_minutes,
       100 * matched_minutes / nullif(count(measured), 0) AS coverage_pct
FROM (SELECT DISTINCT device_id, minute_start, 1 AS measured FROM {DEVICE_POWER_SAMPLES})
FULL JOIN (SELECT device_id, {to_utc("timestamp_to")} AS minute_start, 1 AS forecast FROM device_forecast
           WHERE model_version = 'lstm_v1' AND predicted_power_w IS NOT NULL)
     USING (device_id, minute_start)
GROUP BY 1, 2
"""

MODEL_VERSION_SCORES = f"""
SELECT model_version, minute_start::DATE AS event_date, count(*) AS scored_minutes,
       avg(predicted - actual) AS bias_w, {ERROR_METRICS}
FROM (SELECT minute_start, avg(watts) AS actual FROM {POWER_SAMPLES} GROUP BY 1)
JOIN (SELECT model_version, {to_utc("timestamp_to")} AS minute_start, predicted_power_w AS predicted
      FROM emission_forecast WHERE predicted IS NOT NULL) USING (minute_start)
GROUP BY 1, 2
"""

LOAD_LEVEL_AGREEMENT = f"""
SELECT model_version, if(level IN ('HIGH', 'MID', 'LOW'), level, 'UNKNOWN') AS advised_level,
       {band("watts")} AS actual_band, count(*) AS pair_count,
       count(*) / sum(count(*)) OVER (PARTITION BY model_version) AS share
FROM (SELECT *, {FLEET_THRESHOLD_COLUMNS} FROM {POWER_SAMPLES})
JOIN (SELECT device_id, {to_utc("timestamp_to")} AS minute_start, model_version, {STORED_LOAD_LEVEL} AS level
      FROM device_forecast) USING (device_id, minute_start)
GROUP BY 1, 2, 3
"""
