"""DuckDB reference queries for the series and threshold plans."""

from wattledger.plans.common_sql import (
    DEVICE_POWER_SAMPLES,
    ERROR_METRICS,
    LAST_30_DAYS_FILTER,
    LOOKBACK_FILTER,
    PERCENTILES,
    POWER_SAMPLES,
)

_DISTINCT_DEVICES = (
    "(SELECT DISTINCT device_id FROM telemetry_clean WHERE device_id IS NOT NULL)"
)
_FLEET_AS_ONE_DEVICE = f"(SELECT * REPLACE ('fleet' AS device_id) FROM {POWER_SAMPLES})"


def _filled(samples: str) -> str:
    """Build the ``filled`` CTE: mean power per device and minute, with gaps forward-filled."""
    return f"""
means AS (
    SELECT device_id, minute_start, count(*) AS sample_count, avg(watts) AS power_w
    FROM {samples} GROUP BY 1, 2),
filled AS (
    SELECT g.*, if(m.minute_start = g.minute_start, sample_count, 0) AS sample_count, power_w
    FROM (SELECT device_id, min(minute_start) AS first_minute, max(minute_start) AS last_minute,
                 min(power_w) AS lowest, max(power_w) AS highest,
                 unnest(generate_series(first_minute, last_minute, INTERVAL 1 MINUTE)) AS minute_start
          FROM means GROUP BY device_id) g
    ASOF JOIN means m ON m.device_id = g.device_id AND m.minute_start <= g.minute_start)"""


def _lag_windows_cte(samples: str, target_filter: str, value_expr: str) -> str:
    """Build the ``windows`` CTE: each target minute with its 72 lagged values, skipping incomplete windows."""
    return f"""{_filled(samples)},
valued AS (SELECT *, {value_expr} AS v FROM filled),
windows AS (
    SELECT device_id, target_minute, list(v ORDER BY minute_start) AS inputs, target
    FROM (SELECT device_id, t.minute_start AS target_minute, v AS target,
                 t.minute_start - to_minutes(unnest(range(1, 73))) AS minute_start
          FROM valued t WHERE t.minute_start >= first_minute + INTERVAL 72 MINUTE AND {target_filter})
    JOIN valued USING (device_id, minute_start) GROUP BY device_id, target_minute, target)"""


_SCALED_POWER = (
    "if(highest - lowest < 1e-9, 0, (power_w - lowest) / (highest - lowest))"
)
_SPLIT_NAME = """if(row_number() OVER (PARTITION BY device_id ORDER BY target_minute)
               <= 4 * count(*) OVER (PARTITION BY device_id) // 5, 'train', 'validation') AS split_name"""

FLEET_POWER_SERIES = f"""
WITH {_filled(_FLEET_AS_ONE_DEVICE)} SELECT minute_start, sample_count, power_w FROM filled
"""

DEVICE_LOOKBACK_SERIES = f"""
WITH {_filled(f"{DEVICE_POWER_SAMPLES} WHERE {LOOKBACK_FILTER}")}
SELECT device_id, minute_start, sample_count, power_w FROM filled
"""

FLEET_TRAINING_SEQUENCES = f"""
WITH {_lag_windows_cte(_FLEET_AS_ONE_DEVICE, "t.minute_start < last_minute", _SCALED_POWER)}
SELECT target_minute, inputs, target, {_SPLIT_NAME} FROM windows
"""

DEVICE_TRAINING_SEQUENCES = f"""
WITH {_lag_windows_cte(DEVICE_POWER_SAMPLES, "sample_count > 0 AND t.minute_start < last_minute", _SCALED_POWER)}
SELECT *, {_SPLIT_NAME} FROM windows
"""

DEVICE_BASELINE_FORECAST = f"""
WITH {_filled(f"{DEVICE_POWER_SAMPLES} WHERE {LOOKBACK_FILTER}")}
SELECT device_id, count(minute_start) AS points,
       CASE WHEN points = 0 THEN 'no_data' WHEN points < 72 THEN 'insufficient_data'
            ELSE 'ok' END AS status,
       if(points >= 72, max(minute_start), NULL) AS window_end,
       if(points >= 72, arg_max(power_w, minute_start), NULL) AS last_value_w,
       if(points >= 72, avg(power_w) FILTER (minute_start > last_minute - INTERVAL 72 MINUTE), NULL)
           AS window_mean_w,
       last_value_w * 0.502 / 60000 AS last_value_co2_kg,
       window_mean_w * 0.502 / 60000 AS window_mean_co2_kg
FROM {_DISTINCT_DEVICES} LEFT JOIN filled USING (device_id) GROUP BY device_id
"""

FORECAST_BACKTEST = f"""
WITH {_lag_windows_cte(DEVICE_POWER_SAMPLES, "sample_count > 0", "power_w")}
SELECT device_id, baseline, count(*) AS scored_minutes, {ERROR_METRICS}
FROM (SELECT device_id, target AS actual, unnest(['last_value', 'window_mean']) AS baseline,
             unnest([inputs[72], list_avg(inputs)]) AS predicted FROM windows)
GROUP BY 1, 2
"""

DEVICE_POWER_THRESHOLDS = f"""
SELECT device_id, count(watts) AS sample_count, {PERCENTILES}
FROM {_DISTINCT_DEVICES} LEFT JOIN (SELECT * FROM {POWER_SAMPLES} WHERE {LAST_30_DAYS_FILTER}) USING (device_id)
GROUP BY device_id
"""

ROLLING_POWER_THRESHOLDS = f"""
WITH readings AS (SELECT ts::DATE AS event_date, watts FROM {POWER_SAMPLES})
SELECT threshold_date, count(watts) AS sample_count, {PERCENTILES}
FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
             AS threshold_date FROM readings)
LEFT JOIN readings ON event_date BETWEEN threshold_date - 29 AND threshold_date
GROUP BY threshold_date
"""
