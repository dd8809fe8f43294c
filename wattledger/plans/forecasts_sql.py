"""DuckDB SQL reference queries for the forecast plans that do not require a model."""

import json

from wattledger.functions.energy import STRATEGY_BY_LOAD_LEVEL
from wattledger.plans.common_sql import (
    DEVICE_POWER_SAMPLES,
    FLEET_THRESHOLDS,
    LAST_30_DAYS_FILTER,
    PERCENTILES,
    STORED_LOAD_LEVEL,
    FLEET_THRESHOLD_COLUMNS,
    band,
    to_utc,
)


def latest_valid_outputs(device_filter: str) -> str:
    """Build a subquery for the latest non-null prediction per key among rows matching ``device_filter``."""
    return f"""(
    SELECT device_id, timestamp_to, model_version, output_id, predicted_power_w AS new_watts
    FROM forecast_outputs WHERE {device_filter} AND new_watts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY device_id, timestamp_to, model_version
                               ORDER BY produced_at DESC, output_id DESC) = 1)"""


UPSERTED_VALUES = f"""
    if(new_watts IS NULL, {to_utc("timestamp_from")}, {to_utc("timestamp_to")} - INTERVAL 1 MINUTE)
        AS timestamp_from,
    if(new_watts IS NULL, horizon_steps, 1) AS horizon_steps,
    coalesce(new_watts, predicted_power_w) AS predicted_power_w,
    coalesce(new_watts / 60000 * 0.502, predicted_co2_kg) AS predicted_co2_kg"""

FORECAST_UPSERT_JOB = f"""
SELECT {to_utc("timestamp_to")} AS timestamp_to, model_version, {UPSERTED_VALUES},
       if(new_watts IS NULL, {STORED_LOAD_LEVEL}, {band("new_watts")}) AS load_level,
       CASE WHEN new_watts IS NULL THEN 'kept' WHEN f.horizon_steps IS NULL THEN 'inserted'
            ELSE 'updated' END AS write_kind
FROM emission_forecast f
FULL JOIN (SELECT *, {FLEET_THRESHOLD_COLUMNS} FROM {latest_valid_outputs("device_id IS NULL")})
     USING (timestamp_to, model_version)
"""

_STRATEGY_JSON_CASES = " ".join(
    f"WHEN '{level}' THEN '{json.dumps({'load_level': level, **strategy})}'"
    for level, strategy in STRATEGY_BY_LOAD_LEVEL.items()
)

FORECAST_STRATEGIES = f"""
WITH thresholds AS (
    SELECT device_id, {PERCENTILES} FROM {DEVICE_POWER_SAMPLES} WHERE {LAST_30_DAYS_FILTER} GROUP BY device_id
    UNION ALL SELECT NULL, * FROM {FLEET_THRESHOLDS})
SELECT output_id, predicted_power_w / 60000 AS predicted_kwh, predicted_kwh * 0.502 AS predicted_co2_kg,
       p20, p80, {band("predicted_power_w")} AS load_level,
       CASE load_level {_STRATEGY_JSON_CASES} END AS recommended_strategy
FROM (SELECT output_id, predicted_power_w, coalesce(p20, 100) AS p20, coalesce(p80, 400) AS p80
      FROM forecast_outputs o LEFT JOIN thresholds t ON t.device_id IS NOT DISTINCT FROM o.device_id
      WHERE predicted_power_w IS NOT NULL)
"""
