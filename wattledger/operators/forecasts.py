"""Convert power predictions to forecast rows, and compute baselines for model evaluation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null, weighted_sum
from wattledger.functions.energy import (
    co2_kg,
    error_metrics,
    kwh,
    load_level,
    strategy_json,
)
from wattledger.functions.times import step_start
from wattledger.operators.series import build_lag_windows, get_latest_windows
from wattledger.settings import AccountingSettings, ForecastSettings

FLEET_FORECAST_KEY = ("timestamp_to", "model_version")
DEVICE_FORECAST_KEY = ("device_id", *FLEET_FORECAST_KEY)
OUTPUT_ORDER = ("produced_at", "output_id")

_MAPE_EPSILON = 2.0**-52


def with_recommendations(
    predictions: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Add energy, CO2, ``load_level`` and strategy to rows with ``predicted_power_w``, ``p20`` and ``p80``."""
    enriched = predictions.withColumns(
        {
            "predicted_kwh": kwh("predicted_power_w", accounting),
            "predicted_co2_kg": co2_kg("predicted_power_w", accounting),
            "load_level": load_level("predicted_power_w"),
        }
    )
    return enriched.withColumn("recommended_strategy", strategy_json("load_level"))


def to_forecast_rows(
    predictions: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Add the forecast table's recommendation columns and the one-step interval ending at ``timestamp_to``."""
    step = F.make_dt_interval(mins=F.lit(accounting.step_minutes))
    return with_recommendations(predictions, accounting).withColumns(
        {"timestamp_from": F.col("timestamp_to") - step, "horizon_steps": F.lit(1)}
    )


def get_latest_outputs(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently produced row for each key. A null ``produced_at`` counts as oldest."""
    values = F.struct(*(name for name in outputs.columns if name not in keys))
    latest = outputs.groupBy(*keys).agg(
        F.max_by(values, F.struct(*OUTPUT_ORDER)).alias("winner")
    )
    return latest.select(*keys, "winner.*")


def upsert_forecasts(
    stored: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored table with forecasts upserted. ``write_kind`` is ``inserted``, ``updated`` or ``kept``."""
    values = F.struct(*(name for name in stored.columns if name not in keys))
    joined = stored.select(*keys, values.alias("old")).join(
        forecasts.select(*keys, values.alias("new")), list(keys), "full"
    )
    write_kind = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    merged = joined.select(
        *keys, F.coalesce("new", "old").alias("row"), write_kind.alias("write_kind")
    )
    return merged.select("*", "row.*").select(*stored.columns, "write_kind")


def data_status() -> Column:
    """Return ``ok`` if a series' latest window is long enough to forecast from, else ``insufficient_data``."""
    return F.when(F.isnull("inputs"), "insufficient_data").otherwise("ok")


def baselines(window_size: int) -> dict[str, Column]:
    """Map each baseline's name to its prediction from the ``inputs`` array column."""
    return {
        "last_value": F.col("inputs")[window_size - 1],
        "window_mean": weighted_sum("inputs", [1] * window_size) / window_size,
    }


def baseline_forecasts(
    devices: DataFrame,
    lookback: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast power and CO2 per device with both baselines. ``status`` gives the reason for a missing forecast."""
    windows = devices.join(
        get_latest_windows(lookback, ["device_id"], settings.window),
        "device_id",
        "left",
    )
    predictions = baselines(settings.window)
    return windows.select(
        "device_id",
        fill_null("points", 0).alias("points"),
        F.when(F.isnull("points"), "no_data").otherwise(data_status()).alias("status"),
        F.when(F.isnotnull("inputs"), step_start("step", settings.step_minutes)).alias(
            "window_end"
        ),
        *(watts.alias(f"{name}_w") for name, watts in predictions.items()),
    ).withColumns(
        {f"{name}_co2_kg": co2_kg(f"{name}_w", settings) for name in predictions}
    )


def backtest(series: DataFrame, window_size: int) -> DataFrame:
    """Compute each baseline's error metrics over all measured steps of each device's series."""
    predictions = [
        F.struct(F.lit(name).alias("baseline"), watts.alias("predicted"))
        for name, watts in baselines(window_size).items()
    ]
    return (
        build_lag_windows(series, ["device_id"], window_size)
        .select("device_id", "target", F.inline(F.array(*predictions)))
        .groupBy("device_id", "baseline")
        .agg(
            F.count("*").alias("scored_minutes"), *error_metrics("predicted", "target")
        )
    )


def compute_holdout_metrics(predictions: DataFrame) -> DataFrame:
    """Return one row with the model's ``rmse_w`` and ``mape_pct``, and the RMSE of the last-value baseline."""
    actual = F.col("actual_power_w")
    error = F.col("predicted_power_w") - actual
    naive_error = F.col("last_power_w") - actual
    relative_error = F.abs(error) / F.greatest(F.abs(actual), F.lit(_MAPE_EPSILON))
    return predictions.agg(
        F.count("*").alias("validation_pairs"),
        F.sqrt(F.avg(error * error)).alias("rmse_w"),
        (100 * F.avg(relative_error)).alias("mape_pct"),
        F.sqrt(F.avg(naive_error * naive_error)).alias("last_value_rmse_w"),
    )
