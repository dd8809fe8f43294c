"""Resampled power series, training sets, baseline forecasts and load thresholds."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import step_start
from wattledger.operators.forecasts import backtest, baseline_forecasts
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.series import (
    device_scales,
    build_device_series,
    build_device_training_pairs,
    fill_gaps,
    build_fleet_series,
    build_fleet_training_pairs,
    scale_by_device,
)
from wattledger.operators.thresholds import (
    approximate_rolling_thresholds,
    compute_device_thresholds,
    compute_rolling_thresholds,
    get_threshold_time_range,
    fill_default_thresholds,
)
from wattledger.plans import example
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import ForecastSettings
from wattledger.sources.tables import read_lookback, read_power, read_table
from wattledger.sources.versioned import VersionedTable


def fleet_power_series(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Resample the fleet's full power history to a fixed interval and forward-fill gaps."""
    return _to_regular_series(
        build_fleet_series(read_power(spark, data_dir), settings.step_minutes),
        [],
        settings,
    )


def device_lookback_series(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Resample each device's power over the forecast lookback window and forward-fill gaps."""
    series = build_device_series(
        read_lookback(spark, data_dir, now, settings), settings.step_minutes
    )
    return _to_regular_series(series, ["device_id"], settings)


def fleet_training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build the fleet's min-max scaled training set, split chronologically, and save the scaling range."""
    pairs, scale = build_fleet_training_pairs(read_power(spark, data_dir), settings)
    scale_cols = [F.lit(watts).alias(name) for name, watts in scale._asdict().items()]
    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'series')}/fleet_scale"
    )
    table.replace(spark.range(1).coalesce(1).select(*scale_cols))
    return pairs


def device_training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Build a training set that is min-max scaled per device, and save each device's scaling range."""
    series = materialize(
        build_device_series(read_power(spark, data_dir), settings.step_minutes)
    )
    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'series')}/device_scales"
    )
    table.replace(device_scales(series))
    return build_device_training_pairs(scale_by_device(series), settings)


def device_baseline_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Compute one-step-ahead baseline forecasts for each known device, flagging those with insufficient data."""
    series = build_device_series(
        read_lookback(spark, data_dir, now, settings), settings.step_minutes
    )
    return baseline_forecasts(_read_device_ids(spark, data_dir), series, settings)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Backtest both baselines on each device's history and return error metrics to benchmark models against."""
    return backtest(
        build_device_series(read_power(spark, data_dir), settings.step_minutes),
        settings.window,
    )


def device_power_thresholds(
    spark: SparkSession, data_dir: str, *, now: datetime | str = example.NOW
) -> DataFrame:
    """Compute each device's low and high load thresholds from its last 30 days of power readings."""
    thresholds = compute_device_thresholds(
        read_power(spark, data_dir, get_threshold_time_range(now))
    )
    return fill_default_thresholds(
        _read_device_ids(spark, data_dir).join(thresholds, "device_id", "left")
    )


def rolling_power_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet's exact rolling 30-day load thresholds as of the end of each day."""
    return compute_rolling_thresholds(read_power(spark, data_dir))


def approx_power_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the fleet's rolling 30-day load thresholds from compact daily summaries."""
    return approximate_rolling_thresholds(read_power(spark, data_dir))


def _read_device_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        filter_known_devices(read_table(spark, data_dir, "telemetry_clean"))
        .select("device_id")
        .distinct()
    )


def _to_regular_series(
    series: DataFrame, keys: list[str], settings: ForecastSettings
) -> DataFrame:
    minute_start = step_start("step", settings.step_minutes).alias("minute_start")
    return fill_gaps(series).select(*keys, minute_start, "sample_count", "power_w")
