"""Forecaster training, next-step prediction and forecast persistence.

Jobs that need a model load the latest one from ``model_dir``, or train one first if no directory is given.
If there is too little history to train, they fall back to a last-value baseline, which is recorded in
the stored model version.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.energy import parse_load_level
from wattledger.functions.times import floor_instant, to_instant
from wattledger.jobs.forecasts import upsert_device_forecasts, upsert_fleet_forecasts
from wattledger.jobs.training import (
    load_or_train_forecaster,
    report_forecast_metrics,
    train_device_forecaster,
    train_fleet_forecaster,
)
from wattledger.models.boosting import BoostingOptions
from wattledger.models.forecaster import (
    DEVICE_MODEL,
    FLEET_MODEL,
    Forecaster,
    fit_boosted,
    fit_linear,
    fit_lstm_forecaster,
)
from wattledger.models.lstm import LstmTrainingOptions
from wattledger.operators.forecasts import (
    FLEET_FORECAST_KEY,
    to_forecast_rows,
    data_status,
    get_latest_outputs,
    upsert_forecasts,
    with_recommendations,
)
from wattledger.operators.series import (
    build_device_series,
    build_fleet_series,
    build_fleet_training_pairs,
    get_latest_windows,
)
from wattledger.operators.thresholds import (
    compute_device_thresholds,
    compute_fleet_thresholds,
    get_threshold_time_range,
    fill_default_thresholds,
    with_own_thresholds,
)
from wattledger.plans import example
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import AccountingSettings, ForecastSettings
from wattledger.sources.tables import read_lookback, read_power, read_table
from wattledger.sources.versioned import VersionedTable

_OUTCOME = (
    "p20",
    "p80",
    "status",
    "predicted_power_w",
    "predicted_co2_kg",
    "load_level",
)


def forecaster_train_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train and save the fleet's next-step autoregressive model, and return holdout predictions and metrics."""
    return _train_and_evaluate(
        read_power(spark, data_dir), model_dir, now, settings, fit_linear
    )


def boosted_forecaster_train_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
    options: BoostingOptions = BoostingOptions(),
) -> DataFrame:
    """Train and save a gradient-boosted tree fleet model, and return holdout predictions and metrics."""
    fit_fn = partial(fit_boosted, options=options)
    return _train_and_evaluate(
        read_power(spark, data_dir), model_dir, now, settings, fit_fn
    )


def recurrent_forecaster_training(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
    options: LstmTrainingOptions = LstmTrainingOptions(),
) -> DataFrame:
    """Train an LSTM fleet model, save the weights from the best epoch, and return per-epoch losses."""
    training_pairs, scale = build_fleet_training_pairs(
        read_power(spark, data_dir), settings
    )
    model, history = fit_lstm_forecaster(training_pairs, scale, settings, options)
    model.save(
        spark,
        model_dir or new_scratch_dir(spark, "models"),
        FLEET_MODEL,
        to_instant(now).date(),
    )
    best_epoch = min(history, key=lambda epoch: epoch.validation_loss)
    losses = spark.createDataFrame(
        pa.Table.from_pylist([epoch._asdict() for epoch in history])
    )
    return losses.withColumns(
        {
            "validation_rmse_w": F.sqrt("validation_loss")
            * (scale.max_w - scale.min_w),
            "is_best": F.col("epoch") == best_epoch.epoch,
        }
    )


def device_forecaster_holdout(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Train and save one next-step model shared by all devices, and return per-device holdout predictions.

    The holdout RMSE and MAPE are logged and saved alongside the model.
    """
    model_dir = model_dir or new_scratch_dir(spark, "models")
    today = to_instant(now).date()
    holdout = materialize(
        train_device_forecaster(read_power(spark, data_dir), model_dir, today, settings)
    )
    report_forecast_metrics(holdout, model_dir, DEVICE_MODEL, today)
    return holdout


def forecast_next_step_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast fleet power for the next step and upsert it with its CO2 and recommended strategy.

    If the lookback window has insufficient data, ``status`` reports it and no forecast is written.
    """
    model = load_or_train_forecaster(
        spark, data_dir, model_dir, FLEET_MODEL, to_instant(now).date(), settings
    )
    series = build_fleet_series(
        read_lookback(spark, data_dir, now, settings), settings.step_minutes
    )
    thresholds = compute_fleet_thresholds(
        read_power(spark, data_dir, get_threshold_time_range(now))
    )
    windows = get_latest_windows(series, [], settings.window).withColumns(
        thresholds.columns()
    )
    forecast = _predict_next_step(windows, model, now, settings)
    output_dir = output_dir or new_scratch_dir(spark, "forecasts")
    upsert_fleet_forecasts(forecast.where("status = 'ok'"), data_dir, output_dir)
    return forecast.select(
        "timestamp_to", "timestamp_from", "points", "last_power_w", *_OUTCOME
    )


def device_forecast_next_step(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast and upsert the next step for each device with enough data in the lookback window."""
    model = load_or_train_forecaster(
        spark, data_dir, model_dir, DEVICE_MODEL, to_instant(now).date(), settings
    )
    series = build_device_series(
        read_lookback(spark, data_dir, now, settings), settings.step_minutes
    )
    thresholds = compute_device_thresholds(
        read_power(spark, data_dir, get_threshold_time_range(now))
    )
    windows = get_latest_windows(series, ["device_id"], settings.window).join(
        thresholds, "device_id", "left"
    )
    forecasts = _predict_next_step(
        fill_default_thresholds(windows), model, now, settings
    )
    output_dir = output_dir or new_scratch_dir(spark, "forecasts")
    upsert_device_forecasts(
        forecasts.where("status = 'ok'"), to_instant(now), data_dir, output_dir
    )
    return forecasts.select("device_id", "timestamp_to", "points", *_OUTCOME)


def forecast_upsert_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    now: datetime | str = example.NOW,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Upsert new fleet predictions into the forecast table, keyed by target timestamp and model version."""
    outputs = read_table(spark, data_dir, "forecast_outputs")
    valid_outputs = outputs.where(
        F.isnull("device_id") & F.isnotnull("predicted_power_w")
    )
    thresholds = compute_fleet_thresholds(
        read_power(spark, data_dir, get_threshold_time_range(now))
    )
    latest_outputs = get_latest_outputs(valid_outputs, FLEET_FORECAST_KEY).withColumns(
        thresholds.columns()
    )

    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'forecasts')}/emission_forecast"
    )
    existing = read_table(
        spark, output_dir if table.exists() else data_dir, "emission_forecast"
    )
    merged = materialize(
        upsert_forecasts(
            existing, to_forecast_rows(latest_outputs, accounting), FLEET_FORECAST_KEY
        )
    )
    table.replace(merged.drop("write_kind"))
    return merged.select(
        *FLEET_FORECAST_KEY,
        "timestamp_from",
        "horizon_steps",
        "predicted_power_w",
        "predicted_co2_kg",
        parse_load_level("recommended_strategy").alias("load_level"),
        "write_kind",
    )


def forecast_strategies(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | str = example.NOW,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Derive energy, CO2 and a recommended strategy for each new prediction, using device or fleet thresholds."""
    recent_samples = read_power(spark, data_dir, get_threshold_time_range(now))
    outputs = read_table(spark, data_dir, "forecast_outputs").where(
        F.isnotnull("predicted_power_w")
    )
    return with_recommendations(
        with_own_thresholds(outputs, recent_samples), accounting
    ).select(
        "output_id",
        "predicted_kwh",
        "predicted_co2_kg",
        "p20",
        "p80",
        "load_level",
        "recommended_strategy",
    )


def _train_and_evaluate(
    samples: DataFrame,
    model_dir: str | None,
    now: datetime | str,
    settings: ForecastSettings,
    fit_fn: Callable,
) -> DataFrame:
    model_dir = model_dir or new_scratch_dir(samples.sparkSession, "models")
    today = to_instant(now).date()
    holdout = materialize(
        train_fleet_forecaster(samples, model_dir, today, settings, fit_fn)
    )
    metrics = report_forecast_metrics(holdout, model_dir, FLEET_MODEL, today)
    return holdout.withColumns(
        {name: F.lit(metrics[name]) for name in ("rmse_w", "mape_pct")}
    )


def _predict_next_step(
    windows: DataFrame,
    model: Forecaster,
    now: datetime | str,
    settings: ForecastSettings,
) -> DataFrame:
    step_end = floor_instant(now, settings.step_minutes) + timedelta(
        minutes=settings.step_minutes
    )
    metadata_columns = {
        "timestamp_to": F.lit(step_end),
        "model_version": F.lit(model.version(settings)),
        "status": data_status(),
    }
    return materialize(
        to_forecast_rows(
            model.with_predictions(windows.withColumns(metadata_columns)), settings
        ).drop("inputs")
    )
