"""Tests for the trained forecasters: holdout accuracy, model persistence, and the jobs that use them."""

import json
import math
from bisect import bisect_right
from collections import defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    read_rows,
    reference_parse_instant,
    collect_rows,
    sample,
    write_tables,
)
from wattledger.jobs.training import load_or_train_forecaster
from wattledger.models import lstm
from wattledger.models.boosting import BoostingOptions
from wattledger.models.forecaster import DEVICE_MODEL, FLEET_MODEL, Forecaster
from wattledger.models.store import NoTrainingData, load_latest_model
from wattledger.operators.series import (
    build_device_series,
    fill_gaps,
    build_fleet_series,
    build_fleet_training_pairs,
    build_lag_windows,
)
from wattledger.plans import forecasts, kpi, streams
from wattledger.settings import ForecastSettings
from wattledger.sources.tables import read_power, read_table
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.feed import StreamInput

SHORT_WINDOW_SETTINGS = ForecastSettings(window=12, lookback_minutes=30)
MINUTE = timedelta(minutes=1)


def wave(minutes):
    return 200 + 80 * math.sin(minutes / 3)


@pytest.fixture(scope="module")
def wave_dir(tmp_path_factory):
    """Write tables for one device with sinusoidal power up to now and one new device with a single sample."""
    rows = [sample(minutes, minutes, wave(minutes)) for minutes in range(-1500, 481)]
    rows += [
        sample(5000, 480, wave(480), device_id="new"),
        sample(5001, 480, None),
        sample(5002, 0, timestamp_utc="?"),
    ]
    base_forecast = {
        "timestamp_from": at(480),
        "timestamp_to": at(481),
        "horizon_steps": 9,
        "predicted_power_w": -1.0,
    }
    stored_forecasts = [
        base_forecast | {"model_version": version} for version in ("lstm_v1", "other")
    ]
    return write_tables(
        tmp_path_factory.mktemp("wave"),
        telemetry_clean=rows,
        emission_forecast=stored_forecasts,
        device_forecast=[row | {"device_id": "1"} for row in stored_forecasts],
    )


def rmse(rows, column):
    return math.sqrt(fmean((row[column] - row["actual_power_w"]) ** 2 for row in rows))


def test_fleet_model_fits_sine_wave_and_predicts_identically_after_reload(
    spark, wave_dir, tmp_path
):
    holdout_df = forecasts.forecaster_train_job(
        spark, wave_dir, model_dir=str(tmp_path)
    )
    rows = collect_rows(holdout_df)
    assert len(rows) == math.ceil((1981 - 73) / 5)
    assert rows[0]["rmse_w"] == pytest.approx(rmse(rows, "predicted_power_w"))
    relative_errors = (
        abs(row["predicted_power_w"] / row["actual_power_w"] - 1) for row in rows
    )
    assert rows[0]["mape_pct"] == pytest.approx(100 * fmean(relative_errors))
    assert rows[0]["rmse_w"] < 0.01 * rmse(rows, "last_power_w")

    loaded_model = Forecaster.load(
        spark, str(tmp_path), FLEET_MODEL, ForecastSettings()
    )
    pairs_df, _ = build_fleet_training_pairs(read_power(spark, wave_dir))
    assert_same_rows(
        loaded_model.validate(pairs_df), holdout_df.drop("rmse_w", "mape_pct")
    )
    with pytest.raises(ValueError, match="reads 72 steps"):
        Forecaster.load(spark, str(tmp_path), FLEET_MODEL, SHORT_WINDOW_SETTINGS)


@pytest.mark.parametrize(
    ("plan", "model"),
    [
        (forecasts.forecaster_train_job, "fleet"),
        (forecasts.device_forecaster_holdout, "device"),
    ],
)
def test_models_beat_last_value_baseline_on_example_fleet(
    spark, medium_dir, tmp_path, plan, model
):
    rows = collect_rows(plan(spark, medium_dir, model_dir=str(tmp_path)))
    assert rmse(rows, "predicted_power_w") < rmse(rows, "last_power_w")
    scores = load_latest_model(
        spark, str(tmp_path), f"{model}_forecaster_scores"
    ).first()
    assert scores.rmse_w == pytest.approx(rmse(rows, "predicted_power_w"))


def test_predictions_are_not_clipped_and_weights_must_be_finite(spark):
    constant_df = spark.sql("SELECT array(50D, 50D) AS inputs")
    assert (
        constant_df.select(
            Forecaster("linear", [0.0, 0.0, 1e6], 0.0, 1.0, 2, 1).predict()
        ).first()[0]
        == 1e6
    )
    with pytest.raises(ValueError, match="finite"):
        Forecaster("linear", [math.nan, 1.0, 0.0], 0.0, 1.0, 2, 1)


def test_predictions_stay_near_input_range_on_example_fleet(spark, medium_dir):
    samples_df = read_power(spark, medium_dir)
    settings = ForecastSettings()
    for model_name, series_df, keys, min_fraction in (
        (FLEET_MODEL, fill_gaps(build_fleet_series(samples_df)), [], 0.99),
        (DEVICE_MODEL, build_device_series(samples_df), ["device_id"], 0.95),
    ):
        prediction = load_or_train_forecaster(
            spark, medium_dir, None, model_name, at(0).date(), settings
        ).predict()
        in_range = prediction.between(
            F.array_min("inputs") - 150, F.array_max("inputs") + 150
        )
        assert (
            build_lag_windows(series_df, keys, settings.window)
            .agg(F.avg(in_range.cast("int")))
            .first()[0]
            >= min_fraction
        )


def test_last_value_fallback_is_stored_under_separate_model_version(spark, tmp_path):
    lake_dir = write_tables(
        tmp_path, telemetry_clean=[sample(1, 409, 50.0), sample(2, 480, 60.0)]
    )
    forecasts.forecast_next_step_job(spark, lake_dir, output_dir=lake_dir)
    stored_df = read_table(spark, lake_dir, "emission_forecast").select(
        "model_version", "predicted_power_w"
    )
    assert stored_df.collect() == [("lstm_v1+last_value", 60)]


def test_constant_series_yields_constant_forecast(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, telemetry_clean=[sample(1, 0, 55.5), sample(2, 200, 55.5)]
    )
    assert {
        row["predicted_power_w"]
        for row in collect_rows(forecasts.forecaster_train_job(spark, data_dir))
    } == {55.5}


def test_next_step_job_upserts_forecast_by_model_version(spark, wave_dir, tmp_path):
    (row,) = collect_rows(
        forecasts.forecast_next_step_job(
            spark, wave_dir, output_dir=str(tmp_path), now=at(480.7)
        )
    )
    assert (row["timestamp_from"], row["timestamp_to"], row["points"]) == (
        at(480),
        at(481),
        720,
    )
    assert row["predicted_power_w"] == pytest.approx(wave(481), abs=0.5)
    assert row["predicted_co2_kg"] == pytest.approx(
        row["predicted_power_w"] / 60000 * 0.502
    )

    updated_row, other_row = collect_rows(
        read_table(spark, str(tmp_path), "emission_forecast"), "model_version"
    )
    assert (updated_row["horizon_steps"], updated_row["predicted_power_w"]) == (
        1,
        row["predicted_power_w"],
    )
    assert (
        json.loads(updated_row["recommended_strategy"])["load_level"]
        == row["load_level"]
        == "MID"
    )
    assert other_row["predicted_power_w"] == -1


def test_insufficient_data_fails_training_and_writes_no_output(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", telemetry_clean=[sample(1, 410, 50.0), sample(2, 480, 60.0)]
    )
    with pytest.raises(NoTrainingData):
        forecasts.forecaster_train_job(spark, data_dir)
    (row,) = forecasts.forecast_next_step_job(
        spark, data_dir, output_dir=str(tmp_path / "out")
    ).collect()
    assert row[2:] == (71, 60, 52, 58, "insufficient_data", None, None, None)
    assert not (tmp_path / "out").exists()


def test_forecast_jobs_handle_empty_input(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    (row,) = forecasts.forecast_next_step_job(spark, data_dir).collect()
    assert row[2:7] == (0, None, 100, 400, "insufficient_data")
    assert forecasts.device_forecast_next_step(spark, data_dir).count() == 0
    assert (
        streams.stream_forecast_job(spark, data_dir, feed=StreamInput(waves=1)).count()
        == 0
    )


def test_single_holdout_pair_falls_back_to_last_value(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[sample(1, 0, 50.0), sample(2, 80, 70.0), sample(3, 81)],
    )
    assert [
        row[2:]
        for row in forecasts.device_forecaster_holdout(spark, data_dir).collect()
    ] == [(70, 50, 50)]


def test_device_with_insufficient_data_does_not_block_other_devices(
    spark, wave_dir, tmp_path
):
    result_df = forecasts.device_forecast_next_step(
        spark, wave_dir, output_dir=str(tmp_path)
    )
    known_device, new_device = collect_rows(result_df, "device_id")
    assert known_device["predicted_power_w"] == pytest.approx(wave(481), abs=0.5)
    assert known_device["predicted_co2_kg"] == pytest.approx(
        known_device["predicted_power_w"] / 60000 * 0.502
    )
    assert [known_device["p20"], known_device["p80"]] == pytest.approx(
        np.quantile(list(map(wave, range(-1500, 481))), [0.2, 0.8])
    )
    assert (new_device["p20"], new_device["p80"], new_device["predicted_co2_kg"]) == (
        wave(480),
        wave(480),
        None,
    )
    assert (new_device["points"], new_device["status"], new_device["load_level"]) == (
        1,
        "insufficient_data",
        None,
    )
    stored_rows = collect_rows(
        read_table(spark, str(tmp_path), "device_forecast"), "model_version"
    )
    assert [row["predicted_power_w"] for row in stored_rows] == [
        known_device["predicted_power_w"],
        -1,
    ]


def reference_windows(data_dir, settings):
    readings = sorted(
        (timestamp, row["system_power_watt"])
        for row in read_rows(data_dir, "telemetry_clean")
        if (timestamp := reference_parse_instant(row["timestamp_utc"]))
        and row["system_power_watt"] is not None
    )
    timestamps = [timestamp for timestamp, _ in readings]
    now = timestamps[0].replace(second=0, microsecond=0)
    while now <= timestamps[-1]:
        watts_by_minute, values = defaultdict(list), []
        start, stop = (
            bisect_right(timestamps, bound)
            for bound in (now - settings.lookback_minutes * MINUTE, now)
        )
        for timestamp, watts in readings[start:stop]:
            watts_by_minute[int(timestamp.timestamp()) // 60].append(watts)
        for minute in range(
            min(watts_by_minute, default=0), max(watts_by_minute, default=-1) + 1
        ):
            values.append(
                fmean(watts_by_minute[minute])
                if minute in watts_by_minute
                else values[-1]
            )
        now += MINUTE
        if len(values) >= settings.window:
            yield now, values[-settings.window :]


def write_late_sparse_data(data_dir):
    """Write late-arriving rows and a final batch that extends the history from far beyond the lookback window."""
    rows = [sample(n, n / 2, 100.0 + n % 7, created_at=at(0)) for n in range(0, 60, 3)]
    rows += [
        sample(100, -10.5, 300.0, created_at=at(1)),
        sample(101, 3000.5, created_at=at(2)),
    ]
    return write_tables(data_dir, telemetry_clean=rows)


@pytest.mark.parametrize("sparse", [False, True])
def test_stream_output_matches_reference_forecast_for_every_minute(
    spark, odd_dir, tmp_path, sparse
):
    data_dir, settings = (
        (write_late_sparse_data(tmp_path / "in"), SHORT_WINDOW_SETTINGS)
        if sparse
        else (odd_dir, ForecastSettings())
    )
    coefficients = np.random.default_rng(0).dirichlet(np.ones(settings.window))
    model = Forecaster("linear", [*coefficients, 0.0], 0.0, 1.0, settings.window, 1)
    model.save(spark, str(tmp_path), FLEET_MODEL, at(0).date())
    result_df = streams.stream_forecast_job(
        spark, data_dir, model_dir=str(tmp_path), settings=settings
    )
    expected = [
        {
            "timestamp_to": minute,
            "last_power_w": values[-1],
            "window_mean_w": fmean(values),
            "predicted_power_w": float(coefficients @ values),
            "predicted_co2_kg": float(coefficients @ values) / 60000 * 0.502,
        }
        for minute, values in reference_windows(data_dir, settings)
    ]
    assert expected
    assert_same_rows(result_df.drop("load_level"), expected)


def test_stream_is_exactly_once_after_crash_between_table_writes(spark, tmp_path):
    data_dir = write_late_sparse_data(tmp_path / "in")
    dir_kwargs = dict.fromkeys(("output_dir", "model_dir"), str(tmp_path))
    Forecaster.repeating_last_value(SHORT_WINDOW_SETTINGS).save(
        spark, str(tmp_path), FLEET_MODEL, at(0).date()
    )
    with fail_after_call(VersionedTable, "upsert", 4), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        streams.stream_forecast_job(
            spark, data_dir, settings=SHORT_WINDOW_SETTINGS, **dir_kwargs
        )
    result_df = streams.stream_forecast_job(
        spark, data_dir, settings=SHORT_WINDOW_SETTINGS, **dir_kwargs
    )
    windows = reference_windows(data_dir, SHORT_WINDOW_SETTINGS)
    expected = [
        {"timestamp_to": minute, "window_mean_w": fmean(values)}
        for minute, values in windows
    ]
    assert_same_rows(result_df.select("timestamp_to", "window_mean_w"), expected)


def make_naive_model_options(spark, model_dir):
    weights = [0.0] * (SHORT_WINDOW_SETTINGS.window - 1) + [1.0, 0.0]
    Forecaster("linear", weights, 0.0, 1.0, SHORT_WINDOW_SETTINGS.window, 1).save(
        spark, str(model_dir), FLEET_MODEL, at(0).date()
    )
    return {
        "model_dir": str(model_dir),
        "settings": SHORT_WINDOW_SETTINGS,
        "feed": StreamInput(waves=1),
    }


def test_clock_skew_does_not_shift_stream_load_thresholds(spark, tmp_path):
    watts = [100.0 + 7 * n % 50 for n in range(60)]
    rows = [sample(n, n, value) for n, value in enumerate(watts)]
    rows += [sample(100, 80_000, 1.0, created_at=at(59)), sample(101, -80_000, 1500.0)]
    data_dir = write_tables(tmp_path, telemetry_clean=rows)
    forecast_rows = collect_rows(
        streams.stream_forecast_job(
            spark, data_dir, **make_naive_model_options(spark, tmp_path)
        )
    )
    p20, p80 = np.quantile([*watts, 1.0], [0.2, 0.8]).round(6)
    for row in forecast_rows:
        predicted = row["predicted_power_w"]
        assert row["load_level"] == (
            "HIGH" if predicted >= p80 else "LOW" if predicted <= p20 else "MID"
        )
    assert {row["load_level"] for row in forecast_rows} == {"HIGH", "MID", "LOW"}


def test_kpi_reports_include_stream_forecasts_after_resume(spark, tmp_path):
    existing_values = [
        (at(2), "lstm_v1", None),
        (at(3), "lstm_v1", 93.0),
        (at(12), "lstm_v1", 0.0),
        (at(12), "x", 5.0),
    ]
    stored_forecasts = [
        dict(zip(("timestamp_to", "model_version", "predicted_power_w"), row))
        for row in existing_values
    ]
    options = make_naive_model_options(spark, tmp_path)
    for minutes in (12, 14):
        rows = [sample(n, n, 100.0 + n) for n in range(minutes)]
        lake_dir = write_tables(
            tmp_path, telemetry_clean=rows, emission_forecast=stored_forecasts
        )
        result_df = streams.stream_forecast_kpi_job(
            spark, lake_dir, output_dir=lake_dir, **options
        )
    report_df = result_df.orderBy("timestamp_to").select(
        "write_kind", "predicted_power_w", "pair_count", "avg_mae_w"
    )
    assert report_df.collect() == [
        ("kept", None, 0, None),
        ("kept", 93, 1, 10),
        ("updated", 111, 1, 1),
        ("inserted", 112, 1, 1),
        ("inserted", 113, 0, None),
    ]
    (latest,) = collect_rows(kpi.kpi_latest(spark, lake_dir))
    assert (latest["timestamp_to"], latest["predicted_power_w"]) == (at(14), 113)
    assert (
        kpi.kpi_latest(spark, lake_dir, model_version="x").first().predicted_power_w
        == 5
    )


def test_lstm_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm.initialize_weights(3, rng).astype(float)
    network = lstm.LstmNetwork(weights)
    inputs = rng.random((5, 6))
    targets = rng.random(5)
    gradient = network.loss_and_gradient(inputs, targets)[1]
    for index, perturbation in enumerate(1e-6 * np.eye(len(weights))):
        loss_plus, _ = lstm.LstmNetwork(weights + perturbation).loss_and_gradient(
            inputs, targets
        )
        loss_minus, _ = lstm.LstmNetwork(weights - perturbation).loss_and_gradient(
            inputs, targets
        )
        assert gradient[index] == pytest.approx(
            (loss_plus - loss_minus) / 2e-6, abs=1e-7
        )


def test_lstm_fits_sine_wave_and_saves_best_epoch(spark, wave_dir, tmp_path):
    options = lstm.LstmTrainingOptions(
        units=8, batch_size=8, max_epochs=8, learning_rate=0.02
    )
    job_kwargs = {"model_dir": str(tmp_path), "settings": SHORT_WINDOW_SETTINGS}
    epochs = collect_rows(
        forecasts.recurrent_forecaster_training(
            spark, wave_dir, options=options, **job_kwargs
        )
    )
    (best_epoch,) = (epoch for epoch in epochs if epoch["is_best"])

    pairs_df, _ = build_fleet_training_pairs(
        read_power(spark, wave_dir), SHORT_WINDOW_SETTINGS
    )
    holdout_rows = collect_rows(
        Forecaster.load(
            spark, str(tmp_path), FLEET_MODEL, SHORT_WINDOW_SETTINGS
        ).validate(pairs_df)
    )
    assert rmse(holdout_rows, "predicted_power_w") == pytest.approx(
        best_epoch["validation_rmse_w"], rel=1e-3
    )
    assert best_epoch["validation_rmse_w"] < 0.5 * rmse(holdout_rows, "last_power_w")
    forecast = forecasts.forecast_next_step_job(spark, wave_dir, **job_kwargs).first()
    assert forecast.predicted_power_w == pytest.approx(wave(481), abs=15)


def test_lstm_training_stops_early_without_improvement(spark, wave_dir):
    options = lstm.LstmTrainingOptions(units=2, learning_rate=0.0)
    assert (
        forecasts.recurrent_forecaster_training(
            spark, wave_dir, settings=SHORT_WINDOW_SETTINGS, options=options
        ).count()
        == 4
    )


def test_boosted_trees_stop_early_and_reload_for_forecast_job(
    spark, medium_dir, tmp_path
):
    model_dir = str(tmp_path)
    settings = ForecastSettings()
    options = BoostingOptions()
    rows = collect_rows(
        forecasts.boosted_forecaster_train_job(spark, medium_dir, model_dir=model_dir)
    )
    assert rows[0]["rmse_w"] == pytest.approx(rmse(rows, "predicted_power_w"))
    assert rmse(rows, "predicted_power_w") < rmse(rows, "last_power_w")

    loaded_model = Forecaster.load(spark, model_dir, FLEET_MODEL, settings)
    assert loaded_model.trees.stages[-1].getNumTrees < options.max_trees
    rescored_df = loaded_model.validate(
        build_fleet_training_pairs(read_power(spark, medium_dir), settings)[0]
    )
    assert_same_rows(
        rescored_df, [{name: row[name] for name in rescored_df.columns} for row in rows]
    )

    (forecast,) = collect_rows(
        forecasts.forecast_next_step_job(spark, medium_dir, model_dir=model_dir)
    )
    assert (
        forecast["status"] == "ok"
        and 0 < abs(forecast["predicted_power_w"] - forecast["last_power_w"]) < 150
    )
    assert loaded_model.with_predictions(
        spark.sql("SELECT CAST(NULL AS array<double>) AS inputs")
    ).first() == (None, None)


def test_boosted_trees_do_not_train_on_holdout_pairs(spark, tmp_path):
    # Power is constant in the training period and alternates every minute afterwards.
    samples = [sample(n, n, 100.0 + 50 * (n > 170 and n % 2)) for n in range(200)]
    data_dir = write_tables(tmp_path, telemetry_clean=samples)
    options = BoostingOptions(least_leaf_pairs=1)
    holdout_df = forecasts.boosted_forecaster_train_job(
        spark, data_dir, settings=ForecastSettings(window=4), options=options
    )
    assert all(
        row["predicted_power_w"] == pytest.approx(row["last_power_w"])
        for row in collect_rows(holdout_df)
    )
    with pytest.raises(NoTrainingData):
        forecasts.boosted_forecaster_train_job(
            spark, write_tables(tmp_path, telemetry_clean=samples[:10])
        )


def test_boosting_adds_trees_while_error_improves(spark, tmp_path):
    # Power cycles through four levels, which no single split can fit.
    cyclic_samples = [
        sample(n, n, [100.0, 400.0, 150.0, 300.0][n % 4]) for n in range(200)
    ]
    # Spark fits each tree to twice the residual, so a learning rate of 0.5 is a full step.
    settings = ForecastSettings(window=2)
    options = BoostingOptions(
        max_trees=6, max_depth=1, learning_rate=0.5, least_leaf_pairs=1
    )
    lake_dir = write_tables(tmp_path, telemetry_clean=cyclic_samples)
    scored_df = forecasts.boosted_forecaster_train_job(
        spark, lake_dir, model_dir=lake_dir, settings=settings, options=options
    )
    assert (
        Forecaster.load(spark, lake_dir, FLEET_MODEL, settings)
        .trees.stages[-1]
        .getNumTrees
        == 6
    )
    assert scored_df.first().rmse_w < 15
