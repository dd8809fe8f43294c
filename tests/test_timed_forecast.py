"""Tests that each clock tick produces exactly one forecast, using only the data available at that time."""

import json
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from random import Random
from statistics import fmean
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    make_df,
    reference_parse_instant,
    collect_rows,
    sample,
    write_part_files,
    write_tables,
)
from wattledger.models.forecaster import FLEET_MODEL, Forecaster
from wattledger.operators.moving_thresholds import compute_thresholds_at_ticks
from wattledger.plans.streams import stream_timed_forecast_job
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming import ticks
from wattledger.streaming.feed import StreamInput

MINUTE = timedelta(minutes=1)


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    """Save a model that predicts the first value of its window plus one watt, and return its directory."""
    model_dir = str(tmp_path_factory.mktemp("models"))
    Forecaster("linear", [1.0] + [0.0] * 71 + [1.0], 0.0, 1.0, 72, 1).save(
        spark, model_dir, FLEET_MODEL, at(0).date()
    )
    return model_dir


def reference_tick(readings, now):
    available = [
        (event_time, watts)
        for event_time, watts, arrival_time in readings
        if arrival_time <= now
    ]
    recent_watts = [
        watts
        for event_time, watts in available
        if event_time >= now - timedelta(days=30)
    ]
    p20, p80 = (
        np.percentile(recent_watts, [20, 80]).tolist()
        if recent_watts
        else (100.0, 400.0)
    )
    watts_by_minute, series = defaultdict(list), []
    for event_time, watts in available:
        if now - 720 * MINUTE < event_time <= now:
            watts_by_minute[(event_time - at(0)) // MINUTE].append(watts)
    for minute in range(
        min(watts_by_minute, default=0), max(watts_by_minute, default=-1) + 1
    ):
        series.append(
            fmean(watts_by_minute[minute]) if minute in watts_by_minute else series[-1]
        )
    row = {
        "timestamp_to": now + MINUTE,
        "points": len(series),
        "last_power_w": series[-1] if series else None,
    }
    row |= {"p20": p20, "p80": p80, "status": "insufficient_data"}
    row |= dict.fromkeys(
        ["window_mean_w", "predicted_power_w", "predicted_co2_kg", "load_level"]
    )
    if len(series) >= 72:
        watts = series[-72] + 1
        level = (
            "HIGH"
            if round(watts, 6) >= round(p80, 6)
            else "LOW" if round(watts, 6) <= round(p20, 6) else "MID"
        )
        row |= {
            "status": "ok",
            "window_mean_w": fmean(series[-72:]),
            "predicted_power_w": watts,
        }
        row |= {"predicted_co2_kg": watts / 60000 * 0.502, "load_level": level}
    return row


@pytest.mark.parametrize("layout", ["one file", "shuffled files"])
def test_ticks_are_point_in_time_correct(spark, models, tmp_path, layout):
    # Sessions age out of the 30-day and lookback windows mid-run. Rows arrive early, on the tick and days late.
    rng, rows = Random(5), []
    for n in range(260):
        minutes = (
            rng.choice([-44_500, -43_300, -2200, -1400, -600, -60])
            + rng.randrange(200) / 2
        )
        arrival_time = at(
            minutes + rng.choice([-3, 0, 0, 0.2, 1, 30, 719, 720, 721, 2000])
        )
        watts = rng.choice([None, 100.0, *3 * [rng.uniform(99, 103)]])
        rows.append(sample(n, minutes, watts, created_at=arrival_time))
    rows.append(sample(260, 0, timestamp_utc="(no clock)"))
    if layout == "one file":
        write_tables(tmp_path, telemetry_clean=rows)
    else:
        rows.sort(key=lambda row: row["created_at"] + rng.randrange(100) * MINUTE)
        write_part_files(
            tmp_path, "telemetry_clean", [rows[120:200], rows[:120], rows[200:]]
        )

    feed = StreamInput(waves=2, files_per_batch=1)
    ticks_df = stream_timed_forecast_job(
        spark, str(tmp_path), feed=feed, model_dir=models, start=at(-1500), end=at(900)
    )
    readings = [
        (
            reference_parse_instant(row["timestamp_utc"]),
            row["system_power_watt"],
            row["created_at"],
        )
        for row in rows
    ]
    valid_readings = [reading for reading in readings if None not in reading]
    assert_same_rows(
        ticks_df,
        [reference_tick(valid_readings, at(minutes)) for minutes in range(-1500, 900)],
    )


def test_idle_minutes_are_forecast_exactly_once_across_crash(spark, models, tmp_path):
    lake_dir = str(tmp_path)
    write_part_files(
        tmp_path, "telemetry_clean", [[sample(1, -72, 10.0), sample(2, -1, 20.0)]]
    )
    run_job = partial(
        stream_timed_forecast_job,
        spark,
        lake_dir,
        output_dir=lake_dir,
        model_dir=models,
        start=at(-2),
    )
    assert [
        row["status"] for row in collect_rows(run_job(end=at(0)), "timestamp_to")
    ] == ["insufficient_data", "ok"]

    with fail_after_call(VersionedTable, "upsert", 3), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run_job(end=at(4))
    assert run_job(end=at(10)).count() == 12
    forecast_rows = collect_rows(
        read_table(spark, lake_dir, "emission_forecast"), "timestamp_to"
    )
    assert [(row["timestamp_from"], row["timestamp_to"]) for row in forecast_rows] == [
        (at(n - 1), at(n)) for n in range(11)
    ]
    for row in forecast_rows:
        assert (
            row["horizon_steps"],
            row["predicted_power_w"],
            row["model_version"],
        ) == (1, 11, "lstm_v1")
        assert json.loads(row["recommended_strategy"])["load_level"] == "LOW"


def test_live_clock_triggers_forecasts_without_new_files(spark, models, tmp_path):
    def wait_for_tick(minutes):
        counts_table = VersionedTable(
            spark, f"{tmp_path}/streams/timed_forecast/watt_counts"
        )
        deadline = time.monotonic() + 120
        while (
            counts_table.progress().get("next_tick")
            != at(minutes + 1).timestamp() // 60
        ):
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.2)

    write_part_files(tmp_path, "telemetry_clean", [[sample(1, -80), sample(2, -1)]])
    clock_times, lake_dir = [at(0.5)], str(tmp_path)
    run_live_job = partial(
        stream_timed_forecast_job,
        output_dir=lake_dir,
        feed=StreamInput("1 second"),
        model_dir=models,
        end=None,
    )
    with patch.object(
        ticks, "Clock", partial(ticks.Clock, now=lambda: clock_times[-1])
    ), ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(run_live_job, spark, lake_dir, start=at(0))
        try:
            wait_for_tick(0)
            clock_times.append(at(3))
            wait_for_tick(3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert (
        VersionedTable(spark, f"{lake_dir}/forecast_ticks")
        .read()
        .where("status = 'ok'")
        .count()
        == 4
    )


def test_missing_model_fails_job(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="train one first"):
        stream_timed_forecast_job(spark, empty_dir, model_dir=str(tmp_path))


def test_empty_input_logs_every_tick_with_default_thresholds(spark, empty_dir):
    ticks_df = stream_timed_forecast_job(spark, empty_dir, start=at(0.5), end=at(3))
    assert_same_rows(ticks_df, [reference_tick([], at(minutes)) for minutes in (1, 2)])


def test_moving_thresholds_distinguish_readings_one_ulp_apart(spark):
    rng, tick_range = Random(2), range(1000, 4500)
    values = [
        0.0,
        1500.0,
        *(100 + n * 2.0**-46 for n in range(40)),
        *(rng.uniform(99, 101) for _ in range(20)),
    ]
    readings = [
        (rng.choice(values), *sorted(rng.sample(tick_range, 2))) for _ in range(300)
    ]
    deltas = [
        {"tick": tick, "watts": watts, "weight": weight}
        for watts, start_tick, end_tick in readings
        for tick, weight in ((start_tick, 1), (end_tick, -1))
    ]
    thresholds_by_tick = {
        row["tick"]: row
        for row in collect_rows(
            compute_thresholds_at_ticks(make_df(spark, deltas), tick_range)
        )
    }
    for tick in tick_range:
        window_watts = sorted(
            watts
            for watts, start_tick, end_tick in readings
            if start_tick <= tick < end_tick
        )
        assert (tick in thresholds_by_tick) == bool(window_watts)
        for column, quantile in (("p20", 0.2), ("p80", 0.8)) if window_watts else ():
            position = quantile * (len(window_watts) - 1)
            lower = window_watts[int(position)]
            upper = window_watts[int(np.ceil(position))]
            assert thresholds_by_tick[tick][column] == lower + (upper - lower) * (
                position % 1
            )
