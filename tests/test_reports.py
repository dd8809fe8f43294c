"""Tests for approximate aggregates, JSON exports and report parameters."""

import json
import math
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    reference_parse_instant,
    collect_rows,
    run_sql,
    sample,
    collect_column,
    write_tables,
)
from wattledger.operators.fleet import approximate_activity
from wattledger.plans import fleet, kpi, series
from wattledger.plans.common_sql import with_parsed_timestamp, explode_periods
from wattledger.settings import ForecastSettings


def read_exported_rows(folder):
    return [
        json.loads(line)
        for part in folder.glob("*/*.json")
        for line in part.read_text().splitlines()
    ]


def forecast(minutes, watts, version="lstm_v1"):
    time_fields = {
        "timestamp_from": at(minutes - 1),
        "timestamp_to": at(minutes),
        "horizon_steps": 1,
    }
    return time_fields | {"model_version": version, "predicted_power_w": watts}


def test_approx_device_counts_are_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = f"""
        SELECT period_type, period_start, count(*) AS sample_count,
               count(DISTINCT device_id) AS approx_devices, count(DISTINCT user_id) AS approx_users
        FROM {explode_periods(with_parsed_timestamp("telemetry_raw"))} GROUP BY 1, 2"""
    assert_same_rows(
        fleet.approx_active_devices(spark, odd_dir), run_sql(odd_dir, exact_sql)
    )


def test_approx_device_counts_are_close_at_high_cardinality_and_ignore_duplicates(
    spark,
):
    event_date = F.date_add(
        F.lit(date(2025, 4, 8)), (F.col("id") % 2).cast("int")
    ).alias("event_date")
    samples_df = spark.range(200_000).select(
        event_date,
        F.col("id").cast("string").alias("device_id"),
        F.lit(None).cast("string").alias("user_id"),
    )
    estimates_df = approximate_activity(samples_df)
    for row in collect_rows(estimates_df):
        assert (row["approx_devices"], row["approx_users"]) == (
            pytest.approx(row["sample_count"], rel=0.04),
            0,
        )
    with_duplicates_df = approximate_activity(
        samples_df.union(samples_df).repartition(3)
    )
    assert_same_rows(
        with_duplicates_df.drop("sample_count"), estimates_df.drop("sample_count")
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approx_thresholds_are_within_one_percent_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = [
        (instant.date(), row["system_power_watt"])
        for row in read_rows(data_dir, "telemetry_clean")
        if (instant := reference_parse_instant(row["timestamp_utc"]))
        and row["system_power_watt"] is not None
    ]
    estimates = collect_rows(series.approx_power_thresholds(spark, data_dir))
    assert len(estimates) == (max(readings)[0] - min(readings)[0]).days + 1
    for row in estimates:
        end_date = row["threshold_date"]
        watts = sorted(
            value
            for day, value in readings
            if end_date - timedelta(days=30) < day <= end_date
        )
        assert row["sample_count"] == len(watts)
        for name, quantile in (("p20", 0.2), ("p80", 0.8)):
            min_rank = max(math.floor((quantile - 0.01) * len(watts)), 1)
            max_rank = min(math.ceil((quantile + 0.01) * len(watts)) + 1, len(watts))
            assert watts[min_rank - 1] <= row[name] <= watts[max_rank - 1]


@pytest.mark.parametrize(
    "plan", [series.rolling_power_thresholds, series.approx_power_thresholds]
)
def test_dates_without_history_use_default_thresholds(spark, tmp_path, plan):
    data_dir = write_tables(
        tmp_path, telemetry_clean=[sample(1, -31 * 1440, 7.0), sample(2, 0, 9.0)]
    )
    metrics = [row[1:] for row in sorted(plan(spark, data_dir).collect())]
    assert metrics == [(1, 7, 7)] * 30 + [(0, 100, 400), (1, 9, 9)]


def test_series_respect_step_and_window_settings(spark, tmp_path):
    rows = [
        sample(1, 1, 10.0),
        sample(2, 4, 30.0),
        sample(3, 16, 60.0),
        sample(4, 20, 40.0),
    ]
    data_dir = write_tables(tmp_path, telemetry_clean=rows)
    settings = ForecastSettings(step_minutes=5, window=2)
    filled_df = series.fleet_power_series(spark, data_dir, settings=settings)
    assert collect_column(filled_df, "power_w", "minute_start") == [20, 20, 20, 60, 40]
    sequences = collect_rows(
        series.fleet_training_sequences(spark, data_dir, settings=settings),
        "target_minute",
    )
    assert [tuple(row.values()) for row in sequences] == [
        (at(10), [0, 0], 0, "train"),
        (at(15), [0, 0], 1, "validation"),
    ]


def test_range_report_includes_empty_bins(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        telemetry_clean=[sample(1, 10.5, 60.0), sample(2, 130, 120.0), sample(3, 180)],
        emission_forecast=[forecast(minutes, 90.0) for minutes in (10, 130, 180)],
    )
    time_range = {"start": "2025-04-08T08:00:00+08:00", "end": at(180)}
    kpi.kpi_range_report(
        spark,
        data_dir,
        output_dir=str(tmp_path),
        granularities=["hour"],
        align="minute",
        **time_range,
    )
    records = sorted(
        read_exported_rows(tmp_path / "kpi_series"),
        key=lambda record: record["bin_start"],
    )
    assert [(record["actual_kwh"], record["avg_mape_w"]) for record in records] == [
        (0.001, 50),
        (0, None),
        (0.002, 25),
    ]
    assert records[0]["bin_start"] == "2025-04-08T00:00:00.000Z"


@pytest.mark.parametrize(
    "wrong", [{"start": "yesterday"}, {"granularities": ["week"]}, {"align": "near"}]
)
def test_range_report_rejects_invalid_parameters(spark, odd_dir, wrong):
    with pytest.raises(ValueError):
        kpi.kpi_range_report(spark, odd_dir, **wrong)


def test_latest_forecast_is_joined_to_last_sample_with_same_timestamp(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[sample(1, 5, 10.0), sample(2, 5, 20.0), sample(3, 5.5, 30.0)],
        emission_forecast=[
            forecast(5, 1.0),
            forecast(5, 2.0, "lstm_v2"),
            forecast(4, 3.0, "lstm_v3"),
        ],
    )
    columns = ("predicted_power_w", "actual_power_w")
    assert kpi.kpi_latest(spark, data_dir).select(*columns).collect() == [(2, 20)]
    assert kpi.kpi_latest(spark, data_dir, model_version="lstm_v3").select(
        *columns
    ).collect() == [(3, None)]


def test_device_page_contains_ten_latest_readings(spark, tmp_path):
    rows = [sample(n, n, float(n), user_id=f"user {n}") for n in range(12)] + [
        sample(99, 0, device_id="2")
    ]
    data_dir = write_tables(tmp_path / "in", telemetry_raw=rows)
    fleet.device_details(spark, data_dir, output_dir=str(tmp_path), devices=["1"])
    (page,) = read_exported_rows(tmp_path / "device_pages")
    assert (page["attributes"]["user_id"], page["statistics"]["total_records"]) == (
        "user 11",
        12,
    )
    assert [record["system_power_watt"] for record in page["recent_records"]] == list(
        range(11, 1, -1)
    )
