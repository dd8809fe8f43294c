"""Tests for reports on small inputs with hand-computed expected results."""

import json
from datetime import date

import pytest

from tests.support import assert_same_rows, at, collect_rows, sample, write_tables
from wattledger.plans import agent, emissions, fleet, kpi, registry

DAY = date(2025, 4, 8)


def assert_rows(result_df, *expected):
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row, strict=True)) for row in expected]
    )


def forecast(minutes, **fields):
    key = {"device_id": "1", "timestamp_to": at(minutes), "model_version": "lstm_v1"}
    return key | {"predicted_power_w": 1.0} | fields


def test_class_period_bounds_are_inclusive(spark, tmp_path):
    rows = [
        sample(1, 10, 600.0),
        sample(2, 60, 1200.0, device_id="2"),
        sample(3, 60.5, 300.0),
        sample(4, 960, 60.0),
    ]
    assert_rows(
        emissions.class_period_energy(
            spark, write_tables(tmp_path, telemetry_clean=rows)
        ),
        ("Unknown", DAY, 1, 2, 2, 900.0, 0.03, 0.01506),
        ("Unknown", DAY, 0, 1, 1, 300.0, 0.005, 0.00251),
        ("Unknown", date(2025, 4, 9), 0, 1, 1, 60.0, 0.001, 0.000502),
    )


def test_owners_with_equal_energy_share_a_rank(spark, tmp_path):
    readings = [
        ("255", 300.0),
        ("000255", 300.0),
        ("1", 600.0),
        ("bench", 60.0),
        (None, 60.0),
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[
            sample(n, 0, watts, device_id=device_id)
            for n, (device_id, watts) in enumerate(readings)
        ],
        device_registry=[
            {"mac_address": "00:00:00:00:00:FF", "user_name": "Ann"},
            {"mac_address": "00:00:00:00:00:01", "user_name": "Bo", "is_active": False},
        ],
    )
    april = date(2025, 4, 1)
    assert_rows(
        emissions.owner_monthly_emissions(spark, data_dir),
        (april, "Ann", 2, 0.01, 0.00502, 1),
        (april, "Bo", 1, 0.01, 0.00502, 1),
        (april, "(unregistered)", 1, 0.002, 0.001004, 3),
    )


def test_load_level_agreement_compares_predicted_and_actual_levels(spark, tmp_path):
    """For readings of 10 to 60 W, the 20th percentile is 20 and the 80th is 50."""
    strategies = {
        n: json.dumps({"load_level": level})
        for n, level in {1: "LOW", 2: "LOW", 4: "HIGH", 5: "high"}.items()
    }
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[sample(n, n + 0.5, 10.0 * (n + 1)) for n in range(6)],
        device_forecast=[
            forecast(n, recommended_strategy=strategy)
            for n, strategy in strategies.items()
        ],
    )
    assert_rows(
        kpi.load_level_agreement(spark, data_dir),
        ("lstm_v1", "LOW", "LOW", 1, 0.25),
        ("lstm_v1", "LOW", "MID", 1, 0.25),
        ("lstm_v1", "HIGH", "HIGH", 1, 0.25),
        ("lstm_v1", "UNKNOWN", "HIGH", 1, 0.25),
    )


def test_coverage_counts_distinct_minutes_not_samples(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[
            sample(n, minutes) for n, minutes in enumerate([0, 0.5, 1, 2, 3])
        ],
        device_forecast=[
            forecast(0),
            forecast(1, model_version="other"),
            forecast(9),
            forecast(-1),
        ],
    )
    assert_rows(
        kpi.forecast_coverage(spark, data_dir),
        ("1", DAY, 1, 3, 1, 25.0),
        ("1", date(2025, 4, 7), 0, 0, 1, None),
    )


def test_gates_filter_idle_out_of_class_polls_and_unchanged_polls(spark, tmp_path):
    """Of four identical polls, one is before class without user input, two are in class, and one is after with input."""
    data_dir = write_tables(
        tmp_path,
        agent_polls=[
            {"poll_id": minutes, "device_id": "1", "polled_at": at(minutes)}
            for minutes in (5, 10, 11, 65)
        ],
        input_events=[{"device_id": "1", "event_at": at(30)}],
    )
    (daily_row,) = agent.gate_savings(spark, data_dir).collect()
    assert daily_row[:5] == ("1", DAY, 4, 3, 1)
    assert (
        daily_row.sent_kwh == pytest.approx(daily_row.polled_kwh / 4)
        and daily_row.sent_kwh > 0
    )


def test_session_energy_forward_fills_readings_within_session(spark, tmp_path):
    rows = [
        sample(1, -10, 60.0),
        sample(2, -10, 120.0),
        sample(3, 20, 600.0),
        sample(4, 50.5, 300.0),
    ]
    assert_rows(
        emissions.device_session_energy(
            spark, write_tables(tmp_path, telemetry_clean=rows)
        ),
        ("1", at(-10), at(21), 2, 0.07, 0.03514, 0.012),
        ("1", at(50.5), at(51.5), 1, 0.005, 0.00251, 0.005),
    )


def test_quota_usage_accumulates_by_event_time_across_devices_and_resets_at_local_midnight(
    spark, tmp_path
):
    # 600 W for one minute exhausts the limit. Minute 960 is midnight in Taipei.
    rows = [
        sample(9, 0, 480.0, device_id=None),
        sample(2, 1, None),
        sample(3, 959, 180.0),
        sample(4, 960, 570.0),
    ]
    limits = [{"user_id": "default", "daily_limit_kwh": 0.01, "warning_threshold": 0.0}]
    data_dir = write_tables(tmp_path, telemetry_raw=rows, quota_settings=limits)
    assert_rows(
        emissions.quota_running_usage(spark, data_dir).drop("user_id", "alert_message"),
        (9, DAY, 0.008, 0.002, 80.0, "warning"),
        (2, DAY, 0.008, 0.002, 80.0, "warning"),
        (3, DAY, 0.011, -0.001, 110.0, "exceeded"),
        (4, date(2025, 4, 9), 0.0095, 0.0005, 95.0, "critical"),
    )
    assert_rows(
        emissions.quota_alerts(spark, data_dir),
        ("default", DAY, "warning", 9, None, at(0), 0.008, 2),
        ("default", DAY, "exceeded", 3, "1", at(959), 0.011, 1),
        ("default", date(2025, 4, 9), "critical", 4, "1", at(960), 0.0095, 1),
    )


def test_input_activity_is_consumed_only_by_out_of_class_polls(spark, tmp_path):
    # The first class period runs from minute 10 to minute 60.
    polls = [
        {"poll_id": n, "device_id": "1", "polled_at": at(n)}
        for n in (0, 5, 6, 10, 60, 61, 62, 62)
    ]
    events = [
        {"device_id": device_id, "event_at": at(n)}
        for device_id, n in (("1", 5), ("1", 20), ("2", 6))
    ]
    assert_rows(
        agent.collection_gate(
            spark, write_tables(tmp_path, agent_polls=polls, input_events=events)
        ).drop("device_id"),
        *[
            (0, False, False),
            (5, False, True),
            (6, False, False),
            (10, True, True),
            (60, True, True),
        ],
        *[(61, False, True), (62, False, False)],
    )


def test_registry_requests_are_applied_in_time_order(spark, tmp_path):
    request_types = ["get", "add", "add", "remove", "get", "add", "ADD"]
    registry_requests = [
        {
            "request_id": 9 - n,
            "requested_at": at(n),
            "request_type": request_type,
            "mac_address": "aa-bb",
        }
        | {"device_name": f"pc {n}", "user_name": "Bo"}
        for n, request_type in enumerate(request_types)
    ]
    assert_rows(
        registry.registry_request_outcomes(
            spark, write_tables(tmp_path, registry_requests=registry_requests)
        ),
        (9, "AA:BB", "not_found", None, None),
        (8, "AA:BB", "inserted", "pc 1", True),
        (7, "AA:BB", "already_active", "pc 1", True),
        (6, "AA:BB", "removed", "pc 1", False),
        (5, "AA:BB", "found", "pc 1", False),
        (4, "AA:BB", "reactivated", "pc 5", True),
        (3, "AA:BB", "invalid", None, None),
    )


def test_fingerprint_change_flags_five_samples_as_high_risk_on_device_page_and_dashboard(
    spark, tmp_path
):
    rows = [
        sample(n, n - 2, float(n), os_version="10" if n < 6 else "11")
        for n in range(12)
    ]
    entries = [
        {"id": n, "mac_address": str(n), "is_active": is_active}
        for n, is_active in enumerate([True, False, None])
    ]
    data_dir = write_tables(
        tmp_path,
        telemetry_raw=[*rows, sample(99, 0, device_id=None)],
        device_registry=entries,
    )
    assert_rows(fleet.fleet_dashboard(spark, data_dir), (13, 1, 11, 7, 0, 5, 1))

    (page,) = collect_rows(fleet.device_page_job(spark, data_dir))
    assert (page["os_version"], page["total_records"]) == ("11", 12)
    assert (page["first_seen"], page["last_seen"]) == (
        "2025-04-08 08:00:00",
        "2025-04-08 08:09:00",
    )
    recent_records = [
        (record["system_power"], record["risk_level"])
        for record in page["recent_records"]
    ]
    assert recent_records == [
        (n, "high" if 6 <= n <= 10 else "low") for n in range(11, 1, -1)
    ]
    fingerprints = [entry["fingerprint"] for entry in page["fingerprint_history"]]
    assert (
        fingerprints == 6 * fingerprints[:1] + 4 * fingerprints[-1:]
        and fingerprints[0] != fingerprints[-1]
    )


def test_forecast_pairs_are_segmented_by_actual_power_percentiles(spark, tmp_path):
    rows = [sample(n, n, 100.0 * n) for n in range(6)] + [sample(9, 0.5, 999.0)]
    forecast_rows = [
        forecast(n, predicted_power_w=200.0, predicted_co2_kg=n or None)
        for n in range(6)
    ]
    assert_rows(
        kpi.segment_comparison(
            spark,
            write_tables(
                tmp_path, telemetry_clean=rows, emission_forecast=forecast_rows
            ),
        ),
        ("LOW", 100.0, 400.0, 2, 150.0, 25_000**0.5, 100.0, 1.0, 100 * 0.502 / 60000),
        ("MID", 100.0, 400.0, 2, 50.0, 5000**0.5, 100 / 6, 5.0, 500 * 0.502 / 60000),
        ("HIGH", 100.0, 400.0, 2, 250.0, 65_000**0.5, 55.0, 9.0, 900 * 0.502 / 60000),
    )
