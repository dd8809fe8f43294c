"""Tests for quota status computed in arrival order and for the alert outbox."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    read_rows,
    reference_parse_instant,
    collect_rows,
    sample,
    write_parquet_file,
    write_part_files,
)
from wattledger.plans.streams import stream_quota_alert_job
from wattledger.sources.appended import AppendTable
from wattledger.streaming.feed import StreamInput

DEFAULT_QUOTA = {
    "daily_limit_kwh": 100,
    "warning_threshold": 0.8,
    "critical_threshold": 0.95,
}


def reference_quota_statuses(data_dir):
    settings = {row["user_id"]: row for row in read_rows(data_dir, "quota_settings")}
    usage, raised_alerts = Counter(), set()
    for row in sorted(
        read_rows(data_dir, "telemetry_raw"),
        key=lambda row: (row["created_at"], row["id"]),
    ):
        if instant := reference_parse_instant(row["timestamp_utc"]):
            user = "default" if row["user_id"] is None else row["user_id"]
            user_day, user_settings = (
                user,
                (instant + timedelta(hours=8)).date(),
            ), settings.get(user, {})
            limit, warning, critical = (
                max(user_settings.get(name) or 0, 0) or default
                for name, default in DEFAULT_QUOTA.items()
            )
            usage[user_day] += (row["system_power_watt"] or 0) / 60000
            thresholds = {
                "exceeded": 1,
                "critical": critical,
                "warning": warning,
                "normal": 0,
            }
            level = next(
                name
                for name, threshold in thresholds.items()
                if round(usage[user_day] / limit, 9) >= threshold
            )
            notified = level != "normal" and (user_day, level) not in raised_alerts
            raised_alerts.add((user_day, level))
            yield {
                "id": row["id"],
                "daily_usage_kwh": usage[user_day],
                "alert_level": level,
                "notified": notified,
            }


def test_statuses_match_reference_without_duplicate_alerts_after_restart(
    spark, odd_dir, tmp_path
):
    def run():
        return stream_quota_alert_job(
            spark, odd_dir, output_dir=str(tmp_path), feed=StreamInput(waves=2)
        )

    with fail_after_call(AppendTable, "append", 4), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run()
    expected = list(reference_quota_statuses(odd_dir))
    assert_same_rows(run().select(*expected[0]), expected)
    alerted_ids = [row["id"] for row in read_rows(str(tmp_path), "quota_alert_outbox")]
    assert alerted_ids and sorted(alerted_ids) == sorted(
        row["id"] for row in expected if row["notified"]
    )


def test_skipped_level_raises_no_alert_and_late_row_counts_toward_its_event_date(
    spark, tmp_path
):
    def run(*rows):
        write_part_files(tmp_path, "telemetry_raw", [rows])
        result = stream_quota_alert_job(spark, str(tmp_path), output_dir=str(tmp_path))
        return [
            (round(row["daily_percentage"]), row["alert_level"], row["notified"])
            for row in collect_rows(result, "id")
        ]

    # One minute at 600 W exhausts this quota.
    write_parquet_file(
        tmp_path / "quota_settings.parquet",
        "quota_settings",
        [{"user_id": "default", "daily_limit_kwh": 0.01}],
    )
    first_result = run(sample(1, 0, 480.0), sample(2, 1, 6.0), sample(3, 1440, 60.0))
    assert first_result == [
        (80, "warning", True),
        (81, "warning", False),
        (10, "normal", False),
    ]
    late_result = run(
        sample(4, -5, None, created_at=at(3000)),
        sample(5, -9, 120.0, created_at=at(3000)),
    )
    assert late_result == [
        *first_result,
        (81, "warning", False),
        (101, "exceeded", True),
    ]

    warning, exceeded = sorted(
        read_rows(str(tmp_path), "quota_alert_outbox"),
        key=lambda alert: alert["loaded_at"],
    )
    assert (warning["id"], exceeded["id"], exceeded["alerted_at"]) == (1, 5, at(3000))
    assert exceeded["alert_message"] == "Daily energy quota exceeded: 101% used"
