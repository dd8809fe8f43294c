"""Lake streams do not double count a sample when the server's row replaces a provisional one."""

from functools import partial
from statistics import fmean

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    collect_rows,
    sample,
    run_concurrently,
    collect_column,
    write_parquet_file,
    write_part_files,
    write_tables,
)
from tests.test_forecasters import (
    SHORT_WINDOW_SETTINGS,
    make_naive_model_options,
    reference_windows,
)
from tests.test_withdrawals import make_fallback_file
from wattledger.jobs.lake import Lake
from wattledger.plans import fleet, streams
from wattledger.sources.lake import PROVISIONAL_IDS
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.feed import StreamInput

# One minute at 600 W exhausts this quota.
QUOTA = {"user_id": "ann", "daily_limit_kwh": 0.01}
make_reading = partial(sample, user_id="ann")

# Minute 1 is replayed at 900 W, then backfilled along with minute 0 and device "gone". The server's rows
# later correct minute 0 to 30 W and minute 1 to 60 W, and have null power for "gone". Minute 2 is never replaced.
INITIAL_LOAD = {
    "telemetry_raw": [
        make_reading(1, 0, 300.0),
        make_reading(2, 0.5, 50.0),
        make_reading(3, 0, 10.0, device_id="gone"),
    ],
    "telemetry_clean": [make_reading(1, 0.5, 50.0)],
    "backup_files": [make_fallback_file(1, (1, 900.0), (2, 20.0), user_id="ann")],
}
SECOND = {
    "telemetry_raw": [make_reading(4, 1, 60.0)],
    "telemetry_clean": [
        make_reading(2, 0, 30.0),
        make_reading(3, 1, 60.0),
        make_reading(4, 0, None, device_id="gone"),
    ],
}
INITIAL_MINUTE_ROWS = [
    ("1", 0, 2, 175, 300),
    ("1", 1, 1, 900, 900),
    ("1", 2, 1, 20, 20),
    ("gone", 0, 1, 10, 10),
]
FINAL_MINUTE_ROWS = [("1", 0, 2, 40, 50), ("1", 1, 1, 60, 60), ("1", 2, 1, 20, 20)]
INITIAL_DAY_ROWS = [(5, pytest.approx(1280 / 60000), "exceeded")]
FINAL_DAY_ROWS = [(5, pytest.approx(440 / 60000), "normal")]


def minutes(spark, lake_dir, **options):
    rows = (
        row.values()
        for row in collect_rows(streams.stream_minute_power(spark, lake_dir, **options))
    )
    return sorted(
        (device, (start - at(0)).seconds // 60, *metrics)
        for device, start, *metrics in rows
    )


def days(spark, lake_dir, **options):
    status_df = streams.stream_quota_daily(spark, lake_dir, **options)
    return status_df.select("sample_count", "daily_usage_kwh", "alert_level").collect()


def ingest_load(lake, folder, load):
    for table, rows in load.items():
        write_part_files(folder, table, [rows])
    lake.take_stored(str(folder), "telemetry_raw", "telemetry_clean")
    lake.take_backups(str(folder))
    lake.backfill()


@pytest.fixture(scope="module")
def followed(spark, tmp_path_factory):
    """Ingest two loads and return the lake directory and the stream results after each load."""
    folder = tmp_path_factory.mktemp("followed")
    snapshots = []
    lake = Lake(spark, lake_dir := f"{folder}/lake")
    write_parquet_file(
        folder / "lake/quota_settings.parquet", "quota_settings", [QUOTA]
    )
    for load in (INITIAL_LOAD, SECOND):
        ingest_load(lake, folder, load)
        snapshots.append(
            [
                run_stream(spark, lake_dir, output_dir=f"{folder}/live")
                for run_stream in (minutes, days)
            ]
        )
    return lake_dir, snapshots


@pytest.fixture(scope="module")
def without_provisional_rows(spark, followed):
    def run(case):
        plan, trigger = case
        return plan(
            spark, followed[0], feed=StreamInput(trigger, waves=1, provisional=False)
        )

    plans = (
        streams.stream_quota_alert_job,
        streams.stream_minute_close_job,
        streams.stream_minute_power,
    )
    yield from run_concurrently(
        run, [*((plan, "available") for plan in plans), (plans[0], "replay")]
    )


def test_retraction_lowers_peak_removes_empty_minute_and_reduces_quota_usage(followed):
    assert followed[1] == [
        [INITIAL_MINUTE_ROWS, INITIAL_DAY_ROWS],
        [FINAL_MINUTE_ROWS, FINAL_DAY_ROWS],
    ]


@pytest.mark.parametrize(
    "follow, expected", [(minutes, FINAL_MINUTE_ROWS), (days, FINAL_DAY_ROWS)]
)
def test_out_of_order_retractions_are_applied_after_restart(
    spark, followed, tmp_path, follow, expected
):
    """With one file per batch, the retractions arrive in the first batch and the rows they retract in the second."""
    run = partial(
        follow,
        spark,
        followed[0],
        output_dir=str(tmp_path),
        feed=StreamInput(files_per_batch=1),
    )
    with fail_after_call(VersionedTable, "merge", 2), pytest.raises(
        StreamingQueryException
    ):
        run()
    assert run() == expected


@pytest.mark.parametrize("trigger", ["available", "replay"])
def test_excluding_provisional_rows_avoids_false_alerts(
    without_provisional_rows, trigger
):
    status_df = without_provisional_rows[
        streams.stream_quota_alert_job, trigger
    ].result()
    assert collect_column(status_df, "id", "id") == [1, 2, 3, 4]
    assert not any(collect_column(status_df, "notified", "id"))


@pytest.mark.parametrize(
    "plan", [streams.stream_minute_close_job, streams.stream_minute_power]
)
def test_minute_aggregates_can_exclude_provisional_rows(without_provisional_rows, plan):
    assert collect_column(
        without_provisional_rows[plan, "available"].result(),
        "peak_power_w",
        "minute_start",
    ) == [50, 60]


# Every third sample is backfilled at 900 W and the last one is replayed. The cleaned row for minute 15 has null power.
CLEANED_ROWS = [
    make_reading(n, n + n % 2 / 2, None if n == 15 else 100.0 + n) for n in range(21)
]
PROVISIONAL_LOAD = {
    "telemetry_raw": [row | {"system_power_watt": 900.0} for row in CLEANED_ROWS[:20]],
    "telemetry_clean": [row for row in CLEANED_ROWS[:20] if row["id"] % 3],
    "backup_files": [make_fallback_file(1, (20, 900.0))],
}
REPLACEMENT_LOAD = {
    # Like the id of a posted sample, this id is below the provisional id range.
    "telemetry_raw": [CLEANED_ROWS[20] | {"id": PROVISIONAL_IDS.start - 1}],
    "telemetry_clean": [*CLEANED_ROWS[::3], CLEANED_ROWS[20]],
}


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """Run two streams after the replacements, both from an earlier checkpoint and from scratch, one file per batch."""
    folder = tmp_path_factory.mktemp("corrected")
    lake, model_options = Lake(
        spark, lake_dir := f"{folder}/lake"
    ), make_naive_model_options(spark, folder / "models")
    plans = {
        "forecasts": partial(streams.stream_forecast_job, **model_options),
        "devices": streams.stream_device_latest,
    }

    def run(case):
        plan, mode = case
        stream_input = (
            StreamInput() if mode == "resumed" else StreamInput(files_per_batch=1)
        )
        return plans[plan](
            spark, lake_dir, output_dir=f"{folder}/{mode}", feed=stream_input
        )

    ingest_load(lake, folder, PROVISIONAL_LOAD)
    assert 900 in collect_column(
        run(("forecasts", "resumed")), "last_power_w", "timestamp_to"
    )
    assert run(("devices", "resumed")).first().system_power_watt == 900
    ingest_load(lake, folder, REPLACEMENT_LOAD)
    yield from run_concurrently(
        run, [(plan, mode) for plan in plans for mode in ("resumed", "afresh")]
    )


@pytest.mark.parametrize("way", ["resumed", "afresh"])
def test_forecasts_are_recomputed_without_retracted_rows(corrected, tmp_path, way):
    windows = reference_windows(
        write_tables(tmp_path, telemetry_clean=CLEANED_ROWS), SHORT_WINDOW_SETTINGS
    )
    expected = [
        {"timestamp_to": end, "last_power_w": watts[-1], "window_mean_w": fmean(watts)}
        for end, watts in windows
    ]
    assert_same_rows(
        corrected["forecasts", way].result().select(*expected[0]), expected
    )


@pytest.mark.parametrize("way", ["resumed", "afresh"])
def test_device_state_uses_server_reading_without_double_counting(corrected, way):
    (device,) = collect_rows(corrected["devices", way].result())
    assert (
        device["sample_count"],
        device["last_seen"],
        device["system_power_watt"],
    ) == (21, at(20), 120)


def test_rated_history_does_not_keep_replaced_provisional_rows(spark, tmp_path):
    lake, rated_ids = Lake(spark, lake_dir := f"{tmp_path}/lake"), []
    for load in (INITIAL_LOAD, SECOND):
        ingest_load(lake, tmp_path, load)
        rated_ids.append(
            collect_column(
                fleet.rated_history_job(
                    spark, lake_dir, output_dir=f"{tmp_path}/rated"
                ),
                "id",
                "id",
            )
        )
    assert rated_ids == [[1, 2, 3], [1, 2, 3, 4]]
