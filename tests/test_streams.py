"""Tests that streams recover from a mid-batch crash without losing or duplicating rows."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_fleet import compute_certificate, payload, make_ingest_request
from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    read_rows,
    collect_rows,
    measure_rows_read,
    run_sql,
    sample,
    collect_column,
    write_parquet_file,
    write_tables,
)
from wattledger.plans import forecasts, streams, streams_sql
from wattledger.sources.appended import AppendTable
from wattledger.sources.schemas import TABLES
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.feed import StreamInput
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed


@pytest.mark.parametrize(
    ("name", "owner", "method", "nth_call"),
    [
        ("stream_ingest_job", AppendTable, "append", 4),
        ("stream_whitelist_job", AppendTable, "append", 5),
        ("stream_forecast_errors", AppendTable, "append", 4),
        ("stream_class_gate", AppendTable, "append", 2),
        ("stream_sample_dedup", AppendTable, "append", 2),
        ("stream_change_gate", AppendTable, "append", 2),
        ("stream_fingerprint_risk", VersionedTable, "upsert", 1),
        ("stream_quota_daily", VersionedTable, "upsert", 2),
        ("stream_device_latest", VersionedTable, "upsert", 2),
        ("stream_minute_power", VersionedTable, "upsert", 2),
        ("stream_device_forecast_upsert", VersionedTable, "upsert", 1),
    ],
)
def test_batch_retry_after_crash_is_idempotent(
    spark, odd_dir, tmp_path, name, owner, method, nth_call
):
    def run_stream():
        return getattr(streams, name)(
            spark, odd_dir, output_dir=str(tmp_path), feed=StreamInput(waves=2)
        )

    with fail_after_call(owner, method, nth_call), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run_stream()
    assert_same_rows(run_stream(), run_sql(odd_dir, getattr(streams_sql, name.upper())))


def test_stream_processes_new_files_in_source_directory(spark, tmp_path):
    source_dir = tmp_path / "telemetry_raw.parquet"
    feed = StreamInput(trigger="available", files_per_batch=1)

    def ingest_and_get_latest(*rows):
        for row in rows:
            write_parquet_file(
                source_dir / f"{row['id']}.parquet", "telemetry_raw", [row]
            )
        devices_df = streams.stream_device_latest(
            spark, str(tmp_path), output_dir=str(tmp_path), feed=feed
        )
        return devices_df.select("sample_count", "system_power_watt").collect()

    assert ingest_and_get_latest(sample(1, 10, 1.0), sample(2, 20, 2.0)) == [(2, 2)]
    assert ingest_and_get_latest(sample(3, -5000, 3.0)) == [(3, 2)]
    assert ingest_and_get_latest() == [(3, 2)]


def test_interval_trigger_rejects_single_file_source(spark, empty_dir):
    with pytest.raises(ValueError, match="not telemetry_raw"):
        streams.stream_device_latest(spark, empty_dir, feed=StreamInput("60 seconds"))


def test_rejects_table_ahead_of_checkpoint(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1), batch_commit_marker(5))
    assert (is_batch_committed(table, 5), is_batch_committed(table, 6)) == (True, False)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        is_batch_committed(table, 0)


def test_upserted_forecasts_use_per_device_thresholds(spark, tmp_path):
    base_output = {
        "produced_at": at(0),
        "timestamp_to": at(1),
        "model_version": "v",
        "predicted_power_w": 50.0,
    }
    outputs = [base_output | {"output_id": n, "device_id": str(n)} for n in (1, 2)]
    data_dir = write_tables(
        tmp_path / "in", telemetry_clean=[sample(1, 0, 20.0)], forecast_outputs=outputs
    )
    lake_dir = str(tmp_path / "lake")
    streams.stream_device_forecast_upsert(
        spark, data_dir, output_dir=lake_dir, feed=StreamInput(waves=1)
    )
    strategies = collect_column(
        read_table(spark, lake_dir, "device_forecast"),
        "recommended_strategy",
        "device_id",
    )
    assert [json.loads(strategy)["load_level"] for strategy in strategies] == [
        "HIGH",
        "LOW",
    ]
    assert strategies == collect_column(
        forecasts.forecast_strategies(spark, data_dir),
        "recommended_strategy",
        "output_id",
    )


def test_late_arriving_sample_joins_to_its_forecast(spark, tmp_path):
    def make_forecast(minutes):
        interval = {"timestamp_from": at(minutes - 1), "timestamp_to": at(minutes)}
        return interval | {
            "device_id": "1",
            "model_version": "v",
            "predicted_power_w": 1.0,
        }

    # The first replay batch contains sample 1 and the first two forecasts; the second contains the rest.
    data_dir = write_tables(
        tmp_path,
        telemetry_clean=[sample(1, 0), sample(2, -5000, created_at=at(9000))],
        device_forecast=[make_forecast(-5000), make_forecast(0), make_forecast(9000)],
    )
    errors_df = streams.stream_forecast_errors(
        spark, data_dir, feed=StreamInput(waves=2)
    )
    assert collect_column(errors_df, "id", "id") == [1, 2]


ARRIVAL_COLUMNS = (
    "created_at",
    "received_at",
    "requested_at",
    "polled_at",
    "produced_at",
)
STREAMS_WITH_SQL = [
    name.lower() for name in vars(streams_sql) if name.startswith("STREAM_")
]


@pytest.fixture(scope="module")
def after_growth(spark, odd_dir, tmp_path_factory):
    """Run each stream on the early rows, then twice on the full tables, and yield result futures by stream name."""
    tables = {name: read_rows(odd_dir, name) for name in TABLES}

    def is_early(row):
        return all(row[column] < at(60) for column in ARRIVAL_COLUMNS if column in row)

    def run_stream(name, work_dir):
        early_tables = {table: filter(is_early, rows) for table, rows in tables.items()}
        for input_tables in (early_tables, tables, tables):
            data_dir = write_tables(work_dir / "in", **input_tables)
            result_df = getattr(streams, name)(
                spark,
                data_dir,
                output_dir=str(work_dir / "out"),
                feed=StreamInput(waves=1),
            )
        return result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_stream, name, tmp_path_factory.mktemp(name))
            for name in STREAMS_WITH_SQL
        }


@pytest.mark.parametrize("name", STREAMS_WITH_SQL)
def test_resumed_stream_processes_new_rows(after_growth, odd_dir, name):
    assert_same_rows(
        after_growth[name].result(),
        run_sql(odd_dir, getattr(streams_sql, name.upper())),
    )


def test_rows_added_to_file_are_processed_regardless_of_arrival_time(spark, tmp_path):
    for count in (1, 2):
        data_dir = write_tables(
            tmp_path, telemetry_raw=[sample(n, -n) for n in range(count)]
        )
        devices_df = streams.stream_device_latest(
            spark, data_dir, output_dir=data_dir, feed=StreamInput(waves=1)
        )
        assert devices_df.first().sample_count == count


def test_ingest_requests_use_point_in_time_whitelist(spark, tmp_path):
    def make_registry_request(request_id, minutes, request_type):
        device_fields = {"mac_address": "aa-bb", "device_name": "pc", "user_name": "Bo"}
        return device_fields | {
            "request_id": request_id,
            "requested_at": at(minutes),
            "request_type": request_type,
        }

    # Each ingest request's ID is also its arrival time in minutes after midnight. The certificates are test-only.
    credentials = {
        "mac_address": "AA:BB",
        "device_certificate": compute_certificate("AA:BB"),
    }
    ingest_requests = [
        make_ingest_request(minutes, payload(), **credentials)
        for minutes in (5, 10, 20, 25)
    ] + [make_ingest_request(15, "{", **credentials)]
    registry_requests = [
        make_registry_request(1, 20, "remove"),
        make_registry_request(2, 10, "add"),
    ]
    data_dir = write_tables(
        tmp_path, ingest_requests=ingest_requests, registry_requests=registry_requests
    )
    (entry,) = collect_rows(
        streams.stream_whitelist_job(spark, data_dir, feed=StreamInput(waves=2))
    )
    assert tuple(entry.values()) == ("AA:BB", "pc", "Bo", False, at(15), 1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "stream_sample_dedup",
        "stream_minute_power",
        "stream_quota_daily",
        "stream_forecast_errors",
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, name):
    def run_batch(data_dir, part, minute_offsets):
        samples = [
            sample(part * 10_000 + n, minutes)
            for n, minutes in enumerate(minute_offsets)
        ]
        base_forecast = {
            "device_id": "1",
            "model_version": "v",
            "predicted_power_w": 1.0,
        }
        forecast_rows = [
            base_forecast | {"timestamp_to": at(minutes)} for minutes in minute_offsets
        ]
        for table, rows in (
            ("telemetry_raw", samples),
            ("telemetry_clean", samples),
            ("device_forecast", forecast_rows),
        ):
            write_parquet_file(
                data_dir / f"{table}.parquet/{part}.parquet", table, rows
            )
        write_parquet_file(data_dir / "quota_settings.parquet", "quota_settings", [])
        return measure_rows_read(
            spark,
            lambda: getattr(streams, name)(
                spark, str(data_dir), output_dir=str(data_dir / "out")
            ),
        )

    def measure_incremental_read(history_size):
        """Count the rows read by a batch with one new row and one late row for a day that already has data."""
        run_batch(
            tmp_path / str(history_size),
            1,
            [
                day_start + minutes
                for day_start in (-1440, 0)
                for minutes in range(history_size)
            ],
        )
        return run_batch(tmp_path / str(history_size), 2, [-440, 1000])

    assert 0 < measure_incremental_read(500) <= measure_incremental_read(50)
