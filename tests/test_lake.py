"""Tests that all load jobs can write to one data lake in any order without losing or duplicating rows."""

from collections import Counter, defaultdict

import pytest

from tests.odd_fleet import (
    HOT_ADDRESS,
    make_backup_file,
    compute_certificate,
    csv_text,
    payload,
    make_ingest_request,
)
from tests.support import (
    PADDING_BYTES,
    assert_same_rows,
    at,
    make_padding,
    measure_shuffle_bytes,
    fail_after_call,
    read_rows,
    reference_parse_instant,
    collect_rows,
    measure_rows_read,
    run_sql,
    sample,
    time_text,
    write_tables,
)
from wattledger.jobs.lake import Lake
from wattledger.jobs.samples import IngestTables, store_requests
from wattledger.plans import emissions, ingest, streams, streams_sql
from wattledger.sources.appended import AppendTable
from wattledger.sources.schemas import SAMPLE_FIELDS
from wattledger.sources.tables import read_table
from wattledger.streaming.feed import StreamInput


def make_fallback_file(file_id, minutes):
    return make_backup_file(
        file_id,
        csv_text([payload(timestamp_utc=time_text(minutes))], list(SAMPLE_FIELDS)),
    )


def write_sources_with_overlapping_ids(data_dir, count=2):
    """Write raw samples (the first already cleaned), requests and backup files for one day, each with IDs from 0."""
    return write_tables(
        data_dir,
        telemetry_raw=[sample(n, 100 - n) for n in range(count)],
        telemetry_clean=[sample(1, 100)],
        ingest_requests=[
            make_ingest_request(n, payload(timestamp_utc=time_text(10 + n)))
            for n in range(count)
        ],
        backup_files=[make_fallback_file(n, 20 + n) for n in range(count)],
    )


def stream_ingest(spark, data_dir, output_dir):
    return streams.stream_ingest_job(
        spark, data_dir, output_dir=output_dir, feed=StreamInput(waves=1)
    )


@pytest.mark.parametrize(
    "jobs",
    [
        [
            ingest.telemetry_store_job,
            ingest.ingest_job,
            ingest.clean_backfill_job,
            ingest.backup_replay_job,
        ],
        [
            ingest.backup_replay_job,
            stream_ingest,
            ingest.clean_backfill_job,
            ingest.telemetry_store_job,
        ],
    ],
)
def test_ids_from_different_sources_do_not_collide(spark, tmp_path, jobs):
    data_dir = write_sources_with_overlapping_ids(tmp_path / "in")
    lake_dir = str(tmp_path / "lake")
    for job in 2 * jobs:
        job(spark, data_dir, output_dir=lake_dir)
    tables = IngestTables.at(spark, lake_dir)
    raw_rows = collect_rows(tables.raw.read())
    clean_rows = collect_rows(tables.clean.read())
    assert Counter(row["origin"] for row in raw_rows) == {
        "stored": 2,
        "posted": 2,
        "replayed": 2,
    }
    assert Counter(row["origin"] for row in clean_rows) == {
        "stored": 1,
        "posted": 2,
        "backfilled": 1,
    }
    assert [len({row["id"] for row in rows}) for rows in (raw_rows, clean_rows)] == [
        6,
        4,
    ]


def test_incremental_refresh_includes_late_arriving_samples(spark, tmp_path):
    data_dir = write_sources_with_overlapping_ids(tmp_path / "in")
    lake_dir = str(tmp_path / "lake")
    emissions.period_emissions_refresh(spark, data_dir, output_dir=lake_dir)
    for job, expected_count in ((ingest.clean_backfill_job, 2), (ingest.ingest_job, 4)):
        job(spark, data_dir, output_dir=lake_dir)
        refreshed_df = emissions.period_emissions_refresh(
            spark, lake_dir, output_dir=lake_dir
        )
        assert [row.sample_count for row in refreshed_df.collect()] == [
            expected_count
        ] * 3
    assert_same_rows(refreshed_df, emissions.period_emissions_refresh(spark, lake_dir))


@pytest.mark.parametrize("job", [ingest.ingest_job, stream_ingest])
def test_ingest_advances_last_seen_monotonically(spark, tmp_path, job):
    registry_row = {
        "id": 1,
        "mac_address": HOT_ADDRESS,
        "is_active": True,
        "last_seen": at(5),
    }
    # The certificate is synthetic test data.
    credentials = {
        "mac_address": HOT_ADDRESS,
        "device_certificate": compute_certificate(HOT_ADDRESS),
    }
    lake_dir = str(tmp_path)
    for arrival_minutes, expected_last_seen in (([3], 5), ([3, 9], 9)):
        requests = [
            make_ingest_request(minutes, payload(), **credentials)
            for minutes in arrival_minutes
        ]
        job(
            spark,
            write_tables(
                tmp_path / "in",
                device_registry=[registry_row],
                ingest_requests=requests,
            ),
            output_dir=lake_dir,
        )
        assert [
            row["last_seen"]
            for row in collect_rows(read_table(spark, lake_dir, "device_registry"))
        ] == [at(expected_last_seen)]


def test_replay_does_not_scan_stored_samples_outside_its_time_range(spark, tmp_path):
    def measure_replay_reads(stored_count):
        rows = [sample(n, -n) for n in range(stored_count)]
        data_dir = write_tables(
            tmp_path / str(stored_count),
            telemetry_raw=rows,
            backup_files=[make_fallback_file(1, 20)],
        )
        return measure_rows_read(
            spark, lambda: ingest.backup_replay_job(spark, data_dir)
        )

    assert measure_replay_reads(1000) == measure_replay_reads(100)


def test_replay_does_not_shuffle_stored_keys_absent_from_backup_files(spark, tmp_path):
    rows = [sample(n, 20, device_id=make_padding(n)) for n in range(200)]
    data_dir = write_tables(
        tmp_path, telemetry_raw=rows, backup_files=[make_fallback_file(1, 20)]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: ingest.backup_replay_job(spark, data_dir))
        < 10 * PADDING_BYTES
    )


def test_request_is_shuffled_once_per_target_table(spark, tmp_path):
    requests = [
        make_ingest_request(n, payload(location=make_padding(n))) for n in range(200)
    ]
    data_dir = write_tables(
        tmp_path / "in", telemetry_raw=[sample(1, 0)], ingest_requests=requests
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.take_stored(data_dir, "telemetry_raw")
    input_dfs = [
        read_table(spark, data_dir, name)
        for name in ("ingest_requests", "device_registry")
    ]
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: store_requests(
            *input_dfs, lake.tables, "a key that is made up for the test"
        ),
    )
    assert lake.tables.clean.read().count() == 200
    assert shuffle_bytes < 1.1 * 2 * 200 * PADDING_BYTES


def reference_daily_emissions(spark, data_dir):
    posted_rows = run_sql(data_dir, streams_sql.STREAM_INGEST_JOB).to_pylist()
    raw_by_origin = {
        "stored_rows": read_rows(data_dir, "telemetry_raw"),
        "posted_rows": posted_rows,
        "replayed_rows": collect_rows(ingest.backup_replay_job(spark, data_dir)),
    }

    def anti_join(rows, existing_rows):
        existing_keys = {
            (row["device_id"], row["timestamp_utc"]) for row in existing_rows
        }
        return [
            row
            for row in rows
            if (row["device_id"], row["timestamp_utc"]) not in existing_keys
        ]

    raw_by_origin["replayed_rows"] = anti_join(
        raw_by_origin["replayed_rows"], posted_rows
    )
    clean_rows = read_rows(data_dir, "telemetry_clean") + posted_rows
    backfilled_rows = anti_join(
        [row for rows in raw_by_origin.values() for row in rows], clean_rows
    )
    rows_by_metric = raw_by_origin | {
        "cleaned_rows": clean_rows + backfilled_rows,
        "backfilled_rows": backfilled_rows,
    }
    daily_totals = defaultdict(Counter)
    for metric, rows in rows_by_metric.items():
        for row in rows:
            if row["device_id"] is not None and (
                timestamp := reference_parse_instant(row["timestamp_utc"])
            ):
                energy_kwh = (
                    (metric == "cleaned_rows") * (row["system_power_watt"] or 0) / 60000
                )
                daily_totals[row["device_id"], timestamp.date()].update(
                    {metric: 1, "kwh": energy_kwh}
                )
    return [
        {
            "device_id": device_id,
            "event_date": event_date,
            **{metric: totals[metric] for metric in rows_by_metric},
        }
        | {"total_energy_kwh": totals["kwh"], "total_co2_kg": totals["kwh"] * 0.502}
        for (device_id, event_date), totals in daily_totals.items()
    ]


def test_lake_update_matches_reference_totals_on_example_fleet(spark, small_dir):
    assert_same_rows(
        ingest.lake_update_job(spark, small_dir),
        reference_daily_emissions(spark, small_dir),
    )


def test_interrupted_lake_update_resumes_and_includes_new_data(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    with fail_after_call(AppendTable, "append", 4), pytest.raises(InterruptedError):
        ingest.lake_update_job(
            spark,
            write_sources_with_overlapping_ids(tmp_path / "in"),
            output_dir=lake_dir,
        )
    data_dir = write_sources_with_overlapping_ids(tmp_path / "in", count=3)
    assert_same_rows(
        ingest.lake_update_job(spark, data_dir, output_dir=lake_dir),
        reference_daily_emissions(spark, data_dir),
    )


def test_lake_update_handles_empty_input(spark, empty_dir):
    assert ingest.lake_update_job(spark, empty_dir).count() == 0
