"""Tests that server rows supersede provisional (replayed and backfilled) rows in both tables and rollups."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest

from tests.odd_fleet import make_backup_file, csv_text, payload, make_ingest_request
from tests.support import (
    PADDING_BYTES,
    assert_same_rows,
    make_padding,
    measure_shuffle_bytes,
    fail_after_call,
    read_rows,
    reference_parse_instant,
    collect_rows,
    measure_rows_read,
    sample,
    run_concurrently,
    time_text,
    collect_column,
    write_parquet_file,
    write_part_files,
    write_tables,
)
from tests.test_backups import read_backup_records
from tests.test_lake import reference_daily_emissions
from wattledger.jobs.lake import Lake
from wattledger.plans import emissions, example, ingest
from wattledger.sources.lake import SampleStore
from wattledger.sources.schemas import SAMPLE_FIELDS
from wattledger.sources.tables import read_table

SOURCE_TABLES = ("telemetry_raw", "telemetry_clean", "ingest_requests", "backup_files")


def identity(row):
    return row["device_id"], row["timestamp_utc"]


def exclude_rows(rows, excluded_rows):
    excluded_keys = set(map(identity, excluded_rows))
    return [row for row in rows if identity(row) not in excluded_keys]


def group_watts_by_period(rows, default=None):
    watts_by_period = defaultdict(list)
    for row in rows:
        watts = (
            default if row["system_power_watt"] is None else row["system_power_watt"]
        )
        if (
            row["device_id"] is not None
            and watts is not None
            and (event_time := reference_parse_instant(row["timestamp_utc"]))
        ):
            day = event_time.date()
            period_starts = {
                "daily": day,
                "weekly": day - timedelta(day.weekday()),
                "monthly": day.replace(day=1),
            }
            for period in period_starts.items():
                watts_by_period[row["device_id"], *period].append(watts)
    return watts_by_period


def reference_period_rollups(data_dir):
    raw = read_rows(data_dir, "telemetry_raw")
    clean = read_rows(data_dir, "telemetry_clean")
    early_raw = [
        row
        for row in raw
        if row["created_at"].timestamp() < example.FIRST_LOAD_END.timestamp()
    ]
    early_clean = [
        row
        for row in clean
        if row["created_at"].timestamp() < example.FIRST_CLEANING_END.timestamp()
    ]
    backup_records = list(
        map(
            dict,
            {
                tuple(values.items())
                for _, _, values in read_backup_records(data_dir)
                if values
            },
        )
    )
    initial_provisional = exclude_rows(
        early_raw + exclude_rows(backup_records, early_raw), early_clean
    )
    final_provisional = exclude_rows(raw + exclude_rows(backup_records, raw), clean)
    withdrawn = group_watts_by_period(
        [
            row
            for row in initial_provisional
            if id(row) not in set(map(id, final_provisional))
        ],
        0.0,
    )
    provisional = group_watts_by_period(final_provisional, 0.0)
    stored = group_watts_by_period(clean)
    for key in set(provisional) | set(stored):
        watts = provisional[key] + stored[key]
        yield dict(zip(("device_id", "period_type", "period_start"), key)) | {
            "sample_count": len(watts),
            "total_energy_kwh": sum(watts) / 60000,
            "total_co2_kg": sum(watts) / 60000 * 0.502,
            "peak_power_watt": max(watts),
            "provisional_rows": len(provisional[key]),
            "withdrawn_rows": len(withdrawn[key]),
            "withdrawn_kwh": sum(withdrawn[key]) / 60000,
        }


@pytest.fixture(scope="module")
def whole_runs(spark, small_dir, odd_dir, tmp_path_factory):
    """Run the end-to-end scenarios and yield a future of (actual, expected) for each scenario and fleet."""
    data_dirs = {"example": small_dir, "odd": odd_dir}
    scratch_dirs = {fleet: tmp_path_factory.mktemp(fleet) for fleet in data_dirs}

    def run_withdrawal_twice(fleet):
        for _ in range(2):
            result_df = ingest.provisional_withdrawal_job(
                spark, data_dirs[fleet], output_dir=f"{scratch_dirs[fleet]}/twice"
            )
        return result_df.toArrow(), list(reference_period_rollups(data_dirs[fleet]))

    def load_in_two_batches(fleet):
        work_dir, rng = scratch_dirs[fleet], Random(1)
        write_parquet_file(
            work_dir / "device_registry.parquet",
            "device_registry",
            read_rows(data_dirs[fleet], "device_registry"),
        )
        rows = {table: read_rows(data_dirs[fleet], table) for table in SOURCE_TABLES}
        batch_ids = {
            table: [rng.randrange(2) for _ in rows[table]] for table in SOURCE_TABLES
        }
        for current_batch in range(2):
            for table in SOURCE_TABLES:
                write_part_files(
                    work_dir,
                    table,
                    [
                        [
                            row
                            for row, batch_id in zip(rows[table], batch_ids[table])
                            if batch_id == current_batch
                        ]
                    ],
                )
            result_df = ingest.lake_update_job(
                spark, str(work_dir), output_dir=f"{work_dir}/lake"
            )
        return result_df.toArrow(), reference_daily_emissions(spark, data_dirs[fleet])

    scenarios = {
        "withdrawn twice": run_withdrawal_twice,
        "in two parts": load_in_two_batches,
    }
    yield from run_concurrently(
        lambda case: scenarios[case[0]](case[1]),
        [(scenario, fleet) for scenario in scenarios for fleet in data_dirs],
    )


@pytest.mark.parametrize("fleet", ["example", "odd"])
def test_corrected_rollups_match_reference_after_rerun(whole_runs, fleet):
    actual, expected = whole_runs["withdrawn twice", fleet].result()
    assert any(row["withdrawn_rows"] for row in expected)
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("fleet", ["example", "odd"])
def test_incremental_load_in_two_random_batches_matches_full_load(whole_runs, fleet):
    assert_same_rows(*whole_runs["in two parts", fleet].result())


def make_fallback_file(file_id, *records, **fields):
    samples = [
        payload(timestamp_utc=time_text(minute), system_power_watt=watts, **fields)
        for minute, watts in records
    ]
    return make_backup_file(file_id, csv_text(samples, list(SAMPLE_FIELDS)))


def test_refresh_recomputes_peaks_drops_empty_periods_and_skips_unaffected_periods(
    spark, tmp_path
):
    raw = [
        sample(1, 0, 900.0),
        sample(2, 0, 800.0, device_id="gone"),
        sample(3, 0, device_id=None),
    ]
    clean = [
        sample(1, 1, 50.0),
        sample(2, -1440, 70.0),
        sample(3, -5000, 90.0),
        sample(4, 0, device_id="untouched"),
    ]
    late_clean = [
        sample(5, 0, 10.0),
        sample(6, 0, None, device_id="gone"),
        sample(7, 0, device_id=None),
    ]
    lake = Lake(spark, str(tmp_path / "lake"))
    write_part_files(tmp_path, "telemetry_raw", [raw])
    for batch in (clean, late_clean):
        write_part_files(tmp_path, "telemetry_clean", [batch])
        lake.take_stored(str(tmp_path), "telemetry_raw", "telemetry_clean")
        lake.backfill()
        lake.refresh_periods()

    periods_df = lake.periods.read().where("device_id <> 'untouched'")
    metrics_df = periods_df.selectExpr(
        "period_type", "day(period_start)", "sample_count", "peak_power_watt"
    )
    expected_daily = [("daily", 4, 1, 90), ("daily", 7, 1, 70), ("daily", 8, 2, 50)]
    assert sorted(metrics_df.collect()) == [
        *expected_daily,
        ("monthly", 1, 4, 90),
        ("weekly", 7, 3, 70),
        ("weekly", 31, 1, 90),
    ]
    latest_version_df = spark.read.parquet(
        str(max(tmp_path.glob("lake/period_totals/v*")))
    )
    assert set(collect_column(latest_version_df, "device_id", "device_id")) == {
        "1",
        "gone",
    }
    assert collect_column(
        read_table(spark, f"{tmp_path}/lake", "telemetry_clean"), "id", "id"
    ) == list(range(1, 8))
    recomputed_df = emissions.period_emissions(spark, f"{tmp_path}/lake").where(
        "device_id <> 'untouched'"
    )
    assert_same_rows(
        *(
            df.select("period_type", "total_energy_kwh")
            for df in (periods_df, recomputed_df)
        )
    )


def test_interrupted_ingest_completes_withdrawals_exactly_once(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    backup_files = [make_fallback_file(1, (0, 60.0), (1, 120.0))]
    ingest.lake_update_job(
        spark,
        write_tables(tmp_path / "in", backup_files=backup_files),
        output_dir=lake_dir,
    )
    ingest_requests = [make_ingest_request(1, payload(system_power_watt=30.0))]
    write_parquet_file(
        tmp_path / "in/ingest_requests.parquet", "ingest_requests", ingest_requests
    )
    with fail_after_call(SampleStore, "withdraw", 1), pytest.raises(InterruptedError):
        ingest.lake_update_job(spark, f"{tmp_path}/in", output_dir=lake_dir)

    (daily_row,) = collect_rows(
        ingest.lake_update_job(spark, f"{tmp_path}/in", output_dir=lake_dir)
    )
    assert tuple(daily_row.values())[2:8] == (0, 1, 1, 2, 1, pytest.approx(150 / 60000))
    withdrawal_counts = Counter(
        (row["table_name"], row["origin"])
        for row in read_rows(lake_dir, "withdrawn_samples")
    )
    assert withdrawal_counts == {
        ("telemetry_raw", "replayed"): 1,
        ("telemetry_clean", "backfilled"): 1,
    }


def test_standalone_backfill_withdraws_superseded_rows_and_never_reuses_ids(
    spark, tmp_path
):
    def backfill_and_get_ids(raw, clean):
        write_part_files(tmp_path, "telemetry_raw", [raw])
        write_part_files(tmp_path, "telemetry_clean", [clean])
        ingest.clean_backfill_job(spark, str(tmp_path), output_dir=f"{tmp_path}/lake")
        return collect_column(
            read_table(spark, f"{tmp_path}/lake", "telemetry_clean"), "id", "id"
        )

    (first_id,) = backfill_and_get_ids([sample(1, 0)], [])
    (tmp_path / "lake/telemetry_clean.parquet/_last_provisional_id").write_text("")
    second_id, duplicate_id, stored_id = backfill_and_get_ids(
        [sample(2, 5), sample(3, 5)], [sample(9, 0)]
    )
    assert first_id < second_id < duplicate_id < 0 and stored_id == 9


def test_rows_read_per_incremental_run_do_not_grow_with_history(spark, tmp_path):
    def measure_incremental_read(history_size):
        """Count the rows read by a second run that adds the server's clean row for the latest sample and one raw row."""
        data_dir = tmp_path / str(history_size)
        history = [sample(n, -1 - n) for n in range(history_size)]
        for table in ("ingest_requests", "backup_files", "device_registry"):
            write_part_files(data_dir, table, [[]])
        for raw, clean in (
            ([*history, sample(9000, 5)], history),
            ([sample(9001, 6)], [sample(9000, 5)]),
        ):
            write_part_files(data_dir, "telemetry_raw", [raw])
            write_part_files(data_dir, "telemetry_clean", [clean])
            rows_read = measure_rows_read(
                spark,
                lambda: ingest.lake_update_job(
                    spark, str(data_dir), output_dir=f"{data_dir}/lake"
                ),
            )
        return rows_read

    assert 0 < measure_incremental_read(1000) <= measure_incremental_read(100)


def test_full_rows_are_shuffled_only_for_writes(spark, tmp_path):
    """A third of the samples arrive early, a third are backfilled and withdrawn, and a third arrive late."""
    rows = [
        sample(n, -1440 * (30, 15, 1)[n % 3] + n, location=make_padding(n))
        for n in range(300)
    ]
    data_dir = write_tables(tmp_path, telemetry_raw=rows, telemetry_clean=rows)
    rows_written = 300 + 300 + 100 + 100
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: ingest.provisional_withdrawal_job(spark, data_dir).collect()
    )
    assert shuffle_bytes < 1.1 * rows_written * PADDING_BYTES


def test_lake_with_uri_path_replays_backup_file_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", backup_files=[make_fallback_file(1, (0, 60.0), (1, -5.0))]
    )
    lake = Lake(spark, (tmp_path / "lake").as_uri())
    for _ in range(2):
        lake.take_backups(data_dir)
    assert len(read_rows(f"{tmp_path}/lake", "backup_quarantine")) == 1
    assert not lake.intake(data_dir, "backup_files").has_news
