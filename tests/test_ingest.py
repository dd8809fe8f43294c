"""Tests for request ingestion, cleaning and date partitioning."""

import json
from datetime import date
from unittest.mock import Mock

import pytest

from tests.odd_fleet import (
    HOT_ADDRESS,
    compute_certificate,
    payload,
    make_ingest_request,
)
from tests.support import (
    at,
    get_executed_plan,
    collect_rows,
    sample,
    collect_column,
    write_tables,
)
from wattledger.functions.times import TimeRange
from wattledger.jobs.samples import IngestTables, store_requests
from wattledger.plans import agent, fleet, ingest
from wattledger.sources.schemas import PAYLOAD_FIELDS
from wattledger.sources.tables import read_table, read_timestamped_samples

# The requests and their certificates are synthetic test data.
INGEST_REQUESTS = [
    make_ingest_request(1, payload(gpu_model="UNKNOWN", cpu_count="8", colour="red")),
    make_ingest_request(
        2,
        payload(timestamp_utc="?"),
        mac_address=HOT_ADDRESS,
        device_certificate=compute_certificate(HOT_ADDRESS),
    ),
    make_ingest_request(
        3,
        payload(cpu_power_watt=-1),
        mac_address=HOT_ADDRESS,
        device_certificate="wrong",
    ),
    make_ingest_request(4, payload(cpu_power_watt=-1, user_id=None)),
]


@pytest.fixture
def posts_dir(tmp_path):
    return write_tables(tmp_path / "in", ingest_requests=INGEST_REQUESTS)


def test_validation_rules_at_boundary_values(spark, tmp_path):
    upper_bounds = {
        "gpu_usage_percent": 100,
        "gpu_power_watt": 1000,
        "cpu_power_watt": 1000,
    }
    upper_bounds |= {
        "system_power_watt": 1500,
        "memory_used_mb": 128000,
        "confidence_score": 1,
    }
    cases = [
        (field, value, error_type)
        for field, max_value in upper_bounds.items()
        for value, error_type in [
            (-0.01, "range"),
            (0, None),
            (max_value, None),
            (max_value + 0.01, "range"),
            ("nan", "type"),
        ]
    ]
    cases += [
        ("disk_read_mb_s", -5, None),
        ("disk_read_mb_s", True, "type"),
        ("device_id", 7, "type"),
        ("device_id", "", None),
        ("device_id", None, "missing"),
        ("cpu_model", None, None),
        ("cpu_count", 2**31, "type"),
        ("cpu_count", True, "type"),
        ("total_memory", 2**63 - 1, None),
        ("total_memory", 2**63, "type"),
    ]
    requests = [
        make_ingest_request(request_id, payload(**{field: value}))
        for request_id, (field, value, _) in enumerate(cases)
    ]
    errors_df = ingest.request_validation_errors(
        spark, write_tables(tmp_path, ingest_requests=requests)
    )
    assert sorted(errors_df.collect()) == [
        (n, field, error_type)
        for n, (field, _, error_type) in enumerate(cases)
        if error_type
    ]


def test_nested_duplicate_keys_are_parsed_regardless_of_session_config(spark, tmp_path):
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    body = json.dumps(payload(cpu_count="?")).replace('"?"', '{"a": 1, "a": 2}')
    errors_df = ingest.request_validation_errors(
        strict_session,
        write_tables(tmp_path, ingest_requests=[make_ingest_request(1, body)]),
    )
    assert errors_df.collect() == [(1, "cpu_count", "type")]


def test_each_request_is_stored_or_quarantined_exactly_once(spark, posts_dir, tmp_path):
    lake_dir = str(tmp_path / "out")
    first_run_rows = collect_rows(
        ingest.ingest_job(spark, posts_dir, output_dir=lake_dir), "request_id"
    )
    assert [row["outcome"] for row in first_run_rows] == [
        "stored",
        "stored",
        "unauthorized",
        "invalid",
    ]
    rerun_df = ingest.ingest_job(
        spark, posts_dir, output_dir=lake_dir, key="another", compatibility_mode=False
    )
    assert collect_rows(rerun_df, "request_id") == first_run_rows

    tables = IngestTables.at(spark, lake_dir)
    quarantined_rows = collect_rows(tables.quarantine.read(), "request_id")
    assert [row["body"] for row in quarantined_rows] == [
        row["body"] for row in INGEST_REQUESTS[2:]
    ]
    assert [row["reason"] for row in quarantined_rows] == [
        "wrong certificate",
        "cpu_power_watt: range, user_id: missing",
    ]
    assert collect_column(tables.raw.read(), "cpu_count", "id") == [8, None]
    assert collect_column(
        fleet.latest_clean_samples(spark, lake_dir), "gpu_model", "id"
    ) == ["Generic GPU", "text"]


def test_strict_mode_rejects_unsigned_requests(spark, posts_dir):
    result_df = ingest.ingest_job(spark, posts_dir, compatibility_mode=False)
    assert collect_column(
        result_df.where("outcome = 'unauthorized'"), "request_id", "request_id"
    ) == [1, 3, 4]


def test_raw_rows_survive_cleaning_failure_and_are_cleaned_on_retry(
    spark, posts_dir, tmp_path
):
    tables = IngestTables.at(spark, str(tmp_path / "out"))
    input_dfs = [
        read_table(spark, posts_dir, name)
        for name in ("ingest_requests", "device_registry")
    ]
    with pytest.raises(RuntimeError):
        store_requests(
            *input_dfs,
            tables,
            "key",
            detector=Mock(score=Mock(side_effect=RuntimeError)),
        )
    assert (tables.raw.read().count(), tables.clean.read().count()) == (1, 0)
    store_requests(*input_dfs, tables, "key")
    assert (tables.raw.read().count(), tables.clean.read().count()) == (1, 1)


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    raw_rows = [
        sample(1, 0),
        sample(2, 1, None),
        sample(3, 1),
        sample(4, 2, device_id=None),
    ]
    clean_rows = [sample(9, 0, None, is_anomaly=True), sample(2, 2, device_id=None)]
    data_dir = write_tables(
        tmp_path / "in", telemetry_raw=raw_rows, telemetry_clean=clean_rows
    )
    lake_dir = str(tmp_path)
    backfilled_df = ingest.clean_backfill_job(spark, data_dir, output_dir=lake_dir)
    assert collect_column(backfilled_df, "system_power_watt", "raw_id") == [0.0, 100.0]
    assert ingest.clean_backfill_job(spark, data_dir, output_dir=lake_dir).count() == 0

    written_rows = collect_rows(read_table(spark, lake_dir, "telemetry_clean"), "id")
    assert len({row["id"] for row in written_rows}) == 4
    assert written_rows[2:] == collect_rows(
        read_table(spark, data_dir, "telemetry_clean"), "id"
    )


def test_incremental_load_appends_late_rows_and_range_reads_prune_partitions(
    spark, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    initial_rows = [sample(1, -10), sample(2, 10), sample(3, 10, timestamp_utc="?")]
    late_rows = [sample(4, 20, timestamp_utc="2025-04-08T07:00:00+08:00")]
    for name, rows in (("first", initial_rows), ("second", initial_rows + late_rows)):
        daily_df = ingest.telemetry_store_job(
            spark,
            write_tables(tmp_path / name, telemetry_raw=rows),
            output_dir=lake_dir,
        )
    summary = daily_df.select("event_date", "row_count", "late_rows").collect()
    assert sorted(summary) == [(date(2025, 4, 7), 2, 1), (date(2025, 4, 8), 1, 0)]
    assert collect_column(
        spark.read.parquet(f"{lake_dir}/telemetry_raw_unreadable.parquet"), "id", "id"
    ) == [3]

    single_day_df = read_timestamped_samples(
        spark, lake_dir, "telemetry_raw", TimeRange(at(0), at(1440))
    ).select("id")
    assert (
        "(event_date"
        in get_executed_plan(single_day_df).split("PartitionFilters: ")[1].split("]")[0]
    )
    assert collect_column(single_day_df, "id", "id") == [2]


def test_agent_payloads_pass_validation(spark, tmp_path):
    device_info = {
        "device_id": "1",
        "agent_version": "v2",
        "os_type": "Linux",
        "os_version": "6",
    }
    polls = [
        device_info
        | {
            "poll_id": n,
            "polled_at": at(490 + n),
            "gpu_power_draw": str(2 * n),
            "disk_read_bytes": n << 20,
        }
        for n in range(4)
    ]
    data_dir = write_tables(tmp_path / "polls", agent_polls=polls)
    agent.agent_collection_job(
        spark, data_dir, output_dir=str(tmp_path), time_zone="UTC", change_threshold=3
    )

    bodies = [
        line
        for part_file in tmp_path.glob("payloads/*/*.json")
        for line in part_file.read_text().splitlines()
    ]
    payloads = sorted(
        map(json.loads, bodies), key=lambda fields: fields["timestamp_utc"]
    )
    assert [
        (fields["gpu_power_watt"], fields["disk_read_mb_s"]) for fields in payloads
    ] == [(0, 0), (4, 1 / 60)]
    assert all(list(fields) == list(PAYLOAD_FIELDS) for fields in payloads)
    requests_dir = write_tables(
        tmp_path / "posts",
        ingest_requests=[make_ingest_request(*item) for item in enumerate(bodies)],
    )
    assert ingest.request_validation_errors(spark, requests_dir).count() == 0
