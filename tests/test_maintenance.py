"""Jobs that modify stored tables are idempotent and safe to rerun after an interruption."""

from unittest.mock import patch

import pytest

from tests.odd_fleet import make_ingest_request
from tests.support import (
    assert_same_rows,
    at,
    collect_rows,
    sample,
    collect_column,
    write_tables,
)
from wattledger.plans import emissions, forecasts, registry
from wattledger.sources.files import Folder
from wattledger.sources.schemas import TABLES
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable

REGISTRY_ENTRY = {
    "id": 5,
    "mac_address": "AA:BB",
    "device_name": "old",
    "user_name": "Ann",
    "is_active": True,
}


def call(request_id, minutes, request_type, mac_address):
    name_fields = {"device_name": f"pc {request_id}", "user_name": "Bo"}
    return name_fields | {
        "request_id": request_id,
        "requested_at": at(minutes),
        "request_type": request_type,
        "mac_address": mac_address,
    }


def fail_before_commit():
    return patch.object(Folder, "write_text", side_effect=InterruptedError)


def test_registry_requests_are_applied_exactly_once(spark, tmp_path):
    requests = [
        call(1, 10, "add", "aa-bb"),
        call(2, 20, "remove", "AA:BB"),
        call(3, 30, "add", None),
    ]
    lake_dir = str(tmp_path / "lake")
    first_dir = write_tables(
        tmp_path / "first", device_registry=[REGISTRY_ENTRY], registry_requests=requests
    )
    merged = collect_rows(
        registry.registry_merge_job(spark, first_dir, output_dir=lake_dir)
    )
    assert [(row["device_name"], row["is_active"]) for row in merged] == [
        ("old", False)
    ]

    with_late_request = [*requests, call(4, 0, "add", "cc")]
    second_dir = write_tables(
        tmp_path / "second",
        device_registry=[REGISTRY_ENTRY],
        registry_requests=with_late_request,
    )
    with fail_before_commit(), pytest.raises(InterruptedError):
        registry.registry_merge_job(spark, second_dir, output_dir=lake_dir)
    assert collect_rows(registry.registry_entries(spark, lake_dir)) == merged

    registry.registry_merge_job(spark, second_dir, output_dir=lake_dir)
    entries_df = read_table(spark, lake_dir, "device_registry").select(
        "mac_address", "device_name", "is_active", "id"
    )
    old, new = sorted(entries_df.collect())
    assert (old, new[:3]) == (("AA:BB", "old", False, 5), ("CC", "pc 4", True))
    assert new.id > 5
    assert collect_column(
        spark.read.parquet(f"{lake_dir}/registry_quarantine.parquet"),
        "reason",
        "reason",
    ) == ["no address"]
    assert (
        registry.registry_entries(spark, lake_dir, addresses=["aa-bb", "zz"]).count()
        == 1
    )


def test_jobs_read_merged_registry_from_their_data_dir(spark, tmp_path):
    lake_dir = write_tables(
        tmp_path,
        device_registry=[REGISTRY_ENTRY],
        registry_requests=[call(1, 0, "remove", "aa-bb")],
    )
    assert registry.registry_active_devices(spark, lake_dir).count() == 1
    registry.registry_merge_job(spark, lake_dir, output_dir=lake_dir)
    assert registry.registry_active_devices(spark, lake_dir).count() == 0


def test_last_seen_update_is_idempotent_and_preserves_other_columns(spark, tmp_path):
    # The certificate is a dummy value.
    requests = [
        make_ingest_request(7, None, mac_address="aa-bb", device_certificate="any")
    ]
    data_dir = write_tables(
        tmp_path / "in", device_registry=[REGISTRY_ENTRY], ingest_requests=requests
    )
    lake_dir = str(tmp_path)
    expected = (
        dict.fromkeys(TABLES["device_registry"]) | REGISTRY_ENTRY | {"last_seen": at(7)}
    )
    for _ in range(2):
        registry.registry_last_seen_job(spark, data_dir, output_dir=lake_dir)
        assert collect_rows(read_table(spark, lake_dir, "device_registry")) == [
            expected
        ]


def test_refresh_writes_only_changed_periods_without_double_counting(spark, tmp_path):
    initial_rows = [sample(1, -30_000), sample(2, -30_000, device_id="2")]
    late_rows = [sample(3, -30_000, 300.0, created_at=at(0))]
    lake_dir = str(tmp_path / "lake")
    emissions.period_emissions_refresh(
        spark,
        write_tables(tmp_path / "old", telemetry_clean=initial_rows),
        output_dir=lake_dir,
    )
    data_dir = write_tables(tmp_path / "all", telemetry_clean=initial_rows + late_rows)
    with fail_before_commit(), pytest.raises(InterruptedError):
        emissions.period_emissions_refresh(spark, data_dir, output_dir=lake_dir)

    for _ in range(2):
        periods_df = emissions.period_emissions_refresh(
            spark, data_dir, output_dir=lake_dir
        )
        metrics_df = periods_df.select(
            "device_id", "sample_count", "average_power_watt", "write_kind"
        )
        assert (
            sorted(metrics_df.collect())
            == [("1", 2, 200, "updated")] * 3 + [("2", 1, 100, "kept")] * 3
        )
    latest_version_dir = max(tmp_path.glob("lake/period_totals/v*"))
    assert (
        collect_column(
            spark.read.parquet(str(latest_version_dir)), "device_id", "device_id"
        )
        == ["1"] * 3
    )


def test_forecast_upsert_is_idempotent(spark, odd_dir, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/emission_forecast")
    versions = []
    for _ in range(2):
        forecasts.forecast_upsert_job(spark, odd_dir, output_dir=str(tmp_path))
        versions.append(table.read())
    assert_same_rows(*versions)
    assert table.read().dtypes == list(TABLES["emission_forecast"].items())
