"""Tests for CSV backup files: parity with Python's CSV reader and lossless round trips."""

import csv
import io
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.odd_fleet import (
    EDGE_CASE_TEXTS,
    make_backup_file,
    csv_text,
    payload,
    make_ingest_request,
)
from tests.support import (
    assert_same_rows,
    read_rows,
    reference_parse_instant,
    run_sql,
    collect_column,
    write_tables,
)
from wattledger.operators.backups import parse_backup_files
from wattledger.plans import emissions, ingest, ingest_sql
from wattledger.sources.schemas import (
    ACCEPTED_RANGES,
    AGENT_FIELD_NAMES,
    MEASUREMENTS,
    SAMPLE_FIELDS,
)
from wattledger.sources.tables import read_table


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def reference_parse_record(header, fields):
    """Parse a CSV record into sample fields, returning None if it is invalid."""
    fields_by_name = dict(zip(header, fields))
    values = {
        name: fields_by_name.get(AGENT_FIELD_NAMES.get(name, name))
        for name in SAMPLE_FIELDS
    }
    if len(fields) != len(header) or None in values.values():
        return None
    for name in MEASUREMENTS:
        if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", values[name]):
            return None
        values[name] = float(values[name])
        if (
            name in ACCEPTED_RANGES
            and not 0 <= values[name] <= ACCEPTED_RANGES[name][1]
        ):
            return None
    return values


def read_backup_records(data_dir):
    for file in read_rows(data_dir, "backup_files"):
        records = [
            record
            for record in csv.reader(io.StringIO(file["csv_text"] or "", newline=""))
            if record
        ]
        for record_no, fields in enumerate(records[1:], start=1):
            yield file["file_id"], record_no, reference_parse_record(records[0], fields)


def test_replay_inserts_each_new_sample_exactly_once(spark, data_dir, tmp_path):
    existing_keys = {
        (row["device_id"], row["timestamp_utc"])
        for row in read_rows(data_dir, "telemetry_raw")
    }
    file_ids_by_sample = defaultdict(list)
    invalid_records = []
    for file_id, record_no, values in read_backup_records(data_dir):
        if values is None:
            invalid_records.append({"file_id": file_id, "record_no": record_no})
        elif (values["device_id"], values["timestamp_utc"]) not in existing_keys:
            file_ids_by_sample[tuple(values.items())].append(file_id)
    expected = [
        dict(values, copies=len(ids), first_file_id=min(ids))
        for values, ids in file_ids_by_sample.items()
    ]

    assert_same_rows(
        ingest.backup_replay_job(spark, data_dir, output_dir=str(tmp_path)), expected
    )
    assert (
        ingest.backup_replay_job(spark, data_dir, output_dir=str(tmp_path)).count() == 0
    )
    ids = collect_column(read_table(spark, str(tmp_path), "telemetry_raw"), "id", "id")
    assert len(ids) == len(set(ids)) == len(expected)
    quarantine_df = spark.read.parquet(f"{tmp_path}/backup_quarantine.parquet")
    for invalid_df in (quarantine_df, ingest.backup_invalid_records(spark, data_dir)):
        assert_same_rows(invalid_df.select("file_id", "record_no"), invalid_records)


def test_malformed_quoting_matches_python_csv_reader(spark, tmp_path):
    # Synthetic test data, intentionally malformed.
    suffixes = [
        '5" disk',
        '"closed"after',
        '"never closed\nx,y',
        '""',
        '"a""b"',
        ' "a,b"',
        'a"\n',
        '"a"b"c',
    ]
    prefix = csv_text([payload(location="")], list(SAMPLE_FIELDS)).rstrip("\n")
    files = [
        make_backup_file(file_id, prefix + suffix)
        for file_id, suffix in enumerate(suffixes)
    ]
    data_dir = write_tables(tmp_path, backup_files=files)
    valid_df = parse_backup_files(read_table(spark, data_dir, "backup_files")).where(
        "reason IS NULL"
    )
    expected = [
        values["location"] for _, _, values in read_backup_records(data_dir) if values
    ]
    assert collect_column(valid_df, "location", "file_id") == expected


def test_large_file_is_parsed_by_multiple_tasks(spark, tmp_path):
    large_file = make_backup_file(
        1, csv_text([payload()] * 12_000, list(SAMPLE_FIELDS))
    )
    records_df = parse_backup_files(
        read_table(
            spark, write_tables(tmp_path, backup_files=[large_file]), "backup_files"
        )
    )
    rows_per_task = collect_column(
        records_df.where("reason IS NULL").groupBy(F.spark_partition_id()).count(),
        "count",
        "count",
    )
    assert len(rows_per_task) > 1 and sum(rows_per_task) == 12_000


def test_exported_samples_round_trip_and_can_be_replayed(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        '""',
        "\n",
        " ",
        "null",
        "nul\0byte",
        "\ufeffmark",
        "x" * 40_000,
    ] * 20
    # Dummy certificate, intentionally invalid.
    requests = [
        make_ingest_request(
            n, payload(cpu_power_watt=n / 7, gpu_model=text, location=text, cpu_count=n)
        )
        | {"mac_address": "aa", "device_certificate": "wrong"}
        for n, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", ingest_requests=requests)
    lake_dir = str(tmp_path / "lake")
    exported_df = ingest.backup_export_job(spark, data_dir, output_dir=str(tmp_path))
    assert collect_column(exported_df, "gpu_model", "request_id") == texts
    assert collect_column(exported_df, "cpu", "request_id") == [
        n / 7 for n in range(len(texts))
    ]

    contents = [
        path.read_bytes().decode() for path in tmp_path.glob("refused_samples/*/*.csv")
    ]
    records_per_file = [
        len(list(csv.DictReader(io.StringIO(content, newline=""))))
        for content in contents
    ]
    assert (max(records_per_file), sum(records_per_file)) == (50, len(texts))

    ingest.backup_replay_job(
        spark, data_dir, output_dir=lake_dir, csv_dir=f"{tmp_path}/refused_samples"
    )
    assert (
        collect_column(
            read_table(spark, lake_dir, "telemetry_raw"), "location", "cpu_count"
        )
        == texts
    )


def test_daily_emissions_deduplicate_samples_across_sources(spark, data_dir):
    sources = {
        "stored_samples": read_rows(data_dir, "telemetry_raw"),
        "posted_samples": run_sql(data_dir, ingest_sql.INGEST_JOB).to_pylist(),
        "backup_samples": [
            values for _, _, values in read_backup_records(data_dir) if values
        ],
    }
    deduplicated = {}
    for source, rows in sources.items():
        valid_rows = [
            row
            for row in rows
            if None not in (row["device_id"], row["system_power_watt"])
        ]
        for row in sorted(valid_rows, key=lambda row: -row["system_power_watt"]):
            if timestamp := reference_parse_instant(row["timestamp_utc"]):
                deduplicated.setdefault(
                    (row["device_id"], timestamp), (source, row["system_power_watt"])
                )
    daily_totals = defaultdict(
        lambda: dict.fromkeys(sources, 0) | {"energy_kwh": 0.0, "co2_kg": 0.0}
    )
    for (device, timestamp), (source, watts) in deduplicated.items():
        totals = daily_totals[device, timestamp.date()]
        totals[source] += 1
        totals["energy_kwh"] += watts / 60000
        totals["co2_kg"] += watts / 60000 * 0.502
    expected = [
        {"device_id": device, "event_date": date, **totals}
        for (device, date), totals in daily_totals.items()
    ]
    assert_same_rows(emissions.all_source_daily_emissions(spark, data_dir), expected)
