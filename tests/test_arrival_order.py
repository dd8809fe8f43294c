"""Tests that order-dependent streams return the same rows however input is split into files and micro-batches."""

from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    read_rows,
    run_sql,
    sample,
    run_concurrently,
    new_small_slice_session,
    write_parquet_file,
    write_part_files,
)
from wattledger.plans import streams, streams_sql
from wattledger.sources.appended import AppendTable
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.feed import StreamInput

ARRIVAL_COLUMN_BY_TABLE = {
    "telemetry_raw": "created_at",
    "telemetry_clean": "created_at",
    "ingest_requests": "received_at",
    "registry_requests": "requested_at",
}
ORDERED_STREAMS = [
    "stream_whitelist_job",
    "stream_change_gate",
    "stream_fingerprint_risk",
    "stream_sample_dedup",
    "stream_quota_alert_job",
    "stream_minute_close_job",
]
CASES = [
    (name, files_per_batch)
    for name in ORDERED_STREAMS
    for files_per_batch in (1, 2, 1000)
]


@pytest.fixture(scope="module")
def shuffled(odd_dir, tmp_path_factory):
    """Write the edge-case tables twice: as single files, and as out-of-order part files that overlap in time.

    Registry requests are interleaved with ingest requests, so the ordering across the two tables matters.
    """
    single_file_dir = tmp_path_factory.mktemp("whole")
    multi_file_dir = tmp_path_factory.mktemp("parts")
    rng = Random(3)
    for name in ("device_registry", "quota_settings"):
        for data_dir in (single_file_dir, multi_file_dir):
            write_parquet_file(
                data_dir / f"{name}.parquet", name, read_rows(odd_dir, name)
            )
    for name, arrival_col in ARRIVAL_COLUMN_BY_TABLE.items():
        rows = read_rows(odd_dir, name)
        if name == "registry_requests":
            rows = [row | {arrival_col: at(rng.randrange(200))} for row in rows]
        write_parquet_file(single_file_dir / f"{name}.parquet", name, rows)
        files = [[], [], []]
        for index, row in enumerate(sorted(rows, key=lambda row: row[arrival_col])):
            files[min(2, int(2.5 * index / len(rows) + rng.random() / 2))].append(row)
        write_part_files(
            multi_file_dir,
            name,
            [files[1], files[0], files[2]] if name != "registry_requests" else [rows],
        )
    return str(single_file_dir), str(multi_file_dir)


@pytest.fixture(scope="module")
def results(spark, shuffled):
    session = new_small_slice_session(spark)

    def run_case(case):
        name, files_per_batch = case
        return getattr(streams, name)(
            session, shuffled[1], feed=StreamInput(files_per_batch=files_per_batch)
        ).toArrow()

    yield from run_concurrently(run_case, CASES)


@pytest.mark.parametrize(("name", "files_per_batch"), CASES)
def test_output_is_independent_of_files_per_batch(
    results, shuffled, name, files_per_batch
):
    assert_same_rows(
        results[name, files_per_batch].result(),
        run_sql(shuffled[0], getattr(streams_sql, name.upper())),
    )


@pytest.mark.parametrize(
    ("name", "owner", "method", "nth_call"),
    [
        ("stream_change_gate", VersionedTable, "upsert", 2),
        ("stream_sample_dedup", AppendTable, "append", 1),
    ],
)
def test_restart_with_different_batch_size_gives_same_output(
    spark, shuffled, tmp_path, name, owner, method, nth_call
):
    def run_stream(files_per_batch):
        stream_input = StreamInput(files_per_batch=files_per_batch)
        return getattr(streams, name)(
            spark, shuffled[1], output_dir=str(tmp_path), feed=stream_input
        )

    with fail_after_call(owner, method, nth_call), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run_stream(1)
    assert_same_rows(
        run_stream(2), run_sql(shuffled[0], getattr(streams_sql, name.upper()))
    )


class BatchRecorder:
    """A streaming job that records the ids in each micro-batch. A row arrives ``id // 10`` minutes after midnight."""

    def __init__(self, spark, data_dir, tables=("telemetry_raw",)):
        self.spark = spark
        self.folder = data_dir
        self.tables = tables
        self.batches = []

    def add(self, *ids_per_file, table="telemetry_raw", name="part"):
        write_part_files(
            self.folder,
            table,
            ([sample(n, n // 10) for n in ids] for ids in ids_per_file),
            name,
        )

    def run(self, crash=False):
        def process_batch(batch):
            self.batches.append(
                sorted(row.id for df in batch.rows for row in df.collect())
            )
            if crash:
                raise InterruptedError("a crash that is made up for the test")

        tables = dict.fromkeys(self.tables, ["id"])
        StreamInput(files_per_batch=1).run_in_order(
            self.spark,
            str(self.folder),
            tables,
            f"{self.folder}/progress",
            process_batch,
        )
        return self.batches

    def copied(self):
        files = self.folder.glob("progress/reorder/waiting-*/*/*.parquet")
        return sorted(
            n for file in files for n in pq.read_table(file)["id"].to_pylist()
        )


def test_buffers_only_overlapping_rows_and_keeps_tied_timestamps_in_one_batch(
    spark, tmp_path
):
    job = BatchRecorder(spark, tmp_path)
    job.add(
        [70, 80], [10, 20, 30, 50], [], [31, 40], [60, 90], name="odd [name] {100%}"
    )
    assert job.run() == [[10, 20], [30, 31, 40, 50], [60, 70, 80, 90]]
    assert job.copied() == [30, 50]


def test_retry_replays_same_batch_and_late_file_is_not_dropped(spark, tmp_path):
    job = BatchRecorder(spark, tmp_path)
    job.add([10, 20, 50], [30, 60])
    with pytest.raises(StreamingQueryException, match="made up"):
        job.run(crash=True)
    job.add([0, 40])
    assert job.run() == [[10, 20], [10, 20], [0, 30, 40, 50, 60]]


def test_files_added_after_stream_drains_are_ordered_among_themselves(spark, tmp_path):
    job = BatchRecorder(spark, tmp_path)
    job.add([90])
    job.run()
    job.add([20, 40], [10, 50], [30])
    assert job.run() == [[90], [10, 20], [30, 40, 50]]


def test_directory_source_stays_aligned_with_single_file_source_batches(
    spark, tmp_path
):
    job = BatchRecorder(spark, tmp_path, ("telemetry_raw", "telemetry_clean"))
    job.add(range(0, 900, 70))
    write_parquet_file(
        tmp_path / "telemetry_clean.parquet",
        "telemetry_clean",
        [sample(n, n // 10) for n in range(1, 900, 90)],
    )
    batches = job.run()
    assert len(batches) == 3 and all(
        earlier[-1] // 10 < later[0] // 10 for earlier, later in pairwise(batches)
    )
    assert sum(batches, []) == sorted([*range(0, 900, 70), *range(1, 900, 90)])
