"""Each minute is published once, and late samples are recorded as corrections."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    at,
    fail_after_call,
    read_rows,
    collect_rows,
    run_sql,
    sample,
    write_part_files,
)
from wattledger.plans.streams import stream_minute_close_job
from wattledger.plans.streams_sql import STREAM_MINUTE_CLOSE_JOB, STREAM_MINUTE_POWER
from wattledger.sources.appended import AppendTable
from wattledger.streaming.feed import StreamInput


def test_minute_closes_exactly_ten_minutes_after_its_end_and_is_never_rewritten(
    spark, tmp_path
):
    def run(*rows):
        write_part_files(tmp_path, "telemetry_clean", [rows])
        result = stream_minute_close_job(spark, str(tmp_path), output_dir=str(tmp_path))
        return [
            tuple(row.values())[1:]
            for row in collect_rows(result.where("device_id = '1'"), "minute_start")
        ]

    def read_published_files():
        return {
            file: file.read_bytes()
            for file in tmp_path.glob("closed_minutes.parquet/*/*.parquet")
        }

    before_cutoff = sample(2, 10.999, device_id="2", created_at=at(10.999))
    clock_ahead = sample(3, 500, device_id="2", created_at=at(10.999))
    slow_upload = sample(4, 0.5, 20.0, created_at=at(30))
    assert run(sample(1, 0, 10.0), before_cutoff, clock_ahead, slow_upload) == [
        (at(0), False, 2, 15, 0, 15, 20)
    ]
    assert not read_published_files()

    at_cutoff = sample(5, 11, device_id="2", created_at=at(31))
    assert run(at_cutoff, sample(6, 0.9, 90.0, created_at=at(31))) == [
        (at(0), True, 2, 15, 1, 40, 90)
    ]
    files_before = read_published_files()

    days_late = sample(7, -9000, 7.0, created_at=at(32))
    assert run(days_late) == [
        (at(-9000), True, 0, None, 1, 7, 7),
        (at(0), True, 2, 15, 1, 40, 90),
    ]
    assert read_published_files() == files_before
    assert [
        row["mean_power_w"] for row in read_rows(str(tmp_path), "closed_minutes")
    ] == [15]
    assert sorted(
        row["id"] for row in read_rows(str(tmp_path), "minute_corrections")
    ) == [6, 7]


def test_closed_minutes_plus_corrections_match_revised_minutes_after_restart(
    spark, odd_dir, tmp_path
):
    def run():
        return stream_minute_close_job(
            spark, odd_dir, output_dir=str(tmp_path), feed=StreamInput(waves=2)
        )

    with fail_after_call(AppendTable, "append", 3), pytest.raises(
        StreamingQueryException, match="made up"
    ):
        run()
    minutes_df = run()
    assert_same_rows(minutes_df, run_sql(odd_dir, STREAM_MINUTE_CLOSE_JOB))
    total_count_expr = "timely_count + late_count AS sample_count"
    revised_df = minutes_df.selectExpr(
        "device_id", "minute_start", total_count_expr, "mean_power_w", "peak_power_w"
    )
    assert_same_rows(revised_df, run_sql(odd_dir, STREAM_MINUTE_POWER))
