"""Incrementally stored ratings match a full recompute, regardless of how the samples are split into loads."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    PADDING_BYTES,
    assert_same_rows,
    make_padding,
    measure_shuffle_bytes,
    fail_after_call,
    collect_rows,
    measure_rows_read,
    run_sql,
    sample,
    run_concurrently,
    new_small_slice_session,
    write_parquet_file,
    write_tables,
)
from wattledger.jobs.ratings import RatedHistory
from wattledger.jobs.samples import store_partitioned_by_day
from wattledger.plans import fleet, fleet_sql
from wattledger.settings import RiskPolicy
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable

REPORTS = [
    "high_risk_latest",
    "fleet_dashboard",
    "daily_ingest_metrics",
    "device_latest_state",
    "device_recent_records",
    "device_fingerprint_history",
    "device_page_job",
    "device_page_lookup",
]


def load(history, folder, rows, policy=RiskPolicy()):
    write_parquet_file(folder / "telemetry_raw.parquet", "telemetry_raw", rows)
    history.load(
        read_table(history.samples.spark, str(folder), "telemetry_raw"), policy
    )


def reference_ratings(stored_rows, baseline="oldest"):
    histories = defaultdict(list)
    for row in sorted(stored_rows, key=lambda row: (row["timestamp_utc"], row["id"])):
        score = None
        if row["device_id"] is not None:
            history = histories[row["device_id"]]
            trusted = [
                fingerprint
                for fingerprint, prior_score in history[-5:]
                if prior_score > 0.7
            ] or [row["fingerprint"]]
            char_pairs = zip(
                trusted[0 if baseline == "oldest" else -1], row["fingerprint"]
            )
            history.append(
                (
                    row["fingerprint"],
                    score := sum(left == right for left, right in char_pairs) / 16,
                )
            )
        yield {"id": row["id"], "similarity_score": score}


def make_random_loads(seed):
    """Build loads with a few interleaved fingerprints, many sparse days and some unparseable timestamps."""
    rng, loads = Random(seed), [[], [], []]
    for n in range(700):
        row = sample(
            n,
            -1440 * rng.randrange(9) - rng.randrange(30),
            os_version=rng.choice("aaabbc"),
        )
        row["device_id"] = rng.choice(["hot"] * 6 + ["1", "2", "", None])
        if rng.random() < 0.1:
            row["timestamp_utc"] = rng.choice(
                ["", "2025-04", "2025-04-0x", "2025-03-99T", "1743984000", "(none)"]
            )
        rng.choices(loads, [90, 8, 2])[0].append(row)
    return loads


def make_alternating_loads():
    """Alternate two fingerprints so the earliest stays trusted, then load a late, earlier sample with the other one."""
    history = [
        sample(n, 1440 * (n // 20) + n % 20, os_version="ab"[n % 2]) for n in range(240)
    ]
    return [history, [sample(999, -1, os_version="b")]]


def make_appended_loads():
    rows = [sample(n, n, os_version="aaaaaaaaaaaabbbbbbbbcb"[n]) for n in range(22)]
    return [rows[:14], rows[14:16], rows[16:]]


LOADS = {
    "random": (make_random_loads(1), "oldest"),
    "random, latest baseline": (make_random_loads(2), "latest"),
    "a change that never dies out": (make_alternating_loads(), "oldest"),
    "in order": (make_appended_loads(), "oldest"),
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    session = new_small_slice_session(spark)
    folders = {name: tmp_path_factory.mktemp("loads") for name in LOADS}

    def run(name):
        history, (loads, baseline) = (
            RatedHistory.at(session, str(folders[name])),
            LOADS[name],
        )
        for rows in loads:
            load(history, folders[name], rows, RiskPolicy(baseline=baseline))
        return history

    yield from run_concurrently(run, LOADS)


@pytest.fixture(scope="module")
def odd_ratings(spark, odd_dir, tmp_path_factory):
    """Interrupt the job between the two commits of its second load, then rerun it."""
    folder = str(tmp_path_factory.mktemp("ratings"))
    with fail_after_call(VersionedTable, "upsert", 3), pytest.raises(InterruptedError):
        fleet.rated_history_job(spark, odd_dir, output_dir=folder)
    return folder, fleet.rated_history_job(spark, odd_dir, output_dir=folder)


@pytest.mark.parametrize("name", LOADS)
def test_incremental_ratings_match_reference(loaded, name):
    history, (loads, baseline) = loaded[name].result(), LOADS[name]
    stored_rows = collect_rows(history.samples.read())
    assert sorted(row["id"] for row in stored_rows) == sorted(
        row["id"] for rows in loads for row in rows
    )
    expected = list(reference_ratings(stored_rows, baseline))
    assert_same_rows(history.samples.read().select(*expected[0]), expected)

    for summary in collect_rows(history.summaries.read()):
        device_rows = [
            row for row in stored_rows if row["device_id"] == summary["device_id"]
        ]
        latest_rows = sorted(
            device_rows, key=lambda row: (row["timestamp_utc"], row["id"]), reverse=True
        )[:10]
        assert summary["total_records"] == len(device_rows)
        assert summary["recent"] == [
            {field: row[field] for field in summary["recent"][0]} for row in latest_rows
        ]


def test_restart_leaves_no_duplicate_rows_or_stale_ratings(odd_ratings, odd_dir):
    assert_same_rows(odd_ratings[1], run_sql(odd_dir, fleet_sql.RATED_HISTORY_JOB))
    assert odd_ratings[1].where("write_kind = 'updated'").count() > 0


@pytest.mark.parametrize("name", REPORTS)
def test_reports_from_stored_ratings_match_full_recompute_without_python_udfs(
    spark, odd_ratings, odd_dir, name
):
    report_df = getattr(fleet, name)(spark, odd_dir, ratings_dir=odd_ratings[0])
    assert_same_rows(report_df, run_sql(odd_dir, getattr(fleet_sql, name.upper())))
    assert "InArrow" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert not any("telemetry_raw" in file for file in report_df.inputFiles())


def test_unknown_device_is_reported_as_not_found(spark, odd_ratings, odd_dir):
    pages_df = fleet.device_page_lookup(
        spark, odd_dir, ratings_dir=odd_ratings[0], devices=["255", "nobody", "255"]
    )
    known, unknown = collect_rows(pages_df, "device_id")
    assert (known["found"], len(known["recent_records"])) == (True, 10)
    assert {name: value for name, value in unknown.items() if value is not None} == {
        "device_id": "nobody",
        "found": 0,
    }


def test_rejects_ratings_stored_under_different_policy(spark, odd_ratings, odd_dir):
    with pytest.raises(ValueError, match="was rated under"):
        fleet.high_risk_latest(
            spark,
            odd_dir,
            ratings_dir=odd_ratings[0],
            policy=RiskPolicy(baseline="latest"),
        )


def test_rows_read_by_small_load_do_not_grow_with_history(spark, tmp_path):
    def measure_incremental_load(history_days):
        """Count rows read to load one on-time sample and one that is two days late with a different fingerprint."""
        folder = tmp_path / str(history_days)
        history = RatedHistory.at(spark, str(folder))
        load(
            history,
            folder,
            [
                sample(n, -18 * n - 1, device_id=str(n % 2))
                for n in range(80 * history_days)
            ],
        )
        new_rows = [
            sample(9000, 5, device_id="0"),
            sample(9001, -2500, os_version="new"),
        ]
        rows_read = measure_rows_read(spark, lambda: load(history, folder, new_rows))
        assert history.samples.read().where("last_load = 2").count() == 2
        return rows_read

    assert 0 < measure_incremental_load(40) <= measure_incremental_load(4)


def test_load_does_not_shuffle_duplicate_samples_or_unaffected_devices(spark, tmp_path):
    """All devices but one get a late sample, and all stored samples are redelivered."""
    history = RatedHistory.at(spark, str(tmp_path))
    stored_rows = [sample(n, 10, device_id=str(n)) for n in range(100)]
    stored_rows += [
        sample(
            100 + n, n, device_id="5x", location=make_padding(n) if n < 200 else None
        )
        for n in range(210)
    ]
    late_rows = [sample(1000 + n, 5, device_id=str(n)) for n in range(100)]
    load(history, tmp_path, stored_rows)
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: load(history, tmp_path, stored_rows + late_rows)
    )
    assert history.samples.read().count() == 410
    assert shuffle_bytes < 200 * PADDING_BYTES


def test_single_device_lookup_scans_small_fraction_of_large_table(
    spark, small_dir, tmp_path
):
    week_df = read_table(spark, small_dir, "telemetry_raw").where(
        "timestamp_utc BETWEEN '2025-04-02' AND '2025-04-09'"
    )
    copy_index = F.col("copy")
    lake_dir = str(tmp_path)
    samples_df = week_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(999)))
    ).withColumns(
        {
            "id": F.col("id") * 1000 + copy_index,
            "device_id": F.concat("device_id", F.lit("-"), copy_index),
        }
    )
    counts_df = week_df.dropna(subset="device_id").groupBy("device_id").count()
    median_device = collect_rows(counts_df, "count")[counts_df.count() // 2]
    device_id = f"{median_device['device_id']}-500"
    total_rows = 1000 * week_df.count()
    store_partitioned_by_day(samples_df.drop("copy"), "telemetry_raw", lake_dir)
    RatedHistory.at(spark, lake_dir).load(samples_df)

    for plan, options in (
        (fleet.device_details, {}),
        (fleet.device_page_lookup, {"ratings_dir": lake_dir}),
    ):
        pages = []
        rows_read = measure_rows_read(
            spark,
            lambda: pages.extend(
                plan(spark, lake_dir, devices=[device_id], **options).collect()
            ),
        )
        assert [page.total_records for page in pages] == [median_device["count"]]
        assert 0 < rows_read < 0.05 * total_rows
    # This id is within the min/max range of every file and of a Parquet page in each, so only bloom filters can prune it.
    assert (
        measure_rows_read(
            spark,
            lambda: fleet.device_details(
                spark, lake_dir, devices=[f"{device_id}x"]
            ).collect(),
        )
        == 0
    )


def test_samples_with_null_device_id_are_stored_unrated(spark, tmp_path):
    data_dir = write_tables(tmp_path, telemetry_raw=[sample(1, 0, device_id=None)])
    assert fleet.rated_history_job(spark, data_dir, output_dir=data_dir).count() == 0
    (row,) = collect_rows(RatedHistory.at(spark, data_dir).samples.read())
    assert (row["id"], row["fingerprint"], row["risk_level"]) == (1, None, None)
