"""Sliced windows and sequential rules match a single ordered pass, regardless of how a key is split."""

from itertools import accumulate, pairwise
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    spark_conf,
    collect_column,
)
from wattledger.operators.fingerprints import FingerprintHistoryRule, score_fingerprints
from wattledger.operators.gates import ChangeGate, flag_significant_changes
from wattledger.operators.ordered import (
    SLICE_COL,
    SLICE_ROWS_CONF,
    Ordering,
    PreviousValue,
    RunningSum,
    GroupTotal,
)
from wattledger.settings import RiskPolicy

# With the first fingerprint as the baseline, the second is medium risk and the rest are high risk.
FINGERPRINTS = ["a" * 16, "a" * 13 + "bbb", "a" * 10 + "b" * 6, "c" * 16]


def make_readings_df(spark, values):
    rows = [
        {"id": index, "device_id": "1", "cpu_power_watt": value}
        for index, value in enumerate(values)
    ]
    return make_df(spark, rows).withColumns(
        {"gpu_power_watt": F.lit(None), "memory_used_mb": F.lit(1.0)}
    )


def compute_state_from_slices(rule, slices):
    """Compute the final state by combining per-slice summaries instead of running the slices sequentially."""
    hints = [None] * len(slices)
    for shortcut in rule.shortcuts:
        chunked = (
            [rows[start : start + 4] for start in range(0, len(rows), 4)]
            for rows in slices
        )
        hints = list(
            accumulate([None, *map(shortcut.digest, hints, chunked)], shortcut.leap)
        )
    return hints[-1]


def split_rows(rows, split_points):
    bounds = sorted(
        {0, len(rows), *(point for point in split_points if point < len(rows))}
    )
    return [rows[start:stop] for start, stop in pairwise(bounds)]


@pytest.mark.usefixtures("tiny_slices")
def test_sliced_windows_match_native_windows(spark):
    rng = Random(1)
    df = make_df(
        spark,
        [
            {
                "key": rng.choice(["hot"] * 30 + ["warm"] * 9 + [f"cold {row_id % 5}"]),
                "time": rng.choice(
                    [None, "", "stuck", "stuck", 'é"\\', str(rng.random())]
                ),
                "id": row_id,
                "part": rng.randrange(3),
                "rare": row_id if rng.random() < 0.03 else None,
            }
            for row_id in range(600)
        ],
    )
    ordering = Ordering.balanced(df, ["key"], ["time", "id"])
    assert ordering.is_cut
    measures = {
        "sum": RunningSum(F.col("id")),
        "last": PreviousValue(F.col("rare")),
        "all": GroupTotal(F.col("id")),
    }
    for extra_keys in ([], ["part"]):
        group_window = Window.partitionBy("key", *extra_keys)
        ordered_window = group_window.orderBy("time", "id")
        native_columns = {
            "sum": F.sum("id").over(ordered_window),
            "last": F.last("rare", True).over(
                ordered_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "all": F.sum("id").over(group_window),
        }
        assert_same_rows(
            ordering.with_columns(df, measures, extra_keys),
            df.withColumns(native_columns),
        )


def test_hot_key_with_constant_timestamp_is_split_evenly(spark):
    df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 997) AS key", "'stuck' AS time"
    )
    with spark_conf(spark, {SLICE_ROWS_CONF: 1000}):
        sliced_df = Ordering.balanced(df, ["key"], ["time", "id"]).mark(df)
    slice_counts = collect_rows(sliced_df.groupBy("key", SLICE_COL).count())
    assert max(row["count"] for row in slice_counts) < 4500
    assert {row[SLICE_COL] for row in slice_counts if row["key"] != -1} == {0}


def test_planning_scales_to_many_slice_boundaries(spark):
    df = spark.range(200_000).selectExpr("id", "'hot' AS key")
    with spark_conf(spark, {SLICE_ROWS_CONF: 8, "spark.sql.shuffle.partitions": 1024}):
        ordering = Ordering.balanced(df, ["key"], ["id"])
    numbered_df = ordering.with_columns(
        ordering.mark(df), {"place": RunningSum(F.lit(1))}
    )
    last_slice, mismatch_count = numbered_df.agg(
        F.max(SLICE_COL), F.count_if(F.col("place") != F.col("id") + 1)
    ).first()
    assert last_slice in (
        16_383,
        16_384,
    )  # The last of the 16,384 boundaries may fall on the last row
    assert mismatch_count == 0


def test_plan_without_hot_keys_has_one_shuffle_and_no_join(spark):
    df = spark.range(1000).selectExpr("id", "id % 10 AS key")
    summed_df = Ordering.balanced(df, ["key"], ["id"]).with_columns(
        df, {"sum": RunningSum(F.col("id"))}
    )
    plan = get_executed_plan(summed_df)
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(*[st.sampled_from([-6, -2, -0.5, 0, 0, 0, 0.5, 2, 5])] * 3),
        min_size=1,
        max_size=60,
    ),
    st.lists(st.integers(1, 60), max_size=6),
)
def test_change_gate_sliced_state_matches_sequential_run(deltas, split_points):
    readings = accumulate(deltas, lambda acc, delta: tuple(map(sum, zip(acc, delta))))
    rows = [(index, *values, 0) for index, values in enumerate(readings)]
    rule = ChangeGate(5.0)
    assert (
        compute_state_from_slices(rule, split_rows(rows, split_points))
        == rule.run(None, rows)[0]
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(-8, 0), st.sampled_from(FINGERPRINTS)),
        min_size=1,
        max_size=50,
    ),
    st.lists(st.integers(1, 50), max_size=8),
)
def test_fingerprint_history_sliced_state_matches_sequential_run(
    arrivals, split_points
):
    rows = [
        (index + offset, index, fingerprint, -1)
        for index, (offset, fingerprint) in enumerate(arrivals)
    ]
    rule = FingerprintHistoryRule(RiskPolicy())
    assert (
        compute_state_from_slices(rule, split_rows(rows, split_points))
        == rule.run(None, rows)[0]
    )


def test_skipped_rows_never_become_the_baseline(spark):
    df = make_readings_df(
        spark, [0.0, 3.0, 6.0, 10.0, 11.5, 16.5000004, 16.500001, None]
    )
    flagged_df = flag_significant_changes(df, Ordering(["device_id"], ["id"]), "id")
    assert collect_column(flagged_df, "kept", "id") == [
        True,
        False,
        True,
        False,
        True,
        False,
        True,
        True,
    ]
    assert collect_column(flagged_df, "baseline_id", "id") == [
        None,
        0,
        0,
        2,
        2,
        4,
        4,
        6,
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_slow_drift_is_flagged_correctly_across_slices(spark):
    df = make_readings_df(spark, [index * 0.11 for index in range(500)])
    flagged_df = flag_significant_changes(
        df, Ordering.balanced(df, ["device_id"], ["id"]), "id"
    )
    assert collect_column(flagged_df.where("kept"), "id", "id") == list(
        range(0, 500, 46)
    )


@pytest.mark.parametrize(
    ("policy", "shown", "levels"),
    [
        (
            RiskPolicy(),
            [0, 3, 3, 3, 3, 3, 3, 3],
            "low high high high high high low low",
        ),
        (RiskPolicy(), [0, 1, 2], "low medium high"),
        (RiskPolicy(baseline="latest"), [0, 1, 2], "low medium medium"),
        (RiskPolicy(check_fingerprints=False), [0, 3], "low low"),
    ],
)
def test_risk_policies(spark, policy, shown, levels):
    rows = [
        {
            "id": index,
            "device_id": "1",
            "timestamp_utc": "",
            "fingerprint": FINGERPRINTS[fingerprint_index],
        }
        for index, fingerprint_index in enumerate(shown)
    ]
    scored_df = score_fingerprints(
        make_df(spark, rows), Ordering(["device_id"], ["id"]), policy
    )
    assert collect_column(scored_df, "risk_level", "id") == levels.split()
