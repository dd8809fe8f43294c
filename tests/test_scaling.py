"""Tests for the physical plan properties that let jobs scale to large, skewed tables."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, at, get_executed_plan, spark_conf
from wattledger.functions.identity import fingerprint, device_attributes
from wattledger.operators.fingerprints import (
    SAMPLE_ORDER,
    score_fingerprints,
    score_samples,
    split_stable_runs,
)
from wattledger.operators.keys import missing_from, filter_known_devices
from wattledger.operators.kpi import hourly_device_kpis, pair_with_forecasts
from wattledger.operators.ordered import Ordering
from wattledger.operators.quota import get_first_alerts, rate_usage
from wattledger.operators.requests import authenticate
from wattledger.operators.thresholds import with_own_thresholds
from wattledger.plans import fleet, kpi, series
from wattledger.settings import RiskPolicy
from wattledger.sources.tables import read_table

# Simulate large tables: disable automatic broadcast joins and lower the AQE skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 3,
}

JOIN_CASES = {
    "authentication": (
        "device_registry",
        lambda df, table_df: authenticate(df, table_df, "key"),
    ),
    "quota": ("quota_settings", rate_usage),
    "alerts": (
        "quota_settings",
        lambda df, table_df: get_first_alerts(rate_usage(df, table_df)),
    ),
    "fleet pairs": ("emission_forecast", pair_with_forecasts),
    "device pairs": (
        "device_forecast",
        lambda df, table_df: hourly_device_kpis(pair_with_forecasts(df, table_df)),
    ),
    "backfill": ("telemetry_clean", missing_from),
    "thresholds": ("telemetry_clean", with_own_thresholds),
}


@pytest.mark.parametrize(("table", "join"), JOIN_CASES.values(), ids=JOIN_CASES)
def test_joins_split_skewed_partitions_when_broadcast_is_disabled(
    spark, odd_dir, table, join
):
    skewed_key = F.expr("if(id % 3 = 0, 255, id)")
    string_columns = (
        "device_id",
        "user_id",
        "mac_address",
        "client_ip",
        "device_certificate",
        "timestamp_utc",
    )
    df = spark.range(0, 30_000, numPartitions=8).withColumns(
        dict.fromkeys(string_columns, skewed_key.cast("string"))
        | dict.fromkeys(("system_power_watt", "daily_usage_kwh"), F.sqrt("id"))
        | {
            "ts": F.timestamp_add("MINUTE", skewed_key - 255, F.lit(at(31))),
            "local_date": F.lit(at(31).date()),
        }
    )
    with spark_conf(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_executed_plan(
            join(df, read_table(spark, odd_dir, table))
        )


def test_lookback_prunes_columns_and_pushes_down_range_filter(spark, odd_dir):
    with spark_conf(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_executed_plan(series.device_lookback_series(spark, odd_dir))
    assert "GreaterThanOrEqual(timestamp_utc,2025-04-06" in plan
    assert (
        "ReadSchema: struct<timestamp_utc:string,system_power_watt:double,device_id:string>"
        in plan
    )


def test_timestamp_is_parsed_once_across_multiple_filters(spark, odd_dir):
    assert get_executed_plan(kpi.kpi_range_pairs(spark, odd_dir)).count("RLIKE") == 1


def test_latest_row_queries_avoid_full_sort_and_shuffle(spark, odd_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        fleet.recently_active_devices(spark, odd_dir)
    )
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(fleet.device_recent_records(spark, odd_dir)),
    )


@pytest.mark.usefixtures("tiny_slices")
def test_hot_key_filter_is_pushed_down_to_scan(spark, odd_dir):
    samples_df = filter_known_devices(read_table(spark, odd_dir, "telemetry_raw"))
    hot_df = (
        Ordering.balanced(samples_df, ["device_id"], SAMPLE_ORDER)
        .hot_part(samples_df)
        .select("id")
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*(In|EqualTo)\(device_id", get_executed_plan(hot_df)
    )


def load_fingerprinted_samples(spark, data_dir):
    samples_df = filter_known_devices(read_table(spark, data_dir, "telemetry_raw"))
    return samples_df.select(
        "device_id",
        *SAMPLE_ORDER,
        fingerprint(device_attributes()).alias("fingerprint"),
    )


def test_most_samples_are_scored_without_python_udfs(spark, medium_dir):
    fingerprinted_df = load_fingerprinted_samples(spark, medium_dir)
    _, unstable_df = split_stable_runs(
        fingerprinted_df, Ordering(["device_id"], SAMPLE_ORDER)
    )
    assert unstable_df.count() < 0.2 * fingerprinted_df.count()


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("baseline", ["oldest", "latest"])
def test_stable_run_fast_path_matches_row_by_row_scoring(spark, small_dir, baseline):
    policy = RiskPolicy(baseline=baseline)
    expected_df = score_fingerprints(
        load_fingerprinted_samples(spark, small_dir),
        Ordering(["device_id"], SAMPLE_ORDER),
        policy,
    )
    scored_df = score_samples(
        read_table(spark, small_dir, "telemetry_raw"), policy=policy
    )
    assert_same_rows(scored_df.select(*expected_df.columns), expected_df)
