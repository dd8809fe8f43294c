"""Batch replay of the on-device agent's calculations for the whole fleet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.power import estimated_cpu_watts
from wattledger.operators.emissions import energy_per_usage_pattern
from wattledger.operators.gates import (
    CHANGE_DETECTION_COLUMNS,
    flag_significant_changes,
    flag_collected_polls,
)
from wattledger.operators.polls import (
    DISK_RATES,
    POLL_KEY,
    correct_power,
    daily_filter_savings,
    deduplicate_polls,
    gpu_estimate_errors,
    poll_ordering,
    build_sent_records,
    with_disk_rates,
    with_readings,
)
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import CHANGE_THRESHOLD, LOCAL_TIME_ZONE, Quota
from wattledger.sources.exchange import export_json
from wattledger.sources.schemas import PAYLOAD_FIELDS, POWER_READINGS
from wattledger.sources.tables import read_table


def gpu_power_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's GPU watts: measured if available, otherwise estimated from usage."""
    readings = with_readings(read_table(spark, data_dir, "agent_polls"))
    return deduplicate_polls(readings, "power_source", "gpu_power_watt")


def cpu_power_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each poll's idle and actual CPU watts from CPU model, core count and load."""
    readings = with_readings(read_table(spark, data_dir, "agent_polls"))
    with_idle = readings.withColumn(
        "base_watt", estimated_cpu_watts("cpu_model", "cpu_count", load_percent="0")
    )
    return deduplicate_polls(with_idle, "base_watt", "cpu_power_watt")


def gpu_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the usage-based estimate against measured power, per GPU model."""
    return gpu_estimate_errors(read_table(spark, data_dir, "agent_polls"))


def poll_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sensor polls to unfiltered records with a timestamp string, power, memory and location."""
    return deduplicate_polls(
        with_readings(read_table(spark, data_dir, "agent_polls")),
        "device_id",
        "user_id",
        "timestamp_utc",
        "gpu_model",
        "gpu_usage_percent",
        "memory_used_mb",
        *POWER_READINGS,
        "location",
    )


def disk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert disk counters to read and write rates between a device's consecutive polls."""
    polls = read_table(spark, data_dir, "agent_polls")
    with_rates = with_disk_rates(
        deduplicate_polls(polls, *POLL_KEY, *DISK_RATES), poll_ordering(polls)
    )
    return with_rates.select(
        "poll_id", "device_id", "elapsed_seconds", *DISK_RATES.values()
    )


def collection_gate(
    spark: SparkSession, data_dir: str, *, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Flag the polls to collect: all polls during class periods, and others only after user input."""
    polls = read_table(spark, data_dir, "agent_polls")
    events = read_table(spark, data_dir, "input_events")
    deduplicated = deduplicate_polls(polls, *POLL_KEY)
    flagged = flag_collected_polls(
        deduplicated, events, poll_ordering(polls), time_zone
    )
    return flagged.select("poll_id", "device_id", "in_class", "collected")


def change_gate(
    spark: SparkSession, data_dir: str, *, change_threshold: float = CHANGE_THRESHOLD
) -> DataFrame:
    """Flag polls that differ from the device's last kept poll by more than ``change_threshold``."""
    polls = read_table(spark, data_dir, "agent_polls")
    readings = deduplicate_polls(
        with_readings(polls), *POLL_KEY, *CHANGE_DETECTION_COLUMNS
    )
    flagged = flag_significant_changes(
        readings, poll_ordering(polls), "poll_id", change_threshold
    )
    return flagged.select(
        "poll_id", "device_id", "kept", F.col("baseline_id").alias("baseline_poll_id")
    )


def gate_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    time_zone: str = LOCAL_TIME_ZONE,
    change_threshold: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Report the traffic saved and the energy left unreported by filtering, per device and day."""
    polls = read_table(spark, data_dir, "agent_polls")
    events = read_table(spark, data_dir, "input_events")
    return daily_filter_savings(polls, events, time_zone, change_threshold)


def agent_collection_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    time_zone: str = LOCAL_TIME_ZONE,
    change_threshold: float = CHANGE_THRESHOLD,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Apply the collection and change filters, corrections and quota checks, then write the payloads."""
    inputs = (
        read_table(spark, data_dir, name)
        for name in ("agent_polls", "input_events", "quota_settings")
    )
    records = materialize(
        build_sent_records(*inputs, time_zone, change_threshold, default_quota)
    )
    output_dir = output_dir or new_scratch_dir(spark, "agent")
    export_json(records.select(*PAYLOAD_FIELDS), f"{output_dir}/payloads")
    return records.select(
        "poll_id",
        "device_id",
        "user_id",
        "timestamp_utc",
        *POWER_READINGS,
        "usage_pattern",
        "daily_usage_kwh",
        "alert_level",
    )


def power_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp stored power readings to plausible ranges and list the corrections applied."""
    corrected = correct_power(read_table(spark, data_dir, "telemetry_raw"))
    return corrected.select("id", *POWER_READINGS, "corrections")


def usage_pattern_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each device's samples and energy by idle, normal, intensive and peak usage."""
    return energy_per_usage_pattern(read_table(spark, data_dir, "telemetry_raw"))
