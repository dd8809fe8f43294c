"""Transform an agent's sensor polls into the records it sends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions import power
from wattledger.functions.columns import fill_null
from wattledger.functions.energy import error_metrics, kwh
from wattledger.functions.times import format_iso_millis, local_date
from wattledger.operators.gates import (
    CHANGE_DETECTION_COLUMNS,
    flag_significant_changes,
    flag_collected_polls,
)
from wattledger.operators.ordered import SLICE_COL, Ordering, PreviousValue, RunningSum
from wattledger.operators.quota import rate_usage
from wattledger.session import materialize
from wattledger.settings import CHANGE_THRESHOLD, DEFAULT_USER, LOCAL_TIME_ZONE, Quota
from wattledger.sources.schemas import HARDWARE_FIELDS, POWER_READINGS

POLL_KEY = ("device_id", "polled_at", "poll_id")
DISK_RATES = {
    "disk_read_bytes": "disk_read_mb_s",
    "disk_write_bytes": "disk_write_mb_s",
}


def poll_ordering(polls: DataFrame) -> Ordering:
    """Return an ordering that partitions polls by device and sorts them by time, then poll ID."""
    return Ordering.balanced(polls, POLL_KEY[:1], POLL_KEY[1:])


def deduplicate_polls(polls: DataFrame, *columns: str) -> DataFrame:
    """Select ``poll_id`` and the given columns, and deduplicate. Redelivered polls are exact duplicates."""
    return polls.select(*dict.fromkeys(["poll_id", *columns])).distinct()


def with_readings(polls: DataFrame) -> DataFrame:
    """Add the sample fields that can be derived from a single poll, plus the GPU's ``power_source``."""
    measured_watts = F.col("_measured")
    has_location = (F.col("city") != "") & (F.col("country") != "")
    location = F.when(has_location, F.concat_ws(", ", "city", "country")).otherwise(
        "Unknown"
    )
    readings = polls.withColumn(
        "_measured", power.parse_gpu_watts("gpu_power_draw")
    ).withColumns(
        {
            "timestamp_utc": format_iso_millis("polled_at"),
            "user_id": fill_null("user_id", DEFAULT_USER),
            "gpu_model": fill_null("gpu_model", "Unknown"),
            "gpu_usage_percent": fill_null("gpu_usage"),
            "memory_used_mb": fill_null("memory_used_bytes", 0) / power.BYTES_PER_MB,
            "cpu_power_watt": power.estimated_cpu_watts(
                "cpu_model", "cpu_count", "cpu_percent"
            ),
            "gpu_power_watt": F.coalesce(
                measured_watts, power.estimated_gpu_watts("gpu_model", "gpu_usage")
            ),
            "power_source": F.when(measured_watts.isNull(), "estimated").otherwise(
                "measured"
            ),
            "location": location,
        }
    )
    system_watts = power.estimated_system_watts(
        "cpu_power_watt", "gpu_power_watt", "memory_used_mb"
    )
    return readings.drop("_measured").withColumn("system_power_watt", system_watts)


def with_disk_rates(polls: DataFrame, ordering: Ordering) -> DataFrame:
    """Add ``elapsed_seconds`` and disk throughput in MB/s since the device's previous poll.

    Expects deduplicated polls. A rate is null for the first poll, when no time has elapsed, when a
    counter is missing, or when a counter decreased because the machine restarted.
    """
    lagged = ordering.with_columns(
        polls, {"_before": PreviousValue(F.struct("polled_at", *DISK_RATES))}
    )
    previous = F.col("_before")
    elapsed = (F.unix_micros("polled_at") - F.unix_micros(previous["polled_at"])) / 1e6
    rates = {
        rate: F.when(
            (elapsed > 0) & (F.col(counter) >= previous[counter]),
            (F.col(counter) - previous[counter]) / power.BYTES_PER_MB / elapsed,
        )
        for counter, rate in DISK_RATES.items()
    }
    return lagged.withColumns({"elapsed_seconds": elapsed, **rates}).drop("_before")


def correct_power(samples: DataFrame) -> DataFrame:
    """Cap, floor and clamp the three power readings, and list the applied steps in ``corrections``."""
    cpu, gpu, system = map(F.col, POWER_READINGS)
    capped_cpu = power.cap_watts(cpu, power.CPU_CAP)
    capped_gpu = power.cap_watts(gpu, power.GPU_CAP)
    capped_system = power.cap_watts(system, power.SYSTEM_CAP)
    component_watts = fill_null(capped_cpu) + fill_null(capped_gpu)
    floor = F.col("_floor")
    final_cpu = power.clamp_watts(capped_cpu, power.CPU_CLAMP)
    final_gpu = power.clamp_watts(capped_gpu, power.GPU_CLAMP)
    conditions = {
        "cpu_cap": capped_cpu != cpu,
        "gpu_cap": capped_gpu != gpu,
        "system_cap": capped_system != system,
        "system_floor": capped_system < floor,
        "cpu_clamp": final_cpu != capped_cpu,
        "gpu_clamp": final_gpu != capped_gpu,
    }
    corrections = [F.when(condition, name) for name, condition in conditions.items()]
    with_floor = samples.withColumn(
        "_floor", F.round(component_watts + power.MIN_SYSTEM_OVERHEAD_WATTS, 6)
    )
    return with_floor.withColumns(
        {
            "cpu_power_watt": final_cpu,
            "gpu_power_watt": final_gpu,
            "system_power_watt": F.when(capped_system < floor, floor).otherwise(
                capped_system
            ),
            "corrections": F.array_compact(F.array(*corrections)),
        }
    ).drop("_floor")


def gpu_estimate_errors(polls: DataFrame) -> DataFrame:
    """Compute error metrics per GPU model for usage-based power estimates against measured watts."""
    comparison = (
        deduplicate_polls(polls, "gpu_model", "gpu_usage", "gpu_power_draw")
        .select(
            "gpu_model",
            "gpu_usage",
            power.parse_gpu_watts("gpu_power_draw").alias("measured"),
            power.estimated_gpu_watts("gpu_model", "gpu_usage").alias("estimated"),
        )
        .dropna(subset=["gpu_model", "gpu_usage", "measured"])
    )
    metrics = comparison.groupBy("gpu_model").agg(
        F.count("*").alias("poll_count"),
        F.avg("measured").alias("mean_measured_w"),
        F.avg("estimated").alias("mean_estimated_w"),
        *error_metrics("estimated", "measured"),
    )
    return metrics.drop("mape_pct")


def build_sent_records(
    polls: DataFrame,
    events: DataFrame,
    quota_settings: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    change_threshold: float = CHANGE_THRESHOLD,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Build full payload records for the polls that pass the collection and change filters.

    Records include corrected power readings and quota status. An agent only sees its own machine,
    so usage accumulates per device, user and local day. Unknown disk rates are sent as 0. Only keys
    and numeric readings go through the filters; descriptive text columns are joined back afterwards.
    """
    ordering = poll_ordering(polls)
    readings = with_readings(polls)
    input_columns = [
        "user_id",
        "gpu_usage_percent",
        "system_power_watt",
        *CHANGE_DETECTION_COLUMNS,
        *DISK_RATES,
    ]
    deduplicated = materialize(
        ordering.mark(deduplicate_polls(readings, *POLL_KEY, *input_columns))
    )
    with_rates = with_disk_rates(deduplicated, ordering).drop(
        *DISK_RATES, "elapsed_seconds"
    )
    flagged = flag_collected_polls(with_rates, events, ordering, time_zone)
    collected = materialize(flagged.where("collected"))
    sent = flag_significant_changes(
        collected, ordering, "poll_id", change_threshold
    ).where("kept")
    corrected = correct_power(sent.select(*with_rates.columns)).drop("corrections")
    with_date = materialize(
        corrected.withColumn("local_date", local_date("polled_at", time_zone))
    )
    usage = ordering.with_columns(
        with_date,
        {"daily_usage_kwh": RunningSum(kwh("system_power_watt"))},
        ["user_id", "local_date"],
    )
    text_columns = [
        "timestamp_utc",
        "gpu_model",
        "agent_version",
        "os_type",
        "os_version",
        "location",
    ]
    return (
        rate_usage(usage.drop(SLICE_COL), quota_settings, default_quota)
        .withColumn(
            "usage_pattern", power.usage_pattern("cpu_power_watt", "gpu_usage_percent")
        )
        .fillna(0.0, list(DISK_RATES.values()))
        .join(deduplicate_polls(readings, *text_columns, *HARDWARE_FIELDS), "poll_id")
    )


def daily_filter_savings(
    polls: DataFrame,
    events: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    change_threshold: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Aggregate poll counts after each filter, and polled and sent energy, per device and local day."""
    ordering = poll_ordering(polls)
    readings = deduplicate_polls(
        with_readings(polls), *POLL_KEY, *CHANGE_DETECTION_COLUMNS, "system_power_watt"
    )
    flagged = materialize(
        flag_collected_polls(ordering.mark(readings), events, ordering, time_zone)
    )
    collected = flag_significant_changes(
        flagged.where("collected"), ordering, "poll_id", change_threshold
    )
    all_polls = collected.unionByName(
        flagged.where(~F.col("collected")), allowMissingColumns=True
    )
    energy = kwh("system_power_watt")
    return all_polls.groupBy(
        "device_id", local_date("polled_at", time_zone).alias("local_date")
    ).agg(
        F.count("*").alias("poll_count"),
        F.count_if("collected").alias("collected_count"),
        F.count_if("kept").alias("sent_count"),
        F.sum(energy).alias("polled_kwh"),
        F.sum(F.when(F.col("kept"), energy).otherwise(0.0)).alias("sent_kwh"),
    )
