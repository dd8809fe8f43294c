"""Fleet reports for administrators: latest samples, device pages and daily counts.

Recency is determined by the raw ``timestamp_utc`` string and then by ``id``, so every sample can be ordered.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.energy import kwh
from wattledger.functions.times import (
    explode_calendar_periods,
    format_local_time,
    parse_date,
    utc_date,
)
from wattledger.operators.fingerprints import SAMPLE_ORDER
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.ordered import Ordering, RunningSum
from wattledger.operators.registry import count_active_entries
from wattledger.settings import LOCAL_TIME_ZONE
from wattledger.sources.schemas import (
    BACKFILLED,
    POSTED,
    POWER_READINGS,
    REPLAYED,
    STORED,
)

DEVICE_ATTRIBUTES = (
    "user_id",
    "gpu_model",
    "os_type",
    "os_version",
    "agent_version",
    "location",
)
RISK_LEVELS = ("low", "medium", "high")

_SKETCH_SIZE_LOG2 = (
    14  # Counts are exact up to 16,384, with a standard error of 0.8% above that
)


def latest(samples: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` samples with a 1-based ``recency_rank``. Only those rows are sorted."""
    rank = F.row_number().over(Window.orderBy(*_latest_first_order()))
    return (
        samples.orderBy(*_latest_first_order())
        .limit(limit)
        .withColumn("recency_rank", rank)
    )


def latest_per_device(
    samples: DataFrame, limit: int = 1, rank: str = "recency_rank"
) -> DataFrame:
    """Return the latest ``limit`` samples per known device. Spark drops the other rows before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy("device_id").orderBy(*_latest_first_order())
    )
    return (
        filter_known_devices(samples)
        .withColumn(rank, row_number)
        .where(F.col(rank) <= limit)
    )


def device_pages(
    samples: DataFrame, max_records: int = 10, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Build one nested document per device with ``attributes``, ``statistics`` and ``recent_records``."""
    sample = F.struct(
        "recency_rank", "timestamp_utc", *DEVICE_ATTRIBUTES, *POWER_READINGS
    )
    recent = (
        latest_per_device(samples, max_records)
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(sample)).alias("recent"))
    )
    device_stats = (
        filter_known_devices(samples)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("total_records"),
            F.min("timestamp_utc").alias("earliest"),
        )
    )
    newest = F.element_at("recent", 1)
    oldest = F.element_at("recent", -1)

    def format_record(row: Column) -> Column:
        local_time = format_local_time(row["timestamp_utc"], time_zone).alias(
            "local_time"
        )
        return F.struct(local_time, *(row[name].alias(name) for name in POWER_READINGS))

    return recent.join(device_stats, "device_id").select(
        "device_id",
        F.struct(*(newest[name].alias(name) for name in DEVICE_ATTRIBUTES)).alias(
            "attributes"
        ),
        F.struct(
            "total_records",
            format_local_time(newest["timestamp_utc"], time_zone).alias("last_seen"),
            format_local_time(oldest["timestamp_utc"], time_zone).alias(
                "first_seen_recent"
            ),
            format_local_time("earliest", time_zone).alias("first_seen"),
        ).alias("statistics"),
        F.transform("recent", format_record).alias("recent_records"),
    )


def count_records_per_device(samples: DataFrame) -> DataFrame:
    """Count the samples of each known device as ``total_records``."""
    return (
        filter_known_devices(samples)
        .groupBy("device_id")
        .agg(F.count("*").alias("total_records"))
    )


def rated_device_pages(
    record_counts: DataFrame,
    scored: DataFrame,
    max_records: int = 10,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Build each device's page with ``device_info``, ``statistics``, ``fingerprint_history`` and ``recent_records``.

    ``record_counts`` comes from ``count_records_per_device``. ``scored`` must include the device
    attributes and power readings.
    """
    renames = {name: name.removesuffix("_watt") for name in POWER_READINGS}
    risk_cols = ("risk_level", "similarity_score")
    top_n = latest_per_device(scored, max_records).withColumn(
        "timestamp", format_local_time("timestamp_utc", time_zone)
    )
    row = F.struct(
        "recency_rank",
        "timestamp",
        "fingerprint",
        *risk_cols,
        *DEVICE_ATTRIBUTES,
        *renames.values(),
    )
    recent = (
        top_n.withColumnsRenamed(renames)
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(row)).alias("rows"))
    )
    newest = F.element_at("rows", 1)
    oldest = F.element_at("rows", -1)

    def select_fields(*fields: str) -> Column:
        return F.transform(
            "rows",
            lambda record: F.struct(*(record[name].alias(name) for name in fields)),
        )

    return recent.join(record_counts, "device_id").select(
        F.struct(
            "device_id",
            *(newest[name].alias(name) for name in DEVICE_ATTRIBUTES),
            oldest["timestamp"].alias("first_seen"),
            newest["timestamp"].alias("last_seen"),
        ).alias("device_info"),
        F.struct("total_records").alias("statistics"),
        select_fields("timestamp", "fingerprint", *risk_cols).alias(
            "fingerprint_history"
        ),
        select_fields("timestamp", *renames.values(), *risk_cols).alias(
            "recent_records"
        ),
    )


def collect_fingerprint_histories(
    scored: DataFrame, max_entries: int = 10, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Collect each device's latest fingerprint scores into an array, newest first."""
    entry = F.struct(
        "recency_rank",
        format_local_time("timestamp_utc", time_zone).alias("local_time"),
        "fingerprint",
        "risk_level",
        "similarity_score",
    )
    return (
        latest_per_device(scored, max_entries)
        .groupBy("device_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("fingerprint_history"))
    )


def summarize_fleet(
    samples: DataFrame, scored: DataFrame, registry: DataFrame, today: date
) -> DataFrame:
    """Return one row with counts of samples, devices, today's samples, risk levels and whitelisted devices."""
    is_today = F.col("timestamp_utc").startswith(today.isoformat())
    return (
        _union_unrated_samples(scored, samples)
        .agg(
            F.count("*").alias("total_records"),
            F.count_distinct("device_id").alias("unique_devices"),
            F.count_if(is_today).alias("records_today"),
            *map(_count_risk_level, RISK_LEVELS),
        )
        .withColumn("whitelisted_devices", count_active_entries(registry))
    )


def daily_metrics(
    raw: DataFrame, scored: DataFrame, cleaned: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count raw, cleaned and suspicious samples per day, using the date prefix of ``timestamp_utc``."""
    day = F.substring("timestamp_utc", 1, len("YYYY-MM-DD")).alias("day")
    raw_counts = (
        _union_unrated_samples(scored, raw)
        .groupBy(day)
        .agg(
            F.count("*").alias("raw_count"),
            _count_risk_level("high"),
            _count_risk_level("medium"),
        )
    )
    cleaned_counts = cleaned.groupBy(day).agg(F.count("*").alias("cleaned_count"))
    rate = F.try_divide(100 * F.col("cleaned_count"), "raw_count")
    return (
        raw_counts.join(cleaned_counts, "day", "full")
        .fillna(0)
        .select(
            parse_date("day").alias("metric_date"),
            "raw_count",
            "cleaned_count",
            fill_null(rate).alias("success_rate_pct"),
            F.when(rate.isNull(), "0%")
            .otherwise(F.format_string("%.1f%%", rate))
            .alias("success_rate"),
            "high_risk",
            "medium_risk",
            (F.col("high_risk") + F.col("medium_risk")).alias("total_anomalies"),
            count_active_entries(registry).alias("active_devices"),
        )
        .where(F.isnotnull("metric_date"))
    )


def daily_store_summary(stored: DataFrame) -> DataFrame:
    """Summarize each date partition of a table: row count, device count, time range and late-arriving rows."""
    return stored.groupBy("event_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(utc_date("created_at") > F.col("event_date")).alias("late_rows"),
    )


def daily_device_reconciliation(
    raw: DataFrame, cleaned: DataFrame, periods: DataFrame
) -> DataFrame:
    """Count the lake's rows by table and origin for each device and date, and join the daily energy and CO2."""
    keys = ["device_id", "event_date"]
    origin = F.col("origin")
    is_raw = F.col("is_raw")
    unioned = raw.select(*keys, origin, F.lit(True).alias("is_raw")).union(
        cleaned.select(*keys, origin, F.lit(False))
    )
    counts = (
        unioned.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(is_raw & (origin == name)).alias(f"{name}_rows")
                for name in (STORED, POSTED, REPLAYED)
            ),
            F.count_if(~is_raw).alias("cleaned_rows"),
            F.count_if(origin == BACKFILLED).alias("backfilled_rows"),
        )
    )
    metric_cols = ["total_energy_kwh", "total_co2_kg"]
    daily = periods.where("period_type = 'daily'").selectExpr(
        "device_id", "period_start AS event_date", *metric_cols
    )
    return counts.join(daily, keys, "left").fillna(0.0, metric_cols)


def approximate_activity(samples: DataFrame) -> DataFrame:
    """Estimate distinct devices and users in timestamped samples by day, week and month.

    Builds daily theta sketches in a single pass and unions them for the longer periods.
    """
    estimate_cols = {"approx_devices": "device_id", "approx_users": "user_id"}

    def build_sketch(name: str) -> Column:
        # Hash the values first because theta sketches ignore empty strings.
        return F.theta_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), _SKETCH_SIZE_LOG2
        )

    daily = samples.groupBy("event_date").agg(
        F.count("*").alias("sample_count"),
        *(build_sketch(name).alias(name) for name in estimate_cols.values()),
    )
    return (
        daily.select("*", explode_calendar_periods("event_date"))
        .groupBy("period_type", "period_start")
        .agg(
            F.sum("sample_count").alias("sample_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_SIZE_LOG2)
                ).alias(output_col)
                for output_col, name in estimate_cols.items()
            ),
        )
    )


def daily_anomalies(samples: DataFrame) -> DataFrame:
    """Summarize anomalous samples per device and date: count, episodes (consecutive runs) and energy."""
    is_anomaly = F.col("flagged")
    keys = ["device_id", "event_date"]
    df = filter_known_devices(samples).select(
        *keys,
        "ts",
        "id",
        "system_power_watt",
        fill_null("is_anomaly", False).alias("flagged"),
    )
    # Gaps and islands: samples in the same episode share the same running count of normal samples.
    numbered = Ordering.balanced(df, ["device_id"], ["ts", "id"]).with_columns(
        df,
        {"ordinary_so_far": RunningSum((~is_anomaly).cast("int"))},
        within=["event_date"],
    )
    # A day's normal samples form a single group with a null episode number.
    groups = numbered.groupBy(
        *keys, F.when(is_anomaly, F.col("ordinary_so_far")).alias("episode")
    ).agg(
        F.count("*").alias("samples"),
        F.count_if(is_anomaly).alias("length"),
        F.sum(F.when(is_anomaly, F.col("system_power_watt"))).alias("watts"),
    )
    return groups.groupBy(*keys).agg(
        F.sum("samples").alias("sample_count"),
        F.sum("length").alias("anomaly_count"),
        (F.sum("length") / F.sum("samples")).alias("anomaly_rate"),
        F.count("episode").alias("episodes"),
        F.max("length").alias("longest_episode"),
        kwh(fill_null(F.sum("watts"))).alias("anomaly_kwh"),
    )


def _latest_first_order() -> list[Column]:
    return [F.desc(name) for name in SAMPLE_ORDER]


def _count_risk_level(level: str) -> Column:
    return F.count_if(F.col("risk_level") == level).alias(f"{level}_risk")


def _union_unrated_samples(scored: DataFrame, samples: DataFrame) -> DataFrame:
    """Union the scored samples with those that have a null ``device_id`` and therefore no score."""
    unscored = samples.where(F.isnull("device_id")).select("timestamp_utc")
    return scored.unionByName(unscored, allowMissingColumns=True)
