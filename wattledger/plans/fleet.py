"""Fleet administration reports: devices, their latest samples and spoofing risk.

When ``ratings_dir`` is set, a report reads the samples and risk ratings persisted there by
``rated_history_job``. Otherwise it computes the ratings from the samples in ``data_dir``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import format_local_time, to_instant
from wattledger.jobs.ratings import RatedHistory
from wattledger.operators.fingerprints import (
    find_fingerprint_changes,
    summarize_fingerprints,
    score_samples,
)
from wattledger.operators.fleet import (
    DEVICE_ATTRIBUTES,
    approximate_activity,
    daily_metrics,
    device_pages,
    collect_fingerprint_histories,
    latest,
    latest_per_device,
    summarize_fleet,
    rated_device_pages,
    count_records_per_device,
)
from wattledger.operators.keys import filter_by_devices, filter_known_devices
from wattledger.operators.repair import RATING_COLUMNS
from wattledger.plans import example
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import LOCAL_TIME_ZONE, RiskPolicy
from wattledger.sources.exchange import export_json
from wattledger.sources.intake import IncrementalFileReader
from wattledger.sources.lake import get_sample_store
from wattledger.sources.schemas import POWER_READINGS
from wattledger.sources.tables import read_table, read_timestamped_samples
from wattledger.sources.versioned import VersionedTable


def fingerprint_risk(
    spark: SparkSession, data_dir: str, *, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Score each sample's spoofing risk against the trusted samples among its device's previous five."""
    scored = score_samples(_read_samples(spark, data_dir), policy=policy)
    return scored.select(
        "id", "device_id", "fingerprint", "status", "similarity_score", "risk_level"
    )


def rated_history_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    new_since: datetime | str = example.FIRST_LOAD_END,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Incrementally load new samples into the rating history and recompute ratings affected by late data.

    If the history does not exist, it is initialized from samples that arrived before ``new_since``.
    ``write_kind`` indicates whether later arrivals inserted, updated or left each row unchanged.
    Rows are never deleted from the history, so when reading from a lake the job skips replayed
    samples and waits for the server rows that supersede them.
    """
    output_dir = output_dir or new_scratch_dir(spark, "ratings")
    history = RatedHistory.at(spark, output_dir)
    is_initial_load = F.col("created_at") < to_instant(new_since)
    has_permanent_id = get_sample_store(
        spark, data_dir, "telemetry_raw"
    ).is_definite_id()
    reader = IncrementalFileReader(
        spark, data_dir, "telemetry_raw", f"{output_dir}/intake/rated"
    )
    new_samples = reader.rows.where(has_permanent_id)
    if not history.samples.exists():
        history.load(
            _read_samples(spark, data_dir).where(is_initial_load & has_permanent_id),
            policy,
        )
        new_samples = new_samples.where(~is_initial_load | F.isnull("created_at"))
    history.load(new_samples, policy)
    reader.commit()
    is_unchanged = F.col("first_rating") == F.struct(*RATING_COLUMNS)
    return filter_known_devices(history.samples.read()).select(
        "id",
        "device_id",
        "timestamp_utc",
        "fingerprint",
        *RATING_COLUMNS,
        F.when(is_initial_load, F.col("first_rating.risk_level")).alias(
            "previous_risk_level"
        ),
        F.when(~is_initial_load, "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
        .alias("write_kind"),
    )


def device_page_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    devices: Sequence[str] = (),
    time_zone: str = LOCAL_TIME_ZONE,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Look up device pages in the rating history; ``found`` is false for requested devices that are missing.

    If ``ratings_dir`` is not set, the history is first built from ``data_dir``.
    """
    if ratings_dir is None:
        ratings_dir = new_scratch_dir(spark, "ratings")
        RatedHistory.at(spark, ratings_dir).load(_read_samples(spark, data_dir), policy)
    pages = _flatten_pages(
        _load_rating_history(spark, ratings_dir, policy).pages(devices, time_zone)
    )
    if devices:
        requested_devices = spark.range(1).select(
            F.explode(F.lit(sorted(set(devices)))).alias("device_id")
        )
        pages = requested_devices.join(pages, "device_id", "left")
    return pages.select(
        "device_id", F.isnotnull("total_records").alias("found"), *pages.columns[1:]
    )


def fingerprint_changes(
    spark: SparkSession, data_dir: str, *, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the samples at which a device's fingerprint changed, along with the changed fields."""
    return find_fingerprint_changes(_read_samples(spark, data_dir), policy)


def device_fingerprints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Write a summary of each device's distinct fingerprints, flagging the suspicious ones."""
    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'fleet')}/device_fingerprints"
    )
    table.replace(summarize_fingerprints(_read_samples(spark, data_dir), policy))
    return table.read().select(
        "device_id",
        "fingerprint",
        "sample_count",
        "first_seen",
        "last_seen",
        "cpu_model",
        "cpu_count",
        "total_memory",
        "is_suspicious",
    )


def device_fingerprint_history(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    devices: Sequence[str] = (),
    count: int = 10,
    time_zone: str = LOCAL_TIME_ZONE,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return each device's latest fingerprints and risk ratings as a JSON array for the device page."""
    _, scored = _load_samples_and_ratings(
        spark, data_dir, ratings_dir, policy, devices=devices
    )
    histories = collect_fingerprint_histories(scored, count, time_zone)
    history_json = F.to_json("fingerprint_history", {"ignoreNullFields": "false"})
    return histories.withColumn("fingerprint_history", history_json)


def high_risk_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    count: int = 20,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return the latest samples with a high spoofing risk."""
    _, scored = _load_samples_and_ratings(
        spark, data_dir, ratings_dir, policy, ["user_id", "gpu_model"]
    )
    return latest(scored.where(F.col("risk_level") == "high"), count).select(
        "recency_rank",
        "id",
        "device_id",
        "user_id",
        "timestamp_utc",
        "gpu_model",
        "fingerprint",
        "similarity_score",
    )


def fleet_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    today: datetime | str = example.NOW,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Count samples (in total, for ``today`` and by risk level), distinct devices and whitelisted devices."""
    samples, scored = _load_samples_and_ratings(spark, data_dir, ratings_dir, policy)
    return summarize_fleet(
        samples,
        scored,
        read_table(spark, data_dir, "device_registry"),
        to_instant(today).date(),
    )


def daily_ingest_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Compute daily raw and cleaned sample counts, the cleaning success rate and security metrics."""
    cleaned, registry = (
        read_table(spark, data_dir, name)
        for name in ("telemetry_clean", "device_registry")
    )
    return daily_metrics(
        *_load_samples_and_ratings(spark, data_dir, ratings_dir, policy),
        cleaned,
        registry,
    )


def device_latest_state(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return the user, hardware and risk rating from each device's latest sample."""
    attribute_columns = ["user_id", "gpu_model", "os_type"]
    _, scored = _load_samples_and_ratings(
        spark, data_dir, ratings_dir, policy, attribute_columns
    )
    latest_samples = latest_per_device(scored)
    last_seen = F.col("timestamp_utc").alias("last_seen")
    return latest_samples.select(
        "device_id", last_seen, *attribute_columns, "risk_level", "similarity_score"
    )


def recently_active_devices(
    spark: SparkSession, data_dir: str, *, count: int = 200
) -> DataFrame:
    """Return the latest readings for each device that appears in the ``count`` most recent samples."""
    latest_samples = latest_per_device(
        latest(_read_samples(spark, data_dir), count), rank="_of_device"
    )
    last_seen = F.col("timestamp_utc").alias("last_seen")
    return latest_samples.select(
        "device_id", "recency_rank", last_seen, *DEVICE_ATTRIBUTES, *POWER_READINGS
    )


def device_details(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    devices: Sequence[str] = (),
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Write each device's page as a JSON document, and return its attributes and statistics."""
    pages = materialize(
        device_pages(_read_samples(spark, data_dir, devices), time_zone=time_zone)
    )
    export_json(pages, f"{output_dir or new_scratch_dir(spark, 'fleet')}/device_pages")
    return pages.select(
        "device_id",
        "statistics.total_records",
        "attributes.*",
        "statistics.last_seen",
        "statistics.first_seen_recent",
        "statistics.first_seen",
    )


def device_page_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    ratings_dir: str | None = None,
    devices: Sequence[str] = (),
    time_zone: str = LOCAL_TIME_ZONE,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Export each device's page with its fingerprint history and risk ratings as JSON, and read it back."""
    if ratings_dir:
        pages = _load_rating_history(spark, ratings_dir, policy).pages(
            devices, time_zone
        )
    else:
        samples, scored = _load_samples_and_ratings(
            spark,
            data_dir,
            None,
            policy,
            [*DEVICE_ATTRIBUTES, *POWER_READINGS],
            devices,
        )
        pages = rated_device_pages(
            count_records_per_device(samples), scored, time_zone=time_zone
        )
    export_dir = export_json(
        pages, f"{output_dir or new_scratch_dir(spark, 'fleet')}/rated_device_pages"
    )
    return _flatten_pages(spark.read.json(export_dir, pages.schema, mode="FAILFAST"))


def device_recent_records(
    spark: SparkSession,
    data_dir: str,
    *,
    ratings_dir: str | None = None,
    devices: Sequence[str] = (),
    count: int = 10,
    time_zone: str = LOCAL_TIME_ZONE,
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Return each device's latest samples with local time, power readings, fingerprint and risk rating."""
    _, scored = _load_samples_and_ratings(
        spark, data_dir, ratings_dir, policy, POWER_READINGS, devices
    )
    return latest_per_device(scored, count).select(
        "device_id",
        "recency_rank",
        "id",
        format_local_time("timestamp_utc", time_zone).alias("local_time"),
        *POWER_READINGS,
        "fingerprint",
        "risk_level",
        "similarity_score",
    )


def latest_clean_samples(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """Return the latest cleaned samples as a data freshness check."""
    cleaned = read_table(spark, data_dir, "telemetry_clean")
    return latest(cleaned, count).select("recency_rank", *cleaned.columns)


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices and users per day, week and month."""
    return approximate_activity(
        read_timestamped_samples(spark, data_dir, "telemetry_raw")
    )


def _read_samples(
    spark: SparkSession, data_dir: str, devices: Sequence[str] = ()
) -> DataFrame:
    """Read the raw samples, filtered to ``devices`` if any are given."""
    return filter_by_devices(read_table(spark, data_dir, "telemetry_raw"), devices)


def _load_samples_and_ratings(
    spark: SparkSession,
    data_dir: str,
    ratings_dir: str | None,
    policy: RiskPolicy,
    keep: Sequence[str] = (),
    devices: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Return the samples and the scored subset from known devices, which has at least the ``keep`` columns."""
    if ratings_dir is None:
        samples = _read_samples(spark, data_dir, devices)
        return samples, score_samples(samples, keep, policy)
    samples = filter_by_devices(
        _load_rating_history(spark, ratings_dir, policy).samples.read(), devices
    )
    return samples, filter_known_devices(samples)


def _load_rating_history(
    spark: SparkSession, ratings_dir: str, policy: RiskPolicy
) -> RatedHistory:
    history = RatedHistory.at(spark, ratings_dir)
    history.check_policy(policy)
    return history


def _flatten_pages(pages: DataFrame) -> DataFrame:
    return pages.select(
        "device_info.*", "statistics.*", "fingerprint_history", "recent_records"
    )
