"""Energy and CO2 emissions by sample, period, owner and class period, and usage against user quotas."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import to_instant
from wattledger.jobs.rollups import period_table, refresh_periods
from wattledger.operators.backups import parse_backup_files
from wattledger.operators.emissions import (
    PERIOD_KEY,
    daily_emissions_across_sources,
    emissions_per_owner,
    emissions_per_period,
    emissions_per_sample,
    energy_per_class_period,
    energy_per_session,
)
from wattledger.operators.quota import (
    QUOTA_STATUS_COLUMNS,
    USER_DAY_KEY,
    get_first_alerts,
    rate_usage,
    with_running_usage,
)
from wattledger.operators.requests import has_invalid_certificate, get_valid_samples
from wattledger.plans import example
from wattledger.session import new_scratch_dir, repartition_if_small
from wattledger.settings import LOCAL_TIME_ZONE, AccountingSettings, Quota
from wattledger.sources.tables import (
    read_power,
    read_power_with_provenance,
    read_table,
    read_timestamped_samples,
    read_withdrawn_power,
    with_time_columns,
)
from wattledger.sources.versioned import VersionedTable


def quota_running_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    time_zone: str = LOCAL_TIME_ZONE,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Write the user's running daily usage and quota status at each sample, partitioned by local date."""
    path = f"{output_dir or new_scratch_dir(spark, 'quota')}/quota_usage"
    table = VersionedTable(spark, path, date_column="local_date")
    usage = _load_quota_usage(spark, data_dir, time_zone, default_quota)
    table.replace(
        usage.select("id", *USER_DAY_KEY, *QUOTA_STATUS_COLUMNS, "alert_message")
    )
    return table.read()


def quota_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    time_zone: str = LOCAL_TIME_ZONE,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Return the first sample at which each user's daily energy usage reached each alert level."""
    return get_first_alerts(
        _load_quota_usage(spark, data_dir, time_zone, default_quota)
    )


def sample_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Write each cleaned sample's CO2 by component, with per-device running totals, partitioned by date."""
    path = f"{output_dir or new_scratch_dir(spark, 'emissions')}/sample_emissions"
    table = VersionedTable(spark, path, date_column="event_date")
    table.replace(
        emissions_per_sample(
            read_timestamped_samples(spark, data_dir, "telemetry_clean"), accounting
        )
    )
    metrics = (
        "cpu",
        "gpu",
        "system",
        "total",
        "daily_cumulative",
        "monthly_cumulative",
    )
    return table.read().select(
        "id", "device_id", "ts", *(f"{name}_co2_kg" for name in metrics)
    )


def period_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Write each device's energy, power and CO2 per day, week and month."""
    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'emissions')}/period_emissions"
    )
    table.replace(emissions_per_period(read_power(spark, data_dir), accounting))
    return table.read()


def period_emissions_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    new_since: datetime | str = example.FIRST_LOAD_END,
    arrived_before: datetime | str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Incrementally merge new samples, including late-arriving ones, into the stored rollups.

    If the table does not exist, it is initialized from samples that arrived before ``new_since``.
    ``write_kind`` indicates whether later arrivals inserted, updated or left each period unchanged.
    """
    table = period_table(spark, output_dir or new_scratch_dir(spark, "emissions"))
    samples = read_power_with_provenance(spark, data_dir)
    withdrawn = read_withdrawn_power(spark, data_dir)
    initial_cutoff = to_instant(new_since)
    for cutoff in (initial_cutoff, arrived_before and to_instant(arrived_before)):
        refresh_periods(samples, table, cutoff, accounting, withdrawn)
    return table.read().select(
        *PERIOD_KEY,
        "sample_count",
        "total_energy_kwh",
        "total_co2_kg",
        "average_power_watt",
        "peak_power_watt",
        F.when(F.col("last_arrival") < initial_cutoff, "kept")
        .when(F.col("first_arrival") >= initial_cutoff, "inserted")
        .otherwise("updated")
        .alias("write_kind"),
    )


def all_source_daily_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str = example.FLEET_KEY,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute daily energy and CO2 per device from stored samples, pending ingest requests and backup files."""
    requests = repartition_if_small(read_table(spark, data_dir, "ingest_requests"))
    backup_records = parse_backup_files(read_table(spark, data_dir, "backup_files"))
    sources = {
        "stored_samples": read_timestamped_samples(spark, data_dir, "telemetry_raw"),
        "posted_samples": with_time_columns(
            get_valid_samples(requests.where(~has_invalid_certificate(key)))
        ),
        "backup_samples": with_time_columns(backup_records.where(F.isnull("reason"))),
    }
    return daily_emissions_across_sources(sources, accounting)


def owner_monthly_emissions(
    spark: SparkSession,
    data_dir: str,
    *,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Aggregate monthly energy and CO2 by registered device owner, and rank the owners within each month."""
    registry = read_table(spark, data_dir, "device_registry")
    return emissions_per_owner(read_power(spark, data_dir), registry, accounting)


def class_period_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    time_zone: str = LOCAL_TIME_ZONE,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Aggregate each location's daily energy and CO2 by class period, including usage outside class hours."""
    return energy_per_class_period(read_power(spark, data_dir), time_zone, accounting)


def device_session_energy(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_minutes: int = 30,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Sessionize each device's samples and compute time-weighted energy per session.

    Agents skip unchanged readings, so ``energy_kwh`` can be well above ``nominal_kwh``, which counts
    each reading as one sampling interval. A gap longer than ``gap_minutes`` ends a session.
    """
    return energy_per_session(read_power(spark, data_dir), gap_minutes, accounting)


def _load_quota_usage(
    spark: SparkSession, data_dir: str, time_zone: str, default: Quota
) -> DataFrame:
    usage = with_running_usage(
        read_timestamped_samples(spark, data_dir, "telemetry_raw"), time_zone
    )
    return rate_usage(usage, read_table(spark, data_dir, "quota_settings"), default)
