"""Forecast accuracy KPIs: predicted versus actual values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import MICROSECOND, TimeRange, instant_of_micros
from wattledger.operators.kpi import (
    GRANULARITY_MINUTES,
    load_level_confusion_matrix,
    compare_load_bands,
    coverage,
    daily_model_version_metrics,
    hourly_device_kpis,
    kpi_series,
    pair_with_forecasts,
    with_energy,
    with_point_errors,
)
from wattledger.operators.thresholds import (
    compute_fleet_thresholds,
    get_threshold_time_range,
)
from wattledger.plans import example
from wattledger.session import new_scratch_dir
from wattledger.settings import MODEL_VERSION, AccountingSettings
from wattledger.sources.exchange import export_json
from wattledger.sources.tables import read_power, read_table, read_timestamped_samples


def kpi_range_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    start: datetime | str = example.REPORT_START,
    end: datetime | str = example.REPORT_END,
    granularities: Sequence[str] = tuple(GRANULARITY_MINUTES),
    align: str = "exact",
    model_version: str = MODEL_VERSION,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Report actual versus predicted power, energy and CO2, with errors, by minute, hour or day.

    The series is also exported as JSON records. ``align="minute"`` matches every sample within
    a forecast's minute, rather than only those exactly at the start of the minute.
    """
    pairs = _load_fleet_pairs(
        spark, data_dir, TimeRange.between(start, end), align, model_version
    )
    series = kpi_series(pairs, granularities, accounting)
    export_json(series, f"{output_dir or new_scratch_dir(spark, 'kpi')}/kpi_series")
    return series


def kpi_range_pairs(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | str = example.REPORT_START,
    end: datetime | str = example.REPORT_END,
    align: str = "exact",
    model_version: str = MODEL_VERSION,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Return the sample-forecast pairs used by the range report and band comparison, with energy, CO2 and errors."""
    pairs = _load_fleet_pairs(
        spark, data_dir, TimeRange.between(start, end), align, model_version
    )
    metric_cols = [
        f"{prefix}_{unit}"
        for unit in ("power_w", "kwh", "co2_kg")
        for prefix in ("actual", "predicted")
    ]
    enriched = with_point_errors(with_energy(pairs, accounting))
    return enriched.select(
        "id", "timestamp_to", *metric_cols, "abs_err", "sq_err", "ape"
    )


def segment_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime | str = example.REPORT_START,
    end: datetime | str = example.REPORT_END,
    align: str = "exact",
    model_version: str = MODEL_VERSION,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compare forecast error and CO2 across the low, middle and high bands of actual power."""
    pairs = _load_fleet_pairs(
        spark, data_dir, TimeRange.between(start, end), align, model_version
    )
    return compare_load_bands(pairs, accounting=accounting)


def kpi_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Return the latest fleet forecast (any model version by default) with the sample at the same timestamp."""
    forecasts = _read_forecasts(spark, data_dir, "emission_forecast", model_version)
    latest = forecasts.orderBy(F.desc("timestamp_to"), F.desc("model_version")).limit(1)
    latest_ts = instant_of_micros(
        forecasts.agg(F.unix_micros(F.max("timestamp_to"))).first()[0] or 0
    )
    samples = read_timestamped_samples(
        spark,
        data_dir,
        "telemetry_clean",
        TimeRange(latest_ts, latest_ts + MICROSECOND),
    )
    actual_power = samples.agg(F.max_by("system_power_watt", "id")).scalar()
    return with_energy(
        latest.withColumn("actual_power_w", actual_power), accounting
    ).select(
        "timestamp_to",
        "model_version",
        "predicted_power_w",
        "predicted_co2_kg",
        "predicted_kwh",
        "actual_power_w",
        "actual_kwh",
        "actual_co2_kg",
    )


def forecast_point_errors(
    spark: SparkSession, data_dir: str, *, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Compute each fleet forecast's error against every sample in the same minute."""
    pairs = _load_fleet_pairs(spark, data_dir, TimeRange(), "minute", model_version)
    return with_point_errors(pairs).select(
        "id",
        "device_id",
        "timestamp_to",
        (F.col("ts") == F.col("timestamp_to")).alias("exact_match"),
        "actual_power_w",
        "predicted_power_w",
        "abs_err",
        "sq_err",
        "ape",
    )


def device_kpi_hourly(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = MODEL_VERSION,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Report actual versus predicted power, energy and CO2, with errors, per device and hour."""
    return hourly_device_kpis(
        _load_device_pairs(spark, data_dir, model_version), accounting
    )


def device_segment_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    model_version: str = MODEL_VERSION,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compare forecast error across low, middle and high power bands computed per device."""
    return compare_load_bands(
        _load_device_pairs(spark, data_dir, model_version), ["device_id"], accounting
    )


def forecast_coverage(
    spark: SparkSession, data_dir: str, *, model_version: str = MODEL_VERSION
) -> DataFrame:
    """Count the minutes with a measurement, a forecast or both, per device and day."""
    forecasts = _read_forecasts(spark, data_dir, "device_forecast", model_version)
    return coverage(read_power(spark, data_dir), forecasts)


def model_version_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score fleet forecasts against the actual mean power per minute, by model version and day."""
    forecasts = read_table(spark, data_dir, "emission_forecast")
    return daily_model_version_metrics(read_power(spark, data_dir), forecasts)


def load_level_agreement(
    spark: SparkSession, data_dir: str, *, now: datetime | str = example.NOW
) -> DataFrame:
    """Build a confusion matrix of advised load levels against actual load bands."""
    thresholds = compute_fleet_thresholds(
        read_power(spark, data_dir, get_threshold_time_range(now))
    )
    forecasts = read_table(spark, data_dir, "device_forecast")
    return load_level_confusion_matrix(
        read_power(spark, data_dir), forecasts, thresholds
    )


def _read_forecasts(
    spark: SparkSession, data_dir: str, name: str, version: str | None
) -> DataFrame:
    forecasts = read_table(spark, data_dir, name)
    return forecasts.where(F.col("model_version") == version) if version else forecasts


def _load_fleet_pairs(
    spark: SparkSession, data_dir: str, span: TimeRange, align: str, version: str
) -> DataFrame:
    forecasts = _read_forecasts(spark, data_dir, "emission_forecast", version)
    forecasts_in_range = forecasts.where(span.contains("timestamp_to"))
    return pair_with_forecasts(
        read_power(spark, data_dir, span), forecasts_in_range, align
    )


def _load_device_pairs(spark: SparkSession, data_dir: str, version: str) -> DataFrame:
    forecasts = _read_forecasts(spark, data_dir, "device_forecast", version)
    return pair_with_forecasts(read_power(spark, data_dir), forecasts)
