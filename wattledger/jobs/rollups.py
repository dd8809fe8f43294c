"""Incremental maintenance of the stored emission rollups."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import (
    TimeRange,
    explode_calendar_periods,
    instant_of_micros,
    to_instant,
)
from wattledger.operators.emissions import (
    PERIOD_KEY,
    merge_period_totals,
    apply_period_deltas,
    compute_period_deltas,
    period_totals,
    with_period_metrics,
)
from wattledger.session import materialize
from wattledger.settings import AccountingSettings
from wattledger.sources.layout import Extent
from wattledger.sources.schemas import STORED
from wattledger.sources.versioned import VersionedTable

_PEAK_COLUMN = "peak_power_watt"
_PEAK_NEEDS_RECOMPUTE = f"{_PEAK_COLUMN} IS NULL AND sample_count > 0"
_IS_DAILY_PERIOD = "period_type = 'daily'"


def period_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the table of daily, weekly and monthly rollups. Periods without samples have no row."""
    path = f"{output_dir}/period_totals"
    return VersionedTable(
        spark, path, PERIOD_KEY, "period_start", present_if="sample_count > 0"
    )


def refresh_periods(
    samples: DataFrame,
    table: VersionedTable,
    cutoff: datetime | None = None,
    accounting: AccountingSettings = AccountingSettings(),
    withdrawn: DataFrame | None = None,
) -> None:
    """Add the samples that are new since the last refresh to the rollups and retract ``withdrawn`` ones.

    New samples are detected by a watermark on ``loaded_at``, the time a job wrote them to the cleaned
    table, regardless of when they arrived. Samples in tables not managed by a job use ``created_at``
    instead, and are not counted again when later copied into a managed table. A sample that is both
    added and retracted between two refreshes is never counted.

    Watermarks are committed atomically with the totals, so no sample is added or retracted twice. If
    other jobs are still writing samples, pass a ``cutoff`` (exclusive) that they are known to have passed.
    """
    watermarks = {
        name: to_instant(value) for name, value in table.progress().items() if value
    }
    arrival_watermark = watermarks.get("arrived_before")
    load_watermark = watermarks.get("loaded_before")
    has_no_load_time = F.isnull("loaded_at")
    already_counted = (
        (F.col("origin") == STORED) & (F.col("created_at") < F.lit(arrival_watermark))
        if arrival_watermark
        else F.lit(False)
    )
    is_new_arrival = has_no_load_time & TimeRange(arrival_watermark, cutoff).contains(
        "created_at"
    )
    new_samples = samples.where(
        is_new_arrival
        | (TimeRange(load_watermark, cutoff).contains("loaded_at") & ~already_counted)
    )
    new_watermarks = _compute_high_watermarks(
        new_samples,
        arrived_before=F.when(has_no_load_time, F.col("created_at")),
        loaded_before=F.col("loaded_at"),
    )
    if withdrawn is not None:
        withdrawn = withdrawn.where(
            TimeRange(watermarks.get("withdrawn_before")).contains("withdrawn_at")
        )
        new_watermarks |= _compute_high_watermarks(
            withdrawn, withdrawn_before=F.col("withdrawn_at")
        )

    if load_watermark and "withdrawn_before" in new_watermarks:
        deltas = materialize(
            compute_period_deltas(
                new_samples,
                withdrawn.where(TimeRange(end=load_watermark).contains("loaded_at")),
            )
        )
        totals = materialize(apply_period_deltas(table.matching(deltas), deltas))
        is_counted = (
            TimeRange(
                end=to_instant(new_watermarks.get("loaded_before", load_watermark))
            ).contains("loaded_at")
            | already_counted
        )
        table.upsert(
            with_period_metrics(
                _recompute_missing_peaks(totals, samples.where(is_counted), table),
                accounting,
            ),
            new_watermarks,
        )
    elif new_watermarks or not table.exists():
        table.merge(
            period_totals(new_samples).drop("period_end", "active_days"),
            lambda totals: with_period_metrics(merge_period_totals(totals), accounting),
            new_watermarks,
        )


def _compute_high_watermarks(
    df: DataFrame, **timestamp_columns: Column
) -> dict[str, str]:
    """Return each column's maximum timestamp plus one microsecond, omitting columns with no values."""
    max_micros = (
        df.agg(
            *(
                F.unix_micros(F.max(column)).alias(name)
                for name, column in timestamp_columns.items()
            )
        )
        .first()
        .asDict()
    )
    return {
        name: instant_of_micros(micros + 1).isoformat()
        for name, micros in max_micros.items()
        if micros is not None
    }


def _recompute_missing_peaks(
    totals: DataFrame, samples: DataFrame, table: VersionedTable
) -> DataFrame:
    """Recompute peaks invalidated by retractions: daily peaks from samples, weekly and monthly from daily peaks."""
    stale_periods = totals.where(_PEAK_NEEDS_RECOMPUTE)
    if stale_periods.isEmpty():
        return totals
    stale_days = stale_periods.where(_IS_DAILY_PERIOD).selectExpr(
        "device_id", "period_start AS event_date"
    )
    candidate_samples = samples.where(
        Extent.of(stale_days, "event_date", ["event_date", "device_id"]).holds
    )
    recomputed_totals = period_totals(
        candidate_samples.join(stale_days, stale_days.columns, "left_semi")
    )
    daily_totals = materialize(
        _fill_missing_peaks(totals.where(_IS_DAILY_PERIOD), recomputed_totals)
    )

    last_date_sql = (
        "if(period_type = 'weekly', date_add(period_start, 6), last_day(period_start))"
    )
    daily_keys = stale_periods.where(f"NOT {_IS_DAILY_PERIOD}").selectExpr(
        "device_id",
        "'daily' AS period_type",
        f"explode(sequence(period_start, {last_date_sql})) AS period_start",
    )
    unchanged_days = table.matching(daily_keys).join(
        daily_totals, list(PERIOD_KEY), "left_anti"
    )
    daily_peaks = unchanged_days.unionByName(daily_totals, allowMissingColumns=True)
    candidate_peaks = daily_peaks.select(
        "device_id", _PEAK_COLUMN, explode_calendar_periods("period_start")
    )
    return daily_totals.unionByName(
        _fill_missing_peaks(totals.where(f"NOT {_IS_DAILY_PERIOD}"), candidate_peaks)
    )


def _fill_missing_peaks(totals: DataFrame, candidate_peaks: DataFrame) -> DataFrame:
    peaks = candidate_peaks.groupBy(*PERIOD_KEY).agg(
        F.max(_PEAK_COLUMN).alias("_found")
    )
    return (
        totals.join(peaks, list(PERIOD_KEY), "left")
        .withColumn(_PEAK_COLUMN, F.coalesce(_PEAK_COLUMN, "_found"))
        .drop("_found")
    )
