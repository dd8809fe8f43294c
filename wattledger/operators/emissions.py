"""Energy and CO2 per sample, session, period, owner and class period."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.energy import co2_kg, kwh
from wattledger.functions.identity import device_id_to_mac
from wattledger.functions.power import usage_pattern
from wattledger.functions.times import (
    explode_calendar_periods,
    class_period,
    local_date,
    utc_date,
)
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.ordered import SLICE_COL, Ordering, PreviousValue, RunningSum
from wattledger.session import materialize
from wattledger.settings import LOCAL_TIME_ZONE, AccountingSettings

PERIOD_KEY = ("device_id", "period_type", "period_start")
UNREGISTERED_OWNER = "(unregistered)"

# The aggregate function that merges each column's partial totals into a period total.
_PERIOD_AGGREGATES = {
    "sample_count": F.sum,
    "system_watts": F.sum,
    "cpu_watts": F.sum,
    "gpu_watts": F.sum,
    "peak_power_watt": F.max,
    "first_arrival": F.min,
    "last_arrival": F.max,
}


def emissions_per_sample(
    samples: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Compute CO2 by component for each timestamped sample, with daily and monthly running totals per device."""
    power_cols = {
        f"{component}_co2_kg": f"{component}_power_watt"
        for component in ("cpu", "gpu", "system")
    }
    known_samples = filter_known_devices(samples).select(
        "id", "device_id", "ts", "event_date", *power_cols.values()
    )
    ordering = Ordering.balanced(known_samples, ["device_id"], ["ts", "id"])
    cumulative_co2 = RunningSum(co2_kg(fill_null("system_power_watt"), accounting))
    # Each day falls within one month, so both running sums share a single shuffle.
    df = ordering.mark(known_samples).withColumn(
        "_month", F.trunc("event_date", "month")
    )
    df = ordering.with_columns(
        df, {"monthly_cumulative_co2_kg": cumulative_co2}, ["_month"]
    )
    df = ordering.with_columns(
        df, {"daily_cumulative_co2_kg": cumulative_co2}, ["_month", "event_date"]
    )
    return df.drop(SLICE_COL, "_month").withColumns(
        {
            **{name: co2_kg(watts, accounting) for name, watts in power_cols.items()},
            "total_co2_kg": co2_kg("system_power_watt", accounting),
            "emission_factor": F.lit(accounting.emission_factor),
            "calculation_interval_seconds": F.lit(60 * accounting.step_minutes),
        }
    )


def energy_per_session(
    samples: DataFrame,
    gap_minutes: int = 30,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Sessionize each device's readings and compute energy and CO2 per session.

    A reading's power applies until the next reading, or for one step if it is the last in its session.
    Samples are deduplicated by device and timestamp, keeping the maximum power.
    """
    watts = F.col("watts")
    micros_per_minute = 60_000_000
    by_timestamp = filter_known_devices(samples).groupBy(
        "device_id", F.unix_micros("ts").alias("micros")
    )
    readings = materialize(by_timestamp.agg(F.max("system_power_watt").alias("watts")))
    ordering = Ordering.balanced(readings, ["device_id"], ["micros"])
    lagged = ordering.with_columns(
        ordering.mark(readings), {"before": PreviousValue(F.struct("micros", watts))}
    )
    gap = F.col("micros") - F.col("before.micros")
    step = accounting.step_minutes * micros_per_minute
    within_gap = fill_null(gap <= gap_minutes * micros_per_minute, False)
    sessionized = ordering.with_columns(
        lagged, {"session": RunningSum((~within_gap).cast("int"))}
    )
    watt_steps = F.sum(
        F.when(within_gap, F.col("before.watts") * gap / step).otherwise(0)
    ) + F.max_by(watts, "micros")
    sessions = sessionized.groupBy("device_id", "session").agg(
        F.timestamp_micros(F.min("micros")).alias("session_start"),
        F.timestamp_micros(F.max("micros") + step).alias("session_end"),
        F.count("*").alias("reading_count"),
        kwh(watt_steps, accounting).alias("energy_kwh"),
        co2_kg(watt_steps, accounting).alias("co2_kg"),
        kwh(F.sum(watts), accounting).alias("nominal_kwh"),
    )
    return sessions.drop("session")


def period_totals(samples: DataFrame) -> DataFrame:
    """Aggregate each device's timestamped samples by day, week and month, and count its ``active_days``."""
    daily = (
        filter_known_devices(samples)
        .groupBy("device_id", "event_date")
        .agg(
            F.count("*").alias("sample_count"),
            F.sum("system_power_watt").alias("system_watts"),
            F.sum(fill_null("cpu_power_watt")).alias("cpu_watts"),
            F.sum(fill_null("gpu_power_watt")).alias("gpu_watts"),
            F.max("system_power_watt").alias("peak_power_watt"),
            F.min("created_at").alias("first_arrival"),
            F.max("created_at").alias("last_arrival"),
        )
    )
    return (
        daily.select("*", explode_calendar_periods("event_date"))
        .groupBy(*PERIOD_KEY, "period_end")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in _PERIOD_AGGREGATES.items()),
            F.count("*").alias("active_days"),
        )
    )


def merge_period_totals(totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial totals from different sets of samples into one row per device and period."""
    return totals.groupBy(*PERIOD_KEY).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in _PERIOD_AGGREGATES.items()),
        *extra_aggs,
    )


def compute_period_deltas(added: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """Return the totals of added samples and the negated sums of withdrawn ones, for ``apply_period_deltas``."""
    peak = F.col("peak_power_watt")
    negated_sums = (
        (-F.col(name)).alias(name)
        for name, agg_fn in _PERIOD_AGGREGATES.items()
        if agg_fn is F.sum
    )
    additions = period_totals(added).select(
        *PERIOD_KEY, *_PERIOD_AGGREGATES, peak.alias("added_peak")
    )
    withdrawals = period_totals(withdrawn).select(
        *PERIOD_KEY, *negated_sums, peak.alias("withdrawn_peak")
    )
    return additions.unionByName(withdrawals, allowMissingColumns=True)


def apply_period_deltas(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Apply deltas to the stored period totals. Arrival times still cover every sample ever counted.

    A maximum cannot be subtracted, so the peak becomes null if it came from a withdrawn sample and no
    added sample reaches it. This is rare, since most withdrawn samples are replaced by equivalent ones.
    """
    peak_cols = added_col, withdrawn_col = "added_peak", "withdrawn_peak"
    unioned = stored.unionByName(deltas, allowMissingColumns=True)
    net = merge_period_totals(unioned, *(F.max(name).alias(name) for name in peak_cols))
    peak = F.col("peak_power_watt")
    is_peak_valid = ~peak.eqNullSafe(F.col(withdrawn_col)) | peak.eqNullSafe(
        F.col(added_col)
    )
    return net.withColumn("peak_power_watt", F.when(is_peak_valid, peak)).drop(
        *peak_cols
    )


def with_provisional_shares(
    periods: DataFrame,
    pending: DataFrame,
    withdrawn: DataFrame,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Add the provisional row count, withdrawn row count and withdrawn energy to each period rollup."""

    def aggregate(samples: DataFrame, **metrics: Column) -> DataFrame:
        totals = period_totals(samples.dropna(subset=["ts", "system_power_watt"]))
        return totals.select(
            *PERIOD_KEY, *(metric.alias(name) for name, metric in metrics.items())
        )

    keys = list(PERIOD_KEY)
    count = F.col("sample_count")
    return (
        periods.join(aggregate(pending, provisional_rows=count), keys, "left")
        .join(
            aggregate(
                withdrawn,
                withdrawn_rows=count,
                withdrawn_kwh=kwh("system_watts", accounting),
            ),
            keys,
            "left",
        )
        .fillna(0, ["provisional_rows", "withdrawn_rows", "withdrawn_kwh"])
    )


def with_period_metrics(
    totals: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Add energy, CO2 and mean power columns derived from the period totals."""
    return totals.withColumns(
        {
            "total_energy_kwh": kwh("system_watts", accounting),
            "total_co2_kg": co2_kg("system_watts", accounting),
            "average_power_watt": F.try_divide("system_watts", "sample_count"),
        }
    )


def emissions_per_period(
    samples: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Compute each device's energy, power and CO2 by day, week and month, with CPU and GPU contributions."""
    return with_period_metrics(period_totals(samples), accounting).select(
        *PERIOD_KEY,
        "period_end",
        "total_energy_kwh",
        "average_power_watt",
        "peak_power_watt",
        F.lit(accounting.emission_factor).alias("co2_per_kwh"),
        "total_co2_kg",
        (F.col("total_co2_kg") / F.col("active_days")).alias("daily_average_co2_kg"),
        F.try_divide(100 * F.col("cpu_watts"), "system_watts").alias(
            "cpu_contribution_percent"
        ),
        F.try_divide(100 * F.col("gpu_watts"), "system_watts").alias(
            "gpu_contribution_percent"
        ),
    )


def daily_emissions_across_sources(
    sources: Mapping[str, DataFrame],
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute each device's daily energy and CO2 from overlapping sources of timestamped samples.

    Samples are deduplicated by device and timestamp. Earlier sources take precedence, and the maximum
    power is kept within a source. A column named after each source counts the samples taken from it.
    """
    source_dfs = [
        samples.dropna(subset=["device_id", "ts", "system_power_watt"]).select(
            "device_id", "ts", F.col("system_power_watt").alias(name)
        )
        for name, samples in sources.items()
    ]
    unioned = source_dfs[0]
    for samples in source_dfs[1:]:
        unioned = unioned.unionByName(samples, allowMissingColumns=True)
    deduplicated = unioned.groupBy("device_id", "ts").agg(
        *(F.max(name).alias(name) for name in sources)
    )
    selected_source = F.coalesce(*(F.when(F.isnotnull(name), name) for name in sources))
    watts = F.sum(F.coalesce(*sources))
    return deduplicated.groupBy("device_id", utc_date("ts").alias("event_date")).agg(
        *(F.count_if(selected_source == name).alias(name) for name in sources),
        kwh(watts, accounting).alias("energy_kwh"),
        co2_kg(watts, accounting).alias("co2_kg"),
    )


def emissions_per_owner(
    samples: DataFrame,
    registry: DataFrame,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute and rank monthly energy and CO2 per registered owner. Ties share a rank."""
    device_totals = samples.groupBy(
        F.trunc("event_date", "month").alias("month_start"), "device_id"
    ).agg(F.sum("system_power_watt").alias("watts"))
    owner_totals = materialize(
        device_totals.withColumn("mac_address", device_id_to_mac("device_id"))
        .join(registry.select("mac_address", "user_name"), "mac_address", "left")
        .groupBy(
            "month_start",
            fill_null("user_name", UNREGISTERED_OWNER).alias("owner_name"),
        )
        .agg(F.count("device_id").alias("device_count"), F.sum("watts").alias("watts"))
        .withColumn("standing", -F.round("watts", 3))
    )
    # A monthly window partition would put every owner in one task, so derive ranks from a running count.
    tie_counts = owner_totals.groupBy("month_start", "standing").agg(
        F.count("*").alias("tied")
    )
    cumulative_counts = Ordering.balanced(
        owner_totals, ["month_start"], ["standing"]
    ).with_columns(tie_counts, {"down_to_here": RunningSum(F.col("tied"))})
    return owner_totals.join(cumulative_counts, ["month_start", "standing"]).select(
        "month_start",
        "owner_name",
        "device_count",
        kwh("watts", accounting).alias("energy_kwh"),
        co2_kg("watts", accounting).alias("co2_kg"),
        (F.col("down_to_here") - F.col("tied") + 1).cast("int").alias("emission_rank"),
    )


def energy_per_class_period(
    samples: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute energy and CO2 by location, local date and class period. Period 0 is outside class hours."""
    watts = F.sum("system_power_watt")
    return samples.groupBy(
        fill_null("location", "Unknown").alias("location"),
        local_date("ts", time_zone).alias("local_date"),
        class_period("ts", time_zone).alias("period_no"),
    ).agg(
        F.count("*").alias("sample_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.avg("system_power_watt").alias("average_power_watt"),
        kwh(watts, accounting).alias("energy_kwh"),
        co2_kg(watts, accounting).alias("co2_kg"),
    )


def energy_per_usage_pattern(
    samples: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Compute sample count, sample share, mean power and energy by device and usage pattern."""
    watts = fill_null("system_power_watt")
    pattern = usage_pattern("cpu_power_watt", "gpu_usage_percent").alias(
        "usage_pattern"
    )
    device_sample_count = F.sum(F.count("*")).over(Window.partitionBy("device_id"))
    return (
        filter_known_devices(samples)
        .groupBy("device_id", pattern)
        .agg(
            F.count("*").alias("sample_count"),
            (F.count("*") / device_sample_count).alias("sample_share"),
            (F.avg(watts) / 1000).alias("mean_power_kw"),
            kwh(F.sum(watts), accounting).alias("energy_kwh"),
        )
    )
