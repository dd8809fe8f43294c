"""KPIs that compare forecasts with actual measurements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import let, fill_null
from wattledger.functions.energy import (
    STRATEGY_BY_LOAD_LEVEL,
    co2_kg,
    error_metrics,
    kwh,
    load_level,
    point_errors,
    parse_load_level,
)
from wattledger.functions.times import floor_to_step, step_number, step_start, utc_date
from wattledger.operators.ordered import Ordering
from wattledger.operators.series import explode_range, aggregate_by_step
from wattledger.operators.thresholds import (
    Thresholds,
    compute_percentiles,
    fill_default_thresholds,
)
from wattledger.session import materialize
from wattledger.settings import AccountingSettings

GRANULARITY_MINUTES = {"minute": 1, "hour": 60, "day": 1440}


def pair_with_forecasts(
    samples: DataFrame, forecasts: DataFrame, align: str = "minute"
) -> DataFrame:
    """Join timestamped samples to forecasts on time, adding the measured power as ``actual_power_w``.

    If the forecasts have a ``device_id`` column, it is part of the join key. With ``align="exact"``
    the timestamps must be equal, which only holds for agents that report whole-minute timestamps.
    """
    if align not in ("exact", "minute"):
        raise ValueError(f"align must be 'exact' or 'minute', got {align!r}")
    actuals = samples.where(F.isnotnull("system_power_watt")).withColumns(
        {
            "timestamp_to": floor_to_step("ts"),
            "actual_power_w": F.col("system_power_watt"),
        }
    )
    if align == "exact":
        actuals = actuals.where(F.col("ts") == F.col("timestamp_to"))
    join_keys = [
        name for name in ("device_id", "timestamp_to") if name in forecasts.columns
    ]
    return actuals.join(forecasts.where(F.isnotnull("predicted_power_w")), join_keys)


def with_point_errors(pairs: DataFrame) -> DataFrame:
    """Add ``abs_err``, ``sq_err`` and ``ape`` to each sample-forecast pair."""
    return pairs.withColumns(point_errors("predicted_power_w", "actual_power_w"))


def with_energy(
    pairs: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Add actual kWh, predicted kWh and actual CO2 to each sample-forecast pair."""
    return pairs.withColumns(
        {
            "actual_kwh": kwh("actual_power_w", accounting),
            "predicted_kwh": kwh("predicted_power_w", accounting),
            "actual_co2_kg": co2_kg("actual_power_w", accounting),
        }
    )


def kpi_aggregates(
    accounting: AccountingSettings = AccountingSettings(),
) -> list[Column]:
    """Return the aggregate expressions for mean power, total energy, total CO2 and error metrics."""
    actual = F.col("actual_power_w")
    predicted = F.col("predicted_power_w")
    return [
        F.avg(actual).alias("actual_power_w"),
        F.avg(predicted).alias("predicted_power_w"),
        kwh(F.sum(actual), accounting).alias("actual_kwh"),
        kwh(F.sum(predicted), accounting).alias("predicted_kwh"),
        co2_kg(F.sum(actual), accounting).alias("actual_co2_kg"),
        fill_null(F.sum("predicted_co2_kg")).alias("predicted_co2_kg"),
        *error_metrics(predicted, actual),
    ]


def kpi_series(
    pairs: DataFrame,
    granularities: Sequence[str],
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute a gap-filled KPI series at each granularity, from the first to the last non-empty bin.

    In an empty bin the sums are 0 and the means are null.
    """
    if not granularities or not set(granularities) <= set(GRANULARITY_MINUTES):
        raise ValueError(
            f"granularity must be minute, hour or day, got {list(granularities)}"
        )
    bin_sizes = [
        F.struct(F.lit(name).alias("granularity"), F.lit(minutes).alias("minutes"))
        for name, minutes in GRANULARITY_MINUTES.items()
        if name in granularities
    ]
    keys = ["granularity", "minutes"]
    bins = materialize(
        pairs.select("*", F.inline(F.array(*bin_sizes)))
        .groupBy(*keys, step_number("timestamp_to", F.col("minutes")).alias("bin"))
        .agg(*kpi_aggregates(accounting))
    )
    bin_ranges = bins.groupBy(*keys).agg(
        F.min("bin").alias("first"), F.max("bin").alias("last")
    )
    grid = explode_range(bin_ranges, "bin", F.col("first"), F.col("last"))
    sum_columns = ("actual_kwh", "predicted_kwh", "actual_co2_kg", "predicted_co2_kg")
    return grid.join(bins, [*keys, "bin"], "left").select(
        "granularity",
        step_start("bin", F.col("minutes")).alias("bin_start"),
        "actual_power_w",
        "predicted_power_w",
        *(fill_null(name).alias(name) for name in sum_columns),
        F.col("mae_w").alias("avg_mae_w"),
        F.col("rmse_w").alias("avg_rmse_w"),
        F.col("mape_pct").alias("avg_mape_w"),
    )


def join_forecasts_with_actuals(
    samples: DataFrame,
    forecasts: DataFrame,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Add actuals and error metrics to the fleet's forecasts (one per step), matching on exact timestamp."""
    pairs = pair_with_forecasts(samples, forecasts, "exact")
    actuals = pairs.groupBy("timestamp_to").agg(
        F.count("*").alias("pair_count"),
        F.avg("actual_power_w").alias("actual_power_w"),
        co2_kg(F.sum("actual_power_w"), accounting).alias("actual_co2_kg"),
        *error_metrics("predicted_power_w", "actual_power_w"),
    )
    renamed = actuals.withColumnsRenamed(
        {"mae_w": "avg_mae_w", "rmse_w": "avg_rmse_w", "mape_pct": "avg_mape_w"}
    )
    return forecasts.join(renamed, "timestamp_to", "left").fillna(
        0, ["pair_count", "actual_co2_kg"]
    )


def hourly_device_kpis(
    pairs: DataFrame, accounting: AccountingSettings = AccountingSettings()
) -> DataFrame:
    """Aggregate KPIs by device and hour. Hours with no pairs are omitted."""
    hour = floor_to_step("timestamp_to", GRANULARITY_MINUTES["hour"]).alias(
        "hour_start"
    )
    return pairs.groupBy("device_id", hour).agg(
        F.count("*").alias("pair_count"), *kpi_aggregates(accounting)
    )


def compare_load_bands(
    pairs: DataFrame,
    keys: Sequence[str] = (),
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Compute errors and CO2 for the low, middle and high bands of each key's measured power.

    A pair's band depends only on its wattage, so the pairs are pre-aggregated by wattage before the
    thresholds are computed, and are scanned only once.
    """
    watts, weight = F.col("watts"), F.col("weight")
    sum_columns = ("abs_err", "sq_err", "ape", "predicted_co2_kg")
    totals_by_watts = materialize(
        with_point_errors(pairs)
        .groupBy(*keys, F.col("actual_power_w").alias("watts"))
        .agg(
            F.count("*").alias("weight"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
    )
    ordering = Ordering.balanced(totals_by_watts, keys, ["watts"])
    thresholds = compute_percentiles(totals_by_watts, ordering).drop("sample_count")
    if keys:
        with_thresholds = ordering.join(totals_by_watts, thresholds)
    else:
        with_thresholds = totals_by_watts.withColumns(
            Thresholds(*fill_default_thresholds(thresholds).first()).columns()
        )
    return with_thresholds.groupBy(
        *keys, load_level(watts).alias("band"), "p20", "p80"
    ).agg(
        F.sum(weight).alias("pair_count"),
        (F.sum("abs_err") / F.sum(weight)).alias("mae_w"),
        F.sqrt(F.sum("sq_err") / F.sum(weight)).alias("rmse_w"),
        (F.sum("ape") / F.sum(F.when(watts != 0, weight))).alias("mape_pct"),
        fill_null(F.sum("predicted_co2_kg")).alias("pred_co2_sum"),
        co2_kg(F.sum(watts * weight), accounting).alias("actual_co2_sum"),
    )


def coverage(samples: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Count the minutes that have a measurement, a forecast or both, per device and date."""
    actuals = samples.dropna(subset=["device_id", "system_power_watt"]).select(
        "device_id",
        floor_to_step("ts").alias("timestamp_to"),
        F.lit(True).alias("is_sample"),
    )
    predictions = forecasts.where(F.isnotnull("predicted_power_w")).select(
        "device_id", "timestamp_to", F.lit(False).alias("is_sample")
    )
    minutes = (
        actuals.unionByName(predictions)
        .groupBy("device_id", "timestamp_to")
        .agg(
            F.bool_or("is_sample").alias("actual"),
            (~F.bool_and("is_sample")).alias("forecast"),
        )
    )
    has_actual = F.col("actual")
    has_forecast = F.col("forecast")
    matched_count = F.count_if(has_actual & has_forecast)
    return minutes.groupBy(
        "device_id", utc_date("timestamp_to").alias("event_date")
    ).agg(
        matched_count.alias("matched_minutes"),
        F.count_if(~has_forecast).alias("actual_only_minutes"),
        F.count_if(~has_actual).alias("forecast_only_minutes"),
        F.try_divide(100 * matched_count, F.count_if(has_actual)).alias("coverage_pct"),
    )


def daily_model_version_metrics(samples: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Compute each model version's daily error metrics against the fleet's mean power per minute."""
    fleet_means = aggregate_by_step(samples).select(
        step_start("step").alias("timestamp_to"), "power_w"
    )
    scored = forecasts.where(F.isnotnull("predicted_power_w")).join(
        fleet_means, "timestamp_to"
    )
    return scored.groupBy(
        "model_version", utc_date("timestamp_to").alias("event_date")
    ).agg(
        F.count("*").alias("scored_minutes"),
        F.avg(F.col("predicted_power_w") - F.col("power_w")).alias("bias_w"),
        *error_metrics("predicted_power_w", "power_w"),
    )


def load_level_confusion_matrix(
    samples: DataFrame, forecasts: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Build a confusion matrix of recommended load level versus actual band for each model version."""
    advised_level = let(
        parse_load_level("recommended_strategy"),
        lambda level: F.when(level.isin(*STRATEGY_BY_LOAD_LEVEL), level).otherwise(
            "UNKNOWN"
        ),
    )
    recommendations = forecasts.select(
        "device_id", "timestamp_to", "model_version", "recommended_strategy"
    )
    actual_band = load_level("system_power_watt", **thresholds.columns()).alias(
        "actual_band"
    )
    # Strategies repeat, so aggregate first and parse only the distinct values.
    counts = (
        samples.withColumn("timestamp_to", floor_to_step("ts"))
        .join(recommendations, ["device_id", "timestamp_to"])
        .groupBy("model_version", "recommended_strategy", actual_band)
        .count()
        .groupBy("model_version", advised_level.alias("advised_level"), "actual_band")
        .agg(F.sum("count").alias("pair_count"))
    )
    version_total = F.sum("pair_count").over(Window.partitionBy("model_version"))
    return counts.withColumn("share", F.col("pair_count") / version_total)
