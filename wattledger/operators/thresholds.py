"""Low and high load thresholds: the 20th and 80th percentiles of system power.

Spark's built-in exact percentile holds all distinct values of a group in one task's memory. This
module counts the values first, then takes a running sum of the counts, which can be partitioned.
"""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.times import TimeRange
from wattledger.operators.ordered import Ordering, RunningSum, GroupTotal
from wattledger.session import materialize

HISTORY_DAYS = 30
PERCENTILE_FRACTIONS = {"p20": 0.2, "p80": 0.8}

_QUANTILES_PER_DAY = 200
_SKETCH_ACCURACY = 1000


class Thresholds(NamedTuple):
    """Inclusive low and high load thresholds in watts; the defaults apply when there is no history."""

    p20: float = 100.0
    p80: float = 400.0

    def columns(self) -> dict[str, Column]:
        return {name: F.lit(value) for name, value in self._asdict().items()}


def get_threshold_time_range(now: str | datetime) -> TimeRange:
    """Return the trailing time range used to compute the thresholds as of ``now``."""
    return TimeRange.trailing(now, HISTORY_DAYS)


def watt_counts(samples: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select each non-null system power reading as ``watts`` with a ``weight`` of 1."""
    watts = F.col("system_power_watt")
    return samples.where(watts.isNotNull()).select(
        *keys, watts.alias("watts"), F.lit(1).alias("weight")
    )


def sum_watt_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate watt counts to one row per key and value."""
    return counts.groupBy(*keys, "watts").agg(F.sum("weight").alias("weight"))


def compute_percentiles(counts: DataFrame, ordering: Ordering) -> DataFrame:
    """Compute ``sample_count`` and the exact, interpolated ``p20`` and ``p80`` per key from watt counts."""
    weight = F.col("weight")
    ranked = ordering.with_columns(
        counts, {"up_to": RunningSum(weight), "total": GroupTotal(weight)}
    )
    return _interpolate_percentiles(ranked, ordering.keys)


def compute_fleet_thresholds(samples: DataFrame) -> Thresholds:
    """Compute fleet-wide thresholds from all samples.

    A histogram with 1 W bins locates the percentiles, so only the values in those bins are
    shuffled and ranked. The valid range has 1,501 bins, of which at most four are needed.
    """
    binned = watt_counts(samples).withColumn("bin", F.floor("watts"))
    candidates = binned.join(F.broadcast(_find_percentile_bins(binned, [])), "bin")
    return Thresholds(
        *fill_default_thresholds(_compute_percentiles_from_bins(candidates, []))
        .select(*PERCENTILE_FRACTIONS)
        .first()
    )


def compute_device_thresholds(samples: DataFrame) -> DataFrame:
    """Compute thresholds for each device that has power readings."""
    keys = ["device_id"]
    counts = materialize(
        sum_watt_counts(watt_counts(samples.dropna(subset=keys), keys), keys)
    )
    return compute_percentiles(counts, Ordering.balanced(counts, keys, ["watts"]))


def with_own_thresholds(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Add per-device thresholds, falling back to the fleet's where ``device_id`` is null."""
    # Spark splits a skewed device's partition only if both sides are shuffled for the join itself.
    joined = rows.join(
        compute_device_thresholds(samples).drop("sample_count").hint("rebalance"),
        "device_id",
        "left",
    )
    threshold_columns = {
        name: F.when(F.isnull("device_id"), fleet_threshold).otherwise(F.col(name))
        for name, fleet_threshold in compute_fleet_thresholds(samples).columns().items()
    }
    return fill_default_thresholds(joined.withColumns(threshold_columns))


def fill_default_thresholds(rows: DataFrame) -> DataFrame:
    """Fill in default thresholds and a ``sample_count`` of 0 for rows with no history."""
    defaults = {"sample_count": 0, **Thresholds()._asdict()}
    return rows.fillna(
        {name: value for name, value in defaults.items() if name in rows.columns}
    )


def compute_rolling_thresholds(
    samples: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute exact thresholds for each date over the trailing ``days`` days, including that date.

    Each sample falls in many windows, so only the daily histograms and the samples in the few bins
    containing a date's percentiles are replicated. The date range bounds the number of those bins.
    """
    binned = watt_counts(samples, ["event_date"]).withColumn("bin", F.floor("watts"))
    daily_histograms = materialize(
        binned.groupBy("event_date", "bin").agg(F.sum("weight").alias("weight"))
    )
    window_dates = F.explode(
        F.sequence(F.date_sub("threshold_date", days - 1), "threshold_date")
    )
    percentile_bins = _find_percentile_bins(
        _explode_rolling_windows(daily_histograms, days), ["threshold_date"]
    )
    candidates = binned.join(
        F.broadcast(percentile_bins.withColumn("event_date", window_dates)),
        ["event_date", "bin"],
    )
    return _fill_missing_dates(
        _compute_percentiles_from_bins(candidates, ["threshold_date"]), daily_histograms
    )


def approximate_rolling_thresholds(
    samples: DataFrame, days: int = HISTORY_DAYS
) -> DataFrame:
    """Approximate ``compute_rolling_thresholds`` in one pass using 200 evenly spaced quantiles per day.

    The rank error is at most 0.35%: 0.25% from the quantile spacing and 0.1% from the sketch.
    """
    midpoints = [(i + 0.5) / _QUANTILES_PER_DAY for i in range(_QUANTILES_PER_DAY)]
    daily_quantiles = materialize(
        samples.where(F.isnotnull("system_power_watt"))
        .groupBy("event_date")
        .agg(
            F.count("*").alias("weight"),
            F.percentile_approx("system_power_watt", midpoints, _SKETCH_ACCURACY).alias(
                "watts"
            ),
        )
    )
    date_window = Window.partitionBy("threshold_date")
    ranked = (
        _explode_rolling_windows(daily_quantiles, days)
        .withColumn("watts", F.explode("watts"))
        .withColumn(
            "share",
            F.sum("weight").over(date_window.orderBy("watts"))
            / F.sum("weight").over(date_window),
        )
    )
    estimates = ranked.groupBy("threshold_date").agg(
        F.expr(f"sum(weight) DIV {_QUANTILES_PER_DAY}").alias("sample_count"),
        *(
            F.min(F.when(F.col("share") >= fraction, F.col("watts"))).alias(name)
            for name, fraction in PERCENTILE_FRACTIONS.items()
        ),
    )
    return _fill_missing_dates(estimates, daily_quantiles)


def _find_percentile_bins(binned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the bins containing each key's percentiles, with the count ``below`` each bin and the ``total``."""
    weight = F.col("weight")
    histogram = binned.groupBy(*keys, "bin").agg(F.sum(weight).alias("weight"))
    return (
        Ordering(keys, ["bin"])
        .with_columns(
            histogram, {"up_to": RunningSum(weight), "total": GroupTotal(weight)}
        )
        .where(_any_percentile_condition())
        .selectExpr(*keys, "bin", "total", "up_to - weight AS below")
    )


def _compute_percentiles_from_bins(
    candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute percentiles from the watt counts in the selected bins."""
    value_counts = materialize(
        sum_watt_counts(candidates, [*keys, "bin", "total", "below"])
    )
    ordering = Ordering.balanced(value_counts, [*keys, "bin"], ["watts"])
    ranked = ordering.with_columns(
        value_counts, {"in_bin": RunningSum(F.col("weight"))}
    )
    return _interpolate_percentiles(
        ranked.selectExpr("*", "below + in_bin AS up_to"), keys
    )


def _bounding_rank_conditions(fraction: float) -> list[str]:
    """Return SQL predicates for whether a row's rank range covers a percentile's floor or ceiling rank."""
    return [
        f"{round_func}({fraction}D * (total - 1)) BETWEEN up_to - weight AND up_to - 1"
        for round_func in ("floor", "ceil")
    ]


def _any_percentile_condition() -> str:
    return " OR ".join(
        condition
        for fraction in PERCENTILE_FRACTIONS.values()
        for condition in _bounding_rank_conditions(fraction)
    )


def _interpolate_percentiles(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    def percentile(fraction: float) -> Column:
        lower, upper = (
            f"max(watts) FILTER (WHERE {condition})"
            for condition in _bounding_rank_conditions(fraction)
        )
        position = f"{fraction}D * (max(total) - 1)"
        return F.expr(
            f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"
        )

    return (
        ranked.where(_any_percentile_condition())
        .groupBy(*keys)
        .agg(
            F.max("total").alias("sample_count"),
            *(
                percentile(fraction).alias(name)
                for name, fraction in PERCENTILE_FRACTIONS.items()
            ),
        )
    )


def _explode_rolling_windows(daily: DataFrame, days: int) -> DataFrame:
    """Replicate each date's rows for every ``threshold_date`` whose rolling window includes it."""
    threshold_dates = F.sequence("event_date", F.date_add("event_date", days - 1))
    return daily.withColumn("threshold_date", F.explode(threshold_dates))


def _fill_missing_dates(thresholds: DataFrame, daily: DataFrame) -> DataFrame:
    date_range = daily.agg(
        F.sequence(F.min("event_date"), F.max("event_date")).alias("dates")
    )
    dates = date_range.select(F.explode("dates").alias("threshold_date"))
    return fill_default_thresholds(dates.join(thresholds, "threshold_date", "left"))
