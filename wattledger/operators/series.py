"""Resample irregular samples into regular power series and build forecast input windows.

A series is stored sparsely: one row per measured step, with its index ``step``, ``sample_count``,
mean ``power_w``, the ``gap`` of empty steps before it, and their forward-fill value ``held_w``.
Devices are off for days between sessions, so a dense series would be mostly filled values.

Samples are averaged before any window function runs. A device then has at most one row per step,
however many machines share its id, so the time range bounds the size of each device partition.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import once, fill_null
from wattledger.functions.times import step_number, step_start
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.ordered import Ordering, PreviousValue
from wattledger.session import materialize
from wattledger.settings import ForecastSettings

BLOCK_STEPS = 1440  # Long series are processed in blocks of this many steps

_MIN_SCALE_RANGE = 1e-9


class MinMaxScale(NamedTuple):
    """Min-max scaling bounds: the watt values that map to 0 and 1."""

    min_w: float
    max_w: float

    def to_watts(self, scaled: Column) -> Column:
        return self.min_w + scaled * (self.max_w - self.min_w)


def min_max_scale(watts: Column, min_w: Column, max_w: Column) -> Column:
    """Min-max scale ``watts``, returning 0 if the range is effectively zero."""
    value_range = max_w - min_w
    return F.when(
        value_range >= _MIN_SCALE_RANGE, (watts - min_w) / value_range
    ).otherwise(0.0)


def aggregate_by_step(
    samples: DataFrame, keys: Sequence[str] = (), step_minutes: int = 1
) -> DataFrame:
    """Aggregate timestamped samples into a count and mean system power per non-empty step."""
    return samples.groupBy(*keys, step_number("ts", step_minutes).alias("step")).agg(
        F.count("*").alias("sample_count"), F.avg("system_power_watt").alias("power_w")
    )


def build_fleet_series(samples: DataFrame, step_minutes: int = 1) -> DataFrame:
    """Build a single fleet-wide series from all samples."""
    return _with_fleet_gaps(materialize(aggregate_by_step(samples, [], step_minutes)))


def build_device_series(samples: DataFrame, step_minutes: int = 1) -> DataFrame:
    """Build one series per known device."""
    step_means = aggregate_by_step(
        filter_known_devices(samples), ["device_id"], step_minutes
    )
    return _with_gaps(step_means, Ordering(["device_id"], ["step"]))


def explode_range(
    df: DataFrame, column_name: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row over the integers ``first..last``, in blocks to limit array size."""
    blocks = df.withColumn(
        column_name, F.explode(F.sequence(first, last, F.lit(BLOCK_STEPS)))
    )
    block_end = F.least(F.col(column_name) + BLOCK_STEPS - 1, last)
    return blocks.withColumn(column_name, F.explode(F.sequence(column_name, block_end)))


def fill_gaps(series: DataFrame) -> DataFrame:
    """Forward-fill a series to one row per step; filled steps have a ``sample_count`` of 0."""
    step = F.col("step")
    is_measured = F.col("_filled") == step
    filled = explode_range(series, "_filled", step - F.col("gap"), step).withColumns(
        {
            "step": F.col("_filled"),
            "sample_count": F.when(is_measured, F.col("sample_count")).otherwise(0),
            "power_w": F.when(is_measured, F.col("power_w")).otherwise(F.col("held_w")),
            "gap": F.lit(0).cast("bigint"),
        }
    )
    return filled.drop("_filled")


def build_lag_windows(
    series: DataFrame, keys: Sequence[str], window_size: int, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's preceding ``window_size`` values as ``inputs``, oldest first.

    The row's own value is ``target``; rows with too little history are dropped. Each block and its
    preceding steps are collected once into a forward-filled array, then sliced for every row.
    """
    step, block = F.col("step"), F.col("_block")
    block_ids = F.sequence(
        F.floor(step / BLOCK_STEPS), F.floor((step + window_size) / BLOCK_STEPS)
    )
    blocks = _collect_filled_arrays(
        series.withColumn("_block", F.explode(block_ids)),
        [*keys, "_block"],
        earliest=block * BLOCK_STEPS - window_size,
        carry=carry,
    )
    offset = (step - window_size - F.col("_origin")).cast("int")
    return (
        blocks.select(*keys, block, "_origin", "_values", F.inline("_rows"))
        .where((step >= block * BLOCK_STEPS) & (offset >= 0))
        .select(
            *keys,
            step,
            F.slice("_values", offset + 1, window_size).alias("inputs"),
            F.col("power_w").alias("target"),
            *carry,
        )
    )


def get_latest_windows(
    series: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Return each lookback series' length ``points``, last ``step``, ``last_power_w`` and ``inputs``.

    ``inputs`` is null for a series shorter than the window. The lookback period bounds group size.
    """
    num_points = F.size("_values")
    return _collect_filled_arrays(series, keys, earliest=F.lit(None)).select(
        *keys,
        num_points.cast("bigint").alias("points"),
        (F.col("_origin") + num_points - 1).alias("step"),
        F.get("_values", num_points - 1).alias("last_power_w"),
        F.when(
            num_points >= window_size, F.slice("_values", -window_size, window_size)
        ).alias("inputs"),
    )


def build_fleet_training_pairs(
    samples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> tuple[DataFrame, MinMaxScale]:
    """Return the fleet's scaled input/target pairs and the scale needed to convert back to watts.

    Every step with a full input window is a target, including filled steps, except the last one.
    The first 80% of targets form the training split.
    """
    step_means = materialize(aggregate_by_step(samples, [], settings.step_minutes))
    bounds = step_means.agg(
        F.min("step"), F.max("step"), F.min("power_w"), F.max("power_w")
    ).first()
    first_step, last_step, *power_bounds = (value or 0 for value in bounds)
    scale = MinMaxScale(*map(float, power_bounds))
    filled = fill_gaps(
        _scale_series(
            _with_fleet_gaps(step_means), F.lit(scale.min_w), F.lit(scale.max_w)
        )
    )
    first_target = first_step + settings.window
    split = _assign_split(
        F.col("step") - first_target + 1, F.lit(last_step - first_target)
    )
    pairs = build_lag_windows(filled, [], settings.window).where(
        F.col("step") < last_step
    )
    return (
        _to_training_pairs(pairs.withColumn("split_name", split), [], settings),
        scale,
    )


def device_scales(series: DataFrame) -> DataFrame:
    """Return each device's scaling bounds, ``min_w`` and ``max_w``."""
    return series.groupBy("device_id").agg(
        F.min("power_w").alias("min_w"), F.max("power_w").alias("max_w")
    )


def scale_by_device(series: DataFrame) -> DataFrame:
    """Min-max scale each device's series to 0..1 using that device's bounds."""
    device_window = Window.partitionBy("device_id")
    return _scale_series(
        series,
        F.min("power_w").over(device_window),
        F.max("power_w").over(device_window),
    )


def build_device_training_pairs(
    series: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Pair each device's input windows with the next measured value, in the units of the series.

    A device's last step is never a target. The first 80% of its targets form the training split.
    """
    step = F.col("step")
    device_window = Window.partitionBy("device_id")
    first_step = F.min(step).over(device_window)
    last_step = F.max(step).over(device_window)
    targets = series.withColumn(
        "_target", (step >= first_step + settings.window) & (step < last_step)
    )
    running_count, total_count = (
        F.count_if("_target").over(spec)
        for spec in (device_window.orderBy(step), device_window)
    )
    labelled = targets.withColumn(
        "split_name",
        F.when(F.col("_target"), _assign_split(running_count, total_count)),
    )
    pairs = build_lag_windows(
        labelled, ["device_id"], settings.window, carry=["split_name"]
    )
    return _to_training_pairs(
        pairs.where(F.isnotnull("split_name")), ["device_id"], settings
    )


def _with_fleet_gaps(step_means: DataFrame) -> DataFrame:
    return _with_gaps(
        step_means,
        Ordering([], ["step"], slice_number=F.floor(F.col("step") / BLOCK_STEPS)),
    )


def _with_gaps(step_means: DataFrame, ordering: Ordering) -> DataFrame:
    lagged = ordering.with_columns(
        step_means, {"_before": PreviousValue(F.struct("step", "power_w"))}
    )
    gap = fill_null(F.col("step") - F.col("_before.step") - 1, 0)
    return lagged.withColumns({"gap": gap, "held_w": F.col("_before.power_w")}).drop(
        "_before"
    )


def _scale_series(series: DataFrame, min_w: Column, max_w: Column) -> DataFrame:
    return series.withColumns(
        {
            name: min_max_scale(F.col(name), min_w, max_w)
            for name in ("power_w", "held_w")
        }
    )


def _collect_filled_arrays(
    series: DataFrame, keys: Sequence[str], earliest: Column, carry: Sequence[str] = ()
) -> DataFrame:
    """Collect each bounded group's ``_rows`` and forward-filled ``_values``, starting at step ``_origin``."""
    origin = F.col("_origin")

    def expand_row(row: Column) -> Column:
        empty_steps = F.least(row["gap"], row["step"] - origin).cast("int")
        return F.concat(
            F.array_repeat(row["held_w"], empty_steps), F.array(row["power_w"])
        )

    row = F.struct("step", "gap", "held_w", "power_w", *carry)
    grouped = series.groupBy(*keys).agg(
        F.sort_array(F.collect_list(row)).alias("_rows"),
        F.greatest(F.min(F.col("step") - F.col("gap")), earliest).alias("_origin"),
    )
    return grouped.withColumn(
        "_values", once(F.flatten(F.transform("_rows", expand_row)))
    )


def _assign_split(row_number: Column, total_count: Column) -> Column:
    return F.when(row_number <= F.floor(4 * total_count / 5), "train").otherwise(
        "validation"
    )


def _to_training_pairs(
    windows: DataFrame, keys: Sequence[str], settings: ForecastSettings
) -> DataFrame:
    target_minute = step_start("step", settings.step_minutes).alias("target_minute")
    return windows.select(*keys, target_minute, "inputs", "target", "split_name")
