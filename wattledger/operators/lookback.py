"""Build the forecaster's input window as of each step in the fleet's history.

A forecast at time T reads the samples in (T - lookback, T]. From the step that starts at T, that
includes only the samples timestamped exactly T; from the oldest step, all samples except those on
its start boundary. Each step therefore keeps two sets of sums: ``sharp`` for the samples exactly on
its start boundary and ``later`` for the rest.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.times import ceil_step_number, floor_to_step, step_number
from wattledger.operators.series import BLOCK_STEPS
from wattledger.session import get_shuffle_partitions
from wattledger.settings import ForecastSettings

STEP_SUM_COLUMNS = {
    "sharp_count": "bigint",
    "sharp_watts": "double",
    "later_count": "bigint",
    "later_watts": "double",
}


def aggregate_by_step(
    samples: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    weight: Column | int = 1,
) -> DataFrame:
    """Sum timestamped samples by step. The samples must have a ``revision``, such as their batch number.

    A sample with a ``weight`` of -1 retracts one with a weight of 1.
    """
    return add_step_totals(_with_step_sums(samples, settings, weight))


def add_step_totals(totals: DataFrame) -> DataFrame:
    """Merge the partial sums for each step, keeping the latest revision number."""
    sums = (F.sum(name).alias(name) for name in STEP_SUM_COLUMNS)
    return totals.groupBy("step").agg(*sums, F.max("revision").alias("revision"))


def recompute_changed_windows(
    totals: DataFrame, revision: int, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the ``inputs`` for each ``step`` that has a full window and is affected by ``revision``.

    A step is affected if its lookback contains a revised step, or if it was past the end of the
    history before this revision extended it.
    """
    step = F.col("step")
    is_revised = F.col("revision") == revision
    lookback = settings.lookback_minutes // settings.step_minutes
    step_bounds = totals.agg(
        F.max(step), F.max(F.when(~is_revised, step)), F.min(F.when(is_revised, step))
    )
    last_step, last_unrevised, first_revised = (
        F.lit(value).cast("bigint") for value in step_bounds.first()
    )
    affected_blocks = F.sequence(
        F.floor(step / BLOCK_STEPS), F.floor((step + lookback) / BLOCK_STEPS)
    )

    def build_windows(key: tuple, step_totals: pa.Table) -> pa.Table:
        return _build_block_windows(
            step_totals,
            key[0].as_py() * BLOCK_STEPS - lookback,
            lookback,
            settings.window,
        )

    return (
        totals.where(step >= F.least(last_unrevised, first_revised) - lookback)
        .select(
            step,
            *STEP_SUM_COLUMNS,
            (is_revised | step.eqNullSafe(last_unrevised)).alias("changed"),
        )
        .withColumn("block", F.explode(affected_blocks))
        .groupBy("block")
        .applyInArrow(build_windows, "step bigint, inputs array<double>")
        .where(step <= last_step)
    )


def aggregate_by_step_and_arrival(
    samples: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Sum timestamped samples by ``step`` and by the first ``tick`` at which they are visible.

    The input ``tick`` is the one by which a sample had arrived. A sample is never visible before its
    own timestamp, and samples that arrived too late for any lookback are dropped. Each step therefore
    has at most one more row than the number of steps in the lookback.
    """
    step = F.col("step")
    lookback = settings.lookback_minutes // settings.step_minutes
    on_time_samples = _with_step_sums(samples, settings).where(
        F.col("tick") <= step + lookback
    )
    sums = (F.sum(name).alias(name) for name in STEP_SUM_COLUMNS)
    first_visible_tick = F.greatest(
        "tick", ceil_step_number("ts", settings.step_minutes)
    )
    return on_time_samples.groupBy(step, first_visible_tick.alias("tick")).agg(*sums)


def build_windows_at_ticks(
    totals: DataFrame, ticks: range, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return the lookback series' ``points``, ``last_power_w`` and ``inputs`` as of each ``tick``.

    Ticks with an empty series are omitted, and ``inputs`` is null for a series shorter than the
    window. ``totals`` is the output of ``aggregate_by_step_and_arrival``.
    """
    lookback = settings.lookback_minutes // settings.step_minutes
    first_tick = F.greatest("tick", F.lit(ticks[0]))
    last_tick = F.least(F.col("step") + lookback, F.lit(ticks[-1]))

    def build_windows(key: tuple, arrivals: pa.Table) -> pa.Table:
        block_start = key[0].as_py() * BLOCK_STEPS
        block_ticks = range(
            max(block_start, ticks.start), min(block_start + BLOCK_STEPS, ticks.stop)
        )
        return _build_point_in_time_windows(
            arrivals, block_ticks, lookback, settings.window
        )

    return (
        totals.where(first_tick <= last_tick)
        .groupBy("step", "tick")
        .agg(*(F.sum(name).alias(name) for name in STEP_SUM_COLUMNS))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    F.floor(first_tick / BLOCK_STEPS), F.floor(last_tick / BLOCK_STEPS)
                )
            ),
        )
        .repartition(get_shuffle_partitions(totals.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(
            build_windows,
            "tick bigint, points bigint, last_power_w double, inputs array<double>",
        )
    )


def _with_step_sums(
    samples: DataFrame, settings: ForecastSettings, weight: Column | int = 1
) -> DataFrame:
    sharp_weight = (F.col("ts") == floor_to_step("ts", settings.step_minutes)).cast(
        "int"
    ) * weight
    later_weight = weight - sharp_weight
    watts = F.col("system_power_watt")
    sum_columns = dict(
        zip(
            STEP_SUM_COLUMNS,
            (sharp_weight, sharp_weight * watts, later_weight, later_weight * watts),
        )
    )
    return samples.withColumns(
        {"step": step_number("ts", settings.step_minutes), **sum_columns}
    )


def _build_point_in_time_windows(
    arrivals: pa.Table, ticks: range, lookback: int, window_size: int
) -> pa.Table:
    """Build the series for one block of ticks from a grid of cumulative totals by step and age."""
    steps = arrivals["step"].to_numpy()
    positions = np.arange(lookback + 1)
    row_idx = steps - (ticks.start - lookback)
    ages = arrivals["tick"].to_numpy() - steps

    def get_visible_totals(metric: str) -> np.ndarray:
        """Return a matrix with one row per tick and one column per lookback step, oldest first."""
        sharp, later = (
            arrivals[f"{prefix}_{metric}"].to_numpy() for prefix in ("sharp", "later")
        )
        grid = np.zeros((lookback + len(ticks), lookback + 1))
        grid[row_idx, ages] = sharp + later
        np.cumsum(grid, axis=1, out=grid)
        grid[:, lookback] = np.bincount(row_idx, later, len(grid))
        return grid[np.arange(len(ticks))[:, None] + positions, lookback - positions]

    counts = get_visible_totals("count")
    watts = get_visible_totals("watts")
    nonempty_idx = np.flatnonzero(counts.any(axis=1))[:, None]
    last_measured = np.maximum.accumulate(np.where(counts > 0, positions, -1), axis=1)
    first_idx = (counts > 0).argmax(axis=1)[nonempty_idx]
    last_idx = last_measured[nonempty_idx, -1]
    source_idx = last_measured[
        nonempty_idx, np.maximum(last_idx + np.arange(1 - window_size, 1), first_idx)
    ]
    mean_watts = watts[nonempty_idx, source_idx] / counts[nonempty_idx, source_idx]
    points = (last_idx - first_idx + 1).ravel()
    offsets = np.arange(len(nonempty_idx) + 1, dtype=np.int32) * window_size
    inputs = pa.ListArray.from_arrays(
        offsets, mean_watts.ravel(), mask=pa.array(points < window_size)
    )
    series = {"points": points, "last_power_w": mean_watts[:, -1], "inputs": inputs}
    return pa.table({"tick": ticks.start + nonempty_idx.ravel()} | series)


def _build_block_windows(
    step_totals: pa.Table, start_step: int, lookback: int, window_size: int
) -> pa.Table:
    """Build one block's windows from the step totals of the block and the lookback before it."""
    positions = np.arange(lookback + BLOCK_STEPS)
    grid = np.zeros((len(STEP_SUM_COLUMNS) + 1, len(positions)))
    grid[:, step_totals["step"].to_numpy() - start_step] = [
        step_totals[name].to_numpy() for name in (*STEP_SUM_COLUMNS, "changed")
    ]
    sharp_count, sharp_watts, later_count, later_watts, changed = grid
    # A retraction can arrive before its sample, and retracting all samples leaves rounding error in the sum.
    for count, total in ((sharp_count, sharp_watts), (later_count, later_watts)):
        is_empty = count <= 0
        count[is_empty] = total[is_empty] = 0

    is_measured = sharp_count + later_count > 0
    last_measured = np.maximum.accumulate(np.where(is_measured, positions, -1))
    last_changed = np.maximum.accumulate(np.where(changed, positions, -1))
    next_measured = np.minimum.accumulate(
        np.where(is_measured, positions, len(positions))[::-1]
    )[::-1]

    current_idx = positions[lookback:]
    oldest_idx = positions[:BLOCK_STEPS]
    first_idx = np.where(
        later_count[oldest_idx], oldest_idx, next_measured[oldest_idx + 1]
    )
    last_idx = np.where(
        sharp_count[current_idx], current_idx, last_measured[current_idx - 1]
    )
    should_emit = (last_idx - first_idx + 1 >= window_size) & (
        last_changed[current_idx] >= oldest_idx
    )

    source_idx = last_measured[
        last_idx[should_emit, None] + np.arange(1 - window_size, 1)
    ]
    include_sharp = source_idx != oldest_idx[should_emit, None]
    include_later = source_idx != current_idx[should_emit, None]
    watts = (
        sharp_watts[source_idx] * include_sharp
        + later_watts[source_idx] * include_later
    )
    counts = (
        sharp_count[source_idx] * include_sharp
        + later_count[source_idx] * include_later
    )
    inputs = pa.FixedSizeListArray.from_arrays((watts / counts).ravel(), window_size)
    return pa.table(
        {
            "step": start_step + current_idx[should_emit],
            "inputs": inputs.cast(pa.list_(pa.float64())),
        }
    )
