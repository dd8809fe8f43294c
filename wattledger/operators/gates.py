"""The activity and change-detection filters that an agent uses to reduce network traffic."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.times import class_period
from wattledger.operators.ordered import SLICE_COL, Ordering, PreviousValue
from wattledger.operators.sequential import Rows, run_state_machine
from wattledger.settings import CHANGE_THRESHOLD, LOCAL_TIME_ZONE

CHANGE_DETECTION_COLUMNS = ("cpu_power_watt", "gpu_power_watt", "memory_used_mb")

_ROUNDING_TOLERANCE = 5e-7


def flag_collected_polls(
    polls: DataFrame,
    events: DataFrame,
    ordering: Ordering,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Add ``in_class`` and ``collected`` flags to deduplicated polls.

    In-class polls are always collected. An input event sets an activity flag that the next out-of-class
    poll clears, so such a poll is collected only if the device had an event since the previous one.
    """
    activity = events.select(
        "device_id", F.col("event_at").alias("polled_at")
    ).distinct()
    # Events have a null poll_id, so they sort before polls with the same timestamp.
    activity = activity.withColumn("poll_id", F.lit(None).cast("bigint"))
    if SLICE_COL in polls.columns:
        activity = ordering.mark(activity)
    timeline = polls.withColumn(
        "in_class", class_period("polled_at", time_zone) > 0
    ).unionByName(activity, allowMissingColumns=True)
    is_event = F.col("poll_id").isNull()
    activity_flag = F.when(is_event, True).when(~F.col("in_class"), False)
    flagged_polls = ordering.with_columns(
        timeline, {"_active": PreviousValue(activity_flag)}
    ).where(~is_event)
    is_collected = F.col("in_class") | fill_null("_active", False)
    return flagged_polls.withColumn("collected", is_collected).drop("_active")


def flag_significant_changes(
    df: DataFrame,
    ordering: Ordering,
    id_column: str,
    threshold: float = CHANGE_THRESHOLD,
    already_skipped: Column | None = None,
) -> DataFrame:
    """Flag rows that differ from the last kept row by more than ``threshold`` (a deadband filter).

    Adds ``kept``, ``baseline_id`` (the previous kept row) and ``skipped_before`` (the number of rows
    skipped since then). Null readings count as 0, and differences are compared to six decimal places.
    To resume from an earlier run, prepend its last kept row and pass the number of rows skipped
    after it as ``already_skipped``.
    """
    if threshold < 0:
        raise ValueError(f"the change threshold cannot be negative, got {threshold}")
    gate = ChangeGate(threshold + _ROUNDING_TOLERANCE)
    input_cols = [
        F.col(id_column),
        *(F.nanvl(fill_null(name), F.lit(0.0)) for name in CHANGE_DETECTION_COLUMNS),
        F.lit(0) if already_skipped is None else fill_null(already_skipped, 0),
    ]
    prepared = df.withColumns(dict(zip(gate.inputs, input_cols, strict=True)))
    return run_state_machine(prepared, ordering, gate).drop(*gate.inputs)


class _SliceSummary(NamedTuple):
    """Summary of consecutive rows that gives their end state for any starting baseline.

    For any baseline, the first kept row must extend the running range of the readings, and it determines
    the rest of the outcome. For each such candidate row, ``peaks`` holds the running maxima of the
    readings and of their negations, and ``exits`` holds the state after the last row.
    """

    peaks: np.ndarray
    exits: Rows
    row_count: int


@dataclass(frozen=True)
class ChangeGate:
    """State machine for the deadband filter. The state is the last kept row and the count of rows skipped since."""

    tolerance: float

    inputs = ("_row_id", "_cpu", "_gpu", "_memory", "_skipped")
    outputs = pa.schema(
        {"kept": pa.bool_(), "baseline_id": pa.int64(), "skipped_before": pa.int64()}
    )

    @property
    def shortcuts(self) -> list["ChangeGate"]:
        return [self]

    def run(self, state: tuple | None, rows: Rows) -> tuple[tuple, Rows]:
        baseline_id, cpu, gpu, memory, skipped = state or (None, 0.0, 0.0, 0.0, 0)
        tolerance, results = self.tolerance, []
        for row in rows:
            within_tolerance = (
                baseline_id is not None
                and cpu - tolerance <= row[1] <= cpu + tolerance
                and gpu - tolerance <= row[2] <= gpu + tolerance
                and memory - tolerance <= row[3] <= memory + tolerance
            )
            results.append((not within_tolerance, baseline_id, skipped))
            if within_tolerance:
                skipped += 1
            else:
                baseline_id, cpu, gpu, memory, skipped = row
        return (baseline_id, cpu, gpu, memory, skipped), results

    def digest(self, hint: None, chunks: Iterable[Rows]) -> _SliceSummary:
        return reduce(self._joined, map(self._digest_of, chunks))

    def leap(self, state: tuple | None, digest: _SliceSummary) -> tuple:
        if state is None:
            return digest.exits[0]
        upper_bounds = _stack_with_negated_readings([state])[0] + self.tolerance
        first_kept = min(
            np.searchsorted(peaks, upper_bound, side="right")
            for peaks, upper_bound in zip(digest.peaks.T, upper_bounds)
        )
        if first_kept == len(digest.exits):
            return _add_skipped_count(state, digest.row_count)
        return digest.exits[first_kept]

    def _digest_of(self, rows: Rows) -> _SliceSummary:
        signed_readings = _stack_with_negated_readings(rows)
        peaks = np.maximum.accumulate(signed_readings)
        candidates = self._possible_openers(peaks)
        last_kept = self._last_kept(signed_readings)[candidates].tolist()
        end_states = [
            _add_skipped_count(rows[index], len(rows) - 1 - index)
            for index in last_kept
        ]
        return _SliceSummary(peaks[candidates], end_states, len(rows))

    def _joined(self, first: _SliceSummary, second: _SliceSummary) -> _SliceSummary:
        peaks = np.maximum.accumulate(np.vstack([first.peaks, second.peaks]))
        end_states = [self.leap(state, second) for state in first.exits] + second.exits
        candidates = self._possible_openers(peaks)
        row_count = first.row_count + second.row_count
        return _SliceSummary(
            peaks[candidates], [end_states[index] for index in candidates], row_count
        )

    def _possible_openers(self, peaks: np.ndarray) -> np.ndarray:
        """Return the indices of rows that extend a range that could still be within tolerance of some baseline.

        A baseline accepts a range of twice the tolerance. Using four times leaves room for rounding error.
        """
        running_max, negated_min = np.hsplit(peaks[:-1], 2)
        too_wide = (running_max > 4 * self.tolerance - negated_min).any(axis=1)
        extends_range = (peaks[1:] > peaks[:-1]).any(axis=1)
        return np.flatnonzero(np.append(True, extends_range & ~too_wide))

    def _last_kept(self, signed_readings: np.ndarray) -> np.ndarray:
        """For each row, return the index of the last kept row, assuming that row is kept.

        Finds each row's next kept row with a sparse table of range maxima, skipping blocks of 2^k rows
        within tolerance, largest first. Pointer jumping then follows these links to the end of each chain.
        """
        row_count = len(signed_readings)
        indices = np.arange(row_count + 1)
        levels = range(row_count.bit_length())
        maxima = [
            np.vstack([signed_readings, np.full(signed_readings.shape[1], np.nan)])
        ]
        for level in levels[:-1]:
            maxima.append(
                np.maximum(
                    maxima[-1], maxima[-1][np.minimum(indices + 2**level, row_count)]
                )
            )
        next_kept = indices[1:]
        upper_bounds = signed_readings + self.tolerance
        for level in reversed(levels):
            next_kept = next_kept + 2**level * (
                maxima[level][next_kept] <= upper_bounds
            ).all(axis=1)
        last_kept = np.where(next_kept < row_count, next_kept, indices[:-1])
        for _ in levels:
            last_kept = last_kept[last_kept]
        return last_kept


def _stack_with_negated_readings(rows: Rows) -> np.ndarray:
    readings = np.array([row[1:4] for row in rows], dtype=float)
    return np.hstack([readings, -readings])


def _add_skipped_count(state: tuple, row_count: int) -> tuple:
    return (*state[:4], state[4] + row_count)
