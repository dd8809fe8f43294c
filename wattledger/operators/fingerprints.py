"""Detect possible device spoofing from sudden changes in a device's fingerprint."""

from bisect import insort
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.identity import (
    FINGERPRINT_DIGITS,
    FINGERPRINT_FIELDS,
    fingerprint,
    risk_level,
    device_attributes,
    fingerprint_similarity,
)
from wattledger.functions.times import parse_instant
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.ordered import SLICE_COL, Ordering, PreviousValue
from wattledger.operators.sequential import Rows, SliceSummarizer, run_state_machine
from wattledger.settings import RiskPolicy
from wattledger.sources.schemas import HARDWARE_FIELDS

HISTORY_LENGTH = 5
SAMPLE_ORDER = (
    "timestamp_utc",
    "id",
)  # Sort on the raw string so unparseable timestamps are ordered too

_UNRATED = -1
_ROWS_BETWEEN_MERGES = 256


def score_samples(
    samples: DataFrame,
    extra_cols: Sequence[str] = (),
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Score each sample from a known device against that device's previous five samples.

    Returns ``id``, ``device_id``, ``timestamp_utc`` and ``extra_cols``, plus
    ``fingerprint``, ``status``, ``similarity_score`` and ``risk_level``.
    """
    known_samples = filter_known_devices(samples)
    fingerprint_col = fingerprint(device_attributes()).alias("fingerprint")
    fingerprints = known_samples.select(
        "device_id", *SAMPLE_ORDER, *extra_cols, fingerprint_col
    )
    return score_in_time_order(
        fingerprints,
        Ordering.balanced(known_samples, ["device_id"], SAMPLE_ORDER),
        policy,
    )


def score_in_time_order(
    fingerprints: DataFrame,
    ordering: Ordering,
    policy: RiskPolicy = RiskPolicy(),
    was_high_risk: Column | None = None,
) -> DataFrame:
    """Like ``score_fingerprints``, but each key must be a contiguous part of a device's history in ``SAMPLE_ORDER``."""
    if not policy.check_fingerprints:
        return score_fingerprints(fingerprints, ordering, policy)
    stable, rest = split_stable_runs(fingerprints, ordering)
    return _mark_low_risk(stable, "verified").unionByName(
        score_fingerprints(rest, ordering, policy, was_high_risk)
    )


def split_stable_runs(df: DataFrame, ordering: Ordering) -> tuple[DataFrame, DataFrame]:
    """Split samples into those preceded by ten consecutive samples with the same fingerprint, and the rest.

    Only the first five samples in such a run can be high risk. After five more, the history contains only
    trusted entries with that fingerprint, so later samples are exact matches and affect no other score.
    A run that crosses a slice boundary is simply treated as a new run in the next slice.
    """
    window = Window.partitionBy(*ordering.keys, SLICE_COL).orderBy(*ordering.order)
    is_run_start = ~F.col("fingerprint").eqNullSafe(F.lag("fingerprint").over(window))
    numbered = ordering.mark(df).withColumns(
        {"_place": F.row_number().over(window), "_begins": is_run_start}
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    run_start = F.max(F.when(F.col("_begins"), F.col("_place"))).over(cumulative_window)
    flagged = numbered.withColumn(
        "_routine", F.col("_place") - run_start >= 2 * HISTORY_LENGTH
    )
    return flagged.where("_routine").select(*df.columns), flagged.where(
        "NOT _routine"
    ).select(*df.columns)


def score_fingerprints(
    fingerprints: DataFrame,
    ordering: Ordering,
    policy: RiskPolicy = RiskPolicy(),
    was_high_risk: Column | None = None,
) -> DataFrame:
    """Score fingerprints in any processing order, each against the five latest samples already scored.

    High-risk samples occupy a slot in that history but are never used as the baseline. To resume from
    an earlier run, prepend its history and pass those rows' high-risk flags as ``was_high_risk``.
    """
    if not policy.check_fingerprints:
        return _mark_low_risk(fingerprints, "disabled")
    prior_flag = (
        F.lit(_UNRATED)
        if was_high_risk is None
        else fill_null(was_high_risk.cast("int"), _UNRATED)
    )
    scored = run_state_machine(
        fingerprints.withColumn("_high", prior_flag),
        ordering,
        FingerprintHistoryRule(policy),
    )
    score = fill_null("similarity_score", 1.0)
    return scored.drop("_high").withColumns(
        {
            "status": F.when(F.isnull("similarity_score"), "new_device").otherwise(
                "verified"
            ),
            "similarity_score": score,
            "risk_level": risk_level(score, policy),
        }
    )


def summarize_fingerprints(
    samples: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Summarize each device and fingerprint: first and last seen, latest hardware, and whether ever high risk."""
    scored = score_samples(samples, list(HARDWARE_FIELDS), policy)
    summary = (
        scored.withColumn("ts", parse_instant("timestamp_utc"))
        .groupBy("device_id", "fingerprint")
        .agg(
            F.count("*").alias("sample_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.max_by(F.struct(*HARDWARE_FIELDS), F.struct(*SAMPLE_ORDER)).alias(
                "hardware"
            ),
            F.bool_or(F.col("risk_level") == "high").alias("is_suspicious"),
        )
    )
    return summary.select("*", "hardware.*").drop("hardware")


def find_fingerprint_changes(
    samples: DataFrame, policy: RiskPolicy = RiskPolicy()
) -> DataFrame:
    """Return the samples whose fingerprint differs from that of the device's previous sample."""
    known_samples = filter_known_devices(samples)
    lagged = Ordering.balanced(known_samples, ["device_id"], SAMPLE_ORDER).with_columns(
        known_samples.select(
            "id", "device_id", "timestamp_utc", device_attributes().alias("now")
        ),
        {"before": PreviousValue(F.col("now"))},
    )
    current, previous = F.col("now"), F.col("before")
    changed_fields = [
        F.when(current[field] != previous[field], field) for field in FINGERPRINT_FIELDS
    ]
    return (
        lagged.where(current != previous)
        .select(
            "id",
            "device_id",
            "timestamp_utc",
            fingerprint(current).alias("fingerprint"),
            fingerprint(previous).alias("previous_fingerprint"),
            F.array_compact(F.array(*changed_fields)).alias("changed_fields"),
        )
        .withColumn(
            "similarity_score",
            fingerprint_similarity("fingerprint", "previous_fingerprint"),
        )
        .withColumn("risk_level", risk_level("similarity_score", policy))
    )


def _mark_low_risk(df: DataFrame, status: str) -> DataFrame:
    return df.withColumns(
        {
            "status": F.lit(status),
            "similarity_score": F.lit(1.0),
            "risk_level": F.lit("low"),
        }
    )


@dataclass(frozen=True)
class FingerprintHistoryRule:
    """State machine that scores each fingerprint against a baseline from recent history.

    The state is the history: the five latest input tuples by sort order, each ending in a
    high-risk flag (1 or 0). The output is null for a sample that has no baseline.
    """

    policy: RiskPolicy

    inputs = (*SAMPLE_ORDER, "fingerprint", "_high")
    outputs = pa.schema({"similarity_score": pa.float64()})

    @property
    def shortcuts(self) -> list[SliceSummarizer]:
        return [_HistoryMembershipRule(), _HistoryRatingRule(self)]

    def run(self, state: tuple | None, rows: Rows) -> tuple[tuple, Rows]:
        history, scores = list(state or ()), []
        iter_candidates = iter if self.policy.baseline == "oldest" else reversed
        high_risk_threshold = self.policy.medium_risk_above
        for timestamp_str, sample_id, current, is_high_risk in rows:
            score = None
            for _, _, baseline, baseline_is_high_risk in iter_candidates(history):
                if not baseline_is_high_risk:
                    is_exact_match = baseline == current
                    score = (
                        1.0
                        if is_exact_match
                        else sum(map(eq, baseline, current)) / FINGERPRINT_DIGITS
                    )
                    break
            if is_high_risk == _UNRATED:
                is_high_risk = score is not None and score <= high_risk_threshold
            insort(history, (timestamp_str, sample_id, current, is_high_risk))
            del history[:-HISTORY_LENGTH]
            scores.append((score,))
        return tuple(history), scores


class _HistoryMembershipRule:
    """Track which samples are in the history at the start of each slice, which is independent of their scores."""

    def digest(self, hint: None, chunks: Iterable[Rows]) -> Rows:
        history = []
        for rows in chunks:
            history = self.leap(history, rows)
        return history

    def leap(self, state: Rows | None, digest: Rows) -> Rows:
        return sorted([*(state or ()), *digest])[-HISTORY_LENGTH:]


@dataclass(frozen=True)
class _HistoryRatingRule:
    """Compute a slice's end state for all 32 combinations of high-risk flags on its five history samples.

    Runs that converge to the same history are merged, which usually happens within a few rows.
    """

    check: FingerprintHistoryRule

    def digest(self, hint: Rows | None, chunks: Iterable[Rows]) -> dict[tuple, tuple]:
        history = hint or ()
        end_states = {
            flags: tuple((*entry[:-1], flag) for entry, flag in zip(history, flags))
            for flags in product((0, 1), repeat=len(history))
        }
        for rows in chunks:
            for start in range(0, len(rows), _ROWS_BETWEEN_MERGES):
                batch = rows[start : start + _ROWS_BETWEEN_MERGES]
                transitions = {
                    state: self.check.run(state, batch)[0]
                    for state in set(end_states.values())
                }
                end_states = {
                    flags: transitions[state] for flags, state in end_states.items()
                }
        return end_states

    def leap(self, state: tuple | None, digest: dict[tuple, tuple]) -> tuple:
        return digest[tuple(entry[-1] for entry in state or ())]
