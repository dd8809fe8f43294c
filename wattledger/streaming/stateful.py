"""Stateful streams in which the result for a sample depends on its device's earlier samples.

Spark's keyed state would send all of a device's rows in a batch to a single task. Instead, state is
stored in a table with a few rows per device. These rows are prepended to the batch, which is then
processed by the batch operator, where hot device keys are split to mitigate skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.identity import fingerprint, device_attributes
from wattledger.operators.fingerprints import HISTORY_LENGTH, score_fingerprints
from wattledger.operators.fleet import latest_per_device
from wattledger.operators.gates import (
    CHANGE_DETECTION_COLUMNS,
    flag_significant_changes,
)
from wattledger.operators.keys import ARRIVAL_ORDER, filter_known_devices
from wattledger.operators.ordered import Ordering
from wattledger.session import materialize
from wattledger.settings import CHANGE_THRESHOLD, RiskPolicy
from wattledger.sources.appended import AppendTable
from wattledger.sources.schemas import TABLES
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed

FORWARDED_SAMPLE_SCHEMA = TABLES["telemetry_raw"] | {"skipped_before": "bigint"}
RATING_SCHEMA = {
    "id": "bigint",
    "device_id": "string",
    "fingerprint": "string",
    "status": "string",
    "similarity_score": "double",
    "risk_level": "string",
}
BASELINE_KEY = ("device_id",)
HISTORY_KEY = ("device_id", "recency_rank")


def forward_changes(
    samples: DataFrame,
    batch_id: int,
    forwarded: AppendTable,
    baselines: VersionedTable,
    threshold: float = CHANGE_THRESHOLD,
) -> None:
    """Append the samples in an arrival-ordered batch that differ significantly from their device's last forwarded sample."""
    if is_batch_committed(baselines, batch_id):
        return
    combined_df, ordering = _prepend_state_rows(
        filter_known_devices(samples).withColumn("skipped_since", F.lit(0)), baselines
    )
    flagged_df = materialize(
        flag_significant_changes(
            combined_df, ordering, "id", threshold, F.col("skipped_since")
        )
    )
    is_kept = F.col("kept")
    arrival_key = F.struct(*ARRIVAL_ORDER)
    forwarded.append_batch(
        flagged_df.where(is_kept & F.isnotnull("created_at")), batch_id, "id"
    )
    skipped_count = F.when(is_kept, 0).otherwise(F.col("skipped_before") + 1)
    state_df = flagged_df.groupBy("device_id").agg(
        F.max_by(
            F.struct("id", *CHANGE_DETECTION_COLUMNS), F.when(is_kept, arrival_key)
        ).alias("baseline"),
        F.max_by(skipped_count, arrival_key).alias("skipped_since"),
    )
    baselines.upsert(
        state_df.select("device_id", "baseline.*", "skipped_since"),
        batch_commit_marker(batch_id),
    )


def rate_on_arrival(
    samples: DataFrame,
    batch_id: int,
    ratings: AppendTable,
    histories: VersionedTable,
    policy: RiskPolicy = RiskPolicy(),
) -> None:
    """Append the spoofing risk of each sample in an arrival-ordered batch, based on its device's history as of arrival."""
    if is_batch_committed(histories, batch_id):
        return
    fingerprints_df = filter_known_devices(samples).select(
        "device_id",
        "timestamp_utc",
        *ARRIVAL_ORDER,
        fingerprint(device_attributes()).alias("fingerprint")
    )
    combined_df, ordering = _prepend_state_rows(
        fingerprints_df.withColumn("was_high", F.lit(None).cast("boolean")), histories
    )
    scored_df = materialize(
        score_fingerprints(combined_df, ordering, policy, F.col("was_high"))
    )
    ratings.append_batch(scored_df.where(F.isnotnull("created_at")), batch_id, "id")
    was_high = F.coalesce("was_high", F.col("risk_level") == "high").alias("was_high")
    latest_df = latest_per_device(scored_df, HISTORY_LENGTH)
    state_df = latest_df.select(
        *HISTORY_KEY, "timestamp_utc", "id", "fingerprint", was_high
    )
    histories.upsert(state_df, batch_commit_marker(batch_id))


def _prepend_state_rows(
    batch_df: DataFrame, state_table: VersionedTable
) -> tuple[DataFrame, Ordering]:
    """Union a batch with its devices' state rows, which sort first because their arrival time is null."""
    ordering = Ordering.balanced(batch_df, ["device_id"], ARRIVAL_ORDER)
    if not state_table.exists():
        return batch_df, ordering
    state_df = state_table.matching(batch_df, ["device_id"])
    return (
        batch_df.unionByName(state_df, allowMissingColumns=True).select(
            *batch_df.columns
        ),
        ordering,
    )
