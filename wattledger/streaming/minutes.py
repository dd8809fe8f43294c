"""Per-device one-minute power windows, emitted once on close, with late samples stored as corrections.

Spark's built-in watermark advances once per batch and drops the rows behind it, so which rows count as
late would depend on batch boundaries. This module advances its own watermark per row, based on the
maximum event time seen so far across all devices. Event time is capped at the row's arrival time, so
a device clock that runs ahead cannot close windows early.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.times import MICROS_PER_MINUTE, floor_to_step
from wattledger.operators.keys import ARRIVAL_ORDER
from wattledger.operators.ordered import Ordering, RunningMax
from wattledger.session import materialize, run_concurrently
from wattledger.sources.appended import AppendTable
from wattledger.sources.layout import empty_dataframe
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed
from wattledger.streaming.reorder import EARLIEST
from wattledger.streaming.totals import (
    DEVICE_MINUTE_KEY,
    merge_minute_totals,
    to_minute_totals,
)

_MINUTE_KEY_COLUMNS = {"device_id": "string", "minute_start": "timestamp"}
_AGGREGATE_COLUMNS = {
    "sample_count": "bigint",
    "total_watts": "double",
    "mean_power_w": "double",
    "peak_power_w": "double",
}
_BATCH_METADATA_COLUMNS = {"batch_id": "bigint", "event_date": "date"}
CLOSED_MINUTE_SCHEMA = (
    _MINUTE_KEY_COLUMNS | _AGGREGATE_COLUMNS | _BATCH_METADATA_COLUMNS
)
CORRECTION_SCHEMA = (
    _MINUTE_KEY_COLUMNS
    | {"id": "bigint", "system_power_watt": "double", "created_at": "timestamp"}
    | _BATCH_METADATA_COLUMNS
)


@dataclass(frozen=True)
class MinuteTables:
    """Append-only tables of ``closed`` windows and their ``corrections``, plus the state table of ``open`` windows."""

    closed: AppendTable
    corrections: AppendTable
    open: VersionedTable

    def read(self) -> DataFrame:
        """Aggregate on-time and late samples per device and minute, as of the last committed batch."""
        is_committed = F.col("batch_id") <= self.open.progress().get("batch_id", -1)
        parts = {
            "closed": self.closed.read().where(is_committed),
            "open": self.open_minutes(),
            "late": to_minute_totals(self.corrections.read().where(is_committed)),
        }
        closed_df, open_df, late_df = (
            df.withColumn("part", F.lit(name)) for name, df in parts.items()
        )
        combined_df = closed_df.unionByName(open_df, True).unionByName(late_df, True)
        count = F.col("sample_count")
        watts = F.col("total_watts")
        is_late = F.col("part") == "late"
        return combined_df.groupBy(*DEVICE_MINUTE_KEY).agg(
            F.bool_and(F.col("part") != "open").alias("is_closed"),
            fill_null(F.sum(F.when(~is_late, count)), 0).alias("timely_count"),
            (F.sum(F.when(~is_late, watts)) / F.sum(F.when(~is_late, count))).alias(
                "timely_mean_w"
            ),
            F.count_if(is_late).alias("late_count"),
            (F.sum(watts) / F.sum(count)).alias("mean_power_w"),
            F.max("peak_power_w").alias("peak_power_w"),
        )

    def open_minutes(self) -> DataFrame:
        return (
            self.open.read()
            if self.open.exists()
            else empty_dataframe(self.open.spark, CLOSED_MINUTE_SCHEMA)
        )


def close_minutes(
    samples: DataFrame, batch_id: int, tables: MinuteTables, grace_minutes: int = 10
) -> None:
    """Process an arrival-ordered batch and emit the windows that ended at least ``grace_minutes`` ago.

    A sample is late if its window was already closed when it arrived. Open windows are committed last,
    along with the watermark, so a retry classifies rows identically and appends only the missing ones.
    """
    if grace_minutes < 0:
        raise ValueError(
            f"a minute cannot close before it ends, got grace_minutes={grace_minutes}"
        )
    if is_batch_committed(tables.open, batch_id):
        return
    # The watermark is the start of the latest window that can be closed, in microseconds.
    watermark, window_start = tables.open.progress().get(
        "watermark", EARLIEST
    ), F.unix_micros("minute_start")
    row_watermark = (
        F.unix_micros(F.least("ts", "created_at"))
        - (grace_minutes + 1) * MICROS_PER_MINUTE
    )
    valid_df = samples.dropna(subset=["device_id", "system_power_watt"])
    readings = (
        with_time_columns(valid_df)
        .dropna(subset="ts")
        .withColumn("minute_start", floor_to_step("ts"))
    )
    watermarked_df = Ordering.balanced(valid_df, [], ARRIVAL_ORDER).with_columns(
        readings.drop("timestamp_utc"),
        {"watermark": RunningMax(F.greatest(row_watermark, F.lit(watermark)))},
    )
    batch_id_col = F.lit(batch_id).cast("bigint")
    flagged_df = materialize(
        watermarked_df.withColumns(
            {"is_late": window_start <= F.col("watermark"), "batch_id": batch_id_col}
        )
    )
    watermark = flagged_df.agg(fill_null(F.max("watermark"), watermark)).first()[0]

    on_time_totals = to_minute_totals(flagged_df.where("NOT is_late")).unionByName(
        tables.open_minutes(), allowMissingColumns=True
    )
    minute_totals = materialize(
        merge_minute_totals(on_time_totals).withColumn("batch_id", batch_id_col)
    )
    run_concurrently(
        samples.sparkSession,
        lambda: tables.closed.append_batch(
            minute_totals.where(window_start <= watermark), batch_id, *DEVICE_MINUTE_KEY
        ),
        lambda: tables.corrections.append_batch(
            flagged_df.where("is_late"), batch_id, "id"
        ),
    )
    tables.open.replace(
        minute_totals.where(window_start > watermark),
        batch_commit_marker(batch_id) | {"watermark": watermark},
    )
