"""Scheduled point-in-time forecasts, produced on every clock tick even when no new samples arrive.

A tick has the same number as the step it starts. Each sample is assigned to the first tick at which it
is visible. A tick's forecast is therefore independent of processing time, and a single batch can
backfill any number of ticks.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.times import (
    EPOCH,
    MICROS_PER_MINUTE,
    ceil_step_number,
    to_epoch_micros,
    step_number,
    step_start,
    utc_date,
)
from wattledger.models.forecaster import Forecaster
from wattledger.operators.forecasts import to_forecast_rows, baselines, data_status
from wattledger.operators.lookback import (
    STEP_SUM_COLUMNS,
    aggregate_by_step_and_arrival,
    build_windows_at_ticks,
)
from wattledger.operators.moving_thresholds import compute_thresholds_at_ticks
from wattledger.operators.thresholds import (
    HISTORY_DAYS,
    sum_watt_counts,
    fill_default_thresholds,
)
from wattledger.session import materialize, run_concurrently
from wattledger.settings import ForecastSettings
from wattledger.sources.appended import AppendTable
from wattledger.sources.layout import Extent
from wattledger.sources.schemas import FORECAST_COLUMNS
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed
from wattledger.streaming.reorder import NEVER, OrderedBatch

logger = logging.getLogger(__name__)

_FILED = {"tick": "bigint", "batch_id": "bigint", "event_date": "date"}
STEP_ARRIVAL = {"step": "bigint"} | STEP_SUM_COLUMNS | _FILED
WATT_CHANGE = {"watts": "double", "weight": "bigint"} | _FILED
TICK = {
    "timestamp_to": "timestamp",
    "points": "bigint",
    "last_power_w": "double",
    "p20": "double",
    "p80": "double",
    "status": "string",
    "window_mean_w": "double",
    "predicted_power_w": "double",
    "predicted_co2_kg": "double",
    "load_level": "string",
}


@dataclass(frozen=True)
class Clock:
    """Schedule with a tick at every step boundary in [``start``, ``end``), each due once ``now`` reaches it.

    A historical range is replayed as fast as possible, and a clock without an ``end`` runs in real time.
    """

    start: datetime
    end: datetime | None = None
    now: Callable[[], datetime] = partial(datetime.now, UTC)

    def due(self, step_minutes: int, complete_before: int) -> range:
        """Return the ticks due so far, excluding those at or after ``complete_before`` (epoch microseconds), where input is incomplete."""
        stop_micros = min(
            to_epoch_micros(self.now()) + 1,
            to_epoch_micros(self.end) if self.end else NEVER,
            complete_before,
        )
        step_micros = step_minutes * MICROS_PER_MINUTE
        return range(
            *(
                (micros + step_micros - 1) // step_micros
                for micros in (to_epoch_micros(self.start), stop_micros)
            )
        )


@dataclass(frozen=True)
class TickTables:
    """Output and state tables of the scheduled forecast.

    ``published`` is the fleet forecast table, and ``log`` has one row per tick. The rest are state:
    ``steps`` holds per-step sums and ``changes`` holds deltas to the power histogram used for thresholds,
    both keyed by the tick at which they take effect. ``counts`` is that histogram as of the last processed tick.
    """

    published: VersionedTable
    log: VersionedTable
    steps: AppendTable
    changes: AppendTable
    counts: VersionedTable


def forecast_due_ticks(
    arrivals: OrderedBatch,
    clock: Clock,
    model: Forecaster,
    tables: TickTables,
    settings: ForecastSettings = ForecastSettings(),
) -> None:
    """Append the batch's sample aggregates, if any, and forecast the ticks that are due.

    A sample delivered after its tick was processed is assigned to the next unprocessed tick. The counts
    are committed last, along with that tick's number, and all earlier writes are idempotent.
    """
    if is_batch_committed(tables.counts, arrivals.batch_id):
        return
    due_ticks = clock.due(settings.step_minutes, arrivals.complete_before)
    pending_ticks = range(
        tables.counts.progress().get("next_tick", due_ticks.start), due_ticks.stop
    )
    if not arrivals.is_idle:
        _append_sample_aggregates(
            *arrivals.rows, arrivals.batch_id, pending_ticks.start, tables, settings
        )
    if not pending_ticks:
        return

    changes = tables.changes.read(
        _range_extent("tick", pending_ticks, settings)
    ).select("tick", "watts", "weight")
    if tables.counts.exists():
        changes = changes.unionByName(
            tables.counts.read().withColumn("tick", F.lit(pending_ticks.start))
        )
    changes = materialize(changes)
    forecast_df = materialize(
        _predict_at_ticks(pending_ticks, changes, model, tables.steps, settings)
    )
    has_forecast = F.col("status") == "ok"
    run_concurrently(
        forecast_df.sparkSession,
        lambda: tables.published.upsert(
            forecast_df.where(has_forecast).select(*FORECAST_COLUMNS)
        ),
        lambda: tables.log.upsert(forecast_df.select(*TICK)),
    )
    if skipped_count := forecast_df.where(~has_forecast).count():
        logger.info(
            "%d of %d ticks had too little data for a forecast",
            skipped_count,
            len(pending_ticks),
        )
    progress = batch_commit_marker(arrivals.batch_id) | {
        "next_tick": pending_ticks.stop
    }
    tables.counts.replace(sum_watt_counts(changes).where("weight <> 0"), progress)


def _append_sample_aggregates(
    samples: DataFrame,
    batch_id: int,
    next_tick: int,
    tables: TickTables,
    settings: ForecastSettings,
) -> None:
    def with_batch_metadata(df: DataFrame, step_column: str) -> DataFrame:
        event_date = utc_date(step_start(step_column, settings.step_minutes))
        return df.withColumns(
            {"batch_id": F.lit(batch_id).cast("bigint"), "event_date": event_date}
        )

    def build_delta(tick: Column, weight: int) -> Column:
        return F.struct(tick.alias("tick"), F.lit(weight).alias("weight"))

    first_visible_tick = F.greatest(
        ceil_step_number("created_at", settings.step_minutes), F.lit(next_tick)
    )
    readings = (
        with_time_columns(samples.dropna(subset="system_power_watt"))
        .dropna(subset="ts")
        .withColumn("tick", first_visible_tick)
    )
    history_steps = timedelta(days=HISTORY_DAYS) // timedelta(
        minutes=settings.step_minutes
    )
    start_tick = F.col("tick")
    expiry_tick = step_number("ts", settings.step_minutes) + history_steps + 1
    deltas = readings.where(start_tick < expiry_tick).select(
        F.col("system_power_watt").alias("watts"),
        F.inline(F.array(build_delta(start_tick, 1), build_delta(expiry_tick, -1))),
    )
    steps = with_batch_metadata(
        aggregate_by_step_and_arrival(readings, settings), "step"
    )
    changes = with_batch_metadata(sum_watt_counts(deltas, ["tick"]), "tick")
    run_concurrently(
        samples.sparkSession,
        lambda: tables.steps.append_batch(steps, batch_id, "batch_id", "tick", "step"),
        lambda: tables.changes.append_batch(
            changes, batch_id, "batch_id", "tick", "watts"
        ),
    )


def _predict_at_ticks(
    ticks: range,
    changes: DataFrame,
    model: Forecaster,
    steps: AppendTable,
    settings: ForecastSettings,
) -> DataFrame:
    lookback_range = range(
        ticks.start - settings.lookback_minutes // settings.step_minutes, ticks.stop
    )
    windows = build_windows_at_ticks(
        steps.read(_range_extent("step", lookback_range, settings)), ticks, settings
    )
    tick_spine = changes.sparkSession.range(ticks.start, ticks.stop).toDF("tick")
    joined_df = tick_spine.join(windows, "tick", "left").join(
        compute_thresholds_at_ticks(changes, ticks), "tick", "left"
    )
    enriched_df = fill_default_thresholds(joined_df).withColumns(
        {
            "timestamp_to": step_start(F.col("tick") + 1, settings.step_minutes),
            "model_version": F.lit(model.version(settings)),
            "points": fill_null("points", 0),
            "status": data_status(),
            "window_mean_w": baselines(settings.window)["window_mean"],
        }
    )
    return to_forecast_rows(model.with_predictions(enriched_df), settings).drop(
        "inputs"
    )


def _range_extent(column: str, numbers: range, settings: ForecastSettings) -> Extent:
    first_date, last_date = (
        (EPOCH + timedelta(minutes=settings.step_minutes * numbers[index])).date()
        for index in (0, -1)
    )
    return Extent.of_dates(
        "event_date",
        first_date,
        last_date,
        F.col(column).between(numbers[0], numbers[-1]),
    )
