"""Streams that make, store and score forecasts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.times import (
    floor_to_step,
    instant_of_micros,
    step_start,
    utc_date,
)
from wattledger.jobs.forecasts import prepare_device_forecasts
from wattledger.models.forecaster import Forecaster
from wattledger.operators.forecasts import (
    DEVICE_FORECAST_KEY,
    to_forecast_rows,
    baselines,
    get_latest_outputs,
)
from wattledger.operators.kpi import with_point_errors
from wattledger.operators.lookback import (
    add_step_totals,
    recompute_changed_windows,
    aggregate_by_step,
)
from wattledger.operators.thresholds import (
    PERCENTILE_FRACTIONS,
    Thresholds,
    sum_watt_counts,
    get_threshold_time_range,
    fill_default_thresholds,
)
from wattledger.session import materialize, run_concurrently
from wattledger.settings import AccountingSettings, ForecastSettings
from wattledger.sources.appended import AppendTable
from wattledger.sources.schemas import FORECAST_COLUMNS
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import (
    merge_batch_totals,
    multiplex_streams,
    demultiplex_batch,
)

STEP_KEY = ("step",)
WATT_COUNT_KEY = ("event_date", "watts")
FORECAST_ERROR_SCHEMA = {
    "id": "bigint",
    "model_version": "string",
    "device_id": "string",
    "timestamp_to": "timestamp",
    "predicted_power_w": "double",
    "actual_power_w": "double",
    "abs_err": "double",
    "ape": "double",
}
_DEVICE_MINUTE_COLUMNS = {"device_id": "string", "timestamp_to": "timestamp"}
SAMPLE_STATE_SCHEMA = _DEVICE_MINUTE_COLUMNS | {
    "id": "bigint",
    "actual_power_w": "double",
    "batch_id": "bigint",
    "event_date": "date",
}
FORECAST_STATE_SCHEMA = _DEVICE_MINUTE_COLUMNS | {
    "model_version": "string",
    "predicted_power_w": "double",
    "batch_id": "bigint",
    "event_date": "date",
}


@dataclass(frozen=True)
class ForecastTables:
    """What the forecasting stream writes.

    ``published`` is the fleet's forecast table, which the reports read. ``streamed`` has the stream's
    own forecasts with their baselines. ``steps`` and ``counts`` are its memory: the sums per step from
    which windows are built, and each date's watts, to the hundredth as agents report them, from which
    the thresholds follow.
    """

    published: VersionedTable
    streamed: VersionedTable
    steps: VersionedTable
    counts: VersionedTable


def keep_forecasting(
    changes: DataFrame,
    model: Forecaster,
    tables: ForecastTables,
    settings: ForecastSettings = ForecastSettings(),
) -> DataStreamWriter:
    """Forecast the fleet's power for every step, and anew for those that late or withdrawn samples bear on.

    The ``changes`` are samples with a ``weight`` of 1 or -1. A forecast is revised but never removed, so
    it stays as it is if withdrawals leave too little history to make it again.
    """

    def forecast(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(
            batch.withColumn("revision", F.lit(batch_id).cast("bigint"))
        )
        steps = aggregate_by_step(batch, settings, F.col("weight"))
        counts = _aggregate_daily_watt_counts(
            batch.withColumnRenamed("system_power_watt", "watts")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: merge_batch_totals(tables.steps, steps, add_step_totals, batch_id),
            lambda: merge_batch_totals(
                tables.counts, counts, _aggregate_daily_watt_counts, batch_id
            ),
        )
        simple = baselines(settings.window)
        predicted = model.with_predictions(
            recompute_changed_windows(tables.steps.read(), batch_id, settings)
        ).select(
            step_start(F.col("step") + 1, settings.step_minutes).alias("timestamp_to"),
            F.lit(model.version(settings)).alias("model_version"),
            "predicted_power_w",
            simple["last_value"].alias("last_power_w"),
            simple["window_mean"].alias("window_mean_w"),
        )
        advised = to_forecast_rows(
            predicted.withColumns(
                _compute_recent_thresholds(tables.counts, batch).columns()
            ),
            settings,
        )
        rows = materialize(
            advised.select(
                *FORECAST_COLUMNS, "last_power_w", "window_mean_w", "load_level"
            )
        )
        run_concurrently(
            batch.sparkSession,
            lambda: tables.streamed.upsert(rows),
            lambda: tables.published.upsert(rows.select(*FORECAST_COLUMNS)),
        )

    timed = with_time_columns(changes).select(
        "ts", "event_date", "system_power_watt", "created_at", "weight"
    )
    return timed.dropna().writeStream.foreachBatch(forecast)


def merge_device_outputs(
    outputs: DataFrame,
    table: VersionedTable,
    accounting: AccountingSettings = AccountingSettings(),
    thresholds: DataFrame | None = None,
) -> DataStreamWriter:
    """Upsert devices' predictions, the most recently produced winning in any order of arrival.

    The strategies follow each device's ``thresholds``, or else the default ones.
    """

    def latest(rows: DataFrame) -> DataFrame:
        return get_latest_outputs(rows, table.keys)

    def winners(batch: DataFrame) -> DataFrame:
        if thresholds is None:
            bounded = latest(batch).withColumns(Thresholds().columns())
        else:
            bounded = fill_default_thresholds(
                latest(batch).join(thresholds, "device_id", "left")
            )
        return prepare_device_forecasts(to_forecast_rows(bounded, accounting))

    usable = outputs.dropna(subset=["device_id", "predicted_power_w"])
    return usable.writeStream.foreachBatch(
        lambda batch, batch_id: merge_batch_totals(
            table, winners(batch), latest, batch_id
        )
    )


def match_errors(
    samples: DataFrame,
    forecasts: DataFrame,
    errors: AppendTable,
    seen_samples: AppendTable,
    seen_forecasts: AppendTable,
) -> DataStreamWriter:
    """Append each device forecast's error against each sample of its minute, once both are there.

    Rows wait for partners without limit, in two tables laid out by day and not in the stream's state.
    A batch reads of them only what lies near its own minutes.
    """
    minute = list(_DEVICE_MINUTE_COLUMNS)
    timed = with_time_columns(
        samples.dropna(subset=["device_id", "system_power_watt"])
    ).dropna(subset="ts")
    measured = timed.withColumns(
        {
            "timestamp_to": floor_to_step("ts"),
            "actual_power_w": F.col("system_power_watt"),
        }
    )
    predicted = forecasts.dropna(subset="predicted_power_w")

    def match(batch: DataFrame, batch_id: int) -> None:
        stamps = {
            "batch_id": F.lit(batch_id).cast("bigint"),
            "event_date": utc_date("timestamp_to"),
        }
        new_samples = (
            demultiplex_batch(batch, "samples")
            .withColumns(stamps)
            .select(*SAMPLE_STATE_SCHEMA)
        )
        new_forecasts = (
            demultiplex_batch(batch, "forecasts")
            .withColumns(stamps)
            .select(*FORECAST_STATE_SCHEMA)
        )
        earlier = F.col("batch_id") < batch_id
        old_samples = seen_samples.near(new_forecasts, minute).where(earlier)
        old_forecasts = seen_forecasts.near(new_samples, minute).where(earlier)
        all_forecasts = old_forecasts.union(new_forecasts)
        pairs = (
            new_samples.join(all_forecasts, minute)
            .union(old_samples.join(new_forecasts, minute))
            .drop(*stamps)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: errors.append_batch(
                with_point_errors(pairs), batch_id, "id", "model_version"
            ),
            lambda: seen_samples.append_batch(new_samples, batch_id, "id"),
            lambda: seen_forecasts.append_batch(
                new_forecasts, batch_id, *DEVICE_FORECAST_KEY
            ),
        )

    both = multiplex_streams(
        samples=measured.select(*minute, "id", "actual_power_w"), forecasts=predicted
    )
    return both.writeStream.foreachBatch(match)


def _aggregate_daily_watt_counts(rows: DataFrame) -> DataFrame:
    return sum_watt_counts(
        rows.withColumn("watts", F.round("watts", 2)), ["event_date"]
    )


def _compute_recent_thresholds(counts: VersionedTable, batch: DataFrame) -> Thresholds:
    """The thresholds of the whole dates from 30 days before a batch arrived; no device's clock moves these.

    The accepted range has 150,001 values to the hundredth, which one aggregate can hold.
    """
    arrival = instant_of_micros(
        batch.agg(F.unix_micros(F.max("created_at"))).first()[0] or 0
    )
    recent = counts.since(get_threshold_time_range(arrival).start.date()).where(
        "weight > 0"
    )
    found = recent.agg(
        F.percentile("watts", list(PERCENTILE_FRACTIONS.values()), F.col("weight"))
    ).first()[0]
    return Thresholds(*found or ())
