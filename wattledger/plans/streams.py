"""Streaming jobs. Each returns its output table once ``feed`` has no more input to process.

A job restarted with the same ``output_dir`` resumes from the checkpoint stored there.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.identity import FINGERPRINT_FIELDS
from wattledger.functions.times import to_instant
from wattledger.jobs.forecasts import device_forecast_table, fleet_forecast_table
from wattledger.jobs.registry import registry_quarantine_table
from wattledger.jobs.samples import IngestTables
from wattledger.jobs.training import load_or_train_detector, load_or_train_forecaster
from wattledger.models.forecaster import FLEET_MODEL
from wattledger.models.isolation_forest import FEATURES, IsolationForest
from wattledger.operators.forecasts import DEVICE_FORECAST_KEY
from wattledger.operators.kpi import join_forecasts_with_actuals
from wattledger.operators.polls import POLL_KEY
from wattledger.operators.quota import QUOTA_STATUS_COLUMNS, USER_DAY_KEY
from wattledger.operators.thresholds import (
    compute_device_thresholds,
    get_threshold_time_range,
)
from wattledger.plans import example
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import (
    CHANGE_THRESHOLD,
    LOCAL_TIME_ZONE,
    AccountingSettings,
    ForecastSettings,
    Quota,
    RiskPolicy,
)
from wattledger.sources.appended import AppendTable
from wattledger.sources.lake import get_sample_store
from wattledger.sources.layout import empty_dataframe, table_path
from wattledger.sources.schemas import SAMPLE_FIELDS, TABLES, TIME_COLUMNS, Schema
from wattledger.sources.tables import table_exists, read_power, read_table
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming import (
    forecasts,
    minutes,
    quota,
    samples,
    stateful,
    ticks,
    totals,
    whitelist,
)
from wattledger.streaming.feed import StreamInput
from wattledger.streaming.reorder import OrderedBatch

_POWER_SAMPLE = ("id", "device_id", "timestamp_utc", "system_power_watt")


def stream_ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    key: str = example.FLEET_KEY,
    compatibility_mode: bool = True,
    model_dir: str | None = None,
) -> DataFrame:
    """Stream ingest requests into the raw, clean and quarantine tables."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "ingest")
    tables = IngestTables.at(spark, job.output_dir)
    read_registry = partial(read_table, spark, data_dir, "device_registry")
    detector = IsolationForest.load(spark, model_dir)
    job.run(
        _all_columns_by_table("ingest_requests"),
        samples.ingest,
        read_registry,
        tables,
        key,
        compatibility_mode,
        detector,
    )
    ingested_df = tables.clean.read().where(F.isnotnull("request_id"))
    return ingested_df.select(
        "request_id", "auth_method", *SAMPLE_FIELDS, "is_anomaly", "anomaly_reason"
    )


def stream_whitelist_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    key: str = example.FLEET_KEY,
    compatibility_mode: bool = True,
    model_dir: str | None = None,
) -> DataFrame:
    """Process ingest and admin requests against a shared live whitelist, and count contacts per entry.

    A contact is a signed ingest request whose MAC address matches an entry that was active at arrival time.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "whitelist")
    tables = IngestTables.at(spark, job.output_dir)
    registry_quarantine = registry_quarantine_table(spark, job.output_dir)
    tables.registry.start_from(read_table(spark, data_dir, "device_registry"))
    detector = IsolationForest.load(spark, model_dir)
    input_columns = _all_columns_by_table("ingest_requests", "registry_requests")
    job.run_in_order(
        input_columns,
        whitelist.ingest_with_calls,
        tables,
        registry_quarantine,
        key,
        compatibility_mode,
        detector,
    )

    entries_df = tables.registry.read().select(
        "mac_address", "device_name", "user_name", "is_active", "last_seen"
    )
    contacts_by_metric = {
        "stored_contacts": tables.raw.read().where("auth_method = 'whitelist_auth'"),
        "refused_contacts": tables.quarantine.read().where("whitelisted"),
    }
    for metric, contacts_df in contacts_by_metric.items():
        counts_df = contacts_df.groupBy(F.col("sender").alias("mac_address")).agg(
            F.count("*").alias(metric)
        )
        entries_df = entries_df.join(counts_df, "mac_address", "left")
    return entries_df.fillna(0, list(contacts_by_metric))


def stream_class_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Filter incoming polls to those taken during class periods, and deduplicate them."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "class_gate")
    table = job.appended("class_polls", samples.CLASS_POLL_SCHEMA, "local_date")
    job.run({"agent_polls": POLL_KEY}, samples.pass_class_polls, table, time_zone)
    return table.read().select(
        "poll_id", "device_id", "polled_at", "local_date", "period_no"
    )


def stream_change_gate(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    change_threshold: float = CHANGE_THRESHOLD,
) -> DataFrame:
    """Forward samples that differ from their device's last forwarded sample, based on ``change_threshold``."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "change_gate")
    table = job.appended("forwarded_samples", stateful.FORWARDED_SAMPLE_SCHEMA)
    baseline_state = job.state("baselines", stateful.BASELINE_KEY)
    job.run_in_order(
        _all_columns_by_table("telemetry_raw"),
        stateful.forward_changes,
        table,
        baseline_state,
        change_threshold,
    )
    return table.read().select("id", "device_id", "skipped_before")


def stream_fingerprint_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    policy: RiskPolicy = RiskPolicy(),
) -> DataFrame:
    """Score each sample's spoofing risk against its device's fingerprint history as of arrival time."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "fingerprint_risk")
    table = job.appended("risk_ratings", stateful.RATING_SCHEMA)
    history_state = job.state("histories", stateful.HISTORY_KEY)
    columns = ["id", "device_id", "timestamp_utc", "created_at", *FINGERPRINT_FIELDS]
    job.run_in_order(
        {"telemetry_raw": columns},
        stateful.rate_on_arrival,
        table,
        history_state,
        policy,
    )
    return table.read()


def stream_quota_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    time_zone: str = LOCAL_TIME_ZONE,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Maintain energy usage and alert level per user and local date.

    Samples retracted from the lake are subtracted from usage, which can lower the alert level.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "quota_daily")
    table = job.versioned("quota_daily", USER_DAY_KEY, "local_date")
    quota_settings_df = read_table(spark, data_dir, "quota_settings")
    columns = ["user_id", "timestamp_utc", "system_power_watt"]
    job.run_on_changes(
        {"telemetry_raw": columns},
        totals.track_quota,
        quota_settings_df,
        table,
        time_zone,
        default_quota,
    )
    return (
        table.read()
        .where("sample_count > 0")
        .select(*USER_DAY_KEY, "sample_count", *QUOTA_STATUS_COLUMNS)
    )


def stream_quota_alert_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    time_zone: str = LOCAL_TIME_ZONE,
    default_quota: Quota = Quota(),
) -> DataFrame:
    """Add the user's quota status at arrival time to each sample, and emit one alert per user, day and level.

    ``notified`` is true if the sample has a matching row in the alert table.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "quota_alerts")
    tables = quota.QuotaTables(
        job.appended("quota_standings", quota.QUOTA_STATUS_SCHEMA, "local_date"),
        job.appended("quota_alert_outbox", quota.ALERT_SCHEMA, "local_date"),
        job.state("usage", USER_DAY_KEY, "local_date"),
    )
    quota_settings_df = read_table(spark, data_dir, "quota_settings")
    columns = [*_POWER_SAMPLE, "user_id", "created_at"]
    job.run_in_order(
        {"telemetry_raw": columns},
        quota.charge_arrivals,
        quota_settings_df,
        tables,
        time_zone,
        default_quota,
    )
    status_df = tables.standings.read().select(
        "id", *USER_DAY_KEY, *QUOTA_STATUS_COLUMNS, "alert_message"
    )
    notified_df = tables.alerts.read().select("id", F.lit(True).alias("notified"))
    return status_df.join(notified_df, "id", "left").fillna(False, "notified")


def stream_minute_close_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    grace_minutes: int = 10,
) -> DataFrame:
    """Emit each device's one-minute power window once, after a grace period, and store late samples as corrections."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "minute_close")
    tables = minutes.MinuteTables(
        job.appended("closed_minutes", minutes.CLOSED_MINUTE_SCHEMA, "event_date"),
        job.appended("minute_corrections", minutes.CORRECTION_SCHEMA, "event_date"),
        job.state("open_minutes", totals.DEVICE_MINUTE_KEY),
    )
    job.run_in_order(
        {"telemetry_clean": [*_POWER_SAMPLE, "created_at"]},
        minutes.close_minutes,
        tables,
        grace_minutes,
    )
    return tables.read()


def stream_minute_power(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
) -> DataFrame:
    """Maintain each device's mean and peak power per minute from the cleaned samples.

    Samples retracted from the lake are removed from their minute's count, mean and peak.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "minute_power")
    table = job.versioned("minute_power", totals.DEVICE_MINUTE_KEY, "event_date")
    sample_store = get_sample_store(spark, data_dir, "telemetry_clean")
    job.run_on_changes(
        {"telemetry_clean": _POWER_SAMPLE}, totals.track_minutes, table, sample_store
    )
    non_empty_minutes_df = table.read().where("sample_count > 0")
    return non_empty_minutes_df.select(
        "device_id", "minute_start", "sample_count", "mean_power_w", "peak_power_w"
    )


def stream_sample_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
) -> DataFrame:
    """Deduplicate samples that agents sent more than once, keeping the first to arrive."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "sample_dedup")
    table = job.appended(
        "distinct_samples", TABLES["telemetry_raw"] | TIME_COLUMNS, "event_date"
    )
    job.run_in_order(
        _all_columns_by_table("telemetry_raw"), samples.drop_repeats, table
    )
    return table.read().select(
        "id", "device_id", "timestamp_utc", "system_power_watt", "created_at"
    )


def stream_device_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
) -> DataFrame:
    """Maintain the latest reading and sample count per device, excluding samples retracted from the lake."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "device_latest")
    table = job.versioned("device_latest", ("device_id",))
    columns = [*_POWER_SAMPLE, "user_id", "location", "agent_version"]
    job.run_on_changes({"telemetry_raw": columns}, totals.track_devices, table)
    return table.read().where("sample_count > 0")


def stream_anomaly_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
) -> DataFrame:
    """Score incoming samples with the saved detector, and emit an alert for each anomaly."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "anomaly_flags")
    detector = load_or_train_detector(
        spark, data_dir, model_dir, to_instant(now).date()
    )
    scores_table = job.appended("anomaly_scores", samples.SCORED_SAMPLE_SCHEMA)
    alerts_table = job.appended("anomaly_alerts", samples.ALERT)
    columns = ["id", "device_id", "timestamp_utc", "user_id", "location", *FEATURES]
    job.run(
        {"telemetry_raw": columns},
        samples.raise_alerts,
        detector,
        scores_table,
        alerts_table,
    )
    return scores_table.read()


def stream_forecast_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast the fleet's next step as cleaned samples arrive, revising forecasts for late or retracted samples.

    Forecasts are also written to the ``emission_forecast`` table in ``output_dir``, which the reports read.
    """
    tables = _run_forecast_stream(
        _JobPaths(spark, data_dir, output_dir, feed, "forecast"),
        model_dir,
        now,
        settings,
    )
    return tables.streamed.read().select(
        "timestamp_to",
        "last_power_w",
        "window_mean_w",
        "predicted_power_w",
        "predicted_co2_kg",
        "load_level",
    )


def stream_timed_forecast_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    model_dir: str | None = None,
    start: datetime | str = example.HISTORY_START,
    end: datetime | str | None = example.REPORT_END,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast the fleet's next step on every clock tick from the data received so far, even if the input is idle.

    Past ticks since ``start`` are backfilled. If ``end`` is None and the trigger is an interval, the
    job then follows the wall clock. Forecasts are written to the ``emission_forecast`` table in
    ``output_dir``, and every tick is logged in ``forecast_ticks``, which is returned.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "timed_forecast")
    clock = ticks.Clock(to_instant(start), end and to_instant(end))
    model = load_or_train_forecaster(
        spark, data_dir, model_dir, FLEET_MODEL, clock.start.date(), settings
    )
    tables = ticks.TickTables(
        fleet_forecast_table(spark, data_dir, job.output_dir),
        job.versioned("forecast_ticks", ("timestamp_to",)),
        job.log("step_arrivals", ticks.STEP_ARRIVAL),
        job.log("watt_changes", ticks.WATT_CHANGE),
        job.state("watt_counts", ("watts",)),
    )
    process_batch = partial(
        ticks.forecast_due_ticks,
        clock=clock,
        model=model,
        tables=tables,
        settings=settings,
    )
    input_columns = {
        "telemetry_clean": ["timestamp_utc", "system_power_watt", "created_at"]
    }
    feed.run_in_order(
        spark, data_dir, input_columns, job.progress_dir, process_batch, heartbeat=True
    )
    return (
        tables.log.read() if tables.log.exists() else empty_dataframe(spark, ticks.TICK)
    )


def stream_forecast_kpi_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Run the forecast stream, and join all stored and streamed forecasts with actuals.

    ``write_kind`` indicates whether the stream left a forecast unchanged, updated it or inserted it.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "forecast")
    is_configured_version = F.col("model_version") == settings.model_version
    initial_keys = job.state("stored_at_start", ("timestamp_to",))
    initial_keys.start_from(
        read_table(spark, data_dir, "emission_forecast")
        .where(is_configured_version)
        .select("timestamp_to")
    )
    tables = _run_forecast_stream(job, model_dir, now, settings)

    streamed_df = tables.streamed.read().selectExpr(
        "timestamp_to", "model_version AS live_version"
    )
    write_kind = (
        F.when(F.isnull("live_version"), "kept")
        .when(F.col("was_stored"), "updated")
        .otherwise("inserted")
    )
    forecasts_df = (
        tables.published.read()
        .join(streamed_df, "timestamp_to", "left")
        .where(
            F.coalesce(
                F.col("model_version") == F.col("live_version"), is_configured_version
            )
        )
        .join(
            initial_keys.read().withColumn("was_stored", F.lit(True)),
            "timestamp_to",
            "left",
        )
        .select(
            "timestamp_to",
            write_kind.alias("write_kind"),
            "predicted_power_w",
            "predicted_co2_kg",
        )
    )
    return join_forecasts_with_actuals(
        read_power(spark, data_dir), materialize(forecasts_df), settings
    )


def stream_device_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
    now: datetime | str = example.NOW,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Upsert incoming per-device predictions into the forecast table, keeping the most recently produced per key.

    Strategies use each device's own thresholds as of ``now``, or the defaults if it has no history.
    """
    job = _JobPaths(spark, data_dir, output_dir, feed, "device_forecast")
    table = device_forecast_table(spark, data_dir, job.output_dir)
    thresholds_df = None
    if table_exists(spark, data_dir, "telemetry_clean"):
        thresholds_df = materialize(
            compute_device_thresholds(
                read_power(spark, data_dir, get_threshold_time_range(now))
            )
        )
    job.run(
        _all_columns_by_table("forecast_outputs"),
        forecasts.merge_device_outputs,
        table,
        accounting,
        thresholds_df,
    )
    return table.read().select(
        *DEVICE_FORECAST_KEY,
        "output_id",
        "timestamp_from",
        "horizon_steps",
        "predicted_power_w",
        "predicted_co2_kg",
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    feed: StreamInput = StreamInput(),
) -> DataFrame:
    """Join the sample stream with the device forecast stream, and emit each forecast error once."""
    job = _JobPaths(spark, data_dir, output_dir, feed, "forecast_errors")
    table = job.appended("forecast_errors", forecasts.FORECAST_ERROR_SCHEMA)
    state_tables = job.log("seen_samples", forecasts.SAMPLE_STATE_SCHEMA), job.log(
        "seen_forecasts", forecasts.FORECAST_STATE_SCHEMA
    )
    input_columns = {
        "telemetry_clean": _POWER_SAMPLE,
        "device_forecast": [*DEVICE_FORECAST_KEY, "predicted_power_w"],
    }
    job.run(input_columns, forecasts.match_errors, table, *state_tables)
    return table.read()


class _JobPaths:
    """Storage locations for a streaming job's output tables, checkpoint and state."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        feed: StreamInput,
        name: str,
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.feed = feed
        self.output_dir = output_dir or new_scratch_dir(spark, "stream")
        self.progress_dir = f"{self.output_dir}/streams/{name}"

    def appended(
        self, name: str, schema: Schema, date_column: str | None = None
    ) -> AppendTable:
        return AppendTable(
            self.spark, table_path(self.output_dir, name), schema, date_column
        )

    def versioned(
        self, name: str, keys: tuple[str, ...], date_column: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", keys, date_column
        )

    def state(
        self, name: str, keys: tuple[str, ...], date_column: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.progress_dir}/{name}", keys, date_column
        )

    def log(self, name: str, schema: Schema) -> AppendTable:
        return AppendTable(
            self.spark, table_path(self.progress_dir, name), schema, "event_date"
        )

    def run(
        self,
        tables: Mapping[str, Sequence[str]],
        build_writer: Callable[..., DataStreamWriter],
        *args,
    ) -> None:
        """Run a streaming query, passing ``build_writer`` a stream of each table's selected columns, then ``args``."""
        self.feed.run(
            self.spark,
            self.data_dir,
            tables,
            self.progress_dir,
            lambda *stream_dfs: build_writer(*stream_dfs, *args),
        )

    def run_on_changes(
        self,
        tables: Mapping[str, Sequence[str]],
        build_writer: Callable[..., DataStreamWriter],
        *args,
    ) -> None:
        """Like ``run``, but for queries that also handle samples retracted from the lake."""
        self.feed.run_on_changes(
            self.spark,
            self.data_dir,
            tables,
            self.progress_dir,
            lambda *change_dfs: build_writer(*change_dfs, *args),
        )

    def run_in_order(
        self, tables: Mapping[str, Sequence[str]], step: Callable[..., None], *args
    ) -> None:
        """Call ``step`` for each micro-batch in arrival order, passing each table's rows, the batch ID and ``args``."""

        def process_batch(batch: OrderedBatch) -> None:
            step(*batch.rows, batch.batch_id, *args)

        self.feed.run_in_order(
            self.spark, self.data_dir, tables, self.progress_dir, process_batch
        )


def _all_columns_by_table(*tables: str) -> dict[str, list[str]]:
    return {name: list(TABLES[name]) for name in tables}


def _run_forecast_stream(
    job: _JobPaths,
    model_dir: str | None,
    now: datetime | str,
    settings: ForecastSettings,
) -> forecasts.ForecastTables:
    model = load_or_train_forecaster(
        job.spark,
        job.data_dir,
        model_dir,
        FLEET_MODEL,
        to_instant(now).date(),
        settings,
    )
    tables = forecasts.ForecastTables(
        fleet_forecast_table(job.spark, job.data_dir, job.output_dir),
        job.versioned("streamed_forecast", ("timestamp_to",)),
        job.state("steps", forecasts.STEP_KEY),
        job.state("watt_counts", forecasts.WATT_COUNT_KEY, "event_date"),
    )
    columns = [*_POWER_SAMPLE, "created_at"]
    job.run_on_changes(
        {"telemetry_clean": columns},
        forecasts.keep_forecasting,
        model,
        tables,
        settings,
    )
    return tables
