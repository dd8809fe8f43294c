"""Telemetry ingestion: API requests, backup files, cleaning and date-partitioned storage."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.times import TimeRange, to_instant
from wattledger.jobs.lake import Lake
from wattledger.jobs.samples import (
    RECORD_QUARANTINE_SCHEMA,
    IngestTables,
    backfill_cleaned,
    backup_quarantine_table,
    replay_backups,
    store_partitioned_by_day,
    store_requests,
)
from wattledger.models.isolation_forest import IsolationForest
from wattledger.operators.backups import (
    agent_name,
    parse_backup_files,
    parse_backup_records,
)
from wattledger.operators.cleaning import fill_missing_values
from wattledger.operators.csv_records import assemble_records_from_lines
from wattledger.operators.emissions import PERIOD_KEY, with_provisional_shares
from wattledger.operators.fleet import daily_store_summary, daily_device_reconciliation
from wattledger.operators.requests import (
    authenticate,
    coerce_sample_fields,
    has_invalid_certificate,
    get_valid_samples,
    validate,
)
from wattledger.plans import example
from wattledger.session import new_scratch_dir, repartition_if_small
from wattledger.settings import AccountingSettings
from wattledger.sources.exchange import export_csv, read_csv_lines, read_exported_csv
from wattledger.sources.lake import get_sample_store
from wattledger.sources.schemas import (
    HARDWARE_FIELDS,
    MEASUREMENTS,
    PAYLOAD_FIELDS,
    SAMPLE_FIELDS,
)
from wattledger.sources.tables import read_table, with_time_columns

# Sample fields in the column order of an agent's backup file.
_AGENT_ORDER = (
    "timestamp_utc",
    "cpu_power_watt",
    "gpu_power_watt",
    "memory_used_mb",
    "disk_read_mb_s",
    "disk_write_mb_s",
    "gpu_usage_percent",
    "gpu_model",
    "system_power_watt",
    "device_id",
    "user_id",
    "agent_version",
    "os_type",
    "os_version",
    "location",
)


def ingest_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str = example.FLEET_KEY,
    compatibility_mode: bool = True,
    model_dir: str | None = None,
) -> DataFrame:
    """Authenticate and validate requests, store raw and cleaned samples, and quarantine rejected requests.

    The latest detector in ``model_dir``, if any, flags anomalies, and ``last_seen`` is updated for
    whitelisted senders. Returns the outcome of each request, read back from the output tables.
    """
    tables = IngestTables.at(spark, output_dir or new_scratch_dir(spark, "ingest"))
    registry = read_table(spark, data_dir, "device_registry")
    detector = IsolationForest.load(spark, model_dir)
    store_requests(
        _read_ingest_requests(spark, data_dir),
        registry,
        tables,
        key,
        compatibility_mode,
        detector,
    )

    raw, cleaned = (
        table.read().where(F.isnotnull("request_id"))
        for table in (tables.raw, tables.clean)
    )
    gpu_models = cleaned.selectExpr("request_id", "gpu_model AS clean_gpu_model")
    stored = raw.join(gpu_models, "request_id", "left").select(
        "request_id",
        F.lit("stored").alias("outcome"),
        "auth_method",
        "device_id",
        "timestamp_utc",
        "system_power_watt",
        "total_memory",
        F.col("gpu_model").alias("raw_gpu_model"),
        "clean_gpu_model",
        "event_date",
    )
    rejected = tables.quarantine.read().select("request_id", "outcome", "auth_method")
    return stored.unionByName(rejected, allowMissingColumns=True)


def lake_update_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str = example.FLEET_KEY,
    compatibility_mode: bool = True,
    model_dir: str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Update the lake from all sources and return a reconciliation per device and day.

    Loads and rolls up stored samples, then ingests requests, replays backup files, backfills
    uncleaned samples, and refreshes the rollups for the added and retracted rows. Every step
    is incremental, so the job can be stopped and rerun at any time.
    """
    lake = Lake(
        spark,
        output_dir or new_scratch_dir(spark, "lake"),
        IsolationForest.load(spark, model_dir),
        accounting,
    )
    lake.take_stored(data_dir, "telemetry_raw", "telemetry_clean")
    lake.refresh_periods()
    lake.take_posts(data_dir, key, compatibility_mode)
    lake.take_backups(data_dir)
    lake.backfill()
    lake.refresh_periods()
    return daily_device_reconciliation(
        lake.tables.raw.read(), lake.tables.clean.read(), lake.periods.read()
    )


def provisional_withdrawal_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    raw_until: datetime | str = example.FIRST_LOAD_END,
    cleaned_until: datetime | str = example.FIRST_CLEANING_END,
    model_dir: str | None = None,
    accounting: AccountingSettings = AccountingSettings(),
) -> DataFrame:
    """Replace replayed and backfilled rows with the server's rows and return the corrected rollups.

    If the lake does not exist, it is first bootstrapped from the server's raw rows up to
    ``raw_until`` and cleaned rows up to ``cleaned_until``, with provisional rows for the missing
    data. Each period reports its remaining provisional rows and what was retracted.
    """
    lake = Lake(
        spark,
        output_dir or new_scratch_dir(spark, "lake"),
        IsolationForest.load(spark, model_dir),
        accounting,
    )

    def backfill_and_refresh_rollups() -> None:
        lake.take_backups(data_dir)
        lake.backfill()
        lake.refresh_periods()

    cutoffs = {"telemetry_raw": raw_until, "telemetry_clean": cleaned_until}
    if lake.periods.exists():
        lake.take_stored(data_dir, *cutoffs)
    else:
        batches = {name: lake.intake(data_dir, name) for name in cutoffs}
        before_cutoff = {
            name: TimeRange(end=to_instant(end)).contains("created_at")
            for name, end in cutoffs.items()
        }
        for name, batch in batches.items():
            lake.add_stored(name, batch.rows.where(before_cutoff[name]))
        backfill_and_refresh_rollups()
        for name, batch in batches.items():
            lake.add_stored(name, batch.rows.where(~before_cutoff[name]))
            batch.commit()
    backfill_and_refresh_rollups()

    metric_cols = (
        "sample_count",
        "total_energy_kwh",
        "total_co2_kg",
        "peak_power_watt",
    )
    clean_store = lake.tables.clean
    periods = lake.periods.read().select(*PERIOD_KEY, *metric_cols)
    return with_provisional_shares(
        periods, clean_store.provisional(), clean_store.withdrawn.read(), accounting
    )


def request_authentication(
    spark: SparkSession, data_dir: str, *, key: str = example.FLEET_KEY
) -> DataFrame:
    """Check each request's certificate and whitelist status, and whether strict mode would accept it."""
    requests = read_table(spark, data_dir, "ingest_requests")
    auth_results = authenticate(
        requests, read_table(spark, data_dir, "device_registry"), key
    )
    accepted_strict = F.col("auth_method").isin("whitelist_auth", "fingerprint_auth")
    return auth_results.select(
        "request_id", "auth_method", "sender", accepted_strict.alias("accepted_strict")
    )


def request_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validation error in each request body."""
    return validate(_read_ingest_requests(spark, data_dir)).select(
        "request_id", F.inline("errors")
    )


def request_value_coercion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce request values as the cleaner does: invalid numbers become 0 and unknown GPUs get a default name."""
    cleaned = fill_missing_values(
        coerce_sample_fields(_read_ingest_requests(spark, data_dir))
    )
    return cleaned.select("request_id", "gpu_model", *MEASUREMENTS)


def clean_backfill_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Backfill cleaned rows for stored samples that failed cleaning, and return the new rows.

    The cleaned table in ``output_dir`` holds both existing and backfilled rows. Later runs read only
    new input files and retract backfilled rows once the cleaner's own rows arrive.
    """
    lake = Lake(spark, output_dir or new_scratch_dir(spark, "backfill"))
    if output_dir != data_dir:
        lake.take_stored(data_dir, "telemetry_clean")
    raw_batch = lake.intake(data_dir, "telemetry_raw", "backfilled")
    added = backfill_cleaned(
        with_time_columns(raw_batch.rows),
        lake.tables.clean,
        IsolationForest.load(spark, model_dir),
    )
    raw_batch.commit()
    return added.select("raw_id", *SAMPLE_FIELDS, "is_anomaly", "anomaly_reason")


def telemetry_store_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    table: str = "telemetry_raw",
) -> DataFrame:
    """Load raw or cleaned samples into a date-partitioned table and return a daily summary."""
    samples = read_table(spark, data_dir, table)
    store = store_partitioned_by_day(
        samples, table, output_dir or new_scratch_dir(spark, "store")
    )
    return daily_store_summary(store.read().where(F.isnotnull("event_date")))


def backup_replay_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Load agents' backup files into the raw table and return the newly inserted samples.

    Files are read from ``csv_dir`` if given, otherwise from the ``backup_files`` table.
    """
    output_dir = output_dir or new_scratch_dir(spark, "replay")
    added = replay_backups(
        _read_backup_records(spark, data_dir, csv_dir),
        get_sample_store(spark, output_dir, "telemetry_raw"),
        backup_quarantine_table(spark, output_dir),
        elsewhere=(
            read_table(spark, data_dir, "telemetry_raw")
            if output_dir != data_dir
            else None
        ),
    )
    return added.select(*SAMPLE_FIELDS, "copies", "first_file_id")


def backup_invalid_records(
    spark: SparkSession, data_dir: str, *, csv_dir: str | None = None
) -> DataFrame:
    """Return the backup records that a replay would reject, with the rejection reason."""
    return (
        _read_backup_records(spark, data_dir, csv_dir)
        .where(F.isnotnull("reason"))
        .select(*RECORD_QUARANTINE_SCHEMA)
    )


def backup_export_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    key: str = example.FLEET_KEY,
) -> DataFrame:
    """Save valid samples that came with a wrong certificate as fallback files, and read them back."""
    rejected = read_table(spark, data_dir, "ingest_requests").where(
        has_invalid_certificate(key)
    )
    fields = [*_AGENT_ORDER, *HARDWARE_FIELDS]
    schema = {
        "request_id": "bigint",
        **{agent_name(name): PAYLOAD_FIELDS[name] for name in fields},
    }
    records = get_valid_samples(rejected).select("request_id", *fields).toDF(*schema)
    export_dir = export_csv(
        records, f"{output_dir or new_scratch_dir(spark, 'export')}/refused_samples"
    )
    # Spark reads empty strings as null. Restoring them is safe: valid requests have no null sample fields.
    restored_cols = [
        fill_null(name, "").alias(name) if schema[name] == "string" else name
        for name in map(agent_name, _AGENT_ORDER)
    ]
    return read_exported_csv(spark, export_dir, schema).select(
        "request_id", *restored_cols
    )


def _read_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "ingest_requests"))


def _read_backup_records(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    if csv_dir:
        return parse_backup_records(
            assemble_records_from_lines(read_csv_lines(spark, csv_dir))
        )
    return parse_backup_files(read_table(spark, data_dir, "backup_files"))
