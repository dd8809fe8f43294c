"""Load the raw and clean tables from POST requests and backup files, and backfill clean from raw.

Each source assigns its own row ids. Every row therefore records its ``origin``, requests are identified
by ``request_id``, and ids generated here use reserved ranges far below any database sequence value.
Replayed and backfilled rows are provisional: loading a source's authoritative rows retracts the
provisional rows they supersede.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import instant_of_micros
from wattledger.jobs.registry import update_last_seen, registry_table
from wattledger.models.isolation_forest import IsolationForest
from wattledger.operators.backups import distinct_samples
from wattledger.operators.cleaning import fill_missing_values, flag_anomalies
from wattledger.operators.id_sets import (
    fetch_rows_by_id,
    prefilter_by_hash,
    with_ids,
    without_ids,
)
from wattledger.operators.keys import (
    SAMPLE_KEY,
    filter_existing,
    missing_from,
    with_surrogate_ids,
)
from wattledger.operators.requests import (
    ERRORS_TYPE,
    check_whitelist,
    classify_requests,
)
from wattledger.session import broadcast_if_small, materialize, run_concurrently
from wattledger.sources.appended import AppendTable
from wattledger.sources.files import Folder
from wattledger.sources.lake import SampleStore, get_sample_store
from wattledger.sources.layout import Extent, table_path
from wattledger.sources.schemas import (
    BACKFILLED,
    POSTED,
    REPLAYED,
    SAMPLE_FIELDS,
    STORED,
    TABLES,
)
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable

_REQUEST_SAMPLE_IDS = range(-5 << 60, -4 << 60)
_BACKFILL_HINT = "_backfilled_up_to_micros"

REQUEST_QUARANTINE_SCHEMA = {
    "request_id": "bigint",
    "received_at": "timestamp",
    "client_ip": "string",
    "sender": "string",
    "whitelisted": "boolean",
    "auth_method": "string",
    "outcome": "string",
    "reason": "string",
    "errors": ERRORS_TYPE,
    "body": "string",
    "event_date": "date",
}
RECORD_QUARANTINE_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "record_no": "int",
    "reason": "string",
    "record": "string",
}


@dataclass(frozen=True)
class IngestTables:
    """Target tables for request ingestion, plus the device registry whose ``last_seen`` it updates."""

    raw: SampleStore
    clean: SampleStore
    quarantine: AppendTable
    registry: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, output_dir: str) -> "IngestTables":
        return cls(
            get_sample_store(spark, output_dir, "telemetry_raw"),
            get_sample_store(spark, output_dir, "telemetry_clean"),
            AppendTable(
                spark,
                table_path(output_dir, "request_quarantine"),
                REQUEST_QUARANTINE_SCHEMA,
                "event_date",
            ),
            registry_table(spark, output_dir),
        )


def backup_quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table for invalid backup file records."""
    return AppendTable(
        spark, table_path(output_dir, "backup_quarantine"), RECORD_QUARANTINE_SCHEMA
    )


def store_requests(
    requests: DataFrame,
    registry: DataFrame,
    tables: IngestTables,
    key: str,
    compatibility_mode: bool = True,
    detector: IsolationForest | None = None,
) -> None:
    """Validate requests against the registry, store them, and update ``last_seen`` for whitelisted devices."""
    active_devices = broadcast_if_small(
        registry.where("is_active").select("mac_address", "is_active")
    )
    validated = validate_requests(
        check_whitelist(requests, active_devices), key, compatibility_mode
    )
    run_concurrently(
        validated.sparkSession,
        lambda: store_validated_requests(validated, tables, detector),
        lambda: update_last_seen(validated, registry, tables.registry),
    )


def validate_requests(
    requests: DataFrame, key: str, compatibility_mode: bool = True
) -> DataFrame:
    """Assign sample ids to whitelist-checked requests, classify them, and materialize the result."""
    sample_id = F.col("request_id").bitwiseXOR(_REQUEST_SAMPLE_IDS.start)
    enriched = requests.withColumns(
        {"id": sample_id, "created_at": F.col("received_at"), "origin": F.lit(POSTED)}
    )
    return materialize(
        with_time_columns(classify_requests(enriched, key, compatibility_mode))
    )


def store_validated_requests(
    validated: DataFrame, tables: IngestTables, detector: IsolationForest | None = None
) -> None:
    """Write each new request either to the raw and clean tables or to quarantine.

    A request's body determines its date, so only those partitions are scanned for already processed
    requests. Raw rows are written before cleaning. If cleaning fails they are retained, and the next
    run over the same requests cleans them.
    """
    is_accepted = F.col("outcome") == "stored"
    new_requests, to_clean = validated, validated.where(is_accepted)
    if tables.raw.exists() or tables.quarantine.exists():
        extent = Extent.of(validated, "event_date", ["request_id"])
        raw, clean, quarantined = (
            table.read(extent)
            for table in (tables.raw, tables.clean, tables.quarantine)
        )
        new_requests = without_ids(
            validated,
            raw.select("request_id").union(quarantined.select("request_id")),
            "request_id",
        )
        backlog = raw.join(clean, "request_id", "left_anti")
        to_clean = new_requests.where(is_accepted).unionByName(
            backlog, allowMissingColumns=True
        )

    def store_accepted() -> None:
        tables.raw.append(new_requests.where(is_accepted))
        tables.clean.append(_clean_and_flag(to_clean, detector))
        for store in filter(
            SampleStore.ever_had_provisional, (tables.raw, tables.clean)
        ):
            withdraw_superseded(
                store.definite(Extent.of(validated, "event_date", ["request_id"])),
                store,
            )

    run_concurrently(
        validated.sparkSession,
        store_accepted,
        lambda: tables.quarantine.append(new_requests.where(~is_accepted)),
    )


def backfill_cleaned(
    raw: DataFrame, clean: SampleStore, detector: IsolationForest | None = None
) -> DataFrame:
    """Add one provisional clean row for each timestamped raw row whose sample is missing from the clean table.

    Returns the added rows. The clean table is read only for the time range of the raw rows.
    """
    extent = _get_time_extent(raw)
    backfilled_ids = clean.provisional(extent).select(F.col("raw_id").alias("id"))
    to_clean = missing_from(raw, clean.definite(extent)).join(
        backfilled_ids, "id", "left_anti"
    )
    cleaned = _clean_and_flag(fetch_rows_by_id(to_clean, raw), detector)
    is_from_request = F.col("id").between(
        _REQUEST_SAMPLE_IDS[0], _REQUEST_SAMPLE_IDS[-1]
    )
    with_request_id = cleaned.withColumn(
        "request_id",
        F.when(is_from_request, F.col("id").bitwiseXOR(_REQUEST_SAMPLE_IDS.start)),
    )
    return _append_provisional(with_request_id, BACKFILLED, clean)


def backfill_incremental(
    raw: SampleStore, detector: IsolationForest | None = None
) -> DataFrame:
    """Backfill from the rows loaded into the raw table since the last completed backfill."""
    checkpoint_dir = Folder(raw.spark, raw.cleaned.path)
    rows = raw.read()
    latest_load_micros = raw.last_stamp()
    if watermark := checkpoint_dir.read_hint(_BACKFILL_HINT):
        rows = rows.where(F.col("loaded_at") > instant_of_micros(watermark))
    added = backfill_cleaned(rows, raw.cleaned, detector)
    if latest_load_micros:
        checkpoint_dir.write_hint(_BACKFILL_HINT, latest_load_micros)
    return added


def replay_backups(
    records: DataFrame,
    raw: SampleStore,
    quarantine: AppendTable,
    elsewhere: DataFrame | None = None,
) -> DataFrame:
    """Append valid backup records whose samples are in neither the raw table nor ``elsewhere``.

    Returns the added rows, which are provisional. Records are deduplicated on the sample fields,
    within and across runs. Existing samples are read only for the time range of the backup files.
    Invalid records are quarantined exactly once.
    """
    records = materialize(records)
    invalid = records.where(F.isnotnull("reason"))
    quarantine.append(
        missing_from(
            invalid, quarantine.near(invalid, ["file_id"]), ["file_id", "record_no"]
        )
    )
    extent = Extent.of(
        with_time_columns(records.where(F.isnull("reason"))), "event_date", SAMPLE_KEY
    )
    existing_keys = raw.definite(extent).select(*SAMPLE_KEY)
    if elsewhere is not None:
        existing_keys = existing_keys.union(
            elsewhere.where(extent.holds).select(*SAMPLE_KEY)
        )
    existing_keys = prefilter_by_hash(existing_keys, records, SAMPLE_KEY)
    new_samples = missing_from(
        missing_from(distinct_samples(records), existing_keys),
        raw.provisional(extent),
        list(SAMPLE_FIELDS),
    )
    return _append_provisional(with_time_columns(new_samples), REPLAYED, raw)


def load_stored_samples(samples: DataFrame, store: SampleStore) -> None:
    """Idempotently load timestamped server samples under their original ids, replacing provisional rows."""
    new_samples = (
        without_ids(samples, store.near(samples, ["id"])) if store.exists() else samples
    )
    store.append(new_samples.withColumn("origin", F.lit(STORED)))
    withdraw_superseded(samples, store)


def withdraw_superseded(authoritative: DataFrame, store: SampleStore) -> None:
    """Retract provisional rows that match an authoritative row on device and timestamp string.

    Clean rows backfilled from a raw row are retracted first, so that a retry after an interruption
    can still find them through the raw row.
    """
    if not store.ever_had_provisional():
        return
    extent = _get_time_extent(authoritative)
    superseded = materialize(
        filter_existing(store.provisional(extent), authoritative).select("id")
    )
    if superseded.isEmpty():
        return
    if store.cleaned and store.cleaned.ever_had_provisional():
        raw_ids = superseded.select(F.col("id").alias("raw_id"))
        backfilled = store.cleaned.provisional(extent).join(
            raw_ids, "raw_id", "left_semi"
        )
        store.cleaned.withdraw(
            with_ids(store.cleaned.ever_provisional(extent), backfilled)
        )
    store.withdraw(with_ids(store.ever_provisional(extent), superseded))


def store_partitioned_by_day(
    samples: DataFrame, name: str, output_dir: str
) -> SampleStore:
    """Idempotently load samples into a table partitioned by day.

    Rows with an unparseable timestamp go to the table ``<name>_unreadable`` instead.
    """
    spark = samples.sparkSession
    store = get_sample_store(spark, output_dir, name)
    quarantine = AppendTable(
        spark, table_path(output_dir, f"{name}_unreadable"), TABLES[name]
    )
    parsed = with_time_columns(samples)
    load_stored_samples(parsed.where(F.isnotnull("ts")), store)
    quarantine.append_new(parsed.where(F.isnull("ts")), "id")
    return store


def _clean_and_flag(raw: DataFrame, detector: IsolationForest | None) -> DataFrame:
    return flag_anomalies(fill_missing_values(raw), detector).withColumn(
        "raw_id", F.col("id")
    )


def _get_time_extent(samples: DataFrame) -> Extent:
    """Return the samples' time extent. It does not filter by device, because null devices match each other."""
    return Extent.of(samples, "event_date", ["timestamp_utc"])


def _append_provisional(
    samples: DataFrame, origin: str, store: SampleStore
) -> DataFrame:
    samples_with_ids = with_surrogate_ids(samples, first=store.next_provisional_id())
    store.append_provisional(samples_with_ids.withColumn("origin", F.lit(origin)))
    return samples_with_ids
