"""Jobs and queries for the device registry (whitelist)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattledger.functions.identity import certificate
from wattledger.jobs.registry import merge_requests, registry_table
from wattledger.operators.registry import (
    build_audit_log,
    validate_registry_requests,
    lookup_entries,
    replay,
    update_last_seen,
    whitelist_status,
)
from wattledger.plans import example
from wattledger.session import materialize, new_scratch_dir
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable

_ENTRY = ("mac_address", "device_name", "user_name", "registered_date", "last_seen")


def registry_merge_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge admin add and remove requests into the registry and return the new version."""
    output_dir = output_dir or new_scratch_dir(spark, "registry")
    table, registry = _load_registry(spark, data_dir, output_dir)
    merge_requests(
        read_table(spark, data_dir, "registry_requests"), registry, table, output_dir
    )
    return table.read().select(*_ENTRY, "is_active", "notes")


def registry_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each add, remove and lookup request, given the registry state at request time."""
    validated = validate_registry_requests(
        read_table(spark, data_dir, "registry_requests")
    )
    history = replay(read_table(spark, data_dir, "device_registry"), validated)
    return build_audit_log(history, validated).drop("reason")


def registry_last_seen_job(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Advance each active entry's ``last_seen`` from the ingest requests that match its MAC address."""
    table, registry = _load_registry(
        spark, data_dir, output_dir or new_scratch_dir(spark, "registry")
    )
    updated = materialize(
        update_last_seen(registry, read_table(spark, data_dir, "ingest_requests"))
    )
    table.replace(updated.drop("contacts"))
    return updated.select("mac_address", "is_active", "contacts", "last_seen")


def registry_active_devices(
    spark: SparkSession, data_dir: str, *, key: str = example.ROTATED_KEY
) -> DataFrame:
    """List active registry entries, with each device's certificate signed with the rotated key."""
    active = read_table(spark, data_dir, "device_registry").where("is_active")
    return active.select(
        *_ENTRY, "notes", certificate("mac_address", key).alias("certificate")
    )


def registry_entries(
    spark: SparkSession, data_dir: str, *, addresses: Sequence[str] = ()
) -> DataFrame:
    """List registry entries, including soft-deleted ones, optionally filtered to ``addresses``."""
    registry = read_table(spark, data_dir, "device_registry")
    entries = lookup_entries(registry, addresses) if addresses else registry
    return entries.select(*_ENTRY, "is_active", "notes")


def device_whitelist_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reporting devices to the registry, flagging unregistered and inactive devices."""
    samples = read_table(spark, data_dir, "telemetry_raw")
    return whitelist_status(samples, read_table(spark, data_dir, "device_registry"))


def _load_registry(
    spark: SparkSession, data_dir: str, output_dir: str
) -> tuple[VersionedTable, DataFrame]:
    """Return the target table and its latest version, or the input registry if the table does not exist."""
    table = registry_table(spark, output_dir)
    return table, read_table(
        spark, output_dir if table.exists() else data_dir, "device_registry"
    )
