"""Incremental maintenance of the stored device registry (whitelist)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.keys import with_surrogate_ids
from wattledger.operators.registry import (
    build_audit_log,
    validate_registry_requests,
    get_final_entries,
    get_latest_contacts,
    replay,
    apply_latest_contacts,
)
from wattledger.session import materialize
from wattledger.sources.appended import AppendTable
from wattledger.sources.files import Folder
from wattledger.sources.layout import table_path
from wattledger.sources.schemas import TABLES
from wattledger.sources.versioned import (
    VersionedTable,
    next_version,
    parse_version_number,
)


def registry_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the device registry table maintained under ``output_dir``."""
    return VersionedTable(spark, f"{output_dir}/device_registry", ("mac_address",))


def registry_quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the quarantine table, which stores each invalid request in full with its rejection reason."""
    schema = TABLES["registry_requests"] | {"reason": "string"}
    return AppendTable(spark, table_path(output_dir, "registry_quarantine"), schema)


def merge_requests(
    requests: DataFrame, registry: DataFrame, table: VersionedTable, output_dir: str
) -> None:
    """Apply the requests not processed by an earlier run and write the result as a new table version.

    Each run first writes its audit log to a versioned directory under ``registry_audit``. The registry
    commit records the latest committed log version and the versions abandoned by interrupted runs, so
    requests are marked as processed atomically with their changes.
    """
    spark = requests.sparkSession
    progress = table.progress()
    audit_table = AppendTable(
        spark,
        f"{output_dir}/registry_audit",
        {"request_id": "bigint", "version": "int"},
    )
    last_version = progress.get("last_audit_log", 0)
    abandoned_versions = progress.get("abandoned_audit_logs", [])
    is_committed = (F.col("version") <= last_version) & ~F.col("version").isin(
        abandoned_versions
    )
    processed = audit_table.near(requests, ["request_id"]).where(is_committed)
    validated = validate_registry_requests(
        requests.join(processed, "request_id", "left_anti")
    )
    registry_quarantine_table(spark, output_dir).append_new(
        validated.where(F.isnotnull("reason")), "request_id"
    )

    history = materialize(replay(registry, validated))
    version_dir = next_version(Folder(spark, audit_table.path))
    build_audit_log(history, validated).write.parquet(
        f"{audit_table.path}/{version_dir}"
    )
    version = parse_version_number(version_dir)
    new_progress = {
        "last_audit_log": version,
        "abandoned_audit_logs": [
            *abandoned_versions,
            *range(last_version + 1, version),
        ],
    }
    table.replace(assign_entry_ids(history, registry), new_progress)


def assign_entry_ids(history: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the final entries of a ``replay``, giving new ones surrogate ids above the registry's maximum."""
    entries = get_final_entries(history)
    max_id = registry.agg(F.max("id")).first()[0] or 0
    inserted = with_surrogate_ids(entries.where(F.isnull("id")), first=max_id + 1)
    return (
        entries.where(F.isnotnull("id")).unionByName(inserted).select(*registry.columns)
    )


def update_last_seen(
    requests: DataFrame, registry: DataFrame, table: VersionedTable
) -> None:
    """Advance ``last_seen`` from validated ingest requests, seeding the table from ``registry`` if it is missing."""
    if table.exists():
        contacts = materialize(get_latest_contacts(requests))
        table.upsert(
            apply_latest_contacts(table.matching(contacts).where("is_active"), contacts)
        )
    else:
        table.replace(apply_latest_contacts(registry, get_latest_contacts(requests)))
