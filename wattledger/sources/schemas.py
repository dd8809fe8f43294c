"""Input table schemas. Schemas are always declared explicitly, never inferred."""

from collections.abc import Mapping

Schema = Mapping[str, str]

MEASUREMENTS = {
    "gpu_usage_percent": "double",
    "gpu_power_watt": "double",
    "cpu_power_watt": "double",
    "memory_used_mb": "double",
    "disk_read_mb_s": "double",
    "disk_write_mb_s": "double",
    "system_power_watt": "double",
}
SAMPLE_FIELDS = {
    "timestamp_utc": "string",
    "gpu_model": "string",
    **MEASUREMENTS,
    "device_id": "string",
    "user_id": "string",
    "agent_version": "string",
    "os_type": "string",
    "os_version": "string",
    "location": "string",
}
HARDWARE_FIELDS = {
    "cpu_model": "string",
    "cpu_count": "int",
    "total_memory": "bigint",
    "disk_partitions": "int",
    "network_interfaces": "int",
    "platform_machine": "string",
    "platform_architecture": "string",
}
PAYLOAD_FIELDS = SAMPLE_FIELDS | HARDWARE_FIELDS
POWER_READINGS = ("cpu_power_watt", "gpu_power_watt", "system_power_watt")

# Inclusive validation bounds. Samples with out-of-range values are rejected.
ACCEPTED_RANGES = {
    "gpu_usage_percent": (0, 100),
    "gpu_power_watt": (0, 1000),
    "cpu_power_watt": (0, 1000),
    "memory_used_mb": (0, 128000),
    "system_power_watt": (0, 1500),
    "confidence_score": (0, 1),
}

# Maps sample fields to their column names in agent CSV files, where the two differ.
AGENT_FIELD_NAMES = {
    "timestamp_utc": "timestamp",
    "cpu_power_watt": "cpu",
    "gpu_power_watt": "gpu",
    "memory_used_mb": "memory",
    "disk_read_mb_s": "disk_read",
    "disk_write_mb_s": "disk_write",
    "gpu_usage_percent": "gpu_usage",
    "system_power_watt": "system_power",
}

# Derived columns added to date-partitioned sample tables.
TIME_COLUMNS = {"ts": "timestamp", "event_date": "date"}

# Ingestion metadata recorded for each stored sample: how it arrived and when it was loaded.
_INGESTION_COLUMNS = {
    "origin": "string",
    "loaded_at": "timestamp",
    "request_id": "bigint",
    "auth_method": "string",
}
PROVENANCE_COLUMNS = {
    "telemetry_raw": _INGESTION_COLUMNS | {"sender": "string"},
    "telemetry_clean": _INGESTION_COLUMNS | {"raw_id": "bigint"},
}
STORED = "stored"
POSTED = "posted"
REPLAYED = "replayed"
BACKFILLED = "backfilled"

FORECAST_COLUMNS = {
    "timestamp_from": "timestamp",
    "timestamp_to": "timestamp",
    "horizon_steps": "int",
    "predicted_power_w": "double",
    "predicted_co2_kg": "double",
    "model_version": "string",
    "recommended_strategy": "string",
}

TABLES: dict[str, dict[str, str]] = {
    "telemetry_raw": {"id": "bigint", **PAYLOAD_FIELDS, "created_at": "timestamp"},
    "telemetry_clean": {
        "id": "bigint",
        **SAMPLE_FIELDS,
        "is_anomaly": "boolean",
        "anomaly_reason": "string",
        "confidence_score": "double",
        "created_at": "timestamp",
    },
    "ingest_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "client_ip": "string",
        "mac_address": "string",
        "device_certificate": "string",
        "body": "string",
    },
    "agent_polls": {
        "poll_id": "bigint",
        "device_id": "string",
        "user_id": "string",
        "polled_at": "timestamp",
        "cpu_percent": "double",
        "gpu_usage": "double",
        "gpu_power_draw": "string",
        "memory_used_bytes": "bigint",
        "disk_read_bytes": "bigint",
        "disk_write_bytes": "bigint",
        "gpu_model": "string",
        "agent_version": "string",
        "os_type": "string",
        "os_version": "string",
        "city": "string",
        "country": "string",
        **HARDWARE_FIELDS,
    },
    "input_events": {
        "device_id": "string",
        "event_at": "timestamp",
        "input_kind": "string",
    },
    "backup_files": {
        "file_id": "bigint",
        "device_id": "string",
        "file_name": "string",
        "uploaded_at": "timestamp",
        "csv_text": "string",
    },
    "device_registry": {
        "id": "bigint",
        "mac_address": "string",
        "device_name": "string",
        "user_name": "string",
        "registered_date": "timestamp",
        "last_seen": "timestamp",
        "is_active": "boolean",
        "notes": "string",
    },
    "registry_requests": {
        "request_id": "bigint",
        "requested_at": "timestamp",
        "request_type": "string",
        "mac_address": "string",
        "device_name": "string",
        "user_name": "string",
        "notes": "string",
    },
    "quota_settings": {
        "user_id": "string",
        "daily_limit_kwh": "double",
        "warning_threshold": "double",
        "critical_threshold": "double",
    },
    "emission_forecast": FORECAST_COLUMNS,
    "device_forecast": {"device_id": "string", **FORECAST_COLUMNS},
    "forecast_outputs": {
        "output_id": "bigint",
        "produced_at": "timestamp",
        "device_id": "string",
        "timestamp_to": "timestamp",
        "model_version": "string",
        "predicted_power_w": "double",
    },
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
