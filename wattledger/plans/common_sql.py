"""DuckDB SQL fragments shared by the reference queries. Timestamps are timezone-naive UTC."""

from wattledger.plans import example
from wattledger.sources.schemas import SAMPLE_FIELDS

SAMPLE_COLUMNS = ", ".join(SAMPLE_FIELDS)
DECIMAL_PATTERN = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
LOOKBACK_FILTER = (
    "ts > TIMESTAMP '2025-04-07 20:00:00' AND ts <= TIMESTAMP '2025-04-08 08:00:00'"
)
LAST_30_DAYS_FILTER = "ts >= TIMESTAMP '2025-03-09 08:00:00'"


def to_utc(column: str) -> str:
    return f"make_timestamp(epoch_us({column}))"


def parse_timestamp(text: str) -> str:
    pattern = (
        r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)'"
    )
    parsed = to_utc(f"try_cast({text} AS TIMESTAMPTZ)")
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN {parsed} END"


def with_parsed_timestamp(table: str) -> str:
    """Build a subquery that parses ``timestamp_utc`` as ``ts`` and drops rows where parsing fails."""
    return f"(SELECT *, {parse_timestamp('timestamp_utc')} AS ts FROM {table} WHERE ts IS NOT NULL)"


def local(timestamp: str) -> str:
    return f"({timestamp} + INTERVAL 8 HOUR)"


def class_period(timestamp: str) -> str:
    start_times = (
        "08:10",
        "09:10",
        "10:10",
        "11:10",
        "13:25",
        "14:20",
        "15:20",
        "16:15",
    )
    cases = " ".join(
        f"WHEN {local(timestamp)}::TIME BETWEEN TIME '{start}:00' "
        f"AND TIME '{start}:00' + INTERVAL 50 MINUTE THEN {period}"
        for period, start in enumerate(start_times, start=1)
    )
    return f"CASE {cases} ELSE 0 END"


def band(watts: str) -> str:
    return f"""CASE WHEN round({watts}, 6) >= round(p80, 6) THEN 'HIGH'
                    WHEN round({watts}, 6) <= round(p20, 6) THEN 'LOW' ELSE 'MID' END"""


def risk(score: str) -> str:
    return f"CASE WHEN {score} > 0.9 THEN 'low' WHEN {score} > 0.7 THEN 'medium' ELSE 'high' END"


def fingerprint_similarity(left: str, right: str) -> str:
    return f"list_sum([({left}[digit] = {right}[digit])::INT FOR digit IN range(1, 17)]) / 16"


def hmac_sha256(message: str, key: str) -> str:
    inner_key, outer_key = (
        bytes(b ^ mask for b in key.encode().ljust(64, b"\0")).hex()
        for mask in (54, 92)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({message}))))"


def device_id_to_mac(shifts: str) -> str:
    node_id = "try_cast(device_id AS BIGINT)"
    octets = f"array_to_string([printf('%02X', ({node_id} >> bits) & 255) FOR bits IN {shifts}], ':')"
    return f"CASE WHEN regexp_full_match(device_id, '[0-9]+') AND {node_id} < 2 ** 48 THEN {octets} END"


def explode_periods(relation: str) -> str:
    """Build a subquery that repeats each row for its daily, weekly and monthly period."""
    selects = (
        f"""SELECT *, '{period_type}' AS period_type, date_trunc('{unit}', ts)::DATE AS period_start,
                   (period_start + INTERVAL 1 {unit})::DATE AS period_end FROM {relation}"""
        for period_type, unit in (
            ("daily", "day"),
            ("weekly", "week"),
            ("monthly", "month"),
        )
    )
    return f"({' UNION ALL '.join(selects)})"


def with_quota_status(usage: str) -> str:
    """Build a subquery that adds quota status to rows with ``user_id`` and ``daily_usage_kwh``."""
    return f"""(
    SELECT u.*, if(q.daily_limit_kwh > 0, q.daily_limit_kwh, 100) AS allowed,
           allowed - daily_usage_kwh AS daily_remaining_kwh,
           100 * daily_usage_kwh / allowed AS daily_percentage,
           round(daily_usage_kwh / allowed, 9) AS used,
           CASE WHEN used >= 1 THEN 'exceeded'
                WHEN used >= if(critical_threshold > 0, critical_threshold, 0.95) THEN 'critical'
                WHEN used >= if(warning_threshold > 0, warning_threshold, 0.8) THEN 'warning'
                ELSE 'normal' END AS alert_level
    FROM {usage} u LEFT JOIN quota_settings q USING (user_id))"""


def _json_escape(field: str) -> str:
    return rf"""array_to_string([
        CASE WHEN c IN ('"', '\') THEN '\' || c
             WHEN unicode(c) IN (8, 9, 10, 12, 13) THEN '\' || 'btn fr'[unicode(c) - 7]
             WHEN unicode(c) BETWEEN 32 AND 126 THEN c
             WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
             ELSE printf('\u%04x\u%04x', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023)) END
        FOR c IN regexp_extract_all(coalesce({field}, 'unknown'), '(?s).')], '')"""


FINGERPRINT = f"""left(sha256(concat(
    '{{"agent_version": "', {_json_escape("agent_version")},
    '", "gpu_model": "', {_json_escape("gpu_model")},
    '", "os_type": "', {_json_escape("os_type")},
    '", "os_version": "', {_json_escape("os_version")}, '"}}')), 16)"""

POWER_SAMPLES = f"""(
    SELECT *, system_power_watt AS watts, date_trunc('minute', ts) AS minute_start
    FROM {with_parsed_timestamp("telemetry_clean")} WHERE watts IS NOT NULL)"""

DEVICE_POWER_SAMPLES = f"(SELECT * FROM {POWER_SAMPLES} WHERE device_id IS NOT NULL)"

PERCENTILES = """coalesce(quantile_cont(watts, 0.2), 100) AS p20,
                 coalesce(quantile_cont(watts, 0.8), 400) AS p80"""

FLEET_THRESHOLDS = (
    f"(SELECT {PERCENTILES} FROM {POWER_SAMPLES} WHERE {LAST_30_DAYS_FILTER})"
)
FLEET_THRESHOLD_COLUMNS = f"(SELECT p20 FROM {FLEET_THRESHOLDS}) AS p20, (SELECT p80 FROM {FLEET_THRESHOLDS}) AS p80"

ERROR_METRICS = """avg(abs(predicted - actual)) AS mae_w,
                  sqrt(avg((predicted - actual) ** 2)) AS rmse_w,
                  avg(100 * abs(predicted - actual) / nullif(actual, 0)) AS mape_pct"""

STORED_LOAD_LEVEL = (
    "json_extract_string(try_cast(recommended_strategy AS JSON), '$.load_level')"
)
CLEAN_GPU_MODEL = "if(lower(gpu_model) = 'unknown', 'Generic GPU', gpu_model)"
NORMALIZED_MAC = "replace(upper(mac_address), '-', ':')"
HAS_CREDENTIALS = "coalesce(mac_address <> '' AND device_certificate <> '', false)"

AUTHENTICATED_REQUESTS = f"""(
    SELECT *, CASE WHEN NOT {HAS_CREDENTIALS} THEN 'legacy_mode'
                   WHEN device_certificate <> {hmac_sha256(NORMALIZED_MAC, example.FLEET_KEY)} THEN 'rejected'
                   WHEN {NORMALIZED_MAC} IN (SELECT mac_address FROM device_registry WHERE is_active)
                   THEN 'whitelist_auth' ELSE 'fingerprint_auth' END AS auth_method
    FROM ingest_requests)"""
