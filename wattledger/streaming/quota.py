"""Per-sample quota status and an outbox of quota alerts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.operators.keys import ARRIVAL_ORDER
from wattledger.operators.quota import (
    USER_DAY_KEY,
    with_energy_charges,
    get_first_alerts,
    rate_usage,
    with_usage_at_arrival,
)
from wattledger.session import materialize, run_concurrently
from wattledger.settings import LOCAL_TIME_ZONE, Quota
from wattledger.sources.appended import AppendTable
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed

_USAGE_COLUMNS = {
    "id": "bigint",
    "user_id": "string",
    "device_id": "string",
    "daily_usage_kwh": "double",
}
_ALERT_COLUMNS = {
    "alert_level": "string",
    "alert_message": "string",
    "local_date": "date",
}
_REMAINING_QUOTA_COLUMNS = {
    "daily_remaining_kwh": "double",
    "daily_percentage": "double",
}
QUOTA_STATUS_SCHEMA = (
    _USAGE_COLUMNS
    | {"created_at": "timestamp"}
    | _REMAINING_QUOTA_COLUMNS
    | _ALERT_COLUMNS
)
ALERT_SCHEMA = (
    _USAGE_COLUMNS
    | {"alerted_at": "timestamp", "loaded_at": "timestamp"}
    | _ALERT_COLUMNS
)


@dataclass(frozen=True)
class QuotaTables:
    """Output and state tables of the quota stream.

    ``standings`` and ``alerts`` are append-only. A notifier reads alerts incrementally, using
    ``loaded_at`` as its high-water mark. ``usage`` is the state table of daily totals per user.
    """

    standings: AppendTable
    alerts: AppendTable
    usage: VersionedTable


def charge_arrivals(
    samples: DataFrame,
    batch_id: int,
    settings: DataFrame,
    tables: QuotaTables,
    time_zone: str = LOCAL_TIME_ZONE,
    default: Quota = Quota(),
) -> None:
    """Append each sample's quota status for an arrival-ordered batch, alerting when daily usage reaches a new level.

    A late sample is charged to the local date of its event time. Usage is written last and commits the
    batch, so a retry starts from the same totals and appends only the missing statuses and alerts.
    """
    if is_batch_committed(tables.usage, batch_id):
        return
    charges = with_energy_charges(
        with_time_columns(samples).dropna(subset="ts"), time_zone
    )
    prior_usage = tables.usage.matching(charges) if tables.usage.exists() else None
    status_df = materialize(
        rate_usage(with_usage_at_arrival(charges, prior_usage), settings, default)
    )
    first_alerts = get_first_alerts(status_df, "created_at", ["alert_message"])
    run_concurrently(
        status_df.sparkSession,
        lambda: tables.standings.append_batch(status_df, batch_id, "id"),
        lambda: tables.alerts.append_new(first_alerts, *USER_DAY_KEY, "alert_level"),
    )
    latest_usage = F.max_by("daily_usage_kwh", F.struct(*ARRIVAL_ORDER)).alias(
        "daily_usage_kwh"
    )
    tables.usage.upsert(
        status_df.groupBy(*USER_DAY_KEY).agg(latest_usage),
        batch_commit_marker(batch_id),
    )
