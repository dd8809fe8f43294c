"""Streaming queries over samples and polls: ingestion, deduplication, class-period filtering and anomaly alerts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.times import class_period, local_date
from wattledger.jobs.samples import IngestTables, store_requests
from wattledger.models.isolation_forest import IsolationForest, filter_complete_samples
from wattledger.operators.cleaning import flag_anomalies
from wattledger.operators.keys import ARRIVAL_ORDER, SAMPLE_KEY
from wattledger.session import materialize, repartition_if_small
from wattledger.settings import LOCAL_TIME_ZONE
from wattledger.sources.appended import AppendTable
from wattledger.sources.tables import with_time_columns

CLASS_POLL_SCHEMA = {
    "poll_id": "bigint",
    "device_id": "string",
    "polled_at": "timestamp",
    "period_no": "int",
    "local_date": "date",
}
SCORED_SAMPLE_SCHEMA = {
    "id": "bigint",
    "device_id": "string",
    "timestamp_utc": "string",
    "system_power_watt": "double",
    "anomaly_score": "double",
    "is_anomaly": "boolean",
}
ALERT = SCORED_SAMPLE_SCHEMA | {
    "user_id": "string",
    "location": "string",
    "anomaly_reason": "string",
}


def ingest(
    requests: DataFrame,
    registry: Callable[[], DataFrame],
    tables: IngestTables,
    key: str,
    compatibility_mode: bool = True,
    detector: IsolationForest | None = None,
) -> DataStreamWriter:
    """Route incoming requests to the raw, cleaned and quarantine tables.

    The ``registry`` is reloaded for each batch, so whitelist changes take effect without a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store_requests(
            repartition_if_small(batch_df),
            registry(),
            tables,
            key,
            compatibility_mode,
            detector,
        )

    return requests.writeStream.foreachBatch(process_batch)


def pass_class_polls(
    polls: DataFrame, table: AppendTable, time_zone: str = LOCAL_TIME_ZONE
) -> DataStreamWriter:
    """Append the polls taken during a class period, skipping duplicates."""
    enriched_polls = polls.withColumns(
        {
            "local_date": local_date("polled_at", time_zone),
            "period_no": class_period("polled_at", time_zone),
        }
    )
    class_polls = enriched_polls.where(F.col("period_no") > 0).select(*table.schema)
    return class_polls.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append_new(batch_df.distinct(), "poll_id")
    )


def drop_repeats(samples: DataFrame, batch_id: int, table: AppendTable) -> None:
    """Deduplicate an arrival-ordered batch into a date-partitioned table, keeping each sample's first arrival.

    Rows without a device ID or a parseable timestamp cannot be identified as duplicates, so all are kept.
    """
    batch_df = with_time_columns(samples)
    has_sample_key = F.isnotnull("device_id") & F.isnotnull("ts")
    dedup_key = F.struct(*SAMPLE_KEY, F.when(~has_sample_key, F.col("id")).alias("id"))
    # Leading with the hash lets the sort avoid most full struct comparisons.
    row_num = F.row_number().over(
        Window.partitionBy(F.xxhash64("_sample"), "_sample").orderBy(*ARRIVAL_ORDER)
    )
    deduped_df = (
        batch_df.withColumn("_sample", dedup_key)
        .withColumn("_place", row_num)
        .where("_place = 1")
    )
    if table.exists():
        existing_df = table.near(batch_df.where(has_sample_key), SAMPLE_KEY)
        deduped_df = deduped_df.join(
            existing_df.select(dedup_key.alias("_sample")), "_sample", "left_anti"
        )
    table.append_batch(deduped_df, batch_id, "id")


def raise_alerts(
    samples: DataFrame,
    detector: IsolationForest | None,
    scores: AppendTable,
    alerts: AppendTable,
) -> DataStreamWriter:
    """Score samples with no missing features, appending all of them to ``scores`` and the anomalies to ``alerts``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = materialize(
            flag_anomalies(repartition_if_small(batch_df), detector)
        )
        scores.append_batch(scored_df, batch_id, "id")
        alerts.append_batch(scored_df.where("is_anomaly"), batch_id, "id")

    return filter_complete_samples(samples).writeStream.foreachBatch(process_batch)
