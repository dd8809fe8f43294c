"""Streams that keep a table of current totals.

Sums are made of ``changes``, samples with a ``weight`` of 1 or -1, so a withdrawn sample leaves them
again, in whichever order its two rows come. A key that has lost all its samples stays with a count of 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.times import floor_to_step
from wattledger.operators.keys import filter_known_devices
from wattledger.operators.quota import USER_DAY_KEY, with_energy_charges, rate_usage
from wattledger.session import materialize
from wattledger.settings import LOCAL_TIME_ZONE, Quota
from wattledger.sources.lake import SampleStore
from wattledger.sources.layout import Extent
from wattledger.sources.tables import with_time_columns
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import merge_batch_totals

DEVICE_MINUTE_KEY = ("device_id", "minute_start")


def track_quota(
    changes: DataFrame,
    settings: DataFrame,
    table: VersionedTable,
    time_zone: str = LOCAL_TIME_ZONE,
    default: Quota = Quota(),
) -> DataStreamWriter:
    """Keep each user's energy per local day, and the alert level that it calls for."""
    usage = with_energy_charges(
        _filter_valid_timestamps(changes), time_zone
    ).selectExpr(
        *USER_DAY_KEY,
        "weight AS sample_count",
        "weight * energy_kwh AS daily_usage_kwh"
    )

    def add(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*USER_DAY_KEY).agg(
            *(F.sum(name).alias(name) for name in ("sample_count", "daily_usage_kwh"))
        )

    def charge(batch: DataFrame, batch_id: int) -> None:
        merge_batch_totals(
            table,
            add(batch),
            lambda rows: rate_usage(add(rows), settings, default),
            batch_id,
        )

    return usage.writeStream.foreachBatch(charge)


def track_devices(changes: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Keep each device's sample count and newest reading, which a late row never sets back.

    A sample is withdrawn only for the server's own of the same device and time. So the first and the
    last time stand, and of two readings with one time the server's wins.
    """
    reading = F.struct("user_id", "location", "agent_version", "system_power_watt")
    devices = (
        _filter_valid_timestamps(filter_known_devices(changes))
        .groupBy("device_id")
        .agg(
            F.sum("weight").alias("sample_count"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.max_by(reading, F.struct("ts", ~F.col("is_provisional"), "id")).alias(
                "newest"
            ),
        )
    )
    # The stream's state holds the totals, so writing a batch's rows again does no harm.
    writer = (
        devices.select("*", "newest.*").drop("newest").writeStream.outputMode("update")
    )
    return writer.foreachBatch(lambda changed, batch_id: table.upsert(changed))


def track_minutes(
    changes: DataFrame, table: VersionedTable, source: SampleStore
) -> DataStreamWriter:
    """Keep each device's mean and peak power per minute. A late or a withdrawn row revises its own minute.

    A peak cannot be subtracted. So where a provisional row comes or goes, its minute's peak is looked
    up in the ``source`` of the changes, and the last of these lookups sees the minute as it stays.
    """

    def revise(batch: DataFrame, batch_id: int) -> None:
        peaks = (
            _read_current_peaks(batch.where("is_provisional"), source)
            if source.ever_had_provisional()
            else None
        )

        def add(totals: DataFrame) -> DataFrame:
            if peaks is None:
                return merge_minute_totals(totals)
            peak = F.when(F.isnull("standing"), F.col("peak_power_w")).otherwise(
                F.col("standing.watts")
            )
            minutes = merge_minute_totals(totals).join(
                peaks, list(DEVICE_MINUTE_KEY), "left"
            )
            return minutes.withColumn("peak_power_w", peak).drop("standing")

        merge_batch_totals(
            table,
            merge_minute_totals(to_minute_totals(batch, F.col("weight"))),
            add,
            batch_id,
        )

    readings = _filter_valid_timestamps(
        filter_known_devices(changes).where(F.isnotnull("system_power_watt"))
    )
    return readings.withColumn(
        "minute_start", floor_to_step("ts")
    ).writeStream.foreachBatch(revise)


def to_minute_totals(readings: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Each power reading, taken ``weight`` times, as the totals of a minute that has no other."""
    watts = F.col("system_power_watt")
    totals = (
        F.lit(weight).alias("sample_count"),
        (watts * weight).alias("total_watts"),
        watts.alias("peak_power_w"),
    )
    return readings.select("device_id", "event_date", "minute_start", *totals)


def merge_minute_totals(totals: DataFrame) -> DataFrame:
    """Combine the totals of the same device and minute."""
    return totals.groupBy(*DEVICE_MINUTE_KEY, "event_date").agg(
        F.sum("sample_count").alias("sample_count"),
        F.sum("total_watts").alias("total_watts"),
        F.try_divide(F.sum("total_watts"), F.sum("sample_count")).alias("mean_power_w"),
        F.max("peak_power_w").alias("peak_power_w"),
    )


def _read_current_peaks(readings: DataFrame, source: SampleStore) -> DataFrame:
    """For the minutes of some readings, the most ``standing.watts`` that a table has now; null if none.

    Only the range of those devices and minutes is read on each of their days.
    """
    minutes = materialize(readings.select(*DEVICE_MINUTE_KEY, "event_date").distinct())
    ends = minutes.withColumn(
        "ts", F.expr("explode(array(minute_start, minute_start + INTERVAL 1 MINUTE))")
    )
    nearby = source.read(Extent.of(ends, "event_date", ["device_id", "ts"]))
    found = minutes.join(
        nearby.withColumn("minute_start", floor_to_step("ts")),
        list(DEVICE_MINUTE_KEY),
        "left",
    )
    return found.groupBy(*DEVICE_MINUTE_KEY).agg(
        F.struct(F.max("system_power_watt").alias("watts")).alias("standing")
    )


def _filter_valid_timestamps(samples: DataFrame) -> DataFrame:
    return with_time_columns(samples).where(F.isnotnull("ts"))
