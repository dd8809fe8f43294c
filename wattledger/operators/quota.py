"""Track each user's cumulative energy usage per local day against a daily quota."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.functions.energy import kwh
from wattledger.functions.times import local_date
from wattledger.operators.keys import ARRIVAL_ORDER
from wattledger.operators.ordered import Ordering, RunningSum
from wattledger.settings import DEFAULT_USER, LOCAL_TIME_ZONE, Quota

USER_DAY_KEY = ("user_id", "local_date")
QUOTA_STATUS_COLUMNS = (
    "daily_usage_kwh",
    "daily_remaining_kwh",
    "daily_percentage",
    "alert_level",
)


def with_energy_charges(
    samples: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Add ``energy_kwh`` to timestamped samples, with the ``user_id`` and ``local_date`` it is charged to."""
    return samples.withColumns(
        {
            "user_id": fill_null("user_id", DEFAULT_USER),
            "local_date": local_date("ts", time_zone),
            "energy_kwh": kwh(fill_null("system_power_watt")),
        }
    )


def with_running_usage(
    samples: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return each timestamped sample with its user's running ``daily_usage_kwh`` across all devices."""
    charges = with_energy_charges(samples, time_zone).select(
        "id", "device_id", "ts", *USER_DAY_KEY, "energy_kwh"
    )
    ordering = Ordering.balanced(charges, ["user_id"], ["ts", "id"])
    return ordering.with_columns(
        charges, {"daily_usage_kwh": RunningSum(F.col("energy_kwh"))}, ["local_date"]
    )


def with_usage_at_arrival(
    charges: DataFrame, prior_usage: DataFrame | None = None
) -> DataFrame:
    """Return each sample with the running ``daily_usage_kwh`` for its user and day, in arrival order.

    ``prior_usage`` holds the existing daily totals. They have no arrival time, so they sort first and seed the sum.
    """
    df = charges.select("device_id", *ARRIVAL_ORDER, *USER_DAY_KEY, "energy_kwh")
    ordering = Ordering.balanced(df, ["user_id"], ARRIVAL_ORDER)
    if prior_usage is not None:
        df = df.unionByName(
            prior_usage.withColumnRenamed("daily_usage_kwh", "energy_kwh"),
            allowMissingColumns=True,
        )
    running_usage = ordering.with_columns(
        df, {"daily_usage_kwh": RunningSum(F.col("energy_kwh"))}, ["local_date"]
    )
    return running_usage.where(F.isnotnull("id"))


def rate_usage(
    usage: DataFrame, settings: DataFrame, default: Quota = Quota()
) -> DataFrame:
    """Add the remaining quota, percentage used, and alert level and message based on ``daily_usage_kwh``.

    Any setting that is missing, null or not positive falls back to ``default``.
    """
    quota = {
        name: F.when(F.col(name) > 0, F.col(name)).otherwise(float(value))
        for name, value in asdict(default).items()
    }
    used = F.col("daily_usage_kwh")
    limit = quota["daily_limit_kwh"]
    usage_ratio = F.col("_share")
    level = F.col("alert_level")
    with_status = (
        usage.join(settings.select("user_id", *quota), "user_id", "left")
        .withColumn("_share", F.round(used / limit, 9))
        .withColumns(
            {
                "daily_remaining_kwh": limit - used,
                "daily_percentage": 100 * used / limit,
                "alert_level": F.when(usage_ratio >= 1, "exceeded")
                .when(usage_ratio >= quota["critical_threshold"], "critical")
                .when(usage_ratio >= quota["warning_threshold"], "warning")
                .otherwise("normal"),
            }
        )
    )
    percent = F.floor(F.round("daily_percentage", 7)).cast("string")
    message = F.concat(
        F.lit("Daily energy quota "), level, F.lit(": "), percent, F.lit("% used")
    )
    with_message = with_status.withColumn(
        "alert_message", F.when(level == "normal", "").otherwise(message)
    )
    return with_message.drop("_share", *quota)


def get_first_alerts(
    quota_status: DataFrame, time_column: str = "ts", extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest sample by ``time_column`` for each user, day and non-normal alert level."""
    sample = F.struct(
        "id",
        "device_id",
        F.col(time_column).alias("alerted_at"),
        "daily_usage_kwh",
        *extra_columns
    )
    # Group by a struct: a plain user_id key would reuse the quota join's partitioning, preventing skew splitting.
    alert_key = F.struct(*USER_DAY_KEY, "alert_level").alias("alert")
    return (
        quota_status.where(F.col("alert_level") != "normal")
        .groupBy(alert_key)
        .agg(
            F.min_by(sample, F.struct(time_column, "id")).alias("first"),
            F.count("*").alias("samples_at_level"),
        )
        .select("alert.*", "first.*", "samples_at_level")
    )
