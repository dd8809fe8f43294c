"""Stored forecast tables, seeded from the input tables and then maintained with upserts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import utc_date
from wattledger.operators.forecasts import (
    DEVICE_FORECAST_KEY,
    FLEET_FORECAST_KEY,
    OUTPUT_ORDER,
)
from wattledger.sources.layout import conform_to_schema
from wattledger.sources.schemas import FORECAST_COLUMNS, TABLES
from wattledger.sources.tables import table_exists, read_table
from wattledger.sources.versioned import VersionedTable

_SCHEMA_WITH_PROVENANCE = TABLES["device_forecast"] | {
    name: TABLES["forecast_outputs"][name] for name in OUTPUT_ORDER
}


def prepare_device_forecasts(forecasts: DataFrame) -> DataFrame:
    """Conform forecasts to the stored schema, with the source output's time and id if known, and add ``forecast_date``."""
    return conform_to_schema(forecasts, _SCHEMA_WITH_PROVENANCE).withColumn(
        "forecast_date", utc_date("timestamp_to")
    )


def device_forecast_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedTable:
    """Return the device forecast table, which is partitioned by date because it grows with the fleet."""
    table = VersionedTable(
        spark, f"{output_dir}/device_forecast", DEVICE_FORECAST_KEY, "forecast_date"
    )
    table.start_from(
        prepare_device_forecasts(read_table(spark, data_dir, "device_forecast"))
    )
    return table


def fleet_forecast_table(
    spark: SparkSession, data_dir: str, output_dir: str
) -> VersionedTable:
    """Return the fleet forecast table that the reports read from ``output_dir``."""
    table = VersionedTable(spark, f"{output_dir}/emission_forecast", FLEET_FORECAST_KEY)
    if table_exists(spark, data_dir, "emission_forecast"):
        table.start_from(read_table(spark, data_dir, "emission_forecast"))
    return table


def upsert_device_forecasts(
    forecasts: DataFrame, now: datetime, data_dir: str, output_dir: str
) -> None:
    """Upsert device forecasts with ``produced_at`` set to ``now``. Does nothing if the input is empty."""
    if not forecasts.isEmpty():
        table = device_forecast_table(forecasts.sparkSession, data_dir, output_dir)
        table.upsert(
            prepare_device_forecasts(forecasts.withColumn("produced_at", F.lit(now)))
        )


def upsert_fleet_forecasts(
    forecasts: DataFrame, data_dir: str, output_dir: str
) -> None:
    """Upsert fleet forecasts. Does nothing if the input is empty."""
    if not forecasts.isEmpty():
        fleet_forecast_table(forecasts.sparkSession, data_dir, output_dir).upsert(
            forecasts.select(*FORECAST_COLUMNS)
        )
