"""Model persistence as small tables under ``<model_dir>/<name>/<YYYYMMDD>``. Older versions are retained."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wattledger.sources.files import Folder
from wattledger.sources.versioned import VersionedTable


class NoTrainingData(ValueError):
    """Raised when the input contains no usable training data."""


def save_model(
    model_df: DataFrame, model_dir: str, name: str, run_date: date, suffix: str = ""
) -> DataFrame:
    """Save a model as the version for ``run_date`` and return the saved rows."""
    table = VersionedTable(
        model_df.sparkSession, f"{model_dir}/{name}/{run_date:%Y%m%d}{suffix}"
    )
    table.replace(model_df)
    return table.read()


def load_latest_model(
    spark: SparkSession, model_dir: str, name: str
) -> DataFrame | None:
    """Return the rows of the latest committed version, or None if there is none."""
    for version in Folder(spark, f"{model_dir}/{name}").names("[0-9]*"):
        table = VersionedTable(spark, f"{model_dir}/{name}/{version}")
        if table.exists():
            return table.read()
    return None
