"""Power anomaly detection: model training, scoring and reporting."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.times import to_instant
from wattledger.jobs.training import (
    load_or_train_detector,
    retrain_on_inliers,
    train_detector,
)
from wattledger.operators.cleaning import fill_missing_values, flag_anomalies
from wattledger.operators.fleet import daily_anomalies
from wattledger.operators.requests import coerce_sample_fields
from wattledger.plans import example
from wattledger.session import new_scratch_dir, repartition_if_small
from wattledger.sources.schemas import SAMPLE_FIELDS
from wattledger.sources.tables import read_table, read_timestamped_samples
from wattledger.sources.versioned import VersionedTable

_VERDICT = ("anomaly_score", "is_anomaly", "anomaly_reason")


def anomaly_train_job(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    include_flagged: bool = False,
) -> DataFrame:
    """Train the detector (on unflagged samples by default), save it by date, and return its nodes."""
    cleaned = read_table(spark, data_dir, "telemetry_clean")
    model_dir = model_dir or new_scratch_dir(spark, "models")
    return train_detector(cleaned, model_dir, to_instant(now).date(), include_flagged)


def clean_and_flag_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
) -> DataFrame:
    """Coerce and impute every posted sample, flag anomalies, and write the cleaned table.

    Uses the latest detector in ``model_dir`` and flags nothing if there is none. Without a
    ``model_dir``, a detector is trained on the cleaned samples first.
    """
    detector = load_or_train_detector(
        spark, data_dir, model_dir, to_instant(now).date()
    )
    samples = fill_missing_values(
        coerce_sample_fields(
            repartition_if_small(read_table(spark, data_dir, "ingest_requests"))
        )
    )
    table = VersionedTable(
        spark, f"{output_dir or new_scratch_dir(spark, 'cleaning')}/cleaned_posts"
    )
    table.replace(
        flag_anomalies(samples.select("request_id", *SAMPLE_FIELDS), detector)
    )
    is_scored = F.isnotnull("anomaly_score").alias("scored")
    return table.read().select("request_id", "gpu_model", is_scored, *_VERDICT)


def anomaly_retraining_rounds(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    now: datetime | str = example.NOW,
    generations: int = 3,
) -> DataFrame:
    """Iteratively retrain the detector on its own inliers to show how its normal range shrinks."""
    cleaned = repartition_if_small(read_table(spark, data_dir, "telemetry_clean"))
    model_dir = model_dir or new_scratch_dir(spark, "models")
    generation_results = retrain_on_inliers(
        cleaned, model_dir, to_instant(now).date(), generations
    )
    return reduce(DataFrame.unionByName, generation_results)


def anomaly_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise stored anomaly flags per device and day: counts, episodes and energy."""
    return daily_anomalies(read_timestamped_samples(spark, data_dir, "telemetry_clean"))
