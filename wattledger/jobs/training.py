"""Train, save and load the anomaly detection and forecasting models."""

import logging
from collections.abc import Callable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models import isolation_forest
from wattledger.models.forecaster import (
    DEVICE_MODEL,
    FLEET_MODEL,
    IDENTITY_SCALE,
    Forecaster,
    fit_linear,
)
from wattledger.models.isolation_forest import (
    FEATURES,
    IsolationForest,
    fit_isolation_forest,
)
from wattledger.models.store import NoTrainingData, save_model
from wattledger.operators.cleaning import flag_anomalies
from wattledger.operators.forecasts import compute_holdout_metrics
from wattledger.operators.series import (
    MinMaxScale,
    build_device_series,
    build_device_training_pairs,
    build_fleet_training_pairs,
)
from wattledger.session import materialize, new_scratch_dir
from wattledger.settings import ForecastSettings
from wattledger.sources.tables import read_power, read_table

logger = logging.getLogger(__name__)


def train_detector(
    cleaned: DataFrame, model_dir: str, run_date: date, include_flagged: bool = False
) -> DataFrame:
    """Train and save a detector, excluding flagged anomalies by default, and return its tree nodes."""
    train_df = cleaned if include_flagged else cleaned.where(~F.col("is_anomaly"))
    return save_model(
        fit_isolation_forest(train_df), model_dir, isolation_forest.MODEL_NAME, run_date
    )


def retrain_on_inliers(
    cleaned: DataFrame, model_dir: str, run_date: date, num_rounds: int
) -> Iterator[DataFrame]:
    """Retrain on the previous round's inliers, yielding each round's predictions for all complete samples.

    The models are saved under a separate name, so no job loads them as the production detector.
    """
    complete_samples = isolation_forest.filter_complete_samples(cleaned)
    samples = complete_samples.select("id", *FEATURES, F.lit(True).alias("in_training"))
    for round_no in range(1, num_rounds + 1):
        nodes = fit_isolation_forest(samples.where("in_training"))
        saved_nodes = save_model(
            nodes, model_dir, "retrained_detector", run_date, f"-{round_no}"
        )
        scored = materialize(
            flag_anomalies(samples, IsolationForest.from_nodes(saved_nodes))
        )
        is_anomaly = F.col("is_anomaly")
        yield scored.select(
            F.lit(round_no).alias("round_no"),
            "id",
            "in_training",
            "anomaly_score",
            is_anomaly.alias("flagged"),
        )
        samples = scored.select("id", *FEATURES, (~is_anomaly).alias("in_training"))


def train_fleet_forecaster(
    samples: DataFrame,
    model_dir: str,
    run_date: date,
    settings: ForecastSettings,
    fit: Callable[[DataFrame, MinMaxScale, ForecastSettings], Forecaster] = fit_linear,
) -> DataFrame:
    """Train and save the fleet forecaster, and return its holdout predictions."""
    pairs, scale = build_fleet_training_pairs(samples, settings)
    model = fit(pairs, scale, settings)
    model.save(samples.sparkSession, model_dir, FLEET_MODEL, run_date)
    return model.validate(pairs)


def train_device_forecaster(
    samples: DataFrame, model_dir: str, run_date: date, settings: ForecastSettings
) -> DataFrame:
    """Train and save one forecaster shared by all devices, and return its holdout predictions.

    The model uses unscaled watts, since per-device min-max scaling would leak holdout values into training.
    """
    pairs = build_device_training_pairs(
        materialize(build_device_series(samples, settings.step_minutes)), settings
    )
    try:
        model = fit_linear(pairs, IDENTITY_SCALE, settings)
    except NoTrainingData as exc:
        model = _fallback_forecaster(exc, settings)
    model.save(samples.sparkSession, model_dir, DEVICE_MODEL, run_date)
    return model.validate(pairs, ["device_id"])


def report_forecast_metrics(
    predictions: DataFrame, model_dir: str, name: str, run_date: date
) -> dict[str, float]:
    """Compute a forecaster's holdout metrics, log them, and save them alongside the model."""
    metrics = (
        save_model(
            compute_holdout_metrics(predictions), model_dir, f"{name}_scores", run_date
        )
        .first()
        .asDict()
    )
    logger.info("held-out scores of the %s: %s", name, metrics)
    return metrics


def load_or_train_detector(
    spark: SparkSession, data_dir: str, model_dir: str | None, run_date: date
) -> IsolationForest | None:
    """Load the latest detector in ``model_dir``, if any. If ``model_dir`` is None, train one first."""
    if model_dir is None:
        model_dir = new_scratch_dir(spark, "models")
        try:
            train_detector(
                read_table(spark, data_dir, "telemetry_clean"), model_dir, run_date
            )
        except NoTrainingData as exc:
            logger.warning("going on without a detector: %s", exc)
    return IsolationForest.load(spark, model_dir)


def load_or_train_forecaster(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    name: str,
    run_date: date,
    settings: ForecastSettings,
) -> Forecaster:
    """Load the latest forecaster called ``name`` in ``model_dir``. If ``model_dir`` is None, train one first."""
    if model_dir is None:
        model_dir = new_scratch_dir(spark, "models")
        train_fn = {
            FLEET_MODEL: train_fleet_forecaster,
            DEVICE_MODEL: train_device_forecaster,
        }[name]
        try:
            train_fn(read_power(spark, data_dir), model_dir, run_date, settings)
        except NoTrainingData as exc:
            return _fallback_forecaster(exc, settings)
    return Forecaster.load(spark, model_dir, name, settings)


def _fallback_forecaster(
    error: NoTrainingData, settings: ForecastSettings
) -> Forecaster:
    logger.warning("forecasts will repeat the last value: %s", error)
    return Forecaster.repeating_last_value(settings)
