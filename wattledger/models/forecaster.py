"""Models that forecast the next value of a time series from a window of recent values."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, fields
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import weighted_sum
from wattledger.models import boosting, lstm
from wattledger.models.store import NoTrainingData, load_latest_model, save_model
from wattledger.operators.series import MinMaxScale, min_max_scale
from wattledger.settings import ForecastSettings

FLEET_MODEL = "fleet_forecaster"
DEVICE_MODEL = "device_forecaster"
IDENTITY_SCALE = MinMaxScale(0.0, 1.0)
LAST_VALUE = "last_value"
BOOSTED = "boosted_trees"

_TYPICAL_SLOPE = (
    0.1  # prior standard deviation of a linear weight, which sets the ridge penalty
)


@dataclass(frozen=True)
class Forecaster:
    """A trained ``linear`` or ``lstm`` model and its min-max scaling range.

    A linear model has one weight per input, followed by an intercept. The ``last_value`` family is
    an untrained linear baseline that predicts the last value of the window.
    """

    family: str
    weights: Sequence[float]
    min_w: float
    max_w: float
    window: int
    step_minutes: int

    def __post_init__(self) -> None:
        if not np.isfinite(
            np.array([*self.weights, self.min_w, self.max_w], float)
        ).all():
            raise ValueError("a forecaster's weights and range must be finite")

    @classmethod
    def repeating_last_value(cls, settings: ForecastSettings) -> "Forecaster":
        """Return the last-value baseline, used when there is too little history to train on."""
        weights = [0.0] * (settings.window - 1) + [1.0, 0.0]
        return cls(
            LAST_VALUE, weights, *IDENTITY_SCALE, settings.window, settings.step_minutes
        )

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, name: str, settings: ForecastSettings
    ) -> "Forecaster":
        """Load the latest saved version, whose window and step must match ``settings``."""
        model_df = load_latest_model(spark, model_dir, name)
        if model_df is None:
            raise FileNotFoundError(f"{model_dir} holds no {name}; train one first")
        values = model_df.first().asDict()
        if trees_dir := values.pop("trees", None):
            model = BoostedForecaster(
                **values, trees=PipelineModel.load(f"{model_dir}/{name}/{trees_dir}")
            )
        else:
            model = cls(**values)
        if (model.window, model.step_minutes) != (
            settings.window,
            settings.step_minutes,
        ):
            raise ValueError(
                f"the saved {name} reads {model.window} steps of {model.step_minutes} minutes, "
                f"not {settings.window} of {settings.step_minutes}"
            )
        return model

    def save(
        self,
        spark: SparkSession,
        model_dir: str,
        name: str,
        run_date: date,
        **extra_fields: str,
    ) -> None:
        values = {
            field.name: getattr(self, field.name) for field in fields(Forecaster)
        } | extra_fields
        save_model(
            spark.createDataFrame(pa.Table.from_pylist([values])),
            model_dir,
            name,
            run_date,
        )

    def version(self, settings: ForecastSettings) -> str:
        """Return the forecasts' ``model_version``, with a suffix that distinguishes the baseline from trained models."""
        return (
            f"{settings.model_version}+{LAST_VALUE}"
            if self.family == LAST_VALUE
            else settings.model_version
        )

    def predict(self) -> Column:
        """Predict the next value from the ``inputs`` array, both in watts; null if ``inputs`` is null."""
        return self._recurrent() if self.family == "lstm" else self._linear()

    def with_predictions(self, windows: DataFrame) -> DataFrame:
        """Add ``predicted_power_w``, computed from the ``inputs`` array; null if ``inputs`` is null."""
        return windows.withColumn("predicted_power_w", self.predict())

    def validate(self, pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Predict on the validation split and return the actual, last and predicted values in watts."""
        scale = MinMaxScale(self.min_w, self.max_w)
        validation_df = pairs.where(F.col("split_name") == "validation")
        if scale != IDENTITY_SCALE:
            validation_df = validation_df.withColumn(
                "inputs", F.transform("inputs", scale.to_watts)
            )
        return self.with_predictions(validation_df).select(
            *keys,
            "target_minute",
            scale.to_watts(F.col("target")).alias("actual_power_w"),
            F.element_at("inputs", -1).alias("last_power_w"),
            "predicted_power_w",
        )

    def _linear(self) -> Column:
        # Scaling the inputs and unscaling the result only shifts the intercept.
        *slopes, intercept = self.weights
        offset = self.min_w * (1 - sum(slopes)) + intercept * (self.max_w - self.min_w)
        return weighted_sum("inputs", slopes) + offset

    def _recurrent(self) -> Column:
        weights = np.array(self.weights, np.float32)

        @F.pandas_udf("double")
        def predict_next_value(windows: pd.Series) -> pd.Series:
            non_null = windows.dropna()
            inputs = np.array(non_null.tolist(), np.float32).reshape(-1, self.window)
            predicted = pd.Series(
                lstm.LstmNetwork(weights).predict(inputs), non_null.index, dtype=float
            )
            return predicted.reindex(windows.index)

        min_watts = F.lit(self.min_w)
        max_watts = F.lit(self.max_w)
        scaled_inputs = F.transform(
            "inputs", lambda watts: min_max_scale(watts, min_watts, max_watts)
        )
        return MinMaxScale(self.min_w, self.max_w).to_watts(
            predict_next_value(scaled_inputs)
        )


@dataclass(frozen=True)
class BoostedForecaster(Forecaster):
    """The last-value baseline plus a correction from ``trees``. Scores DataFrames only, with no Column expression."""

    trees: PipelineModel

    def save(
        self,
        spark: SparkSession,
        model_dir: str,
        name: str,
        run_date: date,
        **extra_fields: str,
    ) -> None:
        """Write the trees to a new directory, then commit it by saving the model row that references it."""
        trees_dir = f"trees-{uuid.uuid4().hex}"
        self.trees.save(f"{model_dir}/{name}/{trees_dir}")
        super().save(spark, model_dir, name, run_date, trees=trees_dir, **extra_fields)

    def predict(self) -> Column:
        raise TypeError("boosted trees predict only through with_predictions")

    def with_predictions(self, windows: DataFrame) -> DataFrame:
        predicted = F.element_at("inputs", -1) + F.col(boosting.PREDICTED_CHANGE_COL)
        return self.trees.transform(windows).select(
            *windows.columns, predicted.alias("predicted_power_w")
        )


def fit_linear(
    pairs: DataFrame, scale: MinMaxScale, settings: ForecastSettings
) -> Forecaster:
    """Fit an autoregressive model by least squares in a single pass over the training pairs.

    The label and the earlier inputs are expressed as differences from the last value. The ridge penalty,
    which only matters on small training sets, therefore shrinks the model towards the last-value baseline.
    """
    products = _compute_normal_equations(_select_training_split(pairs), settings.window)
    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    count = gram[-1, -1]
    squared_changes = products[-1, -1]
    _require_training_pairs(count, settings)
    penalty = np.diag(
        [squared_changes / count / _TYPICAL_SLOPE**2] * settings.window + [0.0]
    )
    *lag_weights, level_weight, intercept = np.linalg.lstsq(gram + penalty, moments)[
        0
    ].tolist()
    weights = [*lag_weights, 1 + level_weight - sum(lag_weights), intercept]
    return Forecaster("linear", weights, *scale, settings.window, settings.step_minutes)


def fit_lstm_forecaster(
    pairs: DataFrame,
    scale: MinMaxScale,
    settings: ForecastSettings,
    options: lstm.LstmTrainingOptions = lstm.LstmTrainingOptions(),
) -> tuple[Forecaster, list[lstm.EpochLoss]]:
    """Train an LSTM on scaled pairs and return the model with its per-epoch losses."""
    count = _select_training_split(pairs).count()
    _require_training_pairs(count, settings)
    weights, history = lstm.train(pairs, count, options)
    return (
        Forecaster(
            "lstm", weights.tolist(), *scale, settings.window, settings.step_minutes
        ),
        history,
    )


def fit_boosted(
    pairs: DataFrame,
    scale: MinMaxScale,
    settings: ForecastSettings,
    options: boosting.BoostingOptions = boosting.BoostingOptions(),
) -> BoostedForecaster:
    """Fit gradient-boosted trees on the training split, using its most recent pairs for early stopping.

    The validation split is never used, so it does not leak into the model and bias the validation score.
    """
    train_df = pairs.where(F.col("split_name") == "train")
    target_time = F.unix_seconds("target_minute")
    count, min_time, max_time = train_df.agg(
        F.count("*"), F.min(target_time), F.max(target_time)
    ).first()
    _require_training_pairs(count, settings)
    examples = train_df.select(
        F.transform("inputs", scale.to_watts).alias("inputs"),
        scale.to_watts(F.col("target")).alias("target"),
        (
            target_time > max_time - options.validation_share * (max_time - min_time)
        ).alias("is_validation"),
    )
    baseline_weights = Forecaster.repeating_last_value(settings).weights
    trees = boosting.fit_boosted_trees(examples, settings.window, options)
    return BoostedForecaster(
        BOOSTED, baseline_weights, *scale, settings.window, settings.step_minutes, trees
    )


def _select_training_split(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("split_name") == "train").select("inputs", "target")


def _require_training_pairs(count: float, settings: ForecastSettings) -> None:
    if not count:
        raise NoTrainingData(
            f"no training pair can be formed: a series needs at least {settings.window + 3} steps"
        )


def _compute_normal_equations(pairs: DataFrame, window: int) -> np.ndarray:
    """Return the normal equations as the Gram matrix of (lag differences, last value, 1, change)."""
    size = window + 2

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for inputs, targets in map(lstm.pair_arrays, batches):
            last = inputs[:, -1]
            terms = np.column_stack(
                [
                    inputs[:, :-1] - last[:, None],
                    last,
                    np.ones_like(last),
                    targets - last,
                ]
            )
            gram += terms.T @ terms
        yield pa.record_batch({"cell": np.arange(size * size), "product": gram.ravel()})

    partial_sums = pairs.mapInArrow(compute_partial_gram, "cell bigint, product double")
    totals = (
        partial_sums.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    return np.bincount(totals["cell"], totals["product"], size * size).reshape(
        size, size
    )
