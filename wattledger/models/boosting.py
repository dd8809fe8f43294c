"""Gradient-boosted trees that predict the change from a series' last value.

Trees cannot form linear combinations of their inputs, so they use features derived from the window:
the last value, and its differences from trailing means of increasing length and from the minimum and
maximum. Feature engineering is the first stage of the Spark ML pipeline, so it is persisted with the trees.
"""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.session import materialize

PREDICTED_CHANGE_COL = "predicted_change"


@dataclass(frozen=True)
class BoostingOptions:
    """Hyperparameters. Boosting stops at ``max_trees``, or when the error on the latest ``validation_share`` plateaus."""

    max_trees: int = 40
    max_depth: int = 3
    learning_rate: float = 0.2
    least_leaf_pairs: int = 50
    validation_share: float = 0.2
    tolerance: float = 1e-4
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.validation_share < 1:
            raise ValueError(
                f"validation_share must lie between 0 and 1, got {self.validation_share}"
            )


def fit_boosted_trees(
    pairs: DataFrame, window: int, options: BoostingOptions = BoostingOptions()
) -> PipelineModel:
    """Fit trees on ``inputs`` and ``target`` in watts, using the ``is_validation`` rows for early stopping."""
    feature_exprs = _build_feature_exprs(window)
    select_list = ", ".join(
        f"coalesce({expr}, 0D) AS {name}" for name, expr in feature_exprs.items()
    )
    feature_pipeline = Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
            VectorAssembler(inputCols=list(feature_exprs), outputCol="contrasts"),
        ]
    ).fit(pairs)
    change = F.col("target") - F.col("last_watts")
    examples = materialize(
        feature_pipeline.transform(pairs).select(
            "contrasts", change.alias("change"), "is_validation"
        )
    )
    regressor = GBTRegressor(
        featuresCol="contrasts",
        labelCol="change",
        predictionCol=PREDICTED_CHANGE_COL,
        maxIter=options.max_trees,
        maxDepth=options.max_depth,
        stepSize=options.learning_rate,
        minInstancesPerNode=options.least_leaf_pairs,
        validationTol=options.tolerance,
        seed=options.seed,
    )
    if not examples.where("is_validation").isEmpty():
        regressor.setValidationIndicatorCol("is_validation")
    return PipelineModel([*feature_pipeline.stages, regressor.fit(examples)])


def _build_feature_exprs(window: int) -> dict[str, str]:
    """Map each feature name to a Spark SQL expression over the ``inputs`` array."""
    values = [f"inputs[{index}]" for index in range(window)]
    last = values[-1]
    lengths = sorted(
        {min(2**exponent, window) for exponent in range(1, window.bit_length() + 1)}
    )
    return {
        "last_watts": last,
        "below_greatest": f"array_max(inputs) - {last}",
        "above_least": f"{last} - array_min(inputs)",
        **{
            f"below_mean_of_{length}": f"({' + '.join(values[-length:])}) / {length} - {last}"
            for length in lengths
        },
    }
