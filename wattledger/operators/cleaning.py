"""Cleaning transformations applied between the raw and cleaned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.models.isolation_forest import IsolationForest
from wattledger.sources.schemas import MEASUREMENTS

# String values stored in the cleaned tables.
GENERIC_GPU = "Generic GPU"
ANOMALY_REASON = "AI model detected an unusual power consumption pattern."
SCORING_FAILED_REASON = "AI prediction failed."

ANOMALY_THRESHOLD = 0.5


def fill_missing_values(samples: DataFrame) -> DataFrame:
    """Replace unknown GPU models with a generic name and fill null measurements with 0."""
    gpu_model = F.when(F.lower("gpu_model") == "unknown", GENERIC_GPU).otherwise(
        F.col("gpu_model")
    )
    return samples.withColumns(
        {"gpu_model": gpu_model, **{name: fill_null(name) for name in MEASUREMENTS}}
    )


def flag_anomalies(samples: DataFrame, detector: IsolationForest | None) -> DataFrame:
    """Add ``anomaly_score``, ``is_anomaly`` and ``anomaly_reason``.

    Without a detector, nothing is flagged. Samples that the detector cannot score are not flagged
    either, and get ``SCORING_FAILED_REASON`` as their reason.
    """
    if detector is None:
        return samples.withColumns(
            {
                "anomaly_score": F.lit(None).cast("double"),
                "is_anomaly": F.lit(False),
                "anomaly_reason": F.lit(None).cast("string"),
            }
        )
    is_anomaly = F.col("anomaly_score") > ANOMALY_THRESHOLD
    return samples.withColumn("anomaly_score", detector.score()).withColumns(
        {
            "is_anomaly": fill_null(is_anomaly, False),
            "anomaly_reason": F.when(is_anomaly, ANOMALY_REASON).when(
                is_anomaly.isNull(), SCORING_FAILED_REASON
            ),
        }
    )
