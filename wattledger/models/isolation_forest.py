"""Isolation forest anomaly detector (Liu, Ting and Zhou, 2008).

Spark subsamples the rows for each tree and builds the trees in parallel. The forest is a node table whose
size is bounded by the settings alone (51,100 rows by default), so it can be shipped to every scoring task.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.models.store import NoTrainingData, load_latest_model
from wattledger.operators.ordered import hash_fraction
from wattledger.sources.schemas import to_ddl

MODEL_NAME = "anomaly_detector"
FEATURES = ("gpu_power_watt", "cpu_power_watt", "memory_used_mb", "system_power_watt")

# The root is node 1. The children of node k are 2k (value <= threshold) and 2k + 1.
NODE_COLUMNS = {
    "tree_id": "int",
    "node_id": "int",
    "depth": "int",
    "sample_count": "int",
    "feature": "string",
    "threshold": "double",
}


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a missing value in any feature."""
    return samples.dropna(subset=FEATURES)


def fit_isolation_forest(
    samples: DataFrame, num_trees: int = 100, rows_per_tree: int = 256, seed: int = 42
) -> DataFrame:
    """Fit each tree on its own uniform subsample and return the forest's node table.

    Rows are sampled by a hash of their ``id``, so the result does not depend on row order or task
    retries. Each tree's candidates are oversampled by more than a factor of two, and those with the
    smallest hashes are used.
    """
    features_df = filter_complete_samples(samples).select("id", *FEATURES)
    count = features_df.count()
    if not count:
        raise NoTrainingData(
            "no sample has all four features, so no detector can be trained"
        )
    oversampled_df = sample_rows_per_tree(
        features_df, num_trees, (2 * rows_per_tree + 100) / count, seed
    )
    candidates = oversampled_df.withColumn(
        "draw", hash_fraction("id", F.lit(seed), "tree_id")
    )

    def fit_tree(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        subsample = pdf.sort_values(["draw", "id"]).head(rows_per_tree)
        nodes = _build_tree(
            subsample[list(FEATURES)].to_numpy(), np.random.default_rng([seed, *key])
        )
        return pd.DataFrame(
            [(*key, *node) for node in nodes], columns=list(NODE_COLUMNS)
        )

    num_partitions = min(
        num_trees, samples.sparkSession.sparkContext.defaultParallelism
    )
    by_tree = candidates.repartition(num_partitions, "tree_id").groupBy("tree_id")
    return by_tree.applyInPandas(fit_tree, to_ddl(NODE_COLUMNS))


def sample_rows_per_tree(
    df: DataFrame, num_trees: int, fraction: float, seed: int
) -> DataFrame:
    """Take an independent Bernoulli sample per tree, emitting each row once per ``tree_id`` that samples it.

    The first tree to sample a row is geometrically distributed, so one hash filters out rows that no tree samples.
    """
    tree_id = F.col("tree_id")
    first_tree = F.col("_first_tree")
    skipped_trees = (
        F.log(hash_fraction("id", F.lit(seed))) / math.log1p(-fraction)
        if fraction < 1
        else F.lit(0.0)
    )
    return (
        df.where(skipped_trees < num_trees)
        .withColumn("_first_tree", skipped_trees.cast("int"))
        .withColumn("tree_id", F.explode(F.sequence(first_tree, F.lit(num_trees - 1))))
        .where(
            (tree_id == first_tree)
            | (hash_fraction(tree_id, F.lit(seed), "id") <= fraction)
        )
        .drop("_first_tree")
    )


@dataclass(frozen=True, eq=False)
class IsolationForest:
    """A forest stored as arrays indexed by tree and node, for vectorized scoring.

    Traversal continues left past a leaf, so every row takes ``height`` steps and ends at a node that
    stores its leaf's path length, normalized by the average path length.
    """

    height: int
    feature: np.ndarray
    threshold: np.ndarray
    relative_length: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: DataFrame) -> "IsolationForest":
        nodes_pdf = nodes.toArrow().to_pandas()
        splits = nodes_pdf[nodes_pdf.feature.notna()]
        leaves = nodes_pdf[nodes_pdf.feature.isna()]
        height = int(nodes_pdf.depth.max())
        shape = (nodes_pdf.tree_id.max() + 1, 2 ** (height + 1))
        feature = np.zeros(shape, int)
        threshold = np.full(shape, np.inf)
        relative_length = np.ones(shape)
        feature[splits.tree_id, splits.node_id] = splits.feature.map(FEATURES.index)
        threshold[splits.tree_id, splits.node_id] = splits.threshold
        expected_length = _average_path_length(nodes_pdf.sample_count.max())
        if expected_length:
            path_lengths = leaves.depth + _average_path_length(leaves.sample_count)
            relative_length[
                leaves.tree_id, leaves.node_id * 2 ** (height - leaves.depth)
            ] = (path_lengths / expected_length)
        return cls(height, feature, threshold, relative_length)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str | None
    ) -> "IsolationForest | None":
        """Load the latest saved detector, or return None if there is none."""
        nodes = load_latest_model(spark, model_dir, MODEL_NAME) if model_dir else None
        return None if nodes is None else cls.from_nodes(nodes)

    def score(self) -> Column:
        """Return each row's anomaly score in [0, 1]; null unless all its features are finite."""

        @F.pandas_udf("double")
        def anomaly_score(*features: pd.Series) -> pd.Series:
            values = np.array(features, dtype=float)
            return pd.Series(self.score_values(values)).where(
                np.isfinite(values).all(axis=0)
            )

        return anomaly_score(*FEATURES)

    def score_values(self, values: np.ndarray) -> np.ndarray:
        """Return the anomaly scores for an array of shape (features, samples)."""
        count = values.shape[1]
        flat_values = values.ravel()
        sample_indices = np.arange(count)
        total_length = np.zeros(count)
        for feature_offset, threshold, length in zip(
            self.feature * count, self.threshold, self.relative_length
        ):
            node = np.ones(count, int)
            for _ in range(self.height):
                node = 2 * node + (
                    flat_values[feature_offset[node] + sample_indices] > threshold[node]
                )
            total_length += length[node]
        return 2 ** -(total_length / len(self.feature))


def _build_tree(rows: np.ndarray, rng: np.random.Generator) -> list[tuple]:
    max_depth = (len(rows) - 1).bit_length()
    nodes, stack = [], [(1, 0, rows)]
    while stack:
        node_id, depth, node_rows = stack.pop()
        mins = node_rows.min(axis=0)
        maxs = node_rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == max_depth or not len(splittable_features):
            nodes.append((node_id, depth, len(node_rows), None, None))
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        low, high = mins[feature], maxs[feature]
        threshold = min(rng.uniform(low, high), np.nextafter(high, low))
        left_mask = node_rows[:, feature] <= threshold
        nodes.append((node_id, depth, len(node_rows), FEATURES[feature], threshold))
        stack += [
            (2 * node_id, depth + 1, node_rows[left_mask]),
            (2 * node_id + 1, depth + 1, node_rows[~left_mask]),
        ]
    return nodes


def _average_path_length(row_count: np.ndarray) -> np.ndarray:
    """Return the expected depth at which one of ``row_count`` rows is isolated."""
    count = np.maximum(row_count, 3)
    estimate = 2 * (np.log(count - 1) + np.euler_gamma) - 2 * (count - 1) / count
    return np.where(row_count <= 2, row_count - 1, estimate)
