"""Hard negative mining for contrastive training: find rows of another label that score close to a positive.

Vectors are quantized to integers, so scores and ties are exact. Rows and anchors are each hash-partitioned
into blocks by id, regardless of label. Each row block is sorted along every dimension and searched for each
anchor block with the threshold algorithm, emitting only its local top k per score range. The search runs
twice: first for the anchors' positives, then for the negatives in the score range derived from each
positive.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.llm.arrays import RaggedArray
from wattledger.llm.threshold_search import TopKInRange, SortedLists
from wattledger.session import materialize

# Inner products of vectors with a squared norm below this limit cannot overflow 64 bits.
_MAX_SQUARED_NORM = 2.0**62
_MAX_TASKS = 100_000
_MATCH_COLUMNS = ["anchor_id", "positive_id", "positive_score", "id", "score"]


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. ``positives`` is the limit per anchor and ``negatives`` the limit per positive.

    A negative must score between ``low_percent`` and ``high_percent`` of its positive's score: lower is too
    easy, and higher is probably mislabelled. Vector components are multiplied by ``scale`` and floored.
    Each task holds about ``block_rows`` rows and ``block_anchors`` anchors; neither affects the result.
    """

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: int = 256
    block_rows: int = 16_384
    block_anchors: int = 2048

    def __post_init__(self) -> None:
        sizes = (
            self.positives,
            self.negatives,
            self.scale,
            self.block_rows,
            self.block_anchors,
        )
        if min(sizes) < 1 or not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError(
                "sizes must be positive, and the window two percentages in order"
            )


def mine_hard_negatives(
    vectors_df: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine triplets from all rows (``vec_id``, ``embedding``, ``label``) for those matching ``is_anchor``.

    An anchor's positives are the top-scoring other rows with the same label. For each positive, the
    top-scoring rows with a different label in its score range are returned as ``anchor_id``, ``positive_id``,
    ``rank`` (1-based), ``negative_id``, ``positive_score`` and ``negative_score``. Ties are broken by the
    smaller id. A positive that scores below zero has an empty score range.

    A row is dropped if its id, label or vector is null, if any component is null or not finite, or if
    the scaled vector's norm is at least 2^31. Vectors with fewer dimensions, including empty ones, are
    zero-padded, and a very high-dimensional vector uses memory only for dimensions that an anchor also has.
    Rows are deduplicated by id, keeping the one with the smallest label and vector. Extra columns are
    ignored, and empty input produces empty output.
    """
    quantized_df = materialize(_quantize_vectors(vectors_df, is_anchor, config.scale))
    num_rows, num_anchors = quantized_df.agg(
        F.count("*"), F.count_if("is_anchor")
    ).first()
    num_anchor_blocks = ceil(num_anchors / config.block_anchors) or 1
    parallelism = quantized_df.sparkSession.sparkContext.defaultParallelism
    num_row_blocks = max(
        ceil(num_rows / config.block_rows), ceil(parallelism / num_anchor_blocks)
    )
    grid = _BlockGrid(quantized_df.drop("is_anchor"), num_row_blocks, num_anchor_blocks)

    anchors_df = quantized_df.where("is_anchor").drop("is_anchor")
    positives_df = grid.best(
        anchors_df, lambda block: _find_positives(block, config), config.positives
    )
    positives_agg = F.collect_list(F.struct("id", "score")).alias("positives")
    anchors_df = anchors_df.join(
        positives_df.groupBy("anchor_id")
        .agg(positives_agg)
        .withColumnRenamed("anchor_id", "id"),
        "id",
    )
    return grid.best(
        anchors_df, lambda block: _find_negatives(block, config), config.negatives
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(
    vectors_df: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Quantize valid vectors and deduplicate by ``id``. Null or NaN components fail the squared norm check."""
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    squared_norm = F.aggregate(
        scaled, F.lit(0.0), lambda acc, component: acc + component * component
    )
    valid_df = vectors_df.where(
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & (squared_norm < _MAX_SQUARED_NORM)
    )
    vector = F.transform(scaled, lambda component: F.floor(component)).alias("vector")
    row = F.struct("label", vector, fill_null(is_anchor, False).alias("is_anchor"))
    return (
        valid_df.groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(row).alias("row"))
        .select("id", "row.*")
    )


class _Block:
    """One grid cell's rows and anchors as NumPy arrays. Vectors are truncated to the widest anchor."""

    def __init__(self, table: pa.Table) -> None:
        ids = table["id"].to_numpy()
        is_anchor = table["is_anchor"].to_numpy()
        labels = table["label"].combine_chunks().dictionary_encode().indices.to_numpy()
        vectors = RaggedArray.from_arrow(table["vector"])
        num_dims = vectors.sizes[is_anchor].max(initial=1)
        value_indices = RaggedArray.of_ranges(
            vectors.offsets[:-1], np.minimum(vectors.sizes, num_dims)
        )
        matrix = np.zeros((len(table), num_dims), np.int64)
        matrix[np.arange(num_dims) < value_indices.sizes[:, None]] = vectors.values[
            value_indices.values
        ]
        self.ids = ids[~is_anchor]
        self.labels = labels[~is_anchor]
        self.vectors = matrix[~is_anchor]
        self.anchors = list(zip(ids[is_anchor], labels[is_anchor], matrix[is_anchor]))
        self.anchor_rows = table.filter(is_anchor)


# (anchor id, positive id, positive score, top-k results for that anchor and positive)
_Match = tuple[int, int, int, TopKInRange]


@dataclass(frozen=True)
class _BlockGrid:
    """The cross product of row blocks and anchor blocks."""

    rows: DataFrame
    row_blocks: int
    anchor_blocks: int

    def best(
        self,
        anchors_df: DataFrame,
        search_fn: Callable[[_Block], Iterator[_Match]],
        k: int,
    ) -> DataFrame:
        """Return the top ``k`` rows per (``anchor_id``, ``positive_id``) across all blocks, with their ``rank``."""

        def search_cell(table: pa.Table) -> pa.Table:
            matches = [
                np.broadcast_arrays(*keys, top_k.ids, top_k.scores)
                for *keys, top_k in search_fn(_Block(table))
            ]
            return pa.table(
                list(
                    np.hstack([np.empty((len(_MATCH_COLUMNS), 0), np.int64), *matches])
                ),
                _MATCH_COLUMNS,
            )

        def block_id(num_blocks: int) -> Column:
            return F.pmod(F.xxhash64("id"), F.lit(num_blocks))

        num_cells = self.row_blocks * self.anchor_blocks
        first_cell = block_id(self.anchor_blocks) * self.row_blocks
        row_cells = F.sequence(
            block_id(self.row_blocks),
            F.lit(num_cells - 1).cast("long"),
            F.lit(self.row_blocks).cast("long"),
        )
        anchor_cells = F.sequence(first_cell, first_cell + self.row_blocks - 1)
        cells_df = self.rows.withColumns(
            {"is_anchor": F.lit(False), "cell": F.explode(row_cells)}
        ).unionByName(
            anchors_df.withColumns(
                {"is_anchor": F.lit(True), "cell": F.explode(anchor_cells)}
            ),
            allowMissingColumns=True,
        )
        # Cells have equal cost, so assign them round-robin. Hashing would give some tasks several and others none.
        num_tasks = min(num_cells, _MAX_TASKS)
        partitioned_df = cells_df.withColumn(
            "task", (F.col("cell") % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "positive_id").orderBy(
                F.desc("score"), "id"
            )
        )
        local_top_k_df = partitioned_df.groupBy("task", "cell").applyInArrow(
            search_cell, ", ".join(f"{name} long" for name in _MATCH_COLUMNS)
        )
        return local_top_k_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _find_positives(block: _Block, config: MiningConfig) -> Iterator[_Match]:
    index_by_label = {}
    for anchor_id, label, vector in block.anchors:
        if label not in index_by_label:
            index_by_label[label] = SortedLists(
                block.ids[block.labels == label], block.vectors[block.labels == label]
            )
        top_k = TopKInRange(config.positives)
        index_by_label[label].search(
            vector, [top_k], excluded=index_by_label[label].ids == anchor_id
        )
        yield anchor_id, anchor_id, 0, top_k


def _find_negatives(block: _Block, config: MiningConfig) -> Iterator[_Match]:
    def make_top_k(score: int) -> TopKInRange:
        return TopKInRange(
            config.negatives,
            -(-config.low_percent * score // 100),
            config.high_percent * score // 100,
        )

    index = SortedLists(block.ids, block.vectors)
    for (anchor_id, label, vector), positives in zip(
        block.anchors, block.anchor_rows["positives"].to_pylist()
    ):
        top_k_per_positive = [make_top_k(positive["score"]) for positive in positives]
        index.search(vector, top_k_per_positive, excluded=block.labels == label)
        for positive, top_k in zip(positives, top_k_per_positive):
            yield anchor_id, positive["id"], positive["score"], top_k
