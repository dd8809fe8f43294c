"""Find near-duplicate embeddings with an exact range join in the metric space of unit vectors.

Each vector is assigned to the cell of its nearest pivot, its home cell. It is also replicated to every
cell that could contain a neighbor, based on the triangle inequality and that cell's measured extent. Cells
are joined independently, large ones block by block, and emit neighbor counts and spanning edges instead
of all pairs. Well-clustered data needs less replication; the result is the same either way.

Vectors within half the radius of a pivot form its core, a separate cell. They are all neighbors of
each other, so a group of near-duplicates of any size is counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattledger.functions.columns import fill_null
from wattledger.llm.arrays import RaggedArray
from wattledger.llm.components import (
    union_find_roots,
    merge_components,
    with_component_ids,
)
from wattledger.llm.frames import materialize_compact, assign_block_pairs
from wattledger.llm.pivots import Extents, Pivots, fit_best_pivots
from wattledger.session import materialize, get_shuffle_partitions

_ROWS_PER_BATCH = 256
# Sample size for pivot selection: vectors per allowed pivot, and a cap on the total number of elements.
_SAMPLES_PER_PIVOT = 8
_MAX_SAMPLED_VALUES = 1 << 22
# Smaller cells are not worth the overhead of a Python UDF call.
_MIN_MEAN_CELL_SIZE = 64
_EXTENTS_SCHEMA = "pivot long, radii array<double>, margins binary"


def group_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    block_rows: int = 8192,
    max_pivots: int = 2048,
) -> DataFrame:
    """Group rows (``vec_id``, ``embedding``) by similarity, returning ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their double-precision cosine similarity is at least ``min_cosine``. The component
    id is the smallest id in the connected component, and ``kept`` marks the rows with that id.
    ``block_rows`` and ``max_pivots`` bound task memory and do not affect the result. Neither does the
    sample used to fit the pivots: eight vectors per allowed pivot, capped at about 32 MB.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of
    different dimensions are never linked. Duplicate rows count as links of each other. A null id is kept
    only if its group has no other id. High-dimensional vectors are compared in full and take 8 bytes per
    element in their block. Extra columns are ignored, and an empty input gives an empty result.
    """
    if not -1 <= min_cosine <= 1 or min(block_rows, max_pivots) < 1:
        raise ValueError(
            "the cosine must lie between -1 and 1, and the bounds be positive"
        )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(
        "vec_id", F.when(is_valid, F.col("embedding")).alias("embedding")
    )
    by_embedding = rows.dropna(subset="embedding").groupBy("embedding")
    nodes = by_embedding.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    edges = materialize_compact(
        _join_cells(
            nodes.select("node", "copies", "embedding"),
            min_cosine,
            block_rows,
            max_pivots,
        )
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    # Use a 128-bit hash as the join key so the final joins do not shuffle the embeddings.
    digest = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    singletons = nodes.withColumns({"digest": digest, "root": F.col("node")}).drop(
        "embedding"
    )
    labels = with_component_ids(merge_components(singletons, edges))
    labeled = rows.withColumn("digest", digest).join(
        labels.join(degrees, "node", "left"), "digest", "left"
    )
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return labeled.select(
        "vec_id",
        (fill_null("links", 0) + fill_null("copies", 1) - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _join_cells(
    nodes: DataFrame, min_cosine: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Run the range join per cell, returning ``node``, a partial ``links`` count and an ``other`` node in its component."""
    pivots = _choose_pivots(
        nodes, math.sqrt(2 - 2 * min_cosine), block_rows, max_pivots
    )
    schema = StructType(
        [*nodes.schema, *StructType.fromDDL("home int, cells array<int>")]
    )
    assigned = materialize(
        nodes.mapInArrow(
            partial(_place, pivots, _compute_extents(nodes, pivots)), schema
        )
    )
    cell = F.col("cell")
    is_home = F.col("cell") == F.col("home")
    replicated = assigned.withColumn("cell", F.explode("cells"))
    is_core = cell >= len(pivots)
    cell_stats = replicated.groupBy(cell).agg(
        F.ceil(F.count_if(is_home) / block_rows).alias("host_blocks"),
        F.ceil(F.count_if(~is_home) / block_rows).alias("guest_blocks"),
        F.sum(F.when(is_home, F.col("copies"))).alias("residents"),
        F.min(F.when(is_home, F.col("node"))).alias("other"),
    )
    # Safe to broadcast: there are at most two cells per pivot.
    with_stats = replicated.join(
        F.broadcast(materialize_compact(cell_stats.where("host_blocks > 0"))), "cell"
    )
    core_edges = with_stats.where(is_core & is_home).selectExpr(
        "node", "other", "residents - copies AS links"
    )

    candidates = with_stats.where(~is_core | (F.col("guest_blocks") > 0))
    paired = assign_block_pairs(
        candidates,
        "node",
        is_home,
        F.col("host_blocks"),
        F.col("guest_blocks"),
        ~is_core,
    )
    join_input = paired.select(
        cell,
        "low",
        "high",
        "block",
        F.size("embedding").alias("length"),
        *nodes.columns,
    )
    # The cost is quadratic in block size, so AQE must not coalesce these partitions by byte size.
    num_partitions = max(
        get_shuffle_partitions(join_input.sparkSession),
        4 * join_input.sparkSession.sparkContext.defaultParallelism,
    )
    block_pairs = join_input.repartition(num_partitions, "cell", "low", "high").groupBy(
        "cell", "low", "high", "length"
    )
    return core_edges.union(
        block_pairs.applyInArrow(
            lambda blocks: _join_blocks(blocks, min_cosine),
            "node long, other long, links long",
        )
    )


def _choose_pivots(
    nodes: DataFrame, radius: float, block_rows: int, max_pivots: int
) -> Pivots:
    """Fit pivots to a bounded sample of the vectors with the most common dimension."""
    dim_counts = nodes.groupBy(F.size("embedding").alias("width")).count()
    num_vectors, dim = dim_counts.agg(F.max(F.struct("count", "width"))).first()[0] or (
        0,
        0,
    )
    if not num_vectors:
        return Pivots(np.ones((1, 1)), radius)
    pivot_limit = min(
        max_pivots, num_vectors // min(block_rows, _MIN_MEAN_CELL_SIZE) + 1
    )
    vector_hash = F.xxhash64("embedding")
    sample_size = min(_SAMPLES_PER_PIVOT * pivot_limit, _MAX_SAMPLED_VALUES // dim + 1)
    oversampled = nodes.where(
        (F.size("embedding") == dim)
        & (F.pmod(vector_hash, F.lit(num_vectors)) < 2 * sample_size + 64)
    )
    sample = RaggedArray.from_arrow(
        oversampled.orderBy(vector_hash)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    return fit_best_pivots(
        _to_unit_matrix(sample), num_vectors, radius, block_rows, pivot_limit
    )


def _compute_extents(nodes: DataFrame, pivots: Pivots) -> Extents:
    """Compute cell extents over all vectors, pre-aggregating per partition and collecting one row per pivot."""

    def compute_partial_extents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_extents = Extents.empty(len(pivots))
        for _, unit_vectors in _iter_normalized_batches(batches):
            pivots.measure(unit_vectors, local_extents)
        if len(pivot_ids := np.flatnonzero(local_extents.radii.max(axis=1) >= 0)):
            margins = [row.tobytes() for row in local_extents.margins[pivot_ids]]
            yield pa.record_batch(
                {
                    "pivot": pivot_ids,
                    "radii": local_extents.radii[pivot_ids].tolist(),
                    "margins": margins,
                }
            )

    def merge_partial_extents(partials: pa.Table) -> pa.Table:
        margins = np.min(
            [
                np.frombuffer(buffer, np.float32)
                for buffer in partials["margins"].to_pylist()
            ],
            axis=0,
        )
        radii = np.max(partials["radii"].to_pylist(), axis=0)
        return pa.table(
            {
                "pivot": partials["pivot"][:1],
                "radii": [radii],
                "margins": [margins.tobytes()],
            }
        )

    embeddings = nodes.select("embedding").coalesce(
        2 * nodes.sparkSession.sparkContext.defaultParallelism
    )
    extents_df = (
        embeddings.mapInArrow(compute_partial_extents, _EXTENTS_SCHEMA)
        .groupBy("pivot")
        .applyInArrow(merge_partial_extents, _EXTENTS_SCHEMA)
    )
    extents = Extents.empty(len(pivots))
    for pivot, radii, margins in extents_df.collect():
        extents.widen(pivot, radii, np.frombuffer(margins, np.float32))
    return extents


def _place(
    pivots: Pivots, extents: Extents, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``home`` cell and the list of all ``cells`` it is assigned to."""
    for batch, unit_vectors in _iter_normalized_batches(batches):
        home, cell_mask = pivots.place(unit_vectors, extents)
        cells = RaggedArray.of_sizes(
            np.nonzero(cell_mask)[1], cell_mask.sum(axis=1)
        ).to_arrow(np.int32)
        yield batch.append_column("home", pa.array(home, pa.int32())).append_column(
            "cells", cells
        )


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for chunk in (
        batch[start : start + _ROWS_PER_BATCH]
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        yield chunk, _to_unit_matrix(RaggedArray.from_arrow(chunk["embedding"]))


def _to_unit_matrix(vectors: RaggedArray) -> np.ndarray:
    """Return the L2-normalized vectors as matrix rows, zero-padding the shorter ones."""
    max_dim = vectors.sizes.max()
    matrix = np.zeros((len(vectors), max_dim))
    matrix[np.arange(max_dim) < vectors.sizes[:, None]] = vectors.values
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _join_blocks(blocks: pa.Table, min_cosine: float) -> pa.Table:
    """Join two blocks, or self-join one, returning each linked node's link count and local component root."""
    unit_vectors = _to_unit_matrix(RaggedArray.from_arrow(blocks["embedding"]))
    nodes, copies, block_ids = (
        blocks[name].to_numpy() for name in ("node", "copies", "block")
    )
    low = blocks["low"][0].as_py()
    high = blocks["high"][0].as_py()
    left_rows = np.flatnonzero(block_ids == low)
    right_rows = np.flatnonzero(block_ids == high)
    right_vectors = unit_vectors[right_rows]
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start in range(0, len(left_rows), _ROWS_PER_BATCH):
        left_chunk = left_rows[start : start + _ROWS_PER_BATCH]
        right_offset = start if low == high else 0
        is_similar = (
            unit_vectors[left_chunk] @ right_vectors[right_offset:].T >= min_cosine
        )
        row, column = np.unravel_index(
            np.flatnonzero(np.triu(is_similar, 1) if low == high else is_similar),
            is_similar.shape,
        )
        left = left_chunk[row]
        right = right_rows[right_offset + column]
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = union_find_roots(roots, left, right)
    return pa.table(
        {"node": nodes, "other": nodes[roots], "links": link_counts}
    ).filter(link_counts > 0)
