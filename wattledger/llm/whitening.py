"""PCA whitening: project embeddings onto their top principal components and scale each to unit variance.

The distinct vectors are materialized once, in blocks. Each pass multiplies every centred block X by a thin
matrix Q and then by its own transpose, summing X'XQ over the blocks. Only matrices of Q's size leave the
executors, so the collected data does not grow with the row count or with the square of the dimension.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName, to_column
from wattledger.llm.arrays import RaggedArray, slices_by_size
from wattledger.llm.frames import materialize_compact, limit_arrow_batch_size
from wattledger.llm.subspace import SolverOptions, compute_top_eigenpairs

# Above this magnitude, squared variances could overflow.
_MAX_ABS_VALUE = 1e60
# If the tasks' partial sums exceed this size in total, aggregate them in Spark before collecting to the driver.
_COLLECTED_BYTES = 16 << 20


@dataclass(frozen=True)
class Whitener:
    """A whitening transform fitted on ``count`` distinct vectors with per-dimension ``sums``, in ``passes`` passes.

    The columns of ``components`` are unit eigenvectors of the covariance matrix, in descending order of
    ``variances``, each signed so that its largest entry is positive. ``remainder`` corrects the rounding error
    in the mean, which matters for vectors far from the origin. ``identity_error`` is the measured maximum
    absolute difference between the whitened vectors' covariance matrix and the identity matrix.
    """

    count: int
    sums: np.ndarray
    remainder: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1)

    def whiten(self, embedding: ColumnOrName) -> Column:
        """Return an array with one value per component, or null if the vector is invalid or has the wrong dimension."""
        dim = len(self.sums)
        projection = self.components / np.sqrt(self.variances)

        def whiten_batch(embeddings: pa.Array) -> pa.Array:
            vectors = RaggedArray.from_arrow(embeddings)
            is_valid = embeddings.is_valid().to_numpy(zero_copy_only=False)
            centred = (
                vectors.values.reshape(is_valid.sum(), dim)
                - self.sums / (self.count or 1)
                - self.remainder
            )
            offsets = np.append(0, np.cumsum(is_valid) * len(self.variances)).astype(
                np.int32
            )
            return pa.ListArray.from_arrays(
                offsets, (centred @ projection).ravel(), mask=pa.array(~is_valid)
            )

        vector = to_column(embedding).cast("array<double>")
        return F.arrow_udf(whiten_batch, "array<double>")(
            F.when(_is_valid_vector(vector) & (F.size(vector) == dim), vector)
        )


def fit_whitener(
    vectors: DataFrame, components: int = 16, solver: SolverOptions = SolverOptions()
) -> Whitener:
    """Fit the top principal components of the ``embedding`` column, using the population covariance (divisor n).

    Vectors are deduplicated so that a heavily repeated one does not become a component. Vectors are excluded
    if they are null or empty, contain a null, a non-finite value or a magnitude of 1e60 or more, or do not
    have the most common dimension (ties go to the largest). Memory grows only linearly with the dimension.
    Extra columns are ignored.

    Zero-variance directions cannot be whitened, so small inputs yield fewer components, and a single vector
    or empty input yields none. For tied variances, any orthonormal basis of the eigenspace may be returned.
    """
    if components < 1:
        raise ValueError("there must be at least one component")
    valid_vectors = (
        limit_arrow_batch_size(vectors)
        .select("embedding")
        .where(_is_valid_vector(F.col("embedding")))
        .distinct()
    )
    packed = materialize_compact(
        valid_vectors.mapInArrow(_pack_vectors, "width long, rows long, numbers binary")
    )
    most_common_dim = (
        packed.groupBy("width")
        .agg(F.sum("rows").alias("rows"))
        .agg(F.max(F.struct("rows", "width")))
    )
    count, dim = most_common_dim.first()[0] or (0, 0)
    if not count:
        return Whitener(
            0, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0), 0.0, 0.0, 0
        )

    blocks = packed.where(F.col("width") == dim).select("numbers")
    sums = _sum_over_blocks(blocks, dim, lambda block: block.sum(axis=0))

    def average_centred(
        block_fn: Callable[[np.ndarray], np.ndarray],
        mean_correction: np.ndarray | float,
    ) -> np.ndarray:
        return (
            _sum_over_blocks(
                blocks,
                dim,
                lambda block: block_fn(block - sums / count - mean_correction),
            )
            / count
        )

    mean_correction, mean_squares = average_centred(
        lambda block: np.array([block.sum(axis=0), (block**2).sum(axis=0)]), 0.0
    )
    variances, eigenvectors, passes = compute_top_eigenpairs(
        lambda basis: average_centred(
            lambda block: block.T @ (block @ basis), mean_correction
        ),
        dim,
        components,
        solver,
    )

    def compute_whitened_gram(block: np.ndarray) -> np.ndarray:
        whitened = block @ (eigenvectors / np.sqrt(variances))
        return whitened.T @ whitened

    identity_error = abs(
        average_centred(compute_whitened_gram, mean_correction) - np.eye(len(variances))
    ).max(initial=0)
    total_variance = (mean_squares - mean_correction**2).sum()
    return Whitener(
        count,
        sums,
        mean_correction,
        eigenvectors,
        variances,
        float(total_variance),
        float(identity_error),
        passes + 3,
    )


def _is_valid_vector(vector: Column) -> Column:
    return (F.size(vector) > 0) & F.forall(
        vector, lambda x: F.abs(x.cast("double")) < _MAX_ABS_VALUE
    )


def _pack_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors of the same dimension into binary float64 matrices, so later passes need no conversion."""
    for batch in batches:
        vectors = RaggedArray.from_arrow(batch["embedding"])
        for dim in np.unique(vectors.sizes).tolist():
            matrix = (
                vectors.take(np.flatnonzero(vectors.sizes == dim))
                .values.astype(float)
                .reshape(-1, dim)
            )
            for block in map(
                matrix.__getitem__,
                slices_by_size(np.full(len(matrix), matrix[0].nbytes)),
            ):
                yield pa.record_batch(
                    {"width": [dim], "rows": [len(block)], "numbers": [block.tobytes()]}
                )


def _sum_over_blocks(
    blocks: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``block_fn`` to every block and sum the resulting small arrays in a single pass."""
    zero = block_fn(np.empty((0, dim)))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffers = (
            packed_block.as_buffer()
            for batch in batches
            for packed_block in batch["numbers"]
        )
        total = sum(
            (block_fn(np.frombuffer(buffer).reshape(-1, dim)) for buffer in buffers),
            zero,
        )
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = blocks.mapInArrow(sum_partition, "cell long, value double")
    if (
        2 * blocks.sparkSession.sparkContext.defaultParallelism * zero.nbytes
        > _COLLECTED_BYTES
    ):
        partial_sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value"))
    collected = partial_sums.toArrow()
    return np.bincount(
        collected["cell"].to_numpy(), collected["value"].to_numpy(), zero.size
    ).reshape(zero.shape)
