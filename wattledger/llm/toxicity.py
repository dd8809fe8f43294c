"""Toxicity scores from a factorization machine over hashed terms.

Terms are a text's distinct words and word stems, so an insult counts however long the text is and
however it is inflected. One that recurs in the text is a second term, which tells abuse from a chance
likeness. The machine's factors let two terms weigh more together than apart, as an insult does next
to the name of a group, even if neither says anything by itself.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.llm.arrays import RaggedArray, slice_column
from wattledger.llm.factorization import (
    FactorizationMachine,
    FitConfig,
    GradientFn,
    fit_factorization_machine,
)
from wattledger.llm.frames import limit_arrow_batch_size
from wattledger.llm.words import split_alphanumeric
from wattledger.session import materialize

TOXICITY_THRESHOLD = 0.3
# With fewer bits, some word of a long text would often share its hash with an insult.
_HASH_BITS = 30
_STEM_BYTES = (4, 6)
_TERMS_IN_A_TASK = 1 << 22
# Tasks hand on gradients as whole multiples of this, whose sum is the same in any order.
_GRADIENT_UNIT = 2.0**-32


@dataclass(frozen=True)
class TrainingSampleLimits:
    """The most that training holds in memory.

    About ``rows`` labelled documents are drawn, by the hash of their ids. They are collected if their
    terms occur at most ``collected_terms`` times in all. Otherwise they stay on the executors, which
    takes a job for every step of the fit and leaves out no term.
    """

    rows: int = 20_000
    collected_terms: int = 25_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A machine, and the hashed terms that are its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: ColumnOrName) -> Column:
        """The probability that a whole text is toxic. Null and empty texts score as one of unknown words.

        A very long text is read to its end, in time and memory that are about proportional to its length.
        """

        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(
                self.machine.chances(
                    _to_feature_indices(
                        RaggedArray.from_arrow(_build_term_arrays(texts)), self.terms
                    )
                )
            )

        return F.arrow_udf(scores, "double")(text)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    bounds: TrainingSampleLimits = TrainingSampleLimits(),
    fitting: FitConfig = FitConfig(),
) -> ToxicityModel:
    """Learn from a bounded sample of the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Labels that are null or have a null id are skipped, and of contradicting ones toxic holds. Rows
    with the same terms and label count once. Further columns are ignored. Without any labelled
    document, all texts score about 0.01. The model does not depend on the order of the rows.
    """
    marks = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .dropna()
    )
    drawn = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(bounds.rows)
    labelled = (
        limit_arrow_batch_size(docs)
        .select("doc_id", "text")
        .join(F.broadcast(drawn), "doc_id")
    )
    term_lists = F.arrow_udf(_build_term_arrays, "array<int>")
    examples = materialize(
        labelled.select("toxic", term_lists("text").alias("terms")).distinct()
    )
    # Ids may repeat, so there can be more examples than labels were drawn.
    lot = F.pmod(F.xxhash64("terms", "toxic"), F.lit(1 << 52)) / (1 << 52)
    sample = examples.withColumn("lot", lot).where(
        F.col("lot") * examples.count() < bounds.rows
    )
    return _fit(sample, bounds, fitting)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """The rows, with all their columns, whose text scores below the threshold."""
    return docs.where(model.score("text") < threshold)


def hash_terms(texts: pa.Array) -> RaggedArray:
    """The sorted, distinct terms of each text: the hash of a word or stem, and a last bit for its recurrence."""
    words = split_alphanumeric(texts)
    kinds = [words.hashes(), *(words.stems(length) for length in _STEM_BYTES)]
    keyed = [
        kind.owners << _HASH_BITS | (kind.values >> 64 - _HASH_BITS).view(np.int64)
        for kind in kinds
    ]
    keys = np.sort(np.concatenate(keyed))
    hashes = RaggedArray(
        keys & (1 << _HASH_BITS) - 1,
        np.searchsorted(keys, np.arange(len(texts) + 1) << _HASH_BITS),
    )
    terms = hashes.holding(hashes.values << 1 | ~hashes.changes())
    return terms.where(terms.changes())


def _build_term_arrays(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [hash_terms(texts[part]).to_arrow(np.int32) for part in slice_column(texts)]
    )


def _fit(
    sample: DataFrame, bounds: TrainingSampleLimits, fitting: FitConfig
) -> ToxicityModel:
    """Every term of at least two examples is a feature, with a weight and factors."""
    rows, toxic = sample.agg(F.count("*"), F.count_if(F.col("toxic") == 1)).first()
    shared = (
        sample.select(F.explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .where("count > 1")
    )
    terms, seen = (
        column.to_numpy() for column in shared.toArrow().sort_by("term").columns
    )

    def feature_lists(lists: pa.Array) -> pa.Array:
        return _to_feature_indices(RaggedArray.from_arrow(lists), terms).to_arrow(
            np.int32
        )

    batches = fitting.batches(rows)
    occurrences = int(seen.sum())
    batch = F.pmod(F.xxhash64("lot"), F.lit(batches)).alias("batch")
    numbered = sample.select(
        "toxic",
        "lot",
        batch,
        F.arrow_udf(feature_lists, "array<int>")("terms").alias("features"),
    )
    if occurrences <= bounds.collected_terms:
        gradients = _make_local_gradient_fn(numbered, batches)
    else:
        gradients = _make_distributed_gradient_fn(
            numbered, tasks=occurrences // _TERMS_IN_A_TASK + 1
        )
    return ToxicityModel(
        terms, fit_factorization_machine(gradients, rows, toxic, seen, fitting)
    )


def _to_features_and_labels(numbered: pa.Table) -> tuple[RaggedArray, np.ndarray]:
    ordered = numbered.sort_by("lot")
    return RaggedArray.from_arrow(ordered["features"]), ordered["toxic"].to_numpy()


def _make_local_gradient_fn(numbered: DataFrame, batches: int) -> GradientFn:
    held = [
        _to_features_and_labels(numbered.where(F.col("batch") == batch).toArrow())
        for batch in range(batches)
    ]
    return lambda machine, batch: machine.gradients(*held[batch])


def _make_distributed_gradient_fn(numbered: DataFrame, tasks: int) -> GradientFn:
    shards = materialize(numbered.repartition(tasks, "lot"))

    def gradients_of(machine: FactorizationMachine, batch: int) -> list[np.ndarray]:
        def of_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if shard := list(batches):
                flat = np.concatenate(
                    machine.gradients(
                        *_to_features_and_labels(pa.Table.from_batches(shard))
                    ),
                    axis=None,
                )
                cells = np.flatnonzero(flat)
                yield pa.record_batch(
                    {
                        "cell": cells,
                        "units": np.rint(flat[cells] / _GRADIENT_UNIT).astype(np.int64),
                    }
                )

        parts = shards.where(F.col("batch") == batch).mapInArrow(
            of_shard, "cell long, units long"
        )
        summed = parts.groupBy("cell").agg(F.sum("units").alias("units")).toArrow()
        flat = np.zeros(1 + machine.weights.size + machine.factors.size)
        flat[summed["cell"].to_numpy()] = summed["units"].to_numpy() * _GRADIENT_UNIT
        of_bias, of_weights, of_factors = np.split(flat, [1, 1 + machine.weights.size])
        return [of_bias, of_weights, of_factors.reshape(machine.factors.shape)]

    return gradients_of


def _to_feature_indices(rows: RaggedArray, terms: np.ndarray) -> RaggedArray:
    """The places among some terms of those that each row holds."""
    numbers = pc.index_in(rows.values, pa.array(terms)).fill_null(-1).to_numpy()
    known = rows.holding(numbers).where(numbers >= 0)
    return known.holding(known.values.astype(np.intp))
