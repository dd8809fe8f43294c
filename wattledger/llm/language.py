"""Language identification using one character n-gram model per language, with a reject option.

Each text is assigned the language whose model gives the lowest cross-entropy in bits per character.
Rejection is calibrated on held-out texts: the original texts give the typical cross-entropy of the
language, and the reversed texts give a baseline for gibberish made of the same characters.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from typing import BinaryIO, NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.llm.arrays import RaggedArray, sigmoid, split_batches, slice_column
from wattledger.llm.byte_ranges import resolve_filesystem
from wattledger.llm.frames import limit_arrow_batch_size
from wattledger.llm.kneser_ney import (
    NUM_SHARDS,
    SYMBOL_BITS,
    KneserNey,
    Shard,
    Tally,
    character_ngrams,
    build_shard,
    build_symbol_table,
)
from wattledger.session import new_scratch_dir

UNDETERMINED = "und"
_PREDICTION_SCHEMA = "lang string, cross_entropy double, score double, rejected boolean"
_SHARD_FILE_SCHEMA = "counted string, lang string, shard long, file string, grams long"
_TALLY_SCHEMA = ", ".join(f"{name} array<long>" for name in Tally._fields)
# Bit costs are rounded to multiples of this unit so that sums do not depend on how a model is split.
_BIT_UNIT = 2.0**-20
_CALIBRATION_FOLDS = 10
_MAX_NGRAMS_PER_TASK = 1 << 20
# With multiple model groups, buffer this much text per pass to amortize the cost of loading each group.
_TEXT_BYTES_PER_PASS = 64 << 20


class Calibration(NamedTuple):
    """Median bits per character of a language's held-out texts, original and reversed."""

    typical: float
    reversed: float


class ShardFile(NamedTuple):
    """Metadata for one model shard: its ``file``, n-gram count (``grams``) and the language's ``tally`` file."""

    shard: int
    file: str
    grams: int
    tally: str


class ModelPart(NamedTuple):
    """A range of a language's shards, with the files of the non-empty ones."""

    shards: range
    files: Sequence[ShardFile]


@dataclass(frozen=True)
class StoredModels:
    """Model hash arrays stored in a shared directory, split into ``groups`` that a task loads one at a time."""

    path: str
    groups: Sequence[Mapping[str, ModelPart]]

    @classmethod
    def grouped(
        cls, path: str, models: Mapping[str, Iterable[ShardFile]], max_grams: int
    ) -> "StoredModels":
        """Pack shards into groups in language name order. A model that does not fit continues in the next group."""
        groups, capacity = [], 0
        for lang in sorted(models):
            files = sorted(models[lang])
            for file, (start, stop) in zip(
                files, pairwise([0, *(file.shard for file in files[1:]), NUM_SHARDS])
            ):
                if file.grams > capacity:
                    groups, capacity = [*groups, {}], max_grams
                part = groups[-1].get(lang, ModelPart(range(start, start), []))
                groups[-1][lang] = ModelPart(
                    range(part.shards.start, stop), [*part.files, file]
                )
                capacity -= file.grams
        return cls(path, groups)

    def load(self, group_index: int) -> dict[str, KneserNey]:
        fs, directory = resolve_filesystem(self.path)

        def read_file(data_type: type[Shard | Tally], name: str) -> Shard | Tally:
            with fs.open_input_stream(f"{directory}/{name}") as file:
                return data_type.read(pa.BufferReader(file.read_buffer()))

        def load_model(part: ModelPart) -> KneserNey:
            shards = (read_file(Shard, shard_file.file) for shard_file in part.files)
            return KneserNey.of_shards(
                shards, read_file(Tally, part.files[0].tally), part.shards
            )

        return {
            lang: load_model(part) for lang, part in self.groups[group_index].items()
        }

    def turns[Batch: (pa.Array, pa.RecordBatch)](
        self, batches: Iterator[Batch]
    ) -> Iterator[list[Batch]]:
        """Buffer a task's batches into chunks, each scored by every model group before the next is read."""
        chunk, chunk_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            if (
                chunk_bytes := chunk_bytes + batch.nbytes
            ) >= _TEXT_BYTES_PER_PASS or len(self.groups) <= 1:
                yield chunk
                chunk, chunk_bytes = [], 0
        yield chunk


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models and their calibrations. An uncalibrated language never rejects a text."""

    models: StoredModels
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)

    def identify(self, text: ColumnOrName) -> Column:
        """Return a struct of ``lang``, ``cross_entropy`` (bits per character), ``score`` and ``rejected``.

        The score falls from 1 to 0 as cross-entropy rises. Past the midpoint between typical and reversed
        text it drops below 0.5 and the text is rejected; short texts get a wider margin. Ties are broken
        by language name. Null texts and texts without letters are rejected as ``und`` with score 0. If no
        language was trained, all other texts are also ``und``, but are not rejected. Long texts are
        scored without truncation, using about 40 bytes of memory per character.
        """

        def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            symbol_table = build_symbol_table()
            group_indices = range(len(self.models.groups))
            load_group = lru_cache(maxsize=1)(self.models.load)
            for chunk in self.models.turns(batches):
                trackers = [
                    [_BestLanguageTracker(texts[part]) for part in slice_column(texts)]
                    for texts in chunk
                ]
                for group_index in group_indices:
                    for tracker in (
                        tracker
                        for batch_trackers in trackers
                        for tracker in batch_trackers
                    ):
                        tracker.enter(
                            load_group(group_index), self.calibrations, symbol_table
                        )
                for batch_trackers in trackers:
                    yield pa.concat_arrays(
                        [
                            tracker.verdicts(symbol_table, bool(group_indices))
                            for tracker in batch_trackers
                        ]
                    )

        return F.arrow_udf(predict, _PREDICTION_SCHEMA)(text)

    def with_verdicts(self, docs: DataFrame, name: str = "verdict") -> DataFrame:
        """Add the ``identify`` result for ``text`` as column ``name``, replacing any existing column of that name."""
        return docs.withColumn(name, self.identify("text"))


def train_language_identifier(
    docs: DataFrame, max_grams: int = 8_000_000
) -> LanguageIdentifier:
    """Train a language identifier on all documents that have a ``lang`` and a ``text`` containing letters.

    N-grams are counted without sampling or pruning. Each language is split into 256 shards, which tasks
    write to the shared directory as hash arrays; only file metadata is collected to the driver. If the
    shards exceed ``max_grams`` in total, a scoring task loads them one group at a time, even within a single
    language. This does not affect predictions and needs no shuffle. A tenth of the texts, selected by hash
    so that duplicates land in the same split, is held out to calibrate rejection on models trained without it.

    Duplicate rows are counted once per occurrence, and extra columns are ignored. An empty DataFrame
    produces an identifier with no languages.
    """
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    path = new_scratch_dir(docs.sparkSession, "grams")
    texts = (
        limit_arrow_batch_size(docs)
        .select("lang", "text")
        .dropna()
        .withColumn("held_out", is_held_out)
    )
    partial_counts = texts.mapInArrow(
        _count_ngrams, "lang string, held_out boolean, gram long, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("all"),
        F.sum(F.when(F.col("held_out"), 0).otherwise(F.col("n"))).alias("held_in"),
    )
    shard_id = F.shiftright("gram", SYMBOL_BITS).bitwiseAND(NUM_SHARDS - 1)
    by_shard = counts.withColumn("shard", shard_id).groupBy("lang", "shard")
    shards = by_shard.applyInArrow(
        lambda table: _write_shard(table, path),
        f"{_SHARD_FILE_SCHEMA}, {_TALLY_SCHEMA}",
    )
    by_model = shards.groupBy("counted", "lang")
    manifest = by_model.applyInArrow(
        lambda table: _write_tally(table, path), f"{_SHARD_FILE_SCHEMA}, tally string"
    )
    files = defaultdict(lambda: defaultdict(list))
    for split, lang, *file_fields in manifest.collect():
        files[split][lang].append(ShardFile(*file_fields))
    full_models, held_in_models = (
        StoredModels.grouped(path, files[split], max_grams)
        for split in ("all", "held_in")
    )
    return LanguageIdentifier(
        full_models, _fit_calibrations(held_in_models, texts.where("held_out"))
    )


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, languages: Collection[str] = ()
) -> DataFrame:
    """Keep rows whose text is not rejected and is in one of ``languages``, if given. All columns are preserved."""
    prediction = identifier.identify("text")
    return docs.where(
        ~prediction["rejected"]
        & (prediction["lang"].isin(*languages) if languages else F.lit(True))
    )


class _BestLanguageTracker:
    """Tracks the lowest cross-entropy language seen so far for each text in a small batch."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._langs = np.full(len(texts), UNDETERMINED, object)
        self._lowest = np.full(len(texts), np.inf)
        self._scores = np.zeros(len(texts))
        self._bits = np.zeros(len(texts))

    def enter(
        self,
        models: Mapping[str, KneserNey],
        calibrations: Mapping[str, Calibration],
        symbol_table: np.ndarray,
    ) -> None:
        """Score the texts with the next model group. A language is compared only after its last shard is added."""
        ngrams = character_ngrams(self._texts, symbol_table)
        for (lang, model), bits in zip(models.items(), _bits(ngrams, models.values())):
            self._bits = bits + self._bits if model.shards.start else bits
            if model.shards.stop < NUM_SHARDS:
                continue
            entropy = _bits_per_character(self._bits, ngrams)
            improved = entropy < self._lowest
            calibration = calibrations.get(lang)
            self._langs[improved], self._lowest[improved] = lang, entropy[improved]
            self._scores[improved] = (
                _confidence_score(
                    calibration, entropy[improved], ngrams.sizes[improved]
                )
                if calibration
                else 1.0
            )

    def verdicts(self, symbol_table: np.ndarray, has_models: bool) -> pa.StructArray:
        rejected = (
            self._scores < 0.5
            if has_models
            else character_ngrams(self._texts, symbol_table).sizes == 0
        )
        langs = pa.array(self._langs, pa.string())
        min_entropy = pa.array(self._lowest, mask=np.isinf(self._lowest))
        field_names = ["lang", "cross_entropy", "score", "rejected"]
        return pa.StructArray.from_arrays(
            [langs, min_entropy, self._scores, rejected], field_names
        )


def _confidence_score(
    calibration: Calibration, entropy: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    typical_entropy, reversed_entropy = calibration
    normalized_entropy = (entropy - typical_entropy) / (
        reversed_entropy - typical_entropy
    )
    return sigmoid(10 * (0.5 + 1 / np.sqrt(lengths) - normalized_entropy))


def _group_texts_by_columns(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple[tuple, pa.Array]]:
    """Split the input into small batches and yield ``(key, texts)`` for each, grouped by ``columns``."""
    for batch in split_batches(batches):
        indices_by_key = defaultdict(list)
        for row_index, key in enumerate(
            zip(*(batch[name].to_pylist() for name in columns))
        ):
            indices_by_key[key].append(row_index)
        yield from (
            (key, batch["text"].take(indices))
            for key, indices in indices_by_key.items()
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams, flushing partial counts whenever the buffer exceeds its size limit."""
    symbol_table, pending = build_symbol_table(), []
    for (lang, held_out), texts in _group_texts_by_columns(batches, "lang", "held_out"):
        ngrams, counts = np.unique(
            character_ngrams(texts, symbol_table).values, return_counts=True
        )
        key_columns = {
            "lang": pa.repeat(lang, len(ngrams)),
            "held_out": pa.repeat(held_out, len(ngrams)),
        }
        pending.append(
            pa.table(key_columns | {"gram": ngrams.view(np.int64), "n": counts})
        )
        if sum(map(len, pending)) > _MAX_NGRAMS_PER_TASK:
            yield from _sum_counts(pending)
            pending = []
    if pending:
        yield from _sum_counts(pending)


def _sum_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
    keys = ["lang", "held_out", "gram"]
    sums = (
        pa.concat_tables(counts)
        .group_by(keys, use_threads=False)
        .aggregate([("n", "sum")])
    )
    return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()


def _write_shard(counts: pa.Table, path: str) -> pa.Table:
    """Write one shard of a language from the ``all`` counts, and one from the ``held_in`` counts if any are nonzero."""
    key = counts.select(["lang", "shard"])[:1].to_pylist()[0]
    manifest_rows = []
    for split in ("all", "held_in"):
        if observed := counts.filter(pc.greater(counts[split], 0)):
            shard, tally = build_shard(
                observed["gram"].to_numpy().view(np.uint64), observed[split].to_numpy()
            )
            file_info = {
                "file": _write_unique_file(path, shard.write),
                "grams": len(observed),
            }
            manifest_rows.append({"counted": split} | key | file_info | tally._asdict())
    return pa.Table.from_pylist(manifest_rows)


def _write_tally(shards: pa.Table, path: str) -> pa.Table:
    """Sum a model's per-shard tallies and write the result to a file."""
    tally = Tally.summed(
        map(Tally, *(RaggedArray.from_arrow(shards[name]) for name in Tally._fields))
    )
    filename = _write_unique_file(path, tally.write)
    return shards.drop_columns(Tally._fields).append_column(
        "tally", pa.repeat(filename, len(shards))
    )


def _write_unique_file(path: str, write: Callable[[BinaryIO], None]) -> str:
    """Write a file and return its name, unique per task attempt so a lost executor cannot corrupt a file in use."""
    (fs, directory), filename = resolve_filesystem(path), f"{uuid4().hex}.arrays"
    fs.create_dir(directory)
    with fs.open_output_stream(f"{directory}/{filename}") as file:
        write(file)
    return filename


def _bits(ngrams: RaggedArray, models: Iterable[KneserNey]) -> Iterator[np.ndarray]:
    """For each model, yield every text's cost in bits over its shards. Each distinct n-gram is looked up once."""
    encoded = pa.array(ngrams.values).dictionary_encode()
    distinct_ngrams = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.intp)
    for model in models:
        yield ngrams.holding(
            np.rint(model.bits(distinct_ngrams) / _BIT_UNIT).take(codes)
        ).sums() * _BIT_UNIT


def _bits_per_character(bits: np.ndarray, ngrams: RaggedArray) -> np.ndarray:
    """Return each text's bits per character, or NaN if it has no letters."""
    return bits / np.where(ngrams.sizes, ngrams.sizes, np.nan)


def _fit_calibrations(
    models: StoredModels, held_out: DataFrame
) -> dict[str, Calibration]:
    """Compute each language's median cross-entropy on its held-out texts, original and reversed.

    Medians are robust to junk and mislabeled texts. Rounding limits the distinct values Spark has to count.
    """

    def compute_entropies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        symbol_table = build_symbol_table()
        load_group = lru_cache(maxsize=1)(models.load)
        for chunk in models.turns(batches):
            lang_batches = [
                (lang, texts, np.zeros((2, len(texts))))
                for (lang,), texts in _group_texts_by_columns(chunk, "lang")
            ]
            for group_index, languages in enumerate(models.groups):
                for lang, texts, entropies in (
                    lang_batch
                    for lang_batch in lang_batches
                    if lang_batch[0] in languages
                ):
                    for variant, entropy in zip(
                        (texts, pc.utf8_reverse(texts)), entropies
                    ):
                        ngrams = character_ngrams(variant, symbol_table)
                        entropy += _bits_per_character(
                            next(_bits(ngrams, [load_group(group_index)[lang]])), ngrams
                        )
            for lang, texts, entropies in lang_batches:
                forwards, backwards = entropies.round(2)
                columns = {
                    "lang": pa.repeat(lang, len(texts)),
                    "forwards": forwards,
                    "backwards": backwards,
                }
                yield pa.record_batch(columns).filter(np.isfinite(forwards))

    if not models.groups:
        return {}
    known_lang_texts = held_out.where(
        F.col("lang").isin(*{lang for group in models.groups for lang in group})
    )
    scored = known_lang_texts.mapInArrow(
        compute_entropies, "lang string, forwards double, backwards double"
    )
    medians = (
        scored.groupBy("lang")
        .agg(F.median("forwards"), F.median("backwards"))
        .collect()
    )
    return {
        lang: Calibration(forwards, backwards)
        for lang, forwards, backwards in medians
        if backwards > forwards
    }
