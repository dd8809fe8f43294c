"""Detect benchmark items in documents, even when their passages are reordered.

Short word n-grams serve as seeds. Each document's seeds are matched against the benchmark's in a
map-side join, so no text is shuffled. When the shared seeds could cover enough of an item,
greedy string tiling measures the actual coverage.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.functions.columns import fill_null
from wattledger.llm.arrays import RaggedArray, find_sorted, split_batches
from wattledger.llm.frames import (
    document_keys,
    limit_arrow_batch_size,
    exclude_documents,
)
from wattledger.llm.tiling import Tile, greedy_string_tiling
from wattledger.llm.words import split_alphanumeric_or_characters, hash_word_ngrams
from wattledger.session import materialize

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct({name: pa.int32() for name in Tile._fields})),
    }
)


@dataclass(frozen=True)
class TilingConfig:
    """Match thresholds and index size limit for leak detection.

    An item has leaked if tiles of at least ``min_words`` words cover ``min_coverage`` of its words.
    A shorter item is a single tile and must match in full. In scripts without spaces, such as
    Chinese, each character counts as a word.

    A benchmark larger than ``block_bytes`` is indexed in blocks of about that size, with one pass
    over the documents per block. This bounds executor memory and does not affect the result.
    """

    min_words: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if min(self.min_words, self.block_bytes) < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "sizes must be positive, and the coverage above 0 and up to 1"
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that leaked into it.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, ``coverage`` and ``tiles`` (longest first, with
    zero-based word offsets). Matching ignores case and punctuation. Documents and items that are null or
    have no words never match. A very long document is not split, so one task holds all its words in memory.
    Duplicate rows each produce their own leaks, null ids are preserved, and extra columns are ignored.
    The result is empty if either input is empty.
    """
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    texts = (
        limit_arrow_batch_size(docs)
        .select(F.col("doc_id").cast("long"), "text")
        .select(*document_keys(), "text")
    )

    def search_block(block_id: int) -> DataFrame:
        index = _SeedIndex(
            items.where(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_id
            ).toArrow(),
            config,
        )
        return materialize(
            texts.mapInArrow(
                partial(_find_leaks_in_batches, index), from_arrow_schema(_LEAK_SCHEMA)
            )
        )

    return reduce(DataFrame.union, map(search_block, range(num_blocks)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, and the ``item_id`` and ``coverage`` of its top leak.

    The top leak has the highest coverage, with ties broken by smallest item id. Uncontaminated rows
    have a null item id and a coverage of 0.
    """
    top_leak = F.min_by(
        F.struct("item_id", "coverage"), F.struct(-F.col("coverage"), "item_id")
    ).alias("leak")
    leaks = (
        find_leaks(docs, benchmark, config)
        .groupBy(F.struct("doc_id", "text_hash").alias("key"))
        .agg(top_leak)
    )
    keys = docs.select(F.col("doc_id").cast("long"), "text").select(
        F.struct(*document_keys()).alias("key")
    )
    return keys.join(materialize(leaks), "key", "left").select(
        "key.doc_id",
        F.col("leak").isNotNull().alias("contaminated"),
        "leak.item_id",
        fill_null("leak.coverage").alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: TilingConfig = TilingConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_leaks``, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, config))


class _SeedIndex:
    """Sorted index from seed hashes to their positions in the benchmark items' concatenated words."""

    def __init__(self, items: pa.Table, config: TilingConfig) -> None:
        self.tiling = config
        self.item_ids = items["item_id"].to_pylist()
        self.words = split_alphanumeric_or_characters(
            items["text"].combine_chunks()
        ).hashes()
        self.tile_words = np.minimum(self.words.sizes, config.min_words)
        self.seed_lengths = sorted(set(self.tile_words.tolist()) - {0})
        seeds = hash_word_ngrams(self.words, config.min_words, whole_if_short=True)
        order = np.argsort(seeds.values)
        self._seeds = seeds.values[order]
        self._places = (
            RaggedArray.of_ranges(self.words.offsets[:-1], seeds.sizes)
            .values[order]
            .astype(np.int32)
        )
        self._shift = 61 - len(order).bit_length()
        self._taken = np.zeros(1 << 64 - self._shift, bool)
        self._taken[self._seeds >> self._shift] = True

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return the items whose coverage by these distinct seeds, an upper bound for tiling, reaches the threshold."""
        start, end = (
            np.searchsorted(self._seeds, seeds, side) for side in ("left", "right")
        )
        positions = np.sort(
            self._places[RaggedArray.of_ranges(start, end - start).values]
        )
        items, inverse = np.unique(
            np.searchsorted(self.words.offsets, positions, "right") - 1,
            return_inverse=True,
        )
        covered_words = np.bincount(
            inverse,
            np.minimum(np.diff(positions, append=np.inf), self.tiling.min_words),
        )
        return items[
            covered_words / (self.words.offsets[items + 1] - self.words.offsets[items])
            >= self.tiling.min_coverage
        ]

    def shared_seeds(self, words: RaggedArray, length: int) -> RaggedArray:
        """Return each text's n-grams of the given length that are in the index.

        A hash-prefix bitmap rejects most non-matches before the binary search.
        """
        seeds = hash_word_ngrams(words, length)
        prefiltered = seeds.where(
            self._taken[(seeds.values >> self._shift).view(np.int64)]
        )
        return prefiltered.where(find_sorted(self._seeds, prefiltered.values) >= 0)


def _find_leaks_in_batches(
    index: _SeedIndex, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_alphanumeric_or_characters(batch["text"]).hashes()
        seeds_by_length, leaks = [
            index.shared_seeds(words, length) for length in index.seed_lengths
        ], []
        for row in np.flatnonzero(sum(seeds.sizes for seeds in seeds_by_length)):
            for item in index.candidates(
                np.unique(np.concatenate([seeds[row] for seeds in seeds_by_length]))
            ):
                tiles = greedy_string_tiling(
                    words[row], index.words[item], index.tile_words[item]
                )
                coverage = sum(tile.length for tile in tiles) / len(index.words[item])
                if coverage >= index.tiling.min_coverage:
                    keys = {
                        name: batch[name][row].as_py()
                        for name in ("doc_id", "text_hash")
                    }
                    leaks.append(
                        keys
                        | {
                            "item_id": index.item_ids[item],
                            "coverage": coverage,
                            "tiles": tiles,
                        }
                    )
        yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)
