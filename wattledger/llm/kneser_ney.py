"""Character 4-gram extraction and an interpolated Kneser-Ney language model stored in sorted hash arrays.

An n-gram is packed into one integer as four 16-bit symbols, with the last symbol in the lowest bits.
Masking it gives a lower-order n-gram, and clearing the last symbol gives its context.

An n-gram, its suffixes down to order 2 and all their contexts share the same second-to-last symbol.
That symbol is the *shard* key, so shards can be counted and queried independently. They share only a
small ``Tally``. Hashes are prefixed with the shard id, so concatenating consecutive shards keeps them sorted.
"""

import sys
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.format import read_array, write_array

from wattledger.llm.arrays import RaggedArray, find_sorted, splitmix64

ORDER = 4
SYMBOL_BITS = 16
_SHARD_BITS = 8
NUM_SHARDS = 1 << _SHARD_BITS
_ALL_SPACES_NGRAM = sum(ord(" ") << SYMBOL_BITS * position for position in range(ORDER))
# Letters above U+FFFF are mapped into the surrogate and private-use ranges, which contain no letters.
_SPARE_SYMBOLS = range(0xD800, 0xF900)


def build_symbol_table() -> np.ndarray:
    """Build a lookup table from code point to symbol. All non-letters map to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    symbols = np.where(
        code_points >> SYMBOL_BITS,
        _SPARE_SYMBOLS.start + code_points % len(_SPARE_SYMBOLS),
        code_points,
    )
    return np.where(
        np.strings.isalpha(code_points.view("<U1")), symbols, ord(" ")
    ).astype(np.uint16)


def character_ngrams(texts: pa.Array, symbol_table: np.ndarray) -> RaggedArray:
    """Lowercase the texts and return the n-grams ending at each letter and at one space after each word."""
    lowercased = pc.utf8_lower(texts.fill_null("")).to_pylist()
    code_points = np.frombuffer(" ".join([*lowercased, ""]).encode("utf-32-le"), "<u4")
    characters = RaggedArray.of_sizes(
        symbol_table.take(code_points), [len(text) + 1 for text in lowercased]
    )
    keep_mask = characters.values != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    symbols = characters.where(keep_mask)
    ngrams = symbols.values.astype(np.uint64)
    ngrams[1:] |= ngrams[:-1] << SYMBOL_BITS
    ngrams[2:] |= ngrams[:-2] << 2 * SYMBOL_BITS
    for prefix_len in range(1, ORDER):
        prefix_ends = symbols.offsets[:-1][symbols.sizes >= prefix_len] + prefix_len - 1
        ngrams[prefix_ends] = ngrams[prefix_ends] & _symbol_mask(
            prefix_len
        ) | _ALL_SPACES_NGRAM & ~_symbol_mask(prefix_len)
    return symbols.holding(ngrams)


def get_shard_ids(ngrams: np.ndarray) -> np.ndarray:
    """Return the id of the model shard that stores each n-gram's statistics."""
    return ngrams >> SYMBOL_BITS & NUM_SHARDS - 1


class _LookupTable(NamedTuple):
    """Values indexed by sorted key hashes. An extra trailing value is the default for unknown keys."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        return self.values[find_sorted(self.hashes, _hash_keys(keys))]


class _Counted(NamedTuple):
    """Undiscounted counts for one n-gram order, sorted by hash.

    ``counts`` and ``totals`` hold the count and the context total for each entry of ``grams``. ``variety``
    holds, for each entry of ``contexts``, the number of distinct continuations divided by its total.
    """

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    contexts: np.ndarray
    variety: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray) -> "_Counted":
        contexts, context_idx, num_continuations = np.unique(
            _hash_keys(_context(ngrams)), return_inverse=True, return_counts=True
        )
        hashes = _hash_keys(ngrams)
        totals = np.bincount(context_idx, counts)
        sort_idx = np.argsort(hashes)
        counts, context_totals, continuation_ratios = map(
            np.float32,
            (
                counts[sort_idx],
                totals[context_idx[sort_idx]],
                num_continuations / totals,
            ),
        )
        return cls(
            hashes[sort_idx], counts, context_totals, contexts, continuation_ratios
        )

    def discounted(
        self, singletons: int, doubletons: int
    ) -> tuple[_LookupTable, _LookupTable]:
        """Return discounted probabilities and backoff weights, given the order's global singleton and doubleton counts."""
        discount = (singletons + 1) / (singletons + 1 + 2 * (doubletons + 1))
        probs = np.append((self.counts - discount) / self.totals, 0)
        backoffs = np.append(discount * self.variety, 1)
        return _LookupTable(self.grams, np.float32(probs)), _LookupTable(
            self.contexts, np.float32(backoffs)
        )


class Tally(NamedTuple):
    """Statistics aggregated across a model's shards, bounded in size by the alphabet.

    ``once`` and ``twice`` hold the singleton and doubleton counts for orders 2 and up. ``predecessors``
    holds the number of distinct symbols seen before each entry of ``symbols``.
    """

    once: np.ndarray
    twice: np.ndarray
    symbols: np.ndarray
    predecessors: np.ndarray

    @classmethod
    def summed(cls, tallies: Iterable["Tally"]) -> "Tally":
        singletons, doubletons, symbols, predecessors = zip(*tallies)
        unique_symbols, symbol_idx = np.unique(
            np.concatenate(symbols), return_inverse=True
        )
        return cls(
            sum(singletons),
            sum(doubletons),
            unique_symbols,
            np.bincount(symbol_idx, np.concatenate(predecessors)).astype(np.int64),
        )

    @classmethod
    def read(cls, file: BinaryIO) -> "Tally":
        return cls(*(read_array(file) for _ in cls._fields))

    def write(self, file: BinaryIO) -> None:
        for array in self:
            write_array(file, array)


class Shard(NamedTuple):
    """The n-gram counts of one model shard, for orders 2 and up."""

    orders: Sequence[_Counted]

    @classmethod
    def read(cls, file: BinaryIO) -> "Shard":
        return cls(
            [
                _Counted(*(read_array(file) for _ in _Counted._fields))
                for _ in range(ORDER - 1)
            ]
        )

    def write(self, file: BinaryIO) -> None:
        for array in (array for order_counts in self.orders for array in order_counts):
            write_array(file, array)


def build_shard(ngrams: np.ndarray, counts: np.ndarray) -> tuple[Shard, Tally]:
    """Build a shard and its partial ``Tally`` from all of its distinct n-grams and their counts."""
    orders = []
    for order in range(ORDER, 1, -1):
        orders.insert(0, _Counted.of(ngrams, counts))
        ngrams, counts = np.unique(ngrams & _symbol_mask(order - 1), return_counts=True)
    singletons, doubletons = np.transpose(
        [
            _count_singletons_and_doubletons(order_counts.counts)
            for order_counts in orders
        ]
    )
    return Shard(orders), Tally(singletons, doubletons, ngrams.view(np.int64), counts)


@dataclass(frozen=True)
class KneserNey:
    """A full model or a range of its ``shards``: discounted probabilities and backoff weights for orders 1 and up.

    Each order discounts its counts and passes the freed probability mass to the next lower order. Lower orders
    use continuation counts (the number of distinct preceding symbols), and unigrams back off to a uniform
    distribution.
    """

    orders: Sequence[tuple[_LookupTable, _LookupTable]]
    shards: range

    @classmethod
    def of_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Build a full model from distinct n-grams and their counts."""
        combined_shard, tally = build_shard(ngrams, counts)
        return cls.of_shards([combined_shard], tally, range(NUM_SHARDS))

    @classmethod
    def of_shards(
        cls, non_empty_shards: Iterable[Shard], tally: Tally, shard_range: range
    ) -> "KneserNey":
        """Build a model by concatenating the non-empty shards of a range, which must be given in order."""
        unigrams = _Counted.of(tally.symbols.view(np.uint64), tally.predecessors)
        orders = [
            unigrams.discounted(*_count_singletons_and_doubletons(unigrams.counts))
        ]
        for shard_counts, singletons, doubletons in zip(
            zip(*(shard.orders for shard in non_empty_shards)), tally.once, tally.twice
        ):
            orders.append(
                _Counted(*map(np.concatenate, zip(*shard_counts))).discounted(
                    singletons, doubletons
                )
            )
        return cls(orders, shard_range)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol given its context, or 0 outside ``shards``."""
        shard_ids = get_shard_ids(ngrams)
        bits = np.zeros(len(ngrams))
        local_idx = np.flatnonzero(
            (shard_ids >= self.shards.start) & (shard_ids < self.shards.stop)
        )
        probs = np.full(len(local_idx), 0.5**SYMBOL_BITS)
        for order, (discounted_probs, backoffs) in enumerate(self.orders, start=1):
            suffixes = ngrams[local_idx] & _symbol_mask(order)
            probs = (
                discounted_probs.get(suffixes)
                + backoffs.get(_context(suffixes)) * probs
            )
        bits[local_idx] = -np.log2(probs)
        return bits


def _count_singletons_and_doubletons(counts: np.ndarray) -> tuple[int, int]:
    return np.count_nonzero(counts == 1), np.count_nonzero(counts == 2)


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return get_shard_ids(keys) << 64 - _SHARD_BITS | splitmix64(keys) >> _SHARD_BITS


def _context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams >> SYMBOL_BITS << SYMBOL_BITS


def _symbol_mask(num_symbols: int) -> int:
    return (1 << SYMBOL_BITS * num_symbols) - 1
