"""Word-level greedy string tiling (Wise, 1993) between two texts."""

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wattledger.llm.words import RollingHash


class Tile(NamedTuple):
    """A run of words common to both texts, given by its start index in each and its length."""

    text_start: int
    item_start: int
    length: int


class _TilingState:
    """The words of one text and a mask of those still available for tiling."""

    def __init__(self, words: np.ndarray, unmarked: np.ndarray) -> None:
        self.words = words
        self.free = unmarked
        self._hash = RollingHash(words)

    def free_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all runs of ``length`` unmarked words."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.free)])
        starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
        return starts, self._hash.of(starts, length)


def greedy_string_tiling(
    text_words: np.ndarray, item_words: np.ndarray, min_words: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked words, down to runs of ``min_words``.

    Ties are broken by earliest position in the item, then in the text. The run length is found by
    binary search over Karp-Rabin hashes, so repetitive texts are no slower than others.
    """
    # Words missing from the item only act as separators, so consecutive ones are collapsed into one.
    in_vocab = np.isin(text_words, item_words)
    positions = np.flatnonzero(in_vocab | np.roll(in_vocab, 1))
    text = _TilingState(text_words[positions], in_vocab[positions])
    item = _TilingState(item_words, np.ones(len(item_words), bool))

    def has_match(length: int) -> bool:
        return next(_matches(text, item, length), None) is not None

    tiles = []
    lengths = range(min(len(positions), len(item_words)), min_words - 1, -1)
    while lengths := lengths[bisect_left(lengths, True, key=has_match) :]:
        length = lengths[0]
        for text_span, item_span in _matches(text, item, length):
            text.free[text_span] = item.free[item_span] = False
            tiles.append(Tile(int(positions[text_span.start]), item_span.start, length))
        lengths = range(min(length - 1, int(item.free.sum())), min_words - 1, -1)
    return tiles


def _matches(
    text: _TilingState, item: _TilingState, length: int
) -> Iterator[tuple[slice, slice]]:
    """Yield matching runs of ``length`` words that are still unmarked in both texts when yielded."""
    text_starts, text_hashes = text.free_runs(length)
    item_starts, item_hashes = item.free_runs(length)
    is_shared = np.isin(item_hashes, text_hashes)
    for item_start, run_hash in zip(
        item_starts[is_shared].tolist(), item_hashes[is_shared]
    ):
        item_span = slice(item_start, item_start + length)
        if not item.free[item_span].all():
            continue
        for text_start in text_starts[text_hashes == run_hash]:
            text_span = slice(text_start, text_start + length)
            if text.free[text_span].all() and np.array_equal(
                text.words[text_span], item.words[item_span]
            ):
                yield text_span, item_span
                break
