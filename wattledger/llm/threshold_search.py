"""Top-k inner product search within score ranges, using the threshold algorithm (Fagin, Lotem and Naor, 2001)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

_INITIAL_DEPTH = 8


@dataclass
class TopKInRange:
    """Collects the top ``count`` candidates with scores in ``[low, high]``, breaking ties by smaller id."""

    count: int
    low: int = -(2**63)
    high: int = 2**63 - 1
    ids: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    @property
    def bar(self) -> int:
        """Minimum score that can still enter the top k. A tie with the last entry can win on id."""
        return int(self.scores[-1]) if len(self.scores) == self.count else self.low

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        in_range = (scores >= self.bar) & (scores <= self.high)
        ids = np.append(self.ids, ids[in_range])
        scores = np.append(self.scores, scores[in_range])
        top_indices = np.lexsort((ids, -scores))[: self.count]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class SortedLists:
    """Index of integer vectors with one list per dimension, sorted by that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self._vectors = ids, vectors
        self._ascending = np.argsort(vectors.T).astype(np.int32)

    def search(
        self, query: np.ndarray, collectors: Sequence[TopKInRange], excluded: np.ndarray
    ) -> int:
        """Fill the top-k collectors from the vectors not ``excluded``, and return the number of vectors scored.

        Each list is scanned in descending order if the query's component is positive, and in ascending
        order otherwise. A vector is fetched and fully scored the first time it is seen. No unseen
        vector can score above the *threshold*, the score of the components at the current scan depth.
        A collector is complete once the threshold falls strictly below its minimum score (``bar``).
        """
        dimensions = np.flatnonzero(query) if query.any() else np.array([0])
        descending = query[dimensions, None] > 0
        weights = query[dimensions].tolist()
        unseen, depth, num_scored = ~excluded, 0, 0
        active = [
            collector for collector in collectors if collector.low <= collector.high
        ]
        while active and unseen.any():
            scan_range = slice(depth, depth := max(2 * depth, _INITIAL_DEPTH))
            lowest = self._ascending[dimensions, scan_range]
            highest = self._ascending[:, ::-1][dimensions, scan_range]
            candidates = np.where(descending, highest, lowest)
            is_candidate = np.zeros(len(unseen), bool)
            is_candidate[candidates] = True
            new_rows = np.flatnonzero(is_candidate & unseen)
            unseen[new_rows], num_scored = False, num_scored + len(new_rows)
            ids = self.ids[new_rows]
            scores = self._vectors[new_rows] @ query
            for collector in active:
                collector.offer(ids, scores)
            threshold = math.sumprod(
                weights, self._vectors[candidates[:, -1], dimensions].tolist()
            )
            active = [collector for collector in active if threshold >= collector.bar]
        return num_scored
