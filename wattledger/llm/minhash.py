"""Text shingling and MinHash LSH bucketing using one-permutation hashing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from wattledger.llm.arrays import RaggedArray, splitmix64
from wattledger.llm.words import split_on_whitespace, hash_word_ngrams


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Sets with Jaccard similarity s share a bucket with probability ``1 - (1 - s ** band_size) ** bands``.
    With the defaults, recall is 99.99% at s = 0.8, and one pair in 30 billion is missed at s = 0.9.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError("sizes must be positive, and the similarity a percentage")

    def similar(self, overlap, size, other_size):
        """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts arrays or columns."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text. A short text becomes a single shingle."""
        return hash_word_ngrams(
            split_on_whitespace(texts).hashes(), self.shingle_words, whole_if_short=True
        ).distinct()

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket per band for each non-empty set."""
        non_empty = sets.sizes > 0
        signatures = self.signatures(sets.take(np.flatnonzero(non_empty)))
        salted = splitmix64(signatures + splitmix64(np.arange(signatures.shape[1])))
        return RaggedArray.of_sizes(
            salted.reshape(-1, self.band_size).sum(axis=1), non_empty * self.bands
        )

    def signatures(self, sets: RaggedArray) -> np.ndarray:
        """Return the minimum hash in each equal-width bin of the hash space. Sets must be sorted and non-empty.

        An empty bin copies the value of the first filled bin in its probe sequence, which is specific
        to the bin but shared by all sets: optimal densification (Shrivastava, 2017).
        """
        num_bins = self.bands * self.band_size
        bin_ids = (sets.values >> 32) * num_bins >> 32
        bin_starts = sets.holding(bin_ids).changes()
        cells = sets.owners[bin_starts], bin_ids[bin_starts]
        signatures = np.zeros((len(sets), num_bins), np.uint64)
        filled = np.zeros((len(sets), num_bins), bool)
        signatures[cells], filled[cells] = sets.values[bin_starts], True

        rows, empty_bins = np.nonzero(~filled)
        num_attempts = 0
        while len(rows):
            attempts = np.arange(num_attempts, num_attempts + min(num_attempts + 2, 32))
            probes = (
                splitmix64(np.arange(num_bins)[:, None] + attempts * num_bins)
                % num_bins
            ).astype(np.int32)[empty_bins]
            hits = filled[rows[:, None], probes]
            found = hits.any(axis=1)
            source_bins = probes[found, hits[found].argmax(axis=1)]
            signatures[rows[found], empty_bins[found]] = signatures[
                rows[found], source_bins
            ]
            rows = rows[~found]
            empty_bins = empty_bins[~found]
            num_attempts = num_attempts + len(attempts)
        return signatures
