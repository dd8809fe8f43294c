"""Vectorized tokenization of text into 64-bit word and n-gram hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattledger.llm.arrays import RaggedArray, splitmix64

# Lookup tables that map each UTF-8 byte to whether it is part of a word.
_NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC_TABLE = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)
# Punctuation and spaces in the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Scripts written without spaces between words, and the full-width punctuation used with them.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}]"
)
_FULL_WIDTH_PUNCTUATION = (
    r"[\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
)
# Mask n keeps the first n of eight bytes and pads the rest with 0xFF, which never occurs in valid UTF-8.
_PADDING_MASKS = np.array(
    [(1 << 64) - (1 << 8 * num_bytes) for num_bytes in range(9)], np.uint64
)
_HASH_BASE = 0x9E3779B97F4A7C15


class WordSpans:
    """Byte offsets and lengths of the words in an array of texts. A null text has no words."""

    def __init__(self, texts: pa.Array, word_byte_table: bytes) -> None:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        data = b" ".join([b"", *encoded, b" " * 8])
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[0::2]
        self._lengths = boundaries[1::2] - self._starts
        self._offsets = np.searchsorted(
            self._starts, np.cumsum([0, *(len(text) + 1 for text in encoded)])
        )
        self._eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hashes(self) -> RaggedArray:
        """Return the hash of each full word, grouped by text."""
        sums = self._read(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        chunks = RaggedArray.of_ranges(
            np.ones(len(long_words), np.int64), (self._lengths[long_words] - 1) // 8
        )
        word_indices = long_words[chunks.owners]
        byte_offsets = 8 * chunks.values
        chunk_values = self._read(
            self._starts[word_indices] + byte_offsets,
            self._lengths[word_indices] - byte_offsets,
        )
        sums[long_words] += chunks.holding(
            splitmix64(chunk_values + splitmix64(byte_offsets))
        ).sums(np.uint64)
        return RaggedArray(splitmix64(sums), self._offsets)

    def stems(self, length: int) -> RaggedArray:
        """Hash the first ``length`` bytes (at most eight) of each word, skipping shorter words."""
        starts = RaggedArray(self._starts, self._offsets).where(self._lengths >= length)
        return starts.holding(splitmix64(~self._read(starts.values, length)))

    def _read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return self._eight_bytes[starts] | _PADDING_MASKS[np.minimum(lengths, 8)]


def split_on_whitespace(texts: pa.Array) -> WordSpans:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return WordSpans(pc.ascii_lower(texts), _NON_WHITESPACE_TABLE)


def split_alphanumeric(texts: pa.Array) -> WordSpans:
    """Lowercase the texts and tokenize on whitespace and punctuation."""
    return WordSpans(
        pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "),
        _ALPHANUMERIC_TABLE,
    )


def split_alphanumeric_or_characters(texts: pa.Array) -> WordSpans:
    """Tokenize like ``split_alphanumeric``, but treat each character of an unspaced script as a word."""
    return split_alphanumeric(
        pc.replace_substring_regex(
            texts, f"({_UNSPACED_SCRIPTS})|{_FULL_WIDTH_PUNCTUATION}", r" \1 "
        )
    )


class RollingHash:
    """Karp-Rabin rolling hash that hashes a word n-gram of any length in constant time."""

    def __init__(self, word_hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(len(word_hashes), _HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(
            np.full(len(word_hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return splitmix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )


def hash_word_ngrams(
    word_hashes: RaggedArray, ngram_size: int, whole_if_short: bool = False
) -> RaggedArray:
    """Return the hashes of all word n-grams in each text, in order.

    A text shorter than ``ngram_size`` yields no n-grams or, with ``whole_if_short``, one n-gram of all its words.
    """
    sizes = word_hashes.sizes
    starts = RaggedArray.of_ranges(
        word_hashes.offsets[:-1],
        np.maximum(sizes - ngram_size + 1, whole_if_short & (sizes > 0)),
    )
    lengths = np.repeat(np.minimum(sizes, ngram_size), starts.sizes)
    return starts.holding(RollingHash(word_hashes.values).of(starts.values, lengths))
