"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

import json
import os
from collections.abc import Iterator
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Byte-level BPE pre-tokenization regex. The group lets tiktoken match most words without backtracking.
_PRETOKENIZER_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_LONG_RUN_PATTERN = r"[^ ]{500}|[\s\pZ\v\x85]{500}"


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class TextEncoder:
    """Encodes text on executors, matching the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer is loaded on the driver and broadcast, so executors do not need the file. Plain
    byte-level BPE uses tiktoken, which produces the same ids several times faster. Other tokenizers
    fall back to ``tokenizers``, as do texts with a very long word or whitespace run, which tiktoken
    cannot handle.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str) -> None:
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        hf_tokenizer = Tokenizer.from_str(config_json)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        self._general = spark.sparkContext.broadcast(hf_tokenizer)
        self._fast = spark.sparkContext.broadcast(_to_tiktoken(json.loads(config_json)))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Null text yields an empty array."""
        texts = texts.fill_null("")
        fast_encoder = self._fast.value
        for text, has_long_run in zip(
            texts, pc.match_substring_regex(texts, _LONG_RUN_PATTERN).to_pylist()
        ):
            if fast_encoder is None or has_long_run:
                yield np.array(
                    self._general.value.encode(
                        text.as_py(), add_special_tokens=False
                    ).ids,
                    np.uint32,
                )
            else:
                yield fast_encoder.encode_to_numpy(text.as_py(), allowed_special="all")


def _to_tiktoken(config: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_bpe(config):
        return None
    # The vocabulary maps visible Latin-1 bytes to themselves and the rest to code points starting at U+0100.
    code_points = count(256)
    char_to_byte = {
        chr(byte if chr(byte).isprintable() and byte != 32 else next(code_points)): byte
        for byte in range(256)
    }
    added_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocabulary
        if token not in added_tokens
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=_PRETOKENIZER_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=added_tokens,
    )


def _is_plain_byte_bpe(config: dict) -> bool:
    """Return whether this is a byte-level BPE with no normalization or prefixing, and with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
    ) != ("BPE", "ByteLevel", True):
        return False
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merge_ids = (
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    )
    has_all_bytes = sum(len(token) == 1 for token in model["vocab"]) == 256
    return (
        not any(unsupported_options)
        and has_all_bytes
        and all(prev_id < next_id for prev_id, next_id in pairwise(merge_ids))
    )
