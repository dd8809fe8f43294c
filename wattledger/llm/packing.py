"""Pack documents into fixed-length training windows with a target mixture of sources.

Each source is a token queue, and deficit round-robin fills consecutive windows from the queues.
Documents can be split at any token, so the deficits after any number of windows depend only on that
number. Each task can therefore resume the schedule exactly where the preceding windows left off.
Planning uses only document lengths; the token ids are shuffled once.

Sources too small to get a meaningful share of each window emit whole documents instead. They share
one pooled queue, where each is scheduled once its own deficit covers its next document.
"""

from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.arrays import slices_by_size, split_batches
from wattledger.llm.frames import (
    typed_literal,
    limit_arrow_batch_size,
    sort_into_blocks,
    stored,
)
from wattledger.llm.tokenizer import TextEncoder, default_tokenizer_file
from wattledger.operators.ordered import Ordering, RunningSum, GroupTotal, hash_fraction
from wattledger.session import materialize, get_shuffle_partitions

_TOKEN_DTYPE = np.dtype("<u4")
_TOKENIZED_SCHEMA = "doc_id long, source string, lot long, doc_tokens long, ids binary"
_SPLIT_FIELDS = "start: long, length: long, sequence_id: long, offset: long"
_CHUNK_SCHEMA = (
    f"doc_id: long, source: string, doc_tokens: long, {_SPLIT_FIELDS}, ids: binary"
)
# Shares use fixed-point arithmetic so that every task computes exactly the same schedule.
SHARE_BITS = 30
# Smaller sources would get only a few tokens per window. This also bounds the number of queues.
_DEDICATED_QUEUE_MIN_SHARE = 1 / 128


class DeficitRoundRobin:
    """Deficit round-robin schedule for filling windows from queues of known sizes.

    Within each window, queues are visited in the order in which they will be exhausted. A queue's
    deficit grows by its quantum, which is its share of the remaining capacity. It emits the integer
    part of its deficit and carries the fraction over to the next window. Capacity unused by an empty
    queue is redistributed to the others by weight, so every window except the last is full.
    """

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.sizes, self.window = list(sizes), window
        self.order = sorted(
            range(len(sizes)), key=lambda queue: sizes[queue] / weights[queue]
        )
        self.shares = {
            queue: round(
                (1 << SHARE_BITS)
                * weights[queue]
                / sum(weights[other] for other in self.order[rank:])
            )
            for rank, queue in enumerate(self.order)
        }

    def turns(
        self, queue: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the windows that receive a queue's tokens in the range ``[start, end)``.

        Also returns, for each window, the queue position and window offset at which the queue's turn starts.
        """
        window_ids = range(sum(self.sizes) // self.window + 2)
        first, last = (
            bisect_right(window_ids, pos, key=lambda n: self._sent(queue, n)[0])
            for pos in (start, end - 1)
        )
        windows = np.arange(first - 1, last + 1)
        sent, sent_by_preceding = self._sent(queue, windows)
        return windows[:-1], sent[:-1], np.diff(sent_by_preceding)

    def _sent(
        self, queue: int, num_windows: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokens emitted by a queue, and by all preceding queues, after ``num_windows`` windows."""
        remaining = sum(self.sizes)
        capacity = filled = np.minimum(num_windows * self.window, remaining)
        for current in self.order[: self.order.index(queue) + 1]:
            remaining -= self.sizes[current]
            high, low = divmod(capacity, 1 << SHARE_BITS)
            quanta = high * self.shares[current] + (
                low * self.shares[current] >> SHARE_BITS
            )
            sent = np.minimum(
                np.maximum(quanta, capacity - remaining), self.sizes[current]
            )
            capacity = capacity - sent
        return sent, filled - capacity - sent


def pack_documents(
    docs: DataFrame,
    window: int = 2048,
    targets: Mapping[str, float] | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into chunks that fill the windows.

    Each chunk has ``doc_id``, ``source``, ``doc_tokens``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian, 32 bits each). Every token
    belongs to exactly one chunk. The seed sets the document order within each source, regardless of input order.

    ``targets`` maps sources to their share of a window, which holds until a source is exhausted. The other
    sources split the remainder in proportion to their token counts. Those with less than 1/128 of all tokens
    emit whole documents, and stay within about one document of their share after any number of windows.

    Null text is treated as empty, and a null source as a separate source. A very long text is loaded whole
    by one task and spans many windows. Duplicate rows and null ids are packed like any other rows,
    extra columns are ignored, and empty input produces empty output.
    """
    targets = dict(targets or {})
    if (
        window < 1
        or min(targets.values(), default=0) < 0
        or sum(targets.values()) > 1 + 1e-9
    ):
        raise ValueError(
            "the window must be positive, and the targets shares that add up to at most 1"
        )
    encoder = TextEncoder(docs.sparkSession, tokenizer_file or default_tokenizer_file())
    keys = F.col("doc_id").cast("long"), F.col("source").cast("string")
    texts = limit_arrow_batch_size(docs).select(
        *keys, F.xxhash64(F.lit(seed), *keys, "text").alias("lot"), "text"
    )
    encoded = texts.mapInArrow(partial(_tokenize, encoder, end_id), _TOKENIZED_SCHEMA)
    tokenized = stored(
        encoded.withColumn("row", F.monotonically_increasing_id()), "token-ids"
    )

    lengths = tokenized.select("row", "source", "lot", "doc_tokens")
    queues = _Queues.of(lengths, targets)
    plan_splits = partial(
        _plan_splits,
        DeficitRoundRobin(queues.sizes, queues.weights, window),
        queues.starts,
    )
    sorted_positions = sort_into_blocks(
        materialize(_assign_token_positions(lengths, queues, seed)), "position"
    )
    splits = sorted_positions.mapInArrow(
        plan_splits, f"row long, cuts array<struct<{_SPLIT_FIELDS}>>"
    )
    return tokenized.join(splits.hint("merge"), "row").mapInArrow(
        _split_into_chunks, _CHUNK_SCHEMA
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate chunks into windows with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and padded ``ids``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    windows = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded = F.rpad(
        ids,
        window * _TOKEN_DTYPE.itemsize,
        F.lit(np.array(pad_id, _TOKEN_DTYPE).tobytes()),
    )
    return windows.select(
        "sequence_id",
        "n_tokens",
        F.col("parts.offset").alias("offsets"),
        padded.alias("ids"),
    )


class _Queues(NamedTuple):
    """The ``sources`` with a dedicated queue, and each queue's token count and weight. The pooled queue is last."""

    sources: list[str | None]
    sizes: list[int]
    weights: list[float]

    @classmethod
    def of(cls, lengths: DataFrame, targets: Mapping[str, float]) -> "_Queues":
        by_source = materialize(
            lengths.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
        )
        total = by_source.agg(F.sum("size")).first()[0] or 0
        dedicated = by_source.where(
            (F.col("size") >= total * _DEDICATED_QUEUE_MIN_SHARE)
            | F.col("source").isin(*targets)
        )
        dedicated_sizes = dict(
            sorted(
                dedicated.collect(),
                key=lambda row: (row.source is not None, row.source),
            )
        )
        queues = [
            (size, targets.get(source)) for source, size in dedicated_sizes.items()
        ]
        if pooled_size := total - sum(dedicated_sizes.values()):
            queues.append((pooled_size, None))
        remaining_share = 1 - sum(target or 0 for _, target in queues)
        untargeted_size = sum(size for size, target in queues if target is None)
        shares = [
            (
                size,
                remaining_share * size / untargeted_size if target is None else target,
            )
            for size, target in queues
        ]
        # Zero-share queues get an epsilon weight, so they are drained after the others are exhausted.
        weights = [max(share, 1e-12 * size / total) for size, share in shares]
        return cls(list(dedicated_sizes), [size for size, _ in queues], weights)

    @property
    def starts(self) -> list[int]:
        """Start offset of each queue in the global token order, followed by the end offset of the last."""
        return list(accumulate(self.sizes, initial=0))


def _tokenize(
    encoder: TextEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    end_bytes = np.array(end_id, _TOKEN_DTYPE).tobytes()
    for batch in split_batches(batches):
        ids = [
            encoded.astype(_TOKEN_DTYPE, copy=False).tobytes() + end_bytes
            for encoded in encoder.encode(batch["text"])
        ]
        token_columns = {
            "doc_tokens": [
                len(token_bytes) // _TOKEN_DTYPE.itemsize for token_bytes in ids
            ],
            "ids": ids,
        }
        yield pa.record_batch(
            {name: batch[name] for name in ("doc_id", "source", "lot")} | token_columns
        )


def _assign_token_positions(
    lengths: DataFrame, queues: _Queues, seed: int
) -> DataFrame:
    """Compute each document's ``position`` in the global token order.

    In the pooled queue, each source's deficit grows in proportion to its size, so a document is due when
    the consumed fraction of the pool equals that of its source. Each source gets its own phase offset within
    a document; otherwise all sources with the same number of documents would be due at once.
    """
    tokens = F.col("doc_tokens")
    source = F.col("source")
    keyed = lengths.withColumn("key", F.xxhash64(F.lit(seed), source))
    # ``lot`` is a hash, so its high bits split each source into evenly sized buckets.
    bucket = F.shiftright(
        "lot", 64 - get_shuffle_partitions(lengths.sparkSession).bit_length()
    )
    source_sums = Ordering(["key"], ["lot", "row"], bucket).with_columns(
        keyed, {"through": RunningSum(tokens), "source_tokens": GroupTotal(tokens)}
    )
    starts = dict(zip(queues.sources, queues.starts))
    null_start = F.lit(starts.pop(None, None))
    start = F.when(source.isNull(), null_start).otherwise(
        F.try_element_at(typed_literal(starts, "map<string, long>"), source)
    )
    due_fraction = (F.col("through") - hash_fraction("key") * tokens) / F.col(
        "source_tokens"
    )
    position = (start + F.col("through") - tokens).alias("position")
    if len(queues.sources) == len(queues.sizes):
        return source_sums.select("row", tokens, position)

    positions = materialize(
        source_sums.select("row", tokens, position, due_fraction.alias("due"))
    )
    pool = positions.where(F.isnull("position"))
    pool_sums = Ordering.balanced(pool, [], ["due", "row"]).with_columns(
        pool, {"through": RunningSum(tokens)}
    )
    pool_positions = pool_sums.select(
        "row", tokens, queues.starts[-2] + F.col("through") - tokens
    )
    return positions.where(F.isnotnull("position")).drop("due").union(pool_positions)


def _plan_splits(
    schedule: DeficitRoundRobin,
    queue_starts: Sequence[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        positions, sizes = batch["position"].to_numpy(), batch["doc_tokens"].to_numpy()
        queues = np.searchsorted(queue_starts, positions, "right") - 1
        breaks = (
            np.flatnonzero((np.diff(positions) != sizes[:-1]) | (np.diff(queues) != 0))
            + 1
        )
        for first, end in pairwise(
            sorted(
                {0, *breaks.tolist(), *(part.stop for part in slices_by_size(sizes))}
            )
        ):
            queue = int(queues[first])
            doc_bounds = (
                np.append(positions[first:end], positions[end - 1] + sizes[end - 1])
                - queue_starts[queue]
            )
            yield pa.record_batch(
                {
                    "row": batch["row"][first:end],
                    "cuts": _split_queue_range(schedule, queue, doc_bounds),
                }
            )


def _split_queue_range(
    schedule: DeficitRoundRobin, queue: int, doc_bounds: np.ndarray
) -> pa.ListArray:
    """Split the documents delimited by ``doc_bounds`` at the start of each of the queue's turns."""
    windows, turn_starts, turn_offsets = schedule.turns(
        queue, int(doc_bounds[0]), int(doc_bounds[-1])
    )
    chunk_bounds = np.union1d(doc_bounds, turn_starts[1:])
    chunk_starts = chunk_bounds[:-1]
    doc_idx, turn_idx = (
        np.searchsorted(starts, chunk_starts, "right") - 1
        for starts in (doc_bounds, turn_starts)
    )
    fields = {
        "start": chunk_starts - doc_bounds[doc_idx],
        "length": np.diff(chunk_bounds),
        "sequence_id": windows[turn_idx],
        "offset": turn_offsets[turn_idx] + chunk_starts - turn_starts[turn_idx],
    }
    offsets = np.searchsorted(chunk_bounds, doc_bounds).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk. Splits cover each document in order, so only the byte offsets need to change."""
    for docs in split_batches(batches, "ids"):
        splits = pa.RecordBatch.from_struct_array(docs["cuts"].flatten())
        doc_idx = np.repeat(np.arange(len(docs)), docs["cuts"].value_lengths())
        offsets = np.append(
            0, np.cumsum(splits["length"]) * _TOKEN_DTYPE.itemsize
        ).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(b"".join(docs["ids"].to_pylist())),
        ]
        yield pa.record_batch(
            {
                name: docs[name].take(doc_idx)
                for name in ("doc_id", "source", "doc_tokens")
            }
            | dict(zip(splits.column_names, splits.columns))
            | {"ids": pa.Array.from_buffers(pa.binary(), len(splits), buffers)}
        )
