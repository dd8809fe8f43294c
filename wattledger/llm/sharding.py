"""Deterministically shuffle a corpus into equal-sized shards using a Feistel permutation of row numbers.

Rows are numbered once. A row's shard and slot are then a function of its row number, the row count
and a seed, so a new epoch or a different shard count needs no sort and no lookup table.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import block_offsets, sort_into_blocks, stored

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_FEISTEL_ROUNDS = 8
# At least half of the domain is valid row numbers, so a longer cycle walk has a probability of 2 ** -128.
_MAX_CYCLE_WALK_STEPS = 128


@dataclass(frozen=True)
class NumberedCorpus:
    """Persisted documents with a contiguous ``row_number`` from 0 to ``size - 1``."""

    rows: DataFrame
    size: int

    def in_shards(self, num_shards: int, seed: int = 0) -> DataFrame:
        """Add ``shard`` and a zero-based ``slot`` within it. Shard sizes differ by at most one row."""
        if num_shards < 1:
            raise ValueError("there must be at least one shard")
        position = F.col("slot")
        shuffled = self.rows.withColumn(
            "slot", permute_index(F.col("row_number"), self.size, seed)
        )
        return shuffled.withColumns(
            {
                "shard": (position % num_shards).cast("int"),
                "slot": F.call_function("div", position, F.lit(num_shards)),
            }
        )


def number_documents(docs: DataFrame, content: str = "text") -> NumberedCorpus:
    """Assign row numbers ordered by ``doc_id`` (nulls first), then by a hash of the ``content`` column."""
    sorted_docs = sort_into_blocks(docs, "doc_id", F.xxhash64(content))
    with_ids = stored(
        sorted_docs.withColumn("row_number", F.monotonically_increasing_id()),
        "numbered",
    )
    row_id = F.col("row_number")
    partition_offset, size = block_offsets(
        with_ids, F.shiftright(row_id, _ROW_BITS), F.lit(1)
    )
    return NumberedCorpus(
        with_ids.withColumn(
            "row_number", partition_offset + row_id.bitwiseAND((1 << _ROW_BITS) - 1)
        ),
        size,
    )


def assign_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, content: str = "text"
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to each document, overwriting existing columns with those names.

    The result is independent of input order and partitioning. Every row gets a unique position,
    including duplicate rows and rows with a null id or text. Identical texts are shuffled like any
    others. Shards are balanced by row count rather than bytes, so a very long text counts as one row.
    Empty input produces empty output. To assign shards without shuffling the text itself, pass rows
    with a digest column instead and set ``content`` to its name.
    """
    return number_documents(docs, content).in_shards(num_shards, seed)


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write one new directory per shard. Reading its files in name order yields the rows in slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute_index(index: Column, size: int, seed: int) -> Column:
    """Map ``index`` through a pseudo-random permutation of 0 to ``size - 1``.

    A Feistel network permutes all integers of the same bit width. Reapplying it while the result is
    out of range (cycle walking) restricts the permutation to the target range.
    """
    bits = max(2, (size - 1).bit_length())
    high_bits, low_bits = bits // 2, bits - bits // 2

    def apply_round(value: Column, round_number: Column) -> Column:
        low = value.bitwiseAND((1 << low_bits) - 1)
        mask = F.xxhash64(F.lit(seed), round_number, low).bitwiseAND(
            (1 << high_bits) - 1
        )
        return F.shiftleft(low, high_bits).bitwiseOR(
            F.shiftright(value, low_bits).bitwiseXOR(mask)
        )

    def apply_feistel(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_round
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
        apply_feistel(index.cast("long")),
        lambda value, _: F.when(value < size, value).otherwise(apply_feistel(value)),
        lambda value: F.when(value < size, value).otherwise(
            F.raise_error(F.lit("the cycle walk did not end"))
        ),
    )
