"""Tests for deterministically shuffling documents into shards."""

import re
import struct
from statistics import correlation

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import documents, sorted_tuples, make_text
from tests.support import get_executed_plan
from wattledger.llm.queries import shuffled_shards
from wattledger.llm.sharding import (
    assign_shards,
    number_documents,
    permute_index,
    write_shards,
)

ROWS = [(n // 2 - 9, make_text(3, n)) for n in range(96)]
ROWS += [(None, None), (None, ""), (5, "x" * 3_000_000), (7, "a"), (7, "a")]


@pytest.mark.parametrize("size", [1, 2, 3, 5, 64, 65, 1025])
def test_permute_index_is_bijective(spark, size):
    positions = (
        spark.range(size).select(permute_index(F.col("id"), size, seed=3)).collect()
    )
    assert sorted(position for (position,) in positions) == list(range(size))


def test_permute_index_decorrelates_adjacent_indices_over_large_range(spark):
    size = 3 * 10**11
    positions = [
        position
        for (position,) in spark.range(2000)
        .select(permute_index(F.col("id"), size, seed=0))
        .collect()
    ]
    assert (
        len(set(positions)) == 2000
        and 0 <= min(positions) < 0.01 * size < 0.99 * size < max(positions) < size
    )
    assert abs(correlation(positions[:-1], positions[1:])) < 0.1


def test_shards_are_balanced_contiguous_and_independent_of_input_order(spark):
    columns = ["doc_id", "text", "shard", "slot"]
    sharded_df = assign_shards(documents(spark, ROWS), 8)
    rows = sharded_df.select(*columns).collect()
    assert sorted_tuples(row[:2] for row in rows) == sorted_tuples(ROWS)
    assert sorted(row.slot * 8 + row.shard for row in rows) == list(range(len(ROWS)))
    assert not re.search("Python|Arrow|Window", get_executed_plan(sharded_df))

    reordered_docs = number_documents(documents(spark, ROWS[::-1], partitions=5))
    assert sorted_tuples(
        reordered_docs.in_shards(8).select(*columns).collect()
    ) == sorted_tuples(rows)
    assert sorted_tuples(
        reordered_docs.in_shards(8, seed=1).select(*columns).collect()
    ) != sorted_tuples(rows)


def reference_feistel_position(index, size, seed=0):
    """Permute an index with a cycle-walking Feistel network.

    Hashes are chained to match Spark, which uses the hash of each value as the seed for the next.
    """
    bits = max(2, (size - 1).bit_length())
    high_size = 2 ** (bits // 2)
    low_size = 2 ** (bits - bits // 2)
    while True:
        for round_number in range(1, 9):
            (high, low), round_hash = divmod(index, low_size), 42
            for packed in (
                struct.pack("<i", seed),
                struct.pack("<i", round_number),
                struct.pack("<q", low),
            ):
                round_hash = xxhash.xxh64_intdigest(packed, round_hash)
            index = low * high_size + (high ^ round_hash % high_size)
        if index < size:
            return index


def test_shuffled_shards_matches_reference_feistel_permutation(spark, tmp_path):
    documents(spark, [(3 * n, make_text(2, n)) for n in range(70)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assignments = [
        (row.slot, row.shard)
        for row in sorted(shuffled_shards(spark, str(tmp_path)).collect())
    ]
    assert assignments == [
        divmod(reference_feistel_position(n, 70), 8) for n in range(70)
    ]


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(assign_shards(documents(spark, ROWS[:90]), 3), f"{tmp_path}/shards")
    for shard in range(3):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []
