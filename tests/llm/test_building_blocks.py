"""Tests for word hashing, connected components, size-limited broadcasts and block partitioning."""

import re
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import reference_component_ids
from tests.support import get_executed_plan, spark_conf
from wattledger.llm.components import connected_components
from wattledger.llm.frames import (
    BROADCAST_BYTES_CONF,
    broadcast_if_small,
    assign_block_pairs,
    sort_into_blocks,
)
from wattledger.llm.words import (
    split_alphanumeric,
    split_on_whitespace,
    hash_word_ngrams,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    " ",
    "\t",
    "\x0b",
    "\x1c",
    "\xa0",
    "abcdefgh",
    "ijklmnop",
]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        max_size=5,
    )
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts):
    ngram_hashes = hash_word_ngrams(
        split_on_whitespace(pa.array(texts, pa.string())).hashes(),
        2,
        whole_if_short=True,
    )
    seen = set()
    for text, hashes in zip(texts, ngram_hashes, strict=True):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        seen |= set(zip(list(pairwise(words)) or words, hashes.tolist(), strict=True))
    assert (
        len(seen)
        == len({ngram for ngram, _ in seen})
        == len({ngram_hash for _, ngram_hash in seen})
    )


def test_split_alphanumeric_ignores_unicode_case_and_punctuation():
    plain, punctuated = split_alphanumeric(
        pa.array(["état c est moi", "“ÉTAT”—c’est\xa0moi!"])
    ).hashes()
    assert plain.tolist() == punctuated.tolist()


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(1)
    nodes = rng.sample(range(900), 900)
    edges = [
        *pairwise(nodes[:100]),
        *((nodes[100], node) for node in nodes[101:500]),
        (7, 7),
    ]
    edges += [(rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(250)]
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        roots = dict(
            connected_components(
                spark.createDataFrame(edges, "node long, other long")
            ).collect()
        )
    assert [roots.get(node, node) for node in range(900)] == reference_component_ids(
        range(900), edges
    )


def test_broadcast_if_small_respects_size_limit(spark):
    for limit, expected in ((6400, True), (6399, False)):
        with spark_conf(
            spark,
            {BROADCAST_BYTES_CONF: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            joined_df = spark.range(500).join(
                broadcast_if_small(spark.range(100), 8), "id"
            )
            assert ("Broadcast" in get_executed_plan(joined_df)) is expected


def test_sort_into_blocks_avoids_skew_on_identical_keys(spark):
    blocks_df = sort_into_blocks(
        spark.range(0, 8000, 1, 8).selectExpr("id DIV 8000 AS key"), "key"
    )
    assert (
        blocks_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 3000
    )


def test_block_pairs_cover_all_host_row_pairs_in_small_groups(spark):
    paired_df = assign_block_pairs(
        spark.range(120), "id", F.col("id") < 40, F.lit(4), F.lit(8)
    )
    groups = [
        sorted(row[2])
        for row in paired_df.groupBy("low", "high").agg(F.collect_list("id")).collect()
    ]
    pair_counts = Counter(pair for group in groups for pair in combinations(group, 2))
    assert all(
        pair_counts[host, other] for host in range(40) for other in range(host + 1, 120)
    )
    assert max(map(len, groups)) < 40
