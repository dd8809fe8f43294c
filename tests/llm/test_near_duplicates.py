"""Tests for near-duplicate grouping, checked against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    sorted_tuples,
    make_text,
    reference_component_ids,
    words,
)
from tests.support import spark_conf
from wattledger.llm.frames import BROADCAST_BYTES_CONF
from wattledger.llm.minhash import MinHash
from wattledger.llm.near_duplicates import (
    _merge_overlapping_buckets,
    _prune_unmatchable_nodes,
    drop_near_duplicates,
    group_near_duplicates,
)


def reference_groups(rows, shingle_size):
    def get_shingles(text):
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    ids = [row[0] for row in rows]
    sets = [get_shingles(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    return [
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for doc_id, shingles, component_id in zip(
            ids, sets, reference_component_ids(ids, edges)
        )
    ]


def make_edge_case_texts():
    """Build a chain of overlapping texts, edits on both sides of the similarity threshold, and boilerplate-heavy texts."""
    rng = Random(5)
    chain = words(300, 1)
    original = words(120, 2)
    boilerplate = make_text(100, 3)
    texts = [" ".join(chain[start : start + 100]) for start in range(0, 200, 10)]
    for _ in range(40):
        edited = list(original)
        for position in rng.sample(range(120), rng.randrange(5)):
            edited[position] = "edit"
        texts.append(" ".join(edited))
    texts += [
        f"{boilerplate} {make_text(rng.randrange(5, 60), n % 25)}" for n in range(50)
    ]
    threshold_words = words(104, 4)
    texts += [
        " ".join(threshold_words[:103]),
        " ".join(threshold_words[:83]),
        " ".join(threshold_words[22:]),
    ]
    return rng.sample(texts, len(texts))


EDGE_CASE_ROWS = [
    *[
        (1000, None),
        (1001, ""),
        (1002, " \n"),
        (1003, "Two words"),
        (1004, "two\tWORDS "),
        (1005, "É"),
        (1006, "é"),
    ],
    *[
        (None, "two words"),
        (None, "only a null id"),
        (1007, "same id"),
        (1007, "same id"),
        (1007, "another text"),
    ],
]


def test_groups_match_brute_force_with_small_blocks_and_broadcast_disabled(spark):
    rows = [*enumerate(make_edge_case_texts()), *EDGE_CASE_ROWS]
    with spark_conf(spark, {BROADCAST_BYTES_CONF: 0}):
        grouped_df = group_near_duplicates(
            documents(spark, rows), MinHash(shingle_words=4), block_shingles=1500
        )
        assert sorted_tuples(grouped_df.collect()) == sorted_tuples(
            reference_groups(rows, 4)
        )


def test_groups_similar_pair_when_hub_of_their_only_bucket_matches_neither(spark):
    boilerplate = make_text(100, 0)
    minhash = MinHash(bands=1, band_size=1)
    texts = [
        boilerplate,
        *(f"{boilerplate} {make_text(100, seed)}" for seed in range(1, 50)),
    ]
    buckets = minhash.buckets(minhash.shingle_sets(pa.array(texts))).values.tolist()
    colliding_text = texts[buckets.index(buckets[0], 1)]
    rows = [
        (1, boilerplate),
        (2, colliding_text),
        (3, colliding_text.rpartition(" ")[0]),
    ]
    grouped_df = group_near_duplicates(documents(spark, rows), minhash)
    assert dict(grouped_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 2,
        3: 2,
    }


@pytest.mark.parametrize("size", [5, 50, 2000])
def test_signatures_estimate_jaccard_similarity_even_with_mostly_empty_bins(size):
    minhash, texts = MinHash(shingle_words=1), []
    for seed in range(100):
        tokens = words(size, seed)
        texts += [" ".join(tokens), " ".join(tokens[: size * 4 // 5])]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    matches = signatures[0::2] == signatures[1::2]
    assert np.mean(matches) == pytest.approx(0.8, abs=0.015)
    buckets = minhash.buckets(minhash.shingle_sets(pa.array(texts))).values.reshape(
        100, 2, minhash.bands
    )
    assert np.mean(buckets[:, 0] == buckets[:, 1]) == pytest.approx(
        0.8**minhash.band_size, abs=0.03
    )


def test_prunes_nodes_that_share_only_boilerplate_from_large_bucket(spark):
    boilerplate = list(range(100))
    rows = [
        (n, n, 120, [*boilerplate, *range(1000 * n, 1000 * n + 20)])
        for n in range(1, 200)
    ]
    rows += [
        (500, 500, 120, [*boilerplate, *range(7010, 7030)]),
        (501, 8, 120, [*boilerplate, *range(8001, 8021)]),
    ]
    schema = "node long, root long, size long, shingles array<long>"
    candidates_df = _prune_unmatchable_nodes(
        spark.createDataFrame(rows, schema), MinHash()
    )
    assert sorted(node for (node,) in candidates_df.collect()) == [7, 500]


def test_merges_high_overlap_buckets_and_keeps_low_overlap_buckets_separate(spark):
    rng = Random(0)
    nodes_by_bucket = {-band: rng.sample(range(100), 60) for band in range(1, 21)}
    nodes_by_bucket |= {
        -100 - i: [1000, *range(1001 + 50 * i, 1051 + 50 * i)] for i in range(4)
    }
    rows = [
        (bucket, node, 44, node)
        for bucket, nodes in nodes_by_bucket.items()
        for node in nodes
    ]
    input_df = spark.createDataFrame(
        rows, "bucket long, node long, size long, root long"
    )
    members_df, buckets_df = _merge_overlapping_buckets(input_df, block_shingles=3000)
    merged_buckets = {}
    for row in members_df.join(buckets_df, "bucket").collect():
        merged_buckets.setdefault(row.bucket, []).append(row.node)
    low_overlap_buckets = [
        nodes for bucket, nodes in nodes_by_bucket.items() if bucket <= -100
    ]
    assert sorted(map(sorted, merged_buckets.values())) == [
        list(range(100)),
        *low_overlap_buckets,
    ]


def make_templated_texts(count):
    """Simulate product pages with a 400-word template in which every 13th word has three variants."""
    rng, template = Random(0), words(400, 0)
    pages = (
        [word + rng.choice("abc") * (n % 13 == 0) for n, word in enumerate(template)]
        for _ in range(count)
    )
    return list(map(" ".join, pages))


def reference_groups_by_matmul(texts):
    sets = MinHash().shingle_sets(pa.array(texts))
    columns = np.unique(sets.values, return_inverse=True)[1]
    matrix = np.zeros((len(texts), columns.max() + 1), np.float32)
    matrix[sets.owners, columns] = 1
    overlaps = matrix @ matrix.T
    edges = np.argwhere(
        np.triu(9 * overlaps >= 4 * (sets.sizes + sets.sizes[:, None]), 1)
    )
    return reference_component_ids(range(len(texts)), edges.tolist())


def test_groups_match_brute_force_for_templated_texts_with_few_duplicates(spark):
    texts = make_templated_texts(800)
    texts += [text.replace("a ", "b ", 8) for text in texts[:60]]
    grouped_rows = sorted(
        group_near_duplicates(documents(spark, enumerate(texts))).collect()
    )
    assert (
        [row.component_id for row in grouped_rows]
        == reference_groups_by_matmul(texts)
        != list(range(len(texts)))
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    long_text = make_text(150_000, 0)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (8, long_text),
            (9, f"{long_text} more"),
            (8, f"{long_text} other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted_tuples(
        deduplicated_df.select("doc_id", "root").collect()
    ) == sorted_tuples(
        (doc_id, "extra")
        for doc_id in (1000, 1001, 1002, 1003, 1005, 1006, None, 1007, 1007, 8)
    )


def test_handles_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
