"""Tests for hard negative mining against brute-force scoring, and for the threshold algorithm's early termination."""

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import table
from tests.support import get_executed_plan
from wattledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from wattledger.llm.threshold_search import TopKInRange, SortedLists

LABELLED_VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)


def reference_triplets(rows, anchor_stride):
    quantized = {
        (vec_id, label, tuple(math.floor(256 * x) for x in vector))
        for vec_id, vector, label in rows
    }
    triplets = []
    for anchor, anchor_label, query in (
        row for row in quantized if row[0] % anchor_stride == 0
    ):
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id, label)
            for vec_id, label, vector in quantized
            if vec_id != anchor
        ]
        ranked = [
            (vec_id, -score, label == anchor_label)
            for score, vec_id, label in sorted(scored)
        ]
        for positive, positive_score, _ in [row for row in ranked if row[2]][:5]:
            negatives = [
                (vec_id, score)
                for vec_id, score, same_label in ranked
                if not same_label
                and 30 * positive_score <= 100 * score <= 90 * positive_score
            ]
            triplets += [
                (anchor, positive, rank, vec_id, positive_score, score)
                for rank, (vec_id, score) in enumerate(negatives[:10], 1)
            ]
    return sorted(triplets)


def run_mining(spark, rows, anchor_stride, config=MiningConfig()):
    return mine_hard_negatives(
        table(spark, LABELLED_VECTOR_SCHEMA, rows),
        F.col("vec_id") % anchor_stride == 0,
        config,
    )


@pytest.mark.parametrize(
    "mining", [MiningConfig(), MiningConfig(block_rows=70, block_anchors=16)]
)
def test_triplets_match_brute_force_with_ties_and_edge_cases(spark, mining):
    rng = np.random.default_rng(0)
    discrete = rng.integers(-2, 3, (150, 4)) / 256
    continuous = rng.normal(size=(150, 12))
    vectors = [
        *discrete.tolist(),
        *continuous.tolist(),
        *100 * [continuous[0].tolist()],
        [],
        [0.0],
        [1.0] * 5000,
        [2e6, -2e6],
    ]
    rows = [
        (n - 50, vector, int(rng.choice([0, 0, 0, 1, 2])))
        for n, vector in enumerate(vectors)
    ]
    rows += [
        (1000, [], 0),
        (1010, [0.0, 0.0], 1),
        (1020, [4e6, -4e6], 0),
        (1030, [1.0], 7),
        rows[0],
        rows[1],
    ]
    rows += [
        (1040, [1.0, 1.0], 8),
        (1041, [-1.0, -1.0], 8),
        (1042, [3e6, -3e6], 0),
        (1043, [2e6, -2e6], 1),
    ]
    invalid_vectors = [None, [1.0, None], [1.0, math.nan], [-math.inf], [1e300]]
    invalid_rows = [
        *((2000 + 10 * n, vector, 0) for n, vector in enumerate(invalid_vectors)),
        (None, [1.0], 0),
        (3000, [1.0], None),
    ]

    result = run_mining(spark, [*rows, *invalid_rows, (1030, [2.0], 9)], 10, mining)
    assert sorted(result.collect()) == reference_triplets(rows, 10)
    assert "Cartesian" not in get_executed_plan(
        result
    ) and "NestedLoop" not in get_executed_plan(result)


def test_score_range_bounds_are_inclusive(spark):
    rows = [
        (0, [1 / 256], 0),
        (1, [100 / 256], 0),
        *((n, [n / 256], 1) for n in (29, 30, 90, 91)),
    ]
    assert sorted(run_mining(spark, rows, 100).collect()) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.integers(0, 10**6),
    st.integers(0, 200),
    st.integers(1, 3),
    st.integers(-9, 9),
    st.integers(-2, 20),
)
def test_early_termination_returns_exact_top_k_including_ties(
    seed, size, dimensions, low, span
):
    rng = np.random.default_rng(seed)
    ids = rng.permutation(size)
    vectors = rng.integers(-3, 4, (size, dimensions))
    query = rng.integers(-2, 3, dimensions)
    excluded = rng.random(size) < 0.3
    collectors = [TopKInRange(3), TopKInRange(4, low, low + span)]
    SortedLists(ids, vectors).search(query, collectors, excluded)
    ranked = sorted(zip(-vectors[~excluded] @ query, ids[~excluded]))
    for top_k in collectors:
        in_range = [
            (vec_id, -score)
            for score, vec_id in ranked
            if top_k.low <= -score <= top_k.high
        ]
        assert list(zip(top_k.ids, top_k.scores)) == in_range[: top_k.count]


def test_search_scores_few_rows_when_few_dimensions_dominate():
    rng = np.random.default_rng(1)
    vectors = rng.integers(-1000, 1000, (50_000, 8))
    query = np.array([900, -700, 0, 1, 0, -1, 0, 0])
    top_k = TopKInRange(5)
    num_scored = SortedLists(np.arange(50_000), vectors).search(
        query, [top_k], np.zeros(50_000, bool)
    )
    assert top_k.scores.tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert num_scored < 2500


def test_empty_input_no_anchors_and_invalid_config(spark):
    assert (
        run_mining(spark, [], 1).collect()
        == run_mining(spark, [(1, [1.0], 0)], 2).collect()
        == []
    )
    with pytest.raises(ValueError):
        MiningConfig(low_percent=95)
