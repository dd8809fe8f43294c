"""Tests for benchmark leak detection, with greedy string tiling checked against a brute-force reference."""

from collections import Counter
from itertools import product, takewhile
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, sorted_tuples, make_text, words
from wattledger.llm.arrays import splitmix64
from wattledger.llm.decontamination import (
    TilingConfig,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wattledger.llm.queries import benchmark_contamination
from wattledger.llm.tiling import greedy_string_tiling

ITEM_WORDS = words(40, 0)


def part(start, end):
    return " ".join(ITEM_WORDS[start:end])


BENCHMARK_ITEMS = [
    (7, part(0, 40)),
    (7, part(0, 40)),
    (8, part(0, 40)),
    (None, make_text(10, 1)),
    (9, None),
    (10, "?!"),
]
ROWS = [
    (1, f"{make_text(100_000, 2)} {part(0, 40).upper().replace(' ', ', ')}"),
    (2, f"{part(30, 40)} and {part(5, 30)} {part(0, 5)}"),
    (3, f"{part(0, 12)} {make_text(5, 3)} {part(20, 28)}"),
    (4, " ".join([part(0, 19)] * 3)),
    (5, " ".join(part(start, start + 3) for start in range(36, -1, -3))),
    *[
        (6, None),
        (6, ""),
        (6, "?!"),
        (None, make_text(10, 1)),
        (None, "clean"),
        (3, "clean"),
    ],
    *2 * [(11, part(0, 30))],
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def reference_tiles(text, item, min_words):
    text, item = list(text), list(item)

    def match_length(offsets):
        pairs = zip(item[offsets[0] :], text[offsets[1] :])
        return len(
            list(
                takewhile(
                    lambda pair: pair[0] is not None and pair[0] == pair[1], pairs
                )
            )
        )

    while (
        text
        and (
            size := match_length(
                best := max(
                    product(range(len(item)), range(len(text))), key=match_length
                )
            )
        )
        >= min_words
    ):
        item[best[0] : best[0] + size] = text[best[1] : best[1] + size] = [None] * size
        yield best[1], best[0], size


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), max_size=30),
    st.lists(st.integers(0, 2), min_size=1, max_size=20),
    st.integers(1, 4),
)
def test_tiling_picks_longest_unmarked_match_first(text, item, min_words):
    tiles = greedy_string_tiling(
        splitmix64(np.array(text, int)), splitmix64(np.array(item)), min_words
    )
    assert tiles == list(reference_tiles(text, item, min_words))


def test_long_run_of_repeated_word_yields_single_tile():
    assert greedy_string_tiling(
        splitmix64(np.zeros(500_000, int)), splitmix64(np.zeros(2000, int)), 4
    ) == [(0, 0, 2000)]


@pytest.mark.parametrize("tiling", [TilingConfig(), TilingConfig(block_bytes=500)])
def test_flags_reordered_and_partial_copies_but_not_short_fragments(
    spark, benchmark, tiling
):
    contaminated = [
        (1, 7, 1.0),
        (2, 7, 1.0),
        (3, 7, 0.5),
        (None, None, 1.0),
        (11, 7, 0.75),
        (11, 7, 0.75),
    ]
    expected = [(doc_id, True, *leak) for doc_id, *leak in contaminated] + [
        (doc_id, False, None, 0.0) for doc_id in (4, 5, 6, 6, 6, None, 3)
    ]
    assert sorted_tuples(
        flag_contaminated(documents(spark, ROWS), benchmark, tiling).collect()
    ) == sorted_tuples(expected)


def test_detects_short_items_and_items_without_spaces(spark):
    items_df = spark.createDataFrame(
        enumerate(["Who wrote Hamlet?", "晨星在哪一年升起，又在何时落下？"]),
        "item_id long, text string",
    )
    texts = [
        "So who wrote HAMLET, then",
        "who wrote this Hamlet",
        "请问又在何时落下,晨星在哪一年升起呢",
        "晨星今年不会落下",
    ]
    flagged_df = flag_contaminated(documents(spark, enumerate(texts)), items_df)
    assert [row[2:] for row in sorted(flagged_df.collect())] == [
        (0, 1),
        (None, 0),
        (1, 1),
        (None, 0),
    ]


def test_seed_prefilter_has_no_false_negatives(spark, tmp_path):
    rng = Random(1)
    items = [rng.choices("abc", k=length) for length in (3, 4, 7, 8, 12, 15)]
    texts = [rng.choices("abcc", k=n % 16) for n in range(300)]
    documents(spark, enumerate(map(" ".join, texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items_df = spark.createDataFrame(
        enumerate(map(" ".join, items)), "item_id long, text string"
    )
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    def reference_contamination(text):
        tilings = [
            (reference_tiles(text, item, min(4, len(item))), len(item))
            for item in items
        ]
        coverages = [
            sum(tile[2] for tile in tiles) / length for tiles, length in tilings
        ]
        return (
            (True, coverages.index(max(coverages)), max(coverages))
            if max(coverages) >= 0.5
            else (False, None, 0)
        )

    flagged = sorted(benchmark_contamination(spark, str(tmp_path)).collect())
    assert [row[1:] for row in flagged] == list(map(reference_contamination, texts))


def test_find_leaks_reports_tile_positions(spark, benchmark):
    leaks = find_leaks(documents(spark, ROWS[1:2]), benchmark).collect()
    assert {leak.item_id: leak.tiles for leak in leaks} == dict.fromkeys(
        (7, 8), [(11, 5, 25), (0, 30, 10), (36, 0, 5)]
    )


def test_drop_contaminated_preserves_clean_rows_with_null_or_duplicate_ids(
    spark, benchmark
):
    clean_df = drop_contaminated(documents(spark, ROWS), benchmark)
    assert Counter(clean_df.collect()) == Counter(
        documents(spark, [*ROWS[3:8], *ROWS[9:11]]).collect()
    )


def test_handles_empty_documents_or_benchmark(spark, benchmark):
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(documents(spark, ROWS), benchmark.limit(0)).count() == len(
        ROWS
    )
