"""Tests for sequence packing: token ID round trips, per-window source mixture and deficit round-robin scheduling."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sorted_tuples, make_text
from tests.support import read_rows, spark_conf
from wattledger.llm.packing import (
    SHARE_BITS,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from wattledger.llm.queries import mixture_packing
from wattledger.llm.tokenizer import TextEncoder, default_tokenizer_file
from wattledger.operators.ordered import SLICE_ROWS_CONF

EDGE_CASE_TEXTS = [
    "",
    " a  b \n\n c\t",
    "it's I'LL 123x",
    "晨星 🔌 e\u0301\x85\xa0\x1c",
    "a<|endoftext|> b",
]
EDGE_CASE_TEXTS += ["x" * 9000, " \n" * 600_000]


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def reference_deficit_round_robin(schedule):
    """Simulate deficit round-robin one window at a time, with a deficit counter per queue."""
    remaining, deficits, window = list(schedule.sizes), Counter(), 0
    while capacity := min(schedule.window, sum(remaining)):
        offset = 0
        for turn, queue in enumerate(schedule.order):
            deficits[queue] += (capacity - offset) * schedule.shares[queue]
            min_tokens = (
                capacity
                - offset
                - sum(
                    remaining[later_queue] for later_queue in schedule.order[turn + 1 :]
                )
            )
            num_tokens = min(
                max(deficits[queue] >> SHARE_BITS, min_tokens), remaining[queue]
            )
            yield from ((queue, window, offset + i) for i in range(num_tokens))
            deficits[queue] -= num_tokens << SHARE_BITS
            remaining[queue] -= num_tokens
            offset += num_tokens
        window += 1


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1, 90), st.floats(0.001, 1)), min_size=1, max_size=6
    ),
    st.integers(1, 20),
    st.data(),
)
def test_schedule_matches_reference_from_any_start_position(queues, window, data):
    schedule = DeficitRoundRobin(*zip(*queues), window)
    tokens = list(reference_deficit_round_robin(schedule))
    assert [token[1:] for token in tokens] == [
        divmod(position, window) for position in range(sum(schedule.sizes))
    ]
    for queue, size in enumerate(schedule.sizes):
        start = data.draw(st.integers(0, size - 1))
        windows, turn_starts, offsets = schedule.turns(queue, start, size)
        turn_indices = np.searchsorted(turn_starts, range(start, size), "right") - 1
        placements = zip(
            windows[turn_indices],
            offsets[turn_indices] + np.arange(start, size) - turn_starts[turn_indices],
        )
        assert (
            list(placements)
            == [token[1:] for token in tokens if token[0] == queue][start:]
        )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, name):
    tokenizer_file = str(Path(default_tokenizer_file()).with_name(name))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"a{chr(code_point)}1 {chr(code_point)} b"
            for code_point in range(0, 0xD800, 13)
        ),
    ]
    expected = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    assert [
        ids.tolist()
        for ids in TextEncoder(spark, tokenizer_file).encode(pa.array(texts))
    ] == [encoding.ids for encoding in expected]


def test_packs_each_token_once_and_fills_all_but_last_window(spark):
    texts = [
        None,
        *EDGE_CASE_TEXTS[:5],
        make_text(20_000, 0),
        *(make_text(n, n) for n in range(60)),
    ]
    rows = [
        (n, text, None, [None, "a", "b", f"rare {n}"][n % 4])
        for n, text in enumerate(texts)
    ]
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        packed_df = pack_documents(documents(spark, rows), window=512)
        segments = packed_df.collect()
        sequences = sorted(assemble_sequences(packed_df, 512, pad_id=9).collect())
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    ids_by_doc = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        assert (segment.start, segment.length) == (
            len(ids_by_doc[segment.doc_id]),
            len(decode_token_ids(segment.ids)),
        )
        ids_by_doc[segment.doc_id] += decode_token_ids(segment.ids)
    assert ids_by_doc == {
        n: [*tokenizer.encode(text or "").ids, 1] for n, text in enumerate(texts)
    }
    assert all(
        segment.doc_tokens == len(ids_by_doc[segment.doc_id]) and segment.length > 0
        for segment in segments
    )

    segments.sort(key=lambda segment: (segment.sequence_id, segment.offset))
    *starts, total = accumulate((segment.length for segment in segments), initial=0)
    assert [(segment.sequence_id, segment.offset) for segment in segments] == [
        divmod(start, 512) for start in starts
    ]
    padded_ids = decode_token_ids(b"".join(segment.ids for segment in segments)) + [
        9
    ] * (-total % 512)
    assert (
        decode_token_ids(b"".join(sequence.ids for sequence in sequences)) == padded_ids
    )


def test_windows_match_target_mixture_until_source_is_exhausted(spark):
    rows = [(n, "a" + " a" * 98, None, "xyz"[n % 3]) for n in range(30)]
    segments = pack_documents(
        documents(spark, rows), window=64, targets={"x": 0.7, "absent": 0.0}
    ).collect()
    counts_by_window = defaultdict(Counter)
    for segment in segments:
        counts_by_window[segment.sequence_id][segment.source] += segment.length
    for window in range(22):
        assert counts_by_window[window] == pytest.approx(
            {"x": 44.8, "y": 9.6, "z": 9.6}, abs=1
        )
    assert sum(counts_by_window[window]["x"] for window in range(20)) == pytest.approx(
        20 * 44.8, abs=1
    )
    assert all(
        counts_by_window[window] == {"y": 32, "z": 32} for window in range(24, 46)
    )


@pytest.mark.parametrize("hot_documents", [0, 4000])
def test_small_sources_keep_their_shares_across_windows(spark, hot_documents):
    small_sources = [None, *(f"site {n}" for n in range(199))]
    rows = [
        (n, "a a a", None, source)
        for n, source in enumerate(
            small_sources * 60 + ["site 150 hot"] * hot_documents
        )
    ]
    segments = pack_documents(documents(spark, rows), window=400).collect()
    counts_by_window = defaultdict(Counter)
    for segment in segments:
        counts_by_window[segment.sequence_id][segment.source] += segment.length
    for num_windows, cumulative_counts in enumerate(
        accumulate(counts_by_window[window] for window in range(len(counts_by_window))),
        start=1,
    ):
        assert all(
            abs(
                cumulative_counts[source] - 4 * 60 * num_windows / len(counts_by_window)
            )
            <= 4
            for source in small_sources
        )
    for counts in counts_by_window.values():
        assert len(counts) > 50 and counts.total() == 400
        assert counts["site 150 hot"] == pytest.approx(
            400 * hot_documents / len(rows), abs=1
        )


def test_many_skewed_sources_stay_within_about_one_document_of_their_shares(spark):
    rng = Random(0)
    sources = [
        f"site {n}" for n in range(1000) for _ in range(rng.choice([1, 1, 2, 5, 30]))
    ]
    rows = [
        (n, "a" + " a" * rng.randrange(19), None, source)
        for n, source in enumerate(sources)
    ]
    with spark_conf(spark, {SLICE_ROWS_CONF: 500}):
        segments = pack_documents(documents(spark, rows), window=500).collect()
    cumulative_tokens = np.zeros(
        (max(segment.sequence_id for segment in segments) + 1, 1000)
    )
    for segment in segments:
        cumulative_tokens[
            segment.sequence_id :, int(segment.source.split()[1])
        ] += segment.length
    expected_tokens = np.outer(
        cumulative_tokens.sum(axis=1),
        cumulative_tokens[-1] / cumulative_tokens[-1].sum(),
    )
    assert abs(cumulative_tokens - expected_tokens).max() <= 1.05 * 20


def test_mixture_packing_reports_checksum_of_each_segment(spark, small_dir):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    remaining_ids = {
        row["doc_id"]: [*tokenizer.encode(row["text"]).ids, 1]
        for row in read_rows(small_dir, "documents")
    }
    for segment in sorted(mixture_packing(spark, small_dir).collect(), reverse=True):
        ids, remaining_ids[segment.doc_id] = (
            remaining_ids[segment.doc_id][segment.start :],
            remaining_ids[segment.doc_id][: segment.start],
        )
        assert (segment.length, segment.ids_crc32) == (
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
        )
    assert not any(remaining_ids.values())


def test_packing_is_independent_of_input_order_with_duplicates_and_null_ids(spark):
    rows = [
        (None, "no id"),
        *3 * [(1, "again")],
        *((n, make_text(9, n)) for n in range(2, 30)),
    ]
    input_dfs = documents(spark, rows, partitions=2), documents(
        spark, rows[::-1], partitions=5
    )
    first, second = (
        pack_documents(docs_df, window=50).collect() for docs_df in input_dfs
    )
    assert sorted_tuples(first) == sorted_tuples(second)
    assert Counter(
        segment.doc_id for segment in first if segment.start == 0
    ) == Counter(row[0] for row in rows)


def test_handles_empty_input_and_rejects_invalid_targets(spark):
    assert pack_documents(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        pack_documents(documents(spark, []), targets={"a": 0.7, "b": 0.7})
