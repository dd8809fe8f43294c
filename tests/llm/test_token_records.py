"""Tests for token records: binary framing, round trips, shuffled reads and corruption detection."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import documents, sorted_tuples, make_text
from tests.support import read_rows, spark_conf
from wattledger.llm.framing import (
    CorruptRecordError,
    crc32c,
    frame_records,
    unframe_records,
)
from wattledger.llm.queries import token_records
from wattledger.llm.token_records import read_token_records, write_token_records
from wattledger.llm.tokenizer import default_tokenizer_file

ROWS = [(7 * n % 61 - 9, make_text(n, n)) for n in range(61)]
ROWS += [
    (100, None),
    (101, ""),
    (None, "no id"),
    (102, make_text(200_000, 0)),
    (-(2**63), "晨星 <|endoftext|>"),
]
ROWS += [(103, "again"), (103, "again"), (103, "the same id")]


def reference_crc32c(message):
    crc = 0xFFFFFFFF
    for byte in message:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


def masked_crc(message):
    checksum = reference_crc32c(message)
    return struct.pack("<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32)


def encode_token_ids(texts, end_id=0):
    encodings = Tokenizer.from_file(default_tokenizer_file()).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with blank"
    with spark_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        return output_dir, write_token_records(
            documents(spark, ROWS), f"file://{output_dir}", file_bytes=2000
        )


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.binary(max_size=9) | st.binary(min_size=120, max_size=700), max_size=5)
)
def test_records_are_framed_with_lengths_and_masked_checksums(payloads):
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    expected = [
        length + masked_crc(length) + payload + masked_crc(payload)
        for length, payload in zip(lengths, payloads)
    ]
    assert frame_records(payloads) == expected and unframe_records(expected) == payloads


def test_crc32c_matches_test_vectors_and_detects_corruption():
    assert crc32c([b"123456789", bytes(32), b"\xff" * 32]).tolist() == [
        0xE3069283,
        0x8A9136AA,
        0x62A8AB43,
    ]
    (record,) = frame_records([b"ids"])
    for bit in range(8 * len(record)):
        with pytest.raises(CorruptRecordError):
            unframe_records([(int.from_bytes(record) ^ 1 << bit).to_bytes(len(record))])
    with pytest.raises(CorruptRecordError):
        unframe_records([record[:-1]])


def test_round_trip_returns_all_documents_in_doc_id_order(written):
    output_dir, index_df = written
    rows = read_token_records(index_df, str(output_dir)).collect()
    doc_ids, texts = zip(*ROWS)
    assert sorted_tuples((row.doc_id, row.ids) for row in rows) == sorted_tuples(
        zip(doc_ids, encode_token_ids(texts))
    )
    assert [row.doc_id for row in rows] == [
        None,
        *sorted(doc_id for doc_id in doc_ids if doc_id is not None),
    ]
    assert [row.record_no for row in rows] == list(range(len(ROWS)))
    assert [row.start for row in rows] == list(
        accumulate((len(row.ids) // 4 for row in rows[:-1]), initial=0)
    )


def test_files_can_be_scanned_sequentially_without_index(written):
    (output_dir, index_df), scanned_entries = written, []
    files = sorted(output_dir.glob("records/*"))
    for file in files:
        data, offset = file.read_bytes(), 0
        while offset < len(data):
            length = struct.unpack_from("<Q", data, offset)[0] + 16
            scanned_entries.append((file.name, offset, length))
            offset += length
    assert (
        len(files) > 8
        and scanned_entries
        == index_df.orderBy("record_no").select("file", "offset", "length").collect()
    )


def test_seeded_shuffle_of_selected_records_is_reproducible(written):
    output_dir, index_df = written
    selected_df = index_df.where("n_tokens < 1000")
    unshuffled, shuffled, same_seed, other_seed = (
        read_token_records(selected_df, str(output_dir), seed).collect()
        for seed in (None, 1, 1, 2)
    )
    assert (
        sorted(shuffled) == sorted(other_seed) == unshuffled
        and len(unshuffled) == len(ROWS) - 1
    )
    assert unshuffled != shuffled == same_seed != other_seed


def test_output_is_independent_of_input_order_and_preserves_uint32_ids(spark, tmp_path):
    rows, contents = ROWS[:20] + ROWS[-3:], []
    for name, docs_df in (
        ("first", documents(spark, rows, 2)),
        ("second", documents(spark, rows[::-1], 5)),
    ):
        index_df = write_token_records(docs_df, f"{tmp_path}/{name}", end_id=2**32 - 1)
        contents.append(
            b"".join(
                file.read_bytes() for file in sorted(tmp_path.glob(f"{name}/records/*"))
            )
        )
    assert contents[0] == contents[1]
    records = read_token_records(index_df, f"{tmp_path}/second").collect()
    assert sorted(row.ids for row in records) == sorted(
        encode_token_ids([text for _, text in rows], 2**32 - 1)
    )


def test_detects_corruption_and_refuses_to_overwrite_corpus(spark, tmp_path):
    index_df = write_token_records(documents(spark, ROWS[:9]), str(tmp_path))
    entry = index_df.where("record_no = 4").first()
    # Simulate corruption by overwriting one payload byte.
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + entry.length - 6)
        file.write(b"\x07")
    assert (
        read_token_records(index_df.where("record_no <> 4"), str(tmp_path)).count() == 8
    )
    with pytest.raises(
        PythonException, match=f"byte {entry.offset} of .*{entry.file} is damaged"
    ):
        read_token_records(index_df, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_records(documents(spark, ROWS[:9]), str(tmp_path))


def test_token_records_reports_offsets_and_checksums_for_example_corpus(
    spark, small_dir
):
    rows = sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"])
    encoded = encode_token_ids([row["text"] for row in rows])
    starts = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    expected = [
        (row["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        for row, ids, start in zip(rows, encoded, starts)
    ]
    assert sorted(token_records(spark, small_dir).collect()) == expected


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_token_records(
            write_token_records(documents(spark, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
