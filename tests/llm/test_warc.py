"""Tests for WARC archives: round trips, format conformance and byte-range reads. All pages are synthetic."""

import gzip
import hashlib
import re
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from tests.llm.corpus import PAGE_SCHEMA, sorted_tuples, make_text, table
from tests.support import spark_conf
from wattledger.llm.byte_ranges import ByteRange, coalesce_ranges
from wattledger.llm.frames import BROADCAST_BYTES_CONF
from wattledger.llm.warc import read_pages, read_records, write_archives

LARGE, SMALL = "é" * 50, "x" * 99
PAGES = [
    *[
        (5, "http://a/5", LARGE),
        (3, "http://a/é 3", LARGE),
        (3, "http://a/é 3", LARGE),
        (None, None, LARGE),
    ],
    *[
        (6, "http://a/\r\nWARC-Type: forged", SMALL),
        (7, "", SMALL),
        (8, "http://a/8", None),
        (9, "http://a/9", ""),
    ],
    *[
        (10, "http://a/10", "a\r\n\r\nWARC/1.1\r\n\0"),
        (11, "http://a/11", make_text(400_000, 0)),
    ],
    *2 * [(None, "http://a/none", "y" * 200)],
]


def expected_record(page_id, url, html):
    payload = (html or "").encode()
    is_revisit = html == LARGE and page_id != 3
    type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
    return (
        page_id,
        url,
        *type_and_reference,
        len(payload),
        hashlib.sha256(payload).hexdigest(),
        None if is_revisit else payload,
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_round_trip_preserves_all_pages(spark, tmp_path, broadcast_bytes):
    path = f"file://{tmp_path}/with blank" if broadcast_bytes else str(tmp_path)
    with spark_conf(spark, {BROADCAST_BYTES_CONF: broadcast_bytes}):
        index_df = write_archives(
            table(spark, PAGE_SCHEMA, PAGES), path, archive_bytes=1000
        )
    assert sorted_tuples(read_records(index_df, path).collect()) == sorted_tuples(
        expected_record(*page) for page in PAGES
    )
    pages_df = read_pages(index_df.where("NOT page_id <=> 3"), path)
    assert sorted_tuples(pages_df.collect()) == sorted_tuples(
        (page_id, url, html or "") for page_id, url, html in PAGES if page_id != 3
    )


def test_index_covers_archive_and_each_range_is_valid_warc_record(spark, tmp_path):
    index_entries = write_archives(
        table(spark, PAGE_SCHEMA, PAGES, 1),
        str(tmp_path),
        datetime(2024, 5, 6, tzinfo=UTC),
    ).collect()
    (archive,) = (file.read_bytes() for file in tmp_path.glob("archives/*"))
    assert sum(entry.length for entry in index_entries) == len(archive)
    headers_by_page = {}
    for entry in index_entries:
        header, _, body = gzip.decompress(
            archive[entry.offset :][: entry.length]
        ).partition(b"\r\n\r\n")
        headers_by_page[entry.page_id] = fields = dict(
            re.findall(r"\r\n([\w-]+): ([ -~]*)", header.decode("ascii"))
        )
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        )
        assert (fields["WARC-Type"], fields["WARC-Date"]) == (
            entry.record_type,
            "2024-05-06T00:00:00Z",
        )
    assert headers_by_page[5]["WARC-Refers-To"] == headers_by_page[3]["WARC-Record-ID"]


def test_decodes_only_selected_records_and_detects_corruption(spark, tmp_path):
    index_df = write_archives(table(spark, PAGE_SCHEMA, PAGES[4:9], 1), str(tmp_path))
    entry = index_df.where("page_id = 8").first()
    # Simulate corruption by overwriting bytes in the middle of the record.
    with (tmp_path / "archives" / entry.archive).open("r+b") as archive:
        archive.seek(entry.offset + entry.length // 2)
        archive.write(b"damage")
    assert read_records(index_df.where("page_id != 8"), str(tmp_path)).count() == 4
    with pytest.raises(PythonException, match=zlib.__name__):
        read_records(index_df, str(tmp_path)).collect()


def test_coalesces_nearby_ranges_up_to_max_read_size():
    range_specs = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("a", 136, 500),
        ("b", 636, 1),
        ("b", 636, 1),
    ]
    reads = coalesce_ranges(
        (ByteRange(*spec) for spec in range_specs), max_gap=5, max_read=100
    )
    assert [[byte_range.offset for byte_range in read] for read in reads] == [
        [0, 15],
        [31],
        [41],
        [136],
        [636, 636],
    ]


def test_handles_empty_input(spark, tmp_path):
    assert (
        read_records(
            write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path)), str(tmp_path)
        ).collect()
        == []
    )
