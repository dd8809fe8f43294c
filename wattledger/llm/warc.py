"""Write WARC archives and read them through an index, without full scans.

Writing produces a Parquet index with the archive, offset, length, URL and digest of every record.
Readers filter the index like any other table and pass in the remaining rows. The selected byte ranges
are sorted, and nearby ranges are coalesced into a single read.
"""

import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wattledger.functions.columns import fill_null
from wattledger.llm.arrays import split_batches
from wattledger.llm.byte_ranges import (
    MAX_GAP,
    MAX_READ,
    ByteRange,
    fetch_ranges,
    partition_for_reading,
    resolve_filesystem,
)
from wattledger.llm.frames import broadcast_if_small, limit_arrow_batch_size
from wattledger.llm.warc_records import (
    RESPONSE,
    REVISIT,
    WarcRecord,
    decode_record,
    encode_record,
)
from wattledger.session import materialize

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    _METADATA_FIELDS
    | {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(_METADATA_FIELDS | {"payload": pa.binary()})
# Bounds memory use: index entries are buffered until the archive's file name is known.
_RECORDS_PER_ARCHIVE = 100_000
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new directory and return the index.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    gets the response record, and the others get revisit records that refer to it. Records are
    timestamped with ``captured_at``, which defaults to the current time.

    Null html becomes an empty payload, and a null URL is written as ``about:blank``. Duplicate rows
    produce identical records. A page with a null id is never the target of a revisit. A very long page
    is still one record and must fit in task memory. Extra columns are ignored, and empty input produces
    an empty index. Archives are committed atomically, and the index lists only those written by
    successful task attempts.
    """
    payload = fill_null("html", "").cast("binary")
    payloads = limit_arrow_batch_size(pages).select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    original_page = F.min(
        F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    ).alias("original")
    large_payloads = payloads.where(F.col("payload_bytes") >= min_revisit_bytes)
    duplicates = materialize(
        large_payloads.groupBy("payload_digest")
        .agg(original_page, F.count("*").alias("n"))
        .where("n > 1")
    )
    originals = broadcast_if_small(
        duplicates, F.octet_length(fill_null("original.url", "")) + 128
    )
    refers_to = F.nullif(F.col("original.page_id"), F.col("page_id"))
    records = payloads.join(originals, "payload_digest", "left").withColumns(
        {
            "record_type": F.when(refers_to.isNull(), RESPONSE).otherwise(REVISIT),
            "refers_to": refers_to,
            "payload": F.when(refers_to.isNull(), F.col("payload")),
            "original_url": F.col("original.url"),
        }
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_fn = partial(_write_partition, path, date, archive_bytes)
    entries = records.select("url", "original_url", *WarcRecord._fields).mapInArrow(
        write_fn, from_arrow_schema(_INDEX_SCHEMA)
    )
    entries.write.parquet(f"{path}/index")
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive directory's index: each record's metadata, ``archive``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(f"{path}/index")


def read_records(
    index_rows: DataFrame, path: str, max_gap: int = MAX_GAP, max_read: int = MAX_READ
) -> DataFrame:
    """Read the records for the given index rows, including ``payload``, which is null for revisits.

    All fields except the URL come from the archive, and a corrupt record fails the job. Duplicate
    index rows produce duplicate output rows.
    """
    ranges = partition_for_reading(
        index_rows.select("archive", "offset", "length", "url"), "archive", "offset"
    )
    return ranges.mapInArrow(
        partial(_read_partition, path, max_gap, max_read),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def read_pages(index_rows: DataFrame, path: str) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for the given index rows, reading each distinct payload once."""
    responses = read_index(index_rows.sparkSession, path).where(
        F.col("record_type") == RESPONSE
    )
    digests = index_rows.select("payload_digest").distinct()
    matched_responses = responses.dropDuplicates(["payload_digest"]).join(
        digests, "payload_digest"
    )
    bodies = read_records(matched_responses, path).select(
        "payload_digest", F.col("payload").cast("string").alias("html")
    )
    return (
        index_rows.select("page_id", "url", "payload_digest")
        .join(bodies, "payload_digest")
        .drop("payload_digest")
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _write_partition(
    path: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition's archives and yield their index entries.

    File names include a content hash, so a task retry can only overwrite a file with identical content.
    """
    (fs, directory), rows = resolve_filesystem(f"{path}/archives"), _rows(
        split_batches(batches, "payload")
    )
    for first_row in rows:
        fs.create_dir(directory)
        temp_path, content_hash, entries = (
            f"{directory}/.{uuid.uuid4().hex}",
            hashlib.sha256(),
            [],
        )
        with fs.open_output_stream(temp_path, compression=None) as archive:
            for url, original_url, *fields in islice(
                chain([first_row], rows), _RECORDS_PER_ARCHIVE
            ):
                record = WarcRecord(*fields)
                member = encode_record(record, url, original_url, date)
                location = {"url": url, "offset": archive.tell(), "length": len(member)}
                entries.append(record._replace(payload=None)._asdict() | location)
                archive.write(member)
                content_hash.update(member)
                if archive.tell() >= archive_bytes:
                    break
        file_name = f"part-{TaskContext.get().partitionId():05d}-{content_hash.hexdigest()[:16]}.warc.gz"
        fs.move(temp_path, f"{directory}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"archive": file_name} for entry in entries], _INDEX_SCHEMA
        )


def _read_partition(
    path: str, max_gap: int, max_read: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records, buffered_bytes = [], 0
    for byte_range, member in fetch_ranges(
        f"{path}/archives", map(ByteRange._make, _rows(batches)), max_gap, max_read
    ):
        record = decode_record(member)
        records.append(record._asdict() | {"url": byte_range.tag})
        buffered_bytes += byte_range.length + record.payload_bytes
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
            records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
