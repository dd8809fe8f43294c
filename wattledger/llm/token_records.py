"""Store a tokenized corpus as length-delimited record files, with an offset index for shuffled reads.

``records/`` holds one record per document, using TFRecord framing. Read in file name order, the files
list the documents by ascending id. A payload consists of the id as a signed 64-bit integer, a one-byte
has-id flag, a one-byte token id width (2 or 4), and the token ids, all little-endian.

``index/`` is a Parquet table with the location of every record. Readers filter or shuffle this small
table before opening the record files. Texts are shuffled once, for the sort; token ids are never shuffled.
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.llm.arrays import slices_by_size, split_batches
from wattledger.llm.byte_ranges import (
    ByteRange,
    fetch_ranges,
    partition_for_reading,
    resolve_filesystem,
)
from wattledger.llm.frames import (
    block_offsets,
    limit_arrow_batch_size,
    sort_into_blocks,
    stored,
)
from wattledger.llm.framing import CorruptRecordError, frame_records, unframe_records
from wattledger.llm.tokenizer import TextEncoder, default_tokenizer_file
from wattledger.sources.files import Folder

_HEADER_FORMAT = "<q?B"
_INDEX_SCHEMA = "doc_id long, n_tokens long, length long, record_no long, start long, file string, offset long"
_SEQUENCE_SCHEMA = "record_no long, start long, doc_id long, n_tokens long, ids binary"


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new directory and return the index.

    A task rolls over to a new file once the current one reaches ``file_bytes``. Files are committed
    atomically, and a task retry overwrites them with identical content. The index is written last and
    marks the corpus as complete.

    Null text is treated as empty, so its record contains only the end id. A very long text is still one
    record and must fit in task memory. Null ids sort first, rows with the same id are ordered by text hash,
    and duplicate rows each get a record. Extra columns are ignored. Empty input produces no record files
    and an empty index.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError(f"token ids have 32 bits and no sign, got {end_id}")
    if Folder(spark, f"{path}/records").exists():
        raise FileExistsError(f"{path} already holds records")
    encoder = TextEncoder(spark, tokenizer_file or default_tokenizer_file())
    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), "text")
    write_fn = partial(_write_block, encoder, end_id, f"{path}/records", file_bytes)
    block_index = sort_into_blocks(texts, "doc_id", F.xxhash64("text")).mapInArrow(
        write_fn, f"{_INDEX_SCHEMA}, block long"
    )

    entries = stored(block_index, "record-index")
    increments = {"record_no": F.lit(1), "start": F.col("n_tokens")}
    global_offsets = {
        name: F.col(name) + block_offsets(entries, F.col("block"), size)[0]
        for name, size in increments.items()
    }
    entries.withColumns(global_offsets).drop("block").write.parquet(f"{path}/index")
    return read_token_index(spark, path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``doc_id``, ``n_tokens``, ``record_no``, ``file``, and byte ``offset`` and ``length``.

    ``start`` is the total number of tokens in all preceding records.
    """
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    index_rows: DataFrame, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read the records for the given index rows, in file order or shuffled by ``shuffle_seed``.

    ``record_no`` and ``start`` come from the index. ``doc_id``, ``n_tokens`` and ``ids`` (little-endian, 32 bits
    each) come from the record files, and a corrupt record fails the job. Duplicate index rows produce
    duplicate output rows.
    """
    sort_keys = (
        ["record_no"]
        if shuffle_seed is None
        else [F.xxhash64(F.lit(shuffle_seed), "record_no"), "record_no"]
    )
    ranges = partition_for_reading(
        index_rows.select("file", "offset", "length", "record_no", "start"), *sort_keys
    )
    return ranges.mapInArrow(partial(_read_block, f"{path}/records"), _SEQUENCE_SCHEMA)


def _serialize_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    width = 2 if ids.max() < 1 << 16 else 4
    return (
        struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width)
        + ids.astype(f"<u{width}").tobytes()
    )


def _deserialize_record(payload: bytes) -> tuple[int | None, np.ndarray]:
    doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
    ids = np.frombuffer(payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT))
    return doc_id if has_id else None, ids.astype("<u4")


def _write_block(
    encoder: TextEncoder,
    end_id: int,
    path: str,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a sorted block's records and yield index entries with block-relative ``record_no`` and ``start``."""
    (fs, directory), block_id, chunks = (
        resolve_filesystem(path),
        TaskContext.get().partitionId(),
        split_batches(batches),
    )
    end_token = np.array([end_id], np.uint32)
    record_offset = 0
    token_offset = 0
    for file_no, first_chunk in zip(count(), chunks):
        fs.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}"
        file_name = f"part-{block_id:07d}-{file_no:05d}.tfrecord"
        with fs.open_output_stream(temp_path, compression=None) as file:
            for chunk in chain([first_chunk], chunks):
                sequences = [
                    np.concatenate([ids, end_token])
                    for ids in encoder.encode(chunk["text"])
                ]
                records = frame_records(
                    list(map(_serialize_record, chunk["doc_id"].to_pylist(), sequences))
                )
                token_counts, lengths = (
                    np.array(list(map(len, items))) for items in (sequences, records)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": token_counts,
                        "length": lengths,
                        "record_no": record_offset + np.arange(len(chunk)),
                        "start": token_offset + np.cumsum(token_counts) - token_counts,
                        "file": pa.repeat(file_name, len(chunk)),
                        "offset": file.tell() + np.cumsum(lengths) - lengths,
                        "block": pa.repeat(block_id, len(chunk)),
                    }
                )
                file.write(b"".join(records))
                record_offset, token_offset = (
                    record_offset + len(chunk),
                    token_offset + token_counts.sum(),
                )
                if file.tell() >= file_bytes:
                    break
        fs.move(temp_path, f"{directory}/{file_name}")


def _read_block(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield records in the order of the index rows, fetching each small chunk in file and offset order."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slices_by_size(batch["length"].to_numpy())
    ):
        ranges = list(
            map(
                ByteRange,
                *(chunk[name].to_pylist() for name in ("file", "offset", "length")),
            )
        )
        fetched = dict(fetch_ranges(path, sorted(ranges)))
        try:
            doc_ids, sequences = zip(
                *map(
                    _deserialize_record,
                    unframe_records([fetched[byte_range] for byte_range in ranges]),
                )
            )
        except CorruptRecordError as error:
            file, offset, *_ = ranges[error.place]
            raise OSError(
                f"the record at byte {offset} of {path}/{file} is damaged: {error}"
            ) from None
        yield pa.record_batch(
            {
                "record_no": chunk["record_no"],
                "start": chunk["start"],
                "doc_id": pa.array(doc_ids, pa.int64()),
                "n_tokens": list(map(len, sequences)),
                "ids": [ids.tobytes() for ids in sequences],
            }
        )
