"""Byte-range access to files that tasks read and write directly.

Files are accessed through ``pyarrow.fs``, so a directory may be on HDFS, in an object store or on a shared
mount. Arrow reads its credentials from the executors' environment, not from Spark's Hadoop configuration.
"""

import re
from collections.abc import Iterable, Iterator
from math import ceil
from typing import Any, NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName

MAX_GAP, MAX_READ = 64 << 10, 8 << 20
_TASK_BYTES = 128 << 20


class ByteRange(NamedTuple):
    """The location of a record in a file, with a caller-defined ``tag`` that identifies it."""

    file: str
    offset: int
    length: int
    tag: Any = None

    @property
    def end(self) -> int:
        return self.offset + self.length


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return a directory's filesystem and its path within it.

    Unlike Hadoop, Arrow requires percent-encoded URIs and has a single scheme for S3.
    """
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def partition_for_reading(index: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Range-partition and sort index rows, sizing by total record ``length`` with at least two partitions per core."""
    total_bytes = index.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        ceil(total_bytes / _TASK_BYTES),
        2 * index.sparkSession.sparkContext.defaultParallelism,
    )
    return index.repartitionByRange(num_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_read: int
) -> Iterator[list[ByteRange]]:
    """Group sorted ranges into reads of up to ``max_read`` bytes, with no gap larger than ``max_gap``."""
    group: list[ByteRange] = []
    for byte_range in ranges:
        if group and (
            byte_range.file != group[0].file
            or byte_range.offset - group[-1].end > max_gap
            or byte_range.end - group[0].offset > max_read
        ):
            yield group
            group = []
        group.append(byte_range)
    if group:
        yield group


def fetch_ranges(
    path: str,
    ranges: Iterable[ByteRange],
    max_gap: int = MAX_GAP,
    max_read: int = MAX_READ,
) -> Iterator[tuple[ByteRange, bytes]]:
    """Yield each sorted range with its bytes from the files under ``path``, coalescing nearby ranges into one read."""
    filesystem, base_dir = resolve_filesystem(path)
    for group in coalesce_ranges(ranges, max_gap, max_read):
        start = group[0].offset
        with filesystem.open_input_file(f"{base_dir}/{group[0].file}") as file:
            data = file.read_at(group[-1].end - start, start)
        yield from (
            (byte_range, data[byte_range.offset - start : byte_range.end - start])
            for byte_range in group
        )
