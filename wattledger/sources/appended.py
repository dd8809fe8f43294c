"""Append-only Parquet tables with idempotent writes for reruns and retried batches."""

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.files import Folder
from wattledger.sources.layout import (
    Extent,
    conform_to_schema,
    read_partitions,
    write_parquet,
)
from wattledger.sources.schemas import Schema

_LAST_BATCH_HINT = "_last_begun_batch"
_LAST_LOAD_HINT = "_last_load_micros"


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table, optionally partitioned by date. Supports one writer at a time.

    If the schema includes the ``stamp`` column, each append sets it to a strictly increasing load
    timestamp, which readers can use for incremental reads.
    """

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str | None = None
    cluster_by: Sequence[str] = ()
    stamp: str = "loaded_at"

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def last_stamp(self) -> int | None:
        """Return the latest load timestamp in epoch microseconds, or None if it is unknown."""
        return Folder(self.spark, self.path).read_hint(_LAST_LOAD_HINT)

    def read(self, extent: Extent | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``extent``. The result is empty if nothing has been written."""
        root = Folder(self.spark, self.path)
        partition_dirs = (
            sorted(extent.folders) if extent and self.date_column else ["."]
        )
        df = read_partitions(
            self.spark, self.path, filter(root.has, partition_dirs), self.schema
        )
        return df.where(extent.holds) if extent else df

    def near(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Read all stored rows that match ``df`` on date and ``columns``, possibly with a few false positives."""
        return self.read(
            Extent.of(df, self.date_column, columns) if self.exists() else None
        )

    def append(self, df: DataFrame) -> None:
        """Append rows, filling missing columns with null and dropping columns that are not in the schema."""
        root = Folder(self.spark, self.path)
        if self.date_column and root.count("*.parquet"):
            raise ValueError(f"{self.path} is not laid out by {self.date_column}")
        if self.stamp in self.schema:
            load_micros = max(time.time_ns() // 1000, (self.last_stamp() or 0) + 1)
            root.write_hint(_LAST_LOAD_HINT, load_micros)
            df = df.withColumn(self.stamp, F.timestamp_micros(F.lit(load_micros)))
        write_parquet(
            conform_to_schema(df, self.schema),
            self.path,
            self.date_column,
            "append",
            self.cluster_by,
        )

    def append_new(self, df: DataFrame, *keys: str) -> None:
        """Append only rows whose keys are not in the table, so a retry completes a partial write."""
        if self.exists():
            df = df.join(self.near(df, keys).select(*keys), list(keys), "left_anti")
        self.append(df)

    def append_batch(self, df: DataFrame, batch_id: int, *keys: str) -> None:
        """Idempotently append a micro-batch from the table's only stream. Only retries need to read the table."""
        root = Folder(self.spark, self.path)
        last_batch_id = root.read_hint(_LAST_BATCH_HINT) if root.exists() else -1
        root.write_hint(_LAST_BATCH_HINT, batch_id)
        if last_batch_id is not None and last_batch_id < batch_id:
            self.append(df)
        else:
            self.append_new(df, *keys)
