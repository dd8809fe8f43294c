"""Reorder buffer that restores arrival order across a stream's files and tables.

Spark delivers files in write order, a fixed number per table in each batch, which says little about
when their rows arrived. The stream is therefore used only for file notifications. The *low-water mark*
is the earliest arrival time in any file, across all tables, that exists but that the stream has not
yet delivered. Each batch emits the rows that arrived before the mark and defers the rest:

- A file with no rows before the mark stays pending, and none of its data is copied.
- When a file straddles the mark, its later rows are written to a buffer table, sorted by arrival time.

Rows with the same arrival time are always emitted together. A file that appears after the mark has
passed its rows is too late to reorder. Its rows are emitted immediately and are never dropped.
"""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import fill_null
from wattledger.session import materialize
from wattledger.sources.layout import empty_dataframe
from wattledger.sources.schemas import to_ddl
from wattledger.sources.tables import FILE_PATH_COLUMN, TableFiles
from wattledger.sources.versioned import VersionedTable
from wattledger.streaming.progress import batch_commit_marker, is_batch_committed

# Arrival times are epoch microseconds. These sentinels sort before and after any real value.
EARLIEST, NEVER = -(2**63), 2**63 - 1

_ARRIVAL_COLUMN = "arrival_micros"
_LEDGER_SCHEMA = {
    "file": "string",
    "table": "string",
    "first_arrival": "bigint",
    "last_arrival": "bigint",
    "opened_in": "bigint",
}


@dataclass(frozen=True)
class FileSource:
    """A table's files, the ``columns`` to select, and the name of its ``arrival`` timestamp column."""

    files: TableFiles
    columns: Sequence[str]
    arrival: str

    def read(self, paths: Sequence[str], *columns: str) -> DataFrame:
        """Read the given columns and the arrival time from files. Null arrival times default to ``EARLIEST``."""
        arrival_micros = fill_null(F.unix_micros(self.arrival), EARLIEST)
        return self.files.read(paths).select(
            *columns, arrival_micros.alias(_ARRIVAL_COLUMN)
        )


@dataclass(frozen=True)
class OrderedBatch:
    """An arrival-ordered batch with one DataFrame per table. No known row before ``complete_before`` is still pending."""

    batch_id: int
    rows: Sequence[DataFrame]
    complete_before: int = EARLIEST
    is_idle: bool = False


class ReorderBuffer:
    """Converts a stream's file notifications into arrival-ordered batches.

    The ledger has one row per delivered file. A batch's low-water mark is committed with the ledger
    before any rows are emitted, so a retry emits the same rows even if new files have appeared. The mark
    is also held back at ``expected_arrival``, the earliest arrival time of rows not yet written to a file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Mapping[str, FileSource],
        expected_arrival: int = NEVER,
    ) -> None:
        self._spark = spark
        self._path = path
        self._sources = sources
        self._expected = expected_arrival
        self._ledger = VersionedTable(spark, f"{path}/files", ["file"])
        self._surveyed: DataFrame | None = None

    def release(self, batch_files: Sequence[str], batch_id: int) -> OrderedBatch:
        """Register a batch's files and return the rows that are ready to be emitted."""
        low_water_mark = self._low_water_mark(batch_files)
        if not is_batch_committed(self._ledger, batch_id):
            self._advance(batch_files, low_water_mark, batch_id)
        state = self._ledger.progress()
        opened_entries = (
            self._ledger.read().where(F.col("opened_in") == batch_id).collect()
        )
        buffer_dirs = state["waiting"] if state["former_mark"] < state["mark"] else {}

        def read_ready_rows(table: str, source: FileSource) -> DataFrame:
            df = source.read(_get_table_files(opened_entries, table), *source.columns)
            if buffer_paths := [
                f"{self._path}/{buffer_dir}"
                for buffer_dir in buffer_dirs
                if buffer_dir.endswith(f"/{table}")
            ]:
                buffered_df = self._spark.read.schema(to_ddl(dict(df.dtypes))).parquet(
                    *buffer_paths
                )
                df = df.union(
                    buffered_df.where(F.col(_ARRIVAL_COLUMN) >= state["former_mark"])
                )
            return df.where(F.col(_ARRIVAL_COLUMN) < state["mark"]).drop(
                _ARRIVAL_COLUMN
            )

        ready_dfs = [
            read_ready_rows(table, source) for table, source in self._sources.items()
        ]
        return OrderedBatch(
            batch_id,
            ready_dfs,
            min(low_water_mark, state["mark"]),
            is_idle=not opened_entries and not buffer_dirs,
        )

    def _low_water_mark(self, batch_files: Sequence[str]) -> int:
        """Compute the low-water mark, scanning the directories at startup and whenever the stream finds a new file."""
        is_in_batch = F.col("file").isin(*batch_files)
        agg_exprs = F.count_if(is_in_batch), fill_null(
            F.min(F.when(~is_in_batch, F.col("first_arrival"))), NEVER
        )
        known_count, min_arrival = (
            (-1, NEVER)
            if self._surveyed is None
            else self._ahead().agg(*agg_exprs).first()
        )
        if known_count < len(batch_files):
            self._surveyed = self._survey()
            known_count, min_arrival = self._surveyed.agg(*agg_exprs).first()
        return min(min_arrival, self._expected)

    def _survey(self) -> DataFrame:
        """Return the min and max arrival time of each file not in the ledger, reading only the arrival column."""
        file_stats = [empty_dataframe(self._spark, _LEDGER_SCHEMA).drop("opened_in")]
        for table, source in self._sources.items():
            untracked_df = (
                source.files.listing()
                .join(self._entries(), "file", "left_anti")
                .select("file")
            )
            if files := [row.file for row in untracked_df.collect()]:
                by_file = (
                    source.read(files, FILE_PATH_COLUMN)
                    .toDF("file", _ARRIVAL_COLUMN)
                    .groupBy("file", F.lit(table))
                )
                file_stats.append(
                    by_file.agg(F.min(_ARRIVAL_COLUMN), F.max(_ARRIVAL_COLUMN))
                )
        return materialize(reduce(DataFrame.union, file_stats))

    def _advance(
        self, batch_files: Sequence[str], low_water_mark: int, batch_id: int
    ) -> None:
        """Update the mark, open the files that start before it, and buffer their rows at or after it."""
        state = self._ledger.progress()
        previous_mark = state.get("mark", EARLIEST)
        buffer_dirs = {
            buffer_dir: max_arrival
            for buffer_dir, max_arrival in state.get("waiting", {}).items()
            if max_arrival >= previous_mark
        }
        # Buffered rows before the previous mark were already emitted, so the mark must not regress until the buffer drains.
        mark = max(low_water_mark, previous_mark) if buffer_dirs else low_water_mark

        pending_entries = self._entries().where(F.isnull("opened_in")).drop("opened_in")
        entries = (
            self._ahead().where(F.col("file").isin(*batch_files)).union(pending_entries)
        )
        opened_in = F.when(
            F.col("first_arrival") < mark, F.lit(batch_id).cast("bigint")
        )
        entries = materialize(entries.withColumn("opened_in", opened_in).coalesce(1))
        straddling_entries = entries.where(
            F.isnotnull("opened_in") & (F.col("last_arrival") >= mark)
        ).collect()
        for table, source in self._sources.items():
            if files := _get_table_files(straddling_entries, table):
                buffer_dir = f"waiting-{uuid.uuid4().hex}/{table}"
                deferred_df = source.read(files, *source.columns).where(
                    F.col(_ARRIVAL_COLUMN) >= mark
                )
                deferred_df.sortWithinPartitions(_ARRIVAL_COLUMN).write.parquet(
                    f"{self._path}/{buffer_dir}"
                )
                buffer_dirs[buffer_dir] = max(
                    entry.last_arrival
                    for entry in straddling_entries
                    if entry.table == table
                )
        self._ledger.upsert(
            entries,
            batch_commit_marker(batch_id)
            | {"former_mark": previous_mark, "mark": mark, "waiting": buffer_dirs},
        )

    def _ahead(self) -> DataFrame:
        return self._surveyed.join(self._entries(), "file", "left_anti")

    def _entries(self) -> DataFrame:
        return (
            self._ledger.read()
            if self._ledger.exists()
            else empty_dataframe(self._spark, _LEDGER_SCHEMA)
        )


def _get_table_files(entries: Sequence[Row], table: str) -> list[str]:
    return [entry.file for entry in entries if entry.table == table]
