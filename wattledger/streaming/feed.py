"""Run streaming jobs on the tables in a data directory."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from wattledger.functions.times import TimeRange, instant_of_micros, to_epoch_micros
from wattledger.sources.files import Folder
from wattledger.sources.lake import is_provisional
from wattledger.sources.schemas import PROVENANCE_COLUMNS, TABLES, to_ddl
from wattledger.sources.tables import (
    FILE_PATH_COLUMN,
    TableFiles,
    read_definite,
    read_table,
    is_append_only_folder,
)
from wattledger.streaming.progress import multiplex_streams, demultiplex_batch
from wattledger.streaming.reorder import NEVER, OrderedBatch, ReorderBuffer, FileSource

# Maps each table to (column that best approximates arrival time, unique key columns).
_ARRIVAL_ORDER_COLUMNS = {
    "telemetry_raw": ("created_at", ["id"]),
    "telemetry_clean": ("created_at", ["id"]),
    "ingest_requests": ("received_at", ["request_id"]),
    "registry_requests": ("requested_at", ["request_id"]),
    "agent_polls": ("polled_at", ["poll_id"]),
    "device_forecast": (
        "timestamp_from",
        ["device_id", "timestamp_to", "model_version"],
    ),
    "forecast_outputs": ("produced_at", ["output_id"]),
}


@dataclass(frozen=True)
class StreamInput:
    """Source and trigger configuration for a streaming job.

    The "available" ``trigger`` processes the files currently in a table's directory,
    ``files_per_batch`` at a time. An interval such as "60 seconds" polls the directory indefinitely.

    Spark cannot stream from single-file or versioned tables. Their unprocessed rows are copied to a
    staging area instead, split by arrival time into ``waves`` staging batches. The "replay" trigger
    stages directory tables in the same way.

    The lake's ``provisional`` rows are streamed by default. If they are disabled, a job waits for the
    server's rows, which avoids double counting even if the job cannot retract its published output.
    """

    trigger: str = "available"
    waves: int = 3
    files_per_batch: int = 1000
    provisional: bool = True

    def __post_init__(self) -> None:
        if self.waves < 1:
            raise ValueError(f"a replay needs at least one wave, got {self.waves}")

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, Sequence[str]],
        progress_dir: str,
        job: Callable[..., DataStreamWriter],
    ) -> None:
        """Run a job on an unordered stream of each table's selected columns, resuming from ``progress_dir``."""
        inputs = _Inputs(self, spark, data_dir, tables, progress_dir)
        self._drive(inputs, lambda next_wave_micros: job(*inputs.rows().values()))

    def run_on_changes(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, Sequence[str]],
        progress_dir: str,
        job: Callable[..., DataStreamWriter],
    ) -> None:
        """Like ``run``, but for jobs that handle retractions to stay consistent with batch reports on the lake.

        Each row has a ``weight`` (1 for an insert, -1 for a retraction) and an ``is_provisional``
        flag. A retraction may arrive in an earlier batch than the row that it retracts.
        """
        inputs = _Inputs(self, spark, data_dir, tables, progress_dir)
        self._drive(inputs, lambda next_wave_micros: job(*map(inputs.changes, tables)))

    def run_in_order(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, Sequence[str]],
        progress_dir: str,
        process_batch: Callable[[OrderedBatch], None],
        heartbeat: bool = False,
    ) -> None:
        """Process batches in arrival order across all files and tables, resuming from ``progress_dir``.

        With ``heartbeat``, every run and trigger produces a batch, even if there are no new rows.
        Without it, reordering is skipped if all tables are staged, since they are already in order.
        """
        inputs = _Inputs(self, spark, data_dir, tables, progress_dir)

        def build_passthrough_writer(next_wave_micros: int) -> DataStreamWriter:
            def split_and_process(batch_df: DataFrame, batch_id: int) -> None:
                process_batch(
                    OrderedBatch(
                        batch_id, [demultiplex_batch(batch_df, name) for name in tables]
                    )
                )

            return multiplex_streams(**inputs.rows()).writeStream.foreachBatch(
                split_and_process
            )

        def build_reordering_writer(next_wave_micros: int) -> DataStreamWriter:
            sources = {
                name: FileSource(
                    inputs.files[name], tables[name], _ARRIVAL_ORDER_COLUMNS[name][0]
                )
                for name in tables
            }
            buffer = ReorderBuffer(
                spark, f"{progress_dir}/reorder", sources, next_wave_micros
            )

            def reorder_and_process(batch_df: DataFrame, batch_id: int) -> None:
                ordered_batch = buffer.release(
                    [file for (file,) in batch_df.dropna().distinct().collect()],
                    batch_id,
                )
                if heartbeat or not ordered_batch.is_idle:
                    process_batch(ordered_batch)

            file_path_streams = [
                inputs.stream(name).select(FILE_PATH_COLUMN) for name in tables
            ]
            if heartbeat:
                heartbeat_df = spark.readStream.load(
                    format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
                )
                file_path_streams.append(
                    heartbeat_df.select(F.lit(None).cast("string"))
                )
            return reduce(DataFrame.union, file_path_streams).writeStream.foreachBatch(
                reorder_and_process
            )

        self._drive(
            inputs,
            (
                build_passthrough_writer
                if len(inputs.undelivered) == len(tables) and not heartbeat
                else build_reordering_writer
            ),
        )

    def _drive(
        self, inputs: "_Inputs", build_writer: Callable[[int], DataStreamWriter]
    ) -> None:
        """Run one query per wave, passing ``build_writer`` the next wave's start in epoch microseconds, or ``NEVER``."""
        runs_indefinitely = self.trigger not in ("available", "replay")
        if runs_indefinitely and inputs.undelivered:
            raise ValueError(
                f"only a folder of files can be followed, and not {', '.join(inputs.undelivered)}"
            )

        def run_query(
            next_wave_micros: int = NEVER, **trigger_options: str | bool
        ) -> None:
            build_writer(next_wave_micros).trigger(**trigger_options).start(
                checkpointLocation=inputs.checkpoint
            ).awaitTermination()

        waves = self._waves(inputs.undelivered, at_least_one=not inputs.inbox.exists())
        for wave in waves:
            wave_dfs = {
                name: df.where(wave.contains(_ARRIVAL_ORDER_COLUMNS[name][0]))
                for name, df in inputs.undelivered.items()
            }
            inputs.inbox.deliver(wave_dfs)
            run_query(
                NEVER if wave is waves[-1] else to_epoch_micros(wave.end),
                availableNow=True,
            )
        if runs_indefinitely:
            run_query(processingTime=self.trigger)
        elif not waves:
            run_query(availableNow=True)

    def _waves(
        self, tables: Mapping[str, DataFrame], at_least_one: bool
    ) -> list[TimeRange]:
        """Split the rows' arrival time range into equal intervals. Even an empty wave creates the job's output tables."""
        if not tables:
            return []
        arrival_dfs = (
            df.select(F.unix_micros(_ARRIVAL_ORDER_COLUMNS[name][0]).alias("at"))
            for name, df in tables.items()
        )
        min_micros, max_micros = (
            reduce(DataFrame.union, arrival_dfs).agg(F.min("at"), F.max("at")).first()
        )
        if min_micros is None:
            return [TimeRange()] if at_least_one else []
        bounds = (
            min_micros + (max_micros + 1 - min_micros) * i // self.waves
            for i in range(self.waves + 1)
        )
        return [
            TimeRange(*interval)
            for interval in pairwise(map(instant_of_micros, bounds))
        ]


class _Inputs:
    """Resolves each input table to either its source files or the job's staged copy."""

    def __init__(
        self,
        feed: StreamInput,
        spark: SparkSession,
        data_dir: str,
        tables: Mapping[str, Sequence[str]],
        progress_dir: str,
    ) -> None:
        self._feed = feed
        self._tables = tables
        self.checkpoint = f"{progress_dir}/checkpoint"
        self.inbox = staging_area = _StagingArea(spark, f"{progress_dir}/inbox", tables)
        self._spark = spark
        self._data_dir = data_dir
        read_source = read_table if feed.provisional else read_definite
        self.undelivered = {
            name: staging_area.lacking(name, read_source(spark, data_dir, name))
            for name in tables
            if feed.trigger == "replay"
            or staging_area.holds(name)
            or not is_append_only_folder(spark, data_dir, name)
        }
        self.files = {
            name: (
                staging_area.files(name)
                if name in self.undelivered
                else self._own_files(name)
            )
            for name in tables
        }

    def stream(self, name: str) -> DataFrame:
        return self.files[name].stream(
            None if name in self.undelivered else self._feed.files_per_batch
        )

    def rows(self) -> dict[str, DataFrame]:
        return {
            name: self.stream(name).select(*columns)
            for name, columns in self._tables.items()
        }

    def changes(self, name: str) -> DataFrame:
        """Return a table's change stream of inserts and retractions. Staged rows are never retracted."""

        def to_change_records(
            df: DataFrame, weight: int, provisional_flag: Column
        ) -> DataFrame:
            return df.select(
                *self._tables[name],
                F.lit(weight).alias("weight"),
                provisional_flag.alias("is_provisional"),
            )

        if name in self.undelivered or not self._feed.provisional:
            return to_change_records(self.stream(name), 1, F.lit(False))
        withdrawn_df = TableFiles.of_withdrawn(
            self._spark, self._data_dir, name
        ).stream(self._feed.files_per_batch)
        return to_change_records(self.stream(name), 1, is_provisional()).union(
            to_change_records(withdrawn_df, -1, F.lit(True))
        )

    def _own_files(self, name: str) -> TableFiles:
        if name in PROVENANCE_COLUMNS:
            return TableFiles.of_samples(
                self._spark,
                self._data_dir,
                name,
                only_definite=not self._feed.provisional,
            )
        return TableFiles.of(self._spark, self._data_dir, name)


class _StagingArea:
    """A job's staged input, with one directory per wave. It also tracks which rows have already been delivered."""

    def __init__(
        self, spark: SparkSession, path: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schemas = {
            name: {
                column: TABLES[name][column]
                for column in (
                    *_ARRIVAL_ORDER_COLUMNS[name][1],
                    *columns,
                    _ARRIVAL_ORDER_COLUMNS[name][0],
                )
            }
            for name, columns in tables.items()
        }

    def exists(self) -> bool:
        return self._folder.has("wave-0")

    def holds(self, name: str) -> bool:
        return self._folder.has(f"wave-0/{name}")

    def lacking(self, name: str, df: DataFrame) -> DataFrame:
        """Return the rows whose keys have not been staged yet, regardless of their arrival time."""
        if not self.holds(name):
            return df
        staged_df = self._spark.read.load(
            self._waves_of(name), "parquet", to_ddl(self._schemas[name])
        )
        return df.join(staged_df, _ARRIVAL_ORDER_COLUMNS[name][1], "left_anti")

    def deliver(self, tables: Mapping[str, DataFrame]) -> None:
        """Stage a new wave, publishing all of its tables atomically."""
        temp_dir = f"draft-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.select(*self._schemas[name]).write.parquet(
                f"{self._folder.path}/{temp_dir}/{name}"
            )
        self._folder.publish(temp_dir, f"wave-{self._folder.count('wave-*')}")

    def files(self, name: str) -> TableFiles:
        return TableFiles(
            self._spark, self._waves_of(name), "parquet", self._schemas[name]
        )

    def _waves_of(self, name: str) -> str:
        return f"{self._folder.path}/wave-*/{name}"
