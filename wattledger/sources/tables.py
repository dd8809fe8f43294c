"""Readers for the input tables in a data directory.

A table name resolves to the first of these that exists: the versioned table ``<name>`` written by
a job, ``<name>.parquet``, or the JSON Lines data in ``<name>.json``.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.functions.columns import once
from wattledger.functions.times import (
    MICROSECOND,
    TimeRange,
    floor_instant,
    parse_instant,
    utc_date,
)
from wattledger.settings import ForecastSettings
from wattledger.sources.files import Folder
from wattledger.sources.lake import is_provisional, get_sample_store
from wattledger.sources.layout import conform_to_schema, empty_dataframe, table_path
from wattledger.sources.schemas import (
    PROVENANCE_COLUMNS,
    TABLES,
    TIME_COLUMNS,
    Schema,
    to_ddl,
)
from wattledger.sources.versioned import VersionedTable

FILE_PATH_COLUMN = "_metadata.file_path"
FILE_METADATA_SCHEMA = {"file": "string", "bytes": "bigint", "changed_micros": "bigint"}

_UTC_OFFSET_MARGIN = timedelta(days=1)
_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_FILE_FORMATS = ("parquet", "json")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, excluding the date partition column."""
    versioned_table = VersionedTable(spark, f"{data_dir}/{name}")
    if versioned_table.exists():
        return versioned_table.read().select(*TABLES[name])
    if _has_withdrawn_rows(spark, data_dir, name):
        return get_sample_store(spark, data_dir, name).read().select(*TABLES[name])
    file_format = _detect_file_format(spark, data_dir, name)
    df = spark.read.load(
        table_path(data_dir, name, file_format), file_format, to_ddl(TABLES[name])
    )
    return df.drop("event_date")


def read_definite(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, excluding provisional rows."""
    if (
        name in PROVENANCE_COLUMNS
        and (store := get_sample_store(spark, data_dir, name)).ever_had_provisional()
    ):
        return store.definite().select(*TABLES[name])
    return read_table(spark, data_dir, name)


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory in any supported format."""
    candidates = (
        Folder(spark, table_path(data_dir, name, file_format))
        for file_format in _FILE_FORMATS
    )
    return (
        any(table.exists() for table in candidates)
        or VersionedTable(spark, f"{data_dir}/{name}").exists()
    )


def is_append_only_folder(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table is an append-only directory rather than a single file or a versioned table."""
    if VersionedTable(spark, f"{data_dir}/{name}").exists():
        return False
    return not Folder(
        spark, table_path(data_dir, name, _detect_file_format(spark, data_dir, name))
    ).is_file()


def is_plain_file_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table's files can be read as is, i.e. it is unversioned and has no withdrawn rows."""
    return not VersionedTable(
        spark, f"{data_dir}/{name}"
    ).exists() and not _has_withdrawn_rows(spark, data_dir, name)


@dataclass(frozen=True)
class TableFiles:
    """File-level access to an unversioned table, for jobs that track which files they have processed.

    Set ``only_definite`` to exclude provisional rows.
    """

    spark: SparkSession
    path: str
    file_format: str
    schema: Schema
    only_definite: bool = False

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, name: str) -> "TableFiles":
        file_format = _detect_file_format(spark, data_dir, name)
        return cls(
            spark, table_path(data_dir, name, file_format), file_format, TABLES[name]
        )

    @classmethod
    def of_samples(
        cls, spark: SparkSession, data_dir: str, name: str, only_definite: bool = False
    ) -> "TableFiles":
        """Create a reader for the raw or clean table with its provenance columns, which are null outside a lake."""
        files = cls.of(spark, data_dir, name)
        return replace(
            files,
            schema=files.schema | PROVENANCE_COLUMNS[name],
            only_definite=only_definite,
        )

    @classmethod
    def of_withdrawn(
        cls, spark: SparkSession, data_dir: str, name: str
    ) -> "TableFiles":
        """Create a reader for rows withdrawn from the raw or clean table. The files may not exist yet."""
        path = f"{get_sample_store(spark, data_dir, name).withdrawn.path}/event_date=*"
        return cls(spark, path, "parquet", TABLES[name] | PROVENANCE_COLUMNS[name])

    def listing(self) -> DataFrame:
        """List the current files as ``FILE_METADATA_SCHEMA`` rows without opening them."""
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select(
            FILE_PATH_COLUMN, "length", F.unix_micros("modificationTime")
        ).toDF(*FILE_METADATA_SCHEMA)

    def read(self, files: Sequence[str]) -> DataFrame:
        """Read the given files, identified by the paths that ``listing`` returns."""
        if not files:
            return empty_dataframe(self.spark, self.schema)
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file)) for file in files]
        return self._wanted(
            self.spark.read.load(
                paths, self.file_format, to_ddl(self.schema), recursiveFileLookup=True
            )
        )

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new files, regardless of their modification time."""
        rate_limit_options = (
            {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        )
        reader = self.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge="36500d", **rate_limit_options
        )
        return self._wanted(
            reader.load(self.path, self.file_format, to_ddl(self.schema))
        )

    def _wanted(self, df: DataFrame) -> DataFrame:
        return df.where(~is_provisional()) if self.only_definite else df


def with_time_columns(samples_df: DataFrame) -> DataFrame:
    """Add ``ts``, parsed from ``timestamp_utc``, and its UTC ``event_date``. Both are null if parsing fails."""
    parsed_df = samples_df.withColumn("ts", once(parse_instant("timestamp_utc")))
    return parsed_df.withColumn("event_date", utc_date("ts"))


def read_timestamped_samples(
    spark: SparkSession, data_dir: str, name: str, time_range: TimeRange = TimeRange()
) -> DataFrame:
    """Read samples with a valid timestamp in the time range, including ``ts`` and ``event_date``.

    Date-partitioned tables use partition pruning. Other tables are prefiltered on the timestamp
    string, with the range widened to allow for UTC offsets, so that Parquet can skip row groups.
    """
    if Folder(spark, table_path(data_dir, name)).count("event_date=*"):
        samples_df = (
            get_sample_store(spark, data_dir, name)
            .read()
            .select(*TABLES[name], *TIME_COLUMNS)
        )
        if time_range.start:
            samples_df = samples_df.where(
                F.col("event_date") >= time_range.start.date()
            )
        if time_range.end:
            samples_df = samples_df.where(
                F.col("event_date") <= (time_range.end - MICROSECOND).date()
            )
    else:
        samples_df = read_table(spark, data_dir, name)
        raw_timestamp = F.col("timestamp_utc")
        if time_range.start:
            samples_df = samples_df.where(
                raw_timestamp
                >= _format_timestamp(time_range.start - _UTC_OFFSET_MARGIN)
            )
        if time_range.end:
            samples_df = samples_df.where(
                raw_timestamp < _format_timestamp(time_range.end + _UTC_OFFSET_MARGIN)
            )
        samples_df = with_time_columns(samples_df)
    return samples_df.where(time_range.contains("ts"))


def read_power(
    spark: SparkSession, data_dir: str, time_range: TimeRange = TimeRange()
) -> DataFrame:
    """Read the clean samples in the time range that have a system power reading."""
    samples_df = read_timestamped_samples(
        spark, data_dir, "telemetry_clean", time_range
    )
    return samples_df.where(F.col("system_power_watt").isNotNull())


def read_power_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all power samples with their ``origin`` and ``loaded_at``, which are null if no job recorded them."""
    store = get_sample_store(spark, data_dir, "telemetry_clean")
    if Folder(spark, store.path).count("event_date=*"):
        return store.read().dropna(subset=["ts", "system_power_watt"])
    return conform_to_schema(read_power(spark, data_dir), store.schema)


def read_withdrawn_power(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Read withdrawn power samples with their ``withdrawn_at``, or return None if nothing has been withdrawn."""
    withdrawn = get_sample_store(spark, data_dir, "telemetry_clean").withdrawn
    return (
        withdrawn.read().dropna(subset=["ts", "system_power_watt"])
        if withdrawn.exists()
        else None
    )


def read_lookback(
    spark: SparkSession, data_dir: str, now: str | datetime, settings: ForecastSettings
) -> DataFrame:
    """Read the power samples in the lookback window for the forecast step containing ``now``."""
    time_range = TimeRange.lookback(
        floor_instant(now, settings.step_minutes), settings.lookback_minutes
    )
    return read_power(spark, data_dir, time_range)


def _has_withdrawn_rows(spark: SparkSession, data_dir: str, name: str) -> bool:
    return (
        name in PROVENANCE_COLUMNS
        and get_sample_store(spark, data_dir, name).withdrawn.exists()
    )


def _detect_file_format(spark: SparkSession, data_dir: str, name: str) -> str:
    for file_format in _FILE_FORMATS:
        if Folder(spark, table_path(data_dir, name, file_format)).exists():
            return file_format
    raise FileNotFoundError(f"there is no table {name} in {data_dir}")


def _format_timestamp(timestamp: datetime) -> str:
    return timestamp.replace(tzinfo=None).isoformat(timespec="seconds")
