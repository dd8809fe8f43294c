"""Incremental load steps for a data lake. Each reads only the data added since its last successful run."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattledger.jobs.rollups import period_table, refresh_periods
from wattledger.jobs.samples import (
    IngestTables,
    backfill_incremental,
    load_stored_samples,
    backup_quarantine_table,
    replay_backups,
    store_requests,
)
from wattledger.models.isolation_forest import IsolationForest
from wattledger.operators.backups import parse_backup_files
from wattledger.session import repartition_if_small
from wattledger.settings import AccountingSettings
from wattledger.sources.intake import IncrementalFileReader
from wattledger.sources.lake import get_sample_store
from wattledger.sources.tables import (
    read_power_with_provenance,
    read_table,
    read_withdrawn_power,
    with_time_columns,
)


class Lake:
    """A directory holding a raw table, a cleaned table, their quarantine tables and the emission rollups.

    Sources may arrive in any order and in any number of batches. Once all are loaded, the tables
    contain the same samples as a single full load would produce.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        detector: IsolationForest | None = None,
        accounting: AccountingSettings = AccountingSettings(),
    ) -> None:
        self._spark = spark
        self._path = path
        self._detector = detector
        self._accounting = accounting
        self.tables = IngestTables.at(spark, path)
        self.periods = period_table(spark, path)

    def intake(
        self, data_dir: str, table_name: str, checkpoint_name: str = "loaded"
    ) -> IncrementalFileReader:
        """Return a reader for the input table's data not yet processed under the given checkpoint."""
        return IncrementalFileReader(
            self._spark, data_dir, table_name, f"{self._path}/intake/{checkpoint_name}"
        )

    def add_stored(self, table_name: str, samples: DataFrame) -> None:
        """Load rows from the server's ``telemetry_raw`` or ``telemetry_clean`` and retract the rows they supersede."""
        load_stored_samples(
            with_time_columns(samples),
            get_sample_store(self._spark, self._path, table_name),
        )

    def take_stored(self, data_dir: str, *table_names: str) -> None:
        for table_name in table_names:
            self._take(data_dir, table_name, partial(self.add_stored, table_name))

    def take_posts(
        self, data_dir: str, key: str, compatibility_mode: bool = True
    ) -> None:
        def ingest_batch(requests: DataFrame) -> None:
            registry = read_table(self._spark, data_dir, "device_registry")
            store_requests(
                repartition_if_small(requests),
                registry,
                self.tables,
                key,
                compatibility_mode,
                self._detector,
            )

        self._take(data_dir, "ingest_requests", ingest_batch)

    def take_backups(self, data_dir: str) -> None:
        def replay_batch(files: DataFrame) -> None:
            replay_backups(
                parse_backup_files(files),
                self.tables.raw,
                backup_quarantine_table(self._spark, self._path),
            )

        self._take(data_dir, "backup_files", replay_batch)

    def backfill(self) -> DataFrame:
        """Clean and return the raw rows that the cleaner has not processed yet."""
        return backfill_incremental(self.tables.raw, self._detector)

    def refresh_periods(self) -> None:
        """Apply newly added and retracted samples to the rollups."""
        samples = read_power_with_provenance(self._spark, self._path)
        withdrawn = read_withdrawn_power(self._spark, self._path)
        refresh_periods(
            samples, self.periods, accounting=self._accounting, withdrawn=withdrawn
        )

    def _take(
        self, data_dir: str, table_name: str, process_batch: Callable[[DataFrame], None]
    ) -> None:
        reader = self.intake(data_dir, table_name)
        if reader.has_news:
            process_batch(reader.rows)
            reader.commit()
