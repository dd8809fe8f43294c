"""Incremental reads of input tables that skip files already loaded."""

from pyspark.sql import SparkSession

from wattledger.sources.appended import AppendTable
from wattledger.sources.tables import (
    FILE_METADATA_SCHEMA,
    TableFiles,
    is_plain_file_table,
    read_table,
)


class IncrementalFileReader:
    """Expose as ``rows`` the contents of a table's files that were added or modified since the last ``commit``.

    Files are identified by path, size and modification time, regardless of their rows' event times.
    Modified files are read in full, as are tables that are not plain file tables, and uncommitted
    files are read again after a restart. The downstream load must therefore be idempotent.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, name: str, ledger_dir: str
    ) -> None:
        self._ledger = AppendTable(spark, f"{ledger_dir}/{name}", FILE_METADATA_SCHEMA)
        self._new = None
        if is_plain_file_table(spark, data_dir, name):
            files = TableFiles.of(spark, data_dir, name)
            self._new = (
                files.listing()
                .join(self._ledger.read(), list(FILE_METADATA_SCHEMA), "left_anti")
                .toArrow()
            )
            self.rows = files.read(self._new["file"].to_pylist())
        else:
            self.rows = read_table(spark, data_dir, name)

    @property
    def has_news(self) -> bool:
        return self._new is None or len(self._new) > 0

    def commit(self) -> None:
        """Record the new files as processed. Call this after all rows have been loaded."""
        if self._new:
            self._ledger.append(
                self._ledger.spark.createDataFrame(self._new).coalesce(1)
            )
