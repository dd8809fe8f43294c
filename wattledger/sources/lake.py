"""The data lake's raw and clean telemetry tables, with soft deletes for provisional rows.

A replayed or backfilled row is a placeholder for one that the server has not delivered yet. When the
server's row arrives, no file is rewritten. Instead, the placeholder is copied to ``withdrawn_samples``
as a tombstone, which excludes it from later reads. Each load writes files with a single origin, so
readers anti-join only the provisional files against the tombstones and read the rest without a join.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.appended import AppendTable
from wattledger.sources.files import Folder
from wattledger.sources.layout import DEVICE_CLUSTER_COLUMNS, Extent, table_path
from wattledger.sources.schemas import (
    BACKFILLED,
    PROVENANCE_COLUMNS,
    REPLAYED,
    TABLES,
    TIME_COLUMNS,
)

# Provisional rows use a reserved negative ID range to avoid collisions with database-generated IDs.
PROVISIONAL_IDS = range(-4 << 60, -3 << 60)

_LAST_ID_HINT = "_last_provisional_id"


def is_provisional() -> Column:
    """Return whether a row can be withdrawn. Clean rows derived from a posted request cannot, even if backfilled."""
    return (
        F.col("origin").isin(REPLAYED, BACKFILLED)
        & F.isnotnull("origin")
        & F.isnull("request_id")
    )


@dataclass(frozen=True, kw_only=True)
class SampleStore(AppendTable):
    """Samples partitioned by date and clustered by device. A raw table references its clean table via ``cleaned``."""

    withdrawn: AppendTable
    cleaned: "SampleStore | None" = None

    def read(self, extent: Extent | None = None) -> DataFrame:
        """Read the table, excluding withdrawn rows."""
        if not self.withdrawn.exists():
            return super().read(extent)
        return self.definite(extent).unionByName(self.provisional(extent))

    def definite(self, extent: Extent | None = None) -> DataFrame:
        """Read the non-provisional rows, which are never withdrawn."""
        return super().read(extent).where(~is_provisional())

    def provisional(self, extent: Extent | None = None) -> DataFrame:
        """Read the provisional rows that have not been withdrawn."""
        df = self.ever_provisional(extent)
        return df.join(
            self.withdrawn.read(extent).select("id"), "id", "left_anti"
        ).select(*df.columns)

    def ever_provisional(self, extent: Extent | None = None) -> DataFrame:
        """Read all provisional rows, including withdrawn ones. This requires no join."""
        return super().read(extent).where(is_provisional())

    def withdraw(self, df: DataFrame) -> None:
        """Soft-delete the given ``provisional`` rows by writing tombstones."""
        self.withdrawn.append(df)

    def ever_had_provisional(self) -> bool:
        return Folder(self.spark, self.path).has(_LAST_ID_HINT)

    def is_definite_id(self) -> Column:
        """Return whether a row is non-provisional based on its ``id``, for readers without the ``origin`` column."""
        return ~_has_provisional_id() if self.ever_had_provisional() else F.lit(True)

    def next_provisional_id(self) -> int:
        """Return the next unused provisional ID. IDs of withdrawn rows are not reused."""
        last_id = Folder(self.spark, self.path).read_hint(_LAST_ID_HINT)
        if last_id is None and self.exists():
            provisional_df = super().read().where(_has_provisional_id())
            last_id = provisional_df.agg(F.max("id")).first()[0]
        return (last_id or PROVISIONAL_IDS.start) + 1

    def append_provisional(self, df: DataFrame) -> None:
        """Append materialized rows whose IDs were assigned starting at ``next_provisional_id``."""
        if last_id := df.agg(F.max("id")).first()[0]:
            Folder(self.spark, self.path).write_hint(_LAST_ID_HINT, last_id)
        self.append(df)


def get_sample_store(
    spark: SparkSession, data_dir: str, table_name: str
) -> SampleStore:
    """Return the lake's ``telemetry_raw`` or ``telemetry_clean`` store, in the layout that all reports can read."""
    schema = TABLES[table_name] | PROVENANCE_COLUMNS[table_name] | TIME_COLUMNS
    withdrawn_path = (
        f"{table_path(data_dir, 'withdrawn_samples')}/table_name={table_name}"
    )
    withdrawn = AppendTable(
        spark,
        withdrawn_path,
        {"withdrawn_at": "timestamp"} | schema,
        "event_date",
        stamp="withdrawn_at",
    )
    return SampleStore(
        spark,
        table_path(data_dir, table_name),
        schema,
        "event_date",
        cluster_by=DEVICE_CLUSTER_COLUMNS,
        withdrawn=withdrawn,
        cleaned=(
            get_sample_store(spark, data_dir, "telemetry_clean")
            if table_name == "telemetry_raw"
            else None
        ),
    )


def _has_provisional_id() -> Column:
    return F.col("id").between(PROVISIONAL_IDS[0], PROVISIONAL_IDS[-1])
