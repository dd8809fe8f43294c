"""Precomputed risk rating history per device, so risk reports and device pages need no scoring at read time."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.operators.fleet import rated_device_pages
from wattledger.operators.id_sets import prefilter_by_hash, without_ids
from wattledger.operators.keys import (
    MAX_POINT_LOOKUPS,
    filter_by_devices,
    filter_known_devices,
)
from wattledger.operators.repair import (
    RATING_COLUMNS,
    to_history_rows,
    score_incremental_load,
    update_device_summaries,
)
from wattledger.session import materialize
from wattledger.settings import LOCAL_TIME_ZONE, RiskPolicy
from wattledger.sources.layout import DEVICE_CLUSTER_COLUMNS
from wattledger.sources.versioned import VersionedTable


@dataclass(frozen=True)
class RatedHistory:
    """The scored ``samples`` table and the one-row-per-device ``summaries`` table, both clustered by device.

    Each sample records its ``first_rating``, the load that inserted it (``first_load``) and the load
    that last wrote it (``last_load``). A load commits the samples first and the summaries second. If it
    is interrupted between the two commits, the next load starts by bringing the summaries up to date.
    """

    samples: VersionedTable
    summaries: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, base_dir: str) -> "RatedHistory":
        return cls(
            VersionedTable(
                spark,
                f"{base_dir}/rated_samples",
                ("device_id", "id"),
                "section_date",
                cluster_by=DEVICE_CLUSTER_COLUMNS,
            ),
            VersionedTable(
                spark,
                f"{base_dir}/device_summaries",
                ("device_id",),
                cluster_by=("device_id",),
            ),
        )

    def load(self, samples: DataFrame, policy: RiskPolicy = RiskPolicy()) -> None:
        """Incrementally load samples with new ids, producing the same ratings as a full recompute.

        Samples with a null ``device_id`` are stored without a rating.
        """
        self.check_policy(policy)
        self.catch_up()
        load_number = _get_last_load_number(self.samples) + 1
        rating = F.struct(*RATING_COLUMNS)
        new_samples = to_history_rows(samples).withColumns(
            {"first_rating": rating, "first_load": F.lit(load_number)}
        )
        if self.samples.exists():
            new_samples = without_ids(
                new_samples, self.samples.near(new_samples, ["id"])
            )
        new_samples = materialize(new_samples)
        if self.samples.exists() and new_samples.isEmpty():
            return

        summaries = self._summaries_of(new_samples)
        scored_dfs = score_incremental_load(
            filter_known_devices(new_samples), summaries, self._sections, policy
        )
        first_rating = F.when(F.col("first_load") == load_number, rating).otherwise(
            F.col("first_rating")
        )
        rows_to_upsert = reduce(
            DataFrame.unionByName, scored_dfs, new_samples.where(F.isnull("device_id"))
        )
        changes = materialize(
            rows_to_upsert.withColumns(
                {"first_rating": first_rating, "last_load": F.lit(load_number)}
            )
        )
        self.samples.upsert(changes, {"load": load_number, "policy": asdict(policy)})
        self._summarize(summaries, changes, load_number)

    def catch_up(self) -> None:
        """Complete a load that was interrupted after committing its samples but before its summaries."""
        if (load_number := _get_last_load_number(self.samples)) > _get_last_load_number(
            self.summaries
        ):
            changes = materialize(
                self.samples.read().where(F.col("last_load") == load_number)
            )
            self._summarize(self._summaries_of(changes), changes, load_number)

    def check_policy(self, policy: RiskPolicy) -> None:
        """Raise ``ValueError`` if the stored ratings were computed under a different policy."""
        stored_policy = self.samples.progress().get("policy", asdict(policy))
        if stored_policy != asdict(policy):
            raise ValueError(
                f"{self.samples.path} was rated under {stored_policy}, and not under {asdict(policy)}"
            )

    def pages(
        self, devices: Sequence[str] = (), time_zone: str = LOCAL_TIME_ZONE
    ) -> DataFrame:
        """Build pages for the given devices (default: all). Each reads one summary row, regardless of history size."""
        summaries = filter_by_devices(self.summaries.read(), devices)
        summaries = materialize(summaries) if devices else summaries
        return rated_device_pages(
            summaries,
            summaries.select("device_id", F.inline("recent")),
            time_zone=time_zone,
        )

    def _summaries_of(self, df: DataFrame) -> DataFrame | None:
        return (
            materialize(self.summaries.matching(df))
            if self.summaries.exists()
            else None
        )

    def _summarize(
        self, summaries: DataFrame | None, changes: DataFrame, load_number: int
    ) -> None:
        self.summaries.upsert(
            update_device_summaries(
                summaries, changes, F.col("first_load") == load_number
            ),
            {"load": load_number},
        )

    def _sections(self, sections: DataFrame) -> DataFrame:
        """Read the given sections' stored samples, allowing a few false positives. Small device sets use point lookups."""
        device_ids = [
            row.device_id
            for row in sections.select("device_id")
            .distinct()
            .take(MAX_POINT_LOOKUPS + 1)
        ]
        key_columns = ["device_id", "section"]
        candidates = prefilter_by_hash(
            self.samples.near(sections, key_columns), sections, key_columns
        ).drop("last_load")
        return filter_by_devices(
            candidates, device_ids if len(device_ids) <= MAX_POINT_LOOKUPS else ()
        )


def _get_last_load_number(table: VersionedTable) -> int:
    return table.progress().get("load", 0)
