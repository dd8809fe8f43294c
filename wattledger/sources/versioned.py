"""Mutable tables stored as versioned Parquet directories.

Each write creates a new version directory and then a small commit file listing the directories that
make up the current snapshot. Readers use the latest commit, so incomplete writes are never visible.
"""

import dataclasses
import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass, field
from datetime import date
from itertools import count, takewhile
from posixpath import basename
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattledger.session import materialize
from wattledger.sources.files import Folder
from wattledger.sources.layout import Extent, read_partitions, write_parquet

Progress = Mapping[str, Any]

_COMMIT_FILE = "_commit.json"
# Lets readers and writers find the latest commit without listing the full version history.
_LATEST_COMMIT_HINT = "_newest_commit"


def next_version(folder: Folder) -> str:
    """Return the next version's directory name. Version numbers of aborted writes are not reused."""
    return _format_version_name(
        parse_version_number(next(_iter_versions_descending(folder), "version=0")) + 1
    )


def parse_version_number(version: str) -> int:
    """Parse the number from a version directory name."""
    return int(version.removeprefix("version="))


@dataclass(frozen=True)
class _Commit:
    """A table snapshot: the ``base`` directories, merged on read with the latest row per key in ``changes``."""

    schema: dict[str, str]
    keys: Sequence[str]
    base: list[str]
    changes: list[str] = field(default_factory=list)
    progress: dict[str, Any] = field(default_factory=dict)
    present_if: str = "true"

    def within(self, partitions: Set[str]) -> "_Commit":
        base = [folder for folder in self.base if basename(folder) in partitions]
        changes = [folder for folder in self.changes if basename(folder) in partitions]
        return dataclasses.replace(self, base=base, changes=changes)


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, merge-on-read table with atomic commits.

    An upsert writes only the changed rows, which are compacted into their date partitions every
    ``compact_after`` upserts. Upserts require non-null ``keys`` that determine the ``date_column``.
    To delete a key, upsert a row that does not satisfy the SQL predicate ``present_if``.
    Each write can include the writer's ``progress``, which is committed atomically with the data.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    date_column: str | None = None
    compact_after: int = 48
    cluster_by: Sequence[str] = ()
    present_if: str = "true"

    def exists(self) -> bool:
        return self._last_commit() is not None

    def progress(self) -> dict[str, Any]:
        """Return the progress metadata accumulated across all commits."""
        commit = self._last_commit()
        return commit.progress if commit else {}

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commit = self._last_commit()
        if commit is None:
            raise FileNotFoundError(f"{self.path} has no committed version")
        return self._rows(commit)

    def matching(self, rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
        """Semi-join the table with ``rows`` on all or a subset of its keys, using data skipping to limit the scan."""
        keys = list(keys or self.keys)
        return self.near(rows, keys).join(
            rows.select(*keys).distinct(), keys, "left_semi"
        )

    def near(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Read the stored rows within the date partitions and min/max ``keys`` ranges of ``rows``."""
        commit = self._last_commit()
        extent = Extent.of(
            rows, self.date_column, [key for key in keys if key != self.date_column]
        )
        return self._rows(
            commit.within(extent.folders) if self.date_column else commit, extent.holds
        )

    def since(self, start_date: date) -> DataFrame:
        """Read rows on or after ``start_date`` without listing files in earlier partitions."""
        commit = self._last_commit()
        partitions = set(map(basename, commit.base + commit.changes))
        return self._rows(
            commit.within(
                {
                    name
                    for name in partitions
                    if name >= f"{self.date_column}={start_date}"
                }
            )
        )

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the table with ``rows``."""
        version, new_folders = self._write(rows)
        self._publish(
            version, _Commit(dict(rows.dtypes), self.keys, new_folders), progress
        )

    def start_from(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows`` if it does not exist yet."""
        if not self.exists():
            self.replace(rows)

    def upsert(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Insert or replace rows by key. ``rows`` must contain at most one row per key."""
        commit = self._last_commit()
        if commit is None:
            self.replace(rows, progress)
            return
        version, new_folders = self._write(rows.select(*commit.schema))
        commit = dataclasses.replace(
            commit, keys=self.keys, changes=commit.changes + new_folders
        )
        self._publish(version, commit, progress)
        if len(_get_version_names(commit.changes)) >= self.compact_after:
            self._compact(commit)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Union ``rows`` with the stored rows that have the same keys, apply ``combine`` and upsert the result."""
        if self.exists():
            rows = materialize(rows)
            rows = self.matching(rows).select(*rows.columns).unionByName(rows)
        self.upsert(combine(rows), progress)

    def superseded_versions(self) -> list[str]:
        """List old version directories that the latest commit does not reference, for use by a retention policy."""
        commit = self._last_commit()
        active_versions = (
            _get_version_names(commit.base + commit.changes) if commit else set()
        )
        versions = Folder(self.spark, self.path).names("version=*")
        latest_version = max(active_versions, default="")
        return [
            f"{self.path}/{name}"
            for name in versions
            if name < latest_version and name not in active_versions
        ]

    def _rows(self, commit: _Commit, key_filter: Column | str = "true") -> DataFrame:
        schema = commit.schema | {"version": "int"}
        keys = list(commit.keys)

        def read_folders(folders: Iterable[str]) -> DataFrame:
            return read_partitions(self.spark, self.path, folders, schema).where(
                key_filter
            )

        changed_partitions = set(map(_get_date_partition, commit.changes))
        df = read_folders(
            folder
            for folder in commit.base
            if _get_date_partition(folder) not in changed_partitions
        )
        if commit.changes:
            base_df = read_folders(
                folder
                for folder in commit.base
                if _get_date_partition(folder) in changed_partitions
            )
            changes_df = read_folders(commit.changes)
            version_rank = F.row_number().over(
                Window.partitionBy(*keys).orderBy(F.desc("version"))
            )
            latest_df = changes_df.withColumn("version", version_rank).where(
                F.col("version") == 1
            )
            df = df.unionByName(
                base_df.join(changes_df.select(*keys), keys, "left_anti")
            ).unionByName(latest_df)
        return df.where(commit.present_if).select(*commit.schema)

    def _compact(self, commit: _Commit) -> None:
        to_compact = (
            commit.within(set(map(basename, commit.changes)))
            if self.date_column
            else commit
        )
        unchanged_folders = [
            folder for folder in commit.base if folder not in to_compact.base
        ]
        version, new_folders = self._write(self._rows(to_compact))
        self._publish(
            version,
            dataclasses.replace(
                commit, base=unchanged_folders + new_folders, changes=[]
            ),
        )

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Write a new, uncommitted version and return its name and data directories."""
        version = next_version(Folder(self.spark, self.path))
        write_parquet(
            rows, f"{self.path}/{version}", self.date_column, cluster_by=self.cluster_by
        )
        if not self.date_column:
            return version, [version]
        partitions = Folder(self.spark, f"{self.path}/{version}").names(
            f"{self.date_column}=*"
        )
        return version, [f"{version}/{name}" for name in partitions]

    def _publish(
        self, version: str, commit: _Commit, progress: Progress | None = None
    ) -> None:
        progress = self.progress() | dict(progress or {})
        commit = dataclasses.replace(
            commit, progress=progress, present_if=self.present_if
        )
        root = Folder(self.spark, self.path)
        root.write_text(
            f"{version}/{_COMMIT_FILE}", json.dumps(dataclasses.asdict(commit))
        )
        root.write_hint(_LATEST_COMMIT_HINT, parse_version_number(version))

    def _last_commit(self) -> _Commit | None:
        root = Folder(self.spark, self.path)
        for version in _iter_versions_descending(root):
            if root.has(f"{version}/{_COMMIT_FILE}"):
                return _Commit(
                    **json.loads(root.read_text(f"{version}/{_COMMIT_FILE}"))
                )
        return None


def _format_version_name(number: int) -> str:
    return f"version={number:08d}"


def _iter_versions_descending(folder: Folder) -> Iterator[str]:
    """Iterate over versions from newest back to the hinted commit, or over all of them if there is no usable hint."""
    hinted_version = folder.read_hint(_LATEST_COMMIT_HINT)
    recent_versions = (
        list(takewhile(folder.has, map(_format_version_name, count(hinted_version))))
        if hinted_version
        else []
    )
    return reversed(recent_versions) if recent_versions else folder.names("version=*")


def _get_date_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _get_version_names(folders: Sequence[str]) -> set[str]:
    return {folder.split("/")[0] for folder in folders}
