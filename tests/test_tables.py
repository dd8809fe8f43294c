"""Tests for table I/O: atomic versioned writes, idempotent appends and shared scratch space."""

import json
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import make_df, collect_rows, collect_column, write_parquet_file
from wattledger.session import CHECKPOINT_DIR_CONF, materialize, new_scratch_dir
from wattledger.sources.appended import AppendTable
from wattledger.sources.files import Folder
from wattledger.sources.tables import read_table
from wattledger.sources.versioned import VersionedTable


def make_key_value_df(spark, **values):
    return make_df(
        spark, [{"key": key, "value": value} for key, value in values.items()]
    )


def content(table):
    return {row["key"]: row["value"] for row in collect_rows(table.read())}


def test_upserts_replace_matching_keys_and_trigger_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"], compact_after=3)
    table.upsert(make_key_value_df(spark, a=1, b=1))
    first_snapshot_df = table.read()
    table.upsert(make_key_value_df(spark, b=2, c=2))
    table.upsert(make_key_value_df(spark, c=3))
    assert content(table) == {"a": 1, "b": 2, "c": 3}
    assert table.read().count() == 3
    assert table.superseded_versions() == []

    table.upsert(make_key_value_df(spark, a=4))
    assert content(table) == {"a": 4, "b": 2, "c": 3}
    assert len(table.superseded_versions()) == 4
    assert collect_column(first_snapshot_df, "value", "key") == [1, 1]


def test_merge_and_compaction_rewrite_only_affected_partitions(spark, tmp_path):
    def make_day_df(day, **values):
        return make_key_value_df(spark, **values).withColumn(
            "day", F.lit(date(2025, 1, day))
        )

    def sum_values(df):
        return df.groupBy("key", "day").agg(F.sum("value").alias("value"))

    table = VersionedTable(spark, str(tmp_path), ["key"], "day", compact_after=2)
    table.replace(make_day_df(1, a=1).union(make_day_df(2, b=1, c=1)))
    table.merge(make_day_df(2, b=10), sum_values)
    table.merge(make_day_df(2, b=100).union(make_day_df(3, d=5)), sum_values)
    assert content(table) == {"a": 1, "b": 111, "c": 1, "d": 5}
    version_by_partition = {
        Path(file).parent.name: Path(file).parent.parent.name[-1]
        for file in table.read().inputFiles()
    }
    assert version_by_partition == {
        "day=2025-01-01": "1",
        "day=2025-01-02": "4",
        "day=2025-01-03": "4",
    }


def test_failed_write_preserves_previous_version_and_progress(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.replace(make_key_value_df(spark, a=1), {"up_to": 1})
    failing_df = (
        make_key_value_df(spark, a=2)
        .repartition(2)
        .withColumn("value", F.raise_error("key").cast("bigint"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, {"up_to": 2})
    make_key_value_df(spark, a=3).write.parquet(str(tmp_path / "version=00000003"))
    assert (content(table), table.progress()) == ({"a": 1}, {"up_to": 1})

    table.upsert(make_key_value_df(spark, b=4))
    assert (content(table), table.progress()) == ({"a": 1, "b": 4}, {"up_to": 1})


def test_commit_avoids_directory_listing_and_tolerates_stale_version_hint(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, a=1))
    with patch.object(Folder, "names", side_effect=AssertionError):
        table.upsert(make_key_value_df(spark, b=2))
    (tmp_path / "_newest_commit").write_text("1")
    table.upsert(make_key_value_df(spark, c=3))
    assert content(table) == {"a": 1, "b": 2, "c": 3}


def test_append_new_skips_existing_keys(spark, tmp_path):
    table = AppendTable(
        spark, str(tmp_path / "rows"), {"id": "bigint", "day": "date"}, "day"
    )
    assert table.read().count() == 0
    df = make_df(
        spark,
        [
            {"id": 1, "day": date(2025, 1, 1)},
            {"id": 2, "day": None},
            {"id": 3, "day": None},
        ],
    )
    for batch_df in (df.where("id < 3"), df, df, df.limit(0)):
        table.append_new(batch_df, "id")
    assert collect_column(table.read(), "id", "id") == [1, 2, 3]


def test_partitioned_append_rejects_unpartitioned_directory(spark, tmp_path):
    df = make_df(spark, [{"id": 1, "day": date(2025, 1, 1)}])
    path = str(tmp_path / "rows")
    df.write.parquet(path)
    with pytest.raises(ValueError, match="not laid out by day"):
        AppendTable(spark, path, dict(df.dtypes), "day").append(df)


def test_read_table_supports_json_lines(spark, tmp_path):
    (tmp_path / "quota_settings.json").write_text(
        json.dumps({"user_id": "ann", "daily_limit_kwh": 2, "x": 1})
    )
    assert tuple(read_table(spark, str(tmp_path), "quota_settings").first()) == (
        "ann",
        2.0,
        None,
        None,
    )
    with pytest.raises(FileNotFoundError, match="no table telemetry_raw"):
        read_table(spark, str(tmp_path), "telemetry_raw")


def test_materialized_df_is_independent_of_source_and_executor_cache(spark, tmp_path):
    write_parquet_file(
        tmp_path / "rows.parquet", "quota_settings", [{"user_id": "ann"}]
    )
    materialized_df = materialize(spark.read.parquet(str(tmp_path)))
    write_parquet_file(tmp_path / "rows.parquet", "quota_settings", [])
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert collect_column(materialized_df, "user_id", "user_id") == ["ann"]


def make_mock_session(master, settings):
    spark_context = Mock(master=master, getCheckpointDir=lambda: None)
    return Mock(sparkContext=spark_context, conf=settings)


def test_scratch_dir_uses_shared_checkpoint_dir_on_cluster():
    cluster_session = make_mock_session(
        "yarn", {CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    assert new_scratch_dir(cluster_session, "work").startswith("hdfs:///shared/work-")
    cluster_session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_local_scratch_dir_is_used_only_in_local_mode():
    assert Path(
        new_scratch_dir(make_mock_session("local[2]", {}), "work")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_scratch_dir(make_mock_session("yarn", {}), "work")
