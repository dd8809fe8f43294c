"""Tests for the isolation forest: tree structure, anomaly scores and recall on labelled anomalies."""

import math
from datetime import date
from statistics import fmean

import pytest

from tests.odd_fleet import payload, make_ingest_request
from tests.support import (
    assert_same_rows,
    at,
    read_rows,
    collect_rows,
    sample,
    collect_column,
    write_tables,
)
from wattledger.jobs.training import train_detector
from wattledger.models.isolation_forest import (
    FEATURES,
    IsolationForest,
    fit_isolation_forest,
    sample_rows_per_tree,
)
from wattledger.models.store import NoTrainingData, load_latest_model
from wattledger.operators.cleaning import (
    SCORING_FAILED_REASON,
    ANOMALY_REASON,
    flag_anomalies,
)
from wattledger.plans import anomalies, ingest, streams
from wattledger.sources.tables import read_table


@pytest.fixture(scope="module")
def model_dir(spark, medium_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    anomalies.anomaly_train_job(spark, medium_dir, model_dir=path)
    return path


@pytest.fixture(scope="module")
def nodes(spark, model_dir):
    rows = collect_rows(load_latest_model(spark, model_dir, "anomaly_detector"))
    return {(row["tree_id"], row["node_id"]): row for row in rows}


def make_normal_sample(row_id, value):
    return sample(row_id, 0, is_anomaly=False) | dict.fromkeys(FEATURES, value)


def reference_anomaly_score(nodes, row):
    def average_path_length(n):
        return (
            n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649015329) - 2 + 2 / n
        )

    def path_length(tree_id):
        node = nodes[tree_id, 1]
        while node["feature"]:
            node = nodes[
                tree_id,
                2 * node["node_id"] + (row[node["feature"]] > node["threshold"]),
            ]
        return node["depth"] + average_path_length(node["sample_count"])

    return 2 ** -(fmean(map(path_length, range(100))) / average_path_length(256))


def test_each_tree_partitions_256_samples(nodes):
    assert [nodes[tree, 1]["sample_count"] for tree in range(100)] == [256] * 100
    for (tree, node_id), node in nodes.items():
        assert node["depth"] == node_id.bit_length() - 1 <= 8
        child_counts = [
            nodes[key]["sample_count"]
            for key in ((tree, 2 * node_id), (tree, 2 * node_id + 1))
            if key in nodes
        ]
        if node["feature"] is None:
            assert (child_counts, node["threshold"]) == ([], None)
        else:
            assert (
                len(child_counts) == 2
                and min(child_counts) > 0
                and sum(child_counts) == node["sample_count"]
            )


def test_forest_is_independent_of_row_order(spark, small_dir):
    samples_df = read_table(spark, small_dir, "telemetry_clean")
    shuffled_df = samples_df.repartition(5).sortWithinPartitions("memory_used_mb")
    assert_same_rows(
        fit_isolation_forest(shuffled_df, 3, 32),
        fit_isolation_forest(samples_df, 3, 32),
    )


def test_trees_sample_uniformly_from_large_table(spark):
    samples_df = spark.range(1_000_000).selectExpr(
        "id", *(f"double(id >= 700000) AS {name}" for name in FEATURES)
    )
    right_child_counts = collect_column(
        fit_isolation_forest(samples_df).where("node_id = 3"), "sample_count", "tree_id"
    )
    assert fmean(right_child_counts) / 256 == pytest.approx(0.3, abs=0.015)
    assert len(set(right_child_counts)) > 10


def test_trees_sample_independently(spark):
    sampled_df = sample_rows_per_tree(spark.range(2_000_000), 100, 0.0003, seed=1)
    rows_per_tree = collect_column(
        sampled_df.groupBy("tree_id").count(), "count", "tree_id"
    )
    assert (
        len(rows_per_tree) == 100
        and 500 < min(rows_per_tree)
        and max(rows_per_tree) < 700
    )
    assert sampled_df.select("id").distinct().count() == pytest.approx(
        2_000_000 * (1 - 0.9997**100), rel=0.02
    )


def test_scores_match_reference_tree_traversal(spark, odd_dir, model_dir, nodes):
    scored_df = flag_anomalies(
        read_table(spark, odd_dir, "telemetry_raw"),
        IsolationForest.load(spark, model_dir),
    )
    for row in collect_rows(scored_df):
        if any(row[name] is None for name in FEATURES):
            assert (row["anomaly_score"], row["is_anomaly"], row["anomaly_reason"]) == (
                None,
                False,
                SCORING_FAILED_REASON,
            )
        else:
            assert row["anomaly_score"] == pytest.approx(
                reference_anomaly_score(nodes, row)
            )
            assert row["anomaly_reason"] == (
                ANOMALY_REASON if row["anomaly_score"] > 0.5 else None
            )


def test_models_are_versioned_by_date_and_latest_is_loaded(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        telemetry_clean=[make_normal_sample(n, float(n)) for n in range(3)],
    )
    samples_df = read_table(spark, data_dir, "telemetry_clean")
    train_detector(samples_df.where("id = 0"), str(tmp_path), date(2025, 4, 9))
    older_model_df = anomalies.anomaly_train_job(
        spark, data_dir, model_dir=str(tmp_path), now=at(0)
    )
    assert older_model_df.count() == 500
    assert sorted(path.name for path in tmp_path.glob("anomaly_detector/*")) == [
        "20250408",
        "20250409",
    ]
    scored_df = flag_anomalies(samples_df, IsolationForest.load(spark, str(tmp_path)))
    assert collect_column(scored_df, "anomaly_score", "id") == [0.5] * 3


def test_training_requires_rows_labelled_normal(spark, tmp_path):
    rows = [
        make_normal_sample(1, 1.0) | {"is_anomaly": None},
        make_normal_sample(2, None),
        make_normal_sample(3, 1.0) | {"is_anomaly": True},
    ]
    data_dir = write_tables(tmp_path, telemetry_clean=rows)
    with pytest.raises(NoTrainingData):
        anomalies.anomaly_train_job(spark, data_dir)
    assert (
        anomalies.anomaly_train_job(spark, data_dir, include_flagged=True)
        .first()
        .sample_count
        == 2
    )


def test_flags_power_spikes_but_not_most_other_requests(spark, medium_dir, model_dir):
    flags_df = anomalies.clean_and_flag_job(spark, medium_dir, model_dir=model_dir)
    rows = collect_rows(
        flags_df.join(
            ingest.request_value_coercion(spark, medium_dir).drop("gpu_model"),
            "request_id",
        )
    )
    assert all(
        row["scored"] == all(math.isfinite(row[name]) for name in FEATURES)
        for row in rows
    )
    assert fmean(row["is_anomaly"] for row in rows if row["scored"]) <= 0.45
    assert (
        fmean(
            row["is_anomaly"]
            for row in rows
            if row["scored"] and row["system_power_watt"] > 1200
        )
        >= 0.9
    )


def test_flags_nothing_without_saved_model(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        ingest_requests=[make_ingest_request(1, payload(system_power_watt=1e6))],
    )
    flags_df = anomalies.clean_and_flag_job(
        spark, data_dir, model_dir=str(tmp_path / "none")
    )
    assert flags_df.collect() == [(1, "text", False, None, False, None)]


def test_retraining_on_unflagged_samples_flags_more_each_round(
    spark, medium_dir, tmp_path
):
    predictions = collect_rows(
        anomalies.anomaly_retraining_rounds(spark, medium_dir, model_dir=str(tmp_path))
    )
    flagged_ids, training_ids = (
        [
            {
                row["id"]
                for row in predictions
                if row["round_no"] == round_no and row[column]
            }
            for round_no in (1, 2, 3)
        ]
        for column in ("flagged", "in_training")
    )
    all_ids = {row["id"] for row in predictions}
    anomaly_ids = all_ids & {
        row["id"]
        for row in read_rows(medium_dir, "telemetry_clean")
        if row["is_anomaly"]
    }
    assert training_ids == [all_ids, all_ids - flagged_ids[0], all_ids - flagged_ids[1]]
    assert len(flagged_ids[0]) <= 0.3 * len(all_ids)
    assert len(flagged_ids[0] & anomaly_ids) >= 0.85 * len(anomaly_ids)
    assert len(flagged_ids[0]) < len(flagged_ids[1]) < len(flagged_ids[2])
    assert len(list(tmp_path.glob("retrained_detector/*"))) == 3


def test_stream_matches_batch_scores_and_alerts_exactly_once(
    spark, odd_dir, model_dir, nodes, tmp_path
):
    for _ in range(2):
        scores_df = streams.stream_anomaly_flags(
            spark, odd_dir, output_dir=str(tmp_path), model_dir=model_dir
        )
    complete_rows = [
        row
        for row in read_rows(odd_dir, "telemetry_raw")
        if None not in map(row.get, FEATURES)
    ]
    expected = [
        {"id": row["id"], "anomaly_score": reference_anomaly_score(nodes, row)}
        for row in complete_rows
    ]
    assert_same_rows(scores_df.select("id", "anomaly_score"), expected)
    alerts_df = spark.read.parquet(f"{tmp_path}/anomaly_alerts.parquet").select(
        "id", "anomaly_score"
    )
    assert_same_rows(alerts_df, [row for row in expected if row["anomaly_score"] > 0.5])
