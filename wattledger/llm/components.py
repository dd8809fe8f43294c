"""Distributed connected components over integer node ids, without collecting the graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.llm.frames import materialize_compact


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), return each connected ``node`` and its component's smallest id as ``root``.

    Each task first contracts its local edges to stars. Hooking (attaching a node's parents to the
    smallest one) and pointer jumping then repeat until only stars remain, which takes roughly
    O(log n) iterations. Both sides of each join are materialized so Spark can split a skewed root.
    """
    node = F.col("node")
    parent = F.col("parent")
    root = F.col("root")
    edges = (
        input_edges.select("node", "other")
        .hint("rebalance", "node")
        .mapInArrow(_contract_local_edges, "node long, parent long")
    )
    while True:
        edges = materialize_compact(edges)
        endpoints = edges.union(edges.select(parent, F.lit(None)))
        not_converged = (F.min(parent) != F.max(parent)) | F.count(parent).between(
            1, F.count("*") - 1
        )
        nodes = materialize_compact(
            endpoints.groupBy(node).agg(
                F.min(parent).alias("root"), not_converged.alias("unsettled")
            )
        )
        if nodes.where("unsettled").isEmpty():
            return nodes.select(node, F.coalesce(root, node).alias("root"))
        min_parents = nodes.where(root.isNotNull()).select(node, root)
        child = F.when(parent == root, node).otherwise(parent)
        hooked = edges.join(min_parents, "node").select(
            child.alias("child"), root.alias("node")
        )
        compressed = hooked.join(min_parents, "node", "left").select(
            "child", F.coalesce(root, node)
        )
        edges = compressed.toDF("node", "parent").distinct()


def merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the roots connected by ``edges`` and return the materialized rows with ``root`` updated."""
    root_mapping = connected_components(edges).toDF("root", "higher")
    relabeled = nodes.join(root_mapping, "root", "left").withColumn(
        "root", F.coalesce("higher", "root")
    )
    return materialize_compact(relabeled.drop("higher"))


def with_component_ids(nodes: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` among rows with the same ``root``."""
    return nodes.join(
        materialize_compact(
            nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
        ),
        "root",
    )


def union_find_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each (``left``, ``right``) pair in memory and return the updated root of nodes 0, 1, ..."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _contract_local_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, endpoints = np.unique(
            np.concatenate([batch["node"], batch["other"]]), return_inverse=True
        )
        parents = nodes[
            union_find_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "parent": parents}).filter(
            nodes != parents
        )
