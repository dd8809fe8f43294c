"""Near-duplicate clustering using MinHash LSH buckets and hub-and-spoke candidate pairs.

1. Texts with identical shingle sets collapse into one node, so exact duplicates add no further work.
2. The smallest set in each bucket is its hub, and every other member is compared with it using the
   full shingle sets. A bucket of n members therefore produces n - 1 candidate pairs.
3. Hub comparisons can miss edges between members left in different components. Large buckets of this kind
   are pruned of members that provably cannot match, and heavily overlapping buckets are merged. All are
   then split into blocks, where more hubs are tried until no cross-component edge can remain.

No match that an all-pairs comparison within each bucket would find is lost, and every edge is verified on full sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattledger.llm.arrays import RaggedArray, split_batches
from wattledger.llm.components import merge_components, with_component_ids
from wattledger.llm.frames import (
    broadcast_if_small,
    materialize_compact,
    document_keys,
    assign_block_pairs,
    limit_arrow_batch_size,
    sort_into_blocks,
    exclude_documents,
)
from wattledger.llm.minhash import MinHash
from wattledger.session import materialize, get_shuffle_partitions

BLOCK_SHINGLES = 1 << 18
# Comparisons are quadratic in the number of sets per block, so each set counts as this many extra shingles.
_SET_OVERHEAD = 256
_MATRIX_CELLS = 1 << 22
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, size long, buckets array<long>"
)


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest ID in the row's component, and ``kept`` is true if it is the row's own
    ID. ``block_shingles`` controls how much of a bucket a task holds at once, and does not reduce recall.

    Null texts and texts without words never match. Duplicate rows and rows that share an ID are
    clustered independently by their text. A null ID is kept only if its component has no other ID.
    Long texts are compared without truncation, using 8 bytes per distinct shingle. Extra columns are
    ignored, and an empty input produces an empty result.
    """
    return _assign_components(docs, minhash, block_shingles).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """Keep one row per component found by ``group_near_duplicates``, preserving all columns.

    If several rows share the component's smallest ID, the text hash breaks the tie.
    """
    assignments = materialize_compact(
        _assign_components(docs, minhash, block_shingles).where(
            F.col("root").isNotNull()
        )
    )
    tiebreaker = F.min(F.struct("text_hash", "doc_id")).alias("choice")
    ties = materialize_compact(
        assignments.where("kept")
        .groupBy("root")
        .agg(tiebreaker, F.count("*").alias("n"))
        .where("n > 1")
    )
    if ties.isEmpty():
        return exclude_documents(docs, assignments.where("NOT kept"))
    untied_docs = exclude_documents(
        docs, assignments.join(ties, "root", "left").where("NOT kept OR n > 1")
    )
    keyed_docs = docs.select(
        F.struct(*reversed(document_keys())).alias("choice"), F.struct("*").alias("row")
    )
    return untied_docs.union(
        keyed_docs.join(ties, "choice", "left_semi")
        .dropDuplicates(["choice"])
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    texts = limit_arrow_batch_size(docs).select(F.col("doc_id").cast("long"), "text")
    sketches = materialize(
        texts.select(*document_keys(), "text").mapInArrow(
            partial(_sketch_batches, minhash), _SKETCH_SCHEMA
        )
    )
    by_digest = sketches.where("size > 0").groupBy("digest", "size")
    nodes = by_digest.agg(
        F.min("doc_id").alias("first_id"), F.first("buckets").alias("buckets")
    )
    nodes = materialize_compact(
        sort_into_blocks(nodes, "size", "digest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    spokes = _pair_with_bucket_hubs(nodes)
    endpoints = spokes.select(
        F.explode(F.array("node", "hub")).alias("node")
    ).distinct()
    candidates = materialize_compact(
        nodes.join(endpoints, "node").selectExpr(
            "node", "node AS root", "digest", "first_id"
        )
    )
    sets = _recompute_shingle_sets(texts, candidates, minhash)
    candidates = merge_components(candidates, _find_hub_edges(spokes, sets, minhash))
    missed_edges = materialize_compact(
        _find_cross_component_edges(spokes, sets, candidates, minhash, block_shingles)
    )
    if not missed_edges.isEmpty():
        candidates = merge_components(candidates, missed_edges)

    components = with_component_ids(candidates).select("node", "root", "component_id")
    labels = (
        nodes.drop("size")
        .join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    component_id = F.coalesce("component_id", "first_id", "doc_id")
    return sketches.join(labels, "digest", "left").select(
        "doc_id",
        "text_hash",
        "root",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _hash_shingle_sets(sets: RaggedArray) -> list[bytes]:
    return [xxhash.xxh3_128_digest(shingles) for shingles in sets]


def _sketch_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        sketch = {
            "digest": _hash_shingle_sets(sets),
            "size": sets.sizes,
            "buckets": minhash.buckets(sets).to_arrow(np.int64),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text_hash": batch["text_hash"]} | sketch
        )


def _shingle_batches(
    minhash: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        sets = minhash.shingle_sets(batch["text"])
        yield pa.record_batch(
            {"digest": _hash_shingle_sets(sets), "shingles": sets.to_arrow(np.int64)}
        )


def _pair_with_bucket_hubs(nodes: DataFrame) -> DataFrame:
    """Pair each non-hub bucket member with the hub: the lowest node ID, as IDs are ordered by set size.

    Among texts that only share a common passage, the shortest is the most similar to each of the others.
    """
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.min("node").alias("hub"),
        F.min("size").alias("hub_size"),
        F.count("*").alias("members"),
    )
    shared_buckets = materialize_compact(hubs.where("members > 1"))
    return materialize_compact(
        members.join(shared_buckets, "bucket").where("node != hub")
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the shingle sets of nodes that share a bucket, which is cheaper than storing every set."""
    ids = broadcast_if_small(candidates.select("first_id"), 8)
    candidate_texts = texts.join(
        ids, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    ).select("text")
    sets = candidate_texts.mapInArrow(
        partial(_shingle_batches, minhash), "digest binary, shingles array<long>"
    )
    return materialize(
        sets.dropDuplicates(["digest"])
        .join(candidates, "digest")
        .select("node", "shingles")
    )


def _find_hub_edges(spokes: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    size, hub_size = F.col("size"), F.col("hub_size")
    candidate_pairs = (
        spokes.where(minhash.similar(hub_size, size, hub_size))
        .select("node", "hub", size, hub_size)
        .distinct()
    )
    pairs = candidate_pairs.join(sets.toDF("hub", "hub_shingles"), "hub").join(
        sets, "node"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    return pairs.where(minhash.similar(overlap, size, hub_size)).select(
        "node", F.col("hub").alias("other")
    )


def _find_cross_component_edges(
    spokes: DataFrame,
    sets: DataFrame,
    roots: DataFrame,
    minhash: MinHash,
    block_shingles: int,
) -> DataFrame:
    """Find edges between the roots of components whose members share a bucket.

    A bucket's largest component is never compared with itself.
    """
    members = materialize_compact(
        spokes.where("members > 2")
        .join(roots, "node")
        .select("bucket", "node", "size", "root")
    )
    buckets = _find_multi_component_buckets(members, block_shingles)
    large_buckets = buckets.where("host_blocks > 1").select("bucket")
    if not large_buckets.isEmpty():
        large_members = members.join(large_buckets, "bucket")
        matchable = _prune_unmatchable_nodes(
            large_members.select("node", "root", "size").distinct().join(sets, "node"),
            minhash,
        )
        members = materialize_compact(
            members.join(large_buckets, "bucket", "left_anti").unionByName(
                large_members.join(matchable, "node")
            )
        )
        members, buckets = _merge_overlapping_buckets(members, block_shingles)
    unresolved = members.join(buckets, "bucket")
    is_outside_largest = F.col("root") != F.col("largest")
    block_pairs = assign_block_pairs(
        unresolved,
        "node",
        is_outside_largest,
        F.col("host_blocks"),
        F.col("guest_blocks"),
    )
    block_sets = block_pairs.join(sets, "node").select(
        "bucket", "low", "high", "root", "shingles"
    )
    # Repartition explicitly: similar sets compress so well that AQE would give one task most of the work.
    num_partitions = max(
        get_shuffle_partitions(block_sets.sparkSession),
        4 * block_sets.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        block_sets.repartition(num_partitions, "bucket", "low", "high")
        .groupBy("bucket", "low", "high")
        .applyInArrow(
            lambda block: _find_block_edges(block, minhash), "node long, other long"
        )
    )


def _find_multi_component_buckets(members: DataFrame, block_shingles: int) -> DataFrame:
    """Return the buckets that span multiple components, with the root of each bucket's ``largest`` component.

    ``guest_blocks`` is the number of blocks that component fills, and ``host_blocks`` the number the others
    fill. ``moved`` estimates how many shingles must be shuffled to pair up those blocks.
    """
    components = members.groupBy("bucket", "root").agg(
        F.sum(F.col("size") + _SET_OVERHEAD).alias("size")
    )
    rest_size = F.sum("size") - F.max("size")
    largest_size = F.max("size")
    rest_blocks = F.ceil(rest_size / block_shingles)
    largest_blocks = F.ceil(largest_size / block_shingles)
    buckets = components.groupBy("bucket").agg(
        F.max_by("root", "size").alias("largest"),
        rest_blocks.alias("host_blocks"),
        largest_blocks.alias("guest_blocks"),
        (
            rest_size.cast("double") * (rest_blocks + largest_blocks)
            + largest_size.cast("double") * rest_blocks
        ).alias("moved"),
    )
    return materialize_compact(buckets.where("host_blocks > 0"))


def _merge_overlapping_buckets(
    members: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Merge overlapping buckets where that shuffles fewer shingles, and return the updated members and buckets.

    Texts from the same template collide in many bands, but are compared only once in a merged bucket. The
    merge key (``crowd``) is the lowest node ID across all buckets that a bucket overlaps. Stopping at one hop
    prevents long chains of buckets from collapsing into one. The returned buckets have the schema of
    ``_find_multi_component_buckets``; members of any other bucket need no further comparison.
    """
    buckets = _find_multi_component_buckets(members, block_shingles)
    members = materialize_compact(members.join(buckets, "bucket", "left_semi"))
    min_key = F.min("crowd").alias("crowd")
    bucket_keys = members.groupBy("bucket").agg(F.min("node").alias("crowd"))
    node_keys = members.join(bucket_keys, "bucket").groupBy("node").agg(min_key)
    merge_keys = materialize_compact(
        members.join(node_keys, "node")
        .groupBy("bucket")
        .agg(min_key)
        .join(buckets, "bucket")
    )

    merged_members = members.join(merge_keys, "bucket").select(
        F.col("crowd").alias("bucket"), "node", "size", "root"
    )
    merged_members = materialize_compact(merged_members.distinct())
    unmerged_cost = merge_keys.groupBy(F.col("crowd").alias("bucket")).agg(
        F.sum("moved").alias("apart")
    )
    merged = (
        _find_multi_component_buckets(merged_members, block_shingles)
        .join(unmerged_cost, "bucket")
        .where("moved < apart")
        .drop("apart")
    )
    unmerged = merge_keys.join(
        merged.select(F.col("bucket").alias("crowd")), "crowd", "left_anti"
    ).drop("crowd")
    return members.unionByName(merged_members), materialize_compact(
        unmerged.unionByName(merged)
    )


def _prune_unmatchable_nodes(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the nodes that could match a node in another component, using prefix filtering to avoid forming pairs.

    Common boilerplate fills buckets with texts that are not near-duplicates. The overlap of two sets is at
    most their rarest shared shingle plus all more frequent shingles of either set. A node is kept if, for
    one of its shingles, this bound meets the threshold against the smallest set that also qualifies on it.
    """
    size = F.col("size")
    max_overlap = F.col("at_most")
    spans_components = (F.min("root") != F.max("root")).alias("shared")
    postings = nodes.select(
        "node", "root", size, F.explode("shingles").alias("shingle")
    )
    counts = materialize_compact(
        postings.groupBy("shingle")
        .agg(F.count("*").alias("n"), spans_components)
        .where("shared")
    )
    frequency_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
    )
    ranked = postings.join(counts, "shingle").withColumn(
        "at_most", frequency_rank.cast("long")
    )
    prefixes = materialize_compact(
        ranked.where(minhash.similar(max_overlap, size, max_overlap)).drop("shared")
    )
    min_sizes = materialize_compact(
        prefixes.groupBy("shingle")
        .agg(F.min(size).alias("smallest"), spans_components)
        .where("shared")
    )
    matchable = prefixes.join(min_sizes, "shingle").where(
        minhash.similar(max_overlap, size, F.greatest("smallest", max_overlap))
    )
    return materialize_compact(matchable.select("node").distinct())


def _find_block_edges(block: pa.Table, minhash: MinHash) -> pa.Table:
    """Find edges within a block by using each set as the hub for later sets in other components.

    The overlap of two sets cannot exceed the number of shingles either shares with other components. This
    bound prunes texts that only have a passage in common. Texts from the same template pass it, and are
    pruned by ``_overlap_upper_bounds``. The exact overlap is computed only for the remaining pairs.
    """
    sets = RaggedArray.from_arrow(block["shingles"])
    encoded = pa.array(sets.values).dictionary_encode()
    sets, sizes, num_distinct = (
        sets.holding(encoded.indices.to_numpy()),
        sets.sizes,
        len(encoded.dictionary),
    )
    roots = block["root"].to_numpy()
    posting_roots = roots[sets.owners]
    any_root = np.zeros(num_distinct, np.int64)
    any_root[sets.values] = posting_roots
    spans_components = np.zeros(num_distinct, bool)
    spans_components[sets.values[any_root[sets.values] != posting_roots]] = True
    shared_counts = sets.holding(spans_components[sets.values]).sums(np.int64)

    labels = roots.copy()
    candidates = np.flatnonzero(minhash.similar(shared_counts, shared_counts, sizes))
    max_overlaps = _overlap_upper_bounds(
        sets.where(spans_components[sets.values]).take(candidates), num_distinct
    )
    may_match = np.triu(
        minhash.similar(max_overlaps, sizes[candidates], sizes[candidates, None]), 1
    )
    for row in np.flatnonzero(may_match.any(axis=1)):
        hub = candidates[row]
        others = candidates[may_match[row]]
        others = others[labels[others] != labels[hub]]
        if len(others):
            in_hub = np.zeros(num_distinct, bool)
            other_sets = sets.take(others)
            in_hub[sets[hub]] = True
            overlaps = other_sets.holding(in_hub[other_sets.values]).sums(np.int64)
            matches = others[minhash.similar(overlaps, sizes[others], sizes[hub])]
            labels[np.isin(labels, labels[matches])] = labels[hub]
    nodes, first_indices = np.unique(roots, return_index=True)
    return pa.table({"node": nodes, "other": labels[first_indices]}).filter(
        nodes != labels[first_indices]
    )


def _overlap_upper_bounds(sets: RaggedArray, num_distinct: int) -> np.ndarray:
    """Return an upper bound on the overlap of every pair of dictionary-encoded shingle sets.

    Overlap on the most frequent shingles is exact, computed by multiplying a size-capped incidence matrix by
    its transpose. Overlap on the remaining shingles is bounded by the smaller of the two remaining counts.
    """
    if not len(sets):
        return np.empty((0, 0), np.int64)
    frequencies = np.bincount(sets.values, minlength=num_distinct)
    top_shingles = np.argsort(-frequencies)[
        : min(_MATRIX_CELLS // len(sets), np.count_nonzero(frequencies))
    ]
    shingle_to_column = np.full(num_distinct, -1)
    shingle_to_column[top_shingles] = np.arange(len(top_shingles))
    columns = sets.holding(shingle_to_column[sets.values])
    columns = columns.where(columns.values >= 0)
    matrix = np.zeros((len(sets), len(top_shingles)), np.float32)
    remaining_counts = sets.sizes - columns.sizes
    matrix[columns.owners, columns.values] = 1
    return (matrix @ matrix.T).astype(np.int64) + np.minimum(
        remaining_counts, remaining_counts[:, None]
    )
