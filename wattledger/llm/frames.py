"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

import json
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.session import materialize, new_scratch_dir, get_shuffle_partitions

BROADCAST_BYTES_CONF = "spark.wattledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_BROADCAST_ROW_OVERHEAD = 56
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a large DataFrame to the shared scratch directory as compressed Parquet and read it back."""
    path = new_scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as ids or edges, and coalesce it to two partitions per core.

    Otherwise each of the many small stages of a graph algorithm would launch one task per shuffle
    partition and write a quadratic number of shuffle blocks.
    """
    return materialize(df).coalesce(2 * df.sparkSession.sparkContext.defaultParallelism)


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 4 MB unless it is already configured, and return ``df``.

    By default a batch of documents reaches 64 MB, and every task holds several off-heap copies of it.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")
    return df


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the estimated size is within the limit set by ``BROADCAST_BYTES_CONF``.

    Larger inputs use a shuffle join, where adaptive query execution splits skewed keys. The size is
    computed eagerly, so ``df`` should be materialized or cheap to compute.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES))
    )
    estimated_bytes = (
        df.agg(F.sum(F.lit(row_bytes) + _BROADCAST_ROW_OVERHEAD)).first()[0] or 0
    )
    return F.broadcast(df) if estimated_bytes <= max_bytes else df


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A to Z and leave all other characters unchanged. Pure ASCII strings take a fast path."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sort_into_blocks(df: DataFrame, *sort_cols: ColumnOrName) -> DataFrame:
    """Sort rows into evenly sized range partitions. Ties are split by source partition id."""
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(
        num_partitions, *sort_cols, F.spark_partition_id()
    ).sortWithinPartitions(*sort_cols)


def block_offsets(
    df: DataFrame, block_id: Column, amount: Column
) -> tuple[Column, int]:
    """Return a column with the sum of ``amount`` over all preceding blocks, and the grand total.

    Block ids are partition ids, so only one value per partition is collected to the driver.
    """
    block_sums = dict(df.groupBy(block_id).agg(F.sum(amount)).collect())
    offsets = list(
        accumulate(
            (block_sums.get(i, 0) for i in range(max(block_sums, default=0) + 1)),
            initial=0,
        )
    )
    return typed_literal(offsets, "array<bigint>")[block_id.cast("int")], offsets[-1]


def assign_block_pairs(
    df: DataFrame,
    key: str,
    is_primary: Column,
    num_primary_blocks: Column,
    num_secondary_blocks: Column,
    pair_primaries: Column | bool = True,
) -> DataFrame:
    """Split a group's pairwise comparisons into block pairs of bounded size.

    Each row is assigned a ``block`` by the hash of its key, and is replicated for every block pair
    (``low``, ``high``) it belongs to. Primary rows are paired with secondary rows and, if
    ``pair_primaries`` is true, with each other. Secondary rows are never paired with each other.
    """
    key_hash, block = F.xxhash64(key), F.col("block")
    block_id = F.when(is_primary, F.pmod(key_hash, num_primary_blocks)).otherwise(
        num_primary_blocks + F.pmod(key_hash, num_secondary_blocks)
    )
    first_partner = F.when(
        is_primary & ~F.lit(pair_primaries), num_primary_blocks
    ).otherwise(0)
    partner_blocks = F.sequence(
        first_partner,
        num_primary_blocks + F.when(is_primary, num_secondary_blocks).otherwise(0) - 1,
    )
    paired_df = df.withColumn("block", block_id).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return paired_df.withColumns(
        {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
    )


def document_keys() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which handles null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs`` on ``document_keys`` against ``excluded_df``, which should be materialized."""
    keys_df = excluded_df.select(
        F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")
    ).distinct()
    keys_df = broadcast_if_small(materialize_compact(keys_df), 16)
    join_condition = docs["doc_id"].eqNullSafe(keys_df["id"]) & (
        F.xxhash64(docs["text"]) == keys_df["hash"]
    )
    return docs.join(keys_df, join_condition, "left_anti")
