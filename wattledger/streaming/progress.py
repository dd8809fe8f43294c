"""Helpers for exactly-once micro-batch processing, including batches that span several streams."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.sources.versioned import Progress, VersionedTable


def batch_commit_marker(batch_id: int) -> Progress:
    """Return the progress metadata to record in a batch's final commit."""
    return {"batch_id": batch_id}


def is_batch_committed(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to the table, in which case a retry must skip it."""
    last_batch_id = table.progress().get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"{table.path} is at batch {last_batch_id}, so it belongs to another checkpoint"
        )
    return last_batch_id == batch_id


def merge_batch_totals(
    table: VersionedTable,
    totals: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> None:
    """Idempotently merge a batch's totals into a table."""
    if not is_batch_committed(table, batch_id):
        table.merge(totals, merge_fn, batch_commit_marker(batch_id))


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams, with one struct column each, so that they share micro-batches and a checkpoint."""
    struct_dfs = (df.select(F.struct("*").alias(name)) for name, df in streams.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )


def demultiplex_batch(batch_df: DataFrame, stream_name: str) -> DataFrame:
    """Extract one stream's rows from a batch produced by ``multiplex_streams``."""
    return batch_df.where(F.isnotnull(stream_name)).select(f"{stream_name}.*")
