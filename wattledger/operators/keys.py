"""Key-based row matching, device filters and surrogate id generation."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattledger.session import materialize

SAMPLE_KEY = ("device_id", "timestamp_utc")
ARRIVAL_ORDER = ("created_at", "id")
MAX_POINT_LOOKUPS = 64

_ROW_NUMBER_BITS = 33  # low bits of monotonically_increasing_id(); the upper bits hold the partition id


def filter_known_devices(rows: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``device_id``."""
    return rows.where(F.col("device_id").isNotNull())


def filter_by_devices(rows: DataFrame, device_ids: Sequence[str]) -> DataFrame:
    """Return the rows for the given devices, or all rows if ``device_ids`` is empty.

    Parquet can skip pages for each predicate in an OR chain, but treats a long IN list as one range.
    """
    device_col = F.col("device_id")
    if len(device_ids) > MAX_POINT_LOOKUPS:
        return rows.where(device_col.isin(*device_ids))
    return (
        rows.where(reduce(or_, (device_col == device_id for device_id in device_ids)))
        if device_ids
        else rows
    )


def missing_from(
    rows: DataFrame, stored: DataFrame, identity: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Return the rows whose ``identity`` key is not in ``stored``, using a null-safe anti join.

    Stored keys are deduplicated before the shuffle so that duplicates cannot skew a task.
    """
    return _null_safe_join(rows, stored, identity, "left_anti")


def filter_existing(
    rows: DataFrame, stored: DataFrame, identity: Sequence[str] = SAMPLE_KEY
) -> DataFrame:
    """Return the rows whose ``identity`` key is in ``stored``; the complement of ``missing_from``."""
    return _null_safe_join(rows, stored, identity, "left_semi")


def with_surrogate_ids(rows: DataFrame, first: int) -> DataFrame:
    """Assign each row a unique ``id``, starting from ``first``. As in a database sequence, there can be gaps."""
    rows = materialize(rows)
    partition_id = F.spark_partition_id().cast("bigint")
    partition_sizes = rows.groupBy(partition_id).count()
    max_partition_size = partition_sizes.agg(F.max("count")).first()[0] or 0
    row_offset = F.monotonically_increasing_id() - F.shiftleft(
        partition_id, _ROW_NUMBER_BITS
    )
    return rows.withColumn("id", first + partition_id * max_partition_size + row_offset)


def _null_safe_join(
    rows: DataFrame, stored: DataFrame, identity: Sequence[str], how: str
) -> DataFrame:
    stored_keys = stored.select(
        *(F.col(name).alias(f"_stored_{name}") for name in identity)
    ).distinct()
    return rows.join(
        stored_keys,
        [F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in identity],
        how,
    )
