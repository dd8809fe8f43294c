"""Filter wide rows by id without shuffling them.

The ids are packed into a bitmap and broadcast, so the table is filtered during the scan. The filter
is exact. If the ids are too numerous or too sparse to broadcast, it falls back to a regular join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattledger.functions.columns import ColumnOrName
from wattledger.session import broadcast_bytes, materialize

_WORD_BITS = 6  # 2**6 ids per word and 2**6 words per block
_BLOCK_BYTES, _WORD_BYTES = 96, 12
_HASH_SLOTS = 2**26  # 14 MB once every word has a bit set


def with_ids(rows: DataFrame, others: DataFrame, column: str = "id") -> DataFrame:
    """Return the rows whose id appears in ``others`` (a left semi join)."""
    bitmap = _build_id_bitmap(others, column)
    if bitmap is None:
        return rows.join(others.select(column), column, "left_semi").select(
            *rows.columns
        )
    return _filter_by_bitmap(rows, bitmap, column, "left_semi")


def without_ids(rows: DataFrame, others: DataFrame, column: str = "id") -> DataFrame:
    """Return the rows whose id does not appear in ``others`` (a left anti join).

    If ``others`` has too many ids to broadcast, retry with only the ids present on both sides.
    """
    bitmap = _build_id_bitmap(others, column)
    if bitmap is None:
        bitmap = _build_id_bitmap(
            others.select(column).join(rows.select(column), column, "left_semi"), column
        )
    if bitmap is None:
        return rows.join(others.select(column), column, "left_anti").select(
            *rows.columns
        )
    return _filter_by_bitmap(rows, bitmap, column, "left_anti")


def fetch_rows_by_id(selected: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the same rows as ``selected``, fetched from ``rows`` by id where possible.

    ``selected`` is a subset of ``rows`` produced by joins. Fetching by id means that only the ids
    and join keys go through those joins.
    """
    bitmap = _build_id_bitmap(selected, "id")
    if bitmap is None:
        return selected
    expected_count, has_null_id = bitmap.agg(
        F.sum("_rows"), F.bool_or(F.isnull("_block"))
    ).first()
    if not expected_count:
        return selected.limit(0)
    fetched = _filter_by_bitmap(rows, bitmap, "id", "left_semi")
    # Fall back if an id is null or shared with an unselected row, since it cannot identify the row.
    return selected if has_null_id or fetched.count() != expected_count else fetched


def prefilter_by_hash(
    rows: DataFrame, others: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return all rows that match ``others`` on ``columns``, plus possible false positives.

    Use it like a Bloom filter, to shrink a large table before the exact join. The columns must have
    the same types on both sides. Matching is null-safe.
    """
    hash_slot = F.pmod(F.xxhash64(*columns), F.lit(_HASH_SLOTS))
    bitmap = _build_id_bitmap(others, hash_slot)
    return (
        rows
        if bitmap is None
        else _filter_by_bitmap(rows, bitmap, hash_slot, "left_semi")
    )


def _build_id_bitmap(rows: DataFrame, column: ColumnOrName) -> DataFrame | None:
    """Build a bitmap of the ids, or return None if it is too large to broadcast.

    The result has one row per ``_block``, with its bits in ``_words`` and its row count in ``_rows``.
    """
    block, word, bit = _place(column)
    words = rows.groupBy(block.alias("_block"), word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias(
            "_bits"
        ),
        F.count("*").alias("_rows"),
    )
    bits_by_word = F.map_from_entries(F.collect_list(F.struct("_word", "_bits")))
    bitmap = materialize(
        words.groupBy("_block").agg(
            bits_by_word.alias("_words"), F.sum("_rows").alias("_rows")
        )
    )
    size_bytes = (
        bitmap.agg(F.sum(_BLOCK_BYTES + _WORD_BYTES * F.size("_words"))).first()[0] or 0
    )
    if size_bytes > broadcast_bytes(rows.sparkSession):
        return None
    return bitmap if size_bytes else bitmap.limit(0)


def _filter_by_bitmap(
    rows: DataFrame, bitmap: DataFrame, column: ColumnOrName, how: str
) -> DataFrame:
    block, word, bit = _place(column)
    is_set = F.bit_get(F.try_element_at("_words", word), bit) == 1
    return rows.join(F.broadcast(bitmap), (block == F.col("_block")) & is_set, how)


def _place(column: ColumnOrName) -> tuple[Column, Column, Column]:
    """Return an id's block, word and bit indexes. A null id has a null block, which never matches."""
    block_offset = F.coalesce(F.pmod(column, F.lit(4**_WORD_BITS)), F.lit(0)).cast(
        "int"
    )
    return (
        F.shiftright(column, 2 * _WORD_BITS),
        F.shiftright(block_offset, _WORD_BITS),
        block_offset % 2**_WORD_BITS,
    )
