"""Window calculations that stay parallel under key skew.

A regular window sends all rows of a key to one task. Here a hot key's rows are range-partitioned
into consecutive slices, and the window runs within each slice. State from the other slices (their
sums, their last values) comes from a small aggregate with one row per slice. If there are no hot
keys, the plan is a regular window. Slice boundaries affect performance, never the result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wattledger.functions.columns import let, fill_null
from wattledger.session import get_shuffle_partitions

SLICE_COL = "_slice"
SLICE_ROWS_CONF = (
    "spark.wattledger.sliceRows"  # lower bound on the average number of rows per slice
)
_DEFAULT_SLICE_ROWS = 32_768
_SLICES_PER_SHUFFLE_PARTITION = 16
_MAX_BOUNDARIES = 65_536
_SAMPLES_PER_SLICE = 8
_SAMPLING_TASKS = 32
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number between 0 and 1."""
    return F.xxhash64(*columns) / 2.0**64 + 0.5


class WindowMeasure(Protocol):
    """A window calculation that can be computed per slice and then merged."""

    def in_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Compute a row's partial result from its own slice."""

    def across_slices(self, window: WindowSpec, order: Sequence[str]) -> Column:
        """Compute the other slices' contribution, as a window over one aggregate per slice."""

    def combine(self, partial: Column, cross_slice: Column) -> Column:
        """Merge both parts into the row's result. ``cross_slice`` is null for a key that is not sliced."""


@dataclass(frozen=True, eq=False)
class RunningSum:
    """The sum of a non-null value up to and including the current row."""

    value: Column

    def in_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.sum(self.value).over(
            window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def across_slices(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.sum(F.sum(self.value)).over(_before(window, [SLICE_COL]))

    def combine(self, partial: Column, cross_slice: Column) -> Column:
        return fill_null(cross_slice, 0) + partial


@dataclass(frozen=True, eq=False)
class RunningMax:
    """The maximum value up to and including the current row."""

    value: Column

    def in_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.max(self.value).over(
            window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        )

    def across_slices(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.max(F.max(self.value)).over(_before(window, [SLICE_COL]))

    def combine(self, partial: Column, cross_slice: Column) -> Column:
        return F.greatest(partial, cross_slice)


@dataclass(frozen=True, eq=False)
class PreviousValue:
    """The last non-null value before the current row. Wrap the value in a struct for a plain lag."""

    value: Column

    def in_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.last(self.value, ignorenulls=True).over(_before(window, order))

    def across_slices(self, window: WindowSpec, order: Sequence[str]) -> Column:
        last_in_slice = F.max_by(
            self.value, F.when(self.value.isNotNull(), F.struct(*order))
        )
        return F.last(last_in_slice, ignorenulls=True).over(
            _before(window, [SLICE_COL])
        )

    def combine(self, partial: Column, cross_slice: Column) -> Column:
        return F.coalesce(partial, cross_slice)


@dataclass(frozen=True, eq=False)
class GroupTotal:
    """The sum of a value over all rows of the key."""

    value: Column

    def in_slice(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.sum(self.value).over(window)

    def across_slices(self, window: WindowSpec, order: Sequence[str]) -> Column:
        return F.sum(F.sum(self.value)).over(window)

    def combine(self, partial: Column, cross_slice: Column) -> Column:
        return F.coalesce(cross_slice, partial)


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window spec partitioned by non-null ``keys`` and sorted by ``order``, ascending with nulls first.

    ``slice_number`` must depend only on those columns and be non-decreasing in the sort order. An
    ordering can therefore be computed from a cheap scan and reused for any DataFrame with those
    columns. Keys matching ``is_hot`` are sliced, or all keys if it is None; any other key has a
    single slice, numbered 0.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_number: Column | None = None
    is_hot: Column | None = None

    @classmethod
    def balanced(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordering":
        """Detect hot keys and choose boundaries that split them evenly, using a bounded sample of the rows.

        A multi-column ``order`` must end in an id that breaks all ties.
        """
        sort_key = F.struct(*keys, *order)
        boundaries = _sample_slice_boundaries(rows, keys, order)
        boundary_count, boundaries_json, *hot_key_values = boundaries.agg(
            F.count("*"),
            F.to_json(F.sort_array(F.collect_list(sort_key)), _LOSSLESS_JSON_OPTIONS),
            *(F.collect_set(F.col(key).cast("string")) for key in keys),
        ).first()
        if not boundary_count:
            return cls(keys, order)
        boundary_array = F.from_json(
            F.lit(boundaries_json),
            f"array<{boundaries.schema.simpleString()}>",
            _LOSSLESS_JSON_OPTIONS,
        )
        is_hot = F.expr(
            " AND ".join(
                ["true", *map(_build_isin_expr, boundaries.dtypes, hot_key_values)]
            )
        )
        slice_number = let(
            sort_key, lambda value: _bisect_left(boundary_array, boundary_count, value)
        )
        return cls(keys, order, F.when(is_hot, slice_number).otherwise(0), is_hot)

    @property
    def is_cut(self) -> bool:
        return self.slice_number is not None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add the slice column if it is missing, so that chained calculations do not recompute it."""
        if SLICE_COL in rows.columns:
            return rows
        return rows.withColumn(
            SLICE_COL, self.slice_number if self.is_cut else F.lit(0)
        )

    def hot_part(self, rows: DataFrame) -> DataFrame:
        """Return the rows of hot keys, with the slice column. Spark pushes this filter down to the scan."""
        return self.mark(rows if self.is_hot is None else rows.where(self.is_hot))

    def with_columns(
        self,
        rows: DataFrame,
        columns: Mapping[str, WindowMeasure],
        within: Sequence[str] = (),
    ) -> DataFrame:
        """Add new window columns, partitioned by the keys and the non-null ``within`` columns."""
        keys = [*self.keys, *within]
        partition_keys = [*keys, SLICE_COL] if self.is_cut else keys
        partial_columns = {
            name: measure.in_slice(Window.partitionBy(*partition_keys), self.order)
            for name, measure in columns.items()
        }
        if not self.is_cut:
            return rows.withColumns(partial_columns)
        cross_slice_columns = [
            measure.across_slices(Window.partitionBy(*keys), self.order).alias(
                f"{name}_across"
            )
            for name, measure in columns.items()
        ]
        combined_columns = [
            measure.combine(F.col(name), F.col(f"{name}_across")).alias(name)
            for name, measure in columns.items()
        ]
        slice_aggregates = (
            self.hot_part(rows).groupBy(*partition_keys).agg(*cross_slice_columns)
        )
        joined = (
            self.mark(rows)
            .withColumns(partial_columns)
            .join(slice_aggregates, partition_keys, "left")
        )
        return joined.select(*rows.columns, *combined_columns)

    def join(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left join ``lookup``, which has one row per key. A hot key's row is replicated to each of its slices."""
        keys = list(self.keys)
        if not self.is_cut:
            return rows.join(lookup, keys, "left")
        slices_by_key = (
            self.hot_part(rows)
            .groupBy(*keys)
            .agg(F.collect_set(SLICE_COL).alias(SLICE_COL))
        )
        exploded_slice = F.explode(fill_null(SLICE_COL, [0]))
        replicated = lookup.join(slices_by_key, keys, "left").withColumn(
            SLICE_COL, exploded_slice
        )
        return (
            self.mark(rows).join(replicated, [*keys, SLICE_COL], "left").drop(SLICE_COL)
        )


def _before(window: WindowSpec, order: Sequence[str]) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _build_isin_expr(typed_column: tuple[str, str], texts: Sequence[str]) -> str:
    """Build a Spark SQL ``IN`` predicate for a column. Values are hex-encoded to avoid escaping."""
    name, data_type = typed_column
    literals = (
        f"CAST(string(X'{text.encode().hex()}') AS {data_type})" for text in texts
    )
    return f"`{name}` IN ({', '.join(literals)})"


def _sample_slice_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Use every eighth row per key of a sorted uniform sample as a boundary; keys with fewer get none."""
    spark = rows.sparkSession
    rows_per_slice = int(spark.conf.get(SLICE_ROWS_CONF, str(_DEFAULT_SLICE_ROWS)))
    max_boundaries = min(
        _MAX_BOUNDARIES, _SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark)
    )
    # Sampling on the tie-breaking id alone lets Spark drop rows before it computes their other columns.
    sample_hash = (
        hash_fraction(order[-1]) if len(order) > 1 else hash_fraction(*keys, *order)
    )
    sampled = (
        rows.select(*keys, *order)
        .where(sample_hash < _SAMPLES_PER_SLICE / rows_per_slice)
        .distinct()
        .coalesce(_SAMPLING_TASKS)
        .orderBy(sample_hash)
        .limit(max_boundaries * _SAMPLES_PER_SLICE)
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        sampled.withColumn("_cut", row_number % _SAMPLES_PER_SLICE == 0)
        .where("_cut")
        .drop("_cut")
    )


def _bisect_left(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search.

    This must remain a single ``F.aggregate``: the optimizer would inline a chain of columns into an
    exponentially large expression.
    """
    strides = F.lit([2**power for power in reversed(range(length.bit_length()))])

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + stride - 1) < value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)
