"""Physical table layout, partition pruning and data skipping."""

import datetime
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattledger.sources.schemas import Schema, to_ddl

DEVICE_CLUSTER_COLUMNS = ("device_id", "timestamp_utc")

# Parquet omits bloom filters for dictionary-encoded columns. Adaptive sizing keeps the smallest adequate of ten filters.
_LOOKUP_OPTIONS = {
    "parquet.enable.dictionary#{}": False,
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.candidates.number#{}": 10,
    "parquet.page.row.count.limit": 512,
}
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_MAX_RANGES = (
    8  # Above this limit, adjacent dates share a range to keep the predicate small
)


def table_path(data_dir: str, table_name: str, file_format: str = "parquet") -> str:
    """Return the path of an unversioned table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.{file_format}"


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select exactly the schema's columns, filling missing ones with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if name in existing_columns
                else f"CAST(NULL AS {data_type}) AS `{name}`"
            )
            for name, data_type in schema.items()
        )
    )


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), schema)


def write_parquet(
    df: DataFrame,
    path: str,
    date_column: str | None,
    mode: str = "errorifexists",
    cluster_by: Sequence[str] = (),
) -> None:
    """Write Parquet, optionally partitioned by date. Small partitions get one file and large ones several.

    ``cluster_by`` speeds up lookups on its first column. A bloom filter on that column skips files
    that do not contain the value. Within each file, rows are sorted into small pages so that
    Parquet's page index can narrow the scan to the few matching pages.
    """
    partition_columns = [date_column] if date_column else []
    options = {}
    if rebalance_columns := partition_columns or cluster_by[:1]:
        df = df.hint("rebalance", *rebalance_columns)
    if cluster_by:
        df = df.sortWithinPartitions(*partition_columns, *cluster_by)
        options = {
            name.format(cluster_by[0]): value for name, value in _LOOKUP_OPTIONS.items()
        }
    df.write.options(**options).parquet(path, mode, partitionBy=date_column)


def read_partitions(
    spark: SparkSession, path: str, partitions: Iterable[str], schema: Schema
) -> DataFrame:
    """Read the given ``column=value`` partitions without listing the others. Use ``.`` for the whole table."""
    # Spark finds no files directly below a URI that ends in "/.".
    paths = [
        path if partition == "." else f"{path}/{partition}" for partition in partitions
    ]
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(to_ddl(schema)).option("basePath", path).parquet(*paths)


@dataclass(frozen=True, eq=False)
class Extent:
    """The date partitions and column ranges to scan when looking up a set of rows.

    ``holds`` is a pushdown predicate that lets Parquet skip files and pages. Ranges are computed
    per date, so a single late row does not force a full scan of its partition.
    """

    folders: frozenset[str]
    holds: Column

    @classmethod
    def of(
        cls, df: DataFrame, date_column: str | None, columns: Sequence[str]
    ) -> "Extent":
        """Compute the extent of the rows with non-null ``columns``. Collects only one row per date to the driver."""
        partition_expr = f"'{date_column}=' || coalesce(string({date_column}), '{_NULL_PARTITION_VALUE}')"
        dtypes = dict(df.dtypes)
        min_max_exprs = (
            F.array(F.min(key), F.max(key))
            for key in (_sort_key(column, dtypes[column]) for column in columns)
        )
        by_date = df.dropna(subset=list(columns)).groupBy(
            F.expr(partition_expr) if date_column else F.lit("")
        )
        partition_stats = sorted(by_date.agg(*min_max_exprs).collect())

        def build_range_predicate(stats: Sequence[tuple]) -> str:
            ranges = zip(columns, zip(*(row[1:] for row in stats)))
            return " AND ".join(
                _between(column, dtypes[column], *zip(*bounds))
                for column, bounds in ranges
            )

        predicates = map(
            build_range_predicate,
            batched(partition_stats, ceil(len(partition_stats) / _MAX_RANGES) or 1),
        )
        return cls(
            frozenset(row[0] for row in partition_stats),
            F.expr(" OR ".join(predicates) or "false"),
        )

    @classmethod
    def of_dates(
        cls,
        date_column: str,
        start_date: datetime.date,
        end_date: datetime.date,
        predicate: Column,
    ) -> "Extent":
        """Build an extent from an inclusive range of date partitions and a row predicate."""
        dates = (
            start_date + datetime.timedelta(days)
            for days in range((end_date - start_date).days + 1)
        )
        return cls(frozenset(f"{date_column}={date}" for date in dates), predicate)


def _sort_key(column: str, data_type: str) -> Column:
    """Return a column as strings or integers, which round-trip losslessly between Spark and Python."""
    return {"timestamp": F.unix_micros, "date": F.unix_date}.get(data_type, F.col)(
        column
    )


def _between(
    column: str, data_type: str, lower_bounds: Sequence, upper_bounds: Sequence
) -> str:
    def to_sql_literal(key: str | int) -> str:
        if data_type == "string":
            return f"string(X'{key.encode().hex()}')"
        return {
            "timestamp": f"timestamp_micros({key})",
            "date": f"date_from_unix_date({key})",
        }.get(data_type, str(key))

    return f"`{column}` >= {to_sql_literal(min(lower_bounds))} AND `{column}` <= {to_sql_literal(max(upper_bounds))}"
