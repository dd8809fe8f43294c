"""Helpers for building small test tables and comparing results regardless of row order."""

import math
import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, suppress
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wattledger.operators.ordered import SLICE_ROWS_CONF
from wattledger.sources.schemas import TABLES

START = datetime(2025, 4, 8, tzinfo=UTC)
PADDING_BYTES = 8000

# Treat even small keys as hot keys, and make their slices span multiple Arrow batches.
SMALL_SLICE_CONF = {
    SLICE_ROWS_CONF: 16,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight UTC on the example fleet's last day."""
    return START + timedelta(minutes=minutes)


def time_text(minutes: float) -> str:
    return at(minutes).isoformat(timespec="milliseconds").replace("+00:00", "Z")


def reference_parse_instant(text: str) -> datetime | None:
    """Parse a timestamp string as the library should, returning None if it is invalid."""
    if re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)", text
    ):
        with suppress(ValueError):
            return datetime.fromisoformat(text).astimezone(UTC)
    return None


def sample(
    row_id: int, minutes: float, watts: float | None = 100.0, **fields: Any
) -> dict:
    """Build a row for either telemetry table. Omitted columns are written as null."""
    return {
        "id": row_id,
        "device_id": "1",
        "timestamp_utc": time_text(minutes),
        "system_power_watt": watts,
        "created_at": at(minutes),
        **fields,
    }


def make_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def write_parquet_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in TABLES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with the given rows, writing all other tables as empty."""
    for name in TABLES:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, ()))
    return str(data_dir)


def write_part_files(
    data_dir: Path, table: str, parts: Iterable[Iterable[Mapping]], prefix: str = "part"
) -> None:
    """Append part files to a table, setting mtimes so that a stream reads them in order, after existing files."""
    table_dir = data_dir / f"{table}.parquet"
    for part_no, rows in enumerate(parts, start=len(list(table_dir.glob("*")))):
        write_parquet_file(
            path := table_dir / f"{prefix}-{part_no}.parquet", table, rows
        )
        os.utime(path, 2 * (at(part_no).timestamp(),))


def run_concurrently(
    run_case: Callable, cases: Iterable
) -> Iterator[dict[Any, Future]]:
    """Run a fixture's cases in a thread pool, since a single case leaves most cores idle on so little data."""
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_case, case) for case in cases}
    pool.shutdown(cancel_futures=True)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_rows(df: DataFrame, order_by: str | None = None) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    rows = df.toArrow().to_pylist()
    return sorted(rows, key=lambda row: row[order_by]) if order_by else rows


def collect_column(df: DataFrame, column: str, order_by: str) -> list:
    return [row[column] for row in collect_rows(df, order_by)]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Return the number of rows an action's tasks read from files."""
    return _sum_stage_metric(spark, action, "inputRecords")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Return the shuffle bytes an action writes with automatic broadcast joins disabled."""
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        return _sum_stage_metric(spark, action, "shuffleWriteBytes")


def make_padding(seed: int) -> str:
    """Return a random, hard-to-compress string large enough to dominate the size of its row."""
    return Random(seed).randbytes(PADDING_BYTES // 2).hex()


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], Any], metric: str
) -> int:
    scala_context = spark.sparkContext._jsc.sc()

    def get_metric_by_stage() -> dict[int, int]:
        scala_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = (
            scala_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .toIndexedSeq()
        )
        return {
            stage.stageId(): getattr(stage, metric)()
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_metric_by_stage(), default=-1)
    action()
    return sum(
        value
        for stage_id, value in get_metric_by_stage().items()
        if stage_id > last_stage_id
    )


@contextmanager
def spark_conf(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fail_after_call(cls: type, method: str, nth_call: int) -> AbstractContextManager:
    """Patch a method to raise right after its nth call completes, simulating a crash."""
    original = getattr(cls, method)
    call_counter = count(1)

    def write_then_crash(*args):
        original(*args)
        if next(call_counter) == nth_call:
            raise InterruptedError("a crash that is made up for the test")

    return patch.object(cls, method, write_then_crash)


def new_small_slice_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with ``SMALL_SLICE_CONF``, so that concurrent tests are unaffected."""
    session = spark.newSession()
    for name, value in SMALL_SLICE_CONF.items():
        session.conf.set(name, value)
    return session


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        expected = expected.to_pylist()
    assert all(list(row) == actual.column_names for row in expected[:1])
    actual_rows = _sorted_tuples(actual.to_pylist())
    expected_rows = _sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _sorted_tuples(rows: Iterable[Mapping]) -> list[tuple]:
    def normalize(value: Any) -> Any:
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(UTC).replace(tzinfo=None)
        return value

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value in row if not isinstance(value, float | list)
        ]
        return exact_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(normalize, row.values())) for row in rows), key=sort_key)


def _is_close(got: Any, wanted: Any) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple | list) and isinstance(wanted, tuple | list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return False
