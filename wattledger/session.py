"""Spark session setup, execution helpers and shared storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
BROADCAST_BYTES_CONF = "spark.wattledger.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20
_ROW_BYTES, _FIELD_BYTES = 32, 8

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs generate more classes than the default cache size of 100, so streams would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has column statistics, which enables data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Redact the padded certificate key from logged query plans.
    "spark.sql.redaction.string.regex": "[0-9A-F]{128}",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``conf``."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path in storage shared by all executors."""
    return f"{_get_shared_storage_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    _get_shared_storage_root(df.sparkSession)
    return df.checkpoint()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def run_concurrently(spark: SparkSession, *write_fns: Callable[[], None]) -> None:
    """Run writes to different tables concurrently. If one fails, wait for the others before raising."""
    with ThreadPoolExecutor(len(write_fns)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(write_fn))
            for write_fn in write_fns
        ]:
            future.result()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the size threshold in bytes for broadcasting join keys to avoid shuffling wide rows."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a flat, materialized DataFrame if its estimated size is within ``broadcast_bytes``."""
    concatenated_strings = F.concat_ws(
        "", *(name for name, data_type in df.dtypes if data_type == "string")
    )
    size_bytes = (
        df.agg(
            F.sum(
                _ROW_BYTES
                + _FIELD_BYTES * len(df.columns)
                + F.octet_length(concatenated_strings)
            )
        ).first()[0]
        or 0
    )
    return F.broadcast(df) if size_bytes <= broadcast_bytes(df.sparkSession) else df


def _get_shared_storage_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_checkpoint_dir
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="wattledger-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
