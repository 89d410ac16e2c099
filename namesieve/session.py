"""Spark session setup, configuration and checkpoint helpers."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# A word list is inlined into the query plan if its expansion will be smaller than this.
INLINE_BYTES = "spark.namesieve.inlineBytes"
# A table whose measured size is below this threshold is broadcast rather than shuffled.
BROADCAST_BYTES = "spark.namesieve.broadcastBytes"
# Maximum size of the key filter that may be broadcast when the table itself is too large.
FILTER_BYTES = "spark.namesieve.filterBytes"

_DEFAULT_LIMITS = {
    INLINE_BYTES: 4 << 20,
    BROADCAST_BYTES: 64 << 20,
    FILTER_BYTES: 64 << 20,
}

_managed_checkpoint_dirs: set[str] = set()
_temporary_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "checkpoints", default=None
)


def build_session(app_name: str = "namesieve") -> SparkSession:
    """Build a session with adaptive execution and RocksDB to keep streaming state off the heap.

    Master, resources and ``spark.checkpoint.dir`` come from ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Query plans embed the word list, so long-running streams should not retain 1,000 of them.
        .config("spark.sql.ui.retainedExecutions", "50")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the session's value for ``INLINE_BYTES``, ``BROADCAST_BYTES`` or ``FILTER_BYTES``."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for work that is compute-heavy relative to its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set in ``spark.checkpoint.dir``.

    Falls back to a directory the caller passed to ``setCheckpointDir``, which is never overridden.
    If neither is set, use a temporary directory in local mode and raise ``RuntimeError`` otherwise.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    user_dir = None if current_dir in _managed_checkpoint_dirs else current_dir
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or user_dir
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        shared_dir = _create_local_temp_dir()
    shared_dir = shared_dir.rstrip("/")
    if not user_dir and urlsplit(shared_dir).path + "/" not in (current_dir or ""):
        sc.setCheckpointDir(shared_dir)
        _managed_checkpoint_dirs.add(sc.getCheckpointDir())
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (checkpoint_dirs := _temporary_checkpoints.get()) is not None:
        checkpoint_dirs.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Track checkpoints created by :func:`materialize` in this context and delete them on exit."""
    checkpoint_dirs: list[str] = []
    token = _temporary_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _temporary_checkpoints.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            file_system, path = locate(spark, checkpoint_dir)
            file_system.delete(path, True)


def locate(spark: SparkSession, name: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a file or directory name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(name)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame if it has too few partitions to use all cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() < n_cores else df


@cache
def _create_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="namesieve-")
