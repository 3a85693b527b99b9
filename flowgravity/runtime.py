"""Cluster-safe helpers: reliable checkpoints, size-checked broadcasts and concurrent actions."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode

# Lookup tables have only a few code and numeric columns, so this many rows take about 100 MB in memory.
MAX_BROADCAST_ROWS = 1_000_000
MAX_PUSHED_VALUES = 10_000
# A report takes about 6 bytes in Parquet and 25x that in a sort or hash table, so a split needs about 200 MB.
SPLIT_BYTES = 8 * 1024 * 1024

_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_FEW_BYTES, _FEW_FILES = 1024 * 1024, 16
# The directory of each checkpointed DataFrame, and the checkpoints tracked by the innermost ``scratch_scope``.
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCRATCH_SCOPE: ContextVar[list[DataFrame] | None] = ContextVar(
    "scratch_scope", default=None
)


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_file(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file on the driver."""
    fs, path = hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def scan_in_small_splits(
    spark: SparkSession,
    locations: Sequence[str],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Run a batch or streaming ``scan`` of the Parquet files at ``locations`` with about ``SPLIT_BYTES`` per task.

    Spark splits files using the config of the session that opened them. Large inputs are opened in a cloned session
    and passed back through a global temp view, so the result belongs to ``spark`` and its config is unchanged.
    Row groups are never split.
    """
    paths = (hadoop_path(spark, location) for location in locations)
    num_partitions = math.ceil(
        sum(fs.getContentSummary(path).getLength() for fs, path in paths) / SPLIT_BYTES
    )
    if num_partitions <= int(
        spark.conf.get(_MIN_PARTITIONS_CONF, None)
        or spark.sparkContext.defaultParallelism
    ):
        return scan(spark)
    scan_session = spark.newSession()
    view_name = f"flowgravity_scan_{uuid.uuid4().hex}"
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set(_MIN_PARTITIONS_CONF, num_partitions)
    scan(scan_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowgravity-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/flowgravity-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that it survives executor loss.

    Unlike an RDD checkpoint, Parquet is compressed, supports column pruning, and gives the planner accurate size
    statistics. The directory is created here and deleted when the application or enclosing ``scratch_scope`` exits.
    """
    spark = df.sparkSession
    checkpoint_dir = new_scratch_dir(spark, "scratch")
    df.write.parquet(checkpoint_dir)
    fs, path = hadoop_path(spark, checkpoint_dir)
    fs.deleteOnExit(path)
    checkpointed_df = spark.read.schema(df.schema).parquet(checkpoint_dir)
    _CHECKPOINT_DIRS[checkpointed_df] = checkpoint_dir
    if (scope := _SCRATCH_SCOPE.get()) is not None:
        scope.append(checkpointed_df)
    return checkpointed_df


def checkpoint_bytes(df: DataFrame) -> int | None:
    """Return the on-disk size of a DataFrame returned by ``checkpoint``, or None for any other DataFrame."""
    if df not in _CHECKPOINT_DIRS:
        return None
    fs, path = hadoop_path(df.sparkSession, _CHECKPOINT_DIRS[df])
    return fs.getContentSummary(path).getLength()


def count_rows(df: DataFrame) -> int:
    """Return the row count. Small checkpoints are counted from their Parquet footers to avoid a Spark job."""
    if (size := checkpoint_bytes(df)) is not None and size <= _FEW_BYTES:
        fs, pattern = hadoop_path(df.sparkSession, f"{_CHECKPOINT_DIRS[df]}/*.parquet")
        if 0 < len(files := fs.globStatus(pattern)) <= _FEW_FILES:
            contents = (
                read_file(df.sparkSession, file.getPath().toString()) for file in files
            )
            return sum(
                pq.read_metadata(pa.BufferReader(content)).num_rows
                for content in contents
            )
    return df.count()


def release(df: DataFrame) -> None:
    """Delete the files of a ``checkpoint`` result, which must no longer be in use. No-op for other DataFrames."""
    if checkpoint_dir := _CHECKPOINT_DIRS.pop(df, None):
        fs, path = hadoop_path(df.sparkSession, checkpoint_dir)
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release checkpoints created inside the block on exit. Remove one from the yielded list to keep it."""
    checkpoints: list[DataFrame] = []
    token = _SCRATCH_SCOPE.set(checkpoints)
    try:
        yield checkpoints
    finally:
        _SCRATCH_SCOPE.reset(token)
        for checkpointed_df in checkpoints:
            release(checkpointed_df)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block, preserving its partitioning. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a materialized or cached DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return broadcast(df) if count_rows(df) <= max_rows else df


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, prune_by: Sequence[str] = ()
) -> DataFrame:
    """Semi-join a large stored table with ``keys_df``, scanning as little of the table as possible.

    The key values in the ``prune_by`` columns (or their min/max range if there are too many) are pushed down to the
    scan for data skipping on Parquet statistics. Small key sets are broadcast to avoid shuffling the table.
    """
    counts = keys_df.groupBy(*prune_by).count().take(MAX_PUSHED_VALUES + 1)
    if len(counts) <= MAX_PUSHED_VALUES:
        n_keys = sum(row["count"] for row in counts)
        filters = [col(name).isin(*{row[name] for row in counts}) for name in prune_by]
    else:
        n_keys, *ranges = keys_df.agg(
            count("*"), *(array(F.min(name), F.max(name)) for name in prune_by)
        ).first()
        filters = [
            col(name).between(*bounds)
            for name, bounds in zip(prune_by, ranges, strict=True)
        ]
    # Keys compress to about two bytes each, so Spark's file size estimate would auto-broadcast millions of them.
    hinted_keys_df = (
        broadcast(keys_df) if n_keys <= MAX_BROADCAST_ROWS else keys_df.hint("merge")
    )
    return reduce(DataFrame.where, filters, df).join(
        hinted_keys_df, keys_df.columns, "left_semi"
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as the country list. Raise rather than truncate if it exceeds ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(
            f"found more than {max_rows} {description}, so the input cannot be what it claims to be"
        )
    return rows


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that blocks predicate pushdown, so an expensive ``expr`` is not re-evaluated for each filter."""
    return df.withColumn(name, explode(array(expr)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs use the cores that large ones leave idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
