"""Fault-tolerant storage of intermediate results, and size-based join and partition tuning."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import accumulate
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aquifold.filesystem import FileSystem

BROADCAST_LIMIT = 1_000_000
BROADCAST_FILE_BYTES = 16 * 2**20
MAX_OPEN_FILES = 32

_MIN_BYTES_PER_TASK = 16 * 2**10
_ROW_GROUP_BYTES = 128 * 2**20
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# Writes can run concurrently, so only a session's last active write unsets the config.
_active_write_sessions: list[SparkSession] = []
_active_write_sessions_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="aquifold-")
    if not checkpoint_dir or urlsplit(folder).path.rstrip("/") not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, options: Mapping[str, Any] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet, with any writer ``options``, and read it back.

    Prefer this to a checkpoint for fact-sized results that benefit from column pruning, and in loops: a
    table has accurate size statistics, whereas a checkpoint keeps an estimate that each join inflates.
    """
    path = new_shared_path(df.sparkSession, "step")
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    materialize_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    metric_expr: str = "count(*)",
) -> tuple[DataFrame, Any]:
    """Checkpoint or materialize ``df``, and evaluate the aggregate ``metric_expr`` in the same pass."""
    observation = Observation()
    materialized = materialize_fn(
        df.observe(observation, F.expr(f"{metric_expr} AS measure"))
    )
    return materialized, observation.get["measure"]


def broadcast_if_small(
    df: DataFrame, size_expr: str = "count(*)", limit: int = BROADCAST_LIMIT
) -> DataFrame:
    """Checkpoint ``df`` and hint a broadcast join if its size is at most ``limit``, otherwise a sort-merge join.

    Spark cannot estimate the output of parsing, exploding or grouping, and would shuffle the fact table before
    finding that the other side is tiny. ``size_expr`` should count rows, or elements if the rows hold arrays.
    """
    checkpointed, size = materialize_with_metric(checkpoint, df, size_expr)
    return (
        F.broadcast(checkpointed)
        if (size or 0) <= limit
        else checkpointed.hint("merge")
    )


def broadcast_dimension(df: DataFrame, limit: int = BROADCAST_FILE_BYTES) -> DataFrame:
    """Add a broadcast hint if the input files of ``df`` total at most ``limit`` bytes.

    If the table is larger or is not file-based, the join strategy is left to Spark.
    """
    return F.broadcast(df) if input_fits_within(df, limit) else df


def input_fits_within(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` is read from files that total at most ``limit`` bytes."""
    paths = df.inputFiles()
    return bool(paths) and all(
        total <= limit for total in accumulate(_file_sizes(df.sparkSession, paths))
    )


def _file_sizes(spark: SparkSession, paths: Sequence[str]) -> Iterator[int]:
    return (FileSystem(spark, path).size(path) for path in map(unquote, paths))


def target_partition_count(spark: SparkSession) -> int:
    """Return a partition count independent of input size, for steps that output far more than they read."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small input across otherwise idle cores before expensive decoding, exploding or rendering.

    Spark sizes tasks by bytes, so a few compact files become a few long tasks. Large tables are returned unchanged.
    """
    paths = df.inputFiles()
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    total_bytes = sum(_file_sizes(df.sparkSession, paths))
    num_partitions = min(cores, total_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(len(paths), total_bytes // _ROW_GROUP_BYTES)
        else df
    )


@contextmanager
def concurrent_output_writers(
    spark: SparkSession, open_files: int = MAX_OPEN_FILES
) -> Iterator[None]:
    """Temporarily let write tasks keep one file open per output partition instead of sorting all their rows.

    Rows being sorted take roughly 30 times their Parquet size. A task that exceeds ``open_files`` partitions
    falls back to sorting its remaining rows. A limit already configured on the session is not overridden.
    """
    with _active_write_sessions_lock:
        if (
            owns_setting := spark in _active_write_sessions
            or spark.conf.get(_OPEN_FILES_SETTING, None) is None
        ):
            spark.conf.set(_OPEN_FILES_SETTING, open_files)
            _active_write_sessions.append(spark)
    try:
        yield
    finally:
        with _active_write_sessions_lock:
            if owns_setting:
                _active_write_sessions.remove(spark)
                if spark not in _active_write_sessions:
                    spark.conf.unset(_OPEN_FILES_SETTING)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
