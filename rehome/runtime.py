"""Spark runtime utilities for session setup, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rehome.files import FileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

# For narrow rows: fewer than the minimum don't justify a task; more than the maximum need over 100 MB to aggregate.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 1_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Checkpoint directories written by this run, keyed by the DataFrame that reads each one.
_checkpoint_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("rehome").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def num_partitions_for_rows(spark: SparkSession, rows: int) -> int:
    """Choose a partition count for the given number of narrow rows, keeping partition size bounded."""
    return max(
        min(shuffle_partitions(spark), rows // MIN_TASK_ROWS), rows // MAX_TASK_ROWS + 1
    )


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be set in ``spark.checkpoint.dir``. Only a local session may leave it unset, in
    which case a temporary directory is used.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rehome-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/rehome-{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame, replaces: DataFrame | None = None) -> DataFrame:
    """Materialize ``df`` in the shared directory so that it is cheap to reuse and survives executor loss.

    Writing Parquet gives downstream joins accurate size statistics. ``DataFrame.checkpoint`` retains the
    plan's size estimate instead, which grows over repeated joins until query planning stalls.

    The files are deleted when the application exits, or when the result is passed as ``replaces`` to a
    later checkpoint.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "checkpoint")
    df.write.parquet(path)
    FileSystem(spark, path).remove_at_exit(path)
    if replaces is not None:
        delete_checkpoints(replaces)
    checkpoint_df = spark.read.schema(df.schema).parquet(path)
    _checkpoint_paths[checkpoint_df] = path
    return checkpoint_df


def detach_checkpoint(saved: DataFrame) -> str | None:
    """Untrack a checkpoint and return its path so the caller can take over its files, or None if it isn't tracked."""
    return _checkpoint_paths.pop(saved, None)


def delete_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the given checkpoints, which must not be read again. Ignore DataFrames not checkpointed by this run."""
    for checkpoint_df in checkpoints:
        if path := detach_checkpoint(checkpoint_df):
            FileSystem(checkpoint_df.sparkSession, path).remove(path)


def checkpoint_measured(
    df: DataFrame, replaces: DataFrame | None = None, **measures: Column | str
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute the named aggregates (Columns or SQL expressions) in the same pass."""
    observation = Observation()
    metrics = [
        (F.expr(expr) if isinstance(expr, str) else expr).alias(name)
        for name, expr in measures.items()
    ]
    return checkpoint(df.observe(observation, *metrics), replaces), observation.get


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so small jobs can use the task slots that large ones leave idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately because threads must not share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
