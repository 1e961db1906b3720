"""Helpers for storing intermediate results so that they survive executor loss."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapehouse import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# A task can sort and group this many rows several times over without spilling.
ROWS_PER_TASK = 250_000

Result = TypeVar("Result")

_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_conf_lock = threading.Lock()
_scratch_dir: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tapehouse-"))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared directory."""
    return out_dir or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Provide a scratch directory for intermediate tables that is cleaned up on exit.

    Any result derived from those tables must be written before the ``with`` block ends.
    """
    with filesystem.staging_folder(spark, get_shared_dir(spark), "scratch") as folder:
        token = _scratch_dir.set(folder)
        try:
            yield
        finally:
            _scratch_dir.reset(token)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the active `scratch_space`, falling back to the shared directory."""
    return f"{_scratch_dir.get() or get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage. Fast for small aggregates."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like `checkpoint_dataframe`, but stored as Parquet: compact, columnar and of known size.

    The size matters for lookup joins. Until an aggregate has run, Spark estimates it to be as large
    as its input, and by then it has shuffled the other side of the join. A materialized table is
    broadcast up front if it is within ``spark.sql.autoBroadcastJoinThreshold``, and shuffled if not.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lost cache blocks are recomputed from lineage.

    By default a cached result keeps every shuffle partition, which would turn a small batch into
    hundreds of tasks and files. Partition coalescing is therefore enabled for this plan.
    """
    conf = rows.sparkSession.conf
    with _conf_lock:
        previous_value = conf.get(_CACHED_PLAN_PARTITIONING_KEY)
        conf.set(_CACHED_PLAN_PARTITIONING_KEY, "true")
        try:
            rows.persist()
        finally:
            conf.set(_CACHED_PLAN_PARTITIONING_KEY, previous_value)
    try:
        yield rows
    finally:
        rows.unpersist()


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that bounds per-task memory and uses the available cores.

    AQE sizes partitions by compressed bytes, so it packs millions of narrow rows into one task.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return max(-(-row_count // ROWS_PER_TASK), min_partitions)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor() as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
