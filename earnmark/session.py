"""Session settings, shared scratch space and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from earnmark.sources.filesystem import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of partitions a task writes concurrently before falling back to a sort-based write.
MAX_CONCURRENT_WRITERS = 48
_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# These settings do not affect results. Adaptive query execution splits skewed join partitions.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.files.openCostInBytes": "1m",
    _WRITERS_SETTING: str(MAX_CONCURRENT_WRITERS),
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("earnmark")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent writers to avoid sorting partitioned writes, unless already configured.

    The setting is never reverted, since that would break a write planned by another thread.
    """
    if spark.conf.get(_WRITERS_SETTING, None) is None:
        spark.conf.set(_WRITERS_SETTING, MAX_CONCURRENT_WRITERS)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="earnmark-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder in shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[str]:
    """Yield a shared scratch path and delete it on exit. Use for steps that run repeatedly."""
    shared_folder = Folder(spark, get_shared_folder(spark))
    name = f"scratch-{uuid.uuid4().hex}"
    try:
        yield f"{shared_folder.path}/{name}"
    finally:
        shared_folder.remove(name)


def checkpoint(rows: DataFrame, scratch: str | None = None) -> DataFrame:
    """Materialise ``rows`` as Parquet in shared storage so the result survives executor loss.

    Unlike ``DataFrame.checkpoint``, this does not compute the input twice. It also lets
    downstream steps prune columns and choose join strategies from the table's actual size.
    """
    spark = rows.sparkSession
    path = f"{scratch or create_scratch_folder(spark, 'checkpoint')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def submit(
    pool: ThreadPoolExecutor, spark: SparkSession, job: Callable[[], T]
) -> Future[T]:
    """Submit ``job`` to the pool, inheriting the caller's job group, tags and scheduler pool."""
    return pool.submit(inheritable_thread_target(spark)(job))


def run_concurrently(
    spark: SparkSession, jobs: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = {name: submit(pool, spark, job) for name, job in jobs.items()}
    return {name: future.result() for name, future in futures.items()}
