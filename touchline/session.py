"""Spark session helpers: recommended settings, size limits and concurrent actions."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

ROWS_PER_TASK = "spark.touchline.rowsPerTask"
BROADCAST_ROWS = "spark.touchline.broadcastRows"
CELL_SIZE = "spark.touchline.cellSize"
STORE_BUCKETS = "spark.touchline.storeBuckets"

MAX_CONCURRENT_ACTIONS = 12

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Whole-stage codegen over all 40 ratings takes many seconds to compile and runs no faster.
    "spark.sql.codegen.maxFields": "35",
    # Streaming and iterative jobs rerun the same stages, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "touchline") -> SparkSession:
    """Build a session with recommended settings. Master, memory and folders are set externally."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def rows_per_task(spark: SparkSession) -> int:
    """Return the per-task row limit for a single key. Hot keys above the limit are split."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def get_broadcast_row_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows that the library broadcasts."""
    return int(spark.conf.get(BROADCAST_ROWS, "100000"))


def cell_size(spark: SparkSession) -> int:
    """Return the maximum number of style vectors a task holds at once for clustering or search."""
    return int(spark.conf.get(CELL_SIZE, "8192"))


def get_store_bucket_count(spark: SparkSession) -> int:
    """Return the number of player buckets for a new stored table."""
    return int(spark.conf.get(STORE_BUCKETS, "8"))


def get_parallelism(spark: SparkSession, num_groups: int | None = None) -> int:
    """Return the partition count for compute-bound stages.

    Adaptive execution sizes partitions by bytes and would coalesce such stages into too few tasks.
    Pass ``num_groups`` to avoid launching many empty tasks.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_groups is not None:
        num_partitions = min(num_partitions, num_groups)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
