"""Concurrency, repartitioning and caching helpers for better cluster utilization."""

import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dosegrid.plans.limits import shuffle_partitions

_MAX_CONCURRENT_STEPS = 8

# Hold this lock around NumPy matrix routines. OpenBLAS can deadlock when called from several threads at once.
MATRIX_LOCK = threading.Lock()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and scheduler pool. Exceptions are raised only after
    all actions have finished, so nothing is still writing while the caller cleans up.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether a scan has so few partitions that at least half of the cores would be idle."""
    return (
        2 * df.rdd.getNumPartitions() <= df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_across_cores(frame: DataFrame, *partition_exprs: str) -> DataFrame:
    """Repartition across all cores by `partition_exprs`, ahead of work that is expensive relative to the data size.

    The partition count is explicit, since adaptive query execution would otherwise coalesce partitions by size.
    """
    spark = frame.sparkSession
    return frame.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark)),
        *map(expr, partition_exprs)
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist `frame` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
