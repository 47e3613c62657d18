"""Size thresholds for choosing between a cheap plan and a fully distributed one.

Both plans give the same result, so these are purely tuning settings, read from the session config.
"""

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.dosegrid.broadcastBytes"
TASK_ROWS = "spark.dosegrid.taskRows"
DENSE_WEIGHTS = "spark.dosegrid.denseWeights"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 1024 * 1024)))


def task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task should sort or join."""
    return max(1, int(spark.conf.get(TASK_ROWS, "500000")))


def dense_weights(spark: SparkSession) -> int:
    """Return the maximum number of weights for which a linear model's equations are stored as a dense matrix."""
    return int(spark.conf.get(DENSE_WEIGHTS, "2048"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that adaptive query execution cannot resize.

    Defaults to one per core unless set in the session. A cluster may still be scaling up, so it gets
    at least Spark's own default.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    if configured:
        return int(configured)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores
        if is_local(spark)
        else max(num_cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
