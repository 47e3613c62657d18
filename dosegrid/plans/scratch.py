"""Checkpoint and stage intermediate results in shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from dosegrid.plans.limits import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, made ready for checkpoints.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        current_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="dosegrid-")
        if not current_dir:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    return f"{ensure_checkpoint_dir(spark)}/dosegrid/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage. Partitioning and row order are preserved."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage_as_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet and read it back.

    Unlike a checkpoint, the copy is columnar, which suits large inputs that are expensive to decode
    and are then read a few columns at a time.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "staged")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
