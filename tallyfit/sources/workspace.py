"""Shared working directory for intermediate results.

The location comes from ``spark.checkpoint.dir``, so data written there survives executor loss.
Each job uses its own subdirectories.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyfit.sources.file_system import FileSystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, setting it as the checkpoint directory if none is set.

    If it is not configured, a local session falls back to a temporary directory. On a cluster that
    would not be visible to all nodes, so ``ValueError`` is raised instead.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="tallyfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{ensure_shared_folder(spark)}/tallyfit/{purpose}-{uuid.uuid4().hex}"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory for files backing lazy DataFrames. It is deleted on application exit."""
    work_dir = new_work_folder(spark, purpose)
    FileSystem(spark, work_dir).delete_on_exit(work_dir)
    return work_dir


@contextmanager
def temporary_work_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique working directory path and delete the directory when the context exits."""
    work_dir = new_work_folder(spark, purpose)
    try:
        yield work_dir
    finally:
        FileSystem(spark, work_dir).delete(work_dir)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so it survives executor loss."""
    ensure_shared_folder(df.sparkSession)
    return df.checkpoint()
