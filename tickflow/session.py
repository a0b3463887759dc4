"""Session settings and the shared folder jobs write into."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or write intermediate tables put them here, so that
    every executor sees them. Raises when the session names no such folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext.getCheckpointDir()
        root = jdir if jdir else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job output"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickflow/{name}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame) -> DataFrame:
    """The frame, written once to the shared checkpoint folder, for results
    that several later steps read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def persisted(*frames: DataFrame):
    """Keep frames persisted (memory, spilling to disk) while a job writes
    them more than once; released afterwards. Lost partitions are recomputed
    from lineage."""
    for f in frames:
        f.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield frames
    finally:
        for f in frames:
            f.unpersist()
