"""Reliable checkpoints and scratch space in the folder named by ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, which must be shared storage that survives executor loss.

    In local mode, falls back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` and truncate its lineage."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def on_disk(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` in columnar format on executor disks for the duration of a ``with`` block.

    Unlike a checkpoint, this needs no network I/O and preserves partitioning. Lost partitions are
    recomputed.
    """
    frame.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only knows the output partitioning once the cache has been materialized.
        frame.count()
        yield frame
    finally:
        frame.unpersist()


def scratch_table(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint directory and read it back.

    A checkpoint inherits the size estimate of its plan, whereas a table reports its actual size.
    """
    path = new_scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregate ``metrics`` over all its rows in the same pass."""
    observation = Observation()
    named_metrics = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = materialize(frame.observe(observation, *named_metrics))
    return checkpointed, observation.get
