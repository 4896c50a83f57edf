"""Session-level settings the jobs read, never change behind the caller's back."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Iterative jobs cut lineage there and streaming jobs keep progress there.
    A local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting must name a shared file system.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder (SparkContext.setCheckpointDir)")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the checkpoint root."""
    return f"{checkpoint_root(spark)}/reelframe-{name}-{uuid.uuid4().hex[:12]}"
