"""Locations for intermediate and output tables.

Jobs that write (ingest, streaming progress, lineage cuts) use the shared folder that the
cluster names as its checkpoint directory, so every executor can reach the files and a
lost executor does not lose them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
