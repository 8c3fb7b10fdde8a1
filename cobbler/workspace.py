"""Shared scratch locations for staged and published outputs.

Jobs that must land files (raw CSV, cleaned files, fact partitions, embedding
versions) write under the folder the cluster names in `spark.checkpoint.dir`,
which every executor can reach.  On a local master with no such setting a
temporary folder is taken and registered as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cobbler-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared checkpoint root; nothing is created yet."""
    return f"{checkpoint_root(spark)}/cobbler-{purpose}-{uuid.uuid4().hex[:12]}"
