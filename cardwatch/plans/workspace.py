"""Where jobs keep their state: a fresh folder under the session's shared checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-visible folder named by `spark.checkpoint.dir`.

    On a cluster the setting must be given. In local mode, where every task shares one file system, a
    missing setting is filled with a new temporary folder, and Spark's checkpoint directory is set to it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for warehouse and stream state")
    root = tempfile.mkdtemp(prefix="cardwatch-")
    sc.setCheckpointDir(root)
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one job run under the shared root."""
    return f"{shared_root(spark)}/cardwatch/{purpose}-{uuid.uuid4().hex[:12]}"
