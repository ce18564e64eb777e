"""Where jobs write their tables.

Jobs that store facts, checkpoints or reports need a folder every executor
can reach.  It is taken from the session's ``spark.checkpoint.dir`` (shared
storage on a cluster).  Only a local-mode session without that setting gets
a fresh temporary folder, registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up locally when absent."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder on shared storage; "
            "cluster jobs must not write to a machine-local folder"
        )
    folder = tempfile.mkdtemp(prefix="quayside-")
    sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{checkpoint_root(spark)}/quayside-runs/{name}-{uuid.uuid4().hex[:12]}"
