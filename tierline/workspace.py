"""Where jobs keep the tables they write.

Jobs write their layers under a folder that every executor can reach. That
folder is the one the session names as its checkpoint directory
(``spark.checkpoint.dir``), so the same setting serves ``DataFrame.checkpoint``
and table writes. Callers that want another place pass ``root`` explicitly.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder named by the session's checkpoint setting."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a directory all executors can reach"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run of ``job`` below the shared root."""
    base = (root or shared_root(spark)).rstrip("/")
    return f"{base}/tierline/{job}-{uuid.uuid4().hex[:12]}"
