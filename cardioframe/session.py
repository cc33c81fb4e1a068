"""Session helpers: where jobs may write intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job-owned tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session
    without that setting gets a fresh private folder of its own; on a cluster
    a missing setting is an error, because a machine-local folder would not
    survive the loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CHECKPOINT_KEY} must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="cardioframe-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/cardioframe/{name}-{uuid.uuid4().hex}"
