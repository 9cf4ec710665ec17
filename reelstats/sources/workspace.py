"""Shared folders for tables a job writes and for streaming checkpoints.

Jobs that persist a table (current ratings, quarantine, streaming sinks) put
it under the folder the cluster names in ``spark.checkpoint.dir``, which must
be shared storage visible to every executor.  The setting is read from the
session; only a local-mode session without it gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local-mode session without the setting gets a new temporary folder,
    which is also installed as its checkpoint folder.  A cluster session
    without it is an error, because a machine-local folder would not be seen
    by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="reelstats-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder "
        "(for example on HDFS or an object store) before running this job")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/reelstats/{job}/{uuid.uuid4().hex}"
