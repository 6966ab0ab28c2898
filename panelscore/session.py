"""Where jobs write their tables.

Jobs that persist results write under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see the same
files. The folder is read from the session; callers may also pass explicit paths.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        # A single-machine session has no shared folder to name: use a fresh one.
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.checkpoint`` at the shared folder when it is not set yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/panelscore/rdd")


def fresh_output(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of a job (write-once outputs)."""
    return f"{shared_root(spark)}/panelscore/runs/{name}/{uuid.uuid4().hex}"


def result_table(spark: SparkSession, name: str) -> str:
    """The stable folder of a result table that each run replaces."""
    return f"{shared_root(spark)}/panelscore/tables/{name}"


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in the shared
    folder, for results that several later branches of a plan read. The rows are kept
    in memory (spilling to disk) while the checkpoint files are written, so the plan is
    not computed a second time for the write."""
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
