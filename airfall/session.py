"""Where jobs keep intermediate tables and outputs.

Jobs cut lineage and stage results in the shared folder that the session names
in ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``).  On a
cluster that folder must be on shared storage; executors can then be lost at
any time without losing staged results.  Only a local-mode session without a
configured folder gets a fresh private folder, so that quick local runs work.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one only in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airfall-checkpoints-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/runs/{job}-{uuid.uuid4().hex}"


def stage(df, job: str, root: str | None = None):
    """Write ``df`` as a Parquet table and return it read back.

    The table goes under ``root`` when given, else under the checkpoint root.
    Use it instead of ``checkpoint()`` when the result is read by several
    branches of one plan: a plain table scan can appear any number of times.
    """
    spark = df.sparkSession
    path = f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}" if root else new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def finished_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Folders under ``root`` that have a number as name and were written completely, by number."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path
    fs = path(root).getFileSystem(sc._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path(root))] if fs.exists(path(root)) else []
    return {int(n): f"{root}/{n}" for n in names if n.isdecimal() and fs.exists(path(f"{root}/{n}/_SUCCESS"))}


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (any Hadoop file system)."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(sc._jsc.hadoopConfiguration()).delete(p, True)


def cut(df):
    """``df`` checkpointed reliably in the session's checkpoint folder (lineage cut here)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()
