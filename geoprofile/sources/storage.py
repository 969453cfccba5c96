"""Where jobs keep the tables they write.

Load, quarantine and stream jobs write real tables (Parquet folders) and need
a folder every executor can reach.  That folder is the cluster's
``spark.checkpoint.dir``; it is read from the session.  Only a local session
without one gets a fresh temporary folder, so tests and laptops work without
configuration while a cluster never writes to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for local sessions only."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="geoprofile-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    path = os.path.join(checkpoint_root(spark), "runs", job, uuid.uuid4().hex)
    return path


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    ``checkpoint()`` alone evaluates the plan twice (once to count, once to
    write the files); persisting first makes the second pass read the
    cached blocks.  The cache is released once the files are written, and
    the returned DataFrame reads the checkpoint, so a lost executor never
    forces the original plan to run again.
    """
    checkpoint_root(df.sparkSession)
    df.persist()
    out = df.checkpoint()
    df.unpersist()
    return out


def stored(df, name: str):
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Later steps start from the files, so the work before them runs once and a
    lost executor doesn't cause it to run again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
