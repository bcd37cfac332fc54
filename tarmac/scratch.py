"""Shared scratch storage for materialized intermediates.

Jobs that write intermediate tables (checkpoints, quarantine tables, CSV
exports, stream sinks) place them under the cluster's shared checkpoint folder,
read from the session's ``spark.checkpoint.dir``. Without that setting a session on
one machine gets a temporary folder; on a cluster, whose executors could not share
one, it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tarmac/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back."""
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
