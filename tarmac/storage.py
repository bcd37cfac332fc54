"""Listing and versioning folders on the cluster's file system (HDFS, object stores, local).

Uses the Hadoop file system of the session, so the same code works wherever the
data lives.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Version numbers ``v<n>`` under ``table_dir`` whose write completed (``_SUCCESS``)."""
    out = []
    for name in child_names(spark, table_dir):
        if name.startswith("v") and name[1:].isdigit() and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            out.append(int(name[1:]))
    return sorted(out)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:06d}"
