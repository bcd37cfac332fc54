"""Named Parquet tables under one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.storage import is_folder


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of its Parquet files (new files become new micro-batches).

    A table stored as a folder is read from that folder, part by part; one stored as a single
    file is read from ``data_dir`` by its name. The schema is taken from the files already
    present, so the stream does not rely on schema inference at start-up. All files that wait make
    one micro-batch, unless ``max_files_per_trigger`` sets a limit: each batch has costs of its own,
    such as rewriting what it touches in a lasting table.
    """
    path = table_path(data_dir, name)
    stream = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    if max_files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return stream.parquet(path)
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
