"""Streaming jobs over the flight records under a data folder.

Each function takes ``(spark, data_dir)``, runs its stream until every file
present has been processed, and returns the content of its output table.
The table and the stream's progress are kept under ``folder``: a later call with the
same folder goes on where the last one ended. Without one, each call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.models import fit_ridge
from tarmac.plans.flights import model_table, stored_clean_flights, with_split
from tarmac.scratch import new_scratch_path
from tarmac.sources.tables import stream_table
from tarmac.streaming import flights as SF


def _fitted(spark: SparkSession, data_dir: str):
    table, features = model_table(stored_clean_flights(spark, data_dir), S.ARR_DELAY)
    model = fit_ridge(with_split(table).where("is_training"), features.kept)
    return features, model


def _run_append(spark: SparkSession, stream: DataFrame, name: str, folder: str | None) -> DataFrame:
    base = folder or new_scratch_path(spark, name)
    query = SF.append_to_table(stream, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/table")


def stream_clean_flights(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean table built by streaming the records file by file."""
    records = stream_table(spark, data_dir, "flight_records")
    return _run_append(spark, SF.clean_stream(records), "stream_clean_flights", folder)


def stream_feature_vectors(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Model-table rows for streamed records, with transforms fitted once in batch."""
    features, _ = _fitted(spark, data_dir)
    records = stream_table(spark, data_dir, "flight_records")
    return _run_append(spark, SF.feature_stream(records, features), "stream_feature_vectors", folder)


def stream_score_delays(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Predicted delays of streamed records by the linear model fitted once in batch."""
    features, model = _fitted(spark, data_dir)
    records = stream_table(spark, data_dir, "flight_records")
    return _run_append(spark, SF.score_stream(records, features, model), "stream_score_delays", folder)


def stream_holdout_metrics(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Test RMSE and ROC area of the linear model, kept up to date as records stream in."""
    features, model = _fitted(spark, data_dir)
    records = stream_table(spark, data_dir, "flight_records")
    base = folder or new_scratch_path(spark, "stream_holdout_metrics")
    query = SF.snapshot_state(SF.holdout_state_stream(records, features, model), f"{base}/state", f"{base}/checkpoint")
    query.awaitTermination()
    return SF.metrics_from_state(spark, f"{base}/state")
