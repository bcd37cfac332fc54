"""Streaming cleaning, feature preparation, scoring and running hold-out metrics.

Fitted parts (dictionaries, selection, ranges, the linear model) are learned
once in batch and applied to the stream: dictionaries as a stream-static join,
everything else as column arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators import metrics as M
from tarmac.operators.models import LinearDelayModel
from tarmac.operators.split import is_training
from tarmac.plans.features import FeatureModel
from tarmac.plans.flights import targeted
from tarmac.storage import exists


def append_to_table(stream: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table; progress is kept in ``checkpoint_dir``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output_dir)


def clean_stream(records: DataFrame) -> DataFrame:
    """Clean raw records row by row (no watermark, no deduplication)."""
    return C.clean_flights(records)


def feature_stream(records: DataFrame, features: FeatureModel) -> DataFrame:
    """Model-table rows for arriving records with transforms fitted in batch."""
    return features.transform(targeted(clean_stream(records), S.ARR_DELAY))


def score_stream(records: DataFrame, features: FeatureModel, model: LinearDelayModel) -> DataFrame:
    """(row_id, ArrDelay, predicted_delay) for arriving records."""
    rows = feature_stream(records, features)
    return rows.select(S.ROW_ID, F.col("label").alias(S.ARR_DELAY), model.prediction().alias("predicted_delay"))


def holdout_state_stream(records: DataFrame, features: FeatureModel, model: LinearDelayModel) -> DataFrame:
    """Running per-score counts of test rows: positives, negatives and squared error.

    The aggregation state lives in the query's checkpoint; each distinct
    predicted score is one state row, which is what an exact ROC area needs.
    """
    scored = score_stream(records, features, model).where(~is_training(S.ROW_ID, S.TRAIN_FRACTION, S.SPLIT_SEED))
    late = F.col(S.ARR_DELAY) > 0.5
    return scored.groupBy("predicted_delay").agg(
        F.count_if(late).alias("positives"),
        F.count_if(~late).alias("negatives"),
        F.sum(F.pow(F.col(S.ARR_DELAY) - F.col("predicted_delay"), 2)).alias("squared_error"),
    )


def snapshot_state(stream: DataFrame, snapshot_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Write the state rows changed by each micro-batch to ``<snapshot_dir>/batch=<id>``.

    Update mode emits only the scores a batch touched, with their running totals,
    so each write is proportional to the batch, not to the whole state. A batch
    replayed after a failure overwrites its own folder, so replays never double
    count; the newest row per score is the current state.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{snapshot_dir}/batch={batch_id}")

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def current_state(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """The newest row per score across all written batches (partial aggregation).

    ``batch`` comes from the folder names.
    """
    deltas = spark.read.parquet(snapshot_dir)
    latest = F.max(F.struct("batch", "positives", "negatives", "squared_error")).alias("s")
    return deltas.groupBy("predicted_delay").agg(latest).select(
        "predicted_delay", "s.positives", "s.negatives", "s.squared_error"
    )


def metrics_from_state(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """(test_rows, test_rmse, roc_auc) from the current running state."""
    if not exists(spark, snapshot_dir):
        return spark.createDataFrame([(0, None, None)], "test_rows bigint, test_rmse double, roc_auc double")
    state = current_state(spark, snapshot_dir).persist()
    totals = state.agg(
        F.sum("positives").alias("p"), F.sum("negatives").alias("n"), F.sum("squared_error").alias("sse")
    ).first()
    p, n = int(totals["p"] or 0), int(totals["n"] or 0)
    rows = p + n
    counts = state.select(
        F.col("predicted_delay").alias("score"),
        F.col("positives").cast("double").alias("pos"),
        F.col("negatives").cast("double").alias("neg"),
    )
    auc = M.auc_from_counts(counts)
    state.unpersist()
    rmse = (totals["sse"] / rows) ** 0.5 if rows else None
    return spark.createDataFrame([(rows, rmse, auc if rows else None)], "test_rows bigint, test_rmse double, roc_auc double")
