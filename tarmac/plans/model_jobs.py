"""Model jobs: the hash split, the ridge delay model, tree models and their metrics.

Every function takes ``(spark, data_dir)``. The model table is fitted on all clean
rows, split 70/30 by a hash of ``row_id``, and models are trained on the training
side only.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import metrics as M
from tarmac.operators import models as ML
from tarmac.plans.features import FeatureModel, fit_feature_model
from tarmac.plans.flights import (
    baseline_metrics,
    check_model_name,
    clean_flight_rows,
    delay_job,
    model_table,
    spread,
    stored_clean_flights,
    targeted,
    train_named_model as train_named,
    with_split,
)
from tarmac.scratch import stored

PATH_PENALTIES = [0.0, 0.1, 0.8, 2.0, 10.0]


class _Cache:
    """DataFrames persisted for the passes of one report, released when it is done."""

    def __init__(self):
        self.frames = []

    def keep(self, df: DataFrame) -> DataFrame:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self.frames.append(df)
        return df

    def release(self) -> None:
        for df in self.frames:
            df.unpersist()
        self.frames = []


def _split_table(
    spark: SparkSession, data_dir: str, target: str = S.ARR_DELAY, cache: _Cache | None = None
) -> tuple[DataFrame, FeatureModel]:
    table, fm = model_table(stored_clean_flights(spark, data_dir), target)
    split = with_split(table)
    if cache is not None:
        split = cache.keep(split)
    return split, fm


def _ridge(spark: SparkSession, data_dir: str, cache: _Cache | None = None):
    split, fm = _split_table(spark, data_dir, cache=cache)
    model = ML.fit_ridge(split.where("is_training"), fm.kept)
    return split, fm, model


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-table rows with their side of the 70/30 row-hash split."""
    split, _ = _split_table(spark, data_dir)
    return split.select(S.ROW_ID, "label", "features", "is_training")


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of the ridge delay model (penalty 0.8)."""
    cache = _Cache()
    _, _, model = _ridge(spark, data_dir, cache)
    cache.release()
    return spark.createDataFrame(model.coefficient_rows(), "term string, value double")


def ridge_regression_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same ridge model found by conjugate gradients instead of a direct solve."""
    cache = _Cache()
    split, fm = _split_table(spark, data_dir, cache=cache)
    model = ML.fit_ridge_iterative(split.where("is_training"), fm.kept)
    cache.release()
    return spark.createDataFrame(model.coefficient_rows(), "term string, value double")


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights with their place in the feature vector, and the intercept."""
    cache = _Cache()
    _, _, model = _ridge(spark, data_dir, cache)
    cache.release()
    rows = [(i, t, w) for i, (t, w) in enumerate(zip(model.terms, model.weights))]
    rows.append((None, "intercept", model.intercept))
    return spark.createDataFrame(rows, "position int, term string, weight double")


def linear_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, RMSE and R² of the ridge model on its own training rows."""
    cache = _Cache()
    split, _, model = _ridge(spark, data_dir, cache)
    train = split.where("is_training").select("label", model.prediction().alias("prediction"))
    row = train.agg(
        F.count(F.lit(1)).alias("training_rows"),
        M.rmse().alias("training_rmse"),
        M.r2().alias("training_r2"),
    ).first()
    cache.release()
    return spark.createDataFrame([tuple(row)], "training_rows bigint, training_rmse double, training_r2 double")


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label, prediction and residual of every training row."""
    split, _, model = _ridge(spark, data_dir)
    scored = split.where("is_training").select(S.ROW_ID, "label", model.prediction().alias("prediction"))
    return scored.withColumn("residual", F.col("label") - F.col("prediction"))


def score_holdout_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every test row."""
    split, _, model = _ridge(spark, data_dir)
    return split.where("NOT is_training").select(S.ROW_ID, "label", model.prediction().alias("prediction"))


def score_all_flights_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every clean flight, training and test."""
    split, _, model = _ridge(spark, data_dir)
    return split.select(
        S.ROW_ID, "is_training", F.col("label").alias(S.ARR_DELAY), model.prediction().alias("predicted_delay")
    )


def _auc_report(spark: SparkSession, data_dir: str, num_bins: int) -> DataFrame:
    cache = _Cache()
    split, _, model = _ridge(spark, data_dir, cache)
    scored = cache.keep(split.where("NOT is_training").select("label", model.prediction().alias("prediction")))
    counts = scored.agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(M.positive()).alias("positives")
    ).first()
    auc = M.roc_auc(scored, num_bins=num_bins)
    cache.release()
    return spark.createDataFrame(
        [(counts["test_rows"], counts["positives"], auc)], "test_rows bigint, positives bigint, roc_auc double"
    )


def holdout_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the predicted delay as a late-arrival score on test rows (every distinct score)."""
    return _auc_report(spark, data_dir, 0)


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from at most 1000 bins of consecutive scores."""
    return _auc_report(spark, data_dir, 1000).select("test_rows", "roc_auc")


def ridge_regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights, intercept and test RMSE for several penalties, from one pass over the rows.

    The training and test moments (means and covariances) come from one
    aggregation grouped by side; each penalty is then a k-by-k solve, and test
    error follows from the test moments without scoring the rows again.
    """
    cache = _Cache()
    split, fm = _split_table(spark, data_dir, cache=cache)
    k = len(fm.kept)
    rows = {r["is_training"]: r for r in split.groupBy("is_training").agg(*ML.moment_aggregates(k)).collect()}
    cache.release()
    train = ML.Moments.from_row(rows[True], k)
    test = ML.Moments.from_row(rows[False], k) if False in rows else None
    out = []
    for p in PATH_PENALTIES:
        w, b = ML.solve_ridge(train, p)
        out += [(p, t, float(v)) for t, v in zip(fm.kept, w)]
        out.append((p, "intercept", b))
        out.append((p, "test_rmse", test.rmse(np.asarray(w), b) if test else None))
    return spark.createDataFrame(out, "penalty double, term string, value double")


def constant_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of the best constant predictions: mean delay and majority class."""
    return baseline_metrics(with_split(clean_flight_rows(spark, data_dir)))


def _tree(spark: SparkSession, data_dir: str, name: str, part: str) -> DataFrame:
    """One report of a tree model: ``scored_test``, ``metrics`` or ``preview``."""
    target = S.DELAY_STATUS if name == "rfc" else S.ARR_DELAY
    table, fm = model_table(stored_clean_flights(spark, data_dir), target)
    result = train_named(table, name, fm.kept)
    report = stored(getattr(result, part), f"{name}-{part}")
    result.release()
    return report


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of 30 rounds of boosted regression trees."""
    return _tree(spark, data_dir, "gbtr", "scored_test")


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of a 20-tree random forest regressor."""
    return _tree(spark, data_dir, "rfr", "scored_test")


def forest_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row late probabilities and classes of a 10-tree random forest classifier."""
    return _tree(spark, data_dir, "rfc", "scored_test")


def holdout_rmse_gbtr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the boosted trees."""
    return _tree(spark, data_dir, "gbtr", "metrics")


def holdout_rmse_rfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE of the random forest regressor."""
    return _tree(spark, data_dir, "rfr", "metrics")


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of the random forest classifier."""
    return _tree(spark, data_dir, "rfc", "metrics")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five test rows with the smallest row_id, scored by the boosted trees."""
    return _tree(spark, data_dir, "gbtr", "preview")


def gbt_staged_holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test RMSE after each of the 30 boosting rounds (MLlib evaluates all rounds in one pass)."""
    table, fm = model_table(stored_clean_flights(spark, data_dir), S.ARR_DELAY)
    cache = _Cache()
    split = cache.keep(with_split(spread(table)))
    model = ML.fit_gbt_regressor(split.where("is_training"))
    test = split.where("NOT is_training").select(
        ML.to_ml_vector("features").alias(ML.VECTOR), F.col("label").cast("double").alias("label")
    )
    model.setFeaturesCol(ML.VECTOR)
    losses = model.evaluateEachIteration(test, "squared")
    cache.release()
    rows = [(i + 1, float(np.sqrt(v))) for i, v in enumerate(losses)]
    return spark.createDataFrame(rows, "round int, test_rmse double")


def train_named_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the regression model table and train ``lr`` through the named-model entry point."""
    table, fm = model_table(stored_clean_flights(spark, data_dir), S.ARR_DELAY)
    result = train_named(table, "lr", fm.kept, weights=(0.7, 0.3))
    result.release()
    return result.metrics


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four models on one split, side by side."""
    clean = stored_clean_flights(spark, data_dir)
    reg_table, reg_fm = model_table(clean, S.ARR_DELAY)
    cls_table, cls_fm = model_table(clean, S.DELAY_STATUS)
    rows, results = [], []
    for name in ("lr", "gbtr", "rfr", "rfc"):
        table, fm = (cls_table, cls_fm) if name == "rfc" else (reg_table, reg_fm)
        result = train_named(table, name, fm.kept)
        results.append(result)  # models of one table share its kept rows, which are released at the end
        scored = result.scored_test
        if name == "rfc":
            m = scored.agg(F.count(F.lit(1)).alias("n"), M.accuracy().alias("acc")).first()
            rows.append((name, m["n"], None, m["acc"], None))
        else:
            m = scored.agg(F.count(F.lit(1)).alias("n"), M.rmse().alias("rmse")).first()
            auc = None
            if name == "lr":
                auc = {r["metric"]: r["value"] for r in result.metrics.collect()}["test_roc_auc"]
            rows.append((name, m["n"], m["rmse"], None, auc))
    for result in results:
        result.release()
    return spark.createDataFrame(
        rows, "model string, test_rows bigint, test_rmse double, accuracy double, roc_auc double"
    )


def _delay_job(spark: SparkSession, data_dir: str, name: str):
    check_model_name(name)
    return delay_job(spark, data_dir, name)


def delay_job_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for ``lr``: coefficients, training fit and test ROC area."""
    result = _delay_job(spark, data_dir, "lr")
    result.release()
    return result.metrics


def _tree_job_report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    result = _delay_job(spark, data_dir, name)
    baseline = result.extra["baseline"].first()
    m = result.metrics.first()
    result.preview.show(truncate=False)
    result.release()
    return spark.createDataFrame(
        [(m["test_rows"], baseline["baseline_rmse"], m["test_rmse"])],
        "test_rows bigint, baseline_rmse double, test_rmse double",
    )


def delay_job_gbtr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for ``gbtr`` (boosted trees): test RMSE against the constant baseline."""
    return _tree_job_report(spark, data_dir, "gbtr")


def delay_job_rfr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for ``rfr`` (random forest): test RMSE against the constant baseline."""
    return _tree_job_report(spark, data_dir, "rfr")


def delay_job_rfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job for ``rfc``: test accuracy against the majority share."""
    result = _delay_job(spark, data_dir, "rfc")
    baseline = result.extra["baseline"].first()
    m = result.metrics.first()
    result.release()
    return spark.createDataFrame(
        [(m["test_rows"], baseline["majority_share"], m["accuracy"])],
        "test_rows bigint, majority_share double, accuracy double",
    )


def holdout_error_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the linear delay model per carrier code, to see where it is weakest.

    One row per carrier among the test rows: test_rows, test_rmse, mean_error (mean of
    label minus prediction, the model's bias for that carrier) and late_share (share of
    test rows arriving late). The grouping has a partial step, so a carrier holding a
    large share of the flights is combined inside each task before the shuffle.
    """
    cache = _Cache()
    clean = cache.keep(clean_flight_rows(spark, data_dir))
    table = targeted(clean, S.ARR_DELAY)
    features = fit_feature_model(table, S.FLIGHT_THRESHOLD)
    rows = with_split(features.transform(table.withColumn("carrier", F.col("UniqueCarrier")), extra=["carrier"]))
    rows = cache.keep(rows)
    model = ML.fit_ridge(rows.where("is_training"), features.kept)
    test = rows.where("NOT is_training").select(
        "carrier", F.col("label").cast("double").alias("label"), model.prediction().alias("prediction")
    )
    report = test.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("test_rows"),
        M.rmse().alias("test_rmse"),
        F.avg(F.col("label") - F.col("prediction")).alias("mean_error"),
        F.avg((F.col("label") > 0).cast("double")).alias("late_share"),
    )
    out = stored(report, "error_by_carrier")
    cache.release()
    return out


def holdout_error_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out RMSE and ROC area of the linear delay model per origin airport.

    The ROC area of each airport uses every distinct predicted score of its test
    rows; scores are range partitioned with the airport leading, so a hub holding
    a large share of the flights is spread over many tasks.
    """
    cache = _Cache()
    clean = cache.keep(clean_flight_rows(spark, data_dir))
    table = targeted(clean, S.ARR_DELAY)
    features = fit_feature_model(table, S.FLIGHT_THRESHOLD)
    rows = with_split(features.transform(table.withColumn("origin", F.col("Origin")), extra=["origin"]))
    rows = cache.keep(rows)
    model = ML.fit_ridge(rows.where("is_training"), features.kept)
    test = rows.where("NOT is_training").select(
        "origin", F.col("label").cast("double").alias("label"), model.prediction().alias("prediction")
    )
    errors = test.groupBy("origin").agg(F.count(F.lit(1)).alias("test_rows"), M.rmse().alias("test_rmse"))
    counts = test.groupBy("origin", F.col("prediction").alias("score")).agg(
        F.sum(M.positive().cast("double")).alias("pos"), F.sum((~M.positive()).cast("double")).alias("neg")
    )
    auc = M.auc_by_group(counts, "origin").select("origin", "roc_auc")
    out = stored(errors.join(auc, "origin").select("origin", "test_rows", "test_rmse", "roc_auc"), "error_by_origin")
    cache.release()
    return out
