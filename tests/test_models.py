"""Hash split, ridge regression, tree models and metrics."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics as M
from tarmac.operators.models import fit_ridge, fit_ridge_iterative
from tarmac.operators.split import split_fraction, train_test_split, with_split_flag
from tarmac.plans import model_jobs
from tarmac.plans.flights import check_model_name, train_named_model


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(-5.0, 1.0), (0.0, 2.0), (1.0, 2.0), (30.0, 3.0)], "label double, prediction double")
    assert M.roc_auc(df) == pytest.approx(0.875, abs=1e-12)


def test_auc_degenerate_sides(spark):
    pos = spark.createDataFrame([(3.0, 1.0), (4.0, 2.0)], "label double, prediction double")
    neg = spark.createDataFrame([(-3.0, 1.0), (0.0, 2.0)], "label double, prediction double")
    assert M.roc_auc(pos) == 1.0 and M.roc_auc(neg) == 0.0


def test_auc_matches_pair_count(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(-10, 20, size=300)
    s = np.round(y + rng.normal(scale=8, size=300))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "label int, prediction double")
    p, n = s[y > 0.5], s[y <= 0.5]
    brute = ((p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()) / (len(p) * len(n))
    for parts in (1, 3, 16):
        assert M.roc_auc(df.repartition(parts)) == pytest.approx(brute, abs=1e-12)
    assert M.roc_auc(df, num_bins=20) == pytest.approx(brute, abs=0.05)


def test_grouped_auc_matches_pair_count(spark):
    rng = np.random.default_rng(9)
    groups = rng.choice(["hub", "a", "b", "c"], p=[0.6, 0.2, 0.15, 0.05], size=600)
    y = rng.integers(-10, 20, size=600)
    s = np.round(y + rng.normal(scale=8, size=600))
    df = spark.createDataFrame(
        [(str(g), int(a), float(b)) for g, a, b in zip(groups, y, s)], "g string, label int, prediction double"
    )
    counts = df.groupBy("g", F.col("prediction").alias("score")).agg(
        F.sum(M.positive().cast("double")).alias("pos"), F.sum((~M.positive()).cast("double")).alias("neg")
    )
    got = {r.g: r.roc_auc for r in M.auc_by_group(counts.repartition(7), "g").collect()}
    for g in set(groups):
        p, n = s[(groups == g) & (y > 0.5)], s[(groups == g) & (y <= 0.5)]
        brute = ((p[:, None] > n[None, :]).sum() + 0.5 * (p[:, None] == n[None, :]).sum()) / (len(p) * len(n))
        assert got[g] == pytest.approx(brute, abs=1e-12)


def test_split_is_disjoint_complete_and_stable(spark):
    df = spark.range(5000).withColumnRenamed("id", "row_id")
    train, test = train_test_split(df)
    a, b = train.count(), test.count()
    assert a + b == 5000 and train.join(test, "row_id").count() == 0
    assert 0.65 < a / 5000 < 0.75
    again = with_split_flag(df.repartition(7)).where("is_training").count()
    assert again == a
    with pytest.raises(ValueError):
        split_fraction([0.7, 0.0])


def test_split_rule_known_values(spark):
    df = spark.createDataFrame([(0,), (1,), (2,)], "row_id long")
    got = {r.row_id: r.is_training for r in with_split_flag(df).collect()}
    import hashlib

    want = {k: int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) < 3006477107 for k in got}
    assert got == want


def _ridge_closed_form(x, y, p):
    c = np.cov(x, rowvar=False, bias=True)
    cy = np.array([np.mean((x[:, i] - x[:, i].mean()) * (y - y.mean())) for i in range(x.shape[1])])
    s = y.std()
    w = np.linalg.solve(c + (p / s) * np.diag(np.diag(c)), cy)
    return w, y.mean() - w @ x.mean(axis=0)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(size=(400, 3))
    y = np.round(x @ np.array([20.0, -5.0, 60.0]) + rng.normal(scale=4, size=400))
    df = spark.createDataFrame(
        [([float(v) for v in row], int(t)) for row, t in zip(x, y)], "features array<double>, label int"
    )
    w, b = _ridge_closed_form(x, y, 0.8)
    model = fit_ridge(df, ["a", "b", "c"])
    assert np.allclose(model.weights, w, rtol=1e-9) and model.intercept == pytest.approx(b, rel=1e-9)
    it = fit_ridge_iterative(df, ["a", "b", "c"])
    assert np.allclose(it.weights, w, rtol=1e-4) and it.intercept == pytest.approx(b, rel=1e-4)
    pred = df.select(model.prediction().alias("p")).toPandas().p.values
    assert np.allclose(pred, x @ w + b, rtol=1e-9, atol=1e-9)


def test_unknown_model_name_rejected_before_reading():
    for bad in ["LR", " lr", "", "rf", None]:
        with pytest.raises(ValueError):
            check_model_name(bad)


def test_csv_pipeline_checks_name_before_reading(spark):
    from tarmac.plans.flights import delay_pipeline_csv

    with pytest.raises(ValueError, match="unknown model"):
        delay_pipeline_csv(spark, "/no/such/delivery.csv", "LR")


def test_unknown_model_rejected_by_trainer(spark):
    df = spark.createDataFrame([(1, [0.1], 1.0)], "row_id long, features array<double>, label double")
    with pytest.raises(ValueError):
        train_named_model(df, "rf", ["x"])


@pytest.fixture(scope="module")
def flights_01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_linear_job_laws(spark, flights_01):
    summary = model_jobs.linear_training_summary(spark, flights_01).first()
    residuals = model_jobs.linear_residuals(spark, flights_01)
    assert residuals.count() == summary.training_rows
    assert abs(residuals.agg(F.avg("residual")).first()[0]) < 1e-8
    path = {(r.penalty, r.term): r.value for r in model_jobs.ridge_regularization_path(spark, flights_01).collect()}
    direct = {r.term: r.value for r in model_jobs.ridge_regression(spark, flights_01).collect()}
    for term, value in direct.items():
        assert path[(0.8, term)] == pytest.approx(value, rel=1e-8)
    exact = model_jobs.holdout_roc_auc(spark, flights_01).first().roc_auc
    binned = model_jobs.binned_roc_auc(spark, flights_01).first().roc_auc
    assert abs(exact - binned) < 0.002


def test_tree_models_beat_baselines(spark, flights_01):
    base = model_jobs.constant_baseline_metrics(spark, flights_01).first()
    staged = model_jobs.gbt_staged_holdout_rmse(spark, flights_01).orderBy("round").collect()
    assert len(staged) == 30 and staged[-1].test_rmse < staged[0].test_rmse
    assert staged[-1].test_rmse < 0.55 * base.baseline_rmse
    rfr = model_jobs.holdout_rmse_rfr(spark, flights_01).first()
    assert rfr.test_rows == base.test_rows and rfr.test_rmse < 0.7 * base.baseline_rmse
    acc = model_jobs.holdout_accuracy(spark, flights_01).first()
    assert acc.accuracy >= base.majority_share + 0.10


def test_training_rows_are_spread_over_tasks(spark, monkeypatch):
    from tarmac.plans import flights

    monkeypatch.setattr(flights, "ROWS_PER_TASK", 100)
    rows = spark.range(950).withColumnRenamed("id", "row_id").withColumn("label", F.col("row_id") % 60)
    table = rows.withColumn("features", F.array(F.col("label") / 60)).coalesce(1)
    result = flights.train_named_model(table, "lr", ["x"])
    sizes = [r["count"] for r in result.cached[0].groupBy(F.spark_partition_id()).count().collect()]
    result.release()
    assert len(sizes) == 10 and sum(sizes) == 950 and max(sizes) < 200
