"""Category indexing, correlation selection, scaling and assembly."""

import math
import os

import numpy as np
import pytest

from tarmac.operators.assembly import vector_order
from tarmac.operators.correlation import CorrelationSelector, label_correlations
from tarmac.operators.indexing import FrequencyIndexer, fit_category_dictionaries
from tarmac.operators.scaling import RangeScaler, column_ranges, minmax_scale
from tarmac.plans import feature_jobs
from tarmac.plans.features import build_feature_table, fit_feature_model


def test_frequency_rank_ties_by_value(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("c",), ("a",)], "x string")
    out = FrequencyIndexer(["x"], mode="append").fit(df).transform(df)
    ranks = {r.x: r.x_index for r in out.collect()}
    assert ranks == {"z": 0.0, "a": 1.0, "b": 2.0, "c": 3.0}


def test_code_point_order_and_case(spark):
    df = spark.createDataFrame([("b",), ("B",), ("é",), ("a ",), ("a",)], "x string")
    table = fit_category_dictionaries(df, ["x"]).table.orderBy("category_index").collect()
    assert [r.value for r in table] == sorted(["b", "B", "é", "a ", "a"])


def test_unseen_value_raises(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "x string")
    other = spark.createDataFrame([("c",)], "x string")
    model = FrequencyIndexer(["x"]).fit(fit)
    with pytest.raises(Exception, match="unseen category"):
        model.transform(other).collect()


def test_dictionary_laws(spark, small_dir):
    table = feature_jobs.category_dictionaries(spark, small_dir).toPandas()
    clean_rows = spark.read.parquet(os.path.join(small_dir, "flight_records.parquet"))
    n_clean = feature_jobs.clean_flight_rows(spark, small_dir).count()
    for _, g in table.groupby("column_name"):
        g = g.sort_values("category_index")
        assert list(g.category_index) == list(range(len(g)))
        assert (np.diff(g.row_count.values) <= 0).all()
        assert g.row_count.sum() == n_clean
    assert clean_rows.count() >= n_clean


def test_constant_column_has_null_correlation_and_is_kept(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0), (3.0, 1.0)], "a double, b double")
    corr = {r.feature: r.r for r in label_correlations(df, "a", ["b"]).collect()}
    assert corr == {"b": None}
    model = CorrelationSelector(0.3, "a", ["b"]).fit(df)
    assert model.kept == ["b"]
    scaled = RangeScaler(["a", "b"]).fit(df).transform(df).orderBy("a").collect()
    assert [r.a for r in scaled] == [0.0, 0.5, 1.0]
    assert [r.b for r in scaled] == [0.5, 0.5, 0.5]


def test_nothing_kept_raises(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 0.0), (3.0, 1.0)], "x double, label double")
    with pytest.raises(ValueError):
        CorrelationSelector(0.3, "label", ["x"]).fit(df)
    with pytest.raises(ValueError):
        fit_feature_model(df, 0.3)


def test_correlation_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=200)
    y = 0.5 * x + rng.normal(size=200)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "x double, label double")
    r = label_correlations(df, "label", ["x"]).first().r
    assert math.isclose(r, np.corrcoef(x, y)[0, 1], rel_tol=1e-9)


def test_many_categories_train_as_continuous(spark):
    from tarmac.operators.models import fit_forest_regressor, score

    rows = [(str(i % 50), float(i % 50), i) for i in range(200)]
    df = spark.createDataFrame(rows, "x string, label double, row_id long")
    table, fm = build_feature_table(df, 0.3)
    assert fm.kept == ["x"]
    model = fit_forest_regressor(table)
    assert score(model, table).count() == 200


def test_vector_order_is_reverse_of_table_order():
    cands = ["Month", "DepDelay", "TaxiOut", "UniqueCarrier", "Dest"]
    assert vector_order(cands, ["DepDelay", "UniqueCarrier", "TaxiOut"]) == ["UniqueCarrier", "TaxiOut", "DepDelay"]


def test_flight_feature_table(spark, small_dir):
    table = feature_jobs.build_feature_table_regression(spark, small_dir)
    assert table.columns == ["row_id", "label", "UniqueCarrier", "TaxiOut", "DepDelay", "features"]
    rows = table.collect()
    for r in rows:
        assert r.features == [r.UniqueCarrier, r.TaxiOut, r.DepDelay]
        assert all(0.0 <= v <= 1.0 for v in r.features)
    higher = feature_jobs.build_feature_table_default_threshold(spark, small_dir)
    assert set(higher.columns) <= set(table.columns)


def test_threshold_sweep_never_adds(spark, small_dir):
    sweep = feature_jobs.threshold_sweep(spark, small_dir).toPandas()
    for _, g in sweep.groupby("target"):
        g = g.sort_values("threshold")
        sets = [set(s.split(",")) - {""} for s in g.kept_features]
        assert all(b <= a for a, b in zip(sets, sets[1:]))
        assert list(g.kept_count) == [len(s) for s in sets]


def test_scale_laws(spark, small_dir):
    out = feature_jobs.minmax_scale(spark, small_dir).toPandas()
    assert out.Distance_scaled.min() == 0.0 and out.Distance_scaled.max() == 1.0


def test_leak_free_fits_on_training_rows(spark, small_dir):
    out = feature_jobs.leak_free_feature_table(spark, small_dir)
    train = out.where("is_training").toPandas()
    for c in ["UniqueCarrier", "TaxiOut", "DepDelay"]:
        assert train[c].min() == 0.0 and train[c].max() == 1.0
    assert out.count() == feature_jobs.clean_flight_rows(spark, small_dir).count()


def test_vector_round_trip(spark, small_dir):
    a = feature_jobs.vector_to_scalar(spark, small_dir)
    b = feature_jobs.clean_flight_rows(spark, small_dir).selectExpr("row_id", "CAST(Distance AS DOUBLE) AS value")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ranges_one_pass(spark):
    df = spark.createDataFrame([(1, 5.0), (3, 5.0)], "a int, b double")
    assert column_ranges(df, ["a", "b"]) == {"a": (1.0, 3.0), "b": (5.0, 5.0)}
    assert [r.a for r in minmax_scale(df, "a").collect()] == [0.0, 1.0]


def test_salted_lookup_equals_broadcast_join(spark, small_dir, monkeypatch):
    from tarmac.operators import indexing

    clean = feature_jobs.clean_flight_rows(spark, small_dir)
    dictionaries = fit_category_dictionaries(clean, ["Origin", "TailNum"])
    broadcast = dictionaries.transform(clean, mode="append")
    monkeypatch.setattr(indexing, "BROADCAST_LIMIT_BYTES", 0)
    salted = dictionaries.transform(clean, mode="append")
    assert salted.columns == broadcast.columns
    assert salted.exceptAll(broadcast).count() == 0 and broadcast.exceptAll(salted).count() == 0


def test_distributed_rank_matches_sorted_order(spark):
    import random

    rng = random.Random(5)
    rows = [(f"c{j}", f"v{rng.randint(0, 700)}") for j in range(3) for _ in range(4000)]
    df = spark.createDataFrame(rows, "column_name string, value string")
    from tarmac.operators.indexing import rank_categories

    counts = df.groupBy("column_name", "value").count().withColumnRenamed("count", "row_count")
    got = {(r.column_name, r.value): r.category_index for r in rank_categories(counts).collect()}
    want = {}
    for col, g in counts.toPandas().groupby("column_name"):
        ordered = sorted(zip(g.row_count, g.value), key=lambda t: (-t[0], t[1]))
        want.update({(col, v): i for i, (_, v) in enumerate(ordered)})
    assert got == want
