"""Approximate distinct counts and frequent values against exact counts."""

import os

from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators.sketches import approx_distinct, frequent_values
from tarmac.plans.flights import clean_flight_rows


def test_approx_distinct_bounds(spark, data_root):
    clean = clean_flight_rows(spark, os.path.join(data_root, "odd"))
    est = {r.column_name: r.approx_distinct for r in approx_distinct(clean, S.TEXT_COLUMNS).collect()}
    for c in S.TEXT_COLUMNS:
        exact = clean.select(c).distinct().count()
        if exact < 100:
            assert est[c] == exact
        else:
            assert abs(est[c] - exact) <= 0.05 * exact


def test_frequent_values_on_flights(spark, data_root):
    clean = clean_flight_rows(spark, os.path.join(data_root, "odd")).repartition(5)
    n = clean.count()
    got = {(r.column_name, r.value): r.approx_count for r in frequent_values(clean, S.TEXT_COLUMNS).collect()}
    for c in S.TEXT_COLUMNS:
        exact = {r[c]: r["count"] for r in clean.groupBy(c).count().where(F.col(c).isNotNull()).collect()}
        for v, cnt in exact.items():
            if cnt >= 0.01 * n:
                assert (c, v) in got
        for (col, v), approx in got.items():
            if col == c:
                assert exact[v] >= 0.008 * n
                assert abs(approx - exact[v]) <= 0.001 * n


def test_frequent_values_with_pruned_summaries(spark):
    # Skewed values (value i appears about 2000 / i times), so summaries of 20 counters must prune.
    rows = [(f"v{i}",) for i in range(1, 400) for _ in range(max(1, 2000 // i))]
    df = spark.createDataFrame(rows, "x string").repartition(6)
    n, k = df.count(), 20
    got = {r.value: r.approx_count for r in frequent_values(df, ["x"], support=0.1, k=k).collect()}
    exact = {r.x: r["count"] for r in df.groupBy("x").count().collect()}
    for v, cnt in exact.items():
        if cnt >= 0.1 * n:
            assert v in got
    for v, approx in got.items():
        assert exact[v] - n / (k + 1) <= approx <= exact[v]
        assert exact[v] >= (0.1 - 2 / (k + 1)) * n
