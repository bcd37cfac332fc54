"""Exact repeats and flight revisions."""

import os

from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import revisions as R


def test_dedupe_keeps_one_row_per_id(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "flight_records.parquet"))
    out = R.dedupe_lines(raw)
    assert out.count() == out.select("row_id").distinct().count() == raw.select("row_id").distinct().count()


def test_latest_is_idempotent_and_incremental(spark, data_root, scratch):
    raw = spark.read.parquet(os.path.join(data_root, "odd", "flight_records.parquet"))
    order = [S.INGESTED_AT, S.ROW_ID]
    once = R.latest_per_key(raw, S.FLIGHT_KEY, order)
    again = R.latest_per_key(once.unionByName(raw.where("row_id % 3 = 0")), S.FLIGHT_KEY, order)
    assert once.exceptAll(again).count() == 0 and again.exceptAll(once).count() == 0
    assert once.count() == once.select(*S.FLIGHT_KEY).distinct().count()
    # Upserting early deliveries first and the rest later gives the one-shot answer.
    table = os.path.join(scratch, "latest")
    cut = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    R.upsert_latest(spark, table, raw.where(F.col("ingested_at") <= cut), S.FLIGHT_KEY, order)
    merged = R.upsert_latest(spark, table, raw.where(F.col("ingested_at") > cut), S.FLIGHT_KEY, order)
    assert merged.exceptAll(once).count() == 0 and once.exceptAll(merged).count() == 0
    assert R.read_latest_version(spark, table).count() == once.count()


def test_latest_prefers_newer_delivery(spark):
    rows = [
        (1, "a", "2008-01-01 00:00:00", "old"),
        (2, "a", "2008-03-01 00:00:00", "new"),
        (3, None, "2008-01-01 00:00:00", "null key"),
        (4, "b", "2008-01-01 00:00:00", "tie low"),
        (5, "b", "2008-01-01 00:00:00", "tie high"),
    ]
    df = spark.createDataFrame(rows, "row_id long, k string, ingested_at string, v string")
    df = df.withColumn("ingested_at", F.to_timestamp("ingested_at"))
    out = {r.k: r.v for r in R.latest_per_key(df, ["k"], ["ingested_at", "row_id"]).collect()}
    assert out == {"a": "new", None: "null key", "b": "tie high"}


def test_incremental_clean_rows_follow_the_newest_version(spark, data_root, scratch):
    from tarmac.operators.cleaning import clean_flights
    from tarmac.plans.cleaning_jobs import clean_flights_incremental_latest

    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "flight_records.parquet"))
    target = os.path.join(scratch, "target")
    cut = raw.agg(F.percentile_approx("ingested_at", 0.5)).first()[0]
    for name, part in (("early", F.col("ingested_at") <= cut), ("late", F.col("ingested_at") > cut)):
        raw.where(part).write.parquet(os.path.join(scratch, name, "flight_records.parquet"))
        got = clean_flights_incremental_latest(spark, os.path.join(scratch, name), target)
    want = clean_flights(R.latest_per_key(raw, S.FLIGHT_KEY, [S.INGESTED_AT, S.ROW_ID]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0 and got.count() > 0

    from tarmac.plans.cleaning_jobs import latest_model_table
    from tarmac.plans.flights import model_table

    assert latest_model_table(spark, target).exceptAll(model_table(want, S.ARR_DELAY)[0]).count() == 0
    assert latest_model_table(spark, target).count() == want.count()


def test_a_merge_writes_only_the_periods_it_touches(spark, scratch):
    def rows(*values):
        return spark.createDataFrame(values, "Year string, Month string, n long, at long")

    key, order, period = ["Year", "Month", "n"], ["at"], ["Year", "Month"]
    table = R.PeriodTable(spark, os.path.join(scratch, "table"))
    R.merge_latest(table, rows(("2008", "01", 1, 1), ("2008", "1", 1, 1), (None, "", 2, 1)), key, order, period)
    before = table.parts()
    assert len(before) == 3
    touched = R.merge_latest(table, rows(("2008", "1", 1, 2), ("2008", "1", 3, 1)), key, order, period)
    after = table.parts()
    assert len(touched) == 1 and {p for p in before if before[p] != after[p]} == set(touched)
    want = {("2008", "01", 1, 1), ("2008", "1", 1, 2), ("2008", "1", 3, 1), (None, "", 2, 1)}
    assert {tuple(r) for r in table.read().collect()} == want
    assert R.merge_latest(table, rows().limit(0), key, order, period) == [] and table.parts() == after
