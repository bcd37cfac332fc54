"""Saved models, extra features, intervals and tuning against plain pandas versions."""

import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators.order_statistics import kth_smallest
from tarmac.plans import drift, feature_jobs, prediction_jobs, saved_model
from tarmac.plans.backtest import MONTH
from tarmac.sources.tables import read_table
from tests.plain_model import TEXTS, PlainModel

TRAINING_END = 3006477107


def place(row_id):
    return int(hashlib.md5(f"42:{row_id}".encode()).hexdigest()[:8], 16)


@pytest.fixture(scope="module")
def records(spark, small_dir):
    return read_table(spark, small_dir, "flight_records")


@pytest.fixture(scope="module")
def flights(records):
    rows = C.clean_flights(records).toPandas().rename(columns={"ArrDelay": "label"})
    return rows.assign(place=rows.row_id.map(place))


def by_id(df):
    """Rows in order, with missing values as NaN."""
    return df.toPandas().sort_values(["row_id"]).reset_index(drop=True)


def same(found, want):
    return np.allclose(np.asarray(found, float), np.asarray(want, float), rtol=1e-7, atol=1e-7, equal_nan=True)


def test_saved_model_predicts_without_fitting_again(spark, small_dir, records, flights, scratch, monkeypatch):
    folder = os.path.join(scratch, "model")
    first = by_id(saved_model.predict_missing_arrivals(spark, small_dir, folder))
    monkeypatch.setattr(saved_model, "train_predictor", None)
    again = by_id(saved_model.predict_missing_arrivals(spark, small_dir, folder))
    assert first.equals(again) and len(first) > 0
    parsed = C.lenient_cast(records).where("Cancelled = 0 and ArrDelay is null").toPandas().sort_values("row_id")
    model = PlainModel(flights[flights.place < TRAINING_END], flights)
    assert first.row_id.tolist() == parsed.row_id.tolist()
    assert same(first.predicted_delay, model.predict(parsed))


def test_unknown_values_have_no_prediction(spark, small_dir, records):
    predictor = saved_model.train_predictor(spark, small_dir)
    assert predictor.features.text_kept == ["UniqueCarrier"]
    rows = C.lenient_cast(records).limit(1).withColumns({"DepDelay": F.lit(3), "TaxiOut": F.lit(9), "TailNum": F.lit(None).cast("string")})
    carriers = {"known": F.lit(predictor.features.dictionaries.dictionary("UniqueCarrier").first()["value"]), "not": F.lit("??")}
    found = {k: predictor.predict(rows.withColumn("UniqueCarrier", c), ["row_id"]).first()["predicted_delay"] for k, c in carriers.items()}
    assert found["known"] is not None and found["not"] is None


def test_lookup_features(spark, small_dir, records):
    rows = C.clean_flights(records.withColumn("flew", C.lenient_int("Year")), ["row_id", "flew"]).toPandas()
    aircraft = read_table(spark, small_dir, "aircraft_registry").withColumn("year", C.lenient_int("year")).toPandas()
    built = dict(zip(aircraft.tailnum, aircraft.year.where(aircraft.year != 0)))
    rows["aircraft_age"] = rows.flew - rows.TailNum.map(built)
    for c in ("manufacturer", "engine_type"):
        rows[c] = rows.TailNum.map(dict(zip(aircraft.tailnum, aircraft[c])))
    airports = read_table(spark, small_dir, "airport_codes").toPandas()
    for end in ("Origin", "Dest"):
        for c in ("lat", "long"):
            rows[f"{end.lower()}_{c}"] = rows[end].map(dict(zip(airports.iata, airports[c])))
    rows = rows.drop(columns=["row_id", "flew", "ArrDelayStatus"]).dropna()
    found = {r.feature: r for r in feature_jobs.lookup_feature_report(spark, small_dir).collect()}
    assert set(found) == set(rows.columns) - {"ArrDelay"} and len(found) == 22
    for c, r in found.items():
        x = rows[c]
        if x.dtype.kind not in "if":
            counts = x.value_counts()
            x = x.map({v: i for i, (_, v) in enumerate(sorted((-n, v) for v, n in counts.items()))})
        want = np.corrcoef(x.astype(float), rows.ArrDelay)[0, 1]
        assert r.row_count == len(rows) and math.isclose(r.r, want, abs_tol=1e-9) and r.kept == (abs(want) >= 0.2)


def test_inbound_flight_is_the_latest_before(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "AB"[i % 2], int(rng.integers(1, 4)), int(rng.integers(0, 5)), int(rng.integers(-9, 99))) for i in range(80)]
    rows.append((99, "C", 1, 1, 5))
    df = spark.createDataFrame(rows, "row_id long, tail string, day int, time int, delay int")
    found = {r.row_id: r.inbound and tuple(r.inbound) for r in prediction_jobs.with_inbound_flight(df, "tail", ["day"], "time", ["row_id", "delay"]).collect()}
    for i, tail, day, time, _ in rows:
        earlier = [(r[2], r[3], r[0], r[4]) for r in rows if r[1] == tail and (r[2], r[3]) < (day, time)]
        assert found[i] == (max(earlier)[2:] if earlier else None)


def test_inbound_delay_job(spark, small_dir, records):
    from tarmac.operators.revisions import latest_per_key

    latest = latest_per_key(records, S.FLIGHT_KEY, [S.INGESTED_AT, S.ROW_ID])
    rows = C.clean_flights(latest).toPandas().rename(columns={"ArrDelay": "label"}).sort_values("row_id").reset_index(drop=True)
    found = by_id(prediction_jobs.inbound_delay_job(spark, small_dir))
    assert found.row_id.tolist() == rows.row_id.tolist()
    named = found.inbound_row_id.notna().to_numpy()
    assert named.any() and not rows[named].TailNum.isin(["NA", "0"]).any()
    delays = dict(zip(rows.row_id, rows.label))
    assert found[named].inbound_delay.tolist() == [delays[i] for i in found[named].inbound_row_id]
    chosen = rows[named].assign(inbound_delay=found[named].inbound_delay.astype(float))
    model = PlainModel(chosen[chosen.row_id.map(place) < TRAINING_END], chosen, more=["inbound_delay"])
    assert same(found[named].predicted_delay, model.predict(chosen)) and found[~named].predicted_delay.isna().all()


@pytest.mark.parametrize("tenths", [1, 5, 10])
def test_kth_smallest(spark, tenths):
    rng = np.random.default_rng(tenths)
    rows = [("a", float(rng.integers(0, 40))) for _ in range(700)] + [("b", 1.5), (None, 2.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    found = {r.g: r.x for r in kth_smallest(df, "g", "x", F.ceil(F.col("size") * tenths / 10)).collect()}
    values = sorted(x for g, x in rows if g == "a")
    assert found.pop("a") == values[math.ceil(700 * tenths / 10) - 1] and found.pop("b") == 1.5


def test_intervals(spark, small_dir, flights):
    train = flights[flights.place < TRAINING_END]
    model = PlainModel(train)
    other = flights[flights.place >= TRAINING_END].assign(prediction=lambda d: model.predict(d))
    calibration, test = other[other.place < 3650722201], other[other.place >= 3650722201].sort_values("row_id")
    margins = {}
    for carrier, own in calibration.groupby("UniqueCarrier"):
        errors = sorted((own.label - own.prediction).abs().dropna())
        k = -(-9 * (len(errors) + 1) // 10)
        margins[carrier] = errors[k - 1] if k <= len(errors) else math.nan
    found = by_id(prediction_jobs.delay_interval_job(spark, small_dir))
    margin = test.UniqueCarrier.map(margins)
    assert found.row_id.tolist() == test.row_id.tolist() and found.UniqueCarrier.tolist() == test.UniqueCarrier.tolist()
    assert same(found.predicted_delay, test.prediction)
    assert same(found.lower, test.prediction - margin) and same(found.upper, test.prediction + margin)


def test_mean_delay_encoding(spark, small_dir, flights):
    rows = flights.sort_values("row_id").reset_index(drop=True)
    training = rows.place < TRAINING_END
    encoded = rows.copy()
    for c in TEXTS:
        encoded[c] = np.nan
        for fold in [*range(5), None]:
            own = ~training if fold is None else training & (rows.place % 5 == fold)
            pool = rows[training] if fold is None else rows[training & (rows.place % 5 != fold)]
            means = pool.groupby(c).label.mean()
            encoded.loc[own, c] = rows[own][c].map(means).fillna(pool.label.mean())
    found = by_id(prediction_jobs.mean_delay_encoding_job(spark, small_dir))
    assert found.is_training.tolist() == training.tolist()
    for c in TEXTS:
        assert same(found[c], encoded[c])
    assert same(found.predicted_delay, PlainModel(encoded[training]).predict(encoded))


def test_tuning(spark, small_dir, flights):
    training = flights[flights.place < TRAINING_END]
    found = {(r.threshold, r.penalty): r for r in prediction_jobs.tune_delay_job(spark, small_dir).collect()}
    assert len(found) == 16 and sum(r.chosen for r in found.values()) == 1
    best = min(found.values(), key=lambda r: (round(r.cv_rmse, 6), -r.threshold, -r.penalty))
    assert best.chosen and best.test_rmse > 0 and all(r.test_rmse is None for r in found.values() if not r.chosen)
    for pair in ((0.2, 0.8), (0.05, 10.0)):
        errors = []
        for fold in range(5):
            fit, own = training[training.place % 5 != fold], training[training.place % 5 == fold]
            model = PlainModel(fit, threshold=pair[0], penalty=pair[1], unseen_last=True)
            errors.extend((own.label - model.predict(own)) ** 2)
        assert math.isclose(found[pair].cv_rmse, math.sqrt(np.mean(errors)), rel_tol=1e-7)


def divergence(p, q):
    return sum(sum(x / 2 * math.log2(2 * x / (x + y)) for x, y in ((a, b), (b, a)) if x) for a, b in zip(p, q))


def test_drift(spark):
    rng = np.random.default_rng(8)
    rows = [(f"2008-0{1 + i // 60}", int(rng.integers(0, 9)) if i % 7 else None, "xyz"[int(rng.integers(0, 2 + i // 150))] if i % 5 else None, None) for i in range(240)]
    df = spark.createDataFrame(rows, f"{MONTH} string, a int, b string, c int").repartition(4)
    found = {(r[MONTH], r.column_name): r for r in drift.drift(df, ["a", "c"], ["b"]).collect()}
    assert len(found) == 9
    table = pd.DataFrame(rows, columns=["month", "a", "b", "c"], dtype=object)
    for (month, column), r in found.items():
        now, before = table[table.month == month][column].tolist(), table[table.month < month][column].tolist()
        known = sorted(v for v in before if v is not None)
        borders = [next(v for v in known if 10 * sum(w <= v for w in known) >= k * len(known)) for k in range(1, 10)] if known and column != "b" else []
        bins = [[v if v is None or column == "b" else sum(b < v for b in borders) for v in side] for side in (now, before)]
        labels = set(bins[0]) | set(bins[1])
        want = divergence(*[[side.count(x) / len(side) for x in labels] for side in bins])
        assert (r.month_rows, r.earlier_rows) == (len(now), len(before)) and math.isclose(r.drift, want, abs_tol=1e-12)


def test_equal_deliveries_do_not_drift_and_disjoint_ones_do(spark):
    df = spark.createDataFrame([("1", "a", 1), ("2", "a", 2), ("3", "b", 1)], f"{MONTH} string, b string, a int")
    found = {r[MONTH]: r.drift for r in drift.drift(df, [], ["b"]).collect()}
    assert found == {"2": 0.0, "3": 1.0}
    assert drift.drift(df.limit(0), ["a"], ["b"]).count() == 0
