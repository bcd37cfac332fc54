"""Delay predictions with more than the usual features, and with intervals.

Every function takes ``(spark, data_dir)`` and returns one DataFrame.
"""

from __future__ import annotations

import itertools
import logging
import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.functions.casts import lenient_int
from tarmac.operators import cleaning as C
from tarmac.operators import revisions as R
from tarmac.operators.correlation import is_kept
from tarmac.operators.indexing import add_lookup, fit_category_dictionaries
from tarmac.operators.models import Moments, fit_ridge, solve_ridge, sums_of_products
from tarmac.operators.order_statistics import kth_smallest
from tarmac.operators.split import hash_bucket, is_training, training_cut
from tarmac.plans.features import fit_feature_model, index_order
from tarmac.plans.flights import clean_flight_rows, raw_flight_records
from tarmac.scratch import stored

NO_AIRCRAFT = ["NA", "0"]  # tail numbers that name no aircraft
COVERAGE_TENTHS = 9
CALIBRATION_END = 3650722201  # of the split's hash values; 15 % of them lie between this and the training rows
FOLDS = 5
TUNED_THRESHOLDS = [0.05, 0.10, 0.20, 0.30]
TUNED_PENALTIES = [0.1, 0.8, 2.0, 10.0]

log = logging.getLogger(__name__)


def linear_predictions(rows: DataFrame, training: Column, fit_rows: Column | None = None, extra: list[str] = ()) -> tuple[DataFrame, list[str]]:
    """``row_id``, ``extra``, ``label`` and ``prediction`` of every row, and the kept features.

    All columns but these are candidates. The linear delay model learns from the ``training`` rows. Its feature preparation is fitted
    on ``fit_rows`` (default: all); a text value unknown there has no prediction. Without a
    feature worth keeping, every prediction is the mean of the training rows.
    """
    candidates = rows.drop(*extra)
    try:
        features = fit_feature_model(candidates, S.FLIGHT_THRESHOLD, fit_rows=fit_rows)
    except ValueError:
        mean = rows.where(training).agg(F.avg("label")).first()[0]
        return rows.select(S.ROW_ID, *extra, "label", F.lit(mean).cast("double").alias("prediction")), []
    table = features.transform(rows, extra=extra, on_unseen="null").persist(StorageLevel.MEMORY_AND_DISK)
    train = table.where(training)
    known = F.forall("features", lambda x: x.isNotNull())
    prediction = F.lit(None).cast("double") if train.isEmpty() else fit_ridge(train, features.kept).prediction()
    scored = stored(table.select(S.ROW_ID, *extra, "label", F.when(known, prediction).alias("prediction")), "predictions")
    table.unpersist()
    return scored, features.kept


def with_inbound_flight(flights: DataFrame, aircraft: str, day: list[str], time: str, facts: list[str]) -> DataFrame:
    """Add ``inbound``, the ``facts`` of the same aircraft's previous flight.

    That is the flight with the latest ``day`` and ``time`` strictly before; among equal ones the
    largest ``facts`` count. Each day of an aircraft is ordered on its own and takes over the last
    flight of the day before it, so a busy aircraft is spread over many tasks.
    """
    key = [aircraft, *day]
    slots = flights.groupBy(*key, time).agg(F.max(F.struct(*facts)).alias("own"))
    last = slots.groupBy(*key).agg(F.max(F.struct(time, "own")).alias("last"))
    last = last.select(*key, F.lag("last.own").over(Window.partitionBy(aircraft).orderBy(*day)).alias("carried"))
    within = F.lag("own").over(Window.partitionBy(*key).orderBy(time))
    slots = slots.withColumn("within", within).join(last, key)
    return flights.join(slots.select(*key, time, F.coalesce("within", "carried").alias("inbound")), [*key, time], "left")


def inbound_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every flight whose aircraft flew before, with the delay of that inbound flight as a feature."""
    columns = [S.ROW_ID, S.INGESTED_AT, "Year", *S.REQUIRED_COLUMNS]
    latest = R.latest_per_key(raw_flight_records(spark, data_dir, columns), S.FLIGHT_KEY, [S.INGESTED_AT, S.ROW_ID])
    flights = C.clean_flights(latest.withColumn("flight_year", lenient_int("Year")), [S.ROW_ID, "flight_year"])
    flights = stored(flights.where("flight_year is not null"), "latest-clean-flights")
    named = flights.where(~F.col("TailNum").isin(NO_AIRCRAFT))
    day = ["flight_year", "Month", "DayofMonth"]
    inbound = with_inbound_flight(named, "TailNum", day, "CRSDepTime", [S.ROW_ID, S.ARR_DELAY]).where("inbound is not null")
    inbound = inbound.withColumns({"inbound_row_id": F.col(f"inbound.{S.ROW_ID}"), "inbound_delay": F.col(f"inbound.{S.ARR_DELAY}")})
    rows = stored(inbound.drop("inbound"), "inbound-flights")
    candidates = rows.select(S.ROW_ID, *[c for c in S.CLEAN_COLUMNS if c not in (S.ARR_DELAY, S.DELAY_STATUS)], "inbound_delay", F.col(S.ARR_DELAY).alias("label"))
    scored, kept = linear_predictions(candidates, is_training(S.ROW_ID, S.TRAIN_FRACTION, S.SPLIT_SEED))
    log.info("inbound_delay is %s", "kept" if "inbound_delay" in kept else "not kept")
    found = rows.select(S.ROW_ID, "inbound_row_id", "inbound_delay").join(scored.select(S.ROW_ID, "prediction"), S.ROW_ID)
    return flights.select(S.ROW_ID).join(found, S.ROW_ID, "left").withColumnRenamed("prediction", "predicted_delay")


def delay_interval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every test flight, with an interval that should hold for nine flights in ten of its carrier.

    The model learns from the training rows. Its errors on other rows, set aside for that, give
    each carrier's margin (split conformal prediction).
    """
    clean = clean_flight_rows(spark, data_dir).withColumn("carrier", F.col("UniqueCarrier"))
    rows = C.select_target(clean, S.ARR_DELAY, drop=[S.DELAY_STATUS]).persist(StorageLevel.MEMORY_AND_DISK)
    place = hash_bucket(S.ROW_ID, S.SPLIT_SEED)
    training = place < training_cut(S.TRAIN_FRACTION)
    scored, _ = linear_predictions(rows, training, fit_rows=training, extra=["carrier"])
    rows.unpersist()
    errors = scored.where(~training & (place < CALIBRATION_END)).select("carrier", F.abs(F.col("label") - F.col("prediction")).alias("margin"))
    enough = F.ceil(COVERAGE_TENTHS * (F.col("size") + 1) / 10)
    test = scored.where(place >= CALIBRATION_END).join(kth_smallest(errors, "carrier", "margin", enough), "carrier", "left")
    return test.select(
        S.ROW_ID,
        F.col("carrier").alias("UniqueCarrier"),
        F.col("label").alias(S.ARR_DELAY),
        F.col("prediction").alias("predicted_delay"),
        (F.col("prediction") - F.col("margin")).alias("lower"),
        (F.col("prediction") + F.col("margin")).alias("upper"),
    )


def with_mean_delays(rows: DataFrame, columns: list[str], fold: Column, folds: int) -> DataFrame:
    """Replace each text column by the mean ``label`` of rows with the same value.

    Only training rows are averaged, those with a ``fold``. A row never sees its own fold, so its
    own label does not enter; one without a fold sees them all. A value without such rows gets the
    mean of all the rows that it could have seen.
    """
    rows = rows.withColumn("fold", fold)
    train = rows.where("fold is not null")

    def by_fold(prefix: str) -> list[Column]:
        """Rows and label sum outside each fold, and at place ``folds`` of all folds."""
        outside = [(F.col("fold") != i) for i in range(folds)] + [F.lit(True)]
        return [
            F.array(*[F.count_if(o) for o in outside]).alias(f"{prefix}rows"),
            F.array(*[F.sum(F.when(o, F.col("label").cast("long"))) for o in outside]).alias(f"{prefix}sum"),
        ]

    place = F.coalesce("fold", F.lit(folds)) + 1
    counts, sums = train.agg(*by_fold("")).first()
    overall = F.element_at(F.array(*[F.lit(s / n if n else None).cast("double") for n, s in zip(counts, sums)]), place)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    seen = train.select("fold", "label", pairs.alias("p")).groupBy("p.column_name", "p.value").agg(*by_fold("seen_"))
    seen = stored(seen, "mean-delays")
    for c in columns:
        rows = add_lookup(rows, c, seen.where(F.col("column_name") == c).drop("column_name"), "value")
        mean = F.try_divide(F.element_at("seen_sum", place), F.element_at("seen_rows", place))
        rows = rows.withColumn(c, F.coalesce(mean, overall)).drop("seen_rows", "seen_sum")
    return rows.drop("fold")


def mean_delay_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted delay of every clean flight by a model that reads carriers, airports, aircraft and flight numbers as mean delays."""
    flights = C.select_target(clean_flight_rows(spark, data_dir), S.ARR_DELAY, drop=[S.DELAY_STATUS])
    training = is_training(S.ROW_ID, S.TRAIN_FRACTION, S.SPLIT_SEED)
    fold = F.when(training, hash_bucket(S.ROW_ID, S.SPLIT_SEED) % FOLDS).cast("int")
    rows = stored(with_mean_delays(flights, S.TEXT_COLUMNS, fold, FOLDS), "mean-delay-flights")
    shown = {f"mean {c}": F.col(c) for c in S.TEXT_COLUMNS}
    scored, _ = linear_predictions(rows.withColumns(shown), training, fit_rows=training, extra=list(shown))
    return scored.select(
        S.ROW_ID,
        training.alias("is_training"),
        F.col("label").alias(S.ARR_DELAY),
        *[F.col(f"mean {c}").alias(c) for c in S.TEXT_COLUMNS],
        F.col("prediction").alias("predicted_delay"),
    )


def _moments(rows: DataFrame, fitted: Column, scored: Column) -> tuple[list[str], dict, dict]:
    """Candidates, and the row counts and sums of ``fitted`` and of ``scored`` rows.

    Category indexes come from the fitted rows; other values get the index after the last.
    """
    candidates, texts = index_order(rows, "label", [S.ROW_ID])
    dictionaries = fit_category_dictionaries(rows.where(fitted), texts)
    indexed = dictionaries.transform(rows.where(fitted | scored).withColumn("fitted", fitted), texts, on_unseen="null")
    after = {c: F.coalesce(F.col(c), F.lit(dictionaries.sizes.get(c, (0, 0))[0])).cast("long") for c in texts}
    terms = sums_of_products([*candidates, "label"])
    found = indexed.withColumns(after).groupBy("fitted").agg(F.count(F.lit(1)).alias("rows"), *terms.values()).collect()
    sides = {r["fitted"]: {(): r["rows"]} | {t: int(r["*".join(t)]) for t in terms} for r in found}
    return candidates, sides.get(True), sides.get(False)


def _squared_errors(candidates: list[str], train: dict, test: dict, threshold: float, penalties: list[float]) -> list[float]:
    """Sum of squared errors on the test rows for each penalty."""
    every = Moments.from_sums(train[()], train, candidates, "label")
    kept = [c for i, c in enumerate(candidates) if is_kept(every.correlation(i), threshold)]
    fitted, scored = (Moments.from_sums(x[()], x, kept, "label") for x in (train, test))
    return [scored.n * scored.rmse(*solve_ridge(fitted, p)) ** 2 for p in penalties]


def tune_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated error of every threshold and penalty, and the test error of the best pair.

    For each fold, one pass gives the sums from which all pairs are fitted and scored.
    """
    clean = clean_flight_rows(spark, data_dir)
    rows = C.select_target(clean, S.ARR_DELAY, drop=[S.DELAY_STATUS]).persist(StorageLevel.MEMORY_AND_DISK)
    training = is_training(S.ROW_ID, S.TRAIN_FRACTION, S.SPLIT_SEED)
    fold = hash_bucket(S.ROW_ID, S.SPLIT_SEED) % FOLDS
    errors, scored_rows = dict.fromkeys(itertools.product(TUNED_THRESHOLDS, TUNED_PENALTIES), 0.0), 0
    for i in range(FOLDS):
        candidates, train, test = _moments(rows, training & (fold != i), training & (fold == i))
        if train and test:
            scored_rows += test[()]
            for t in TUNED_THRESHOLDS:
                for p, e in zip(TUNED_PENALTIES, _squared_errors(candidates, train, test, t, TUNED_PENALTIES)):
                    errors[t, p] += e
    cv = {pair: math.sqrt(e / scored_rows) if scored_rows else None for pair, e in errors.items()}
    best = min(cv, key=lambda pair: (round(cv[pair] or 0.0, 6), -pair[0], -pair[1]))
    candidates, train, test = _moments(rows, training, ~training)
    rows.unpersist()
    final = math.sqrt(_squared_errors(candidates, train, test, best[0], [best[1]])[0] / test[()]) if train and test else None
    report = [(*pair, e, pair == best, final if pair == best else None) for pair, e in cv.items()]
    return spark.createDataFrame(report, "threshold double, penalty double, cv_rmse double, chosen boolean, test_rmse double")
