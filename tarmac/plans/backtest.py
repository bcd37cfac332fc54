"""Testing the linear delay model on each delivery, trained on all earlier ones.

Nothing is scanned once per month. Sums that are kept per delivery month add up to the training
rows of every later month: first the row counts and delays of each text value, which give every
month's category indexes and correlations, then sums of products of the features that any month
keeps. A model and its error follow from those sums alone.
"""

from __future__ import annotations

from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.operators import models as ML
from tarmac.operators.assembly import vector_order
from tarmac.operators.correlation import is_kept
from tarmac.operators.indexing import rank_categories
from tarmac.plans.flights import raw_flight_records, targeted
from tarmac.plans.features import index_order
from tarmac.scratch import stored

MONTH = "delivery_month"
LABEL = "label"
WHOLE = "decimal(38,0)"

_REPORT = (
    f"{MONTH} string, training_rows bigint, features array<string>, unseen_rows bigint, test_rows bigint, "
    "test_rmse double, baseline_rmse double"
)


def delivery_month() -> Column:
    """Calendar month in which a record was delivered, as in 2008-03."""
    return F.substring(F.col(S.INGESTED_AT).cast("string"), 1, 7)


def _name(columns: tuple[str, ...]) -> str:
    return "*".join(columns)


def _add(a: dict, b: dict) -> dict:
    return {k: a.get(k, 0) + b.get(k, 0) for k in a.keys() | b.keys()}


def _number_sums(rows: DataFrame, numbers: list[str]) -> dict[str, dict[tuple[str, ...], int]]:
    """Per month: ``()`` for the row count, and the sums that a correlation with the label takes."""
    terms = {t: c for t, c in ML.sums_of_products([*numbers, LABEL]).items() if len(t) == 1 or LABEL in t or t[0] == t[1]}
    found = rows.groupBy(MONTH).agg(F.count(F.lit(1)).alias("rows"), *terms.values()).collect()
    return {r[MONTH]: {(): r["rows"]} | {t: int(r[_name(t)]) for t in terms} for r in found}


def _dictionaries(rows: DataFrame, texts: list[str], targets: list[str]) -> DataFrame:
    """Index of every text value among the rows delivered before each of the months ``targets``."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in texts]))
    counts = (
        rows.select(MONTH, LABEL, pairs.alias("p"))
        .groupBy(MONTH, "p.column_name", "p.value")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(F.col(LABEL).cast("long")).alias("label_sum"))
    )
    earlier = (
        counts.select("*", F.explode(_later(targets)).alias("target"))
        .groupBy("target", "column_name", "value")
        .agg(F.sum("row_count").alias("row_count"), F.sum("label_sum").alias("label_sum"))
    )
    return stored(rank_categories(earlier, ("target", "column_name")), "dictionaries-by-month")


def _later(targets: list[str], same: bool = False) -> Column:
    every = F.array(*[F.lit(t) for t in targets])
    return F.filter(every, (lambda t: t >= F.col(MONTH)) if same else (lambda t: t > F.col(MONTH)))


def _index_sums(dictionaries: DataFrame) -> dict[tuple[str, str], dict[tuple[str, ...], int]]:
    """Per month and text column: the sums that the correlation of its index with the label takes."""
    index, rows = F.col("category_index").cast(WHOLE), F.col("row_count")
    found = dictionaries.groupBy("target", "column_name").agg(
        F.sum(index * rows).alias("x"), F.sum(index * index * rows).alias("xx"), F.sum(index * F.col("label_sum")).alias("xy")
    )
    return {
        (r["target"], c := r["column_name"]): {(c,): int(r["x"]), (c, c): int(r["xx"]), (c, LABEL): int(r["xy"])}
        for r in found.collect()
    }


def _feature_sums(rows: DataFrame, kept: dict[str, list[str]], texts: list[str], dictionaries: DataFrame) -> dict:
    """Sums over the training and test rows of every month: ``{(month, is training, is known): sums}``.

    Rows with equal text values are added up once; each month then reads its own index for them.
    """
    used = {c for names in kept.values() for c in names}
    text, numbers = [c for c in texts if c in used], sorted(used - set(texts))
    terms = ML.sums_of_products([*numbers, LABEL])
    cells = stored(rows.groupBy(MONTH, *text).agg(F.count(F.lit(1)).alias("rows"), *terms.values()), "sums-by-month")
    cells = cells.select("*", F.explode(_later(list(kept), same=True)).alias("target"))
    known = F.lit(True)
    for c in text:
        own = dictionaries.where(F.col("column_name") == c).select("target", F.col("value").alias(c), F.col("category_index").alias(f"index of {c}"))
        cells = cells.join(own, ["target", c], "left")
        needed = F.col("target").isin([m for m, names in kept.items() if c in names])
        known = known & (~needed | F.col(f"index of {c}").isNotNull())
    index = {c: F.coalesce(F.col(f"index of {c}"), F.lit(0)).cast(WHOLE) for c in text}
    totals = {t: F.sum(F.col(_name(t)).cast(WHOLE)) for t in terms}
    for c in text:
        totals[(c,)] = F.sum(index[c] * F.col("rows"))
        totals |= {(c, x): F.sum(index[c] * F.col(x)) for x in [*numbers, LABEL]}
    totals |= {(a, b): F.sum(index[a] * index[b] * F.col("rows")) for a, b in combinations_with_replacement(text, 2)}
    found = cells.groupBy("target", (F.col(MONTH) < F.col("target")).alias("training"), known.alias("known")).agg(
        F.sum("rows").alias("rows"), *[c.alias(_name(t)) for t, c in totals.items()]
    )
    return {
        (r["target"], r["training"], r["known"]): {(): r["rows"]} | {t: int(r[_name(t)]) for t in totals} for r in found.collect()
    }


def backtest(flights: DataFrame, threshold: float = S.FLIGHT_THRESHOLD, penalty: float = 0.8) -> DataFrame:
    """Per delivery month but the first: the error of a linear model trained on all earlier months.

    ``flights`` holds the candidate features, ``label`` and ``delivery_month``. Category indexes,
    selection and weights of a month come from earlier months alone. Rows with a kept text value
    that these lack are counted (``unseen_rows``) but not predicted. Later deliveries never change
    a month's row. The label and the numbers must be whole.
    """
    spark = flights.sparkSession
    candidates, texts = index_order(flights, LABEL, [MONTH])
    numbers = [c for c in candidates if c not in texts]
    flights = flights.persist(StorageLevel.MEMORY_AND_DISK)
    by_month = _number_sums(flights, numbers)
    months = sorted(by_month)
    targets = months[1:]
    if not targets:
        flights.unpersist()
        return spark.createDataFrame([], _REPORT)
    earlier = dict(zip(targets, accumulate((by_month[m] for m in months), _add)))
    dictionaries = _dictionaries(flights, texts, targets)
    index_sums = _index_sums(dictionaries)
    kept = {}
    for month in targets:
        r = {}
        for c in candidates:
            sums = earlier[month] | index_sums.get((month, c), {})
            r[c] = ML.Moments.from_sums(sums[()], sums, [c], LABEL).correlation(0)
        kept[month] = vector_order(candidates, [c for c in candidates if is_kept(r[c], threshold)])
    sums = _feature_sums(flights, kept, texts, dictionaries)
    flights.unpersist()

    report = []
    for month in targets:
        train, test = sums[month, True, True], sums.get((month, False, True))
        moments = ML.Moments.from_sums(train[()], train, kept[month], LABEL)
        weights, intercept = ML.solve_ridge(moments, penalty)
        unseen = sums.get((month, False, False), {(): 0})[()]
        row = [month, train[()], kept[month], unseen, 0, None, None]
        if test:
            seen = ML.Moments.from_sums(test[()], test, kept[month], LABEL)
            row[4:] = seen.n, seen.rmse(weights, intercept), seen.rmse(np.zeros(len(weights)), moments.mean_y)
        report.append(tuple(row))
    return spark.createDataFrame(report, _REPORT)


def delivery_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's error under the linear delay model trained on all earlier deliveries."""
    records = raw_flight_records(spark, data_dir, [S.ROW_ID, *S.REQUIRED_COLUMNS, S.INGESTED_AT])
    clean = C.clean_flights(records.withColumn(MONTH, delivery_month()), keys=[MONTH])
    return backtest(targeted(clean, S.ARR_DELAY))
