"""Approximate statistics of text columns, for sizing dictionaries and tree bins.

Both sketches are mergeable: each task summarizes its own rows and only the
summaries are shuffled, so their cost does not depend on how skewed a column is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.scratch import checkpoint_root

# The per-task summary code travels to Python workers by value, so executors do
# not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct(df: DataFrame, columns: list[str], lg_k: int = 14) -> DataFrame:
    """(column_name, approx_distinct) from HyperLogLog sketches, one aggregation for all columns.

    With ``lg_k=14`` the relative standard error is under 1 %; small counts are
    exact because the sketch keeps a list of hashes until it fills.
    """
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(c) for c in columns]
    wide = df.agg(*aggs)
    return wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct")) for c in columns])
        ).alias("x")
    ).select("x.column_name", "x.approx_distinct")


def _prune(counters: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most ``k`` counters: subtract the (k+1)-th largest count."""
    if len(counters) <= k:
        return counters
    cut = counters.nlargest(k + 1).iloc[-1]
    return (counters[counters > cut] - cut).astype("int64")


def _summaries(columns: list[str], k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = {c: pd.Series(dtype="int64") for c in columns}
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            for c in columns:
                vc = pdf[c].value_counts(dropna=True)
                merged = counters[c].add(vc, fill_value=0).astype("int64")
                counters[c] = _prune(merged, k) if len(merged) > 2 * k else merged
        out = [pd.DataFrame({"column_name": [None], "value": [None], "counter": [rows]})]
        for c in columns:
            s = _prune(counters[c], k)
            out.append(pd.DataFrame({"column_name": c, "value": s.index.astype(str), "counter": s.values}))
        yield pd.concat(out, ignore_index=True)

    return summarize


def frequent_values(df: DataFrame, columns: list[str], support: float = 0.01, k: int = 4000) -> DataFrame:
    """(column_name, value, approx_count) for values holding at least ``support`` of the rows.

    Each task keeps a Misra-Gries summary of at most ``k`` counters per column;
    summed over tasks, a counter undercounts its value by at most N/(k+1) rows
    (N = all rows). Values whose summed counter reaches ``support`` minus that
    bound are returned, so every value at ``support`` is present and no value
    below ``support - 2 N/(k+1)`` is. Only summaries are shuffled.
    """
    checkpoint_root(df.sparkSession)
    summaries = df.select(*columns).mapInPandas(
        _summaries(columns, k), "column_name string, value string, counter long"
    )
    summed = summaries.groupBy("column_name", "value").agg(F.sum("counter").alias("counter")).persist()
    merged = summed.checkpoint(eager=True)
    total = summed.where(F.col("column_name").isNull()).agg(F.sum("counter")).first()[0] or 0
    summed.unpersist()
    floor = (support - 1.0 / (k + 1)) * total
    return merged.where(F.col("column_name").isNotNull() & (F.col("counter") >= F.lit(floor))).select(
        "column_name", "value", F.col("counter").cast("double").alias("approx_count")
    )
