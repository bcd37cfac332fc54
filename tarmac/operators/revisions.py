"""Repeated deliveries: exact repeats of a line, and revisions of a flight.

Both reductions are aggregations with a partial (map-side) step, so a key that
holds a large share of the rows is reduced inside each task before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators.periods import PeriodTable, period_of


def dedupe_lines(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per distinct ``key``; rows sharing a key are identical copies."""
    return df.dropDuplicates([key])


def latest_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """For each ``key`` (NULL is a value of its own) the row with the largest ``order`` tuple.

    Implemented as ``max(struct(order..., rest...))`` per key, which is
    idempotent: applying it to its own output, or to that output united with
    any part of the input, gives the same rows.
    """
    rest = [c for c in df.columns if c not in key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("__best")
    picked = df.groupBy(*key).agg(best)
    return picked.select(*[F.col(c) if c in key else F.col(f"__best.{c}").alias(c) for c in df.columns])


def merge_latest(table: PeriodTable, updates: DataFrame, key: list[str], order: list[str], period: list[str]) -> list[str]:
    """Merge ``updates`` into a keyed table, keeping the latest row per key; returns the periods touched.

    ``period`` names text columns of the key that divide the table: only periods that the
    updates touch are read and written again. Merging the same rows twice changes nothing.
    """
    periods = [r[0] for r in updates.select(period_of(period)).distinct().collect()]
    if periods:
        current = table.read(periods)
        merged = updates if current is None else current.unionByName(updates.select(*current.columns))
        table.replace(latest_per_key(merged, key, order), period_of(period), periods)
    return periods


def upsert_latest(
    spark: SparkSession, table_dir: str, updates: DataFrame, key: list[str], order: list[str], period: list[str] = ()
) -> DataFrame:
    """:func:`merge_latest` into the table at ``table_dir``, and the whole table after it."""
    merge_latest(PeriodTable(spark, table_dir), updates, key, order, list(period))
    merged = PeriodTable(spark, table_dir).read()
    return updates.limit(0) if merged is None else merged


def read_latest_version(spark: SparkSession, table_dir: str) -> DataFrame:
    rows = PeriodTable(spark, table_dir).read()
    if rows is None:
        raise FileNotFoundError(f"no committed version under {table_dir}")
    return rows


def revision_drift(df: DataFrame, key: list[str], value: Column, order: list[str], period: Column) -> DataFrame:
    """How revisions change ``value``: per ``period`` of each flight's newest delivery,
    the flights delivered more than once, how many changed ``value`` between their
    first and newest delivery, and the mean absolute change.

    Exact repeats (same ``order`` tuple) are not revisions. Two aggregations, each
    with a partial step before its shuffle.
    """
    versions = df.select(*key, F.struct(*[F.col(c) for c in order]).alias("__order"), value.alias("__value"))
    per_flight = versions.groupBy(*key).agg(
        F.count_distinct("__order").alias("__versions"),
        F.min(F.struct("__order", "__value")).alias("__first"),
        F.max(F.struct("__order", "__value")).alias("__last"),
    ).where(F.col("__versions") > 1)
    newest = per_flight.select(
        "__versions",
        F.col("__first.__value").alias("__old"),
        F.col("__last.__value").alias("__new"),
        period.alias("period"),
    )
    changed = ~F.col("__old").eqNullSafe(F.col("__new"))
    return newest.groupBy("period").agg(
        F.count(F.lit(1)).alias("revised_flights"),
        F.sum(F.col("__versions") - 1).alias("revisions"),
        F.count_if(changed).alias("changed_flights"),
        F.avg(F.abs(F.col("__new") - F.col("__old"))).alias("mean_abs_change"),
    )
