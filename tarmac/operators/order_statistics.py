"""Exact order statistics of groups, also where one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.scratch import stored


def kth_smallest(rows: DataFrame, group: str, value: str, k: Column) -> DataFrame:
    """``group`` and its ``k``-th smallest ``value``, repeats counted; groups with fewer values have no row.

    ``k`` is an expression over ``size``, the number of values of the group. The values are range
    partitioned and written down once; the ranges' sizes tell which range of a group holds the
    ``k``-th value, and only those are numbered row by row.
    """
    ranged = rows.select(group, value).where(F.col(value).isNotNull()).repartitionByRange(group, value)
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()), "ranges")
    sizes = ranged.groupBy(group, "range").agg(F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({"before": F.coalesce(F.sum("rows").over(before), F.lit(0)), "size": F.sum("rows").over(whole)})
    place = (k - F.col("before")).alias("place")
    chosen = sizes.select(group, "range", "rows", place).where((F.col("place") > 0) & (F.col("place") <= F.col("rows"))).drop("rows")
    # Within these ranges, equal values need no order of their own.
    numbered = ranged.join(chosen, ["range", group]).withColumn(
        "number", F.row_number().over(Window.partitionBy(group, "range").orderBy(value))
    )
    return numbered.where(F.col("number") == F.col("place")).select(group, value)
