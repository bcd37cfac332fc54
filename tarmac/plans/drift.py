"""How much each monthly delivery differs from all earlier ones, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import schema as S
from tarmac.operators import cleaning as C
from tarmac.plans.backtest import MONTH, delivery_month
from tarmac.plans.flights import raw_flight_records
from tarmac.scratch import stored

TENTHS = 10


def _part(share: str, other: str) -> Column:
    """One side's part in the divergence of a bin; a share of 0 adds nothing."""
    p, q = F.col(share), F.col(other)
    return F.when(p > 0, p / 2 * F.log2(2 * p / (p + q))).otherwise(0.0)


def drift(rows: DataFrame, numbers: list[str], texts: list[str]) -> DataFrame:
    """Divergence (Jensen-Shannon, 0 to 1) of every column between each month and all earlier ones.

    ``rows`` has ``delivery_month``. Every text value is a bin, and so is NULL. A number's bin
    tells how many tenths of the earlier numbers lie below it. The rows are counted once, by
    month, column and value; everything else is computed from these counts.
    """
    def value(c: str) -> Column:
        text, number = (F.lit(None), F.col(c)) if c in numbers else (F.col(c), F.lit(None))
        return F.struct(F.lit(c).alias("column_name"), text.cast("string").alias("text"), number.cast("long").alias("number"))

    values = F.explode(F.array(*[value(c) for c in [*numbers, *texts]]))
    counts = stored(rows.select(MONTH, values.alias("v")).groupBy(MONTH, *[f"v.{c}" for c in ("column_name", "text", "number")]).count(), "value-counts")
    months = sorted(r[0] for r in counts.select(MONTH).distinct().collect())
    later = F.filter(F.array(*[F.lit(m) for m in months[1:]]).cast("array<string>"), lambda m: m >= F.col(MONTH))
    own = F.col(MONTH) == F.col("target")
    both = counts.withColumn("target", F.explode(later)).groupBy("target", "column_name", "text", "number").agg(
        F.sum(F.when(own, F.col("count")).otherwise(0)).alias("now"), F.sum(F.when(own, 0).otherwise(F.col("count"))).alias("before")
    )
    column = Window.partitionBy("target", "column_name")
    lower = column.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("number").isNotNull(), F.col("before"))
    tenth = F.least(F.floor(F.try_divide(TENTHS * F.coalesce(F.sum(known).over(lower), F.lit(0)), F.sum(known).over(column))), F.lit(TENTHS - 1))
    bins = both.withColumn("tenth", F.when(F.col("number").isNotNull(), F.coalesce(tenth, F.lit(0))))
    bins = bins.groupBy("target", "column_name", "text", "tenth").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    shares = bins.withColumns({f"all_{c}": F.sum(c).over(column) for c in ("now", "before")})
    shares = shares.withColumns({"p": F.col("now") / F.col("all_now"), "q": F.col("before") / F.col("all_before")})
    return shares.groupBy(F.col("target").alias(MONTH), "column_name").agg(
        F.max("all_before").alias("earlier_rows"), F.max("all_now").alias("month_rows"), F.sum(_part("p", "q") + _part("q", "p")).alias("drift")
    )


def delivery_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of each delivery differ from all earlier deliveries."""
    records = raw_flight_records(spark, data_dir, [*S.REQUIRED_COLUMNS, S.INGESTED_AT])
    return drift(C.lenient_cast(records.withColumn(MONTH, delivery_month())), S.INTEGER_COLUMNS, S.TEXT_COLUMNS)
