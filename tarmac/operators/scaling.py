"""Min-max scaling of numeric columns to [0, 1].

The ranges of all columns come from one aggregation; scaling is then plain column
arithmetic with the ranges as literals, so it stays inside generated code and
carries no category metadata forward (tree learners see every feature as
continuous). A constant column maps to 0.5.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def range_aggregates(columns: list[str]) -> list[Column]:
    out = []
    for c in columns:
        out.append(F.min(F.col(c).cast("double")).alias(f"{c}\u0001min"))
        out.append(F.max(F.col(c).cast("double")).alias(f"{c}\u0001max"))
    return out


def column_ranges(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """{column: (min, max)} over all rows, from one aggregation."""
    row = df.agg(*range_aggregates(columns)).first()
    return {c: (row[f"{c}\u0001min"], row[f"{c}\u0001max"]) for c in columns}


def range_table(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, min_value, max_value) per column, computed and unpivoted in Spark."""
    wide = df.agg(*range_aggregates(columns))
    return wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"`{c}\u0001min`").alias("min_value"),
                        F.col(f"`{c}\u0001max`").alias("max_value"),
                    )
                    for c in columns
                ]
            )
        ).alias("x")
    ).select("x.feature", "x.min_value", "x.max_value")


def scaled(col: str, lo: float | None, hi: float | None) -> Column:
    """(x - lo) / (hi - lo) as a double; 0.5 when hi equals lo."""
    x = F.col(col).cast("double")
    if lo is None or hi is None:
        return F.lit(None).cast("double")
    if hi == lo:
        return F.when(x.isNotNull(), F.lit(0.5))
    return (x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def scale_columns(df: DataFrame, ranges: dict[str, tuple[float | None, float | None]]) -> DataFrame:
    """Replace each column in ``ranges`` by its scaled value, in place."""
    return df.withColumns({c: scaled(c, lo, hi) for c, (lo, hi) in ranges.items()})


def minmax_scale(df: DataFrame, column: str, output: str | None = None) -> DataFrame:
    """Scale one column by its own range over all rows."""
    lo, hi = column_ranges(df, [column])[column]
    return df.withColumn(output or column, scaled(column, lo, hi))


class RangeScaler:
    """Estimator form: ``RangeScaler(cols).fit(df).transform(df)``."""

    def __init__(self, columns: list[str]):
        self.columns = list(columns)

    def fit(self, df: DataFrame) -> "RangeScalerModel":
        return RangeScalerModel(column_ranges(df, self.columns))


class RangeScalerModel:
    def __init__(self, ranges: dict[str, tuple[float | None, float | None]]):
        self.ranges = ranges

    def transform(self, df: DataFrame) -> DataFrame:
        return scale_columns(df, self.ranges)
