"""Packing feature columns into one vector column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_array(columns: list[str]) -> Column:
    """The columns as one ``array<double>``, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def assemble_features(df: DataFrame, columns: list[str], output: str = "features") -> DataFrame:
    """Add ``output`` holding ``columns`` in order; the scalar columns stay in place."""
    return df.withColumn(output, feature_array(columns))


def vector_order(candidates: list[str], kept: list[str]) -> list[str]:
    """Order of kept features in the vector: the reverse of the candidates' table order.

    This matches the flight job's established vector layout, in which the category
    indexes (placed after the numeric columns by indexing) come first.
    """
    keep = set(kept)
    return [c for c in reversed(candidates) if c in keep]
