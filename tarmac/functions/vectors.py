"""Conversions between scalar columns, arrays and MLlib vectors.

Feature vectors are kept as ``array<double>`` in tables, which every engine and
file format can store and compare; MLlib estimators get ``VectorUDT`` through
``to_ml_vector`` at the point of training.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scalar_to_vector(col: Column | str) -> Column:
    """Wrap a numeric column in a one-element dense vector of doubles."""
    return array_to_vector(F.array(_col(col).cast("double")))


def vector_to_scalar(col: Column | str) -> Column:
    """First element of an MLlib vector (dense or sparse) or an array, as a double."""
    return vector_to_array(_col(col))[0]


def to_ml_vector(col: Column | str) -> Column:
    """An ``array<double>`` column as an MLlib dense vector."""
    return array_to_vector(_col(col))


def vector_as_array(col: Column | str) -> Column:
    """An MLlib vector column as ``array<double>``."""
    return vector_to_array(_col(col))
