"""Repeatable train/test split by a hash of the row key.

A row is a training row when the first 8 hex digits of MD5('<seed>:<key>'),
read as an unsigned 32-bit integer, fall below ``fraction * 2**32``. The side of a
row depends only on its key, never on partitioning, order or the run, and
repeated lines that share a key fall on the same side. It is a narrow projection:
no shuffle, no sampling pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def training_cut(fraction: float) -> int:
    """Hash values below this are training rows (0.7 gives 3006477107)."""
    return int(fraction * 2**32)


def hash_bucket(key: Column | str, seed: int = 42) -> Column:
    """Unsigned 32-bit value from the MD5 of '<seed>:<key>'."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_training(key: Column | str = "row_id", fraction: float = 0.7, seed: int = 42) -> Column:
    return hash_bucket(key, seed) < F.lit(training_cut(fraction))


def split_fraction(weights: tuple[float, float] | list[float]) -> float:
    """Share of the first side from two positive weights."""
    if len(weights) != 2 or any(w is None or w <= 0 for w in weights):
        raise ValueError(f"split weights must be two positive numbers, got {weights!r}")
    return float(weights[0]) / float(weights[0] + weights[1])


def with_split_flag(
    df: DataFrame, key: str = "row_id", weights=(0.7, 0.3), seed: int = 42, flag: str = "is_training"
) -> DataFrame:
    return df.withColumn(flag, is_training(key, split_fraction(weights), seed))


def train_test_split(df: DataFrame, key: str = "row_id", weights=(0.7, 0.3), seed: int = 42):
    """(training rows, test rows); disjoint and together the whole input."""
    flag = is_training(key, split_fraction(weights), seed)
    return df.where(flag), df.where(~flag)
