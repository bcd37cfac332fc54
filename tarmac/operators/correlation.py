"""Pearson correlation of candidate features with a label, and selection by it.

All correlations come from one aggregation over the table, whatever the number
of columns: population covariance over the product of population standard
deviations, each restricted to rows where both values are present. A constant
column has no defined correlation; it is reported as NULL instead of raising
(``try_divide``), and selection keeps it, since ``|r| < t`` is not true of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Population Pearson correlation of two numeric columns; NULL when either is constant."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs = F.when(both, F.col(x).cast("double"))
    ys = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))


def correlation_rows(df: DataFrame, labels: list[str], features: list[str]) -> DataFrame:
    """(target, feature, r) for every label and feature, from one aggregation."""
    aggs = [pearson(f, lab).alias(f"{lab}\u0001{f}") for lab in labels for f in features]
    wide = df.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(lab).alias("target"), F.lit(f).alias("feature"), F.col(f"`{lab}\u0001{f}`").alias("r"))
                    for lab in labels
                    for f in features
                ]
            )
        ).alias("x")
    )
    return stacked.select("x.target", "x.feature", "x.r")


def label_correlations(df: DataFrame, label: str = "label", features: list[str] | None = None) -> DataFrame:
    """(feature, r, abs_r) for each feature (default: every column except ``label`` and ``row_id``)."""
    features = features or [c for c in df.columns if c not in (label, "row_id")]
    rows = correlation_rows(df, [label], features)
    return rows.select("feature", "r", F.abs("r").alias("abs_r"))


def is_kept(r: float | None, threshold: float) -> bool:
    """Selection rule: keep unless |r| is strictly below the threshold (NULL is kept)."""
    return r is None or r != r or abs(r) >= threshold


def kept_column(r: Column, threshold: float) -> Column:
    """The selection rule as a column expression."""
    return r.isNull() | F.isnan(r) | (F.abs(r) >= F.lit(threshold))


@dataclass
class CorrelationSelectorModel:
    """Fitted selection: the correlation of every candidate and the kept names."""

    correlations: dict[str, float | None]
    kept: list[str]
    dropped: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        """Drop the candidates below the threshold; other columns are untouched."""
        return df.drop(*self.dropped)


class CorrelationSelector:
    """Keep the candidates whose |r| with the label reaches ``threshold``.

    Raises ``ValueError`` when nothing would be kept, since a model needs a feature.
    """

    def __init__(self, threshold: float = 0.3, label: str = "label", features: list[str] | None = None):
        self.threshold = threshold
        self.label = label
        self.features = features

    def fit(self, df: DataFrame) -> CorrelationSelectorModel:
        features = self.features or [c for c in df.columns if c not in (self.label, "row_id")]
        rows = correlation_rows(df, [self.label], features).collect()
        corr = {r["feature"]: r["r"] for r in rows}
        return selection_from_correlations(corr, features, self.threshold)


def selection_from_correlations(
    corr: dict[str, float | None], features: list[str], threshold: float
) -> CorrelationSelectorModel:
    kept = [f for f in features if is_kept(corr.get(f), threshold)]
    if not kept:
        raise ValueError(f"no feature reaches |r| >= {threshold}; nothing to train on")
    return CorrelationSelectorModel(
        correlations={f: corr.get(f) for f in features},
        kept=kept,
        dropped=[f for f in features if f not in kept],
    )
