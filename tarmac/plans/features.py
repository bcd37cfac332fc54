"""From a targeted table to the model table: index, select, scale, assemble.

Fitting reads the table twice whatever the number of columns: one scan counts the
category values of every text column, and one aggregation over the indexed rows
gives every candidate's correlation with the label and its range. The fitted
parts (dictionaries, kept names, ranges) are small; applying them is a broadcast
join per kept text column plus column arithmetic, and works on a stream too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.assembly import feature_array, vector_order
from tarmac.operators.correlation import is_kept, pearson
from tarmac.operators.indexing import CategoryDictionaries, fit_category_dictionaries, text_columns
from tarmac.operators.scaling import scaled


@dataclass
class FeatureModel:
    """Fitted feature preparation for one label."""

    label: str
    keys: list[str]
    dictionaries: CategoryDictionaries
    candidates: list[str]
    correlations: dict[str, float | None]
    threshold: float
    kept: list[str]
    ranges: dict[str, tuple[float | None, float | None]]

    @property
    def text_kept(self) -> list[str]:
        return [c for c in self.kept if c in self.dictionaries.columns]

    def scaled_features(self) -> Column:
        """The feature vector of indexed rows."""
        return F.array(*[scaled(c, *self.ranges[c]) for c in self.kept])

    def transform(self, df: DataFrame, extra: list[str] = (), on_unseen: str = "error") -> DataFrame:
        """Model table rows: keys, ``extra``, label, kept scaled columns and ``features``.

        Only the kept text columns are joined to their dictionaries.
        """
        indexed = self.dictionaries.transform(df, self.text_kept, mode="replace", on_unseen=on_unseen)
        scaled_cols = [scaled(c, *self.ranges[c]).alias(c) for c in self.kept]
        out = indexed.select(*self.keys, *extra, "label", *scaled_cols)
        return out.withColumn("features", feature_array(self.kept))


def index_order(df: DataFrame, label: str, keys: list[str]) -> tuple[list[str], list[str]]:
    """(candidates in indexed-table order, text columns): numbers first, then indexes."""
    texts = text_columns(df, exclude=[label, *keys])
    numbers = [c for c in df.columns if c not in (label, *keys) and c not in texts]
    return numbers + texts, texts


def profile_aggregates(candidates: list[str], label: str) -> list[Column]:
    out = []
    for c in candidates:
        out.append(pearson(c, label).alias(f"{c}\u0001r"))
        out.append(F.min(F.col(c).cast("double")).alias(f"{c}\u0001min"))
        out.append(F.max(F.col(c).cast("double")).alias(f"{c}\u0001max"))
    return out


def fit_feature_model(
    df: DataFrame,
    threshold: float,
    label: str = "label",
    keys: list[str] = ("row_id",),
    fit_rows: Column | None = None,
) -> FeatureModel:
    """Fit dictionaries, correlation selection and ranges on ``df`` (or its ``fit_rows``).

    Raises ``ValueError`` when no candidate reaches the threshold.
    """
    keys = [k for k in keys if k in df.columns]
    fit_df = df.where(fit_rows) if fit_rows is not None else df
    candidates, texts = index_order(fit_df.drop(*[c for c in fit_df.columns if c.startswith("__")]), label, keys)
    dictionaries = fit_category_dictionaries(fit_df, texts)
    indexed = dictionaries.transform(fit_df, texts, mode="replace", on_unseen="null")
    row = indexed.agg(*profile_aggregates(candidates, label)).first()
    corr = {c: row[f"{c}\u0001r"] for c in candidates}
    ranges = {c: (row[f"{c}\u0001min"], row[f"{c}\u0001max"]) for c in candidates}
    kept_set = [c for c in candidates if is_kept(corr[c], threshold)]
    if not kept_set:
        raise ValueError(f"no feature reaches |r| >= {threshold}; nothing to train on")
    return FeatureModel(
        label=label,
        keys=keys,
        dictionaries=dictionaries,
        candidates=candidates,
        correlations=corr,
        threshold=threshold,
        kept=vector_order(candidates, kept_set),
        ranges=ranges,
    )


def build_feature_table(df: DataFrame, threshold: float, label: str = "label", keys=("row_id",)):
    """(model table, fitted model) with every part fitted on all rows of ``df``."""
    model = fit_feature_model(df, threshold, label, keys)
    return model.transform(df), model
