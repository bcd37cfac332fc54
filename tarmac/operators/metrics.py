"""Evaluation of scored rows: errors, accuracy and the area under the ROC curve."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rmse(label: str = "label", prediction: str = "prediction") -> Column:
    """sqrt(mean((label - prediction)^2)) as an aggregate."""
    return F.sqrt(F.avg(F.pow(F.col(label).cast("double") - F.col(prediction), 2)))


def r2(label: str = "label", prediction: str = "prediction") -> Column:
    """1 - residual sum of squares / total sum of squares, as an aggregate."""
    y = F.col(label).cast("double")
    rss = F.sum(F.pow(y - F.col(prediction), 2))
    tss = F.count(F.lit(1)) * F.var_pop(y)
    return F.lit(1.0) - F.try_divide(rss, tss)


def accuracy(label: str = "label", prediction: str = "prediction") -> Column:
    """Share of rows whose prediction equals the label."""
    return F.avg((F.col(label).cast("double") == F.col(prediction)).cast("double"))


def positive(label: str = "label") -> Column:
    """A row is positive when its label is above 0.5 (late by at least one minute)."""
    return F.col(label).cast("double") > 0.5


def score_counts(df: DataFrame, score: str = "prediction", label: str = "label", weight: str | None = None) -> DataFrame:
    """(score, pos, neg): positive and negative weight per distinct score (partial aggregation)."""
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    return df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.when(positive(label), w).otherwise(0.0)).alias("pos"),
        F.sum(F.when(~positive(label), w).otherwise(0.0)).alias("neg"),
    )


def _with_score_range(counts: DataFrame) -> DataFrame:
    """Add ``range``, the number of the range that a score falls into, lower scores in lower ranges.

    The borders are chosen once, as approximate quantiles of the distinct scores, and are then
    constants: wherever the result is used, a score is in the same range.
    """
    ranges = min(max(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), 8), 500)
    shares = [i / ranges for i in range(1, ranges)]
    borders = counts.agg(F.percentile_approx("score", shares, 20 * ranges)).first()[0] or []
    splits = [float("-inf"), *sorted({b for b in borders if abs(b) < float("inf")} or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol="score", outputCol="range", handleInvalid="keep").transform(counts)


def _auc_sums(counts: DataFrame, group: list[str]) -> DataFrame:
    """Per group: ``num``, the (positive, negative) pairs in the right order, and both class sizes.

    The running count of lower negatives is distributed: each range of scores keeps its own
    running sum and is offset by the negatives of all lower ranges (one small row per range).
    """
    ranged = _with_score_range(counts)
    key = [*group, "range"]
    before = Window.partitionBy(*key).orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("below", F.coalesce(F.sum("neg").over(before), F.lit(0.0)))
    totals = ranged.groupBy(*key).agg(F.sum("neg").alias("range_neg"))
    lower = Window.partitionBy(*group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("range_neg").over(lower), F.lit(0.0)).alias("offset")
    return local.join(totals.select(*key, offset), key).groupBy(*group).agg(
        F.sum(F.col("pos") * (F.col("offset") + F.col("below") + F.col("neg") / 2.0)).alias("num"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
    )


def auc_from_counts(counts: DataFrame) -> float:
    """Exact ROC area from (score, pos, neg) rows; tied scores count one half.

    AUC = sum over scores of pos * (negatives with a lower score + neg / 2), over P * N.
    """
    row = _auc_sums(counts, []).first()
    p, n = (row["positives"] or 0.0, row["negatives"] or 0.0) if row else (0.0, 0.0)
    if p == 0:
        return 0.0
    if n == 0:
        return 1.0
    return float(row["num"] / (p * n))


def auc_by_group(counts: DataFrame, group: str) -> DataFrame:
    """Exact ROC area per group from (group, score, pos, neg) rows; a NULL group is left out.

    Same method as :func:`auc_from_counts`, so a group holding most rows is spread over many
    tasks. Returns (group, positives, negatives, roc_auc), with 1.0 for a group without
    negatives and 0.0 for one without positives.
    """
    auc = (
        F.when(F.col("positives") == 0, F.lit(0.0))
        .when(F.col("negatives") == 0, F.lit(1.0))
        .otherwise(F.col("num") / (F.col("positives") * F.col("negatives")))
    )
    return _auc_sums(counts, [group]).select(group, "positives", "negatives", auc.alias("roc_auc"))


def score_bins(df: DataFrame, score: str, num_bins: int) -> DataFrame:
    """``df`` with ``score`` replaced by the index of its bin among at most ``num_bins``
    bins of consecutive scores, cut at approximate quantiles (one aggregation)."""
    probs = [i / num_bins for i in range(1, num_bins)]
    cuts = df.agg(F.percentile_approx(F.col(score).cast("double"), probs, 10 * num_bins)).first()[0] or []
    splits = [float("-inf")] + sorted(set(float(c) for c in cuts)) + [float("inf")]
    if len(splits) < 3:
        return df.withColumn(score, F.lit(0.0))
    return (
        Bucketizer(splits=splits, inputCol=score, outputCol="__bin", handleInvalid="keep")
        .transform(df.withColumn(score, F.col(score).cast("double")))
        .withColumn(score, F.col("__bin"))
        .drop("__bin")
    )


def roc_auc(
    df: DataFrame,
    score: str = "prediction",
    label: str = "label",
    weight: str | None = None,
    num_bins: int = 0,
) -> float:
    """Area under the ROC curve of ``score`` against ``label > 0.5``.

    ``num_bins=0`` uses every distinct score (ties count one half); a positive
    ``num_bins`` first groups consecutive scores into at most that many bins,
    whose rows then count as tied. With no negatives the area is 1.0, with no
    positives 0.0.
    """
    if num_bins:
        df = score_bins(df, score, num_bins)
    return auc_from_counts(score_counts(df, score, label, weight))
