"""The ROC area over millions of distinct scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.operators import metrics as M

ROWS = 3_000_000


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_area_is_exact_for_millions_of_scores(spark, adaptive):
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        # Scores are a permutation of 0..n-1, so ranks are known without sorting.
        step = 1_000_003
        i = F.col("id")
        late = (i % 7 == 0).cast("double")
        counts = spark.range(ROWS).select(
            ((i * step) % ROWS).cast("double").alias("score"), late.alias("pos"), (1 - late).alias("neg"), F.lit("a").alias("g")
        )
        ids = np.arange(ROWS, dtype=np.int64)
        score, positive = ids * step % ROWS, ids % 7 == 0
        p = int(positive.sum())
        want = (score[positive].sum() - p * (p - 1) / 2) / (p * (ROWS - p))
        assert M.auc_from_counts(counts) == pytest.approx(want, abs=1e-9)
        assert M.auc_by_group(counts, "g").first().roc_auc == pytest.approx(want, abs=1e-9)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
