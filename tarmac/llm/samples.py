"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, of: int) -> Column:
    """CRC-32 of a document id written as text, modulo ``of``: a split that never changes."""
    return F.crc32(doc_id.cast("string")) % of


def labelled_documents(docs: DataFrame, labels: DataFrame, label: str, most_per_class: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``most_per_class`` documents of each class.

    Documents are taken in the order of a hash of their id, so the sample is the same in every
    run. Of contradicting labels of one document the higher counts. The ids are broadcast: the
    sample bounds their number.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    classes = [known.filter(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_per_class) for c in (0, 1)]
    texts = docs.select("doc_id", "text").join(F.broadcast(classes[0].union(classes[1])), "doc_id")
    return texts.select("doc_id", "text", "label")
