"""The corpus pipeline: raw documents to a cleaned and evenly mixed training set.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm import decontamination, fertility, jaccard_join, line_dedup, mixture
from tarmac.llm.tables import stored
from tarmac.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short, too repetitive or unusual for sub-word vocabularies."""
    return fertility.keep_fluent(docs, os.environ["TOKENIZER_DIR"])


def repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines that repeat, exactly or nearly, an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def training_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get evened-out shares of the tokens."""
    return mixture.sample_mixture(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark copies", benchmark_copies),
    ("training mixture", training_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each on the stored result of the one before."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
