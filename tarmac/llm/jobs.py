"""Named corpus jobs of ``(spark, data_dir)`` over the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (
    collocations,
    decontamination,
    fertility,
    jaccard_join,
    language,
    line_dedup,
    mixture,
    packing,
    passages,
    personal_data,
    ranking,
    search,
    toxicity,
)
from tarmac.llm.samples import remainder
from tarmac.sources.tables import read_table


def tokenizer_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts, tokeniser measures and the keep verdict of every document.

    The folder of the vocabulary files is taken from the environment variable TOKENIZER_DIR.
    """
    return fertility.fertility_report(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four fifths of the ids."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = remainder(F.col("doc_id"), 5) == 0
    scored = ranking.score_quality(docs, ranking.train_quality_model(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the known languages of two thirds of the ids."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = language.identify_language(docs, language.train_language_model(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, digest and positions."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels of three quarters of the ids."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = remainder(F.col("doc_id"), 4) == 2
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of benchmark items in the documents, exact or edited."""
    docs, benchmark = (read_table(spark, data_dir, t) for t in ("documents", "benchmark"))
    return decontamination.find_test_items(docs, benchmark)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and topics get evened-out shares of the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    return mixture.sample_mixture(docs).select("doc_id", "source", "lang", "mixture.*")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.8 or more of their word shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def repeated_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, how many lines have a word and which of them repeat an earlier line of the corpus."""
    docs = read_table(spark, data_dir, "documents").withColumn("row_key", F.xxhash64("doc_id", "text"))
    found = line_dedup.repeated_lines(docs)
    lines = docs.select("doc_id", "row_key").join(found, "row_key", "left")
    none = F.array().cast("array<int>")
    return lines.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.coalesce("repeated", none).alias("repeated"))


def shared_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact and edited passages that documents have in common."""
    return passages.shared_passages(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents packed into training sequences, with a checksum of each piece's tokens.

    The folder of the vocabulary files is taken from the environment variable TOKENIZER_DIR.
    """
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return search.search_documents(*(read_table(spark, data_dir, t) for t in ("documents", "benchmark")))


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 best phrases of two to four words of every language."""
    return collocations.mine_phrases(read_table(spark, data_dir, "documents"))
