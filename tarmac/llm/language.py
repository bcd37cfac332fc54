"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every run of one to three characters, taken over lower-cased letters with all else read as
one space, falls into one of ``BUCKETS`` buckets. Training counts the buckets of all learned
texts per language in the tasks and adds the counts up. The matrix of log probabilities goes to
the tasks in blocks of ``BLOCK_LANGUAGES`` languages, which score whole texts in batches; with
more than one block, the best language and the sum of all come from the blocks' results.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import per_text_sum, slices

BUCKETS = 2**16
ORDERS = 3
BLOCK_LANGUAGES = 64
UNKNOWN = "und"
SMOOTHING = 0.1

_LETTER = np.array([chr(c).isalpha() for c in range(0x10000)])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def ngram_buckets(texts: list[str | None]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n-gram length, the bucket of the n-gram that begins at each character kept of the
    texts (``BUCKETS`` where it would reach into the next text); and the bounds of the texts."""
    lowered = [f" {t.lower()} " if t else "" for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *map(len, lowered)])
    letter = _LETTER[np.minimum(codes, 0xFFFF)] | (codes > 0xFFFF)
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one space after each run of letters
    keep[bounds[:-1][np.diff(bounds) > 0]] = True  # and one before the text
    codes = np.where(letter, codes, 32)[keep].astype(np.uint64)
    bounds = np.concatenate([[0], np.cumsum(keep)])[bounds]
    run, out = np.zeros(len(codes), np.uint64), []
    for order in range(1, ORDERS + 1):
        run[: len(codes) - order + 1] = run[: len(codes) - order + 1] * _FACTOR + codes[order - 1 :]
        buckets = ((run * _FACTOR) >> np.uint64(48)).astype(np.int64)
        for short in range(1, order):
            buckets[bounds[1:][bounds[1:] >= short] - short] = BUCKETS
        out.append(buckets)
    return out, bounds


@dataclass
class LanguageBlock:
    languages: list[str]
    log_probability: np.ndarray  # language x bucket, and a last column of zeros for no n-gram
    log_prior: np.ndarray

    def best(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The likeliest language of each text here, its log likelihood, and the sum of all relative to it.

        A text without a letter is ``UNKNOWN``, with an infinite sum.
        """
        total = np.tile(self.log_prior, (len(texts), 1))
        orders, bounds = ngram_buckets(texts)
        for i, weights in enumerate(self.log_probability):
            total[:, i] += per_text_sum(sum(weights[buckets] for buckets in orders), bounds, np.float64)
        top = total.max(axis=1)
        odds = np.exp(total - top[:, None]).sum(axis=1)
        lettered = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool)
        names = [self.languages[i] if ok else UNKNOWN for i, ok in zip(total.argmax(axis=1), lettered)]
        return names, np.where(lettered, top, 0.0), np.where(lettered, odds, np.inf)


@dataclass
class LanguageModel:
    languages: list[str]
    blocks: list[Broadcast]  # of LanguageBlock

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        names, top, odds = zip(*[block.value.best(texts) for block in self.blocks])
        best = np.argmax(top, axis=0)
        total = (np.array(odds) * np.exp(np.array(top) - np.max(top, axis=0))).sum(axis=0)
        return [names[b][i] for i, b in enumerate(best)], 1.0 / total


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
    for batch in batches:
        for part in slices(batch):
            languages = np.array(part.column("lang").to_pylist())
            for language in set(languages.tolist()):
                texts = part.filter(pa.array(languages == language)).column("text").to_pylist()
                for buckets in ngram_buckets(texts)[0]:
                    counts[language] += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
                if len(counts) > BLOCK_LANGUAGES:
                    yield from _counted(counts)
                    counts.clear()
    yield from _counted(counts)


def _counted(counts: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for language, found in counts.items():
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(at), pa.string()), "bucket": at, "n": found[at]})


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn every language of the rows of ``docs`` (``text``, ``lang``) that have both."""
    share = docs.sparkSession.sparkContext.broadcast
    known = docs.select("text", "lang").filter("text is not null and lang is not null")
    found = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()
    if not found:
        return LanguageModel([UNKNOWN], [share(LanguageBlock([UNKNOWN], np.zeros((1, BUCKETS + 1), np.float32), np.zeros(1)))])
    languages = [r["lang"] for r in found]
    prior = np.array([r["count"] for r in found], float)
    prior = np.log(prior / prior.sum())
    counted = known.mapInArrow(_count, "lang string, bucket long, n long")
    sums = stored(counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")), "language-counts")
    blocks = []
    for a in range(0, len(languages), BLOCK_LANGUAGES):
        some = languages[a : a + BLOCK_LANGUAGES]
        rows = sums.filter(F.col("lang").isin(some)).toArrow()
        smooth = np.full((len(some), BUCKETS), SMOOTHING)
        smooth[pc.index_in(rows["lang"], pa.array(some)).to_numpy(), rows["bucket"].to_numpy()] += rows["n"].to_numpy()
        learned = np.zeros((len(some), BUCKETS + 1), np.float32)
        learned[:, :BUCKETS] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
        blocks.append(share(LanguageBlock(some, learned, prior[a : a + BLOCK_LANGUAGES])))
    return LanguageModel(languages, blocks)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    A text that is null or has no letter is ``und`` with score 0.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    parts = []
    for number, shared in enumerate(model.blocks):

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    names, top, odds = shared.value.best(part.column("text").to_pylist())
                    keys = {c: part.column(c) for c in ("doc_id", "text_key")}
                    yield pa.RecordBatch.from_pydict(keys | {"top": top, "lang_pred": pa.array(names, pa.string()), "odds": odds})

        found = rows.mapInArrow(run, "doc_id long, text_key long, top double, lang_pred string, odds double")
        parts.append(found.withColumn("block", F.lit(number)))
    if len(parts) == 1:
        return parts[0].select("doc_id", "lang_pred", (1 / F.col("odds")).alias("score"))
    # Equal rows have equal results: they are merged once and repeated after it.
    each = reduce(DataFrame.unionByName, parts).groupBy("doc_id", "text_key", "block")
    each = each.agg(F.first(F.struct("top", "lang_pred", "odds")).alias("found"), F.count("*").alias("n"))
    merged = each.groupBy("doc_id", "text_key").agg(F.max("found").alias("best"), F.collect_list("found").alias("all"), F.first("n").alias("n"))
    odds = F.aggregate("all", F.lit(0.0), lambda total, x: total + x.odds * F.exp(x.top - F.col("best.top")))
    merged = merged.select("doc_id", F.col("best.lang_pred").alias("lang_pred"), (1 / odds).alias("score"), "n")
    return merged.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n").cast("int")))).drop("copy", "n")
