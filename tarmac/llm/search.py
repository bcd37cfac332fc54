"""Ranked lexical search of many short queries in one scan of the documents.

The words of all queries (here test items) form one Aho-Corasick automaton, each guarded by a
separator at both ends so that it matches whole words only. A first scan of the texts counts the
words of the collection and the documents that hold each query word. A second scan ranks: it
reads how often each query word occurs in a document straight from the automaton's matches, adds
up the scores of all items that have the word, and keeps the best documents of every item.
No index of the documents is built, and no text leaves its task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.words import LETTERS, slices

BEST = 10
ITEM_BYTES = 32_000_000  # text of the items searched for in one scan
SCORES_AT_ONCE = 4_000_000

#: A-Z become a-z, and every byte between words a space.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if LETTERS[b] else 32 for b in range(256))


def folded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD)


class Terms:
    """The distinct words of all items, and for each word the items that have it and how often."""

    def __init__(self, texts: list[bytes]) -> None:
        counts = [Counter(text.split()) for text in texts]
        self.words = sorted(set().union(*counts))
        number = {w: i for i, w in enumerate(self.words)}
        rows = sorted((number[w], item, times) for item, count in enumerate(counts) for w, times in count.items())
        term, self.item, self.times = np.array(rows, np.int64).reshape(-1, 3).T
        self.bounds = np.searchsorted(term, np.arange(len(self.words) + 1))
        self.items = len(texts)
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}  # built anew in each worker

    def occurrences(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the words found in a folded text, and how often each occurs."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for i, word in enumerate(self.words):
                self._automaton.add_word(f" {word.decode('utf-8', 'surrogatepass')} ", i)
            self._automaton.make_automaton()
        text = f" {data.decode('utf-8', 'surrogatepass')} "
        return np.unique(np.fromiter(map(itemgetter(1), self._automaton.iter(text)), np.int64), return_counts=True)


def _collection_counts(docs: DataFrame, terms) -> DataFrame:
    """``term`` and the documents with it, in parts; -1 stands for all words, -2 for documents with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(terms.value.words), np.int64)
        words = documents = 0
        for batch in batches:
            for part in slices(batch):
                for text in part.column("text").to_pylist():
                    data = folded(text)
                    n = len(data.split())
                    words, documents = words + n, documents + (n > 0)
                    held[terms.value.occurrences(data)[0]] += 1
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict(
            {"term": np.append(found, [-1, -2]), "n": np.append(held[found], [words, documents])}
        )

    return docs.select("text").mapInArrow(run, "term long, n long")


def term_scores(tf: np.ndarray, weight: np.ndarray, n_words: int, documents: int, all_words: int) -> np.ndarray:
    """What one occurrence of each word in an item adds to a document of ``n_words`` words."""
    m = 25 + 75 * n_words * documents // all_words
    return weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))


class _Best:
    """The best documents of every item so far."""

    def __init__(self, items: int, keep: int) -> None:
        self.keep, self.floor = keep, np.ones(items, np.int64)  # lowest score that can still enter
        self.rows = np.empty((3, 0), np.int64)  # item, score, doc_id

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        doc, item = np.nonzero(scores >= self.floor)
        rows = np.concatenate([self.rows, np.stack([item, scores[doc, item], ids[doc]])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], np.arange(len(self.floor) + 1))
        place = np.arange(rows.shape[1]) - first[rows[0]]
        last = rows[:, place == self.keep - 1]
        self.floor[last[0]] = last[1]
        self.rows = rows[:, place < self.keep]


def _rank(docs: DataFrame, terms, weight: np.ndarray, documents: int, all_words: int, keep: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = terms.value
        best = _Best(own.items, keep)
        at_once = max(1, SCORES_AT_ONCE // own.items)
        ids: list[int] = []
        scores = np.zeros((at_once, own.items), np.int64)
        for batch in batches:
            for part in slices(batch):
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    data = folded(text)
                    found, tf = own.occurrences(data)
                    if not len(found):
                        continue
                    adds = term_scores(tf, weight[found], len(data.split()), documents, all_words)
                    size = own.bounds[found + 1] - own.bounds[found]
                    at = np.arange(size.sum()) + np.repeat(own.bounds[found] - np.cumsum(size) + size, size)
                    # Sums stay far below 2**53, so they are exact in doubles.
                    scores[len(ids)] = np.bincount(own.item[at], np.repeat(adds, size) * own.times[at], own.items)
                    ids.append(doc_id)
                    if len(ids) == at_once:
                        best.add(scores, np.array(ids))
                        ids = []
        best.add(scores[: len(ids)], np.array(ids, np.int64))
        yield pa.RecordBatch.from_pydict(dict(zip(("item", "score", "doc_id"), best.rows)))

    known = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    return known.mapInArrow(run, "item long, score long, doc_id long")


def search_documents(docs: DataFrame, items: DataFrame, keep: int = BEST) -> DataFrame:
    """The ``keep`` documents that score highest for each item, best first.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns
    are not read. Words are runs of ASCII letters and digits and of characters beyond ASCII; only
    A-Z are lower-cased. A null or empty text has no words; a document without an id
    counts in the collection but is not returned. Repeated rows of an item count once,
    different texts under one ``item_id`` (also a null one) are one item. Only scores above 0
    are ranked; equal scores go by ascending ``doc_id``. Empty tables give no rows.

    Items are searched for in blocks of about ``ITEM_BYTES`` of text, with two scans of the
    documents for each block, so what is broadcast stays bounded.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.
    """
    spark = docs.sparkSession
    texts = items.select("item_id", "text").filter("text is not null").distinct()
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("n")).first().n
    blocks = size // ITEM_BYTES + 1
    ranked = spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = texts.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        by_item: dict = {}
        for row in rows:
            by_item.setdefault(row.item_id, []).append(folded(row.text))
        names = list(by_item)
        found = Terms([b" ".join(by_item[i]) for i in names])
        if not found.words:
            continue
        terms = spark.sparkContext.broadcast(found)
        counts = {r.term: r.n for r in _collection_counts(docs, terms).groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, all_words = counts.get(-2, 0), counts.get(-1, 0)
        if not all_words:
            continue
        ratios = ((2 * documents + 2) / (2 * counts.get(i, 0) + 1) for i in range(len(found.words)))
        weight = np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)
        best = _rank(docs, terms, weight, documents, all_words, keep)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)
        numbers = spark.createDataFrame([(i, n) for i, n in enumerate(names)], f"item long, {ranked.schema['item_id'].simpleString().replace(':', ' ')}")
        ranked = ranked.union(best.join(F.broadcast(numbers), "item").select("item_id", "rank", "doc_id", "score"))
    return ranked
