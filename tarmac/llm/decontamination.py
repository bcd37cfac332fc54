"""Benchmark decontamination: n-gram seeds, then Smith-Waterman alignment.

Runs of ``SEED_WORDS`` words of the test items are looked up in every document. One rare run, or
two common ones at nearly the same distance in both texts, lead to an alignment of the item with the
words around them, which also finds edited and paraphrased copies. A run is common if it makes up
more than one in ``COMMON_ONE_IN`` of the corpus's runs, whatever the size of the corpus. Places where
too few of the words around occur in the item for any alignment to be a copy are left out before.
Words are compared in lower case and without punctuation.

The test items are the query set: they go to every task, in blocks of ``BLOCK_ITEMS`` with two
passes over the documents each. An item of fewer than ``LEAST_WORDS`` words cannot be told from chance
inside a text; it matches documents that consist of just these words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.alignment import CELLS, MATCH, MISMATCH, local_alignment, padded
from tarmac.llm.tables import stored
from tarmac.llm.words import LETTERS, Words, mix, slices, split_words

SEED_WORDS = 3
COMMON_ONE_IN = 100_000  # so there are fewer common runs than this
LEAST_WORDS = 4  # that a copy has in common with its item
BLOCK_ITEMS = 50_000
HITS_AT_ONCE = 2_000_000
MIN_SHARE = 0.5  # of the score of the whole item
MIN_WORDS = 25  # or a score worth so many copied words


def _word_places(item: np.ndarray, words: np.ndarray, size: int) -> np.ndarray:
    """Place of each word of an item in a table of ``size``, a power of two."""
    return (mix(words + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) & np.uint64(size - 1)).astype(np.int64)


def _whole_texts(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the texts of exactly ``n`` words, and which texts these are."""
    runs, at = words.ngrams(n)
    text = np.flatnonzero(words.counts() == n)
    return runs[np.searchsorted(at, words.bounds[text])], text


@dataclass
class TestItems:
    """Words and seeds of a block of test items."""

    ids: np.ndarray
    words: np.ndarray
    start: np.ndarray
    length: np.ndarray
    seeds: np.ndarray  # sorted
    item: np.ndarray  # of each seed
    place: np.ndarray  # of each seed in its item
    has_word: np.ndarray  # true at the places of each item's words, and by chance at a few others
    common: np.ndarray  # whether each seed is common in the corpus
    short: list[tuple[np.ndarray, np.ndarray]]  # sorted hashes of the items of 1, 2, ... words, and the items

    @classmethod
    def read(cls, ids: np.ndarray, texts: pa.Array) -> TestItems:
        words = split_words(texts, lower=True, between=~LETTERS)
        seeds, at = words.ngrams(SEED_WORDS)
        item = words.text_of_word()[at]
        long = words.counts()[item] >= LEAST_WORDS
        seeds, at, item = seeds[long], at[long], item[long]
        short = []
        for n in range(1, LEAST_WORDS):
            hashes, which = _whole_texts(words, n)
            by_hash = np.argsort(hashes, kind="stable")
            short.append((hashes[by_hash], which[by_hash]))
        order = np.argsort(seeds, kind="stable")
        place = at - words.bounds[item]
        has_word = np.zeros(2 ** (8 * len(words.hashes) + 1).bit_length(), bool)
        has_word[_word_places(words.text_of_word(), words.hashes, len(has_word))] = True
        common = np.zeros(len(seeds), bool)
        return cls(ids, words.hashes, words.bounds[:-1], words.counts(), seeds[order], item[order], place[order], has_word, common, short)

    def seed_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, int]:
        """Seeds that occur in the texts, how often each does, and the number of all runs."""
        runs, _ = split_words(texts, lower=True, between=~LETTERS).ngrams(SEED_WORDS)
        return *np.unique(runs[self._seeds_at(runs)[0]], return_counts=True), len(runs)

    def _seeds_at(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which runs are seeds, and the first row of each one's seed."""
        if not len(self.seeds):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        low = np.searchsorted(self.seeds, runs)
        found = np.flatnonzero(self.seeds[np.minimum(low, len(self.seeds) - 1)] == runs)
        return found, low[found]

    def short_matches(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Texts that consist of a short item, and the items."""
        pairs = [np.empty((2, 0), np.int64)]
        for n, (hashes, items) in enumerate(self.short, 1):
            if len(hashes):
                mine, text = _whole_texts(words, n)
                low, high = (np.searchsorted(hashes, mine, side) for side in ("left", "right"))
                nth = np.arange((high - low).sum()) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
                pairs.append(np.stack([np.repeat(text, high - low), items[np.repeat(low, high - low) + nth]]))
        return tuple(np.concatenate(pairs, axis=1))

    def most_score(self, item: np.ndarray, words: np.ndarray, low: np.ndarray, length: np.ndarray) -> np.ndarray:
        """A score that no alignment of each item with ``words[low:low + length]`` exceeds.

        Each aligned word that the item has gains ``MATCH`` at most, and each other one costs
        ``MISMATCH`` at least, so it is the highest sum of such values over consecutive words.
        """
        most = np.zeros(len(item), np.int64)
        by_size = np.argsort(length, kind="stable")
        a = 0
        while a < len(by_size):
            rows = by_size[a : a + max(1, CELLS // int(length[by_size[min(a + 4096, len(by_size) - 1)]] + 1))][:4096]
            around = padded(words, low[rows], length[rows], 0)
            known = self.has_word[_word_places(item[rows, None], around, len(self.has_word))]
            known &= np.arange(around.shape[1]) < length[rows, None]
            total = np.cumsum(np.where(known, MATCH, MISMATCH), axis=1)
            before = np.minimum.accumulate(np.pad(total, ((0, 0), (1, 0)))[:, :-1], axis=1)
            most[rows] = (total - before).max(axis=1)
            a += len(rows)
        return most

    def matches(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The best copy of each item in each text, if it is one."""
        words = split_words(texts, lower=True, between=~LETTERS)
        runs, at = words.ngrams(SEED_WORDS)
        found, low = self._seeds_at(runs)
        at = at[found]
        many = np.searchsorted(self.seeds, runs[found], "right") - low
        if many.sum() > HITS_AT_ONCE and len(texts) > 1:  # a phrase of very many items
            half = len(texts) // 2
            first, second = self.matches(texts[:half]), self.matches(texts[half:])
            second["text"] += half
            return {k: np.concatenate([first[k], second[k]]) for k in first}
        nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        at, seed = np.repeat(at, many), np.repeat(low, many) + nth
        text, item = words.text_of_word()[at], self.item[seed]
        begin = at - self.place[seed]  # where the item would begin
        order = np.lexsort([begin, item, text])
        text, item, begin, rare = text[order], item[order], begin[order], ~self.common[seed[order]]
        slack = 8 + self.length[item] // 4
        new = np.ones(len(text), bool)
        new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(begin) > slack[1:])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1 if len(first) else first
        n_rare = np.append(0, np.cumsum(rare))
        enough = (last > first) | (n_rare[last + 1] > n_rare[first])
        first, last = first[enough], last[enough]
        text, item, slack = text[first], item[first], slack[first]
        low = np.maximum(begin[first] - slack, words.bounds[text])
        high = np.minimum(begin[last] + self.length[item] + slack, words.bounds[text + 1])
        least = np.minimum(MIN_SHARE * MATCH * self.length[item], MATCH * MIN_WORDS)
        able = np.flatnonzero(self.most_score(item, words.hashes, low, high - low) >= least)
        text, item, low, high = text[able], item[able], low[able], high[able]
        score, start, end = (np.zeros(len(able), np.int64) for _ in range(3))
        by_size = np.argsort(high - low, kind="stable")
        a = 0
        while a < len(by_size):
            rows = by_size[a : a + max(1, CELLS // int((high - low)[by_size[min(a + 512, len(by_size) - 1)]] + 1))][:512]
            found = local_alignment(
                padded(self.words, self.start[item[rows]], self.length[item[rows]], 0),
                padded(words.hashes, low[rows], (high - low)[rows], 1),
            )
            score[rows], start[rows], end[rows] = found[0], found[1], found[2]
            a += len(rows)
        share = score / (MATCH * self.length[item]) if len(item) else score.astype(float)
        real = np.flatnonzero(((share >= MIN_SHARE) | (score >= MATCH * MIN_WORDS)) & (score >= MATCH * LEAST_WORDS))
        real = real[np.lexsort([-score[real], item[real], text[real]])]
        pair = text[real] * len(self.ids) + item[real]
        real = real[np.unique(pair, return_index=True)[1]]
        first_word = (low - words.bounds[text])[real]
        short_text, short_item = self.short_matches(words)
        return {
            "text": np.concatenate([text[real], short_text]),
            "item_id": self.ids[np.concatenate([item[real], short_item])],
            "score": np.concatenate([share[real], np.ones(len(short_text))]),
            "first_word": np.concatenate([first_word + start[real], np.zeros(len(short_text), np.int64)]),
            "last_word": np.concatenate([first_word + end[real], self.length[short_item]]) - 1,
        }


def mark_common_seeds(docs: DataFrame, block: TestItems) -> TestItems:
    """Count the block's seeds in all of ``docs`` and note which are common."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                seeds, counts, n_runs = shared.value.seed_counts(part.column("text"))
                seed = pa.concat_arrays([pa.array(seeds.view(np.int64)), pa.nulls(1, pa.int64())])  # null: all runs
                yield pa.RecordBatch.from_pydict({"seed": seed, "n": np.append(counts, n_runs)})

    counts = stored(docs.select("text").mapInArrow(run, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n")), "seed-counts")
    total = counts.filter("seed is null").agg(F.sum("n")).first()[0] or 0
    common = counts.filter(F.col("seed").isNotNull() & (F.col("n") * COMMON_ONE_IN > total)).select("seed").toArrow()
    return replace(block, common=np.isin(block.seeds, common.column("seed").to_numpy().astype(np.int64).view(np.uint64)))


def read_test_items(docs: DataFrame, benchmark: DataFrame) -> Iterator[TestItems]:
    """The test items in blocks, without blocks that have no word."""
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").dropDuplicates()
    n_blocks = -(-items.count() // BLOCK_ITEMS)
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).orderBy("item_id", "text").toArrow()
        read = TestItems.read(rows.column("item_id").to_numpy(), rows.column("text").combine_chunks())
        if len(read.words):
            yield mark_common_seeds(docs, read)


def find_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and the first and last copied word for each copy of a test
    item (``item_id``, ``text``) in a row of ``docs``; ``score`` is 1 for a whole exact copy."""
    schema = "doc_id long, item_id long, score double, first_word long, last_word long"
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in read_test_items(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    matches = shared.value.matches(part.column("text"))
                    doc_id = part.column("doc_id").take(pa.array(matches.pop("text")))
                    yield pa.RecordBatch.from_pydict({"doc_id": doc_id} | matches)

        found = found.unionByName(rows.mapInArrow(run, schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` without a copy of a test item, with all their columns as they were."""
    clean = docs
    for block in read_test_items(docs, benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    keep = np.ones(part.num_rows, bool)
                    keep[shared.value.matches(part.column("text"))["text"]] = False
                    yield part.filter(pa.array(keep))

        clean = clean.mapInArrow(run, docs.schema)
    return clean
