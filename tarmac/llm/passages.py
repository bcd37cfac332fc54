"""Passages that documents share, also edited ones, by collinear chaining.

Of every ``WINDOW`` consecutive runs of ``SEED_WORDS`` words, the one with the least hash is a
seed, so equal stretches have equal seeds. Sorted by seed, each document is matched with the
first one that has the seed and with the one before it, and the words after both are aligned. The
matches of two documents are then chained: a chain follows the order of both texts, gains by each
match and pays for the words it leaves out, and a Fenwick tree finds the best predecessor of every
match. Long enough chains with enough aligned words are passages.

Documents that only quote a few words of a passage may come before its other owners at every short
seed. So the ``MIN_WORDS`` words from each seed on are a long seed as well, which only documents with
all these words share; one match there is a passage. Every run of ``MIN_WORDS + WINDOW`` words that a
document shares with others is found in this way, whoever else quotes parts of it.

Two edited copies can hide behind other owners as well. So of each seed, every two different stretches
of ``STRETCH`` words that begin with it are aligned too, each for the first document that has it, and
those alike for ``MIN_WORDS`` words or more are matches. Documents with equal stretches are linked by the
long seed. So copies are not expanded into all pairs, but every two different texts are compared, and
where one match follows from others, both documents have the same ``group_id``. Very many different
stretches of one seed are compared in blocks, which are spread over tasks.

Of a stretch that repeats itself, such as one word over and over, only the first seed counts, and it
makes no passage. A passage that stands in several places of a document is found at each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.alignment import MATCH, MISMATCH, local_alignment
from tarmac.llm.components import connected_components
from tarmac.llm.tables import broadcast_if_small, stored
from tarmac.llm.words import mix, slices, split_words

SEED_WORDS, WINDOW = 6, 12
AHEAD = 16  # words after a seed that are aligned, one byte of each word's hash
GAP_COST = 0.1  # for each word left out on either side
MIN_WORDS = 36  # from the first seed on, which finds every shared run of 50 words
MIN_ALIKE = 0.6
STRETCH = 48  # words from a seed on that are compared with all others of the seed
LEAST = 2 * -int(-MIN_ALIKE * MIN_WORDS // 1)  # score of an alignment that is alike enough
ALIGNED_AT_ONCE = 20_000
BLOCK = 8_192  # different stretches of one seed that a task compares at once

_CODES = ("near", "far", "third", "fourth", "fifth", "sixth")  # eight words each
_MATCHES = "doc_id long, other_id long, word int, other_word int, alike int, reach int"
_BLOCKS = "mine binary, theirs binary"  # stretches to compare later, beside empty matches
_NAMES = [c.split()[0] for c in f"{_MATCHES}, {_BLOCKS}".split(", ")]
_PASSAGES = "doc_id long, other_id long, first_word int, last_word int, other_first int, other_last int, alike double"


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), lower=True)
            runs, at = words.ngrams(SEED_WORDS)
            if len(runs) < WINDOW:
                continue
            text = words.text_of_word()
            low = np.lib.stride_tricks.sliding_window_view(runs, WINDOW).argmin(axis=1) + np.arange(len(runs) - WINDOW + 1)
            chosen = np.unique(low[text[at[: len(low)]] == text[at[WINDOW - 1 :]]])
            again = (runs[chosen[1:]] == runs[chosen[:-1]]) & (text[at[chosen[1:]]] == text[at[chosen[:-1]]])
            chosen = np.delete(chosen, np.flatnonzero(again) + 1)
            begin = at[chosen]
            codes = np.concatenate([np.maximum(words.hashes >> np.uint64(56), 1).astype(np.uint8), np.zeros(STRETCH, np.uint8)])
            after = codes[begin[:, None] + np.arange(STRETCH)]
            after[begin[:, None] + np.arange(STRETCH) >= words.bounds[text[begin] + 1][:, None]] = 0
            parts = np.ascontiguousarray(after).view(np.int64)
            long_runs, long_at = words.ngrams(MIN_WORDS)
            place = np.searchsorted(long_at, begin)
            whole = np.flatnonzero(np.append(long_at, -1)[place] == begin)
            none = np.zeros(len(whole), np.int64)
            begin = np.concatenate([begin, begin[whole]])
            yield pa.RecordBatch.from_pydict(
                {
                    "seed": np.concatenate([runs[chosen], long_runs[place[whole]]]).view(np.int64),
                    "doc_id": part.column("doc_id").take(pa.array(text[begin])),
                    "word": (begin - words.bounds[text[begin]]).astype(np.int32),
                    **{name: np.concatenate([column, none]) for name, column in zip(_CODES, parts.T)},
                }
            )


def _codes(rows: np.ndarray) -> np.ndarray:
    """The words from each row's seed on, one byte each; 0 after the end of the text."""
    return np.ascontiguousarray(rows[:, 3:]).view(np.uint8)


def _different(rows: np.ndarray) -> np.ndarray:
    """The first row of each different stretch of each seed, in the order given."""
    key = rows[:, 0].astype(np.uint64)
    for column in rows[:, 3:].T:
        key = mix(key + column.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    return rows[np.sort(order[np.append(True, key[order[1:]] != key[order[:-1]])[: len(order)]])]


def _word_sets(codes: np.ndarray, used: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of each row's ``codes`` that are ``used``, as bits, and how many of them are repeats."""
    has = np.zeros((len(codes), size), bool)
    row, column = np.nonzero(used)
    has[row, codes[row, column]] = True
    return np.packbits(has, axis=1).view(np.uint64), used.sum(axis=1) - has.sum(axis=1)


def _in_common(sets: tuple[np.ndarray, np.ndarray], mine: np.ndarray, theirs: np.ndarray) -> np.ndarray:
    """At least as many equal codes as any alignment of the pairs can have."""
    bits, repeats = sets
    both = np.bitwise_count(bits[mine] & bits[theirs]).sum(axis=1, dtype=np.int64)
    return both + np.minimum(repeats[mine], repeats[theirs])


def _alike(rows: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Matches among ``pairs`` of rows whose stretches are alike for ``MIN_WORDS`` words or more, the higher document first.

    Of stretches that are all linked with each other, only as many links come out as hold them together. Most
    unlike pairs need no alignment. An alignment of n equal words that scores ``LEAST`` or more has at most
    2n - ``LEAST`` words changed or left out, so at least ``LEAST`` - n - 1 of the equal words follow each other.
    """
    codes = _codes(rows)
    words = _word_sets(codes, codes != 0, 256)
    next_to = (codes[:, :-1].astype(np.int64) * 37 + codes[:, 1:]) % 1024
    neighbours = _word_sets(next_to, codes[:, 1:] != 0, 1024)
    root = np.arange(len(rows))

    def aligned(mine: np.ndarray, theirs: np.ndarray) -> pa.RecordBatch:
        swap = rows[mine, 1] < rows[theirs, 1]
        mine, theirs = np.where(swap, theirs, mine), np.where(swap, mine, theirs)
        a, b = codes[theirs].astype(np.int16), codes[mine].astype(np.int16)
        a[a == 0] = -1  # ends of texts are not alike
        worth = np.cumsum(np.where(a == b, MATCH, MISMATCH), axis=1)  # with no word put in or left out
        score, reach = worth.max(axis=1), worth.argmax(axis=1) + 1
        rest = np.flatnonzero((reach < MIN_WORDS) | (score // MATCH < MIN_ALIKE * reach))
        if len(rest):
            score[rest], _, reach[rest] = local_alignment(a[rest], b[rest])
        kept = []
        for k in np.flatnonzero((reach >= MIN_WORDS) & (score // MATCH >= MIN_ALIKE * reach)).tolist():
            x, y = mine[k], theirs[k]
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                kept.append(k)
        while (root[root] != root).any():
            root[:] = root[root]
        i, j = mine[kept], theirs[kept]
        return _match_batch(rows[i, 1], rows[j, 1], rows[i, 2], rows[j, 2], score[kept] // MATCH, reach[kept])

    held, n = [], 0
    for step, (mine, theirs) in enumerate(pairs):
        near = np.flatnonzero(root[mine] != root[theirs])
        common = _in_common(words, mine[near], theirs[near])
        near, common = near[2 * common >= LEAST], common[2 * common >= LEAST]
        follow = _in_common(neighbours, mine[near], theirs[near])
        near = near[follow >= LEAST - 1 - np.minimum(common, (LEAST + 2 * STRETCH) // 4)]
        near = near[rows[mine[near], 1] != rows[theirs[near], 1]]
        held.append((mine[near], theirs[near]))
        n += len(near)
        if n >= ALIGNED_AT_ONCE or n and step & (step + 1) == 0:  # often at first, as links found spare others
            yield aligned(*map(np.concatenate, zip(*held)))
            held, n = [], 0
    if n:
        yield aligned(*map(np.concatenate, zip(*held)))


def _same_seed(seeds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places in the sorted ``seeds`` with equal values."""
    at, end = np.arange(len(seeds)), np.searchsorted(seeds, seeds, side="right")
    for step in range(1, len(seeds)):
        at = at[at + step < end[at]]
        if not len(at):
            break
        yield at, at + step


def _match_batch(*columns: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.array(c).cast(t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.int32()] * 4))]
    return pa.RecordBatch.from_arrays(arrays + [pa.nulls(len(arrays[0]), pa.binary())] * 2, _NAMES)


def _block_batch(mine: np.ndarray, theirs: np.ndarray) -> pa.RecordBatch:
    arrays = [pa.nulls(1, t) for t in (pa.int64(), pa.int64(), *[pa.int32()] * 4)]
    return pa.RecordBatch.from_arrays(arrays + [pa.array([x.tobytes()], pa.binary()) for x in (mine, theirs)], _NAMES)


class _Comparison:
    """Compares all different stretches of each seed, from rows that come in order of seeds.

    A seed with more of them than a block holds gives pairs of blocks, which other tasks compare.
    """

    def __init__(self) -> None:
        self.last: np.ndarray | None = None  # different stretches of the last seed that are in no full block
        self.blocks: list[np.ndarray] = []  # its full blocks

    def add(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        seed = rows[-1, 0]
        rows = rows[(_codes(rows) != 0).sum(axis=1) >= MIN_WORDS]
        rows = rows if self.last is None else np.concatenate([self.last, rows])
        done = np.searchsorted(rows[:, 0], seed)
        if done or (self.blocks and self.blocks[0][0, 0] != seed):
            yield from self._finish(rows[:done])
        self.last = _different(rows[done:])
        while len(self.last) >= BLOCK:
            block, self.last = self.last[:BLOCK], self.last[BLOCK:]
            self.blocks.append(block)
            for other in self.blocks:
                yield _block_batch(other, block)

    def _finish(self, rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        if self.blocks:
            rest = _different(rows[rows[:, 0] == self.blocks[0][0, 0]])
            for other in self.blocks if len(rest) else []:
                yield _block_batch(other, rest)
            self.blocks = []
        several = np.append(rows[1:, 0] == rows[:-1, 0], False)[: len(rows)]
        rows = _different(rows[several | np.append(False, several[:-1])[: len(rows)]])
        yield from _alike(rows, _same_seed(rows[:, 0]))

    def end(self) -> Iterator[pa.RecordBatch]:
        if self.last is not None:
            yield from self._finish(self.last)


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for blocks in zip(batch.column("mine").to_pylist(), batch.column("theirs").to_pylist()):
            mine, theirs = (np.frombuffer(b, np.int64).reshape(-1, 3 + len(_CODES)) for b in blocks)
            if blocks[0] == blocks[1]:
                found = _alike(mine, _same_seed(mine[:, 0]))
            else:
                every = np.arange(len(mine), len(mine) + len(theirs))
                found = _alike(np.concatenate([mine, theirs]), ((np.full(len(every), i), every) for i in range(len(mine))))
            for matches in found:
                yield matches.select(_NAMES[:6])


def _matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match the rows of each seed, in order of documents, with the seed's first row and the last row of the document before.

    All its different stretches are compared with each other as well.
    """
    known = None  # of the last seed: its first row, the last one of the document before, the last one
    comparison = _Comparison()
    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)
        if not len(rows):
            continue
        yield from comparison.add(rows)
        known = rows[:0] if known is None else known
        rows = np.concatenate([known, rows])
        at = np.arange(len(rows))
        new = np.append(True, rows[1:, 0] != rows[:-1, 0])
        pivot = np.maximum.accumulate(np.where(new, at, 0))
        new_doc = new | np.append(True, rows[1:, 1] != rows[:-1, 1])
        before = np.maximum.accumulate(np.where(new_doc, at, 0)) - 1  # less than pivot for the seed's first document
        later = np.flatnonzero((before >= pivot) & (at >= len(known)))
        third = later[before[later] > pivot[later]]
        pairs, partners = np.concatenate([later, third]), np.concatenate([pivot[later], before[third]])
        known = rows[np.unique([pivot[-1], max(pivot[-1], before[-1]), len(rows) - 1])]
        for a in range(0, len(pairs), ALIGNED_AT_ONCE):
            mine, theirs = pairs[a : a + ALIGNED_AT_ONCE], partners[a : a + ALIGNED_AT_ONCE]
            codes = [_codes(rows[x, :5]).astype(np.int16) for x in (mine, theirs)]
            codes[1][codes[1] == 0] = -1  # ends of texts are not alike
            whole = rows[mine, 3] == 0  # long seeds
            equal = whole | (codes[0] == codes[1]).all(axis=1)
            alike = np.where(whole, MIN_WORDS, AHEAD)
            reach = alike.copy()
            if not equal.all():
                score, _, end = local_alignment(codes[1][~equal], codes[0][~equal])
                alike[~equal], reach[~equal] = score // MATCH, end
            yield _match_batch(rows[mine, 1], rows[theirs, 1], rows[mine, 2], rows[theirs, 2], alike, reach)
    yield from comparison.end()


def chain(word: list[int], other: list[int]) -> list[list[int]]:
    """Chains of matches ``(word, other)``, sorted by both, as lists of indexes; the best first.

    The best predecessor of a match lies before it in both texts. As the cost of a gap is the
    difference of two positions' sums, it is the highest total score plus own position, which
    a Fenwick tree over the other text's positions keeps for every prefix.
    """
    rank = {p: i + 1 for i, p in enumerate(sorted(set(other)))}
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(rank) + 1)
    score, before = [0.0] * len(word), [-1] * len(word)
    waiting: list[int] = []  # matches at the same word cannot follow each other
    for i, (p, q) in enumerate(zip(word, other)):
        if waiting and word[waiting[0]] != p:
            for j in waiting:
                at, value = rank[other[j]], (score[j] + GAP_COST * (word[j] + other[j]), j)
                while at < len(tree):
                    tree[at] = max(tree[at], value)
                    at += at & -at
            waiting = []
        best, at = (-1e18, -1), rank[q] - 1
        while at:
            best = max(best, tree[at])
            at -= at & -at
        gain = best[0] - GAP_COST * (p + q)
        score[i], before[i] = (SEED_WORDS + gain, best[1]) if gain > 0 else (float(SEED_WORDS), -1)
        waiting.append(i)
    used = [False] * len(word)
    chains = []
    for i in sorted(range(len(word)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and not used[i]:
            used[i] = True
            found.append(i)
            i = before[i]
        if found:
            chains.append(found[::-1])
    return chains


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the matches of each pair of documents; rows come sorted by pair and position."""
    names = [c.split()[0] for c in _PASSAGES.split(", ")]

    def chained(rows: np.ndarray) -> pa.RecordBatch:
        out: list[list] = [[] for _ in names]
        edge = np.flatnonzero(np.concatenate([[True], (rows[1:, :2] != rows[:-1, :2]).any(axis=1), [True]])) if len(rows) else []
        for a, b in zip(edge, edge[1:]):
            if (rows[a:b, 2] + rows[a:b, 5]).max() - rows[a, 2] < MIN_WORDS:
                continue
            longest = np.append((np.diff(rows[a:b, 2:4], axis=0) != 0).any(axis=1), True)  # of the seeds at the same places
            word, other, alike, reach = rows[a:b, 2:][longest].T.tolist()
            loose = chain(word, other)
            while loose:
                found = loose.pop()
                ends = [word[i] + reach[i] for i in found]
                end = max(ends)
                found = found[: ends.index(end) + 1]
                first, last = found[0], found[-1]
                same = alike[last] + sum(min(alike[i], word[j] - word[i]) for i, j in zip(found, found[1:]))
                if end - word[first] >= MIN_WORDS and same >= MIN_ALIKE * (end - word[first]):
                    values = (*rows[a, :2].tolist(), word[first], end - 1, other[first], other[last] + reach[last] - 1)
                    for column, value in zip(out, (*values, same / (end - word[first]))):
                        column.append(value)
                elif end - word[first] >= MIN_WORDS and len(found) > 1:  # too many words left out: part it at the widest gap
                    widest = max(range(1, len(found)), key=lambda k: word[found[k]] - ends[k - 1])
                    loose += [found[:widest], found[widest:]]
        types = (pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names)

    held = np.empty((0, 6), np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)])
        same = (rows[:, :2] == rows[-1:, :2]).all(axis=1)
        cut = len(rows) - int(same.sum())
        yield chained(rows[:cut])
        held = rows[cut:]
    yield chained(held)


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of ``MIN_WORDS`` words or more that a document shares with one of a lower id.

    One row each: both ids, the first and last word in both texts, ``alike``, the share of words that
    are the same, and ``group_id``, the least document that shared passages lead to. ``docs`` has
    ``doc_id`` and ``text``; rows without an id are left out, and rows of the same id are read as one
    document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    seeds = docs.mapInArrow(_seeds, "seed long, doc_id long, word int, " + ", ".join(f"{c} long" for c in _CODES))
    ordered = seeds.repartition("seed").sortWithinPartitions("seed", "doc_id", "word")
    found = stored(ordered.mapInArrow(_matches, f"{_MATCHES}, {_BLOCKS}"), "passage-matches")
    blocks = found.filter("mine is not null").select("mine", "theirs").repartition(F.xxhash64("mine", "theirs"))
    matches = found.filter("mine is null").drop("mine", "theirs").union(blocks.mapInArrow(_compare_blocks, _MATCHES))
    ordered = matches.repartition("doc_id", "other_id").sortWithinPartitions("doc_id", "other_id", "word", "other_word", "alike")
    passages = stored(ordered.mapInArrow(_passages, _PASSAGES), "passages")
    groups = connected_components(passages.select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")))
    of_other = broadcast_if_small(groups.select(F.col("node").alias("other_id"), F.col("root").alias("group_id")))
    return passages.join(of_other, "other_id", "left").select(
        *passages.columns, F.coalesce("group_id", "other_id").alias("group_id")
    )
