"""Phrases whose words go together, mined exactly with counting quotient filters.

A word of a language is a 64-bit number, and a phrase the numbers of its words side by side. An
invertible permutation of these bits spreads the phrases evenly. The leading bits of the result
(the quotient) only say where in the filter a phrase is stored, the rest (the remainder) is kept
in full, so that the phrase can be read back and no two phrases share a counter. Each task fills
filters of its own, cut into shards by quotient; sorted alike, the shards of all tasks merge.

Phrases grow from frequent ones: a pair of words is counted only if both words are frequent, and
a longer phrase only if all pairs in it are. Which are, tasks read from a bitmap of fixed size.
It never misses a frequent one; where a very large corpus fills it, more phrases are counted
than needed and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import broadcast_if_small, stored
from tarmac.llm.words import mix, slices, split_words

LEAST = 30  # occurrences of a candidate
LONGEST = 4
BEST = 2000
COVERED_PERCENT = 80  # of a phrase's occurrences lie in a longer one: the phrase is dropped
SCALE = 2_000_000

MARKS = 1 << 27  # bits of the bitmap of frequent words or pairs
FLUSH = 1_500_000  # phrases that a task collects before it writes a filter
SHARD_WORDS = 1 << 20  # words of the corpus for each shard, at most: one task merges a shard in memory

PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BETWEEN_WORDS = PIECE_ENDS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))


# ---------------------------------------------------------------------------
# Counting quotient filters.


def permuted(phrases: np.ndarray) -> np.ndarray:
    """Permute phrases (one row of word numbers each) so that the first number depends on all.

    Applied twice it gives the phrases back, and equal rows stay equal.
    """
    rest = reduce(lambda seed, column: mix(seed ^ column), phrases.T[:0:-1], np.zeros(len(phrases), np.uint64))
    return np.column_stack([phrases[:, 0] ^ rest, phrases[:, 1:]])


def counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of permuted ``keys`` in order, with the sums of their counts."""
    order = np.argsort(keys[:, 0], kind="stable")
    keys = keys[order]
    same = keys[1:, 0] == keys[:-1, 0]
    if (same & (keys[1:] != keys[:-1]).any(axis=1)).any():  # different phrases with equal first numbers
        again = np.lexsort(keys.T[::-1])
        order, keys = order[again], keys[again]
    begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1))) if len(keys) else np.empty(0, np.int64)
    sums = np.add.reduceat(counts[order], begins) if len(keys) else counts
    return keys[begins], sums


def shard_size(words: int) -> tuple[int, int]:
    """Bytes and further bits of a key that name its shard, so that a corpus of ``words`` words has enough shards."""
    bits = max(8, (-(-words // SHARD_WORDS) - 1).bit_length())
    return bits // 8, bits % 8


def filter_shards(
    keys: np.ndarray, counts: np.ndarray, shard_bytes: int, more_bits: int = 0
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Sorted distinct keys as filters: shard, phrases for each slot, remainders and counts.

    The quotient is the first ``shard_bytes`` bytes of a key and the next one. The bytes and the
    first ``more_bits`` bits of the next one name the shard, the other bits the slot. Neither is
    stored with the phrase.
    """
    quotient = (keys[:, 0] >> np.uint64(56 - 8 * shard_bytes)).astype(np.int64)
    slots_of_shard = 256 >> more_bits
    shards = quotient // slots_of_shard
    remainders = keys.astype(">u8").view(np.uint8).reshape(len(keys), -1)[:, shard_bytes + 1 :]
    cuts = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
    for a, b in zip(cuts, cuts[1:]):
        slots = np.bincount(quotient[a:b] % slots_of_shard, minlength=slots_of_shard).astype("<u4")
        yield int(shards[a]), slots.tobytes(), remainders[a:b].tobytes(), counts[a:b].astype("<i8").tobytes()


def read_filter(
    shard: int, slots: bytes, remainders: bytes, counts: bytes, shard_bytes: int, more_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of one filter."""
    size = np.frombuffer(slots, "<u4")
    rows = int(size.sum())
    quotient = (shard << 8 - more_bits) + np.repeat(np.arange(256 >> more_bits), size)
    rest = np.frombuffer(remainders, np.uint8).reshape(rows, -1)
    head = quotient.astype(">u8").view(np.uint8).reshape(rows, 8)[:, 7 - shard_bytes :]
    keys = np.ascontiguousarray(np.concatenate([head, rest], axis=1)).view(">u8").astype(np.uint64)
    return keys, np.frombuffer(counts, "<i8")


# ---------------------------------------------------------------------------
# Counting words and phrases.


class _Texts:
    """Word numbers of one slice of texts, and how many words each one's piece still has."""

    def __init__(self, part: pa.RecordBatch, letters: np.ndarray) -> None:
        words = split_words(part.column("text"), lower=True, between=_BETWEEN_WORDS, letters=letters)
        langs = part.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary.to_pylist(), langs.indices.to_numpy(zero_copy_only=False)[words.text_of_word()]
        own = split_words(pa.array(self.langs, pa.string()), between=np.zeros(256, bool), letters=letters)
        salt = np.zeros(len(self.langs), np.uint64)
        salt[own.text_of_word()] = mix(own.hashes)  # a word can be the name of a language
        self.words = words
        self.ids = mix(words.hashes ^ salt[self.lang]) if len(words.hashes) else words.hashes
        ends = np.concatenate([[0], np.cumsum(PIECE_ENDS[words.raw])])
        n = len(self.ids)
        breaks = np.ones(n, bool)  # whether a piece ends after the word
        breaks[:-1] = (ends[words.first[1:]] > ends[words.last[:-1]]) | (np.diff(words.text_of_word()) > 0)
        last = np.flatnonzero(breaks)
        self.left = last[np.searchsorted(last, np.arange(n))] - np.arange(n) + 1


def _word_counts(docs: DataFrame, letters: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = _Texts(part, letters)
                ids, at, counts = np.unique(texts.ids, return_index=True, return_counts=True)
                raw = texts.words.raw.tobytes()
                words = [raw[a:b] for a, b in zip(texts.words.first[at].tolist(), texts.words.last[at].tolist())]
                yield pa.RecordBatch.from_pydict(
                    {
                        "lang": pa.array(texts.langs, pa.string()).take(pa.array(texts.lang[at], pa.int64())),
                        "id": ids.view(np.int64),
                        "word": pa.array(words, pa.binary()).cast(pa.string()),
                        "n": counts,
                    }
                )

    found = docs.mapInArrow(run, "lang string, id long, word string, n long")
    return found.groupBy("lang", "id", "word").agg(F.sum("n").alias("n"))


def _marks(ids: DataFrame) -> np.ndarray:
    """Bitmap of fixed size with a bit for each of the column ``id``; brings at most MARKS / 64 rows to the driver."""
    at = F.col("id").bitwiseAND(F.lit(MARKS - 1))
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    rows = ids.groupBy(F.shiftright(at, 6).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return marks.view(np.uint64)


def _marked(marks: np.ndarray, ids: np.ndarray) -> np.ndarray:
    at = ids & np.uint64(MARKS - 1)
    return (marks[(at >> np.uint64(6)).astype(np.int64)] >> (ids & np.uint64(63)) & np.uint64(1)).astype(bool)


def _phrase_counts(docs: DataFrame, letters: np.ndarray, lengths: tuple[int, ...], marks, shard: tuple[int, int], least: int) -> DataFrame:
    """``phrase`` (word numbers), ``n`` and ``id`` of every phrase of these lengths that occurs ``least`` times.

    ``marks`` is the bitmap of frequent words, or for phrases of three words and more of frequent pairs;
    ``shard`` comes from :func:`shard_size`.
    """

    def phrases(texts: _Texts, length: int) -> np.ndarray:
        ids, part = texts.ids, 1 if length == 2 else 2
        if len(ids) < length:
            return np.empty((0, length), np.uint64)
        known = ids if part == 1 else permuted(np.column_stack([ids[:-1], ids[1:]]))[:, 0]
        good = _marked(marks.value, known)
        starts = len(ids) - length + 1
        fits = texts.left[:starts] >= length
        for k in range(length - part + 1):
            fits &= good[k : k + starts]
        at = np.flatnonzero(fits)
        return np.column_stack([ids[at + k] for k in range(length)])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {n: [] for n in lengths}

        def write(length: int) -> pa.RecordBatch:
            keys = np.concatenate([*held[length], np.empty((0, length), np.uint64)])
            held[length] = []
            rows = [(length, *r) for r in filter_shards(*counted(permuted(keys), np.ones(len(keys), np.int64)), *shard)]
            types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 5
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["length", "shard", "slots", "remainders", "counts"]
            )

        for batch in batches:
            for part in slices(batch):
                texts = _Texts(part, letters)
                for length in lengths:
                    held[length].append(phrases(texts, length))
                    if sum(map(len, held[length])) >= FLUSH:
                        yield write(length)
        for length in lengths:
            yield write(length)

    def merge(filters: pa.Table) -> pa.Table:
        length = filters.column("length")[0].as_py() if filters.num_rows else lengths[0]
        columns = [filters.column(c).to_pylist() for c in ("shard", "slots", "remainders", "counts")]
        read = [read_filter(*row, *shard) for row in zip(*columns)]
        keys, counts = counted(np.concatenate([k for k, _ in read]), np.concatenate([n for _, n in read]))
        often = counts >= least
        keys, counts = keys[often], counts[often]
        words = permuted(keys).view(np.int64).ravel()
        offsets = np.arange(len(keys) + 1, dtype=np.int32) * length
        return pa.table(
            {"phrase": pa.ListArray.from_arrays(offsets, words), "n": counts, "id": np.ascontiguousarray(keys[:, 0]).view(np.int64)}
        )

    filters = docs.mapInArrow(collect, "length int, shard int, slots binary, remainders binary, counts binary")
    return filters.groupBy("length", "shard").applyInArrow(merge, "phrase array<long>, n long, id long")


# ---------------------------------------------------------------------------
# From counts to ranked phrases.


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Every phrase of two words and more with its lowest-scoring cut: ``phrase``, ``a``, ``l``, ``r``, ``score``."""
    parts = stored(phrases.select("phrase", "n").union(words.select(F.array("id"), "n")), "phrase-counts")
    cuts = phrases.select("phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    cuts = cuts.withColumns(
        {"first": F.slice("phrase", F.lit(1), F.col("k")), "rest": F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))}
    )
    small = broadcast_if_small(parts)
    cuts = cuts.join(small.select(F.col("phrase").alias("first"), F.col("n").alias("l")), "first")
    cuts = cuts.join(small.select(F.col("phrase").alias("rest"), F.col("n").alias("r")), "rest")
    score = F.expr(f"cast(a as decimal(20)) * {SCALE} div (cast(l as decimal(20)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("phrase", "a").agg(lowest).select("phrase", "a", "cut.l", "cut.r", "cut.score")


def _covered(phrases: DataFrame) -> DataFrame:
    """``phrase`` and ``longer``, the most occurrences of any longer phrase that holds it."""
    size = F.size("phrase")
    parts = [
        phrases.filter(size > n).select(F.explode(F.sequence(F.lit(1), size - n + 1)).alias("at"), "phrase", "n").select(
            F.slice("phrase", F.col("at"), F.lit(n)).alias("phrase"), "n"
        )
        for n in range(2, LONGEST)
    ]
    return reduce(DataFrame.union, parts).groupBy("phrase").agg(F.max("n").alias("longer"))


def _best(scored: DataFrame, words: DataFrame, totals: DataFrame, keep: int) -> DataFrame:
    names = broadcast_if_small(words.select("id", "lang", "word"))
    place = [F.desc("score"), F.desc("a")]
    named = scored.join(names.select(F.col("id").alias("head"), "lang"), F.col("phrase")[0] == F.col("head")).drop("head")
    # Equal scores and counts are told apart by the text, which only the first ones need.
    first = named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*place))).filter(F.col("place") <= keep)
    spelled = (
        first.select("lang", "a", "l", "r", "score", "phrase", F.posexplode("phrase").alias("at", "id"))
        .join(names.select("id", "word"), "id")
        .groupBy("lang", "phrase", "a", "l", "r", "score")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
        .withColumn("text", F.array_join("words.word", " "))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*place, "text"))
    return (
        spelled.withColumn("rank", rank.cast("long"))
        .filter(F.col("rank") <= keep)
        .join(F.broadcast(totals) if totals.count() < 100_000 else totals, "lang")
        .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "total", "score")
    )


def mine_phrases(docs: DataFrame, least: int = LEAST, keep: int = BEST) -> DataFrame:
    """The ``keep`` best phrases of two to four words of every language, counted over all texts.

    ``docs`` has ``text`` and ``lang``; other columns are not read. A null text is empty, a null
    language is ``und``. A-Z are lower-cased. Texts are split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs; a phrase lies within a piece. A phrase that
    occurs ``least`` times is cut in two where its score is lowest:
    ``2000000 * a / (l + r)``, rounded down, with ``a``, ``l`` and ``r`` the occurrences of the
    phrase and of its parts. Phrases that mostly occur inside one longer phrase are left out.
    Repeated rows count each time; an empty table gives no rows.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language)
    and ``score``. Equal scores go by ``a``, then by the text in byte order.
    """
    spark = docs.sparkSession
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    for attempt in range(8):
        # Should two words get the same number, all are numbered anew from other codes of the bytes.
        letters = np.random.default_rng(attempt).permutation(256).astype(np.uint8)
        words = stored(_word_counts(docs, letters), "words")
        shared = words.groupBy("id").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n"))
        if shared.filter((F.col("k") > 1) & (F.col("n") >= least)).isEmpty():
            break
    else:
        raise RuntimeError("different words keep getting the same number")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    every = totals.agg(F.coalesce(F.sum("total"), F.lit(0)).alias("n")).first().n
    shard = shard_size(every)
    frequent = stored(words.filter(F.col("n") >= least), "frequent-words")

    marks = spark.sparkContext.broadcast(_marks(frequent))
    pairs = stored(_phrase_counts(docs, letters, (2,), marks, shard, least), "pairs")
    marks = spark.sparkContext.broadcast(_marks(pairs))
    longer = stored(_phrase_counts(docs, letters, (3, 4), marks, shard, least), "phrases")

    phrases = pairs.union(longer)
    scored = _scored(phrases, frequent)
    covered = scored.join(broadcast_if_small(stored(_covered(phrases), "covered")), "phrase", "left")
    inside = F.expr(f"cast(longer as decimal(20)) * 100 >= cast(a as decimal(20)) * {COVERED_PERCENT}")
    kept = stored(covered.filter(~F.coalesce(inside, F.lit(False))).drop("longer"), "scored-phrases")
    return _best(kept, frequent, totals, keep).withColumnRenamed("total", "n").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
