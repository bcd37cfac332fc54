"""Exact self-join of documents by the Jaccard similarity of their word shingles.

A document is the set of its distinct five-word shingles (all its words where it has fewer).
Two documents link when their sets share at least 80 % of their union. Most documents have no
such partner, so the join skips them in stages, none of which can lose a link:

1. Equal sets become one. Each set, in the order of its shingles' hashes, puts only its first
   quarter into an index. A set goes on if enough of these entries meet another set there.
2. The remaining sets are cut into blocks by position in the hash range, a few more blocks than
   linked sets can have differences. Linked sets agree in a whole block, so the index lists
   hold equal blocks, and all blocks that differ are skipped unread. Of lists with the same
   sets one is enough.
3. Each list has a pivot, and a set is compared with the ``PIVOTS`` it meets most. What is linked
   to the same pivot is in one component, and comparisons inside a component are skipped: their
   answer follows from the pivot's. Only sets that no pivot has brought together are compared with each other, unless
   their sketches (the parity of their shingles in ``SKETCH_BITS`` bins) already differ too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.tables import broadcast_if_small, stored
from tarmac.llm.words import Words, mix, per_text_sum, slices, split_words

SHINGLE_WORDS = 5
PIVOT_ROUNDS = 3
PIVOTS = 8
SKETCH_BITS = 1024
TOKEN_CLASSES = 12  # size classes of small sets, whose lists hold single shingles


def _at_least(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` shares with any set it links to: 80 % of it, rounded up."""
    return (4 * n + 4) // 5


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, in a row, and their bounds."""
    runs, at = words.ngrams(SHINGLE_WORDS)
    text = words.text_of_word()[at]
    count = words.counts()
    for n in range(1, SHINGLE_WORDS):
        whole, begin = words.ngrams(n)
        of = words.text_of_word()[begin]
        short = count[of] == n
        runs, text = np.append(runs, mix(whole[short] + np.uint64(n))), np.append(text, of[short])
    order = np.lexsort([runs, text])
    runs, text = runs[order], text[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[new], np.searchsorted(text[new], np.arange(len(count) + 1))


def _set_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key for each set, the same for equal sets."""
    return mix(per_text_sum(mix(shingles), bounds, np.uint64) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _ragged(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = shingle_sets(split_words(part.column("text"), lower=True))
            yield part, shingles, bounds, _set_keys(shingles, bounds)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part, _, bounds, keys in _sets(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "n_shingles": np.diff(bounds), "set": keys})


def _first_quarters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The index entries of each set that this task has not met before."""
    met: set[int] = set()
    for _, shingles, bounds, keys in _sets(batches):
        n = np.diff(bounds)
        new = np.zeros(len(n), bool)
        for i, key in enumerate(keys.tolist()):
            if n[i] and key not in met:
                met.add(key)
                new[i] = True
        length = np.where(new, np.minimum(n, n - _at_least(n) + 1 + n // 20), 0)
        place = np.repeat(bounds[:-1] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        yield pa.RecordBatch.from_pydict({"shingle": shingles[place].view(np.int64), "set": np.repeat(keys, length)})


def _shared_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over entries sorted by shingle: how many of each set's entries meet another set.

    The first and last shingle of a task may go on in another one and count as shared.
    """
    held = np.empty((0, 2), np.int64)
    first = True

    def counted(rows: np.ndarray, ends: bool) -> pa.RecordBatch:
        same = np.zeros(len(rows) + 1, bool)
        same[1:-1] = rows[1:, 0] == rows[:-1, 0]
        repeat = np.zeros(len(rows), bool)
        repeat[1:] = same[1:-1] & (rows[1:, 1] == rows[:-1, 1])
        rows = rows[~repeat]
        same = np.zeros(len(rows) + 1, bool)
        same[1:-1] = rows[1:, 0] == rows[:-1, 0]
        shared = same[1:] | same[:-1]
        if len(rows) and first:
            shared |= rows[:, 0] == rows[0, 0]
        if len(rows) and ends:
            shared |= rows[:, 0] == rows[-1, 0]
        sets, n = np.unique(rows[shared, 1], return_counts=True)
        return pa.RecordBatch.from_pydict({"set": sets, "shared": n})

    for batch in batches:
        rows = np.stack([batch.column("shingle").to_numpy(), batch.column("set").to_numpy()], 1)
        rows = np.concatenate([held, rows])
        # Hold back the last shingle, whose entries may go on; of a very common one two are enough.
        cut = int(np.searchsorted(rows[:, 0], rows[-1, 0])) if len(rows) else 0
        if cut == 0:
            if len(rows) > 2:
                yield counted(rows[:-2], True)
                rows = rows[-2:]
            held = rows
            continue
        yield counted(rows[:cut], False)
        first, held = False, rows[cut:]
    yield counted(held, True)


def _size_classes(most: int) -> np.ndarray:
    """First sizes of classes so wide that linked sets are in the same or in neighbouring ones."""
    begin = [1]
    while begin[-1] <= most:
        begin.append(begin[-1] * 5 // 4 + 1)
    return np.array(begin)


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Keys of the index lists of one set, sorted distinct shingle hashes: two linked sets share one.

    Sets of a size class differ in at most ``apart`` shingles, so of more blocks than that some
    agree. An agreement of two empty blocks says nothing; only a set with so many empty blocks
    that all agreements could be of that kind lists them too.
    """
    n = len(shingles)
    begin = _size_classes(n * 2 + 2)
    own = int(np.searchsorted(begin, n, "right")) - 1
    keys = []
    for size_class in (own, own + 1):
        salt = np.uint64(size_class * 0x9E3779B97F4A7C15 % 2**64)
        if size_class <= TOKEN_CLASSES:
            keys.append(mix(shingles[: n - int(_at_least(np.int64(n))) + 1] ^ salt))
            continue
        largest = int(begin[size_class + 1]) - 1 if size_class + 1 < len(begin) else int(begin[-1] * 5 // 4)
        apart = 2 * largest // 9
        blocks = apart + 3 + apart // 10
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        edge = np.searchsorted(block, np.arange(blocks + 1).astype(np.uint64))
        content = per_text_sum(mix(shingles ^ salt), edge, np.uint64)
        empty = np.diff(edge) == 0
        listed = np.ones(blocks, bool) if empty.sum() >= blocks - apart else ~empty
        keys.append(mix(content + np.arange(blocks).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + salt)[listed])
    return np.concatenate(keys)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether each bin has an odd number of shingles, as bits. Two sets' sketches differ in no
    more bits than the sets do in shingles."""
    odd = np.bincount((shingles % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link() -> Column:
    """Whether two sketched sets are of similar size and differ in few enough bits: linked ones in
    a ninth of both sizes at most."""
    bits = F.zip_with("sketch", "other_sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differ = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    alike = (5 * F.col("size") >= 4 * F.col("other_size")) & (5 * F.col("other_size") >= 4 * F.col("size"))
    return alike & (9 * differ <= F.col("size") + F.col("other_size"))


def _candidate_sets(docs: DataFrame, summaries: DataFrame) -> DataFrame:
    """``set`` and its ``shingles`` for all sets that may link to another one."""
    entries = docs.select("text").mapInArrow(_first_quarters, "shingle long, set long")
    ordered = entries.repartitionByRange("shingle", "set").sortWithinPartitions("shingle", "set")
    shared = ordered.mapInArrow(_shared_entries, "set long, shared long").groupBy("set").agg(F.sum("shared").alias("shared"))
    one_each = summaries.filter("n_shingles > 0").groupBy("set", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    needed = F.expr("1 + floor((4 * n_shingles + 4) div 5 / 20)")
    chosen = stored(one_each.join(shared, "set").filter(F.col("shared") >= needed).select("doc_id", F.col("set").alias("wanted")), "sets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, shingles, bounds, keys in _sets(batches):
            sketches = pa.array([sketch(shingles[a:b]).tolist() for a, b in zip(bounds, bounds[1:])], pa.list_(pa.int64()))
            rows = pa.RecordBatch.from_pydict({"set": keys, "sketch": sketches, "shingles": _ragged(shingles, bounds)})
            yield rows.filter(pa.array(keys == part.column("wanted").to_numpy()))

    texts = docs.join(broadcast_if_small(chosen), "doc_id").select("text", "wanted")
    return stored(texts.mapInArrow(run, "set long, sketch array<long>, shingles array<long>").dropDuplicates(["set"]), "shingles")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) of sets that share 80 % of their union."""
    left = sets.select(F.col("set").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("set").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    counted = both.select("a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b")).alias("total"))
    return counted.filter("100 * common >= 80 * (total - common)").select("a", "b")


def _set_components(sets: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each set that links to another one and is not its component's root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, shingles in zip(batch.column("set").to_pylist(), batch.column("shingles")):
                keys = block_keys(shingles.values.to_numpy().view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_pydict({"list": keys, "set": np.full(len(keys), key)})

    lists = sets.mapInArrow(run, "list long, set long").distinct()
    sets_of_list = (F.min("set").alias("low"), F.max("set").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("all"))
    shared = lists.groupBy("list").agg(*sets_of_list).filter("low < high")
    lists = stored(lists.join(shared.groupBy("low", "high", "n", "all").agg(F.min("list").alias("list")).select("list"), "list"), "lists")
    links = compared = roots = None
    for turn in range(PIVOT_ROUNDS + 1):
        if roots is None:
            placed = lists.withColumn("root", F.col("set"))
        else:
            placed = lists.join(roots.withColumnRenamed("node", "set"), "set", "left")
            placed = placed.withColumn("root", F.coalesce("root", "set"))
            apart = placed.groupBy("list").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
            placed = placed.join(apart.select("list"), "list")
        if turn < PIVOT_ROUNDS:
            member = F.struct(F.xxhash64("set", F.lit(turn)).alias("order"), "set", "root")
            pivots = placed.groupBy("list").agg(F.min(member).alias("pivot"))
            met = placed.join(pivots, "list").filter(F.col("root") != F.col("pivot.root")).select("set", F.col("pivot.set").alias("other"))
            times = met.groupBy("set", "other").count()
            most = F.slice(F.sort_array(F.collect_list(F.struct("count", "other")), asc=False), 1, PIVOTS)
            pairs = times.groupBy("set").agg(most.alias("most")).select("set", F.explode("most.other").alias("other"))
        else:
            placed = placed.join(sets.select("set", "sketch", F.size("shingles").alias("size")), "set")
            others = placed.select("list", *[F.col(c).alias(f"other_{c}") for c in ("set", "root", "sketch", "size")])
            apart = (F.col("set") < F.col("other_set")) & (F.col("root") != F.col("other_root")) & may_link()
            pairs = placed.join(others, "list").filter(apart).select("set", F.col("other_set").alias("other"))
        pairs = pairs.select(F.least("set", "other").alias("a"), F.greatest("set", "other").alias("b")).distinct()
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = stored(pairs, "pairs")
        if pairs.isEmpty():
            if turn == PIVOT_ROUNDS or roots is None:
                break
            continue
        found = stored(_linked(pairs, sets), "linked-sets")
        compared = pairs if compared is None else compared.union(pairs)
        links = found if links is None else links.union(found)
        roots = connected_components(links)
    return roots if roots is not None else lists.select(F.col("set").alias("node"), F.col("set").alias("root")).limit(0)


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    The component is named by its smallest ``doc_id``. A text without words is linked with
    nothing. Rows without a ``doc_id`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null")
    summaries = stored(docs.mapInArrow(_summaries, "doc_id long, n_shingles long, set long"), "summaries")
    roots = _set_components(_candidate_sets(docs, summaries))
    placed = summaries.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    placed = stored(placed.select("doc_id", "n_shingles", "root"), "placed")
    first = placed.filter("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    named = placed.join(first, (placed["root"] == first["root"]) & (placed["n_shingles"] > 0), "left")
    return named.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are the first of their component, with all their columns as they were."""
    later = stored(similar_documents(docs).filter("doc_id != component_id").select("doc_id").distinct(), "later-copies")
    return docs.join(broadcast_if_small(later), "doc_id", "left_anti").select(*docs.columns)
