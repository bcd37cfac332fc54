"""Removal of repeated lines, also of slightly changed ones, by MinHash.

A line is the set of its runs of ``SHORT_RUN`` characters, in lower case. Lines whose sets share
``SIMILARITY`` of their union are copies, so one changed letter is allowed from about 30 characters
on. Long lines of one language share most short runs by chance; therefore copies must also share
``LONG_SIMILARITY`` of their runs of ``LONG_RUN`` characters, which scattered changes leave in
place. Of each connected group of copies the first line of the lowest document id stays.

Each distinct line gets a signature of its runs of ``SIGNED_RUN`` characters: their hashes fall
into ``BANDS * ROWS`` bins, the smallest of each bin counts, and an empty bin borrows from another.
Lines that agree in one band of the signature can be copies. Most bands have one line only and are
dropped at once. All lines of the others are compared with each other by a sketch that never hides a
copy, then verified on their texts and joined to groups by union-find.

In a crowded band, of more than ``CROWDED`` lines, that would make too many pairs. It is sorted by the
signature's next rows, so that the most similar lines stand side by side, and each line is first
compared with its next two neighbours. Lines that are then still in different groups are all compared
with each other, in blocks.

Lines without a word stay as they are, and copies inside one document count like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.components import connected_components
from tarmac.llm.jaccard_join import may_link, sketch
from tarmac.llm.tables import briefly_stored, broadcast_if_small, free_name, stored
from tarmac.llm.words import Words, hash_spans, mix, slices, split_words

SHORT_RUN, SIMILARITY = 3, 0.8
LONG_RUN, LONG_SIMILARITY = 12, 0.2
SIGNED_RUN = 5
BANDS, ROWS = 20, 4

_BINS = BANDS * ROWS
_EMPTY = np.uint32(2**32 - 1)
NEXT_ROWS, ROW_BITS = 4, 5  # rows of the signature that order the lines of a band, and the bits of each
ORDER_BITS = NEXT_ROWS * ROW_BITS
CROWDED = 100  # lines of a band
PART_BYTES = 8_000_000  # of text whose bands one task sorts together
ENTRIES_AT_ONCE = 1_000_000  # that a task gathers before it hands them on
SKETCH_PARTS = [f"sketch_{i}" for i in range(4)]  # of 64 bits each
BLOCK_LINES = 2_000  # of a band that one task compares with as many others
SIGNED_BYTES = 250_000  # of text at a time, since signatures take many times its size


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number, first and end byte of each line that has a word."""
    breaks = np.flatnonzero(words.raw == 10)
    texts = np.arange(len(words.offsets) - 1)
    start = np.concatenate([words.offsets[:-1], breaks + 1])
    text = np.concatenate([texts, np.searchsorted(words.offsets, breaks, "right") - 1])
    order = np.lexsort([start, text])
    start, text = start[order], text[order]
    number = np.arange(len(text)) - np.searchsorted(text, text)
    end = np.minimum(np.append(breaks, len(words.raw))[np.searchsorted(breaks, start)], words.offsets[text + 1])
    real = np.searchsorted(words.first, end) > np.searchsorted(words.first, start)
    return text[real], number[real], start[real], end[real]


def _hashed_runs(raw: np.ndarray, start: np.ndarray, end: np.ndarray, run: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of all runs of ``run`` characters of the lines ``raw[start:end]``."""
    begins = (raw & 0xC0) != 0x80
    place = np.append(np.flatnonzero(begins), len(raw))  # of each character
    number = np.concatenate([[0], np.cumsum(begins)])
    first, last = number[start], number[end]
    count = np.maximum(last - first - run + 1, 1)
    line = np.repeat(np.arange(len(start)), count)
    at = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return line, hash_spans(raw, place[at], place[np.minimum(at + run, last[line])])  # a short line is one run


def _distinct_runs(raw: np.ndarray, start: np.ndarray, end: np.ndarray, run: int, number: np.ndarray) -> np.ndarray:
    """Distinct runs of each line ``raw[start:end]``, as sorted numbers that begin with the line's ``number``."""
    line, hashed = _hashed_runs(raw, start, end, run)
    runs = np.sort(number.astype(np.uint64)[line] << np.uint64(44) | hashed >> np.uint64(20))
    return runs[np.append(True, runs[1:] != runs[:-1])[: len(runs)]]


def signatures(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """MinHash signature of each line ``raw[start:end]``, one row each."""
    line, hashed = _hashed_runs(raw, start, end, SIGNED_RUN)
    chosen = ((hashed >> np.uint64(32)) * np.uint64(_BINS)) >> np.uint64(32)
    least = np.full(len(start) * _BINS, _EMPTY, np.uint32)
    np.minimum.at(least, line * _BINS + chosen.astype(np.int64), (hashed & np.uint64(2**32 - 2)).astype(np.uint32))
    full = least.copy()
    empty = np.flatnonzero(least == _EMPTY)
    turn = 0
    while len(empty):
        turn += 1
        other = mix((empty % _BINS).astype(np.uint64) + np.uint64(turn * 1_000_003)) % np.uint64(_BINS)
        full[empty] = least[empty - empty % _BINS + other.astype(np.int64)]
        empty = empty[full[empty] == _EMPTY]
    return full.reshape(-1, _BINS)


def _read(part: pa.RecordBatch) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(part.column("text"), lower=True)
    text, number, start, end = _lines(words)
    return words, text, number, start, end, hash_spans(words.raw, start, end).view(np.int64)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            _, text, number, _, _, line = _read(part)
            at = pa.array(text)
            columns = {"doc_id": part.column("doc_id").take(at), "row_key": part.column("row_key").take(at)}
            yield pa.RecordBatch.from_pydict(columns | {"number": number.astype(np.int32), "line": line})


def band_places(signed: np.ndarray) -> np.ndarray:
    """For each line and band a place in one order of all: 5 bits for the band, then its rows, then the next rows."""
    signed = signed.astype(np.uint64)
    places = np.empty((len(signed), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(signed), band, np.uint64)
        for column in signed[:, band * ROWS : (band + 1) * ROWS].T:
            key = mix(key + column)
        place = np.uint64(band << 59 - ORDER_BITS) | key >> np.uint64(5 + ORDER_BITS)
        for row in range((band + 1) * ROWS, (band + 1) * ROWS + NEXT_ROWS):
            place = place << np.uint64(ROW_BITS) | mix(signed[:, row % _BINS]) >> np.uint64(64 - ROW_BITS)
        places[:, band] = place
    return places


def sizes_and_sketches(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different short runs each line has, and whether each of 256 bins has an odd number of them, as bits.

    Two lines' sketches differ in no more bits than the lines do in runs.
    """
    runs = _distinct_runs(raw, start, end, SHORT_RUN, np.arange(len(start)))
    line = (runs >> np.uint64(44)).astype(np.int64)
    odd = np.bincount(line * 256 + (runs & np.uint64(255)).astype(np.int64), minlength=256 * len(start)) & 1
    return np.bincount(line, minlength=len(start)), np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, len(SKETCH_PARTS))


def _sketched_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, size=SIGNED_BYTES):
            words, _, _, start, end, line = _read(part)
            line, at = np.unique(line, return_index=True)
            size, sketch = sizes_and_sketches(words.raw, start[at], end[at])
            yield pa.RecordBatch.from_pydict({"line": line, "size": size} | dict(zip(SKETCH_PARTS, sketch.T)))


def _can_be_copies() -> Column:
    """Whether two sketched lines, of which one has columns named ``other_``, are of similar size and differ in few enough bits."""
    size, other = F.col("size"), F.col("other_size")
    differ = sum(F.bit_count(F.col(c).bitwiseXOR(F.col(f"other_{c}"))) for c in SKETCH_PARTS)
    return (5 * size >= 4 * other) & (5 * other >= 4 * size) & (9 * differ <= size + other)


def _shared_bands(docs: DataFrame) -> DataFrame:
    """``place`` and ``line`` of all lines in bands of two or more different lines, and whether the band is ``crowded``.

    Few bands are shared, so their entries travel as arrays and only those of shared bands become rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = 1 + size // PART_BYTES

    def packed(places: list[np.ndarray], lines: list[np.ndarray]) -> pa.RecordBatch:
        line, at = np.unique(np.concatenate(lines), return_index=True)
        place = np.concatenate(places)[at].ravel()
        part = (place >> np.uint64(ORDER_BITS)) % np.uint64(n_parts)
        order = np.argsort(part, kind="stable")
        entries = np.stack([place.view(np.int64), np.repeat(line, BANDS)], 1)[order]
        numbers, first = np.unique(part[order], return_index=True)
        found = [entries[a:b].tobytes() for a, b in zip(first, np.append(first[1:], len(entries)))]
        return pa.RecordBatch.from_pydict({"part": numbers.astype(np.int64), "entries": pa.array(found, pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, lines, waiting = [], [], 0
        for batch in batches:
            for part in slices(batch, size=SIGNED_BYTES):
                words, _, _, start, end, line = _read(part)
                line, at = np.unique(line, return_index=True)
                places.append(band_places(signatures(words.raw, start[at], end[at])))
                lines.append(line)
                waiting += places[-1].size
                if waiting > ENTRIES_AT_ONCE:
                    yield packed(places, lines)
                    places, lines, waiting = [], [], 0
        if waiting:
            yield packed(places, lines)

    def shared(part: pa.Table) -> pa.Table:
        rows = np.concatenate([np.frombuffer(x.as_buffer(), np.int64).reshape(-1, 2) for x in part.column("entries")])
        rows = rows[np.lexsort((rows[:, 1], rows[:, 0]))]
        rows = rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))]
        band = rows[:, 0] >> ORDER_BITS
        first = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
        count = np.diff(np.append(first, len(rows)))
        count = np.repeat(count, count)
        rows, count = rows[count > 1], count[count > 1]
        return pa.table({"place": rows[:, 0], "line": rows[:, 1], "crowded": count > CROWDED})

    entries = docs.select("text").mapInArrow(run, "part long, entries binary")
    return entries.groupBy("part").applyInArrow(shared, "place long, line long, crowded boolean")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of different lines that stand next to each other, or one apart, in a band and agree in one of the next rows.

    A line that has other lines in its band, or may have them in another task, also comes as a pair with itself and its ``band``.
    """
    held = np.empty((0, 2), np.int64)
    first = True

    def found(pairs: np.ndarray, alone: np.ndarray) -> pa.RecordBatch:
        low, high = (np.append(f(axis=1, initial=i), alone[:, 1]) for f, i in ((pairs.min, 2**63 - 1), (pairs.max, -(2**63))))
        band = np.append(np.zeros(len(pairs), np.int64), alone[:, 0] >> ORDER_BITS)
        return pa.RecordBatch.from_pydict({"a": low, "b": high, "band": band})

    for batch in batches:
        rows = np.concatenate([held, np.stack([batch.column("place").to_numpy(), batch.column("line").to_numpy()], 1)])
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:] != rows[:-1]).any(axis=1)
        rows = rows[new]
        pairs, left = [], np.zeros(len(rows), bool)
        for gap in (1, 2, 3):
            differ = rows[gap:, 0] ^ rows[:-gap, 0]
            same_next = np.any([differ >> i * ROW_BITS & 2**ROW_BITS - 1 == 0 for i in range(NEXT_ROWS)], axis=0)
            same_band = differ >> ORDER_BITS == 0
            near = np.flatnonzero(same_band & same_next & (gap < 3))
            pairs.append(np.stack([rows[near, 1], rows[near + gap, 1]], 1))
            other = np.flatnonzero(same_band & ~(same_next & (gap < 3)))
            left[other] = left[other + gap] = True
        if first:
            left[:3] = True
            first = len(rows) < 3
        yield found(np.concatenate(pairs), rows[left])
        held = rows[-3:]
    yield found(np.empty((0, 2), np.int64), held)


def _runs(texts: pa.Array, run: int) -> np.ndarray:
    """Distinct runs of ``run`` characters of each text, as sorted numbers that begin with the text's place."""
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    full = np.flatnonzero(size)
    end = np.cumsum(size)[full]
    raw = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    return _distinct_runs(raw, end - size[full], end, run, full)


def _alike(a: pa.Array, b: pa.Array, run: int) -> np.ndarray:
    """For each pair of texts, the share of the union of both texts' runs of ``run`` characters that they have in common."""
    x, y = _runs(a, run), _runs(b, run)
    both = np.sort(np.concatenate([x, y]))
    in_both = both[1:][both[1:] == both[:-1]]
    common, union = (np.bincount((k >> np.uint64(44)).astype(np.int64), minlength=len(a)) for k in (in_both, both))
    return common / np.maximum(union - common, 1)


def are_copies(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Which pairs of texts (UTF-8 bytes, in lower case) are copies of each other."""
    copies = _alike(a, b, SHORT_RUN) >= SIMILARITY
    at = pa.array(np.flatnonzero(copies))
    copies[copies] = _alike(a.take(at), b.take(at), LONG_RUN) >= LONG_SIMILARITY
    return copies


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text_a", SIGNED_BYTES):
            copies = are_copies(part.column("text_a"), part.column("text_b"))
            yield part.select(["a", "b"]).filter(pa.array(copies))


def _line_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "bytes", SIGNED_BYTES):
            runs = _runs(part.column("bytes"), SHORT_RUN)
            edge = np.searchsorted(runs >> np.uint64(44), np.arange(part.num_rows + 1).astype(np.uint64))
            sketches = pa.array([sketch(runs[a:b]).tolist() for a, b in zip(edge, edge[1:])], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict({"line": part.column("line"), "size": np.diff(edge), "sketch": sketches})


def _pairs_between_groups(members: DataFrame, roots: DataFrame, lines: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of lines in one band (``members``: ``band``, ``line``) but in different groups that can be copies."""
    placed = members.join(broadcast_if_small(roots.withColumnRenamed("node", "line")), "line", "left")
    placed = placed.withColumn("root", F.coalesce("root", "line"))
    lines_of_band = (F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("line")).alias("all"))
    bands = placed.groupBy("band").agg(*lines_of_band).filter("low < high")
    bands = bands.groupBy("low", "high", "n", "all").agg(F.min("band").alias("band"))  # of bands with the same lines one is enough
    placed = stored(placed.join(bands.select("band", "n"), "band"), "band-lines")
    sketches = lines.join(placed.select("line").distinct(), "line", "left_semi").mapInArrow(_line_sketches, "line long, size long, sketch array<long>")
    blocks = F.ceil(F.col("n") / BLOCK_LINES)
    placed = placed.join(stored(sketches, "line-sketches"), "line").withColumn("block", F.pmod(F.xxhash64("line"), blocks))
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    cell = ["band", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second")]
    columns = ["line", "root", "block", "size", "sketch"]
    others = placed.select(*cell, *[F.col(c).alias(f"other_{c}") for c in columns])
    once = (F.col("block") != F.col("other_block")) | (F.col("first") == F.col("second"))
    apart = (F.col("line") < F.col("other_line")) & (F.col("root") != F.col("other_root")) & once & may_link()
    both = placed.select(*cell, *columns).join(others, ["band", "first", "second"]).filter(apart)
    return both.select(F.col("line").alias("a"), F.col("other_line").alias("b")).distinct()


def similar_lines(docs: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each distinct line (by hash) with a near copy that is not its group's root."""
    with briefly_stored(_shared_bands(docs), "bands") as bands:
        wanted = stored(bands.select("line").distinct(), "shared-lines")
        sketched = docs.select("text").mapInArrow(_sketched_lines, ", ".join(f"{c} long" for c in ("line", "size", *SKETCH_PARTS)))
        sketched = stored(sketched.join(broadcast_if_small(wanted), "line", "left_semi").dropDuplicates(["line"]), "line-sketches")
        others = sketched.select(*[F.col(c).alias(f"other_{c}") for c in sketched.columns])

        placed = bands.filter("not crowded").select("line", F.shiftright("place", ORDER_BITS).alias("band")).join(sketched, "line")
        both = placed.join(placed.select("band", *[F.col(c).alias(f"other_{c}") for c in sketched.columns]), "band")
        pairs = both.filter((F.col("line") < F.col("other_line")) & _can_be_copies()).select(F.col("line").alias("a"), F.col("other_line").alias("b"))

        crowded = bands.filter("crowded").select("place", "line").repartitionByRange("place", "line").sortWithinPartitions("place", "line")
        found = stored(crowded.mapInArrow(_neighbours, "a long, b long, band long").distinct(), "line-pairs")
        members = found.filter("a = b").select("band", F.col("a").alias("line"))
        near = found.filter("a != b").select(F.col("a").alias("line"), F.col("b").alias("other_line"))
        near = near.join(sketched, "line").join(others, "other_line").filter(_can_be_copies()).select("line", "other_line")
        pairs = stored(pairs.union(near).distinct(), "line-pairs")
    wanted = pairs.select(F.col("a").alias("line")).union(pairs.select("b")).union(members.select("line"))
    wanted = stored(wanted.distinct(), "paired-lines")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, _, _, start, end, line = _read(part)
                line, at = np.unique(line, return_index=True)
                raw = words.raw.tobytes()
                found = [raw[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())]
                yield pa.RecordBatch.from_pydict({"line": line, "bytes": pa.array(found, pa.binary())})

    lines = docs.select("text").mapInArrow(texts, "line long, bytes binary").join(broadcast_if_small(wanted), "line")
    lines = stored(lines.groupBy("line").agg(F.first("bytes").alias("bytes")), "line-texts")

    def verified(pairs: DataFrame) -> DataFrame:
        both = pairs.join(lines.select(F.col("line").alias("a"), F.col("bytes").alias("text_a")), "a").join(
            lines.select(F.col("line").alias("b"), F.col("bytes").alias("text_b")), "b"
        )
        return stored(both.select("a", "b", "text_a", "text_b").mapInArrow(_verified, "a long, b long"), "line-links")

    links = verified(pairs)
    roots = connected_components(links)
    rest = stored(_pairs_between_groups(members, roots, lines).join(pairs, ["a", "b"], "left_anti"), "line-pairs")
    return roots if rest.isEmpty() else connected_components(links.union(verified(rest)))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``row_key``, ``n_lines`` with a word, and the numbers of the ``repeated`` ones, for each row with such a line.

    ``docs`` has ``doc_id``, ``text`` and ``row_key``, a hash of both that tells rows apart.
    Lines are numbered from 0.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", "row_key")
    lines = docs.mapInArrow(_occurrences, "doc_id long, row_key long, number int, line long")
    roots = similar_lines(docs).withColumnRenamed("node", "line")
    placed = stored(lines.join(broadcast_if_small(roots), "line", "left").withColumn("root", F.coalesce("root", "line")).drop("line"), "lines")
    place = F.struct("doc_id", "row_key", "number")
    first = placed.groupBy("root").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter("first != last")
    first = stored(first.select("root", "first"), "first-lines")
    marked = placed.join(broadcast_if_small(first), "root", "left").withColumn("copy", F.coalesce(place != F.col("first"), F.lit(False)))
    copies = F.array_sort(F.collect_set(F.when(F.col("copy"), F.col("number"))))
    return marked.groupBy("row_key").agg(F.count_distinct("number").alias("n_lines"), copies.alias("repeated"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the copies of lines taken out of ``text``; other columns stay as they were.

    A document whose lines are all copies goes; one that had no line with a word stays.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = repeated_lines(keyed.select("doc_id", "text", F.col(key).alias("row_key"))).filter(F.size("repeated") > 0)
    found = stored(found.select(F.struct("row_key", "n_lines", "repeated").alias("found")), "repeated-lines")
    joined = keyed.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key")).join(
        broadcast_if_small(found, 200_000), F.col("key") == F.col("found.row_key"), "left"
    )
    kept = joined.filter("found is null or size(found.repeated) < found.n_lines")
    lines = F.filter(F.split("row.text", "\n"), lambda _, i: ~F.array_contains("found.repeated", i))
    text = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(F.array_join(lines, "\n"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
