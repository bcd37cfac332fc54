"""Packing documents into training windows by minimum bin slack.

Every document becomes its tokens and an end token. Stretches of a whole window are windows of
their own; what remains is a tail shorter than a window. A subset-sum over the lengths of the
tails that are left finds those that fill a window best together with the longest one, and the
same choice is made as often as tails of these lengths last. Where no choice fills a window,
one more tail is cut to fill it, so that only the very last window stays short.

The plan depends on how many tails have each length, at most one number for each length below
the window, however many documents there are. The tasks then look their tails up in it.
"""

from __future__ import annotations

import base64
import os
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.fertility import SPLIT_PATTERN
from tarmac.llm.tables import broadcast_if_small, stored
from tarmac.llm.words import slices

WINDOW = 2048
END_TOKEN = 1
#: The same vocabulary as ranks, which are read much faster, and as a tokeniser.
RANKS, TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
SPECIAL = {"<|endoftext|>": 50256}

_TOKENS = "doc_id long, tokens binary, task int, tail int, nth long, windows_before long"
_PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"


class Tokens:
    """Token ids of a text."""

    def __init__(self, folder: str) -> None:
        import tiktoken

        with open(os.path.join(folder, RANKS), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.folder = folder
        self.encoding = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

    def encode(self, text: str) -> list[int]:
        try:
            return self.encoding.encode(text, allowed_special="all")
        except ValueError:  # a run of white space too long for its pattern engine
            from tokenizers import Tokenizer

            return Tokenizer.from_file(os.path.join(self.folder, TOKENIZER)).encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def _tokens(folder: str) -> Tokens:
    return Tokens(folder)


@dataclass
class Run:
    """Tails ``first`` to ``first + number - 1`` of one length, without the ``shift`` tokens already cut off."""

    tail: int
    first: int
    number: int
    shift: int


@dataclass
class Placement:
    """Where a run goes: ``each`` pieces to a window, beginning with place ``place`` of the choice."""

    run: Run
    length: int
    place: int
    each: int
    sequence: int
    offset: int


def best_fill(lengths: dict[int, int], room: int) -> Counter[int]:
    """How many of each length come closest to ``room`` together, longer ones first among equals.

    ``lengths`` tells how many there are. The sums that can be reached are the bits of one number.
    """
    reached, steps = 1, []
    every = (1 << (room + 1)) - 1
    for length in sorted(x for x in lengths if x <= room):
        most, times = min(lengths[length], room // length), 1
        while most > 0:
            times = min(times, most)
            steps.append((length, times, reached))
            reached |= (reached << length * times) & every
            most, times = most - times, 2 * times
    chosen: Counter[int] = Counter()
    total = reached.bit_length() - 1
    for length, times, before in reversed(steps):
        left = total - length * times
        if left >= 0 and before >> left & 1:
            chosen[length] += times
            total = left
    return chosen


def plan_windows(tails: dict[int, int], window: int = WINDOW, sequence: int = 0) -> list[Placement]:
    """Place ``tails`` (how many there are of each length) into windows from number ``sequence`` on."""
    left = Counter({n: k for n, k in tails.items() if n and k})
    queues = {n: deque([Run(n, 0, k, 0)]) for n, k in left.items()}
    plan: list[Placement] = []

    def take(length: int, number: int) -> Iterator[Run]:
        left[length] -= number
        if not left[length]:
            del left[length]
        while number:
            run = queues[length][0]
            part = min(run.number, number)
            yield Run(run.tail, run.first, part, run.shift)
            run.first, run.number, number = run.first + part, run.number - part, number - part
            if not run.number:
                queues[length].popleft()

    while left:
        longest = max(left)
        chosen = best_fill(left - Counter([longest]), window - longest) + Counter([longest])
        slack = window - sum(n * k for n, k in chosen.items())
        spare = left - chosen
        cut = max(spare) if slack and spare else 0
        needed = chosen + Counter([cut] if cut else [])
        times = min(left[n] // k for n, k in needed.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            place = 0
            for run in take(length, each * times):
                plan.append(Placement(run, length, place, each, sequence, offset))
                place += run.number
            offset += length * each
        if cut:
            place, rest = 0, cut - slack
            for run in list(take(cut, times)):
                plan.append(Placement(run, slack, place, 1, sequence, offset))
                place += run.number
                queues.setdefault(rest, deque()).append(Run(run.tail, run.first, run.number, run.shift + slack))
            left[rest] += times
        sequence += times
    return plan


class Plan:
    """The placements as sorted arrays, one set for each number of earlier cuts of a tail."""

    def __init__(self, placements: list[Placement]) -> None:
        rows = np.array(
            [(p.run.tail, p.run.first, p.run.number, p.run.shift, p.length, p.place, p.each, p.sequence, p.offset) for p in placements],
            np.int64,
        ).reshape(-1, 9)
        rows = rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]
        self.levels = []
        while len(rows):
            # Runs of one length that do not overlap form a level; what a cut leaves goes to a later one.
            ends, level = {}, np.zeros(len(rows), bool)
            for i, (tail, first, number) in enumerate(rows[:, :3].tolist()):
                if first >= ends.get(tail, 0):
                    ends[tail], level[i] = first + number, True
            self.levels.append((self._key(rows[level, 0], rows[level, 1]), rows[level]))
            rows = rows[~level]

    @staticmethod
    def _key(tail: np.ndarray, nth: np.ndarray) -> np.ndarray:
        return (tail << 48) + nth

    def pieces(self, tail: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, ...]:
        """Row, start in the tail, length, sequence and offset of every piece of the given tails."""
        found = []
        for keys, rows in self.levels:
            at = np.searchsorted(keys, self._key(tail, nth), side="right") - 1
            hit = rows[np.maximum(at, 0)]
            row = np.flatnonzero((at >= 0) & (hit[:, 0] == tail) & (nth < hit[:, 1] + hit[:, 2]) & (tail > 0))
            _, first, _, shift, length, place, each, sequence, offset = hit[row].T
            place = place + nth[row] - first
            found.append((row, shift, length, sequence + place // each, offset + place % each * length))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 5


def tokenised(docs: DataFrame, folder: str, window: int = WINDOW, end: int = END_TOKEN) -> DataFrame:
    """Tokens of every document as 16-bit numbers, the length of its tail, and its place among the tails of that length in its task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = _tokens(folder).encode, TaskContext.get().partitionId()
        tails, windows = np.zeros(window, np.int64), np.zeros(window, np.int64)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), end], "<u2")
                    whole, tail = divmod(len(ids), window)
                    rows.append((doc_id, ids.tobytes(), task, tail, int(tails[tail]), int(windows[tail])))
                    tails[tail] += 1
                    windows[tail] += whole
                names = ["doc_id", "tokens", "task", "tail", "nth", "windows_before"]
                types = [pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, _TOKENS)


def pack_documents(docs: DataFrame, folder: str, window: int = WINDOW, end: int = END_TOKEN) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``window`` tokens.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read. ``folder`` holds the public
    vocabulary files. A null text is an empty one, which is an end token only; repeated rows are
    packed each on its own, a null id stays null, and an empty table gives no pieces.

    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document before it),
    ``length``, ``tokens`` (unsigned little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence.
    """
    texts = stored(tokenised(docs, folder, window, end), "tokens")
    whole = F.floor(F.octet_length("tokens") / 2 / window)
    groups = texts.groupBy("task", "tail").agg(F.count(F.lit(1)).alias("tails"), F.sum(whole).alias("windows"))
    groups = stored(groups, "tails")
    totals = groups.groupBy("tail").agg(F.sum("tails").alias("tails"), F.sum("windows").alias("windows")).orderBy("tail").collect()
    first_window, windows = {}, 0
    for row in totals:
        first_window[row.tail], windows = windows, windows + row.windows
    plan = docs.sparkSession.sparkContext.broadcast(Plan(plan_windows({r.tail: r.tails for r in totals}, window, windows)))

    before = Window.partitionBy("tail").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("task", "tail", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_earlier") for c in ("tails", "windows")))
    placed = texts.join(broadcast_if_small(starts), ["task", "tail"]).select(
        "doc_id", "tokens", "tail", (F.col("nth") + F.col("tails_earlier")).alias("nth"),
        (F.col("windows_before") + F.col("windows_earlier")).alias("window"),
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "tokens"):
                yield _pieces(part, plan.value, first_window, window)

    return placed.mapInArrow(cut, _PIECES)


def _pieces(part: pa.RecordBatch, plan: Plan, first_window: dict[int, int], window: int) -> pa.RecordBatch:
    tokens = [np.frombuffer(t, "<u2").astype("<u4") for t in part.column("tokens").to_pylist()]
    size = np.array([len(t) for t in tokens], np.int64)
    tail, nth, number = (part.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("tail", "nth", "window"))
    row, start, length, sequence, offset = plan.pieces(tail, nth)
    start = start + (size - tail)[row]
    whole = size // window
    of = np.repeat(np.arange(len(size)), whole)
    within = np.arange(len(of)) - np.repeat(np.cumsum(whole) - whole, whole)
    base = np.array([first_window[t] for t in tail.tolist()], np.int64)
    row, start = np.concatenate([of, row]), np.concatenate([within * window, start])
    length = np.concatenate([np.full(len(of), window), length])
    sequence = np.concatenate([(base + number)[of] + within, sequence])
    offset = np.concatenate([np.zeros(len(of), np.int64), offset])
    pieces = [tokens[r][s : s + n].tobytes() for r, s, n in zip(row.tolist(), start.tolist(), length.tolist())]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": part.column("doc_id").take(pa.array(row)),
            "start": start,
            "length": length,
            "tokens": pa.array(pieces, pa.binary()),
            "doc_tokens": size[row],
            "sequence_id": sequence,
            "offset": offset,
        }
    )
