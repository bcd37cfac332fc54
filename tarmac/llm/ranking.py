"""Quality classifier by Bradley-Terry ranking.

A document's quality is a weighted sum of features of its text. The weights are learned from
preference pairs, a document labelled good against one labelled bad: the logistic loss of the
difference of their features is least where good documents win. The score that parts the two
classes is a quantile of the scores of the training documents, namely the share of bad ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import stored
from tarmac.llm.words import per_text_sum, slices, split_words
from tarmac.operators.order_statistics import kth_smallest

ROUNDS = 4  # pairs that each document is in, at least
RARER_IN_BUCKET = 500  # documents of the rarer class in each bucket, within which pairs are formed
CUT = 0.3  # scores from here on are predicted good
PENALTY = 1e-3

_BYTE = np.arange(256)
_CLASSES = {
    "upper": (_BYTE >= 65) & (_BYTE <= 90),
    "digit": (_BYTE >= 48) & (_BYTE <= 57),
    "symbol": np.isin(_BYTE, np.frombuffer(b"#*$%&|<>{}[]\\/^~=_@+", np.uint8)),
    "mark": np.isin(_BYTE, np.frombuffer(b"!?.,;:-'\"()", np.uint8)),
    "beyond_ascii": _BYTE >= 192,
}


def _shares(total: np.ndarray, of: np.ndarray) -> np.ndarray:
    return total / np.maximum(of, 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text: of the whole text, and of its most unusual line."""
    words = split_words(texts)
    is_break = np.flatnonzero(words.raw == 10) + 1
    lines = np.unique(np.concatenate([words.offsets, is_break]))
    first_line = np.searchsorted(lines, words.offsets)
    line_words = np.searchsorted(words.first, lines)
    length = words.last - words.first
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    single = length == 1
    of_word = words.text_of_word().astype(np.uint64)
    distinct = np.zeros(len(words.hashes), bool)
    distinct[np.unique(words.hashes ^ (of_word * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = True
    columns = []
    n_words, n_bytes = words.counts(), np.diff(words.offsets)
    lw, lb = np.diff(line_words), np.diff(lines)

    def add(values: np.ndarray, by_word: bool) -> None:
        """The share over the text, and the highest share among its lines of five words or more."""
        columns.append(_shares(per_text_sum(values, words.bounds if by_word else words.offsets), n_words if by_word else n_bytes))
        share = _shares(per_text_sum(values, line_words if by_word else lines), lw if by_word else lb)
        share = np.append(np.where(lw >= 5, share, 0.0), 0.0)
        top = np.maximum.reduceat(share, np.minimum(first_line[:-1], len(share) - 1)) if len(n_words) else np.empty(0)
        columns.append(np.where(n_words > 0, top, 0.0))

    for table in _CLASSES.values():
        add(table[words.raw], False)
    add(same, True)
    add(single, True)
    columns.append(_shares(per_text_sum(distinct, words.bounds), n_words))
    columns.append(_shares(per_text_sum(length, words.bounds), n_words))
    columns.append(np.log1p(n_words))
    columns.append(n_words == 0)
    return np.stack([np.asarray(c, np.float64) for c in columns], 1)


@dataclass
class QualityModel:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.center) / self.scale).clip(-10, 10)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1, and ``CUT`` at the quantile that parts the classes."""
        odds = np.log(CUT / (1 - CUT)) + self.strength(features) - self.cut
        return 1 / (1 + np.exp(-odds.clip(-50, 50)))


def _rows(values: np.ndarray) -> pa.ListArray:
    """One list for each row of a matrix."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _total(df: DataFrame, column: str, terms: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``terms`` of all rows' lists; each task sends one row to the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [terms(_matrix(batch.column(0)).astype(np.float64)) for batch in batches if batch.num_rows]
        if sums:
            yield pa.RecordBatch.from_pydict({"sums": _rows(np.sum(sums, axis=0)[None, :])})

    return _matrix(df.select(column).mapInArrow(run, "sums array<double>").toArrow().column("sums").combine_chunks()).sum(axis=0)


def preference_pairs(examples: DataFrame, model: QualityModel, buckets: int) -> DataFrame:
    """``gap``, the difference of the scaled features of a good and a bad document, for many pairs.

    ``examples`` has ``doc_id``, ``label`` and ``features``. They are dealt over ``buckets`` by a hash
    of the id. Within a bucket every document is in ``ROUNDS`` pairs or more.
    """

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("doc_id").combine_chunks()
        scaled = model.scaled(_matrix(rows.column("features").combine_chunks())).astype(np.float32)
        labels = rows.column("label").to_numpy()
        sides = [np.flatnonzero(labels == c) for c in (1, 0)]
        size = max(map(len, sides)) if all(map(len, sides)) else 0
        draw = np.random.default_rng(key[0].as_py())
        good, bad = (np.concatenate([np.resize(draw.permutation(x), size) for _ in range(ROUNDS)]) for x in sides)
        return pa.table({"gap": _rows(scaled[good.astype(np.int64)] - scaled[bad.astype(np.int64)])})

    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(buckets)).alias("bucket")
    return examples.select("*", bucket).groupBy("bucket").applyInArrow(run, "gap array<float>")


def fit_preferences(pairs: DataFrame, width: int) -> np.ndarray:
    """The weights under which good documents win most, by Newton's method; each step is one pass over the pairs."""
    weights = np.zeros(width)

    def terms(gap: np.ndarray) -> np.ndarray:
        lost = 1 / (1 + np.exp((gap @ weights).clip(-50, 50)))
        return np.concatenate([[len(gap)], gap.T @ lost, ((gap * (lost * (1 - lost))[:, None]).T @ gap).ravel()])

    for _ in range(25):
        n, *sums = _total(pairs, "gap", terms)
        slope = PENALTY * weights - np.array(sums[:width]) / n
        curve = PENALTY * np.eye(width) + np.array(sums[width:]).reshape(width, width) / n
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all documents that ``labels.quality`` marks as good (1) or bad (0).

    Of contradicting labels of one document the higher counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "features": _rows(text_features(part.column("text")))})

    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    # Features are small: a join of them moves no texts.
    features = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")
    examples = stored(features.join(known, "doc_id"), "quality-examples")
    classes = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    width = text_features(pa.array([""])).shape[1]
    if len(classes) < 2:  # nothing to prefer: all documents are as the class there is
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 5.0 if 0 in classes else -5.0)
    n = sum(classes.values())
    center = _total(examples, "features", lambda x: x.sum(axis=0)) / n
    scale = np.sqrt(_total(examples, "features", lambda x: ((x - center) ** 2).sum(axis=0)) / n) + 1e-6
    model = QualityModel(center, scale, np.zeros(width), 0.0)
    pairs = preference_pairs(examples, model, max(1, min(classes.values()) // RARER_IN_BUCKET))
    model.weights = fit_preferences(stored(pairs, "preference-pairs"), width)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strength = model.strength(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_pydict({"every": np.zeros(len(strength), np.int32), "strength": strength})

    ranked = examples.select("features").mapInArrow(strengths, "every int, strength double")
    model.cut = kth_smallest(ranked, "every", "strength", F.lit(classes[0])).first()["strength"]
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = shared.value.score(text_features(part.column("text")))
                predicted = pa.array((score >= CUT).astype(np.int32))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": score, "predicted": predicted})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
