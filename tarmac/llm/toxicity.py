"""Toxicity by a small bidirectional gated recurrent network, trained and run in numpy.

A text is read as overlapping windows of ``WINDOW`` words. A word's input is the vector of its
hashed spelling plus the mean vector of its characters in context (each with its neighbours,
and each with all before it), so that an unseen form of a known word still carries its meaning. Attention pools the states of both directions into one
score per window, and a text is as toxic as its most toxic window.

Labels exist for whole texts only. Training therefore repeats two steps: score all windows,
then fit the network to the highest window of each toxic text and to the highest and a random
window of each other text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.samples import labelled_documents
from tarmac.llm.words import LETTERS, Words, hash_spans, slices, split_words

TRAIN_PER_CLASS = 1_000
WINDOW, STRIDE = 32, 16
STATE, INPUT = 16, 16
WORD_ROWS, PIECE_ROWS = 2**13, 2**15
EPOCHS, BATCH, RATE = 10, 96, 6e-3
LEAST_STEPS = 300  # small samples are read more often than EPOCHS times
CUT = 0.3
BLOCK = 2_048  # windows run at once


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Inputs:
    """The distinct words of some texts and the windows over them."""

    def __init__(self, words: Words) -> None:
        distinct, at, self.word = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.row = (distinct % np.uint64(WORD_ROWS)).astype(np.int64)
        first, size = words.first[at], (words.last - words.first)[at]
        self.piece_begin = np.cumsum(size) - size
        within = np.arange(size.sum()) - np.repeat(self.piece_begin, size)
        place = np.repeat(first, size) + within
        raw = np.append(words.raw, 0).astype(np.int64)
        before = np.where(within > 0, raw[place - 1], 0)
        after = np.where(within + 1 < np.repeat(size, size), raw[place + 1 if len(place) else place], 0)
        around = (before * 65_537 + raw[place] * 257 + after) * 2_654_435_761 >> 12
        opening = hash_spans(words.raw, np.repeat(first, size), place + 1) >> np.uint64(20)
        self.pieces = np.stack([around, opening.astype(np.int64)], 1) % PIECE_ROWS
        self.size = size
        count = words.counts()
        n_windows = np.where(count > 0, 1 + np.maximum(0, -(-(count - WINDOW) // STRIDE)), 0)
        self.text = np.repeat(np.arange(len(count)), n_windows)
        nth = np.arange(len(self.text)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
        self.start = words.bounds[self.text] + nth * STRIDE
        self.length = np.minimum(WINDOW, words.bounds[self.text + 1] - self.start) if len(count) else self.start

    def pieces_of(self, used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all pieces of the given distinct words, and where each word's pieces begin."""
        size = self.size[used]
        begin = np.cumsum(size) - size
        return self.pieces[np.repeat(self.piece_begin[used] - begin, size) + np.arange(size.sum())], begin

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct-word numbers and the mask of the chosen windows."""
        mask = np.arange(WINDOW) < self.length[chosen, None]
        place = np.where(mask, self.start[chosen, None] + np.arange(WINDOW), 0)
        return self.word[place], mask.astype(np.float32)


class Network:
    """Weights of the network, with its forward and backward passes."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)

        def some(*shape: int, size: float) -> np.ndarray:
            return (draw.standard_normal(shape) * size).astype(np.float32)

        self.w = {"word": some(WORD_ROWS, INPUT, size=0.1), "piece": some(PIECE_ROWS, INPUT, size=0.1)}
        for side in "fb":
            self.w[f"in_{side}"] = some(INPUT, 3 * STATE, size=0.3)
            self.w[f"bias_{side}"] = np.zeros(3 * STATE, np.float32)
            self.w[f"state_{side}"] = some(STATE, 3 * STATE, size=0.2)
        self.w["attend"] = some(2 * STATE, size=0.1)
        self.w["out"] = some(2 * STATE, size=0.3)
        self.w["out_bias"] = np.zeros(1, np.float32)
        self.cut = 0.0

    def vectors(self, inputs: Inputs, used: np.ndarray) -> np.ndarray:
        """Input vectors of the distinct words numbered ``used``."""
        if not len(used):
            return np.zeros((0, INPUT), np.float32)
        pieces, begin = inputs.pieces_of(used)
        total = np.add.reduceat(self.w["piece"][pieces[:, 0]] + self.w["piece"][pieces[:, 1]], begin, axis=0)
        return self.w["word"][inputs.row[used]] + total / inputs.size[used, None].astype(np.float32)

    def _direction(self, side: str, x: np.ndarray, mask: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of one direction, window x word x unit; ``x`` holds the projected inputs."""
        state = np.zeros((len(x), STATE), np.float32)
        states = np.empty((len(x), WINDOW, STATE), np.float32)
        u = self.w[f"state_{side}"]
        for t in range(WINDOW) if side == "f" else reversed(range(WINDOW)):
            from_state = state @ u
            gates = _sigmoid(x[:, t, : 2 * STATE] + from_state[:, : 2 * STATE])
            update, reset = gates[:, :STATE], gates[:, STATE:]
            new = np.tanh(x[:, t, 2 * STATE :] + reset * from_state[:, 2 * STATE :])
            m = mask[:, t, None]
            following = state + m * (1 - update) * (new - state)
            if trace is not None:
                trace.append((t, state, update, reset, new, from_state[:, 2 * STATE :], m))
            state = states[:, t] = following
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        focus = states @ self.w["attend"]
        share = np.exp(focus - focus.max(axis=1, keepdims=True)) * mask
        share /= share.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", share, states)
        return share, pooled, pooled @ self.w["out"] + self.w["out_bias"]

    def window_scores(self, inputs: Inputs) -> np.ndarray:
        """The score of every window, before it is made a probability."""
        vectors = self.vectors(inputs, np.arange(len(inputs.row)))
        projected = {s: vectors @ self.w[f"in_{s}"] + self.w[f"bias_{s}"] for s in "fb"}
        out = np.empty(len(inputs.text), np.float32)
        for a in range(0, len(out), BLOCK):
            chosen = np.arange(a, min(a + BLOCK, len(out)))
            at, mask = inputs.windows(chosen)
            states = np.concatenate([self._direction(s, projected[s][at], mask) for s in "fb"], axis=2)
            out[chosen] = self._pool(states, mask)[2]
        return out

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Per text the score of its most toxic window, as a probability; 0 without words."""
        inputs = Inputs(split_words(texts, lower=True, between=~LETTERS))
        top = np.full(len(texts), -np.inf)
        np.maximum.at(top, inputs.text, self.window_scores(inputs))
        return np.where(np.isfinite(top), _sigmoid(top - self.cut + np.log(CUT / (1 - CUT))), 0.0)

    def gradient(self, inputs: Inputs, chosen: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss over the chosen windows."""
        at, mask = inputs.windows(chosen)
        used, local = np.unique(at, return_inverse=True)
        local = local.reshape(at.shape)
        x = self.vectors(inputs, used)[local]
        traces: dict[str, list] = {"f": [], "b": []}
        states = np.concatenate(
            [self._direction(s, x @ self.w[f"in_{s}"] + self.w[f"bias_{s}"], mask, traces[s]) for s in "fb"], axis=2
        )
        share, pooled, score = self._pool(states, mask)
        error = ((_sigmoid(score) - labels) / len(chosen)).astype(np.float32)
        grad = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
        d_pooled = error[:, None] * self.w["out"]
        along = np.einsum("bh,bth->bt", d_pooled, states)
        d_focus = share * (along - (share * along).sum(axis=1, keepdims=True))
        grad["attend"] = np.einsum("bt,bth->h", d_focus, states)
        d_states = share[:, :, None] * d_pooled[:, None] + d_focus[:, :, None] * self.w["attend"]
        d_x = np.zeros_like(x)
        for i, s in enumerate("fb"):
            u, w_in = self.w[f"state_{s}"], self.w[f"in_{s}"]
            d_u, d_in, d_bias = np.zeros_like(u), np.zeros_like(w_in), np.zeros(3 * STATE, np.float32)
            d_state = np.zeros((len(chosen), STATE), np.float32)
            for t, state, update, reset, new, inner, m in reversed(traces[s]):
                d_next = d_state + d_states[:, t, i * STATE : (i + 1) * STATE]
                d_new = d_next * m * (1 - update) * (1 - new**2)
                d_update = d_next * m * (state - new) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                to_state = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                to_input = np.concatenate([d_update, d_reset, d_new], axis=1)
                d_u += state.T @ to_state
                d_in += x[:, t].T @ to_input
                d_bias += to_input.sum(axis=0)
                d_x[:, t] += to_input @ w_in.T
                d_state = d_next * (1 - m * (1 - update)) + to_state @ u.T
            grad |= {f"state_{s}": d_u, f"in_{s}": d_in, f"bias_{s}": d_bias}
        d_used = np.zeros((len(used), INPUT), np.float32)
        np.add.at(d_used, local.ravel(), (d_x * mask[:, :, None]).reshape(-1, INPUT))
        grad["word"], grad["piece"] = np.zeros_like(self.w["word"]), np.zeros_like(self.w["piece"])
        np.add.at(grad["word"], inputs.row[used], d_used)
        size = inputs.size[used]
        d_pieces = np.repeat(d_used / size[:, None].astype(np.float32), size, axis=0)
        for pieces in inputs.pieces_of(used)[0].T:
            np.add.at(grad["piece"], pieces, d_pieces)
        return grad


def train_network(texts: pa.Array, labels: np.ndarray, toxic_share: float, seed: int = 5) -> Network:
    """Fit a network to labelled texts; ``toxic_share`` is the share of toxic texts to expect."""
    network, draw = Network(seed), np.random.default_rng(seed)
    inputs = Inputs(split_words(texts, lower=True, between=~LETTERS))
    toxic = labels[inputs.text] == 1
    if not toxic.any() or toxic.all():
        network.cut = -20.0 if toxic.any() else 20.0
        return network
    first = np.flatnonzero(np.diff(inputs.text, prepend=-1))
    count = np.diff(np.append(first, len(inputs.text)))
    one_toxic = toxic[first]
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.w.items()}
    step = 0
    epochs = max(EPOCHS, -(-LEAST_STEPS * BATCH // (2 * len(first))))
    for epoch in range(epochs):
        any_window = first + (draw.random(len(first)) * count).astype(np.int64)
        if epoch < epochs // 2:  # until the scores mean something
            chosen = np.concatenate([any_window, first + (draw.random(len(first)) * count).astype(np.int64)])
        else:
            by_score = np.lexsort([network.window_scores(inputs), inputs.text])
            top = by_score[np.append(first[1:], len(inputs.text)) - 1]
            chosen = np.concatenate([top, any_window[~one_toxic]])
        chosen = draw.permutation(chosen)
        for a in range(0, len(chosen), BATCH):
            part = chosen[a : a + BATCH]
            step += 1
            for k, g in network.gradient(inputs, part, toxic[part]).items():
                mean, square = moment[k]
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                rate = RATE * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                network.w[k] -= rate * mean / (np.sqrt(square) + 1e-7)
    top = np.full(len(texts), -30.0)
    np.maximum.at(top, inputs.text, network.window_scores(inputs))
    network.cut = best_cut(top, labels, toxic_share)
    return network


def best_cut(scores: np.ndarray, labels: np.ndarray, toxic_share: float) -> float:
    """The score from which on calling a text toxic gives the best F1 at the expected share."""
    order = np.argsort(-scores, kind="stable")
    hit = np.cumsum(labels[order] == 1) / max(1, (labels == 1).sum()) * toxic_share
    wrong = np.cumsum(labels[order] == 0) / max(1, (labels == 0).sum()) * (1 - toxic_share)
    best = int(np.argmax(2 * hit / (hit + wrong + toxic_share)))
    following = scores[order[min(best + 1, len(order) - 1)]]
    return float((scores[order[best]] + following) / 2)


def train_toxicity(docs: DataFrame, labels: DataFrame) -> Network:
    """Learn from at most ``TRAIN_PER_CLASS`` documents of each class of ``labels.toxic``."""
    share = labels.filter(F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
    sample = labelled_documents(docs, labels, "toxic", TRAIN_PER_CLASS).orderBy("doc_id").toArrow()
    return train_network(sample.column("text").combine_chunks(), sample.column("label").to_numpy(), share or 0.0)


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` for every row of ``docs``; a text without words scores 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = shared.value.text_scores(part.column("text"))
                predicted = pa.array((score >= CUT).astype(np.int32))
                yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": score, "predicted": predicted})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double, predicted int")
