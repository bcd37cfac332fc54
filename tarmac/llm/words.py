"""Words of a column of texts as arrays of 64-bit hashes.

A word is a run of characters other than space and the control characters 9 to 13.
Texts are read straight from their Arrow buffer, a megabyte or two at a time, so that memory
stays bounded by the longest single text whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_500_000
SPACES = b" \t\n\x0b\x0c\r"

_BYTE = np.arange(256)
#: Byte values of ASCII letters and digits and of all characters beyond ASCII.
LETTERS = (_BYTE >= 128) | ((_BYTE | 32) >= 97) & ((_BYTE | 32) <= 122) | (_BYTE >= 48) & (_BYTE <= 57)
_IS_SPACE = np.isin(np.arange(256), np.frombuffer(SPACES, np.uint8))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, SLICE_BYTES + 1)
            ones = np.ones(1, np.uint64)
            self.up = np.concatenate([ones, np.cumprod(np.full(size - 1, _BASE))])
            self.down = np.concatenate([ones, np.cumprod(np.full(size - 1, _BASE_INVERSE))])
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def hash_spans(raw: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs ``raw[first:last]``."""
    up, down = _POWERS.get(len(raw) + 1)
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[:-1], out=total[1:])
    return mix((total[last] - total[first]) * down[first])


@dataclass
class Words:
    """Words of consecutive texts; ``bounds[i]:bounds[i + 1]`` are those of text ``i``."""

    raw: np.ndarray  # bytes of all texts
    offsets: np.ndarray  # byte offsets of the texts in raw
    first: np.ndarray  # byte where each word begins
    last: np.ndarray  # byte after each word
    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``n``-word runs inside a text, and the index of each run's first word."""
        total = len(self.hashes)
        if total < n:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        run = self.hashes[: total - n + 1].copy()
        for k in range(1, n):
            run *= _STEP
            run += self.hashes[k : total - n + 1 + k]
        room = np.repeat(self.bounds[1:], self.counts())[: total - n + 1]
        at = np.flatnonzero(np.arange(total - n + 1) + n <= room)
        return mix(run[at]), at


def per_text_sum(values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``; empty ranges give 0."""
    total = np.zeros(len(values) + 1, dtype)
    np.cumsum(values, dtype=dtype, out=total[1:])
    return np.diff(total[bounds])


def split_words(
    texts: pa.Array, lower: bool = False, between: np.ndarray = _IS_SPACE, letters: np.ndarray | None = None
) -> Words:
    """Hash the words of one slice of texts. Null texts have no words.

    ``lower`` reads A-Z as a-z; ``between`` tells for each byte value whether it parts words.
    ``letters``, a permutation of the byte values, gives every word another hash.
    """
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = buffers[2] if buffers[2] is not None else b""
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
    if lower:
        raw = _LOWER[raw]
    word = np.zeros(len(raw) + 2, bool)
    word[1:-1] = ~between[raw]
    begins, ends = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
    edges = offsets[(offsets > 0) & (offsets < len(raw))]  # a word never crosses into the next text
    begins[edges] = word[1:-1][edges]
    ends[edges - 1] = word[1:-1][edges - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = hash_spans(raw if letters is None else letters[raw], first, last)
    return Words(raw, offsets, first, last, hashes, np.searchsorted(first, offsets))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``size`` bytes of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes, dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
