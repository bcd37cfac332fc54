"""Local alignment (Smith-Waterman) of many short word sequences at once."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1
_PLACE = 2**24  # a cell holds its score times this, plus the column where its alignment began
CELLS = 1_000_000


def padded(words: np.ndarray, start: np.ndarray, length: np.ndarray, fill: int) -> np.ndarray:
    """Rows of ``words[start:start + length]``, filled up with ``fill`` to the longest."""
    width = np.arange(max(int(length.max(initial=0)), 1))
    inside = width < length[:, None]
    return np.where(inside, words[np.where(inside, start[:, None] + width, 0)], np.uint64(fill))


def local_alignment(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``a`` with the same row of ``b``.

    Returns its score and where it begins and ends (exclusive) in ``b``. Equal words score
    ``MATCH``, changed ones ``MISMATCH``, and inserted or missing ones ``GAP`` each. Rows are
    filled up with values that occur in neither.
    """
    n, width = b.shape
    column = np.arange(width + 1, dtype=np.int64)
    slope = column * (-GAP * _PLACE)
    above = np.tile(column, (n, 1))  # score 0, beginning here
    best, end = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for i in range(a.shape[1]):
        step = np.where(a[:, i, None] == b, MATCH * _PLACE, MISMATCH * _PLACE)
        here = np.empty_like(above)
        here[:, 0] = 0
        here[:, 1:] = np.maximum(above[:, :-1] + step, above[:, 1:] + GAP * _PLACE)
        here = np.maximum.accumulate(here + slope, axis=1) - slope
        above = np.where(here < _PLACE, column, here)
        at = above.argmax(axis=1)
        top = above[np.arange(n), at]
        better = top // _PLACE > best // _PLACE
        best, end = np.where(better, top, best), np.where(better, at, end)
    return best // _PLACE, best % _PLACE, end
