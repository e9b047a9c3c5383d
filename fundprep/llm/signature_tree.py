"""Trees of token bitmaps that find overlapping sets.

A leaf is one set's bitmap; a node above it holds the bitmaps of up to eight
children combined with OR, and the range of their sizes. Two trees (or one
with itself) are walked from the top in pairs of nodes. A pair whose sizes
lie too far apart, or whose common bits allow too small an overlap, is
dropped with all that is below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

FANOUT = 8
WIDEST = 1 << 15


def bitmap(tokens: np.ndarray, width: int | None = None) -> np.ndarray:
    """The set's bitmap, with one to two bits for each token."""
    width = width or width_for(len(tokens))
    bits = np.zeros(width, bool)
    bits[(tokens & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits).view(np.uint64)


def width_for(size: int) -> int:
    return min(WIDEST, max(256, 1 << int(size - 1).bit_length()))


def folded(marks: np.ndarray) -> np.ndarray:
    """Bitmaps of half the width."""
    half = marks.shape[-1] // 2
    return marks[..., :half] | marks[..., half:]


class Tree:
    """A signature tree over equally wide bitmaps (rows of ``marks``) of sets
    with ``sizes`` tokens."""

    def __init__(self, marks: np.ndarray, sizes: np.ndarray) -> None:
        # Bitmaps that begin alike are often alike, so they become neighbours.
        self.order = np.lexsort(marks[:, :4].T)
        marks, sizes = marks[self.order], sizes[self.order]
        # Tokens beyond the set's bits share a bit with another one.
        extra = sizes - np.bitwise_count(marks).sum(1).astype(np.int64)
        self.levels = [(marks, sizes, sizes, extra)]
        while len(marks) > 1:
            cuts = np.arange(0, len(marks), FANOUT)
            marks, low, high, extra = self.levels[-1]
            marks = np.bitwise_or.reduceat(marks, cuts)
            self.levels.append((marks, np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts),
                                np.maximum.reduceat(extra, cuts)))


def close_pairs(a: Tree, b: Tree, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets, one of each tree, whose Jaccard similarity may reach
    ``percent``. With one tree twice, every pair comes once."""
    top = max(len(a.levels), len(b.levels)) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, i, j = stack.pop()
        at_a, at_b = min(level, len(a.levels) - 1), min(level, len(b.levels) - 1)
        marks_a, low_a, high_a, extra_a = a.levels[at_a]
        marks_b, low_b, high_b, extra_b = b.levels[at_b]
        near = (100 * high_a[i] >= percent * low_b[j]) & (100 * high_b[j] >= percent * low_a[i])
        i, j = i[near], j[near]
        common = np.bitwise_count(marks_a[i] & marks_b[j]).sum(1).astype(np.int64)
        most = np.minimum(common + np.minimum(extra_a[i], extra_b[j]), np.minimum(high_a[i], high_b[j]))
        near = (100 + percent) * most >= percent * (low_a[i] + low_b[j])
        i, j = i[near], j[near]
        if not len(i):
            continue
        if level == 0:
            if a is b:
                i, j = i[i < j], j[i < j]
            yield from zip(a.order[i].tolist(), b.order[j].tolist())
            continue
        step_a, step_b = (FANOUT if at_a == level else 1), (FANOUT if at_b == level else 1)
        below_a, below_b = np.arange(step_a), np.arange(step_b)
        i = np.repeat((i[:, None] * step_a + below_a), step_b, axis=1).ravel()
        j = np.tile((j[:, None] * step_b + below_b), (1, step_a)).ravel()
        next_a, next_b = min(level - 1, len(a.levels) - 1), min(level - 1, len(b.levels) - 1)
        there = (i < len(a.levels[next_a][0])) & (j < len(b.levels[next_b][0]))
        if a is b:
            there &= i <= j
        i, j = i[there], j[there]
        for at in range(0, len(i), 8192):
            stack.append((level - 1, i[at:at + 8192], j[at:at + 8192]))
