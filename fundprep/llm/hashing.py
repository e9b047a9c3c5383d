"""Hashing the words of whole Arrow columns, and adding up fixed-size tables.

Texts are read as bytes: all words of a batch are found and hashed with a few
array operations, without a Python object for each word. Long texts are worked
off in pieces cut between words, so memory doesn't grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = frozenset(b" \t\n\x0b\x0c\r")
#: Everything in ASCII but digits and letters.
NOT_WORD = frozenset(range(128)) - frozenset(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
LINE_END = frozenset(b"\n")

PIECE = 1 << 17
ODD = np.uint64(0x9E3779B97F4A7C15)
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


CODES = mixed(np.arange(1, 257, dtype=np.uint64) * ODD)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    base = int(ODD)
    up = powers(base, 0x1000)
    down = powers(pow(base, -1, 1 << 64), 0x1000)

    @classmethod
    def reach(cls, n: int) -> None:
        if n > len(cls.up):
            cls.up = powers(cls.base, n)
            cls.down = powers(pow(cls.base, -1, 1 << 64), n)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, end to end, and where each begins."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, breaks: frozenset[int] = SPACES, fold: bool = True
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words: the longest runs without a byte of ``breaks``.

    Returns each word's hash and first byte, and for every text the number of
    words before it (one entry more than texts). ``fold`` lower-cases A-Z."""
    if not len(texts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(1, np.int64)
    data, offsets = text_bytes(texts)
    inside = np.ones(256, bool)
    inside[list(breaks)] = False
    hashes, firsts, at = [], [], 0
    while at < len(data):
        end = piece_end(data, offsets, at, inside)
        piece = data[at:end]
        word = inside[piece]
        cuts = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[cuts] = word[cuts]
        ends = word.copy()
        ends[:-1] &= ~word[1:]
        cuts = cuts[cuts > 0] - 1
        ends[cuts] = word[cuts]
        begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        Powers.reach(len(piece))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(CODES[FOLDED[piece] if fold else piece] * Powers.up[:len(piece)], out=sums[1:])
        hashes.append(mixed((sums[ends] - sums[begins]) * Powers.down[begins] + (ends - begins).astype(np.uint64)))
        firsts.append(begins + at)
        at = end
    first = np.concatenate(firsts) if firsts else np.zeros(0, np.int64)
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), first, np.searchsorted(first, offsets)


def piece_end(data: np.ndarray, offsets: np.ndarray, at: int, inside: np.ndarray) -> int:
    """Where to cut after about PIECE bytes: at the next break or text."""
    end = at + PIECE
    while end < len(data):
        found = np.flatnonzero(~inside[data[end:end + PIECE]])
        text = offsets[np.searchsorted(offsets, end)]
        stop = end + (found[0] if len(found) else PIECE)
        if text <= stop:
            return int(text)
        if len(found):
            return int(stop)
        end += PIECE
    return len(data)


def runs(hashes: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n`` words in a row within a text; a text with fewer
    words, but not none, has one run of them all. Returns the runs, and for
    every text the number of runs before it."""
    sizes = np.diff(starts)
    counts = np.where(sizes >= n, sizes - n + 1, np.minimum(sizes, 1))
    begins = np.concatenate(([0], np.cumsum(counts)))
    text = np.repeat(np.arange(len(sizes)), counts)
    place = starts[:-1][text] + np.arange(begins[-1]) - begins[:-1][text]
    padded = np.append(hashes, np.zeros(n, np.uint64))
    total = np.zeros(len(place), np.uint64)
    short = np.minimum(sizes, n)[text]
    for i in range(n):
        total = total * ODD + np.where(i < short, padded[place + i], np.uint64(0))
    return mixed(total + short.astype(np.uint64)), begins


def summed(tables: DataFrame) -> DataFrame:
    """Adds up equally long arrays: ``tables`` has rows of (part int, counts
    binary of 64-bit integers), and the result one row for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch[0].to_pylist(), batch[1]):
                more = np.frombuffer(counts.as_buffer(), np.int64)
                totals[part] = totals[part] + more if part in totals else more
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
            ["part", "counts"])

    return tables.repartition(F.col("part")).mapInArrow(run, "part int, counts binary")


def table_parts(table: np.ndarray, size: int) -> pa.RecordBatch:
    """An array of 64-bit integers in numbered parts of ``size``, for ``summed``."""
    parts = [table[i:i + size].astype(np.int64).tobytes() for i in range(0, len(table), size)]
    return pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                      ["part", "counts"])


def collected(tables: DataFrame, n: int, size: int) -> np.ndarray:
    """The sum of all tables of ``n`` numbers as one array on the driver."""
    out = np.zeros(n, np.int64)
    for part, counts in summed(tables).collect():
        out[part * size:part * size + size] = np.frombuffer(counts, np.int64)
    return out


def small_batches(batches: Iterator[pa.RecordBatch], text: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text
    is a batch of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch[batch.schema.get_field_index(text)])
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
