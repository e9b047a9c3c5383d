"""Removing repeated passages of lines.

Every passage of over 50 words that two places share line by line is found,
whatever surrounds it: from each line on, and back from each line, the shortest
run of lines with more than 50 words is compared across all documents. A shared
passage is made up of such runs, so together they cover it to its last line.

Shorter repeats are found by content-defined chunks. A rolling hash over each
line and the next decides where a chunk begins, so boundaries depend on the
lines around them only. A line of 25 words or more is a chunk of its own, and
other chunks count if they have several lines and 12 words. Shorter ones, such
as a common closing line, stay.

Of equal runs or chunks the first (by doc_id, then place) stays and the others
are cut out. Equal 128-bit digests of their lines find them, so whole texts needn't
be shuffled for this. What overlaps is joined to one repeat, and its bytes are
compared with those of the passage that stays before it is cut; only blank lines
between lines don't matter. A repeat that differs stays whole.

Odd input: NULL, empty and blank texts stay as they are, and so do rows without
a doc_id. Rows that repeat a doc_id and text are one document. Of different texts with
one doc_id, each loses only what it holds itself. In a text that
repeats a line over and over, the first run of over 50 words stays. A document
of which nothing is left has an empty text. All columns are kept; n_chars, where
there is one, is set to the new length, and chunks_removed is replaced. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from fundprep.llm.hashing import LINE_END, ODD, SPACES, Powers, mixed, small_batches, text_bytes, word_hashes
from fundprep.llm.tables import corpus_table, kept

IS_SPACE = np.zeros(256, bool)
IS_SPACE[list(SPACES)] = True


def long_runs(words: np.ndarray, text: np.ndarray, passage_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the shortest runs with more than ``passage_words``
    words from each line on, and back from each line, within its text."""
    before = np.concatenate(([0], np.cumsum(words)))
    lines = np.arange(len(words))
    ends = np.searchsorted(before, before[:-1] + passage_words + 1)
    begins = np.searchsorted(before, before[1:] - passage_words - 1, "right") - 1
    first, end = np.concatenate((lines, begins)), np.concatenate((ends, lines + 1))
    inside = (first >= 0) & (end <= len(words))
    first, end = first[inside], end[inside]
    inside = text[first] == text[end - 1]
    return first[inside], end[inside]


def chunks_of_lines(lines: np.ndarray, words: np.ndarray, last: np.ndarray, mean_lines: int, long_words: int,
                    least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and end of the content-defined chunks that count."""
    following = np.where(last, np.uint64(0), np.append(lines[1:], np.uint64(0)))
    is_long = words >= long_words
    new = mixed(lines + following * ODD) % np.uint64(mean_lines) == 0
    new |= is_long | np.append(True, last[:-1] | is_long[:-1])
    first = np.flatnonzero(new)
    end = np.append(first[1:], len(lines))
    counts = is_long[first] | (end - first > 1) & (np.add.reduceat(words, first) >= least_words)
    return first[counts], end[counts]


def passage_places(texts: pa.Array, mean_lines: int, long_words: int, least_words: int, passage_words: int
                   ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text number, first byte and end (in all texts' bytes) of everything
    that is compared, and its digest as two numbers."""
    data, offsets = text_bytes(texts)
    lines, first, starts = word_hashes(texts, LINE_END, fold=False)
    if not len(lines):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((2, 0), np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    last = np.append(text[1:] != text[:-1], True)
    begins = ~IS_SPACE[data]
    begins[1:] &= IS_SPACE[data[:-1]]
    begins[first] = ~IS_SPACE[data[first]]
    words = np.add.reduceat(begins.astype(np.int64), first)
    ends = np.append(first[1:], len(data))
    ends[last] = offsets[1:][text[last]]

    places = zip(long_runs(words, text, passage_words),
                 chunks_of_lines(lines, words, last, mean_lines, long_words, least_words))
    a, b = (np.concatenate(x) for x in places)
    a, b = np.divmod(np.unique(a * (len(lines) + 1) + b), len(lines) + 1)

    raw = data.tobytes()
    digests = np.frombuffer(b"".join([hashlib.blake2b(raw[i:j].rstrip(b"\n"), digest_size=16).digest()
                                      for i, j in zip(first.tolist(), ends.tolist())]), np.uint64).reshape(-1, 2).T
    Powers.reach(len(lines) + 1)
    sums = np.zeros((2, len(lines) + 1), np.uint64)
    np.cumsum(digests * Powers.up[:len(lines)], axis=1, out=sums[:, 1:])
    digest = mixed((sums[:, b] - sums[:, a]) * Powers.down[a] + (b - a).astype(np.uint64))
    return text[a], first[a], ends[b - 1], digest.view(np.int64)


def passages(docs: DataFrame, mean_lines: int, long_words: int, least_words: int, passage_words: int) -> DataFrame:
    """(doc_id, first, end, high, low): every run and chunk that is compared,
    by bytes of its text, with its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, offsets = text_bytes(batch["text"])
            text, first, end, (high, low) = passage_places(batch["text"], mean_lines, long_words, least_words, passage_words)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text)), pa.array((first - offsets[text]).astype(np.int32)),
                 pa.array((end - offsets[text]).astype(np.int32)), pa.array(high), pa.array(low)],
                ["doc_id", "first", "end", "high", "low"])

    return docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        run, "doc_id long, first int, end int, high long, low long")


def repeats(found: DataFrame) -> DataFrame:
    """(doc_id, first, end, source, source_first, source_end): every place that
    repeats an earlier one, the source. Overlapping repeats of one place are one."""
    equal = Window.partitionBy("high", "low").orderBy("doc_id", "first")
    found = found.withColumn("kept", F.first(F.struct("doc_id", "first", "end")).over(equal))
    # What overlaps the copy that stays is no repeat of it.
    places = (found.where("doc_id <> kept.doc_id OR first >= kept.end").groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "end", "kept.doc_id", F.col("kept.first").alias("source_first"),
                               F.col("kept.end").alias("source_end"))).alias("places")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = pc.list_parent_indices(batch["places"]).to_numpy()
            first, end, source, source_first, source_end = (
                c.to_numpy().astype(np.int64) for c in batch["places"].flatten().flatten())
            if not len(row):
                continue
            shift, longer = source_first - first, (source_end - source_first) - (end - first)
            order = np.lexsort((first, longer, shift, source, row))
            row, first, end, source, shift, longer = (x[order] for x in (row, first, end, source, shift, longer))
            group = np.append(0, np.cumsum(np.any([x[1:] != x[:-1] for x in (row, source, shift, longer)], axis=0))) << 32
            reach = np.maximum.accumulate(group + end)
            new = np.flatnonzero(np.append(True, group[1:] + first[1:] > reach[:-1]) | (longer != 0))
            last = np.append(new[1:], len(row)) - 1
            ends = np.where(longer[new] != 0, end[new], reach[last] - group[last])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(row[new])), pa.array(first[new]), pa.array(ends), pa.array(source[new]),
                 pa.array(first[new] + shift[new]), pa.array(ends + shift[new] + longer[new])],
                ["doc_id", "first", "end", "source", "source_first", "source_end"])

    return places.mapInArrow(
        run, "doc_id long, first long, end long, source long, source_first long, source_end long")


def originals(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """(source, source_first, source_end, original) with the bytes of all
    sources. Different texts with one doc_id give a row each."""
    wanted = (repeated.groupBy(F.col("source").alias("doc_id"))
              .agg(F.collect_set(F.struct("source_first", "source_end")).alias("wanted")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            for doc, text, ranges in zip(batch["doc_id"].to_pylist(), batch["text"], batch["wanted"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                first, end = (c.to_numpy() for c in ranges.values.flatten())
                # Ranges of one text may overlap, so their bytes are passed on in parts.
                part = np.cumsum(end - first) >> 21
                for some in np.split(np.arange(len(first)), np.flatnonzero(np.diff(part)) + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([doc] * len(some), pa.int64()), pa.array(first[some]), pa.array(end[some]),
                         pa.array([data[a:b] for a, b in zip(first[some], end[some])], pa.binary())],
                        ["source", "source_first", "source_end", "original"])

    found = docs.select(F.col("doc_id").cast("long"), "text").join(wanted.hint("merge"), "doc_id").mapInArrow(
        run, "source long, source_first long, source_end long, original binary")
    return found.distinct()


def same_lines(a: bytes, b: bytes) -> bool:
    """Whether two passages are equal but for blank lines."""
    return a == b or re.sub(b"\n+", b"\n", a).strip(b"\n") == re.sub(b"\n+", b"\n", b).strip(b"\n")


@F.pandas_udf(StructType().add("text", StringType()).add("passages", IntegerType()))
def without(text: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    """The texts without those ranges of bytes that equal their originals. Ranges
    may overlap; the second column tells how many separate passages were cut."""

    def cut(text: str | None, ranges: np.ndarray | None) -> tuple[str | None, int]:
        if text is None or ranges is None:
            return text, 0
        data, at, left, n = text.encode(), -1, [], 0
        equal = {(r["first"], r["end"]) for r in ranges if same_lines(data[r["first"]:r["end"]], r["original"])}
        if not equal:
            return text, 0
        for first, end in sorted(equal):
            if first > at:
                left.append(data[max(at, 0):first])
                n += 1
            at = max(at, end)
        rest = b"".join([*left, data[at:]])
        return (rest.rstrip(b"\n") if at >= len(data) else rest).decode(), n

    return pd.DataFrame([cut(t, c) for t, c in zip(text, cuts)], columns=["text", "passages"])


def remove_repeated_chunks(docs: DataFrame, mean_lines: int = 3, long_words: int = 25, least_words: int = 12,
                           passage_words: int = 50) -> DataFrame:
    """``docs`` (doc_id, text, ...) without passages that an earlier document,
    or an earlier place, has; ``chunks_removed`` tells how many were cut."""
    repeated = kept(repeats(passages(docs, mean_lines, long_words, least_words, passage_words)), "repeats")
    cuts = (repeated.join(originals(docs, repeated).hint("merge"), ["source", "source_first", "source_end"])
            .groupBy("doc_id").agg(F.collect_list(F.struct("first", "end", "original")).alias("cuts")))
    cut = (docs.select("doc_id", F.struct("*").alias("row")).join(cuts, "doc_id", "left")
           .select("row", without("row.text", "cuts").alias("cut")))
    new = {"text": F.col("cut.text"),
           "n_chars": F.when(F.col("cut.passages") == 0, F.col("row")["n_chars"]).otherwise(F.length("cut.text"))}
    return cut.select(*(new.get(f.name, F.col("row")[f.name]).cast(f.dataType).alias(f.name)
                        for f in docs.schema if f.name != "chunks_removed"), F.col("cut.passages").alias("chunks_removed"))


def line_dedup_job(spark: SparkSession, base: str) -> DataFrame:
    """The documents without repeated passages."""
    return remove_repeated_chunks(corpus_table(spark, base, "documents"))
