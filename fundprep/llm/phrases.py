"""Fixed phrases: words that occur together more often than apart, by language.

Texts end a piece at ``. , ; : ! ?`` and at line ends, and phrases stay within a
piece. The counts come from many small indexes, one for each language and few
megabytes of text:

1. Each shard of texts becomes a list of word numbers, with the words beside it.
2. Shards list their word pairs with counts. Pairs are added up over all shards;
   a phrase that is frequent anywhere consists of frequent pairs only.
3. In each shard, an index over word numbers keeps the places of every phrase
   together as an interval of rows. It is extended by one word at a time, to the
   right and to the left in turn, through frequent pairs only, down to the longest
   phrase. The counts are added up over all shards.
4. Every phrase is compared with the parts it can be cut into.

Only word pairs of all texts and the words themselves are shuffled once; longer
phrases are few. No step holds more than one shard.

Odd input: NULL texts are empty, and a NULL language is ``und``. A text without
any end of a piece is one piece, whatever its length. Repeated rows count as often
as they occur. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.llm.hashing import FOLDED, mixed, small_batches, text_bytes, word_hashes
from fundprep.llm.tables import corpus_table, kept

PIECE_END = frozenset(b".,;:!?\n\x0b\x0c\r")
BREAKS = PIECE_END | frozenset(b" \t")
LONGEST = 4
LEAST = 30
COVERED_PERCENT = 80
SHARD_BYTES = 12 << 20
RANKING_PARTS = 64
#: A task reads all shards of a file at once.
SHARDS_PER_FILE = 4
SHARDS = "lang string, n_words long, words array<string>, places binary"


def is_in(breaks: frozenset[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(breaks)] = True
    return table


def numbered(texts: pa.Array) -> tuple[pa.Array, np.ndarray, int]:
    """The different words of some texts, their numbers from 1 in the order of
    the texts with a 0 between pieces, and the number of all words."""
    data, offsets = text_bytes(texts)
    hashes, firsts, starts = word_hashes(texts, BREAKS)
    _, shown, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    stops = np.union1d(np.flatnonzero(is_in(BREAKS)[data]), offsets)
    begins = firsts[shown]
    ends = stops[np.searchsorted(stops, begins, "right")]
    words = pa.array([FOLDED[data[a:b]].tobytes() for a, b in zip(begins, ends)], pa.binary()).cast(pa.string())
    piece = np.searchsorted(np.flatnonzero(is_in(PIECE_END)[data]), firsts)
    piece += np.repeat(np.arange(len(texts)), np.diff(starts))
    cuts = np.flatnonzero(np.diff(piece)) + 1
    return words, np.insert(numbers.astype(np.int32) + 1, cuts, 0), len(hashes)


def shards(docs: DataFrame) -> DataFrame:
    """(shard, lang, n_words, words, places): the texts of ``docs`` (lang, text)
    as word numbers, in parts of about SHARD_BYTES and one language."""

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        some, size = [], 0
        for batch in small_batches(batches, "text"):
            some.append(batch)
            size += batch["text"].nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(some)
                some, size = [], 0
        if some:
            yield pa.Table.from_batches(some)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches):
            for lang in table["lang"].unique().to_pylist():
                texts = table.filter(pc.equal(table["lang"], lang))["text"].cast(pa.large_string())
                words, numbers, n = numbered(pa.concat_arrays(texts.chunks))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang]), pa.array([n]), pa.ListArray.from_arrays([0, len(words)], words),
                     pa.array([numbers.tobytes()])], ["lang", "n_words", "words", "places"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return texts.mapInArrow(run, SHARDS).withColumn("shard", F.monotonically_increasing_id())


class PhraseIndex:
    """The Burrows-Wheeler transform of a list of word numbers, read in bulk.

    Rows are places in the list, sorted by the phrase there, so every phrase is an
    interval of rows. The words right before or after those places split it into
    the intervals of all phrases that are one word longer."""

    def __init__(self, numbers: np.ndarray):
        self.numbers = np.concatenate(([0], numbers, [0]))
        first = np.flatnonzero(self.numbers)
        self.first = self.last = first[np.argsort(self.numbers[first], kind="stable")]
        self.interval = self.numbers[self.first].astype(np.int64)

    def extend(self, side: int, keep: np.ndarray | None = None) -> None:
        """Adds a word at the right (1) or left (-1) of every phrase: each interval
        falls into one for each word found there. ``keep`` says where pairs of
        words may begin."""
        edge = self.last if side == 1 else self.first
        beside = self.numbers[edge + side]
        rows = beside > 0
        if keep is not None:
            rows &= keep[np.minimum(edge, edge + side)]
        rows = np.flatnonzero(rows)
        pair = self.interval[rows] << 32 | beside[rows]
        order = np.argsort(pair, kind="stable")
        rows, pair = rows[order], pair[order]
        self.first, self.last = self.first[rows], self.last[rows]
        if side == 1:
            self.last = self.last + 1
        else:
            self.first = self.first - 1
        self.interval = np.cumsum(np.concatenate(([True], pair[1:] != pair[:-1]))[:len(pair)])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """One place of each phrase, and how often it occurs."""
        starts = np.flatnonzero(np.diff(self.interval, prepend=-1))
        return self.first[starts], np.diff(np.append(starts, len(self.interval)))


def pairs(texts: DataFrame) -> DataFrame:
    """(pair, shard, place, n): the word pairs of every shard by a hash of both
    words, with one place and the count of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, words, numbers in zip(batch["shard"], batch["words"], batch["places"]):
                index = PhraseIndex(np.frombuffer(numbers.as_buffer(), np.int32))
                index.extend(1)
                place, n = index.phrases()
                hashes = np.append(np.uint64(0), word_hashes(words.values, BREAKS)[0])
                pair = mixed(hashes[index.numbers[place]]) + hashes[index.numbers[place + 1]]
                for at in range(0, len(n), 1 << 16):
                    some = slice(at, at + (1 << 16))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(pair[some].view(np.int64)), pa.array(np.full(len(n[some]), shard.as_py())),
                         pa.array(place[some].astype(np.int32)), pa.array(n[some].astype(np.int32))],
                        ["pair", "shard", "place", "n"])

    return texts.select("shard", "words", "places").mapInArrow(run, "pair long, shard long, place int, n int")


def longer_phrases(texts: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, n) of the words, frequent pairs and longer phrases made of
    these, for each shard. ``texts`` has one place of every frequent pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words, numbers, frequent in zip(*(batch[c] for c in ("lang", "words", "places", "frequent"))):
                words, index = words.values, PhraseIndex(np.frombuffer(numbers.as_buffer(), np.int32))
                keep = None
                for length in range(1, longest + 1):
                    if length > 1:
                        index.extend(1 if length % 2 == 0 else -1, keep)
                    if length == 2:
                        chosen = np.zeros(len(index.numbers), bool)
                        if frequent.is_valid:
                            chosen[frequent.values.to_numpy()] = True
                        chosen = np.isin(index.interval, index.interval[chosen[index.first]])
                        keep = np.zeros(len(index.numbers), bool)
                        keep[index.first[chosen]] = True
                        index.first, index.last, index.interval = (
                            x[chosen] for x in (index.first, index.last, index.interval))
                    place, n = index.phrases()
                    for at in range(0, len(n), 1 << 16):
                        some = place[at:at + (1 << 16)]
                        parts = [words.take(pa.array(index.numbers[some + i] - 1)) for i in range(length)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang.as_py()] * len(some)), pc.binary_join_element_wise(*parts, " "),
                             pa.array(n[at:at + (1 << 16)])], ["lang", "phrase", "n"])

    return texts.select("lang", "words", "places", "frequent").mapInArrow(run, "lang string, phrase string, n long")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, length, a) of all phrases of up to ``longest`` words that
    occur ``least`` times or more, and (lang, n) with the number of all words."""
    texts = kept(shards(docs), "phrase-shards", SHARDS_PER_FILE)
    total = F.sum("n").over(Window.partitionBy("pair"))
    frequent = (pairs(texts).withColumn("total", total).where(F.col("total") >= least)
                .groupBy("shard").agg(F.collect_list("place").alias("frequent")))
    counts = (longer_phrases(texts.join(kept(frequent, "frequent-pairs"), "shard", "left"), longest)
              .groupBy("lang", "phrase").agg(F.sum("n").alias("a")).where(F.col("a") >= least)
              .withColumn("length", F.length("phrase") - F.length(F.replace("phrase", F.lit(" "))) + 1))
    return kept(counts, "frequent-phrases"), texts.groupBy("lang").agg(F.sum("n_words").alias("n"))


def part(of: Column | str, first: Column | int, length: Column | int) -> Column:
    """Some words of a phrase, from the ``first`` (counted from 1) on."""
    return F.array_join(F.slice(F.split(of, " "), first, length), " ")


def collocations(docs: DataFrame, top: int = 2000, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): every language's ``top`` phrases
    of two words or more in ``docs`` (lang, text).

    A phrase with count ``a`` whose parts occur ``l`` and ``r`` times scores
    floor(2000000 * a / (l + r)), at the cut where that is lowest. Phrases that
    mostly occur within a longer one are left out."""
    counts, sizes = frequent_phrases(docs, longest, least)
    phrases = counts.where("length > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), part("phrase", F.lit(1), F.col("k")).alias("words")),
        F.struct(F.lit(1).alias("side"), part("phrase", F.col("k") + 1, F.col("length") - F.col("k")).alias("words"))
    )).alias("part")).select("lang", "phrase", "a", "k", "part.*")
    known = counts.select("lang", F.col("phrase").alias("words"), F.col("a").alias("of_part"))
    side = lambda i: F.max(F.when(F.col("side") == i, F.col("of_part")))
    scored = (sides.join(known, ["lang", "words"]).groupBy("lang", "phrase", "a", "k").agg(side(0).alias("l"), side(1).alias("r"))
              .withColumn("score", F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    inner = (counts.where("length > 2").withColumn("words", F.explode(F.sequence(F.lit(2), F.col("length") - 1)))
             .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("words") + 1)))
             .groupBy("lang", part("phrase", F.col("first"), F.col("words")).alias("phrase"))
             .agg(F.max("a").alias("longer")))
    covered = F.col("longer").cast("decimal(20, 0)") * 100 >= F.col("a").cast("decimal(20, 0)") * COVERED_PERCENT
    left = scored.join(inner, ["lang", "phrase"], "left").where(F.col("longer").isNull() | ~covered)
    # A language's first phrases are among the first of its parts, so no task ranks all of them.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    ranked = left
    for keys in (["lang", part_of], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), F.col("phrase"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, base: str) -> DataFrame:
    """The fixed phrases of every language in the documents."""
    return collocations(corpus_table(spark, base, "documents"))
