"""Toxicity by class-conditional Kneser-Ney language models.

Two models, one of toxic and one of ordinary documents, give each word the
probability of its continuation count: the number of different contexts it
turns up in, here documents, so that a document which repeats a word counts
once. A discount is taken from every count, and what it frees is spread
by backoff counts that both models share and that cover all documents, labelled
or not. Rare words thus weigh the same in both.

A word is judged together with the one before it where several toxic documents
hold the pair. Otherwise both models back off to the single word, so that the
larger one doesn't gain from having seen more pairs.

A document is scored by its length-normalised log-likelihood under the toxic
model less that under the ordinary one: over the whole text, over its most
toxic word (at least an unknown one), pair and 16 words, so a long text doesn't hide an outburst. A logistic curve,
fitted on labelled documents that the counts have not seen, turns these into a
score from 0 to 1.

Words and pairs are counted by their 64-bit hashes in tables that grow with the
vocabulary. The most frequent ones, up to ``common_terms`` of either, are broadcast for
scoring; all others are joined to the documents that hold them, which gives the same
scores. A document belongs to fold crc32(doc_id as text) mod 5. Labels of
fold 0 are never used; fold 4 fits the curve, the others make the counts.

Odd input: NULL, empty and wordless texts get the score of a document without
evidence. Labels that are NULL are ignored; of several for a document, the
largest counts. Without labelled documents of both kinds every score is the
share of toxic ones (0 without any). Repeated rows get equal scores, an empty
table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.hashing import NOT_WORD, ODD, mixed, small_batches, word_hashes
from fundprep.llm.tables import corpus_table, kept

FOLDS = 5
#: Words of half a stretch; a stretch is two halves in a row.
HALF = 8
FEATURES = ["overall", "length", "word", "pair", "stretch"]
#: 2 to this power bits tell which hashes a table may hold. More entries let more through to the join.
FILTER_BITS = 25
#: A pair counts from so many toxic documents on.
PAIR_DOCUMENTS = 5
#: So many counted terms of a task wait in memory for others to be added to them.
WAITING = 1 << 19
#: The share of a pair's probability that comes from documents of both kinds.
SHARED_PAIRS = 0.3


def fold(doc_id: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS, F.lit(0))


def discounted(count: str) -> Column:
    """A continuation count less its discount: 1, 1.75, and 2.5 from 3 on."""
    return F.expr(f"CASE WHEN {count} <= 1 THEN 0D WHEN {count} = 2 THEN 0.25D ELSE {count} - 2.5D END")


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, its text's number, and the number of words before each text."""
    hashes, _, starts = word_hashes(texts, NOT_WORD)
    return hashes, np.repeat(np.arange(len(texts)), np.diff(starts)), starts


def pairs_of(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every pair of neighbours, and the place of its second word."""
    second = np.flatnonzero(text[1:] == text[:-1]) + 1
    return mixed(hashes[second - 1] * ODD + hashes[second]), second


def document_counts(terms: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different term, and how many texts hold it."""
    _, once = np.unique(terms ^ mixed(text.astype(np.uint64) + ODD), return_index=True)
    _, first, counts = np.unique(terms[once], return_index=True, return_counts=True)
    return once[first], counts


def signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def added_up(counts: Iterator[pa.RecordBatch], waiting: int = WAITING) -> Iterator[pa.RecordBatch]:
    """The same counts with equal terms added up, so that a task returns a term once and
    not with every batch of texts that has it. Beyond ``waiting`` different terms it
    returns what it has and starts again. The last column has the counts."""
    held: list[pa.RecordBatch] = []
    for batch in counts:
        held.append(batch)
        if sum(map(len, held)) > waiting:
            held = one_row_per_term(held)
            if sum(map(len, held)) > waiting // 2:
                yield from held
                held = []
    if held:
        yield from one_row_per_term(held)


def one_row_per_term(counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    *term, count = counts[0].schema.names
    table = pa.Table.from_batches(counts).group_by(term, use_threads=False).aggregate([(count, "sum")])
    return table.select([*term, f"{count}_sum"]).rename_columns([*term, count]).combine_chunks().to_batches()


def word_counts(docs: DataFrame, count: str, wanted=None) -> DataFrame:
    """(term, ``count``): in how many of some ``docs`` a word is, in parts to be
    added up; only words that the broadcast filter ``wanted`` lets through, if there is one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, text, _ = words_of(batch["text"])
            if wanted is not None:
                some = may_hold(wanted.value, hashes)
                hashes, text = hashes[some], text[some]
            place, counts = document_counts(hashes, text)
            yield pa.RecordBatch.from_arrays([signed(hashes[place]), pa.array(counts)], ["term", count])

    return docs.select("text").mapInArrow(lambda batches: added_up(counted(batches)), f"term long, {count} long")


def pair_counts(docs: DataFrame, count: str, wanted=None) -> DataFrame:
    """(term, first, second, ``count``) for pairs of words, as word_counts; only
    those that the broadcast filter ``wanted`` lets through, if there is one."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            hashes, text, _ = words_of(batch["text"])
            pairs, second = pairs_of(hashes, text)
            if wanted is not None:
                some = may_hold(wanted.value, pairs)
                pairs, second = pairs[some], second[some]
            place, counts = document_counts(pairs, text[second])
            yield pa.RecordBatch.from_arrays(
                [signed(pairs[place]), signed(hashes[second[place] - 1]), signed(hashes[second[place]]), pa.array(counts)],
                ["term", "first", "second", count])

    return docs.select("text").mapInArrow(
        lambda batches: added_up(counted(batches)), f"term long, first long, second long, {count} long")


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits for ``may_hold`` from the only column of ``hashes``."""
    place = hashes.toDF("h").selectExpr(f"shiftrightunsigned(h, {64 - FILTER_BITS}) AS place")
    found = (place.selectExpr("shiftright(place, 6) AS at", "shiftleft(1L, CAST(place & 63 AS INT)) AS bit")
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table that ``bits`` were made of; never false for one that is."""
    place = hashes >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of labelled documents. Most others are left out before texts are shuffled."""
    key = F.xxhash64(F.col("doc_id").cast("long"))
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(labels.select(key)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = may_hold(wanted.value, batch["key"].to_numpy().view(np.uint64))
            yield batch.select(["doc_id", "text"]).filter(pa.array(some))

    found = (docs.where("doc_id IS NOT NULL").where(fold().between(1, FOLDS - 2))
             .select("doc_id", "text", key.alias("key")).mapInArrow(run, "doc_id long, text string"))
    return kept(found.join(labels.hint("merge"), "doc_id").select("text", "toxic"), "labelled-texts")


def word_evidence(docs: DataFrame, learning: DataFrame) -> tuple[DataFrame, float]:
    """(term, n, value) with log p(word | toxic) - log p(word | ordinary), and
    this difference for all words that no model holds."""
    own = word_counts(learning.where("toxic = 1"), "t").unionByName(
        word_counts(learning.where("toxic = 0"), "o"), allowMissingColumns=True)
    own = kept(own.groupBy("term").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in "to")), "labelled-words")
    t, o, left_t, left_o = own.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in "to"),
                                   *(F.coalesce(F.sum(discounted(c)), F.lit(0.0)) for c in "to")).first()
    free_t, free_o = t - left_t + 1, o - left_o + 1
    held = own.where("t > 1 OR o > 1")  # all others are discounted to nothing
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(held.select("term")))
    backoff = word_counts(docs, "n", wanted).groupBy("term").agg(F.sum("n").alias("n"))
    counts = kept(held.join(backoff, "term"), "word-counts")
    shared = F.col("n") / (counts.agg(F.sum("n")).first()[0] or 1)
    value = F.log((discounted("t") + free_t * shared) / (t + 1)) - F.log((discounted("o") + free_o * shared) / (o + 1))
    return counts.select("term", "n", value.alias("value")), float(np.log(free_t / (t + 1)) - np.log(free_o / (o + 1)))


def pair_evidence(learning: DataFrame, words: DataFrame, unknown: float) -> DataFrame:
    """(term, n, value) for pairs in several toxic documents: what the pair
    says beyond its two words."""
    pairs = kept(pair_counts(learning.where("toxic = 1"), "t").groupBy("term")
                 .agg(F.min("first").alias("first"), F.min("second").alias("second"), F.sum("t").alias("t"))
                 .where(F.col("t") >= PAIR_DOCUMENTS), "toxic-pairs")
    wanted = learning.sparkSession.sparkContext.broadcast(hash_filter(pairs.select("term")))
    ordinary = pair_counts(learning.where("toxic = 0"), "o", wanted).groupBy("term").agg(F.sum("o").alias("o"))
    n_toxic, n_all = learning.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    shared = SHARED_PAIRS * (F.col("t") + F.col("o")) / max(n_all, 1)
    value = (F.log(discounted("t") / max(n_toxic, 1) + shared)
             - F.log(discounted("o") / max(n_all - n_toxic, 1) + shared))
    found = pairs.join(ordinary, "term", "left").fillna(0, ["o"]).withColumn("value", value)
    for side in ("first", "second"):
        found = found.join(words.select(F.col("term").alias(side), F.col("value").alias(f"{side}_value")), side, "left")
    return found.select("term", (F.col("t") + F.col("o")).alias("n"), (
        F.col("value") - F.coalesce("first_value", F.lit(unknown)) - F.coalesce("second_value", F.lit(unknown))).alias("value"))


def with_common(evidence: DataFrame, common_terms: int) -> DataFrame:
    """``evidence`` with ``common``: true for the most frequent terms, as many as fit
    into ``common_terms``. Terms in about equally many documents go together."""
    level = F.floor(16 * F.log2("n"))
    sizes = sorted(evidence.groupBy(level).count().collect(), reverse=True)  # some hundred levels
    fitting = [at for (at, _), terms in zip(sizes, accumulate(n for _, n in sizes)) if terms <= common_terms]
    return evidence.select("term", "value", (level >= min(fitting) if fitting else F.lit(False)).alias("common"))


def common_sums(docs: DataFrame, common, rare, unknown: float) -> DataFrame:
    """One row per document: the sums of all half stretches and the highest
    values by common terms, and the rarer ones with their half stretches."""

    def looked_up(terms: np.ndarray, default: float, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known, values = common.value
        at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
        found = known[at] == terms
        return np.where(found, values[at], default), ~found & may_hold(others, terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in small_batches(batches, "text"):
            hashes, text, starts = words_of(batch["text"])
            pairs, second = pairs_of(hashes, text)
            values, open_words = looked_up(hashes, unknown, rare.value[0])
            more, open_pairs = looked_up(pairs, 0.0, rare.value[1])
            sizes = np.diff(starts)
            word, pair = np.full(len(sizes), unknown), np.zeros(len(sizes))
            np.maximum.at(word, text, values)
            np.maximum.at(pair, text[second], more)
            values[second] += more
            place = np.arange(len(hashes)) - starts[:-1][text]
            begins = np.flatnonzero(place % HALF == 0)
            sums = np.add.reduceat(values, begins) if len(begins) else values

            at = np.concatenate((np.flatnonzero(open_words), second[open_pairs]))
            order = np.argsort(text[at], kind="stable")
            terms, at = np.concatenate((hashes[open_words], pairs[open_pairs]))[order], at[order]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(row + np.arange(len(sizes))), pa.array(sizes), pa.array(word), pa.array(pair),
                 lists(text[begins], len(sizes), pa.array(sums)),
                 lists(text[at], len(sizes), pa.StructArray.from_arrays(
                     [signed(terms), pa.array((place[at] // HALF).astype(np.int32))], ["term", "half"]))],
                ["doc_id", "row", "size", "word", "pair", "sums", "rare"])
            row += len(sizes)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, row long, size long, word double, pair double, sums array<double>, "
             "rare array<struct<term: long, half: int>>")


def lists(row: np.ndarray, n: int, values: pa.Array) -> pa.ListArray:
    """One list per row, from values in order of their rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(n + 1)).astype(np.int32)), values)


def likelihood_features(found: DataFrame, evidence: DataFrame, unknown: float) -> DataFrame:
    """(doc_id, overall, length, word, pair, stretch) for every document."""
    rare = (found.select("row", F.inline("rare")).join(evidence.where("NOT common").hint("merge"), "term")
            .groupBy("row").agg(
                F.max(F.when(F.col("is_word"), F.col("value"))).alias("rare_word"),
                F.max(F.when(~F.col("is_word"), F.col("value"))).alias("rare_pair"),
                F.sort_array(F.collect_list(F.struct(
                    "half", (F.col("value") - F.when(F.col("is_word"), unknown).otherwise(0.0)).alias("value")))).alias("more")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            overall, stretch = np.zeros(len(sizes)), np.zeros(len(sizes))
            for i, (sums, more) in enumerate(zip(batch["sums"], batch["more"])):
                sums = np.array(sums.values.to_numpy())
                if more.is_valid:
                    np.add.at(sums, more.values.field("half").to_numpy(), more.values.field("value").to_numpy())
                if len(sums):
                    overall[i] = sums.sum() / sizes[i]
                    stretch[i] = (sums + np.append(sums[1:], 0.0)).max() / (2 * HALF)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *map(pa.array, (overall, np.log1p(sizes), batch["word"], batch["pair"], stretch))], ["doc_id", *FEATURES])

    return (found.drop("rare").join(rare.hint("merge"), "row", "left")
            .withColumns({name: F.greatest(name, f"rare_{name}") for name in ("word", "pair")})
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{name} double" for name in FEATURES)))


def likelihoods(docs: DataFrame, known: DataFrame, common_terms: int) -> DataFrame:
    """The features of ``docs`` by models of the ``known`` labels (doc_id, toxic)."""
    context = docs.sparkSession.sparkContext
    learning = labelled_texts(docs, known)
    words, unknown = word_evidence(docs, learning)
    pairs = kept(pair_evidence(learning, words, unknown), "pair-evidence")
    evidence = kept(with_common(words, common_terms).withColumn("is_word", F.lit(True)).unionByName(
        with_common(pairs, common_terms).withColumn("is_word", F.lit(False))), "evidence")
    table = evidence.where("common").select("term", "value").toArrow()
    terms = np.append(table["term"].to_numpy().view(np.uint64), np.uint64(0))
    order = np.argsort(terms)
    common = context.broadcast((terms[order], np.append(table["value"].to_numpy(), unknown)[order]))
    rare = context.broadcast([hash_filter(evidence.where("NOT common").where(kind).select("term"))
                              for kind in ("is_word", "NOT is_word")])
    found = kept(common_sums(docs, common, rare, unknown), "common-sums")
    return kept(likelihood_features(found, evidence, unknown), "likelihoods")


def toxicity_scores(docs: DataFrame, labels: DataFrame, common_terms: int = 1 << 20) -> DataFrame:
    """(doc_id, held_out, score, predicted) of ``docs`` (doc_id, text), learnt
    from ``labels`` (doc_id, toxic)."""
    known = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").where(fold() > 0)
             .groupBy("doc_id").agg(F.max((F.col("toxic") > 0).cast("int")).alias("toxic")))
    found = likelihoods(docs, known.where(fold() < FOLDS - 1), common_terms)

    fitting = found.join(known, "doc_id")
    n, n_toxic = fitting.where(fold() == FOLDS - 1).agg(F.count("*"), F.sum("toxic")).first()
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if n and 0 < n_toxic < n:
        fitted = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(
            vectors.transform(fitting.where(fold() == FOLDS - 1)))
        line = F.lit(float(fitted.intercept))
        for name, weight in zip(FEATURES, fitted.coefficients):
            line = line + F.col(name) * float(weight)
        score = 1 / (1 + F.exp(-line))
    else:
        score = F.lit((n_toxic or 0) / max(n, 1))
    return (found.withColumn("score", score.cast("double"))
            .select("doc_id", (fold() == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def toxicity_job(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document."""
    return toxicity_scores(corpus_table(spark, base, "documents"), corpus_table(spark, base, "labels"))
