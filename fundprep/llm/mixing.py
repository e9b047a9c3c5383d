"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end; the stream is cut
into blocks of equal word counts. The mix is a sequence of slots, each of
which takes one block. Slots are dealt out by van der Corput points: number
the slots source by source, so that a source owns an interval as wide as its
share, and order them by the bit-reversed number. Any stretch of the schedule
then holds every source close to its weight. The r-th slot of a source takes
its r-th block; a source that is wanted more often than it has blocks starts
over, never more than ``max_repeats`` times.

Running totals are taken in two levels (bucket totals first, then inside each
bucket), so no task ever holds a whole source, however large its share.

Odd input: a NULL source is a source of its own, ordered last. NULL or blank
texts have no words and are never taken. Repeated rows are separate documents.
An empty table gives an empty mix. Columns of the input other than doc_id,
text and source are not read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.llm.tables import corpus_table, kept

WORD = r"[^\x20\x09-\x0D]+"
BUCKETS = 1024
SLOT_BITS = 48


@dataclass
class Mix:
    """The parts of a mix, as DataFrames.

    sources: source, rank, weight, source_size, target;
    documents: doc_id, source_key, size, start (word offset in its source);
    schedule: position, epoch, source_key, block, doc_id, start, first_word
    (offset in the document), words; ordered by position it is the mix."""

    sources: DataFrame
    documents: DataFrame
    schedule: DataFrame


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str,
                  out: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all earlier rows of the group,
    in the order of ``bucket``, then ``order``. The windows span one bucket,
    or one group's bucket totals."""
    inside = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    totals = df.groupBy(group, bucket).agg(F.sum(value).alias("_total"))
    before = totals.select(group, bucket, (F.sum("_total").over(
        Window.partitionBy(group).orderBy(bucket)) - F.col("_total")).alias("_before"))
    return (df.withColumn("_inside", F.sum(value).over(inside) - F.col(value))
            .join(before.hint("merge"), [group, bucket])
            .withColumn(out, F.col("_before") + F.col("_inside"))
            .drop("_before", "_inside"))


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Shares the total size among the sources by weight. No target exceeds
    ``max_repeats`` times its source's size; what is left over is shared again
    among the others by weight. Only sums reach the driver."""
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level, n_full = (total or 0) / (weights or 1), 0
    cap = F.col("source_size") * max_repeats
    while True:
        full = cap <= F.col("weight") * F.lit(float(level))
        n, taken, free = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == n_full or not free:
            break
        level, n_full = (total - taken) / free, n
    return sources.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * F.lit(float(level))))


def mix_sources(docs: DataFrame, weight: Column, max_repeats: int = 3, block_words: int = 1024,
                seed: int = 17) -> Mix:
    """Mixes ``docs`` (doc_id, text, source) to as many words as they hold.
    ``weight`` is a column over ``source`` and ``rank``, the source's place in
    code-point order from 1."""
    sized = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("s"), "source"), F.lit("t")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffle"))
    sized = kept(sized.withColumn("bucket", F.pmod("shuffle", F.lit(BUCKETS))), "mix-sizes")

    # One row for each source from here on.
    by_name = Window.orderBy("source_key")
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = (sources.withColumn("rank", F.row_number().over(by_name))
               .withColumn("source", F.when(F.col("source_key") != "t", F.substring("source_key", 2, 2**31 - 1))))
    sources = source_targets(kept(sources.withColumn("weight", weight.cast("double")), "mix-sources"),
                             max_repeats)
    size = F.col("source_size")
    sources = (sources.withColumn("words", F.round("target").cast("long"))
               .withColumn("n_blocks", F.expr(f"(source_size + {block_words} - 1) div {block_words}"))
               .withColumn("n_slots", F.when(size > 0, F.expr(
                   f"(words div source_size) * n_blocks + (words % source_size + {block_words} - 1) div {block_words}"))
                   .otherwise(0)))
    sources = kept(sources.withColumn("first_slot", F.sum("n_slots").over(by_name) - F.col("n_slots")),
                   "mix-targets")

    # Slots, made in chunks so that no row unfolds into a whole source.
    chunk = 4096
    slots = (sources.where("n_slots > 0")
             .select("source_key", "source_size", "n_blocks", "n_slots", "words", "first_slot",
                     F.explode(F.expr(f"sequence(0L, (n_slots - 1) div {chunk})")).alias("chunk"))
             .repartition(F.col("source_key"), F.col("chunk"))
             .select("*", F.explode(F.expr(
                 f"sequence(chunk * {chunk}, least(n_slots, (chunk + 1) * {chunk}) - 1)")).alias("nth"))
             .withColumn("position", F.conv(F.reverse(F.lpad(
                 F.bin(F.col("first_slot") + F.col("nth")), SLOT_BITS, "0")), 2, 10).cast("long"))
             .withColumn("bucket", F.shiftright("position", SLOT_BITS - 10))
             .withColumn("one", F.lit(1)))
    slots = running_total(slots, "source_key", "bucket", ["position"], "one", "turn")
    slots = slots.select(
        "source_key", "position", F.expr("turn div n_blocks").alias("epoch"),
        F.expr("turn % n_blocks").alias("block"),
        F.expr(f"words - (turn div n_blocks) * source_size - (turn % n_blocks) * {block_words}").alias("left"))

    placed = kept(running_total(sized, "source_key", "bucket", ["shuffle", "doc_id", "size"], "size", "start")
                  .select("doc_id", "source_key", "size", "start"), "mix-documents")
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.expr(
                  f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words
                  + F.least(F.lit(block_words), F.col("left")))
    # Spark takes unfolded rows for as few as they were before, and would broadcast them.
    schedule = (slots.hint("merge").join(pieces, ["source_key", "block"])
                .select("position", "epoch", "source_key", "block", "doc_id", "start",
                        (begin - F.col("start")).alias("first_word"), (end - begin).alias("words"))
                .where("words > 0"))
    return Mix(sources, placed, schedule)


def words_taken(mix: Mix) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    taken = mix.schedule.groupBy("source_key", "start").agg(F.sum("words").alias("taken"))
    return (mix.documents.join(taken, ["source_key", "start"], "left")
            .join(mix.sources.select("source_key", "source", "source_size", "target"), "source_key")
            .select("doc_id", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
                    .cast("long").alias("taken"), "source"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """Mixes documents with the source weights 1, 2, 3, repeating in the
    order of their names, and tells what the mix takes of each."""
    return words_taken(mix_sources(docs, (F.col("rank") - 1) % 3 + 1))


def source_mix_job(spark: SparkSession, base: str) -> DataFrame:
    """The mix of the documents table, one row per document."""
    return mix_documents(corpus_table(spark, base, "documents"))
