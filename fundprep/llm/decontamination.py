"""Benchmark passages in documents, by a prefix-filtered set join.

A window is a run of ``window_words`` words of a benchmark item (a shorter item
is one window). For a document to contain a window it must contain every
shingle, or pair of neighbouring words, of it, the rarest included. So:

1. The benchmark's shingles are counted in all documents, which orders them by
   rarity. Each window is filed under its rarest shingle: for containment, that
   is all of the prefix that a set join needs.
2. Occurrences of these shingles in the documents are joined with the windows.
   The shingle's position in the window gives the place where the window would
   begin; it must lie inside the document, and so must its end.
3. The words at that place are compared one by one.

Both passes over the documents leave out, by a bitmap of fixed size, shingles
that no window has, before anything is shuffled. The bitmap only saves work: a
full one would change nothing in the result. All steps are DataFrame functions.

Odd input: NULL and blank texts have no words and no hits. Items without words
or without an item_id match nothing. Repeated documents each get a row,
repeated items count once for each item_id. Empty tables give no hits, or no
rows. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.llm.tables import corpus_table, kept
from fundprep.llm.urls import LOWER, UPPER

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAP_BITS = 20


def text_words(text: str = "text") -> Column:
    """The words of a text, A-Z in lower case."""
    return F.coalesce(F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(WORD), F.lit(0)), F.array())


def shingles_at(words: Column) -> Column:
    """For every word, itself and the one after it (NULL at the end)."""
    return F.arrays_zip(words.alias("word"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("next"))


def bitmap(keys: DataFrame) -> Column:
    """A literal of 2**MAP_BITS bits, those set that the ``key`` column falls
    on. At most 2**MAP_BITS / 64 numbers reach the driver."""
    place = F.pmod("key", F.lit(1 << MAP_BITS))
    rows = (keys.groupBy(F.floor(place / 64).alias("at"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(pmod(key, {1 << MAP_BITS}) % 64 as int))")).alias("bits")).collect())
    numbers = ["0"] * (1 << MAP_BITS - 6)
    for at, bits in rows:
        numbers[at] = str(bits)
    return F.split(F.lit(",".join(numbers)), ",").cast("array<bigint>")


def is_set(bits: Column, key: Column) -> Column:
    place = F.pmod(key, F.lit(1 << MAP_BITS))
    return F.getbit(F.get(bits, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1


def benchmark_windows(items: DataFrame, size: int) -> tuple[DataFrame, DataFrame]:
    """(window, words) for every different window, and (window, item_id)."""
    found = (items.where("item_id IS NOT NULL").select("item_id", text_words().alias("all")).where(F.size("all") > 0)
             .select("item_id", "all", F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))).alias("at"))
             .select("item_id", F.slice("all", F.col("at"), size).alias("words")).distinct()
             .withColumn("window", F.sha2(F.array_join("words", " "), 256)))
    found = kept(found, "benchmark-windows")
    return found.select("window", "words").distinct(), found.select("window", "item_id").distinct()


def contaminated_words(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) for each
    document of ``docs`` (doc_id, text): how many of its words lie in windows
    of ``items`` (item_id, text), and which items those are from."""
    windows, window_items = benchmark_windows(items, window_words)
    # A one-word window has no pair of words; its key is the word alone.
    pair, single = F.xxhash64("s.word", "s.next"), F.xxhash64("s.word")
    parts = windows.select("window", "words", F.posexplode(shingles_at(F.col("words"))).alias("offset", "s"))
    parts = (parts.where("s.next IS NOT NULL OR size(words) = 1")
             .withColumn("key", F.when(F.size("words") > 1, pair).otherwise(single)))
    parts = kept(parts.select("window", "words", "offset", "key"), "window-shingles")

    def matching(table: DataFrame, keys: DataFrame) -> DataFrame:
        """Each word of ``table`` whose pair or self may be among ``keys``."""
        bits = bitmap(keys)
        both = F.filter(F.array(F.when(F.col("s.next").isNotNull(), pair), single),
                        lambda key: key.isNotNull() & is_set(bits, key))
        here = is_set(bits, single) | F.col("s.next").isNotNull() & is_set(bits, pair)
        return table.select("*", F.posexplode_outer(shingles_at(F.col("words"))).alias("at", "s")).withColumns(
            {"here": F.coalesce(here, F.lit(False)), "keys": both})

    texts = docs.select("doc_id", text_words().alias("words"))
    counts = (matching(texts.select("words"), parts.select("key")).where("here").select(F.explode("keys").alias("key"))
              .groupBy("key").count())
    rarity = F.struct(F.coalesce("count", F.lit(0)), "key", "offset")
    rarest = kept(parts.join(counts, "key", "left").groupBy("window").agg(
        F.first("words").alias("item_words"), F.min(rarity).alias("r"))
        .select("window", "item_words", F.col("r.key").alias("key"), F.col("r.offset").alias("offset")), "rarest-shingles")

    # One row for each document (at its first word), and one for each candidate place.
    reach = window_words - 1
    places = (matching(texts.withColumn("row", F.monotonically_increasing_id()), rarest.select("key"))
              .where("here OR coalesce(at, 0) = 0")
              .select("row", "doc_id", F.coalesce("at", F.lit(0)).alias("at"), F.size("words").alias("n_words"),
                      F.when(F.col("here"), F.col("keys")).alias("keys"),
                      F.when(F.col("here"), F.slice("words", F.greatest(F.col("at") + 1 - reach, F.lit(1)), 2 * reach + 1))
                      .alias("around")))
    places = kept(places, "candidate-places")
    begin = F.col("at") - F.col("offset")
    first = F.greatest(F.col("at") - reach, F.lit(0))
    length = F.size("item_words")
    hits = (places.where("keys IS NOT NULL").select("row", "at", "n_words", "around", F.explode("keys").alias("key"))
            .join(rarest.hint("merge"), "key")
            .where((begin >= 0) & (begin + length <= F.col("n_words")))
            .where(F.slice("around", F.greatest(begin - first + 1, F.lit(1)), length) == F.col("item_words"))
            .select("row", "window", begin.alias("begin"), (begin + length).alias("end")))
    hits = kept(hits, "window-hits")

    # Overlapping hits count once: each adds what lies beyond all earlier ones.
    earlier = Window.partitionBy("row").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    covered = (hits.groupBy("row", "begin").agg(F.max("end").alias("end"))
               .withColumn("from", F.greatest("begin", F.coalesce(F.max("end").over(earlier), F.lit(0))))
               .groupBy("row").agg(F.sum(F.greatest(F.col("end") - F.col("from"), F.lit(0))).alias("n_hit")))
    found_items = (hits.select("row", "window").distinct().join(window_items, "window").groupBy("row")
                   .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    none = F.array().cast("array<string>")
    return (places.where("at = 0").select("row", "doc_id", "n_words")
            .join(covered, "row", "left").join(found_items, "row", "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "items": F.coalesce("items", none)})
            .select("doc_id", F.col("n_words").cast("long"), "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def decontamination_job(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contaminated_words(corpus_table(spark, base, "documents"), corpus_table(spark, base, "benchmark"))
