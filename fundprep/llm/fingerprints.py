"""Near-duplicate documents by fingerprints that differ in few bits.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of all its three-word shingles. Two documents are linked if at most 3
bits differ. The search is exact and works with anchor points:

1. Of two fingerprints that differ in 3 bits at most, one half differs in at
   most 1. So each half is searched by itself, over 31 of its 32 bits.
2. The anchors are the words of the Hamming code of length 31. Every half lies
   within 1 bit of exactly one anchor, its home.
3. A half that differs from another in 1 bit lies within 2 bits of the other's
   home. So every fingerprint visits all anchors within 2 bits (16 at most), and
   is compared there with those at home.

Copies share a fingerprint, and only different fingerprints go to the anchors,
so a group of copies costs as much as one document.

Odd input: texts that are NULL or blank have the fingerprint 0, which is linked
like any other. Texts with fewer than three words have one shingle of all their
words. Each row gets a result, also where ids repeat or are NULL; a component's
name is its smallest id, and NULL only if it has none. An empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fundprep.llm.components import components
from fundprep.llm.hashing import small_batches
from fundprep.llm.tables import corpus_table, kept

SHINGLE_WORDS = 3
SEED = 42
MOST_BITS = 3
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 1 << 20
HALF = (1 << 31) - 1
HOT_COPIES = 1000


def bit_counts(text: bytes, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, int]:
    """How many shingle hashes have each of 64 bits set, and how many shingles
    there are. The text is read in pieces cut between words."""
    counts, n, at, words = np.zeros(64, np.int64), 0, 0, []
    while at < len(text):
        space = SPACE.search(text, at + PIECE)
        end = space.start() if space else len(text)
        words += text[at:end].lower().split()
        shingles = [words[i:] for i in range(size)]
        hashes = [xxh64_intdigest(b" ".join(s), SEED) for s in zip(*shingles)]
        if end == len(text) and words and not n + len(hashes):
            hashes = [xxh64_intdigest(b" ".join(words), SEED)]
        if hashes:
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
            counts += bits.sum(0, dtype=np.int64)
            n += len(hashes)
            words = words[1 - size:]
        at = end
    return counts, n


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, bits): the fingerprint of every text as a 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            found = []
            for text in batch["text"].cast(pa.large_binary()):
                counts, n = bit_counts(text.as_py() or b"")
                found.append(np.packbits(2 * counts > n))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, bits long")


def flips(errors: int) -> list[int]:
    """What to change in a half to reach its anchors, home first. ``errors`` is
    the sum of the places of its set bits, without carrying: 0 for an anchor, and
    the place of the wrong bit where one bit is wrong."""
    if not errors:
        return [0]
    bit = lambda place: 1 << (place - 1)
    return [bit(errors)] + [bit(i) | bit(i ^ errors) for i in range(1, 32) if i < i ^ errors]


def anchors(bits: Column) -> Column:
    """All anchors within 2 bits of a half, its home first."""
    errors = F.lit(0)
    for k in range(5):
        places = sum(1 << (i - 1) for i in range(1, 32) if i >> k & 1)
        errors = errors + F.shiftleft(F.bit_count(bits.bitwiseAND(F.lit(places))) % 2, k)
    changes = F.array(*[F.array(*[F.lit(x).cast("long") for x in flips(e)]) for e in range(32)])
    return F.transform(F.element_at(changes, errors + 1), lambda x: x.bitwiseXOR(bits))


def close_fingerprints(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(a, b): all pairs among the different values of ``bits`` with up to
    ``most_bits`` (3 at most) bits between them, a below b."""
    halves = F.array(F.col("bits").bitwiseAND(F.lit(HALF)),
                     F.shiftrightunsigned("bits", 32).bitwiseAND(F.lit(HALF)))
    at = (distinct.select("bits", F.posexplode(halves).alias("half", "part"))
          .select("bits", "half", anchors(F.col("part")).alias("anchors")))
    home = at.select("half", F.col("anchors")[0].alias("anchor"), F.col("bits").alias("a"))
    visit = at.select("half", F.explode("anchors").alias("anchor"), F.col("bits").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)
    return home.hint("merge").join(visit, ["half", "anchor"]).where(near).select("a", "b").distinct()


def similar_fingerprints(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id,
    text)."""
    found = kept(fingerprints(docs), "fingerprints")
    distinct = kept(found.groupBy("bits").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")),
                    "distinct-fingerprints")
    grouped = components(close_fingerprints(distinct, most_bits))
    names = (distinct.join(grouped, distinct["bits"] == grouped["node"], "left")
             .select("bits", "first_doc", "copies", F.coalesce("component", "bits").alias("component")))
    names = kept(names, "fingerprint-components")
    smallest = names.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    names = kept(names.join(smallest, "component").select("bits", "component_id", "copies"), "component-names")

    # Fingerprints of more than a thousandth of all rows are under a thousand, so
    # they can go to every task; the others are joined by shuffling.
    n = found.count()
    often = F.broadcast(names.where(F.col("copies") * HOT_COPIES > n).drop("copies"))
    seldom = names.where(F.col("copies") * HOT_COPIES <= n).drop("copies")
    rest = found.join(often.select("bits"), "bits", "left_anti").hint("merge").join(seldom, "bits")
    return (found.join(often, "bits").unionByName(rest)
            .select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"))


def similar_fingerprints_job(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint of every document and its near-duplicate group."""
    return similar_fingerprints(corpus_table(spark, base, "documents"))
