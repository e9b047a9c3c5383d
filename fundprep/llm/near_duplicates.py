"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of 0.75 or more. The join is exact and works in these steps:

1. Shingles are ordered from rare to common. The order comes from a table of
   counts of fixed size, so it costs the same at any scale; any order would do
   for the result, this one keeps common passages out of the way.
2. Documents with equal sets form a class, and one of each class goes on.
3. Two similar sets must share one of their rarest shingles (a quarter of the
   set). All classes with such a shingle meet in the block of the smallest of
   them.
4. In a block, signature trees (``signature_tree``) find the pairs that may be
   similar. A first walk has only bitmaps and leaves out documents without a
   possible partner; a second one has the texts of the rest, and exact set
   comparison decides. Pairs that are connected already are skipped.
5. A block with more than ``block_rows`` documents is split. The parts share a
   few documents, so that large groups of copies merge at once. Then only the
   documents outside the block's main component are compared with the others.
   No task holds more than two parts, and no link is lost.

Odd input: NULL and blank texts have no shingles, no links, and are components
of their own. Rows that repeat a doc_id and text are one document and get the
same result; rows without a doc_id are left as they are, with a NULL component.
An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.components import components
from fundprep.llm.hashing import collected, mixed, runs, small_batches, table_parts, word_hashes
from fundprep.llm.signature_tree import Tree, bitmap, close_pairs, folded, width_for
from fundprep.llm.tables import corpus_table, kept

ORDER_BITS = 20
LOW = np.uint64(64 - ORDER_BITS)
PART = 1 << 8
SHARED_ROWS = 8
HOT_SHARE = 2**-13


def shingle_ranks(docs: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Ranks of the 2**ORDER_BITS hash ranges of shingles, rarest first, and
    the first rank of those that hold over HOT_SHARE of all shingles."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << ORDER_BITS, np.int64)
        for batch in small_batches(batches, "text"):
            hashes, _, starts = word_hashes(batch["text"])
            shingles, _ = runs(hashes, starts, size)
            total += np.bincount((shingles >> LOW).astype(np.int64), minlength=len(total))
        yield table_parts(total, PART)

    counts = collected(docs.select("text").mapInArrow(count, "part int, counts binary"), 1 << ORDER_BITS, PART)
    ranks = np.empty(len(counts), np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    return ranks, int((counts <= HOT_SHARE * counts.sum()).sum())


def shingle_sets(texts: pa.Array, ranks: np.ndarray, size: int) -> list[np.ndarray]:
    """Every text's distinct shingles as numbers in order of rarity."""
    hashes, _, starts = word_hashes(texts)
    shingles, begins = runs(hashes, starts, size)
    ordered = (ranks[(shingles >> LOW).astype(np.int64)] << LOW) | (shingles & ((np.uint64(1) << LOW) - np.uint64(1)))
    return [np.unique(ordered[a:b]) for a, b in zip(begins[:-1], begins[1:])]


def set_class(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    first = mixed(shingles)
    return int(first.sum().view(np.int64)), int(mixed(first + np.uint64(1)).sum().view(np.int64))


def least_tokens(docs: DataFrame, ranks, size: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, class, class2, rare, marks): each document's class,
    the shingles one of which any similar set must share, and its bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch["text"], ranks.value, size)
            sizes = np.array([len(s) for s in sets])
            keep = np.where(sizes > 0, sizes - (percent * sizes + 99) // 100 + 1, 0)
            classes = [set_class(s) if len(s) else (0, 0) for s in sets]
            rare = np.concatenate([s[:k] for s, k in zip(sets, keep)]).view(np.int64)
            rare = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(keep))), pa.int32()), pa.array(rare))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array([c[0] for c in classes], pa.int64()),
                 pa.array([c[1] for c in classes], pa.int64()), rare,
                 pa.array([bitmap(s).tobytes() for s in sets], pa.binary())],
                ["doc_id", "n_shingles", "class", "class2", "rare", "marks"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, class long, class2 long, rare array<long>, marks binary")


def with_partner(members: DataFrame, percent: int) -> DataFrame:
    """The rows of ``members`` (block, doc_id, n_shingles, marks) that may be
    similar to another one of their block, judged by bitmaps alone."""

    def partners(docs: list[tuple[int, int, bytes]]) -> set[int]:
        found: set[int] = set()
        by_width: dict[int, list[tuple[int, int, bytes]]] = {}
        for doc in docs:
            by_width.setdefault(len(doc[2]), []).append(doc)
        some = {w: ([d[0] for d in of], np.array([d[1] for d in of]),
                    np.stack([np.frombuffer(d[2], np.uint64) for d in of])) for w, of in by_width.items()}
        for width, (ids, sizes, marks) in some.items():
            tree = Tree(marks, sizes)
            pairs = [(ids[i], ids[j]) for i, j in close_pairs(tree, tree, percent)]
            if 2 * width in some:  # similar sets differ by one step of width at most
                more, more_sizes, more_marks = some[2 * width]
                pairs += [(ids[i], more[j]) for i, j in close_pairs(tree, Tree(folded(more_marks), more_sizes), percent)]
            found.update(i for pair in pairs for i in pair)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, docs = None, []

        def rows(found: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)],
                                              ["block", "doc_id"])

        for batch in batches:
            found = []
            for name, *doc in zip(*(batch[c].to_pylist() for c in ("block", "doc_id", "n_shingles", "marks"))):
                if name != block:
                    found += [(block, i) for i in partners(docs)]
                    block, docs = name, []
                docs.append(doc)
            yield rows(found)
        yield rows([(block, i) for i in partners(docs)])

    rows = members.select("block", "doc_id", "n_shingles", "marks")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(run, "block long, doc_id long")


def linked(groups: DataFrame, keys: list[str], ranks, size: int, percent: int) -> DataFrame:
    """Links (a, b) inside groups of documents. ``groups`` has ``keys``, doc_id,
    class, text and ``probe``: where a group has probes, these are compared with
    the others, else all with all. The rows come sorted by group, so a task
    holds one group at a time."""

    def compare(sides: list[list[tuple[int, np.ndarray]]]) -> Iterator[tuple[int, int]]:
        members, probes = sides
        if len(members) + len(probes) < 2 or not members:
            return
        ids = [i for i, _ in members] + [i for i, _ in probes]
        sets = [s for _, s in members] + [s for _, s in probes]
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        sizes = np.array([len(s) for s in sets])
        marks = np.stack([bitmap(s, width_for(sizes.max())) for s in sets])
        n = len(members)
        left = Tree(marks[:n], sizes[:n])
        right, shift = (Tree(marks[n:], sizes[n:]), n) if probes else (left, 0)
        for i, j in close_pairs(left, right, percent):
            j += shift
            x, y = find(i), find(j)
            if x != y:
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    root[x] = y
                    yield ids[i], ids[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, sides, found = None, [[], []], []
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch["text"], ranks.value, size)
            names = list(zip(*(batch[k].to_pylist() for k in keys)))
            for name, doc, kind, probe, shingles in zip(
                    names, batch["doc_id"].to_pylist(), batch["class"].to_pylist(), batch["probe"].to_pylist(), sets):
                if name != group:
                    found += compare(sides)
                    group, sides = name, [[], []]
                if len(shingles) and set_class(shingles)[0] == kind:
                    sides[probe].append((doc, shingles))
            if found:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])
                found = []
        found += compare(sides)
        if found:
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in found])

    rows = groups.select(*keys, "doc_id", "class", "text", "probe")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = 75, shingle_words: int = 5, block_rows: int = 512) -> DataFrame:
    """(doc_id, n_shingles, component_id) of ``docs`` (doc_id, text)."""
    spark = docs.sparkSession
    ranks, first_hot = shingle_ranks(docs, shingle_words)
    ranks = spark.sparkContext.broadcast(ranks)
    sets = kept(least_tokens(docs, ranks, shingle_words, percent), "shingle-sets")
    classes = (sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("class", "class2")
               .agg(F.min("doc_id").alias("first_doc")))

    def meeting(tokens: DataFrame) -> DataFrame:
        met = (tokens.groupBy("token").agg(F.min("class").alias("block"), F.max("class").alias("last"))
               .where("block <> last").select("token", "block"))
        return tokens.join(met.hint("merge"), "token").select("class", "block")

    # Rare shingles are shuffled once for both steps. Hot ones are counted before
    # they are shuffled, and Spark splits their join.
    tokens = sets.select("class", F.explode("rare").alias("token"))
    hot = F.shiftrightunsigned("token", int(LOW)) >= first_hot
    members = kept(meeting(tokens.where(~hot).repartition("token")).union(meeting(tokens.where(hot))).distinct(),
                   "block-members")
    sizes = members.groupBy("block").agg(F.count("*").alias("n"))
    members = members.join(sizes, "block").withColumn(
        "parts", F.ceil(F.col("n") / block_rows).cast("int"))
    place = F.pmod(F.xxhash64("class", "block"), F.lit(2**40))
    own = F.pmod(place, F.col("parts")).cast("int")
    shared = (F.col("parts") > 1) & (place * F.col("n") < SHARED_ROWS * 2**40)
    members = kept(
        members.join(classes.select("class", "first_doc"), "class")
        .select("block", "class", F.col("first_doc").alias("doc_id"), "parts", own.alias("part"), shared.alias("shared")),
        "block-places")
    marks = sets.select("doc_id", "class", "n_shingles", "marks")
    alive = with_partner(members.where("parts = 1").hint("merge").join(marks, ["doc_id", "class"]), percent)
    members = kept(members.where("parts = 1").join(alive, ["block", "doc_id"], "left_semi")
                   .union(members.where("parts > 1").select("block", "doc_id", "class", "parts", "part", "shared")),
                   "block-places")

    # All texts are shuffled once; later steps read those of the members only.
    texts = kept(members.hint("merge").join(docs.select("doc_id", "text"), "doc_id"), "member-texts")
    parts = F.when(F.col("shared"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    groups = texts.withColumns({"part": F.explode(parts), "probe": F.lit(0)})
    links = kept(linked(groups, ["block", "part"], ranks, shingle_words, percent), "similar")
    found = kept(components(links), "components")

    # Blocks in several parts: whatever lies outside the main component meets all other parts.
    split = (members.where("parts > 1").join(found, members["doc_id"] == found["node"], "left")
             .withColumn("component", F.coalesce("component", "doc_id")).drop("node"))
    main = split.groupBy("block", "component").count().groupBy("block").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.sum("count").alias("n"),
        F.max("count").alias("n_main"))
    main = main.where("n > n_main").withColumn("turns", F.ceil((F.col("n") - F.col("n_main")) / block_rows).cast("int"))
    split = kept(split.join(main, "block"), "split-blocks")
    if not split.isEmpty():
        turn = F.pmod(F.xxhash64("doc_id"), F.col("turns")).cast("int")
        outside = (split.where("component <> main")
                   .select("block", "class", "doc_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                           turn.alias("turn"), F.lit(1).alias("probe")))
        inside = split.select("block", "class", "doc_id", "part",
                              F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"), F.lit(0).alias("probe"))
        again = outside.union(inside).hint("merge").join(
            texts.where("parts > 1").select("block", "doc_id", "text"), ["block", "doc_id"])
        more = linked(again, ["block", "part", "turn"], ranks, shingle_words, percent)
        found = kept(components(links.union(kept(more, "similar"))), "components")

    places = classes.join(found, classes["first_doc"] == found["node"], "left").select(
        "class", "class2", F.coalesce("component", "first_doc").alias("component_id"))
    return (sets.join(places,
                      ["class", "class2"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
                    .otherwise(F.col("doc_id")).alias("component_id")))


def near_duplicates_job(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return similar_documents(corpus_table(spark, base, "documents"))
