"""Exact top-k inner products by a three-phase uniform threshold.

The vectors' components are split into two lists of columns, and the rows into
blocks; queries are taken in blocks as well. For every query, an item's score
is the sum of its partial scores in the two lists.

1. Every block of rows names its k best items of each list. The k-th best
   exact total among all of them is a safe cutoff: k items reach it.
2. The cutoff goes back to the blocks. An item that reaches it must have half
   of it, at least, in one of the lists; only such entries are collected.
3. Their missing parts are filled in exactly, in whole numbers, and the best k
   are kept, ties going to the smaller id.

No step holds more than a block of queries and a block of rows. Ties never
pile up: each block keeps its k best by score and id.

Odd input: vectors that are NULL or hold a NULL, NaN or infinite component
take no part, and neither do rows without an id. Shorter vectors count as
padded with zeros. Of several rows with one id, the one with the smallest
vector counts. An empty table gives an empty result, and a query with fewer
than k other vectors gets them all. Scores have to fit a 64-bit integer. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundprep.llm.tables import corpus_table, kept

BLOCK = "block int, ids binary, width int, vectors binary"
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector): floor(scale * x) of every component, for the rows
    that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    values = F.col("embedding").cast("array<double>")
    return (table.where(F.col("vec_id").isNotNull() & F.forall(values, finite))
            .select("vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector"))
            .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def packed(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """The vectors in blocks of about ``rows``, each as one matrix, and the
    number of blocks."""
    n_blocks = max(1, -(-vectors.count() // rows))

    def pack(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("vec_id")
        width = int(part["vector"].map(len).max())
        matrix = np.zeros((len(part), width), np.int64)
        for i, v in enumerate(part["vector"]):
            matrix[i, :len(v)] = v
        return pd.DataFrame({"block": [key[0]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()],
                             "width": [width], "vectors": [matrix.tobytes()]})

    block = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    blocks = vectors.groupBy(block.alias("block")).applyInPandas(pack, BLOCK)
    return kept(blocks, "vector-blocks"), n_blocks


def matrix_of(ids: bytes, width: int, vectors: bytes, to: int) -> tuple[np.ndarray, np.ndarray]:
    found = np.frombuffer(ids, np.int64)
    matrix = np.frombuffer(vectors, np.int64).reshape(len(found), width)
    return found, np.pad(matrix, ((0, 0), (0, to - width)))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        floor = np.partition(scores, len(scores) - k)[len(scores) - k]
        places = np.flatnonzero(scores >= floor)
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def block_scores(k: int, with_cutoff: bool):
    """Scores pairs of a query block and a row block. Without a cutoff, the
    k best of each list are totalled; with one, all entries that can reach it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                width = max(pair.width, pair.q_width)
                ids, rows = matrix_of(pair.ids, pair.width, pair.vectors, width)
                q_ids, queries = matrix_of(pair.q_ids, pair.q_width, pair.q_vectors, width)
                cutoffs = dict(zip(pair.cut_ids, pair.cutoffs)) if with_cutoff else {}
                lists = [slice(0, width // 2), slice(width // 2, width)]
                columns = [rows[:, part].T.astype(np.float64) for part in lists]
                out = []
                for at in range(0, len(q_ids), 64):
                    some = queries[at:at + 64]
                    partial = [some[:, part].astype(np.float64) @ c for part, c in zip(lists, columns)]
                    for i, q in enumerate(q_ids[at:at + 64]):
                        cutoff = cutoffs.get(q)
                        if cutoff is None:
                            entries = np.unique(np.concatenate([best(p[i], ids, k + 1) for p in partial]))
                        else:
                            # The margin covers rounding in the floating-point parts.
                            least = cutoff / 2 - 1 - 1e-9 * abs(cutoff)
                            entries = np.flatnonzero((partial[0][i] >= least) | (partial[1][i] >= least))
                        entries = entries[ids[entries] != q]
                        totals = rows[entries] @ some[i]
                        top = best(totals, ids[entries], k)
                        out.append(pd.DataFrame({"query_id": q, "vec_id": ids[entries][top], "score": totals[top]}))
                if out:
                    yield pd.concat(out)

    return run


def best_of_each(found: DataFrame, k: int) -> DataFrame:
    """The k best rows of each query, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_k(table: DataFrame, is_query: Column, k: int = 5, block_rows: int = 4096,
          block_queries: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of every
    row of ``table`` (vec_id, embedding) that ``is_query`` picks, among all
    rows but its own."""
    vectors = kept(whole_vectors(table), "whole-vectors")
    rows, _ = packed(vectors, block_rows)
    queries, n_queries = packed(vectors.where(is_query), block_queries)
    queries = queries.select(
        F.col("block").alias("q_block"), F.col("ids").alias("q_ids"), F.col("width").alias("q_width"),
        F.col("vectors").alias("q_vectors"))
    # Every block of queries meets every block of rows: each pair is one row here.
    pairs = (rows.withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))))
             .join(queries.hint("merge"), "q_block")
             .repartition(F.col("q_block"), F.col("block")))
    first = best_of_each(pairs.mapInPandas(block_scores(k, False), FOUND), k)
    cutoffs = (first.groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
               .where(F.col("n") == k)
               .groupBy(F.pmod(F.xxhash64("query_id"), F.lit(n_queries)).cast("int").alias("q_block"))
               .agg(F.collect_list(F.struct("query_id", "cutoff")).alias("cut")))
    cutoffs = cutoffs.select("q_block", F.col("cut.query_id").alias("cut_ids"), F.col("cut.cutoff").alias("cutoffs"))
    none = F.array().cast("array<long>")
    cut_pairs = pairs.join(kept(cutoffs, "cutoffs"), "q_block", "left").withColumns(
        {c: F.coalesce(c, none) for c in ("cut_ids", "cutoffs")})
    found = cut_pairs.mapInPandas(block_scores(k, True), FOUND)
    return best_of_each(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return top_k(corpus_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0)
