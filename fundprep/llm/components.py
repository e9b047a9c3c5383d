"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundprep.llm.tables import kept


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is
    its smallest node.

    Each turn merges every node into the neighbour that a hash of the turn
    puts first, and goes on with the links between the merged ones. That takes
    about the logarithm of the largest component's size in turns, whatever the
    graph's shape, and only joins and grouped minimums."""
    links = kept(links.where("a <> b").select("a", "b").distinct(), "links")
    both = links.union(links.select("b", "a"))
    labels = kept(both.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct(), "labels")
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        first = lambda c: F.struct(F.xxhash64(F.lit(turn), c), F.col(c).alias("id"))
        into = kept(both.groupBy("a").agg(F.least(F.min(first("b")), F.min(first("a")))["id"].alias("into")), "merges")
        labels = kept(labels.join(into, labels["label"] == into["a"], "left")
                      .select("node", F.coalesce("into", "label").alias("label")), "labels")
        links = kept(links.join(into, "a").select("b", F.col("into").alias("x"))
                     .join(into.select(F.col("a").alias("b"), F.col("into").alias("y")), "b")
                     .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
                     "links")
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
