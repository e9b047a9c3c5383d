"""From raw documents to a training mix, in five stages.

Toxic documents are dropped, repeated passages cut out, one document of each
group of near duplicates kept, documents with benchmark passages dropped, and
the rest mixed to target weights. Each stage takes (spark, docs, sf_dir) and
returns a DataFrame; what it returns is written and read again before the next
one begins, so a lost executor never costs more than the current stage. Rows
without a doc_id pass through every stage but the last unchanged, save for
those rules that only need the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.decontamination import contaminated_words
from fundprep.llm.line_chunks import remove_repeated_chunks
from fundprep.llm.mixing import WORD, mix_documents
from fundprep.llm.near_duplicates import similar_documents
from fundprep.llm.tables import corpus_table, kept
from fundprep.llm.toxicity import toxicity_scores


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the doc_ids in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity models don't reject."""
    return without(docs, toxicity_scores(docs, corpus_table(spark, sf_dir, "labels")).where("predicted = 1"))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that an earlier one has; those of which
    nothing is left are dropped."""
    cut = remove_repeated_chunks(docs)
    return cut.where("chunks_removed = 0 OR trim(text) <> ''").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and one row of those
    that repeat a doc_id and text."""
    left = without(docs, similar_documents(docs).where("component_id <> doc_id"))
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    return left.withColumn("unnamed_row", unnamed).dropDuplicates(["doc_id", "text", "unnamed_row"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return without(docs, contaminated_words(docs, corpus_table(spark, sf_dir, "benchmark")).where("contaminated"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How many words the mix takes of each document, repeats counted, with the
    document's text as the stages before have left it. Rows without a doc_id have
    their counts only."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    texts = docs.where("doc_id IS NOT NULL").groupBy("doc_id", size.alias("size")).agg(F.min("text").alias("text"))
    return mix_documents(docs).join(texts.hint("merge"), ["doc_id", "size"], "left")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("mixing sources to target weights", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, on the documents table."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
