"""Repeated passages against a plain search over lines made up here."""

import random

from pyspark.sql import functions as F

from fundprep.llm import line_chunks

ONLY_RUNS = {"mean_lines": 10**9, "long_words": 10**9, "least_words": 10**9}


def brute_force(texts, passage_words=50):
    """Each text without the runs of over 50 words that an earlier place has."""
    first, left = {}, []
    for doc, text in enumerate(texts):
        lines = text.split("\n")
        words = [len(line.split()) for line in lines]
        runs = set()
        for i in range(len(lines)):
            runs |= {(i, j) for j in range(i + 1, len(lines) + 1)
                     if sum(words[i:j]) > passage_words and (sum(words[i:j - 1]) <= passage_words
                                                             or sum(words[i + 1:j]) <= passage_words)}
        cut = set()
        for i, j in sorted(runs):
            source = first.setdefault(tuple(lines[i:j]), (doc, i, j))
            if source[0] != doc or i >= source[2]:
                cut |= set(range(i, j))
        left.append("\n".join(line for k, line in enumerate(lines) if k not in cut))
    return left


def test_long_repeats_equal_a_plain_search(spark):
    r = random.Random(5)

    def lines(n):
        return [" ".join(f"w{r.randrange(5000)}" for _ in range(r.randrange(1, 25))) for _ in range(n)]

    shared = [lines(r.randrange(3, 14)) for _ in range(6)]
    texts = ["\n".join(sum((lines(r.randrange(4)) + r.choice(shared)[r.randrange(3):] for _ in range(3)), lines(1)))
             for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {d["doc_id"]: d["text"] for d in line_chunks.remove_repeated_chunks(docs, **ONLY_RUNS).collect()}
    expected = brute_force(texts)
    assert expected != texts
    assert [got[i] for i in range(len(texts))] == expected


def test_equal_digests_of_different_passages_cut_nothing(spark, monkeypatch):
    texts = [" ".join(f"{c}{i}" for i in range(60)) for c in "abb"]
    found = line_chunks.passages
    monkeypatch.setattr(line_chunks, "passages",
                        lambda *args: found(*args).withColumns({"high": F.lit(1), "low": F.lit(1)}))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {d["text"] for d in line_chunks.remove_repeated_chunks(docs).collect()} == set(texts)


def test_one_id_with_different_texts_and_clashing_columns(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    other = " ".join(f"q{i}" for i in range(60))
    rows = [(1, passage, "x", 7), (2, passage + "\n\nown words", "y", 7), (2, other + "\nmore words", "z", 7), (None, passage, "n", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string, source_first int")
    got = line_chunks.remove_repeated_chunks(docs)
    assert got.columns == [*docs.columns, "chunks_removed"]
    assert {d["cuts"]: d["text"].strip() for d in got.collect()} == {
        "x": passage, "y": "own words", "z": other + "\nmore words", "n": passage}
