"""Phrase counts and scores against brute force."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fundprep.llm import phrases
from fundprep.llm.phrases import collocations


def brute_force(rows, least, top):
    out = []
    counts = defaultdict(Counter)
    sizes = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        scored = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [300, 1 << 20])
def test_equals_brute_force_for_any_shard_size(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(phrases, "SHARD_BYTES", shard_bytes)
    r = random.Random(2)
    common = ["New York City hall", "zur  Zeit", "a a a a a", "état d'âme\tprofond"]
    rows = [(None, None), ("en", ""), ("en", " ."), ("", "x y"), ("de", "." * 50)]
    for i in range(400):
        words = [r.choice(common) if r.random() < 0.3 else f"w{r.randrange(30)}" for _ in range(r.randrange(1, 30))]
        rows.append((r.choice(["en", "de", None]), "".join(w + r.choice([" ", " ", " ", ", ", "\n"]) for w in words)))
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, n int, shard string")
    got = sorted(tuple(row) for row in collocations(docs, top=50, least=6).collect())
    assert got == brute_force(rows, 6, 50)
    assert len(got) > 60


def test_shards_are_read_a_few_at_a_time(spark):
    docs = spark.range(300).selectExpr("cast(id % 10 AS string) AS lang", "concat('some words of text ', id) AS text").coalesce(1)
    shards = phrases.kept(phrases.shards(docs), "shards", phrases.SHARDS_PER_FILE)
    files = [r["count"] for r in shards.groupBy(F.input_file_name()).count().collect()]
    assert len(files) > 1 and max(files) == phrases.SHARDS_PER_FILE


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
