"""Fingerprints and their near duplicates against brute force."""

import random
import re

import numpy as np
from xxhash import xxh64

from fundprep.llm import fingerprints
from fundprep.llm.fingerprints import close_fingerprints, similar_fingerprints


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_texts_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "PIECE", 500)
    r = random.Random(5)
    words = [f"Wört{i}" for i in range(400)]
    texts = [None, "", " \n\t", "One", "one  TWO", "one two\nthree", "x" * 3000]
    for _ in range(25):
        text = r.choices(words, k=300)
        texts += [" ".join(text), "  ".join(text)]
        text[r.randrange(300)] = "other"
        texts.append(" ".join(text))
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    got = similar_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, bits string, copies int")).collect()
    prints = [fingerprint(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, y in enumerate(prints) if (x ^ y).bit_count() <= 3) for x in prints]
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_every_close_pair_is_found(spark):
    r = random.Random(9)
    values = set()
    for _ in range(60):
        start = r.getrandbits(64)
        values.add(start)
        for flips in (1, 2, 3, 3, 3, 4, 5):
            values.add(start ^ sum(1 << b for b in r.sample(range(64), flips)))
    start = r.getrandbits(64)
    values |= {start ^ 1 << 31 ^ 1 << 63, start, start ^ 7 << 30, start ^ 7 << 61}
    values = np.array(sorted(values), np.uint64)
    signed = values.view(np.int64).tolist()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    found = close_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits long")).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_repeated_rows_and_empty_table(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (3, "a b c d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r["component_id"] for r in similar_fingerprints(docs).collect()] == [3] * 4
    assert similar_fingerprints(docs.limit(0)).count() == 0
