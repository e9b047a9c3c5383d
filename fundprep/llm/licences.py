"""Licence notices in documents, by a trained paragraph classifier.

Every paragraph (line) gets the scores of a logistic regression on its words
and word pairs, kept as hashed counts. The classifier learns from shortened
copies of known notices, against ordinary paragraphs of at most
``background_docs`` different documents. Then all paragraphs are scored, and
those that aren't confirmed notices set the least confidence: 999 of 1000 have
less. Below it a paragraph is of the unknown class. What remains
counts for each family that its words name, if enough word pairs agree with one
of the family's notices. SPDX lines are read by their own grammar; identifiers
of other families are given as they are written.

Odd input: NULL and empty texts have no notices. Repeated rows get equal
results, an empty table an empty one. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.hashing import LINE_END, NOT_WORD, ODD, mixed, small_batches, text_bytes, word_hashes
from fundprep.llm.tables import corpus_table

#: Usual names by licence family.
NAMES = {
    "AGPL": ["GNU Affero General Public License, version 3", "AGPL v3", "AGPL-3.0 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD": ["BSD License", "3-Clause BSD License", "BSD 2-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC0": ["CC0 1.0 Universal", "CC0 License", "Creative Commons Zero License"],
    "EPL": ["Eclipse Public License, version 2.0", "EPL 2.0"],
    "GPL": ["GNU General Public License, version 3", "GNU GPL v3", "GPL License"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License, version 3", "GNU LGPL v2.1", "LGPL License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}
#: Usual sentences around a name.
FORMS = ["Released under the {}.", "Licensed under {}.", "Licensed under the {}.", "This work is licensed under the {}.",
         "This work is licensed under a {}.", "This software is distributed under the {}.",
         "This project is available under the terms of the {}.", "License: {}"]
#: Notices that have their own wording.
TEXTS = {
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
             "General Public License as published by the Free Software Foundation."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
            "this work under CC0."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
            "License 2.0"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
             "held liable for any damages arising from the use of this software."],
}
NOTICES = {family: [form.format(name) for name in names for form in FORMS] + TEXTS.get(family, [])
           for family, names in NAMES.items()}
#: Words that tell a family from the others. Creative Commons has its own rule.
SIGNS = {family: re.compile(pattern, re.I) for family, pattern in {
    "AGPL": r"\bagpl|\baffero\b", "Apache-2.0": r"\bapache\b", "BSD": r"\bbsd\b|redistribution and use in source",
    "BSL-1.0": r"\bboost software\b", "CC0": r"\bcc0\b|creative commons zero", "EPL": r"\bepl\b|\beclipse public\b",
    "GPL": r"\bgpl|(?<!lesser )(?<!library )(?<!affero )\bgeneral public licen[cs]e", "ISC": r"\bisc\b|for any purpose with or without fee",
    "LGPL": r"\blgpl|\b(lesser|library) general public\b", "MIT": r"\bmit\b|granted, free of charge, to any person",
    "MPL-2.0": r"\bmpl\b|\bmozilla public\b", "Unlicense": r"\bunlicense\b|\bfree and unencumbered\b",
    "Zlib": r"\bzlib\b|in no event will the authors be held liable"}.items()}
COMMONS = re.compile(r"\bcc[ -]by\b|\bcreative commons attribution\b", re.I)
TERMS = {"NC": re.compile(r"\bnc\b|non-?commercial", re.I), "SA": re.compile(r"\bsa\b|share-?alike", re.I),
         "ND": re.compile(r"\bnd\b|no-?deriv", re.I)}
SPDX_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({SPDX_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{SPDX_ID})*)", re.I)
FAMILIES = list(NOTICES)
PLACES = 1 << 16
UNKNOWN = 0


def named(line: str) -> set[str]:
    """The families whose own words a paragraph has."""
    found = {family for family, sign in SIGNS.items() if sign.search(line)}
    if COMMONS.search(line):
        found.add("-".join(["CC-BY", *(term for term, sign in TERMS.items() if sign.search(line))]))
    return found


def spdx_families(line: str) -> set[str]:
    """The families of all identifiers in a paragraph's SPDX expressions."""
    found = set()
    for match in SPDX.finditer(line):
        ids = re.sub(r"(?i)\sWITH\s+\S+", "", match[1]).replace("(", " ").replace(")", " ").split()
        for name in (i.rstrip(".") for i in ids if i.upper() not in ("AND", "OR", "NONE", "NOASSERTION")):
            fits = [f for f in FAMILIES if re.match(re.escape(f) + r"(?![a-z0-9])", name, re.I)]
            found.add(max(fits, key=len, default=name))
    return found


def word_pairs(line: str) -> set[int]:
    return set(features(pa.array([line]))[3].tolist())


def confirmed(line: str, notices: dict[str, list[set[int]]], agreement: float) -> set[str]:
    """The families that a paragraph names and has enough word pairs of."""
    families = named(line) & notices.keys()
    pairs = word_pairs(line) if families else set()
    return {f for f in families
            if any(len(pairs & n) >= agreement * min(len(pairs), len(n)) for n in notices[f] if n and pairs)}


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paragraphs of all texts: their words' hashes, the number of words before
    each paragraph, the text each is from, and the hashes of words with the next."""
    hashes, first, starts = word_hashes(texts, NOT_WORD)
    _, lines, line_starts = word_hashes(texts, LINE_END, fold=False)
    begins = np.append(np.searchsorted(first, lines), len(hashes))
    last = np.zeros(len(hashes), bool)
    last[begins[1:][begins[1:] > 0] - 1] = True
    following = np.where(last, np.uint64(0), np.append(hashes[1:], np.uint64(0))[:len(hashes)])
    text = np.repeat(np.arange(len(texts)), np.diff(line_starts))
    return hashes, begins, text, mixed(hashes * ODD + following)


def scores(hashes: np.ndarray, pairs: np.ndarray, begins: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Class probabilities of every paragraph."""
    total = weights[(hashes % PLACES).astype(np.int64)] + weights[(pairs % PLACES).astype(np.int64)]
    sums = np.concatenate((np.zeros((1, weights.shape[1])), np.cumsum(total, axis=0, dtype=np.float64)))
    n = np.diff(begins)
    x = (sums[begins[1:]] - sums[begins[:-1]]) / np.sqrt(np.maximum(n, 1))[:, None]
    x[:, UNKNOWN] += 1.0
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def log_odds(chances: np.ndarray) -> np.ndarray:
    """How likely each paragraph is a notice of any family."""
    unknown = np.clip(chances[:, UNKNOWN], 1e-12, 1 - 1e-12)
    return np.log((1 - unknown) / unknown)


def trained(background: list[str], turns: int = 150, seed: int = 5) -> np.ndarray:
    """Weights of every hash place and class."""
    random = np.random.default_rng(seed)
    texts, labels = [], []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = notice.split()
            for i in range(10):
                some = words if i < 5 else [w for w in words if random.random() > 0.1]
                texts.append(" ".join(some))
                labels.append(1 + FAMILIES.index(family))
    texts, labels = texts + background, np.array(labels + [UNKNOWN] * len(background))
    hashes, begins, text, pairs = features(pa.array([t.replace("\n", " ") for t in texts]))
    labels = labels[text]
    weights = np.zeros((PLACES, 1 + len(FAMILIES)))
    places = (np.concatenate((hashes, pairs)) % PLACES).astype(np.int64)
    paragraph = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    share = 1 / np.sqrt(np.maximum(np.diff(begins), 1))
    # Families and the unknown class weigh the same however many examples they have.
    balance = 1 / np.bincount(labels, minlength=weights.shape[1]).clip(1)[labels]
    for _ in range(turns):
        error = -scores(hashes, pairs, begins, weights)
        error[np.arange(len(labels)), labels] += 1
        step = (error * (share * balance)[:, None])[np.tile(paragraph, 2)]
        for c in range(weights.shape[1]):
            weights[:, c] += 2 * np.bincount(places, step[:, c], minlength=PLACES)
    return weights.astype(np.float32)


def least_odds(odds: DataFrame, share: float = 0.999) -> float:
    """The log-odds that ``share`` of all paragraphs are below, 0 at least, from
    (odds int, n long): how many have which hundredths."""
    counts = odds.groupBy("odds").agg(F.sum("n").alias("n")).orderBy("odds").collect()
    below = np.cumsum([r["n"] for r in counts])
    return max(0.0, (counts[int(np.searchsorted(below, share * below[-1]))]["odds"] + 1) / 100) if counts else 0.0


def scan_licences(docs: DataFrame, background_docs: int = 200, agreement: float = 0.6) -> DataFrame:
    """(doc_id, licences, n_notices, confidence) for each document of ``docs``
    (doc_id, text): the families named, in order of their names."""
    texts = docs.select("text", F.xxhash64("text").alias("hash")).where("text IS NOT NULL")
    chosen = [r["hash"] for r in texts.select("hash").distinct().orderBy("hash").limit(background_docs).collect()]
    sample = texts.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("text").alias("text")).collect()
    notices = {family: [word_pairs(n) for n in ns] for family, ns in NOTICES.items()}
    lines = [line for r in sample for line in r["text"].split("\n") if line]
    weights = trained([line for line in lines if not spdx_families(line) and not confirmed(line, notices, agreement)])
    weights = docs.sparkSession.sparkContext.broadcast(weights)

    def judged(texts: pa.Array, least: float) -> tuple[np.ndarray, np.ndarray, dict[int, set[str] | None]]:
        """Each paragraph's text number and log-odds, and the families of those
        with ``least`` or more; None for SPDX lines."""
        hashes, begins, text, pairs = features(texts)
        if not len(text):
            return text, np.zeros(0), {}
        odds = log_odds(scores(hashes, pairs, begins, weights.value))
        data, _ = text_bytes(texts)
        _, first, _ = word_hashes(texts, LINE_END, fold=False)
        ends = np.append(first[1:], len(data))
        found = {}
        for i in np.flatnonzero(odds >= least).tolist():
            line = data[first[i]:ends[i]].tobytes().decode().split("\n", 1)[0]
            found[i] = None if spdx_families(line) else confirmed(line, notices, agreement)
        return text, odds, found

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            _, odds, found = judged(batch["text"], 0.0)
            odds = np.delete(odds, [i for i, families in found.items() if families is None or families])
            values, n = np.unique(np.floor(odds * 100).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n.astype(np.int64))], ["odds", "n"])

    least = least_odds(docs.select("text").mapInArrow(ordinary, "odds int, n long"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", 1 << 20):
            found: list[dict[str, float]] = [{} for _ in range(batch.num_rows)]
            counts = [0] * batch.num_rows
            has_spdx = pc.match_substring(batch["text"], "spdx-license-identifier", ignore_case=True).fill_null(False)
            for doc in np.flatnonzero(has_spdx.to_numpy(zero_copy_only=False)):
                for line in batch["text"][int(doc)].as_py().split("\n"):
                    families = spdx_families(line)
                    counts[doc] += bool(families)
                    found[doc].update(dict.fromkeys(families, 1.0))
            text, odds, judgements = judged(batch["text"], least)
            for i, families in judgements.items():
                doc = text[i]
                counts[doc] += bool(families)
                for name in families or ():
                    found[doc][name] = max(found[doc].get(name, 0.0), float(1 / (1 + np.exp(-odds[i]))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([sorted(f) for f in found], pa.list_(pa.string())), pa.array(counts, pa.int64()),
                 pa.array([max(f.values(), default=None) for f in found], pa.float64())],
                ["doc_id", "licences", "n_notices", "confidence"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, licences array<string>, n_notices long, confidence double")


def licence_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """The licences that every document names."""
    return scan_licences(corpus_table(spark, base, "documents"))
