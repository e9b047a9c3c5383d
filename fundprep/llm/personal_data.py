"""Personal data in texts, by patterns and weakly supervised extra spans.

E-mail addresses, IP addresses, card numbers and phone numbers in their plain
forms are found by exact patterns, and always reported. Spans in looser forms
(a phone number without country code, an address written "name (at) host (dot)
com", an IPv6 address) are candidates. Five
labelers vote on every span: its form, its check digits or ranges, a gazetteer
of endings and number prefixes, the words before it, and what adjoins it.
Expectation-maximisation over the votes of all documents estimates how reliable
each labeler is, and a logistic classifier trained on the resulting
probabilities decides which candidates are reported too.

Only counts of vote patterns reach the driver, of which there are at most 3**5
for each kind.

Odd input: NULL texts are empty and have no spans. Positions are code points,
ends exclusive. Repeated rows get equal results, an empty table an empty one.
Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundprep.llm.tables import corpus_table, kept

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails to match would fail from each later digit too.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Looser forms, by kind.
LOOSE = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64} ?[(\[] ?at ?[)\]] ?[A-Za-z0-9-]{1,63}"
                        r"(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[A-Za-z0-9-]{2,63}){1,4}"),
    "ip": re.compile(r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])"),
    "phone": re.compile(r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z])"),
}
#: Endings of host names and beginnings of numbers that speak for a kind.
KNOWN = {
    "email": re.compile(r"(?:com|org|net|edu|gov|info|de|fr|es|uk|io)$", re.I),
    "ip": re.compile(r"^(?!0|127\.)"),
    "card": re.compile(r"^(?:4|5[1-5]|2[2-7]|3[47]|6)"),
    "phone": re.compile(r"^\+(?:1|33|34|44|49)\b|^\(?[2-9]"),
}
#: Words shortly before a span that speak for its kind, and against all kinds.
BEFORE = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write|correo|courriel)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|server|host|from)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|karte|carte|tarjeta)\b", re.I),
    "phone": re.compile(r"\b(?:call|phone|tel|telephone|mobile|fax|whatsapp|telefon|appelez)\b", re.I),
}
AGAINST = re.compile(r"\b(?:version|isbn|issn|invoice|order|item|serial|section|page|ticket)\b", re.I)


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ backwards, so that every character before one
    is looked at once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all plain forms."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def votes(text: str, start: int, kind: int, end: int, plain: bool) -> str:
    """One sign for each labeler: + for personal data, - against, 0 for neither."""
    name, span = KINDS[kind], text[start:end]
    before = text[max(0, start - 40):start]
    digits = "".join(c for c in span if c in "0123456789")
    valid = passes_luhn(digits) if name == "card" else len(set(digits)) > 2 if name == "phone" else None
    context = "-" if AGAINST.search(before) else "+" if BEFORE[name].search(before) else "0"
    apart = not (text[start - 1:start].isalnum() and start or text[end:end + 1].isalnum())
    return "".join(["+" if plain else "0", "0" if valid is None else "+" if valid else "-",
                    "+" if KNOWN[name].search(span) else "-", context, "+" if apart else "-"])


def spans_of(text: str | None) -> list[dict]:
    """All plain and candidate spans of a text with their votes."""
    if not text:
        return []
    has_digit = re.search("[0-9]", text)
    plain = plain_spans(text) if has_digit or "@" in text else []
    loose = []
    for kind, pattern in LOOSE.items():
        if has_digit if kind != "email" else ("at)" in text or "at]" in text or "at )" in text or "at ]" in text):
            loose += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text)]
    loose = [x for x in loose if not any(a < x[2] and x[0] < b for a, _, b in plain)]
    return [{"start": a, "kind": k, "end": b, "plain": p, "votes": votes(text, a, k, b, p)}
            for some, p in ((plain, True), (loose, False)) for a, k, b in some]


def labeler_posteriors(signs: np.ndarray, counts: np.ndarray, turns: int = 100) -> np.ndarray:
    """Probability that spans with these votes are personal data, when every
    labeler is right with a fixed, unknown probability."""
    truth = 1 / (1 + np.exp(-signs.sum(1).astype(float)))
    for _ in range(turns):
        weight = counts[:, None] * (signs != 0)
        right = np.where(signs > 0, truth[:, None], 1 - truth[:, None])
        rate = ((weight * right).sum(0) + 4) / (weight.sum(0) + 5)  # as if 4 of 5 earlier votes had been right
        prior = ((counts * truth).sum() + 1) / (counts.sum() + 2)
        truth = 1 / (1 + np.exp(-(np.log(prior / (1 - prior)) + signs @ np.log(rate / (1 - rate)))))
    return truth


def accepted_patterns(patterns: list[tuple[int, str, int]], turns: int = 500) -> list[str]:
    """The vote patterns, as kind and signs, that the classifier takes for
    personal data. It learns from the labelers' posteriors."""
    if not patterns:
        return []
    kinds = np.array([p[0] for p in patterns])
    signs = np.array([[{"+": 1, "-": -1, "0": 0}[v] for v in p[1]] for p in patterns])
    counts = np.array([p[2] for p in patterns], float)
    truth = labeler_posteriors(signs, counts)
    features = np.column_stack([np.eye(len(KINDS))[kinds], signs > 0, signs < 0]).astype(float)
    share, weights = counts / counts.sum(), np.zeros(features.shape[1])
    for _ in range(turns):
        guess = 1 / (1 + np.exp(-features @ weights))
        weights += 2 * (features.T @ (share * (truth - guess)) - 1e-4 * weights)
    guess = 1 / (1 + np.exp(-features @ weights))
    return [f"{k}{v}" for (k, v, _), g in zip(patterns, guess) if g >= 0.5]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): doc_id and ``spans``, an array
    of (start, kind, end, plain) by start, then kind."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "found": [spans_of(t) for t in batch["text"]]})

    span = "array<struct<start:long,kind:int,end:long,plain:boolean,votes:string>>"
    found = kept(docs.select("doc_id", "text").mapInPandas(run, f"doc_id long, found {span}"), "personal-data")
    patterns = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count()
    accepted = accepted_patterns([tuple(r) for r in patterns.orderBy("kind", "votes").collect()])
    taken = F.array(*map(F.lit, accepted)).cast("array<string>")
    keep = lambda s: s["plain"] | F.array_contains(taken, F.concat(s["kind"].cast("string"), s["votes"]))
    return found.select("doc_id", F.sort_array(F.transform(F.filter("found", keep), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["plain"].alias("plain")))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_job(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the plain
    forms, and all spans."""
    found = find_personal_data(corpus_table(spark, base, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["plain"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{name}") for i, name in enumerate(KINDS)],
                        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
