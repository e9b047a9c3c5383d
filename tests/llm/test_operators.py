"""The corpus operators against brute force on small rows made up here."""

import hashlib
import random
import re

import pyarrow as pa
import pytest

from fundprep.llm import (decontamination, html_text, licences, line_chunks, mixing, near_duplicates, nearest,
                          personal_data, toxicity, urls)

DOCS = "doc_id long, text string, source string, n_chars long, size int, label string"


def docs(spark, texts, sources=None):
    """Documents with extra columns whose names clash with the operators' own."""
    rows = [(i, t, (sources or ["a"] * len(texts))[i], len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def sentences(seed, n, vocabulary=3000):
    r = random.Random(seed)
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


ODD_TEXTS = [None, "", "  \n\t ", "one", "É é \u00a0 x", "a" * 100_000, "same text here", "same text here"]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_mix_reaches_targets_and_repeats_at_most_three_times(spark):
    texts = [" ".join(sentences(i, 5 + 97 * (i % 40))) for i in range(300)] + ODD_TEXTS
    sources = ["big"] * 200 + ["mid"] * 60 + ["tiny"] * 2 + [None] * (len(texts) - 262)
    df = docs(spark, texts, sources)
    rows = mixing.mix_documents(df).collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or ""))
        assert 0 <= r["taken"] <= 3 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    assert abs(sum(r["taken"] for r in rows) - sum(r["size"] for r in rows)) <= len(by_source)
    for some in by_source.values():
        assert abs(sum(r["taken"] for r in some) - some[0]["target"]) <= 1
        assert some[0]["target"] <= 3 * some[0]["source_size"] + 1e-6
    assert {tuple(r) for r in mixing.mix_documents(df).collect()} == {tuple(r) for r in rows}


def test_every_stretch_of_the_schedule_keeps_the_weights(spark):
    from pyspark.sql import functions as F
    texts = [" ".join(sentences(i, 500)) for i in range(120)]
    mix = mixing.mix_sources(docs(spark, texts, ["a", "b", "c"] * 40), F.col("rank"), block_words=200)
    order = [r[0] for r in mix.schedule.select("source_key", "position").distinct().orderBy("position").collect()]
    for at in range(0, len(order) - 60, 60):
        assert abs(order[at:at + 60].count("sc") - 30) <= 4


def test_url_rules_and_method(spark):
    cases = {"http://X.Org/a": ("x.org", "/a", "org/", "allow"), "http://example.org/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"),
             "https://m.example.org/en/12": ("m.example.org", "/en/12", "example.org/en/1", "block"),
             "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://a.com/de/": ("a.com", "/de/", "com/de/", "block"),
             "http://a.org": ("a.org", "", None, None), "a.com/fr/": ("", "", None, None), None: ("", "", None, None),
             "http://a.net?x://b": ("a.net", "", None, None)}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string").drop("host")
    for r in urls.judge_urls(pages).collect():
        host, path, rule, verdict = cases[r["url"]]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict if verdict else r["verdict"] in ("allow", "block")
    assert urls.judge_urls(pages.limit(0)).count() == 0


def test_trees_learn_from_labelled_urls(spark):
    pages = [(i, f"http://{'win-cash-4u' if i % 2 else 'news'}{i}.com/{'de' if i % 2 else 'fr'}/x{i}") for i in range(200)]
    pages += [(1000, "http://win-cash-4u7.com/it/x7"), (1001, "http://news8.com/it/x8")]
    got = {r["page_id"]: r["verdict"] for r in urls.judge_urls(spark.createDataFrame(pages, "page_id long, url string")).collect()}
    assert (got[1000], got[1001]) == ("block", "allow")


def test_repeated_chunks_are_cut_and_others_stay(spark):
    passage = "\n".join(" ".join(sentences(7 + i, 30)) for i in range(3))
    own = [" ".join(sentences(100 + i, 20)) for i in range(4)]
    texts = [own[0] + "\n" + passage, own[1] + "\n" + passage + "\n" + own[2], own[3] + "\nbye", "bye", passage, *ODD_TEXTS]
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs(spark, texts)).collect()}
    assert got[0]["text"] == texts[0]
    assert got[1]["text"] == own[1] + "\n" + own[2] and got[1]["n_chars"] == len(got[1]["text"])
    assert got[4]["text"] == ""
    for i in (2, 3, *range(5, len(texts))):
        assert got[i]["text"] == texts[i] and got[i]["chunks_removed"] == 0


def test_passages_of_short_lines_are_cut_whole_in_any_surroundings(spark):
    r = random.Random(3)
    short = lambda: " ".join(f"v{r.randrange(10**6)}" for _ in range(r.randrange(5, 25)))
    texts, own = [], []
    for _ in range(150):
        passage = [short()]
        while sum(len(line.split()) for line in passage) <= 50:
            passage.append(short())
        for _ in range(2):
            before, after = [short() for _ in range(3)], [short() for _ in range(3)]
            texts.append("\n".join([*before, *passage, *after]))
            own.append("\n".join([*before, *after]))
    got = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs(spark, texts)).collect()}
    for i in range(len(texts)):
        assert (got[i]["text"], got[i]["chunks_removed"]) == ((own[i], 1) if i % 2 else (texts[i], 0))


def test_first_of_overlapping_repeats_stays(spark):
    line = "one line of six words here"
    got = line_chunks.remove_repeated_chunks(docs(spark, ["\n".join([line] * 40)]), mean_lines=10**9).first()
    assert got["text"] == "\n".join([line] * 9)


def benchmark_hits(text, items):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(t))
    mine, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for window in ([w[i:i + 10] for i in range(max(1, len(w) - 9))] if w else []):
            for i in range(len(mine) - len(window) + 1):
                if mine[i:i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(str(item))
    return len(mine), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def test_benchmark_hits_equal_brute_force(spark):
    item = [" ".join(sentences(i, 25, 40)) for i in range(5)]
    items = [(1, item[0]), (2, item[1]), (10, item[0]), (3, "two words"), (4, "Solo"), (5, None), (6, "..."), (7, "the the the the")]
    texts = ["x " + item[0].upper() + " y", item[1][20:], " ".join(item[1].split()[3:12]), "has two, words; and solo!", "the the the the the",
             item[0] + " " + item[0], *[" ".join(sentences(50 + i, 300, 40)) for i in range(5)], *ODD_TEXTS]
    got = decontamination.contaminated_words(docs(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    for r in got.collect():
        assert tuple(r)[1:] == benchmark_hits(texts[r["doc_id"]], items), texts[r["doc_id"]]


@pytest.mark.parametrize("text", [
    # Invented addresses and numbers.
    "mail a.b@x.example.com, +1 (555) 010-2030 or 10.0.0.256 10.1.2.3 4111 1111 1111 1111", "a@b.c@d.e @x.y 1.2.3.4.5.6.7.8", None, "",
    "9" * 5000, "@" * 5000, "x" * 50_000 + "@a.b"])
def test_plain_personal_data(text):
    luhn = personal_data.passes_luhn
    want = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text or "")] if len(text or "") < 9000 else [(0, 0, 50_004)]
    want += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", (text or "")[:999]) if all(int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, fits in ((2, r"[0-9]([\x20-]?[0-9])+", lambda d: 14 <= len(d) <= 19 and luhn(d)), (3, r"\+[0-9][\x20().0-9-]+[0-9]", lambda d: 10 <= len(d) <= 15)):
        want += [(m.start(), kind, m.end()) for m in re.finditer(pattern, text or "") if fits(re.sub("[^0-9]", "", m[0]))]
    assert personal_data.plain_spans(text or "") == sorted(want)


def test_personal_data_adds_loose_forms(spark):
    # Invented contacts.
    texts = ["call (555) 010-2030 now", "mail jo (at) example (dot) com", "order 123"] + ["call +1 555 010 2030, mail a@b.com"] * 20 + ODD_TEXTS
    got = {r["doc_id"]: [tuple(s)[:3] for s in r["spans"]] for r in personal_data.find_personal_data(docs(spark, texts)).collect()}
    assert got[0] == [(5, 3, 19)] and got[1] == [(5, 0, 30)] and got[2] == [] and len(got) == len(texts)


def test_top_k_equals_brute_force(spark):
    r = random.Random(2)
    rows = [(i, [r.gauss(0, 1) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[0][1]) for i in range(300, 400)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (950, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    from pyspark.sql import functions as F
    got = [tuple(x) for x in nearest.top_k(table, F.col("vec_id") % 50 == 0, 5, 64, 4).orderBy("query_id", "rank").collect()]
    import math
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i < 900}
    want = []
    for q in range(0, 400, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    assert got == want
    assert nearest.top_k(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("html,text", [
    ("<nav><a>menu</a></nav><div class='ad'>buy this now, it is a long advert text</div><article><h1>T &amp; U</h1><p>Some  text<br>here.<p>Be.</article>"
     "<footer>foot</footer>", "T & U\n\nSome text here.\n\nBe."),
    ("<body><div id=sidebar>links and more links</div><h2>Head</h2><p>A long first paragraph of the page.</p><p>A long second paragraph of it.</p>"
     "<div class='user-comments'><p>Nice words from a reader of this page</p></div>", "Head\n\nA long first paragraph of the page.\n\nA long second paragraph of it."),
    ("<script>var t='</p>';</script>", ""), ("", ""), (None, ""), ("plain text", "plain text")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.parametrize("name", ["elementor-widget-container", "has-sidebar", "no-sidebar", "widget", "no-comments"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_marked_wrappers_keep_the_text(name, tag):
    text = ["A long first paragraph of the page.", "A long second paragraph of it."]
    html = (f"<div class='{name}'><{tag}><p>{text[0]}</p><p>{text[1]}</p></{tag}><div class='sidebar-left'>more links</div>"
            f"<div id='comments' class='comments-area'><article class='comment-body'>{'Nice words from a reader. ' * 9}</article></div></div>")
    assert html_text.main_text(html) == "\n\n".join(text)


def brute_components(texts, percent=75):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(t))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("block_rows", [4, 512])
def test_near_duplicates_equal_brute_force(spark, block_rows):
    """Also where a large group is split over many parts."""
    r, base = random.Random(4), sentences(1, 200)
    texts = [*ODD_TEXTS]
    for i in range(120):
        words = list(base if i % 3 else sentences(i, r.randrange(3, 90)))
        for _ in range(r.randrange(9)):
            words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += texts[20:30]
    got = near_duplicates.similar_documents(docs(spark, texts), block_rows=block_rows).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_components(texts)


def test_components_of_a_long_chain(spark):
    from fundprep.llm.components import components
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 90)] + [(5, 5), (200, 201)], "a long, b long")
    got = {tuple(r) for r in components(links).collect()}
    assert got == {(i, 10) for i in range(10, 91)} | {(200, 200), (201, 200)}


def test_toxicity_on_held_out_documents(spark):
    from pyspark.sql import functions as F
    r = random.Random(9)
    # The insults are made up.
    texts = [" ".join(sentences(i, 60, 400) + (["grobnik", "zworf"] if i % 4 == 0 else [])) for i in range(800)] + ODD_TEXTS
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(700)] + [(701, None)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs(spark, texts), labels).collect()
    assert len(got) == len(texts) and all(0 <= x["score"] <= 1 and x["predicted"] == (x["score"] >= 0.5) for x in got)
    held = [x for x in got if x["held_out"] and x["doc_id"] < 800]
    assert sum(x["predicted"] == (x["doc_id"] % 4 == 0) for x in held) >= 0.97 * len(held)
    flipped = labels.withColumn("toxic", F.when(toxicity.fold() == 0, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert {tuple(x) for x in toxicity.toxicity_scores(docs(spark, texts), flipped).collect()} == {tuple(x) for x in got}
    assert {x["score"] for x in toxicity.toxicity_scores(docs(spark, texts[:9]), labels.limit(0)).collect()} == {0.0}


def test_a_task_returns_each_counted_term_once(spark):
    long = "one two three " * 200_000  # a batch of its own
    texts = docs(spark, [long, long, long, "two three four"]).coalesce(1)
    assert sorted(r["n"] for r in toxicity.word_counts(texts, "n").collect()) == [1, 3, 4, 4]
    assert sorted(r["n"] for r in toxicity.pair_counts(texts, "n").collect()) == [1, 3, 3, 4]


def test_counts_are_returned_early_when_many_terms_wait():
    batches = [pa.RecordBatch.from_pydict({"term": terms, "n": [1] * len(terms)}) for terms in ([1, 2], [2, 3], [3, 4], [1, 1])]
    out = [list(zip(*b.to_pydict().values())) for b in toxicity.added_up(iter(batches), 3)]
    assert [sorted(b) for b in out] == [[(1, 1), (2, 2), (3, 1)], [(1, 2), (3, 1), (4, 1)]]


def test_all_terms_are_common_that_fit(spark):
    evidence = spark.createDataFrame([(i, n, 0.5) for i, n in enumerate([900, 70, 70, 8, 1])], "term long, n long, value double")
    common = lambda most: [r["term"] for r in toxicity.with_common(evidence, most).where("common").orderBy("term").collect()]
    assert [common(n) for n in (0, 1, 2, 3, 4, 5)] == [[], [0], [0], [0, 1, 2], [0, 1, 2, 3], [0, 1, 2, 3, 4]]


def test_toxic_phrase_of_ordinary_words(spark):
    """Single words tell nothing here, and few words are common enough to be broadcast."""
    texts = []
    for i in range(1000):
        words = sentences(i, 60, 400) + [f"only{i}x{j}" for j in range(20)]
        words[30:30] = ["green", "spoon"] if i % 4 == 0 else ["spoon", "green"]  # a made-up insult
        texts.append(" ".join(words))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)], "doc_id int, toxic int")
    scores = [{r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs(spark, texts), labels, n).collect() if r["held_out"]}
              for n in (1 << 18, 20)]
    assert sum((x >= 0.5) == (i % 4 == 0) for i, x in scores[0].items()) >= 0.9 * len(scores[0])
    assert scores[1] == pytest.approx(scores[0], abs=1e-9)


def test_licences(spark):
    texts = ["Some text.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 4.0.", "The licence of the cab driver was new.",
             *[" ".join(sentences(i, 30)) for i in range(40)], *ODD_TEXTS]
    got = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert got.pop(0) == ["MIT"] and got.pop(1) == ["CC-BY-NC"] and not any(got.values())


def test_licence_families_and_wordings(spark):
    cases = {"// SPDX-License-Identifier: MIT": ["MIT"], "# SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0 OR BSD-3-Clause)": ["BSD", "GPL"],
             "SPDX-License-Identifier: Artistic-2.0": ["Artistic-2.0"], "Released under the ISC License.": ["ISC"], "Released under the Foo License.": [],
             "This work is licensed under CC0 1.0 Universal.": ["CC0"], "Licensed under the Eclipse Public License 2.0.": ["EPL"],
             "This is free and unencumbered software released into the public domain.": ["Unlicense"], "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA"],
             "This library is distributed under the GNU Lesser General Public License v2.1.": ["LGPL"],
             "This server is licensed under the GNU Affero General Public License v3.": ["AGPL"], "Licensed under the GNU General Public License v2.": ["GPL"]}
    texts = [*cases, *[" ".join(sentences(i, 30)) for i in range(40)]]
    got = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs(spark, texts)).collect()}
    assert {t: got[i] for i, t in enumerate(cases)} == cases and not any(got[i] for i in range(len(cases), len(texts)))


def test_least_licence_confidence_covers_all_paragraphs(spark):
    """A threshold from a sample would leave out the few that stand out."""
    odds = spark.createDataFrame([(-500, 600_000), (-500, 398_000), (120, 1500), (700, 500)], "odds int, n long")
    assert licences.least_odds(odds) == 1.21
    assert licences.least_odds(odds.where("odds < 0")) == licences.least_odds(odds.limit(0)) == 0.0


@pytest.mark.parametrize("run", [
    mixing.mix_documents, line_chunks.remove_repeated_chunks, near_duplicates.similar_documents, personal_data.find_personal_data, licences.scan_licences,
    lambda d: decontamination.contaminated_words(d, d.selectExpr("doc_id item_id", "text")),
    lambda d: toxicity.toxicity_scores(d, d.selectExpr("doc_id", "size toxic"))])
def test_empty_tables(spark, run):
    assert run(docs(spark, [])).count() == 0


def test_pipeline_stages_keep_columns(spark, tmp_path):
    import corpus_pipeline
    insults = ["grobnik", "zworf"]  # made up
    texts = [" ".join(sentences(i, 80) + (insults if i % 5 == 0 else [])) for i in range(200)]
    texts[7] = texts[6]
    docs(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(texts[9].split()[5:30]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns, name
    mixed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = {r["doc_id"] for r in mixed}
    assert all(r["text"] == texts[r["doc_id"]] for r in mixed)
    assert not left & {7, 9} and not any(i % 5 == 0 for i in left) and len(left) >= 150


def test_pipeline_keeps_one_row_of_repeated_documents(spark):
    import corpus_pipeline
    a, b, c = (" ".join(sentences(i, 60)) for i in range(3))
    rows = [(1, a), (1, a), (1, b), (None, c), (None, c), (2, None), (2, None), (3, a)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["n-gram Jaccard join"]
    got = sorted(((r["doc_id"], r["text"]) for r in stage(spark, table, "").collect()), key=str)
    assert got == sorted([(1, a), (1, b), (None, c), (None, c), (2, None)], key=str)
