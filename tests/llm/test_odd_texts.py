"""Texts, pages and URLs that once broke an operator or took it very long, made up here."""

import time

from fundprep.llm.html_text import extract_main_text, main_text
from fundprep.llm.personal_data import plain_spans
from fundprep.llm.urls import judge_urls

LONG = "This paragraph has enough words to be taken for the main text of a page by its length alone. " * 3


def quickly(work, *args):
    start = time.monotonic()
    out = work(*args)
    assert time.monotonic() - start < 10
    return out


def test_very_long_numbers_and_many_mentions():
    assert plain_spans("0" * 5000 + ".1.2.3") == [(0, 1, 5006)]
    assert plain_spans("9" * 5000 + ".1.2.3") == []
    assert quickly(plain_spans, "hello @you " * 200_000) == []
    assert quickly(plain_spans, "a" * 1_000_000 + "@b.example") == [(0, 0, 1_000_010)]
    assert plain_spans("a@b@c.example x@d.example@e.example") == [(2, 0, 13), (14, 0, 25)]


def test_tags_and_comments_without_an_end():
    for piece in ("<a", "<!--", "<a href='", "</", "<!", "<?"):
        quickly(main_text, f"<p>{LONG}</p>" + piece * 80_000)
    assert main_text(f"<p>{LONG}</p><p>{LONG}<!-- not closed") == f"{LONG.strip()}\n\n{LONG}<!-- not closed"


def test_short_blocks_inside_the_text_stay():
    items = "".join(f"<li>item {i}</li>" for i in range(6))
    page = f"<nav><a>menu</a></nav><p>{LONG}</p><ul>{items}</ul><p>{LONG}</p><div class='footer'>end</div>"
    assert main_text(page).split("\n\n") == [LONG.strip(), *(f"item {i}" for i in range(6)), LONG.strip()]


def test_text_inside_a_form_or_an_unclosed_menu():
    assert main_text(f"<form><div><p>{LONG}</p></div></form>") == LONG.strip()
    assert main_text(f"<p>{LONG}</p><form><p>name</p><p>mail</p></form><p>{LONG}</p>") == f"{LONG.strip()}\n\n{LONG.strip()}"
    for tag in ("nav", "button"):
        assert LONG.strip() in main_text(f"<body><div><{tag}>menu<p>{LONG}</p></div></body>")


def test_pages_on_spark(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "x"), (2, None, None, "x"), (1, "u", f"<p>{LONG}</p>", "x"), (None, "u", "", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_main_text(pages).collect()), key=repr)
    assert got == sorted([(1, "u", LONG.strip(), len(LONG.strip()))] * 2 + [(2, None, "", 0), (None, "u", "", 0)], key=repr)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_url_statistics_cover_all_rows_and_names_may_clash(spark):
    # One repeated URL has most rows; the rare suffix is only known from the others.
    urls = ["http://a.com/de/x"] * 300 + [f"http://{i}.example.org/es/{i}" for i in range(40)] + [f"http://{i}.org/ok{i}" for i in range(40)]
    urls += [f"http://b{i}.com/fr/{i}" for i in range(40)] + ["http://new.org"]
    pages = spark.createDataFrame([(i, u, "theirs", 1.0) for i, u in enumerate(urls)], "page_id long, url string, host string, entropy double")
    got = judge_urls(pages, training_rows=60).collect()
    assert len(got) == len(urls) and got[0].asDict().keys() >= {"page_id", "entropy", "host", "verdict"}
    by_url = {r["url"]: r for r in got}
    assert by_url["http://a.com/de/x"]["host"] == "a.com" and by_url["http://a.com/de/x"]["verdict"] == "block"
    assert {r["entropy"] for r in got} == {1.0}
