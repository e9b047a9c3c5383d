"""Main text of web pages by smoothed text-to-tag ratio.

The standard library's parser streams through a page. Block elements break it
into lines, and each line has a ratio of text length to number of tags. A
Gaussian smooths the ratios over neighbouring lines, and the lines above the
threshold form clusters: the content regions. Lines inside menus, headers,
footers, sidebars, adverts, notices, forms and reader comments, known by
element or by class, id or role, have a ratio of zero and are never content.
A class, id or role only counts if it ends in a marked word, and not on an
element around the page's longest article or most of its text, unless it names
reader comments.
Where the page marks articles, a region stands for its whole article, so short
paragraphs and headings stay; elsewhere the text runs from the first region to the
last, and takes in headings just above it.

Odd input: NULL and empty pages, and pages without content, give an empty
text. Unclosed and stray tags are tolerated: a menu or button that is never closed
holds nothing back, and a tag or comment without any end is text. Repeated rows give equal results,
an empty table an empty one. Other columns of the input are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from fundprep.llm.tables import corpus_table

#: Elements that start a new line.
BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav noscript ol
    p pre section summary table tbody template tfoot thead title tr ul""".split())
#: Elements that never hold main text.
NEVER = frozenset("""aside button canvas dialog footer head iframe menu nav noscript object script select
    style svg template textarea title""".split())
#: Those that can be taken for never closed if their end tag is missing.
OFTEN_OPEN = frozenset("aside button footer header menu nav".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that mark what is not main text.
MARKS = frozenset("""ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation
    newsletter notice popup promo promotion related share sharing sidebar social sponsor sponsored subscribe
    toolbar widget""".split())
#: Marks that hold however much text there is, as comments can be longer than the article.
READERS = frozenset(("comment", "comments", "disqus"))
#: First words of names that tell what a page has, not what the element is.
STATES = frozenset("has is no with without".split())
#: Last words of names that only tell the form or place of what is named before.
FORMS = frozenset("""area bar block bottom box button buttons form item items left link links list message
    posts right section slot text top unit""".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(("article", "main"))
SPLIT_MARK = re.compile(r"[^a-z0-9]+")
CAMEL = re.compile(r"([a-z])([A-Z])")


def marks(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The marked words that an element's classes, id and role end in."""
    found = set()
    for name in (n for key, value in attrs if value and key in ("class", "id", "role") for n in value.split()):
        words = [w for w in SPLIT_MARK.split(CAMEL.sub(r"\1-\2", name).lower()) if w]
        while len(words) > 1 and (words[-1] in FORMS or words[-1].isdigit()):
            words.pop()
        if words and words[0] not in STATES and words[-1] in MARKS:
            found.add(words[-1])
    return found


class Lines(HTMLParser):
    """Collects [text pieces, number of tags, is content possible, article,
    is heading, marked element] for every line of a page.

    Marked elements are numbered from 1 as they begin; ``marked`` has the one
    around each and whether it is always excluded. ``around`` has the marked
    element around each article. ``unclosed`` are the excluded elements without an
    end tag; those given as ``plain`` aren't excluded."""

    def __init__(self, plain: frozenset[str] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.plain, self.unclosed = plain, set()
        self.open: list[tuple[str, bool, int, int]] = []  # element, is it excluded, article and marked element it lies in
        self.counts: Counter[str] = Counter()
        self.excluded = 0
        self.articles = 0
        self.marked: list[tuple[int, bool]] = [(0, False)]
        self.around = [0]
        self.lines: list[list] = []
        self.new_line()

    def new_line(self, heading: bool = False) -> None:
        article, marked = self.open[-1][2:] if self.open else (0, 0)
        self.lines.append([[], 0, not self.excluded, article, heading, marked])

    def is_excluded(self, tag: str) -> bool:
        return tag not in self.plain and (tag in NEVER or tag == "header" and not (self.open and self.open[-1][2]))

    def pop_to(self, tag: str) -> None:
        while self.open:
            name, excluded, *_ = self.open.pop()
            self.counts[name] -= 1
            self.excluded -= excluded
            if name == tag:
                break
            if excluded and name in OFTEN_OPEN:
                self.unclosed.add(name)

    def close(self) -> None:
        super().close()
        self.pop_to("")

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS and self.open and self.open[-1][0] == "p" or tag == "li" and self.open and self.open[-1][0] == "li":
            self.pop_to(self.open[-1][0])
        excluded = self.is_excluded(tag)
        found = set() if excluded or tag in ("html", "body", *ARTICLES) else marks(attrs)
        if tag == "form":  # some pages lie in one as a whole
            found.add(tag)
        if tag not in VOID and (tag in BLOCKS or excluded or found):
            article, marked = self.open[-1][2:] if self.open else (0, 0)
            if tag in ARTICLES and not article:
                self.articles += 1
                article = self.articles
                self.around.append(marked)
            if found:
                self.marked.append((marked, bool(found & READERS)))
                marked = len(self.marked) - 1
            self.open.append((tag, excluded, article, marked))
            self.counts[tag] += 1
            self.excluded += excluded
            self.new_line(tag in HEADINGS)
        elif tag in BLOCKS:
            self.new_line()
        elif tag in ("br", "td", "th"):
            self.lines[-1][0].append(" ")
        self.lines[-1][1] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.counts[tag]:
            self.pop_to(tag)
            self.new_line()

    def handle_data(self, data: str) -> None:
        self.lines[-1][0].append(data)


def left_out(parser: Lines, rows: list[tuple]) -> list[bool]:
    """For each marked element, whether its text is excluded: not if it wraps
    the longest article or most of the text."""
    inside, articles = [0] * len(parser.marked), [0] * len(parser.around)
    readers = [False] * len(parser.marked)
    for i, (outer, always) in enumerate(parser.marked):
        readers[i] = always or readers[outer]
    for text, _, possible, article, _, marked in rows:
        if possible and not readers[marked]:
            inside[marked] += len(text)
            articles[article] += len(text)
    for i in range(len(inside) - 1, 0, -1):
        inside[parser.marked[i][0]] += inside[i]
    wraps = set()
    if any(articles[1:]):
        at = parser.around[max(range(1, len(articles)), key=articles.__getitem__)]
        while at:
            wraps.add(at)
            at = parser.marked[at][0]
    out = [False] * len(inside)
    for i, (outer, _) in enumerate(parser.marked[1:], 1):
        out[i] = out[outer] or readers[i] or i not in wraps and 2 * inside[i] <= inside[0]
    return out


def content_lines(lengths: np.ndarray, tags: np.ndarray, sigma: float, share: float) -> np.ndarray:
    """Which lines lie in a content region: those whose smoothed ratio is over
    ``share`` of the mean of all."""
    ratios = lengths / np.maximum(tags, 1)
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    smooth = np.convolve(ratios, kernel / kernel.sum())[reach:reach + len(ratios)]
    return (smooth > share * smooth.mean()) & (lengths > 0)


def endings_known(html: str) -> str:
    """The page with every ``<`` as text that no later end closes. The parser would
    search the whole rest of the page for each of them."""
    at = html.rfind("-->") + 1
    html = html[:at] + html[at:].replace("<!--", "&lt;!--")
    at = html.rfind(">") + 1
    return html[:at] + html[at:].replace("<", "&lt;")


def parsed(html: str, plain: frozenset[str] = frozenset()) -> Lines:
    parser = Lines(plain)
    parser.feed(html)
    parser.close()
    return parser


def main_text(html: str | None, sigma: float = 1.0, share: float = 0.5) -> str:
    """The main text of a page, its blocks joined by blank lines."""
    html = endings_known(html or "")
    parser = parsed(html)
    if parser.unclosed:
        parser = parsed(html, frozenset(parser.unclosed))
    rows = [(" ".join("".join(pieces).split()), *rest) for pieces, *rest in parser.lines]
    rows = [r for r in rows if r[0]]
    out = left_out(parser, rows)
    rows = [(text, n, possible and not out[marked], article, heading) for text, n, possible, article, heading, marked in rows]
    if not rows:
        return ""
    lengths = np.array([len(r[0]) if r[2] else 0 for r in rows], float)
    chosen = content_lines(lengths, np.array([r[1] for r in rows]), sigma, share)
    articles = {rows[i][3] for i in np.flatnonzero(chosen)} - {0}
    if articles:
        chosen = np.array([r[2] and r[3] in articles for r in rows])
    else:
        found = np.flatnonzero(chosen)
        for i in range(*(found[[0, -1]] if len(found) else (0, 0))):
            chosen[i] = rows[i][2]
        for i in range(len(rows) - 2, -1, -1):
            chosen[i] |= rows[i][2] and rows[i][4] and chosen[i + 1]
    return "\n\n".join(rows[i][0] for i in np.flatnonzero(chosen))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of ``pages`` (page_id, url, html)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = batch.pop("html").map(main_text, na_action=None)
            yield batch.assign(text=text, n_chars=text.map(len).astype("int64"))

    kind = pages.schema
    return pages.select("page_id", "url", "html").mapInPandas(
        run, f"page_id {kind['page_id'].dataType.simpleString()}, url string, text string, n_chars long")


def main_text_job(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(corpus_table(spark, base, "pages"))
