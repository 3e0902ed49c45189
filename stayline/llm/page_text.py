"""The main text of web pages: the article without what surrounds it.

A page is read as a stream of parser events into lines, one for each block of text.
Each line has a ratio of text to tags, which is high in running prose and low in
menus and link lists. The ratios are smoothed with a Gaussian over neighbouring lines
and split by a threshold; lines above it are the core. Where the core reaches into an
article, all lines of articles are kept and nothing else. Elsewhere the innermost
region around the whole core is kept, without lines that are only a link and have no
core line in their own division, so short paragraphs stay and menus go.

What an element declares itself to be counts before its text does: scripts never become
lines, and forms, menus, footers, adverts, notices and reader comments are left out.
Page layouts also put such names on elements around the article. So an element stays if
it holds the page's main element, its only articles or, without any, most of its text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold an article's text.
LEFT_OUT = {
    "head", "script", "style", "noscript", "template", "svg", "canvas", "iframe", "object", "button", "select", "textarea", "dialog", "menu",
}
# Elements beside the article, unless they hold it.
ASIDE = {"nav", "header", "footer", "aside", "form"}
# Whole names in an element's class, id or role that mark it as something beside the article.
MARK = (
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|alert|popup|modal|nav[a-z]*|menu|breadcrumbs?|sidebar|side|"
    r"footer|header|masthead|comments?|disqus|replies|respond|share|sharing|social|related|recommend[a-z]*|newsletter|subscribe|signup|login|"
    r"widget|toolbar|pagination|pager|complementary|contentinfo|search)")
BESIDE = re.compile(
    rf"(?:^|\s)(?:(?:site|top|bottom|left|right)[_-]+)?{MARK}(?:[_-]+(?:{MARK}|box|bar|list|links?|posts?|articles?|section|container|block|area|\d+))*(?=\s|$)",
    re.I)
REPLIES = re.compile(r"comment|disqus|replies|respond", re.I)
REGIONS = {"article", "main", "section", "div", "td", "body"}
ARTICLES = {"article", "main"}
BLOCKS = REGIONS | {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "table", "tr", "th", "caption", "blockquote", "pre", "figure",
    "figcaption", "hr", "address", "details", "summary", "html",
}
# Only the end of such an element closes others of the kind left open within it.
FIRM = REGIONS | LEFT_OUT | ASIDE | {"html"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    article: bool
    beside: tuple[int, ...]  # the elements around it that are marked as beside the article
    link: bool  # all its text is in links


class LineReader(HTMLParser):
    """Collects the lines of a page, its regions and the elements marked as beside the article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.n_open: Counter[str] = Counter()
        self.skipped_from: int | None = None
        self.regions: list[tuple[int, int, bool]] = [(-1, 0, False)]  # depth, number, in an article
        self.parents = [0]  # of each region
        self.marked: list[tuple[int, int, int]] = []  # depth, number, tags before it
        self.holds: list[set[str]] = []  # of each marked element: main or article within, or replies
        self.plain = False  # the line has text outside links
        self.parts: list[str] = []
        self.tags = 0
        self.lines: list[Line] = []

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, region, article = self.regions[-1]
            self.lines.append(Line(text, self.tags, region, article, tuple(number for _, number, _ in self.marked), not self.plain))
            self.tags = 0
        self.parts, self.plain = [], False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped_from is None:
            self.tags += 1
            if tag in BLOCKS:
                self.end_line()
            elif tag == "br":
                self.parts.append(" ")
        if tag in EMPTY:
            return
        depth = len(self.open)
        self.open.append(tag)
        self.n_open[tag] += 1
        if self.skipped_from is None:
            named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
            hidden = any(k == "hidden" for k, _ in attrs)
            if tag in LEFT_OUT or hidden and tag not in ("html", "body", "article", "main"):
                self.end_line()
                self.skipped_from = depth
                return
            # an article's own header has its title
            if tag in ASIDE and not (tag == "header" and self.regions[-1][2]) or tag not in ("html", "body", "article", "main") and BESIDE.search(named):
                self.end_line()
                self.marked.append((depth, len(self.holds), self.tags))
                self.holds.append({"replies"} if REPLIES.search(named) else set())
            if tag in ARTICLES:
                for _, number, _ in self.marked:
                    self.holds[number].add(tag)
            if tag in REGIONS:
                self.parents.append(self.regions[-1][1])
                self.regions.append((depth, len(self.parents) - 1, self.regions[-1][2] or tag in ARTICLES))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in EMPTY and tag not in REGIONS:  # a slash doesn't close a division
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if self.skipped_from is None:
            self.tags += 1
            if tag in BLOCKS:
                self.end_line()
        if not self.n_open[tag]:
            return
        depth = len(self.open) - 1
        while self.open[depth] != tag:
            # an inline or paragraph end never closes the region around it
            if tag not in FIRM and self.open[depth] in FIRM:
                return
            depth -= 1
        if self.marked and self.marked[-1][0] >= depth:
            self.end_line()
            while self.marked and self.marked[-1][0] >= depth:
                self.tags = self.marked.pop()[2]
        self.n_open.subtract(self.open[depth:])
        del self.open[depth:]
        if self.skipped_from is not None and depth <= self.skipped_from:
            self.skipped_from = None
            self.parts = []
        while self.regions[-1][0] >= depth:
            self.regions.pop()

    def handle_data(self, data: str) -> None:
        if self.skipped_from is None:
            self.parts.append(data)
            self.plain = self.plain or not self.n_open["a"] and not data.isspace()

    def parse_html_declaration(self, i: int) -> int:
        """Marked sections, known or not, are comments in HTML."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)


def smooth(values: np.ndarray) -> np.ndarray:
    """Gaussian smoothing that keeps the mean at the ends."""
    reach = np.arange(-int(3 * SMOOTHING), int(3 * SMOOTHING) + 1)
    weights = np.exp(-0.5 * (reach / SMOOTHING) ** 2)
    middle = slice(len(reach) // 2, len(reach) // 2 + len(values))
    return np.convolve(values, weights)[middle] / np.convolve(np.ones(len(values)), weights)[middle]


def without_asides(reader: LineReader) -> list[Line]:
    """The lines outside elements beside the article; such an element stays if it holds the article."""
    lines = reader.lines
    stays = {number for number, held in enumerate(reader.holds) if "main" in held}
    outside = lambda: [line for line in lines if stays.issuperset(line.beside)]
    if not any(line.article for line in outside()):
        stays |= {number for number, held in enumerate(reader.holds) if "article" in held}
    if not any(line.article for line in outside()):
        density = [len(line.text) / max(1, line.tags) for line in lines]
        mean = sum(density) / max(1, len(density))
        dense = [line for line, d in zip(lines, density, strict=True) if d >= mean]
        size = Counter()
        for line in dense:
            size.update(dict.fromkeys(line.beside, len(line.text)))
        half = sum(len(line.text) for line in dense) / 2
        stays |= {number for number, n in size.items() if n > half and "replies" not in reader.holds[number]}
    return outside()


def inside_shared(regions: set[int], parents: list[int]) -> list[bool]:
    """Of each region, whether it lies in the innermost one that holds all of ``regions``."""
    below = [int(k in regions) for k in range(len(parents))]
    for k in range(len(parents) - 1, 0, -1):  # a region's number is above its parent's
        below[parents[k]] += below[k]
    shared = max(k for k, n in enumerate(below) if n == len(regions))
    inside = [k == shared for k in range(len(parents))]
    for k in range(1, len(parents)):
        inside[k] |= inside[parents[k]]
    return inside


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by a space; empty if there is none."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = without_asides(reader)
    if not lines:
        return ""
    ratio = np.array([len(line.text) / max(1, line.tags) for line in lines])
    smoothed = smooth(ratio)
    # a link beside dense prose is dense only by smoothing, so a core line is dense itself too
    dense = np.minimum(ratio, smoothed) >= smoothed.mean() - 1e-9
    dense[ratio.argmax()] = True
    core = [line for line, d in zip(lines, dense, strict=True) if d]
    regions = {line.region for line in core}
    if any(line.article for line in core):
        # a division of the article without a dense line is a box of links if most of its text is
        linked = Counter()
        for line in lines:
            linked[line.region] += len(line.text) if line.link else -len(line.text)
        return " ".join(line.text for line in lines if line.article and (line.region in regions or linked[line.region] <= 0))
    inside = inside_shared(regions, reader.parents)
    return " ".join(line.text for line in lines if line.region in regions or not line.link and inside[line.region])


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = pa.array([main_text(html.as_py()) for html in batch.column(2)], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), text], ["page_id", "url", "text"])


def page_texts(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.

    Null html is an empty page; ids and addresses pass through, null or repeated."""
    pages = pages.select(F.col(id_column).cast("long"), F.col(url_column).cast("string"), F.col(html_column))
    return pages.mapInArrow(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
