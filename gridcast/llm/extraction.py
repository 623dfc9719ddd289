"""The main text of web pages, found by how much text there is for each tag.

The parser's events cut a page into lines, one for each block of text. Menus and other
furniture have many tags and little text, articles the reverse. The ratio of text to tags is
smoothed along the page, and lines whose smoothed ratio is above the page's deviation mark
the regions that hold content. Such a region is taken whole, with its short lines, but for
parts that their tags or names give away as something else.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that the parser gets at once.
FEED_CHARS = 1 << 20
#: Lines on each side that take part in smoothing, and the deviation of their weights.
RADIUS, SPREAD = 3, 1.5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements that are never part of an article's text.
FURNITURE = frozenset("aside audio button canvas datalist dialog footer form iframe math menu nav noscript object script select "
                      "style svg template textarea title video".split())
ARTICLES = frozenset(["article", "main"])
#: Elements that hold text of their own kind: what is next to a content line in one of these is content too.
REGIONS = ARTICLES | frozenset("body div section table td".split())
#: Words in class, id or role that mark furniture.
MARKS = frozenset("ad ads advert advertisement advertising advertorial alert banner breadcrumb breadcrumbs comment comments "
                  "complementary consent contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice "
                  "popup promo promotion respond search share sharing sidebar social sponsor sponsored subscribe toolbar".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Lines(HTMLParser):
    """Collects lines from the parser's events.

    An element on the stack is ``(tag, furniture, article, region)``; regions are numbered,
    and ``within`` holds the region around each."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack = [("", False, False, 0)]
        self.within = [-1]
        self.direct = {0}
        self.text: list[str] = []
        self.tags = 0
        self.lines: list[tuple[str, int, bool, bool, int]] = []

    def end_line(self) -> None:
        words = " ".join("".join(self.text).split())
        if words:
            self.lines.append((words, self.tags, *self.stack[-1][1:]))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.text.append(" ")
            elif tag == "hr":
                self.end_line()
            return
        _, furniture, article, region = self.stack[-1]
        if tag in INLINE:
            if not self.marked(attrs):
                return
        else:
            self.end_line()
            if self.stack[-1][0] == "p":  # a block ends the paragraph before it
                self.stack.pop()
                _, furniture, article, region = self.stack[-1]
        if tag in REGIONS:
            self.within.append(region)
            region = len(self.within) - 1
            if tag == "body":
                self.direct.add(region)
        elif tag == "header" and not article:
            furniture = True
        if tag in ARTICLES:
            article = True
        elif tag not in ("html", "body"):
            furniture = furniture or tag in FURNITURE
        if tag not in ("html", "body", "main"):
            furniture = furniture or self.marked(attrs)
        if tag in INLINE:
            self.end_line()
        self.stack.append((tag, furniture, article, region))

    def marked(self, attrs: list[tuple[str, str | None]]) -> bool:
        for name, value in attrs:
            if name == "hidden" or name in ("class", "id", "role") and value and any(
                    w.lower() in MARKS for w in NAME_WORDS.findall(value)):
                return True
        return False

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash at the end means nothing in HTML

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth][0] == tag:
                self.end_line()
                del self.stack[depth:]
                break
            if tag in INLINE and self.stack[depth][0] not in INLINE:
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1][1]:
            self.text.append(data)
        elif data and not data.isspace():
            self.tags += 1


def smoothed(ratios: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, with weights of a Gaussian curve."""
    weights = np.exp(-0.5 * (np.arange(-RADIUS, RADIUS + 1) / SPREAD) ** 2)
    return np.convolve(np.pad(ratios, RADIUS, mode="edge"), weights / weights.sum(), mode="valid")


def main_text(html: str | None) -> str:
    """The content lines of a page, joined by line ends."""
    page = Lines()
    for start in range(0, len(html or ""), FEED_CHARS):
        page.feed(html[start:start + FEED_CHARS])
    page.close()
    page.end_line()
    lines = [line for line in page.lines if not line[2]]
    if any(line[3] for line in lines):
        lines = [line for line in lines if line[3]]
    if not lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(tags, 1) for text, tags, *_ in lines]))
    chosen = {line[4] for line, content in zip(lines, ratio >= ratio.std()) if content}
    held = [False] * len(page.within)
    for region, around in enumerate(page.within):  # a region comes after the one around it
        held[region] = region in chosen or around >= 0 and held[around] and around not in page.direct
    return "\n".join(line[0] for line in lines if held[line[4]])


def extracted(html: str | Column) -> Column:
    """The main text of the page in an HTML column.

    White space within a block becomes one space; blocks are joined by a line end, in page
    order. Scripts, menus, forms, adverts, comments and the like are left out, and so are
    unmarked regions without a line of content. A null or empty page, or one without text,
    gives an empty text. Nothing is cut off, however long the page."""
    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(html)
