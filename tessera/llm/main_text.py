"""The main text of web pages from parser events and text-to-tag ratios.

The standard library's parser streams a page's events. Every block becomes a
line with the number of characters and tags in it; their ratio is high in running
text and low in menus. The ratios are smoothed with a Gaussian, and lines above
a threshold mark the regions of content, which are returned in page order, short
lines included. Article and main elements only say how far a region reaches: one
whose text lies mostly in marked lines is kept whole. Blocks that are marked as
something else (menus, adverts, notices, comments, forms) never take part. Such a
name counts for nothing on an element that encloses the article, as in ``has-sidebar``.
"""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIGMA = 1.0
THRESHOLD = 0.5  # standard deviations of the smoothed ratio

# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others start a new block.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
# Elements that hold no article text.
_OTHER = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg dialog menu".split()
)
# Words in class, id or role that name something other than the article.
_MARKS = frozenset(
    "ad ads advert adverts advertisement advertising banner promo sponsor sponsored sidebar menu nav navbar navigation"
    " breadcrumb breadcrumbs footer masthead comment comments disqus replies cookie cookies consent gdpr notice notices"
    " alert newsletter subscribe signup login share sharing social related recommended popup modal overlay pagination"
    " contentinfo complementary search".split()
)
_ARTICLE = frozenset(("article", "main"))
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


class _Line(NamedTuple):
    text: str
    tags: int
    linked: int  # characters inside links
    region: int  # the article it lies in, or 0
    marks: tuple[int, ...]  # enclosing elements whose names say that they are something else
    heading: str | None


class _Lines(HTMLParser):
    """Collects a page's lines: text, tags, linked characters and the article they lie in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[str] = []
        self.hidden = 0  # depth at which a skipped element began
        self.regions = [0]
        self.depths: list[int] = []
        self.region_count = 0
        self.lines: list[_Line] = []
        self.marks: list[tuple[int, int]] = []  # depth and number of open marked elements
        self.mark_count = 0
        self.enclosing: set[int] = set()  # marked elements with an article or a main headline in them
        self.heading: str | None = None
        self.parts: list[str] = []
        self.tags = self.linked = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            marks = tuple(number for _, number in self.marks)
            self.lines.append(_Line(text, self.tags, self.linked, self.regions[-1], marks, self.heading))
        self.parts, self.tags, self.linked, self.heading = [], 0, 0, None

    def _other(self, tag: str, attrs: list) -> bool:
        """Whether an element holds no article text, whatever it is called."""
        if tag in _OTHER or tag == "header" and not self.depths:
            return True
        return tag not in ("html", "body") and any(
            name == "hidden" or name == "aria-hidden" and value == "true"
            or name == "style" and "display:none" in (value or "").replace(" ", "").lower()
            for name, value in attrs
        )

    def _marked(self, tag: str, attrs: list) -> bool:
        return tag not in ("html", "body") and any(
            value and name in ("class", "id", "role") and not _MARKS.isdisjoint(re.split(r"[^a-z0-9]+", value.lower()))
            for name, value in attrs
        )

    def content(self) -> list[_Line]:
        """The lines outside of marked elements; one that encloses the article and half of the text isn't one."""
        sizes, total = Counter(), 0
        for line in self.lines:
            total += len(line.text)
            for mark in line.marks:
                sizes[mark] += len(line.text)
        ignored = {mark for mark in self.enclosing if 2 * sizes[mark] >= total}
        return [line for line in self.lines if ignored.issuperset(line.marks)]

    def _close(self, depth: int) -> None:
        """Close all elements from ``depth`` on."""
        if self.hidden > depth:
            self.hidden = 0
        while self.depths and self.depths[-1] > depth:
            self.depths.pop()
            self.regions.pop()
        while self.marks and self.marks[-1][0] > depth:
            self.marks.pop()
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in _INLINE:
            self.end_line()
            if "p" in self.open[-8:]:  # a new block ends an open paragraph
                self._close(len(self.open) - 1 - self.open[::-1].index("p"))
        self.tags += 1
        if tag in _VOID:
            self.parts.append(" ")
            return
        self.open.append(tag)
        if not self.hidden:
            if self._other(tag, attrs):
                self.hidden = len(self.open)
                return
            if tag in _HEADINGS:
                self.heading = tag
            if self._marked(tag, attrs):
                self.mark_count += 1
                self.marks.append((len(self.open), self.mark_count))
            elif tag in _ARTICLE or tag == "h1":
                self.enclosing.update(number for _, number in self.marks)
            if tag in _ARTICLE:
                self.region_count += 1
                self.regions.append(self.region_count)
                self.depths.append(len(self.open))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID and tag in ("svg", "path", "use"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        self.tags += 1
        if tag in self.open:
            self._close(len(self.open) - 1 - self.open[::-1].index(tag))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if "a" in self.open[-3:]:
                self.linked += len(data)


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; the ends are weighted by what lies inside."""
    reach = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def main_text(html: str | None) -> str:
    """The content of one page: its blocks in order, joined by an empty line; empty if there is none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines = parser.content()
    if not lines:
        return ""
    size = np.array([len(line.text) for line in lines], float)
    density = size / np.maximum(1, [line.tags for line in lines])
    region = np.array([line.region for line in lines])
    ratio = np.zeros(len(lines))
    for side in (region > 0, region == 0):  # an article's text does not lift the menu beside it
        if side.any():
            ratio[side] = smoothed(density[side])
    chosen = ratio >= min(THRESHOLD * ratio.std(), ratio.max())
    linked = np.array([line.linked for line in lines]) > 0.5 * size
    inside = np.zeros(len(lines), bool)
    edges = [0, *(np.flatnonzero(np.diff(region)) + 1).tolist(), len(lines)]
    for a, b in itertools.pairwise(edges):
        at = np.flatnonzero(chosen[a:b]) + a
        if region[a]:
            inside[a:b] = 2 * size[at].sum() > size[a:b].sum()
        elif len(at):
            first = at[0]
            while first > a and lines[first - 1].heading and not linked[first - 1]:
                first -= 1
            titles = [k for k in range(a, first) if lines[k].heading == "h1" and not linked[k]]
            first = titles[-1] if titles else first  # a by-line may stand between a headline and the text
            inside[first : at[-1] + 1] = ~linked[first : at[-1] + 1]
    return "\n\n".join(line.text for line, keep in zip(lines, inside, strict=True) if keep)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per page; a page without an article has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = [main_text(html) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    names=["page_id", "url", "text", "n_chars"],
                )

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long"
    )
