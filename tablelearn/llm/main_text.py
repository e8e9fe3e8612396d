"""Main text of web pages: parser events cut a page into lines, and their text-to-tag ratios show where the article is."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablelearn.llm.batches import map_column

#: Elements that start and end a line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that never hold an article's text.
FURNITURE = frozenset(
    "aside audio button canvas dialog fieldset footer form head header iframe input menu nav noscript object script search "
    "select style svg template textarea title video".split()
)
#: Elements that may hold an article, whatever their classes say about the page around it.
FRAMES = frozenset("html body main".split())
#: Words in class, id and role that tell page furniture from an article.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_NAME = re.compile(r"[^\W_]+")
_UNFINISHED = re.compile(r"</?[A-Za-z][^>]*\Z")
#: Elements that can be the region in which an article stands.
REGIONS = frozenset("article body div main section td".split())


class PageLines(HTMLParser):
    """Lines of a page outside its furniture.

    ``texts`` has each line's text, ``tags`` the tags met within it,
    ``headings`` whether it is a heading and ``places`` the number of the
    innermost region around it; ``parents`` and
    ``kinds`` describe the regions, the first of which is the page itself.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.headings: list[bool] = []
        self.places: list[int] = []
        self.parents, self.kinds = [0], ["page"]
        self._open: list[tuple[str, int, bool]] = [("page", 0, False)]
        self._names: Counter[str] = Counter()
        self._parts: list[str] = []
        self._tags = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, whatever its keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """End the page; a tag that it was cut off in is no text."""
        if _UNFINISHED.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self.end_line()

    def updatepos(self, i: int, j: int) -> int:
        """Leave out the parser's count of source lines."""
        return j

    def end_line(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.texts.append(text)
            self.tags.append(self._tags)
            self.headings.append(any(self._names[h] for h in HEADINGS))
            self.places.append(self._open[-1][1])
        self._parts, self._tags = [], 0

    def _close(self, name: str) -> None:
        while True:
            last = self._open.pop()[0]
            self._names[last] -= 1
            if last == name:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if self._names["p"]:
                self._close("p")
        self._tags += 1
        if tag in VOID:
            if tag == "br":
                self._parts.append(" ")
            return
        _, region, hidden = self._open[-1]
        hidden = hidden and not (tag in HEADINGS and self._in_article_header())
        hidden = hidden or _is_furniture(tag, attrs)
        if tag in REGIONS and not hidden:
            self.parents.append(region)
            self.kinds.append(tag)
            region = len(self.kinds) - 1
        self._open.append((tag, region, hidden))
        self._names[tag] += 1

    def _in_article_header(self) -> bool:
        name, region, _ = self._open[-1]
        return name == "header" and self.kinds[region] == "article" and not self._open[-2][2]

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self._tags += 1
        if self._names[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)


def _is_furniture(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    if tag in FURNITURE:
        return True
    for name, value in attrs:
        if name == "hidden" or (name == "aria-hidden" and value == "true"):
            return True
        if name in ("class", "id", "role") and value and tag not in FRAMES:
            for word in value.lower().split():
                parts = _NAME.findall(word)
                if parts and parts[0] not in ("has", "no", "with") and not FURNITURE_WORDS.isdisjoint(parts):
                    return True
    return False


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Each value averaged with its neighbours under a Gaussian; beyond the ends there is nothing."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum(), mode="full")[reach : reach + len(ratios)]


def content_region(page: PageLines, content: np.ndarray, sizes: np.ndarray) -> int:
    """The region that holds the article, found from its content lines.

    An ``article`` element with most of the content's text is taken, else
    ``main``; without them, the innermost region with nine tenths of it and
    more than one line.
    """
    text, lines = np.zeros(len(page.kinds)), np.zeros(len(page.kinds), np.int64)
    np.add.at(text, page.places, np.where(content, sizes, 0))
    np.add.at(lines, page.places, 1)
    for region in range(len(text) - 1, 0, -1):
        text[page.parents[region]] += text[region]
        lines[page.parents[region]] += lines[region]
    for kind in ("article", "main"):
        named = [r for r, k in enumerate(page.kinds) if k == kind]
        best = max(named, key=lambda r: text[r], default=0)
        if best and 2 * text[best] >= text[0]:
            return best
    best = 0
    for region in range(1, len(text)):
        if page.parents[region] == best and 10 * text[region] >= 9 * text[0] and lines[region] > 1:
            best = region
    return best


def main_text(html: str | None) -> str:
    """The article of one page, its blocks joined by empty lines; an empty text if there is none.

    A line's ratio is its number of characters for each tag.  Lines whose
    smoothed ratio is over the standard deviation are content; the region
    around them is the article.  In an ``article`` or ``main`` element all
    lines belong to it, however short; elsewhere those from the first to the
    last content line, with the headings just before.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    if not page.texts:
        return ""
    sizes = np.fromiter(map(len, page.texts), np.float64, len(page.texts))
    ratios = smoothed(sizes / np.maximum(page.tags, 1))
    content = ratios >= ratios.std()
    region = content_region(page, content, sizes)
    inside = np.zeros(len(page.kinds), bool)
    for r, parent in enumerate(page.parents):
        inside[r] = r == region or (r > region and inside[parent])
    chosen = np.flatnonzero(inside[page.places])
    if page.kinds[region] not in ("article", "main"):
        dense = np.flatnonzero(content[chosen])
        if len(dense):
            first = dense[0]
            while first and page.headings[chosen[first - 1]]:
                first -= 1
            chosen = chosen[first : dense[-1] + 1]
    return "\n\n".join(page.texts[i] for i in chosen)


def extract(pages: DataFrame, html: str = "html", slice_bytes: int = 8 << 20) -> DataFrame:
    """Add ``main_text`` to the other columns of ``pages``, in place of ``html``; one row for each page.

    Null and empty pages, and pages without an article, have an empty text.  A
    column named ``main_text`` is replaced.
    """

    def texts(column: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page) for page in column.to_pylist()], pa.string())]

    return map_column(pages, html, StructType().add("main_text", "string"), texts, slice_bytes)
