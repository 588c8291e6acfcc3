"""The main text of web pages, found by the ratio of text to tags.

A streaming parser turns a page into lines, one per block element, each with its text and the number
of tags around it. The ratio of text to tags, smoothed over neighbouring lines with a Gaussian, is
high in running text and low in link lists. Lines above a threshold form the content clusters. From
the whole page, the search goes down to the element that still holds nearly all of their text, and
returns it whole, so short paragraphs inside an article stay. Names of tags and classes only make
text count for less, and take menus and the like out of the element found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixcast.llm.text import map_slices, texts_of

# Elements that start and end a line of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
# Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that may hold a whole article.
CONTAINERS = frozenset("article body div form html main section table td".split())
# Elements whose text is never shown as part of a page, or only inside a control.
HIDDEN = frozenset("button canvas head iframe noscript object script select style svg template textarea title".split())
# Elements that stand beside an article.
ASIDE = frozenset("aside dialog footer form header menu nav".split())
# Words in the class, id or role of an element that marks it as something beside the article.
MARKS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup "
    "promo promoted promotion related replies responses share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# First words of a class name that tells of another element: "has-sidebar" is no sidebar.
STATES = frozenset("has is no with without".split())
# Standard deviation of the smoothing, in lines.
SMOOTHING_LINES = 1.5
# What text counts for whose element is named as something beside the article.
BESIDE_WEIGHT = 0.05
# Part of the content's text that an element must hold for the search to go on inside it.
NEARLY_ALL = 0.9
# Lines of running text that make an article of an element named as something else.
ARTICLE_LINES = 3
_KERNEL = np.exp(-0.5 * (np.arange(-4, 5) / SMOOTHING_LINES) ** 2)
_WORD = re.compile(r"[a-z]+")


def _marked(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether the class, id or role of an element names it as something beside the article."""
    names = (_WORD.findall(name) for key, value in attrs if key in ("class", "id", "role") and value for name in value.lower().split())
    return any(words and words[0] not in STATES and not MARKS.isdisjoint(words) for words in names)


class _Element(NamedTuple):
    tag: str
    parent: int
    beside: bool
    hidden: bool


class _Lines(HTMLParser):
    """Collects ``(text, tags, element)`` for every line, and the elements in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.elements = [_Element("html", 0, False, False)]
        self.open = [0]

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append((text, self.tags, self.open[-1]))
            self.parts.clear()
        self.tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inner = self.elements[self.open[-1]].tag
        if tag in BLOCKS:
            self.end_line()
            if tag != "hr" and inner == "p" or tag == inner == "li" or tag == "body" and inner == "head":
                self.open.pop()
        self.tags += 1
        if tag in VOID:
            if tag == "br":
                self.handle_data(" ")
            return
        marked = tag not in ("html", "body") and _marked(attrs)
        if tag in BLOCKS or tag in HIDDEN or tag in ASIDE or marked:
            if marked:
                self.end_line()
            parent = self.open[-1]
            self.open.append(len(self.elements))
            self.elements.append(_Element(tag, parent, marked or tag in ASIDE, tag in HIDDEN or self.elements[parent].hidden))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        self.tags += 1
        for i in range(len(self.open) - 1, 0, -1):
            element = self.elements[self.open[i]]
            if element.tag == tag:
                if element.beside or i < len(self.open) - 1:
                    self.end_line()
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.elements[self.open[-1]].hidden:
            self.parts.append(data)


def content_lines(sizes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Which lines belong to clusters of running text, by their smoothed ratio of text to tags."""
    ratio = np.pad(sizes / np.maximum(1, tags), 4, mode="edge")
    smooth = np.convolve(ratio, _KERNEL / _KERNEL.sum(), mode="valid")
    return smooth >= min(smooth.std(), smooth.max())


def _region(elements: list[_Element], at: list[int], sizes: np.ndarray, beside: np.ndarray) -> tuple[int, bool]:
    """The innermost element that holds nearly all content, and whether text stands in it directly.

    ``at`` is the element of each line, ``sizes`` its content and ``beside`` whether its element stands beside an article.
    """
    home = [0] * len(elements)
    for i, e in enumerate(elements):
        home[i] = i if e.tag in CONTAINERS else home[e.parent]
    homes = [home[i] for i in at]
    own = np.bincount(homes, weights=sizes * ~beside, minlength=len(elements))
    held = np.bincount(homes, weights=sizes * np.where(beside, BESIDE_WEIGHT, 1), minlength=len(elements))
    heaviest = [0] * len(elements)
    for i in range(len(elements) - 1, 0, -1):
        if home[i] == i:
            outer = home[elements[i].parent]
            held[outer] += held[i]
            if not heaviest[outer] or held[i] >= held[heaviest[outer]]:
                heaviest[outer] = i
    region = 0
    while elements[region].tag not in ("article", "main") and (not own[region] or elements[region].beside):
        inner = heaviest[region]
        if not inner or held[inner] < NEARLY_ALL * held[region]:
            break
        region = inner
    return region, bool(own[region])


def main_text(html: str) -> str:
    """The main text of one page: its lines in page order, joined by line feeds; empty if there is none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    lines, elements = parser.lines, parser.elements
    if not lines:
        return ""
    at = [i for _, _, i in lines]
    sizes = np.array([len(text) for text, _, _ in lines], float)
    content = content_lines(sizes, np.array([tags for _, tags, _ in lines]))
    beside = [False] * len(elements)
    for i, e in enumerate(elements):
        beside[i] = e.beside or beside[e.parent] and e.tag not in ("article", "main")
    region, direct = _region(elements, at, sizes * content, np.array([beside[i] for i in at]))
    if beside[region]:
        # Named as a menu, notice or the like: an article only if it reads like one and the page marks no other.
        if content.sum() < ARTICLE_LINES or any(e.tag in ("article", "main") for e in elements):
            return ""
    # Whether the lines of each element are returned: those in the region, but for what stands beside its text.
    kept, article = [False] * len(elements), [False] * len(elements)
    for i, e in enumerate(elements):
        article[i] = e.tag in ("article", "main") or i > 0 and article[e.parent]
        title = e.tag == "header" and (article[i] or direct and e.parent == region)
        kept[i] = i == region or i > 0 and kept[e.parent] and (not e.beside or title)
    return "\n".join(text for text, _, i in lines if kept[i])


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(t.decode()) for t in texts_of(batch.column("html"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The article text of every page, without menus, notices, adverts, forms, scripts and comments.

    Returns one row per input row: the id, the url, ``text`` and ``n_chars``. White space inside a
    block is one space and blocks are joined by one line feed. A null or empty page, and one without
    any text beside its menus and forms, gives an empty text. Unclosed and misplaced tags are
    accepted. Ids may be null or repeated, other columns are ignored.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    texts = map_slices(source, _extracted, f"id {source.schema['id'].dataType.simpleString()}, url string, text string")
    return texts.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))
