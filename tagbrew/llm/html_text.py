"""Main text of web pages from a stream of parser events.

The page is read as lines: runs of text between block-level tags. Each line has a ratio of text
to tags; the ratios are smoothed along the page and split into two clusters. Lines of the
higher cluster mark where the content is, and the element around all of it is the article.
What page structure names as something else (menus, adverts, forms, comments...) is left out.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tagbrew.llm.common import map_columns

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
#: Elements that hold parts of a text, never a whole article.
TEXT_ELEMENTS = frozenset("p li ul ol dl dd dt h1 h2 h3 h4 h5 h6 blockquote pre table tbody tr td th figure".split())
#: Elements without text of the article.
SKIPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas"
    " menu dialog audio video".split()
)
ARTICLE = frozenset(("article", "main"))
#: Parts of class names, ids and roles that name something other than the article.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|notifications?|alerts?"
    r"|popup|modal|overlay|side-?bar|nav\w*|menu|breadcrumbs?|header|masthead|footer|comments?|comment-?list|respond"
    r"|replies|disqus\w*|discussion|share|sharing|social|related|recommend\w*|newsletter|subscribe|subscription"
    r"|sign-?up|log-?in|search|toolbar|pagination|pager|contentinfo|complementary|navigation)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that are also used for parts of an article, and names that clearly are such parts.
VAGUE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:banner|notices?|notifications?|alerts?|menu|header|masthead|discussion|subscription|search|toolbar"
    r"|complementary)(?=$|[\s_-])",
    re.IGNORECASE,
)
PART_NAMES = re.compile(
    r"(?:^|[\s_-])(?:post|entry|article|story|section|content|chapter)[_-]?(?:header|headline|title)(?=$|[\s_-])", re.IGNORECASE
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies|respond|discussion)(?:$|[\s_-])", re.IGNORECASE)
#: Width of the smoothing along the page, in lines.
SIGMA = 1.0


@dataclass(eq=False)
class Element:
    """An element of the page. What follows from the elements around it is settled when it opens."""

    tag: str
    parent: Element | None
    index: int = 0
    depth: int = 0
    skipped: bool = False     # never holds text of the article
    in_article: bool = False  # is an article or main element, or lies in one
    in_title: bool = False
    doubtful: bool = False    # skipped by its name, unless it turns out to hold the article
    vague: bool = False       # doubtful only if it holds no heading
    headed: bool = False      # a heading of any level lies inside
    titled: bool = False      # a first-level heading lies inside
    marked: bool = False      # a first-level heading, or an article or main element, lies inside

    def above(self):
        element = self
        while element:
            yield element
            element = element.parent

    def mark(self, *flags: str) -> None:
        """Set flags here and on all elements around, which have them already from the first that does."""
        for element in self.above():
            if all(getattr(element, f) for f in flags):
                break
            for f in flags:
                setattr(element, f, True)


@dataclass(eq=False)
class Line:
    element: Element
    parts: list[str] = field(default_factory=list)
    tags: int = 0
    text: str = ""


class Lines(HTMLParser):
    """Collects the lines of a page with the element that each lies in."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.element = Element("", None)
        self.elements = [self.element]  # each after the one around it
        self.depth: dict[str, int] = {}
        self.lines = [Line(self.element)]

    def end_line(self) -> None:
        line = self.lines[-1]
        if line.parts:
            line.text = " ".join("".join(line.parts).split())
            line.parts = []
        if line.text:
            self.lines.append(Line(self.element))
        else:
            line.element = self.element

    def handle_starttag(self, tag, attrs):
        self.lines[-1].tags += 1
        if tag in INLINE:
            return
        if tag in VOID:
            self.end_line()
            return
        if tag in ("p", "li") and self.element.tag == tag:
            self._close(tag)  # an open paragraph or item ends where the next begins
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        plain = dict(attrs)
        hidden = "hidden" in plain or plain.get("aria-hidden") == "true" or "display:none" in (plain.get("style") or "").replace(" ", "")
        article = tag in ARTICLE and not COMMENT_NAMES.search(names)
        around = self.element
        if article:
            around.mark("marked")
        clean = PART_NAMES.sub(" ", names)
        if around.in_article and (tag in TEXT_ELEMENTS or tag == "header"):
            clean = VAGUE_NAMES.sub(" ", clean)
        doubtful = not article and tag not in ("html", "body") and bool(clean) and bool(SKIPPED_NAMES.search(clean))
        self.element = Element(
            tag, around, len(self.elements), around.depth + 1,
            skipped=around.skipped or tag in SKIPPED or hidden or tag == "header" and not around.in_article,
            in_article=around.in_article or tag in ARTICLE, in_title=around.in_title or tag == "h1", doubtful=doubtful,
            vague=doubtful and around.in_article and not SKIPPED_NAMES.search(VAGUE_NAMES.sub(" ", clean)),
        )
        self.elements.append(self.element)
        if tag == "h1":
            self.element.mark("titled", "marked")
        if tag in HEADINGS:
            self.element.mark("headed")
        self.depth[tag] = self.depth.get(tag, 0) + 1
        self.end_line()

    def handle_startendtag(self, tag, attrs):
        self.lines[-1].tags += 1
        if tag not in INLINE:
            self.end_line()

    def _close(self, tag: str) -> None:
        while self.element.tag != tag:
            self.depth[self.element.tag] -= 1
            self.element = self.element.parent
        self.depth[tag] -= 1
        self.element = self.element.parent

    def handle_endtag(self, tag):
        self.lines[-1].tags += 1
        if tag in INLINE:
            return
        if self.depth.get(tag):
            self._close(tag)
        self.end_line()

    def handle_data(self, data):
        self.lines[-1].parts.append(data)


def smooth(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; at the ends only the existing neighbours count."""
    reach = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    middle = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[middle] / np.convolve(np.ones(len(values)), kernel)[middle]


def content_threshold(values: np.ndarray) -> float:
    """The limit between two clusters: moved to the middle of both means until it stays."""
    limit = float(values.mean())
    while (values > limit).any() and (values <= limit).any():
        moved = float(values[values > limit].mean() + values[values <= limit].mean()) / 2
        if abs(moved - limit) < 1e-9:
            break
        limit = moved
    return limit


def main_text(html: str | None) -> str:
    """Text of the article in a page; lines are joined by one space. Empty if there is none."""
    if not html:
        return ""
    parser = Lines()
    parser.feed(html)
    if parser.rawdata.startswith("<!--"):  # a comment that never ends
        parser.rawdata = ""
    parser.close()
    parser.end_line()
    elements = parser.elements
    lines = clear_doubts(elements, [x for x in parser.lines if x.text and not x.element.skipped])
    if not lines:
        return ""
    ratio = smooth(np.log1p([len(x.text) / max(1, x.tags) for x in lines]))
    limit = content_threshold(ratio)
    content = [x for x, r in zip(lines, ratio) if r > limit] or lines
    region = article_region(elements, lines, content)
    inside = within(elements, lambda e: e is region)
    return " ".join(x.text for x in lines if inside[x.element.index])


def within(elements: list[Element], test: Callable[[Element], bool]) -> list[bool]:
    """For each element, whether it or one around it passes the test."""
    found: list[bool] = []
    for element in elements:
        found.append(bool(element.parent and found[element.parent.index]) or test(element))
    return found


def text_sizes(elements: list[Element], lines: list[Line]) -> list[int]:
    """Characters of the lines inside each element."""
    held = [0] * len(elements)
    for line in lines:
        held[line.element.index] += len(line.text)
    for element in reversed(elements[1:]):
        held[element.parent.index] += held[element.index]
    return held


def clear_doubts(elements: list[Element], lines: list[Line]) -> list[Line]:
    """The lines outside of elements whose name tells that they are something else.

    Elements around the article may have such a name too, as in "with-sidebar". They hold the
    first-level heading and most of the text, a ``main`` element, or an ``article`` with such a
    heading or with more text than stands outside of doubtful elements. Teasers are none of
    these, so a name such as "related" above them stands.
    """
    for element in elements:
        element.doubtful &= not (element.vague and element.headed)
    gone = within(elements, lambda e: e.doubtful and not e.marked)
    lines = [x for x in lines if not gone[x.element.index]]
    held = text_sizes(elements, lines)
    for element in elements:
        element.doubtful &= not (element.titled and 2 * held[element.index] > held[0])
    unsure = within(elements, lambda e: e.doubtful)
    certain = sum(len(x.text) for x in lines if not unsure[x.element.index])
    sure = [False] * len(elements)
    for element in elements:
        size = held[element.index]
        if element.tag in ARTICLE and size and not element.doubtful and (element.tag == "main" or element.titled or size > certain):
            for around in element.above():
                if sure[around.index]:
                    break
                sure[around.index], around.doubtful = True, False
    unsure = within(elements, lambda e: e.doubtful)
    return [x for x in lines if not unsure[x.element.index]]


def article_region(elements: list[Element], lines: list[Line], content: list[Line]) -> Element:
    """The element that holds the whole article: title, lead and all its parts.

    If ``article`` and ``main`` elements hold most of the content, it shows which of them it is.
    Else it is the innermost element around all of the content and the first-level headings.
    """
    titles = [x for x in lines if x.element.in_title]
    inside = [x for x in content if x.element.in_article]
    if 2 * sum(len(x.text) for x in inside) <= sum(len(x.text) for x in content):
        return innermost(elements, content + titles, 1)
    region = innermost(elements, inside, 0.8)
    region = [region, *(e for e in region.above() if e.tag in ARTICLE)][-1]
    titled = text_sizes(elements, titles)
    return next((e for e in region.above() if titled[e.index]), region)


def innermost(elements: list[Element], lines: list[Line], share: float) -> Element:
    """The innermost element, other than parts of a text, with this share of the lines' characters."""
    held = text_sizes(elements, lines)
    return max(
        (e for e in elements if held[e.index] >= share * held[0] and held[e.index] and e.tag not in TEXT_ELEMENTS), key=lambda e: e.depth
    )


def extract(pages: DataFrame, html: str = "html", keep_html: bool = True) -> DataFrame:
    """Append ``text``, the main text of every whole page, and ``n_chars``, its code points.

    A NULL or empty page has an empty text. White space inside a line becomes one space.
    """
    def make():
        def compute(found):
            texts = [main_text(x) for x in found]
            return pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())
        return compute

    fields = [T.StructField("text", T.StringType()), T.StructField("n_chars", T.LongType())]
    return map_columns(pages, [html], make, fields, drop=() if keep_html else (html,))
