"""The main text of web pages, found by how much text there is for each tag.

A streaming parser turns a page into lines, one for each block of text, and counts the tags
in and before each. The ratio of text to tags is high in articles and low in menus and
other furniture. It is smoothed over neighbouring lines with a Gaussian, and lines above a
threshold form clusters. They tell which region of the page is its content. All lines of
that region are kept, short ones included, but for parts whose tag or name says that they
are something else, such as menus, forms, adverts or comments.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgstats.functions.shipping import ensure_importable
from msgstats.llm.shared import without

#: Tags that end one block of text and begin another.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
#: Tags without an end.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never shown as text.
UNSEEN = frozenset("head title script style noscript template iframe object svg canvas audio video select datalist".split())
#: Tags around a page's furniture.
FURNITURE = frozenset("nav aside footer form menu dialog button textarea search".split())
#: Tags and roles around a page's content.
CONTENT_ROLES = {"article": "article", "main": "main"}
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form toolbar".split())
#: Words in an element's class or id that say what it is.
NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
    "notice alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar aside widget related "
    "recommended share sharing social newsletter subscribe signup login search pagination pager footer masthead toolbar "
    "comment comments reply replies respond disqus".split()
)
#: Words beside them that say that it only surrounds or lacks such a part.
AROUND = frozenset("has with without no main content article body page wrapper layout entry post text".split())
#: Elements that a name never rules out.
NEVER_NAMED = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
#: Tags that the start of another one ends, up to the given tags.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}
#: Tags of elements that hold blocks of text or are one.
HOMES = frozenset("html body div section blockquote center".split())
#: Elements opened within so many others are taken as their neighbours, as browsers do.
DEEPEST = 500
#: Lines on each side that a line's ratio is smoothed with, and the width of the Gaussian.
RADIUS, SIGMA = 2, 1.0
#: An element holds much of the text if it has this share of the most that any has.
SHARE = 0.2


@dataclass(eq=False)
class Element:
    """An open element, with what follows for its text from the elements around it."""

    tag: str
    parent: Element | None
    depth: int = 0
    furniture: bool = False
    unseen: bool = False
    heading: bool = False
    #: The outermost article and main element around.
    article: Element | None = None
    main: Element | None = None
    #: The element that blocks of text here stand in.
    home: Element | None = None


@dataclass
class Line:
    """A block of text, the elements around it, and the tags since the line before."""

    text: str
    place: Element
    tags: int
    linked: int
    smooth: float = 0.0


@dataclass
class _Open:
    pieces: list[str] = field(default_factory=list)
    tags: int = 0
    linked: int = 0


class Lines(HTMLParser):
    """Collects a page's lines while it is read."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.place = Element("", None)
        self.place.home = self.place
        self.open = _Open()
        self.counts: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.open.tags += 1
        if tag in BLOCKS:
            self._end_line()
            if self.counts["p"]:
                self._leave({"p"}, {"td", "th", "li", "div", "section", "article", "main", "blockquote", "table", "button"})
        elif tag == "br":
            self.open.pieces.append(" ")
        if tag in ENDED_BY:
            self._leave(*ENDED_BY[tag])
        if tag not in EMPTY and self.place.depth < DEEPEST:
            self.place = self._element(tag, {k: v or "" for k, v in attrs})
            self.counts[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.open.tags += 1
        if tag in BLOCKS:
            self._end_line()
        if self.counts[tag]:
            self._leave({tag}, set(), every=False)

    def handle_data(self, data: str) -> None:
        if not self.place.unseen:
            self.open.pieces.append(data)
            if self.counts["a"]:
                self.open.linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip marked sections of any kind."""
        end = self.rawdata.find(">", i)
        return end + 1 if end >= 0 else -1

    def close(self) -> None:
        super().close()
        self._end_line()

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        above, role = self.place, attrs.get("role", "").lower()
        content = CONTENT_ROLES.get(tag) or CONTENT_ROLES.get(role) or ("article" if "articlebody" in attrs.get("itemprop", "").lower() else None)
        within = bool(above.article or above.main)
        furniture = tag in FURNITURE or role in FURNITURE_ROLES or (tag == "header" and not within) or "hidden" in attrs
        furniture = furniture or (tag not in NEVER_NAMED and says_furniture(f"{attrs.get('class', '')} {attrs.get('id', '')}"))
        # Comments are often articles of their own.
        furniture = furniture or (tag == "article" and within and bool({"comment", "comments", "reply"} & set(_words(attrs.get("class", "")))))
        element = Element(tag, above, above.depth + 1, above.furniture or furniture, above.unseen or tag in UNSEEN, above.heading or tag in ("h1", "h2"))
        element.article = above.article or (element if content == "article" else None)
        element.main = above.main or (element if content == "main" else None)
        element.home = element if tag in HOMES else above.home
        return element

    def _leave(self, tags: set[str], limits: set[str], every: bool = True) -> None:
        """Close the nearest open element of ``tags`` (or, with ``every``, all of them) within ``limits``."""
        element: Element | None = self.place
        found = None
        while element and element.tag not in limits - tags:
            if element.tag in tags:
                found = element
                if not every:
                    break
            element = element.parent
        while found and self.place is not found.parent:
            self.counts[self.place.tag] -= 1
            self.place = self.place.parent

    def _end_line(self) -> None:
        text = " ".join("".join(self.open.pieces).split())
        if text:
            self.lines.append(Line(text, self.place, self.open.tags, self.open.linked))
            self.open = _Open()
        else:
            self.open.pieces, self.open.linked = [], 0


def _words(names: str) -> list[str]:
    return re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())


def says_furniture(names: str) -> bool:
    """Whether one of an element's names says that it is furniture: 'cookie-notice', but not 'has-sidebar'."""
    each = [set(_words(name)) for name in names.split()]
    return any(words & NAMES and not words & AROUND for words in each) or any({"comments", "comment"} & words for words in each)


def smooth_ratios(lines: list[Line]) -> None:
    """Text per tag of each line, smoothed over its neighbours."""
    ratios = [(len(x.text) - x.linked) / max(x.tags, 1) for x in lines]
    weights = [math.exp(-(d * d) / (2 * SIGMA * SIGMA)) for d in range(-RADIUS, RADIUS + 1)]
    for i, line in enumerate(lines):
        near = [(ratios[i + d], w) for d, w in zip(range(-RADIUS, RADIUS + 1), weights) if 0 <= i + d < len(lines)]
        line.smooth = sum(r * w for r, w in near) / sum(w for _, w in near)


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines of the region that the clusters of dense lines lie in."""
    lines = [x for x in lines if not x.place.furniture]
    if not lines:
        return []
    smooth_ratios(lines)
    mean = sum(x.smooth for x in lines) / len(lines)
    spread = math.sqrt(sum((x.smooth - mean) ** 2 for x in lines) / len(lines))
    dense = [x for x in lines if x.smooth >= min(spread, mean)]
    total = sum(len(x.text) for x in dense)
    for kind in ("article", "main"):
        held: Counter[Element] = Counter()
        for line in dense:
            if region := getattr(line.place, kind):
                held[region] += len(line.text)
        if held and 2 * held.total() >= total:
            return [x for x in lines if getattr(x.place, kind) in held]
    # Without such tags: all between the first and the last element that holds much of the dense text, and the title before.
    held = Counter()
    for line in dense:
        held[line.place.home] += len(line.text) - line.linked
    most = max(held.values())
    homes = {home for home, size in held.items() if size > 0 and size >= SHARE * most}
    inside = [i for i, x in enumerate(lines) if x.place.home in homes]
    if not inside:
        return []
    title = [i for i, x in enumerate(lines[: inside[0]]) if x.place.heading][-1:]
    return [
        x for i, x in enumerate(lines)
        if i in title or x.place.home in homes or (inside[0] < i < inside[-1] and 2 * x.linked < len(x.text))
    ]


def main_text(html: str | None) -> str:
    """The text of a page's article, one line for each block; empty if there is none."""
    parser = Lines()
    parser.feed(html or "")
    parser.close()
    return "\n".join(x.text for x in content_lines(parser.lines))


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its code points.

    White space within a block, line breaks included, becomes one space, and character
    references are decoded. A NULL or empty page has the text ''. Repeated pages are
    extracted each, other columns stay, and those called text or n_chars are replaced. An
    empty table gives an empty result.
    """
    ensure_importable(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None).astype(object)

    found = without(pages, "text", "n_chars").withColumn("text", texts("html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))
