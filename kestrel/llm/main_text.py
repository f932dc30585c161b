"""Main text of web pages by tree scoring.

A page becomes a tree of its block elements.  Every block of text passes
points for its length and commas to the elements around it, and an element's
points are discounted by the share of its text that is links.  The best
element is the article; headings and text beside it are kept as well, and so
are articles side by side.  Parts that name themselves as something else
(navigation, forms, adverts, reader comments) neither score nor appear, nor do
lists of links within the article.  A header within an article keeps its
headings only.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text_batches import with_columns
from kestrel.sources.tables import load_table

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose content is never article text.
OTHER_TAGS = frozenset(
    "aside audio button canvas dialog footer head header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
#: Words that mark a part as something other than the article, at the end of its class or id.
OTHER_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies disclaimer "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices notification pagination popup "
    "promo promotion recommended related replies reply respond share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar widget".split()
)
#: Words that may follow those in a class or id, as in "comments-list".
HOLDER_NAMES = frozenset(
    "area articles bar block body bottom box buttons column container content form icons inner item items left link links list panel post posts "
    "right row section slot stories thread top unit wrap wrapper".split()
)
#: Names of parts that may hold more prose than the article.
READER_NAMES = frozenset("comment commentlist comments disqus replies reply respond".split())
#: A start tag in a key closes an open element of its values.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Share of the best element's points from which a sibling is kept even if much of it is links.
SIBLING_SHARE = 0.2
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup".split())
#: Elements without an end tag that stand within a line.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Shorter blocks, such as the labels of a form, are no prose.
MIN_PROSE_CHARS = 40
#: A part within the article is a menu if it has this many links, short ones, and little else.
MIN_MENU_LINKS = 3
MAX_MENU_LINK_CHARS = 30
MENU_SHARE = 0.75

_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_COMMA = re.compile(r"[,،、，;]")
_TAG_START = re.compile(r"<[A-Za-z/!?]")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    #: Never part of the article.
    other: bool
    #: No part of the article unless it turns out to hold it.
    doubtful: bool = False
    #: Within the header of an article, of which only headings are kept.
    titles: bool = False
    points: float = 0.0
    chars: int = 0
    link_chars: int = 0
    links: int = 0


@dataclass(slots=True)
class Block:
    element: int
    parts: list[str] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    links: int = 0


def _other_names(attributes: list[tuple[str, str | None]]) -> set[str]:
    """What the attributes of an element call it, other than article; "hidden" if it is not to be seen."""
    found = set()
    for key, value in attributes:
        if key == "hidden" or key == "role" and value in ("navigation", "banner", "complementary", "contentinfo", "search"):
            found.add("hidden")
        elif key in ("class", "id"):
            for name in (value or "").split():
                parts = [part.lower() for part in _NAME_PART.findall(name)]
                while len(parts) > 1 and parts[-1] in HOLDER_NAMES:
                    parts.pop()
                if parts and parts[-1] in OTHER_NAMES and {"has", "no", "with"}.isdisjoint(parts):
                    found.add(parts[-1])
    return found


class PageTree(HTMLParser):
    """Block elements of a page in page order, and the blocks of text in them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("#page", -1, False)]
        self.blocks = [Block(0)]
        self.stack = [0]
        self.open: Counter[str] = Counter()
        self.in_link = False
        #: Inline element whose text is left out: its tag, how many of them are open, and the depth of the block around it.
        self.muted: tuple[str, int, int] | None = None
        self.last_comment_end = html.rfind("-->")
        # No tag closes after the last ">"; looking for its end from every "<" would take long.
        unclosed = _TAG_START.search(html, html.rfind(">") + 1)
        self.feed(html[: unclosed.start()] if unclosed else html)
        self.close()

    def parse_comment(self, i: int, report: int = 1) -> int:
        return -1 if i > self.last_comment_end else super().parse_comment(i, report)

    def _new_block(self) -> None:
        self.in_link = False
        self.blocks.append(Block(self.stack[-1]))

    def _pop(self) -> None:
        self.open[self.elements[self.stack.pop()].tag] -= 1
        if self.muted and len(self.stack) < self.muted[2]:
            self.muted = None

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        inline = tag not in BLOCK_TAGS and tag not in OTHER_TAGS and tag not in VOID_TAGS
        if self.muted:
            if tag == self.muted[0]:
                self.muted = (tag, self.muted[1] + 1, self.muted[2])
        elif inline and not self.open["pre"] and _other_names(attributes):
            self.muted = (tag, 1, len(self.stack))
        if tag == "a":
            self.in_link = True
            self.blocks[-1].links += not self.muted
        elif tag == "br":
            self.handle_data("\n")
        elif tag == "hr":
            self._new_block()
        elif tag in BLOCK_TAGS or tag in OTHER_TAGS:
            top = self.elements[self.stack[-1]].tag
            if top == "p" and tag in BLOCK_TAGS:
                self._pop()
                top = self.elements[self.stack[-1]].tag
            while top in CLOSES.get(tag, ()):
                self._pop()
                top = self.elements[self.stack[-1]].tag
            around = self.elements[self.stack[-1]]
            names = _other_names(attributes) if tag not in ("html", "body", "main") else set()
            header = self.open["article"] > 0 and (tag == "header" or "header" in names)
            if header:
                names.discard("header")
            other = around.other or tag in OTHER_TAGS and not (header and tag == "header")
            other = other or "hidden" in names or not READER_NAMES.isdisjoint(names)
            self.elements.append(Element(tag, self.stack[-1], other, tag == "form" or bool(names), around.titles or header))
            self.stack.append(len(self.elements) - 1)
            self.open[tag] += 1
            self._new_block()

    def handle_endtag(self, tag: str) -> None:
        if self.muted and tag == self.muted[0]:
            self.muted = (tag, self.muted[1] - 1, self.muted[2]) if self.muted[1] > 1 else None
        if tag == "a":
            self.in_link = False
        elif self.open[tag] > 0:
            while self.elements[self.stack[-1]].tag != tag:
                self._pop()
            self._pop()
            self._new_block()

    def handle_data(self, data: str) -> None:
        element = self.elements[self.stack[-1]]
        if not (element.other or self.muted or element.titles and not any(self.open[h] for h in HEADINGS)):
            self.blocks[-1].parts.append(data)
            if self.in_link:
                self.blocks[-1].link_chars += len(data)


def _without_doubtful(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Leave out forms and parts named as something else, except around most of the page's prose.

    A part with such a name must also hold a headline or an article, as long
    sidebars and notices can outweigh a short article.
    """
    prose, holds = [0] * len(elements), [e.tag in ("article", "main", "h1") for e in elements]
    for b in blocks:
        if len(b.text) - b.link_chars >= MIN_PROSE_CHARS:
            prose[b.element] += len(b.text) - b.link_chars
    for i in range(len(elements) - 1, 0, -1):
        prose[elements[i].parent] += prose[i]
        holds[elements[i].parent] |= holds[i]
    for i, element in enumerate(elements[1:], 1):
        kept = 2 * prose[i] > prose[0] and (element.tag == "form" or holds[i])
        element.other = element.other or elements[element.parent].other or element.doubtful and not kept
    return [b for b in blocks if not elements[b.element].other]


def _score(elements: list[Element], blocks: list[Block]) -> None:
    """Pass each block's points up: whole to the element that holds it, half to the next, a third beyond."""
    for block in blocks:
        at = block.element
        points = 1 + len(_COMMA.findall(block.text)) + min(len(block.text) / 100, 3)
        # A paragraph or heading is a block itself; what holds it gets the points.
        holder = elements[at].parent if elements[at].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre") else at
        for share in (1, 1 / 2, 1 / 3):
            if holder < 0:
                break
            elements[holder].points += share * points
            holder = elements[holder].parent
        elements[at].chars += len(block.text)
        elements[at].link_chars += block.link_chars
        elements[at].links += block.links
    # Children follow their parents, so one backward pass adds up whole subtrees.
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].link_chars += element.link_chars
        elements[element.parent].links += element.links
    for element in elements:
        element.points *= 1 - min(1.0, element.link_chars / max(1, element.chars))


def _is_menu(element: Element) -> bool:
    mostly_links = element.links >= MIN_MENU_LINKS and element.link_chars > MENU_SHARE * element.chars
    return mostly_links and element.link_chars <= MAX_MENU_LINK_CHARS * element.links


def extract_text(html: str | None) -> str:
    """The article of a page: its blocks, joined by blank lines; empty if there is none."""
    if not html:
        return ""
    tree = PageTree(html)
    elements = tree.elements
    for block in tree.blocks:
        block.text = " ".join("".join(block.parts).split())
    blocks = _without_doubtful(elements, [b for b in tree.blocks if b.text])
    if not blocks:
        return ""
    _score(elements, blocks)
    best = max(range(len(elements)), key=lambda i: (elements[i].points, -i))
    # An enclosing article also holds the parts that scored less, such as its headline.
    around = best
    while around >= 0:
        if elements[around].tag == "article":
            best = around
        around = elements[around].parent
    kept = [False] * len(elements)
    parent, least = elements[best].parent, SIBLING_SHARE * elements[best].points
    for i, element in enumerate(elements):
        reads_on = element.tag in HEADINGS or 4 * element.link_chars < element.chars or element.points > least
        sibling = element.parent == parent and reads_on and (element.tag == "article" or elements[best].tag != "article")
        kept[i] = (i == best or i > 0 and (kept[element.parent] or sibling)) and not _is_menu(element)
    return "\n\n".join(b.text for b in blocks if kept[b.element])


def extract_main_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text``, the main text of each page; a null or empty page, or one without an article, has an empty text."""
    extract = lambda column: {"text": pa.array([extract_text(h) for h in column.to_pylist()], pa.string())}
    return with_columns(pages, extract, "text string", html, keep)


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every row of ``pages``."""
    pages = load_table(spark, tables_dir, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages, keep=["page_id", "url"]).withColumn("n_chars", F.char_length("text").cast("long"))
