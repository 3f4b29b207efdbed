"""Parse an HTML page into the elements and text blocks needed for text extraction."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from html.parser import HTMLParser

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Block-level tags: those that hold a single paragraph, and containers that group paragraphs.
PARAGRAPHS = HEADINGS | set(
    "p pre li dt dd caption figcaption summary legend address".split()
)
CONTAINERS = frozenset(
    "html body main article section div center blockquote figure details hgroup ul ol dl table "
    "thead tbody tfoot tr td th header footer nav aside menu form fieldset dialog hr".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = frozenset("title meta link base style script noscript template".split())

# An inline formatting end tag does not close block elements opened inside it.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong sub sup tt u".split()
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags). An element stays open
# if a scope boundary is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "a": (("a",), ()),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. Descendants have preorder indices strictly between ``number`` and ``end``."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None = field(repr=False)
    number: int
    end: int = 0

    @property
    def kind(self) -> tuple[str, str | None]:
        """The tag and class attribute, shared by elements rendered from the same template."""
        return self.tag, self.attributes.get("class")

    def holds(self, other: Element) -> bool:
        """Return whether ``other`` is this element or one of its descendants."""
        return self.number <= other.number < self.end


@dataclass(slots=True)
class Block:
    """The text between two block boundaries in ``owner``, as (element, text) fragments."""

    owner: Element
    pieces: list[tuple[Element, str]]


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Return the elements (root first) and blocks in document order. Tolerates malformed HTML."""
    builder = _TreeBuilder()
    # HTMLParser fails on marked sections and overlong numeric character references, so turn the
    # former into comments and truncate the latter.
    builder.feed(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", html.replace("<![", "<! [")))
    builder.close()
    return builder.elements, builder.blocks


def with_descendants(elements: list[Element], roots: Iterable[Element]) -> set[Element]:
    """Return ``roots`` and their descendants. ``elements`` must be in document order."""
    selected = set(roots)
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    return selected


def add_up(elements: list[Element], counts: Counter) -> Counter:
    """Sum per-element ``counts`` over each subtree. The page total is stored under the key None."""
    totals = counts.copy()
    for element in reversed(elements):
        if element in totals:
            totals[element.parent] += totals[element]
    return totals


class _TreeBuilder(HTMLParser):
    """Builds the element tree using common browser tag-closing rules, in constant time per tag."""

    CDATA_CONTENT_ELEMENTS = (
        "script style title textarea noscript noframes noembed iframe".split()
    )

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("body", {}, None, 0)
        self.elements, self.blocks = [root], []
        self._open, self._owners = [root], [root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[tuple[Element, str]] = []
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._break_line()
            return
        if tag not in _HEAD_TAGS:
            self._close_to(self._depth("head"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                self._depth(*tags) for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close_to(close_depth if close_depth > scope_depth else 0)
        is_block = tag in PARAGRAPHS or tag in CONTAINERS
        if is_block:
            self._close_to(self._depth("p"))
            self._end_block()
        if tag not in _VOID_TAGS:
            element = Element(tag, dict(attrs), self._open[-1], len(self.elements))
            self.elements.append(element)
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            self._owners.append(element if is_block else self._owners[-1])

    def handle_endtag(self, tag: str) -> None:
        depth = self._depth(*HEADINGS) if tag in HEADINGS else self._depth(tag)
        crosses_block = (
            tag in _FORMATTING_TAGS and self._owners[depth] is not self._owners[-1]
        )
        if tag not in ("body", "html") and not crosses_block:
            self._close_to(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        self._pieces.append(
            (element, unescape(data) if element.tag == "title" else data)
        )
        self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        # A page may be truncated inside a tag or comment, which the parser would emit as text.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._close_to(1)
        self._end_block()
        self.elements[0].end = len(self.elements)

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        self._pieces.append((self._open[-1], " "))
        if self._after_break:
            self._end_block()
        self._after_break = True

    def _depth(self, *tags: str) -> int:
        """Return the depth of the innermost open element with one of ``tags``, or 0 if none."""
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_to(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            if self._open[-1] is self._owners[-1]:
                self._end_block()
            element = self._open.pop()
            element.end = len(self.elements)
            self._owners.pop()
            self._depths[element.tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            self.blocks.append(Block(self._owners[-1], self._pieces))
        self._pieces, self._after_break = [], False
