"""Represent a page as a sequence of paragraphs, with each element spanning a contiguous range."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate
from typing import NamedTuple

from farflung.llm.html_tree import HEADINGS, Block, Element, with_descendants

LOW_LINK_DENSITY = 0.25

_MIN_PROSE_CHARS = 80


class Paragraph(NamedTuple):
    """A block's trimmed ``text``, with ``n_linked`` counting the characters inside links."""

    owner: Element
    text: str
    n_linked: int

    @property
    def is_prose(self) -> bool:
        """Whether this is body text rather than a heading, a label or links."""
        if self.owner.tag in HEADINGS or self.n_linked >= LOW_LINK_DENSITY * len(
            self.text
        ):
            return False
        return len(self.text) >= _MIN_PROSE_CHARS or (
            self.text.endswith(".") and not self.n_linked
        )


def read_paragraphs(
    elements: list[Element], blocks: Iterable[Block]
) -> list[Paragraph]:
    """Build one paragraph per block from the text in ``elements``, skipping empty results."""
    visible = set(elements)
    links = with_descendants(elements, (e for e in elements if "href" in e.attributes))
    paragraphs = []
    for block in blocks:
        if text := " ".join(
            "".join(fragment for e, fragment in block.pieces if e in visible).split()
        ):
            link_words = " ".join(
                fragment for e, fragment in block.pieces if e in links
            ).split()
            paragraphs.append(
                Paragraph(block.owner, text, min(len(" ".join(link_words)), len(text)))
            )
    return paragraphs


def find_headline(elements: list[Element], blocks: list[Block]) -> Element | None:
    """Return the heading that best matches the page ``title``, falling back to a unique ``h1``."""
    fragments = (
        fragment for block in blocks for e, fragment in block.pieces if e.tag == "title"
    )
    title = " ".join(next(fragments, "").split())
    headings = read_paragraphs(elements, (b for b in blocks if b.owner.tag in HEADINGS))

    def matches_title(text: str) -> bool:
        # The title may be truncated or include the site name.
        shorter, longer = sorted((text, title), key=len)
        return 3 * len(shorter) >= len(longer) and shorter in longer

    if matches := [heading for heading in headings if matches_title(heading.text)]:
        return min(matches, key=lambda h: (-len(h.text), h.owner.tag, h.n_linked)).owner
    h1_elements = {heading.owner for heading in headings if heading.owner.tag == "h1"}
    return h1_elements.pop() if len(h1_elements) == 1 else None


class Outline:
    """Index for constant-time lookup of each element's paragraph range and text statistics."""

    def __init__(self, elements: list[Element], paragraphs: list[Paragraph]) -> None:
        indexed = list(enumerate(paragraphs))
        first = _first_indexes(indexed)
        last = _first_indexes(reversed(indexed))
        self.elements = [element for element in elements if element in first]
        self.paragraphs = paragraphs
        self._places = {e: range(first[e], last[e] + 1) for e in self.elements}
        self._chars_before = [
            0,
            *accumulate(len(paragraph.text) for paragraph in paragraphs),
        ]
        self._linked_before = [
            0,
            *accumulate(paragraph.n_linked for paragraph in paragraphs),
        ]

    def places(self, element: Element | None) -> range:
        """Return the range of paragraph indexes within ``element``."""
        return self._places.get(element, range(0))

    def opening(self, element: Element) -> Paragraph:
        """Return the first paragraph within ``element``."""
        return self.paragraphs[self.places(element).start]

    def n_chars(self, element: Element) -> int:
        """Return the length of the text within ``element``."""
        span = self.places(element)
        return self._chars_before[span.stop] - self._chars_before[span.start]

    def link_density(self, element: Element) -> float:
        """Return the fraction of the element's text that is inside links."""
        span = self.places(element)
        n_linked = self._linked_before[span.stop] - self._linked_before[span.start]
        return n_linked / self.n_chars(element)

    def fills_parent(self, element: Element) -> bool:
        """Return whether the parent only wraps ``element`` and has no other text."""
        return self.places(element) == self.places(element.parent)

    def box_around(self, element: Element) -> Element:
        """Return the nearest ancestor with more text than ``element``, falling back to the root."""
        while self.fills_parent(element):
            element = element.parent
        return element.parent or element


def _first_indexes(
    indexed_paragraphs: Iterable[tuple[int, Paragraph]],
) -> dict[Element, int]:
    indexes = {}
    for i, (element, _, _) in indexed_paragraphs:
        while element and element not in indexes:
            indexes[element] = i
            element = element.parent
    return indexes
