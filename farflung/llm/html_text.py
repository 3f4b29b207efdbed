"""Extract the main text of a page by scoring the containers in its DOM tree.

Boilerplate identified by markup or text is removed first. Each remaining paragraph is scored by
length and comma count. Scores propagate to its ancestors, which are penalised by link density. The
highest-scoring container is kept, along with any siblings that appear to continue the article and
the headline above them.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame

from farflung.llm.html_cues import remove_unmarked_boilerplate
from farflung.llm.html_furniture import is_content, remove_boilerplate
from farflung.llm.html_outline import (
    LOW_LINK_DENSITY,
    Outline,
    find_headline,
    read_paragraphs,
)
from farflung.llm.html_tree import CONTAINERS, HEADINGS, PARAGRAPHS, Element, parse_page
from farflung.llm.texts import Arrays, map_texts, null_to_empty

# Tags that may score higher than the article containing them.
_ARTICLE_PART_TAGS = PARAGRAPHS | {
    "ul",
    "ol",
    "dl",
    "blockquote",
    "figure",
    "header",
    "hgroup",
}

_COMMAS = ",،、，"
_SCORE_WEIGHTS_BY_LEVEL = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_NON_ARTICLE_WEIGHT = 1 / 8
_SIBLING_SHARE, _LEAST_SIBLING_POINTS = 0.2, 4
_SHORT_CHARS = 25
_MOSTLY_LINKS = 1 / 2
_MOSTLY_LINKS_IN_ONE_BLOCK = 2 / 3
_COPYRIGHT_NOTICE = re.compile(
    r"©|(?:copyright|\(c\)) (?:©|\(c\)|\d{4})", re.IGNORECASE
)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace the ``text`` column by applying ``main_text`` to each full page.

    A null page produces an empty string. All rows are kept, including duplicates, and empty input
    returns no rows. Pages may have any length or nesting depth. No shuffle is required.
    """

    def extract(batches: Arrays) -> Arrays:
        for batch in batches:
            texts = [
                main_text(page.decode(errors="replace")) for page in batch.to_pylist()
            ]
            yield pa.array(texts, pa.string())

    return pages.withColumn("text", map_texts(null_to_empty(html), extract, "string"))


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines.

    The result is empty if there is no article. Character references are decoded, and whitespace
    within a block is collapsed to one space. Ties between containers are broken by document order.
    """
    elements, blocks = parse_page(html)
    filtered = remove_boilerplate(elements, blocks)
    headline = find_headline(filtered, blocks)
    outline = Outline(filtered, read_paragraphs(filtered, blocks))
    outline = remove_unmarked_boilerplate(outline, elements, headline)
    roots = _ScoredPage(outline, headline).article_parts()
    selected = set()
    for element in outline.elements:
        if element in roots or (
            element.parent in selected and not _is_link_list(outline, element)
        ):
            selected.add(element)
    return "\n\n".join(
        text for owner, text, _ in outline.paragraphs if owner in selected
    )


class _ScoredPage:
    """A page with each container's overall score and the score of its direct paragraphs."""

    def __init__(self, outline: Outline, headline: Element | None) -> None:
        self._outline, self._headline = outline, headline
        self._scores, self._own_points = self._score_containers()

    def article_parts(self) -> set[Element]:
        """Return the top-scoring container, the siblings that continue it, and their heading."""
        if not self._scores:
            return set()
        outline = self._outline
        top = max(
            self._scores, key=lambda element: (self._scores[element], -element.number)
        )
        for element in outline.elements:
            top = (
                element
                if element.parent is top and outline.fills_parent(element)
                else top
            )
        ancestors = [
            element for element in reversed(outline.elements) if element.holds(top)
        ]
        best = next((element for element in ancestors if element.tag == "article"), top)
        while best.parent and (
            best.tag in _ARTICLE_PART_TAGS or outline.fills_parent(best)
        ):
            best = best.parent
        parts = {element for element in ancestors if best.holds(element)}

        # If semantic markup identifies the article, only include siblings with matching markup.
        has_semantic_tag = any(element.tag in ("article", "main") for element in parts)
        siblings = self._siblings_below_headline(best)
        parts |= {sibling for sibling in siblings if self._are_alike(sibling, best)}
        if not has_semantic_tag:
            parts |= self._continuations(best, siblings, parts)
        return parts | self._heading_above(best, has_semantic_tag)

    def _score_containers(self) -> tuple[dict[Element, float], Counter]:
        outline = self._outline
        article_span = self._story_places()
        containers: dict[Element | None, tuple[Element, ...]] = {None: ()}
        for element in outline.elements:
            current = (element,) if element.tag in CONTAINERS else ()
            containers[element] = (current + containers[element.parent])[
                : len(_SCORE_WEIGHTS_BY_LEVEL)
            ]
        raw_scores, direct_scores = Counter(), Counter()
        boosted = set(filter(is_content, outline.elements))
        titles = (e for e in outline.elements if e.tag == "h1" or e is self._headline)
        boosted |= {containers[title][0] for title in titles}
        for i, (owner, text, n_linked) in enumerate(outline.paragraphs):
            nearest = containers[owner][0]
            if n_linked == len(text) or (
                nearest not in boosted and _COPYRIGHT_NOTICE.match(text)
            ):
                continue
            score = min(len(text) / _SHORT_CHARS, 1) + min(len(text) // 100, 3)
            score += sum(map(text.count, _COMMAS))
            direct_scores[nearest] += score
            score *= 1 if i in article_span else _NON_ARTICLE_WEIGHT
            for container, weight in zip(containers[owner], _SCORE_WEIGHTS_BY_LEVEL):
                raw_scores[container] += weight * score
            # Boost paragraphs next to the title, or in or near elements marked as content.
            raw_scores[nearest] += (
                2 * (nearest in boosted) + (nearest.parent in boosted)
            ) * score
        for element in filter(outline.fills_parent, reversed(outline.elements)):
            direct_scores[element.parent] += direct_scores[element]
        scores = {
            element: score * (1 - density)
            for element, score in raw_scores.items()
            if (density := outline.link_density(element)) < 1
        }
        return scores, direct_scores

    def _story_places(self) -> range:
        """Return the article's expected paragraph range, starting at the headline.

        The range ends with the headline's container if the article body starts there.
        """
        outline, headline = self._outline, self._headline
        if headline is None:
            return range(len(outline.paragraphs))
        container = outline.box_around(headline)
        n_prose = sum(
            p.owner.parent is container and p.is_prose for p in outline.paragraphs
        )
        has_body = n_prose >= (1 if container.tag == "article" else 2)
        stop = outline.places(container).stop if has_body else len(outline.paragraphs)
        return range(outline.places(headline).start, stop)

    def _siblings_below_headline(self, best: Element) -> list[Element]:
        """Return siblings with low link density, excluding those above the article's headline."""
        outline = self._outline
        start = outline.places(self._headline).start
        start = start if start < outline.places(best).stop else 0
        siblings = (
            element for element in outline.elements if element.parent is best.parent
        )
        below = (
            element for element in siblings if outline.places(element).stop > start
        )
        return [
            element
            for element in below
            if outline.link_density(element) < LOW_LINK_DENSITY
        ]

    def _are_alike(self, sibling: Element, best: Element) -> bool:
        """Return whether two elements are marked up as parts of the same article."""
        if sibling.kind != best.kind or best.tag == "article":
            return False
        outline, pair = self._outline, (sibling, best)
        first, second = (outline.opening(element).owner for element in pair)
        are_sections = first.tag == second.tag and first.tag in HEADINGS
        are_sections &= self._headline not in (None, first, second)
        are_paragraphs = all(
            len(outline.places(e)) == 1 and "class" in e.attributes for e in pair
        )
        return (
            best.tag == "section" or is_content(best) or are_sections or are_paragraphs
        )

    def _continuations(
        self, best: Element, siblings: list[Element], parts: set[Element]
    ) -> set[Element]:
        """Return siblings with enough prose, plus the headings and lists between them."""
        outline = self._outline
        max_score = max(self._own_points[element] for element in parts)

        def has_enough_prose(sibling: Element) -> bool:
            first = outline.opening(sibling)
            if sibling.tag == "p":
                return first.is_prose and not _COPYRIGHT_NOTICE.match(first.text)
            # A container of a different kind with its own heading is treated as a separate topic
            # unless it scores at least as high as the article.
            is_new_section = sibling.kind != best.kind and first.owner.tag in HEADINGS
            is_separate = (
                is_new_section
                and first.owner is not self._headline
                and not is_content(sibling)
            )
            threshold = max_score if is_separate else _SIBLING_SHARE * max_score
            return self._own_points[sibling] >= max(threshold, _LEAST_SIBLING_POINTS)

        prose_siblings = set(filter(has_enough_prose, siblings))
        positions = [element.number for element in prose_siblings | parts]
        start, end = min(positions), max(positions)

        def is_article_part(sibling: Element) -> bool:
            if sibling.tag in HEADINGS:
                return sibling.number < end
            if best.tag == "table":
                return sibling.tag in _ARTICLE_PART_TAGS
            return (
                start < sibling.number < end
                and sibling.tag in _ARTICLE_PART_TAGS | {"table"}
            )

        return prose_siblings | set(filter(is_article_part, siblings))

    def _heading_above(self, best: Element, has_semantic_tag: bool) -> set[Element]:
        """Return the headline preceding ``best``, if any, and its introductory paragraphs."""
        outline, headline = self._outline, self._headline
        if (
            headline is None
            or headline.end > best.number
            or outline.link_density(headline)
        ):
            return set()
        between = [
            e
            for e in outline.elements
            if headline.end <= e.number and e.end <= best.number
        ]
        # A headline separated from an article with its own heading is treated as the site name.
        is_separate = has_semantic_tag or any(
            _is_link_list(outline, element) for element in between
        )
        if is_separate and outline.opening(best).owner.tag in HEADINGS:
            return set()
        container = outline.box_around(headline)
        intro = (
            e
            for e in between
            if e.parent is container and e.tag == "p" and not has_semantic_tag
        )
        return {
            headline,
            *(element for element in intro if outline.opening(element).is_prose),
        }


def _is_link_list(outline: Outline, element: Element) -> bool:
    """Return whether a container's link density is high enough to treat it as navigation."""
    if element.tag not in ("div", "section", "ul", "ol", "table"):
        return False
    threshold = (
        _MOSTLY_LINKS
        if len(outline.places(element)) > 1
        else _MOSTLY_LINKS_IN_ONE_BLOCK
    )
    return outline.link_density(element) > threshold
