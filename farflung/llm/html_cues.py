"""Text and structure heuristics for boilerplate that the markup does not identify."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain

from farflung.llm.html_furniture import ADVERT_LABEL, OFF_TOPIC_LABEL, is_content
from farflung.llm.html_outline import Outline
from farflung.llm.html_tree import HEADINGS, Element, add_up

_FORM_CONTROL_TAGS = frozenset({"form", "button", "select", "textarea"})
_BYLINE_CHARS, _NOTICE_CHARS = 60, 400


def remove_unmarked_boilerplate(
    outline: Outline, elements: list[Element], headline: Element | None
) -> Outline:
    """Drop labelled adverts, notices with a form control in ``elements``, and user comments.

    The headline and the *lead* (the first prose paragraph after it) are always kept. Comments are
    only detected after the lead.
    """
    paragraphs = outline.paragraphs
    headline_span = outline.places(headline)
    after_headline = range(headline_span.stop, len(paragraphs))
    lead_index = next(
        (i for i in after_headline if paragraphs[i].is_prose), len(paragraphs)
    )
    protected_indexes = (headline_span.start, lead_index) if headline else ()
    deltas = [0] * (len(paragraphs) + 1)
    for span in chain(
        _find_adverts(outline),
        _find_notices(outline, elements),
        _find_labelled_sections(outline, lead_index),
        _find_user_comments(outline, lead_index),
    ):
        if not any(i in span for i in protected_indexes):
            deltas[span.start] += 1
            deltas[span.stop] -= 1
    filtered = [
        paragraph
        for paragraph, depth in zip(paragraphs, accumulate(deltas))
        if not depth
    ]
    return (
        outline
        if len(filtered) == len(paragraphs)
        else Outline(outline.elements, filtered)
    )


def _find_adverts(outline: Outline) -> Iterator[range]:
    """Yield the paragraph range of each advert label, or of a small container starting with it."""
    for i, (owner, text, _) in enumerate(outline.paragraphs):
        if owner.tag in ("div", "p") and ADVERT_LABEL.fullmatch(text):
            container = (
                owner if len(outline.places(owner)) > 1 else outline.box_around(owner)
            )
            is_ad_unit = outline.places(container).start == i and _is_small_container(
                outline, container
            )
            yield outline.places(container) if is_ad_unit else range(i, i + 1)


def _find_notices(outline: Outline, elements: list[Element]) -> Iterator[range]:
    """Yield ranges of small containers with a form control, a paragraph and an optional heading."""
    for container in add_up(
        elements, Counter(e for e in elements if e.tag in _FORM_CONTROL_TAGS)
    ):
        span = outline.places(container)
        if span and container.tag == "div" and _is_small_container(outline, container):
            has_heading = outline.opening(container).owner.tag in HEADINGS
            is_message = outline.paragraphs[span[-1]].owner.tag in ("p", "div")
            if is_message and len(span) == 1 + has_heading:
                yield span


def _find_labelled_sections(outline: Outline, lead_index: int) -> Iterator[range]:
    """Yield ranges under headings such as "Comments", except for mid-article sections."""
    next_index_by_tag: dict[str, int] = {}
    for i in reversed(range(lead_index, len(outline.paragraphs))):
        owner, text, _ = outline.paragraphs[i]
        if owner.tag in HEADINGS and OFF_TOPIC_LABEL.fullmatch(text):
            span = outline.places(outline.box_around(owner))
            if (
                span.start == i
                or next_index_by_tag.get(owner.tag, span.stop) >= span.stop
            ):
                yield range(i, span.stop)
        else:
            next_index_by_tag[owner.tag] = i


def _find_user_comments(outline: Outline, lead_index: int) -> Iterator[range]:
    """Yield ranges of same-kind siblings that are ``article`` tags or start with an author link."""

    def is_post(element: Element) -> bool:
        owner, text, n_linked = outline.opening(element)
        has_byline = (
            n_linked and len(text) <= _BYLINE_CHARS and owner.tag not in HEADINGS
        )
        has_body = element.tag in ("div", "li") and len(outline.places(element)) > 1
        return element.tag == "article" or bool(has_byline and has_body)

    posts = [
        e
        for e in outline.elements
        if outline.places(e).start > lead_index and is_post(e)
    ]
    sibling_counts = Counter((post.parent, post.kind) for post in posts)
    return (
        outline.places(post)
        for post in posts
        if sibling_counts[post.parent, post.kind] > 1
    )


def _is_small_container(outline: Outline, container: Element) -> bool:
    char_limit = min(_NOTICE_CHARS, outline.n_chars(outline.elements[0]) / 2)
    return outline.n_chars(container) < char_limit and not is_content(container)
