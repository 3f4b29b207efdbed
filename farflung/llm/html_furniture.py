"""Classify HTML elements as boilerplate (such as menus) or main content from their markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from itertools import accumulate

from farflung.llm.html_outline import find_headline, read_paragraphs
from farflung.llm.html_tree import (
    CONTAINERS,
    HEADINGS,
    PARAGRAPHS,
    Block,
    Element,
    add_up,
    with_descendants,
)

# Labels for adverts, comments and related content in English, German, French and Spanish.
ADVERT_LABEL = re.compile(
    r"\W*(?:advert(?:isement)?|sponsored(?: content| links)?|anzeige|werbung|publicité|publicidad)"
    r"\W*",
    re.IGNORECASE,
)
OFF_TOPIC_LABEL = re.compile(
    r"(?:\d+ )?(?:(?:reader |user )?comments?|replies|(?<=\d )responses|leave a (?:reply|comment)"
    r"|(?:leser)?kommentare|commentaires|comentarios|related (?:articles|posts|stories)|most read"
    r"|you (?:may|might) also like|ähnliche artikel|à lire aussi|artículos relacionados)"
    r"(?: \(\d+\))?:?",
    re.IGNORECASE,
)

# Tags that never contain article text, followed by the tags and ARIA roles of other boilerplate.
_NON_TEXT_TAGS = frozenset(
    "head title script style noscript noframes noembed template iframe object svg canvas video "
    "audio button select textarea label datalist aside footer".split()
)
_BOILERPLATE_TAGS = frozenset("nav header menu form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search menu menubar "
    "dialog alert alertdialog".split()
)

# Keywords in class, id and itemprop values that indicate off-topic, boilerplate or main content.
_OFF_TOPIC_WORDS = frozenset(
    "comment comments replies reply respond discussion disqus related recommended "
    "recommendations trending popular teaser teasers kommentare commentaires comentarios".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo banner "
    "cookie cookies consent gdpr notice popup modal newsletter subscribe signup login share "
    "sharing social nav navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar "
    "sidebar aside rail widget header masthead footer copyright".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"body", "content", "main", "text"}

# A keyword may have a position prefix or a layout suffix, as in topnav or commentlist.
_COMPOUND_NAME = re.compile(
    r"(?:top|bottom|left|right|side|main|sub|site|page|user)?"
    rf"({'|'.join(sorted(_OFF_TOPIC_WORDS | _BOILERPLATE_WORDS))})"
    r"(?:area|bar|block|box|container|links|list|section|slot|unit|wrap|wrapper)?"
)

# Modifier classes such as has-sidebar or tag-cookies do not describe the element itself.
_MODIFIER = re.compile(r"(?<!\S)(?:has|with|without|no|is|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# The article body is expected to start within this many characters of the headline.
_BYLINES_CHARS = 200


def remove_boilerplate(elements: list[Element], blocks: list[Block]) -> list[Element]:
    """Drop boilerplate elements and their descendants.

    An article wrapper may have a boilerplate-like name. It is kept if it contains ``main``, or most
    of the text plus either the headline or an article that starts just below the headline.
    """
    elements = _drop_subtrees(elements, filter(_is_non_text, elements))
    headline = find_headline(elements, blocks)
    sections = _find_anchored_sections(elements, blocks)
    n_titles = add_up(
        elements, Counter(e for e in elements if e.tag == "h1" or e is headline)
    )
    n_main = add_up(elements, Counter(e for e in elements if e.tag == "main"))
    elements = _drop_subtrees(
        elements, (e for e in elements if _is_off_topic(e, n_titles[e] + n_main[e] > 0))
    )

    visible, direct_chars = set(elements), Counter()
    for element, fragment in (
        fragment for block in blocks for fragment in block.pieces
    ):
        if element in visible:
            direct_chars[element] += len(fragment.strip())
    subtree_chars = add_up(elements, direct_chars)
    n_articles = add_up(
        elements,
        Counter(
            filter(
                _is_article, _elements_below_headline(headline, elements, direct_chars)
            )
        ),
    )

    def is_wrapper(element: Element) -> bool:
        is_large = (
            2 * subtree_chars[element] > subtree_chars[None] and element.tag != "header"
        )
        return bool(
            n_main[element] or (is_large and (n_titles[element] or n_articles[element]))
        )

    # Article, section and table headers count as content.
    in_content = with_descendants(elements, (e for e in elements if e.tag == "article"))
    in_content |= {e.parent for e in elements if e.tag == "th"}
    with_title = (element for element in elements[1:] if n_titles[element])
    in_content |= {
        e for e in with_title if e.parent.tag == "main" or _is_article(e.parent)
    }
    boilerplate = (
        e for e in elements if _is_boilerplate(e, e in in_content) and e not in sections
    )
    return _drop_subtrees(
        elements, (element for element in boilerplate if not is_wrapper(element))
    )


def is_content(element: Element) -> bool:
    """Return whether the element is marked up as main content."""
    markers = {element.tag, element.attributes.get("role")} & {"article", "main"}
    return bool(markers or _CONTENT_WORDS & _get_name_words(element))


def _drop_subtrees(elements: list[Element], roots: Iterable[Element]) -> list[Element]:
    dropped = with_descendants(elements, roots)
    return [element for element in elements if element not in dropped]


def _elements_below_headline(
    headline: Element | None, elements: list[Element], char_counts: Counter
) -> list[Element]:
    """Return the elements that start just below the headline, or all if there is no headline."""
    if headline is None:
        return elements
    following = [element for element in elements if element.number >= headline.end]
    offsets = accumulate((char_counts[element] for element in following), initial=0)
    return [
        element
        for element, n_chars in zip(following, offsets)
        if n_chars < _BYLINES_CHARS
    ]


def _find_anchored_sections(
    elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the sections whose only attribute is an id that matches their heading text."""
    sections = {
        e for e in elements if e.tag == "section" and set(e.attributes) == {"id"}
    }
    if not sections:
        return sections
    headings = (
        b for b in blocks if b.owner.tag in HEADINGS and b.owner.parent in sections
    )
    return {
        owner.parent
        for owner, text, _ in read_paragraphs(elements, headings)
        if " " in text and _split_names(text) == _get_name_words(owner.parent)
    }


def _is_non_text(element: Element) -> bool:
    attributes = element.attributes
    return (
        element.tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def _is_article(element: Element) -> bool:
    return element.tag == "article" or not _ARTICLE_WORDS.isdisjoint(
        _get_name_words(element)
    )


def _is_off_topic(element: Element, has_title_or_main: bool) -> bool:
    if has_title_or_main or not (
        element.tag in CONTAINERS or element.tag in PARAGRAPHS
    ):
        return False
    label = element.attributes.get("aria-label")
    is_labelled = label and (
        OFF_TOPIC_LABEL.fullmatch(label) or ADVERT_LABEL.fullmatch(label)
    )
    return bool(is_labelled or _OFF_TOPIC_WORDS & _get_name_words(element))


def _is_boilerplate(element: Element, is_in_content: bool) -> bool:
    words = _get_name_words(element)
    markers = (words & _BOILERPLATE_WORDS) | ({element.tag} & _BOILERPLATE_TAGS)
    if is_in_content or element.tag in HEADINGS or words & (_CONTENT_WORDS - {"main"}):
        markers -= {"header"}
    return bool(markers) or element.attributes.get("role") in _BOILERPLATE_ROLES


def _get_name_words(element: Element) -> frozenset[str]:
    """Return class, id and itemprop words. Headings use only class: their id repeats their text."""
    if not element.attributes or element.tag in ("html", "body"):
        return frozenset()
    attr_names = ("class",) if element.tag in HEADINGS else ("class", "id", "itemprop")
    return _split_names(
        " ".join(element.attributes.get(name) or "" for name in attr_names)
    )


# A plain dict is serialized with the task; lru_cache would make executors import this package.
_name_words_cache: dict[str, frozenset[str]] = {}
_MAX_CACHED_NAMES = 1024


def _split_names(names: str) -> frozenset[str]:
    if (tokens := _name_words_cache.get(names)) is None:
        if len(_name_words_cache) >= _MAX_CACHED_NAMES:
            _name_words_cache.clear()
        words = (word.lower() for word in _WORD.findall(_MODIFIER.sub("", names)))
        tokens = frozenset(
            match[1] if (match := _COMPOUND_NAME.fullmatch(word)) else word
            for word in words
        )
        _name_words_cache[names] = tokens
    return tokens
