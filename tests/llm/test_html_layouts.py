"""Test text extraction from layouts with missing or misleading hints. All pages are synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm.html_text import main_text

A, B, C, D = (
    f"Paragraph {name} tells, at some length, what happened, to whom, and why all this matters."
    for name in "ABCD"
)
TITLE = "What happened here"
HEAD = f"<head><title>{TITLE} | The Site</title></head>"
NOISE = "<p>Other words, many of them, with commas, that go on, and on, and on, at length.</p>"
BODY = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
ARTICLE_HTML = f"<h1>{TITLE}</h1>{BODY}"
MENU = '<div><a href="/">Home</a> <a href="/news">News</a></div>'
COMMENT_HTML = (
    f'<div><div><a href="/u/1">someone</a> <time>1 May</time></div>{NOISE * 4}</div>'
)

BOILERPLATE_CASES = {
    "comments under a label": f"<div>{ARTICLE_HTML}<div><h3>12 Comments</h3>{NOISE * 30}</div></div>",
    "comments after a label": f"<div>{ARTICLE_HTML}<h3>Kommentare (2)</h3>{NOISE * 2}</div>",
    "a labelled advert": f"<div>{ARTICLE_HTML}<div><div>Advertisement</div>{NOISE}</div></div>",
    "a spoken label": f'<div>{ARTICLE_HTML}<section aria-label="Comments">{NOISE}</section></div>',
    "microdata": f'<div>{ARTICLE_HTML}<div itemprop="comment">{NOISE}</div></div>',
    "signed comments inside": f"<div>{ARTICLE_HTML}<div>{COMMENT_HTML * 3}</div></div>",
    "signed comments beside": f"<div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 30}</div>",
    "nested articles": f"<article>{ARTICLE_HTML}<div>{f'<article>{NOISE * 9}</article>' * 2}</div>",
    "a longer article": f"<article>{ARTICLE_HTML}</article><div><article>{NOISE * 9}</article></div>",
    "a long column": f"<div><div>{NOISE * 20}</div></div><div><div>{ARTICLE_HTML}</div>{MENU}</div>",
    "a notice with a button": f"<div>{NOISE}<button>OK</button></div><div>{ARTICLE_HTML}</div>",
    "an offer with a form": f"<div>{ARTICLE_HTML}<div>{NOISE}<form><input></form></div></div>",
    "an imprint": f"<div>{ARTICLE_HTML}</div><div>© 2020 One, Two, Three, Four, and Five, Ltd.</div>",
    "a slogan": f"<div>{NOISE}</div>{MENU}<div>{ARTICLE_HTML}</div>",
    "a box with a heading": f"<div>{ARTICLE_HTML}</div><div class=q><h4>Who we are</h4>{NOISE}</div>",
    "fused names": f"<div>{ARTICLE_HTML}"
    + "".join(
        f"<div class={name}>{NOISE}</div>"
        for name in ("adbox", "commentarea", "topnav")
    ),
    "a named column": f"<div>{ARTICLE_HTML}</div><div class=sidebar><article>{NOISE * 30}</article></div>",
    "a body like furniture": f'<h1>{TITLE}</h1><div class="post-body share-on">{BODY}</div>',
    "a body in a widget": f"<h1>{TITLE}</h1><div class=widget><div class=entry>{BODY}</div></div>",
    "a form around all": f"<form>{MENU}<div><h2>{TITLE}</h2>{BODY}</div><input></form>",
    "a header in main": f"<main><header><h1>{TITLE}</h1></header>{BODY}</main>",
    "a title in a box": f"{MENU}<div><h1>{TITLE}</h1></div><div>{BODY}</div><div>Imprint</div>",
    "a title above columns": f"<h1>{TITLE}</h1><div><div>{BODY}</div>{MENU}</div>",
    "the site as h1": f"<h1>The Site</h1>{MENU}<div><h2>{TITLE}</h2>{BODY}</div>",
    "crossed tags": f"<div><h1>{TITLE}</h1><b><p>{A[:9]}</b>{A[9:]}</p><p>{B}<p>{C}</div>",
    "fallbacks": f"<div>{ARTICLE_HTML}<noframes>{NOISE}</noframes><noembed>{NOISE}</noembed></div>",
}


@pytest.mark.parametrize("name", BOILERPLATE_CASES)
def test_removes_boilerplate(name):
    assert main_text(HEAD + BOILERPLATE_CASES[name]).split("\n\n") == [TITLE, A, B, C]


ARTICLE_CONTENT_CASES = {
    "a short chapter": (
        f"<div><div><h2>One</h2>{BODY * 3}</div><div><h2>Two</h2><p>Short.</div></div>",
        ["One", *[A, B, C] * 3, "Two", "Short."],
    ),
    "a list between parts": (
        f"<div>{BODY * 2}</div><h2>Two</h2><ul><li>x<li>y</ul><div><p>{D}<p>{A}</div>{MENU}",
        [*[A, B, C] * 2, "Two", "x", "y", D, A],
    ),
    "paragraphs as boxes": (
        f"<div><div class=p>{A} {B} {C}</div><div class=p>Short.</div></div>{MENU}",
        [f"{A} {B} {C}", "Short."],
    ),
    "a large table": (
        f"<div><p>See:</p><table>{f'<tr><td>{A}<td>1' * 9}</table><p>The end</p></div>{MENU}",
        ["See:", *[A, "1"] * 9, "The end"],
    ),
    "a chapter on advertising": (
        f"<div><p>{A}<section><h2>Comments on advertising</h2><p>{B}</section><p>{C}</div>",
        [A, "Comments on advertising", B, C],
    ),
    "a column called comments": (
        f"<div><p>{A}<table><tr><th>Comments<th>Year<tr><td>x<td>1</table><p>{B}</div>",
        [A, "Comments", "Year", "x", "1", B],
    ),
    "a chapter named by its heading": (
        f'<div><p>{A}<section id="social-life"><h2>Social life</h2><p>{B}</section><p>{C}</div>',
        [A, "Social life", B, C],
    ),
    "code with a button": (
        f"<div><p>{A}<div><pre>a = 1</pre><button>Copy</button></div><p>{B}</div>",
        [A, "a = 1", B],
    ),
    "a table's header": (
        f"<div><p>{A}<table><tr class=header><th>Year<tr><td>1</table><p>{B}</div>",
        [A, "Year", "1", B],
    ),
    "a sentence of links": (
        f"<div><p>{A}<div>See <a href=x>the long report</a> on it.</div><p>{B}</div>",
        [A, "See the long report on it.", B],
    ),
    "dated entries": (
        "<div>" + f"<div><div><time>1 May</time></div><p>{A}</p></div>" * 3 + "</div>",
        ["1 May", A] * 3,
    ),
}


@pytest.mark.parametrize("name", ARTICLE_CONTENT_CASES)
def test_preserves_all_article_content(name):
    page, blocks = ARTICLE_CONTENT_CASES[name]
    assert main_text(f"{HEAD}<h1>{TITLE}</h1>{page}").split("\n\n") == [TITLE, *blocks]


TAGS = "div p h1 h2 article section main header table td th ul li form button b".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [
    HEAD,
    TITLE,
    MENU,
    COMMENT_HTML,
    A,
    "Comments",
    "Advertisement",
    "© 2020",
    "<div class=post>",
]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_normalises_whitespace_for_arbitrary_layouts(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


@pytest.mark.parametrize(
    "piece",
    [
        "<div><h3>Comments</h3>x",
        "<div>Advertisement<button>x</button>",
        "<article>x",
        MENU,
    ],
)
def test_nested_or_repeated_hints_do_not_take_quadratic_time(piece):
    start = time.process_time()
    assert main_text(HEAD + ARTICLE_HTML + piece * 30_000).startswith(f"{TITLE}\n\n{A}")
    assert time.process_time() - start < 20


def test_boilerplate_only_page_returns_empty_text():
    page = f"{MENU}<form>{NOISE}<input></form><div>© 2020 The Site</div>"
    assert main_text(HEAD + page) == ""
