"""Test main-text extraction. All pages and their user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from farflung.frames import create_small_dataframe
from farflung.llm import queries
from farflung.llm.html_text import extract_main_text, main_text
from tests.llm import plainly

A, B, C = (
    f"Paragraph {name} tells, at some length, what happened, to whom, and why all this matters."
    for name in "ABC"
)
NOISE = "<p>Other words, many of them, with commas, that go on, and on, and on, at length.</p>"
LINKS = "".join(
    f'<li><a href="/{n}">Another story, number {n}, that you may like</a>'
    for n in range(9)
)
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"

PAGES = {
    "semantic furniture": f"""<head><title>T</title><style>p{{}}</style>
        <script>a="</p>"</script></head>
        <header>{NOISE}</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}<footer>{NOISE}</footer>
        </article></main><aside><article>{NOISE * 9}</article></aside><footer>{NOISE}</footer>""",
    "named furniture": f"""<div id="cookieNotice">{NOISE}</div><div class="x has-sidebar"><div>
        <p>{A}</p><div class="ad-slot">{NOISE}</div><p>{B}<form>{NOISE}<input></form><p>{C}</div>
        <div class="left_sidebar">{NOISE * 9}</div></div><div role="contentinfo">{NOISE}</div>""",
    "longer comments": f"""<article>{ARTICLE_HTML}<section id="comments">
        {f"<article>{NOISE * 9}</article>" * 3}</section></article>""",
    "no hints": f"<div><ul>{LINKS}</ul></div><div><div>{ARTICLE_HTML}</div></div><div>Imprint</div>",
    "links inside": f"<div><p>{A}<p>{B}<div><h3>More</h3><ul>{LINKS}</ul></div><p>{C}</div>",
    "siblings": f"<div><div><p>{A}<p>{B}</div><div><ul>{LINKS}</ul></div><div><p>{C}</div></div>",
    "wrapped siblings": "".join(
        f"<div><div><div><p>{text}</p></div></div></div>" for text in (A, B, C)
    ),
    "sections": f"<article><section><p>{A}<p>{B}</section><section><p>{C}</section></article>",
    "table layout": f"<table><tr><td>{LINKS}<td>{A}<br><br>{B}<br> <br>{C}<tr><td>Imprint</table>",
    "form around all": f"<form><div><ul>{LINKS}</ul></div><main>{ARTICLE_HTML}</main></form>",
    "hidden": f"""<div>{ARTICLE_HTML}<p hidden>x<p style="display: none">y</p><!-- z -->
        <button>b</button></div>""",
    "cut off in a tag": ARTICLE_HTML + '<a href="x' + "<a " * 50_000,
    "cut off in a comment": ARTICLE_HTML + "<!-- x" * 50_000,
    "markup as raw text": f"<title>a<b</title><p>{A}<noscript><p>No</p></noscript><p>{B}<p>{C}",
    "unclosed head": f"<html><head><title>T</title><body>{ARTICLE_HTML}",
}


@pytest.mark.parametrize("name", PAGES)
def test_removes_boilerplate(name):
    assert main_text(PAGES[name]) == f"{A}\n\n{B}\n\n{C}"


def test_splits_blocks_decodes_entities_and_normalises_whitespace():
    page = """<article><header><h1 id="comments">A &amp; B</h1></header>
        <p> one<b>word</b>,\n two<br>lines
        &#233;&#x1F642; &lt;p&gt; &amp;amp;<p>Hi<p>Hi<ul><li>a<li><a href=x>b</a> and c</ul>
        <blockquote>q</blockquote>tail<p><a href=x>only a link</a></article>"""
    blocks = "A & B|oneword, two lines é🙂 <p> &amp;|Hi|Hi|a|b and c|q|tail|only a link"
    assert main_text(page).split("\n\n") == blocks.split("|")


@pytest.mark.parametrize(
    "layout",
    [
        '<div id="content-sidebar-wrap"><div>{}</div><div id="sidebar">{}</div></div>',
        '<div class="post comments-open">{}</div><div class="comments">{}</div>',
        "<form><div>{}</div><div class=widget>{}</div></form>",
        "<main><div>{0}</div><div><h3>Replies</h3><div>{1}</div><div>{1}</div></div></main>",
        "<header><h1>Site</h1></header><div><article>{}</article></div><div>{}</div>",
    ],
)
def test_title_identifies_article_despite_misleading_markup(layout):
    assert (
        main_text(layout.format(f"<h1>T</h1>{ARTICLE_HTML}", NOISE))
        == f"T\n\n{A}\n\n{B}\n\n{C}"
    )


def test_selects_first_article_on_tie():
    page = "".join(f"<div><article><p>{text}</p></article></div>" for text in (A, B))
    assert main_text(page) == A


MARKUP_FRAGMENTS = [
    *'< > </ <! <![ <!-- &# & p a div td li table br head x href= "'.split(),
    " ",
]


@given(st.lists(st.sampled_from(MARKUP_FRAGMENTS)))
def test_normalises_whitespace_for_arbitrary_markup(fragments):
    text = main_text("".join(fragments))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_edge_case_rows(spark):
    nested_page = "<div>" * 20_000 + A + "</span>" * 20_000
    pages = [
        None,
        "",
        "<nav>menu</nav>",
        "bare",
        "bare",
        nested_page,
        f"<p><b>{A}" * 20_000,
        "&#" + "9" * 5000,
    ]
    pages_df = create_small_dataframe(
        spark, [(None, page, 1) for page in pages], "url string, html string, text int"
    )
    texts = [row.text for row in extract_main_text(pages_df).collect()]
    assert texts == ["", "", "", "bare", "bare", A, "\n\n".join([A] * 20_000), "\ufffd"]
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_sample_pages_match_reference(spark, datasets):
    expected = []
    for page_id, url, page in plainly.table(
        datasets["medium"], "pages", "page_id", "url", "html"
    ):
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        text = "\n\n".join(" ".join(block) for block in words if block)
        expected.append((page_id, url, text, len(text)))
    assert queries.page_texts(spark, datasets["medium"]).collect() == expected
