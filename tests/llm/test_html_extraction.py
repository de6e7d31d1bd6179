"""Tests for main-text extraction on synthetic pages with different markup styles."""

import html
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_extraction import extract_main_text, main_text
from tallyhouse.llm.tables import read_table
from tests.llm.support import generate_text, table, add_conflicting_columns
from tests.support import collect_sorted_rows

BLOCKS = [generate_text(1, 70), "Short.", generate_text(2, 50), generate_text(3, 90)]
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS]
BODY = "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">{generate_text(n + 10, 6)}</a></li>' for n in range(12)
    )
    + "</ul>"
)
COMMENTS = "".join(
    f"<div><b>reader{n}</b><p>{generate_text(n + 30, 90)}</p></div>" for n in range(15)
)
ASIDE = f"<p>{generate_text(50, 40)}</p>"

PAGES = {
    "semantic": f"""<header><h1>Site</h1>{ASIDE}</header><nav>{LINKS}</nav>
        <main><article><header><h1>Title</h1></header>
        {PARAGRAPHS[0]}<div class="ad-slot">{ASIDE}</div>{"".join(PARAGRAPHS[1:])}<footer>{ASIDE}</footer>
        <section id="comments">{COMMENTS}</section></article></main><aside>{ASIDE}</aside><footer>{ASIDE}</footer>""",
    "named divisions": f"""<div id="cookieNotice">{ASIDE}</div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1>
        <div class="text">{BODY}</div><div class="share">{LINKS}</div></div><div class="sidebar">{ASIDE}</div></div>""",
    "nameless divisions": f"""<div>{LINKS}</div><div><h2>Title</h2>{BODY}<div>{LINKS}</div>
        <form><p>{generate_text(51, 30)}</p><input></form></div><div>All rights reserved.</div>""",
    "split article": f"""<div>{LINKS}</div><div><h1>Title</h1><div class="a1">{PARAGRAPHS[0]}</div><div>{LINKS}</div>
        <div class="a1">{PARAGRAPHS[1]}</div><div class="a1">{"".join(PARAGRAPHS[2:])}</div></div>""",
    "qualified names": f'<nav>{LINKS}</nav><div class="post has-comments tag-social"><h2>Title</h2>{BODY}</div>',
    "table layout": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY.replace('</p>', '')}<tr><td>Imprint</table>",
    "page in a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "divisions as paragraphs": f"""<div><h1>Title</h1>{BODY.replace("p>", "div>")}</div>
        <div class=comments>{COMMENTS}</div>""",
    "line breaks as paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1>{'<br> <br/>'.join(BLOCKS)}</div>",
    "wrapper of long comments": f"""<div class="sidebar-layout"><div><h1>Title</h1>{BODY}</div>
        <ol class="comment-list">{COMMENTS}</ol></div><div class="comments">{COMMENTS}{COMMENTS}</div>""",
    "hidden parts": f"""<head><title>x</title><style>p {{}}</style></head>
        <h1>Title</h1>{BODY}<script>s = "<p>no</p>"</script>
        <div hidden>{ASIDE}</div><div style="DISPLAY: none">{ASIDE}</div>
        <noscript>{ASIDE}</noscript><!-- {ASIDE} --><a href="cut""",
}


@pytest.mark.parametrize("style", PAGES)
def test_extracts_article_for_each_markup_style(style):
    page = PAGES[style]
    assert main_text(f"<!DOCTYPE html><html><body class='comments-open'>{page}").split(
        "\n\n"
    ) == ["Title", *BLOCKS]


def test_preserves_article_text():
    page = """<article><h2> Fish &amp; chips </h2><p>one<b>two</b>\n three<br>four&nbsp;&#x1F600;&lt;p&gt;
        <p><a href=x>All link</a>
        <ul><li>first<li>second</ul>loose <i>words</i><blockquote>quoted</blockquote><pre>a\n  b</pre></article>"""
    expected = [
        "Fish & chips",
        "onetwo three four 😀<p>",
        "All link",
        "first",
        "second",
        "loose words",
        "quoted",
        "a b",
    ]
    assert main_text(page).split("\n\n") == expected


def test_page_without_article_returns_empty_text():
    assert (
        main_text(
            f"<nav>{LINKS}</nav><div>{LINKS}</div><div class=ad>{ASIDE}</div><footer>{ASIDE}</footer>"
        )
        == ""
    )


def test_handles_deeply_nested_and_long_pages():
    assert main_text("<div>" * 20_000 + BODY) == "\n\n".join(BLOCKS)
    assert main_text(BODY.replace("<p>", "<p><b>") * 3000) == "\n\n".join(BLOCKS * 3000)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <div> </div> <a <![ <!-- & &# <br> <td> <svg> <h1> <x/> text , \0".split(
                " "
            )
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_extracts_non_null_text_for_every_row(spark):
    rows = [(1, None), (2, ""), (3, "plain  text"), (3, "plain  text"), (None, BODY)]
    pages_df = add_conflicting_columns(
        table(spark, rows, page_id=pa.int64(), html=pa.string()), "text"
    )
    expected = [
        (None, "\n\n".join(BLOCKS)),
        (1, ""),
        (2, ""),
        (3, "plain text"),
        (3, "plain text"),
    ]
    assert collect_sorted_rows(extract_main_text(pages_df).drop("html")) == expected
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_returns_article_element_text(spark, tiny_dir):
    def extract_article_text(page):
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = sorted(read_table(spark, tiny_dir, "pages").collect())
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, tiny_dir)) == expected
