"""All pages in these tests are synthetic, including the malformed ones."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from markbook.llm import queries
from markbook.llm.html_text import extract_text, render
from tests.support import make_df, collect_sorted

PAGES = {
    "white space collapses": (
        "<p> a \n <b> b</b>c&nbsp;&amp;&#x41; 1 < 2 </p>",
        "a bc\u00a0&A 1 < 2",
    ),
    "margins collapse": (
        "x<div>a</div><div><p>b</p></div><h2>c</h2><p></p><hr>d",
        "x\na\n\nb\n\nc\n\nd",
    ),
    "line breaks": ("<br>a<br>b<br><br>c</br>d<br><p>e", "a\nb\n\nc\nd\n\ne"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>d</p>e", "b\n\nc\nd\n\ne"),
    "an unclosed head": (
        "<head><title>t</title><meta charset=x>seen</body></html> too",
        "seen too",
    ),
    "raw text": (
        "<script>a='</p><!--'</SCRIPT >b<style>p{}</style><textarea><i>&lt;</textarea>",
        "b<i><",
    ),
    "comments and quoted brackets": (
        "<!doctype html><!-- <p>x --><a title='a>b' href=/x/>c</a><!-->d<!-- e",
        "cd",
    ),
    "hidden elements": (
        "<i hidden>a</i><b style='x:y; DISPLAY : none'>b<u>c</u></b><template><p>d</template>e",
        "e",
    ),
    "visibility is inherited": (
        "<p style='visibility:hidden'>a<b style='visibility:visible'>b</b><i>c",
        "b",
    ),
    "styles change the layout": (
        "a<div style='display:inline'>b</div><i style='display:block'>c</i>",
        "ab\nc",
    ),
    "a sheet hides": (
        "<style>.ad,#x,U{display:none}</style><p class='a ad'>a<p id=x>b<p class=AD>c<u>d",
        "c",
    ),
    "a late sheet": (
        "<b class=a>a</b><i>b  c</i><style>/* } */.a{display:block}i{white-space:pre",
        "a\nb  c",
    ),
    "the cascade": (
        "<style>#k{display:inline}i.h{display:inline}.h{display:none}.v{display:inline}.n{display:none!important}"
        "</style><b class=h id=k>a</b><i class=h>b</i><b class='v h'>c</b><b class=h style='display:inline'>d</b>"
        "<b class=h>e</b><b class=n style='display:inline'>f</b>",
        "abcd",
    ),
    "uncertain rules hide nothing": (
        "<style>@media print{b{display:none}}p b{display:none}:not(a,b,c){display:none}</style>"
        "<style media=print>b{display:none}</style><template><style>b{display:none}</style></template>"
        "<!--<style>b{display:none}</style>--><b>a",
        "a",
    ),
    "uncertain rules may show": (
        "<style>.tab{display:none}.tabs > .on:not(.x){display:block}</style><p class=tab>a<p class='tab on'>b",
        "b",
    ),
    "dialogs and drawings": (
        "<dialog>a</dialog><dialog open>b</dialog><svg><title/><text>c</text></svg>",
        "b\nc",
    ),
    "preformatted text": (
        "a<pre>\n  x  <b>y</b>\r\n\n z\n</pre>b",
        "a\n\n  x  y\n\n z\n\nb",
    ),
    "misnested formatting": ("<b><p>a</b>b</p>c</i>", "ab\n\nc"),
    "lists": (
        "<ol start=9><li>a<li>b<ul><li>c<br>d<li>e</ul><li value=2>f</ol>",
        "9. a\n10. b\n    - c\n      d\n    - e\n2. f",
    ),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<p>e</blockquote>",
        "a\n  b\nc\n\n  d\n\n  e",
    ),
    "aligned cells": (
        "<table><caption>t<tr><th>name<th>n<tr><td>日本<td>10<tr><td><td>2",
        "t\nname | n\n日本 | 10\n     | 2",
    ),
    "implied rows and stray text": (
        "<table><td>a<td>b</td>c</table>d",
        "c\na | b\n\nd",
    ),
    "spanning cells": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>x<tr><td>b<td>c<td>y</table>",
        "a | wide cell | x\n  | b | c     | y",
    ),
    "a table for layout": (
        f"<table><tr><td>menu<td><p>{'w' * 90}<p>more</table>",
        f"menu\n{'w' * 90}\n\nmore",
    ),
}

TAGS = "p div b a li ul ol dd dt table tr td th tbody caption form h1 pre br select option blockquote".split()


@pytest.mark.parametrize("html, text", PAGES.values(), ids=PAGES)
def test_renders_html_as_text(html, text):
    assert render(html) == text


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [f"<{prefix}{tag}>" for tag in TAGS for prefix in ("", "", "/")]
        ),
        max_size=40,
    )
)
def test_malformed_html_renders_each_word_exactly_once(tags):
    rendered = render("".join(f"{tag} w{index} " for index, tag in enumerate(tags)))
    assert sorted(map(int, re.findall(r"w(\d+)", rendered))) == list(range(len(tags)))


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<ul><li>", "<table><td>", "<b></p></i>", "<td colspan=999999999999>"],
)
def test_deeply_nested_or_unterminated_markup_takes_linear_time(opening):
    start_time = time.process_time()
    rendered = render(
        "<table>"
        + f"{opening}x " * 20_000
        + "<i hidden>secret</i>&#"
        + "9" * 5000
        + "<a b='" * 9999
    )
    assert rendered.count("x") == 20_000 and "secret" not in rendered
    assert time.process_time() - start_time < 30


@pytest.mark.parametrize(
    "rule",
    [".a{display:block}", "{", "a,", "/*", "a:not(", "p [", "p b{display:block}"],
)
def test_large_or_malformed_stylesheet_takes_linear_time(rule):
    start_time = time.process_time()
    assert (
        render(
            f"<style>{rule * 50_000}{{display:block}}</style>" + "<p class=a>x" * 20_000
        ).count("x")
        == 20_000
    )
    assert time.process_time() - start_time < 30


def test_handles_edge_case_pages():
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (None, "<p>a"),
        (3, "<p>word " * 50_000 + "<p>end"),
    ]
    pages = make_df("page_id long, html string", rows).selectExpr("*", "5 as text")
    expected = [
        (None, "a"),
        (None, "a"),
        (1, ""),
        (2, ""),
        (3, "word\n\n" * 50_000 + "end"),
    ]
    assert collect_sorted(extract_text(pages), "page_id", "text") == expected
    assert extract_text(pages.limit(0)).collect() == []


def test_preserves_all_visible_words_in_sample_pages(spark, sample_tables):
    pages = queries.page_texts(spark, sample_tables).join(
        queries.read(spark, sample_tables, "pages"), "page_id"
    )
    for html, text in collect_sorted(pages, "html", "text"):
        body = re.sub(r"<head>.*</head>|<[^>]*>|&#?\w+;", " ", html, flags=re.DOTALL)
        assert re.findall(r"\w+", text) == re.findall(r"\w+", body)
