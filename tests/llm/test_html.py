"""Tests for HTML-to-text rendering. All pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, create_df
from tillhouse.llm.html_text import extract_text, render

RENDER_CASES = {
    "<p>one\n  two<p>th<b>re</b>e <i> four</i>": "one two\n\nthree four",
    "<div>a</div><div><div>b</div></div>c<br><br>d<h2>e</h3>f": "a\nb\nc\n\nd\n\ne\n\nf",
    "<ul><li>a<li>b<ol start=9><li>c<br>d<li>e</ol><li><p>f</ul>": "* a\n* b\n  9. c\n     d\n  10. e\n* f",
    "<ol type=a start=26><li>x<li>y<ol type=I start=1994><li>z</ol></ol>": "z. x\naa. y\n    MCMXCIV. z",
    "<ol reversed><li>x<li hidden>no<li>y</ol><ol type=i start=0><li>z</ol>": "2. x\n1. y\n\n0. z",
    "<input value=Rome><input type=hidden value=no><input type=SUBMIT value=Go><input type=radio value=no>": "Rome Go",
    "<html class=js><style>.js .a, body.home > .b {display:none}</style><body class=home>"
    "<p class=a>no<p class=b>no<p>yes": "yes",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said</blockquote>": "term\n  meaning\nnext\n\n  said",
    "x<pre>\n  a\n\n   b\n</pre>y": "x\n\n  a\n\n   b\n\ny",
    "<table><caption>T</caption><tr><th>name<th>n<tr><td>x<td>10<tr><td>語<td>7</table>": "T\nname  n\nx     10\n語    7",
    "<table><td rowspan=2>a<td>b<td>c<tr><td colspan=2>wide cell</table>": "a  b  c\n   wide cell",
    "<table>stray<tbody><tr><td>a<br>b<td><table><td>1<td>2</table><tr hidden><td>no</table>": "stray\na  1  2\nb",
    '<script>var t="</p>no"</script><style>p{}</style><!-- no --><template><p>no</template>yes': "yes",
    '<p hidden>no<p style="color:red; DISPLAY : none">no<p aria-hidden=true>yes': "yes",
    '<div style="visibility:hidden">no <b style="visibility:visible">yes</b></div>': "yes",
    "<style>.a, #b {display:none} @media print {.c {display:none}}</style>"
    "<p class='x a'>no<p id=b>no<p class=c>yes": "yes",
    "<details><summary>shown</summary>no</details><details open>yes</details><dialog>no</dialog>": "shown\nyes",
    "<p><b>bold<p>next</b> on</p></span>end": "bold\n\nnext on\n\nend",
    "<b><p>one</b> line</p>": "one line",
    "1 < 2 &amp; caf&eacute;&nbsp;&#8364; AT&T": "1 < 2 & café € AT&T",
    "<![bogus[x]]>text<a href='cut off": "text",
    "<head><title>T</title><meta charset=utf-8><p>body without its tag</html>after": "body without its tagafter",
}


@pytest.mark.parametrize(("html", "text"), RENDER_CASES.items())
def test_renders_visible_text_with_layout(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize(
    ("sheet", "shown"),
    [
        ("P.x {display: none}", "a c d"),
        ("#menu p {display: none}", "a d"),
        ("body > #menu>p {display: none}", "a c d"),
        ("nav > div * {display: none}", "a b d"),
        (".x.y {display: none}", "a c d"),
        ("#menu .x {display: block} p {display: none}", "a b"),
        (".y {display: none} .x {display: block}", "a b c d"),
        ("span {display: none}", "a b c d"),
        ("span {display: none !important}", "b c d"),
        ("<!-- nav {visibility: hidden} nav div p {visibility: visible} -->", "c d"),
        ("p:hover, p + p, :not(a, p, b), p >, , [title] {display: none}", "a b c d"),
    ],
)
def test_text_visibility_follows_css_cascade(sheet, shown):
    body = "<nav id=menu><span class=x style='display: block'>a</span><p class='x y'>b<div><p>c</div></nav><p>d"
    assert render(f"<style>{sheet}</style>{body}")[1].split() == shown.split()


@pytest.mark.parametrize(
    "opening", ["<div>", "<b>", "<ul><li>", "<table><td>", "<blockquote>"]
)
def test_preserves_deeply_nested_text(opening):
    assert render(f"{opening}word " * 2000)[1].count("word") == 2000


TAGS = "p div b a li ul ol table tr td th tbody caption pre br h1 dd span select option button".split()
HTML_FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *["x"] * 15,
]


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_preserves_text_in_arbitrary_sequences_of_visible_tags(fragments):
    assert render("".join(fragments))[1].count("x") == fragments.count("x")


def test_extract_text_renders_every_row_and_preserves_other_columns(spark):
    page = (1, "<title> A\nB </title><p>text", "old")
    long_html = "<p>word" * 50_000
    rows = [page, page, (None, None, None), (3, "", None), (4, long_html, None)]
    pages_df = create_df(spark, rows, "page_id BIGINT, html STRING, text STRING")
    expected = [(1, "text", "A B")] * 2 + [
        (None, "", None),
        (3, "", None),
        (4, "\n\n".join(["word"] * 50_000), None),
    ]
    assert_same_rows(extract_text(pages_df).drop("html"), expected)
    assert extract_text(pages_df.limit(0)).collect() == []
