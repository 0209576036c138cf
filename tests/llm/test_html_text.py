"""Rendered pages against the text that a reader would see."""

from __future__ import annotations

import pytest

from aerocast.llm.html_text import visible_text, with_visible_text

CASES = {
    "<p>One<p>two <b>bold</b>\n text<br>next": "One\n\ntwo bold text\nnext",
    "<title>t</title><style>.ad, #x{display:none} p{margin:0}</style><div class='big ad'>ad</div><div id=x>x</div><div hidden>h</div><p style='display: none'>s</p><div>seen</div>": "seen",
    "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><ol><li>x<li>y</ol>": "- a\n- b\n  - c\n- d\n\n1. x\n2. y",
    "<table><tr><th>name<th>size<tr><td>long name<td>1<tr><td>b<td>22</table>after": "name       size\nlong name  1\nb          22\n\nafter",
    "<table><tr><td>a<table><tr><td>in<td>ner</table><td>b</table>": "a in ner  b",
    "<pre> a\n   b</pre>x": " a\n   b\n\nx",
    "a &amp; b &lt;c&gt; &copy;<script>var t='</p>';</script>": "a & b <c> ©",
    "</div></p>text</table><td>cell": "text\ncell",
    "<div>a</div><div>b</div><img alt=picture>": "a\nb\npicture",
    "<head><title>T</title><p>Hello": "Hello",
    "<head><meta charset=utf-8>\n<style>p{}</style> Hello <b>you</b>": "Hello you",
    "<style>@media print{.nav{display:none} .b{color:red}} @media screen{.ad{display:none}}</style><p class=nav>nav<p class=ad>ad": "nav",
    "<style>@media (max-width: 600px){.wide{display:none}}@charset 'x';.ad{display:none}</style><p class=wide>wide<p class=ad>ad": "wide",
    "<style>/* marks } */ .ad{display:none}</style><p class=ad>ad<p>seen": "seen",
    "<ul><li><p>a</p></li><li><div>b</div>c</li><li></li></ul>d": "- a\n\n- b\nc\n\nd",
    "<ol><li><pre>x  y</pre></ol>": "1.\n\nx  y",
    "<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>": "a  b\n   c\nd  e",
    "<table><tr><td>a<td rowspan=0 colspan=2>b<td>c<tr><td>d<td>e<tbody><tr><td>f<td>g</table>": "a  b    c\nd       e\nf  g",
    "": "",
    "   ": "",
}


@pytest.mark.parametrize("html", CASES)
def test_page(html):
    assert visible_text(html) == CASES[html]


def test_deep_and_long_pages():
    assert visible_text("<div>" * 20_000 + "deep") == "deep"
    assert len(visible_text("<p>word " * 20_000).split()) == 20_000


def test_table(spark):
    pages = spark.createDataFrame([(1, "<p>x", "u", "old"), (1, None, "u", "old"), (None, "", None, None)], "page_id long, html string, url string, text string")
    assert sorted(map(tuple, with_visible_text(pages).collect()), key=str) == sorted([(1, "x", "u"), (1, None, "u"), (None, "", None)], key=str)
    assert with_visible_text(pages.limit(0)).count() == 0
