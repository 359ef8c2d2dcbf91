"""The regex tokenizer gives the same element rows as the standard library's parser."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tradelake.functions.html_elements import page_elements


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_elements_as_stdlib_on_landed_pages(folder):
    path = os.path.join(data_root(), folder, "legal_pages.parquet")
    if not os.path.exists(path):
        pytest.skip("no such table")
    for html in pq.read_table(path, columns=["html"]).column(0).to_pylist():
        kw = dict(tags=None, text_tags=("p", "td", "a", "script"), html_tags=("td",))
        assert page_elements(html, **kw) == page_elements(html, stdlib=True, **kw)


# Made-up fragments with the malformations the tokenizer has to survive.
ODD_FRAGMENTS = [
    "<p>one<p>two</P><script>if (a<b) {x='</p>'}</script>",
    "<table><tr><td>a<td>b</table> a < b &amp; c &#x41; &nbsp;",
    "<div class=x id='y' data-z=w hidden>t</div><!-- c --><!DOCTYPE html><?pi?>",
    "<a href=\"/x?a=1&amp;b=2\" title='q \"r\"'>l</a><br/><img src=i.png>",
    "<p>unterminated <b>bold <i>italic</p> tail <p class=\"broken",
]


def test_stray_markup_leaves_text_and_tables_whole():
    html = "<table><tr><td><p>a < b</i> c<!-- x --> d</p></div><p>later</p></td></tr></table><p>after</p>"
    found = page_elements(html, tags=("p",), text_tags=("p",))
    assert [(r["path_tags"], r["text_nodes"]) for r in found] == [
        (["table", "tr", "td"], ["a < b c", " d"]), (["table", "tr", "td"], ["later"]), ([], ["after"]),
    ]


@pytest.mark.parametrize("html", ODD_FRAGMENTS)
def test_same_elements_on_malformed_fragments(html):
    kw = dict(tags=None, text_tags=("p", "td", "a", "b", "div"), html_tags=("td", "p"))
    assert page_elements(html, **kw) == page_elements(html, stdlib=True, **kw)
