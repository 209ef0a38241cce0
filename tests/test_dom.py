"""The regex tokenizer builds the same tree as the standard library's parser."""

from __future__ import annotations

import duckdb
import pytest

from citylake.functions import dom
from citylake.functions.dom import parse_html
from conftest import data_dir
from stdlib_tree import stdlib_tree, shape


def _pages(folder: str, table: str):
    path = f"{data_dir(folder)}/{table}.parquet"
    return [r[0] for r in duckdb.connect().execute(
        f"SELECT html FROM read_parquet('{path}') WHERE html IS NOT NULL").fetchall()]


@pytest.mark.parametrize("folder,table", [("odd", "city_pages"), ("odd", "listing_pages"),
                                          ("sf0.001", "city_pages"), ("odd", "pages")])
def test_same_tree_as_standard_parser(folder, table):
    for html in _pages(folder, table):
        mine, ref = parse_html(html), stdlib_tree(html)
        assert shape(_as_ref(mine)) == shape(ref)
        for el in mine.iter():
            assert el.classes == (el.attrs.get("class") or "").split()


class _View:
    def __init__(self, el):
        el.classes  # read the class list before the full attribute parse
        self.tag, self.attrs, self.children = el.tag, el.attrs, [
            c if isinstance(c, str) else _View(c) for c in el.children]


def _as_ref(el):
    return _View(el)


def test_lookups_and_text():
    doc = parse_html('<div class="a  b" id=x><p>one <b>two</b></p><script>var t="<p>";</script>'
                     '<!-- note --><p>3 &amp; 4</p><br><img data-src="/i.png"></div>')
    div = doc.find("div", cls="a b")
    assert div is not None and doc.find(cls="b") is div and div.get("id") == "x"
    assert [p.text() for p in div.find_all("p")] == ["one two", "3 & 4"]
    assert div.text() == "one two3 & 4"
    assert doc.find("img").get("data-src") == "/i.png"
    assert doc.find("span", cls="") is None


def test_unclosed_and_stray_end_tags():
    doc = parse_html("<div><p>a<p>b</div></span><i>c")
    div = doc.find("div")
    assert [p.text() for p in div.find_all("p")] == ["ab", "b"]
    assert doc.find("i").text() == "c"


def test_unterminated_markup_is_read_in_linear_time():
    import time

    # Made-up broken markup: tags and quotes that never close.
    cases = ["<p>x</p><a " + "b" * 100000, "</" + "a" * 100000, '<a href="' + "x" * 100000,
             "<a" * 20000, "<p>" + "<a b" * 20000]
    start = time.time()
    for html in cases:
        parse_html(html)
    assert time.time() - start < 2
    assert parse_html("x<b>y</b> tail <c").text() == "xy tail <c"


def test_plain_markup_is_told_to_be_one_element_without_looking_at_each_tag(monkeypatch):
    plain = '<div class="tab x"><ul><li><p>a &amp; b<br></p><img src="x"></li></ul><table><tr><td>1</td></tr></table></div>\n'
    odd = ["<div><p>a</div></p>", "<div></div><div></div>", "<div><p>a</div>", "<div>a", "<div><br></br></div>", "<div>a</div>b"]
    assert not any(map(dom.is_one_element, odd))
    assert dom.is_one_element("<div><section title='a > b'>c</section></div>")
    deep = "<div>" * 50 + "</div>" * 50
    assert dom.is_one_element(deep) and not dom.is_one_element(deep + "</div>")
    monkeypatch.setattr(dom, "_TAGS", None)
    assert dom.is_one_element(plain)


@pytest.mark.parametrize("html", [
    '<div class="a b"><p>x &amp; y</p><br>tail<img src="u"/>end</div>',
    '<ul><li>one<li>two</ul></i>after<td class="">z</td>',
    "<p />x<div><p>a</p></div>",
    "<p>a<b>9</b>&deg;C <i></i>d</p>e",
])
def test_even_documents_are_read_in_larger_pieces(html, monkeypatch):
    monkeypatch.setattr(dom, "_parse_any", lambda html: pytest.fail("read tag by tag"))
    assert shape(_as_ref(parse_html(html))) == shape(stdlib_tree(html))


def test_an_end_tag_after_an_empty_element_closes_an_outer_one():
    doc = parse_html("<p>a<p /></p>b")
    assert [e.text() for e in doc.iter()] == ["a", ""] and doc.text() == "ab" and doc.children[-1] == "b"
