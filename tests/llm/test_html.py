"""Tests for HTML-to-text rendering. All markup is synthetic, and much of it is intentionally malformed."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows
from tests.llm.inputs import read_rows
from wordodds.llm import queries
from wordodds.llm.html import extract_text, render_page
from wordodds.storage.local import create_local_dataframe

PAGES = {
    "white space": ("  a \n b<b> c </b> <i>d</i>e&nbsp;&nbsp;f ", "a b c de  f"),
    "references": (
        "&lt;a&gt; &amp;amp; &#233;&#x41; &copy &#" + "9" * 5000 + ";",
        "<a> &amp; éA © \ufffd",
    ),
    "blocks": (
        "<h1>T</h1><p>a</p><div>b</div><div>c<br>d<br><br>e</div>f<hr>g",
        "T\n\na\n\nb\nc\nd\n\ne\nf\n\ng",
    ),
    "implied paragraph ends": (
        "<p hidden>a<p><b>b<div>c</div>d</p>e",
        "b\n\nc\nd\n\ne",
    ),
    "missing head end": (
        "<head><title>x <b></title><meta a=b><style>p{}</style>shown",
        "shown",
    ),
    "scripts and comments": (
        'a<script>"</p><p>no"</script><!-- <p>no --><noscript><p>no</noscript>b',
        "ab",
    ),
    "hidden": (
        '<div style="color:red; DISPLAY: none"><p>no</div><span hidden>no</span><template><td>no</template>a',
        "a",
    ),
    "visibility": (
        '<p style="visibility:hidden">no<b style="visibility:visible">a</b>no</p>',
        "a",
    ),
    "folded": (
        "<details><summary>a</summary>no<p>no</details><details open>b</details><dialog>no</dialog>",
        "a\nb",
    ),
    "display": (
        '<span style="display:block">a</span>b<div style="display:inline">c</div>',
        "a\nbc",
    ),
    "style sheet": (
        '<p class="x ad">no<p id=top>no<p class=x>a<style>/* p{display:none} */ .ad.x, #top { DISPLAY: none }</style>',
        "a",
    ),
    "cascade": (
        "<style>#a{display:block} b.x{display:none} .x{display:block} .y{display:none!important} i{display:none}"
        'i{display:inline}</style><b class=x>no</b><b class=x id=a>a</b><b class=x style="display:inline">b</b>'
        '<b class=y style="display:inline">no</b><i>c</i>',
        "a\nbc",
    ),
    "sheets that do not apply": (
        '<style media="print">p{display:none}</style><noscript><style>p{display:none}</style></noscript>'
        "<!-- <style>p{display:none}</style> --><style>@import 'x'; i{display:none} @media print{p{display:none}"
        "i{display:block}} @media screen{b{visibility:hidden}}</style><p>a<i>no</i><b>no</b>",
        "a",
    ),
    "rules in doubt keep text": (
        "<style>nav p, p:empty, p[x]{display:none} .tab,.wide,.no{display:none} main>.tab.on{display:block}"
        "@media (min-width:9em){.wide{display:block} p{display:none}}</style>"
        '<p>a<p class=tab>no<p class="tab on">b<p class=wide>c<p class=no>no',
        "a\n\nb\n\nc",
    ),
    "layout from a sheet": (
        "<style>b{display:block} .c{white-space:pre}</style>a<b class=c>b  c</b>",
        "a\nb  c",
    ),
    "preformatted": ("<pre>\n a  b\n\n\tc</pre>d", " a  b\n\n\tc\n\nd"),
    "nested lists": (
        "x<ul><li>a<br>b<ol start=9><li>c<li>d<li value=3>e<li>f</ol><li hidden>no<li>g</ul>y",
        "x\n\n* a\n  b\n  9. c\n  10. d\n  3. e\n  4. f\n* g\n\ny",
    ),
    "reversed list": ("<ol reversed><li>a<li>b</ol>", "2. a\n1. b"),
    "definitions and quotes": (
        "<dl><dt>a<dd>b<dt>c</dl><blockquote>d<br>e</blockquote>",
        "a\n  b\nc\n\n  d\n  e",
    ),
    "table": (
        "<table><caption>Fruit</caption><tr><th>Name<th>Count<tr><td>Pineapple<td align=right>7<tr><td>桃<td>12</table>",
        "Fruit\nName       Count\nPineapple      7\n桃         12",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<br>bb<td>c<tr><td><td>d</table>",
        "a  wide cell\n   b   c\n   bb\n   d",
    ),
    "nested table": (
        "<table><tr><td><table><tr><td>a<td>b<tr><td>cc<td>d</table><td>e</table>",
        "a   b  e\ncc  d",
    ),
    "stray table content": (
        "<table><tr><td>b</td>a</tr></div></table><td>c",
        "a\nb\n\nc",
    ),
    "stray end tags": ("</div></b>a</li><div><span>b</div>c</span>", "a\nb\nc"),
    "not markup": ("1 < 2 > 0 & <3", "1 < 2 > 0 & <3"),
}

VISIBLE_TAGS = [
    *"p div b a span ul ol li dl dd dt h1 h2 pre br".split(),
    *"table caption tbody tr td th blockquote button option".split(),
]
MARKUP = st.lists(
    st.sampled_from(
        [*(f"<{tag}>" for tag in VISIBLE_TAGS), *(f"</{tag}>" for tag in VISIBLE_TAGS)]
    )
)


@pytest.mark.parametrize("name", PAGES)
def test_renders_expected_text(name):
    page, expected = PAGES[name]
    assert render_page(page) == expected


@settings(max_examples=500)
@given(MARKUP, st.sampled_from([0, 97]))
def test_visible_tags_never_drop_or_duplicate_text(markup, depth):
    page = "<span>" * depth + "".join(
        f"{tag} w{index} " for index, tag in enumerate(markup)
    )
    assert sorted(map(int, re.findall(r"w(\d+)", render_page(page)))) == list(
        range(len(markup))
    )


@pytest.mark.parametrize("opening", ["<div>", "<b>", "<ul><li>", "<table><tr><td>"])
def test_deep_nesting_keeps_visible_text_and_omits_hidden_text(opening):
    assert re.findall(
        "[a-z]+", render_page(opening * 20_000 + "a <i hidden>no</i> b")
    ) == ["a", "b"]


@pytest.mark.parametrize(
    "piece",
    ["{", "}", "/*", "(", " ", ";", ".a", "<style ", "b{display:block}", "@media{"],
)
def test_large_malformed_stylesheet_does_not_affect_text(piece):
    assert (
        render_page(
            f"<style>{piece * 50_000}{{display:block}}</style>" + "<i>a</i>" * 1000
        )
        == "a" * 1000
    )


def test_table_padding_is_bounded():
    assert (
        len(
            render_page(
                "<table><tr><td>" + "x" * 50_000 + "<td>y" + "<tr><td>a<td>b" * 1000
            )
        )
        < 150_000
    )
    assert (
        render_page("<table><tr><td colspan=999999999>a" + "<td>b" * 500).split()
        == ["a"] + ["b"] * 500
    )


def test_preserves_edge_case_rows(spark):
    rows = [
        (None, None, 0),
        (1, "", 0),
        (2, "<p>a", 0),
        (2, "<p>a", 0),
        (3, "<p>long" * 50_000, 0),
    ]
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, html string, text int"
    )
    expected = [
        (None, ""),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (3, "\n\n".join(["long"] * 50_000)),
    ]
    assert_rows(extract_text(pages_df).drop("html"), expected)
    assert extract_text(pages_df.limit(0)).collect() == []


def test_job_renders_every_page(spark, small_tables):
    pages = dict(read_rows(small_tables, "pages", "page_id", "html"))
    texts = {
        row.page_id: row.text
        for row in queries.extract_page_text(spark, small_tables).collect()
    }
    assert texts.keys() == pages.keys()
    for page_id, page in pages.items():
        assert "track(" not in texts[page_id]
        for paragraph in re.findall(r"<p>([^<&]+)</p>", page):
            assert " ".join(paragraph.split()) in texts[page_id]
