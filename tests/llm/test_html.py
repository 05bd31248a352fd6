import re
from collections import Counter
from html import unescape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import rows
from tests.llm.corpora import frame, with_conflicting_columns
from touchline.llm import queries
from touchline.llm.html_text import extract_text, render_page

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

LAYOUT_CASES = {
    " a \n <b> b </b>c<i>d</i>": "a b cd",
    "<h1>a</h1>b<div>c</div><div>d<p>e<p>f</div>g": "a\n\nb\nc\nd\n\ne\n\nf\n\ng",
    "<p><b>a<br><p>b<br><br>c</br>d": "a\n\nb\n\nc\nd",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<font><ol><li>a</font><li>b</ol>": "1. a\n2. b",
    "a</p>b</div>c": "a\n\nbc",
    "<h1>a<h2>b</h1>c": "a\n\nb\n\nc",
    "<pre>\n a\n\n  <b>b</b></pre>c  d": " a\n\n  b\n\nc d",
    "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li><li>e</ul>": "* a\n  b\n  9. c\n  10. d\n* e",
    "<ol reversed><li>a<li value=7>b<li><p>c</ol>": "3. a\n7. b\n\n6. c",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<span style='display:block'>a</span><div style='display: inline'>b</div>c": "a\nbc",
    "<select><option>a<option>b</select>": "a\nb",
    "&lt;b&gt; &amp;amp; &copy &#x1F600;&nbsp;1 < 2": "<b> &amp; © 😀 1 < 2",
    "<a title='x>y' href=z>a</a><!-- <p> --><?pi?><!DOCTYPE x>b<img alt='cut": "ab",
}

TABLE_CASES = {
    "<tr><th>name<th>n<tr><td>a<td>1000<tr><td><td>2": "name  n\na     1000\n      2",
    "<td>語語<td>a<tbody><td>b<br>c<td>d": "語語  a\nb     d\nc",
    "<td rowspan=2>a<td>b<td>c<tr><td colspan=2>ddddddd": "a  b  c\n   ddddddd",
    "<caption>top</caption><tr>stray<td>a": "top\nstray\na",
    "<td><table><td>a<td>b<tr><td>cc</table><td>d": "a   b  d\ncc",
    f"<td>{'x' * 70}<td>a<tr><td>b<td>c": f"{'x' * 70}  a\n{'b':62}c",
}

HIDDEN_HTML_CASES = [
    "<script>x = '</p><p>'</SCRIPT ><style>x</style><noscript><p>x</noscript>",
    "<head><title>x</title><meta charset=x>",
    "<template><table><td>x</template>",
    "<div hidden><div>x</div>x</div>",
    "<p style='color:red; DISPLAY : none !important'>x</p>",
    "<span style='visibility:hidden'>x<b>x</b></span>",
    "<dialog>x</dialog><svg><title/><desc>x</desc></svg>",
    "<b><div hidden>x</b>x</div>",
    "<a hidden><div>x</a></div>",
    "<i class='big off'>x</i><style>/* } */ h1, .off { DISPLAY: none }</style>",
    "<style>@import 'x'; #ad{display:none} .on{display:block}</style><i id=ad class=on>x</i>",
    "<style>I{visibility:hidden!important}</style><i style='visibility:visible'>x</i>",
]

# Stylesheets under which <i class="tab open"> is or may be visible.
NON_HIDING_CSS_CASES = [
    ".tab{display:none; display:inline}",
    ".tab{display:none} .open{display:inline}",
    ".tab{display:none} .tab.open{display:inline}",
    ".tab{display:none} nav > .open{display:inline}",
    ".tab{display:none} @media (min-width: 9em) { .tab{display:inline} }",
    "@media print { .tab{display:none} }",
    "nav .tab, .tab:empty, .TAB{display:none}",
    "b::after{content:'} .tab{display:none}'}",
]

VISIBLE_TAGS = (
    "a b br caption dd div h1 li ol option p pre table tbody td th tr ul".split()
)
TAG_SOUP = st.lists(
    st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(VISIBLE_TAGS))
)


def render_text(html):
    return render_page(html)[1]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_renders_blocks_lists_and_implied_tags(html):
    assert render_text(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", TABLE_CASES)
def test_table_cells_are_aligned(html):
    assert render_text(f"<table>{html}</table>after") == f"{TABLE_CASES[html]}\n\nafter"


@pytest.mark.parametrize("html", HIDDEN_HTML_CASES)
def test_excludes_hidden_content(html):
    assert render_text(f"a{html}b") == "ab"


def test_keeps_visible_content_inside_hidden_elements():
    assert (
        render_text("<b style=visibility:hidden>x<i style=visibility:visible>a") == "a"
    )
    assert (
        render_text("<details>x<summary>a</summary><p>x</details><details open>b")
        == "a\nb"
    )
    assert render_text("<p hidden>x<p>a<ul><li hidden>x<li>b") == "a\n\n* b"


@pytest.mark.parametrize("css", NON_HIDING_CSS_CASES)
def test_keeps_text_unless_css_always_hides_it(css):
    assert render_text(f"<style>{css}</style><i class='tab open'>a</i>") == "a"


def test_applies_stylesheet_layout_only_for_matching_media():
    page = "<style{}>i{{display:block; white-space:pre}}</style>a<i>b  c</i>"
    assert render_text(page.format("")) == "a\nb  c"
    assert render_text(page.format(" media=print")) == "ab c"


@given(st.lists(st.sampled_from([*"{};:,.#*@!'\" >", "/*", "*/", "b", "display:none"])))
def test_malformed_css_does_not_hide_unrelated_text(css_tokens):
    assert render_text(f"<style>{''.join(css_tokens)}</style><i>a</i>") == "a"


@settings(max_examples=300, deadline=None)
@given(TAG_SOUP)
def test_arbitrary_tag_sequences_preserve_text(tags):
    html = "".join(f"{bracket}{tag}>[{i}]" for i, (bracket, tag) in enumerate(tags))
    assert sorted(map(int, re.findall(r"\[(\d+)]", render_text(html)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<table><td>", "<b></p>", "< "]
)
def test_deep_nesting_preserves_text(opening):
    assert render_text(f"{opening}x" * 10_000).count("x") == 10_000


def test_query_keeps_every_visible_character(spark, small_dir):
    pages = rows(queries.read_corpus_table(spark, small_dir, "pages"))
    extracted = rows(queries.html_extraction(spark, small_dir))
    for (*input_key, html), (*output_key, _, text, n_chars) in zip(
        pages, extracted, strict=True
    ):
        expected_text = unescape(
            re.sub("<head>.*?</head>|<[^>]*>", "", html.replace("<li>", "*"))
        )
        assert (output_key, n_chars) == (input_key, len(text))
        assert "".join(text.split()) == "".join(expected_text.split())


def test_handles_edge_case_rows(spark):
    page = (1, None, f"<title> A &amp;\nB </title>&#{'9' * 5000};")
    pages_df = frame(spark, [page, page, (None, "u", None), (2, "v", "")], PAGES_SCHEMA)
    assert Counter(
        rows(extract_text(with_conflicting_columns(pages_df.selectExpr("*", "1 text"))))
    ) == {
        (1, None, "A & B", "\N{REPLACEMENT CHARACTER}", 1): 2,
        (None, "u", None, "", 0): 1,
        (2, "v", None, "", 0): 1,
    }


def test_handles_empty_input(spark):
    assert extract_text(frame(spark, [], PAGES_SCHEMA)).isEmpty()
