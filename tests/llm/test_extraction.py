"""Test HTML parsing, tree alignment and main-text extraction from synthetic pages."""

import html
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import generate_prose, table
from tests.support import collect_sorted_tuples
from tidemart.llm.dom import Outline, align_outlines, parse
from tidemart.llm.extraction import extract_main_text, induce_wrappers
from tidemart.llm.jobs import page_articles, read_table
from tidemart.llm.wrappers import Wrapper


def make_pages(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def extract_single_page(markup):
    shape, blocks = parse(markup)
    return Wrapper.of_page(Outline(shape), blocks).main_text(Outline(shape), blocks)


def make_non_semantic_page(n):
    """Return the HTML and expected text of a page with non-semantic class names.

    Its template can only be detected by comparing it with similar pages.
    """
    paragraphs = [
        " ".join(generate_prose((n, i), 20).split()) for i in range(1 + n % 3)
    ]
    blockquote = "<blockquote>Quoted</blockquote>" if n == 4 else ""
    markup = f"""<div class=a><p>{generate_prose("about us", 400)}</p></div>
        {"<div class=z>Closed today</div>" * (n == 2)}
        <div class=b><h2>Title {n}</h2><p>{"<p>".join(paragraphs)}{blockquote}<p>Tell a friend!</div>
        <div class=c>Visitor {n}</div>"""
    return markup, " ".join([f"Title {n}", *paragraphs, *["Quoted"] * bool(blockquote)])


@pytest.mark.parametrize(
    "markup, text",
    [
        ("<p>a<b>b</b> &amp;lt; c&#33;<br>d\n\t e<p>1 < 2", "ab &lt; c! d e 1 < 2"),
        ("<title>t</title><script>'</p>'</script><STYLE>s</STYLE><!-- <p>c -->x", "x"),
        ("<p title='a>b'>x</i></div><p hidden>y<p style='display: none'>z", "x"),
        (
            "<header>h</header><article><header>T</header><p>x<footer>f</article>after",
            "T x",
        ),
        (
            "<main><h1>T</h1><p>x<form>f</form><div id=userComments>long long text</div>",
            "T x",
        ),
        (
            "<form class=has-sidebar><h1>T</h1><p>body text<aside>a</aside></form>",
            "T body text",
        ),
        (
            "<div><h1>T</h1></div><div class=x><p>a long body</div><div>end</div>",
            "T a long body",
        ),
        (
            "<article><ul><li><a href=/>Home</a></ul><p>see <a href=/>this</a>",
            "see this",
        ),
        (
            "<form><nav>n</nav><div><h2>T</h2><p>body text</div><footer>f</footer>",
            "T body text",
        ),
        (
            "<div class='page has-sidebar'><div><h2>T</h2><p>body</div><p id=sidebar>s",
            "T body",
        ),
        (
            "<article class='tag-social category-ads'><h2>T</h2><p>body</article>",
            "T body",
        ),
        (
            "<div><h1>T</h1><p>body</div><div id=disqus_thread><p>a much longer remark",
            "T body",
        ),
        (
            "<article><p>x<div role=alert>notice</div><ol class=commentlist><li>remark",
            "x",
        ),
        (
            "<article><h2 id=related-work>Related</h2><p>x<h3 id=comments>3 remarks",
            "Related x",
        ),
        (
            "<p>a <span class=ad>b<span>c</span>d</span>e<i hidden>f</i><video>g</video>",
            "a e",
        ),
        ("<p>a<span hidden>never closed<p>b <span hidden />c<img hidden> d", "a b c d"),
        ("<p>a<script src=/lib/>code</script> <svg/>b", "a b"),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("<div>" * 5000 + "deep", "deep"),
        ("<p>cut off <a href='x", "cut off"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_main_text_from_single_page(markup, text):
    assert extract_single_page(markup) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' x&", "<p", "<li>", "</div>", "<div ", "<!--", "<svg"]
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_single_page("".join(fragments))
    assert text == " ".join(text.split())


def test_tree_alignment_preserves_order_and_prefers_equal_labels():
    left = Outline(parse("<div class=new></div><div class=text><p></div><footer>")[0])
    right = Outline(parse("<footer></footer><div class=text><h1></h1><p></div>")[0])
    assert align_outlines(left, right) == (9 / 15, {0: 0, 2: 2, 3: 4})


def test_constant_nodes_are_treated_as_boilerplate(spark):
    site_pages = [
        (n, f"http://site.test/{n}", make_non_semantic_page(n)[0]) for n in range(7)
    ]
    assert extract_single_page(site_pages[0][2]) != make_non_semantic_page(0)[1]
    wrappers = induce_wrappers(make_pages(spark, site_pages[:6]))
    other_layout = (
        7,
        "http://site.test/7",
        "<main><section><h1>New</h1><pre>layout</pre>",
    )
    result_df = extract_main_text(
        make_pages(spark, [*site_pages, other_layout]), wrappers
    )
    expected = [*(make_non_semantic_page(n)[1] for n in range(7)), "New layout"]
    assert collect_sorted_tuples(result_df, "page_id", "text") == list(
        enumerate(expected)
    )


def test_preserves_text_of_duplicates_revisions_and_edge_cases(spark):
    story, long_text = (" ".join(generate_prose(n, n).split()) for n in (200, 50_000))
    cases = [
        *((1, "x://copies/", f"<nav>{n}</nav><p>{story}", story) for n in range(4)),
        *(
            (2, "x://versions/", f"<h1>T</h1><p>{story}<p>{n}", f"T {story} {n}")
            for n in range(4)
        ),
        (3, "x://long/", "<p>" + long_text.replace(". ", ".<p>"), long_text),
        *[(None, None, "<p>no host", "no host")] * 2,
        (4, "x://copies/", None, ""),
        (5, "x://blank/", "", ""),
        (6, "x://bare/", "<html></html>", ""),
    ]
    actual = collect_sorted_tuples(
        extract_main_text(make_pages(spark, [case[:3] for case in cases]))
    )
    assert Counter(actual) == Counter(
        (page_id, url, text) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages(spark, [])).count() == 0


def test_extracts_articles_from_sample_pages(spark, sample_data):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.S)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    sf_dir = str(sample_data / "sf0.01")
    rows = [
        (i, url, extract_article(page))
        for i, url, page in collect_sorted_tuples(read_table(spark, sf_dir, "pages"))
    ]
    assert collect_sorted_tuples(page_articles(spark, sf_dir)) == [
        (*row, len(row[2])) for row in rows
    ]
