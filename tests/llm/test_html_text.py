"""Tests for main-text extraction on hand-written synthetic pages and on held-out pages."""

import html
import re

import pytest

from stallwatch.llm.html_blocks import extract_text_blocks
from stallwatch.llm.html_text import SplitNode, extract_main_text, train_block_tree
from stallwatch.llm.labelled_pages import generate_labelled_pages
from stallwatch.llm.queries import page_main_texts, read_table
from tests.helpers import make_df, physical_plan, values
from tests.llm.corpus import (
    assert_columns_untouched,
    generate_text,
    with_conflicting_columns,
)

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 35)
ASIDE = generate_text(3, 25)
ARTICLE_HTML = f"<h1>Tides</h1><p>{FIRST}</p><h2>Why</h2><p>Yes.</p><ul><li>one</li><li>two</li></ul><p>{SECOND}</p>"
ARTICLE_TEXT = f"Tides\n{FIRST}\nWhy\nYes.\none\ntwo\n{SECOND}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul>'

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}<aside>{ASIDE}</aside>
        <footer>Filed under sea</footer></article><section id="comments"><article><p>{ASIDE} {FIRST} {SECOND}</p>
        </article></section></main><form><p>{ASIDE}</p><button>Join</button></form><footer>{ASIDE}</footer>""",
    "named": f"""<body class="sidebar-left"><div class="cookieBanner">{ASIDE}</div><div class="page has-sidebar">
        <div class="post-body">{ARTICLE_HTML}<div class="ad-slot">{ASIDE}</div></div><div id="sidebar">{ASIDE}</div></div>""",
    "bare": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div><div><h3>More</h3>{NAV_LINKS_HTML}</div><div>All rights reserved.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>All rights reserved.</table>",
    "page-wide form": f'<form id="page"><div class="menu">{NAV_LINKS_HTML}</div><div class="content">{ARTICLE_HTML}</div></form>',
    "headed article": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>5 min read</p></header>')}</article>",
    "unmarked neighbours": f"<main><article>{ARTICLE_HTML}</article><div><h3>Views</h3><p>{ASIDE}</p>{NAV_LINKS_HTML}</div></main>",
    "headline apart": f"<div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML.replace('</h1>', '</h1></div><div>')}</div>",
    "fragment": ARTICLE_HTML,
}


def pages(spark, html_docs):
    return make_df(
        spark,
        "page_id bigint, html string",
        [{"page_id": page_id, "html": h} for page_id, h in enumerate(html_docs)],
    )


def extract_texts(spark, tree, html_docs):
    return [
        text
        for _, text in values(
            extract_main_text(pages(spark, html_docs), tree), "page_id", "text"
        )
    ]


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def test_extracts_article_from_every_layout(spark, tree):
    assert dict(
        zip(LAYOUTS, extract_texts(spark, tree, LAYOUTS.values()))
    ) == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_blocks_contain_only_visible_text(spark):
    markup = """<title>t</title><script>var p = "<p>no</p>";</script><!-- no --><![oddity]><p>a &amp;lt;&nbsp;&#x1F600;
        <b>bo</b>ld<br>see <a href="x">this</a><span hidden>no</span><p style="display: none">no<P>1 < 2 &copy</div>"""
    (blocks,) = pages(spark, [markup]).select(extract_text_blocks("html")).first()
    assert [block[:3] for block in blocks] == [
        ("a &lt; 😀 bold", 4, 0),
        ("see this", 2, 4 / 7),
        ("1 < 2 ©", 4, 0),
    ]


@pytest.mark.parametrize(
    ("style", "overlap"), [(0, 0.98), (1, 0.98), (2, 0.98), (3, 0.8)]
)
def test_held_out_pages_meet_overlap_threshold_for_all_styles_including_unstructured(
    spark, tree, style, overlap
):
    pairs = values(
        extract_main_text(
            generate_labelled_pages(spark, range(1_000 + style, 1_200, 4)), tree
        ),
        "text",
        "main_text",
    )
    word_sets = [
        (set(actual.split()), set(expected.split())) for actual, expected in pairs
    ]
    assert sum(len(a & b) for a, b in word_sets) > overlap * sum(
        len(a | b) for a, b in word_sets
    )


def test_tree_learns_from_adjacent_block_features(spark):
    page = {
        "html": '<p>drop it</p><p><a href="/">a link</a></p><p>keep it</p><p>drop this</p>',
        "main_text": "keep it",
    }
    trained_tree = train_block_tree(
        make_df(spark, "html string, main_text string", [page] * 20 + [{}])
    )
    assert trained_tree == SplitNode("previous_link_density", 0.5, False, True)
    assert train_block_tree(make_df(spark, "html string, main_text string")) is False


def test_handles_edge_case_rows(spark, tree):
    html_docs = [None, "", f"<nav>{NAV_LINKS_HTML}</nav>", ARTICLE_HTML, ARTICLE_HTML]
    html_docs += [
        "<div>" * 20_000 + ARTICLE_HTML,
        f"<p>{FIRST}" * 4_000,
        "<a <" * 9_000,
    ]
    result = extract_main_text(
        with_conflicting_columns(pages(spark, html_docs), "text"), tree
    )
    assert physical_plan(result).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result)
    rows = result.collect()
    assert_columns_untouched(rows)
    assert [row.text for row in rows[:7]] == [
        "",
        "",
        "",
        *[ARTICLE_TEXT] * 3,
        "\n".join([FIRST] * 4_000),
    ]
    assert extract_texts(spark, tree, []) == []
    assert extract_texts(
        spark,
        tree,
        [f"{NAV_LINKS_HTML}<article>Closed today.</article>{NAV_LINKS_HTML}"],
    ) == ["Closed today."]


def test_query_returns_article_text_for_every_page(spark, data_dir):
    expected = []
    for page_id, url, markup in values(read_table(spark, data_dir, "pages")):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", b)).split())
                    for b in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert values(page_main_texts(spark, data_dir)) == expected
