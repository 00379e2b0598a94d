"""Tests for article extraction across page layouts. All pages are synthetic, and some are deliberately malformed."""

import html
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keepline.llm import queries
from keepline.llm.html_extraction import extract_articles, extract_main_text

FIRST_PARAGRAPH = "The river rose in the night, and by morning, to no one's surprise, the bridge was gone."
SECOND_PARAGRAPH = (
    "Engineers say that a new one, wider and higher, will take two years to build."
)
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, I never, what a thing, and to think, only last week, I walked there, twice.</p>"
    * 6
)
TAG_SOUP_TOKENS = [
    *"<p> </p> <li> <td> <tr> <a> </a> <div> </div> <svg> <h1> <!-- <![ < & &#x; x,".split(),
    " ",
]
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/'>Another story, also long, that you may well like to read</a></li>"
    * 9
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{COMMENTS_HTML}</footer>",
        f"<div>{LINK_LIST_HTML}</div><div>{ARTICLE_HTML}</div><div>Imprint</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{ARTICLE_HTML}<tr><td>Imprint</table>",
        f"<div id=a>{ARTICLE_HTML}</div><section id=userComments><article>{COMMENTS_HTML}</article></section>",
        f"<main>{ARTICLE_HTML}<aside>{COMMENTS_HTML}</aside><div class='ad-slot'>Buy, now</div><form><p>Sign up</p></form></main>",
        f"<article>{ARTICLE_HTML}{LINK_LIST_HTML}<p hidden>a</p><p style='display: none'>b</p><div class=comments>{COMMENTS_HTML}</div>",
        f"<article class='has-comments tag-social'>{ARTICLE_HTML}</article><div id=comments>{COMMENTS_HTML}</div>",
        f"<form><div class=sidebar-layout><main>{ARTICLE_HTML}</main><div class=sidebar>More</div></div></form>",
        f"<div><div class=part><p>{FIRST_PARAGRAPH}</p></div><div class=cookie>OK?</div><div class=part>{SECOND_PARAGRAPH}</div>",
        f"<title>T</title><script>x = '<p>no</p>'</script><style>p {{}}</style><!-- <p>no --><div>{FIRST_PARAGRAPH}<br>{SECOND_PARAGRAPH}",
        f"<![if x]><![bad[ ]]></b></div><p><b>{FIRST_PARAGRAPH}<p><i>{SECOND_PARAGRAPH}",
        "<div><span>" * 20_000 + ARTICLE_HTML,
        f"<article>{ARTICLE_HTML}<section><h2>Comments (6)</h2><article>{COMMENTS_HTML}</article></section></article>",
        f"<div>{ARTICLE_HTML}</div><div><div><h3><b>6 Kommentare</b></h3></div>{COMMENTS_HTML}</div>",
        f"<div>{ARTICLE_HTML}</div><div id=commentlist>{COMMENTS_HTML}</div><div class=rightsidebar>{COMMENTS_HTML}</div>",
        f"<div class=sidebar-layout><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside></div>",
        f"<div class=sidebar-right><main>{ARTICLE_HTML}</main></div><div class=comments>{COMMENTS_HTML}</div>",
        f"<form><div>{ARTICLE_HTML}</div></form>",
        f"<article class='commentary comments-open'>{ARTICLE_HTML}</article>",
        f"<div role=main>{ARTICLE_HTML}<div role=alert>We, too, use cookies</div><div role=search>Find</div></div>",
        f"<!-->{ARTICLE_HTML}<a href='cut off",
        ARTICLE_HTML + "<a " * 50_000,
        ARTICLE_HTML + "<!--" * 50_000,
    ],
    ids=range(23),
)
def test_extracts_article_across_layouts(page):
    assert extract_main_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_all_article_blocks_in_order_and_normalizes_text():
    page = f"""<article><header><h1> A &amp; B </h1></header><section>{ARTICLE_HTML}</section>loose
        <ul><li>one<li>t<b>w</b>o</ul><blockquote><p>&#233;&eacute;\t\n&lt;p&gt;&nbsp; x</blockquote>
        <p><a href=/>A link alone</a></p><p> </p><p>Same.</p><p>Same.</p></article>"""
    expected = [
        "A & B",
        FIRST_PARAGRAPH,
        SECOND_PARAGRAPH,
        "loose",
        "one",
        "two",
        "éé <p> x",
        "A link alone",
        "Same.",
        "Same.",
    ]
    assert extract_main_text(page).split("\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=main-header><h1>Site</h1></div><main><header><h1>Flood</h1></header>{ARTICLE_HTML}</main>",
        f"<div class=post><div class=entry-header><h1>Flood</h1></div><div class=entry-content>{ARTICLE_HTML}</div></div>",
        f"<div><h1>Flood</h1>{ARTICLE_HTML}</div><div><section><div><article><p>See also</p></article></div></section></div>",
    ],
    ids=range(3),
)
def test_includes_article_title(page):
    assert extract_main_text(page) == f"Flood\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_keeps_inline_elements_except_ads():
    page = "<pre>x = 1 <span class=comment># one</span></pre><p>Fish <span class=ad>Buy!</span> &amp"
    assert extract_main_text(page) == "x = 1 # one\nFish &"


def test_prefers_short_article_over_boilerplate_and_breaks_ties_by_position():
    assert (
        extract_main_text(
            f"<div class=ad>{FIRST_PARAGRAPH}</div><article><p>No.</p></article><article><p>So.</p></article>"
        )
        == "No."
    )
    assert (
        extract_main_text(
            f"<nav>{LINK_LIST_HTML}</nav><div class=ad>{FIRST_PARAGRAPH}</div><article></article>"
        )
        == ""
    )
    assert extract_main_text(f"<div>{LINK_LIST_HTML}</div>") == ""


@given(st.lists(st.sampled_from(TAG_SOUP_TOKENS)))
@settings(deadline=None, database=None)
def test_tag_soup_yields_only_non_empty_trimmed_lines(tokens):
    text = extract_main_text("".join(tokens))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))


def test_handles_null_empty_duplicate_and_large_pages(spark):
    rows = [
        (None, None, None),
        (1, "u", ""),
        *[(2, "v", "plain")] * 2,
        (3, "w", ARTICLE_HTML * 10_000),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS text")
    expected = [
        (None, None, ""),
        (1, "u", ""),
        *[(2, "v", "plain")] * 2,
        (3, "w", "\n".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000)),
    ]
    assert extract_articles(pages_df).orderBy("page_id").collect() == expected


def test_query_matches_regex_extraction_on_sample_pages(spark, small_dir):
    html_by_page_id = (
        pd.read_parquet(f"{small_dir}/pages.parquet")
        .set_index("page_id")
        .html.to_dict()
    )
    for row in queries.page_articles(spark, small_dir).collect():
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search(
                "<article>(.*)</article>", html_by_page_id.pop(row.page_id), re.DOTALL
            )[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert (row.text, row.n_chars) == (
            expected := "\n".join(filter(None, lines)),
            len(expected),
        )
    assert not html_by_page_id
