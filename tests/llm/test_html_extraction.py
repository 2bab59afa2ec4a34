"""Tests for main-text extraction from HTML. All pages and texts are synthetic."""

import html
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagtrail.llm import html_extraction, queries
from tagtrail.llm.html_extraction import (
    TokenWeights,
    find_max_score_region,
    extract_main_text,
)
from tests.llm.support import random_text, table, with_clashing_columns
from tests.support.logs import sort_rows, collect_sorted_rows

MENU = "<ul>" + '<li><a href="/x?a>b">Some section</a>' * 5 + "</ul>"
BODY = (
    f"<h1>The title</h1><p>{random_text(1)}<p>Short.<p>{random_text(2)}</p><p>End.</p>"
)
EXPECTED_TEXT = f"The title {random_text(1)} Short. {random_text(2)} End."
HTML_FRAGMENTS = "<p> </p> <b> </b> <li> <a> <nav> <article> </article> </html> <html> <br> <!-- x <".split()
FILLER_PARAGRAPH = f"<p>{random_text(3, 400)}</p>"


def extract_article_text(page):
    return " ".join(
        html.unescape(
            re.sub("<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", page)[1])
        ).split()
    )


@given(st.lists(st.integers(-9, 9), max_size=20))
def test_finds_maximum_subarray(scores):
    sums = [
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    ]
    assert sum(scores[index] for index in find_max_score_region(scores)) == max(sums)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{MENU}</nav><main>{BODY}</main><aside>{FILLER_PARAGRAPH}</aside><footer>Us",
        f"<article>{BODY}<section id=comments><article>{FILLER_PARAGRAPH}</article></section></article>",
        f"<div>{FILLER_PARAGRAPH}</div><article>{BODY}</article><div>{FILLER_PARAGRAPH}</div><article><p>A teaser.</article>",
        f"<div class='cookieNotice'>{FILLER_PARAGRAPH}</div><div class='x has-sidebar'>{BODY}</div><div id=sidebar>{FILLER_PARAGRAPH}",
        f"<div>{MENU}</div><div><div>Buy things now</div></div><div>{BODY}</div><div><p>Small print here.</p></div>",
        f"<div id=main><div class=story>{BODY}</div><div class=c7><p>More from this site.</p></div></div>",
        f"<form><table><tr><td>{MENU}<td>{BODY}</table><button>Send</button></form>",
        f"<div>{BODY.replace('<p>End', f'<div class=ad>{FILLER_PARAGRAPH}</div><p>End')}</div><div hidden>{FILLER_PARAGRAPH}</div>",
        f"<article>{BODY.replace('<h1>', '<header><h1>').replace('</h1>', '</h1></header>')}<form>Sign up</form>",
    ],
    ids=[
        "semantic",
        "comments",
        "beside",
        "classes",
        "unnamed",
        "wrapped",
        "table",
        "advert",
        "headline",
    ],
)
def test_extracts_article_across_layouts(page):
    assert (
        extract_main_text(
            f"<!DOCTYPE html><html><head><title>Tab</title></head><body>{page}",
            TokenWeights(),
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{BODY}</div><div><h3><b>3</b> Comments</h3>{f'<div><b>user</b>{FILLER_PARAGRAPH}</div>' * 3}</div>",
        f"<main><div>{BODY}</div><section><h2>Comments (2)</h2>{FILLER_PARAGRAPH * 2}</section></main>",
        f"<article>{BODY}<div><h3>Related articles</h3>{MENU}</div><div itemprop=comment>{FILLER_PARAGRAPH}</div></article>",
        f"<main>{MENU}{BODY}{MENU}</main>",
        f"<div class=post><div class=post-header>{BODY.replace('</h1>', '</h1></div><div class=post-body>')}</div>",
        f"<div class=main-header><h1>Site</h1></div><main><header>{BODY.replace('</h1>', '</h1></header>')}</main>",
        f"<article><header>{BODY.replace('<h1>', '<h2>').replace('</h1>', '</h2></header>')}</article>",
        f"<div>{BODY.replace('<p>', '</section><section><p>')}</div><div>{MENU}</div>",
    ],
    ids=[
        "counted",
        "headed",
        "related",
        "menus",
        "post-header",
        "main-header",
        "second-level",
        "sections",
    ],
)
def test_removes_unmarked_boilerplate_and_keeps_headlines_and_sections(page):
    assert extract_main_text(f"<html><body>{page}", TokenWeights()) == EXPECTED_TEXT


@pytest.mark.parametrize("wrapper", ["article", "div"])
def test_preserves_links_and_headings_within_article(wrapper):
    page = (
        f"<{wrapper}>{BODY}{MENU}<h2>Comments</h2><p>{random_text(5)}</p></{wrapper}>"
    )
    assert (
        extract_main_text(page, TokenWeights())
        == f"{EXPECTED_TEXT} {'Some section ' * 5}Comments {random_text(5)}"
    )


def test_handles_entities_whitespace_and_inline_markup():
    page = """<article><P>a &lt;b&gt; &amp;amp; &#233;&nbsp;\n un<b>bro</b>ken <a href=x>link</a>, 1 < 2<br>next
        <script>var s = "</p><p>no";</script><!-- <p>no</p> --><style>p {}</style></div><p>last"""
    assert (
        extract_main_text(page, TokenWeights())
        == "a <b> &amp; é unbroken link, 1 < 2 next last"
    )


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_main_text(" ".join(fragments), TokenWeights())
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "<b>x",
        "<a href='",
        "<script>",
        "<!--",
        "</i>",
        "<",
        '<p a="',
        "<title ",
    ],
)
def test_parses_adversarial_markup_in_linear_time(part):
    start_time = time.process_time()
    extract_main_text(part * 30_000, TokenWeights())
    assert time.process_time() - start_time < 5


def test_fit_learns_content_boundary_tags_from_labels(spark):
    def make_page(seed):
        return f"<p>{random_text(seed)}</p><blockquote>{random_text(seed + 100, 10)}</blockquote>"

    labelled_df = table(
        spark,
        [(make_page(seed), random_text(seed)) for seed in range(60)],
        "html string, known string",
    )
    assert extract_main_text(make_page(99), TokenWeights()) != random_text(99)
    assert extract_main_text(
        make_page(99), html_extraction.fit(labelled_df, "known")
    ) == random_text(99)


def test_learned_boilerplate_div_weights_do_not_split_div_based_article():
    weights = TokenWeights(
        {("beside", kind): (0, 10_000) for kind in ("div text", "div run", "div box")}
    )
    paragraphs = [random_text(seed, 12) for seed in range(4)]
    plain = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    wrapped = "".join(f"<div><p>{paragraph}</p></div>" for paragraph in paragraphs)
    for article in (f"<div>{plain}</div>", f"<div class=post-body>{wrapped}</div>"):
        assert extract_main_text(
            f"<div>Buy things now</div>{article}", weights
        ) == " ".join(paragraphs)


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = random_text(4, 50_000)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, "<nav>menu</nav>", ""),
        (4, "plain", "plain"),
        (5, f"<p>{long_text}", long_text),
    ]
    pages_df = with_clashing_columns(
        table(spark, cases * 2, "page_id bigint, html string, text string")
    )
    extracted_df = html_extraction.with_main_text(
        pages_df.withColumn("text", pages_df["_"]), html_extraction.fit(pages_df)
    )
    assert collect_sorted_rows(extracted_df, "page_id", "html", "text") == sort_rows(
        cases * 2
    )
    assert html_extraction.with_main_text(
        pages_df.limit(0), html_extraction.fit(pages_df.limit(0))
    ).isEmpty()


def test_extracts_sample_pages_and_held_out_pages_without_semantic_tags(
    spark, shop, small_shop
):
    articles = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in shop.table("pages")
    ]
    assert collect_sorted_rows(queries.page_main_text(spark, shop.path)) == sorted(
        (*row, len(row[2])) for row in articles
    )

    weights = html_extraction.fit(queries.read_table(spark, small_shop.path, "pages"))
    pages = [row["html"] for row in shop.table("pages")[100:]]
    nonsemantic_pages = [
        re.sub(r"<(/?)(article|nav|footer)>", r"<\1div>", page) for page in pages
    ]
    num_correct = sum(
        extract_main_text(page, weights) == extract_article_text(original)
        for page, original in zip(nonsemantic_pages, pages)
    )
    assert num_correct >= 0.9 * len(pages)
