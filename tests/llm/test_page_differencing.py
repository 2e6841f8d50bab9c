"""Tests for main-text extraction. The pages are synthetic."""

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.markup import FURNITURE, text_lines
from skyledger.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.support import make_documents_df, random_text
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_plain_html(*lines: str) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return "".join(
        f"<div>{line}</div>"
        for line in ("Site name", "Sign up today", *lines, "All rights reserved")
    )


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>One <b>bo</b>ld\n  &amp; &#233;&nbsp;&lt;p&gt;<br>two<p>three",
            ["One bold & é <p>", "two", "three"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>no --> b',
            ["a b"],
        ),
        ('<p title="a > b">1 < 2</p>', ["1 < 2"]),
        (
            "<header>h</header><nav><p>n</nav><aside>s</aside><form>f</form><footer>f</footer><p>text",
            ["text"],
        ),
        (
            '<div class="top-ad"><div>buy</div></div><div class="header-shadow">kept</div>',
            ["kept"],
        ),
        (
            '<body class="sidebar"><div class="has-sidebar">kept</div><p hidden>no',
            ["kept"],
        ),
        (
            "<p>teaser<article><header><h1>Title</h1></header><p>Body</article><p>More",
            ["Title", "Body"],
        ),
        (
            '<main><p>Body<section id="comments"><article><p>First!</article></section></main>',
            ["Body"],
        ),
        (
            '<div><a href="/">Home</a> <a href="/a">About</a></div><p>See <a href="/">this</a> too',
            ["See this too"],
        ),
        ("<p>cut<script>never closed <p>x", ["cut"]),
        ('<p>cut</p></div></div><a href="never closed', ["cut"]),
        ("<div>" * 50_000 + "deep" + "</span></p>" * 50_000, ["deep"]),
    ],
    ids=range(12),
)
def test_parses_html_into_text_lines(page, expected):
    assert [
        line.text for line in text_lines(page) if line.zone != FURNITURE
    ] == expected


@settings(deadline=None)
@given(st.text("abcd", max_size=14), st.text("abce", max_size=14))
def test_alignment_is_a_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        return (
            1 + lcs_length(i + 1, j + 1)
            if left[i] == right[j]
            else max(lcs_length(i + 1, j), lcs_length(i, j + 1))
        )

    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_length(0, 0)
    assert all(left[position] in right_iter for position in positions)


def test_removes_lines_shared_with_nearest_url_across_partitions(scattered):
    # Each section has its own banner, which can only be detected by diffing against a page from the same section.
    sections = {page_id: "news" if page_id % 2 else "shop" for page_id in range(40)}
    pages = [
        (
            page_id,
            f"https://a.example/{section}/{page_id}",
            make_plain_html(f"Our {section}", random_text(page_id, 20)),
        )
        for page_id, section in sections.items()
    ]
    result = collect_sorted_rows(
        extract_main_text(make_documents_df(scattered, pages, PAGE_SCHEMA)),
        "page_id",
        "text",
        "neighbour_id",
    )
    assert [row[:2] for row in result] == [
        (page_id, random_text(page_id, 20)) for page_id in sections
    ]
    assert all(abs(page_id - neighbour_id) == 2 for page_id, _, neighbour_id in result)


def test_preserves_main_text_with_duplicates_shared_quotes_and_edge_case_rows(
    scattered,
):
    article = random_text(1, 30)
    long_article_lines = [random_text(seed, 20) for seed in range(5000)]
    quote_template = "<nav>{0}</nav><article><p>{0}<p>A famous line.</p><div>Tell a friend</div></article>"
    pages = [
        (1, "http://copy.example/1", f"<p>{article}"),
        (1, "http://copy.example/1", f"<p>{article}"),
        (2, "http://COPY.example:80/1?print#top", f"<p>{article}"),
        (3, "http://quote.example/a", quote_template.format(random_text(3, 9))),
        (4, "quote.example/b", quote_template.format(random_text(4, 9))),
        (5, "http://alone.example/", make_plain_html("Alone")),
        (6, None, "<p>No address<p>Same"),
        (None, "", "<p>No host<p>Same"),
        (7, "http://long.example/1", None),
        (8, "http://long.example/2", make_plain_html(*long_article_lines)),
        (9, "http://long.example/3", make_plain_html("Short", "story")),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_documents_df(scattered, pages, PAGE_SCHEMA)),
        "page_id",
        "text",
    ) == [
        (None, "No host\nSame"),
        (1, article),
        (1, article),
        (2, article),
        (3, f"{random_text(3, 9)}\nA famous line."),
        (4, f"{random_text(4, 9)}\nA famous line."),
        (5, "Site name\nSign up today\nAlone\nAll rights reserved"),
        (6, "No address\nSame"),
        (7, ""),
        (8, "\n".join(long_article_lines)),
        (9, "Short\nstory"),
    ]


@pytest.mark.parametrize("range_count", [1, 5, 30])
def test_neighbour_search_skips_duplicate_and_empty_pages(scattered, range_count):
    scattered.conf.set("spark.sql.shuffle.partitions", range_count)
    text_a, text_b, text_c, text_d = (random_text(seed, 30) for seed in range(4))
    sites = {
        "copies": [make_plain_html(text_a)] * 6
        + [None]
        + [make_plain_html(text_a)] * 6
        + [make_plain_html(text_b)],
        "gaps": [make_plain_html(text_a), *[""] * 9, make_plain_html(text_b)],
        "parts": [
            make_plain_html(text_a, text_b),
            make_plain_html(text_a),
            make_plain_html(text_a),
            make_plain_html(text_a, text_c),
            None,
            make_plain_html(text_d),
        ],
    }
    pages = [
        (n, f"http://{site}.example/{n}", html)
        for site, htmls in sites.items()
        for n, html in enumerate(htmls)
    ]
    rows = extract_main_text(make_documents_df(scattered, pages, PAGE_SCHEMA)).collect()
    results_by_url = {row.url: (row.text, row.neighbour_id) for row in rows}
    assert len(rows) == len(pages)
    assert {
        results_by_url[f"http://copies.example/{n}"] for n in range(13) if n != 6
    } == {(text_a, 13)}
    assert [results_by_url[f"http://gaps.example/{n}"] for n in (0, 10)] == [
        (text_a, 10),
        (text_b, 0),
    ]
    assert [results_by_url[f"http://parts.example/{n}"] for n in (1, 2)] == [
        (text_a, 5),
        (text_a, 5),
    ]


def test_neighbour_search_compares_long_urls_in_full(scattered):
    sections = {page_id: "news" if page_id % 2 else "shop" for page_id in range(12)}
    pages = [
        (
            page_id,
            f"https://a.example/{'x' * 600}/{section}/{page_id}",
            make_plain_html(f"Our {section}", random_text(page_id, 20)),
        )
        for page_id, section in sections.items()
    ]
    result = collect_sorted_rows(
        extract_main_text(make_documents_df(scattered, pages, PAGE_SCHEMA)),
        "page_id",
        "text",
    )
    assert result == [(page_id, random_text(page_id, 20)) for page_id in sections]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_documents_df(spark, [], PAGE_SCHEMA)).collect() == []
