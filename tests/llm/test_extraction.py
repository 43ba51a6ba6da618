"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from queuemill.llm.extraction import extract_main_text
from queuemill.llm.jobs import extract_articles
from queuemill.llm.markup import FURNITURE, extract_text_lines
from queuemill.llm.neighbours import with_neighbours
from queuemill.sources.tables import read_table
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, make_df, collect_rows


def run_extraction(spark, rows) -> list[tuple]:
    pages_df = with_clashing_columns(
        make_df(spark, rows, "page_id BIGINT, url STRING, html STRING").coalesce(1)
    )
    return collect_rows(extract_main_text(pages_df).select("page_id", "text"))


def make_non_semantic_page(story: str) -> str:
    return f"<div>The Daily Site</div><div>{story}</div><div>More of {story}</div><p>Imprint"


def test_diffing_removes_boilerplate_without_semantic_markup(spark):
    rows = [
        (n, f"https://Site.example/news/{n}", make_non_semantic_page(f"story {n}"))
        for n in range(30)
    ]
    singletons = [
        (30, "https://other.example/", make_non_semantic_page("this")),
        (31, None, make_non_semantic_page("that")),
    ]
    duplicates = [
        (n, f"https://copy.example/{n}", "<p>One text twice") for n in (32, 33)
    ]
    assert as_multiset(
        run_extraction(spark, rows + singletons + duplicates)
    ) == as_multiset(
        [(n, f"story {n}\nMore of story {n}") for n in range(30)]
        + [(30, "The Daily Site\nthis\nMore of this\nImprint")]
        + [(31, "The Daily Site\nthat\nMore of that\nImprint")]
        + [(32, "One text twice"), (33, "One text twice")]
    )


def test_semantic_markup_takes_precedence_over_diffing(spark):
    def make_page(n: int) -> str:
        return f"""<body class="has-sidebar"><header>Site {n}</header><div>Weather {n}</div>
            <article><header><h1>Title {n}</h1><span>By someone</span></header>
            <p>A quote that <b>both</b>\n  have.<p class="ad">Buy {n}<p>Own &amp; text {n}
            <div>Print this page</div><section id="comments"><p>Reader {n}</section></article>"""

    assert as_multiset(
        run_extraction(
            spark, [(n, f"http://a.example/{n}", make_page(n)) for n in (1, 2)]
        )
    ) == as_multiset(
        (n, f"Title {n}\nA quote that both have.\nOwn & text {n}") for n in (1, 2)
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ('<script>var t="</p>";</script><style>p{}</style><p>a<!-- <p>b -->c', ["ac"]),
        ('<p title="1 > 0">1 < 2<br>x&nbsp;&#233;&copy;</P><a hre', ["1 < 2", "x é©"]),
        ("<ul><li><a href=/>Home</a><li>Item</ul><form><p>Name</form>", ["Item"]),
        ("<p hidden>a</p><p>b <span class='share-box'>c</span></p></div></b>", ["b"]),
        ("<p>&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=range(6),
)
def test_extracts_lines_from_html_blocks(page, expected):
    assert [
        line.text for line in extract_text_lines(page) if line.zone != FURNITURE
    ] == expected


@given(
    st.lists(st.sampled_from('< > / p li a article <!-- --> = " & # x \n'.split(" ")))
)
def test_arbitrary_markup_parses_into_non_empty_lines(fragments):
    assert all(
        line.text and "\n" not in line.text
        for line in extract_text_lines("".join(fragments))
    )


def test_extracts_text_from_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(30_000)]
    long_page = (4, "x://h", "<p>".join(["", *lines]))
    rows = [
        (1, "x://h", None),
        (2, "", ""),
        (None, "no host", "plain"),
        long_page,
        long_page,
    ]
    expected = [(1, ""), (2, ""), (None, "plain"), *[(4, "\n".join(lines))] * 2]
    assert as_multiset(run_extraction(spark, rows)) == as_multiset(expected)
    assert run_extraction(spark, []) == []


def test_extracts_articles_from_sample_data(spark, data_dirs):
    def parse_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = collect_rows(read_table(spark, data_dirs["medium"], "pages"))
    expected = [(page.page_id, page.url, parse_article(page.html)) for page in pages]
    articles_df = extract_articles(spark, data_dirs["medium"]).drop("shared_lines")
    assert as_multiset(articles_df) == as_multiset(
        (*row, len(row[2])) for row in expected
    )


@pytest.mark.parametrize(("count", "cyclic"), [(1, True), (500, True), (500, False)])
def test_finds_neighbours_across_partitions(spark, count, cyclic):
    def expected_id(n: int) -> int | None:
        return n % count if cyclic or 0 <= n < count else None

    neighbours_df = with_neighbours(spark.range(count), ["id"], col("id"), cyclic)
    assert as_multiset(neighbours_df) == as_multiset(
        (n, expected_id(n - 1), expected_id(n + 1)) for n in range(count)
    )
