"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import re

from queuemill.llm.jobs import CRAWL_RULES, filter_urls
from queuemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    Vocabulary,
    classify_urls,
)
from queuemill.sources.tables import read_table
from tests.llm.support import with_clashing_columns
from tests.support import as_multiset, make_df, physical_plan, collect_rows

CASES = [
    (None, "", "", None, ALLOW),
    ("example.net/casino", "", "", None, BLOCK),
    (
        "http://A.Example.NET/en/casino?x#y",
        "a.example.net",
        "/en/casino",
        "example.net/en/",
        ALLOW,
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
    ("http://example.net?/en/", "example.net", "", None, ALLOW),
    ("http://myexample.com/de/", "myexample.com", "/de/", None, ALLOW),
    ("x://É.planet/a://b\n", "É.planet", "/a://b\n", None, ALLOW),
    ("http://sussex.example/alphabets", "sussex.example", "/alphabets", None, ALLOW),
    (
        "http://a.example/cheap-cheap-cheap",
        "a.example",
        "/cheap-cheap-cheap",
        None,
        ALLOW,
    ),
    ("http://a.example/free-hot-soup", "a.example", "/free-hot-soup", None, ALLOW),
    ("http://a.example/?q=Cheap%20pill%73", "a.example", "/", None, BLOCK),
    ("http://casino24.example", "casino24.example", "", None, BLOCK),
    ("http://a.example#" + "a/" * 200_000 + "xxx", "a.example", "", None, BLOCK),
]


def pages(spark, rows):
    return with_clashing_columns(
        make_df(spark, rows, "page_id BIGINT, url STRING").coalesce(1)
    )


def test_rules_take_precedence_and_terms_match_on_word_boundaries(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    classified_df = classify_urls(
        pages(spark, [(page_id, case[0]) for page_id, case in cases]), CRAWL_RULES
    )
    assert as_multiset(row[:5] for row in collect_rows(classified_df)) == as_multiset(
        (page_id, *case[1:]) for page_id, case in cases
    )


def test_block_rule_takes_precedence_over_allow_rule_of_equal_length(spark):
    rules = [Rule(BLOCK, "b", "/cd"), Rule(ALLOW, "a.b")]
    [row] = collect_rows(
        classify_urls(pages(spark, [(1, "x://a.b/cd")]), rules, Vocabulary((), {}))
    )
    assert (row.rule, row.verdict) == ("b/cd", BLOCK)


def test_matched_terms_agree_with_tokenized_recorded_urls(spark, data_dirs):
    urls = dict(
        collect_rows(
            read_table(spark, data_dirs["medium"], "pages").select("page_id", "url")
        )
    )
    classified_df = filter_urls(spark, data_dirs["medium"])
    assert "Exchange" not in physical_plan(classified_df)
    for row in collect_rows(classified_df):
        tokens = set(re.findall("[a-z]+", urls.pop(row.page_id).lower()))
        assert row.strict_terms == sorted(tokens & set(STRICT_TERMS))
        assert row.soft_terms == sorted(tokens & set(SOFT_TERMS))
    assert not urls


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(classify_urls(pages(spark, []))) == []
