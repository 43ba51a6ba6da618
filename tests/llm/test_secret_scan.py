"""Tests for secret detection and masking. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from queuemill.llm.jobs import report_secrets
from queuemill.llm.secret_scan import (
    SECRET_RULES,
    SecretRule,
    find_secrets,
    mask_secrets,
)
from queuemill.llm.trigrams import trigram_postings, trigram_query
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    load_documents,
)
from tests.support import as_multiset, physical_plan, collect_rows

HEX = "0123456789abcdef"
PLAIN_RULES = [
    SECRET_RULES[0],
    SecretRule("access", "AKIA[A-Z0-9]+", 18),
    SecretRule("hex", "[0-9a-f]+", 16),
    *SECRET_RULES[3:],
]
TEXT_FRAGMENTS = [
    "token",
    "Secret",
    "API_KEY",
    "apikey",
    "passwd",
    "=",
    ": ",
    '"',
    " ",
    "😀",
    "İ",
    "\n",
    "ab",
]
TEXT_FRAGMENTS += [
    "AKIA",
    "EXAMPLE0",
    HEX[:9],
    "ghp_" + "x" * 36,
    "xoxb-0000000000",
    "Bearer ",
    "ftp://u:p@",
]
TEXT_FRAGMENTS += [
    "-----BEGIN PRIVATE KEY-----",
    "-----END PRIVATE KEY-----",
    "eyJexample00.",
]


def full_scan(text: str | None) -> tuple:
    matches = [
        (match.start(), rule_index, rule.kind, match.start(rule.group), match.end())
        for rule_index, rule in enumerate(PLAIN_RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.least_length
    ]
    return tuple(sorted(matches))


def collect_secret_spans(secrets_df):
    return as_multiset(
        (doc_id, tuple(tuple(span.values()) for span in spans))
        for doc_id, spans in collect_rows(secrets_df.select("doc_id", "secrets"))
    )


@pytest.mark.parametrize("stored_index", [False, True])
def test_indexed_scan_matches_full_scan(spark, stored_index):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=20)) for _ in range(600)]
    rows = make_edge_case_rows(
        f"😀 {HEX} " * 10_000, "token=secret = " + "z" * 12, *random_texts
    )
    rows.append((None, random_texts[0]))
    docs_df = documents(spark, rows)
    secrets_df = find_secrets(
        docs_df, postings=trigram_postings(docs_df) if stored_index else None
    )
    assert collect_secret_spans(secrets_df) == as_multiset(
        (doc_id, full_scan(text)) for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z]+", "aki kia"),
        (r"(?i)\b(abc|x_?yz)+\d", "abc xyz x_y _yz"),
        ("gh[po]_", "ghp hp_ gho ho_"),
        ("abc|d", ""),
        ("(abc)*[^a]bc", ""),
        ("[0-9a-f]{16,}", ""),
        (r"\p{L}abc", ""),
    ],
)
def test_trigram_query_extracts_required_trigrams(pattern, trigrams):
    assert trigram_query(pattern).trigrams == set(trigrams.split())


def test_empty_index_runs_only_rules_without_trigrams(spark):
    docs_df = documents(spark, [(1, f"token={HEX}")])
    secrets_df = find_secrets(docs_df, postings=trigram_postings(docs_df).limit(0))
    assert collect_secret_spans(secrets_df) == as_multiset(
        [(1, ((6, 2, "hex", 6, 22),))]
    )


def test_masks_overlapping_secrets_and_preserves_other_text(spark):
    secret_rows = [
        (20, f'😀 token = "zz{HEX}zz" é {HEX}'),
        (21, f"AKIA000000{HEX} ftp://u:pw@h"),
    ]
    masked_df = mask_secrets(documents(spark, make_edge_case_rows() + secret_rows))
    assert masked_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert as_multiset(masked_df.select("doc_id", "text")) == as_multiset(
        make_edge_case_rows()
        + [
            (20, '😀 token = "[SECRET]" é [SECRET]'),
            (21, "[SECRET] ftp://u:[SECRET]@h"),
        ]
    )


def test_report_matches_full_scan_on_sample_data(spark, data_dirs):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = [
            (rule_index, f"{kind}:{start}:{end}")
            for start, rule_index, kind, _, end in full_scan(text)
        ]
        counts = [sum(rule_index == i for rule_index, _ in spans) for i in range(3)]
        base_spans_hash = hashlib.sha256(
            ",".join(span for rule_index, span in spans if rule_index < 3).encode()
        )
        return (
            doc_id,
            *counts,
            base_spans_hash.hexdigest(),
            ",".join(span for _, span in spans),
        )

    report_df = report_secrets(spark, data_dirs["medium"])
    assert as_multiset(report_df) == as_multiset(
        build_expected_row(*row) for row in load_documents(spark, data_dirs["medium"])
    )
    assert not re.search("Python|Arrow", physical_plan(report_df))


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_secrets(documents(spark, []))) == []
