from __future__ import annotations

import hashlib
import random

from pyspark.sql.functions import lit

from queuemill.llm.fingerprints import (
    compare_versions,
    fingerprint_documents,
    locate_edits,
)
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
)
from tests.support import as_multiset, make_df, collect_rows


def root(text: str | None) -> str:
    def hash_node(level: str, content: str) -> str:
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        sections[-1] += (leaf_hash := hash_node("paragraph", paragraph))
        sections += [""] * (not paragraph or leaf_hash[0] in "01")
    return hash_node(
        "document", "".join(hash_node("section", s) for s in sections if s)
    )


def test_root_hashes_match_reference_merkle_tree(spark):
    rows = make_edge_case_rows(
        prose(random.Random(0), 20_000, "\n"), "a\nb", "b\na", "a\nb\n"
    )
    roots_df = fingerprint_documents(documents(spark, rows)).select(
        "doc_id", "tree.root"
    )
    assert as_multiset(roots_df) == as_multiset(
        (doc_id, root(text)) for doc_id, text in rows
    )
    assert len({root(text) for _, text in rows}) == len(
        {text or "" for _, text in rows}
    )


def test_similarity_is_fraction_of_shared_sentences(spark):
    cases = [
        ("One. Two. Three. Four.", "One. Two.\nThree. Five.", 0.75),
        ("One. Two.", "Three.", 0.0),
        ("One.", None, 0.0),
        ("\n", "", 0.0),
        (None, "", 1.0),
    ]
    versions_df = with_clashing_columns(
        make_df(spark, cases, "text STRING, new STRING, expected DOUBLE")
    )
    result_df = compare_versions(versions_df.withColumn("fingerprint", lit(0)), "new")
    for row in collect_rows(result_df):
        assert (row.fingerprint, row.new_fingerprint) == (root(row.text), root(row.new))
        assert row.near_new == row.expected


def test_tree_diff_locates_edited_paragraphs(spark):
    lines = ["😀", *prose(random.Random(1), 200, "\n").split("\n")]
    old = "\n".join(lines)
    new = "\n".join(
        [*lines[:50], "Put in.", *lines[50:120], "Changed.", *lines[121:-1]]
    )
    before_df = fingerprint_documents(
        documents(spark, [(1, old), (1, old), (2, old), (None, old)])
    )
    after_df = fingerprint_documents(
        documents(spark, [(1, new), (2, old), (3, new), (None, new)])
    )
    texts = {"removed": old, "added": new}
    edits = collect_rows(locate_edits(before_df, after_df))
    assert as_multiset(
        (doc_id, change, texts[change][start:end])
        for doc_id, change, start, end in edits
    ) == as_multiset(
        [(1, "removed", lines[120]), (1, "removed", lines[-1])]
        + [(1, "added", "Put in."), (1, "added", "Changed.")]
    )


def test_empty_input_returns_no_fingerprints_or_edits(spark):
    fingerprints_df = fingerprint_documents(documents(spark, []))
    assert (
        collect_rows(fingerprints_df)
        == collect_rows(locate_edits(fingerprints_df, fingerprints_df))
        == []
    )
