from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from queuemill.llm.exact_dedup import content_defined_chunks, exact_duplicate_groups
from queuemill.llm.jobs import EXACT_DUPLICATES_SQL, group_exact_copies
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import as_multiset, query_duckdb, collect_rows


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        digest = hashlib.sha256(text).hexdigest()
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, digest) for doc_id in ids
        )


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_groups_are_exact_despite_hash_collisions(spark, digest_bits):
    rng = random.Random(0)
    long_text = prose(rng, 5000)
    short_texts = [
        "".join(rng.choices("aAéÉ.\n😀", k=rng.randint(1, 3))) for _ in range(400)
    ]
    texts = [
        long_text,
        long_text.upper(),
        long_text + " ",
        "x" * 5000,
        "x" * 5001,
        *short_texts,
    ]
    rows = [*make_edge_case_rows(*texts), (None, "A")]
    groups_df = exact_duplicate_groups(
        documents(spark, rows), chunk_bytes=16, digest_bits=digest_bits
    )
    assert as_multiset(groups_df) == as_multiset(reference_exact_dedup(rows))


def test_chunks_reconstruct_text_and_are_stable_after_insertion(spark):
    text = prose(random.Random(1), 2000)
    docs_df = documents(spark, enumerate([text, "Something new. " + text]))
    chunked_df = docs_df.select("doc_id", content_defined_chunks(col("text"), 1024))
    (_, original_chunks), (_, edited_chunks) = sorted(collect_rows(chunked_df))
    assert "".join(original_chunks) == text
    assert 512 < len(text) / len(original_chunks) < 2048
    assert len(set(edited_chunks) - set(original_chunks)) == 1


def test_groups_match_reference_sql_on_sample_data(spark, data_dirs):
    groups_df = group_exact_copies(spark, data_dirs["medium"])
    columns, rows = query_duckdb(data_dirs["medium"], EXACT_DUPLICATES_SQL)
    assert (groups_df.columns, as_multiset(groups_df)) == (columns, as_multiset(rows))


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(exact_duplicate_groups(documents(spark, []))) == []
