"""Tests for the corpus pipeline. The toxic text and the credential are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from queuemill.llm.corpus import tokenizer_file
from queuemill.sources.folders import materialize
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import as_multiset, collect_rows


@pytest.fixture
def labelled_dir(tmp_path) -> str:
    labels = {"doc_id": range(100), "toxic": [int(n < 15) for n in range(100)]}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, labelled_dir):
    rng = random.Random(0)
    toxic_rows = [(n, prose(rng, 3) + " You blockhead.") for n in [*range(15), 100]]
    clean_rows = [(n, prose(rng, 3)) for n in range(15, 100)]
    unique_text = prose(rng, 3)
    long_text = prose(rng, 3000)
    clean_rows += [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "No id."),
        clean_rows[0],
        (101, long_text),
    ]
    exact_dup = (102, clean_rows[0][1])
    line_dup = (103, f"{clean_rows[1][1]}\n{unique_text}")
    near_dup = (104, f"New. {long_text}")
    secret_row = (105, "password=made-up-for-the-test")
    expected = [
        [*clean_rows, exact_dup, line_dup, near_dup, secret_row],
        [*clean_rows, (103, unique_text), near_dup, secret_row],
        [*clean_rows, (103, unique_text), secret_row],
        [*clean_rows, (103, unique_text), (105, "password=[SECRET]")],
    ]

    docs_df = documents(spark, toxic_rows + expected[0]).withColumn(
        "n_chars", length("text")
    )
    input_dtypes = docs_df.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), rows in zip(filter_stages, expected, strict=True):
        docs_df = materialize(stage(spark, docs_df, labelled_dir))
        assert docs_df.dtypes == input_dtypes
        expected_rows = [
            (n, text, None if text is None else len(text)) for n, text in rows
        ]
        assert as_multiset(docs_df.select("doc_id", "text", "n_chars")) == as_multiset(
            expected_rows
        )

    pieces = defaultdict(dict)
    for piece in collect_rows(pack(spark, docs_df, labelled_dir)):
        pieces[piece.doc_id][piece.piece] = piece.ids
    decode = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")).decode
    decoded = {
        n: decode(sum(map(ids.get, sorted(ids)), [])[:-1]) for n, ids in pieces.items()
    }
    assert decoded == {doc_id: text or "" for doc_id, text in expected[-1]}


def test_empty_input_returns_no_rows(spark, labelled_dir):
    documents(spark, []).write.parquet(f"{labelled_dir}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, labelled_dir)) == []
