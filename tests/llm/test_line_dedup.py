from __future__ import annotations

import random

from queuemill.llm.jobs import dedup_lines
from queuemill.llm.line_dedup import remove_repeated_blocks
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    prose,
    load_documents,
)
from tests.support import as_multiset, collect_rows

A, B, C, D, E, F, G = prose(random.Random(0), 7, "\n").split("\n")


def run_line_dedup(spark, *docs: list[str], **options) -> list[list[str]]:
    docs_df = documents(spark, enumerate(map("\n".join, docs)))
    result_df = remove_repeated_blocks(docs_df, **options).select("doc_id", "text")
    return [text.split("\n") for _, text in sorted(collect_rows(result_df))]


def test_removes_duplicate_blocks_from_later_documents(spark):
    assert run_line_dedup(
        spark,
        [A, "", "Yes.", B, A],
        [C, A, "", "Yes.", f"  {B}\r", D],
        [E, "Yes.", "", F],
        [A, "", "Yes.", B, A],
        [F, G, C],
    ) == [[A, "", "Yes.", B, A], [C, D], [E, "Yes.", "", F], [""], [G]]


def test_deduplicates_high_frequency_lines_and_documents(spark):
    duplicates = [[A, "", "ok", B]] * 40
    assert run_line_dedup(spark, *duplicates, [C, B, D], [E, "ok"], rare_holders=3) == [
        duplicates[0],
        *[[""]] * 39,
        [C, D],
        [E, "ok"],
    ]


def test_removes_reordered_duplicate_blocks(spark):
    assert run_line_dedup(spark, [A, B, C, D], [C, D, E, A, B, F, A])[1] == [E, F]


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = prose(random.Random(1), 30_000, "\n")
    rows = make_edge_case_rows(long_text)
    result_df = remove_repeated_blocks(
        documents(spark, [*rows, (99, f"{A}\n{long_text}")])
    )
    assert result_df.columns == ["doc_id", "text", *CLASHING_COLUMNS, "removed_lines"]
    actual_rows = collect_rows(result_df)
    assert as_multiset(row[:2] for row in actual_rows) == as_multiset([*rows, (99, A)])
    assert {value for row in actual_rows for value in row[2:-1]} == {"theirs"}


def test_removes_long_duplicate_lines_and_keeps_unseen_lines_on_sample_data(
    spark, data_dirs
):
    rows_by_id = {
        row.doc_id: row for row in collect_rows(dedup_lines(spark, data_dirs["medium"]))
    }
    seen = set()
    for doc_id, text in sorted(load_documents(spark, data_dirs["medium"])):
        lines, row = text.split("\n"), rows_by_id.pop(doc_id)
        duplicate_indices = {i for i, line in enumerate(lines) if line.strip() in seen}
        assert {i for i in duplicate_indices if len(lines[i].strip()) >= 20} <= set(
            row.removed_lines
        )
        assert set(row.removed_lines) <= duplicate_indices
        assert row.text == "\n".join(
            x for i, x in enumerate(lines) if i not in row.removed_lines
        )
        seen.update(map(str.strip, lines))
    assert not rows_by_id


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark) == []
