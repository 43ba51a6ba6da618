"""Line-level deduplication: removes lines and passages that appear in an earlier document.

A rare line shared by two documents indicates overlap. The later document is paired with the first
document containing that line, the two are aligned with patience diff, and their common blocks are
removed from the later one. Each document therefore has at most one candidate pair per line.

Frequent lines do not indicate overlap, and pairing on them would replicate their first document
across much of the corpus. These boilerplate lines are not paired; each run of them is a block.

All steps operate on line hashes. The texts are reread only to remove the lines.
"""

from __future__ import annotations

import itertools
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from queuemill.functions.binding import let
from queuemill.llm.alignment import Alignment, patience_diff
from queuemill.llm.batches import BatchTransform, map_batches
from queuemill.llm.corpus import temp_column_name, sanitize_text
from queuemill.sources.folders import materialize, materialized

_ALIGNMENTS = 2


def remove_repeated_blocks(
    docs: DataFrame,
    least_block_chars: int = 20,
    rare_holders: int = 64,
    report: str = "removed_lines",
) -> DataFrame:
    """Remove repeated blocks from ``text`` and list the removed lines in the ``report`` column.

    That column holds zero-based line numbers and replaces any column of the same name. Other
    columns are preserved. Lines are trimmed before comparison. A line is rare if it appears in at
    most ``rare_holders`` documents. Blocks shorter than ``least_block_chars`` characters may match
    by chance and are kept. The first document containing a line keeps every occurrence, so no
    content is lost; a later duplicate of an entire document becomes empty.

    Documents are ordered by ``doc_id``, nulls first, with ties broken by text hash. Duplicate rows
    count as one document and get the same result. Null and empty texts are unchanged.

    Texts may be any length, other columns may have any name, and empty input returns no rows.
    """
    doc_key = struct("doc_id", xxhash64("text").alias("content"))
    lines = transform(split(sanitize_text(), "\n"), _fingerprint_line)
    fingerprints = docs.select(
        doc_key.alias("document"), lines.alias("lines")
    ).distinct()
    with materialized(fingerprints) as stored:
        aligner_factory = partial(_make_aligner, least_block_chars)
        schema = f"document {stored.schema['document'].dataType.simpleString()}, lines ARRAY<INT>"
        blocks = map_batches(
            _build_candidate_pairs(stored, rare_holders), aligner_factory, schema
        )
        per_doc = blocks.select("document", explode("lines").alias("line")).groupBy(
            "document"
        )
        removals = materialize(
            per_doc.agg(sort_array(collect_set("line")).alias("removed"))
        )

    key_col = temp_column_name()
    removed_col = temp_column_name()

    def drop_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), F.size(lines) - 1), removed_col)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    text = when(isnull(removed_col), col("text")).otherwise(
        let(split("text", "\n"), drop_lines)
    )
    return (
        docs.join(removals.toDF(key_col, removed_col), doc_key == col(key_col), "left")
        .withColumns({"text": text, report: coalesce(removed_col, array())})
        .drop(key_col, removed_col)
    )


def _fingerprint_line(line: Column) -> Column:
    trimmed = btrim(line, lit(" \t\r"))
    return let(
        trimmed, lambda x: struct(xxhash64(x).alias("hash"), length(x).alias("size"))
    )


def _build_candidate_pairs(fingerprints: DataFrame, rare_holders: int) -> DataFrame:
    """Return a row of line hashes per candidate pair, plus one per document with frequent lines."""
    doc_lines = (
        fingerprints.select("document", inline("lines"))
        .filter(col("size") > 0)
        .distinct()
    )
    line_key = ["hash", "size"]
    line_stats = doc_lines.groupBy(line_key).agg(
        F.min("document").alias("first"), count("*").alias("n")
    )
    duplicates = materialize(
        doc_lines.join(materialize(line_stats.filter(col("n") > 1)), line_key)
        .filter(col("document") != col("first"))
        .select(
            "document", "first", "hash", (col("n") <= rare_holders).alias("is_rare")
        )
    )

    sources = fingerprints.select(
        col("document").alias("first"), col("lines.hash").alias("other")
    )
    pairs = (
        duplicates.filter("is_rare")
        .drop("hash")
        .distinct()
        .join(sources, "first")
        .drop("first")
    )
    frequent_lines = duplicates.filter("NOT is_rare").groupBy("document", "is_rare")
    return (
        pairs.unionByName(frequent_lines.agg(collect_list("hash").alias("other")))
        .join(fingerprints, "document")
        .select("document", "is_rare", "other", "lines.hash", "lines.size")
    )


def _make_aligner(least_block_chars: int) -> BatchTransform:
    def find_duplicate_lines(
        hashes: list[int], sizes: list[int], other: list[int], is_rare: bool
    ):
        if not is_rare:
            frequent = set(other)
            pairs = [
                (i, i)
                for i, line in enumerate(hashes)
                if line in frequent or not sizes[i]
            ]
            return _find_long_block_lines(pairs, sizes, least_block_chars)
        # A single alignment can't match reordered blocks, so realign the unmatched lines.
        matched = set()
        for _ in range(_ALIGNMENTS):
            unmatched = [
                None if i in matched else line for i, line in enumerate(hashes)
            ]
            matched.update(
                _find_long_block_lines(
                    patience_diff(unmatched, other), sizes, least_block_chars
                )
            )
        # A shared line that meets the minimum length counts as a block, regardless of order.
        other_hashes = set(other)
        long_lines = (
            i for i, size in enumerate(sizes) if size >= max(least_block_chars, 1)
        )
        return list(matched.union(i for i in long_lines if hashes[i] in other_hashes))

    def align_batch(batch: pa.RecordBatch) -> dict:
        columns = [
            batch[name].to_pylist() for name in ("hash", "size", "other", "is_rare")
        ]
        return {
            "document": batch["document"],
            "lines": list(map(find_duplicate_lines, *columns)),
        }

    return align_batch


def _find_long_block_lines(
    pairs: Alignment, sizes: list[int], min_chars: int
) -> list[int]:
    """Return line numbers of blocks that are contiguous in both documents and reach ``min_chars``.

    The leading blank line of a mid-document block is excluded, so it still separates the
    surrounding text once the block is removed.
    """
    line_numbers = []
    for _, run in itertools.groupby(
        enumerate(pairs), lambda x: (x[1][0] - x[0], x[1][1] - x[0])
    ):
        block = [i for _, (i, _) in run]
        if sum(sizes[i] for i in block) >= max(min_chars, 1):
            is_interior = block[0] > 0 and block[-1] < len(sizes) - 1
            line_numbers += block[1:] if is_interior and not sizes[block[0]] else block
    return line_numbers
