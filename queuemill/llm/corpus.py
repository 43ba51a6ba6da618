"""Shared helpers for operators on document tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

_MAX_BROADCAST_ROWS = 1_000_000


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, keeping the column name."""
    return make_valid_utf8(coalesce(col(col_name), lit(""))).alias(col_name)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most one million rows.

    ``df`` should be materialized and have small, fixed-size rows. Broadcasting avoids shuffling
    the texts on the other side of the join. Larger tables fall back to a shuffle join.
    """
    return broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized ``rejected`` table on ``doc_id``."""
    rejected_ids = broadcast_if_small(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def tokenizer_file(filename: str) -> str:
    """Return the path of a vocabulary file under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
