"""Helpers for building small document DataFrames. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from queuemill.sources.tables import read_table
from tests.support import make_df, collect_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "a",
    "  Two  spaces\tand a tab \r\n",
    "É é İ ß 😀 漢字 ﬁ",
    "\0",
]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """row document removed lines digest chunk recipe node group shard ids score
    toxic word tree host path previous may_match piece length _slice""".split()
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("theirs")))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, plus columns that collide with internal names."""
    return with_clashing_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING").coalesce(2)
    )


def make_edge_case_rows(*texts: str) -> list[tuple]:
    """Return ``texts`` and edge-case texts with IDs from 0, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "A row without an id.")]


def load_documents(spark: SparkSession, data_dir: str) -> list[tuple]:
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return [tuple(row) for row in collect_rows(docs_df)]


def words(rng: random.Random, count: int) -> list[str]:
    syllables = "ba ke li mo nu ra se ti vo zu an el ir on".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, num_sentences: int, separator: str = " ") -> str:
    return separator.join(
        " ".join(words(rng, 8)).capitalize() + "." for _ in range(num_sentences)
    )
