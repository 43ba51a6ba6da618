"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its output
is materialized before the next stage runs, so losing an executor recomputes at most part of one
stage. All stages except the last preserve their input columns. Null text, duplicate rows and
missing ``doc_id`` values are handled as each operator documents; none is a reason to drop a row.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, size

from queuemill.llm.corpus import temp_column_name, exclude_documents
from queuemill.llm.jobs import training_labels
from queuemill.llm.line_dedup import remove_repeated_blocks
from queuemill.llm.near_dedup import near_duplicate_groups
from queuemill.llm.packing import pack_documents
from queuemill.llm.secret_scan import mask_secrets
from queuemill.llm.toxicity import score_toxicity, train_toxicity
from queuemill.sources.folders import materialize, materialized
from queuemill.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop documents predicted toxic."""
    scores = score_toxicity(docs, train_toxicity(docs, training_labels(spark, sf_dir)))
    return exclude_documents(docs, materialize(scores.filter(col("predicted") == 1)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks seen in earlier documents and drop any documents left blank as a result."""
    removed_col = temp_column_name()
    should_keep = col("text").rlike(r"\S") | (size(removed_col) == 0)
    return _recompute_n_chars(
        remove_repeated_blocks(docs, report=removed_col)
        .filter(should_keep)
        .drop(removed_col)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep only the document with the smallest ID in each near-duplicate group."""
    return exclude_documents(docs, near_duplicate_groups(docs).filter("NOT kept"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials in the document text."""
    return _recompute_n_chars(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token IDs and position in its sequence."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_copies),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, last_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in cleaning_stages:
            # Release each stage's input as soon as its output is materialized.
            with stack.pop_all():
                docs = stack.enter_context(materialized(stage(spark, docs, sf_dir)))
        return materialize(last_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, for rows with non-null text."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))
