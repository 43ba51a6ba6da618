"""Jobs that run each operator on a full table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from queuemill.llm.corpus import sanitize_text
from queuemill.llm.exact_dedup import exact_duplicate_groups
from queuemill.llm.extraction import extract_main_text
from queuemill.llm.line_dedup import remove_repeated_blocks
from queuemill.llm.minhash import SimilarityConfig
from queuemill.llm.near_dedup import near_duplicate_groups
from queuemill.llm.packing import pack_documents
from queuemill.llm.pieces import PieceModel, encode_pieces
from queuemill.llm.secret_scan import BASE_RULES, find_secrets
from queuemill.llm.toxicity import score_toxicity, train_toxicity
from queuemill.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from queuemill.sources.tables import read_table

# Crawl-specific allow and block rules for hosts and paths.
CRAWL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# DuckDB SQL equivalent of group_exact_copies.
EXACT_DUPLICATES_SQL = """
    SELECT
        doc_id,
        max(doc_id) OVER copies AS keep_id,
        count(*) OVER copies AS group_size,
        doc_id = max(doc_id) OVER copies AS kept,
        sha256(lowered) AS text_sha256
    FROM (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS lowered
        FROM documents
    )
    WINDOW copies AS (PARTITION BY lowered)"""


def plan_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each segment."""
    return pack_documents(read_table(spark, data_dir, "documents"), keep_ids=False)


def round_trip_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and decode them back to text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, PieceModel.load(), decode_again=True)
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_ids"), "decoded"
    )


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that already appear in an earlier document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_chars = length(sanitize_text()).cast("long")
    return remove_repeated_blocks(docs).withColumn("n_chars", n_chars)


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate classifiers."""
    return crc32(doc_id.cast("string")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "shared_lines")


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 80%."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(width=4)
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the crawl rules, falling back to keywords in its URL."""
    return classify_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of credentials in each document without exposing their values.

    ``spans`` lists all findings as ``kind:start:end``. Findings from the base rules are also
    counted by kind and hashed into ``base_sha256``, so scans stay comparable as rules are added.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII case."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))
