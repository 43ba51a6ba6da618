"""Exact deduplication using content-defined chunking, in pure Spark SQL.

Each text is split at content-defined boundaries and each chunk is hashed. A single aggregation
over the distinct chunks compares them byte for byte to detect hash collisions, which are then
disambiguated. A text's manifest (the ``recipe`` column) is its ordered list of chunk IDs, so two
manifests are equal if and only if the texts are. Only manifests are compared: full texts are never
shuffled, and each chunk is shuffled at most once per task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sha2,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from queuemill.llm.arrays import split_after
from queuemill.llm.corpus import sanitize_text
from queuemill.sources.folders import materialize, materialized

# Matches text through the next period or newline, capped at 1024 characters.
_SEGMENT_PATTERN = r"(?s)[^.\n]{0,1023}.?"


def exact_duplicate_groups(
    docs: DataFrame, chunk_bytes: int = 2048, digest_bits: int = 64
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, keeping the largest ``doc_id``.

    Returns one row per input row with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lowercased text. Null and empty texts form one group.
    Duplicate rows are counted individually, and all are kept if they have the largest ID. A row
    with a null ``doc_id`` is kept only if every ID in its group is null. ``chunk_bytes`` (the
    target chunk size) and ``digest_bits`` affect performance only.

    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    chunked = (
        docs.select("doc_id", sanitize_text())
        .select("doc_id", _lower_ascii(text).alias("text"))
        .select(
            "doc_id",
            sha2(text, 256).alias("text_sha256"),
            content_defined_chunks(text, chunk_bytes).alias("chunk"),
        )
        .withColumn(
            "digest", transform("chunk", lambda chunk: _digest(chunk, digest_bits))
        )
        .withColumn("row", monotonically_increasing_id())
    )
    with materialized(chunked) as stored_chunks:
        manifests = materialize(_build_chunk_manifests(stored_chunks))

    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicate_groups = materialize(groups.filter(col("group_size") > 1))
    keep_id = coalesce("keep_id", "doc_id")
    return manifests.join(duplicate_groups, "recipe", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "text_sha256",
    )


def content_defined_chunks(text: Column, chunk_bytes: int) -> Column:
    """Split a text into chunks of about ``chunk_bytes``. Edits affect only nearby boundaries.

    A chunk ends after a sentence or line whose hash modulo ``chunk_bytes`` is less than its byte
    length, so every byte is equally likely to trigger a boundary.
    """

    def is_boundary(segment: Column) -> Column:
        return pmod(xxhash64(segment), lit(chunk_bytes)) < octet_length(segment)

    segments = array_remove(regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0), "")
    return transform(
        split_after(segments, is_boundary), lambda parts: array_join(parts, "")
    )


def _lower_ascii(text: Column) -> Column:
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _digest(chunk: Column, bits: int) -> Column:
    return shiftrightunsigned(xxhash64(chunk), 64 - bits)


def _build_chunk_manifests(chunked: DataFrame) -> DataFrame:
    """Build each row's list of (digest, variant) chunk IDs. Variant is 0 unless digests collide."""
    chunks = chunked.select("row", posexplode(arrays_zip("digest", "chunk"))).select(
        "row", "pos", "col.*"
    )
    digest_window = Window.partitionBy("digest").orderBy("chunk")
    distinct = chunks.select("digest", "chunk").distinct()
    collisions = materialize(
        distinct.groupBy("digest").count().filter("count > 1").select("digest")
    )

    variants = lit(None).cast("map<int, int>")
    if not collisions.isEmpty():
        colliding_chunks = materialize(chunks.join(collisions, "digest", "left_semi"))
        numbered = colliding_chunks.select("digest", "chunk").distinct()
        numbered = materialize(
            numbered.withColumn("variant", row_number().over(digest_window))
        )
        variant_by_pos = map_from_entries(collect_list(struct("pos", "variant")))
        per_row = colliding_chunks.join(numbered, ["digest", "chunk"]).groupBy("row")
        chunked = chunked.join(
            per_row.agg(variant_by_pos.alias("variants")), "row", "left"
        )
        variants = col("variants")

    def build_chunk_id(digest: Column, pos: Column) -> Column:
        variant = coalesce(try_element_at(variants, pos), lit(0))
        return struct(digest.alias("digest"), variant.alias("variant"))

    manifest = transform("digest", build_chunk_id).alias("recipe")
    return chunked.select("doc_id", "text_sha256", manifest)
