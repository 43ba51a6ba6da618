"""Detecting and masking credentials in text using only Spark SQL.

Each rule's regex is compiled to a Boolean query on a trigram index, and runs only on documents
whose postings satisfy that query. A rule with no required trigrams runs on every document.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from queuemill.functions.binding import let
from queuemill.llm.arrays import prefix_scan
from queuemill.llm.corpus import broadcast_if_small, temp_column_name, sanitize_text
from queuemill.llm.trigrams import TrigramQuery, trigram_postings, trigram_query
from queuemill.sources.folders import materialize

_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, kind: string, secret_start: int, end: int>>"
)


@dataclass(frozen=True)
class SecretRule:
    """A detection rule defined by a Java regex, which must never match the empty string.

    The capture group ``group`` holds the secret and must end where the match ends. A match is
    dropped if its secret is shorter than ``least_length`` characters.
    """

    kind: str
    pattern: str
    least_length: int = 0
    group: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        least_length=12,
        group=2,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", "[0-9a-f]{16,}"),
)

# Documented formats of private keys, JWTs, service tokens and passwords in URLs.
SECRET_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]+-----)?",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer ([\w.~+/=-]{20,})", group=1),
    SecretRule("github", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[a-z]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"(?<!\w)AIza[\w-]{35}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@\[\]]++)(?=@)", group=1),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    postings: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Return ``docs`` with detected secrets in the column ``name``, replacing it if it exists.

    The column lists each rule's leftmost non-overlapping matches, sorted by ``start`` and then by
    rule order (``rank``). Each match also has its ``kind`` and the secret's ``secret_start`` and
    ``end``. Positions are 0-based code point offsets, and ``end`` is exclusive.

    ``postings`` may be a precomputed index from :func:`trigram_postings`. A null or empty text has
    no secrets. Duplicate rows and rows with a null ``doc_id`` are scanned normally.

    Texts may be any length, other columns may have any name, and empty input returns no rows.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    join_key = temp_column_name()
    may_match_col = temp_column_name()
    candidates = materialize(_find_candidates(docs, queries, postings)).toDF(
        join_key, may_match_col
    )
    joined = docs.join(
        broadcast_if_small(candidates), col("doc_id").eqNullSafe(col(join_key)), "left"
    )

    spans = []
    for rank, (rule, query) in enumerate(zip(rules, queries)):
        is_candidate = col(may_match_col)[rank] if query.trigrams else lit(True)
        spans.append(when(is_candidate, _find_match_spans(sanitize_text(), rule, rank)))
    all_spans = flatten(array_compact(array(*spans).cast(f"array<{_SPANS_SCHEMA}>")))
    return joined.withColumn(name, sort_array(all_spans)).drop(join_key, may_match_col)


def mask_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text``, or run of overlapping secrets, with ``mask``.

    Null texts, texts without secrets and all other columns are left unchanged.
    """
    secrets_col = temp_column_name()
    masked = let(
        col(secrets_col), lambda spans: _mask_spans(sanitize_text(), spans, mask)
    )
    scanned = find_secrets(docs, rules, name=secrets_col)
    return scanned.withColumn("text", coalesce(masked, "text")).drop(secrets_col)


def _find_candidates(
    docs: DataFrame, queries: Sequence[TrigramQuery], postings: DataFrame | None
) -> DataFrame:
    """Find candidate documents for all queries in one pass by grouping postings by document."""
    query_trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    if postings is None:
        postings = trigram_postings(docs, query_trigrams)
    predicates = [
        query.holds_for(col("trigrams")) & bool(query.trigrams) for query in queries
    ]
    return (
        postings.filter(col("trigram").isin(query_trigrams))
        .groupBy("doc_id")
        .agg(collect_set("trigram").alias("trigrams"))
        .select("doc_id", array(*predicates).cast("array<boolean>").alias("may_match"))
        .filter(array_contains("may_match", True))
    )


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Return a rule's spans, computed from match and gap lengths, or null if nothing matches."""

    def get_lengths(texts: Column) -> Column:
        return transform(texts, lambda part: length(part))

    def get_group_lengths(group: int) -> Column:
        return get_lengths(regexp_extract_all(text, lit(rule.pattern), group))

    def build_span(match: Column) -> Column:
        end = match["end"]
        return struct(
            end - match["size"],
            lit(rank),
            lit(rule.kind),
            end - match["secret_size"],
            end,
        )

    def locate_matches(sizes: Column) -> Column:
        gaps = F.slice(get_lengths(split(text, rule.pattern)), 1, F.size(sizes))
        matches = arrays_zip(
            sizes.alias("size"),
            (get_group_lengths(rule.group) if rule.group else sizes).alias(
                "secret_size"
            ),
            prefix_scan(zip_with(gaps, sizes, lambda gap, size: gap + size)).alias(
                "end"
            ),
        ).cast("array<struct<size: int, secret_size: int, end: int>>")
        valid_matches = F.filter(
            matches, lambda match: match["secret_size"] >= rule.least_length
        )
        return when(
            F.size(sizes) > 0, transform(valid_matches, build_span).cast(_SPANS_SCHEMA)
        )

    return let(get_group_lengths(0), locate_matches)


def _mask_spans(text: Column, secrets: Column, mask: str) -> Column:
    """Return the text with its secrets masked, or null if it has none."""

    def build_masked_text(inputs: Column) -> Column:
        chars = inputs["chars"]
        running_max_end = inputs["reach"]

        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def emit_gap_and_mask(start: Column, index: Column) -> Column:
            prev_end = coalesce(get(running_max_end, index - 1), lit(0))
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(mask))
            )

        tail = slice_text(element_at(running_max_end, -1), F.size(chars))
        return concat(
            array_join(transform(inputs["starts"], emit_gap_and_mask), ""), tail
        )

    def prepare_inputs(spans: Column) -> Column:
        return struct(
            split(text, "").alias("chars"),
            spans["start"].alias("starts"),
            prefix_scan(spans["end"], greatest).alias("reach"),
        )

    def to_secret_span(span: Column) -> Column:
        return struct(span["secret_start"].alias("start"), span["end"].alias("end"))

    spans = sort_array(transform(secrets, to_secret_span))
    return when(F.size(secrets) > 0, let(let(spans, prepare_inputs), build_masked_text))
