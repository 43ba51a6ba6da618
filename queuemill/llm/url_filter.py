"""Classify pages by URL using host and path rules, falling back to a weighted vocabulary."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

from queuemill.llm.batches import BatchTransform, map_batches
from queuemill.llm.corpus import sanitize_text

ALLOW = "allow"
BLOCK = "block"

# Terms for which a single match indicates pornography, gambling, drugs or piracy.
STRICT_TERMS = (
    *("porn", "porno", "xxx", "hentai", "camgirls", "sexcam", "escorts"),
    *("casino", "casinos", "sportsbook", "viagra", "cialis", "warez", "keygen"),
)

# Weighted terms used by those sites, ad networks and link farms, but also by legitimate sites.
SOFT_TERMS = {
    **dict.fromkeys(("adult", "sex", "nude", "erotic", "spam", "betting", "payday"), 3),
    **dict.fromkeys(
        ("bet", "bets", "poker", "slots", "jackpot", "pills", "replica"), 3
    ),
    **dict.fromkeys(
        ("ads", "adserver", "track", "tracker", "popup", "pharmacy", "dating"), 2
    ),
    **dict.fromkeys(("cheap", "bonus", "loans", "torrent", "crack", "backlinks"), 2),
    **dict.fromkeys(
        ("free", "win", "hot", "girls", "buy", "click", "cash", "farm", "x"), 1
    ),
}


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, limited to the ``path`` prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms. A URL is blocked by any ``strict`` term, or by at least
    ``least_soft_terms`` distinct ``soft`` terms with total weight >= ``least_soft_weight``.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, int] = field(default_factory=SOFT_TERMS.copy)
    least_soft_terms: int = 2
    least_soft_weight: int = 4


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Vocabulary = Vocabulary()
) -> DataFrame:
    """Allow or block each row's ``url``, without a shuffle.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, the distinct ``strict_terms``
    and ``soft_terms`` matched, and the total ``soft_weight``. The host extends from the first
    ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path continues to a ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the
    vocabulary applies. Terms are matched case-insensitively against the full percent-decoded URL
    and must not be adjacent to a letter, so ``sussex`` has no matches. Duplicate rows and rows
    with a null ``page_id`` are classified normally.

    URL length is unrestricted, other columns are ignored, and empty input returns no rows.
    """
    term_matches = map_batches(
        pages.select("page_id", sanitize_text("url")),
        partial(_make_term_counter, vocabulary),
        """page_id BIGINT, url STRING, strict_terms ARRAY<STRING>, soft_terms ARRAY<STRING>,
        soft_weight BIGINT""",
    )
    host, path = (
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)

    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == BLOCK, rule.name)
    ):
        rule_struct = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = coalesce(
            when(rule.fits(col("host"), col("path")), rule_struct), matched_rule
        )
    is_blocked = (size("strict_terms") > 0) | (
        (size("soft_terms") >= vocabulary.least_soft_terms)
        & (col("soft_weight") >= vocabulary.least_soft_weight)
    )
    return term_matches.withColumns({"host": host, "path": path}).select(
        "page_id",
        "host",
        "path",
        matched_rule["rule"].alias("rule"),
        coalesce(
            matched_rule["verdict"], when(is_blocked, BLOCK).otherwise(ALLOW)
        ).alias("verdict"),
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def _make_term_counter(vocabulary: Vocabulary) -> BatchTransform:
    strict_terms = set(vocabulary.strict)
    automaton = ahocorasick.Automaton()
    for term in (*strict_terms, *vocabulary.soft):
        automaton.add_word(term, term)
    automaton.make_automaton()

    def find_terms(url: str) -> set[str]:
        padded = f" {unquote(url).lower()} "
        return {
            term
            for end_index, term in (automaton.iter(padded) if len(automaton) else ())
            if not (
                padded[end_index - len(term)].isalpha()
                or padded[end_index + 1].isalpha()
            )
        }

    def count_terms(batch: pa.RecordBatch) -> dict:
        matches = [find_terms(url) for url in batch["url"].to_pylist()]
        soft_matches = [sorted(terms - strict_terms) for terms in matches]
        return {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "strict_terms": [sorted(terms & strict_terms) for terms in matches],
            "soft_terms": soft_matches,
            "soft_weight": [
                sum(vocabulary.soft[term] for term in terms) for terms in soft_matches
            ],
        }

    return count_terms
