"""A trigram inverted index, with Boolean queries derived from regular expressions.

Based on Cox, "Regular expression matching with a trigram index", 2012. A query is a prefilter:
every text that matches the regex also satisfies the query. Trigrams are lowercase.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    explode,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from queuemill.llm.corpus import sanitize_text

# Maximum number of exact strings to expand a subexpression into before using a query instead.
_MAX_EXACT_STRINGS = 8


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query. A query with no trigrams matches every text."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds_for(self, trigrams: Column) -> Column:
        """Return a predicate that tests whether the ``trigrams`` array satisfies the query."""
        predicates = [
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds_for(trigrams)
            )
            for term in self.terms
        ]
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, lit(self.needs_all))


_MATCH_ALL = TrigramQuery(True, ())

# Analysis result for a subexpression: either the exact strings it matches or a trigram query.
_RegexInfo = frozenset[str] | TrigramQuery


def trigram_query(pattern: str) -> TrigramQuery:
    """Compile a regex to a trigram query. Java-only syntax falls back to a match-all query."""
    try:
        return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except re.error:
        return _MATCH_ALL


def trigram_postings(
    docs: DataFrame, allowlist: Collection[str] | None = None
) -> DataFrame:
    """Build the index, with one (``trigram``, ``doc_id``) row per distinct trigram per document.

    The full index supports any regex. For known patterns, pass their trigrams as ``allowlist``.
    """
    lowercased = docs.select("doc_id", lower(sanitize_text()).alias("text"))
    if allowlist is None:
        trigrams = array_distinct(regexp_extract_all("text", lit("(?s)(?=(...))."), 1))
    else:
        matches = [
            when(col("text").contains(trigram), trigram)
            for trigram in sorted(allowlist)
        ]
        trigrams = array_compact(array(*matches).cast("array<string>"))
    return lowercased.select(explode(trigrams).alias("trigram"), "doc_id")


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    exact_strings, required = frozenset([""]), []
    for info in (_analyze_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            required += [_as_query(exact_strings), info]
            exact_strings = frozenset([""])
        elif len(exact_strings) * len(info) > _MAX_EXACT_STRINGS:
            required.append(_as_query(exact_strings))
            exact_strings = info
        else:
            exact_strings = frozenset(
                left + right for left in exact_strings for right in info
            )
    if not required:
        return exact_strings
    return TrigramQuery(
        True, tuple(q for q in (*required, _as_query(exact_strings)) if q.trigrams)
    )


def _analyze_node(opcode, value) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return frozenset([chr(value).lower()])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([""])
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = value
            if min_repeats:
                return _as_query(_analyze_sequence(body))
            if max_repeats == 1:
                return _analyze_alternation([frozenset([""]), _analyze_sequence(body)])
    return _MATCH_ALL


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(isinstance(branch, frozenset) for branch in branches):
        return frozenset().union(*branches)
    return _any_of([_as_query(branch) for branch in branches])


def _any_of(queries: list[TrigramQuery]) -> TrigramQuery:
    return (
        TrigramQuery(False, tuple(queries))
        if all(q.trigrams for q in queries)
        else _MATCH_ALL
    )


def _as_query(info: _RegexInfo) -> TrigramQuery:
    if isinstance(info, TrigramQuery):
        return info
    return _any_of(
        [TrigramQuery(True, _covering_trigrams(literal)) for literal in sorted(info)]
    )


def _covering_trigrams(literal: str) -> tuple[str, ...]:
    """Return the fewest trigrams that cover a literal. More overlap adds little selectivity."""
    starts = [min(start, len(literal) - 3) for start in range(0, len(literal), 3)]
    return tuple(literal[start : start + 3] for start in starts if start >= 0)
