"""W3C trace context: ``<version>-<trace id>-<span id>-<flags>`` in lower-case hex."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, right, struct, substring, when

_TRACEPARENT_PATTERN = r"\A[0-9a-f]{2}-[0-9a-f]{32}-[0-9a-f]{16}-[0-9a-f]{2}\z"


def is_valid_traceid(traceid: Column) -> Column:
    """Check whether a trace ID is 32 lower-case hex digits and not all zeros."""
    return traceid.rlike(r"\A(?!0{32})[0-9a-f]{32}\z")


def format_traceparent(traceid: Column | str, spanid: Column | str) -> Column:
    """Build a traceparent with the sampled flag set, or return null if either ID is null."""
    return concat(lit("00-"), traceid, lit("-"), spanid, lit("-01"))


def parse_traceparent(traceparent: Column) -> Column:
    """Return a struct of ``traceid``, ``spanid`` and ``sampled``, or null for malformed input."""
    parts = struct(
        substring(traceparent, 4, 32).alias("traceid"),
        substring(traceparent, 37, 16).alias("spanid"),
        substring(traceparent, 55, 1).isin(*"13579bdf").alias("sampled"),
    )
    return when(traceparent.rlike(_TRACEPARENT_PATTERN), parts)


def matches_traceid(traceparent: Column, traceid: Column) -> Column:
    """Check whether a traceparent has version 00, the given trace ID, a span ID and flags."""
    span_and_flags = right(traceparent, lit(20))
    return span_and_flags.rlike(r"\A-[0-9a-f]{16}-[0-9a-f]{2}\z") & (
        traceparent == concat(lit("00-"), traceid, span_and_flags)
    )
