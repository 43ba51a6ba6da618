"""Pushdown predicates that let Parquet scans skip stored rows irrelevant to a batch.

They allow false positives but never false negatives, so they affect performance, not results.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    substring,
    unix_date,
    xxhash64,
)

_MAX_LISTED_DATES = 50_000
_MAX_RANGES = 16
_PREFIX_LENGTHS = (0, 1, 2, 3, 4, 5, 6, 8, 10, 12, 16)
_NUM_BUCKETS = 2**15
_MAX_BUCKET_RANGES = 64


def date_range_filter(
    df: DataFrame,
    date_col: str,
    start_col: str,
    end_col: str | None = None,
    margin_days: int = 0,
) -> Column:
    """Build a predicate for stored rows within ``margin_days`` of any ``date_col`` in ``df``.

    Each stored row covers the date range from ``start_col`` to ``end_col``.
    """
    date_rows = df.select(unix_date(date_col)).distinct().take(_MAX_LISTED_DATES + 1)
    if len(date_rows) > _MAX_LISTED_DATES:
        return lit(True)
    days = {day for (day,) in date_rows}
    predicate = col(start_col).isNull() if None in days else lit(False)
    for first_day, last_day in _covering_ranges(sorted(days - {None})):
        start = date_from_unix_date(lit(first_day - margin_days))
        end = date_from_unix_date(lit(last_day + margin_days))
        predicate |= (col(end_col or start_col) >= start) & (col(start_col) <= end)
    return predicate


def key_range_filter(df: DataFrame, key_col: str) -> Column:
    """Build a predicate on the string column ``key_col`` from a few ranges that cover ``df``.

    Keys are grouped by the longest prefix that keeps the estimated range count within the limit,
    so an outlier key gets its own range instead of widening another.
    """
    key = col(key_col)
    prefixes = [substring(key, 1, length) for length in _PREFIX_LENGTHS]
    counts = df.agg(
        *[approx_count_distinct(prefix, 0.2) for prefix in prefixes]
    ).first()
    candidates = [
        prefix for prefix, count in zip(prefixes, counts) if count <= _MAX_RANGES
    ]
    min_max_aggs = F.min(key).cast("binary"), F.max(key).cast("binary")
    predicate = lit(False)
    for _, *bounds in (
        df.groupBy(candidates[-1].cast("binary")).agg(*min_max_aggs).collect()
    ):
        lower, upper = (lit(bound).cast("string") for bound in bounds)
        predicate |= key.isNull() if bounds[0] is None else key.between(lower, upper)
    return predicate


def hash_bucket(key: Column | str) -> Column:
    """Return a hash bucket to prefix a key whose sort order gives no update locality."""
    return pmod(xxhash64(key), lit(_NUM_BUCKETS)).cast("short")


def bucket_filter(df: DataFrame, bucket: str) -> Column:
    """Build a predicate covering the ``bucket`` values in ``df`` (see :func:`hash_bucket`)."""
    buckets = sorted(
        bucket_id for (bucket_id,) in df.select(bucket).distinct().collect()
    )
    ranges = [
        f"{bucket} BETWEEN {a}S AND {b}S"
        for a, b in _covering_ranges(buckets, _MAX_BUCKET_RANGES)
    ]
    return expr(" OR ".join(ranges) or "false")


def _covering_ranges(
    values: list[int], max_ranges: int = _MAX_RANGES
) -> list[tuple[int, int]]:
    """Cover ascending values with at most ``max_ranges`` ranges, splitting at the widest gaps."""
    gaps = [
        (prev, curr) for prev, curr in itertools.pairwise(values) if curr - prev > 1
    ]
    widest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
    bounds = [*values[:1], *itertools.chain(*sorted(widest_gaps)), *values[-1:]]
    return list(itertools.batched(bounds, 2))
