"""Array expressions that scale to the large arrays produced by very long documents."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    floor,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
)

from queuemill.functions.binding import let


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running sums (or maxima, with ``greatest``) of non-negative values in O(n log n)."""

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
        strides = transform(levels, lambda level: F.pow(lit(2), level).cast("int"))
        return aggregate(strides, values, combine_at_stride)

    def combine_at_stride(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, idx: combine(x, coalesce(get(acc, idx - stride), lit(0)))
        )

    return let(values, scan)


def split_after(items: Column, is_group_end: Callable[[Column], Column]) -> Column:
    """Split an array into consecutive subarrays after each item that matches ``is_group_end``."""

    def split(items: Column) -> Column:
        def get_end_offset(item: Column, idx: Column) -> Column:
            return when(is_group_end(item) | (idx == size(items) - 1), idx + 1)

        def slice_group(ends: Column, idx: Column) -> Column:
            start = coalesce(get(ends, idx - 1), lit(0))
            return F.slice(items, start + 1, ends[idx] - start)

        ends = F.filter(transform(items, get_end_offset), lambda end: end.isNotNull())
        return let(
            ends, lambda ends: transform(ends, lambda _, idx: slice_group(ends, idx))
        )

    return let(items, split)
