"""Exact top-N, percentiles and medians for groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, row_number, when

from queuemill.operators.joins import join_null_safe
from queuemill.operators.slicing import compute_range_slices
from queuemill.sources.folders import materialize

# Maps a group's size to a 1-based position within the group.
Rank = Callable[[Column], Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``position``.

    Spark applies the limit in each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a large group is never shuffled in full.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def percentile_rank(percent: int) -> Rank:
    """Return the ``Rank`` for a nearest-rank percentile: ``ceil(size * percent / 100)``."""
    return lambda size: call_function("div", size * percent + 99, lit(100))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Rank],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per group, with a column for the value at each requested rank.

    ``value_col`` must not contain nulls. ``weight`` names an optional frequency weight column.
    Per-slice counts identify the range slices containing the requested ranks, and only those are
    sorted. The input is read several times, so pass a plain scan or a materialized table.
    """
    slices = compute_range_slices(df, keys, [value_col])
    slice_keys = [*keys, "_slice"]
    row_weight = col(weight) if weight else lit(1)
    sliced = slices.assign(df.select(*keys, value_col, row_weight.alias("_weight")))
    weight_sum = F.sum("_weight")
    positions = {name: rank(col("_size")) for name, rank in ranks.items()}

    group_window = Window.partitionBy(*keys)
    slice_counts = sliced.groupBy(*slice_keys).agg(weight_sum.alias("_weight"))
    slice_counts = slice_counts.withColumns(
        {
            "_before": weight_sum.over(group_window.orderBy("_slice")) - col("_weight"),
            "_size": weight_sum.over(group_window),
        }
    )
    has_rank = [
        (position - col("_before")).between(1, col("_weight"))
        for position in positions.values()
    ]
    target_slices = materialize(
        slice_counts.filter(reduce(operator.or_, has_rank)).drop("_weight")
    )

    value_counts = (
        join_null_safe(sliced, target_slices, slice_keys)
        .groupBy(*slice_keys, "_before", "_size", value_col)
        .agg(weight_sum.alias("_weight"))
    )
    cumsum = col("_before") + weight_sum.over(
        Window.partitionBy(*slice_keys).orderBy(value_col)
    )
    aggregations = [
        F.min(when(col("_reached") >= position, col(value_col))).alias(name)
        for name, position in positions.items()
    ]
    return value_counts.withColumn("_reached", cumsum).groupBy(*keys).agg(*aggregations)


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    name: str,
    weight: str | None = None,
) -> DataFrame:
    """Compute each group's exact median, averaging the two middle values for an even count."""
    middle_ranks = {
        "_low": percentile_rank(50),
        "_high": lambda size: call_function("div", size, lit(2)) + 1,
    }
    bounds = values_at_ranks(df, keys, value_col, middle_ranks, weight)
    return bounds.select(
        *keys, ((col("_low").cast("double") + col("_high")) / 2).alias(name)
    )
