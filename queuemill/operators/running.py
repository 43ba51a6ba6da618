"""Skew-resistant running sums, maxima and row numbers that split hot keys across tasks.

The window is evaluated separately in each range slice. Only a key that spans a slice boundary
continues into the next slice, so the carry-over is one row per slice and is broadcast.

The input is shuffled once but read several times, mostly for its sort columns alone. Pass a
plain scan, a cached batch or a materialized table, not the result of a join or an aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
)

from queuemill.operators.joins import join_null_safe
from queuemill.operators.slicing import compute_range_slices
from queuemill.sources.formats import single_row_df


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value`` through each row. ``order_by`` must have no ties."""
    addend = coalesce(value, lit(0))

    def add(carry_over: Column, local_sum: Column) -> Column:
        return coalesce(carry_over + local_sum, local_sum)

    return _running_aggregate(
        df, keys, order_by, name, F.sum, addend, add, Window.currentRow
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    name: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running maximum of non-null ``value``, including the current row if ``inclusive``."""
    frame_end = Window.currentRow if inclusive else -1
    return _running_aggregate(
        df, keys, order_by, name, F.max, value, greatest, frame_end
    )


def row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number per key, or a global one if ``keys`` is empty."""
    return running_sum(df, keys, order_by, lit(1), name)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    name: str,
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
    frame_end: int,
) -> DataFrame:
    slices = compute_range_slices(df, keys, order_by)
    sliced = slices.assign(df.withColumn("_value", value))

    # For each boundary, find its key and aggregate that key's rows in the preceding slice.
    boundaries = single_row_df(df.sparkSession).select(
        posexplode(slices.cuts["group"]).alias("_slice", "_group")
    )
    partial_aggs = (
        sliced.select("_slice", slices.place["group"].alias("_group"), "_value")
        .filter(col("_value").isNotNull())
        .filter(col("_group") == get(slices.cuts["group"], "_slice"))
        .unionByName(boundaries, allowMissingColumns=True)
        .groupBy("_slice", "_group")
        .agg(aggregate(col("_value")).alias("_value"))
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carry = partial_aggs.withColumn(
        "_carried", aggregate(col("_value")).over(window)
    ).select(
        (col("_slice") + 1).alias("_slice"),
        *[f"_group.{key}" for key in keys],
        "_carried",
    )

    slice_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    local_aggs = sliced.repartitionById(slices.count, "_slice").withColumn(
        "_local", aggregate(col("_value")).over(slice_window)
    )
    return (
        join_null_safe(local_aggs, broadcast(carry), ["_slice", *keys], "left")
        .withColumn(name, combine(col("_carried"), col("_local")))
        .drop("_slice", "_value", "_local", "_carried")
    )
