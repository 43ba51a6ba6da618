"""Lag and lead over a global ordering, without sorting the table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    lag,
    lead,
    posexplode,
    when,
)

from queuemill.operators.slicing import compute_range_slices

_ROWS_PER_SLICE = 10_000


def with_neighbours(
    df: DataFrame, order_by: Sequence[str], value: Column, cyclic: bool = False
) -> DataFrame:
    """Add ``previous`` and ``following``, the lag and lead of ``value`` in the global order.

    They are null at the ends of the ordering, or wrap around if ``cyclic``. Rows are shuffled once
    into evenly sized range slices, and each slice also gets a copy of the adjacent row on either
    side. The sort columns alone are read beforehand, so ``df`` should be a projection of a scan.
    """
    slices = compute_range_slices(df, [], order_by, _ROWS_PER_SLICE)
    sliced = slices.assign(df)

    # This window has one row per slice, and the number of slices is bounded.
    slice_window = Window.partitionBy(col("_first.group")).orderBy("_slice")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prev_slice = lag("_slice").over(slice_window)
    next_slice = lead("_slice").over(slice_window)
    if cyclic:
        prev_slice = coalesce(prev_slice, F.max("_slice").over(full_window))
        next_slice = coalesce(next_slice, F.min("_slice").over(full_window))
    slice_bounds = (
        sliced.groupBy("_slice")
        .agg(F.min(slices.place).alias("_first"), F.max(slices.place).alias("_last"))
        .withColumns({"_before": prev_slice, "_after": next_slice})
    )

    # Also copy a slice's last row to the next one's start, and its first to the previous one's end.
    target_slices = array(
        when(slices.place == col("_last"), col("_after")),
        col("_slice"),
        when(slices.place == col("_first"), col("_before")),
    )
    row_window = Window.partitionBy("_visited").orderBy("_seat", *order_by)
    neighbours = {
        "previous": lag(value).over(row_window),
        "following": lead(value).over(row_window),
    }
    return (
        sliced.join(broadcast(slice_bounds), "_slice")
        .select(*df.columns, posexplode(target_slices).alias("_seat", "_visited"))
        .filter(col("_visited").isNotNull())
        .repartitionById(slices.count, "_visited")
        .withColumns(neighbours)
        .filter(col("_seat") == 1)
        .drop("_seat", "_visited")
    )
