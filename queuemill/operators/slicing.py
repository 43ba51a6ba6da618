"""Range-partition a table into slices of similar size, regardless of key skew.

A window function sends all rows of a key to one task. Slices are ranges over the key and sort
columns together, so a key with a third of the rows spans a third of the slices. Boundaries are
sampled, as in ``repartitionByRange``, but embedded in the plan as literals, so every query branch
and retried task assigns a row to the same slice. Sampling affects only load balancing, never
results.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from queuemill.functions.json_text import to_body

_ROWS_PER_SLICE = 2_000_000
_MAX_SLICES = 16_384
_SAMPLES_PER_SLICE = 256
_MAX_SAMPLES = 500_000


@dataclass(frozen=True)
class RangeSlices:
    """A range partitioning of a table into ``count`` contiguous slices.

    ``place`` is a row's sort key: a struct of its ``group`` (the keys) and its sort columns.
    ``cuts`` is the sorted array of ``count - 1`` boundaries, the inclusive lower bounds of all
    slices after the first.
    """

    count: int
    place: Column
    cuts: Column

    def assign(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``, the 0-based index of each row's slice.

        The binary search is unrolled into one projection per step so that Spark can generate
        code for it. The final generator blocks predicate pushdown into the search.
        """
        index = col("_passed")
        search = df.withColumns({"_place": self.place, "_passed": lit(0)})
        for level in reversed(range((self.count - 1).bit_length())):
            go_right = get(self.cuts, index + (2**level - 1)) <= col("_place")
            search = search.withColumn(
                "_passed", index + when(go_right, 2**level).otherwise(0)
            )
        return search.withColumn("_slice", explode(array(index))).drop(
            "_place", "_passed"
        )


def compute_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows_per_slice: int = _ROWS_PER_SLICE,
) -> RangeSlices:
    """Compute slices for ``df``: one per core, or more if they would exceed ``rows_per_slice``.

    Triggers a row count and sorts a bounded-size sample of the key and sort columns.
    """
    sort_key = struct((struct(*keys) if keys else lit(0)).alias("group"), *order_by)
    keys_df = df.select(sort_key.alias("place"))
    row_count = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    target_slices = min(
        max(parallelism, math.ceil(row_count / rows_per_slice)), _MAX_SLICES
    )
    sample_size = min(target_slices * _SAMPLES_PER_SLICE, _MAX_SAMPLES, row_count)
    stride = max(1, math.ceil(sample_size / target_slices))

    sorted_keys = sort_array(collect_list("place"))
    evenly_spaced = F.filter(sorted_keys, lambda _, index: index % stride == 0)
    sample = keys_df.sample(sample_size / max(row_count, 1), seed=0)
    slice_starts = sample.agg(transform(evenly_spaced, to_body)).first()[0]
    bounds = list(dict.fromkeys(slice_starts[1:]))

    # JSON embeds values of any type in the plan, where constant folding makes them one literal.
    literal = from_json(
        lit(f"[{','.join(bounds)}]"), ArrayType(keys_df.schema[0].dataType)
    )
    return RangeSlices(len(bounds) + 1, sort_key, sort_array(literal))
