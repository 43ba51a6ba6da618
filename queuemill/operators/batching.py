"""Group ordered arrivals into batches bounded by a row count and a time limit.

Each batch's start depends on the previous one, so batching is a sequential scan of each queue.
To parallelize the scan, rows are numbered and split into blocks. A block's first batch starts
within its first ``max_rows`` rows, at what we call its entry offset. Each block independently
maps every possible entry offset to the entry offset of the next block. Composing these small
maps gives every block its actual entry offset, after which all blocks are scanned in parallel.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    call_function,
    col,
    explode,
    lit,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from queuemill.operators.joins import join_null_safe
from queuemill.operators.running import row_numbers
from queuemill.sources.folders import materialize

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def assign_batches(
    arrivals: DataFrame,
    keys: Sequence[str],
    max_rows: int,
    time_limit_us: int,
    block_rows: int = 50_000,
) -> DataFrame:
    """Batch each key's rows, ordered by ``arrived_at`` and then the unique ``arrival_id``.

    A batch starts at the first unassigned row and includes the rows that arrive less than
    ``time_limit_us`` after it, up to ``max_rows`` in total. Returns the keys, a 1-based
    ``batch_no``, the first row's ``arrived_at`` and ``arrival_id``, and the batch's ``size``.
    """
    if max_rows < 1 or time_limit_us < 1:
        raise ValueError("both limits must be positive")
    rule = _BatchingRule(max_rows, time_limit_us, max(block_rows, max_rows))
    events = arrivals.select(
        *keys, unix_micros("arrived_at").alias("time"), "arrival_id"
    )
    blocks = materialize(_assign_overlapping_blocks(events, keys, rule))

    block_key = [*keys, "block"]
    with_offsets = join_null_safe(
        blocks, _compute_entry_offsets(blocks, keys, rule), block_key, "left"
    )
    with_offsets = with_offsets.select(*block_key, "time", "arrival_id", "entry")
    schema = with_offsets.selectExpr(
        "*", "0 AS size", "0L AS number"
    ).schema.toNullable()
    batch_starts = materialize(
        with_offsets.groupBy(*block_key).applyInArrow(rule.opener_finder(), schema)
    )

    # Each window partition has only one row per block.
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy("block"))
    counts = (
        batch_starts.groupBy(*block_key)
        .count()
        .withColumn("earlier", running_total - col("count"))
    )
    return join_null_safe(batch_starts, counts, block_key).select(
        *keys,
        (col("earlier") + col("number")).alias("batch_no"),
        timestamp_micros("time").alias("arrived_at"),
        "arrival_id",
        "size",
    )


@dataclass(frozen=True)
class _BatchingRule:
    """The batching rule, applied to one block plus the overlapping rows of the next."""

    max_rows: int
    time_limit_us: int
    block_rows: int

    def successors(self, times: np.ndarray) -> np.ndarray:
        """For each row, return the next batch's start index if a batch started at that row."""
        timeout_indices = np.searchsorted(times, times + self.time_limit_us)
        return np.minimum(timeout_indices, np.arange(len(times)) + self.max_rows)

    def exit_finder(self):
        """Build a UDF that emits one row mapping a block's entry offsets to the next block's."""

        def find_exit_offsets(block: pa.Table) -> pa.Table:
            jumps = np.arange(self.block_rows + self.max_rows)
            successors = self.successors(np.sort(block["time"].to_numpy()))
            jumps[: self.block_rows] = successors[: self.block_rows]
            while jumps[: self.max_rows].min() < self.block_rows:
                jumps = jumps[jumps]
            exit_offsets = pa.array(
                [jumps[: self.max_rows] - self.block_rows], pa.list_(pa.int32())
            )
            return block.slice(0, 1).append_column("entries", exit_offsets)

        return find_exit_offsets

    def opener_finder(self):
        """Build a UDF that emits each batch's first row, size and number within a block."""

        def find_batch_starts(block: pa.Table) -> pa.Table:
            block = block.sort_by([("time", "ascending"), ("arrival_id", "ascending")])
            successors = self.successors(block["time"].to_numpy()).tolist()
            block_end = min(self.block_rows, len(block))
            boundaries = [block["entry"][0].as_py() or 0]
            while boundaries[-1] < block_end:
                boundaries.append(successors[boundaries[-1]])
            return (
                block.take(np.array(boundaries)[:-1])
                .append_column("size", pa.array(np.diff(boundaries), pa.int32()))
                .append_column("number", pa.array(np.arange(1, len(boundaries))))
            )

        return find_batch_starts


def _assign_overlapping_blocks(
    events: DataFrame, keys: Sequence[str], rule: _BatchingRule
) -> DataFrame:
    """Assign rows to blocks, copying each block's first ``max_rows`` rows to the previous block."""
    index = col("number") - 1
    block_id = call_function("div", index, lit(rule.block_rows))
    is_overlap = (block_id > 0) & (index % rule.block_rows < rule.max_rows)
    block_ids = when(is_overlap, array(block_id, block_id - 1)).otherwise(
        array(block_id)
    )
    return (
        row_numbers(events, keys, ["time", "arrival_id"], "number")
        .withColumn("block", explode(block_ids))
        .withColumn("offset", index - col("block") * rule.block_rows)
        .drop("number")
    )


def _compute_entry_offsets(
    blocks: DataFrame, keys: Sequence[str], rule: _BatchingRule
) -> DataFrame:
    """Compute the first batch's start offset for every block except the first of each key.

    ``entries`` maps each possible entry offset ``distance`` blocks earlier to this block's entry
    offset. Composing it with that earlier block's map doubles the distance (pointer jumping). A
    map has converged once all its values are equal; a single gap in arrivals is enough for this.
    """
    block_key = [*keys, "block"]
    non_final_blocks = blocks.filter(col("offset") == rule.block_rows).select(
        *block_key
    )
    times = join_null_safe(
        blocks.select(*block_key, "time"), non_final_blocks, block_key, "left_semi"
    )
    schema = StructType(
        [*times.schema, StructField("entries", ArrayType(IntegerType()))]
    )
    exit_offsets = times.groupBy(*block_key).applyInArrow(rule.exit_finder(), schema)

    entries = col("entries")
    initial_entries = when(col("block") == 0, F.slice(entries, 1, 1)).otherwise(entries)
    offset_maps = materialize(
        exit_offsets.select(
            *keys, (col("block") + 1).alias("block"), initial_entries.alias("entries")
        )
    )
    has_converged = array_min(entries) == array_max(entries)
    distance = 1
    while not offset_maps.filter(~has_converged).isEmpty():
        previous_maps = offset_maps.select(
            *keys, (col("block") + distance).alias("block"), entries.alias("earlier")
        )
        composed = transform("earlier", lambda entry: entries[entry])
        offset_maps = materialize(
            join_null_safe(offset_maps, previous_maps, block_key, "left").select(
                *block_key,
                when(has_converged, F.slice(entries, 1, 1))
                .otherwise(composed)
                .alias("entries"),
            )
        )
        distance *= 2
    return offset_maps.select(*block_key, entries[0].alias("entry"))
