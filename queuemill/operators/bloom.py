"""A blocked Bloom filter stored as a DataFrame, so it can scale beyond a single machine.

The filter is split into 256-bit blocks (Putze, Sanders and Singler, "Cache-, hash- and
space-efficient Bloom filters", 2007). Each key sets eight bits in a single block, so building
the filter is an aggregation by block and probing it is a join on the block ID.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    isnull,
    lit,
    pmod,
    xxhash64,
)

_WORD_COLUMNS = ("word_0", "word_1", "word_2", "word_3")
# 16 bits per key gives a false positive rate of about 1 in 700.
_KEYS_PER_BLOCK = 16


def build_filter(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys of ``df``, using about two bytes per distinct key."""
    hashed = df.select(_key_hash(keys).alias("_hash"))
    num_distinct_keys = hashed.agg(approx_count_distinct("_hash")).first()[0]
    num_blocks = max(1, math.ceil(num_distinct_keys / _KEYS_PER_BLOCK))
    return (
        hashed.groupBy(pmod("_hash", num_blocks).alias("block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in _bit_masks().items()])
        .withColumn("blocks", lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, bloom_filter: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add the membership flag ``output_col``, with rare false positives and no false negatives."""
    metadata = bloom_filter.select("blocks").first()
    if metadata is None:
        return df.withColumn(output_col, lit(False))
    bit_checks = [
        col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks().items()
    ]
    return (
        df.withColumn("_hash", _key_hash(keys))
        .withColumn("block", pmod("_hash", metadata.blocks))
        .join(bloom_filter, "block", "left")
        .select(
            *df.columns,
            coalesce(reduce(operator.and_, bit_checks), lit(False)).alias(output_col),
        )
    )


def _key_hash(keys: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each key column.
    return xxhash64(*keys, *[isnull(key) for key in keys])


def _bit_masks() -> dict[str, Column]:
    """Return a two-bit mask for each word in the block, derived from the key's hash."""

    def hash_bit(seed: int) -> Column:
        position = pmod(F.hash("_hash", lit(seed)), 64)
        return call_function("shiftleft", lit(1).cast("long"), position)

    return {
        word: hash_bit(2 * i).bitwiseOR(hash_bit(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
