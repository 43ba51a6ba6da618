"""As-of join: match each row to the version of its key in effect at the row's timestamp."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from queuemill.operators.running import running_max


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    row_time_col: str,
    version_time_col: str,
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col``: the latest version for the row's keys at or before its time.

    The struct contains ``version_time_col`` followed by the other non-key columns of ``versions``.
    Timestamp ties resolve to the greatest version, comparing those columns in order. The struct
    is null if no version is in effect, or if the row has a null join key or timestamp.

    Rows and versions are unioned into one sorted timeline and the latest version is forward-filled.
    This avoids a many-to-many join, so the cost of a hot key is linear in its rows plus versions.
    """
    value_cols = [
        column for column in versions.columns if column not in (*keys, version_time_col)
    ]
    version_events = versions.dropna(subset=[*keys, version_time_col]).select(
        *keys,
        col(version_time_col).alias("_time"),
        lit(False).alias("_is_row"),
        lit(0).alias("_origin"),
        struct(version_time_col, *value_cols).alias("_version"),
    )
    # Order doesn't matter among rows with the same key and timestamp. Breaking ties by source
    # partition ID lets large numbers of duplicates spread across partitions, which limits skew.
    row_events = df.withColumns(
        {
            "_time": col(row_time_col),
            "_is_row": lit(True),
            "_origin": spark_partition_id(),
        }
    )
    timeline = row_events.unionByName(version_events, allowMissingColumns=True)
    order_cols = ["_time", "_is_row", "_origin"]
    filled = running_max(timeline, keys, order_cols, col("_version"), output_col)
    return filled.filter("_is_row").drop(*order_cols, "_version")
