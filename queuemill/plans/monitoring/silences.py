"""Detection of inactive producers and stalled consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, greatest, lead, when

from queuemill.functions.times import MINUTE, micros_between, period_number
from queuemill.sources.tables import QUEUE_KEY, read_table


def detect_source_gaps(publish_log: DataFrame, threshold_us: int) -> DataFrame:
    """Find each source's publishing gaps longer than ``threshold_us``, including ongoing ones."""
    periods = _aggregate_by_period(
        publish_log.dropna(subset="source"), ["source"], "sent_at", threshold_us
    )
    next_sent_at = lead("first").over(Window.partitionBy("source").orderBy("first"))
    gap_end = coalesce("resumed_at", publish_log.agg(F.max("sent_at")).scalar())
    return (
        periods.select(
            "source", col("last").alias("silent_from"), next_sent_at.alias("resumed_at")
        )
        .withColumn("silent_us", micros_between("silent_from", gap_end))
        .filter(col("silent_us") > threshold_us)
    )


def find_source_silences(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Find intervals longer than ``minutes`` in which a producer published nothing."""
    return detect_source_gaps(
        read_table(spark, data_dir, "publish_log"), minutes * MINUTE
    )


def detect_stalls(messages: DataFrame, threshold_us: int) -> DataFrame:
    """Find intervals longer than ``threshold_us`` in which a non-empty queue delivered nothing.

    A stall ends at a delivery. It starts at the previous delivery or, if that left the queue
    empty, when the next message was enqueued.
    """
    min_enqueued_at = F.min("enqueued_at").alias("oldest")
    periods = _aggregate_by_period(
        messages, QUEUE_KEY, "delivered_at", threshold_us, min_enqueued_at
    )
    desc_window = Window.partitionBy(*QUEUE_KEY).orderBy(desc("first"))
    waiting_since = F.min("oldest").over(desc_window)
    stall_start = greatest(waiting_since, lead("last").over(desc_window))
    return (
        periods.select(
            *QUEUE_KEY,
            when(waiting_since.isNotNull(), stall_start).alias("stalled_from"),
            col("first").alias("resumed_at"),
        )
        .withColumn("stalled_us", micros_between("stalled_from", "resumed_at"))
        .filter(col("stalled_us") > threshold_us)
    )


def find_consumer_stalls(
    spark: SparkSession, data_dir: str, minutes: int = 30
) -> DataFrame:
    """Find intervals longer than ``minutes`` in which messages were queued but none was consumed."""
    return detect_stalls(
        read_table(spark, data_dir, "queue_messages"), minutes * MINUTE
    )


def _aggregate_by_period(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    period_us: int,
    *aggregates: Column,
) -> DataFrame:
    """Compute the ``first`` and ``last`` timestamp per key and period of length ``period_us``.

    Any longer gap must cross a period boundary, so the aggregation preserves it. Downstream
    window partitions then have one row per period, regardless of key skew.
    """
    return df.groupBy(
        *key_cols, period_number(time_col, period_us).alias("period")
    ).agg(F.min(time_col).alias("first"), F.max(time_col).alias("last"), *aggregates)
