"""Delivery latency and out-of-order arrival metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
)

from queuemill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    micros_between,
    parse_timestamp,
    utc_date,
)
from queuemill.functions.totals import total
from queuemill.operators.joins import join_null_safe
from queuemill.operators.ranking import percentile_rank, values_at_ranks
from queuemill.operators.running import running_max
from queuemill.plans.events import filter_timed_events
from queuemill.sources.folders import materialize, work_folder
from queuemill.sources.formats import PARQUET
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_table
from queuemill.streaming.handlers import keep_latest_result
from queuemill.streaming.runner import BACKLOG, Schedule, save_stream

WATERMARK_DELAYS_S = (10, 60, 600, 3600, 86400)
LATE_THRESHOLD = HOUR
EARLY_THRESHOLD = MINUTE

_DELAY_PERCENTILES = (50, 95, 99)
_WAIT_PERCENTILES = (50, 90, 99)
# percentile_approx accuracy: the rank error is at most the row count divided by this value.
_WAIT_ACCURACY = 2000


def compute_delay_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact percentiles of event-to-consumer latency per source and received date."""
    group_cols = ["source", "received_date"]
    delays = materialize(
        filter_timed_events(events).select(
            "source",
            utc_date("received_at").alias("received_date"),
            micros_between("event_at", "received_at").alias("delay"),
        )
    )
    ranks = {
        f"p{percentile}_us": percentile_rank(percentile)
        for percentile in _DELAY_PERCENTILES
    }
    summary = delays.groupBy(*group_cols).agg(
        count("*").alias("messages"),
        count_if(col("delay") < 0).alias("negative_delays"),
        F.max("delay").alias("max_us"),
    )
    return join_null_safe(
        summary, values_at_ranks(delays, group_cols, "delay", ranks), group_cols
    ).select(*group_cols, "messages", "negative_delays", *ranks, "max_us")


def delivery_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact delivery delay percentiles per source and day."""
    return compute_delay_percentiles(read_table(spark, data_dir, "bet_events"))


def estimate_wait_quantiles(messages: DataFrame) -> DataFrame:
    """Compute approximate wait time quantiles using one mergeable sketch per queue."""
    wait_us = micros_between("enqueued_at", "delivered_at")
    probabilities = [percentile / 100 for percentile in _WAIT_PERCENTILES]
    quantiles = percentile_approx(wait_us, probabilities, _WAIT_ACCURACY)
    return (
        messages.filter(col("enqueued_at").isNotNull())
        .groupBy(*QUEUE_KEY)
        .agg(
            count("*").alias("messages"),
            *[
                quantiles[i].alias(f"p{percentile}_us")
                for i, percentile in enumerate(_WAIT_PERCENTILES)
            ],
            F.max(wait_us).alias("max_us"),
        )
    )


def approx_wait_quantiles(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Estimate wait time quantiles per queue with a streaming aggregation."""
    quantiles = estimate_wait_quantiles(stream_table(spark, data_dir, "queue_messages"))
    return keep_latest_result(quantiles, work_folder(spark, work_dir), schedule)


def count_late_events(
    events: DataFrame, watermark_delays_s: Sequence[int] = WATERMARK_DELAYS_S
) -> DataFrame:
    """Count the events per source that would be late under each watermark delay.

    Lateness is measured against the maximum event time received so far. Event times later than
    their own arrival time indicate clock skew and do not advance the watermark.
    """
    # The partition id breaks ties, so a large group of identical rows can still be split.
    arrivals = materialize(
        filter_timed_events(events).select("source", "received_at", "event_at")
    ).withColumn("origin", spark_partition_id())
    valid_event_time = when(col("event_at") <= col("received_at"), col("event_at"))
    # Rows with the same arrival time are ordered by event time, so they can't make each other
    # late and the running max doesn't need to exclude them.
    with_max_time = running_max(
        arrivals, [], ["received_at", "event_at", "origin"], valid_event_time, "mark"
    )

    lateness_us = micros_between("event_at", "mark")
    late_counts = [
        struct(
            lit(delay_s).alias("allowance_s"),
            count("*").alias("messages"),
            count_if(lateness_us > delay_s * SECOND).alias("late"),
        )
        for delay_s in watermark_delays_s
    ]
    per_source = with_max_time.groupBy("source").agg(
        array(*late_counts).alias("lateness")
    )
    return per_source.select("source", inline("lateness"))


def measure_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order arrival to help choose a watermark delay."""
    return count_late_events(read_table(spark, data_dir, "bet_events"))


def with_lane(events: DataFrame) -> DataFrame:
    """Add ``event_at`` and ``lane``, a lateness category based only on event and arrival time."""
    delay_us = micros_between("event_at", "received_at")
    category = (
        when(delay_us.isNull(), "untimed")
        .when(delay_us > LATE_THRESHOLD, "late")
        .when(delay_us < -EARLY_THRESHOLD, "early")
        .otherwise("on_time")
    )
    return events.withColumn("event_at", parse_timestamp("time")).withColumn(
        "lane", category
    )


def stream_split_late_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Write events partitioned by ``lane`` (on time, late, early, untimed) and return daily totals."""
    work = work_folder(spark, work_dir)
    events = with_lane(stream_table(spark, data_dir, "bet_events"))
    saved_events = save_stream(
        events, PARQUET, work / "lanes", work / "progress", schedule, ["lane"]
    )
    return saved_events.groupBy(
        "lane", utc_date("received_at").alias("received_date")
    ).agg(
        count("*").alias("messages"),
        total("Transaction.BaseAmount").alias("base_total"),
        F.min("event_at").alias("earliest_event_at"),
        F.max("event_at").alias("latest_event_at"),
    )
