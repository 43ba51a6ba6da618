"""Queue depth and throughput metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    max_by,
    octet_length,
    when,
)

from queuemill.functions.times import HOUR, SECOND, period_start, utc_date
from queuemill.functions.totals import total
from queuemill.operators.batching import assign_batches
from queuemill.operators.running import running_sum
from queuemill.sources.folders import Folder, materialize, work_folder
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_table
from queuemill.streaming.capped import DEFAULT_MAX_MESSAGES
from queuemill.streaming.handlers import held
from queuemill.streaming.runner import BACKLOG, DEFAULT_TIME_LIMIT_MS, Schedule, consume
from queuemill.streaming.state import KeyedTable


def compute_hourly_backlog(messages: DataFrame) -> DataFrame:
    """Compute enqueue and delivery counts, peak depth and ending depth per queue and hour.

    Depth is the running sum of the net change at each enqueue or delivery timestamp.
    """
    queue_events = expr(
        "inline(array("
        " named_struct('instant', enqueued_at, 'enqueued', 1, 'delivered', 0),"
        " named_struct('instant', delivered_at, 'enqueued', 0, 'delivered', 1)))"
    )
    count_aggs = F.sum("enqueued").alias("enqueued"), F.sum("delivered").alias(
        "delivered"
    )
    event_counts = materialize(
        messages.filter(col("enqueued_at") <= col("delivered_at"))
        .select(*QUEUE_KEY, queue_events)
        .groupBy(*QUEUE_KEY, "instant")
        .agg(*count_aggs)
    )
    net_change = col("enqueued") - col("delivered")
    depths = running_sum(event_counts, QUEUE_KEY, ["instant"], net_change, "depth")

    # The depth before a change counts towards the same hour, unless the change is on the boundary.
    depth_before = when(col("instant") > col("hour_start"), col("depth") - net_change)
    return (
        depths.withColumn("hour_start", period_start("instant", HOUR))
        .groupBy(*QUEUE_KEY, "hour_start")
        .agg(
            *count_aggs,
            F.max(greatest("depth", depth_before)).alias("peak_depth"),
            max_by("depth", "instant").alias("end_depth"),
        )
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the hourly backlog of each queue."""
    return compute_hourly_backlog(read_table(spark, data_dir, "queue_messages"))


def cut_batches_by_limits(
    spark: SparkSession,
    data_dir: str,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_ms: int = DEFAULT_TIME_LIMIT_MS,
) -> DataFrame:
    """Simulate batching of recorded traffic under a message count limit and a time limit."""
    arrivals = read_table(spark, data_dir, "queue_messages").select(
        *QUEUE_KEY,
        coalesce("enqueued_at", "delivered_at").alias("arrived_at"),
        col("delivery_id").alias("arrival_id"),
    )
    return assign_batches(
        arrivals, QUEUE_KEY, max_messages, time_limit_ms * 1000
    ).select(
        *QUEUE_KEY,
        "batch_no",
        col("arrived_at").alias("opened_at"),
        col("arrival_id").alias("first_delivery_id"),
        col("size").alias("messages"),
        when(col("size") == max_messages, "count").otherwise("time").alias("closed_by"),
    )


class ThroughputHandler:
    """Batch handler that tracks hourly throughput per queue from deliveries with ``body_bytes``.

    Messages from the same second can span batches, so per-second counts are also stored.
    These counts only increase, so the hourly peak is the maximum per-second count seen so far.
    """

    def __init__(self, folder: Folder):
        key_schema = (
            "date DATE, virtual_host STRING, queue STRING, hour_start TIMESTAMP_LTZ"
        )
        key_cols = ["date", *QUEUE_KEY, "hour_start"]
        metrics_schema = "messages BIGINT, redeliveries BIGINT, body_bytes BIGINT, peak_per_second BIGINT"
        self._hours = KeyedTable(
            folder / "hours", f"{key_schema}, {metrics_schema}", key_cols
        )
        self._seconds = KeyedTable(
            folder / "seconds",
            f"{key_schema}, second TIMESTAMP_LTZ, messages BIGINT",
            [*key_cols, "second"],
        )

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        per_second = deliveries.groupBy(
            utc_date("delivered_at").alias("date"),
            *QUEUE_KEY,
            period_start("delivered_at", HOUR).alias("hour_start"),
            period_start("delivered_at", SECOND).alias("second"),
        ).agg(
            count("*").alias("messages"),
            count_if("redelivered").alias("redeliveries"),
            F.sum("body_bytes").alias("body_bytes"),
        )
        sum_aggs = dict.fromkeys(["messages", "redeliveries", "body_bytes"], total)
        with held(per_second):
            self._seconds.merge(per_second, batch_id, {"messages": F.sum})
            updated = self._seconds.written_by(batch_id)
            peaks = updated.withColumnRenamed("messages", "peak_per_second")
            changes = per_second.unionByName(peaks, allowMissingColumns=True)
            self._hours.merge(changes, batch_id, {**sum_aggs, "peak_per_second": F.max})

    def read(self) -> DataFrame:
        return self._hours.read().drop("date")


def stream_queue_throughput(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Monitor each queue's hourly messages, redeliveries, bytes and peak messages per second."""
    work = work_folder(spark, work_dir)
    handler = ThroughputHandler(work)
    deliveries = stream_table(spark, data_dir, "queue_messages").select(
        *QUEUE_KEY,
        "delivered_at",
        "redelivered",
        octet_length("body").alias("body_bytes"),
    )
    consume(deliveries, handler, work / "progress", schedule)
    return handler.read()
