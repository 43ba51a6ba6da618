"""Queue inspection jobs: a console consumer and a read-only preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, least, lit

from queuemill.functions.totals import total
from queuemill.operators.codec import decode, decode_records
from queuemill.operators.ranking import top_n_per_group
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_queue
from queuemill.streaming.handlers import PREVIEW_ROWS, BatchCounts, fan_out, print_rows
from queuemill.streaming.runner import Schedule, consume

_EVERY_SECOND_UNTIL_IDLE = Schedule(time_limit_ms=1000, until_idle=True)


def print_and_count(
    messages: DataFrame, work_root: Folder, schedule: Schedule
) -> DataFrame:
    """Print the first envelopes of each batch and return the ``messages`` count per batch."""
    counts = BatchCounts(work_root / "counts")
    consume(
        decode_records(messages),
        fan_out(print_rows(), counts),
        work_root / "progress",
        schedule,
    )
    return counts.read()


def consume_print_count(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = _EVERY_SECOND_UNTIL_IDLE,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    queues_dir: str | None = None,
) -> DataFrame:
    """Stream a queue's envelopes, preview and count each batch, and return a run summary."""
    messages = stream_queue(spark, data_dir, queue, virtual_host, queues_dir)
    batch_size = col("messages")
    return print_and_count(messages, work_folder(spark, work_dir), schedule).agg(
        lit(queue).alias("queue"),
        total(batch_size).alias("messages"),
        count_if(batch_size > 0).alias("batches"),
        coalesce(F.max(batch_size), lit(0)).alias("largest_batch"),
        total(least(batch_size, lit(PREVIEW_ROWS))).alias("rows_shown"),
    )


def preview_queues(
    spark: SparkSession, data_dir: str, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the latest messages of every queue in full, without consuming them."""
    order_by = [desc("delivered_at"), desc("delivery_id")]
    latest = top_n_per_group(
        read_table(spark, data_dir, "queue_messages"), QUEUE_KEY, order_by, rows
    )
    return decode(latest, "id STRING, type STRING").select(
        *QUEUE_KEY, "position", "delivery_id", "record.id", "record.type", "body"
    )
