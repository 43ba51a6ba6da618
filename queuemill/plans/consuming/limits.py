"""Consumers whose batches are bounded by count and by time."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    count,
    current_timestamp,
    lit,
    octet_length,
    spark_partition_id,
)

from queuemill.functions.envelope import ENVELOPE
from queuemill.functions.names import folder_name
from queuemill.functions.totals import total, total_bytes
from queuemill.operators.codec import decode, decode_records
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.formats import empty_df, single_row_df
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST
from queuemill.sources.tables import on_queue, read_table, stream_queue, stream_table
from queuemill.streaming.capped import DEFAULT_MAX_MESSAGES, BatchCap, CappedConsumer
from queuemill.streaming.handlers import ArrivalCounter, BatchLog, mapped
from queuemill.streaming.options import ConsumerOptions, InvalidOptions
from queuemill.streaming.runner import BACKLOG, DEFAULT_TIME_LIMIT_MS, Schedule, consume

_LOG = logging.getLogger(__name__)

_UNTIL_IDLE = Schedule(DEFAULT_TIME_LIMIT_MS, until_idle=True)
_CONCURRENT_CONSUMERS = 8
_CONSUMER_REPORT_SCHEMA = """
    consumer STRING, status STRING, time_limit_ms INT, max_messages INT, messages BIGINT,
    body_bytes BIGINT"""


def consume_capped_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    slices_per_batch: int | None = None,
) -> DataFrame:
    """Consume a queue in size-limited slices and return the batch and slice of each message."""
    work_root = work_folder(spark, work_dir)
    schema = "delivery_id BIGINT, body_bytes BIGINT, slice_no BIGINT, slice_rows BIGINT"
    output = BatchTable(work_root / "seen", schema)

    def add_slice_metadata(batch: DataFrame) -> DataFrame:
        metadata = batch.select(
            "delivery_id",
            octet_length("body").cast("long").alias("body_bytes"),
            spark_partition_id().cast("long").alias("slice_no"),
        )
        return metadata.withColumn(
            "slice_rows", count("*").over(Window.partitionBy("slice_no"))
        )

    messages = stream_queue(spark, data_dir, queue, virtual_host).select(
        "delivery_id", "body"
    )
    consumer = CappedConsumer(
        messages, work_root, BatchCap(max_messages, slices_per_batch)
    )
    consumer.run(mapped(add_slice_metadata, output.write), schedule)
    return output.read().select(
        "delivery_id", "body_bytes", "batch_id", "slice_no", "slice_rows"
    )


def consume_time_limited(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = _UNTIL_IDLE,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
) -> DataFrame:
    """Process a queue's available messages at each trigger interval, with no minimum batch size.

    By default the interval is 2 seconds and the consumer stops when a trigger finds no new data.
    Returns each message with its batch ID and the processing time of that batch.
    """
    work_root = work_folder(spark, work_dir)
    messages = stream_queue(spark, data_dir, queue, virtual_host)
    decoded = decode(messages, "id STRING, type STRING").select(
        "delivery_id",
        "record.id",
        "record.type",
        "delivered_at",
        current_timestamp().alias("handed_over_at"),
    )
    output = BatchTable(work_root / "handed_over", decoded.schema)
    consume(decoded, output.write, work_root / "progress", schedule)
    return output.read()


def log_batch_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    max_messages: int = DEFAULT_MAX_MESSAGES,
    slices_per_batch: int | None = None,
) -> DataFrame:
    """Store a queue's envelopes, and return a log of each batch's size, duration and backlog."""
    work_root = work_folder(spark, work_dir)
    bodies = stream_queue(spark, data_dir, queue, virtual_host).select("body")
    consumer = CappedConsumer(
        bodies, work_root, BatchCap(max_messages, slices_per_batch)
    )
    envelopes = BatchTable(work_root / "envelopes", ENVELOPE)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Coalesce to avoid writing one small file per slice.
        num_partitions = spark.sparkContext.defaultParallelism
        envelopes.write(decode_records(batch).coalesce(num_partitions), batch_id)

    arrival_counter = ArrivalCounter(
        partial(read_table, spark, data_dir, "queue_messages"),
        partial(on_queue, queue=queue, virtual_host=virtual_host),
    )
    batch_log = BatchLog(work_root / "log", write_batch, arrival_counter)
    consumer.run(batch_log, schedule)
    return batch_log.read().select(
        "batch_id", "messages", "duration_ms", "consumed", "backlog"
    )


def drain_consumer(
    deliveries: DataFrame, options: ConsumerOptions, folder: Folder
) -> DataFrame:
    """Drain one queue from the stream using its configured limits and return one row of totals."""
    totals = BatchTable(folder / "tallies", "messages BIGINT, body_bytes BIGINT")

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.agg(
            count("*").alias("messages"), total_bytes("body").alias("body_bytes")
        )

    bodies = on_queue(deliveries, options.queue, options.virtual_host).select("body")
    schedule = Schedule(options.time_limit_ms, drains=True)
    CappedConsumer(bodies, folder, options.cap).run(
        mapped(aggregate_batch, totals.write), schedule
    )
    return totals.read().agg(
        lit(options.time_limit_ms).alias("time_limit_ms"),
        lit(options.max_messages).alias("max_messages"),
        total("messages").alias("messages"),
        total("body_bytes").alias("body_bytes"),
    )


def run_configured_consumers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Validate each consumer's settings and drain the valid consumers' queues concurrently."""
    # Safe to collect: this is a configuration table with one row per stream to start.
    settings = read_table(spark, data_dir, "consumer_settings").collect()
    options_by_consumer = {row.consumer: _try_parse_options(row) for row in settings}
    work_root = work_folder(spark, work_dir)
    deliveries = stream_table(spark, data_dir, "queue_messages")

    def run_consumer(consumer: str) -> DataFrame:
        if options := options_by_consumer[consumer]:
            folder = work_root / f"consumer-{folder_name(consumer)}"
            status = "done"
            totals = drain_consumer(deliveries, options, folder)
        else:
            status, totals = "rejected", single_row_df(spark)
        return totals.withColumns({"consumer": lit(consumer), "status": lit(status)})

    report = empty_df(spark, _CONSUMER_REPORT_SCHEMA)
    with ThreadPoolExecutor(_CONCURRENT_CONSUMERS) as pool:
        for summary in pool.map(run_consumer, options_by_consumer):
            report = report.unionByName(summary, allowMissingColumns=True)
    return report


def _try_parse_options(settings: Row) -> ConsumerOptions | None:
    try:
        return ConsumerOptions.parse(settings.asDict())
    except InvalidOptions as error:
        _LOG.warning("consumer %s is rejected: %s", settings.consumer, error)
        return None
