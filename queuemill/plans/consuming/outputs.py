"""Consumers that write messages to output sinks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from queuemill.functions.envelope import ENVELOPE
from queuemill.functions.totals import total, total_bytes
from queuemill.operators.codec import decode_records, encode
from queuemill.operators.nesting import flat_schema, flatten
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.formats import CSV
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST, QueueStore
from queuemill.sources.tables import stream_queue, stream_table
from queuemill.streaming.handlers import fan_out, mapped, publish_to
from queuemill.streaming.pruning import hash_bucket
from queuemill.streaming.runner import BACKLOG, Schedule, consume, save_stream
from queuemill.streaming.state import KeyedTable

FOLLOW_UP_QUEUE = "follow_up"


def save_as_csv(
    messages: DataFrame, work_root: Folder, schedule: Schedule = BACKLOG
) -> DataFrame:
    """Write decoded, flattened envelopes to the ``csv`` folder and return its contents."""
    flattened = flatten(decode_records(messages))
    return save_stream(
        flattened, CSV, work_root / "csv", work_root / "progress", schedule
    )


def consume_to_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    queues_dir: str | None = None,
) -> DataFrame:
    """Save a queue's envelopes as CSV files, one row per message, and read the files back."""
    messages = stream_queue(spark, data_dir, queue, virtual_host, queues_dir)
    return save_as_csv(messages, work_folder(spark, work_dir), schedule)


def fan_out_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Read each batch once and write it to a table, a CSV folder and a queue.

    Returns four reconciliation metrics per sink, which match if no rows were lost or duplicated.
    """
    work_root = work_folder(spark, work_dir)
    table = BatchTable(work_root / "table", ENVELOPE)
    csv_table = BatchTable(work_root / "csv", flat_schema(ENVELOPE), CSV)
    queues = QueueStore(work_root / "queues")
    handler = fan_out(
        table.write,
        mapped(flatten, csv_table.write),
        mapped(encode, publish_to(queues, FOLLOW_UP_QUEUE)),
    )
    envelopes = stream_table(spark, data_dir, "bet_events").drop("received_at")
    consume(envelopes, handler, work_root / "progress", schedule)

    read_schema = "id STRING, subject STRING, Transaction STRUCT<BaseAmount: INT>"
    outputs = {
        "table": flatten(table.read()),
        "csv": csv_table.read(),
        "queue": flatten(decode_records(queues.read(FOLLOW_UP_QUEUE), read_schema)),
    }
    metrics = [
        count("*").alias("messages"),
        count_distinct("id").alias("distinct_ids"),
        total("Transaction_BaseAmount").alias("base_total"),
        total_bytes("subject").alias("subject_bytes"),
    ]
    summaries = [
        df.agg(lit(name).alias("output"), *metrics) for name, df in outputs.items()
    ]
    return reduce(DataFrame.union, summaries)


class RunningTotalsHandler:
    """Batch handler that merges events into running totals per customer and event type.

    The table is sorted by customer hash bucket, so each batch reads only the buckets it affects.
    """

    def __init__(self, folder: Folder):
        schema = """
            bucket SMALLINT, customerid STRING, type STRING, messages BIGINT, base_total BIGINT,
            customer_total BIGINT, last_received_at TIMESTAMP_LTZ"""
        self.table = KeyedTable(folder, schema, ["bucket", "customerid", "type"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        increments = events.selectExpr(
            "customerid",
            "type",
            "1 AS messages",
            "Transaction.BaseAmount AS base_total",
            "Transaction.CustomerAmount AS customer_total",
            "received_at AS last_received_at",
        ).withColumn("bucket", hash_bucket("customerid"))
        sum_aggs = dict.fromkeys(["messages", "base_total", "customer_total"], total)
        self.table.merge(increments, batch_id, {**sum_aggs, "last_received_at": F.max})

    def read(self) -> DataFrame:
        return self.table.read().drop("bucket")


def merge_running_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Maintain a table of message counts and total amounts per customer and event type."""
    work_root = work_folder(spark, work_dir)
    handler = RunningTotalsHandler(work_root / "totals")
    events = stream_table(spark, data_dir, "bet_events")
    projected = events.select("customerid", "type", "Transaction", "received_at")
    consume(projected, handler, work_root / "progress", schedule)
    return handler.read()
