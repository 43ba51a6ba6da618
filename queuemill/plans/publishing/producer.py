"""Producer jobs that serialize records as JSON envelopes and publish them to queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from queuemill.functions.envelope import SENT_ENVELOPE_SCHEMA, build_envelope, envelope
from queuemill.functions.json_text import to_body
from queuemill.functions.times import utc_date
from queuemill.operators.codec import decode
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.queues import DEFAULT_QUEUE, QueueStore
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.handlers import held, publish_to
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import Ledger


def with_body(records: DataFrame) -> DataFrame:
    """Add a ``body`` column with each outbox record's JSON envelope, without validating it."""
    return records.withColumn("body", to_body(build_envelope()))


def encode_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode typed events as JSON bodies that decode to the same values."""
    events = read_table(spark, data_dir, "bet_events")
    return events.select("received_at", "id", to_body(envelope()).alias("body"))


def publish_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
) -> DataFrame:
    """Publish all outbox records to one queue and return the queue's messages."""
    queues = QueueStore(work_folder(spark, work_dir) / "queues")
    queues.publish(with_body(read_table(spark, data_dir, "outbox_records")), queue)
    return decode(queues.read(queue), SENT_ENVELOPE_SCHEMA).selectExpr(
        "queue",
        "body",
        "record.id",
        "record.time",
        "record.traceparent",
        "record.Transaction.BaseAmount AS Transaction_BaseAmount",
        "record.Transaction.CustomerAmount AS Transaction_CustomerAmount",
    )


def publish_by_routing_key(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each outbox record to the queue named by its routing key.

    Returns message statistics per queue, with unroutable messages grouped under a null queue.
    """
    queues = QueueStore(work_folder(spark, work_dir) / "queues")
    queues.route(
        with_body(read_table(spark, data_dir, "outbox_records")), col("routing_key")
    )
    unroutable = queues.read_unroutable().drop("queue")
    all_messages = queues.read_all().unionByName(unroutable, allowMissingColumns=True)
    return (
        decode(all_messages, "id STRING")
        .groupBy("queue", col("record.id").alias("id"))
        .count()
        .groupBy("queue")
        .agg(
            F.sum("count").alias("messages"),
            count("id").alias("distinct_ids"),
            F.min("id").alias("least_id"),
            F.max("id").alias("greatest_id"),
        )
    )


class OutboxPublisher:
    """Batch handler that publishes each ``record_id`` once, deduplicating in and across batches."""

    def __init__(self, folder: Folder, queues: QueueStore, queue: str):
        # Duplicate records are exact copies, so they have the same created_date.
        schema = "created_date DATE, record_id BIGINT"
        self._sent = Ledger(folder, schema, ["created_date", "record_id"])
        self._publish = publish_to(queues, queue)

    def __call__(self, records: DataFrame, batch_id: int) -> None:
        with held(records):
            dated_records = records.withColumn("created_date", utc_date("created_at"))
            new_ids = self._sent.admit(dated_records, batch_id)
            unsent = records.dropDuplicates(["record_id"]).join(
                new_ids, "record_id", "left_semi"
            )
            self._publish(with_body(unsent), batch_id)


def stream_publish_outbox(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
) -> DataFrame:
    """Stream deduplicated outbox records to a queue and return the queue's messages.

    The stream is restarted after its first batch, so checkpoint or state recovery problems
    surface immediately rather than at the next outage.
    """
    work = work_folder(spark, work_dir)
    queues = QueueStore(work / "queues")
    for max_batches in (1, None):
        consume(
            stream_table(spark, data_dir, "outbox_records"),
            OutboxPublisher(work / "sent", queues, queue),
            work / "progress",
            schedule,
            max_batches=max_batches,
        )
    return decode(queues.read(queue), SENT_ENVELOPE_SCHEMA).selectExpr(
        "record.id",
        "record.source",
        "record.type",
        "record.customerid",
        "record.time",
        "record.Transaction.BaseAmount AS Transaction_BaseAmount",
    )
