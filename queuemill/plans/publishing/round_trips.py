"""Round-trip jobs that publish to a persisted queue and then consume from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuemill.operators.codec import decode_records, encode
from queuemill.plans.consuming.outputs import save_as_csv
from queuemill.plans.publishing.producer import with_body
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.formats import PARQUET, Schema
from queuemill.sources.queues import DEFAULT_QUEUE, QueueStore
from queuemill.sources.tables import read_table
from queuemill.streaming.runner import save_stream


def publish_consume_to_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
) -> DataFrame:
    """Publish the outbox as envelopes, consume the queue into CSV files, and read them back.

    The consumer also runs before the producer to drain any existing backlog. On a new queue
    there is nothing to drain, which is not an error.
    """
    work = work_folder(spark, work_dir)
    queues = QueueStore(work / "queues")
    save_as_csv(queues.stream(queue), work)
    queues.publish(with_body(read_table(spark, data_dir, "outbox_records")), queue)
    return save_as_csv(queues.stream(queue), work)


def send_rows(
    df: DataFrame, schema: Schema, work: Folder, queue: str = DEFAULT_QUEUE
) -> DataFrame:
    """Send rows through a queue into a Parquet table, failing if any row doesn't match ``schema``."""
    queues = QueueStore(work / "queues")
    queues.publish(encode(df), queue)
    received = decode_records(queues.stream(queue), schema, on_error="fail")
    return save_stream(received, PARQUET, work / "received", work / "progress")


def send_any_table(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "events",
) -> DataFrame:
    """Send a table through a queue using its own schema and return the received rows."""
    df = read_table(spark, data_dir, table)
    return send_rows(df, df.schema, work_folder(spark, work_dir))
