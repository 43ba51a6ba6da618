"""Jobs that republish received messages: relaying, sampling and replay."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from queuemill.functions.envelope import envelope
from queuemill.functions.json_text import to_body, is_string_member
from queuemill.functions.totals import checksum, total_bytes
from queuemill.functions.traces import is_valid_traceid
from queuemill.operators.codec import decode
from queuemill.operators.running import row_numbers
from queuemill.sources.folders import work_folder
from queuemill.sources.queues import (
    DEFAULT_QUEUE,
    DEFAULT_VIRTUAL_HOST,
    QueueStore,
    is_routable,
)
from queuemill.sources.tables import on_queue, read_table, stream_queue, stream_table
from queuemill.streaming.handlers import publish_to
from queuemill.streaming.runner import BACKLOG, Schedule, consume

UNROUTED_QUEUE = "unrouted"
SAMPLE_QUEUE = "sampled_traces"
REPLAY_QUEUE = "replay"

_REPLAY_START = datetime.datetime(2025, 3, 10, tzinfo=datetime.UTC)
_REPLAY_END = datetime.datetime(2025, 3, 17, tzinfo=datetime.UTC)


def with_routing_key(messages: DataFrame) -> DataFrame:
    """Return each body with its ``type`` as ``routing_key``, if that is a valid queue name string."""
    event_type = col("record.type")
    is_valid_key = is_routable(event_type) & is_string_member(
        col("body"), "type", event_type
    )
    routing_key = when(is_valid_key, event_type).otherwise(UNROUTED_QUEUE)
    return decode(messages, "type STRING").select(
        routing_key.alias("routing_key"), "body"
    )


def relay_by_event_type(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
) -> DataFrame:
    """Forward each message unchanged to the queue for its event type and return per-queue totals."""
    work = work_folder(spark, work_dir)
    queues = QueueStore(work / "queues", virtual_host)
    messages = with_routing_key(stream_queue(spark, data_dir, queue, virtual_host))
    consume(
        messages, publish_to(queues, col("routing_key")), work / "progress", schedule
    )
    return (
        queues.read_all()
        .groupBy("queue")
        .agg(
            count("*").alias("messages"),
            total_bytes("body").alias("body_bytes"),
            checksum("body").alias("checksum"),
        )
    )


def sample_whole_traces(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Publish a 1-in-16 sample of traces to a queue for inspection and return the sampled events.

    Sampling depends only on the last digit of the trace id, so it is stateless, never splits a
    trace, and is deterministic across consumers.
    """
    work = work_folder(spark, work_dir)
    queues = QueueStore(work / "queues")
    traceid = col("traceid")
    headers = create_map(lit("received_us"), unix_micros("received_at"))
    sampled = (
        stream_table(spark, data_dir, "bet_events")
        .filter(traceid.endswith("0") & is_valid_traceid(traceid))
        .select(headers.alias("headers"), to_body(envelope()).alias("body"))
    )
    consume(sampled, publish_to(queues, SAMPLE_QUEUE), work / "progress", schedule)
    return decode(queues.read(SAMPLE_QUEUE)).select(
        *[f"record.{name}" for name in ("traceid", "id", "source", "type", "time")],
        timestamp_micros(col("headers.received_us").cast("long")).alias("received_at"),
    )


def replay_archived_range(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    start: datetime.datetime = _REPLAY_START,
    end: datetime.datetime = _REPLAY_END,
    replay_no: int = 1,
) -> DataFrame:
    """Republish the messages that a queue delivered in the interval ``[start, end)``.

    Queues don't guarantee ordering, so each message carries its original position in a header.
    Retries are idempotent; pass a different ``replay_no`` to replay the same range again.
    """
    archived = on_queue(
        read_table(spark, data_dir, "queue_messages"), queue, virtual_host
    )
    in_range = archived.filter(
        (col("delivered_at") >= start) & (col("delivered_at") < end)
    )
    numbered = row_numbers(in_range, [], ["delivered_at", "delivery_id"], "position")
    headers = create_map(lit("position"), "position", lit("delivery_id"), "delivery_id")

    queues = QueueStore(work_folder(spark, work_dir) / "queues", virtual_host)
    replay_id = f"{replay_no} {start.timestamp()} {end.timestamp()} {queue}"
    queues.publish(
        numbered.select(headers.alias("headers"), "body"), REPLAY_QUEUE, replay_id
    )
    return queues.read(REPLAY_QUEUE, replay_id).selectExpr(
        "CAST(headers.position AS BIGINT) AS position",
        "CAST(headers.delivery_id AS BIGINT) AS delivery_id",
        "body",
    )
