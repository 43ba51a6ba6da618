"""Duplicate detection and deduplication for at-least-once delivery."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from queuemill.functions.envelope import has_id
from queuemill.operators.bloom import build_filter, probe_filter
from queuemill.plans.events import HISTORY_END
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.outputs import BatchTable, store_versioned
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_table
from queuemill.streaming.handlers import held
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable

_EVENT_KEY = ("source", "id")


def find_duplicate_bodies(messages: DataFrame) -> DataFrame:
    """Find bodies that a queue delivered more than once. Only their SHA-256 digest is shuffled."""
    return (
        messages.filter(col("body").isNotNull())
        .groupBy(*QUEUE_KEY, unhex(sha2("body", 256)).alias("digest"))
        .agg(
            F.min("delivery_id").alias("first_delivery_id"),
            count("*").alias("deliveries"),
            count_if("redelivered").alias("redeliveries"),
            F.min("delivered_at").alias("first_at"),
            F.max("delivered_at").alias("last_at"),
            F.max(octet_length("body")).cast("long").alias("body_bytes"),
        )
        .filter(col("deliveries") > 1)
        .select(
            "first_delivery_id",
            *QUEUE_KEY,
            "deliveries",
            "redeliveries",
            "first_at",
            "last_at",
            "body_bytes",
        )
    )


def find_repeated_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate messages, such as those from stuck producers or redelivery loops."""
    return find_duplicate_bodies(read_table(spark, data_dir, "queue_messages"))


def approx_seen_before(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    history_end: datetime.datetime = HISTORY_END,
) -> DataFrame:
    """Check new events for redelivery against a persisted Bloom filter of historical events.

    ``maybe_seen`` has no false negatives and a false positive rate of about 1 in 700.
    """
    events = read_table(spark, data_dir, "bet_events").filter(has_id())
    in_history = col("received_at") < history_end
    folder = work_folder(spark, work_dir) / "summary"
    bloom_filter = store_versioned(
        build_filter(events.filter(in_history), _EVENT_KEY), folder
    )
    new_events = (
        events.filter(~in_history)
        .groupBy(*_EVENT_KEY)
        .agg(count("*").alias("messages"))
    )
    return probe_filter(new_events, bloom_filter, _EVENT_KEY, "maybe_seen")


def deduplicate_stream(
    events: DataFrame, work: Folder, schedule: Schedule = BACKLOG
) -> DataFrame:
    """Deduplicate a stream, storing each event's earliest record and its count in ``copies``.

    A reused id can have any timestamp, so lookups can't be pruned by date. Spark's state store
    provides direct key lookups instead. The aggregation that feeds it combines duplicates before
    the shuffle and has no watermark, because duplicates can arrive arbitrarily far apart.
    Rows without an id can't be deduplicated and bypass the state store.
    """
    event_fields = struct(
        "received_at",
        "time",
        "type",
        "traceid",
        col("Transaction.BaseAmount").alias("Transaction_BaseAmount"),
    )
    deduplicated = (
        events.filter(has_id())
        .groupBy(*_EVENT_KEY)
        .agg(F.min(event_fields).alias("kept"), count("*").alias("copies"))
    )
    unkeyed_events = events.filter(~has_id()).select(*_EVENT_KEY, event_fields, lit(1))
    updates = deduplicated.union(unkeyed_events).select(*_EVENT_KEY, "kept.*", "copies")

    keyed_table = KeyedTable(work / "events", updates.schema, _EVENT_KEY)
    unkeyed_table = BatchTable(work / "events_without_id", updates.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            # Force evaluation so the state store advances, even if this batch was already written.
            batch.count()
            keyed_table.upsert(batch.filter(has_id()), batch_id)
            unkeyed_table.write(batch.filter(~has_id()), batch_id)

    consume(updates, write_batch, work / "progress", schedule, output_mode="update")
    return keyed_table.read().unionByName(unkeyed_table.read().drop("batch_id"))


def stream_dedup_events(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Deduplicate an at-least-once stream into a table with one row per event."""
    events = stream_table(spark, data_dir, "bet_events")
    return deduplicate_stream(events, work_folder(spark, work_dir), schedule)
