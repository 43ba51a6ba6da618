"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType, TimestampType

from queuemill.functions.envelope import ENVELOPE
from queuemill.sources.folders import Folder
from queuemill.sources.formats import Schema, file_stream
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST, QueueStore

# Composite key that identifies a queue in the deliveries table.
QUEUE_KEY = ("virtual_host", "queue")

SCHEMAS: dict[str, Schema] = {
    "bet_events": StructType([*ENVELOPE, StructField("received_at", TimestampType())]),
    "queue_messages": """
        delivery_id BIGINT, virtual_host STRING, queue STRING, enqueued_at TIMESTAMP_LTZ,
        delivered_at TIMESTAMP_LTZ, redelivered BOOLEAN, body STRING""",
    "outbox_records": """
        record_id BIGINT, routing_key STRING, customerid STRING, id STRING, producttype STRING,
        source STRING, subject STRING, type STRING, traceid STRING, spanid STRING,
        created_at TIMESTAMP_LTZ, booked_at TIMESTAMP_LTZ, base_amount BIGINT,
        customer_amount BIGINT""",
    "publish_log": "send_id BIGINT, sent_at TIMESTAMP_LTZ, source STRING, id STRING",
    **dict.fromkeys(
        ["csv_records", "csv_retry_records"],
        "file_name STRING, record_no BIGINT, batch_id BIGINT, attempt INT, record_text STRING",
    ),
    "trace_spans": """
        traceid STRING, spanid STRING, parent_spanid STRING, service STRING,
        started_at TIMESTAMP_LTZ""",
    "account_versions": """
        version_id BIGINT, customerid STRING, valid_from TIMESTAMP_LTZ, currency STRING,
        market STRING, status STRING, daily_limit BIGINT""",
    "currency_rates": "currency STRING, rate_date DATE, rate DECIMAL(12, 6)",
    "consumer_settings": """
        consumer STRING, virtual_host STRING, exchange_name STRING, queue STRING,
        time_limit STRING, max_messages STRING""",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive."""
    if not Folder(spark, f"{data_dir}/{name}.parquet").exists():
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    # The file source only accepts a single file through a glob pattern.
    return file_stream(spark, SCHEMAS[name]).parquet(f"{data_dir}/{{{name}.parquet}}")


def on_queue(
    deliveries: DataFrame,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
) -> DataFrame:
    """Filter deliveries to one queue. The exact-match predicates are pushed down to the scan."""
    return deliveries.filter(
        (col("virtual_host") == virtual_host) & (col("queue") == queue)
    )


def stream_queue(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    queues_dir: str | None = None,
) -> DataFrame:
    """Stream a queue from ``queues_dir`` if given, otherwise from the broker's deliveries table."""
    if queues_dir:
        return QueueStore(Folder(spark, queues_dir), virtual_host).stream(queue)
    return on_queue(
        stream_table(spark, data_dir, "queue_messages"), queue, virtual_host
    )
