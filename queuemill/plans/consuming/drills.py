"""Simulate consumer restarts and failures on recorded traffic and return the stored output."""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from queuemill.operators.codec import decode
from queuemill.plans.events import RESTART_AT
from queuemill.sources.folders import scratch_folder
from queuemill.sources.formats import PARQUET
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST, QueueStore
from queuemill.sources.tables import on_queue, read_table, stream_queue
from queuemill.streaming.handlers import fan_out
from queuemill.streaming.runner import consume, save_stream


class InjectedFailure(RuntimeError):
    """Raised deliberately to simulate a batch failure."""


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    stopped_at: datetime.datetime = RESTART_AT,
) -> DataFrame:
    """Simulate restarts: three runs share one checkpoint and write each message exactly once.

    The first run reads the messages delivered before ``stopped_at``. The rest are published while
    the consumer is stopped, and the third run finds no new messages. The consumer itself is
    unaware of the cutoff. Returns each message with the run that wrote it.
    """
    work_root = scratch_folder(spark)
    queues = QueueStore(work_root / "queues", virtual_host)
    messages = on_queue(
        read_table(spark, data_dir, "queue_messages"), queue, virtual_host
    )
    envelopes = decode(queues.stream(queue)).select("delivery_id", "record.*")

    def run_consumer(run_no: int) -> DataFrame:
        tagged = envelopes.withColumn("run_no", lit(run_no))
        return save_stream(
            tagged, PARQUET, work_root / "envelopes", work_root / "progress"
        )

    queues.publish(
        messages.filter(col("delivered_at") < stopped_at), queue, keep_ids=True
    )
    run_consumer(1)
    queues.publish(
        messages.filter(col("delivered_at") >= stopped_at), queue, keep_ids=True
    )
    run_consumer(2)
    return run_consumer(3).select("delivery_id", "run_no", "id", "type")


def recover_failed_batch(
    spark: SparkSession,
    data_dir: str,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
) -> DataFrame:
    """Simulate the worst-case failure: after a batch is written but before its checkpoint commit.

    The error stops the stream, and the batch is replayed on restart. Returns each stored message
    with its batch ID and the number of handler calls for that batch.
    """
    work_root = scratch_folder(spark)
    messages = stream_queue(spark, data_dir, queue, virtual_host)
    envelopes = decode(messages).select("delivery_id", "record.*")
    table = BatchTable(work_root / "envelopes", envelopes.schema)
    call_log = work_root / "calls"

    def record_call(batch: DataFrame, batch_id: int) -> None:
        call_df = spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch_id")
        call_log.write_once(f"call={uuid.uuid4()}", call_df.write.parquet)

    def inject_failure(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            raise InjectedFailure(
                f"batch {batch_id} is stored but not recorded as done"
            )

    try:
        consume(
            envelopes,
            fan_out(record_call, table.write, inject_failure),
            work_root / "progress",
        )
    except InjectedFailure:
        consume(envelopes, fan_out(record_call, table.write), work_root / "progress")

    attempts = (
        PARQUET.read(call_log, "batch_id BIGINT, call STRING")
        .groupBy("batch_id")
        .count()
    )
    return (
        table.read()
        .join(attempts, "batch_id")
        .selectExpr(
            "delivery_id", "id", "type", "batch_id", "CAST(count AS INT) AS attempt"
        )
    )
