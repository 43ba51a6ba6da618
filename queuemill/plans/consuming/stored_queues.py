"""Run producers and consumers against a shared stored queue in two rounds.

The first round processes records before a cutoff timestamp, and the second processes the rest.
This uses recorded traffic to show how a consumer resumes after new messages have been queued.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, crc32, lit

from queuemill.functions.envelope import SENT_ENVELOPE_SCHEMA
from queuemill.functions.totals import total
from queuemill.operators.codec import decode
from queuemill.plans.consuming.console import print_and_count
from queuemill.plans.consuming.outputs import save_as_csv
from queuemill.plans.decoding.bodies import store_or_quarantine
from queuemill.plans.events import RESTART_AT, in_round
from queuemill.plans.publishing.producer import with_body
from queuemill.sources.folders import work_folder
from queuemill.sources.formats import single_row_df
from queuemill.sources.markers import Marker
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST, QueueStore
from queuemill.sources.tables import stream_queue, stream_table
from queuemill.streaming.capped import (
    DEFAULT_MAX_MESSAGES,
    StoreBatches,
    removing_consumer,
)
from queuemill.streaming.handlers import mapped, publish_to
from queuemill.streaming.options import ConsumerOptions
from queuemill.streaming.runner import BACKLOG, DEFAULT_TIME_LIMIT_MS, Schedule, consume


def consume_stored_queue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
    restart_at: datetime.datetime = RESTART_AT,
) -> DataFrame:
    """Publish the outbox to a queue that the counting, CSV and quarantine consumers all read.

    Returns each message's stable ``delivery_id``, round and outcome, along with the totals of the
    other two consumers. Each consumer resumes from its own checkpoint without reprocessing.
    """
    work_root = work_folder(spark, work_dir)
    queues = QueueStore(work_root / "queues")
    rounds = BatchTable(work_root / "rounds", "round_no INT")

    def run_round(round_no: int) -> tuple[DataFrame, ...]:
        records = stream_table(spark, data_dir, "outbox_records")
        messages = with_body(
            records.filter(in_round(round_no, "created_at", restart_at))
        )
        consume(messages, publish_to(queues, queue), work_root / f"producer-{round_no}")
        round_df = single_row_df(spark).withColumn("round_no", lit(round_no))
        record_round = mapped(lambda batch: round_df, rounds.write)
        return (
            print_and_count(queues.stream(queue), work_root / "counting", BACKLOG),
            save_as_csv(queues.stream(queue), work_root / "saving"),
            *store_or_quarantine(
                queues.stream(queue), work_root / "validating", BACKLOG, record_round
            ),
        )

    run_round(1)
    counts, csv_df, accepted, quarantined = run_round(2)

    select_exprs = (
        "delivery_id",
        "batch_id",
        "id",
        "BIGINT(Transaction.BaseAmount) AS amount",
    )
    rejected = decode(quarantined, SENT_ENVELOPE_SCHEMA).select("*", "record.*")
    outcomes = accepted.selectExpr(*select_exprs, "'accepted' AS outcome").unionByName(
        rejected.selectExpr(*select_exprs, "reason AS outcome")
    )
    return outcomes.join(rounds.read(), "batch_id").select(
        "delivery_id",
        "round_no",
        "outcome",
        "id",
        col("amount").alias("Transaction_BaseAmount"),
        counts.agg(total("messages")).scalar().alias("counted"),
        csv_df.agg(count("*")).scalar().alias("csv_rows"),
    )


def consume_and_remove(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    batch_messages: int = DEFAULT_MAX_MESSAGES,
    time_limit_ms: int = DEFAULT_TIME_LIMIT_MS,
    restart_at: datetime.datetime = RESTART_AT,
) -> DataFrame:
    """Consume and delete messages in capped batches, so a new consumer sees only later arrivals.

    Deliveries are copied to the job's own queue, leaving the source unchanged. Each round starts
    a consumer with a fresh checkpoint; a consumer is resumed only after a failure. Returns each
    message's round, body ``checksum``, batch ID and batch size.
    """
    work_root = work_folder(spark, work_dir)
    options = ConsumerOptions(
        queue, virtual_host, time_limit_ms, batch_messages=batch_messages
    )
    queues = QueueStore(work_root / "queues", virtual_host)
    output = BatchTable(
        work_root / "messages", "delivery_id BIGINT, round_no INT, body STRING"
    )
    # Tracks the number of completed consumers and the number of batches they wrote.
    marker = Marker(work_root / "finished", 0, 0)

    def run_round(round_no: int) -> None:
        num_completed, first_batch_id = marker.read()
        deliveries = stream_queue(spark, data_dir, queue, virtual_host)
        messages = deliveries.filter(in_round(round_no, "delivered_at", restart_at))
        consume(
            messages,
            publish_to(queues, queue, keep_ids=True),
            work_root / f"producer-{round_no}",
        )

        columns = "delivery_id", lit(round_no).alias("round_no"), "body"
        handler = StoreBatches(output, columns, first_batch_id)
        consumer = removing_consumer(
            queues, queue, work_root / f"consumer-{num_completed}", options.cap
        )
        consumer.run(handler, Schedule(options.time_limit_ms, drains=True))
        marker.change(
            (num_completed, first_batch_id), (num_completed + 1, output.next_batch_id())
        )

    if marker.read()[0] % 2 == 0:
        run_round(1)
    run_round(2)
    return output.read().select(
        "delivery_id",
        "round_no",
        crc32("body").alias("checksum"),
        "batch_id",
        count("*").over(Window.partitionBy("batch_id")).alias("batch_rows"),
    )
