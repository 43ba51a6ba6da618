"""Resequence each bet's events by step number."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    expr,
    least,
    lit,
    row_number,
    when,
    zeroifnull,
)

from queuemill.functions.bets import extract_bet_id, extract_step_number
from queuemill.functions.envelope import envelope
from queuemill.functions.json_text import to_body
from queuemill.plans.events import RESTART_AT, in_round
from queuemill.sources.folders import Folder, materialized, work_folder
from queuemill.sources.formats import file_stream
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import QueueStore
from queuemill.sources.tables import SCHEMAS, stream_table
from queuemill.streaming.handlers import held, publish_to
from queuemill.streaming.runner import consume
from queuemill.streaming.state import KeyedTable

ORDERED_QUEUE = "ordered_bets"


class Resequencer:
    """Batch handler that publishes a bet's step once all preceding steps have arrived.

    State has one row per bet and step, which stores the envelope only while the step is buffered.
    Duplicates are aggregated before the shuffle and step numbers have four digits, so each bet's
    window partition stays small. Events whose id has no valid bet or step are quarantined.
    """

    def __init__(self, folder: Folder, queues: QueueStore, queue: str = ORDERED_QUEUE):
        schema = (
            "bet STRING, step INT, copies BIGINT, arrived_at TIMESTAMP_LTZ, body STRING"
        )
        self._steps = KeyedTable(folder / "steps", schema, ["bet", "step"])
        self._set_aside = BatchTable(folder / "set_aside", SCHEMAS["bet_events"])
        self._publish = publish_to(queues, queue)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        has_step = coalesce(extract_step_number("id") > 0, lit(False))
        batch_steps = (
            events.filter(has_step)
            .groupBy(
                extract_bet_id("id").alias("bet"),
                extract_step_number("id").alias("step"),
            )
            .agg(
                count("*").alias("more"),
                F.min("received_at").alias("received_at"),
                F.min(to_body(envelope())).alias("envelope"),
            )
        )
        with held(events), materialized(batch_steps) as incoming_steps:
            self._set_aside.write(events.filter(~has_step), batch_id)
            with held(self._advance(incoming_steps, batch_id)) as updates:
                # Replays are idempotent: they read the same prior state and do not republish.
                headers = create_map(
                    lit("bet"), "bet", lit("step"), expr("STRING(step)")
                )
                self._publish(
                    updates.filter("is_due").withColumn("headers", headers), batch_id
                )
                buffered_body = when(~col("is_due"), col("body"))
                self._steps.upsert(updates.withColumn("body", buffered_body), batch_id)

    def read(self) -> DataFrame:
        is_released = col("body").isNull()
        window = Window.partitionBy("bet")
        first_missing_step = count_if(is_released).over(window).cast("int") + 1
        return self._steps.read().select(
            "bet",
            "step",
            "copies",
            "arrived_at",
            when(is_released, "released").otherwise("held").alias("status"),
            when(is_released, F.max("arrived_at").over(window.orderBy("step"))).alias(
                "released_at"
            ),
            when(~is_released, first_missing_step).alias("waiting_for"),
        )

    def _advance(self, incoming_steps: DataFrame, batch_id: int) -> DataFrame:
        """Return the steps changed by this batch. ``is_due`` marks those ready to publish."""
        stored_steps = self._steps.lookup(incoming_steps.select("bet"), batch_id)
        body = when(col("copies").isNull(), col("envelope")).otherwise(col("body"))
        has_no_gap = row_number().over(
            Window.partitionBy("bet").orderBy("step")
        ) == col("step")
        return (
            stored_steps.join(incoming_steps, ["bet", "step"], "full")
            .withColumns(
                {
                    "body": body,
                    "is_due": has_no_gap & body.isNotNull(),
                    "copies": zeroifnull("copies") + zeroifnull("more"),
                    "arrived_at": least("arrived_at", "received_at"),
                }
            )
            .filter(col("is_due") | col("more").isNotNull())
            .drop("envelope")
        )


def stream_resequence_bets(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    restart_at: datetime.datetime = RESTART_AT,
) -> DataFrame:
    """Publish each bet's events in step order, buffering those that arrive out of order.

    Events land in an inbox in two rounds, split at ``restart_at``, and the stream is restarted
    between them. Returns each step with its status (``released`` or ``held``) and the missing
    step it is waiting for, if any.
    """
    job_folder = work_folder(spark, work_dir)
    events = stream_table(spark, data_dir, "bet_events")
    inbox = (job_folder / "inbox").create()
    for round_no in (1, 2):
        landing_table = BatchTable(inbox / str(round_no), events.schema)
        round_events = events.filter(in_round(round_no, "received_at", restart_at))
        consume(round_events, landing_table.write, job_folder / f"landing-{round_no}")
        reader = file_stream(spark, events.schema).option("recursiveFileLookup", True)
        resequencer = Resequencer(job_folder, QueueStore(job_folder / "queues"))
        consume(reader.parquet(inbox.path), resequencer, job_folder / "progress")
    return resequencer.read()
