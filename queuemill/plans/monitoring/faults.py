"""Decode error counts by queue and error type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from queuemill.functions.json_text import PARSE_ERRORS
from queuemill.functions.times import HOUR, period_start, utc_date
from queuemill.plans.decoding.bodies import with_fault
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.tables import QUEUE_KEY, stream_table
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable


class FaultCountHandler:
    """Batch handler that counts messages and each type of parse error per queue and hour."""

    def __init__(self, folder: Folder):
        key_schema = (
            "date DATE, virtual_host STRING, queue STRING, hour_start TIMESTAMP_LTZ"
        )
        self._sums = dict.fromkeys(["messages", *PARSE_ERRORS], F.sum)
        schema = ", ".join([key_schema, *[f"{name} BIGINT" for name in self._sums]])
        self._hours = KeyedTable(folder, schema, ["date", *QUEUE_KEY, "hour_start"])

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        increments = with_fault(deliveries).select(
            utc_date("delivered_at").alias("date"),
            *QUEUE_KEY,
            period_start("delivered_at", HOUR).alias("hour_start"),
            lit(1).alias("messages"),
            *[
                col("fault").eqNullSafe(error).cast("int").alias(error)
                for error in PARSE_ERRORS
            ],
        )
        self._hours.merge(increments, batch_id, self._sums)

    def read(self) -> DataFrame:
        return self._hours.read().drop("date")


def stream_fault_counts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Count malformed bodies by queue, hour and error type to detect faulty producers early."""
    work = work_folder(spark, work_dir)
    handler = FaultCountHandler(work / "hours")
    consume(
        stream_table(spark, data_dir, "queue_messages"),
        handler,
        work / "progress",
        schedule,
    )
    return handler.read()
