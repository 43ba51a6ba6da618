"""Jobs that archive messages and export events, partitioned by date."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from queuemill.functions.times import utc_date
from queuemill.functions.totals import checksum, total_bytes
from queuemill.operators.nesting import flatten
from queuemill.sources.folders import work_folder
from queuemill.sources.formats import CSV, PARQUET
from queuemill.sources.outputs import DailyTable
from queuemill.sources.tables import QUEUE_KEY, read_table, stream_table
from queuemill.streaming.runner import BACKLOG, Schedule, save_stream


def archive_raw_messages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Archive raw messages partitioned by delivery date, and return totals per date and queue.

    Messages arrive in time order, so each task writes to few partitions and no shuffle is needed.
    """
    work_root = work_folder(spark, work_dir)
    messages_df = stream_table(spark, data_dir, "queue_messages")
    dated_df = messages_df.withColumn("delivered_date", utc_date("delivered_at"))
    archive_df = save_stream(
        dated_df,
        PARQUET,
        work_root / "archive",
        work_root / "progress",
        schedule,
        ["delivered_date"],
    )
    return archive_df.groupBy("delivered_date", *QUEUE_KEY).agg(
        count("*").alias("messages"),
        count_if(col("body").isNull()).alias("null_bodies"),
        total_bytes("body").alias("body_bytes"),
        checksum("body").alias("checksum"),
    )


def export_daily_csv(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Export flattened events as CSV partitioned by received date, and read the export back.

    If ``day`` is given, only that partition is overwritten.
    """
    events_df = read_table(spark, data_dir, "bet_events")
    if day:
        start = datetime.datetime.combine(day, datetime.time.min, datetime.UTC)
        end = datetime.datetime.combine(day, datetime.time.max, datetime.UTC)
        events_df = events_df.filter(col("received_at").between(start, end))
    dated_df = events_df.select(utc_date("received_at").alias("received_date"), "*")
    flat_df = flatten(dated_df.drop("received_at"))
    table = DailyTable(
        work_folder(spark, work_dir) / "csv", flat_df.schema, "received_date", CSV
    )
    table.replace_days(flat_df)
    return table.read()
