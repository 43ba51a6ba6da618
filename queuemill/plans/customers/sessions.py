"""Sessionization of customer bets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from queuemill.functions.times import MINUTE, micros_between, period_number, utc_date
from queuemill.functions.totals import total
from queuemill.plans.events import EventDeduplicator, is_stake, filter_timed_events
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.tables import stream_table
from queuemill.streaming.pruning import date_range_filter
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable

SESSION_GAP = 30 * MINUTE


class SessionHandler:
    """Batch handler that maintains customer sessions with a 30-minute inactivity gap.

    Each batch's new bets are merged with adjacent stored sessions, so a late bet can merge two
    sessions into one. Sessions are stored as one row per product to keep the distinct product
    count exact after any merge.
    """

    def __init__(self, folder: Folder):
        key_ddl = "customerid STRING, producttype STRING"
        self._seen = EventDeduplicator(
            folder / "seen", f"{key_ddl}, event_at TIMESTAMP_LTZ, amount INT"
        )
        interval_ddl = "first_date DATE, last_date DATE, started_at TIMESTAMP_LTZ, ended_at TIMESTAMP_LTZ"
        self._sessions = KeyedTable(
            folder / "sessions",
            f"{interval_ddl}, {key_ddl}, bets BIGINT, staked BIGINT",
            ["first_date", "last_date", "customerid", "started_at", "producttype"],
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        new_stakes = self._seen.admit(
            filter_timed_events(events.filter(is_stake())), batch_id
        )
        date_filter = date_range_filter(
            new_stakes, "event_date", "first_date", "last_date", margin_days=1
        )
        existing = self._sessions.lookup(
            new_stakes.select("customerid"), batch_id, date_filter
        )
        merged = _merge_sessions(
            _partial_sessions(new_stakes).unionByName(
                existing.drop("first_date", "last_date")
            )
        )
        updates = merged.withColumns(
            {"first_date": utc_date("started_at"), "last_date": utc_date("ended_at")}
        )
        self._sessions.upsert(updates, batch_id, replacing=existing)

    def read(self) -> DataFrame:
        return (
            self._sessions.read()
            .groupBy("customerid", "started_at", "ended_at")
            .agg(
                F.sum("bets").alias("bets"),
                count("producttype").alias("products"),
                F.sum("staked").alias("staked"),
            )
        )


def stream_customer_sessions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Group each customer's bets into sessions that end after 30 minutes of inactivity."""
    work_root = work_folder(spark, work_dir)
    handler = SessionHandler(work_root)
    consume(
        stream_table(spark, data_dir, "bet_events"),
        handler,
        work_root / "progress",
        schedule,
    )
    return handler.read()


def _partial_sessions(stakes: DataFrame) -> DataFrame:
    """Pre-aggregate bets by customer, product and time bucket of length ``SESSION_GAP``.

    Bets in the same bucket always belong to the same session. The row count per customer then
    scales with the time range covered rather than the number of bets.
    """
    time_bucket = period_number("event_at", SESSION_GAP).alias("period")
    return (
        stakes.groupBy("customerid", "producttype", time_bucket)
        .agg(
            F.min("event_at").alias("started_at"),
            F.max("event_at").alias("ended_at"),
            count("*").alias("bets"),
            total("amount").alias("staked"),
        )
        .drop("period")
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge each customer's intervals that overlap or are at most ``SESSION_GAP`` apart."""
    customer_window = Window.partitionBy("customerid").orderBy("started_at")
    prev_max_end = F.max("ended_at").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("customerid", "session")
    return (
        intervals.withColumn(
            "opens", micros_between(prev_max_end, "started_at") > SESSION_GAP
        )
        .withColumn("session", count_if("opens").over(customer_window))
        .withColumns(
            {
                "started_at": F.min("started_at").over(session_window),
                "ended_at": F.max("ended_at").over(session_window),
            }
        )
        .groupBy("customerid", "started_at", "ended_at", "producttype")
        .agg(F.sum("bets").alias("bets"), F.sum("staked").alias("staked"))
    )
