"""Alerts for customers who bet at a high rate or exceed their daily limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, window

from queuemill.functions.times import utc_date, utc_midnight
from queuemill.functions.totals import total
from queuemill.operators.running import running_sum
from queuemill.plans.customers.accounts import versions_of, with_account
from queuemill.plans.events import EventDeduplicator, is_stake, filter_timed_events
from queuemill.sources.folders import Folder, materialized, work_folder
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.handlers import held
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable

_STAKE_SCHEMA = "customerid STRING, event_at TIMESTAMP_LTZ, amount INT"
_CUSTOMER_DAY_KEYS = ["event_date", "customerid"]


class StakeWindowHandler:
    """Batch handler that counts bets per customer in 10-minute windows with a 5-minute slide."""

    def __init__(self, folder: Folder):
        self._seen = EventDeduplicator(folder / "seen", _STAKE_SCHEMA)
        self._windows = KeyedTable(
            folder / "windows",
            "date DATE, customerid STRING, window_start TIMESTAMP_LTZ, bets BIGINT, staked BIGINT",
            ["date", "customerid", "window_start"],
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        new_stakes = self._seen.admit(
            filter_timed_events(events.filter(is_stake())), batch_id
        )
        windowed = new_stakes.withColumn(
            "window", window("event_at", "10 minutes", "5 minutes")
        ).select(
            utc_date("window.start").alias("date"),
            "customerid",
            col("window.start").alias("window_start"),
            lit(1).alias("bets"),
            col("amount").alias("staked"),
        )
        self._windows.merge(windowed, batch_id, {"bets": F.sum, "staked": total})

    def bursts(self, min_bets: int) -> DataFrame:
        return self._windows.read().filter(col("bets") >= min_bets).drop("date")


def stream_stake_bursts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    min_bets: int = 5,
) -> DataFrame:
    """Alert on customers who place at least ``min_bets`` bets in a sliding 10-minute window."""
    work_root = work_folder(spark, work_dir)
    handler = StakeWindowHandler(work_root)
    consume(
        stream_table(spark, data_dir, "bet_events"),
        handler,
        work_root / "progress",
        schedule,
    )
    return handler.bursts(min_bets)


class LimitAlertHandler:
    """Maintains one alert per customer and day, recording when stakes first exceeded the limit.

    A late stake can change the breach time, and a negative stake can retract the alert. Each
    batch therefore recomputes the affected customer-days from their stored stakes.
    """

    def __init__(self, folder: Folder):
        self._stakes = EventDeduplicator(folder / "stakes", _STAKE_SCHEMA)
        alert_schema = """
            customerid STRING, event_date DATE, daily_limit BIGINT, crossed_at TIMESTAMP_LTZ,
            staked BIGINT"""
        self._alerts = KeyedTable(folder / "alerts", alert_schema, _CUSTOMER_DAY_KEYS)

    def update(
        self, events: DataFrame, account_versions: DataFrame, batch_id: int
    ) -> None:
        new_stakes = self._stakes.admit(
            filter_timed_events(events.filter(is_stake())), batch_id
        )
        stakes = new_stakes.unionByName(
            self._stakes.read_near(new_stakes, before=batch_id)
        )
        customer_days = new_stakes.select(*_CUSTOMER_DAY_KEYS).distinct()
        with (
            held(customer_days) as affected_days,
            versions_of(affected_days, account_versions) as affected_versions,
            materialized(
                self._limits(affected_days, affected_versions)
            ) as daily_limits,
            materialized(self._timeline(stakes, daily_limits)) as timeline,
        ):
            existing_alerts = self._alerts.lookup(affected_days, batch_id)
            self._alerts.upsert(
                self._crossings(timeline), batch_id, replacing=existing_alerts
            )

    def read(self) -> DataFrame:
        return self._alerts.read()

    @staticmethod
    def _limits(customer_days: DataFrame, account_versions: DataFrame) -> DataFrame:
        """Add the ``daily_limit`` in effect at the start of each day; drop days without one."""
        day_starts = customer_days.withColumn("day_start", utc_midnight("event_date"))
        return with_account(
            day_starts, account_versions, "day_start", "daily_limit"
        ).dropna()

    @staticmethod
    def _timeline(stakes: DataFrame, daily_limits: DataFrame) -> DataFrame:
        """Sum stakes by customer and event time for the given customer-days."""
        # Recompute the date after aggregating. Grouping by it would let Spark reuse the join's
        # partitioning, which cannot split a single customer-day across partitions.
        return (
            stakes.join(daily_limits, _CUSTOMER_DAY_KEYS)
            .groupBy("customerid", "event_at", "daily_limit")
            .agg(total("amount").alias("amount"))
            .withColumn("event_date", utc_date("event_at"))
        )

    @staticmethod
    def _crossings(timeline: DataFrame) -> DataFrame:
        totals = running_sum(
            timeline, _CUSTOMER_DAY_KEYS, ["event_at"], col("amount"), "staked"
        )
        return (
            totals.filter(col("staked") > col("daily_limit"))
            .groupBy(*_CUSTOMER_DAY_KEYS, "daily_limit")
            .agg(
                F.min("event_at").alias("crossed_at"),
                min_by("staked", "event_at").alias("staked"),
            )
        )


def stream_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Emit one alert per customer and day when cumulative stakes first exceed the daily limit."""
    work_root = work_folder(spark, work_dir)
    handler = LimitAlertHandler(work_root)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        handler.update(
            events, read_table(spark, data_dir, "account_versions"), batch_id
        )

    consume(
        stream_table(spark, data_dir, "bet_events"),
        process_batch,
        work_root / "progress",
        schedule,
    )
    return handler.read()
