"""Event-time totals and revenue over deduplicated events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    expr,
    grouping_id,
    lit,
    struct,
    weekday,
    when,
)

from queuemill.functions.bets import house_revenue
from queuemill.functions.envelope import has_id
from queuemill.functions.times import HOUR, period_start
from queuemill.functions.totals import total
from queuemill.operators.codec import decode
from queuemill.plans.decoding.bodies import QuarantineHandler
from queuemill.plans.events import (
    EventDeduplicator,
    enrich_events,
    filter_timed_events,
    deduplicate_events,
)
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST
from queuemill.sources.tables import read_table, stream_queue, stream_table
from queuemill.streaming.handlers import held
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable


def build_revenue_report(events: DataFrame) -> DataFrame:
    """Aggregate events, customers and revenue by week and product, with subtotals and a total."""
    deduped = deduplicate_events(
        filter_timed_events(events),
        date_sub("event_date", weekday("event_date")).alias("week_start"),
        "producttype",
        "customerid",
        house_revenue(col("type"), col("amount")).alias("revenue"),
    )
    # Pre-aggregate by customer, since the cube expands each row into four grouping sets.
    per_customer = deduped.groupBy("week_start", "producttype", "customerid").agg(
        count("*").alias("events"), F.sum("revenue").alias("revenue")
    )
    level = lit(["week_product", "week", "product", "all"])[grouping_id()]
    return (
        per_customer.cube("week_start", "producttype")
        .agg(
            level.alias("level"),
            F.sum("events").alias("events"),
            count_distinct("customerid").alias("customers"),
            F.sum("revenue").alias("revenue"),
        )
        .select("level", "week_start", "producttype", "events", "customers", "revenue")
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue and distinct customers by week and product, with all subtotals."""
    return build_revenue_report(read_table(spark, data_dir, "bet_events"))


class HourlyTotalsHandler:
    """Batch handler that maintains counts and amounts by event-time hour, product and type."""

    def __init__(self, folder: Folder):
        group_fields = "hour_start TIMESTAMP_LTZ, producttype STRING, type STRING"
        self._seen = EventDeduplicator(folder / "seen", f"{group_fields}, amount INT")
        self._hours = KeyedTable(
            folder / "hours",
            f"event_date DATE, {group_fields}, events BIGINT, base_total BIGINT, base_max INT",
            ["event_date", "hour_start", "producttype", "type"],
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        by_hour = filter_timed_events(events).withColumn(
            "hour_start", period_start("event_at", HOUR)
        )
        updates = self._seen.admit(by_hour, batch_id).selectExpr(
            *self._hours.keys,
            "1 AS events",
            "amount AS base_total",
            "amount AS base_max",
        )
        aggregations = {"events": F.sum, "base_total": total, "base_max": F.max}
        self._hours.merge(updates, batch_id, aggregations)

    def read(self) -> DataFrame:
        return self._hours.read().drop("event_date")


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Maintain hourly totals by product and type. Late events update their event-time hour."""
    job_folder = work_folder(spark, work_dir)
    handler = HourlyTotalsHandler(job_folder)
    consume(
        stream_table(spark, data_dir, "bet_events"),
        handler,
        job_folder / "progress",
        schedule,
    )
    return handler.read()


class DailyRevenueHandler:
    """Batch handler that aggregates raw deliveries into revenue per day and product.

    Deduplicates on ``source`` and ``id``, keeping the lowest ``delivery_id``. If a lower one
    arrives in a later batch, the superseded delivery is retracted from its day's totals.
    """

    def __init__(self, folder: Folder):
        self.quarantine = QuarantineHandler(folder / "quarantine")
        fields = "delivery_id: BIGINT, event_date: DATE, producttype: STRING, revenue: BIGINT"
        self.events = KeyedTable(
            folder / "events",
            f"source STRING, id STRING, booking STRUCT<{fields}>, replaced STRUCT<{fields}>",
            ["id", "source"],
        )
        self._days = KeyedTable(
            folder / "days",
            "event_date DATE, producttype STRING, events BIGINT, revenue BIGINT",
            ["event_date", "producttype"],
        )

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        with held(self._validate(messages)) as validated:
            self.quarantine(validated, batch_id)
            self._keep_lowest(validated.filter(col("fault").isNull()), batch_id)

        upserts = self.events.written_by(batch_id)
        additions = upserts.selectExpr("booking.*", "1 AS events")
        retractions = upserts.filter("replaced IS NOT NULL").selectExpr(
            "replaced.*", "-1 AS events"
        )
        deltas = additions.union(retractions).withColumn(
            "revenue", expr("events * revenue")
        )
        self._days.merge(deltas, batch_id, {"events": F.sum, "revenue": F.sum})

    def read(self) -> DataFrame:
        return self._days.read().filter(col("events") > 0)

    @staticmethod
    def _validate(messages: DataFrame) -> DataFrame:
        events = enrich_events(
            decode(messages).select("delivery_id", "body", "fault", "record.*")
        )
        error_code = when(~has_id(), "no_id").when(
            col("event_at").isNull(), "no_event_time"
        )
        revenue = house_revenue(col("type"), col("amount")).alias("revenue")
        return events.withColumn("fault", coalesce("fault", error_code)).select(
            "delivery_id",
            "fault",
            when(col("fault").isNotNull(), col("body")).alias("body"),
            "source",
            "id",
            struct("delivery_id", "event_date", "producttype", revenue).alias(
                "booking"
            ),
        )

    def _keep_lowest(self, valid_events: DataFrame, batch_id: int) -> None:
        keys = self.events.keys
        stored = self.events.lookup(valid_events.select(*keys), batch_id)
        candidates = valid_events.select(*keys, "booking").unionByName(
            stored.select(*keys, col("booking").alias("replaced")),
            allowMissingColumns=True,
        )
        upserts = (
            candidates.groupBy(*keys)
            .agg(F.min("booking").alias("booking"), F.min("replaced").alias("replaced"))
            .filter("replaced IS NULL OR booking.delivery_id < replaced.delivery_id")
        )
        self.events.upsert(upserts, batch_id)


def queue_to_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    queue: str = DEFAULT_QUEUE,
    virtual_host: str = DEFAULT_VIRTUAL_HOST,
    queues_dir: str | None = None,
) -> DataFrame:
    """Decode, validate and deduplicate queue messages, and maintain daily revenue per product."""
    job_folder = work_folder(spark, work_dir)
    handler = DailyRevenueHandler(job_folder)
    messages = stream_queue(spark, data_dir, queue, virtual_host, queues_dir)
    consume(
        messages.select("delivery_id", "body"),
        handler,
        job_folder / "progress",
        schedule,
    )
    return handler.read()
