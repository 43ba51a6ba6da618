"""Message loss detection for streams without offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead, when

from queuemill.functions.bets import extract_bet_id, extract_step_number
from queuemill.functions.envelope import has_id
from queuemill.sources.tables import read_table


def find_delivery_discrepancies(
    publish_log: DataFrame, received_events: DataFrame
) -> DataFrame:
    """Return the events that weren't both sent exactly once and received exactly once.

    Uses a union and a single aggregation instead of an outer join.
    """
    combined = publish_log.select("source", "id", "sent_at").unionByName(
        received_events.select("source", "id", "received_at"), allowMissingColumns=True
    )
    sent_count = count("sent_at")
    received_count = count("received_at")
    status = (
        when(received_count == 0, "lost")
        .when(sent_count == 0, "unlogged")
        .when(received_count > 1, "duplicated")
        .when(sent_count > 1, "resent")
    )
    return (
        combined.filter(has_id())
        .groupBy("source", "id")
        .agg(
            status.alias("status"),
            sent_count.alias("sends"),
            received_count.alias("receipts"),
            F.min("sent_at").alias("first_sent_at"),
            F.min("received_at").alias("first_received_at"),
        )
        .filter(col("status").isNotNull())
    )


def reconcile_sent_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the publish log with received events to find lost, duplicate and unlogged ones."""
    return find_delivery_discrepancies(
        read_table(spark, data_dir, "publish_log"),
        read_table(spark, data_dir, "bet_events"),
    )


def missing_steps(events: DataFrame) -> DataFrame:
    """Return each gap in a bet's step sequence, with the earliest arrival time of any later step."""
    steps = (
        events.select(
            extract_bet_id("id").alias("bet"),
            extract_step_number("id").alias("step"),
            "received_at",
        )
        .filter(col("step") > 0)
        .groupBy("bet", "step")
        .agg(F.min("received_at").alias("received_at"))
    )
    # Step numbers have at most four digits, which bounds each window partition regardless of skew.
    desc_window = Window.partitionBy("bet").orderBy(desc("step"))
    gaps = steps.select(
        "bet",
        (lead("step", default=0).over(desc_window) + 1).alias("first_missing"),
        (col("step") - 1).alias("last_missing"),
        F.min("received_at").over(desc_window).alias("noticed_at"),
    )
    return gaps.filter(col("first_missing") <= col("last_missing"))


def find_missing_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages from the gaps in each bet's step numbers."""
    return missing_steps(read_table(spark, data_dir, "bet_events"))
