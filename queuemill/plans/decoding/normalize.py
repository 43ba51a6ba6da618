"""Parse the envelope's string fields into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from queuemill.functions.bets import extract_bet_id, extract_step_number
from queuemill.functions.times import parse_timestamp, seventh_fraction_digit
from queuemill.functions.traces import parse_traceparent
from queuemill.operators.nesting import flatten
from queuemill.sources.folders import work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.tables import read_table


def with_normalized_columns(events: DataFrame) -> DataFrame:
    """Flatten events and add typed columns. Values that cannot be parsed become null."""
    parsed = flatten(events).withColumns(
        {
            "bet": extract_bet_id("id"),
            "step": extract_step_number("id"),
            "event_at": parse_timestamp("time"),
            "context": parse_traceparent(col("traceparent")),
        }
    )
    return parsed.withColumns(
        {
            "event_ticks": when(
                col("event_at").isNotNull(), seventh_fraction_digit("time")
            ),
            "booked_at": parse_timestamp("Transaction_Date"),
            "parent_traceid": col("context.traceid"),
            "parent_spanid": col("context.spanid"),
            "sampled": col("context.sampled"),
        }
    ).drop("context")


def normalize_events(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store events with their timestamps, bet ID, step and trace context as typed columns."""
    events = read_table(spark, data_dir, "bet_events")
    return store_versioned(
        with_normalized_columns(events), work_folder(spark, work_dir) / "events"
    ).select(
        "id",
        "received_at",
        "bet",
        "step",
        "event_at",
        "event_ticks",
        "booked_at",
        "parent_traceid",
        "parent_spanid",
        "sampled",
    )
