"""Bet life cycle jobs: latest state, transitions and reversal matching."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, inline, lit, struct

from queuemill.functions.bets import REVERSED, SETTLED
from queuemill.functions.times import micros_between
from queuemill.operators.as_of import as_of_join
from queuemill.operators.running import running_max
from queuemill.plans.events import filter_bet_events, deduplicate_events
from queuemill.sources.folders import Folder, materialize, work_folder
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable


class BetStateHandler:
    """Batch handler that upserts each bet's latest event. Older events never replace newer ones."""

    def __init__(self, folder: Folder):
        latest_fields = """
            updated_at: TIMESTAMP_LTZ, last_id: STRING, last_type: STRING, customerid: STRING,
            last_amount: INT"""
        schema = f"bet STRING, opened_at TIMESTAMP_LTZ, latest STRUCT<{latest_fields}>"
        self._bets = KeyedTable(folder, schema, ["bet"])

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        updates = filter_bet_events(events).selectExpr(
            "bet",
            "event_at AS opened_at",
            """struct(event_at AS updated_at, id AS last_id, type AS last_type, customerid,
                      amount AS last_amount) AS latest""",
        )
        self._bets.merge(updates, batch_id, {"opened_at": F.min, "latest": F.max})

    def read(self) -> DataFrame:
        return self._bets.read().select(
            "bet",
            "latest.last_id",
            "latest.last_type",
            "latest.customerid",
            "latest.last_amount",
            "opened_at",
            "latest.updated_at",
        )


def stream_upsert_bet_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Maintain the latest state of each bet, tolerating duplicate and out-of-order events."""
    job_folder = work_folder(spark, work_dir)
    handler = BetStateHandler(job_folder / "bets")
    events = stream_table(spark, data_dir, "bet_events")
    projected = events.select("id", "time", "type", "customerid", "Transaction")
    consume(projected, handler, job_folder / "progress", schedule)
    return handler.read()


def bet_transitions(events: DataFrame) -> DataFrame:
    """Compute counts and min/max wait times of transitions between event types within a bet."""
    order = ["event_at", "id", "type"]
    deduped = deduplicate_events(
        filter_bet_events(events.filter(col("type").isNotNull())), "bet", *order
    )
    steps = materialize(deduped.groupBy("bet", *order).count())
    # In ascending order, the maximum of the preceding rows is the previous row, as with lag().
    lagged = running_max(
        steps, ["bet"], order, struct(*order), "previous", inclusive=False
    )

    def build_transition(from_type_col: str, count: Column, wait_us: Column) -> Column:
        return struct(
            col(from_type_col).alias("from_type"),
            count.cast("long").alias("transitions"),
            wait_us.cast("long").alias("wait"),
        )

    # Distinct events with the same time, id and type count as self-transitions with zero wait.
    transitions = array(
        build_transition(
            "previous.type", lit(1), micros_between("previous.event_at", "event_at")
        ),
        build_transition("type", col("count") - 1, lit(0)),
    )
    return (
        lagged.select("bet", col("type").alias("to_type"), inline(transitions))
        .filter(col("transitions") > 0)
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("transitions").alias("transitions"),
            count_distinct("bet").alias("bets"),
            F.min("wait").alias("min_wait_us"),
            F.max("wait").alias("max_wait_us"),
        )
    )


def count_bet_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between event types within bets to reveal invalid sequences."""
    return bet_transitions(read_table(spark, data_dir, "bet_events"))


def reversal_matches(events: DataFrame) -> DataFrame:
    """As-of join each reversal to its bet's latest settlement and compare their amounts."""
    columns = ("bet", "event_at", "id", "amount")
    reversals = deduplicate_events(
        filter_bet_events(events.filter(col("type") == REVERSED)), *columns
    )
    settlements = filter_bet_events(events.filter(col("type") == SETTLED)).select(
        *columns
    )
    matched = as_of_join(
        materialize(reversals),
        settlements,
        ["bet"],
        "event_at",
        "event_at",
        "settlement",
    )
    return matched.selectExpr(
        "bet",
        "id AS reversal_id",
        "event_at AS reversed_at",
        "amount AS reversed_amount",
        "settlement.id AS settlement_id",
        "settlement.event_at AS settled_at",
        "settlement.amount AS settled_amount",
        """CASE WHEN settlement IS NULL THEN 'orphan'
                WHEN amount = settlement.amount THEN 'matched'
                ELSE 'amount_differs' END AS status""",
    )


def match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the settlement it reverses, flagging orphans and amount mismatches."""
    return reversal_matches(read_table(spark, data_dir, "bet_events"))
