"""Join the stream of placed bets with the stream of their outcomes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, floor, lit, struct

from queuemill.functions.bets import OUTCOME_TYPES, PLACED
from queuemill.functions.times import DAY, micros_between
from queuemill.operators.running import row_numbers
from queuemill.plans.events import EventDeduplicator, filter_bet_events
from queuemill.sources.folders import Folder, materialized, work_folder
from queuemill.sources.outputs import BatchTable
from queuemill.sources.tables import stream_table
from queuemill.streaming.runner import BACKLOG, Schedule, consume

_EVENTS_PER_BLOCK = 512


class SettlementMatcher:
    """Batch handler that matches each placed bet to its outcomes within the next 24 hours.

    Spark's stream-stream outer join requires a watermark and would drop late events. This handler
    persists both sides as state instead, and writes each pair in the batch that delivers the
    second of its two events, however late it arrives.
    """

    def __init__(self, folder: Folder):
        event_schema = (
            "bet STRING, id STRING, type STRING, event_at TIMESTAMP_LTZ, amount INT"
        )
        self._events = EventDeduplicator(folder / "events", event_schema)
        pair_schema = """
            placement BINARY, bet STRING, placed_id STRING, placed_at TIMESTAMP_LTZ, stake INT,
            outcome STRING, closed_at TIMESTAMP_LTZ, paid INT"""
        self._pairs = BatchTable(folder / "pairs", pair_schema)

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        bet_events = filter_bet_events(
            events.filter(col("type").isin(PLACED, *OUTCOME_TYPES))
        )
        new_events = self._events.admit(bet_events, batch_id)
        prior_events = self._events.read_near(
            new_events, before=batch_id, margin_days=1
        )
        candidates = new_events.withColumn("is_new", lit(True)).unionByName(
            prior_events.join(new_events, "bet", "left_semi").withColumn(
                "is_new", lit(False)
            )
        )
        with new_pairs(candidates) as pairs:
            self._pairs.write(pairs, batch_id)

    def read(self) -> DataFrame:
        """Return all matched pairs, plus unmatched placements with null outcome columns."""
        pairs = self._pairs.read()
        # Avoid an outer join, since Spark can't split a skewed key on its nullable side.
        matched_keys = pairs.select("placement").distinct()
        placements = _select_placements(self._events.read())
        unmatched = placements.join(matched_keys, "placement", "left_anti")
        return pairs.unionByName(unmatched, allowMissingColumns=True).select(
            "bet", "placed_id", "placed_at", "stake", "outcome", "closed_at", "paid"
        )


def stream_match_settlements(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Join placed bets with their outcomes, and report the bets that have none within a day."""
    work_root = work_folder(spark, work_dir)
    matcher = SettlementMatcher(work_root)
    consume(
        stream_table(spark, data_dir, "bet_events"),
        matcher,
        work_root / "progress",
        schedule,
    )
    return matcher.read()


@contextmanager
def new_pairs(
    events: DataFrame, block_size: int = _EVENTS_PER_BLOCK
) -> Iterator[DataFrame]:
    """Yield the placement-outcome pairs in which at least one event has ``is_new`` set.

    To handle skew, a bet with more than ``block_size`` events is split into time-ordered blocks
    of that size. Two blocks are joined only if their time ranges allow a match, and these block
    pairs are distributed across all tasks. The cost therefore scales with the number of matches
    rather than quadratically with the bet's event count.
    """
    counts = events.groupBy("bet").count()
    with materialized(
        counts.filter(col("count") > block_size).select("bet")
    ) as skewed_keys:
        if skewed_keys.isEmpty():
            yield _pairs(events, ["bet"])
            return
        regular_pairs = _pairs(events.join(skewed_keys, "bet", "left_anti"), ["bet"])
        with materialized(
            events.join(skewed_keys, "bet", "left_semi")
        ) as skewed_events:
            numbered = row_numbers(
                skewed_events, ["bet"], ["event_at", "fingerprint"], "number"
            )
            block_id = floor(col("number") / block_size)
            with materialized(numbered.withColumn("block", block_id)) as blocks:
                yield regular_pairs.unionByName(
                    _pairs(_explode_block_pairs(blocks), ["bet", "meeting"])
                )


def _explode_block_pairs(events: DataFrame) -> DataFrame:
    """Replicate each event for every block pair (``meeting``) in which it could have a match."""
    is_placement = (col("type") == PLACED).alias("is_placement")
    block_ranges = events.groupBy("bet", "block", is_placement).agg(
        F.min("event_at").alias("first"),
        F.max("event_at").alias("last"),
        bool_or("is_new").alias("has_new"),
    )
    placed = block_ranges.filter("is_placement").select(
        "bet", struct("*").alias("placed")
    )
    closed = block_ranges.filter("NOT is_placement").select(
        "bet", struct("*").alias("closed")
    )
    block_pairs = (
        placed.join(closed, "bet")
        .filter("(placed.has_new OR closed.has_new) AND placed.first <= closed.last")
        .filter(micros_between("placed.last", "closed.first") <= DAY)
        .selectExpr(
            "array(placed.block, closed.block) AS meeting",
            "inline(array(placed, closed))",
        )
        .select("bet", "block", "is_placement", "meeting")
    )
    # An explicit partition count stops AQE from coalescing partitions that are small in bytes.
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    exploded = events.select("*", is_placement).join(
        block_pairs, ["bet", "block", "is_placement"]
    )
    return exploded.repartition(num_partitions, "bet", "meeting")


def _select_placements(events: DataFrame, *extra_columns: Column | str) -> DataFrame:
    return events.filter(col("type") == PLACED).select(
        "bet",
        col("fingerprint").alias("placement"),
        col("id").alias("placed_id"),
        col("event_at").alias("placed_at"),
        col("amount").alias("stake"),
        *extra_columns,
    )


def _pairs(events: DataFrame, join_keys: list[str]) -> DataFrame:
    placements = _select_placements(
        events, *join_keys[1:], col("is_new").alias("newly_placed")
    )
    outcomes = events.filter(col("type").isin(*OUTCOME_TYPES)).selectExpr(
        *join_keys,
        "is_new",
        "type AS outcome",
        "event_at AS closed_at",
        "amount AS paid",
    )
    return (
        placements.join(outcomes, join_keys)
        .filter(col("newly_placed") | col("is_new"))
        .filter(micros_between("placed_at", "closed_at").between(0, DAY))
        .drop(*join_keys[1:], "newly_placed", "is_new")
    )
