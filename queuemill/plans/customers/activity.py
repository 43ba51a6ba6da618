"""Customer activity metrics: active customers, heavy hitters and stake leaderboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    date_add,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    when,
    xxhash64,
)

from queuemill.functions.times import utc_date
from queuemill.functions.totals import total
from queuemill.operators.ranking import top_n_per_group
from queuemill.plans.events import EventDeduplicator, is_stake, filter_timed_events
from queuemill.sources.folders import Folder, work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.handlers import keep_latest_result
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable

# A HyperLogLog sketch with 2**15 registers uses at most 33 KB, with about 0.6% relative error.
_HLL_LG_CONFIG_K = 15
_DAYS_PER_WEEK = 7

# A frequent-items sketch of this size has a maximum error of 0.03% of all messages. A 0.45%
# threshold includes every customer above 0.5%, excludes all below 0.4%, and yields fewer than 250.
_MAX_TRACKED_CUSTOMERS = 10_000
_HEAVY_HITTER_THRESHOLD = 0.0045
_MAX_HEAVY_HITTERS = 250


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Return a message count and a mergeable customer HLL sketch per received date and product."""
    return (
        events.filter(col("customerid").isNotNull())
        .groupBy(utc_date("received_at").alias("received_date"), "producttype")
        .agg(
            count("*").alias("messages"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("customerid"), _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week active customers.

    Each daily sketch is exploded into the seven rolling windows that include it.
    """
    is_same_day = col("days_later") == 0
    return (
        sketches.withColumn("days_later", explode(lit(list(range(_DAYS_PER_WEEK)))))
        .groupBy(
            date_add("received_date", "days_later").alias("received_date"),
            "producttype",
        )
        .agg(
            F.max(when(is_same_day, col("messages"))).alias("messages"),
            F.max(when(is_same_day, hll_sketch_estimate("customers"))).alias(
                "day_customers"
            ),
            hll_sketch_estimate(hll_union_agg("customers")).alias("week_customers"),
        )
        .filter(col("messages").isNotNull())
    )


def approx_active_customers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate daily and trailing-week active customers per product from stored sketches."""
    sketches = build_daily_sketches(read_table(spark, data_dir, "bet_events"))
    return active_customers(
        store_versioned(sketches, work_folder(spark, work_dir) / "sketches")
    )


def estimate_heavy_hitters(events: DataFrame) -> DataFrame:
    """Return customers with about 0.5% or more of all messages, using one fixed-size sketch."""
    top_k = expr(
        f"approx_top_k(customerid, {_MAX_HEAVY_HITTERS}, {_MAX_TRACKED_CUSTOMERS})"
    )
    return (
        events.filter(col("customerid").isNotNull())
        .agg(top_k.alias("leaders"), count("*").alias("total_messages"))
        .select(
            inline("leaders").alias("customerid", "estimated_messages"),
            "total_messages",
        )
        .filter(
            col("estimated_messages") >= col("total_messages") * _HEAVY_HITTER_THRESHOLD
        )
    )


def approx_heavy_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Detect heavy hitters in the stream, with bounded state regardless of customer cardinality."""
    heavy_hitters = estimate_heavy_hitters(stream_table(spark, data_dir, "bet_events"))
    return keep_latest_result(heavy_hitters, work_folder(spark, work_dir), schedule)


class LeaderboardHandler:
    """Batch handler that maintains the top customers by total stake, per day and product.

    A negative stake can drop a customer out of the top N, so totals are stored for all customers
    and used to recompute the leaderboards affected by each batch.
    """

    _BOARD = ("event_date", "producttype")

    def __init__(self, folder: Folder, places: int):
        self._places = places
        key_schema = "producttype STRING, customerid STRING"
        self._seen = EventDeduplicator(folder / "seen", f"{key_schema}, amount INT")
        totals_schema = f"event_date DATE, {key_schema}, bets BIGINT, staked BIGINT"
        self._totals = KeyedTable(
            folder / "totals", totals_schema, [*self._BOARD, "customerid"]
        )
        self._boards = KeyedTable(
            folder / "boards",
            f"{totals_schema}, position INT",
            [*self._BOARD, "position"],
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        new_events = self._seen.admit(
            filter_timed_events(events.filter(is_stake())), batch_id
        )
        stakes = new_events.selectExpr(
            *self._totals.keys, "1 AS bets", "amount AS staked"
        )
        self._totals.merge(stakes, batch_id, {"bets": F.sum, "staked": total})

        candidates = self._totals.lookup(
            new_events.select(*self._BOARD), before=batch_id + 1
        )
        order_by = [desc("staked"), asc("customerid")]
        self._boards.upsert(
            top_n_per_group(candidates, self._BOARD, order_by, self._places), batch_id
        )

    def read(self) -> DataFrame:
        return self._boards.read().select(
            *self._BOARD, "position", "customerid", "bets", "staked"
        )


def stream_top_customers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    places: int = 10,
) -> DataFrame:
    """Maintain a daily leaderboard of the top customers by total stake for each product."""
    work_root = work_folder(spark, work_dir)
    handler = LeaderboardHandler(work_root, places)
    consume(
        stream_table(spark, data_dir, "bet_events"),
        handler,
        work_root / "progress",
        schedule,
    )
    return handler.read()
