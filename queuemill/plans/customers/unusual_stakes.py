"""Outlier detection for stakes far above a customer's median.

Uses the modified z-score of Iglewicz and Hoaglin ("How to detect and handle outliers", 1993),
which is based on medians and is therefore robust to outliers.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from queuemill.functions.envelope import fingerprint
from queuemill.operators.ranking import medians
from queuemill.plans.events import (
    HISTORY_END,
    EventDeduplicator,
    enrich_events,
    is_stake,
)
from queuemill.sources.folders import Folder, materialize, materialized, work_folder
from queuemill.sources.outputs import store_versioned
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.runner import BACKLOG, Schedule, consume
from queuemill.streaming.state import KeyedTable

MIN_HISTORY = 5
OUTLIER_Z_SCORE = 3.5
_NORMAL_QUARTILE = 0.6745


def filter_positive_stakes(events: DataFrame) -> DataFrame:
    """Return enriched bet placements with a known customer and a positive stake."""
    return enrich_events(
        events.filter(is_stake() & (col("Transaction.BaseAmount") > 0))
    )


def build_stake_profiles(stakes: DataFrame) -> DataFrame:
    """Build a profile for each customer with at least ``MIN_HISTORY`` stakes.

    ``usual_stake`` is the median, and ``spread`` is the median absolute deviation (at least 1).
    """
    key_cols = ["customerid"]
    amount_counts = materialize(stakes.groupBy("customerid", "amount").count())
    stake_counts = amount_counts.groupBy("customerid").agg(
        F.sum("count").alias("stakes")
    )
    median_stakes = materialize(
        medians(amount_counts, key_cols, "amount", "usual_stake", weight="count").join(
            stake_counts.filter(col("stakes") >= MIN_HISTORY), key_cols, "left_semi"
        )
    )
    deviation = F.abs(col("amount") - col("usual_stake"))
    deviations = materialize(
        amount_counts.join(median_stakes, key_cols).withColumn("deviation", deviation)
    )
    profiles = medians(
        deviations, [*key_cols, "usual_stake"], "deviation", "spread", "count"
    )
    return profiles.withColumn("spread", greatest("spread", lit(1.0)))


class StakeScorer:
    """Batch handler that scores stakes against stored profiles, keeping each one's first arrival.

    Duplicates of stakes in ``history`` are training data and are not scored. Each score records
    the training set size and is recomputed if more history has been added since.
    """

    def __init__(self, folder: Folder, history: EventDeduplicator, profiles: DataFrame):
        score_fields = """
            received_at: TIMESTAMP_LTZ, id: STRING, customerid: STRING, stake: INT,
            usual_stake: DOUBLE, score: DOUBLE, learned: BIGINT"""
        schema = f"event_date DATE, fingerprint BINARY, scored STRUCT<{score_fields}>"
        self._scores = KeyedTable(folder, schema, ["event_date", "fingerprint"])
        self._history = history
        self._profiles = profiles
        self._learned = lit(history.read().count()).cast("long")

    def __call__(self, stakes: DataFrame, batch_id: int) -> None:
        dedup_key = fingerprint().alias("fingerprint")
        stake = col("amount").alias("stake")
        grouped = stakes.groupBy("event_date", dedup_key, "id", "customerid", stake)
        with materialized(
            grouped.agg(F.min("received_at").alias("received_at"))
        ) as deduplicated:
            self._scores.merge(self._score(deduplicated), batch_id, {"scored": F.min})

    def read(self) -> DataFrame:
        is_outlier = coalesce(col("score") > OUTLIER_Z_SCORE, lit(False))
        stored = self._scores.read()
        is_current = col("scored.learned") == self._learned
        stale = stored.filter(~is_current).select(
            "event_date", "fingerprint", "scored.*"
        )
        scores = stored.filter(is_current).select("scored")
        if not stale.isEmpty():
            scores = scores.union(
                self._score(stale.drop("usual_stake")).select("scored")
            )
        return (
            scores.select("scored.*")
            .select("id", "customerid", "received_at", "stake", "usual_stake", "score")
            .withColumn("unusual", is_outlier)
        )

    def _score(self, stakes: DataFrame) -> DataFrame:
        training_keys = self._history.read_near(stakes).select("fingerprint")
        z_score = _NORMAL_QUARTILE * (col("stake") - col("usual_stake")) / col("spread")
        fields = (
            "received_at",
            "id",
            "customerid",
            "stake",
            "usual_stake",
            z_score.alias("score"),
        )
        return (
            stakes.join(training_keys, "fingerprint", "left_anti")
            .join(self._profiles, "customerid", "left")
            .withColumn("scored", struct(*fields, self._learned.alias("learned")))
        )


def score_unusual_stakes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
    history_end: datetime.datetime = HISTORY_END,
) -> DataFrame:
    """Build customer stake profiles from historical events and flag outliers in the stream."""
    work_root = work_folder(spark, work_dir)
    is_historical = col("received_at") < history_end
    history = EventDeduplicator(work_root / "history", "customerid STRING, amount INT")
    historical_stakes = filter_positive_stakes(
        read_table(spark, data_dir, "bet_events").filter(is_historical)
    )
    history.admit(historical_stakes, history.next_batch_id())
    profiles = store_versioned(
        build_stake_profiles(history.read()), work_root / "profiles"
    )

    scorer = StakeScorer(work_root / "scores", history, profiles)
    stake_stream = filter_positive_stakes(
        stream_table(spark, data_dir, "bet_events").filter(~is_historical)
    )
    consume(stake_stream, scorer, work_root / "progress", schedule)
    return scorer.read()
