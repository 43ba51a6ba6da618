"""Shared filtering, enrichment and deduplication for the typed event stream."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull

from queuemill.functions.bets import PLACED, extract_bet_id
from queuemill.functions.envelope import fingerprint
from queuemill.functions.times import parse_timestamp, utc_date
from queuemill.sources.folders import Folder
from queuemill.streaming.state import Ledger

# Default cutoff for jobs that train on historical data.
HISTORY_END = datetime.datetime(2025, 3, 24, tzinfo=datetime.UTC)
# Default split point in the recorded traffic for jobs that stop and restart.
RESTART_AT = datetime.datetime(2025, 3, 17, tzinfo=datetime.UTC)


def in_round(round_no: int, time_col: str, restart_at: datetime.datetime) -> Column:
    """Match rows before ``restart_at`` in round 1, and all others (including nulls) in round 2."""
    is_before_restart = col(time_col) < restart_at
    return is_before_restart if round_no == 1 else isnull(time_col) | ~is_before_restart


def enrich_events(events: DataFrame) -> DataFrame:
    """Add each event's ``bet``, base ``amount``, ``event_at`` and UTC ``event_date``."""
    # Use a generator (explode) so the timestamp is parsed once, however many filters reference it.
    return events.withColumn(
        "event_at", explode(array(parse_timestamp("time")))
    ).withColumns(
        {
            "bet": extract_bet_id("id"),
            "amount": col("Transaction.BaseAmount"),
            "event_date": utc_date("event_at"),
        }
    )


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Return enriched events with a valid timestamp."""
    return enrich_events(events).filter(col("event_at").isNotNull())


def filter_bet_events(events: DataFrame) -> DataFrame:
    """Return enriched events with a valid timestamp and a bet ID."""
    return filter_timed_events(events).filter(col("bet").isNotNull())


def is_stake() -> Column:
    """Return a predicate that matches bets placed by a known customer."""
    return (col("type") == PLACED) & col("customerid").isNotNull()


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` once per distinct envelope. They must depend only on the envelope."""
    return (
        events.select(fingerprint().alias("_copy"), *columns).distinct().drop("_copy")
    )


class EventDeduplicator(Ledger):
    """Deduplicates a stream by envelope fingerprint, however late the duplicates arrive.

    Takes enriched events and stores the ``columns`` (a DDL string) that a job needs. Duplicates
    share an event time, so each batch is compared only with state for its own event dates.
    """

    def __init__(self, folder: Folder, columns: str):
        schema = f"event_date DATE, fingerprint BINARY, {columns}"
        super().__init__(folder, schema, ["event_date", "fingerprint"])

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        return super().admit(df.withColumn("fingerprint", fingerprint()), batch_id)
