"""Running balances per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from queuemill.functions.bets import CHARGE_TYPES, OUTCOME_TYPES, house_revenue
from queuemill.operators.running import running_sum
from queuemill.plans.events import filter_timed_events, deduplicate_events
from queuemill.sources.folders import materialize
from queuemill.sources.tables import read_table


def running_balances(events: DataFrame) -> DataFrame:
    """Return each customer's net movement and running balance at each event time."""
    payments = filter_timed_events(
        events.filter(col("type").isin(*CHARGE_TYPES, *OUTCOME_TYPES))
    )
    gain = (-house_revenue(col("type"), col("amount"))).alias("gain")
    deduplicated = deduplicate_events(
        payments.dropna(subset=["customerid", "amount"]), "customerid", "event_at", gain
    )
    movements = deduplicated.groupBy("customerid", "event_at").agg(
        F.sum("gain").alias("movement")
    )
    return running_sum(
        materialize(movements), ["customerid"], ["event_at"], col("movement"), "balance"
    )


def customer_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's running balance of stakes, payouts and reversals by event time."""
    return running_balances(read_table(spark, data_dir, "bet_events"))
