"""Daily totals of open bets and their stakes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from queuemill.functions.bets import OUTCOME_TYPES, PLACED, REVERSED
from queuemill.functions.times import utc_date
from queuemill.plans.events import filter_bet_events
from queuemill.sources.folders import materialize
from queuemill.sources.tables import read_table

_METRIC_COLUMNS = ("open_bets", "open_stake", "reopened_bets")


def daily_changes(events: DataFrame) -> DataFrame:
    """Compute daily deltas of open bets, open stake and reopened bets per product.

    A bet opens at its earliest placement. After that, an outcome closes it and a reversal reopens
    it; closing takes precedence on timestamp ties. Events are pre-aggregated by bet and date.
    """
    event_type, ts = col("type"), col("event_at")
    daily_bets = (
        filter_bet_events(
            events.filter(event_type.isin(PLACED, REVERSED, *OUTCOME_TYPES))
        )
        .groupBy("bet", "event_date")
        .agg(
            F.min(
                when(event_type == PLACED, struct(ts, "amount", "producttype"))
            ).alias("placed"),
            F.max(when(event_type.isin(*OUTCOME_TYPES), ts)).alias("closed_at"),
            F.max(when(event_type == REVERSED, ts)).alias("reversed_at"),
        )
    )

    bet_window = Window.partitionBy("bet").orderBy("event_date")
    states = daily_bets.withColumns(
        {
            "placed": F.min("placed").over(bet_window),
            "closed_at": F.max("closed_at").over(bet_window),
            "reversed_at": F.max("reversed_at").over(bet_window),
        }
    ).filter(col("placed").isNotNull())

    opened_at = greatest("placed.event_at", "reversed_at")
    is_open = col("closed_at").isNull() | (col("closed_at") < opened_at)
    was_reversed = col("reversed_at") >= col("placed.event_at")

    def compute_delta(value_if_open: Column) -> Column:
        value = zeroifnull(when(is_open, value_if_open.cast("long")))
        return value - lag(value, 1, 0).over(bet_window)

    deltas = map(compute_delta, [lit(1), col("placed.amount"), was_reversed])
    return (
        states.withColumns(dict(zip(_METRIC_COLUMNS, deltas, strict=True)))
        .groupBy("placed.producttype", "event_date")
        .agg(*[F.sum(name).alias(name) for name in _METRIC_COLUMNS])
    )


def daily_open_stakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report end-of-day open bets and their stakes for each date on which events were received."""
    events = read_table(spark, data_dir, "bet_events")
    dates = materialize(
        events.select(utc_date("received_at").alias("report_date")).distinct()
    )
    min_date, max_date = dates.agg(F.min("report_date"), F.max("report_date")).first()

    # There is one row per product and date. Forward-fill totals until the product's next row.
    product_window = Window.partitionBy("producttype").orderBy("event_date")
    valid_from = greatest("event_date", lit(min_date))
    valid_to = least(
        date_sub(lead("event_date").over(product_window), 1), lit(max_date)
    )
    running_totals = {
        name: F.sum(name).over(product_window) for name in _METRIC_COLUMNS
    }
    return (
        daily_changes(events)
        .withColumns({**running_totals, "since": valid_from, "until": valid_to})
        .filter("open_bets > 0 AND since <= until")
        .selectExpr(
            "explode(sequence(since, until)) AS report_date",
            "producttype",
            *_METRIC_COLUMNS,
        )
        .join(dates, "report_date", "left_semi")
    )
