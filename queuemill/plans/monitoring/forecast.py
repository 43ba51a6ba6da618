"""One-week forecast of hourly traffic per queue, for consumer capacity planning."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_micros,
    transform,
    try_divide,
    when,
)

from queuemill.functions.times import HOUR, period_number
from queuemill.plans.events import HISTORY_END
from queuemill.sources.folders import materialize
from queuemill.sources.tables import QUEUE_KEY, read_table

HOURS_PER_WEEK = 168

# An hourly count is an outlier (spike or outage) if its distance from the slot median exceeds a
# fraction of the median (for real demand changes) plus some standard deviations (for count noise).
_OUTLIER_RELATIVE_TOLERANCE = 0.25
_OUTLIER_STDDEVS = 3
# Number of message clusters a slot needs to get the same weight as the seasonal profile.
_PROFILE_WEIGHT = 20


def build_weekly_slots(messages: DataFrame, start: datetime.datetime) -> DataFrame:
    """Build one row per queue with history and per hour (``slot``) of the week from ``start``.

    ``history`` holds the slot's counts, latest first, for the previous week and every earlier week
    in which the queue had traffic. ``actual`` is its count in the forecast week.
    """
    hour_offset = period_number("delivered_at", HOUR) - period_number(lit(start), HOUR)
    hourly_counts = materialize(
        messages.groupBy(
            *QUEUE_KEY,
            pmod(hour_offset, HOURS_PER_WEEK).alias("slot"),
            (-floor(hour_offset / HOURS_PER_WEEK)).alias("weeks_ago"),
        ).count()
    )
    slot_counts = (
        hourly_counts.filter(col("weeks_ago") >= 0)
        .groupBy(*QUEUE_KEY, "slot")
        .agg(
            map_from_entries(collect_list(struct("weeks_ago", "count"))).alias("counts")
        )
    )
    slots = (
        hourly_counts.filter(col("weeks_ago") > 0)
        .groupBy(*QUEUE_KEY)
        .agg(array_union(collect_set("weeks_ago"), lit([1])).alias("weeks"))
        .withColumn(
            "slot", explode(sequence(lit(0).cast("long"), lit(HOURS_PER_WEEK - 1)))
        )
    )

    def get_count(weeks_ago: Column) -> Column:
        return coalesce(col("counts")[weeks_ago], lit(0))

    return slots.join(slot_counts, [*QUEUE_KEY, "slot"], "left").select(
        *QUEUE_KEY,
        "slot",
        get_count(lit(0)).alias("actual"),
        transform(sort_array("weeks"), get_count).alias("history"),
    )


def with_forecast(slots: DataFrame) -> DataFrame:
    """Add a ``forecast`` column computed only from ``history``.

    A queue's seasonal profile is its hour-of-day share multiplied by its day-of-week volume.
    Each slot blends that profile with its own mean, which gains weight as its message count
    grows. The result is then scaled to the latest week's volume.
    """
    # Each queue has only 168 rows, and all the windows reuse this single shuffle.
    cleaned = _replace_outliers(slots.repartition(*QUEUE_KEY)).withColumn(
        "seen", _array_sum("usual")
    )

    def sum_over(value: Column, *partition_cols: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(*QUEUE_KEY, *partition_cols))

    count, slot = col("seen"), col("slot")
    profile = try_divide(
        sum_over(count, slot % 24) * sum_over(count, floor(slot / 24)), sum_over(count)
    )
    prior_weight = col("clump") * _PROFILE_WEIGHT
    blended = profile * (count + prior_weight) / (profile + prior_weight)
    latest_share = try_divide(sum_over(col("usual")[0]), sum_over(count))
    forecast = coalesce(blended * latest_share, lit(0.0))
    return cleaned.select(*slots.columns, forecast.alias("forecast"))


def forecast_queue_traffic(
    spark: SparkSession, data_dir: str, history_end: datetime.datetime = HISTORY_END
) -> DataFrame:
    """Forecast a week of hourly counts per queue, alongside actual and previous-week counts."""
    slots = build_weekly_slots(
        read_table(spark, data_dir, "queue_messages"), history_end
    )
    epoch_hour = period_number(lit(history_end), HOUR) + col("slot")
    return with_forecast(slots).select(
        *QUEUE_KEY,
        timestamp_micros(epoch_hour * HOUR).alias("hour_start"),
        "actual",
        col("history")[0].alias("last_week"),
        "forecast",
    )


def _replace_outliers(slots: DataFrame) -> DataFrame:
    """Add ``usual``, a copy of ``history`` with outliers replaced by the slot median.

    Clustered arrivals increase count variance. ``clump`` estimates a queue's cluster size as its
    median index of dispersion (variance-to-mean ratio), which is 1 for independent arrivals.
    """
    num_weeks = size("history")
    mean = col("mean")
    median = col("median")
    cluster_size = col("clump")
    sum_of_squares = _array_sum(transform("history", lambda n: (n - mean) ** 2))
    dispersion = F.median(try_divide(sum_of_squares, (num_weeks - 1) * mean))
    # Use the lower median, since a spike can deviate much further than an outage.
    low_median = sort_array("history")[floor((num_weeks - 1) / 2)]
    tolerance = (
        median * _OUTLIER_RELATIVE_TOLERANCE
        + sqrt(cluster_size * (median + cluster_size)) * _OUTLIER_STDDEVS
    )
    cleaned_history = transform(
        "history", lambda n: when(F.abs(n - median) > tolerance, median).otherwise(n)
    )
    return (
        slots.withColumns(
            {"mean": _array_sum("history") / num_weeks, "median": low_median}
        )
        .withColumn(
            "clump", greatest(dispersion.over(Window.partitionBy(*QUEUE_KEY)), lit(1))
        )
        .withColumn("usual", cleaned_history)
    )


def _array_sum(values: Column | str) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
