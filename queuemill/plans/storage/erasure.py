"""Erasure of events that belong to closed customer accounts."""

from __future__ import annotations

import logging
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, translate, trim, when

from queuemill.functions.times import utc_date
from queuemill.functions.totals import total
from queuemill.sources.folders import materialize, work_folder
from queuemill.sources.outputs import DailyTable
from queuemill.sources.tables import read_table

_LOG = logging.getLogger(__name__)


def get_closed_customers(versions_df: DataFrame) -> DataFrame:
    """Return the ``customerid`` of each account whose latest version has status ``closed``."""
    latest_version = F.max(struct("valid_from", "version_id", "status"))
    accounts_df = versions_df.groupBy("customerid").agg(
        latest_version["status"].alias("status")
    )
    return accounts_df.filter(col("status") == "closed").select("customerid")


def erase_customers(table: DailyTable, customers_df: DataFrame) -> DataFrame:
    """Delete the given customers' rows, ignoring case and surrounding spaces in their ids.

    A single-column scan finds the affected partitions, and only those are rewritten. Returns the
    number of rows ``erased`` per partition. Replaced partitions from an earlier run are retained
    and listed by ``table.set_aside()``. The erasure is not complete until their owner deletes them,
    and every run logs a warning until then.
    """
    table.recover()
    erasure_ids_df = materialize(
        customers_df.select(
            _normalize_customer_id("customerid").alias("to_erase")
        ).distinct()
    )
    join_condition = _normalize_customer_id("customerid") == col("to_erase")
    matched_count = when(col("to_erase").isNotNull(), col("count"))
    df = table.read()
    counts_df = materialize(
        df.groupBy(table.day, "customerid")
        .count()
        .join(erasure_ids_df, join_condition, "left")
        .groupBy(table.day)
        .agg(total(matched_count).alias("erased"), F.sum("count").alias("stored"))
    )

    # Safe to collect: there is at most one row per calendar day.
    affected_partitions = counts_df.filter(col("erased") > 0).collect()
    if affected_partitions:
        partition_filter = col(table.day).isin(
            [day for day, _, _ in affected_partitions]
        )
        table.replace_days(
            df.filter(partition_filter).join(
                erasure_ids_df, join_condition, "left_anti"
            ),
            emptied=[
                day for day, erased, stored in affected_partitions if erased == stored
            ],
        )
    if retained_paths := [folder.path for folder in table.set_aside()]:
        _LOG.warning(
            "the erasure is not complete until these are removed: %s",
            ", ".join(retained_paths),
        )
    return counts_df.drop("stored")


def erase_closed_accounts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete the events of closed accounts from the event table, and return a summary per day.

    The table is created first if it does not exist in the work folder.
    """
    events_df = read_table(spark, data_dir, "bet_events")
    dated_df = events_df.withColumn("received_date", utc_date("received_at"))
    table = DailyTable(
        work_folder(spark, work_dir) / "events", dated_df.schema, "received_date"
    )
    table.create(dated_df)

    closed_customers_df = get_closed_customers(
        read_table(spark, data_dir, "account_versions")
    )
    erased_counts_df = erase_customers(table, closed_customers_df)
    remaining_totals_df = (
        table.read()
        .groupBy("received_date")
        .agg(
            count("*").alias("kept"),
            total("Transaction.BaseAmount").alias("kept_base_total"),
        )
    )
    return erased_counts_df.join(remaining_totals_df, "received_date", "left").fillna(0)


def _normalize_customer_id(col_name: str) -> Column:
    return translate(trim(col_name), string.ascii_lowercase, string.ascii_uppercase)
