"""Enrich events with point-in-time customer account data."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lead,
    least,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from queuemill.functions.times import parse_timestamp, utc_date
from queuemill.operators.as_of import as_of_join
from queuemill.plans.events import filter_timed_events
from queuemill.sources.folders import materialize, materialized, work_folder
from queuemill.sources.formats import as_struct
from queuemill.sources.outputs import BatchTable
from queuemill.sources.tables import read_table, stream_table
from queuemill.streaming.handlers import held
from queuemill.streaming.runner import BACKLOG, Schedule, consume

_ACCOUNT_DETAILS_SCHEMA = (
    "version_id BIGINT, currency STRING, market STRING, status STRING"
)
_ROUNDING_TOLERANCE = 1


def with_account(
    rows: DataFrame, versions: DataFrame, time_col: str, *fields: str
) -> DataFrame:
    """Add ``fields`` from the account version in effect at each row's ``time_col``.

    If several versions share a ``valid_from``, the most recently entered one is used.
    """
    columns = dict.fromkeys(["customerid", "valid_from", "version_id", *fields])
    history = versions.select(*columns)
    joined = as_of_join(
        rows, history, ["customerid"], time_col, "valid_from", "account"
    )
    return joined.select(*rows.columns, *[f"account.{name}" for name in fields])


@contextmanager
def versions_of(rows: DataFrame, versions: DataFrame) -> Iterator[DataFrame]:
    """Materialize and yield the account versions for the customers in ``rows``.

    Materializing the customer IDs gives Spark their size, so it can broadcast a small list and
    avoid shuffling other customers' versions.
    """
    with (
        materialized(rows.select("customerid").distinct()) as customer_ids,
        materialized(
            versions.join(customer_ids, "customerid", "left_semi")
        ) as matched_versions,
    ):
        yield matched_versions.select(*versions.columns)


def stream_enrich_accounts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    schedule: Schedule = BACKLOG,
) -> DataFrame:
    """Enrich each streamed event with the customer's account as of event time, and store it."""
    work_root = work_folder(spark, work_dir)
    events = stream_table(spark, data_dir, "bet_events")
    events = events.withColumn("event_at", parse_timestamp("time"))
    account_schema = as_struct(_ACCOUNT_DETAILS_SCHEMA)
    output = BatchTable(
        work_root / "events", StructType([*events.schema, *account_schema])
    )

    def enrich_batch(batch: DataFrame, batch_id: int) -> None:
        # Reload for each batch so that a running stream picks up account changes.
        accounts = read_table(spark, data_dir, "account_versions")
        with held(batch), versions_of(batch, accounts) as versions:
            output.write(
                with_account(batch, versions, "event_at", *account_schema.names),
                batch_id,
            )

    consume(events, enrich_batch, work_root / "progress", schedule)
    return output.read().select(
        "id", "customerid", "received_at", *account_schema.names
    )


def with_exchange_rate(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the latest ``rate`` of each row's ``currency`` on or before the date of ``event_at``.

    Rates are forward-filled into a daily calendar per currency, so the lookup is an equi-join.
    Dates after the end of the calendar use its last day.
    """
    daily = (
        rates.dropna().groupBy("currency", "rate_date").agg(F.max("rate").alias("rate"))
    )
    max_date = lit(rates.agg(F.max("rate_date")).first()[0]).cast("date")
    next_date = lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    calendar = daily.withColumn(
        "until", coalesce(date_sub(next_date, 1), max_date)
    ).select("currency", explode(sequence("rate_date", "until")).alias("day"), "rate")
    dated_rows = rows.withColumn("day", least(utc_date("event_at"), max_date))
    return dated_rows.join(materialize(calendar), ["currency", "day"], "left").drop(
        "day"
    )


def find_currency_failures(
    events: DataFrame, versions: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return transactions whose base and customer amounts can't be reconciled, with the reason."""
    transactions = (
        filter_timed_events(events)
        .selectExpr(
            "id",
            "received_at",
            "customerid",
            "event_at",
            "amount",
            "Transaction.CustomerAmount AS Transaction_CustomerAmount",
        )
        .dropna(subset=["amount", "Transaction_CustomerAmount"])
    )
    enriched = with_exchange_rate(
        with_account(transactions, versions, "event_at", "currency"), rates
    )
    expected = F.round(col("amount") * col("rate")).cast("long")
    difference = F.abs(col("Transaction_CustomerAmount") - expected)
    status = (
        when(col("currency").isNull(), "no_currency")
        .when(col("rate").isNull(), "no_rate")
        .when(difference > _ROUNDING_TOLERANCE, "mismatch")
    )
    return enriched.select(
        "id",
        "received_at",
        "customerid",
        "currency",
        "Transaction_CustomerAmount",
        expected.alias("expected"),
        status.alias("status"),
    ).filter(col("status").isNotNull())


def check_currency_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each transaction's amounts using that day's rate for the account currency."""
    return find_currency_failures(
        read_table(spark, data_dir, "bet_events"),
        read_table(spark, data_dir, "account_versions"),
        read_table(spark, data_dir, "currency_rates"),
    )
