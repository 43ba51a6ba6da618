"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from queuemill.plans.betting.settlements import new_pairs
from queuemill.plans.catalog import jobs
from queuemill.plans.consuming.outputs import RunningTotalsHandler
from queuemill.plans.customers.accounts import versions_of
from queuemill.plans.quality.envelopes import id_conflicts
from queuemill.session import overriding
from queuemill.sources.folders import materialize
from queuemill.sources.tables import on_queue, read_table
from queuemill.streaming.pruning import hash_bucket
from tests.support import (
    as_multiset,
    make_df,
    physical_plan,
    shuffle_rows_per_task,
    collect_rows,
)

JOBS = jobs()
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("encode_envelopes", 0),
        ("decode_messages", 0),
        ("preview_queues", 1),
        ("find_repeated_bodies", 1),
        ("reconcile_sent_received", 1),
        ("find_missing_steps", 2),
        ("detect_schema_drift", 2),
    ],
)
def test_simple_jobs_have_expected_shuffles_and_no_python_udfs(
    spark, data_dirs, name, shuffles
):
    plan = physical_plan(JOBS[name](spark, data_dirs["small"]))
    assert plan.count("Exchange") == shuffles
    assert "Python" not in plan


def test_scan_prunes_unused_columns(spark, data_dirs):
    plan = physical_plan(JOBS["find_missing_steps"](spark, data_dirs["small"]))
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<id:string,received_at:timestamp>"
    ]


def test_queue_filter_is_pushed_down_to_scan(spark, data_dirs):
    plan = physical_plan(
        on_queue(read_table(spark, data_dirs["small"], "queue_messages"), "audit")
    )
    assert "EqualTo(virtual_host,/), EqualTo(queue,audit)" in plan


@pytest.mark.parametrize("broadcast_ids", [0, 1_000_000])
def test_id_conflicts_balances_hot_key_across_tasks(spark, data_dirs, broadcast_ids):
    events = read_table(spark, data_dirs["medium"], "bet_events")
    hot_key_events = events.withColumns({"source": lit("/stuck"), "id": lit("1-1_a")})
    duplicates = (
        hot_key_events.limit(1)
        .selectExpr("*", "explode(sequence(1, 20000))")
        .drop("col")
    )
    skewed_df = materialize(
        events.union(hot_key_events).union(duplicates).repartition(8)
    )
    actual = []
    with overriding(spark, NO_BROADCASTS):
        find_conflicts = partial(id_conflicts, skewed_df, broadcast_ids)
        shuffle_counts = shuffle_rows_per_task(
            spark, lambda: actual.extend(collect_rows(find_conflicts()))
        )
    assert all(
        max(counts) < 1.5 * sum(counts) / 8
        for counts in shuffle_counts
        if sum(counts) > 1000
    )
    assert as_multiset(row for row in actual if row.source != "/stuck") == as_multiset(
        id_conflicts(events)
    )
    assert [row.messages for row in actual if row.source == "/stuck"] == [
        events.count() + 20_000
    ]


def test_new_pairs_balances_hot_key_across_tasks(spark):
    # One event every two minutes, alternating placements and settlements; every third is new.
    events = spark.range(3000).selectExpr(
        "IF(id < 2990, 'hot', 'other') AS bet",
        "string(id) AS id",
        "binary(string(id)) AS fingerprint",
        "IF(id % 2 = 0, 'bet.placed', 'bet.settled') AS type",
        "timestamp_seconds(id * 120) AS event_at",
        "int(id) AS amount",
        "id % 3 = 0 AS is_new",
    )
    actual = []
    with overriding(spark, NO_BROADCASTS), new_pairs(events, block_size=64) as pairs:
        shuffle_counts = shuffle_rows_per_task(
            spark, lambda: actual.extend(collect_rows(pairs.select("stake", "paid")))
        )
    assert max(shuffle_counts[-1]) < 1.5 * sum(shuffle_counts[-1]) / 8
    assert as_multiset(actual) == as_multiset(
        (placed, settled)
        for placed in range(0, 3000, 2)
        for settled in range(
            placed + 1, min(placed + 721, 2990 if placed < 2990 else 3000), 2
        )
        if placed % 3 == 0 or settled % 3 == 0
    )


def test_single_customer_lookup_does_not_shuffle_other_accounts(spark, data_dirs):
    versions = read_table(spark, data_dirs["large"], "account_versions")
    customer_id = versions.first().customerid
    actual = []

    def collect_versions() -> None:
        with versions_of(
            make_df(spark, [(customer_id,)], "customerid STRING"), versions
        ) as customer_versions:
            actual.extend(collect_rows(customer_versions))

    assert sum(map(sum, shuffle_rows_per_task(spark, collect_versions))) <= 1
    assert as_multiset(actual) == as_multiset(
        versions.filter(col("customerid") == customer_id)
    )


def test_single_customer_lookup_reads_one_totals_bucket(spark, data_dirs, folder):
    totals = RunningTotalsHandler(folder)
    totals(read_table(spark, data_dirs["small"], "bet_events"), 0)
    customer_df = make_df(spark, [("K0000417",)], "customerid STRING")
    lookup_keys = customer_df.withColumn("bucket", hash_bucket("customerid"))
    result = totals.table.lookup(lookup_keys, before=1)
    bucket = lookup_keys.first().bucket
    bucket_filter = (
        f"GreaterThanOrEqual(bucket,{bucket}), LessThanOrEqual(bucket,{bucket})"
    )
    assert bucket_filter in physical_plan(result)
    assert as_multiset(result.drop("bucket")) == as_multiset(
        totals.read().join(customer_df, "customerid")
    )
