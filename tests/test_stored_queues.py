"""Tests for producers and consumers that share a persisted queue."""

from __future__ import annotations

import datetime as dt
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql.functions import col

from queuemill import BatchTable, QueueStore
from queuemill.plans.betting.resequencing import ORDERED_QUEUE
from queuemill.plans.catalog import jobs
from queuemill.sources.markers import Marker
from queuemill.sources.queues import DEFAULT_QUEUE
from tests.odd_tables import write_tables
from tests.support import (
    as_multiset,
    make_bodies_df,
    list_data_files,
    query_duckdb,
    collect_rows,
)

JOBS = jobs()


def test_delivery_ids_are_unique_and_stable(spark, folder):
    duplicates_df = make_bodies_df(spark, *["same"] * 20)
    QueueStore(folder).publish(duplicates_df, "same")
    ids_before = as_multiset(QueueStore(folder).read("same").select("delivery_id"))
    QueueStore(folder).publish(duplicates_df, "same")
    QueueStore(folder).route(duplicates_df, col("body"))
    ids_after = as_multiset(QueueStore(folder).read("same").select("delivery_id"))
    assert ids_before < ids_after and len(ids_after) == 60 and (None,) not in ids_after


def test_concurrent_writers_reserve_disjoint_ranges(folder):
    with ThreadPoolExecutor(4) as pool:
        range_starts = pool.map(lambda _: Marker(folder, 1).reserve(2), range(20))
    assert sorted(range_starts) == list(range(1, 41, 2))


def test_routed_file_count_depends_on_data_size(spark, folder):
    messages = spark.range(6400, numPartitions=16).selectExpr("string(id % 20) AS body")
    QueueStore(folder).route(messages, col("body"))
    assert len(list_data_files(folder.path)) == 20


def test_consumer_jobs_read_producer_job_output(spark, data_dirs, folder):
    published_count = JOBS["publish_events"](
        spark, data_dirs["odd"], folder.path
    ).count()

    def run_consumer(job_name: str):
        return JOBS[job_name](
            spark, data_dirs["empty"], queues_dir=(folder / "queues").path
        )

    assert run_consumer("consume_print_count").first().messages == published_count
    assert run_consumer("consume_to_csv").count() == published_count
    assert (
        len(as_multiset(run_consumer("consume_with_quarantine").select("delivery_id")))
        == published_count
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_three_consumers_each_receive_both_rounds_exactly_once(spark, data_dirs, data):
    sql = """
        SELECT
            CASE WHEN created_at < '2025-03-17' THEN 1 ELSE 2 END,
            CASE WHEN least(base_amount, customer_amount) < -2147483648
                OR greatest(base_amount, customer_amount) > 2147483647
                THEN 'wrong_type' ELSE 'accepted' END,
            id, base_amount, count(*) OVER (), count(*) OVER ()
        FROM outbox_records"""
    rows = collect_rows(JOBS["consume_stored_queue"](spark, data_dirs[data]))
    assert as_multiset(row[1:] for row in rows) == as_multiset(
        query_duckdb(data_dirs[data], sql)[1]
    )
    assert len({row.delivery_id for row in rows} - {None}) == len(rows)


def check_removal(rows, data_dir: str, max_batch_size: int) -> None:
    sql = """SELECT delivery_id, CASE WHEN delivered_at < '2025-03-17' THEN 1 ELSE 2 END, body
             FROM queue_messages WHERE virtual_host = '/' AND queue = 'message_queue'"""
    assert as_multiset(row[:3] for row in rows) == as_multiset(
        (delivery_id, round_no, None if body is None else zlib.crc32(body.encode()))
        for delivery_id, round_no, body in query_duckdb(data_dir, sql)[1]
    )
    batch_sizes = Counter((row.round_no, row.batch_id) for row in rows)
    assert all(
        row.batch_rows == batch_sizes[row.round_no, row.batch_id] <= max_batch_size
        for row in rows
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_consumed_messages_are_removed_from_queue(spark, data_dirs, folder, data):
    input_files = list_data_files(data_dirs[data])
    result = JOBS["consume_and_remove"](
        spark, data_dirs[data], folder.path, batch_messages=40
    )
    check_removal(collect_rows(result), data_dirs[data], 40)
    assert QueueStore(folder / "queues").read(DEFAULT_QUEUE).isEmpty()
    assert not QueueStore(folder / "queues").consumed().exists()
    assert list_data_files(data_dirs[data]) == input_files


def test_drain_spark_job_count_is_independent_of_batch_count(spark, tmp_path):
    start_time = dt.datetime(2025, 3, 16, tzinfo=dt.UTC)
    common_fields = {"virtual_host": "/", "queue": DEFAULT_QUEUE, "redelivered": False}
    messages = [
        {
            **common_fields,
            "delivery_id": n,
            "delivered_at": start_time + dt.timedelta(n % 2),
            "body": str(n),
        }
        for n in range(24)
    ]
    data_dir = write_tables(tmp_path, {"queue_messages": messages})
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()

    def count_spark_jobs(max_batch_size: int) -> int:
        jobs_before = scheduler.numTotalJobs()
        rows = collect_rows(
            JOBS["consume_and_remove"](spark, data_dir, batch_messages=max_batch_size)
        )
        check_removal(rows, data_dir, max_batch_size)
        return scheduler.numTotalJobs() - jobs_before

    assert count_spark_jobs(max_batch_size=1) == count_spark_jobs(max_batch_size=12)


@pytest.mark.parametrize(
    ("owner", "step"), [(BatchTable, "write"), (QueueStore, "remove")]
)
def test_second_round_failure_causes_no_data_loss_or_duplicates(
    spark, data_dirs, folder, owner, step
):
    def run_job():
        return JOBS["consume_and_remove"](
            spark, data_dirs["small"], folder.path, batch_messages=60
        )

    def fail_after_step(*args, original=getattr(owner, step)):
        original(*args)
        if (folder / "consumer-1").exists():
            raise KeyError("just after the step")

    with mock.patch.object(owner, step, fail_after_step), pytest.raises(KeyError):
        run_job()
    check_removal(collect_rows(run_job()), data_dirs["small"], 60)
    assert QueueStore(folder / "queues").read(DEFAULT_QUEUE).isEmpty()


def test_released_steps_are_published_once_when_batch_is_replayed(
    spark, data_dirs, folder
):
    JOBS["stream_resequence_bets"](spark, data_dirs["small"], folder.path)
    [commit_file] = list_data_files(f"{folder.path}/progress/commits", "1")
    commit_file.unlink()
    steps = JOBS["stream_resequence_bets"](spark, data_dirs["small"], folder.path)
    published_df = QueueStore(folder / "queues").read(ORDERED_QUEUE)
    assert as_multiset(
        published_df.selectExpr("headers.bet", "int(headers.step)")
    ) == as_multiset(steps.filter("status = 'released'").select("bet", "step"))


def test_salvage_rerun_does_not_republish_records(spark, data_dirs, folder):
    for _ in range(2):
        result = JOBS["salvage_lost_records"](spark, data_dirs["odd"], folder.path)
    published_df = QueueStore(folder / "queues").read(DEFAULT_QUEUE)
    assert published_df.count() == result.filter("outcome = 'salvaged'").count() > 0
