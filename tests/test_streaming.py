"""Tests for trigger schedules, batch handlers, batch size limits and state tables."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from queuemill import (
    BatchCap,
    BatchCounts,
    BatchTable,
    CappedConsumer,
    KeyedTable,
    Ledger,
    QueueStore,
    Schedule,
    StoreBatches,
    consume,
    consuming,
    fan_out,
    print_rows,
    publish_to,
    removing_consumer,
)
from queuemill.plans.consuming.limits import drain_consumer
from queuemill.sources.formats import CSV, PARQUET
from queuemill.streaming.handlers import ArrivalCounter, BatchLog
from queuemill.streaming.options import ConsumerOptions, InvalidOptions
from queuemill.streaming.pruning import date_range_filter, key_range_filter
from tests.support import (
    as_multiset,
    list_data_files,
    make_df,
    physical_plan,
    collect_rows,
    wait_until,
)


@pytest.fixture
def queues(folder) -> QueueStore:
    return QueueStore(folder / "queues")


def make_numbered_messages(spark, count: int):
    return spark.range(count, numPartitions=1).selectExpr("string(id) AS body")


class BatchRecorder(list):
    """A handler that records each batch's ID and sorted message bodies."""

    def __call__(self, batch_df, batch_id):
        self.append((batch_id, sorted(row.body for row in batch_df.collect())))


def test_restart_consumes_only_new_messages(spark, folder, queues):
    recorder = BatchRecorder()
    consume(queues.stream("q"), recorder, folder / "progress")
    for count in (1, 2):
        queues.publish(make_numbered_messages(spark, count), "q")
    consume(queues.stream("q"), recorder, folder / "progress", max_batches=1)
    assert recorder == [(0, ["0"])]
    for _ in range(2):
        consume(queues.stream("q"), recorder, folder / "progress")
    assert recorder == [(0, ["0"]), (1, ["0", "1"])]


def test_handler_error_propagates_and_batch_is_replayed(spark, folder, queues):
    queues.publish(make_numbered_messages(spark, 3), "q")
    recorder = BatchRecorder()
    table = BatchTable(folder / "table", "body STRING")
    cache_states = []

    def fail(batch_df, batch_id):
        cache_states.append((batch_df, batch_df.storageLevel.useMemory))
        raise KeyError("handler broke")

    messages = queues.stream("q").select("body")
    with pytest.raises(KeyError, match="handler broke"):
        consume(messages, fan_out(recorder, table.write, fail), folder / "progress")
    [(batch_df, was_cached)] = cache_states
    assert was_cached and not batch_df.storageLevel.useMemory

    consume(messages, fan_out(recorder, table.write), folder / "progress")
    assert recorder == [(0, ["0", "1", "2"])] * 2
    assert table.read().count() == 3


def test_lost_checkpoint_does_not_silently_skip_batches(spark, folder, queues):
    queues.publish(make_numbered_messages(spark, 1), "q")
    messages = queues.stream("q").select("body")
    publisher = publish_to(queues, "next")
    writers = [
        BatchTable(folder / "batches", "body STRING").write,
        KeyedTable(folder / "keyed", "body STRING", ["body"]).upsert,
    ]
    consume(messages, fan_out(publisher, *writers), folder / "progress")

    for writer in writers:
        with pytest.raises(FileExistsError, match="other progress"):
            consume(messages, writer, folder / "new progress")
    consume(messages, publisher, folder / "new progress")
    assert queues.read("next").count() == 2


def test_print_and_count_handlers_read_source_once(spark, folder, queues, capsys):
    queues.publish(
        make_numbered_messages(spark, 25).selectExpr(
            "concat(repeat('x', 300), body) AS body"
        ),
        "q",
    )
    counts = BatchCounts(folder / "counts")
    handler = fan_out(print_rows(), counts, BatchRecorder())
    with consuming(queues.stream("q"), handler, folder / "progress") as query:
        query.awaitTermination()
    assert query.lastProgress.numInputRows == 25
    assert collect_rows(counts.read()) == [(25, 0)]
    assert capsys.readouterr().out.count("x" * 300) == 20


def test_running_consumer_processes_new_messages_on_next_trigger(spark, folder, queues):
    recorder, start_times = BatchRecorder(), []

    def record_start_time(batch_df, batch_id):
        start_times.append(time.time())

    handler = fan_out(record_start_time, recorder)
    with consuming(
        queues.stream("q"), handler, folder / "progress", Schedule()
    ) as query:
        for count in (1, 2):
            queues.publish(make_numbered_messages(spark, count), "q")
            wait_until(lambda count=count: len(recorder) == count)
        assert query.isActive
    assert recorder == [(0, ["0"]), (1, ["0", "1"])]
    assert start_times[0] // 2 < start_times[1] // 2


def slice_sizes(batch_df) -> list[int]:
    return [
        size
        for _, size in sorted(
            collect_rows(batch_df.groupBy(spark_partition_id()).count())
        )
    ]


@pytest.mark.parametrize(
    ("count", "cap", "expected"),
    [
        (75, BatchCap(10, 3), [[10, 10, 10], [10, 10, 10], [10, 5]]),
        (40, BatchCap(1, 34), [[1] * 34, [1] * 6]),
        (45, BatchCap(10, batch_messages=25), [[10, 10], [10, 10], [5]]),
        (9, BatchCap(batch_messages=5), [[5], [4]]),
        (2001, BatchCap(), [[1000, 1000, 1]]),
    ],
)
def test_large_file_is_split_into_capped_batches(
    spark, folder, queues, count, cap, expected
):
    queues.publish(make_numbered_messages(spark, count), "q")
    partition_sizes, recorder = [], BatchRecorder()
    handler = fan_out(
        lambda batch_df, _: partition_sizes.append(slice_sizes(batch_df)), recorder
    )
    CappedConsumer(queues.stream("q"), folder / "100% capped", cap).run(handler)
    assert partition_sizes == expected
    assert sorted(int(body) for _, bodies in recorder for body in bodies) == list(
        range(count)
    )


def test_backlog_is_spooled_incrementally_without_shuffle(spark, folder, queues):
    for _ in range(4):
        queues.publish(make_numbered_messages(spark, 25), "q")
    spool_file_counts, plans = [], []

    def inspect_batch(batch_df, batch_id):
        spool_file_counts.append(len(list_data_files(f"{folder.path}/consumer/spool")))
        plans.append(physical_plan(batch_df))

    CappedConsumer(queues.stream("q"), folder / "consumer", BatchCap(10, 2)).run(
        inspect_batch
    )
    assert spool_file_counts == [3] * 8
    assert not list_data_files(f"{folder.path}/consumer/spool")
    assert not any("Exchange" in plan for plan in plans)


def fail_after_batch(failing_batch_id: int):
    def write(table, batch_df, batch_id, original=BatchTable.write):
        original(table, batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise KeyError("stored, but not recorded as done")

    return mock.patch.object(BatchTable, "write", write)


@pytest.mark.parametrize(
    ("last", "file_format"), [(0, PARQUET), (1, CSV), (2, PARQUET)]
)
def test_batches_stored_as_files_survive_restart(
    spark, folder, queues, last, file_format
):
    table = BatchTable(folder / "100% stored", "number INT, body STRING", file_format)
    handler = StoreBatches(table, [col("body").cast("int").alias("number"), "body"])
    queues.publish(make_numbered_messages(spark, 25), "q")
    with fail_after_batch(last), pytest.raises(KeyError):
        removing_consumer(queues, "q", folder / "consumer", BatchCap(5, 2)).run(handler)
    assert table.next_batch_id() == last + 1
    assert queues.read("q").count() == 25

    for count in (0, 4):
        queues.publish(make_numbered_messages(spark, count), "q")
    removing_consumer(queues, "q", folder / "consumer", BatchCap(3, 1)).run(handler)
    recovered_rows = [(n, str(n), n // 10) for n in range(25)]
    assert as_multiset(table.read()) == as_multiset(
        recovered_rows + [(n, str(n), 3 + n // 3) for n in range(4)]
    )
    assert queues.read("q").isEmpty()


def test_store_batches_resumes_from_another_handler_without_duplicates(
    spark, folder, queues
):
    queues.publish(make_numbered_messages(spark, 25), "q")
    table = BatchTable(folder / "table", "body STRING")
    consumer = CappedConsumer(queues.stream("q"), folder / "consumer", BatchCap(5, 2))
    with fail_after_batch(1), pytest.raises(KeyError):
        consumer.run(table.write)
    consumer.run(StoreBatches(table, ["body"]))
    assert as_multiset(table.read()) == as_multiset(
        (str(n), n // 10) for n in range(25)
    )


def test_resuming_store_batches_spool_with_another_handler_raises(
    spark, folder, queues
):
    queues.publish(make_numbered_messages(spark, 25), "q")
    table = BatchTable(folder / "table", "body STRING")
    consumer = CappedConsumer(queues.stream("q"), folder / "consumer", BatchCap(5, 2))
    with fail_after_batch(1), pytest.raises(KeyError):
        consumer.run(StoreBatches(table, ["body"]))
    with pytest.raises(ValueError, match="only StoreBatches"):
        consumer.run(BatchRecorder())


def test_drain_applies_long_trigger_interval_without_waiting(spark, folder, queues):
    for count in (1, 2, 3):
        queues.publish(make_numbered_messages(spark, count), "q")
    deliveries = queues.stream("q").withColumn("virtual_host", lit("/"))
    spy = mock.patch.object(
        DataStreamWriter, "trigger", autospec=True, side_effect=DataStreamWriter.trigger
    )
    with spy as trigger:
        for _ in range(2):
            totals = drain_consumer(
                deliveries, ConsumerOptions("q", "/", 999_999_999), folder
            )
    assert trigger.call_args_list[0].kwargs == {
        "processingTime": "999999999 milliseconds"
    }
    assert collect_rows(totals) == [(999_999_999, 1000, 6, 6)]


def test_capped_consumer_runs_until_handler_fails(spark, folder, queues):
    recorder = BatchRecorder()

    def fail_on_second_batch(batch_df, batch_id):
        if batch_id == 1:
            raise KeyError("handler broke")

    consumer = CappedConsumer(queues.stream("q"), folder / "consumer")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            consumer.run, fan_out(recorder, fail_on_second_batch), Schedule(100)
        )
        queues.publish(make_numbered_messages(spark, 1), "q")
        wait_until(lambda: len(recorder) == 1)
        queues.publish(make_numbered_messages(spark, 2), "q")
        with pytest.raises(KeyError, match="handler broke"):
            future.result()
    assert not spark.streams.active


def test_batch_log_has_one_entry_per_batch_after_retry(spark, folder, queues):
    queues.publish(make_numbered_messages(spark, 25), "q")

    def run_consumer(failing_batch_id):
        def fail(batch_df, batch_id):
            if batch_id == failing_batch_id:
                raise KeyError("after the line was written")

        consumer = CappedConsumer(
            queues.stream("q"), folder / "consumer", BatchCap(5, 2)
        )
        log = BatchLog(
            folder / "log", BatchRecorder(), ArrivalCounter(lambda: queues.read("q"))
        )
        consumer.run(fan_out(log, fail))
        return log.read()

    with pytest.raises(KeyError):
        run_consumer(failing_batch_id=1)
    log_df = run_consumer(failing_batch_id=None).selectExpr(
        "batch_id", "messages", "backlog", "duration_ms > 0"
    )
    assert as_multiset(log_df) == as_multiset(
        [(0, 10, 15, True), (1, 10, 5, True), (2, 5, 0, True)]
    )


def test_missing_options_use_defaults():
    options = ConsumerOptions.parse(
        {"queue": "q ", "time_limit": "0500", "max_messages": None}
    )
    assert options == ConsumerOptions("q ", "/", 500, 1000)
    limits = {"queue": "q", "slices_per_batch": "2", "batch_messages": "1500"}
    assert ConsumerOptions.parse(limits).cap == BatchCap(1000, 2, 1500)


@pytest.mark.parametrize(
    "fault",
    [
        {"queue": None},
        {"exchange_name": " "},
        *[
            {"time_limit": text}
            for text in ("", "0", "-1", "2s", " 1", "١", "1234567890")
        ],
    ],
)
def test_invalid_options_are_rejected(fault):
    with pytest.raises(InvalidOptions):
        ConsumerOptions.parse({"queue": "q", **fault})


def test_limits_must_be_positive():
    for factory in (lambda: Schedule(0), lambda: BatchCap(0), lambda: BatchCap(1, 0)):
        with pytest.raises(ValueError, match="positive"):
            factory()


def test_keyed_table_merge_is_idempotent_across_restarts_and_compaction(spark, folder):
    rng, expected = random.Random(5), Counter()
    for batch_id in range(10):
        rows = [
            (rng.choice([None, "", "a", "b", "c"]), rng.randint(1, 9)) for _ in range(3)
        ]
        for key, amount in rows:
            expected[key] += amount
        for _ in range(2):
            table = KeyedTable(folder, "key STRING, total BIGINT", ["key"])
            table.merge(
                make_df(spark, rows, "key STRING, total INT"),
                batch_id,
                {"total": F.sum},
            )
    assert as_multiset(table.read()) == as_multiset(expected.items())
    assert len(folder.children()) - len(table.superseded()) == 3


def test_second_table_instance_reads_new_data_but_fails_on_write_conflict(
    spark, folder
):
    table, other_table = (KeyedTable(folder, "id BIGINT", ["id"]) for _ in range(2))
    assert other_table.next_batch_id() == 0
    table.upsert(spark.range(2), 0)
    assert other_table.read().count() == 2
    with pytest.raises(OSError, match="cannot move"):
        other_table.upsert(spark.range(3), 0)


def test_deleted_keys_stay_deleted_when_later_segments_are_compacted(spark, folder):
    table = KeyedTable(folder, "id BIGINT", ["id"])

    def make_key_df(key):
        return spark.range(key, key + 1, numPartitions=1)

    for batch_id in range(17):
        table.upsert(
            make_key_df(batch_id),
            batch_id,
            replacing=make_key_df(0) if batch_id == 9 else None,
        )
    assert as_multiset(table.read()) == as_multiset(zip(range(1, 17)))
    assert sorted(segment.name for segment in table.superseded()) == sorted(
        f"batches-{n}-{n}" for n in range(8, 16)
    )


def test_ledger_deduplicates_rows_and_returns_same_result_on_replay(spark, folder):
    schema = "day DATE, n INT"
    day = dt.date(2025, 3, 3)
    ledger = Ledger(folder, schema, ["day", "n"])
    first_batch_df = make_df(spark, [(day, 1), (day, 1), (None, 2)], schema)
    second_batch_df = make_df(spark, [(day, 1), (None, 2), (None, 3)], schema)
    assert as_multiset(ledger.admit(first_batch_df, 0)) == as_multiset(
        [(day, 1), (None, 2)]
    )
    for _ in range(2):
        assert collect_rows(ledger.admit(second_batch_df, 1)) == [(None, 3)]
    assert ledger.read().count() == 3
    assert "GreaterThanOrEqual(day,2025-03-03)" in physical_plan(
        ledger.read_near(second_batch_df)
    )


def test_date_range_filter_includes_margin_and_handles_sparse_dates(spark):
    dates_df = spark.range(60_000).selectExpr(
        "id", "date_from_unix_date(int(id)) AS day"
    )

    def get_matching_days(condition: str, margin_days: int = 0) -> set[int]:
        predicate = date_range_filter(
            dates_df.filter(condition), "day", "day", margin_days=margin_days
        )
        return {day for (day,) in collect_rows(dates_df.filter(predicate).select("id"))}

    assert get_matching_days("id IN (10, 12, 300)", margin_days=1) == {
        9,
        10,
        11,
        12,
        13,
        299,
        300,
        301,
    }
    assert get_matching_days("false") == set()
    sparse_days = {*range(0, 900, 3), 9000}
    assert (
        sparse_days
        <= get_matching_days("id < 900 AND id % 3 = 0 OR id = 9000")
        <= {*range(900), 9000}
    )
    assert len(get_matching_days("id > 0")) == 60_000


def test_string_key_lookup_pushes_down_key_range_filter(spark, folder):
    table = KeyedTable(folder, "key STRING", ["key"])
    table.upsert(make_df(spark, zip("abcde"), "key STRING"), 0)
    matched_df = table.lookup(make_df(spark, zip("bd"), "key STRING"), before=1)
    assert "GreaterThanOrEqual(key,b)" in physical_plan(matched_df)
    assert as_multiset(matched_df) == as_multiset(zip("bd"))


def test_outlier_key_does_not_widen_key_range_filter(spark):
    stored_df = spark.range(10_000, 20_000).selectExpr(
        "nullif(string(id), '15000') AS key"
    )
    batch_df = stored_df.filter(
        "key BETWEEN '19000' AND '19499' OR key = '10007' OR key IS NULL"
    )
    assert as_multiset(
        stored_df.filter(key_range_filter(batch_df, "key"))
    ) == as_multiset(batch_df)
