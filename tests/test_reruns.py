"""Tests for persisted job output, and for idempotency and recovery when reusing a work folder."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path
from unittest import mock

import pytest

from queuemill import CSV, Folder, QueueStore
from queuemill.plans.catalog import expected_sql, jobs
from queuemill.plans.decoding.repair import RETRY_QUEUE
from queuemill.plans.storage import csv_files
from queuemill.sources.tables import read_table
from tests.odd_tables import add_file, make_edge_case_tables, write_tables
from tests.support import (
    as_multiset,
    list_data_files,
    query_duckdb,
    run_concurrently,
    collect_rows,
)

JOBS = jobs()


def expected(job_name: str, data_dir: str):
    return as_multiset(query_duckdb(data_dir, expected_sql(JOBS[job_name]))[1])


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    """Run a job on half its input, delete the checkpoint commit, append the rest and rerun."""
    root = tmp_path_factory.mktemp("resumed")
    tables = make_edge_case_tables(seed=1)

    def run_and_resume(test_item):
        job_name = test_item.callspec.params["name"]
        table = test_item.callspec.params["table"]
        data_dir = root / job_name / "data"
        work_dir = root / job_name / "work"
        add_file(data_dir, "account_versions", tables["account_versions"])
        add_file(data_dir, table, tables[table][::2])
        JOBS[job_name](spark, str(data_dir), str(work_dir))
        # Without its commit log entry, the batch is treated as incomplete even though its output exists.
        (work_dir / "progress" / "commits" / "0").unlink()
        files_before = list_data_files(work_dir)

        add_file(data_dir, table, tables[table][1::2])
        rows = as_multiset(JOBS[job_name](spark, str(data_dir), str(work_dir)))
        return (
            str(data_dir),
            rows,
            files_before.items() - list_data_files(work_dir).items(),
        )

    yield from run_concurrently(request, run_and_resume)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("archive_raw_messages", "queue_messages"),
        ("consume_to_csv", "queue_messages"),
        ("consume_with_quarantine", "queue_messages"),
        ("queue_to_daily_revenue", "queue_messages"),
        ("relay_by_event_type", "queue_messages"),
        ("stream_publish_outbox", "outbox_records"),
        ("fan_out_batches", "bet_events"),
        ("merge_running_totals", "bet_events"),
        ("stream_dedup_events", "bet_events"),
        ("stream_customer_sessions", "bet_events"),
        ("stream_limit_alerts", "bet_events"),
        ("stream_match_settlements", "bet_events"),
        ("stream_top_customers", "bet_events"),
        ("stream_upsert_bet_state", "bet_events"),
    ],
)
def test_stream_output_is_exactly_once_after_crash_before_commit(
    request, resumed, name, table
):
    data_dir, rows, lost_files = resumed[request.node].result()
    assert rows == expected(name, data_dir)
    assert not lost_files


def test_state_store_sketches_count_replayed_batch_once(spark, tmp_path):
    data_dir = tmp_path / "data"
    work_dir = tmp_path / "work"
    event = {"customerid": "K0000001", "received_at": dt.datetime.now(dt.UTC)}
    add_file(data_dir, "bet_events", [event] * 3)
    JOBS["approx_heavy_customers"](spark, str(data_dir), str(work_dir))
    (work_dir / "progress" / "commits" / "0").unlink()
    add_file(data_dir, "bet_events", [event] * 2)
    heavy_hitters = JOBS["approx_heavy_customers"](spark, str(data_dir), str(work_dir))
    assert collect_rows(heavy_hitters) == [("K0000001", 5, 5)]


def test_backfill_rerun_writes_no_rows(spark, data_dirs, folder):
    for _ in range(2):
        result = JOBS["backfill_wider_schema"](spark, data_dirs["odd"], folder.path)
    assert as_multiset(result) == expected("backfill_wider_schema", data_dirs["odd"])
    original_df, backfill_df, rerun_df = [
        spark.read.parquet(child.path) for child in (folder / "envelopes").children()
    ]
    assert "channel" not in original_df.columns
    assert backfill_df.count() == result.filter("changed").count() > 0
    assert rerun_df.isEmpty()


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("score_unusual_stakes", "bet_events"),
        ("backfill_wider_schema", "queue_messages"),
    ],
)
def test_rerun_with_new_data_matches_fresh_run(spark, tmp_path, folder, name, table):
    rows = make_edge_case_tables(seed=1)[table]
    for batch in (rows[::2], rows[1::2]):
        add_file(tmp_path / "data", table, batch)
        result = JOBS[name](spark, str(tmp_path / "data"), folder.path)
    assert as_multiset(result) == expected(name, str(tmp_path / "data"))


def test_replay_is_idempotent_per_replay_number(spark, data_dirs, folder):
    expected_rows = expected("replay_archived_range", data_dirs["odd"])
    replay = JOBS["replay_archived_range"]
    for replay_no in (1, 1, 2):
        assert (
            as_multiset(
                replay(spark, data_dirs["odd"], folder.path, replay_no=replay_no)
            )
            == expected_rows
        )
        assert (
            QueueStore(folder / "queues").read("replay").count()
            == replay_no * expected_rows.total()
        )


def test_dead_letter_repair_rerun_publishes_nothing(spark, data_dirs, folder):
    for _ in range(2):
        result = JOBS["repair_dead_letters"](spark, data_dirs["odd"], folder.path)
    assert as_multiset(result) == expected("repair_dead_letters", data_dirs["odd"])
    retries = QueueStore(folder / "queues").read(RETRY_QUEUE).collect()
    assert all(isinstance(json.loads(message.body), dict) for message in retries)
    originals = read_table(spark, data_dirs["odd"], "queue_messages").select(
        "delivery_id", "body"
    )
    dead_letters = spark.read.parquet(f"{folder.path}/dead_letters/version=2").select(
        originals.columns
    )
    assert as_multiset(dead_letters) <= as_multiset(originals)


def test_erasure_rewrites_only_affected_partitions_and_is_idempotent(
    spark, tmp_path, folder
):
    def make_event(customer_id: str | None, day: int) -> dict:
        return {
            "customerid": customer_id,
            "received_at": dt.datetime(2025, 3, day, tzinfo=dt.UTC),
        }

    events = [
        make_event("K1", 3),
        make_event(" k1 ", 4),
        make_event(None, 4),
        make_event("K1\t", 5),
    ]
    closed_account = {"version_id": 1, "customerid": "K1", "status": "closed"}
    versions = [{**closed_account, "valid_from": events[0]["received_at"]}]
    data_dir = write_tables(
        tmp_path / "data", {"bet_events": events, "account_versions": versions}
    )

    report = JOBS["erase_closed_accounts"](spark, data_dir, folder.path)
    assert [row[1:3] for row in sorted(collect_rows(report))] == [
        (1, 0),
        (1, 1),
        (0, 1),
    ]
    files = list_data_files(folder.path)
    stored_df = spark.read.parquet(*map(str, files))
    assert as_multiset(stored_df.select("customerid")) == as_multiset(
        zip([None, "K1\t"])
    )
    rewritten_mtime, untouched_mtime = (files[file] for file in sorted(files))
    assert untouched_mtime < rewritten_mtime

    report = JOBS["erase_closed_accounts"](spark, data_dir, folder.path)
    assert {row.erased for row in report.collect()} == {0}
    assert list_data_files(folder.path) == files


def test_erasure_failure_during_partition_swap_preserves_retained_rows(
    spark, data_dirs, folder, caplog
):
    def fail_partition_move(
        source: Folder, target: Folder, original_move=Folder.move_to
    ) -> Folder:
        if target.parent.name == "events":
            raise OSError("the file system is gone")
        return original_move(source, target)

    with mock.patch.object(Folder, "move_to", fail_partition_move), pytest.raises(
        OSError
    ):
        JOBS["erase_closed_accounts"](spark, data_dirs["odd"], folder.path)
    report = JOBS["erase_closed_accounts"](spark, data_dirs["odd"], folder.path)
    assert as_multiset(report) == expected("erase_closed_accounts", data_dirs["odd"])
    assert "not complete until these are removed" in caplog.text


def test_compaction_splits_files_by_target_size_and_preserves_content(
    spark, data_dirs, folder
):
    records = read_table(spark, data_dirs["odd"], "csv_records")
    single_file_df = csv_files.compact(records, folder)
    total_bytes = sum(len(row.record_text.encode()) for row in single_file_df.collect())
    multi_file_df = csv_files.compact(records, folder, file_bytes=total_bytes // 3 + 1)
    assert (len(single_file_df.inputFiles()), len(multi_file_df.inputFiles())) == (1, 3)
    assert as_multiset(single_file_df) == as_multiset(multi_file_df)


def test_compaction_does_not_commit_output_with_missing_records(
    spark, data_dirs, folder
):
    lossy_csv = mock.Mock(read=CSV.read, writer=lambda df: CSV.writer(df.limit(5)))
    with mock.patch.object(csv_files, "CSV", lossy_csv), pytest.raises(
        csv_files.CompactionMismatch
    ):
        csv_files.compact(read_table(spark, data_dirs["odd"], "csv_records"), folder)
    assert list(Path(folder.path).iterdir()) == []
