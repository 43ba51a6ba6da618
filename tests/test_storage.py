"""Tests for folders, queues, CSV I/O and output tables."""

from __future__ import annotations

import csv
import datetime as dt
import itertools
import json
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col

from queuemill import CSV, BatchTable, Folder, QueueStore
from queuemill.functions.envelope import TEXT_FIELDS
from queuemill.functions.names import folder_name, folder_name_column
from queuemill.plans.consuming.outputs import save_as_csv
from queuemill.sources.folders import materialize, materialized, shared_folder
from queuemill.sources.outputs import DailyTable, store_versioned
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.support import (
    as_multiset,
    make_bodies_df,
    list_data_files,
    make_df,
    collect_rows,
)

QUEUE_NAMES = [
    "a",
    "A",
    "007",
    "7",
    "a/b=c 100%",
    "..",
    "_x",
    "café 😀",
    "é" * 127 + "x",
    "[*]",
]
SEVEN_DIGIT_FRACTION_TIMESTAMP = "2025-03-04T05:06:07.1234567Z"
MONDAY = dt.date(2025, 3, 3)
TUESDAY = dt.date(2025, 3, 4)


def test_write_once_is_atomic_and_idempotent(folder):
    def write(path: str, fail: bool = False) -> None:
        Path(path).mkdir(parents=True)
        if fail:
            raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        folder.write_once("out", lambda path: write(path, fail=True))
    assert list(Path(folder.path).iterdir()) == []
    folder.write_once("out", write)
    folder.write_once("out", lambda path: write(path, fail=True))
    assert [child.name for child in folder.children()] == ["out"]


def test_remove_rejects_folders_not_owned_by_current_run(folder):
    with pytest.raises(PermissionError):
        (folder / "theirs").create().remove()
    assert (folder / "theirs").exists()


def test_materialize_writes_to_shared_folder(spark):
    shared_path = shared_folder(spark).path.removeprefix("file:")
    assert all(shared_path in file for file in materialize(spark.range(3)).inputFiles())


def test_materialized_deletes_files_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        files = [Path(file.removeprefix("file:")) for file in df.inputFiles()]
        assert df.count() == 3 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_folder_names_are_short_unique_and_match_in_python_and_spark(spark):
    names_df = make_bodies_df(spark, *QUEUE_NAMES).select(
        folder_name_column(col("body"))
    )
    names = [name for (name,) in collect_rows(names_df)]
    assert names == [folder_name(queue) for queue in QUEUE_NAMES]
    assert len({name.lower() for name in names}) == len(names)
    assert all(name.isascii() and len(name) < 100 for name in names)


def test_publishing_appends_bodies_unchanged(spark, folder):
    queues = QueueStore(folder)
    assert queues.read("q").isEmpty()
    queues.publish(make_bodies_df(spark, *EDGE_CASE_TEXTS), "q")
    files_before = list_data_files(folder.path)
    queues.publish(make_bodies_df(spark, "same", "same"), "q")
    assert as_multiset(queues.read("q").select("body")) == as_multiset(
        zip([*EDGE_CASE_TEXTS, "same", "same"])
    )
    assert files_before.items() < list_data_files(folder.path).items()
    assert QueueStore(folder, "/staging").read("q").isEmpty()


def test_routing_isolates_queues_and_is_idempotent(spark, folder):
    queues = QueueStore(folder)
    unroutable = [None, "", "é" * 128]
    for _ in range(2):
        queues.route(
            make_bodies_df(spark, *QUEUE_NAMES, *unroutable), col("body"), "producer-0"
        )
        queues.publish(make_bodies_df(spark, "007"), "007", "producer-1")
    expected = [(name, name) for name in [*QUEUE_NAMES, "007"]]
    assert as_multiset(queues.read_all().select("queue", "body")) == as_multiset(
        expected
    )
    assert as_multiset(queues.read_unroutable().select("queue")) == as_multiset(
        zip(unroutable)
    )
    assert collect_rows(queues.read("[*]").select("body")) == [("[*]",)]
    assert len(queues.read("A").inputFiles()) == 1


@pytest.mark.parametrize("name", ["", "é" * 128])
def test_invalid_queue_names_are_rejected(folder, name):
    with pytest.raises(ValueError, match="queue name"):
        QueueStore(folder).declare(name)


def test_csv_round_trips_special_character_sequences(spark, folder):
    special_chars = ' \r\n",\\#\0N'
    sequences = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    rows = [
        (text, n or None, text) for n, text in enumerate(EDGE_CASE_TEXTS + sequences)
    ]
    schema = "first STRING, number INT, last STRING"
    table = BatchTable(folder, schema, CSV)
    table.write(make_df(spark, rows, schema), 0)
    assert as_multiset(table.read_batch(0)) == as_multiset(rows)


def test_csv_preserves_microsecond_precision(spark, folder):
    literal_prefix = "'2025-03-04T05:06:07.123456"
    df = spark.sql(
        f"SELECT TIMESTAMP_LTZ{literal_prefix}Z' AS zoned, TIMESTAMP_NTZ{literal_prefix}' AS plain"
    )
    CSV.writer(df).save(folder.path)
    [(timestamp_ltz, timestamp_ntz)] = collect_rows(CSV.read(folder, df.schema))
    assert timestamp_ltz == timestamp_ntz == dt.datetime(2025, 3, 4, 5, 6, 7, 123456)


def test_csv_rejects_single_column_to_avoid_dropping_nulls(spark):
    with pytest.raises(ValueError, match="second column"):
        CSV.writer(make_bodies_df(spark, "a", None, "b"))


def test_csv_output_is_readable_by_standard_parser(spark, folder):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    CSV.writer(make_df(spark, rows, "n INT, text STRING").coalesce(1)).save(folder.path)
    [file] = list_data_files(folder.path)
    with file.open(newline="", encoding="utf-8") as lines:
        assert list(csv.reader(lines)) == [
            ["n", "text"],
            *[[str(n), t or ""] for n, t in rows],
        ]


def test_save_as_csv_preserves_duplicate_messages(spark, folder):
    # Synthetic data: an ID containing a backslash and timestamps with seven fractional digits.
    text_fields = dict.fromkeys(TEXT_FIELDS, "1.0") | {
        "id": "17-1\\_0a",
        "time": SEVEN_DIGIT_FRACTION_TIMESTAMP,
    }
    transaction = {
        "BaseAmount": 0,
        "CustomerAmount": 0,
        "Date": SEVEN_DIGIT_FRACTION_TIMESTAMP,
    }
    message = json.dumps({**text_fields, "Transaction": transaction})
    queues = QueueStore(folder / "queues")
    queues.publish(make_bodies_df(spark, *[message] * 5), "q")
    saved_df = save_as_csv(queues.stream("q"), folder)
    assert (
        collect_rows(saved_df) == [(*text_fields.values(), *transaction.values())] * 5
    )


def test_batch_table_write_is_idempotent(spark, folder):
    table = BatchTable(folder, "body STRING")
    assert table.read().isEmpty() and table.read_last_batch().isEmpty()
    for batch_id, body in [(9, "a"), (9, "a"), (10, "b")]:
        table.write(make_bodies_df(spark, body), batch_id)
    assert as_multiset(table.read()) == as_multiset([("a", 9), ("b", 10)])
    assert collect_rows(table.read_last_batch()) == [("b",)]


def test_store_versioned_creates_new_version_per_write(spark, folder):
    first = store_versioned(make_bodies_df(spark, "a"), folder)
    second = store_versioned(make_bodies_df(spark, "b"), folder)
    assert (collect_rows(first), collect_rows(second)) == ([("a",)], [("b",)])


def test_replace_days_backs_up_only_partitions_from_other_runs(spark, folder):
    schema = "day DATE, n INT"
    table = DailyTable(folder, schema, "day")
    table.replace_days(make_df(spark, [(MONDAY, 1), (TUESDAY, 2)], schema))
    tuesday_files = list_data_files(f"{folder.path}/day={TUESDAY}")
    table.replace_days(make_df(spark, [(MONDAY, 3)], schema))
    assert len(list_data_files(folder.path)) == 2 and not table.set_aside()

    reopened_table = DailyTable(folder, schema, "day")
    reopened_table.replace_days(make_df(spark, [(MONDAY, 4)], schema))
    assert as_multiset(reopened_table.read()) == as_multiset(
        [(MONDAY, 4), (TUESDAY, 2)]
    )
    assert list_data_files(f"{folder.path}/day={TUESDAY}") == tuesday_files
    [backup] = reopened_table.set_aside()
    assert collect_rows(spark.read.parquet(backup.path)) == [(3,)]


@pytest.mark.parametrize("same_run", [True, False])
@pytest.mark.parametrize("renames", range(4))
def test_daily_table_recovers_all_partitions_after_rename_failure(
    spark, folder, renames, same_run
):
    schema = "day DATE, n INT, note STRING"
    original_move = Folder.move_to
    call_counter = itertools.count()
    old_rows, new_rows = ([(day, n, None) for day in (MONDAY, TUESDAY)] for n in (1, 2))

    def open_table() -> DailyTable:
        return DailyTable(folder, schema, "day", CSV)

    def move_or_fail(source: Folder, target: Folder) -> Folder:
        if next(call_counter) >= renames:
            raise OSError("the file system is gone")
        return original_move(source, target)

    (table := open_table()).create(make_df(spark, old_rows, schema))
    with mock.patch.object(Folder, "move_to", move_or_fail), pytest.raises(OSError):
        (table if same_run else open_table()).replace_days(
            make_df(spark, new_rows, schema)
        )
    (table := open_table()).recover()
    assert as_multiset(table.read().select("day")) == as_multiset(
        zip([MONDAY, TUESDAY])
    )
    table.replace_days(make_df(spark, new_rows, schema))
    assert as_multiset(table.read()) == as_multiset(new_rows)
