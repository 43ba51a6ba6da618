from __future__ import annotations

import pytest

from queuemill import CSV, ENVELOPE, BatchTable, QueueStore
from queuemill.cli import main
from queuemill.operators.nesting import flat_schema
from queuemill.plans.catalog import expected_sql, jobs
from tests.support import as_multiset, make_bodies_df, query_duckdb


def test_published_records_are_printed_counted_and_saved(
    spark, data_dirs, folder, capsys
):
    queue_args = ["--queues", f"{folder.path}/queues"]
    main(["publish", f"{data_dirs['small']}/outbox_records.parquet", *queue_args])
    main(
        [
            "consume",
            *queue_args,
            "--work",
            folder.path,
            "--time-limit",
            "100",
            "--until-idle",
        ]
    )

    _, expected = query_duckdb(
        data_dirs["small"], expected_sql(jobs()["publish_consume_to_csv"])
    )
    saved_df = (
        BatchTable(folder / "csv", flat_schema(ENVELOPE), CSV).read().drop("batch_id")
    )
    assert as_multiset(saved_df) == as_multiset(expected)
    assert spark.read.parquet(f"{folder.path}/log").first().messages == len(expected)
    assert "application/json" in capsys.readouterr().out


def consume_three(spark, folder, *extra_args: str) -> QueueStore:
    queue_store = QueueStore(folder / "queues")
    # The last two bodies are intentionally malformed.
    queue_store.publish(
        make_bodies_df(spark, "{}", "{", "junk").coalesce(1), "message_queue"
    )
    path_args = ["--queues", f"{folder.path}/queues", "--work", folder.path]
    main(["consume", *path_args, "--until-idle", *extra_args])
    return queue_store


def test_dropped_messages_are_not_logged_as_backlog(spark, folder):
    consume_three(
        spark, folder, *"--on-error drop --max-messages 1 --slices-per-batch 2".split()
    )
    log_df = spark.read.parquet(f"{folder.path}/log").select(
        "messages", "consumed", "backlog"
    )
    assert as_multiset(log_df) == as_multiset([(2, 2, 1), (1, 3, 0)])


def test_remove_option_drains_queue_and_archives_messages(spark, folder):
    queue_store = consume_three(spark, folder, "--remove", "--batch-messages", "2")
    assert as_multiset(spark.read.parquet(f"{folder.path}/counts")) == as_multiset(
        [(2, 0), (1, 1)]
    )
    assert queue_store.read("message_queue").isEmpty()
    assert spark.read.parquet(queue_store.consumed().children()[0].path).count() == 3


def test_job_accepts_typed_parameters(spark, data_dirs, folder):
    main(
        [
            "run",
            "preview_queues",
            "rows=2",
            "--data",
            data_dirs["odd"],
            "--output",
            folder.path,
        ]
    )
    assert {row.position for row in spark.read.parquet(folder.path).collect()} == {1, 2}


def test_every_job_is_listed(capsys):
    main(["jobs"])
    assert [
        line.split()[0] for line in capsys.readouterr().out.splitlines()[::2]
    ] == sorted(jobs())


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("run preview_queues rows=many --data d", "rows"),
        ("run preview_queues size=2 --data d", "size=2"),
        ("run preview_queues --data d --follow 1000", "streaming job"),
        ("run consume_to_csv --data d --follow 1000", "work_dir"),
        ("consume --queues q --work w --time-limit 2s", "time_limit"),
    ],
)
def test_invalid_arguments_fail_fast(command, complaint, capsys):
    with pytest.raises(SystemExit):
        main(command.split())
    assert complaint in capsys.readouterr().err.splitlines()[-1]
