"""The command line: publish a table, consume a queue, or list and run the jobs."""

from __future__ import annotations

import argparse
import datetime
import inspect
import signal
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from queuemill.functions.envelope import ENVELOPE
from queuemill.operators.codec import decode_records, encode
from queuemill.operators.nesting import flat_schema, flatten
from queuemill.plans.catalog import Job, jobs
from queuemill.plans.publishing.producer import with_body
from queuemill.session import build_session
from queuemill.sources.folders import Folder
from queuemill.sources.formats import CSV, as_struct
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import DEFAULT_QUEUE, DEFAULT_VIRTUAL_HOST, QueueStore
from queuemill.streaming.capped import (
    DEFAULT_MAX_MESSAGES,
    CappedConsumer,
    removing_consumer,
)
from queuemill.streaming.handlers import (
    PREVIEW_ROWS,
    ArrivalCounter,
    BatchCounts,
    BatchLog,
    fan_out,
    mapped,
    print_rows,
)
from queuemill.streaming.options import ConsumerOptions, InvalidOptions
from queuemill.streaming.runner import Schedule


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except InvalidOptions as error:
        parser.error(str(error))
    except KeyboardInterrupt:
        parser.exit(128 + signal.SIGINT, "stopped\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="queuemill", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)

    queue_parser = argparse.ArgumentParser(add_help=False)
    queue_parser.add_argument(
        "--queues", required=True, help="folder that holds the queues"
    )
    queue_parser.add_argument("--virtual-host", default=DEFAULT_VIRTUAL_HOST)
    queue_parser.add_argument("--queue", default=DEFAULT_QUEUE)

    publish_parser = subparsers.add_parser(
        "publish", parents=[queue_parser], help="publish a Parquet table"
    )
    publish_parser.add_argument(
        "table", help="outbox records, or any table with --as-is"
    )
    mode_group = publish_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--as-is", action="store_true", help="send rows as they are, not envelopes"
    )
    mode_group.add_argument(
        "--route", action="store_true", help="let each routing_key name the queue"
    )
    publish_parser.set_defaults(command=_publish)

    consume_parser = subparsers.add_parser(
        "consume", parents=[queue_parser], help="print, count and save a queue"
    )
    consume_parser.add_argument(
        "--work", required=True, help="folder for the CSV, the log and progress"
    )
    consume_parser.add_argument(
        "--schema", help="the messages' schema as DDL; by default the envelope's"
    )
    consume_parser.add_argument(
        "--on-error", choices=["keep", "drop", "fail"], default="keep"
    )
    consume_parser.add_argument(
        "--time-limit", help="milliseconds for which a batch collects messages"
    )
    consume_parser.add_argument(
        "--max-messages", help="most messages in one slice of a batch"
    )
    consume_parser.add_argument("--slices-per-batch", help="most slices in a batch")
    consume_parser.add_argument(
        "--batch-messages", help="most messages in a batch; 1000 with --remove"
    )
    consume_parser.add_argument(
        "--remove", action="store_true", help="take what is done off the queue"
    )
    consume_parser.add_argument(
        "--until-idle", action="store_true", help="end when the queue is drained"
    )
    consume_parser.set_defaults(command=_consume)

    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=sorted(jobs()), metavar="job")
    run_parser.add_argument(
        "settings", nargs="*", metavar="name=value", help="the job's parameters"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--follow", type=int, metavar="MS", help="keep streaming, a batch every MS"
    )
    run_parser.add_argument(
        "--output", help="new folder for the result as Parquet; else it is printed"
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def _create_spark_session(arguments: argparse.Namespace) -> SparkSession:
    spark = SparkSession.getActiveSession() or build_session(arguments.master)
    # PySpark's SIGINT handler calls into the JVM, which breaks a call blocked on a streaming query.
    signal.signal(signal.SIGINT, signal.default_int_handler)
    return spark


def _publish(arguments: argparse.Namespace) -> None:
    spark = _create_spark_session(arguments)
    queues = QueueStore(Folder(spark, arguments.queues), arguments.virtual_host)
    df = spark.read.parquet(arguments.table)
    messages = encode(df) if arguments.as_is else with_body(df)
    if arguments.route:
        queues.route(messages, col("routing_key"))
    else:
        queues.publish(messages, arguments.queue)


def _consume(arguments: argparse.Namespace) -> None:
    if arguments.remove and arguments.batch_messages is None:
        arguments.batch_messages = str(DEFAULT_MAX_MESSAGES)
    options = ConsumerOptions.parse(vars(arguments))
    spark = _create_spark_session(arguments)
    work_dir = Folder(spark, arguments.work)
    schema = as_struct(arguments.schema or ENVELOPE)
    try:
        CSV.check(flat_schema(schema))
    except ValueError as error:
        raise InvalidOptions(str(error)) from error

    csv_table = BatchTable(work_dir / "csv", flat_schema(schema), CSV)
    output_handler = mapped(
        lambda batch: decode_records(batch, schema, arguments.on_error),
        fan_out(print_rows(), mapped(flatten, csv_table.write)),
    )
    queues = QueueStore(Folder(spark, arguments.queues), options.virtual_host)
    if arguments.remove:
        consumer = removing_consumer(queues, options.queue, work_dir, options.cap)
        handler = fan_out(output_handler, BatchCounts(work_dir / "counts"))
    else:
        consumer = CappedConsumer(queues.stream(options.queue), work_dir, options.cap)
        handler = BatchLog(
            work_dir / "log",
            output_handler,
            ArrivalCounter(lambda: queues.read(options.queue)),
        )
    consumer.run(handler, Schedule(options.time_limit_ms, drains=arguments.until_idle))


def _run(arguments: argparse.Namespace) -> None:
    job = jobs()[arguments.job]
    parameters = dict(_parse_setting(job, setting) for setting in arguments.settings)
    if arguments.follow is not None:
        if "schedule" not in inspect.signature(job).parameters or arguments.follow < 1:
            raise InvalidOptions(
                "--follow needs a streaming job and a positive time limit"
            )
        if "work_dir" not in parameters:
            raise InvalidOptions(
                "--follow needs a work_dir, or the job's tables would not be kept"
            )
        parameters["schedule"] = Schedule(arguments.follow)
    result = job(_create_spark_session(arguments), arguments.data, **parameters)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(PREVIEW_ROWS, truncate=False)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in sorted(jobs().items()):
        summary = inspect.getdoc(job).splitlines()[0]
        print(
            name,
            *[f"[{parameter}=]" for parameter in _get_parameter_parsers(job)],
            f"\n    {summary}",
        )


def _instant(text: str) -> datetime.datetime:
    value = datetime.datetime.fromisoformat(text)
    return value if value.tzinfo else value.replace(tzinfo=datetime.UTC)


_PARSERS = {
    str: str,
    int: int,
    datetime.date: datetime.date.fromisoformat,
    datetime.datetime: _instant,
}


def _get_parameter_parsers(job: Job) -> dict[str, Callable[[str], object]]:
    """Map each job parameter that can be set from the CLI to the parser for its type hint."""
    return {
        name: _PARSERS[candidate_type]
        for name, hint in typing.get_type_hints(job).items()
        for candidate_type in typing.get_args(hint) or [hint]
        if candidate_type in _PARSERS and name != "data_dir"
    }


def _parse_setting(job: Job, setting: str) -> tuple[str, object]:
    name, separator, raw_value = setting.partition("=")
    parsers = _get_parameter_parsers(job)
    if not separator or name not in parsers:
        raise InvalidOptions(
            f"{job.__name__} takes {sorted(parsers)} as name=value: {setting!r}"
        )
    try:
        return name, parsers[name](raw_value)
    except ValueError as error:
        raise InvalidOptions(f"{name}: {error}") from error
