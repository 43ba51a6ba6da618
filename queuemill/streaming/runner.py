"""Start, await and stop streaming queries."""

from __future__ import annotations

import itertools
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from queuemill.session import overriding
from queuemill.sources.folders import Folder
from queuemill.sources.formats import FileFormat

# Called with each batch and its id. The same batch is replayed after a failure.
Handler = Callable[[DataFrame, int], None]

DEFAULT_TIME_LIMIT_MS = 2000

# Update-mode queries hold per-key state, which is stored off-heap in RocksDB with changelog
# checkpointing. A query copies its session's configuration when it starts.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()
_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class Schedule:
    """The trigger and termination policy for a streaming query.

    ``time_limit_ms`` sets a processing-time trigger interval. The query runs until stopped or,
    with ``until_idle``, until no new data is available. Without an interval, it uses an
    ``availableNow`` trigger to process the backlog and then terminates.

    With ``drains``, the query starts on the processing-time trigger but never waits for the
    interval. After the first batch, it processes the remaining backlog and terminates.
    """

    time_limit_ms: int | None = DEFAULT_TIME_LIMIT_MS
    until_idle: bool = False
    drains: bool = False

    def __post_init__(self):
        if self.time_limit_ms is not None and self.time_limit_ms < 1:
            raise ValueError(
                f"the time limit must be positive, not {self.time_limit_ms}"
            )

    def start(self, writer: DataStreamWriter, progress: Folder) -> StreamingQuery:
        writer = writer.option("checkpointLocation", progress.path)
        if self.time_limit_ms is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.time_limit_ms} milliseconds"
        ).start()

    def run(
        self, start_query: Callable[[Schedule], AbstractContextManager[StreamingQuery]]
    ) -> None:
        """Run the query managed by ``start_query`` and block until this schedule ends."""
        with start_query(self) as query:
            if self.time_limit_ms is None or not (self.drains or self.until_idle):
                query.awaitTermination()
                return
            if not self.drains:
                query.processAllAvailable()
                return
            while not (query.awaitTermination(_POLL_SECONDS) or query.lastProgress):
                pass
        BACKLOG.run(start_query)


BACKLOG = Schedule(time_limit_ms=None)


class _BatchLimitReached(Exception):
    """Raised to stop a query at a batch boundary."""


@contextmanager
def consuming(
    stream: DataFrame,
    handler: Handler,
    progress: Folder,
    schedule: Schedule = BACKLOG,
    output_mode: str = "append",
) -> Iterator[StreamingQuery]:
    """Run a streaming query for the duration of a ``with`` block.

    ``progress`` is the checkpoint directory, from which a later run resumes. If the handler
    raises and fails the query, awaiting the query re-raises the handler's original exception.
    """
    errors = []

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        try:
            handler(batch, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handle_batch)
    settings = _ROCKSDB_SETTINGS if output_mode == "update" else {}
    with _START_LOCK, overriding(stream.sparkSession, settings):
        query = schedule.start(writer, progress)
    try:
        yield query
    except StreamingQueryException as query_error:
        if errors:
            raise errors[0] from query_error
        raise
    finally:
        query.stop()


def consume(
    stream: DataFrame,
    handler: Handler,
    progress: Folder,
    schedule: Schedule = BACKLOG,
    output_mode: str = "append",
    max_batches: int | None = None,
) -> None:
    """Pass each batch of a stream to ``handler``, blocking until the query terminates or fails.

    With ``max_batches``, the query stops just before handling a batch beyond that limit and
    leaves that batch for the next run.
    """
    batch_counter = itertools.count()

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if next(batch_counter) == max_batches:
            raise _BatchLimitReached(f"stopping before batch {batch_id}, as asked")
        handler(batch, batch_id)

    with suppress(_BatchLimitReached):
        schedule.run(
            partial(consuming, stream, handle_batch, progress, output_mode=output_mode)
        )


def save_stream(
    stream: DataFrame,
    file_format: FileFormat,
    output_dir: Folder,
    progress: Folder,
    schedule: Schedule = BACKLOG,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append a stream to a file sink and read the output back once the query terminates.

    The file sink records each committed batch's files in a metadata log that Spark's readers
    follow, so batch replays and task retries produce no duplicate rows.
    """
    writer = file_format.writer(stream, partition_by).option("path", output_dir.path)

    @contextmanager
    def start_query(schedule: Schedule) -> Iterator[StreamingQuery]:
        query = schedule.start(writer, progress)
        try:
            yield query
        finally:
            query.stop()

    schedule.run(start_query)
    return file_format.read(output_dir, stream.schema)
