"""Common batch handlers and utilities for composing them."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from queuemill.session import current_stream_id
from queuemill.sources.folders import Folder
from queuemill.sources.formats import single_row_df
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import QueueStore
from queuemill.streaming.runner import BACKLOG, Handler, Schedule, consume

PREVIEW_ROWS = 20


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a ``with`` block and unpersist it on exit, unless already cached.

    Lineage is preserved, so partitions on a lost executor are recomputed from the source.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def fan_out(*handlers: Handler) -> Handler:
    """Pass each batch to several handlers in order, caching it so the source is read once."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            for handler in handlers:
                handler(batch, batch_id)

    return handle_batch


def mapped(transform: Callable[[DataFrame], DataFrame], handler: Handler) -> Handler:
    """Apply ``transform`` to each batch before passing it to ``handler``."""
    return lambda batch, batch_id: handler(transform(batch), batch_id)


def print_rows(limit: int = PREVIEW_ROWS) -> Handler:
    """Print the first ``limit`` rows of each batch without truncation."""
    return lambda batch, batch_id: batch.show(limit, truncate=False)


def publish_to(
    queues: QueueStore,
    destination: str | Column,
    label: str = "",
    keep_ids: bool = False,
) -> Handler:
    """Publish each batch idempotently, either to a named queue or by a routing key column.

    Handlers that publish from the same stream to the same queue need distinct labels.
    ``keep_ids`` applies only to a named queue; see :meth:`QueueStore.publish`.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_id = f"{batch_id}-{current_stream_id(batch.sparkSession)}-{label}"
        if isinstance(destination, Column):
            queues.route(batch, destination, publish_id)
        else:
            queues.publish(batch, destination, publish_id, keep_ids)

    return publish


def keep_latest_result(
    aggregation: DataFrame, folder: Folder, schedule: Schedule = BACKLOG
) -> DataFrame:
    """Run a small aggregation in complete mode, save each batch's result and return the latest."""
    results = BatchTable(folder / "results", aggregation.schema)

    def save_result(result: DataFrame, batch_id: int) -> None:
        if results.has_batch(batch_id):
            # Force evaluation of a replayed batch, or Spark won't update the state store.
            result.count()
        results.write(result, batch_id)

    consume(
        aggregation, save_result, folder / "progress", schedule, output_mode="complete"
    )
    return results.read_last_batch()


class BatchCounts:
    """A handler that records each batch's row count in a ``messages`` column."""

    def __init__(self, folder: Folder):
        self._table = BatchTable(folder, "messages BIGINT")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._table.write(batch.agg(count("*").alias("messages")), batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class ArrivalCounter:
    """Incrementally counts the messages in an append-only Parquet table, scanning each file once.

    ``table`` returns the current table snapshot, and ``messages`` filters the rows to count.
    """

    def __init__(
        self,
        table: Callable[[], DataFrame],
        messages: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ):
        self._table = table
        self._messages = messages
        self._files: set[str] = set()
        self._count = 0

    def __call__(self) -> int:
        table = self._table()
        if new_files := set(table.inputFiles()) - self._files:
            new_df = table.sparkSession.read.schema(table.schema).parquet(
                *map(unquote, new_files)
            )
            self._count += self._messages(new_df).count()
            self._files |= new_files
        return self._count


class BatchLog:
    """Wraps a handler and records exactly one metrics row per completed batch, even with retries.

    ``count_arrivals`` returns the total number of messages enqueued, including consumed ones.
    """

    _SCHEMA = "messages BIGINT, duration_ms BIGINT, consumed BIGINT, backlog BIGINT"

    def __init__(
        self, folder: Folder, handler: Handler, count_arrivals: Callable[[], int]
    ):
        self._table = BatchTable(folder, self._SCHEMA)
        self._handler = handler
        self._arrived = count_arrivals
        self._consumed_before = {0: 0}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.monotonic()
        with held(batch):
            self._handler(batch, batch_id)
            message_count = batch.count()
        duration_ms = int((time.monotonic() - start_time) * 1000)

        if batch_id not in self._consumed_before:
            previous_row = self._table.read_batch(batch_id - 1).first()
            self._consumed_before = {
                batch_id: previous_row.consumed if previous_row else 0
            }
        total_consumed = self._consumed_before[batch_id] + message_count
        metrics = {
            "messages": message_count,
            "duration_ms": duration_ms,
            "consumed": total_consumed,
            "backlog": self._arrived() - total_consumed,
        }
        columns = [
            lit(value).cast("long").alias(name) for name, value in metrics.items()
        ]
        self._table.write(single_row_df(batch.sparkSession).select(*columns), batch_id)
        self._consumed_before = {batch_id + 1: total_consumed}

    def read(self) -> DataFrame:
        return self._table.read()
