"""Consume a stream with a limit on the number of messages per batch.

Spark's file source can limit bytes per trigger, but not rows. Each micro-batch is therefore
spooled to one file per slice and processed a few files at a time. The spool is deleted before the
next micro-batch. Each file is read as one partition, so no shuffle or sort is needed.

The overhead of a Spark job far exceeds the cost of a thousand messages. Write-only batches are
therefore spooled in their output format, one directory each, and committed by rename with no job.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame

from queuemill.session import overriding
from queuemill.sources.folders import Folder
from queuemill.sources.formats import PARQUET, FileFormat, Schema
from queuemill.sources.markers import Marker
from queuemill.sources.outputs import BatchTable
from queuemill.sources.queues import QueueStore
from queuemill.streaming.runner import BACKLOG, Handler, Schedule, consume

DEFAULT_MAX_MESSAGES = 1000

_SLICES_PER_CORE = 16
_FILE_SYSTEM_THREADS = 8
# Spool layout: "<slices per batch>/<file>", or "final-<batches>/<batch>/<file>" in output format.
_FINAL_PREFIX = "final-"
# The size limit prevents file splits, and an equal open cost stops files sharing a partition.
_ONE_FILE_PER_PARTITION = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


@dataclass(frozen=True)
class BatchCap:
    """Limits on messages per slice and slices per batch (by default 16 per core).

    ``batch_messages`` limits the total batch size regardless of the slice count. Each slice runs
    as one task, so increase ``max_messages`` as volume grows.
    """

    max_messages: int = DEFAULT_MAX_MESSAGES
    slices_per_batch: int | None = None
    batch_messages: int | None = None

    def __post_init__(self):
        limits = self.max_messages, self.slices_per_batch, self.batch_messages
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError(f"limits must be positive: {self}")

    def shape(self, cores: int) -> tuple[int, int]:
        """Return the messages per slice and slices per batch that satisfy all limits."""
        size = self.max_messages
        num_slices = self.slices_per_batch or _SLICES_PER_CORE * cores
        if self.batch_messages is None:
            return size, num_slices
        size = min(size, self.batch_messages)
        return size, min(num_slices, self.batch_messages // size)


DEFAULT_CAP = BatchCap()


@dataclass(frozen=True)
class StoreBatches:
    """A handler that writes ``columns`` to a table, offsetting batch ids by ``first_batch_id``.

    Columns must be row-level expressions. :class:`CappedConsumer` evaluates them while spooling,
    then passes each batch as a directory of files in the table's format.
    """

    table: BatchTable
    columns: Sequence[Column | str]
    first_batch_id: int = 0

    def __call__(self, batch: DataFrame | Folder, batch_id: int) -> None:
        output = batch if isinstance(batch, Folder) else batch.select(*self.columns)
        self.table.write(output, self.first_batch_id + batch_id)


class CappedConsumer:
    """Splits a stream's micro-batches into size-limited batches with one partition per slice.

    ``acknowledge`` is called with each micro-batch once all its batches are committed, and may be
    called again after a failure. An interrupted micro-batch keeps its batch boundaries even if
    the cap changes, and its spool is left for the directory's owner to clean up.
    """

    def __init__(
        self,
        messages: DataFrame,
        folder: Folder,
        cap: BatchCap = DEFAULT_CAP,
        acknowledge: Callable[[DataFrame], None] = lambda micro_batch: None,
    ):
        self._messages = messages
        self._folder = folder
        self._acknowledge = acknowledge
        self._slice_size, self._slices = cap.shape(
            folder.spark.sparkContext.defaultParallelism
        )
        # Current micro-batch id, number of its batches completed, and next batch id.
        self._position = Marker(folder / "position", 0, 0, 0)

    def run(self, handler: Handler, schedule: Schedule = BACKLOG) -> None:
        """Consume the stream until the schedule ends.

        The trigger interval controls how long messages accumulate. Messages over the cap are
        deferred to a later batch, which starts as soon as the previous one completes.
        """

        def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
            if micro_batch_id == 0:
                (self._folder / "spool").claim_for_stream()
            if self._position.read()[0] == micro_batch_id:
                self._deliver(micro_batch, handler)
            self._acknowledge(micro_batch)

        consume(
            self._messages, process_micro_batch, self._folder / "progress", schedule
        )

    def _deliver(self, micro_batch: DataFrame, handler: Handler) -> None:
        micro_batch_id, num_completed, batch_id = position = self._position.read()
        spool = (self._folder / "spool").write_once(
            f"intake-{micro_batch_id}", partial(self._spool, micro_batch, handler)
        )
        [slices_dir] = spool.children()
        if slices_dir.name.startswith(_FINAL_PREFIX) and not isinstance(
            handler, StoreBatches
        ):
            raise ValueError(
                f"{spool.path} holds batches that only StoreBatches can finish"
            )

        with overriding(micro_batch.sparkSession, _ONE_FILE_PER_PARTITION):
            for batch in _pending_batches(slices_dir, micro_batch, num_completed):
                handler(batch, batch_id)
                num_completed, batch_id = num_completed + 1, batch_id + 1
                position = self._position.change(
                    position, (micro_batch_id, num_completed, batch_id)
                )
        self._position.change(position, (micro_batch_id + 1, 0, batch_id))
        if spool.made_here:
            spool.remove()

    def _spool(self, micro_batch: DataFrame, handler: Handler, path: str) -> None:
        spool = Folder(self._folder.spark, path)
        slices_dir = spool / str(self._slices)
        if not isinstance(handler, StoreBatches):
            PARQUET.writer(micro_batch).save(
                slices_dir.path, maxRecordsPerFile=self._slice_size
            )
            return

        output_df = micro_batch.select(*handler.columns)
        file_format = handler.table.file_format
        file_format.writer(output_df).save(
            slices_dir.path, maxRecordsPerFile=self._slice_size
        )
        files = _non_empty_files(slices_dir, file_format, output_df.schema)
        batches = list(itertools.batched(files, self._slices))

        def move_batch_files(index: int) -> None:
            for file in batches[index]:
                file.move_to(slices_dir / str(index) / file.name)

        with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
            list(pool.map(move_batch_files, range(len(batches))))
        # Record the batch count for restarts, since committed batches are moved out of the spool.
        slices_dir.move_to(spool / f"{_FINAL_PREFIX}{len(batches)}")


def _non_empty_files(
    slices_dir: Folder, file_format: FileFormat, schema: Schema
) -> list[Folder]:
    files = slices_dir.children()
    # Only the first task writes a file for an empty partition.
    return (
        files[1:] if files and file_format.read(files[0], schema).isEmpty() else files
    )


def _pending_batches(
    slices_dir: Folder, df: DataFrame, start: int
) -> Iterator[DataFrame | Folder]:
    if slices_dir.name.startswith(_FINAL_PREFIX):
        num_batches = int(slices_dir.name.removeprefix(_FINAL_PREFIX))
        return (slices_dir / str(index) for index in range(start, num_batches))
    reader = df.sparkSession.read.schema(df.schema)
    paths = [file.path for file in _non_empty_files(slices_dir, PARQUET, df.schema)]
    batches = list(itertools.batched(paths, int(slices_dir.name)))
    return (reader.parquet(*batch) for batch in batches[start:])


def removing_consumer(
    queues: QueueStore, queue: str, folder: Folder, cap: BatchCap = DEFAULT_CAP
) -> CappedConsumer:
    """Create a consumer that removes processed messages. It must be the queue's only consumer."""

    def remove_files(df: DataFrame) -> None:
        # Collects only one row per source file in the micro-batch.
        queues.remove(
            queue, [row.file for row in df.select("file").distinct().collect()]
        )

    return CappedConsumer(
        queues.stream(queue, with_file=True), folder, cap, remove_files
    )
