"""Named message queues backed by directories of Parquet files.

    <root>/host-<virtual host>/queue-<queue>/<publish id>/<id offset>/part-*.parquet

Bodies are stored verbatim, preserving null, empty and multi-line values. Reads are
non-destructive: each consumer tracks its progress independently in its own checkpoint.

Each publish assigns relative ids to its messages, then reserves a matching range of the host's
delivery ids. Its directory is named after the start of that range, which readers add as an offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    when,
)

from queuemill.functions.names import folder_name, folder_name_column
from queuemill.sources.folders import Folder
from queuemill.sources.formats import file_stream, empty_df
from queuemill.sources.markers import Marker

DEFAULT_VIRTUAL_HOST = "/"
DEFAULT_QUEUE = "message_queue"
MAX_QUEUE_NAME_BYTES = 255

MESSAGE_SCHEMA = (
    "delivery_id BIGINT, queue STRING, headers MAP<STRING, STRING>, body STRING"
)

_QUEUE_PREFIX = "queue-"
_UNROUTABLE = "unroutable"
# Size of the id range that monotonically_increasing_id allocates to each task.
_IDS_PER_TASK = 2**33
_FILE_SYSTEM_THREADS = 16


def is_routable(routing_key: Column) -> Column:
    """Return whether the key is a valid queue name (1 to 255 bytes), or null for a null key."""
    return octet_length(routing_key).between(1, MAX_QUEUE_NAME_BYTES)


class QueueStore:
    """Stores the queues of one virtual host.

    Messages are rows with a ``body`` and an optional ``headers`` map. Each is assigned a
    ``delivery_id`` that is unique within the host and stable across readers. Publishing is
    idempotent per ``publish_id``, which makes retries safe. Publish ids must therefore be unique
    across producers, for example the producer name followed by the batch id.
    """

    def __init__(self, root: Folder, virtual_host: str = DEFAULT_VIRTUAL_HOST):
        self._host = root / f"host-{folder_name(virtual_host)}"
        self._numbered_tasks = Marker(self._host / "_numbered_tasks", 1)
        self._published_here: dict[Folder, Folder] = {}

    def declare(self, queue: str) -> Folder:
        """Create the queue if it does not exist and return its directory."""
        return self._folder(queue).create()

    def publish(
        self,
        messages: DataFrame,
        queue: str,
        publish_id: str | None = None,
        keep_ids: bool = False,
    ) -> None:
        """Atomically append messages to one queue, without a shuffle.

        ``keep_ids`` preserves the input's ``delivery_id``; the caller must ensure it is unique.
        """
        publish_dir = self.declare(queue) / _publish_folder_name(publish_id)
        if publish_dir.children():
            return
        id_col = col("delivery_id") if keep_ids else monotonically_increasing_id()
        df = messages.select(
            id_col.alias("delivery_id"), *_message_columns(messages, lit(queue))
        )
        with self._host.staging() as staged:
            df.write.parquet(staged.path)
            self._reveal(
                staged, publish_dir, 0 if keep_ids else self._reserve_ids([staged])
            )

    def route(
        self, messages: DataFrame, routing_key: Column, publish_id: str | None = None
    ) -> None:
        """Append each message to the queue named by its routing key.

        Missing queues are created, and unroutable messages are stored separately. The rebalance
        hint coalesces a small queue's messages into one file and splits a large queue's messages.
        """
        queue = col("queue")
        target = when(
            is_routable(queue), concat(lit(_QUEUE_PREFIX), folder_name_column(queue))
        ).otherwise(_UNROUTABLE)
        df = (
            messages.select(*_message_columns(messages, routing_key))
            .withColumn("target", target)
            .hint("rebalance", "target")
            .withColumn("delivery_id", monotonically_increasing_id())
        )
        dir_name = _publish_folder_name(publish_id)
        with self._host.staging() as staged:
            df.write.partitionBy("target").parquet(staged.path)
            partition_dirs = staged.children()
            offset = self._reserve_ids(partition_dirs)

            def commit_partition(partition_dir: Folder) -> None:
                publish_dir = (
                    self._host / partition_dir.name.removeprefix("target=") / dir_name
                )
                if not publish_dir.children():
                    self._reveal(partition_dir, publish_dir, offset)

            _parallel_map(commit_partition, partition_dirs)

    def stream(
        self, queue: str, files_per_batch: int | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read one queue as a stream. A consumer may start before the first publish.

        ``with_file`` adds each message's source ``file``, in the format :meth:`remove` expects.
        """
        reader = file_stream(self._host.spark, MESSAGE_SCHEMA, files_per_batch)
        df = reader.option("recursiveFileLookup", True).parquet(
            self.declare(queue).path
        )
        return _with_offset(
            df.withColumn("file", _file_path_suffix(3)) if with_file else df
        )

    def read(self, queue: str, publish_id: str | None = None) -> DataFrame:
        """Read a queue, or a single publish to it, without listing other queues' files."""
        folder = self._folder(queue)
        return self._read(
            [folder / _publish_folder_name(publish_id) if publish_id else folder]
        )

    def read_all(self) -> DataFrame:
        """Read the messages from all queues."""
        folders = self._host.children()
        return self._read([folder for folder in folders if folder.name != _UNROUTABLE])

    def read_unroutable(self) -> DataFrame:
        """Read unroutable messages. The ``queue`` column holds the invalid routing key."""
        return self._read([self._host / _UNROUTABLE])

    def remove(self, queue: str, files: Iterable[str]) -> None:
        """Permanently remove consumed files from a queue, skipping any that no longer exist.

        Only files published by this instance are deleted. Files from other runs are moved to the
        :meth:`consumed` directory, which readers ignore and the files' owner may clean up.
        """
        folder = self._folder(queue)
        paths = [folder / name for name in files]
        owned_dirs = filter(
            None, map(self._published_here.get, {file.parent for file in paths})
        )
        owned_files = {
            file: file for owned_dir in owned_dirs for file in owned_dir.children()
        }

        def delete_or_archive(file: Folder) -> None:
            if file in owned_files:
                owned_files[file].remove()
            elif file.exists():
                file.move_to(self.consumed() / folder.name / file.name)

        _parallel_map(delete_or_archive, paths)

    def consumed(self) -> Folder:
        """Return the directory where :meth:`remove` archives files it must not delete."""
        return self._host / "_consumed"

    def _folder(self, queue: str) -> Folder:
        if not 1 <= len(queue.encode()) <= MAX_QUEUE_NAME_BYTES:
            raise ValueError(
                f"a queue name has 1 to {MAX_QUEUE_NAME_BYTES} bytes: {queue!r}"
            )
        return self._host / f"{_QUEUE_PREFIX}{folder_name(queue)}"

    def _reserve_ids(self, staged_dirs: list[Folder]) -> int:
        """Reserve ids for the write tasks, identified by part file name, and return the offset."""
        listings = _parallel_map(Folder.children, staged_dirs)
        task_ids = [
            int(file.name.split("-")[1]) for files in listings for file in files
        ]
        return (
            self._numbered_tasks.reserve(max(task_ids, default=0) + 1) * _IDS_PER_TASK
        )

    def _reveal(self, staged: Folder, publish_dir: Folder, offset: int) -> None:
        committed_dir = staged.move_to(publish_dir / str(offset))
        self._published_here[committed_dir] = committed_dir

    def _read(self, folders: list[Folder]) -> DataFrame:
        spark = self._host.spark
        paths = [folder.path for folder in folders if folder.exists()]
        if not paths:
            return empty_df(spark, MESSAGE_SCHEMA)
        reader = spark.read.schema(MESSAGE_SCHEMA)
        return _with_offset(reader.parquet(*paths, recursiveFileLookup=True))


def _publish_folder_name(publish_id: str | None) -> str:
    return folder_name(publish_id) if publish_id else uuid.uuid4().hex


def _message_columns(messages: DataFrame, queue: Column) -> list[Column]:
    headers = col("headers") if "headers" in messages.columns else lit(None)
    return [
        queue.cast("string").alias("queue"),
        headers.cast("map<string, string>").alias("headers"),
        col("body").cast("string"),
    ]


def _file_path_suffix(num_segments: int) -> Column:
    return substring_index("_metadata.file_path", "/", -num_segments)


def _with_offset(df: DataFrame) -> DataFrame:
    offset = substring_index(_file_path_suffix(2), "/", 1).try_cast("long")
    return df.withColumn("delivery_id", col("delivery_id") + offset)


def _parallel_map(func: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(_FILE_SYSTEM_THREADS) as pool:
        return list(pool.map(func, items))
