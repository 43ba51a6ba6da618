"""Output tables, stored as plain partitioned folders that any Spark job can read."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import LongType, StructField, StructType

from queuemill.sources.folders import Folder
from queuemill.sources.formats import PARQUET, FileFormat, Schema, as_struct, empty_df


class BatchTable:
    """An append-only streaming sink with one ``batch_id=<n>`` partition per micro-batch.

    Spark replays an uncommitted batch with the same id and rows. Existing batches are skipped,
    so writes are idempotent and each batch is stored exactly once.
    """

    def __init__(
        self, folder: Folder, schema: Schema, file_format: FileFormat = PARQUET
    ):
        self.folder = folder
        self._schema = as_struct(schema)
        self.file_format = file_format

    def write(self, batch: DataFrame | Folder, batch_id: int) -> None:
        """Write a batch. This method can be used directly as a ``foreachBatch`` handler.

        A ``Folder`` is moved in without a Spark job, and must match the table's format and schema.
        """
        if batch_id == 0:
            self.folder.claim_for_stream()
        if not isinstance(batch, Folder):
            self.folder.write_once(
                f"batch_id={batch_id}", self.file_format.writer(batch).save
            )
        elif not self.has_batch(batch_id):
            batch.move_to(self.folder / f"batch_id={batch_id}")

    def read(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        schema = StructType([*self._schema, StructField("batch_id", LongType())])
        return self.file_format.read(self.folder, schema)

    def next_batch_id(self) -> int:
        """Return the latest stored batch id plus one, or 0 if there are no batches."""
        return max(_list_versions(self.folder), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        return (self.folder / f"batch_id={batch_id}").exists()

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch without listing the other partitions."""
        return self.file_format.read(self.folder / f"batch_id={batch_id}", self._schema)

    def read_last_batch(self) -> DataFrame:
        """Read the latest batch, for streams that emit their complete result on every trigger."""
        batch_ids = _list_versions(self.folder)
        if not batch_ids:
            return empty_df(self.folder.spark, self._schema)
        return self.read_batch(max(batch_ids))


class DailyTable:
    """A table partitioned as ``<day column>=<date>`` and overwritten one partition at a time.

    The old partition is moved to a backup path and cleaned up only after the new one is in place,
    so a failure at any step loses no data. Replaced partitions are deleted if this instance wrote
    them. Those from earlier runs are never deleted: they are moved to the ``_replaced`` folder,
    which is hidden from readers, for their owner to clean up.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        date_col: str,
        file_format: FileFormat = PARQUET,
    ):
        self.folder = folder
        self.day = date_col
        self._schema = as_struct(schema)
        self._format = file_format
        self._swapping = folder / "_swapping"
        self._written: dict[str, Folder] = {}

    def read(self) -> DataFrame:
        """Read all rows. Filtering on the day column enables partition pruning."""
        return self._format.read(self.folder, self._schema).to(self._schema)

    def create(self, df: DataFrame) -> None:
        """Atomically create the table from ``df`` if it does not exist."""
        table_folder = self.folder.parent.write_once(
            self.folder.name, self._writer(df).save
        )
        self._written.update(
            {child.name: child for child in table_folder.children() if child.made_here}
        )

    def replace_days(
        self, df: DataFrame, emptied: Iterable[datetime.date] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and drop those listed in ``emptied``."""
        self.recover()
        with self.folder.staging() as staging_folder:
            self._writer(df).save(staging_folder.path)
            for new_partition in staging_folder.children():
                self._swap(new_partition.name, new_partition)
        for day in emptied:
            self._swap(f"{self.day}={day.isoformat()}", None)

    def recover(self) -> None:
        """Complete or roll back an interrupted partition swap. Writers call this before reading."""
        for backup in self._swapping.children():
            if (self.folder / backup.name).exists():
                self._dispose_of(backup)
            else:
                backup.move_to(self.folder / backup.name)

    def set_aside(self) -> list[Folder]:
        """List replaced partitions from earlier runs that have not been deleted yet."""
        return (self.folder / "_replaced").children()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        return self._format.writer(df.hint("rebalance", self.day), [self.day])

    def _swap(self, name: str, new_partition: Folder | None) -> None:
        target = self.folder / name
        old_partition = self._written.pop(name, target)
        backup = (
            old_partition.move_to(self._swapping / name)
            if old_partition.exists()
            else None
        )
        try:
            if new_partition:
                self._written[name] = new_partition.move_to(target)
        except OSError:
            self.recover()
            raise
        if backup:
            self._dispose_of(backup)

    def _dispose_of(self, partition: Folder) -> None:
        if partition.made_here:
            partition.remove()
        else:
            partition.move_to(
                self.folder / "_replaced" / f"{partition.name}-{uuid.uuid4().hex}"
            )


def write_version(folder: Folder, write_fn: Callable[[str], None]) -> Folder:
    """Write the next ``version=<n>`` of a table or model using ``write_fn``, keeping older ones."""
    return folder.write_once(
        f"version={max(_list_versions(folder), default=0) + 1}", write_fn
    )


def store_versioned(df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` as the next version of a Parquet table, and read that version back."""
    return PARQUET.read(write_version(folder, df.write.parquet), df.schema)


def _list_versions(folder: Folder) -> list[int]:
    return [int(child.name.partition("=")[2]) for child in folder.children()]
