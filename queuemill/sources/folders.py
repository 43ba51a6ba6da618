"""Folders on the cluster's shared file system.

Output is written to a hidden staging path and then renamed, so readers never see partial writes.
Like Structured Streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from queuemill.session import current_stream_id


@dataclass(frozen=True)
class Folder:
    """A path on any Hadoop-compatible file system. ``folder / name`` returns a subfolder.

    ``made_here`` marks a folder created and written by this run. Only those can be removed.
    """

    spark: SparkSession = field(repr=False, compare=False)
    path: str
    made_here: bool = field(default=False, compare=False)

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        parent_path, separator, _ = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, parent_path or separator or ".")

    def exists(self) -> bool:
        file_system, path = self._locate()
        return file_system.exists(path)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._locate()
        file_system.mkdirs(path)
        return self

    def children(self) -> list[Folder]:
        """List entries sorted by name, excluding the hidden ones that Spark's readers ignore."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )
        return [self / name for name in names if not name.startswith(("_", "."))]

    def move_to(self, target: Folder) -> Folder:
        """Rename this folder to ``target``, which must not exist, and return the moved folder."""
        file_system, source = self._locate()
        _, destination = target._locate()
        file_system.mkdirs(destination.getParent())
        if file_system.exists(destination) or not file_system.rename(
            source, destination
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
        return replace(self, path=target.path)

    def remove(self) -> None:
        """Recursively delete the folder, which must have been created by this run."""
        if not self.made_here:
            raise PermissionError(f"{self.path} was not made by this run")
        file_system, path = self._locate()
        file_system.delete(path, True)

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging path inside this folder, and clean it up on exit."""
        staging_folder = replace(self / f"_staging-{uuid.uuid4().hex}", made_here=True)
        try:
            yield staging_folder
        finally:
            staging_folder.remove()

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> Folder:
        """Atomically write the subfolder ``name`` using ``write_fn``, unless it already exists."""
        target = self / name
        if target.exists():
            return target
        with self.staging() as staging_folder:
            write_fn(staging_folder.path)
            return staging_folder.move_to(target)

    def claim_for_stream(self) -> None:
        """Register the current streaming query as the folder's owner, or raise if another owns it.

        A query without an existing checkpoint restarts its batch ids at 0. Its batches would be
        mistaken for replays of the stored ones and silently skipped.
        """
        if query_id := current_stream_id(self.spark):
            owners_folder = self / "_written_by"
            if any(owner.name != query_id for owner in owners_folder.children()):
                raise FileExistsError(
                    f"{self.path} was written by a stream with other progress"
                )
            (owners_folder / query_id).create()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may lack one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="queuemill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a subfolder of the shared folder that is deleted when the application exits."""
    folder = (shared_folder(spark) / f"queuemill-{uuid.uuid4().hex}").create()
    file_system, path = folder._locate()
    file_system.deleteOnExit(path)
    return folder


def work_folder(spark: SparkSession, work_dir: str | None) -> Folder:
    """Return the folder for job output and checkpoints: ``work_dir``, or a new scratch folder."""
    return Folder(spark, work_dir) if work_dir else scratch_folder(spark)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join broadcasts the table only if it is under the session's threshold.
    Otherwise both sides are shuffled, in a plan that AQE's skew join optimization can handle.
    """
    return _write_and_read(rows, scratch_folder(rows.sparkSession))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and clean up on exit, so long-running streams don't accumulate files."""
    with shared_folder(rows.sparkSession).staging() as staging_folder:
        yield _write_and_read(rows, staging_folder)


def _write_and_read(rows: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
