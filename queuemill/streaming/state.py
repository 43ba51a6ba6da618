"""State that streaming jobs keep in Parquet tables, for results that no late event may miss.

A watermark bounds Spark's own state by dropping late rows. These tables drop nothing, and stand
in for the ``MERGE INTO`` that plain Parquet lacks. Each batch adds a segment, the folder
``batches-<first>-<last>``, with only the rows that it inserts or changes, and a repeated batch
finds its segment and writes nothing. Every eight segments of similar span are combined into one,
so their number grows with the logarithm of the number of batches.

Files are sorted by key, so Parquet can skip by the first key column: a batch reads only the dates
or hash buckets that it touches or, if that column is text, only the ranges of its own keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from queuemill.operators.joins import join_null_safe
from queuemill.sources.folders import Folder
from queuemill.sources.formats import Schema, as_struct, empty_df
from queuemill.streaming.handlers import held
from queuemill.streaming.pruning import (
    bucket_filter,
    date_range_filter,
    key_range_filter,
)

_FAN_IN_BITS = 3
_FAN_IN = 2**_FAN_IN_BITS
_METADATA_FIELDS = (
    StructField("_batch_id", LongType()),
    StructField("_deleted", BooleanType()),
)


class _Segment(NamedTuple):
    first: int
    last: int

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}"

    @property
    def tier(self) -> int:
        return ((self.last - self.first + 1).bit_length() - 1) // _FAN_IN_BITS


class _SegmentedTable:
    """Segment-based storage layout shared by ``Ledger`` and ``KeyedTable``.

    A folder supports one writer at a time; a second writer fails. Concurrent ``read`` is safe.
    """

    def __init__(self, folder: Folder, schema: Schema, keys: Sequence[str]):
        self.folder = folder
        self.keys = list(keys)
        self._schema = as_struct(schema)
        self._stored_schema = StructType([*self._schema, *_METADATA_FIELDS])
        self._live: list[_Segment] | None = None
        self._made_here: dict[_Segment, Folder] = {}

    def next_batch_id(self) -> int:
        """Return the ID after the latest stored batch, or 0 if there is none."""
        return max((segment.last + 1 for segment in self._segments()), default=0)

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows inserted or updated by the given batch."""
        segments = [s for s in self._segments() if s.first <= batch_id <= s.last]
        return _drop_tombstones(
            self._scan(segments).filter(col("_batch_id") == batch_id)
        )

    def superseded(self) -> list[Folder]:
        """Return the segment folders replaced by compaction, which their owner may delete."""
        live_names = {segment.name for segment in self._list_segments()}
        return [
            child for child in self.folder.children() if child.name not in live_names
        ]

    def _is_repeat(self, batch_id: int) -> bool:
        if batch_id == 0:
            self.folder.claim_for_stream()
        return batch_id < self.next_batch_id()

    def _current(self, stored_df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key."""
        return stored_df

    def _list_segments(self) -> list[_Segment]:
        names = [child.name for child in self.folder.children()]
        return _live_segments(
            _Segment(*map(int, name.split("-")[1:])) for name in names
        )

    def _segments(self, before: int | None = None) -> list[_Segment]:
        """Return the writer's view of the live segments, listed once and then tracked in memory."""
        if self._live is None:
            self._live = self._list_segments()
        return [
            segment for segment in self._live if before is None or segment.last < before
        ]

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        if not segments:
            return empty_df(self.folder.spark, self._stored_schema)
        paths = [(self.folder / segment.name).path for segment in segments]
        return self.folder.spark.read.schema(self._stored_schema).parquet(*paths)

    def _scan_near(
        self, df: DataFrame, before: int | None, margin_days: int = 0
    ) -> DataFrame:
        """Scan earlier batches, pruning by the values of the first key column in ``df``."""
        segments = self._segments(before)
        stored_df = self._scan(segments)
        key = self.keys[0]
        if not segments or key not in df.columns:
            return stored_df
        if self._schema[key].dataType == DateType():
            return stored_df.filter(
                date_range_filter(df, key, key, margin_days=margin_days)
            )
        if key == "bucket" and self._schema[key].dataType == ShortType():
            return stored_df.filter(bucket_filter(df, key))
        if self._schema[key].dataType == StringType():
            return stored_df.filter(key_range_filter(df, key))
        return stored_df

    def _append(self, df: DataFrame, batch_id: int) -> None:
        """Write the batch's segment. ``df`` must have the table's columns and ``_deleted``."""
        self._combine_segments()
        segment_df = df.withColumn("_batch_id", lit(batch_id)).to(self._stored_schema)
        self._write(segment_df, _Segment(batch_id, batch_id))

    def _write(self, segment_df: DataFrame, segment: _Segment) -> None:
        with self.folder.staging() as staging_dir:
            segment_df.sortWithinPartitions(*self.keys).write.parquet(staging_dir.path)
            self._made_here[segment] = staging_dir.move_to(self.folder / segment.name)
        self._live = _live_segments([*self._segments(), segment])

    def _combine_segments(self) -> None:
        while len(candidates := self._segments()[-_FAN_IN:]) == _FAN_IN:
            if candidates[0].tier > candidates[-1].tier:
                return
            compacted_df = self._current(self._scan(candidates))
            if len(self._segments()) == _FAN_IN:
                compacted_df = compacted_df.filter(~col("_deleted"))
            self._write(
                compacted_df.repartitionByRange(*self.keys),
                _Segment(candidates[0].first, candidates[-1].last),
            )
            self._remove_superseded(up_to=candidates[0].first)

    def _remove_superseded(self, up_to: int) -> None:
        """Delete this run's superseded segments, keeping those just compacted for active readers."""
        live_segments = self._segments()
        for segment in [
            s for s in self._made_here if s.last < up_to and s not in live_segments
        ]:
            self._made_here.pop(segment).remove()


class Ledger(_SegmentedTable):
    """An append-only table of a stream's distinct rows. Rows sharing a key must be identical."""

    def admit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate ``df``, then store and return the rows not seen in earlier batches.

        Partial aggregation removes duplicates map-side, so they are never shuffled in bulk.
        """
        if not self._is_repeat(batch_id):
            distinct_df = df.select(*self._schema.names).distinct()
            if self._segments():
                with held(distinct_df):
                    self._insert(self._unknown(distinct_df), batch_id)
            else:
                self._insert(distinct_df, batch_id)
        return self.written_by(batch_id)

    def read(self) -> DataFrame:
        return _drop_tombstones(self._scan(self._list_segments()))

    def read_near(
        self, df: DataFrame, before: int | None = None, margin_days: int = 0
    ) -> DataFrame:
        """Read the rows stored prior to batch ``before``, pruned by the keys in ``df``.

        The result covers at least the dates within ``margin_days`` of those in ``df``.
        """
        return _drop_tombstones(self._scan_near(df, before, margin_days))

    def _unknown(self, df: DataFrame) -> DataFrame:
        # An anti-join alone would shuffle the ledger on every batch. Semi-joining first lets Spark
        # broadcast the batch's keys (if under the broadcast threshold) and only scan the ledger.
        stored_keys = self._scan_near(df, before=None).select(*self.keys)
        matched_keys = join_null_safe(
            stored_keys, df.select(*self.keys), self.keys, "left_semi"
        )
        return join_null_safe(df, matched_keys, self.keys, "left_anti")

    def _insert(self, df: DataFrame, batch_id: int) -> None:
        self._append(df.withColumn("_deleted", lit(False)), batch_id)


class KeyedTable(_SegmentedTable):
    """A table with one row per key that supports batch inserts, updates and deletes."""

    def read(self) -> DataFrame:
        segments = self._list_segments()
        stored_df = self._scan(segments)
        return _drop_tombstones(
            self._current(stored_df) if len(segments) > 1 else stored_df
        )

    def lookup(
        self, keys_df: DataFrame, before: int, where: Column | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys_df``, as they were prior to batch ``before``.

        ``keys_df`` has some or all of the key columns. ``where`` filters the scan on the others.
        """
        stored_df = self._scan_near(keys_df, before)
        if where is not None:
            stored_df = stored_df.filter(where)
        matched_df = join_null_safe(
            stored_df, keys_df.distinct(), keys_df.columns, "left_semi"
        )
        return _drop_tombstones(
            self._current(matched_df) if len(self._segments(before)) > 1 else matched_df
        )

    def upsert(
        self, df: DataFrame, batch_id: int, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) and delete keys in ``replacing`` that are not in it."""
        if self._is_repeat(batch_id):
            return
        changes_df = df.select(*self._schema.names, lit(False).alias("_deleted"))
        if replacing is None or not self._segments():
            self._append(changes_df, batch_id)
            return
        with held(changes_df):
            old_keys = replacing.select(*self.keys)
            new_keys = changes_df.select(*self.keys)
            deleted_keys = join_null_safe(old_keys, new_keys, self.keys, "left_anti")
            tombstones_df = deleted_keys.withColumn("_deleted", lit(True))
            self._append(
                changes_df.unionByName(tombstones_df, allowMissingColumns=True),
                batch_id,
            )

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        agg_funcs: Mapping[str, Callable[[str], Column]],
    ) -> None:
        """Aggregate ``df`` into the table, updating existing keys and inserting new ones.

        ``agg_funcs`` maps each non-key column to an aggregate function that can be reapplied to
        its own partial results, such as ``F.sum``, ``F.min`` or ``F.max``.
        """
        if self._is_repeat(batch_id):
            return
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        changes_df = df.groupBy(*self.keys).agg(*agg_exprs)
        if not self._segments():
            self.upsert(changes_df, batch_id)
            return
        with held(changes_df):
            union_df = self.lookup(changes_df.select(*self.keys), batch_id).unionByName(
                changes_df
            )
            self.upsert(union_df.groupBy(*self.keys).agg(*agg_exprs), batch_id)

    def _current(self, stored_df: DataFrame) -> DataFrame:
        # Each key has at most one row per segment, so window partitions stay small.
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_batch_id"))
        )
        return stored_df.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def _live_segments(segments: Iterable[_Segment]) -> list[_Segment]:
    """Return the segments not covered by a wider segment, oldest first."""
    live: list[_Segment] = []
    for segment in sorted(segments, key=lambda s: (s.first, -s.last)):
        if not live or segment.last > live[-1].last:
            live.append(segment)
    return live


def _drop_tombstones(stored_df: DataFrame) -> DataFrame:
    return stored_df.filter("NOT _deleted").drop("_batch_id", "_deleted")
