"""Memory-bounded processing of Arrow text batches within a Spark task."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_CACHE_BYTES = 24 << 20

BatchTransform = Callable[[pa.RecordBatch], Mapping[str, Sequence]]


def map_batches(
    df: DataFrame, transform_factory: Callable[[], BatchTransform], schema: str
) -> DataFrame:
    """Call ``transform_factory`` once per task and apply the transform to batches of a few megabytes.

    The transform returns the columns of ``schema``, keyed by name. Sets the session's Arrow batch
    size limit if unset, since default batches of long texts use hundreds of megabytes off-heap.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_BATCH_BYTES))
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = None
        for batch in _split_large_batches(batches):
            transform = transform or transform_factory()
            yield pa.RecordBatch.from_pydict(dict(transform(batch)), arrow_schema)
        del transform
        _release_unused_memory()

    return df.mapInArrow(process_partition, spark_schema)


def _split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.nbytes > 2 * _BATCH_BYTES and len(batch) > 1:
            yield from _split_large_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def _release_unused_memory() -> None:
    """Return unused memory to the OS so that idle workers don't retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_pairs(table: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Look up ``table[x, y]`` for each pair of adjacent bytes x and y."""
    return table.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])


class SegmentMapper:
    """Maps texts to numeric arrays segment by segment, computing each distinct segment once.

    ``find_boundaries`` returns whether a text can be split between each pair of adjacent bytes.
    ``compute`` takes a list of segments and returns the bytes of a ``dtype`` array for each. Most
    segments are recurring words, so their results are kept in a size-limited cache.
    """

    def __init__(
        self,
        find_boundaries: Callable[[np.ndarray], np.ndarray],
        compute: Callable[[list[str]], Iterable[bytes]],
        dtype: type,
    ):
        self._cuts = find_boundaries
        self._compute = compute
        self._dtype = np.dtype(dtype)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values for all texts and the offsets that delimit each text."""
        data, text_offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(data)
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)

        encoded = segments.dictionary_encode()
        results = self._look_up(encoded.dictionary)
        value_bytes, value_offsets = get_bytes_and_offsets(
            results.take(encoded.indices)
        )
        output_offsets = (
            value_offsets[np.searchsorted(offsets, text_offsets)]
            // self._dtype.itemsize
        )
        return value_bytes.view(self._dtype), output_offsets

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_string())
        self._results = pa.array([], pa.large_binary())

    def _look_up(self, segments: pa.Array) -> pa.Array:
        if self._known.nbytes + self._results.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        segment_indices = pc.index_in(self._known, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[segment_indices[segment_indices >= 0]] = np.flatnonzero(
            segment_indices >= 0
        )

        cache_misses = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(
            len(cache_misses)
        )
        results = list(
            self._compute(cache_misses.to_numpy(zero_copy_only=False).tolist())
        )
        self._known = pa.concat_arrays([self._known, cache_misses])
        self._results = pa.concat_arrays(
            [self._results, pa.array(results, pa.large_binary())]
        )
        return self._results.take(cache_indices)
