"""Packing tokenized documents into training sequences by best-fit decreasing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Pieces are hash-partitioned into shards, so every shard has the corpus's length
distribution regardless of source. Spark sorts each shard by descending length, and the lengths
are streamed through a segment tree that tracks only open sequences. Token ids are shuffled once.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    collect_list,
    desc,
    flatten,
    lit,
    pmod,
    struct,
    xxhash64,
)

from queuemill.llm.batches import BatchTransform, map_batches
from queuemill.llm.corpus import tokenizer_file, sanitize_text
from queuemill.llm.tokenizing import fast_tokenizer

_PIECE_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    documents_per_shard: int = 20_000,
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and bin-pack them into sequences of at most ``capacity`` tokens.

    ``end_id`` is appended to every document, so a null or empty text takes one token. Documents
    longer than ``capacity`` are split into full-length pieces; only the first may be shorter.
    Returns per piece: ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers), ``sequence_id``,
    ``offset`` (position in the sequence, contiguous from 0) and, if ``keep_ids``, ``ids``.

    Duplicate rows and rows with a null ``doc_id`` are packed normally. Pieces of equal length
    are ordered by ``doc_id`` and ``piece``, so the result doesn't depend on input partitioning.
    Compared with a single global pass, each shard wastes about one sequence.

    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    vocabulary = Path(tokenizer_path or tokenizer_file("byte_bpe_50k.json")).read_text(
        "utf-8"
    )
    ids_field = ", ids ARRAY<INT>" if keep_ids else ""
    texts = docs.select("doc_id", sanitize_text())
    pieces = map_batches(
        texts,
        partial(_make_document_splitter, vocabulary, capacity, end_id),
        _PIECE_SCHEMA + ids_field,
    )

    num_shards = max(1, math.ceil(texts.count() / documents_per_shard))
    num_partitions = min(
        num_shards, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    piece_keys = ["doc_id", "piece", "ids_crc32"]
    sorted_pieces = (
        pieces.withColumn(
            "shard", pmod(xxhash64(*piece_keys), lit(num_shards)).cast("int")
        )
        .repartitionById(num_partitions, "shard")
        .sortWithinPartitions("shard", desc("length"), *piece_keys)
    )

    def place_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _place(batches, capacity, num_shards)

    # Placement depends on earlier pieces, so Spark must not reorder or duplicate this UDF call.
    placement_udf = arrow_udf(
        place_pieces, "sequence_id BIGINT, offset BIGINT"
    ).asNondeterministic()
    metadata_columns = [name for name in pieces.columns if name != "ids"]
    placed = sorted_pieces.withColumn("place", placement_udf("shard", "length"))
    return placed.select(
        *metadata_columns, "place.*", *pieces.columns[len(metadata_columns) :]
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces from :func:`pack_documents` into one ``ids`` array per ``sequence_id``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(flatten(sorted_pieces["ids"]).alias("ids"))


class OpenBins:
    """Fixed-capacity bins, indexed by a segment tree over their free space.

    Leaf r holds r if some bin has exactly that much free space, and 0 otherwise. An internal node
    holds the maximum of its subtree, so one descent finds the best-fit bin for an item.
    """

    def __init__(self, capacity: int):
        self.count = 0
        self._capacity = capacity
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._bins_by_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fit bin, or a new one, and return the bin id and offset."""
        if self._tree[1] >= length:
            free_space = self._least_room(length)
            bin_id = self._bins_by_room[free_space].pop()
            self._refresh(free_space)
        else:
            bin_id, free_space = self.count, self._capacity
            self.count += 1
        if free_space > length:
            self._bins_by_room.setdefault(free_space - length, []).append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _least_room(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return node - self._first_leaf

    def _refresh(self, free_space: int) -> None:
        tree = self._tree
        node = self._first_leaf + free_space
        value = free_space if self._bins_by_room[free_space] else 0
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2


def _place(
    batches: Iterator[tuple[pa.Array, pa.Array]], capacity: int, num_shards: int
) -> Iterator[pa.Array]:
    current_shard, bins = None, None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(*(column.to_pylist() for column in batch)):
            if shard != current_shard:
                current_shard, bins = shard, OpenBins(capacity)
            bin_id, offset = bins.place(length)
            sequence_ids.append(bin_id * num_shards + shard)
            offsets.append(offset)
        columns = [pa.array(column, pa.int64()) for column in (sequence_ids, offsets)]
        yield pa.StructArray.from_arrays(columns, ["sequence_id", "offset"])


def _make_document_splitter(
    vocabulary: str, capacity: int, end_id: int
) -> BatchTransform:
    tokenize = fast_tokenizer(vocabulary)

    def split_documents(batch: pa.RecordBatch) -> dict:
        ids, doc_offsets = tokenize(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<i4", copy=False)
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = np.repeat(np.arange(len(batch)), piece_counts)
        piece_index = (
            np.arange(len(doc_index))
            - (np.cumsum(piece_counts) - piece_counts)[doc_index]
        )
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        piece_offsets = np.concatenate([[0], np.cumsum(end - start)])
        return {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids_crc32": [
                zlib.crc32(ids[a:b])
                for a, b in itertools.pairwise(piece_offsets.tolist())
            ],
            "ids": pa.ListArray.from_arrays(piece_offsets, ids),
        }

    return split_documents
