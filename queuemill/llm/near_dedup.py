"""Near-duplicate document clustering using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each set under every (coordinate, value) pair of its signature. Two sets match if they
   collide in enough posting lists, so only sets with that many shared lists are candidates. Any
   matching pair also shares a list in both prefixes (each set's few rarest lists). This prefix
   filter excludes boilerplate, whose posting lists are long.
3. Assign each candidate to a hub, the most typical set in its prefix lists. Joining the hub with
   its assigned sets one bounded block at a time connects a group of any size at linear cost.
4. If a prefix list still spans several groups, join each block that has sets outside the leading
   group pairwise with the list's other blocks. This finds all remaining edges. A set is pruned if
   its unique shingles already rule out an edge, as they do for most templated pages.

Collisions are counted, and edges verified on full sets, within tiles of at most two blocks. A
tile returns only the groups it merged, so pairs within a group are never materialized.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from queuemill.llm.batches import BatchTransform, map_batches, get_bytes_and_offsets
from queuemill.llm.corpus import broadcast_if_small, sanitize_text
from queuemill.llm.minhash import (
    SimilarityConfig,
    join_tile,
    permutations,
    shingle_set,
    signature,
)
from queuemill.operators.graphs import connected_components
from queuemill.sources.folders import materialize, materialized

_POSTING_LIST_KEYS = ["coordinate", "value"]
_SET_COLUMNS = ["signature", "prefix", "shingles"]
_BLOCK_BYTES = 4 << 20

# Writes a DataFrame to a temporary table, kept until the operator finishes, and reads it back.
_Materializer = Callable[[DataFrame], DataFrame]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 128,
) -> DataFrame:
    """Cluster similar documents into connected components, keeping each one's smallest ``doc_id``.

    Returns per row: ``doc_id``, ``n_shingles``, ``component_id`` (that smallest id) and ``kept``.
    Words are split on ASCII whitespace and compared with A-Z lowercased. A text shorter than the
    shingle width forms one shingle. Rows with null text, no words or a null ``doc_id`` match
    nothing and are always kept. Duplicate rows get the same result.
    ``block_size`` bounds memory per task and does not affect the result.

    Texts may be any length, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
    sketched = map_batches(
        texts,
        partial(_make_sketcher, similarity),
        "doc_id BIGINT, n_shingles BIGINT, digest BINARY, signature ARRAY<BIGINT>",
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketched = sketched.withColumn("digest", when(is_eligible, col("digest")))

    with ExitStack() as stack:

        def materialize_temp(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        sketches = materialize_temp(sketched)
        sets = materialize_temp(
            sketches.filter(col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                any_value("signature").alias("signature"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        candidates = materialize_temp(
            _find_candidates(sets, similarity, materialize_temp)
        )
        assigned = materialize_temp(
            _with_hubs_and_shingles(candidates, texts, similarity, materialize_temp)
        )
        members = materialize_temp(_join_with_hubs(assigned, similarity, block_size))
        min_ids = _min_id_per_component(
            members,
            _find_cross_group_edges(members, similarity, materialize_temp),
            materialize_temp,
        )

        by_digest = sets.select("digest", "node", "first_id").join(
            min_ids, "node", "left"
        )
        component_id = coalesce("smallest_id", "first_id", "doc_id")
        result = sketches.join(by_digest, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(result)


def _make_sketcher(similarity: SimilarityConfig) -> BatchTransform:
    multipliers = permutations(similarity.coordinates)

    def sketch_batch(batch: pa.RecordBatch) -> dict:
        sets = [
            shingle_set(text, similarity.width) for text in batch["text"].to_pylist()
        ]
        values = np.concatenate([signature(shingles, multipliers) for shingles in sets])
        offsets = np.arange(len(sets) + 1) * similarity.coordinates
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            "signature": pa.ListArray.from_arrays(offsets, values),
        }

    return sketch_batch


def _find_candidates(
    sets: DataFrame, similarity: SimilarityConfig, materialize_temp: _Materializer
) -> DataFrame:
    """Return the sets that could match another, with their ``prefix`` and ``typical`` score."""
    postings = sets.select("node", posexplode("signature").alias(*_POSTING_LIST_KEYS))
    shared_lists = materialize_temp(
        postings.groupBy(_POSTING_LIST_KEYS).count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "coordinate")))["coordinate"]
    slack = size("lists") - similarity.least_collisions
    return (
        postings.join(shared_lists, _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(rarest_first.alias("lists"), F.sum("count").alias("typical"))
        .filter(slack >= 0)
        .select("node", "typical", F.slice("lists", 1, slack + 1).alias("prefix"))
        .join(sets, "node")
    )


def _with_hubs_and_shingles(
    candidates: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    materialize_temp: _Materializer,
) -> DataFrame:
    """Add each candidate's ``hub``, full shingle set and ``shared`` shingle count.

    Only the candidates' texts are read again.
    """
    postings = _prefix_postings(candidates, "node", "typical")
    pivots = materialize_temp(
        postings.groupBy(_POSTING_LIST_KEYS).agg(
            F.max(struct("typical", "node")).alias("pivot")
        )
    )
    hubs = (
        postings.join(pivots, _POSTING_LIST_KEYS)
        .groupBy("node")
        .agg(
            F.max("pivot")["node"].alias("hub"),
            bool_or(col("pivot.node") == col("node")).alias("may_be_hub"),
        )
    )

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = [
            shingle_set(text, similarity.width) for text in batch["text"].to_pylist()
        ]
        digests = zip(map(xxhash.xxh3_128_digest, sets), batch["digest"].to_pylist())
        return {
            "node": batch["node"],
            "shingles": [shingles.tobytes() for shingles in sets],
            "hashes": [shingles.view(np.int64) for shingles in sets],
            "is_it": [actual == expected for actual, expected in digests],
        }

    candidate_keys = broadcast_if_small(
        candidates.selectExpr("first_id AS doc_id", "node", "digest")
    )
    schema = "node BIGINT, shingles BINARY, hashes ARRAY<BIGINT>, is_it BOOLEAN"
    full_sets = map_batches(
        texts.join(candidate_keys, "doc_id"), lambda: shingle_batch, schema
    ).filter("is_it")
    full_sets = materialize_temp(
        full_sets.withColumn("size", size("hashes").cast("long"))
    )
    unique_shingle_counts = (
        full_sets.select("node", explode("hashes").alias("hash"))
        .groupBy("hash")
        .agg(F.min("node").alias("node"), F.max("node").alias("last_node"))
        .filter(col("node") == col("last_node"))
        .groupBy("node")
        .count()
    )
    return (
        candidates.join(hubs, "node")
        .join(
            full_sets.select("node", "shingles", "size").dropDuplicates(["node"]),
            "node",
        )
        .join(unique_shingle_counts, "node", "left")
        .withColumn("shared", col("size") - zeroifnull("count"))
        .drop("digest", "count")
    )


def _prefix_postings(sets: DataFrame, *columns: str) -> DataFrame:
    def build_posting(coordinate: Column) -> Column:
        return struct(
            coordinate.alias("coordinate"), col("signature")[coordinate].alias("value")
        )

    return sets.select(*columns, inline(transform("prefix", build_posting)))


def _join_with_hubs(
    candidates: DataFrame, similarity: SimilarityConfig, block_size: int
) -> DataFrame:
    """Add each set's ``group`` (a node it is connected to) and its ``block`` for the next step.

    Each row includes its hub's set, so Spark can split a hub's candidates over any number of tasks.
    """
    hubs = candidates.filter("may_be_hub").select(
        col("node").alias("hub"), struct(*_SET_COLUMNS)
    )
    paired = candidates.join(hubs.toDF("hub", "hub_set"), "hub").sortWithinPartitions(
        "hub", "node"
    )
    schema = f"{candidates.schema.toNullable().toDDL()}, group BIGINT, block BIGINT"
    return map_batches(
        paired, partial(_make_hub_joiner, similarity, block_size), schema
    )


def _make_hub_joiner(similarity: SimilarityConfig, block_size: int) -> BatchTransform:
    # Sets connected to their hub get separate blocks, which never need comparing with each other.
    open_blocks: dict[bool, tuple[int, int, int, int]] = {}

    def assign_block(node: int, hub: int, group: int, size_bytes: int) -> int:
        block_hub, block, count, used_bytes = open_blocks.get(
            group == hub, (None, 0, 0, 0)
        )
        if block_hub != hub or count == block_size or used_bytes > _BLOCK_BYTES:
            block, count, used_bytes = node, 0, 0
        open_blocks[group == hub] = hub, block, count + 1, used_bytes + size_bytes
        return block

    def join_batch(batch: pa.RecordBatch) -> dict:
        nodes = batch["node"].to_numpy()
        hubs = batch["hub"].to_numpy()
        hub_offsets = [0, *(np.flatnonzero(np.diff(hubs)) + 1).tolist(), len(batch)]
        groups = []
        for hub_start, hub_end in itertools.pairwise(hub_offsets):
            for start in range(hub_start, hub_end, block_size):
                chunk = slice(start, min(start + block_size, hub_end))
                hub_set = pa.Table.from_struct_array(
                    batch["hub_set"][start : start + 1]
                )
                sets = pa.concat_tables(
                    [
                        hub_set,
                        pa.Table.from_batches([batch[chunk].select(_SET_COLUMNS)]),
                    ]
                )
                all_indices = np.arange(len(sets))
                labels = np.append(hubs[start], nodes[chunk])
                merged = join_tile(sets, labels, all_indices, all_indices, similarity)
                groups += np.where(merged == merged[0], hubs[start], merged)[
                    1:
                ].tolist()
        sizes = np.diff(get_bytes_and_offsets(batch["shingles"])[1]).tolist()
        blocks = list(map(assign_block, nodes.tolist(), hubs.tolist(), groups, sizes))
        return dict(zip(batch.column_names, batch.columns), group=groups, block=blocks)

    return join_batch


def _find_cross_group_edges(
    members: DataFrame, similarity: SimilarityConfig, materialize_temp: _Materializer
) -> DataFrame:
    """Return edges between groups. Each involves a set outside a posting list's leading group."""

    def can_meet_threshold(other_size: Column) -> Column:
        """Check if a set could match one of ``other_size`` containing all its shared shingles."""
        shared = col("shared")
        return 100 * shared >= similarity.percent * (col("size") + other_size - shared)

    candidates = members.filter(can_meet_threshold(col("shared")))
    postings = _prefix_postings(
        candidates, "node", "typical", "group", "block", "size", "shared"
    )
    list_stats = postings.groupBy(_POSTING_LIST_KEYS).agg(
        max_by("group", "typical").alias("leading"),
        F.min("size").alias("least_size"),
        (F.min("group") != F.max("group")).alias("is_mixed"),
    )
    non_leading_node = when(col("group") != col("leading"), col("node"))
    # Grouping by the join key itself would reuse its partitioning, which prevents splitting a list.
    list_blocks = materialize_temp(
        postings.join(
            materialize_temp(list_stats.filter("is_mixed")), _POSTING_LIST_KEYS
        )
        .filter(can_meet_threshold(col("least_size")))
        .groupBy(struct(*_POSTING_LIST_KEYS).alias("list"), "block")
        .agg(
            collect_list("node").alias("nodes"),
            collect_list(non_leading_node).alias("strays"),
        )
    )
    non_leading_blocks = list_blocks.filter(size("strays") > 0).selectExpr(
        "list", "block AS other", "strays"
    )
    tile_keys = least("block", "other").alias("probing"), greatest(
        "block", "other"
    ).alias("indexed")
    # A tile includes only the sets from its two blocks that share a posting list.
    tile_nodes = array_distinct(flatten(collect_list(concat("strays", "nodes"))))
    tiles = (
        non_leading_blocks.join(list_blocks.drop("strays"), "list")
        .groupBy(*tile_keys)
        .agg(tile_nodes.alias("nodes"))
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        groups = tile["group"].to_numpy()
        side_indices = [
            np.flatnonzero(blocks == tile[side].to_numpy())
            for side in ("probing", "indexed")
        ]
        merged = join_tile(tile, groups, *side_indices, similarity)
        a, b = np.unique([groups[merged != groups], merged[merged != groups]], axis=1)
        return pa.table({"a": a, "b": b})

    return (
        tiles.select("probing", "indexed", explode("nodes").alias("node"))
        .join(members.select("node", "block", "group", *_SET_COLUMNS), "node")
        .groupBy("probing", "indexed")
        .applyInArrow(find_tile_edges, "a BIGINT, b BIGINT")
    )


def _min_id_per_component(
    members: DataFrame, edges: DataFrame, materialize_temp: _Materializer
) -> DataFrame:
    """Return each ``node`` with ``smallest_id``, the minimum document id in its component."""
    hub_edges = members.filter("may_be_hub").selectExpr("node AS a", "group AS b")
    components = connected_components(edges.unionByName(hub_edges)).toDF(
        "group", "component"
    )
    isolated_group = when(col("component").isNull(), col("group"))
    labelled = members.join(components, "group", "left").select(
        "node",
        "first_id",
        struct("component", isolated_group.alias("group")).alias("label"),
    )
    min_ids = materialize_temp(
        labelled.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    )
    return labelled.join(min_ids, "label").select("node", "smallest_id")
