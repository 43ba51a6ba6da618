"""Connected components and root finding in a logarithmic number of iterations.

Each task first solves its own chunk of edges locally with NumPy. Joins then resolve the edges
that span tasks, so results are independent of partitioning, and a high-degree node or large tree
can be split like any other hot key. Each iteration is materialized to the shared folder, which
truncates the query plan and limits recomputation after an executor loss to one iteration.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from queuemill.sources.folders import materialize, materialized

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROOTED = "rooted"
BROKEN = "broken"
LOOP = "loop"

# Limits task memory: at Spark's default batch size, a chunk has at most two million rows.
_BATCHES_PER_CHUNK = 200
_EDGES_IN_LAST_PASS = 200_000


def connected_components(
    edges: DataFrame, max_local_edges: int = _EDGES_IN_LAST_PASS
) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component`` for each node with an edge to another node. Component
    labels are opaque; two nodes share one if and only if a path connects them.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each node gets a random priority and merges into its leader, the node with
    the lowest priority value reachable within a task. Edges within merged nodes are dropped. The
    graph shrinks by a constant fraction per iteration until at most ``max_local_edges`` edges
    remain, which are solved in a single task.
    """
    leader_mappings = _contract_graph(edges, max_local_edges)

    # Propagate labels from the most contracted graph back to the original. A leader missing from
    # the next graph had no edges left, so it represents a complete component.
    labels = None
    for level, mapping in reversed(list(enumerate(leader_mappings))):
        label = struct(lit(level).alias("level"), "leader")
        if labels is not None:
            mapping = mapping.join(
                labels.withColumnRenamed("node", "leader"), "leader", "left"
            )
            label = coalesce("component", label)
        labels = mapping.select("node", label.alias("component"))
    return labels


def find_roots(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Follow ``parent`` links to each node's root. ``node`` must be unique within ``scope``.

    Returns the scope columns, ``node`` and ``status``: ``rooted`` if the chain ends at a node with
    no parent, ``broken`` if a parent is missing, or ``loop`` if it reaches a cycle. Rooted nodes
    also get their ``root``, the root's ``label`` as ``root_label``, and their ``depth``.

    Uses pointer jumping. A node whose chain leaves its task stays unresolved and points to the
    first ancestor outside it. Each iteration replaces that pointer with the ancestor's own,
    doubling the distance covered. Once an iteration resolves nothing, all remaining nodes lead
    into cycles.
    """
    is_pending = col("status").isNull()
    state = materialize(_resolve_local_ancestors(nodes, scope))
    resolved_dfs = [state.filter(~is_pending)]
    previous_count = None
    pending_count = state.filter(is_pending).count()
    while pending_count and pending_count != previous_count:
        state = materialize(_pointer_jump(state, scope))
        resolved_dfs.append(state.filter(~is_pending & col("is_new")))
        previous_count = pending_count
        pending_count = state.filter(is_pending).count()

    is_rooted = col("status") == ROOTED
    return reduce(
        DataFrame.unionByName, [*resolved_dfs, state.filter(is_pending)]
    ).select(
        *scope,
        "node",
        coalesce("status", lit(LOOP)).alias("status"),
        when(is_rooted, col("ancestor")).alias("root"),
        when(is_rooted, col("label")).alias("root_label"),
        when(is_rooted, col("depth")).alias("depth"),
    )


def _map_chunks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to bounded-size chunks, co-locating equal ``keys`` on a best-effort basis."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in itertools.batched(batches, _BATCHES_PER_CHUNK):
            yield from func(pa.Table.from_batches(chunk)).to_batches()

    # Unlike repartition, the rebalance hint lets Spark split a skewed partition.
    rebalanced = df.hint("rebalance", *keys).sortWithinPartitions(*keys)
    return rebalanced.mapInArrow(process_partition, schema.toNullable())


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter(col("a") != col("b")).select(*endpoints).distinct()


def _contract_graph(edges: DataFrame, max_local_edges: int) -> list[DataFrame]:
    """Contract the graph and return each iteration's ``node`` to ``leader`` mapping.

    Each intermediate edge table is deleted once the next one is written.
    """
    leader_mappings = []
    with ExitStack() as stack:
        for iteration in itertools.count():
            with stack.pop_all():
                edges = stack.enter_context(materialized(_normalize_edges(edges)))
            is_last = edges.count() <= max_local_edges
            leader_mappings.append(
                materialize(_choose_leaders(edges, iteration, is_last))
            )
            if is_last:
                return leader_mappings
            for end in ("a", "b"):
                leaders = leader_mappings[-1].withColumnRenamed("node", end)
                edges = (
                    edges.join(leaders, end).drop(end).withColumnRenamed("leader", end)
                )


def _choose_leaders(edges: DataFrame, seed: int, single_partition: bool) -> DataFrame:
    def hash_priority(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col).alias(f"lot_{node_col}")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if chunk := list(batches):
            yield from _find_leaders_in_chunk(pa.Table.from_batches(chunk)).to_batches()

    hashed_edges = edges.select("a", "b", hash_priority("a"), hash_priority("b"))
    schema = edges.toDF("node", "leader").schema
    if single_partition:
        return hashed_edges.coalesce(1).mapInArrow(
            process_partition, schema.toNullable()
        )
    candidates = _map_chunks(hashed_edges, ["a"], _find_leaders_in_chunk, schema)
    min_candidate = F.min(struct(hash_priority("leader"), "leader"))
    return candidates.groupBy("node").agg(min_candidate["leader"].alias("leader"))


def _find_leaders_in_chunk(edges: pa.Table) -> pa.Table:
    """Map each node to the node with the lowest priority value reachable within this chunk."""
    endpoints = pa.concat_arrays([*edges["a"].chunks, *edges["b"].chunks])
    by_priority = np.argsort(
        np.concatenate([edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()])
    )
    encoded = endpoints.take(by_priority).dictionary_encode()
    node_indices = np.empty(len(endpoints), np.int64)
    node_indices[by_priority] = encoded.indices
    a, b = np.split(node_indices, 2)

    nodes = encoded.dictionary
    leader = np.arange(len(nodes))
    while not np.array_equal(leader[a], leader[b]):
        np.minimum.at(
            leader, np.maximum(leader[a], leader[b]), np.minimum(leader[a], leader[b])
        )
        while not np.array_equal(leader, leader[leader]):
            leader = leader[leader]
    return pa.table({"node": nodes, "leader": nodes.take(leader)})


def _resolve_local_ancestors(nodes: DataFrame, scope: Sequence[str]) -> DataFrame:
    links = nodes.select(*scope, "node", "parent", "label")
    schema = links.selectExpr(
        "*", "node AS top", "0L AS depth", "false AS in_loop"
    ).schema
    local_roots = _map_chunks(
        links, scope, partial(_find_roots_in_chunk, scope=scope), schema
    )
    at_root = col("parent").isNull()
    return local_roots.select(
        *scope,
        "node",
        coalesce("parent", "top").alias("ancestor"),
        (col("depth") + when(at_root, 0).otherwise(1)).alias("depth"),
        when(at_root, ROOTED).when(col("in_loop"), LOOP).alias("status"),
        "label",
        lit(True).alias("is_new"),
    )


def _find_roots_in_chunk(links: pa.Table, scope: Sequence[str]) -> pa.Table:
    """Find each node's chunk-local root, ``top``, along with that root's parent and label."""
    ptr = np.arange(len(links))
    key = [*scope, "parent"]
    children = links.select(key).append_column("child_row", pa.array(ptr))
    parents = (
        links.select([*scope, "node"])
        .rename_columns(key)
        .append_column("row", pa.array(ptr))
    )
    matched = children.join(parents, key, join_type="inner", use_threads=False)
    child_indices = matched["child_row"].to_numpy()
    ptr[child_indices] = matched["row"].to_numpy()
    has_local_parent = np.zeros(len(links), np.int64)
    has_local_parent[child_indices] = 1

    depth = has_local_parent
    for _ in range(len(links).bit_length()):
        depth, ptr = depth + depth[ptr], ptr[ptr]
    roots = links.take(ptr)
    id_cols = {name: links[name] for name in (*scope, "node")}
    root_cols = {
        "parent": roots["parent"],
        "label": roots["label"],
        "top": roots["node"],
    }
    return pa.table(
        {**id_cols, **root_cols, "depth": depth, "in_loop": has_local_parent[ptr] == 1}
    )


def _pointer_jump(state: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Advance unresolved nodes by one pointer jump and drop unreferenced resolved nodes."""
    is_pending = col("status").isNull()
    pointer = struct("ancestor", "depth", "status", "label")
    ancestors = state.select(*scope, col("node").alias("via"), pointer.alias("ahead"))
    status = when(col("ahead").isNull(), BROKEN).otherwise(col("ahead.status"))
    advanced = (
        state.filter(is_pending)
        .withColumnRenamed("ancestor", "via")
        .join(ancestors, [*scope, "via"], "left")
        .select(
            *scope,
            "node",
            "ahead.ancestor",
            (col("depth") + col("ahead.depth")).alias("depth"),
            status.alias("status"),
            "ahead.label",
            lit(True).alias("is_new"),
        )
    )
    referenced = (
        state.filter(is_pending)
        .select(*scope, col("ancestor").alias("node"))
        .distinct()
    )
    retained = state.filter(~is_pending).join(referenced, [*scope, "node"], "left_semi")
    return advanced.unionByName(retained.withColumn("is_new", lit(False)))
