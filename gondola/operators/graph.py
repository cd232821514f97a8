"""Connected components and shortest paths over ``(source, target)`` edge tables with integer node ids."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    shiftright,
    struct,
    xxhash64,
)

from gondola.operators.execution import materialize, union_all
from gondola.operators.joins import lookup_join

# Each task traverses the edges of at most 2**BLOCK_BITS nodes at a time.
BLOCK_BITS = 14
# Each task runs union-find on chunks of about this many edges.
EDGES_PER_LOT = 500_000


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = least("source", "target").alias("source"), greatest(
        "source", "target"
    ).alias("target")
    return edges.where(col("source") != col("target")).select(*endpoints).distinct()


def _choose_representatives(edges: DataFrame, count: int, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node that it is connected to within any single chunk of edges."""
    chunk_size = EDGES_PER_LOT

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        source_hash, target_hash, source, target = (
            column.to_numpy() for column in pa.Table.from_batches(chunk)
        )
        # Hashing a single bigint is injective, so each hash uniquely identifies its node.
        hashes, first_index, endpoints = np.unique(
            np.append(source_hash, target_hash), return_index=True, return_inverse=True
        )
        nodes = np.append(source, target)[first_index]
        parent = np.arange(len(hashes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        return pa.record_batch(
            {"node": nodes, "turn": hashes[parent], "pick": nodes[parent]}
        )

    def find_roots_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield find_roots(chunk)
                chunk = []
        if chunk:
            yield find_roots(chunk)

    endpoint_cols = [col(name).cast("bigint") for name in ("source", "target")]
    hash_cols = [
        xxhash64(lit(seed), endpoint).alias(f"turn_{side}")
        for side, endpoint in enumerate(endpoint_cols)
    ]
    sorted_edges = (
        edges.coalesce(count // chunk_size + 1)
        .sortWithinPartitions("source")
        .select(*hash_cols, *endpoint_cols)
    )
    candidates = sorted_edges.mapInArrow(
        find_roots_in_chunks, "node bigint, turn bigint, pick bigint"
    )
    return candidates.groupBy("node").agg(min_by("pick", "turn").alias("component"))


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    mapping = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, coalesce("new_name", column)).drop("new_name")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the id of one representative member of its connected component.

    Each iteration contracts every node into its representative, shrinking the graph by at least a constant factor on
    average. Even a long chain therefore needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). High-degree nodes are partially aggregated, never collected in one task.
    """
    contractions = []
    edges = materialize(_to_undirected(edges))
    while count := edges.count():
        contractions.append(
            materialize(_choose_representatives(edges, count, seed=len(contractions)))
        )
        edges = materialize(
            _to_undirected(
                _relabel_nodes(
                    _relabel_nodes(edges, "source", contractions[-1]),
                    "target",
                    contractions[-1],
                )
            )
        )

    # Later contractions are smaller, so composing them in reverse order keeps the joins small.
    levels = [nodes.withColumn("component", col("node")), *contractions]
    components = levels.pop()
    while levels:
        components = _relabel_nodes(levels.pop(), "component", components)
    return components


def _block_id(node: str) -> Column:
    return shiftright(node, BLOCK_BITS).alias("block")


def _propagate_within_blocks(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute ``hops`` to every node reachable from a frontier node using only edges that start in its block."""

    def run_dijkstra(entries: pa.Table, block_edges: pa.Table) -> pa.Table:
        adjacency = defaultdict(list)
        for source, target in zip(
            block_edges["source"].to_pylist(), block_edges["target"].to_pylist()
        ):
            adjacency[source].append(target)
        queue = sorted(zip(entries["hops"].to_pylist(), entries["node"].to_pylist()))
        distances = {}
        while queue:
            hops, node = heapq.heappop(queue)
            if node not in distances:
                distances[node] = hops
                for target in adjacency[node]:
                    heapq.heappush(queue, (hops + 1, target))
        via_block = pa.repeat(entries["block"][0], len(distances))
        return pa.table(
            {
                "node": list(distances),
                "hops": pa.array(distances.values(), pa.int32()),
                "via": via_block,
            }
        )

    entries = frontier.select("node", "hops", _block_id("node"))
    active_edges = lookup_join(
        edges, entries.select("block").distinct(), ["block"], "left_semi"
    )
    blocks = entries.groupBy("block").cogroup(active_edges.groupBy("block"))
    return blocks.applyInArrow(run_dijkstra, "node bigint, hops int, via bigint")


def shortest_hop_counts(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` along directed edges from any start ``node`` to each reachable node.

    Nodes are partitioned by id range into blocks of bounded size. Each iteration follows paths until they leave
    their block, so the iteration count depends on how often shortest paths cross blocks, not on their length.
    """
    edges = materialize(edges.select("source", "target", _block_id("source")))
    distances = materialize(
        start_nodes.select("node", lit(0).alias("hops"), lit(True).alias("is_entry"))
    )
    while not (frontier := distances.where("is_entry")).isEmpty():
        reached = _propagate_within_blocks(frontier, edges).withColumn(
            "is_entry", col("via") != _block_id("node")
        )
        best = F.min(struct("hops", "is_entry")).alias("best")
        candidates = union_all([distances.withColumn("is_entry", lit(False)), reached])
        distances = materialize(
            candidates.groupBy("node").agg(best).select("node", "best.*")
        )
    return distances.drop("is_entry")
