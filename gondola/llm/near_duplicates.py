"""Group near-duplicate documents: MinHash LSH finds candidates, odd sketches filter them, and exact Jaccard verifies.

Three optimizations keep large groups cheap. Identical shingle sets are deduplicated into one node before the search.
Each bucket's members are first compared only with its hub, the member with the largest total bucket size, which
resolves a large cluster of near duplicates in linear time. Members that are still unconnected are then compared by
sketch in tiles of bounded size, and each task emits only edges that merge separate components. No bucket is capped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    inline,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from gondola.llm.arrays import RaggedArray, distinct
from gondola.llm.corpus import (
    DOC_KEY,
    select_key_and_text,
    semi_join_documents,
    anti_join_documents,
)
from gondola.llm.odd_sketches import (
    SKETCH_SCHEMA,
    Sketcher,
    estimate_similarity,
    build_shingle_sets,
)
from gondola.llm.tasks import Columns, with_derived_columns, map_groups, to_utf8_bytes
from gondola.operators.execution import materialize
from gondola.operators.graph import connected_components
from gondola.operators.joins import lookup_join

# A tile compares two blocks of about BLOCK_LOAD shingles each. Every node adds a fixed overhead of NODE_LOAD shingles.
BLOCK_LOAD = 1 << 20
NODE_LOAD = 1 << 12

_TILE_KEY = ["group", "left", "right"]


def _find_candidate_pairs(tile: pa.Table, sketcher: Sketcher) -> Columns:
    """Return each node in the tile that belongs to a candidate pair, along with its right-side partners.

    Nodes with the same label are already connected and are skipped. If the tile has a ``bands`` column, its group is
    an LSH bucket, and a pair is emitted only by the bucket of its first matching band.
    """
    group, left, right = (tile[name][0].as_py() for name in _TILE_KEY)
    nodes, blocks, labels, sizes = (
        tile[name].to_numpy() for name in ("node", "block", "label", "n_shingles")
    )
    pair_mask = nodes[:, None] < nodes if left == right else blocks[:, None] < blocks
    size_mask = sketcher.reaches_threshold(sizes[:, None], sizes)
    left_idx, right_idx = np.nonzero(
        pair_mask & (labels[:, None] != labels) & size_mask & size_mask.T
    )
    sketches = np.frombuffer(b"".join(tile["parity"].to_pylist()), np.uint64).reshape(
        len(nodes), -1
    )
    is_candidate = (
        estimate_similarity(sketches[left_idx], sketches[right_idx])
        >= sketcher.lowest_estimate
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    if "bands" in tile.column_names:
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
        )
        is_candidate = (
            bands[left_idx, np.argmax(bands[left_idx] == bands[right_idx], axis=1)]
            == group
        )
        left_idx = left_idx[is_candidate]
        right_idx = right_idx[is_candidate]
    paired_idx = distinct(np.concatenate([left_idx, right_idx]))
    partners = RaggedArray(
        nodes[right_idx],
        np.append(np.searchsorted(left_idx, paired_idx), len(left_idx)),
    ).to_arrow()
    return (
        *(np.full(len(paired_idx), value) for value in (group, left, right)),
        nodes[paired_idx],
        labels[paired_idx],
        partners,
    )


def _verify_candidate_pairs(tile: pa.Table, sketcher: Sketcher) -> Columns:
    """Return edges for the candidate pairs that pass the exact Jaccard check and are not already connected."""
    nodes = tile["node"].to_pylist()
    shingle_sets = dict(
        zip(nodes, build_shingle_sets(tile["text"].to_pylist(), sketcher.shingle_words))
    )
    labels = dict(zip(nodes, tile["label"].to_pylist()))
    parents = {}

    def find_root(node: int) -> int:
        while labels[node] in parents:
            labels[node] = parents[labels[node]]
        return labels[node]

    sources, targets = [], []
    for node, partners in zip(nodes, tile["partners"].to_pylist()):
        for partner in partners:
            if find_root(node) != find_root(partner) and sketcher.are_similar(
                shingle_sets[node], shingle_sets[partner]
            ):
                parents[find_root(partner)] = find_root(node)
                sources.append(node)
                targets.append(partner)
    return sources, targets


def _num_blocks(load: Column) -> Column:
    return ceil(load / BLOCK_LOAD)


@dataclass(frozen=True)
class _CandidateSearch:
    """Similarity search over the nodes that share an LSH bucket with another node, using their texts to verify."""

    sketcher: Sketcher
    nodes: DataFrame
    texts: DataFrame

    def _links(self, assignments: DataFrame, *extra_cols: str) -> DataFrame:
        """Find verified edges within each tile, given one row per tile and ``node`` with its ``block`` and ``label``."""
        sketched = lookup_join(
            assignments,
            self.nodes.select("node", "n_shingles", "parity", *extra_cols),
            ["node"],
        )
        schema = "group bigint, left bigint, right bigint, node bigint, label bigint, partners array<bigint>"
        candidates = map_groups(
            sketched,
            _TILE_KEY,
            partial(_find_candidate_pairs, sketcher=self.sketcher),
            schema,
        )
        verify = partial(_verify_candidate_pairs, sketcher=self.sketcher)
        return materialize(
            map_groups(
                candidates.join(self.texts, "node"),
                _TILE_KEY,
                verify,
                "source bigint, target bigint",
            )
        )

    def spokes(self) -> DataFrame:
        """Return one row per non-hub node in each ``bucket``, along with the bucket's ``hub``."""
        load = (col("n_shingles") + NODE_LOAD).alias("load")
        members = self.nodes.select(
            "node", "centrality", load, explode("buckets").alias("bucket")
        )
        hubs = members.groupBy("bucket").agg(
            F.max(struct("centrality", "node", "load")).alias("hub")
        )
        return materialize(
            lookup_join(members, hubs, ["bucket"]).where(col("node") != col("hub.node"))
        )

    def links_to_hubs(self, spokes: DataFrame) -> DataFrame:
        """Return the edges from each hub, as ``source``, to the similar nodes in its buckets."""
        hub = col("hub.node")
        zero = lit(0).cast("bigint")
        block = 1 + pmod(
            xxhash64("node"), _num_blocks(col("hub.centrality") * col("hub.load"))
        )
        endpoints = array(
            struct(hub.alias("node"), zero.alias("block")),
            struct("node", block.alias("block")),
        )
        assignments = spokes.select(
            hub.alias("group"),
            zero.alias("left"),
            block.alias("right"),
            inline(endpoints),
        ).distinct()
        return self._links(assignments.withColumn("label", col("node")))

    def other_links(self, spokes: DataFrame, hub_edges: DataFrame) -> DataFrame:
        """Return the edges that connect the remaining similar nodes within each bucket."""
        scored_edges = hub_edges.join(
            self.nodes.select(col("node").alias("source"), "centrality"), "source"
        )
        best_hub = F.max(struct("centrality", "source"))["source"]
        labels = scored_edges.groupBy(col("target").alias("node")).agg(
            best_hub.alias("label")
        )
        members = lookup_join(
            spokes.withColumn("hub", col("hub.node")), labels, ["node"], "left"
        )
        members = lookup_join(members, labels.toDF("hub", "hub_label"), ["hub"], "left")
        label = coalesce("label", "node")
        is_hub_connected = label.isin(col("hub"), coalesce("hub_label", "hub"))
        members = materialize(
            members.select(
                "bucket",
                "node",
                "load",
                label.alias("label"),
                is_hub_connected.alias("settled"),
            )
        )

        # Nodes connected to the hub go in "closed" blocks, after the "open" ones, and are never compared with each other.
        block_counts = members.groupBy("bucket").agg(
            _num_blocks(F.sum(when(~col("settled"), col("load")).otherwise(0))).alias(
                "open"
            ),
            _num_blocks(F.sum(when(col("settled"), col("load")).otherwise(0))).alias(
                "closed"
            ),
            (F.min("label") != F.max("label")).alias("divided"),
        )
        members = lookup_join(
            members, block_counts.where(col("divided") & (col("open") > 0)), ["bucket"]
        )
        node_hash = xxhash64("node")
        n_open = col("open")
        n_closed = col("closed")
        block = when(col("settled"), n_open + pmod(node_hash, n_closed)).otherwise(
            pmod(node_hash, n_open)
        )
        partner_blocks = sequence(
            lit(0), when(col("settled"), n_open).otherwise(n_open + n_closed) - 1
        )
        assignments = members.select(
            "bucket",
            "node",
            "label",
            block.alias("block"),
            explode(partner_blocks).alias("opposite"),
        )
        tile_coords = least("block", "opposite").alias("left"), greatest(
            "block", "opposite"
        ).alias("right")
        return self._links(
            assignments.select(
                col("bucket").alias("group"), *tile_coords, "node", "block", "label"
            ),
            "bands",
        )


def _find_similarity_edges(
    unique_sets: DataFrame, documents: DataFrame, sketcher: Sketcher
) -> DataFrame:
    """Return enough edges to connect all similar nodes in ``unique_sets``."""
    memberships = unique_sets.select("node", explode("bands").alias("bucket"))
    collisions = lookup_join(
        memberships,
        memberships.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
    )
    node_buckets = collisions.groupBy("node").agg(
        F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
    )
    nodes = materialize(node_buckets.join(unique_sets.drop("fingerprint"), "node"))
    texts = lookup_join(
        select_key_and_text(semi_join_documents(documents, nodes)),
        nodes.select("node", *DOC_KEY),
        DOC_KEY,
    )
    search = _CandidateSearch(
        sketcher,
        nodes,
        materialize(
            texts.groupBy("node").agg(first(to_utf8_bytes("text")).alias("text"))
        ),
    )
    spokes = search.spokes()
    hub_edges = search.links_to_hubs(spokes)
    return hub_edges.unionByName(search.other_links(spokes, hub_edges))


def _with_group_representatives(documents: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``n_shingles`` and group representative's key (``leader``, null if no words)."""
    documents = documents.select("doc_id", "text")
    sketched = materialize(
        with_derived_columns(
            select_key_and_text(documents), sketcher.sketch, SKETCH_SCHEMA
        ).drop("text")
    )
    sort_keys = [isnull("doc_id").alias("nameless"), *DOC_KEY]
    first_row = F.min(struct(*sort_keys, "n_shingles", "bands", "parity")).alias(
        "first"
    )
    unique_sets = (
        sketched.where("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(first_row)
        .select("fingerprint", "first.*")
    )
    unique_sets = materialize(
        unique_sets.drop("nameless").withColumn("node", monotonically_increasing_id())
    )

    edges = _find_similarity_edges(unique_sets, documents, sketcher)
    components = connected_components(
        unique_sets.select("node", "fingerprint", *DOC_KEY), edges
    )
    representatives = components.groupBy("component").agg(
        F.min(struct(*sort_keys)).alias("leader")
    )
    representative_lookup = lookup_join(
        components, representatives, ["component"]
    ).select("fingerprint", "leader")
    return lookup_join(sketched, representative_lookup, ["fingerprint"], "left").select(
        *DOC_KEY, "n_shingles", "leader"
    )


def find_near_duplicate_groups(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return each row's ``n_shingles``, its group's smallest id (``component_id``) and whether it has that id (``kept``).

    Two texts share an edge if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least
    ``similarity``, and groups are the connected components. Words are split on ASCII whitespace, with A-Z lowercased.
    A text shorter than ``shingle_words`` forms a single shingle, and a text without words matches nothing. There are
    no false positives, and the false negative rate at the threshold is about two in a million. Null ids sort last.
    """
    grouped = _with_group_representatives(
        documents, Sketcher.for_threshold(similarity, shingle_words)
    )
    grouped = grouped.select(
        "doc_id",
        "n_shingles",
        coalesce("leader.doc_id", "doc_id").alias("component_id"),
    )
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicate_groups`` group, plus all rows without words.

    Exactly one row is kept per group: ties are broken by the smallest text hash, then by the row's JSON serialization.
    """
    grouped = _with_group_representatives(
        documents, Sketcher.for_threshold(similarity, shingle_words)
    ).where("n_shingles > 0")
    is_representative = col("doc_id").eqNullSafe(col("leader.doc_id")) & (
        col("text_hash") == col("leader.text_hash")
    )
    duplicate_keys = materialize(
        grouped.groupBy(*DOC_KEY, is_representative.alias("leads"))
        .count()
        .where("count > 1 OR NOT leads")
    )
    tied_rows = semi_join_documents(documents, duplicate_keys.where("leads")).select(
        struct("*").alias("row")
    )
    deduplicated = tied_rows.groupBy("row.doc_id", xxhash64("row.text")).agg(
        min_by("row", to_json("row")).alias("row")
    )
    return anti_join_documents(documents, duplicate_keys).union(
        deduplicated.select("row.*")
    )
