"""Split a corpus into equal-sized shards, clustered by metadata so that language or source filters skip most shards.

Shards are the leaves of a k-d tree (Bentley, 1975). All nodes of a level are split together, each along its widest
dimension at the exact weighted median, which is found by iteratively refining a histogram. A node with an odd number
of leaves is split at the corresponding quantile instead. Each query collects at most one row per node to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from gondola.functions.binding import evaluate_once
from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join

ROW_OVERHEAD_BYTES = 16
HISTOGRAM_BITS = 14
# Row numbers are assigned in buckets of about this many rows, so that no task has to sort a whole shard.
ROWS_PER_PART = 500_000
# A group of duplicate texts may be split only if it exceeds both this fraction of a shard and the largest row.
MAX_GROUP_SHARE = 0.02

# A row's key in each dimension is its quantized coordinate, followed by tiebreaker bits from its text and id hashes.
_MAX_HISTOGRAM_CELLS = 1 << 20
_HASH_BITS = 21
_TIEBREAKER_BITS = 2 * _HASH_BITS
_KEY_UPPER_BOUND = 1 << 62

_ADDED_COLUMNS = ("size", "shard", "slot")


@dataclass
class _KdNode:
    """A node covering shards ``first`` to ``last``, at byte offset ``before``. Keys above ``cut`` go right."""

    first: int
    last: int
    before: int
    size: int
    dimension: int = 0
    cut: int = _KEY_UPPER_BOUND
    left_size: int = 0

    @property
    def first_right(self) -> int:
        return (self.first + self.last + 1) // 2

    def children(self) -> list[_KdNode]:
        if self.first == self.last:
            return [self]
        left = _KdNode(self.first, self.first_right - 1, self.before, self.left_size)
        return [
            left,
            _KdNode(
                self.first_right,
                self.last,
                self.before + self.left_size,
                self.size - self.left_size,
            ),
        ]


class _SplitSearch(NamedTuple):
    """The key range in which a node's cumulative size reaches ``target``."""

    target: int = 0
    low: int = 0
    high: int = 0


def _lookup_by_node(values: Sequence[int]) -> Column:
    """Index ``values`` by the row's ``node``. Spark constant-folds the list into a single literal."""
    return get(from_json(lit(json.dumps(list(values))), "array<bigint>"), col("node"))


def _split_key(nodes: Sequence[_KdNode]) -> Column:
    return get("keys", _lookup_by_node([node.dimension for node in nodes]).cast("int"))


def _route_to_children(df: DataFrame, nodes: Sequence[_KdNode]) -> DataFrame:
    first_child = _lookup_by_node(
        [0, *accumulate(len(node.children()) for node in nodes)]
    )
    goes_right = _split_key(nodes) > _lookup_by_node([node.cut for node in nodes])
    return df.withColumn(
        "node", evaluate_once((first_child + goes_right.cast("int")).cast("int"))
    )


def _point_columns(
    documents: DataFrame, dimensions: Sequence[Column | str]
) -> dict[str, Column]:
    """Build the ``doc_id``, ``size``, ``text_hash``, ``tie`` (tiebreaker) and ``position`` (coordinates) columns."""

    def to_coordinate(dimension: Column | str) -> Column:
        value = col(dimension) if isinstance(dimension, str) else dimension
        if not isinstance(documents.select(value).schema[0].dataType, NumericType):
            return xxhash64(value).cast("double")
        return when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))

    text_bits, id_bits = (
        shiftrightunsigned(xxhash64(name), 64 - _HASH_BITS)
        for name in ("text", "doc_id")
    )
    return {
        "doc_id": col("doc_id"),
        "size": coalesce(octet_length("text"), lit(0)).cast("bigint")
        + ROW_OVERHEAD_BYTES,
        "text_hash": xxhash64("text"),
        "tie": shiftleft(text_bits, _HASH_BITS) + id_bits,
        "position": array(*map(to_coordinate, dimensions)),
    }


def _find_duplicate_anchors(points: DataFrame, max_bytes: float) -> DataFrame:
    """Return each duplicate group's lowest-id position (``home``) and whether it fits in ``max_bytes`` (``whole``)."""
    groups = points.groupBy("text_hash").agg(
        F.count("*").alias("rows"),
        F.min(struct("doc_id", "position"))["position"].alias("home"),
        (F.sum("size") <= max_bytes).alias("whole"),
    )
    return materialize(groups.where("rows > 1").drop("rows"))


def _colocate_duplicates(points: DataFrame, anchors: DataFrame) -> DataFrame:
    group_tiebreaker = when(
        col("whole"), shiftrightunsigned("text_hash", 64 - _TIEBREAKER_BITS)
    )
    overrides = {
        "position": coalesce("home", "position"),
        "tie": coalesce(group_tiebreaker, "tie"),
    }
    return (
        lookup_join(points, anchors, ["text_hash"], "left")
        .withColumns(overrides)
        .drop("home", "whole")
    )


def _elementwise_min_max(values: str, count: int) -> list[Column]:
    """Build the element-wise minimum (``lows``) and maximum (``highs``) aggregates of an array column."""
    aggs = {"lows": F.min, "highs": F.max}
    return [
        array(*(agg(col(values)[i]) for i in range(count))).alias(name)
        for name, agg in aggs.items()
    ]


def _with_scaled_keys(
    points: DataFrame, lows: Sequence[float | None], highs: Sequence[float | None]
) -> DataFrame:
    """Add the ``keys`` column, min-max scaled so that the corpus spans the same range in every dimension."""

    def scale_key(dimension: int, low: float | None, high: float | None) -> Column:
        if low == high:
            return col("tie")
        fraction = (coalesce(col("position")[dimension], lit(low)) / 2 - low / 2) / (
            high / 2 - low / 2
        )
        return shiftleft(
            floor(fraction * (_MAX_HISTOGRAM_CELLS - 1)), _TIEBREAKER_BITS
        ) + col("tie")

    return points.withColumns(
        {"keys": array(*map(scale_key, range(len(lows)), lows, highs)), "node": lit(0)}
    )


def _find_target_bins(
    df: DataFrame, nodes: Sequence[_KdNode], searches: dict[int, _SplitSearch]
) -> DataFrame:
    """Return the histogram bin containing each search's target, with its key range and cumulative sizes."""
    per_node = [searches.get(node_id, _SplitSearch()) for node_id in range(len(nodes))]
    target, low, high = (_lookup_by_node(column) for column in zip(*per_node))
    shift = _lookup_by_node(
        [
            max((search.high - search.low).bit_length() - HISTOGRAM_BITS, 0)
            for search in per_node
        ]
    )
    key = col("key")
    inner_bin = call_function("shiftright", key - low, shift.cast("int"))
    bins = (
        df.select("node", "size", _split_key(nodes).alias("key"))
        .groupBy(
            "node",
            when(key < low, -1)
            .when(key > high, 1 << HISTOGRAM_BITS)
            .otherwise(inner_bin)
            .alias("bin"),
        )
        .agg(
            F.sum("size").alias("size"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .withColumn(
            "through", F.sum("size").over(Window.partitionBy("node").orderBy("bin"))
        )
        .withColumn("before", col("through") - col("size"))
    )
    return bins.where((col("before") < target) & (target <= col("through")))


def _choose_splits(
    df: DataFrame, nodes: Sequence[_KdNode], num_dimensions: int, shard_size: float
) -> None:
    """Set each node's split dimension and cut in place. Cuts target global offsets, so errors do not accumulate."""
    searches = {}
    for node_id, lows, highs in (
        df.groupBy("node").agg(*_elementwise_min_max("keys", num_dimensions)).collect()
    ):
        node = nodes[node_id]
        if node.first < node.last:
            widths = [
                (high >> _TIEBREAKER_BITS) - (low >> _TIEBREAKER_BITS)
                for low, high in zip(lows, highs)
            ]
            node.dimension = widths.index(max(widths))
            target = min(
                max(round(node.first_right * shard_size) - node.before, 1), node.size
            )
            searches[node_id] = _SplitSearch(
                target, lows[node.dimension], highs[node.dimension]
            )
    while searches:
        for target_bin in _find_target_bins(df, nodes, searches).collect():
            node = nodes[target_bin.node]
            target = searches.pop(target_bin.node).target
            if target_bin.low < target_bin.high:
                searches[target_bin.node] = _SplitSearch(
                    target, target_bin.low, target_bin.high
                )
            elif target_bin.through - target <= target - target_bin.before:
                node.cut, node.left_size = target_bin.high, target_bin.through
            else:
                node.cut, node.left_size = target_bin.low - 1, target_bin.before


def _assign_slots(df: DataFrame, points: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``slot``, the row's index within its node. ``points`` has the same rows as ``df`` but is cheaper to scan."""
    bucket = pmod(xxhash64("tie"), lit(num_buckets))
    offset = F.sum("count").over(Window.partitionBy("node").orderBy("part")) - col(
        "count"
    )
    offsets = (
        points.groupBy("node", bucket.alias("part"))
        .count()
        .select("node", "part", offset.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("node", "part").orderBy("tie", "doc_id")
    )
    joined = df.withColumn("part", bucket).join(offsets, ["node", "part"])
    return joined.withColumn("slot", col("earlier") + row_number - 1)


def assign_shards(
    documents: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    columns: Sequence[Column | str] = ("*",),
    group_copies: bool = False,
) -> DataFrame:
    """Return the selected ``columns`` plus ``size``, ``shard`` and ``slot`` (a contiguous index within the shard).

    A row's size is the UTF-8 byte length of its text plus 16. The shard count is derived from ``target_bytes`` unless
    ``shards`` is given. Each shard deviates from the mean size by at most the largest row, and may be empty if there
    are few rows. Numeric ``dimensions`` are ordered, with null, NaN and infinities treated as the minimum. Other types
    are categorical. Ties are broken by text hash and then id hash, so rows with the same text and id are not split
    by tiebreaking. The added columns replace existing columns of the same name.

    With ``group_copies``, duplicate texts are colocated with the lowest-id copy and count as one row, so a held-out
    shard leaks no duplicates. A group is split only if it exceeds ``MAX_GROUP_SHARE`` and a cut falls inside it.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Give at least one dimension, and a positive size or number of shards"
        )
    point_cols = _point_columns(documents, dimensions)
    aliases = {
        f"given_{index}": name
        for index, name in enumerate(documents.select(*columns).columns)
    }
    annotated = documents.select(*columns, *point_cols.values()).toDF(
        *aliases, *point_cols
    )
    points = materialize(annotated.select(*point_cols))
    size_aggs = (coalesce(agg("size"), lit(0)) for agg in (F.count, F.sum, F.max))
    count, total_bytes, max_row_bytes, lows, highs = points.agg(
        *size_aggs, *_elementwise_min_max("position", len(dimensions))
    ).first()
    shards = shards or max(-(-total_bytes // target_bytes), 1)
    if group_copies:
        anchors = _find_duplicate_anchors(
            points, max(max_row_bytes, MAX_GROUP_SHARE * total_bytes / shards)
        )
        annotated = _colocate_duplicates(annotated, anchors)
        points = materialize(_colocate_duplicates(points, anchors))

    df = _with_scaled_keys(annotated, lows, highs)
    points = _with_scaled_keys(points, lows, highs)
    nodes = [_KdNode(0, shards - 1, 0, total_bytes)]
    while len(nodes) < shards:
        _choose_splits(points, nodes, len(dimensions), total_bytes / shards)
        df = _route_to_children(df, nodes)
        points = _route_to_children(points, nodes)
        nodes = [child for node in nodes for child in node.children()]

    sharded = _assign_slots(
        df, points, count // (shards * ROWS_PER_PART) + 1
    ).withColumnRenamed("node", "shard")
    output_cols = [
        col(alias).alias(name)
        for alias, name in aliases.items()
        if name.lower() not in _ADDED_COLUMNS
    ]
    return sharded.select(*output_cols, *_ADDED_COLUMNS)


def write_shards(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[Column | str],
    target_bytes: int,
) -> None:
    """Write the documents as Parquet to a new directory ``path``, partitioned by ``shard``."""
    sharded = assign_shards(documents, dimensions, target_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
