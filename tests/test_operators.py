"""Compare operators with brute-force results on deliberately dense, chained or skewed input."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gondola.operators import graph, joins, merge, proximity, similarity
from gondola.operators.execution import materialize, scratch_space
from gondola.operators.joins import broadcast_if_small, lookup_join
from gondola.operators.ranking import first_per_key
from gondola.session import clone_session
from gondola.sources.files import Folder
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.plain.common import (
    find_connected_components,
    group_rows,
    haversine_metres,
    select_fields,
)


def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def generate_coordinates(count, seed):
    """Generate points around a city, the date line and a pole, denser near each centre and with some duplicates."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        centre_lat, centre_lon = rng.choice([(40, -3), (40, -3), (0, 180), (89.99, 0)])
        max_offset = rng.choice([0, 0.0005, 0.003, 0.01])
        position = {
            "latitude": centre_lat + rng.uniform(-max_offset, max_offset),
            "longitude": (centre_lon + 180 + rng.uniform(-max_offset, max_offset)) % 360
            - 180,
        }
        rows.append({"id": row_id, "chain": rng.choice("aaabc")} | position)
    return rows


def partition(rows, member_col):
    return {
        frozenset(row[member_col] for row in group)
        for group in group_rows(rows, "component").values()
    }


@pytest.fixture
def small_cells(monkeypatch):
    monkeypatch.setattr(proximity, "CELL_CAPACITY", 4)


def find_places_within_radius(probes, places, radius_m, group_by):
    """Yield the places within the radius for each distinct probe position and group, nearest first."""
    for probe_group in group_rows(probes, "latitude longitude").values():
        position = select_fields(probe_group[0], "latitude longitude")
        pairs = [
            place | position | {"distance_m": haversine_metres(position, place)}
            for place in places
        ]
        nearby = sorted(
            (pair for pair in pairs if pair["distance_m"] <= radius_m),
            key=lambda pair: pair["distance_m"],
        )
        yield from group_rows(nearby, group_by).values()


@pytest.mark.parametrize(("count", "per"), [(3, ""), (1, "chain")])
def test_find_nearest_matches_brute_force(spark, small_cells, count, per):
    probes = generate_coordinates(120, 1)
    places = generate_coordinates(500, 2)
    result_df = proximity.find_nearest(
        table(spark, probes).drop("chain"),
        table(spark, places),
        600,
        count,
        per.split(),
    )
    groups = find_places_within_radius(probes, places, 600, per)
    assert_same_rows(
        collect_rows(result_df),
        [
            row | {"place": i}
            for group in groups
            for i, row in enumerate(group[:count], 1)
        ],
    )


def test_summarize_other_groups_nearby_matches_brute_force(spark, small_cells):
    places = generate_coordinates(500, 4)
    expected = []
    for origin, *_ in group_rows(places, "latitude longitude chain").values():
        if nearby := [
            place
            for place in places
            if place["chain"] != origin["chain"]
            and haversine_metres(origin, place) <= 300
        ]:
            counts = {"places": len(nearby), "groups": len(group_rows(nearby, "chain"))}
            nearest_m = min(haversine_metres(origin, place) for place in nearby)
            expected.append(
                select_fields(origin, "latitude longitude chain")
                | counts
                | {"nearest_m": nearest_m}
            )
    assert_same_rows(
        collect_rows(
            proximity.summarize_other_groups_nearby(table(spark, places), 300, "chain")
        ),
        expected,
    )


def test_cluster_by_distance_matches_brute_force(spark, small_cells):
    places = generate_coordinates(600, 5)
    expected = find_connected_components(
        places, lambda a, b: haversine_metres(a, b) <= 50
    )
    actual = collect_rows(proximity.cluster_by_distance(table(spark, places), 50))
    assert partition(actual, "id") == {
        frozenset(place["id"] for place in cluster) for cluster in expected
    }


@pytest.mark.parametrize("edges_per_batch", ["1", "50", "1000"])
def test_connected_components_with_long_chain_hub_and_isolated_node(
    spark, monkeypatch, edges_per_batch
):
    monkeypatch.setattr(graph, "EDGES_PER_LOT", int(edges_per_batch))
    spark = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    )
    chain_df = spark.range(1, 400).select(
        col("id").alias("source"), (col("id") - 1).alias("target")
    )
    hub_df = spark.range(400, 900).select(
        lit(700).alias("source"), col("id").alias("target")
    )
    result_df = graph.connected_components(
        spark.range(901).toDF("node"), chain_df.union(hub_df)
    )
    assert partition(collect_rows(result_df), "node") == {
        frozenset(range(400)),
        frozenset(range(400, 900)),
        frozenset([900]),
    }


def test_shortest_hop_counts_on_long_chain(spark):
    edges_df = spark.range(40_000).select(
        col("id").alias("source"), (col("id") + 1).alias("target")
    )
    hops_df = graph.shortest_hop_counts(spark.range(5, 6).toDF("node"), edges_df)
    assert dict(hops_df.collect()) == {node: node - 5 for node in range(5, 40_001)}


def test_shortest_hop_counts_across_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(graph, "BLOCK_BITS", 5)
    rng = random.Random(6)
    edges = [(node, node + 1) for node in range(150)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    expected, queue = {3: 0, 120: 0}, [3, 120]
    for node in queue:
        for target in {
            target for source, target in edges if source == node
        } - expected.keys():
            expected[target] = expected[node] + 1
            queue.append(target)
    edges_df = table(
        spark, [{"source": source, "target": target} for source, target in edges]
    )
    assert (
        dict(
            graph.shortest_hop_counts(
                table(spark, [{"node": 3}, {"node": 120}]), edges_df
            ).collect()
        )
        == expected
    )


def test_find_similar_pairs_returns_all_pairs_in_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_PART", 400)
    token_sets_df = table(
        spark,
        [
            {"key": f"{i:02}", "tokens": [*"abcdefghijklmnopqrstuvwxyz", str(i)]}
            for i in range(60)
        ],
    )
    pairs = collect_rows(similarity.find_similar_pairs(token_sets_df, 0.75))
    assert len(group_rows(pairs, "key_a key_b")) == len(pairs) == 60 * 59 // 2


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    df = spark.range(200_000).toDF("key")
    first_df, second_df = (
        merge.with_new_ids(input_df, lit(1000), ["key"])
        for input_df in (df, df.repartition(7))
    )
    assert first_df.exceptAll(second_df).isEmpty()
    assert first_df.where("id >= 1000").select("id").distinct().count() == 200_000


def test_first_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") % 2 + 1)
    result_df = first_per_key(df, ["key"], ["id"])
    assert sorted(result_df.collect()) == [(0, 1), (1, 2)]
    assert "row_number(), 1, Partial" in get_physical_plan(result_df)


def test_lookup_join_allows_aqe_skew_optimization(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(0)
    df = (
        clone_session(spark, skew_conf)
        .range(90_000, numPartitions=8)
        .withColumn("key", skewed_key)
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"], "left")
    assert Counter(row["count"] for row in joined_df.collect()) == {
        1: 60_000,
        30_000: 30_000,
    }
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_broadcast_if_small_respects_row_limit(spark, max_rows, is_broadcast):
    spark = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    joined_df = lookup_join(
        spark.range(100), broadcast_if_small(spark.range(10), max_rows), ["id"]
    )
    assert len(joined_df.collect()) == 10
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_salted_join_matches_unsalted_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "PAIRS_PER_PART", 50)
    left_df = spark.range(90).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    pair_counts_df = left_df.groupBy("key").agg(F.pow(F.count("*"), 2).alias("pairs"))
    right_df = left_df.withColumnRenamed("id", "other")
    joined_df = joins.salted_join(left_df, right_df, ["key"], pair_counts_df)
    assert_same_rows(
        collect_rows(joined_df), collect_rows(left_df.join(right_df, "key"))
    )


def test_scratch_space_deletes_only_files_materialized_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_space(spark):
        scratch_file, *_ = materialize(spark.range(3)).inputFiles()
    assert outer_df.count() == 3 and not Folder(spark, scratch_file).exists()
