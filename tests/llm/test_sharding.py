"""K-d tree shards are balanced, disjoint regions, even with skewed data and tied values."""

import math
import random
import zlib
from collections import Counter
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from gondola.llm import queries, sharding
from tests.comparing import collect_rows
from tests.llm.building import CONFLICTING_COLUMN_NAMES, read_table_rows
from tests.plain.common import group_rows


def assert_balanced(rows, num_shards):
    mean_shard_size = sum(row["size"] for row in rows) / num_shards
    max_doc_size = max(row["size"] for row in rows)
    rows_by_shard = group_rows(rows, "shard")
    assert {shard for (shard,) in rows_by_shard} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = rows_by_shard.get((shard,), [])
        assert (
            abs(sum(row["size"] for row in shard_rows) - mean_shard_size)
            <= max_doc_size
        )
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))


@pytest.fixture
def points(spark):
    rng, num_rows = random.Random(1), 3000
    columns = {
        "doc_id": range(num_rows),
        "text": [
            "copy" if i % 3 == 0 else "é" * rng.randrange(60) for i in range(num_rows)
        ],
        "x": [rng.random() ** 8 for _ in range(num_rows)],
        "y": [rng.random() for _ in range(num_rows)],
        "source": ["hot" if i % 3 == 0 else f"s{i % 50}" for i in range(num_rows)],
        "odd": [
            (None, math.nan, math.inf, -1e308, 1e308)[i % 5] for i in range(num_rows)
        ],
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def test_assigns_each_document_to_exactly_one_slot(spark, corpus_dir):
    rows = collect_rows(queries.kd_tree_shards(spark, corpus_dir))
    texts = [
        (row["doc_id"], (row["text"] or "").encode())
        for row in read_table_rows(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts
    )
    assert (
        Counter((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert_balanced(rows, 40)


def test_split_points_are_exact_weighted_quantiles(points):
    rows = sorted(
        collect_rows(sharding.assign_shards(points, ["doc_id"], shards=3)),
        key=lambda row: row["doc_id"],
    )
    cumulative_sizes = list(accumulate(row["size"] for row in rows))
    assert [row["shard"] for row in rows] == sorted(row["shard"] for row in rows)
    for shard in (1, 2):
        target, offset = round(cumulative_sizes[-1] * shard / 3), sum(
            row["size"] for row in rows if row["shard"] < shard
        )
        assert abs(offset - target) == min(
            abs(size - target) for size in cumulative_sizes
        )


def test_shards_are_disjoint_and_split_on_every_dimension(points):
    rows = collect_rows(sharding.assign_shards(points, ["doc_id", "y"], shards=4))
    bounding_boxes = [
        [
            (min(row[axis] for row in shard_rows), max(row[axis] for row in shard_rows))
            for axis in ("doc_id", "y")
        ]
        for shard_rows in group_rows(rows, "shard").values()
    ]
    assert all(
        any(a[1] <= b[0] or b[1] <= a[0] for a, b in zip(*pair))
        for pair in combinations(bounding_boxes, 2)
    )
    assert all(
        max_id - min_id < 1800 and max_y - min_y < 0.6
        for (min_id, max_id), (min_y, max_y) in bounding_boxes
    )


def test_splits_hot_key_with_duplicates_across_shards(points, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_PART", 50)
    assert_balanced(
        collect_rows(sharding.assign_shards(points, ["source", "odd", "x"], shards=13)),
        13,
    )


def test_colocates_duplicates_unless_it_causes_skew(points):
    duplicates_df = points.withColumn(
        "text", expr("IF(text = 'copy', text, string(doc_id % 999))")
    )
    rows = collect_rows(
        sharding.assign_shards(
            duplicates_df, ["source", "y"], shards=7, group_copies=True
        )
    )
    assert [
        text
        for (text,), group in group_rows(rows, "text").items()
        if len(group_rows(group, "shard")) > 1
    ] == ["copy"]
    sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group_rows(rows, "shard").values()
    ]
    assert len(sizes) == 7 and max(sizes) < 1.02 * min(sizes)


def test_write_shards_respects_target_size_and_preserves_other_columns(
    spark, odd_corpus, tmp_path
):
    input_df = spark.read.parquet(f"{odd_corpus}/documents.parquet").where(
        "length(text) < 2000"
    )
    sharding.write_shards(
        input_df, str(tmp_path / "shards"), ["lang"], target_bytes=10_000
    )
    rows = collect_rows(spark.read.parquet(str(tmp_path / "shards")))
    assert len(rows) == input_df.count()
    assert_balanced(rows, math.ceil(sum(row["size"] for row in rows) / 10_000))
    assert all(
        rows[0][name] == name
        for name in set(CONFLICTING_COLUMN_NAMES) - {"size", "shard", "slot"}
    )
