"""Produce globally sorted search hits, ordered by term, rank descending and id.

A hit pairs a term with one daily row of a product, so hits far outnumber both inputs. Hit counts are computed up
front to assign each hit to a partition. A product's daily rows are shuffled together as arrays and only exploded
and sorted within the target partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    least,
    lit,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from gondola.functions.binding import evaluate_once
from gondola.operators.execution import materialize, estimate_num_tasks
from gondola.operators.joins import lookup_join

HIT_COLUMNS = (
    "term",
    "id",
    "name",
    "supermarket",
    "price",
    "url",
    "image",
    "price_per_unit",
    "rank",
)

# Target task sizes: hits per sort task, and rows per task when grouping by product.
HITS_PER_TASK = 1_000_000
ROWS_PER_TASK = 500_000

# Columns that rarely change between days are shuffled once per product instead of once per daily row.
_STATIC_COLUMNS = ("name", "supermarket", "url", "image")
_DAILY_COLUMNS = ("id", "price", "price_per_unit")

# Minimum number of id buckets, and number of buckets per task of the largest tier.
_MIN_RANGES, _RANGES_PER_TASK = 256, 8


def _compute_tier_offsets(hit_counts: DataFrame) -> DataFrame:
    """Return the total ``hits`` per (term, rank) tier and the tier's offset in the sorted output, ``before``."""
    sort_order = ["term", desc("rank")]
    hit_sum = F.sum("hits")
    tiers = hit_counts.groupBy("term", "rank").agg(hit_sum.alias("hits"))
    partitioned = materialize(
        tiers.repartitionByRange(*sort_order).withColumn("block", spark_partition_id())
    )
    partition_totals = dict(partitioned.groupBy("block").agg(hit_sum).collect())
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    local_offset = hit_sum.over(Window.partitionBy("block").orderBy(*sort_order)) - col(
        "hits"
    )
    return partitioned.withColumn(
        "before", lit(offsets)[col("block")] + local_offset
    ).drop("block")


def _with_id_percentile(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add ``id_share``, the approximate fraction of rows with a lower id. It is below 1 and non-decreasing in id."""
    quantiles = df.approxQuantile(
        "id", [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketed = Bucketizer(splits=splits, inputCol="id", outputCol="id_share").transform(
        df
    )
    return bucketed.withColumn(
        "id_share", coalesce("id_share", lit(0.0)) / (len(splits) - 1)
    )


def _estimate_hit_position(id_percentile: Column) -> Column:
    """Estimate a hit's offset in the sorted output.

    The estimate stays within the hit's tier, so sorting by it and then by id gives the exact order.
    """
    return col("before") + floor(id_percentile * col("hits"))


def join_and_sort_hits(
    products: DataFrame, matches: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Join product rows to ``matches`` on ``key`` and sort the hits by ``term``, ``rank`` descending and ``id``.

    A tier (all hits with the same term and rank) stays in one partition if it fits. Larger tiers are split by id.
    """
    spark = products.sparkSession
    key = list(key)
    matches = materialize(matches)
    tiers = _compute_tier_offsets(
        matches.join(products.groupBy(*key).agg(F.count("*").alias("hits")), key)
    )
    total_hits, max_tier_hits = (
        count or 1 for count in tiers.agg(F.sum("hits"), F.max("hits")).first()
    )
    num_tasks = estimate_num_tasks(spark, total_hits, HITS_PER_TASK)
    hits_per_task = math.ceil(total_hits / num_tasks)

    def get_task_id(position: Column) -> Column:
        return (position / hits_per_task).cast("int")

    row_count, min_id, max_id = (
        value or 0
        for value in products.agg(F.count("*"), F.min("id"), F.max("id")).first()
    )
    # One array per column compresses far better than an array of structs, because prices rarely change.
    histories = (
        _with_id_percentile(
            products,
            max(
                _MIN_RANGES, _RANGES_PER_TASK * math.ceil(max_tier_hits / hits_per_task)
            ),
        )
        .repartition(estimate_num_tasks(spark, row_count, ROWS_PER_TASK), *key)
        .groupBy(*dict.fromkeys([*key, *_STATIC_COLUMNS]))
        .agg(
            sort_array(collect_list(struct("id_share", *_DAILY_COLUMNS))).alias("days")
        )
        .withColumns(
            {name: col("days")[name] for name in ("id_share", *_DAILY_COLUMNS)}
        )
        .drop("days")
    )
    split_task_ids = transform(
        "id_share", lambda percentile: get_task_id(_estimate_hit_position(percentile))
    )
    unsplit_task_ids = array_repeat(get_task_id(col("before")), size("id"))
    slice_start = array_position("tasks", col("task")).cast("int")
    slice_length = size("tasks") - size(array_remove("tasks", col("task")))
    # Within a partition, any fraction below 1 that increases with id sorts the same, so id_share need not be shuffled.
    scaled_id = coalesce(
        (col("id") - float(min_id)) / (2.0 * (max_id - min_id + 1)), lit(0.0)
    )
    return (
        histories.join(lookup_join(matches, tiers, ["term", "rank"]).hint("merge"), key)
        .withColumn(
            "tasks",
            evaluate_once(
                when(col("hits") > hits_per_task, split_task_ids).otherwise(
                    unsplit_task_ids
                )
            ),
        )
        .withColumn("task", explode(array_distinct("tasks")))
        .select(
            "task",
            *tiers.columns,
            *_STATIC_COLUMNS,
            *(
                F.slice(name, slice_start, slice_length).alias(name)
                for name in _DAILY_COLUMNS
            ),
        )
        .repartitionById(num_tasks, "task")
        .select(*tiers.columns, *_STATIC_COLUMNS, inline(arrays_zip(*_DAILY_COLUMNS)))
        .select(
            *HIT_COLUMNS,
            _estimate_hit_position(least(scaled_id, lit(0.5))).alias("place"),
        )
        .sortWithinPartitions("place", "id")
        .drop("place")
    )
