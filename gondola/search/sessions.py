"""Sessionization of the search log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, unix_micros

from gondola.functions.instants import to_micros, window_start


def sessions(
    searches: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Group each visitor's distinct searches into sessions, split on inactivity gaps longer than ``max_gap``.

    Searches in the same tumbling window of length ``max_gap`` always share a session, so they are pre-aggregated. This
    limits skew: a bot with millions of searches contributes only one row per time bucket to its window partition.
    """
    search_event = struct("searched_at", "query_id", "term")
    time_buckets = searches.groupBy(
        "visitor_id", window_start("searched_at", max_gap).alias("slot")
    ).agg(
        F.min(search_event).alias("first"),
        F.max(search_event).alias("last"),
        count("*").alias("searches"),
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("slot")
    gap_micros = unix_micros("first.searched_at") - unix_micros(
        lag("last.searched_at").over(visitor_window)
    )
    return (
        time_buckets.withColumn("starts_session", gap_micros > to_micros(max_gap))
        .withColumn("session", count_if("starts_session").over(visitor_window))
        .groupBy("visitor_id", "session")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("searches").alias("searches"),
        )
        .select(
            "visitor_id",
            col("first.searched_at").alias("started_at"),
            col("last.searched_at").alias("ended_at"),
            "searches",
            col("first.term").alias("first_term"),
            col("last.term").alias("last_term"),
        )
    )
