"""Entity resolution for product listings across renames and supermarkets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct

from gondola.functions.text import is_non_empty, match_key, trigrams
from gondola.operators.execution import materialize
from gondola.operators.graph import connected_components
from gondola.operators.joins import lookup_join
from gondola.operators.similarity import find_similar_pairs
from gondola.schemas import PRODUCT_KEY


def resolve_product_identities(products: DataFrame) -> DataFrame:
    """Group products that are transitively linked by a shared match key or a shared URL within a supermarket.

    Products with the same match key collapse into one node, and nodes that share a URL are linked to the one with
    the lowest ID. The graph therefore grows with the number of products rather than the number of matching pairs.
    """
    product_urls = materialize(
        products.groupBy(*PRODUCT_KEY, "url")
        .agg(F.min("id").alias("id"))
        .withColumn("key", match_key("name"))
    )
    product_keys = product_urls.groupBy(*PRODUCT_KEY, "key").agg(
        F.min("id").alias("id")
    )
    key_nodes = (
        product_urls.where(is_non_empty("key"))
        .groupBy("key")
        .agg(F.min("id").alias("node"))
    )
    product_nodes = lookup_join(product_keys, key_nodes, ["key"], "left")
    nodes = materialize(
        product_nodes.select(*PRODUCT_KEY, coalesce("node", "id").alias("node"))
    )

    url_key = ["supermarket", "url"]
    url_nodes = (
        product_urls.where(is_non_empty("url"))
        .join(nodes, list(PRODUCT_KEY))
        .withColumnRenamed("node", "source")
    )
    edges = lookup_join(
        url_nodes,
        url_nodes.groupBy(*url_key).agg(F.min("source").alias("target")),
        url_key,
    )

    components = materialize(connected_components(nodes, edges))
    group_stats = components.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("supermarket").alias("supermarkets"),
    )
    return lookup_join(components, group_stats, ["component"]).select(
        *PRODUCT_KEY, *group_stats.columns[1:]
    )


def find_similar_names(products: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Return all pairs of distinct match keys whose trigram Jaccard similarity is at least ``threshold``."""
    keys = (
        products.select("name")
        .distinct()
        .select(match_key("name").alias("key"))
        .where(is_non_empty("key"))
        .distinct()
    )
    return find_similar_pairs(
        keys.withColumn("tokens", trigrams(col("key"))), threshold
    )
