"""Price comparisons for the same product across supermarkets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    explode,
    lag,
    log,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
)

from gondola.functions.prices import is_offer, ratio
from gondola.functions.text import match_key


def _get_lowest_prices(products: DataFrame) -> DataFrame:
    """Return the lowest offer price per match key, date and supermarket."""
    return (
        products.where(is_offer())
        .select(
            match_key("name").alias("match_key"),
            "extracted_date",
            "supermarket",
            "price",
        )
        .where(col("match_key") != "")
        .groupBy("match_key", "extracted_date", "supermarket")
        .agg(F.min("price").alias("price"))
    )


def compute_price_spreads(products: DataFrame) -> DataFrame:
    """Compute the daily price range and cheapest supermarket for products sold by at least two supermarkets."""
    return (
        _get_lowest_prices(products)
        .groupBy("extracted_date", "match_key")
        .agg(
            count("*").alias("supermarkets"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            ratio(F.sum("price"), count("*")).alias("avg_price"),
            F.min(struct("price", "supermarket"))["supermarket"].alias(
                "cheapest_supermarket"
            ),
        )
        .where(col("supermarkets") >= 2)
    )


def _collect_supermarket_prices(prices: DataFrame, *fields: Column | str) -> DataFrame:
    """Collect ``fields`` per product and date into a ``shelf`` array of structs, sorted by supermarket.

    Groups with only one supermarket are dropped.
    """
    entries = sort_array(collect_list(struct("supermarket", *fields))).alias("shelf")
    return (
        prices.groupBy("match_key", "extracted_date")
        .agg(entries)
        .where(size("shelf") > 1)
    )


def compute_price_gaps(products: DataFrame) -> DataFrame:
    """Compare prices for each pair of supermarkets on the products that both sell on the same date.

    Prices are reduced to one per product, supermarket and date before repartitioning by product. The pairs are then
    generated and aggregated in a single stage, so the exploded rows are never shuffled.
    """
    a, b = col("a"), col("b")
    per_product = (
        _collect_supermarket_prices(
            _get_lowest_prices(products).repartition("match_key"),
            "price",
            log("price").alias("log_price"),
        )
        .select("match_key", "shelf", posexplode("shelf").alias("place", "a"))
        .select(
            "match_key",
            "a",
            explode(F.slice("shelf", col("place") + 2, size("shelf"))).alias("b"),
        )
        .groupBy(
            "match_key",
            a["supermarket"].alias("supermarket_a"),
            b["supermarket"].alias("supermarket_b"),
        )
        .agg(
            count("*").alias("days"),
            count_if(a["price"] < b["price"]).alias("a_days"),
            count_if(b["price"] < a["price"]).alias("b_days"),
            F.sum(a["log_price"] - b["log_price"]).alias("log_ratio"),
        )
    )
    return per_product.groupBy("supermarket_a", "supermarket_b").agg(
        F.sum("days").alias("comparisons"),
        count("*").alias("products"),
        F.sum("a_days").alias("a_cheaper"),
        F.sum("b_days").alias("b_cheaper"),
        exp(F.sum("log_ratio") / F.sum("days")).alias("price_ratio"),
    )


def compute_price_follow_stats(products: DataFrame, max_lag_days: int = 7) -> DataFrame:
    """Measure how often and how quickly each supermarket follows another's price changes, by ``direction``.

    A leader's change counts toward ``chances`` for every other supermarket with a price for the product that day. It
    counts as ``followed`` at that supermarket's first change in the same direction in the next ``max_lag_days`` days.
    """
    extracted_date = col("extracted_date")
    price = col("price")
    history_window = Window.partitionBy("match_key", "supermarket").orderBy(
        "day_number"
    )
    previous_price = lag(price).over(history_window)

    def days_to_next_change(direction: str) -> Column:
        next_change_date = F.min(
            when(col("direction") == direction, extracted_date)
        ).over(history_window.rangeBetween(1, max_lag_days))
        return datediff(next_change_date, extracted_date)

    daily_prices = (
        _get_lowest_prices(products)
        .repartition("match_key")
        .withColumn("day_number", unix_date(extracted_date))
        .withColumn(
            "direction",
            when(price > previous_price, "up").when(price < previous_price, "down"),
        )
        .withColumns(
            {
                "until_up": days_to_next_change("up"),
                "until_down": days_to_next_change("down"),
            }
        )
    )
    leader = col("leader")
    follower = col("follower")
    lag_days = when(leader["direction"] == "up", follower["until_up"]).otherwise(
        follower["until_down"]
    )
    return (
        _collect_supermarket_prices(daily_prices, "direction", "until_up", "until_down")
        .select(
            "shelf",
            explode(
                F.filter("shelf", lambda entry: entry["direction"].isNotNull())
            ).alias("leader"),
        )
        .select(leader, explode("shelf").alias("follower"))
        .where(leader["supermarket"] != follower["supermarket"])
        .groupBy(
            leader["supermarket"].alias("leader"),
            follower["supermarket"].alias("follower"),
            "leader.direction",
        )
        .agg(
            count("*").alias("chances"),
            count(lag_days).alias("followed"),
            avg(lag_days).alias("avg_lag_days"),
        )
    )
