"""Product listing and price history across snapshots.

If a product has several rows on a date, reports use the last published row that passes their filters. Window
partitions, which hold one product's rows or one supermarket's daily totals, are thus bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    date_add,
    exp,
    explode,
    lag,
    lit,
    log,
    max_by,
    min_by,
    sequence,
    struct,
    unix_date,
    when,
)

from gondola.functions.prices import is_offer, parse_pack_size, ratio
from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join
from gondola.operators.medians import median_prices
from gondola.operators.snapshots import deduplicate_daily, snapshot_calendar
from gondola.schemas import LISTING_KEY, PRODUCT_KEY, SNAPSHOT_KEY


def product_history_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date. Assumes one row per product and date."""
    return Window.partitionBy(*PRODUCT_KEY).orderBy("extracted_date")


def with_previous_price(offers: DataFrame) -> DataFrame:
    """Deduplicate offers per product and date, and add the prior offer's ``previous_date`` and ``previous_price``."""
    return deduplicate_daily(offers).withColumns(
        {
            "previous_date": lag("extracted_date").over(product_history_window()),
            "previous_price": lag("price").over(product_history_window()),
        }
    )


def price_changes(products: DataFrame) -> DataFrame:
    """Return offers whose price differs from the product's previous offer, regardless of the gap between them."""
    price = col("price")
    previous_price = col("previous_price")
    return (
        with_previous_price(products.where(is_offer()))
        .where(price != previous_price)
        .select(*PRODUCT_KEY, "extracted_date", price, "previous_date", previous_price)
        .withColumn("change_ratio", ratio(price - previous_price, previous_price))
    )


def find_price_drops(
    offers: DataFrame, min_drop: Decimal = Decimal("0.1")
) -> DataFrame:
    """Return offers priced at least the fraction ``min_drop`` below the product's offer on its previous date."""
    with_previous = lookup_join(
        offers,
        with_previous_price(offers).select(
            *LISTING_KEY, "previous_date", "previous_price"
        ),
        LISTING_KEY,
    )
    drops = with_previous.where(
        col("price") <= col("previous_price") * lit(1 - min_drop)
    )
    return drops.select(
        "id", *PRODUCT_KEY, "extracted_date", "price", "previous_date", "previous_price"
    )


def consecutive_run_id(is_run_start: Column) -> Column:
    """Return a per-product run ID that increments on each row where ``is_run_start`` is true."""
    return count_if(is_run_start).over(product_history_window())


def build_price_intervals(products: DataFrame) -> DataFrame:
    """Collapse each product's consecutive snapshots with the same price and discount into validity intervals."""
    price_state = struct("price", "discount_value")
    continues_run = (
        lag("extracted_date").over(product_history_window()) == col("previous_date")
    ) & (lag(price_state).over(product_history_window()) == price_state)
    daily_prices = products.groupBy(*LISTING_KEY).agg(
        max_by(price_state, "id").alias("last"), count("*").alias("rows")
    )
    return (
        lookup_join(
            daily_prices.select("*", "last.*"),
            snapshot_calendar(products),
            SNAPSHOT_KEY,
        )
        .withColumn("starts_run", ~continues_run.eqNullSafe(True))
        .withColumn("run", consecutive_run_id(col("starts_run")))
        .groupBy(*PRODUCT_KEY, "run", "price", "discount_value")
        .agg(
            F.min("extracted_date").alias("valid_from"),
            F.max("extracted_date").alias("valid_to"),
            F.sum("rows").alias("snapshots"),
            (F.min("age") == 0).alias("is_current"),
        )
        .select(
            *PRODUCT_KEY,
            "valid_from",
            "valid_to",
            "price",
            "discount_value",
            "snapshots",
            "is_current",
        )
    )


def count_by_last_seen(
    df: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count each snapshot's rows by ``last_seen``, the most recent earlier date on which their key appeared.

    Requires one row per key and date. ``previous_date`` is the date of the supermarket's previous snapshot, so rows
    last seen on that date were listed without a gap. This takes one pass over the history and avoids a self-join.
    """
    history_window = Window.partitionBy(*key_cols).orderBy("extracted_date")
    supermarket_window = Window.partitionBy("supermarket").orderBy(
        unix_date("extracted_date")
    )
    preceding_window = supermarket_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("last_seen", lag("extracted_date").over(history_window))
        .groupBy(*SNAPSHOT_KEY, "last_seen")
        .agg(count("*").alias("rows"), *extra_aggs)
        .withColumn("previous_date", F.max("extracted_date").over(preceding_window))
    )


def sum_counts_where(condition: Column) -> Column:
    """Sum the row counts of the :func:`count_by_last_seen` groups that satisfy ``condition``."""
    return F.sum(when(condition, col("rows")).otherwise(0))


def is_in_previous_snapshot() -> Column:
    """Return whether the keys in a :func:`count_by_last_seen` group were also in the previous snapshot."""
    return col("last_seen") == col("previous_date")


def snapshot_history_window() -> WindowSpec:
    """Return a window over daily totals, partitioned by supermarket and ordered by date."""
    return Window.partitionBy("supermarket").orderBy("extracted_date")


def compute_assortment_churn(products: DataFrame) -> DataFrame:
    """Count the product names kept, launched, relisted and dropped in each snapshot relative to the previous one."""
    assortment_size = col("kept") + col("launched") + col("relisted")
    return (
        count_by_last_seen(products.select(*LISTING_KEY).distinct(), PRODUCT_KEY)
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            sum_counts_where(is_in_previous_snapshot()).alias("kept"),
            sum_counts_where(col("last_seen").isNull()).alias("launched"),
            sum_counts_where(col("last_seen") < col("previous_date")).alias("relisted"),
        )
        .withColumn(
            "dropped",
            lag(assortment_size).over(snapshot_history_window()) - col("kept"),
        )
        .where(col("previous_date").isNotNull())
    )


def compute_chained_price_index(products: DataFrame) -> DataFrame:
    """Compute a chained price index (base 100) for each supermarket.

    Each link is the geometric mean of the price ratios of products present in both consecutive snapshots.
    """
    log_change = F.sum(log(ratio(col("price"), col("previous_price")))).alias(
        "log_change"
    )
    log_link = F.sum(
        when(is_in_previous_snapshot(), col("log_change") / col("rows")).otherwise(0.0)
    )
    return (
        count_by_last_seen(
            with_previous_price(products.where(is_offer())), PRODUCT_KEY, log_change
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            sum_counts_where(is_in_previous_snapshot()).alias("matched"),
            log_link.alias("log_link"),
        )
        .select(
            *SNAPSHOT_KEY,
            "matched",
            exp("log_link").alias("link"),
            (100 * exp(F.sum("log_link").over(snapshot_history_window()))).alias(
                "price_index"
            ),
        )
    )


def find_price_outliers(
    products: DataFrame, factor: int = 5, min_offers: int = 5
) -> DataFrame:
    """Return offers priced at least ``factor`` times above or below the product's median price."""
    offers = products.where(is_offer())
    medians = median_prices(offers.groupBy(*PRODUCT_KEY, "price").count(), PRODUCT_KEY)
    price = col("price")
    median = col("median_price")

    def exceeds_bounds(low: Column, high: Column) -> Column:
        return (low * factor <= median) | (high >= median * factor)

    # Few products have outliers, so joining to these candidates usually avoids shuffling the history.
    candidates = medians.where(
        (col("prices") >= min_offers)
        & exceeds_bounds(col("min_price"), col("max_price"))
    )
    return (
        lookup_join(offers, materialize(candidates), PRODUCT_KEY)
        .where(exceeds_bounds(price, price))
        .select("id", *PRODUCT_KEY, "extracted_date", price, median)
        .withColumn("direction", when(price > median, "high").otherwise("low"))
    )


def find_pack_size_reductions(products: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Find delisted packs that were replaced by a smaller pack of the same product family within ``max_gap_days``."""
    packs = materialize(
        products.where(is_offer())
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("extracted_date").alias("first_date"),
            F.max("extracted_date").alias("last_date"),
            min_by("price", struct("extracted_date", bitwise_not("id"))).alias(
                "first_price"
            ),
            max_by("price", struct("extracted_date", "id")).alias("last_price"),
        )
        .withColumns(parse_pack_size("name"))
    )
    family_key = ["supermarket", "family", "base_unit"]
    candidate_dates = sequence(
        date_add("last_date", 1), date_add("last_date", max_gap_days)
    )
    old_packs = packs.withColumn("change_date", explode(candidate_dates)).alias("old")
    new_packs = packs.withColumnRenamed("first_date", "change_date").alias("new")
    old_price, old_size, new_price, new_size = map(
        col, ("old.last_price", "old.size", "new.first_price", "new.size")
    )
    return (
        old_packs.join(new_packs, [*family_key, "change_date"])
        .where(new_size < old_size)
        .select(
            "supermarket",
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
            "change_date",
            "base_unit",
            old_size.alias("old_size"),
            new_size.alias("new_size"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            ratio(ratio(new_price, new_size), ratio(old_price, old_size)).alias(
                "unit_price_ratio"
            ),
        )
    )
