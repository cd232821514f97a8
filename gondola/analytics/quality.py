"""Data quality checks for constraint violations, staging drift and load health."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lag,
    lead,
    length,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from gondola.analytics.history import (
    count_by_last_seen,
    is_in_previous_snapshot,
    sum_counts_where,
    snapshot_history_window,
)
from gondola.analytics.promotions import with_unit_prices
from gondola.functions.binding import evaluate_once
from gondola.functions.prices import parse_pack_quantity
from gondola.functions.text import is_non_empty
from gondola.operators.execution import union_all
from gondola.operators.joins import lookup_join
from gondola.operators.snapshots import (
    collect_distinct_dates,
    latest_date,
    deduplicate_daily,
)
from gondola.schemas import (
    LISTING_KEY,
    MAX_CODE_LENGTH,
    OFFER_FIELDS,
    PRODUCT_KEY,
    SNAPSHOT_KEY,
)


def _find_violations(
    table_name: str, df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    duplicate_keys = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    rules = {**rules, "duplicate_key": col("row_id") > col("first_row_id")}
    return (
        lookup_join(df, duplicate_keys, key, "left")
        .withColumn(
            "violation",
            explode(
                array(*(when(is_violated, name) for name, is_violated in rules.items()))
            ),
        )
        .where(col("violation").isNotNull())
        .select(
            lit(table_name).alias("table_name"),
            "row_id",
            "violation",
            *SNAPSHOT_KEY,
            when(col("violation") == "duplicate_key", col("first_row_id")).alias(
                "first_row_id"
            ),
        )
    )


def find_constraint_violations(
    raw_stores: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Check raw rows as is against production's not-null, length and unique constraints, one row per violation."""
    store_rules = {
        "null_store_id": col("store_id").isNull(),
        "null_address": col("address").isNull(),
        "long_store_id": length("store_id") > MAX_CODE_LENGTH,
        "long_supermarket": length("supermarket") > MAX_CODE_LENGTH,
    }
    store_violations = _find_violations(
        "raw_stores", raw_stores, ["store_id", *SNAPSHOT_KEY], store_rules
    )
    product_violations = _find_violations(
        "raw_products", raw_products, LISTING_KEY, {"null_name": col("name").isNull()}
    )
    return store_violations.unionByName(product_violations)


def summarize_rejections(validated_by_step: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the count and share of records rejected for each ``reason``, per load step and snapshot."""
    step_dfs = [
        df.select(lit(step).alias("step"), *SNAPSHOT_KEY, "reason")
        for step, df in validated_by_step.items()
    ]
    return (
        union_all(step_dfs)
        .groupBy("step", *SNAPSHOT_KEY, "reason")
        .agg(count("*").alias("refused"))
        .withColumn(
            "share",
            col("refused")
            / F.sum("refused").over(Window.partitionBy("step", *SNAPSHOT_KEY)),
        )
        .where(col("reason").isNotNull())
    )


def compute_field_coverage(raw_products: DataFrame) -> DataFrame:
    """Compute each field's fill rate per raw snapshot, alongside its rate in the previous snapshot.

    When a retailer changes its markup, extraction silently yields empty fields. ``collapsed`` flags a fill rate
    below half of its previous value.
    """
    fields = ["name", *OFFER_FIELDS]
    counts = raw_products.groupBy("feed", *SNAPSHOT_KEY).agg(
        count("*").alias("landed"),
        *(count_if(is_non_empty(field)).alias(field) for field in fields),
    )
    history_window = Window.partitionBy("feed", "supermarket", "field").orderBy(
        "extracted_date"
    )
    return (
        counts.unpivot(["feed", *SNAPSHOT_KEY, "landed"], fields, "field", "filled")
        .withColumn("share", col("filled") / col("landed"))
        .withColumn("previous_share", lag("share").over(history_window))
        .withColumn(
            "collapsed", (2 * col("share") < col("previous_share")).eqNullSafe(True)
        )
    )


def find_unit_price_mismatches(offers: DataFrame, factor: int = 2) -> DataFrame:
    """Return offers priced at least ``factor`` times above or below their ``implied_price``.

    The implied price is the unit price times the pack size. Unlike a comparison with the product's history, this
    catches an incorrectly parsed price on the first day the product is listed.
    """
    price = col("price")
    implied_price = col("implied_price")
    pack_price = when(
        col("unit") == col("base_unit"), col("unit_price") * col("quantity")
    )
    return (
        with_unit_prices(offers.where(price > 0))
        .withColumns(parse_pack_quantity("name"))
        .select(*offers.columns, evaluate_once(pack_price).alias("implied_price"))
        .where(
            (implied_price > 0)
            & ((price >= implied_price * factor) | (price * factor <= implied_price))
        )
    )


def compute_staging_drift(staging: DataFrame, production: DataFrame) -> DataFrame:
    """Count the products that promoting each staged snapshot to production would add, change or leave unchanged.

    If production has duplicate rows for a product on that date, the last published row is compared.
    """
    offer = struct(*OFFER_FIELDS)
    first_staged = staging.groupBy(*LISTING_KEY).agg(
        min_by(offer, "id").alias("staged"), count("*").alias("rows")
    )
    last_published = deduplicate_daily(
        production.where(col("extracted_date").isin(collect_distinct_dates(staging)))
    )
    staged = col("staged")
    published = col("published")
    return (
        first_staged.join(
            last_published.select(*LISTING_KEY, offer.alias("published")),
            list(LISTING_KEY),
            "full",
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum(col("rows") - 1).alias("duplicates"),
            count_if(published.isNull()).alias("only_staged"),
            count_if(staged.isNull()).alias("only_published"),
            count_if(staged != published).alias("changed"),
            count_if(staged == published).alias("unchanged"),
        )
        .where(col("staged_rows").isNotNull())
    )


def check_snapshot_health(products: DataFrame) -> DataFrame:
    """Report each supermarket's load status for every calendar day since its first load.

    The status is 'missing' if there was no load, 'first' for the initial load, 'partial' if it has fewer than half
    the previous load's rows, 'frozen' if names, prices and discounts all match the previous load, and otherwise 'ok'.
    """
    load_date = col("extracted_date")
    history_window = snapshot_history_window()
    is_stale = (col("unchanged") == col("listings")) & (
        col("listings") == lag("listings").over(history_window)
    )
    listing_cols = [*PRODUCT_KEY, "price", "discount_value"]
    loads = (
        count_by_last_seen(
            products.groupBy(*listing_cols, "extracted_date").count(),
            listing_cols,
            F.sum("count").alias("copies"),
        )
        .groupBy(*SNAPSHOT_KEY, "previous_date")
        .agg(
            F.sum("copies").alias("products"),
            F.sum("rows").alias("listings"),
            sum_counts_where(is_in_previous_snapshot()).alias("unchanged"),
        )
        .withColumns(
            {
                "status": when(col("previous_date").isNull(), "first")
                .when(
                    2 * col("products") < lag("products").over(history_window),
                    "partial",
                )
                .when(is_stale, "frozen")
                .otherwise("ok"),
                "next_date": lead(load_date).over(history_window),
            }
        )
    )
    is_load_day = col("calendar_day") == load_date
    return (
        loads.withColumn(
            "until", coalesce(date_sub("next_date", 1), latest_date(products))
        )
        .withColumn("calendar_day", explode(sequence(load_date, "until")))
        .select(
            "supermarket",
            col("calendar_day").alias("extracted_date"),
            when(is_load_day, col("products")).otherwise(0).alias("products"),
            when(is_load_day, col("previous_date"))
            .otherwise(load_date)
            .alias("previous_date"),
            when(is_load_day, col("status")).otherwise("missing").alias("status"),
        )
    )
