"""Estimate a product's usual (median) price from its name and supermarket.

Product type, brand, pack size and supermarket have multiplicative effects on price, so the model is log-linear.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from gondola.functions.prices import is_offer, parse_pack_size
from gondola.functions.text import match_key, normalize_whitespace
from gondola.learning.evaluation import (
    is_held_out,
    model_path,
    save_metrics,
    get_training_rows,
)
from gondola.learning.names import extract_name_terms
from gondola.operators.execution import materialize
from gondola.operators.medians import median_prices
from gondola.schemas import PRODUCT_KEY
from gondola.sources.warehouse import Warehouse

MODEL = "usual_prices"

# Typical pack size per base unit. Sizes are encoded relative to it, so a missing size is treated as typical.
TYPICAL_SIZES = {"g": 400, "ml": 750, "ud": 24}

_NUM_FEATURES = 1 << 16

# Pack size is encoded as the number of steps, of about 5% each, above or below the typical size.
_STEPS_PER_LOG_UNIT = 20

# Logarithms of the minimum and maximum price that the tables can store.
_LOG_PRICE_RANGE = (math.log(0.01), math.log(1e8))


def compute_median_prices(products: DataFrame) -> DataFrame:
    """Return each product's median offer price (null if it has no offers) and a ``held_out`` flag."""
    price = when(is_offer(), col("price")).alias("price")
    histogram = (
        products.select(*PRODUCT_KEY, price)
        .groupBy(*PRODUCT_KEY, "price")
        .agg(count("price").alias("count"))
    )
    medians = median_prices(histogram, PRODUCT_KEY).select(
        *PRODUCT_KEY, col("median_price").alias("usual_price")
    )
    return medians.withColumn("held_out", is_held_out("name", "usual_price"))


def _clamp(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))


def with_features(products: DataFrame) -> DataFrame:
    """Add a ``features`` vector computed from the ``supermarket`` and ``name`` columns."""
    pack_size = parse_pack_size(normalize_whitespace("name"))
    typical_size = coalesce(
        *(
            when(pack_size["base_unit"] == unit, size)
            for unit, size in TYPICAL_SIZES.items()
        )
    )
    size_steps = (
        _clamp(coalesce(log(pack_size["size"] / typical_size), lit(0.0)), -10.0, 10.0)
        * _STEPS_PER_LOG_UNIT
    )
    size_token = when(col("steps") > 0, "@larger").otherwise("@smaller")
    terms = concat(
        extract_name_terms(col("key")),
        array(concat(lit("@at "), "supermarket")),
        array_repeat(size_token, F.round(F.abs("steps")).cast("int")),
    )
    terms_df = products.withColumns(
        {"key": match_key("name"), "steps": size_steps}
    ).withColumn("terms", terms)
    hashed_df = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    ).transform(terms_df)
    return hashed_df.select(*products.columns, "features")


def predict(model: LinearRegressionModel, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``estimated_price``."""
    estimate = exp(_clamp(col("prediction"), *_LOG_PRICE_RANGE))
    return model.transform(features_df).select(
        *features_df.drop("features").columns, estimate.alias("estimated_price")
    )


def estimate_prices(products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save the model, record its held-out error against a median baseline, and estimate every price."""
    features_df = materialize(with_features(compute_median_prices(products)))
    train_df = get_training_rows(features_df, "usual_price").withColumn(
        "label", log("usual_price")
    )
    num_rows, median_log_price = train_df.agg(
        count("*"), percentile_approx("label", 0.5)
    ).first()
    if not num_rows:
        return features_df.drop("features").withColumn(
            "estimated_price", lit(None).cast("double")
        )
    # The regularization penalty has the weight of one training row, so its effect shrinks as the data grows.
    regression = LinearRegression(
        regParam=1 / num_rows, standardization=False, maxIter=40, tol=1e-4
    )
    model = regression.fit(train_df)
    model.write().overwrite().save(model_path(warehouse, MODEL))

    predictions = predict(model, features_df)
    metrics = predictions.where("held_out").agg(
        count("*").alias("rows"),
        avg(F.abs(log("estimated_price") - log("usual_price"))).alias("mean_log_error"),
        avg(F.abs(median_log_price - log("usual_price"))).alias(
            "mean_log_error_of_median"
        ),
    )
    save_metrics(warehouse, MODEL, metrics)
    return predictions


def estimate_new_listing_prices(listings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``estimated_price`` to rows with a ``supermarket`` and a ``name``, using the saved model."""
    return predict(
        LinearRegressionModel.load(model_path(warehouse, MODEL)),
        with_features(listings),
    )
