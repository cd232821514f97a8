"""Predict which products change their price overnight, so that their pages can be refreshed first."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    date_add,
    datediff,
    floor,
    lag,
    least,
    lit,
    log,
    signum,
    struct,
    try_divide,
    weekday,
    when,
)

from gondola.analytics.history import with_previous_price, product_history_window
from gondola.functions.prices import parse_discount_percent, is_offer, ratio
from gondola.learning.evaluation import binary_label, model_path, save_metrics
from gondola.operators.execution import materialize, union_all
from gondola.operators.joins import lookup_join
from gondola.operators.snapshots import latest_date, latest_snapshots
from gondola.schemas import LISTING_KEY, PRODUCT_KEY
from gondola.sources.warehouse import Warehouse

MODEL = "price_changes"

# Each tuple is crossed into one categorical feature. Supermarkets tend to reprice on the same weekdays, promotions
# run for fixed durations, and an extreme price jump indicates a misread price that will revert.
_FEATURE_CROSSES = (
    ("supermarket",),
    ("supermarket", "weekday"),
    ("was_cut",),
    ("was_cut", "weekday"),
    ("was_cut", "price_age"),
    ("last_step",),
)
_NUM_FEATURES = 1 << 13
_MAX_AGE_DAYS = 15
_SCORE_BINS = 10_000


def build_examples(products: DataFrame, *extra_cols: str) -> DataFrame:
    """Return offers that also had an offer the day before, with a ``changed`` label and raw features in ``clues``.

    Features use only the supermarket, the date and the product's earlier rows, to avoid target leakage.
    """
    day = col("extracted_date")
    history_window = product_history_window()
    preceding_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    log_change = log(ratio(col("price"), col("previous_price")))
    last_change_date = F.max(when(col("changed"), day)).over(preceding_window)
    features_df = (
        with_previous_price(products.where(is_offer()))
        .withColumn("changed", col("price") != col("previous_price"))
        .withColumns(
            {
                "weekday": weekday(day),
                "was_cut": lag(
                    parse_discount_percent("discount_value").isNotNull()
                ).over(history_window),
                "last_step": lag(
                    signum(log_change) * when(F.abs(log_change) > 1, 2).otherwise(1)
                ).over(history_window),
                "price_age": least(datediff(day, last_change_date), lit(_MAX_AGE_DAYS)),
            }
        )
    )
    raw_features = struct(
        *dict.fromkeys(name for cross in _FEATURE_CROSSES for name in cross)
    )
    consecutive_df = features_df.where(datediff(day, "previous_date") == 1)
    return consecutive_df.select(
        "id", *PRODUCT_KEY, day, *extra_cols, "changed", raw_features.alias("clues")
    )


def _with_features(examples: DataFrame) -> DataFrame:
    terms = (
        concat_ws(" ", lit("/".join(cross)), *(f"clues.{name}" for name in cross))
        for cross in _FEATURE_CROSSES
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    return hashing_tf.transform(examples.withColumn("terms", array(*terms)))


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression to the examples, or return ``None`` if there are none.

    Examples with the same features and label are aggregated into one weighted row, so the cost of fitting
    barely grows with the history.
    """
    weighted_df = materialize(examples.groupBy("clues", "changed").count())
    num_examples = weighted_df.agg(F.sum("count")).first()[0]
    if not num_examples:
        return None
    regression = LogisticRegression(
        weightCol="count",
        regParam=5 / num_examples,
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    return regression.fit(
        _with_features(weighted_df).select("features", "count", binary_label("changed"))
    )


def predict(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Replace ``clues`` with the ``probability`` of a price change, which defaults to 0.5 without a model."""
    if model is None:
        return examples.drop("clues").withColumn("probability", lit(0.5))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(_with_features(examples)).select(
        *examples.drop("clues").columns, probability
    )


def area_under_curve(scored: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, computed from a fixed number of score bins. Ties count as half."""
    changed = col("changed")
    unchanged = col("unchanged")
    bins = scored.groupBy(floor(col("probability") * _SCORE_BINS).alias("bin")).agg(
        count_if(changed).cast("double").alias("changed"),
        count_if(~changed).cast("double").alias("unchanged"),
    )
    negatives_below = F.sum(unchanged).over(Window.orderBy("bin")) - unchanged / 2
    return bins.withColumn("wins", changed * negatives_below).agg(
        F.sum(changed + unchanged).cast("long").alias("rows"),
        try_divide(F.sum("wins"), F.sum(changed) * F.sum(unchanged)).alias(
            "area_under_curve"
        ),
    )


def predict_changes(
    products: DataFrame, warehouse: Warehouse, test_days: int = 7
) -> DataFrame:
    """Train and save the model on all but the last ``test_days`` days, then score those days and record the AUC.

    If a product has several offers on a test day, each one is scored.
    """
    is_test = datediff(latest_date(products), "extracted_date") < test_days
    examples = materialize(
        build_examples(products, "previous_price").withColumn("is_test", is_test)
    )
    model = train(examples.where(~col("is_test")))
    if model is not None:
        model.write().overwrite().save(model_path(warehouse, MODEL))

    test_df = lookup_join(
        products.where(is_offer() & is_test),
        examples.where("is_test").drop("id"),
        LISTING_KEY,
    )
    changed = (col("price") != col("previous_price")).alias("changed")
    scored = predict(
        model, test_df.select("id", *PRODUCT_KEY, "extracted_date", changed, "clues")
    )
    save_metrics(warehouse, MODEL, area_under_curve(scored))
    return scored


def forecast(
    products: DataFrame, model: LogisticRegressionModel | None = None
) -> DataFrame:
    """Return the ``probability`` that each current offer's price changes by the next day, ``forecast_date``.

    If no ``model`` is given, one is trained on the full history.
    """
    current_offers = latest_snapshots(products).where(is_offer())
    next_day_offers = current_offers.withColumn(
        "extracted_date", date_add("extracted_date", 1)
    )
    is_forecast = col("is_forecast")
    extended_history = union_all(
        [products, next_day_offers.withColumn("is_forecast", lit(True))]
    )
    examples = materialize(build_examples(extended_history, "is_forecast"))
    scored = predict(
        model or train(examples.where(is_forecast.isNull())),
        examples.where(is_forecast),
    )
    return scored.select(
        "id", *PRODUCT_KEY, col("extracted_date").alias("forecast_date"), "probability"
    )


def load_model(warehouse: Warehouse) -> LogisticRegressionModel:
    """Load the model saved by :func:`predict_changes`."""
    return LogisticRegressionModel.load(model_path(warehouse, MODEL))
