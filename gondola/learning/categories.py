"""Classify products into categories by name, using naive Bayes over word unigrams and bigrams."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, avg, col, count, desc, get, lit, when

from gondola.feeds.impressions import UNKNOWN_CATEGORY
from gondola.functions.text import is_non_empty, match_key
from gondola.learning.evaluation import (
    is_held_out,
    model_path,
    save_metrics,
    get_training_rows,
)
from gondola.learning.names import extract_name_terms
from gondola.operators.execution import materialize
from gondola.operators.ranking import first_per_key
from gondola.sources.warehouse import Warehouse

MODEL_NAME = "product_categories"

_NUM_FEATURES = 1 << 16


def build_labelled_names(raw_products: DataFrame) -> DataFrame:
    """Return each distinct name with its most frequent known category as ``label`` and a ``held_out`` flag."""
    category = col("extracted_category")
    label = when(~category.isin("", UNKNOWN_CATEGORY), category).alias("label")
    grouped = (
        raw_products.where(is_non_empty("name"))
        .select("name", label)
        .groupBy("name", "label")
    )
    names = first_per_key(
        grouped.agg(count("label").alias("votes")), ["name"], [desc("votes"), "label"]
    )
    return names.select("name", "label", is_held_out("name", "label").alias("held_out"))


def with_features(names: DataFrame) -> DataFrame:
    """Add a ``features`` vector of hashed terms from the ``name`` column."""
    terms_df = names.withColumn("key", match_key("name")).withColumn(
        "terms", extract_name_terms(col("key"))
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(terms_df).select(*names.columns, "features")


def predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    """Replace ``features`` with the ``predicted`` category and the model's ``confidence``."""
    indexer, classifier = model.stages
    return classifier.transform(features_df).select(
        *features_df.drop("features").columns,
        get(lit(list(indexer.labelsArray[0])), col("prediction").cast("int")).alias(
            "predicted"
        ),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def classify_names(raw_products: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save the model, record its held-out accuracy, and predict a category for every name."""
    features_df = materialize(with_features(build_labelled_names(raw_products)))
    train_df = get_training_rows(features_df, "label")
    if train_df.isEmpty():
        null_predictions = {
            "predicted": lit(None).cast("string"),
            "confidence": lit(None).cast("double"),
        }
        return features_df.drop("features").withColumns(null_predictions)
    stages = [
        StringIndexer(inputCol="label", outputCol="class"),
        NaiveBayes(labelCol="class", smoothing=0.01),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    model.write().overwrite().save(model_path(warehouse, MODEL_NAME))

    predictions = predict(model, features_df)
    is_correct = (col("predicted") == col("label")).cast("double")
    metrics = predictions.where("held_out").agg(
        count("*").alias("rows"), avg(is_correct).alias("accuracy")
    )
    save_metrics(warehouse, MODEL_NAME, metrics)
    return predictions


def classify_new_names(names: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``predicted`` and ``confidence`` to rows with a ``name``, using the saved model."""
    return predict(
        PipelineModel.load(model_path(warehouse, MODEL_NAME)), with_features(names)
    )
