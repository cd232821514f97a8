"""Train a classifier on labelled pairs to predict whether two listings are the same product and pack size.

Every feature is symmetric, so swapping a pair's sides cannot change its score. A regularized logistic
regression on so few features is robust to label noise.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    least,
    length,
    lit,
    log1p,
    size,
    struct,
    try_divide,
)

from gondola.functions.prices import parse_pack_size
from gondola.functions.text import (
    extract_all_matches,
    match_key,
    normalize_whitespace,
    trigrams,
)
from gondola.learning.evaluation import (
    binary_label,
    is_held_out,
    model_path,
    save_metrics,
    get_training_rows,
)
from gondola.learning.names import extract_description
from gondola.operators.execution import materialize
from gondola.sources.warehouse import Warehouse

MODEL = "product_matches"

_MIN_ABBREVIATION_LENGTH = 3


def _parse_listing(name_col: str) -> Column:
    description = extract_description(match_key(name_col))
    pack_size = parse_pack_size(normalize_whitespace(name_col))
    return struct(
        extract_all_matches(description, r"\S+").alias("words"),
        trigrams(description).alias("trigrams"),
        concat(pack_size["size"].cast("string"), pack_size["base_unit"]).alias("size"),
    )


def _count_unmatched_words(words: Column, other_words: Column) -> Column:
    """Count the words that have no exact match, abbreviation or expansion in ``other_words``."""

    def is_abbreviation(short: Column, full: Column) -> Column:
        return (length(short) >= _MIN_ABBREVIATION_LENGTH) & full.startswith(short)

    def has_match(word: Column) -> Column:
        return exists(
            other_words,
            lambda other: (word == other)
            | is_abbreviation(word, other)
            | is_abbreviation(other, word),
        )

    return size(F.filter(words, lambda word: ~has_match(word)))


def with_features(pairs: DataFrame) -> DataFrame:
    """Add a ``features`` array computed from the names and supermarkets of both sides of each pair."""
    left, right = col("left"), col("right")
    unmatched_counts = array(
        _count_unmatched_words(left["words"], right["words"]),
        _count_unmatched_words(right["words"], left["words"]),
    )
    min_unmatched = array_min("odd_words")
    max_unmatched = array_max("odd_words")
    sizes_differ = coalesce(left["size"] != right["size"], lit(False))
    trigram_sets = left["trigrams"], right["trigrams"]
    jaccard = try_divide(
        size(array_intersect(*trigram_sets)), size(array_union(*trigram_sets))
    )
    features = [
        (max_unmatched == 0) & ~sizes_differ,
        (min_unmatched == 0) & ~sizes_differ,
        sizes_differ,
        left["size"].isNull() | right["size"].isNull(),
        log1p(min_unmatched),
        log1p(max_unmatched),
        coalesce(jaccard, lit(0.0)),
        col("left_supermarket") == col("right_supermarket"),
    ]
    return (
        pairs.withColumns(
            {"left": _parse_listing("left_name"), "right": _parse_listing("right_name")}
        )
        .withColumn("odd_words", unmatched_counts)
        .select(
            *pairs.columns,
            array(*(feature.cast("double") for feature in features)).alias("features"),
        )
    )


def _vectorize_features(features_df: DataFrame) -> DataFrame:
    return features_df.withColumn("features", array_to_vector(col("features")))


def predict(model: LogisticRegressionModel | None, features_df: DataFrame) -> DataFrame:
    """Add ``score`` and ``predicted``. Without a model, pairs match if their words and sizes agree."""
    if model is None:
        scored = features_df.withColumn("score", col("features")[0])
    else:
        scored = model.transform(_vectorize_features(features_df)).withColumn(
            "score", vector_to_array(col("probability"))[1]
        )
    return scored.select(
        *features_df.drop("features").columns,
        "score",
        (col("score") >= 0.5).alias("predicted"),
    )


def score_pairs(pairs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train and save the model, record its held-out precision, recall and F1, and score every pair."""
    held_out = is_held_out(least("left_name", "right_name"), "same_product").alias(
        "held_out"
    )
    features_df = materialize(
        with_features(pairs).select("pair_id", "same_product", held_out, "features")
    )
    train_df = get_training_rows(features_df, "same_product").select(
        "features", binary_label("same_product")
    )
    model = None
    if not train_df.isEmpty():
        model = LogisticRegression(regParam=0.005, maxIter=25, tol=1e-4).fit(
            _vectorize_features(train_df)
        )
        model.write().overwrite().save(model_path(warehouse, MODEL))

    scored = predict(model, features_df)
    predicted_positives = count_if("predicted")
    actual_positives = count_if("same_product")
    true_positives = count_if(col("predicted") & col("same_product"))
    metrics = scored.where("held_out").agg(
        count("*").alias("rows"),
        try_divide(true_positives, predicted_positives).alias("precision"),
        try_divide(true_positives, actual_positives).alias("recall"),
        try_divide(2 * true_positives, predicted_positives + actual_positives).alias(
            "f1"
        ),
    )
    save_metrics(warehouse, MODEL, metrics)
    return scored


def score_new_pairs(pairs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add ``score`` and ``predicted`` to pairs of listings, using the saved model."""
    return predict(
        LogisticRegressionModel.load(model_path(warehouse, MODEL)), with_features(pairs)
    )
