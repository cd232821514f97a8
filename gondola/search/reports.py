"""Search analytics: term frequency, catalog coverage and spelling suggestions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    explode,
    lit,
    lower,
    max_by,
    overlay,
    sequence,
)

from gondola.functions.text import (
    is_non_empty,
    tokenize_normalized,
    normalize_whitespace,
)
from gondola.operators.execution import materialize
from gondola.operators.joins import lookup_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import PRODUCT_KEY
from gondola.search.matching import SearchableCatalog

MIN_CORRECTED_LENGTH = 4


def match_counts(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Return each distinct term's search count and its match statistics over active products of all dates."""
    by_product = products.where("is_active").groupBy(*PRODUCT_KEY)
    product_stats = by_product.agg(
        count("*").alias("rows"), F.max("extracted_date").alias("last_date")
    )
    match_stats = (
        SearchableCatalog.of(product_stats)
        .match(searches)
        .groupBy("term")
        .agg(
            F.sum("rows").alias("matched_rows"),
            count("*").alias("products"),
            count_distinct("supermarket").alias("supermarkets"),
            F.max("last_date").alias("last_match_date"),
        )
    )
    search_counts = (
        searches.dropna(subset=["term"])
        .groupBy("term")
        .agg(count_distinct("query_id").alias("searches"))
    )
    return search_counts.join(match_stats, "term", "left").fillna(
        0, ["matched_rows", "products", "supermarkets"]
    )


def best_hits(terms: DataFrame, catalog: SearchableCatalog) -> DataFrame:
    """Return the ``hits`` count, ``best_id`` and ``best_rank`` for each distinct ``term`` with at least one match."""
    by_rank = (
        catalog.match(terms)
        .groupBy("term", "rank")
        .agg(count("*").alias("hits"), F.min("id").alias("id"))
    )
    return by_rank.groupBy("term").agg(
        F.sum("hits").alias("hits"),
        max_by("id", "rank").alias("best_id"),
        F.max("rank").alias("best_rank"),
    )


def frequent_terms(searches: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the terms, normalized for case and whitespace, that account for at least ``min_share`` of all searches."""
    normalized = searches.select(
        "query_id", normalize_whitespace(lower("term")).alias("term")
    ).where(is_non_empty("term"))
    counts = normalized.distinct().groupBy("term").agg(count("*").alias("searches"))
    with_total = counts.withColumn(
        "total_searches", counts.agg(F.sum("searches")).scalar()
    )
    return with_total.where(col("searches") / col("total_searches") >= min_share)


def _splice_word(word_column: str, length: int, replacement: str) -> Column:
    """Replace ``length`` characters of the word, starting at the position in the ``pos`` column."""
    return overlay(word_column, lit(replacement), col("pos"), lit(length))


def _with_edit_patterns(
    words: DataFrame, word_column: str, *patterns: Column
) -> DataFrame:
    positions = sequence(lit(1), F.length(word_column) + 1)
    with_positions = words.withColumn("pos", explode(positions))
    return with_positions.withColumn("pattern", explode(array(*patterns))).drop("pos")


def spelling_suggestions(searches: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest the most frequent word at edit distance 1 for each searched word found in no active product name.

    The join key is a pattern with '?' as a wildcard for the edited character, so only words one edit apart are joined.
    The vocabulary is reduced to the top word per pattern before the join.
    """
    names = products.where("is_active").select("name").distinct()
    vocabulary = materialize(
        names.select(
            explode(array_distinct(tokenize_normalized("name"))).alias("suggestion")
        )
        .groupBy("suggestion")
        .agg(count("*").alias("support"))
    )
    unknown_words = (
        searches.select("query_id", explode(tokenize_normalized("term")).alias("word"))
        .where(
            (F.length("word") >= MIN_CORRECTED_LENGTH) & ~col("word").rlike(r"\p{Nd}")
        )
        .groupBy("word")
        .agg(count_distinct("query_id").alias("searches"))
        .join(vocabulary, col("word") == col("suggestion"), "left_anti")
    )
    sort_order = [desc_nulls_last("support"), "suggestion"]
    vocab_patterns = _with_edit_patterns(
        vocabulary, "suggestion", _splice_word("suggestion", 1, "?"), col("suggestion")
    )
    vocab_patterns = vocab_patterns.where(F.length("pattern") == F.length("suggestion"))
    substitution = _splice_word("word", 1, "?")
    insertion = _splice_word("word", 0, "?")
    deletion = _splice_word("word", 1, "")
    query_patterns = _with_edit_patterns(
        unknown_words, "word", substitution, insertion, deletion
    )
    candidates = lookup_join(
        query_patterns,
        first_per_key(vocab_patterns, ["pattern"], sort_order),
        ["pattern"],
        "left",
    )
    return first_per_key(candidates, ["word"], sort_order).drop("pattern")
