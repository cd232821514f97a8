"""Persisted inverted index with one posting per lexeme occurrence in each published product row.

Once a warehouse has an index, every promotion refreshes the date partitions it wrote. Inactive rows are indexed too,
so deactivating a product does not require a refresh.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    every,
    lit,
    map_from_arrays,
    map_keys,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    unix_date,
    when,
)

from gondola.functions.binding import let
from gondola.functions.text import extract_all_matches
from gondola.operators.execution import materialize, estimate_num_tasks
from gondola.operators.joins import lookup_join, compute_per_distinct_key
from gondola.schemas import PRODUCT_KEY
from gondola.search.analysis import (
    STOP_WORD_PLACEHOLDER,
    TOKENIZERS,
    Tokenizer,
    with_lexemes,
    word_tokens,
)
from gondola.search.delivery import join_and_sort_hits
from gondola.search.matching import SearchableCatalog
from gondola.search.terms import clause_rows
from gondola.sources.files import Folder
from gondola.sources.warehouse import Warehouse

# Maximum number of query lexemes to push down as a scan filter. Pushdown skips most of each sorted index file.
MAX_FILTER_LEXEMES = 200

# Target bytes of supermarket and product names per task when sorting and writing postings.
TEXT_BYTES_PER_TASK = 8 << 20

# Target number of distinct products per task when aggregating postings.
PRODUCTS_PER_TASK = 25_000

# Parquet evaluates an IN list value by value up to this length; longer lists fall back to a min/max range check.
_VALUES_PER_LIST = 10


def postings(products: DataFrame, tokenize: Tokenizer = word_tokens) -> DataFrame:
    """Build postings for both active and inactive product rows, clustered by date.

    Each distinct product is analysed once, and rows are shuffled before being exploded into postings. Lexemes contain
    no spaces, so they are shuffled as one space-delimited string, which is far smaller than an array.
    """
    analysed = compute_per_distinct_key(
        products, PRODUCT_KEY, lambda distinct_df: with_lexemes(distinct_df, tokenize)
    )
    text_bytes = products.agg(
        F.sum(octet_length(concat_ws(" ", *PRODUCT_KEY)))
    ).first()[0]
    pos = col("place") + 1
    weight = when(pos < col("name_start"), "A").otherwise("B")
    return (
        analysed.select(
            "id",
            "extracted_date",
            array_join("lexemes", " ").alias("lexemes"),
            "name_start",
        )
        .repartitionByRange(
            estimate_num_tasks(products.sparkSession, text_bytes, TEXT_BYTES_PER_TASK),
            "extracted_date",
            "id",
        )
        .select("*", posexplode(split("lexemes", " ")).alias("place", "lexeme"))
        .where(col("lexeme") != STOP_WORD_PLACEHOLDER)
        .select(
            "id", pos.alias("pos"), "lexeme", weight.alias("weight"), "extracted_date"
        )
    )


def _get_settings_folder(warehouse: Warehouse) -> Folder:
    """Return the folder of '<number>-<tokens>' marker files. The latest marker names the index's tokenizer."""
    return warehouse.search_index.folder / "_tokens"


def has_index(warehouse: Warehouse) -> bool:
    """Return whether the warehouse has a search index."""
    return warehouse.search_index.folder.exists()


def get_index_tokenizer(warehouse: Warehouse) -> Tokenizer:
    """Return the tokenizer that the stored index was built with."""
    markers = _get_settings_folder(warehouse).names()
    return TOKENIZERS[markers[-1].partition("-")[2]] if markers else word_tokens


def refresh_index(warehouse: Warehouse, dates: Collection[date]) -> None:
    """Reindex the published products for the given dates, leaving other date partitions untouched."""
    if dates:
        postings_df = postings(
            warehouse.prod_products.read(dates), get_index_tokenizer(warehouse)
        )
        warehouse.search_index.overwrite(postings_df, dates, is_clustered=True)


def rebuild_index(
    warehouse: Warehouse, products: DataFrame, tokens: str = "words"
) -> None:
    """Rebuild the whole index from ``products``. Later refreshes and searches use the tokenizer named by ``tokens``."""
    postings_df = postings(products, TOKENIZERS[tokens])
    warehouse.search_index.overwrite(
        postings_df, warehouse.search_index.dates(), is_clustered=True
    )
    _get_settings_folder(warehouse).mark(
        f"{len(_get_settings_folder(warehouse).names()):06}-{tokens}"
    )


def lexeme_statistics(index: DataFrame) -> DataFrame:
    """Return the document frequency and total occurrence count per date and lexeme."""
    return index.groupBy("extracted_date", "lexeme").agg(
        count_distinct("id").alias("products"), count("*").alias("occurrences")
    )


def filter_postings_by_lexemes(index: DataFrame, lexemes: DataFrame) -> DataFrame:
    """Filter the index to the postings of the given distinct lexemes."""
    values = [row.lexeme for row in lexemes.take(MAX_FILTER_LEXEMES + 1)]
    if len(values) > MAX_FILTER_LEXEMES:
        return lookup_join(index, lexemes, ["lexeme"], "left_semi")
    chunks = (
        values[start : start + _VALUES_PER_LIST]
        for start in range(0, len(values), _VALUES_PER_LIST)
    )
    return index.where(reduce(or_, map(col("lexeme").isin, chunks), lit(False)))


def _profiles(relevant: DataFrame) -> DataFrame:
    """Encode each product row's postings as a compact ``profile`` string, such as '1Asur 2Blech'.

    Rows with the same query lexemes at the same positions share a profile, as do all daily rows of a product.
    """
    encoded_postings = sort_array(
        collect_list(concat(col("pos").cast("string"), "weight", "lexeme"))
    )
    return relevant.groupBy("id").agg(
        array_join(encoded_postings, " ").alias("profile")
    )


def _with_profile_lexemes(profiles: DataFrame) -> DataFrame:
    """Decode each ``profile`` into ``lexemes`` and ``name_start`` columns."""

    def extract_positions(weights: str) -> Column:
        return extract_all_matches("profile", rf"(?:^| )([0-9]+)[{weights}]", 1).cast(
            "array<int>"
        )

    def to_dense_array(lexeme_by_pos: Column) -> Column:
        positions = sequence(
            lit(1), coalesce(array_max(map_keys(lexeme_by_pos)), lit(1))
        )
        return transform(
            positions,
            lambda pos: coalesce(
                try_element_at(lexeme_by_pos, pos), lit(STOP_WORD_PLACEHOLDER)
            ),
        )

    lexemes = let(
        map_from_arrays(
            extract_positions("AB"),
            extract_all_matches("profile", "[0-9]+[AB]([^ ]+)", 1),
        ),
        to_dense_array,
    )
    name_start = coalesce(array_max(extract_positions("A")), lit(0)) + 1
    return profiles.select(
        "profile", lexemes.alias("lexemes"), name_start.alias("name_start")
    )


def _load_all_postings(warehouse: Warehouse) -> DataFrame:
    """Read the stored index, computing postings on the fly for dates that are not indexed."""
    index = warehouse.search_index.read()
    if unindexed_dates := set(warehouse.prod_products.dates()).difference(
        warehouse.search_index.dates()
    ):
        return index.unionByName(
            postings(
                warehouse.prod_products.read(unindexed_dates),
                get_index_tokenizer(warehouse),
            )
        )
    return index


def _filter_postings_by_products(index: DataFrame, products: DataFrame) -> DataFrame:
    """Semi-join the index to ``products`` on ``id``. With a shuffle hash join, each task holds only its own ids."""
    num_tasks = estimate_num_tasks(
        products.sparkSession, products.count(), PRODUCTS_PER_TASK
    )
    return index.join(
        products.select("id").repartition(num_tasks, "id").hint("shuffle_hash"),
        "id",
        "left_semi",
    )


def _get_candidates_with_profiles(
    products: DataFrame, index: DataFrame, clauses: DataFrame
) -> DataFrame:
    """Return the product rows that may match the clauses, with their ``profile``."""
    profiles = _profiles(
        filter_postings_by_lexemes(
            index, materialize(clauses.select("lexeme").distinct())
        )
    )
    # A branch with only negated clauses also matches products that contain none of the query lexemes.
    negated_branches = (
        clauses.groupBy("term", "config", "branch")
        .agg(every("negated").alias("all"))
        .where("all")
    )
    return products.join(
        profiles, "id", "inner" if negated_branches.isEmpty() else "left"
    ).fillna("", ["profile"])


class IndexedMatches(NamedTuple):
    """Active product ``rows`` with their ``profile``, and the term-to-profile ``matches`` with their ``rank``."""

    rows: DataFrame
    matches: DataFrame


def match_index(
    warehouse: Warehouse, terms: DataFrame, *aggregations: Column
) -> IndexedMatches:
    """Match terms against the stored postings of their lexemes.

    If ``aggregations`` are given, each product is first aggregated to one row. All rows of a product have the same
    postings, so only those of the first published row (the lowest id) are used.
    """
    tokenize = get_index_tokenizer(warehouse)
    clauses = materialize(clause_rows(terms, tokenize))
    products = warehouse.prod_products.read().where("is_active")
    index = _load_all_postings(warehouse)
    if aggregations:
        products = materialize(
            products.groupBy(*PRODUCT_KEY).agg(F.min("id").alias("id"), *aggregations)
        )
        index = _filter_postings_by_products(index, products)
    products = materialize(_get_candidates_with_profiles(products, index, clauses))
    profile_catalog = SearchableCatalog.of_analysed(
        _with_profile_lexemes(products.select("profile").distinct()), tokenize
    )
    return IndexedMatches(products, profile_catalog.match(clauses))


def search_index(warehouse: Warehouse, terms: DataFrame) -> DataFrame:
    """Return the same result as :func:`gondola.search.matching.search`, using the index instead of product text."""
    products, matches = match_index(warehouse, terms)
    return join_and_sort_hits(products, matches, ["profile"])


def best_indexed_hits(warehouse: Warehouse, terms: DataFrame) -> DataFrame:
    """Return the ``hits`` count and top hit per distinct ``term``, chosen by rank, latest date, supermarket and name.

    Each profile is pre-aggregated to its row count and top row before being joined to the terms.
    """
    age = (-unix_date("extracted_date")).alias("age")
    latest_row = F.min(struct(age, "id", "extracted_date", "price")).alias("newest")
    products, matches = match_index(
        warehouse, terms, count("*").alias("rows"), latest_row
    )
    best_row = F.min(
        struct(
            "newest.age", "supermarket", "name", "newest.extracted_date", "newest.price"
        )
    )
    profile_stats = products.groupBy("profile").agg(
        F.sum("rows").alias("rows"), best_row.alias("row")
    )
    term_stats = (
        lookup_join(matches, profile_stats, ["profile"])
        .groupBy("term")
        .agg(
            F.sum("rows").alias("hits"),
            F.min(struct(-col("rank"), "row"))["row"].alias("best"),
            F.max("rank").alias("rank"),
        )
    )
    results = (
        terms.select("term")
        .dropna()
        .distinct()
        .join(term_stats, "term", "left")
        .fillna(0, ["hits"])
    )
    return results.select(
        "term",
        "hits",
        "best.name",
        "best.supermarket",
        "best.extracted_date",
        "best.price",
        "rank",
    )
