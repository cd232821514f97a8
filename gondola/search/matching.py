"""Join a table of search terms to the products that they match.

Joining on every shared lexeme would pair each term containing 'leche' with each product containing it. Instead, each
branch uses a single join key, its *anchor*: the required lexeme with the lowest document frequency. The candidate
pairs are then filtered and scored row by row, without another shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_remove,
    asc_nulls_first,
    col,
    concat,
    count,
    explode,
    posexplode,
)

from gondola.operators.execution import materialize, estimate_num_tasks
from gondola.operators.joins import lookup_join, salted_join
from gondola.operators.ranking import first_per_key
from gondola.schemas import PRODUCT_KEY
from gondola.search import scoring
from gondola.search.analysis import (
    STOP_WORD_PLACEHOLDER,
    Tokenizer,
    with_lexemes,
    word_tokens,
)
from gondola.search.delivery import join_and_sort_hits
from gondola.search.terms import CONFIGS, lexemes_of, read_terms

# Target task sizes: parsed branches per task, and (branch, product) candidate pairs per task.
BRANCHES_PER_TASK = 20_000
PAIRS_PER_TASK = 250_000

# Anchor for branches with only negated clauses. It joins to every product.
_WILDCARD_ANCHOR = "*"


def _explode_anchors(lexemes: Column) -> Column:
    return explode(
        array_append(
            array_distinct(array_remove(lexemes, STOP_WORD_PLACEHOLDER)),
            _WILDCARD_ANCHOR,
        )
    ).alias("anchor")


@dataclass(frozen=True)
class SearchableCatalog:
    """Analysed products and each anchor's document frequency (``holders``), reusable across :meth:`match` calls."""

    products: DataFrame
    holders: DataFrame
    tokenize: Tokenizer

    @classmethod
    def of(
        cls, products: DataFrame, tokenize: Tokenizer = word_tokens
    ) -> SearchableCatalog:
        """Build a catalog from rows with ``supermarket`` and ``name``. All columns pass through to the matches."""
        return cls.of_analysed(with_lexemes(products, tokenize), tokenize)

    @classmethod
    def of_analysed(
        cls, analysed: DataFrame, tokenize: Tokenizer = word_tokens
    ) -> SearchableCatalog:
        """Build a catalog from rows that already have ``lexemes`` and ``name_start``."""
        products = materialize(analysed)
        doc_freqs = (
            products.select(_explode_anchors(col("lexemes")))
            .groupBy("anchor")
            .agg(count("*").alias("holders"))
        )
        return cls(products, materialize(doc_freqs), tokenize)

    def match(self, terms: DataFrame) -> DataFrame:
        """Return one row per distinct ``term`` and matching product, with its ``rank``."""
        branches = materialize(self._anchored_branches(terms))
        pair_counts = materialize(
            branches.groupBy("anchor").agg(F.sum("holders").alias("pairs"))
        )
        num_tasks = estimate_num_tasks(
            terms.sparkSession,
            pair_counts.agg(F.sum("pairs")).first()[0],
            PAIRS_PER_TASK,
        )
        product_anchors = self.products.select("*", _explode_anchors(col("lexemes")))
        queried_anchors = lookup_join(
            product_anchors, pair_counts, ["anchor"], "left_semi"
        )
        candidates = salted_join(
            queried_anchors,
            branches.drop("holders"),
            ["anchor"],
            pair_counts,
            num_tasks,
        )
        # Deduplicate: when several branches of a term match a product, keep only the first.
        matches = candidates.where(scoring.is_first_match())
        return scoring.with_rank(matches).select(
            *self.products.drop("lexemes", "name_start").columns, "term", "rank"
        )

    def _anchored_branches(self, terms: DataFrame) -> DataFrame:
        """Return each term's distinct branches with their anchors, dropping any that require a lexeme no product has.

        Parsed terms are large, so anchors are selected on a narrow projection and then joined back.
        """
        required_lexemes = lexemes_of(
            F.filter("clauses", lambda clause: ~clause["negated"])
        )
        branches = materialize(
            read_terms(terms, self.tokenize)
            .withColumn("branches", array_distinct(concat(*CONFIGS)))
            .withColumns(
                {
                    config: scoring.build_ranking_inputs(col(config))
                    for config in CONFIGS
                }
            )
            .select("*", posexplode("branches").alias("branch", "clauses"))
            .withColumn("earlier_branches", F.slice("branches", 1, col("branch")))
            .select("term", *CONFIGS, "branch", "clauses", "earlier_branches")
        )
        candidate_anchors = branches.select(
            "term", "branch", _explode_anchors(required_lexemes)
        )
        anchor_freqs = lookup_join(candidate_anchors, self.holders, ["anchor"], "left")
        rarest_anchors = first_per_key(
            anchor_freqs, ["term", "branch"], [asc_nulls_first("holders"), "anchor"]
        )
        anchors = rarest_anchors.where(col("holders").isNotNull()).hint("merge")
        num_tasks = estimate_num_tasks(
            terms.sparkSession, branches.count(), BRANCHES_PER_TASK
        )
        return branches.repartition(num_tasks, "term", "branch").join(
            anchors, ["term", "branch"]
        )


def search(
    terms: DataFrame, products: DataFrame, tokenize: Tokenizer = word_tokens
) -> DataFrame:
    """Return the active product rows, across all dates, that match each distinct ``term``, highest rank first.

    Each product is analysed and matched once, regardless of how many snapshots list it.
    """
    active_products = products.where("is_active")
    matches = SearchableCatalog.of(
        active_products.select(*PRODUCT_KEY).distinct(), tokenize
    ).match(terms)
    return join_and_sort_hits(active_products, matches, PRODUCT_KEY)
