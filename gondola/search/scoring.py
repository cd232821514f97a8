"""Match predicates and relevance scoring for (term, product) pairs.

The expressions expect joined rows with a product's ``lexemes`` and ``name_start`` from
:func:`gondola.search.analysis.with_lexemes`, and branches from :func:`gondola.search.terms.read_terms`. Large
expressions are cached per process, because streaming jobs reuse them in every micro-batch.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_remove,
    arrays_overlap,
    col,
    exists,
    exp,
    flatten,
    forall,
    get,
    lit,
    sequence,
    size,
    sqrt,
    struct,
    when,
)

from gondola.search.terms import CONFIGS, lexemes_of

RANK_DECIMALS = 6

# Weight of an occurrence by field: 'A' for the supermarket name, 'B' for the product name.
WEIGHTS = {"A": 1.0, "B": 0.4}

# The sum of 1/j**2 over all j, used to normalize a lexeme's score to at most its weight.
_SERIES_LIMIT = 1.64493406685


def _lexeme_at(pos: Column) -> Column:
    return get("lexemes", pos - 1)


def _weight_at(pos: Column) -> Column:
    return when(pos < col("name_start"), WEIGHTS["A"]).otherwise(WEIGHTS["B"])


def _positions() -> Column:
    return sequence(lit(1), size("lexemes"))


def _contains_phrase(words: Column) -> Column:
    def starts_at(pos: Column) -> Column:
        offset = pos - words[0]["pos"]
        return forall(
            words,
            lambda word: word["lexeme"].eqNullSafe(_lexeme_at(word["pos"] + offset)),
        )

    return array_contains("lexemes", words[0]["lexeme"]) & (
        (size(words) == 1) | exists(_positions(), starts_at)
    )


def _matches_branch(branch: Column) -> Column:
    """Return whether the product matches every positive clause of the branch and none of its negated clauses."""
    return forall(
        branch, lambda clause: _contains_phrase(clause["words"]) != clause["negated"]
    )


@cache
def is_first_match() -> Column:
    """Return whether the product matches the branch in ``clauses`` and none of the term's ``earlier_branches``."""
    return _matches_branch(col("clauses")) & ~exists(
        "earlier_branches", _matches_branch
    )


def build_ranking_inputs(branches: Column) -> Column:
    """Build the struct that :func:`with_rank` needs for one configuration. Negated lexemes score like any other."""
    query_lexemes = lexemes_of(flatten(branches))
    return struct(
        query_lexemes.alias("wanted"),
        ((size(query_lexemes) == 1) | (size(branches) > 1)).alias("by_frequency"),
    )


@cache
def _find_hit_positions(config: str) -> Column:
    """Return the positions of the configuration's query lexemes in the product, or null if there are none."""
    query_lexemes = col(config)["wanted"]
    hit_positions = F.filter(
        _positions(), lambda pos: array_contains(query_lexemes, _lexeme_at(pos))
    )
    return when(arrays_overlap(query_lexemes, "lexemes"), hit_positions)


def _frequency_score(hit_positions: Column, query_lexemes: Column) -> Column:
    """Average the summed occurrence weights over the query lexemes, scaling each lexeme's j-th occurrence by 1/j**2."""

    def add_occurrence(acc: Column, pos: Column) -> Column:
        j = pos - size(array_remove(F.slice("lexemes", 1, pos), _lexeme_at(pos)))
        return acc + _weight_at(pos) / j / j

    return (
        aggregate(hit_positions, lit(0.0), add_occurrence)
        / _SERIES_LIMIT
        / size(query_lexemes)
    )


def _proximity_score(hit_positions: Column) -> Column:
    """Combine the scores of all pairs of occurrences of different lexemes by noisy-OR. Closer pairs score higher."""

    def pair_complement(left_pos: Column, right_pos: Column) -> Column:
        distance_penalty = 1.005 + 0.05 * exp((right_pos - left_pos) / 1.5 - 2)
        pair_score = sqrt(
            _weight_at(left_pos) * _weight_at(right_pos) / distance_penalty
        )
        return when(
            (left_pos < right_pos) & (_lexeme_at(left_pos) != _lexeme_at(right_pos)),
            1 - pair_score,
        ).otherwise(1.0)

    def multiply_complements(acc: Column, left_pos: Column) -> Column:
        return aggregate(
            hit_positions,
            acc,
            lambda inner_acc, right_pos: inner_acc
            * pair_complement(left_pos, right_pos),
        )

    return 1 - aggregate(hit_positions, lit(1.0), multiply_complements)


@cache
def _score_config(config: str) -> Column:
    ranking_inputs = col(config)
    hit_positions = col(f"{config}_hits")
    return (
        when(hit_positions.isNull(), 0.0)
        .when(
            ranking_inputs["by_frequency"],
            _frequency_score(hit_positions, ranking_inputs["wanted"]),
        )
        .otherwise(_proximity_score(hit_positions))
    )


def with_rank(matches: DataFrame) -> DataFrame:
    """Add ``rank`` to rows that have one :func:`build_ranking_inputs` column named after each configuration.

    The rank is the sum of both configurations' scores, regardless of which one matched.
    """
    hit_columns = {f"{config}_hits": _find_hit_positions(config) for config in CONFIGS}
    return (
        matches.withColumns(hit_columns)
        .withColumn("rank", F.round(sum(map(_score_config, CONFIGS)), RANK_DECIMALS))
        .drop(*hit_columns)
    )
