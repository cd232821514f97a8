"""Text analysis: tokenize and stem text into the lexemes used to match search terms to products."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    col,
    concat,
    flatten,
    lower,
    regexp_replace,
    size,
    split,
    transform,
    when,
)

from gondola.functions.binding import let
from gondola.functions.spanish import is_stop_word, stem
from gondola.functions.text import (
    WORD_PATTERN,
    extract_all_matches,
    normalize_nfc,
    null_to_empty,
    strip_accents,
)

Tokenizer = Callable[[Column], Column]

# Replaces a stop word in a lexeme array. Stop words are not searchable but still occupy a position.
STOP_WORD_PLACEHOLDER = ""

# Token types from PostgreSQL's text search parser that span more than one alphanumeric run.
_HOST = r"(?:[a-z0-9][a-z0-9_-]*+\.){1,126}[a-z]{2,}+(?![\p{L}\p{Nd}])"
_URL = rf"{_HOST}(?::[0-9]+)?(?:/[^\s\"<>]+)?"
_EMAIL = rf"[a-z0-9][a-z0-9._-]*+@{_HOST}"
_PATH = r"[a-z0-9]++(?:/[a-z0-9]++(?:[._-][a-z0-9]++)*+)++(?![\p{L}\p{Nd}])"
_WORD_PART = r"\p{Nd}*+\p{L}[\p{L}\p{Nd}]*+"
_HYPHENATED = rf"{_WORD_PART}(?:-{_WORD_PART})++"
_NUMBER = r"(?:[+-][0-9]++(?:\.[0-9]++)*+|[0-9]++(?:\.[0-9]++)++)(?:e[+-]?[0-9]+)?"
_COMPOUND_TOKEN = "|".join([_EMAIL, _URL, _PATH, _HYPHENATED, _NUMBER, WORD_PATTERN])


def word_tokens(text: Column) -> Column:
    """Normalize and lowercase the text, then split it into maximal runs of letters and digits."""
    return extract_all_matches(lower(normalize_nfc(null_to_empty(text))), WORD_PATTERN)


def _expand_compound_token(token: Column) -> Column:
    host_and_path = split(token, "(?=/)", 2)
    return (
        when(token.rlike(f"^{_HYPHENATED}$"), array_prepend(split(token, "-"), token))
        .when(
            token.rlike(rf"^{_HOST}(?::[0-9]+)?/"), array_prepend(host_and_path, token)
        )
        .otherwise(array(token))
    )


def compound_tokens(text: Column) -> Column:
    """Tokenize like :func:`word_tokens`, but keep decimals, signed numbers, paths, email addresses and URLs intact.

    A hyphenated word is followed by its parts. A URL is stripped of its scheme and followed by its host and path.
    """
    normalized = regexp_replace(
        lower(normalize_nfc(null_to_empty(text))), r"\b[a-z]++://", " "
    )
    return flatten(
        transform(
            extract_all_matches(normalized, _COMPOUND_TOKEN), _expand_compound_token
        )
    )


TOKENIZERS: dict[str, Tokenizer] = {"words": word_tokens, "compounds": compound_tokens}


def spanish_lexemes(tokens: Column) -> Column:
    """Map each word to its unaccented stem, or to ``STOP_WORD_PLACEHOLDER`` if it is a stop word.

    Other tokens, such as '500g', are left unchanged.
    """

    def to_lexeme(token: Column) -> Column:
        stemmed = let(
            strip_accents(token),
            lambda word: when(is_stop_word(word), STOP_WORD_PLACEHOLDER).otherwise(
                stem(word)
            ),
        )
        return when(token.rlike(r"[^\p{L}-]"), token).otherwise(stemmed)

    return transform(tokens, to_lexeme)


def with_lexemes(products: DataFrame, tokenize: Tokenizer = word_tokens) -> DataFrame:
    """Add a ``lexemes`` array: the unstemmed ``supermarket`` tokens followed by the Spanish lexemes of ``name``.

    Also add ``name_start``, the 1-based position at which the name begins.
    """
    return (
        products.withColumn("lexemes", tokenize(col("supermarket")))
        .withColumn("name_start", size("lexemes") + 1)
        .withColumn(
            "lexemes", concat("lexemes", spanish_lexemes(tokenize(col("name"))))
        )
    )
