"""Feature extraction for product names. Supermarkets abbreviate and reorder words, and use different size units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, concat, regexp_replace, trim

from gondola.functions.prices import SIZE_UNITS
from gondola.functions.text import extract_all_matches

# Stop words that some supermarkets include and others omit.
FILLER_WORDS = (
    "a",
    "al",
    "con",
    "de",
    "del",
    "el",
    "en",
    "envase",
    "la",
    "las",
    "los",
    "para",
    "y",
)

# An abbreviation usually keeps at least this many letters.
_ABBREVIATION_LENGTH = 5

_SIZE_PATTERN = rf"(?: [0-9]+)+ ?(?:{'|'.join(SIZE_UNITS)})\z"
_FILLER_PATTERN = rf"(?<!\S)(?:{'|'.join(FILLER_WORDS)})(?: |\z)"


def extract_description(key: Column) -> Column:
    """Strip the trailing pack size and the stop words from a match key."""
    return trim(
        regexp_replace(regexp_replace(key, _SIZE_PATTERN, ""), _FILLER_PATTERN, "")
    )


def extract_name_terms(key: Column) -> Column:
    """Return the distinct words, word prefixes and prefix bigrams of a match key's description."""
    description = extract_description(key)
    prefixes = regexp_replace(description, rf"(\S{{{_ABBREVIATION_LENGTH}}})\S+", "$1")
    bigrams = extract_all_matches(prefixes, r"(?=(\S+ \S+))\S+", 1)
    return array_distinct(
        concat(
            extract_all_matches(description, r"\S+"),
            extract_all_matches(prefixes, r"\S+"),
            bigrams,
        )
    )
