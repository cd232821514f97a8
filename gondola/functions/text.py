"""Unicode-aware text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    java_method,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substr,
    trim,
    upper,
    when,
)

# The code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WORD_PATTERN = r"[\p{L}\p{Nd}]+"

# Matches any word separator other than a single space.
_IRREGULAR_SEPARATOR_PATTERN = r"[^\p{L}\p{Nd}](?:[^\p{L}\p{Nd}]+|(?<! ))"

# Spark has no Unicode normalization function, but it bundles ICU for its collations.
_NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def or_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor empty. Never returns null."""
    return null_to_empty(text) != ""


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. ``trim`` would leave tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def remove_whitespace(text: Column | str) -> Column:
    """Remove all whitespace."""
    return regexp_replace(text, r"(?U)\s+", "")


def normalize_whitespace(text: Column | str) -> Column:
    """Strip the text and collapse each run of whitespace into a single space."""
    return regexp_replace(strip(text), r"(?U)\s+", " ")


def join_non_blank(separator: str, *parts: Column | str) -> Column:
    """Join the stripped parts, skipping null and blank ones."""
    return concat_ws(separator, *(or_null(strip(part)) for part in parts))


def sentence_case(text: Column) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return concat(upper(left(text, lit(1))), lower(substr(text, lit(2))))


def _has_non_ascii(text: Column) -> Column:
    return octet_length(text) > length(text)


def _normalize_unicode(method: str, text: Column) -> Column:
    compatibility_forms = lit(False)
    return java_method(lit(_NORMALIZER_CLASS), lit(method), text, compatibility_forms)


def normalize_nfc(text: Column) -> Column:
    """Normalize the text to Unicode NFC."""
    return when(_has_non_ascii(text), _normalize_unicode("compose", text)).otherwise(
        text
    )


def strip_accents(text: Column) -> Column:
    """Decompose the text to NFD and remove combining marks, so 'ñ' becomes 'n'."""
    unaccented = regexp_replace(_normalize_unicode("decompose", text), r"\p{M}+", "")
    return when(_has_non_ascii(text), unaccented).otherwise(text)


def extract_first_match(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match, or null if there is no match.

    ``regexp_extract`` returns '' instead, and casting that incurs the overhead of an exception.
    """
    return get(extract_all_matches(text, pattern, group), 0)


def extract_all_matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract a capture group from every match of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def tokenize_normalized(text: Column | str) -> Column:
    """Split the text into lowercase, unaccented alphanumeric tokens."""
    return extract_all_matches(strip_accents(lower(text)), WORD_PATTERN)


def match_key(name: Column | str) -> Column:
    """Normalize a product name into a match key that ignores differences in case, accents and separators."""
    return trim(
        regexp_replace(strip_accents(lower(name)), _IRREGULAR_SEPARATOR_PATTERN, " ")
    )


def trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of the text, padded with one space at each end."""
    return array_distinct(
        extract_all_matches(concat(lit(" "), text, lit(" ")), r"(?s)(?=(...)).", 1)
    )
