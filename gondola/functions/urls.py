"""URL expressions. These use regexes because ``parse_url`` fails on paths that contain spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_encode,
    when,
)

from gondola.functions.binding import let

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = rf"(?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+"
_URL_PARTS_PATTERN = rf"(?s)^({_ORIGIN_PATTERN})([^?#]*)(.*)"
_DOT_SEGMENT_PATTERN = rf"^{_ORIGIN_PATTERN}(?=/)[^?#]*/\.\.?(?:[/?#]|\z)"


def path_segment(url: Column | str, position: int) -> Column:
    """Return the non-empty path segment at the 1-based ``position``, without decoding it, or '' if there is none."""
    return regexp_extract(
        url, rf"^{_ORIGIN_PATTERN}/*+(?:[^/?#]++/++){{{position - 1}}}([^/?#]+)", 1
    )


def strip_fragment(url: Column) -> Column:
    """Remove the URL's '#' fragment."""
    return substring_index(url, "#", 1)


def _remove_dot_segments(url: Column) -> Column:
    origin, path, query_and_fragment = (
        regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A trailing dot segment refers to a directory, so the result keeps a trailing slash.
    segments = split(substr(regexp_replace(path, r"/\.\.?\z", "$0/"), lit(2)), "/")
    normalized_url = concat(
        origin, aggregate(segments, lit(""), apply_segment), query_and_fragment
    )
    return when(url.rlike(_DOT_SEGMENT_PATTERN), normalized_url).otherwise(url)


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the ``base`` URL, following RFC 3986 section 5.2."""
    origin = regexp_extract(base, _URL_PARTS_PATTERN, 1)
    directory = regexp_extract(base, rf"^{_ORIGIN_PATTERN}([^?#]*)/", 1)
    base_prefix = (
        when(href.rlike(f"^{_SCHEME_PATTERN}"), "")
        .when(href.startswith("//"), regexp_extract(base, f"^{_SCHEME_PATTERN}", 0))
        .when(href.startswith("/"), origin)
        .when(href.startswith("?"), regexp_extract(base, r"^[^?#]*", 0))
        .when(href.startswith("#") | (href == ""), strip_fragment(base))
        .otherwise(concat(origin, directory, lit("/")))
    )
    return let(concat(base_prefix, href), _remove_dot_segments)


def form_encode(text: Column) -> Column:
    """Encode a query parameter: '+' for a space, and %XX for bytes other than letters, digits and _.-~."""
    encoded = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(encoded, lit("%7E"), lit("~"))


def full_url(url: Column, params: Column) -> Column:
    """Build a request's canonical URL by sorting, encoding and appending its ``(param, val)`` pairs."""
    pairs = transform(
        params,
        lambda pair: struct(
            *(
                coalesce(pair[field], lit("None")).alias(field)
                for field in ("param", "val")
            )
        ),
    )
    encoded = transform(
        sort_array(pairs),
        lambda pair: concat(
            form_encode(pair["param"]), lit("="), form_encode(pair["val"])
        ),
    )
    return when(
        size(params) > 0, concat(url, lit("?"), array_join(encoded, "&"))
    ).otherwise(url)


def cache_key(canonical_url: Column | str) -> Column:
    """Return the page cache key for a canonical URL."""
    return concat(lit("urls:"), md5(canonical_url))
