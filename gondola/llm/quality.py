"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

All logic uses built-in, row-level Spark expressions, so it needs no shuffle and no Python worker.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gondola.functions.binding import let, evaluate_once
from gondola.llm.corpus import pack_documents, unpack_documents

# Link labels that mark a line as navigation when they make up the entire line.
NAVIGATION_LABELS = (
    "back to top",
    "click here",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "leer más",
    "lire la suite",
    "weiterlesen",
)
# Phrases typical of legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "política de privacidad",
    "todos los derechos reservados",
    "politique de confidentialité",
    "tous droits réservés",
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Guillemets count only before an uppercase letter: in French quotations, punctuation or lowercase follows them.
_MENU_SEPARATOR_PATTERN = r" (?:[|•·>]|[»›](?= \p{Lu}))"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(\s|\z)|[。！？؟।]"""
_REPETITION_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds. Lengths are in code points."""

    # Reject lines with more than one menu separator, or more than one "!!", per this many characters.
    chars_per_separator: int = 30
    max_symbol_percent: int = 10
    # A sentence must end within this many characters of the line end, allowing for a trailing address or signature.
    max_trailing_chars: int = 80
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_notice_chars: int = 200
    navigation_labels: Sequence[str] = NAVIGATION_LABELS
    boilerplate_phrases: Sequence[str] = BOILERPLATE_PHRASES

    max_lost_percent: int = 30
    min_words: int = 10
    max_repeat_percent: int = 20


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return "|".join(map(re.escape, phrases)) or "(?!)"


def line_rejection_reason(line: Column, rules: QualityRules) -> Column:
    """Return the first failed rule: 'navigation', 'boilerplate' or 'punctuation'. Null for prose and blank lines."""

    def classify_line(length: Column) -> Column:
        is_short = length <= rules.max_notice_chars
        is_nav_label = is_short & lower(line).rlike(
            rf"\A\W*+({_build_phrase_pattern(rules.navigation_labels)})\W*+\z"
        )
        return (
            when(~line.rlike(_WORD_PATTERN), None)
            .when(
                is_nav_label
                | (
                    _count_matches(line, _MENU_SEPARATOR_PATTERN)
                    * rules.chars_per_separator
                    > length
                ),
                "navigation",
            )
            .when(
                is_short
                & lower(line).rlike(_build_phrase_pattern(rules.boilerplate_phrases)),
                "boilerplate",
            )
            .when(
                ~right(line, lit(rules.max_trailing_chars)).rlike(
                    _SENTENCE_END_PATTERN
                ),
                "punctuation",
            )
            .when(
                100 * _count_matches(line, _SYMBOL_PATTERN)
                > rules.max_symbol_percent * length,
                "punctuation",
            )
            .when(
                _count_matches(line, "!!") * rules.chars_per_separator > length,
                "punctuation",
            )
        )

    return let(F.length(line).cast("bigint"), classify_line)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams whose hash occurs more than once. Sorting keeps this fast on long texts."""

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(
                    get(starts, i + 1) - start, lit(_REPETITION_NGRAM_SIZE)
                ),
            )
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_hashes(ngram_hashes: Column) -> Column:
        indexed_ngrams = transform(
            ngram_hashes,
            lambda ngram_hash, i: struct(ngram_hash.alias("window"), i.alias("start")),
        )
        n_repeated = let(
            let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered_words
        )
        return when(
            size(array_distinct(ngram_hashes)) < size(ngram_hashes), n_repeated
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - _REPETITION_NGRAM_SIZE)
    ngram_hashes = transform(
        starts,
        lambda start: xxhash64(
            *(words[start + i] for i in range(_REPETITION_NGRAM_SIZE))
        ),
    )
    return when(
        size(words) > _REPETITION_NGRAM_SIZE, let(ngram_hashes, count_from_hashes)
    ).otherwise(0)


def _compute_text_stats(text: Column) -> Column:
    def build_stats(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
        )
        n_dup_lines = let(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        )
        return struct(
            size(words).cast("bigint").alias("n_words"),
            F.length(concat_ws("", words)).cast("bigint").alias("word_chars"),
            _count_matches(text, _SYMBOL_PATTERN).alias("n_symbols"),
            n_dup_lines.cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        )

    return let(regexp_extract_all(text, lit(_WORD_PATTERN), 0), build_stats)


def _clean_lines(text: Column, rules: QualityRules) -> Column:
    def separate_rejected_lines(lines: Column) -> Column:
        return struct(
            concat_ws(
                "\n", F.filter(lines, lambda line: line["fault"].isNull())["text"]
            ).alias("clean_text"),
            transform(
                F.filter(lines, lambda line: line["fault"].isNotNull()),
                lambda line: line.dropFields("text"),
            ).alias("removed_lines"),
        )

    def annotate_line(line: Column, index: Column) -> Column:
        return struct(
            index.alias("line"),
            line_rejection_reason(line, rules).alias("fault"),
            line.alias("text"),
        )

    return let(transform(split(text, "\n"), annotate_line), separate_rejected_lines)


def _apply_quality_rules(documents: DataFrame, rules: QualityRules) -> DataFrame:
    text = col("text")
    df = pack_documents(documents).withColumn(
        "text", coalesce(make_valid_utf8(text), lit(""))
    )
    findings = struct(
        _compute_text_stats(text).alias("counts"),
        _clean_lines(text, rules).alias("lines"),
    )
    df = df.select(
        "row",
        F.length(text).cast("bigint").alias("length"),
        evaluate_once(findings).alias("findings"),
    )
    length = col("length")
    n_words = col("n_words")
    lost_chars = length - F.length("clean_text")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (100 * lost_chars <= rules.max_lost_percent * length)
    result_columns = {
        "lost_chars": lost_chars,
        "base_failed": base_failed,
        "kept": is_kept,
    }
    return (
        df.select("row", "length", "findings.counts.*", "findings.lines.*")
        .withColumns(result_columns)
        .drop("length")
    )


def quality_report(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, line-cleaning results, statistics of the original text and filter decision.

    - ``clean_text``, ``lost_chars`` and ``removed_lines`` (each with its zero-based index and rejection reason).
    - ``n_words`` (split on ASCII whitespace), ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier line) and ``n_repeat_words`` (words covered by 5-grams that occur more than once).
    - ``base_failed``: the text has too few words or too many repeated words. Empty texts always fail.
    - ``kept``: not ``base_failed``, and cleaning removed at most ``max_lost_percent`` of the characters.
    """
    report_df = _apply_quality_rules(documents.select("doc_id", "text"), rules)
    return report_df.select("row.doc_id", *report_df.columns[1:])


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``quality_report`` marks as ``kept``, with rejected lines removed."""
    return unpack_documents(
        _apply_quality_rules(documents, rules).where("kept"),
        when(col("lost_chars") > 0, col("clean_text")),
    )
