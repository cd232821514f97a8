"""Detect license statements in text, even when they are reflowed, truncated or filled in with names.

Each text's words are streamed through a single suffix automaton built from all templates. Long matches that follow
a template's word order are chained, and a chain that covers enough of its template is reported as a finding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from gondola.llm.arrays import KeyIndex, distinct, run_offsets
from gondola.llm.license_texts import TEMPLATES, LicenseTemplate
from gondola.llm.suffix_automaton import Match, SuffixAutomaton
from gondola.llm.tasks import Columns, Texts, with_derived_columns
from gondola.llm.words import ALPHANUMERIC_UNCASED, WordSpans

MIN_MATCH_WORDS = 3
# Maximum gap between consecutive matches in a chain, in both the text and the template.
MAX_GAP_WORDS = 16
# Minimum words for a partial match. Shorter templates must match in full, since every word of a license name matters.
MIN_PARTIAL_WORDS = 12

_OUTPUT_SCHEMA = """
    n_words bigint,
    quotes array<struct<template: int, label: string, start: bigint>>,
    findings array<struct<
        template: int, label: string, start: bigint, end: bigint, template_start: int, template_end: int,
        coverage: double>>"""


class _MatchChain(NamedTuple):
    template: int
    start: int
    end: int
    template_start: int
    template_end: int
    words: int

    def followed_by(self, next_match: _MatchChain) -> _MatchChain | None:
        """Extend the chain with a later match, or return None if it skips too far or fails to advance both spans."""
        added_words = min(
            next_match.words,
            next_match.end - self.end,
            next_match.template_end - self.template_end,
        )
        if (
            added_words <= 0
            or next_match.template_start - self.template_end > MAX_GAP_WORDS
        ):
            return None
        return self._replace(
            end=next_match.end,
            template_end=next_match.template_end,
            words=self.words + added_words,
        )


def _build_match_chains(matches: Sequence[Match]) -> Iterator[_MatchChain]:
    """Yield, for each match, the chain ending in that match with the most matched words."""
    active_chains: dict[int, list[_MatchChain]] = defaultdict(list)
    for start, length, template, offset in sorted(matches):
        current = _MatchChain(
            template, start, start + length, offset, offset + length, length
        )
        predecessors = [
            chain
            for chain in active_chains[template]
            if start - chain.end <= MAX_GAP_WORDS
        ]
        best = max(
            [
                current,
                *filter(None, (chain.followed_by(current) for chain in predecessors)),
            ],
            key=lambda c: c.words,
        )
        active_chains[template] = [*predecessors, best]
        yield best


class _LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = WordSpans(
            [template.text.encode() for template in templates], ALPHANUMERIC_UNCASED
        ).hashes()
        self.labels = [template.label for template in templates]
        self.sizes = words.sizes.tolist()
        self.vocabulary = KeyIndex(distinct(words.values))
        self.automaton = SuffixAutomaton(
            [self.vocabulary.find(row).tolist() for row in words]
        )
        self.min_match = min([MIN_MATCH_WORDS, *filter(None, self.sizes)])
        self.needed = [
            min(size, max(MIN_PARTIAL_WORDS, min_coverage * size))
            for size in self.sizes
        ]

    def _findings(self, matches: Sequence[Match], n_words: int) -> list[tuple]:
        """Return the chains with enough coverage. On overlap, keep the one with the most matched minus missing words."""
        chains = [
            chain
            for chain in _build_match_chains(matches)
            if chain.words >= self.needed[chain.template]
        ]
        is_covered, selected = np.zeros(n_words, bool), []
        for chain in sorted(
            chains, key=lambda c: (self.sizes[c.template] - 2 * c.words, c)
        ):
            if not is_covered[chain.start : chain.end].any():
                is_covered[chain.start : chain.end] = True
                selected.append(chain)
        selected.sort(key=lambda chain: chain.start)
        return [
            (template, self.labels[template], *spans, words / self.sizes[template])
            for template, *spans, words in selected
        ]

    def _quotes(self, matches: Sequence[Match]) -> list[tuple]:
        full_matches = (
            match
            for match in sorted(matches)
            if match.length == self.sizes[match.sequence]
        )
        return [
            (match.sequence, self.labels[match.sequence], match.start)
            for match in full_matches
        ]

    def scan(self, texts: Texts) -> Columns:
        words = WordSpans(texts, ALPHANUMERIC_UNCASED).hashes()
        tokens = self.vocabulary.find(words.values)
        # Out-of-vocabulary words reset the automaton, so only stream sufficiently long runs of known words.
        masked_text_ids = np.where(tokens >= 0, words.owners, -1)
        runs = run_offsets(masked_text_ids)
        matches: list[list[Match]] = [[] for _ in texts]
        for run in np.flatnonzero(
            (np.diff(runs) >= self.min_match) & (masked_text_ids[runs[:-1]] >= 0)
        ).tolist():
            start, end = runs[run : run + 2].tolist()
            for match in self.automaton.maximal_matches(
                tokens[start:end].tolist(), self.min_match
            ):
                text_id = masked_text_ids[start]
                matches[text_id].append(
                    match._replace(
                        start=match.start + start - int(words.bounds[text_id])
                    )
                )
        return (
            words.sizes,
            list(map(self._quotes, matches)),
            list(map(self._findings, matches, words.sizes)),
        )


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``quotes`` and ``findings`` for each row. Does not shuffle.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Word positions are zero-based.
    ``quotes`` lists every word-for-word occurrence of a complete template. ``findings`` lists non-overlapping matches,
    each with its span in the text, the corresponding span in the template, and the fraction of the template's words
    matched, which is at least ``min_coverage``. Ties are broken in favor of the template listed first.
    """
    scanner_bc = documents.sparkSession.sparkContext.broadcast(
        _LicenseScanner(templates, min_coverage)
    )
    return with_derived_columns(
        documents.select("doc_id", "text"),
        lambda texts: scanner_bc.value.scan(texts),
        _OUTPUT_SCHEMA,
    ).drop("text")
