"""Detect secrets in text by matching known patterns and finding high-entropy strings.

Shannon entropy is computed over a sliding window on each run of one character class, so neither long words nor
padding around a key distort it. An allowlist then filters out high-entropy strings that are not secrets.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gondola.llm.corpus import pack_documents, unpack_documents
from gondola.llm.tasks import Columns, Texts, with_derived_columns

ENTROPY_KIND = "entropy"


class SecretPattern(NamedTuple):
    """A regex rule for one kind of secret.

    The secret is the last capture group of ``pattern``, or the full match if there are no groups. It must be at
    least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    min_length: int


class CharacterClass(NamedTuple):
    """A run of ``characters`` is high-entropy if any ``window`` of it has at least ``min_bits`` per character."""

    characters: str
    window: int
    min_bits: float


class Secret(NamedTuple):
    """A secret spanning the code points ``[start, end)``. Entropy-based findings also record their peak entropy.

    ``match_start`` is the start of the full match, including any prefix the pattern requires, such as 'password='.
    """

    kind: str
    start: int
    end: int
    match_start: int
    entropy: float | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 18),
    SecretPattern("hex", r"[0-9a-f]{16,}", 16),
)

# Hexadecimal, single-case base32 or base36, and standard or URL-safe base64. About 99% of random windows reach the
# thresholds, which are lower for the smaller windows that detect short keys.
CHARACTER_CLASSES = (
    CharacterClass("0-9A-Fa-f", 32, 3.2),
    CharacterClass("A-Z0-9", 20, 3.3),
    CharacterClass("A-Za-z0-9+/_-", 20, 3.6),
    CharacterClass("0-9A-Fa-f", 16, 2.65),
    CharacterClass("A-Z0-9", 16, 3.1),
    CharacterClass("a-z0-9", 16, 3.1),
    CharacterClass("A-Za-z0-9+/_-", 16, 3.35),
)

# Allowlist of high-entropy strings that are not secrets. A pattern must match the entire string.
ALLOWED_STRINGS = (
    # Words, identifiers, slugs and paths.
    r"""(?x:
        [A-Za-z][a-z]{2,}+                                          # a word
        | [A-Z][a-z](?=[A-Z][a-z]{2})                               # a short one in camel case
        | (?<![A-Za-z0-9])(?:[A-Z]++|[a-z]++|[0-9]++)(?![A-Za-z])   # a whole piece of one kind
        | [0-9]{1,4}+(?![a-z0-9])                                   # a version
        | [+/_-]
    )++""",
    # Concatenated words in uppercase or lowercase.
    r"[A-Z]*+[a-z]*+[A-Z]*+",
    # UUIDs, subresource integrity hashes, placeholders and alphabet sequences.
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    r"sha(?:1|256|384|512)-.*",
    r"(?i:.*(?:example|sample|dummy|placeholder|changeme|your[_-]|abcdefgh|01234567|12345678).*)",
)
# Prefixes that mark the following string as a digest or embedded data.
ALLOWED_CONTEXTS = (
    r"(?i:\b(?:md5|sha-?(?:1|256|512)|checksum|commit|digest|etag)\W{0,4})",
    r";base64,",
)
_CONTEXT_CHARS = 24


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in ``c * log2(c)`` when ``c`` is incremented, for each count ``c`` below ``window``."""
    return [
        (count + 1) * math.log2(count + 1) - count * math.log2(count or 1)
        for count in range(window)
    ]


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy of each sliding window, in bits per character, in O(1) time per step."""
    increments = _entropy_increments(window)
    counts = Counter()
    count_log_sum = 0.0
    for position, incoming_char in enumerate(text):
        if position >= window:
            outgoing_char = text[position - window]
            counts[outgoing_char] -= 1
            count_log_sum -= increments[counts[outgoing_char]]
        count_log_sum += increments[counts[incoming_char]]
        counts[incoming_char] += 1
        if position >= window - 1:
            yield math.log2(window) - count_log_sum / window


def _combine_patterns(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns) or r"[^\s\S]"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allowlist applies only to entropy findings; pattern matches are always reported.

    The patterns in ``shapes`` must be valid in both Python and RE2, because RE2 is used to prefilter the texts.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_strings: Sequence[str] = ALLOWED_STRINGS
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS

    @cached_property
    def _runs(self) -> list[str]:
        return [
            f"[{characters}]{{{window},}}" for characters, window, _ in self.classes
        ]

    def _shaped(self, text: str) -> Iterator[Secret]:
        for kind, pattern, min_length in self.shapes:
            for match in re.finditer(pattern, text, re.ASCII):
                start, end = match.span(match.re.groups)
                if end - start >= min_length:
                    yield Secret(kind, start, end, match.start())

    def _is_allowed(self, match: re.Match) -> bool:
        prefix = match.string[max(match.start() - _CONTEXT_CHARS, 0) : match.start()]
        context_match = re.search(
            rf"(?:{_combine_patterns(self.allowed_contexts)})\Z", prefix
        )
        return bool(
            context_match
            or re.fullmatch(_combine_patterns(self.allowed_strings), match[0])
        )

    def _random(self, text: str) -> Iterator[Secret]:
        """Yield high-entropy runs, skipping those nested in a longer one, even if the longer run is allowlisted."""
        candidates = []
        for pattern, (_, window, min_bits) in zip(self._runs, self.classes):
            scored_matches = (
                (match, max(window_entropies(match[0], window)))
                for match in re.finditer(pattern, text)
            )
            candidates += [
                (match, entropy)
                for match, entropy in scored_matches
                if entropy >= min_bits
            ]
        max_end = 0
        for match, entropy in sorted(
            candidates, key=lambda item: (item[0].start(), -item[0].end(), -item[1])
        ):
            if match.end() > max_end and not self._is_allowed(match):
                yield Secret(ENTROPY_KIND, *match.span(), match.start(), entropy)
            max_end = max(max_end, match.end())

    def find(self, texts: Texts) -> list[list[Secret]]:
        """Return each text's secrets sorted by start. Ties follow the order of ``shapes``, entropy findings last."""
        prefilter_pattern = _combine_patterns(
            [*(rule.pattern for rule in self.shapes), *self._runs]
        )
        candidate_mask = pc.match_substring_regex(
            pa.array(texts, pa.large_string()), prefilter_pattern
        ).to_pylist()
        decoded = (
            text.decode() if is_candidate else ""
            for text, is_candidate in zip(texts, candidate_mask)
        )
        return [
            (
                sorted([*self._shaped(t), *self._random(t)], key=lambda s: s.start)
                if t
                else []
            )
            for t in decoded
        ]


def find_secrets(documents: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return each row's ``doc_id`` and the ``secrets`` detected by ``SecretRules.find``. Requires no shuffle."""
    schema = "secrets array<struct<kind: string, start: bigint, end: bigint, match_start: bigint, entropy: double>>"
    return with_derived_columns(
        documents.select("doc_id", "text"), lambda texts: [rules.find(texts)], schema
    ).drop("text")


def _mask_secrets(text: str, secrets: Sequence[Secret], mask: str) -> str:
    parts, max_end = [], 0
    for secret in secrets:
        if secret.start >= max_end:
            parts += [text[max_end : secret.start], mask]
        max_end = max(max_end, secret.end)
    return "".join([*parts, text[max_end:]])


def redact_secrets(
    documents: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in the documents with ``mask``. Overlapping secrets share one mask; null texts stay null."""

    def redact(texts: Texts) -> Columns:
        scan_results = zip(texts, rules.find(texts))
        return [
            [
                _mask_secrets(text.decode(), secrets, mask) if secrets else None
                for text, secrets in scan_results
            ]
        ]

    return unpack_documents(
        with_derived_columns(pack_documents(documents), redact, "redacted string"),
        col("redacted"),
    )
