"""Spanish stop word detection and stemming for lowercase, unaccented words.

Stemming follows the Snowball Spanish algorithm, version 2 (Porter, "Snowball: A language for stemming
algorithms", 2001), implemented as regex replacements so that it runs in the JVM. They operate on the reversed
word, so each pattern is anchored at the start and tries each suffix once instead of at every position.
"""

from __future__ import annotations

from functools import cache
from itertools import product

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, reverse

# Snowball suffixes. Accented ones are omitted because accents are stripped before stemming.
_PRONOUN_SUFFIXES = "me se sela selo selas selos la le lo las les los nos"
_SUFFIXES_BEFORE_PRONOUN = "ando iendo ar er ir"
_SUFFIXES_BEFORE_AMENTE = "iv ativ os ic ad"
_Y_VERB_SUFFIXES = "ya ye yan yen yeron yendo yo yas yes yais yamos"
_E_VERB_SUFFIXES = "en es emos"
_VERB_SUFFIXES = (
    "aremos eremos iremos aba ada ida ara iera ad ed id ase iese aste iste an aban aran ieran asen iesen "
    "aron ieron ado ido ando iendo ar er ir as abas adas idas aras ieras ases ieses abais arais ierais "
    "aseis ieseis asteis isteis ados idos amos imos"
)
_RESIDUAL_SUFFIXES = "os a o e"

# Maps each group of standard suffixes to the suffixes that are also removed when they directly precede it.
_STANDARD_SUFFIXES = {
    "anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas": "",
    "amiento amientos imiento imientos": "",
    "adora ador adoras adores aciones ante antes ancia ancias": "ic",
    "mente": "ante able ible",
    "idad idades": "abil ic iv",
    "iva ivo ivas ivos": "at",
}

_VOWEL, _OTHER = "[aeiou]", "[^aeiou]"

# Lookaheads on the rest of the reversed word, asserting that the matched suffix lies in region R1, R2 or RV.
_IN_R1 = f"(?=.*?{_OTHER}{_VOWEL})"
_IN_R2 = f"(?=(?>.*?{_OTHER}{_VOWEL}){{2}})"
_IN_RV = f"(?=.*(?:{_VOWEL}{_OTHER}+.|{_OTHER}{_VOWEL}{{2,}}|.{_VOWEL}{_OTHER})$)"


def _longest_suffix_pattern(*suffixes: str) -> str:
    """Build a regex that matches the space-separated suffixes against a reversed word, longest first."""
    longest_first = sorted(" ".join(suffixes).split(), key=len, reverse=True)
    return f"(?:{'|'.join(suffix[::-1] for suffix in longest_first)})"


def _expand_standard_suffixes() -> list[str]:
    return [
        preceding + suffix
        for suffixes, preceding_suffixes in _STANDARD_SUFFIXES.items()
        for preceding, suffix in product(
            ["", *preceding_suffixes.split()], suffixes.split()
        )
    ]


# Only the first matching pattern is applied. Lookaheads check letters without removing them.
_MAIN_SUFFIX_PATTERNS = (
    _longest_suffix_pattern("amente")
    + _longest_suffix_pattern(_SUFFIXES_BEFORE_AMENTE)
    + _IN_R2,
    _longest_suffix_pattern("amente") + _IN_R1,
    _longest_suffix_pattern(*_expand_standard_suffixes()) + _IN_R2,
    f"{_longest_suffix_pattern('ciones')}(?=u{_IN_R2})",
    f"{_longest_suffix_pattern(_Y_VERB_SUFFIXES)}(?=u){_IN_RV}",
    f"{_longest_suffix_pattern(_E_VERB_SUFFIXES)}{_IN_RV}u(?=g)",
    _longest_suffix_pattern(_E_VERB_SUFFIXES, _VERB_SUFFIXES) + _IN_RV,
)
_STEMMING_STEPS = (
    (
        f"{_longest_suffix_pattern(_PRONOUN_SUFFIXES)}(?=(?:{_longest_suffix_pattern(_SUFFIXES_BEFORE_PRONOUN)}|{_longest_suffix_pattern('yendo')}(?=u)){_IN_RV})",
        "",
    ),
    (_longest_suffix_pattern("encia encias") + _IN_R2, "ent"),
    ("|".join(_MAIN_SUFFIX_PATTERNS), ""),
    (
        f"(?:{_longest_suffix_pattern('ue')}(?=g)|{_longest_suffix_pattern(_RESIDUAL_SUFFIXES)}){_IN_RV}",
        "",
    ),
)


@cache
def _load_stop_words() -> list[Column]:
    """Load Spark's bundled Snowball Spanish stop words, excluding accented ones, which cannot occur in the input."""
    return [
        lit(word)
        for word in StopWordsRemover.loadDefaultStopWords("spanish")
        if word.isascii()
    ]


def is_stop_word(word: Column) -> Column:
    """Check whether the word exactly matches a stop word."""
    return word.isin(*_load_stop_words())


def stem(word: Column) -> Column:
    """Return the word's Snowball stem."""
    reversed_word = reverse(word)
    for suffix_pattern, replacement in _STEMMING_STEPS:
        reversed_word = regexp_replace(
            reversed_word, f"^(?:{suffix_pattern})", replacement[::-1]
        )
    return reverse(reversed_word)
