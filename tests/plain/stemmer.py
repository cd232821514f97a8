"""Reference Snowball Spanish stemmer for unaccented words, following the published algorithm step by step."""

VOWELS = "aeiou"

PRONOUNS = "me se sela selo selas selos la le lo las les los nos"
SIMPLE_SUFFIXES = (
    "anza anzas ico ica icos icas ismo ismos able ables ible ibles ista istas oso osa osos osas "
    "amiento amientos imiento imientos"
)
Y_VERB_SUFFIXES = "ya ye yan yen yeron yendo yo yas yes yais yamos"
E_VERB_SUFFIXES = "en es emos"
VERB_SUFFIXES = (
    "aremos eremos iremos aba ada ida ara iera ad ed id ase iese aste iste an aban aran ieran asen iesen aron "
    "ieron ado ido ando iendo ar er ir as abas adas idas aras ieras ases ieses abais arais ierais aseis ieseis "
    "asteis isteis ados idos amos imos"
)

# Maps each group of standard suffixes to (replacement, preceding suffixes to remove next).
STANDARD_SUFFIX_RULES = {
    SIMPLE_SUFFIXES: ("", ""),
    "adora ador adoras adores aciones ante antes ancia ancias": ("", "ic"),
    "uciones": ("u", ""),
    "encia encias": ("ente", ""),
    "amente": ("", "iv os ic ad"),
    "mente": ("", "ante able ible"),
    "idad idades": ("", "abil ic iv"),
    "iva ivo ivas ivos": ("", "at"),
}
ALL_SUFFIXES = " ".join(
    [
        PRONOUNS,
        *STANDARD_SUFFIX_RULES,
        Y_VERB_SUFFIXES,
        E_VERB_SUFFIXES,
        VERB_SUFFIXES,
        "os a o e ic iv at abil u gu",
    ]
).split()


def find_region_start(word, start, match_vowel):
    return next(
        (i + 1 for i in range(start, len(word)) if (word[i] in VOWELS) == match_vowel),
        len(word),
    )


def find_longest_suffix(word, suffixes, start=0):
    return max(
        (suffix for suffix in suffixes.split() if word[start:].endswith(suffix)),
        key=len,
        default="",
    )


def remove_standard_suffix(word, r1, r2):
    suffix = find_longest_suffix(word, " ".join(STANDARD_SUFFIX_RULES))
    if not suffix or not word[r1 if suffix == "amente" else r2 :].endswith(suffix):
        return None
    replacement, inner_suffixes = next(
        rule
        for suffixes, rule in STANDARD_SUFFIX_RULES.items()
        if suffix in suffixes.split()
    )
    word = word.removesuffix(suffix) + replacement
    inner_suffix = find_longest_suffix(word, inner_suffixes, r2)
    word = word.removesuffix(inner_suffix)
    return (
        word.removesuffix(find_longest_suffix(word, "at", r2))
        if (suffix, inner_suffix) == ("amente", "iv")
        else word
    )


def remove_verb_suffix(word, rv):
    suffix = find_longest_suffix(word, Y_VERB_SUFFIXES, rv)
    if suffix and word.endswith("u" + suffix):
        return word.removesuffix(suffix)
    suffix = find_longest_suffix(word, f"{E_VERB_SUFFIXES} {VERB_SUFFIXES}", rv)
    word = word.removesuffix(suffix)
    return (
        word[:-1] if suffix in E_VERB_SUFFIXES.split() and word.endswith("gu") else word
    )


def stem(word):
    if len(word) < 2:
        return word
    if word[1] not in VOWELS:
        rv = find_region_start(word, 2, True)
    else:
        rv = find_region_start(word, 2, False) if word[0] in VOWELS else 3
    r1 = find_region_start(word, find_region_start(word, 0, True), False)
    r2 = find_region_start(word, find_region_start(word, r1, True), False)

    verb = word.removesuffix(find_longest_suffix(word, PRONOUNS))
    if find_longest_suffix(verb, "ando iendo ar er ir", rv) or (
        find_longest_suffix(verb, "yendo", rv) and verb.endswith("uyendo")
    ):
        word = verb
    word = remove_standard_suffix(word, r1, r2) or remove_verb_suffix(word, rv)
    residual_suffix = find_longest_suffix(word, "os a o e", rv)
    word = word.removesuffix(residual_suffix)
    return (
        word[:-1]
        if residual_suffix == "e" and word.endswith("gu") and len(word) > rv
        else word
    )
