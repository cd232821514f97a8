"""Test column expressions against published examples and pure-Python reference implementations."""

import random
from itertools import product
from urllib.parse import quote_plus

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, transform

from gondola.functions import json_values, numbers, spanish, text, urls
from gondola.search.analysis import compound_tokens
from tests.plain import stemmer
from tests.plain.common import match_key
from tests.plain.pages import parse_strict_json


def evaluate_column_function(spark, function, values):
    df = spark.createDataFrame(pa.table({"value": list(values)})).repartition(4)
    return dict(df.select("value", function(col("value"))).collect())


def assert_expected_outputs(spark, function, examples):
    assert evaluate_column_function(spark, function, examples) == examples


def test_resolve_matches_rfc_3986_examples(spark):
    examples = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "g;x?y#s": "http://a/b/c/g;x?y#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../..": "http://a/",
        "../../../../g": "http://a/g",
        "/./g": "http://a/g",
        "g.": "http://a/b/c/g.",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
    }
    assert_expected_outputs(
        spark, lambda href: urls.resolve(lit("http://a/b/c/d;p?q"), href), examples
    )


def test_form_encode_matches_stdlib(spark):
    assert_expected_outputs(
        spark,
        urls.form_encode,
        {value: quote_plus(value) for value in [*map(chr, range(400)), "%7E", "€"]},
    )


def test_match_key_equals_reference_unicode_folding(spark):
    names = [
        f"A{chr(code_point)}b"
        for code_point in [*range(0x530), *range(0x1E00, 0x2200), 0xAC01]
    ]
    assert_expected_outputs(
        spark, text.match_key, {name: match_key(name) for name in names}
    )


def test_numbers_are_formatted_without_scientific_notation(spark):
    examples = {
        41.0: "41.0",
        -5e-05: "-0.00005",
        1e21: "1" + "0" * 21 + ".0",
        0.1 + 0.2: "0.30000000000000004",
    }
    assert_expected_outputs(spark, numbers.plain_decimal_text, examples)


def test_stem_matches_published_sample(spark):
    words = "chicago chicas chiquita chilenos toreando toreo tormentas tornado torniquete toros tortillas torturadores"
    stems = (
        "chicag chic chiquit chilen tor tore torment torn torniquet tor tortill tortur"
    )
    assert_expected_outputs(
        spark, spanish.stem, dict(zip(words.split(), stems.split()))
    )


def test_stem_matches_reference_stemmer(spark):
    rng = random.Random(1)
    suffixes = ["", *stemmer.ALL_SUFFIXES]
    words = {
        "".join(rng.choices("aeiougnty", k=rng.randrange(8)))
        + inner_suffix
        + outer_suffix
        for inner_suffix, outer_suffix, _ in product(suffixes, suffixes, range(4))
    }
    assert_expected_outputs(
        spark, spanish.stem, {word: stemmer.stem(word) for word in words}
    )


@pytest.mark.parametrize(
    ("name", "tokens"),
    [
        ("Yogur Bio-Natural", "yogur bio-natural bio natural"),
        ("omega-3 +20% 1.5l 1,5 v8.3.0", "omega -3 +20 1.5 l 1 5 v8 3.0"),
        ("1/2 c/u año2", "1/2 c/u año2"),
        (
            "ver https://www.shop.example/a/b?c=1",
            "ver www.shop.example/a/b?c=1 www.shop.example /a/b?c=1",
        ),
        ("shop.example, hola@shop.example.", "shop.example hola@shop.example"),
    ],
)
def test_compound_tokens(spark, name, tokens):
    assert_expected_outputs(spark, compound_tokens, {name: tokens.split()})


def test_strict_json_validation_matches_stdlib(spark):
    def is_valid(candidate):
        try:
            return parse_strict_json(candidate) is not None
        except ValueError:
            return False

    # Fuzz the parser by randomly corrupting valid synthetic documents.
    documents = [
        ["{", '"a"', ":", "[", "1", ",", "{}", "]", "}"],
        ["[", '"x"', ",", "-2.5e3", "]"],
        ["true"],
    ]
    fragments = [*'{}[],:" \n0.', "'a'", "NaN", "null", "/**/", '"\\q"', '"\t"']
    fragments += [',"total":1', ',"value":1', ',"digest":""}']
    rng, candidates = random.Random(4), set()
    for _ in range(6000):
        tokens = list(rng.choice(documents))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randrange(2)] = [rng.choice(fragments)]
        candidates.add("".join(tokens))
    expected = {candidate: is_valid(candidate) for candidate in candidates}
    assert_expected_outputs(
        spark,
        lambda value: json_values.parse_json_strict(value, "string").isNotNull(),
        expected,
    )


def test_nested_duplicate_key_does_not_affect_other_objects(spark):
    def extract_names(value):
        objects = json_values.parse_objects(value, ["name", "coupon"])
        return transform(
            objects, lambda item: json_values.variant_to_text(item["name"])
        )

    assert_expected_outputs(
        spark,
        extract_names,
        {
            '[{"name":"a","coupon":{"a":1,"a":2}},{"name":7},{"name":null}]': [
                "a",
                "7",
                None,
            ]
        },
    )
