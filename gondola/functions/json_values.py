"""Strict JSON parsing. Fields declared as ``variant`` distinguish missing from null, and numbers from strings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_object_keys,
    lit,
    map_contains_key,
    md5,
    parse_json,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from gondola.functions.binding import let
from gondola.functions.numbers import plain_decimal_text

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def parse_json_strict(text: Column, schema: str) -> Column:
    """Parse the text as ``schema``, returning null unless the entire input is valid JSON matching that schema.

    On its own, ``from_json`` keeps partial results and ignores trailing content. The text is therefore wrapped in
    an object that must have exactly two fields: the text and its MD5 digest, which the input cannot forge.
    """

    def parse_wrapped(wrapped: Column) -> Column:
        def validate(result: Column) -> Column:
            is_valid = result["fault"].isNull() & (result["digest"] == md5(text))
            return when(
                is_valid & (size(json_object_keys(wrapped)) == 2), result["value"]
            )

        return let(
            from_json(
                wrapped,
                f"value {schema}, digest string, fault string",
                _STRICT_JSON_OPTIONS,
            ),
            validate,
        )

    return let(
        concat(lit('{"value":'), text, lit(',"digest":"'), md5(text), lit('"}')),
        parse_wrapped,
    )


def parse_objects(
    text: Column, field_names: Collection[str], inside: str | None = None
) -> Column:
    """Parse a JSON array of objects, at the top level or under the key ``inside``, with ``field_names`` as variants.

    A variant cannot hold an object with duplicate keys, although that is valid JSON. If any field contains one, all
    fields are parsed as strings instead.
    """

    def parse_array(element_type: str) -> Column:
        if inside is None:
            return parse_json_strict(text, f"array<{element_type}>")
        return parse_json_strict(text, f"struct<{inside}: array<{element_type}>>")[
            inside
        ]

    def to_variant_struct(string_map: Column) -> Column:
        def to_variant_field(name: str) -> Column:
            value = coalesce(
                try_element_at(string_map, lit(name)).cast("variant"),
                parse_json(lit("null")),
            )
            return when(map_contains_key(string_map, name), value).alias(name)

        return when(string_map.isNotNull(), struct(*map(to_variant_field, field_names)))

    fields_ddl = ", ".join(f"{name}: variant" for name in field_names)
    return coalesce(
        parse_array(f"struct<{fields_ddl}>"),
        transform(parse_array("map<string, string>"), to_variant_struct),
    )


def variant_to_text(variant: Column) -> Column:
    """Convert a variant to text: strings decoded, numbers without an exponent, and null if missing or JSON null."""
    text = variant.cast("string")
    return let(
        schema_of_variant(variant),
        lambda type_name: when(
            type_name == "DOUBLE", plain_decimal_text(text.try_cast("double"))
        )
        .when(
            type_name.startswith("DECIMAL") & text.rlike(r"^-?[0-9]{1,18}\z"),
            concat(text, lit(".0")),
        )
        .otherwise(text),
    )
