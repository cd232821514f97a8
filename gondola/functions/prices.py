"""Parse shelf labels: prices, unit prices, promotions and pack sizes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    map_from_arrays,
    nullifzero,
    regexp_replace,
    rtrim,
    substring_index,
    translate,
    try_divide,
    try_element_at,
    when,
)

from gondola.functions.text import extract_first_match, is_non_empty, remove_whitespace

# Quoted price unit -> (base unit, quoted units per base unit).
PRICE_UNITS = {
    "kg": ("kg", 1),
    "kilo": ("kg", 1),
    "100g": ("kg", 10),
    "l": ("l", 1),
    "litro": ("l", 1),
    "100ml": ("l", 10),
    "ud": ("ud", 1),
    "unidad": ("ud", 1),
}

# Pack size unit -> (base unit, power of ten that converts to the base unit).
SIZE_UNITS = {
    "g": ("g", 0),
    "gr": ("g", 0),
    "kg": ("g", 3),
    "ml": ("ml", 0),
    "cl": ("ml", 1),
    "l": ("ml", 3),
    "ud": ("ud", 0),
    "uds": ("ud", 0),
}

# Pack size base unit -> (price base unit, pack size units per price unit).
PACK_TO_PRICE_UNITS = {"g": ("kg", 1000), "ml": ("l", 1000), "ud": ("ud", 1)}

_UNIT_PRICE_PATTERN = (
    rf"^([0-9]++(?:\.[0-9]{{3}})*+(?:,[0-9]{{1,2}})?)€/({'|'.join(PRICE_UNITS)})\.?\z"
)
_PACK_SIZE_PATTERN = rf"(?i) ([0-9]++(?:,[0-9]++)?) ?({'|'.join(SIZE_UNITS)})\.?\z"
_UNIT_PRICE_TYPE = "decimal(14,2)"


def is_offer() -> Column:
    """Check whether a published row is active and has a known price. A price of 0 means unknown."""
    return col("is_active") & (col("price") > 0)


def is_discounted() -> Column:
    """Check whether a row has a non-empty discount label."""
    return is_non_empty("discount_value")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two decimals as doubles, since decimal division would round the result."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def _lookup_unit_conversion(
    unit: Column, conversions: Mapping[str, tuple[str, int]]
) -> tuple[Column, Column]:
    keys = lit(list(conversions))
    return tuple(
        try_element_at(map_from_arrays(keys, lit(list(values))), unit)
        for values in zip(*conversions.values())
    )


def is_unit_price(compact_label: Column) -> Column:
    """Check whether a :func:`compact` label is an amount in euros per known unit, such as '1.234,5€/100ml'."""
    return compact_label.rlike(_UNIT_PRICE_PATTERN)


def parse_unit_price(valid_label: Column) -> dict[str, Column]:
    """Parse ``base_unit`` and ``unit_price`` from a label passing :func:`is_unit_price`. The price is null on overflow."""
    amount_text, unit = (substring_index(valid_label, "€/", side) for side in (1, -1))
    base_unit, factor = _lookup_unit_conversion(rtrim(unit, lit(".")), PRICE_UNITS)
    amount = translate(amount_text, ",.", ".").try_cast(_UNIT_PRICE_TYPE)
    return {
        "base_unit": base_unit,
        "unit_price": (amount * factor).try_cast(_UNIT_PRICE_TYPE),
    }


def compact(label: Column | str) -> Column:
    """Lowercase a label and remove all whitespace."""
    return remove_whitespace(lower(label))


def parse_discount_percent(label: Column | str) -> Column:
    """Extract N from a '-N%' discount label, or return null for any other label."""
    return extract_first_match(
        remove_whitespace(label), r"^-([0-9]{1,2})%\z", 1
    ).try_cast("int")


def parse_promotion(compact_label: Column, price: Column) -> dict[str, Column]:
    """Parse a :func:`compact` discount label into promotion kind, minimum units, and effective and regular item prices.

    The shelf price already includes a percentage discount, but not the other kinds of promotion.
    """

    def extract_positive_int(pattern: str, group: int = 1) -> Column:
        return nullifzero(
            extract_first_match(compact_label, rf"^{pattern}\z", group).try_cast("int")
        )

    number = "([0-9]{1,2})"
    price = price.cast("double")
    percent = extract_positive_int(f"-{number}%")
    second_unit_percent = extract_positive_int(f"2ªunidad-{number}%")
    total_units = extract_positive_int(f"{number}x{number}", 1)
    paid_units = extract_positive_int(f"{number}x{number}", 2)
    is_multibuy = total_units > paid_units
    is_second_unit = second_unit_percent.isNotNull()
    return {
        "promo_kind": when(percent.isNotNull(), "percent")
        .when(is_multibuy, "multibuy")
        .when(is_second_unit, "second_unit")
        .otherwise("other"),
        "min_units": when(is_multibuy, total_units)
        .when(is_second_unit, 2)
        .otherwise(1),
        "effective_price": when(is_multibuy, price * paid_units / total_units)
        .when(is_second_unit, price * (1 - second_unit_percent / 200))
        .otherwise(price),
        "regular_price": coalesce(price / (1 - percent / 100), price),
    }


def parse_pack_size(name: Column | str) -> dict[str, Column]:
    """Split a name such as 'Leche 1,5 l' into ``family``, ``base_unit`` and ``size``, the last two null if absent.

    Units are converted by shifting the decimal point, so '1,1 kg' equals '1100 g' exactly.
    """
    base_unit, exponent = _lookup_unit_conversion(
        lower(extract_first_match(name, _PACK_SIZE_PATTERN, 2)), SIZE_UNITS
    )
    size_text = translate(extract_first_match(name, _PACK_SIZE_PATTERN, 1), ",", ".")
    return {
        "family": regexp_replace(name, _PACK_SIZE_PATTERN, ""),
        "base_unit": base_unit,
        "size": nullifzero(
            concat(size_text, lit("e"), exponent.cast("string")).try_cast("double")
        ),
    }


def parse_pack_quantity(name: Column | str) -> dict[str, Column]:
    """Parse a name's pack size in price base units: 'Leche 750 ml' gives ``quantity`` 0.75 and ``unit`` 'l'."""
    pack = parse_pack_size(name)
    unit, divisor = _lookup_unit_conversion(pack["base_unit"], PACK_TO_PRICE_UNITS)
    return {"unit": unit, "quantity": pack["size"] / divisor}
