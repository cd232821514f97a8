"""Number parsing and formatting expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

_NUMBER_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# A double has no significant digits beyond 340 decimal places.
_PLAIN_DECIMAL_FORMAT = "0.0" + "#" * 339


def parse_finite_number(text: Column) -> Column:
    """Parse the entire text as a finite double, or return null. A plain cast would accept 'NaN', '1d' and ' 1'."""
    number = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    return when(F.abs(number) < math.inf, number)


def plain_decimal_text(number: Column) -> Column:
    """Format a double as its shortest representation, with at least one decimal place and no exponent."""
    return call_function("format_number", number, lit(_PLAIN_DECIMAL_FORMAT))
