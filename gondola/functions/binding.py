"""Helpers that bind the result of an expensive expression so Spark evaluates it once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a column for ``select`` or ``withColumn`` so its expression is not inlined into downstream filters."""
    return explode(array(value))
