"""Small helpers for building column lists."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, rint, when
from pyspark.sql.types import NumericType


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def verbatim(name: str) -> Column:
    """Reference a column by its exact name, quoting it to allow dots, spaces and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword argument name."""
    return [expression.alias(name) for name, expression in expressions.items()]


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into every filter that uses it."""
    return explode(array(expression))


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns, in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing NaN and infinities with null and normalizing negative zero to zero."""
    number = as_column(value).cast("double")
    return when(F.abs(number) < math.inf, number + 0.0)


def round_half_even(value: Column, decimals: int, tolerance: float = 1e-9) -> Column:
    """Round half to even for display.

    Values within ``tolerance`` of a midpoint are treated as ties, so floating-point error does not affect the result.
    """
    scaled = value * 10.0**decimals
    midpoint = rint(scaled - 0.5) + 0.5
    rounded = rint(
        when(
            F.abs(scaled - midpoint) <= tolerance * 10.0**decimals, midpoint
        ).otherwise(scaled)
    )
    return when(F.abs(scaled) < 2.0**52, rounded / 10.0**decimals + 0.0).otherwise(
        value
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)
